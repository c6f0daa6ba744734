"""Convert texts to templates, replacing numbers, names and units with typed slots, and extract sliding windows."""

import enum
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelspark.llm.arrays import (
    concat_ranges,
    lengths_to_offsets,
    find_sorted_positions,
    find_run_starts,
    to_list_array,
)
from panelspark.llm.bloom import BloomFilter
from panelspark.llm.words import CHUNK_CHARS, STOP_WORDS, SpanHasher, Words, word_hashes

# English and Chinese numerals, and common units of length, mass, volume, time, speed and money.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
    零 一 二 两 三 四 五 六 七 八 九 十 百 千 万
""".split()
_UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph usd eur gbp inches feet".split()
_UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile gram kilogram ton
    tonne ounce pound liter litre gallon pint cup second minute hour day week month year degree percent cent dollar euro
""".split()
UNITS = [*_UNIT_SYMBOLS, *_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES)]

WINDOW_SCHEMA = (
    "window bigint, position int, first_word int, end_word int, "
    "slots array<struct<kind: tinyint, value: bigint, short: bigint>>"
)

# Separators allowed within a single name, number or unit, as in Mary Jane, O'Neil, forty-five, 3:30 and km/h.
_JOINER_CHARS = list(" -'’/:")

# In scripts written without spaces, one character is roughly equivalent to this many letters, or half a word.
_LETTERS_PER_CHARACTER = 3


class SlotKind(enum.IntEnum):
    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


@dataclass(frozen=True)
class TemplateRule:
    """Window sizes and thresholds for matching benchmark items.

    Windows span ``window_words`` words. A window that is mostly slots is widened until it contains
    ``min_literal_words`` literal words. An item with fewer literal words becomes a single template. If it has none,
    or its template is shorter than ``min_template_words``, it is only matched verbatim, since its template would
    cause false positives. A short item that also has fewer than ``min_phrase_letters`` letters outside stop words is
    a phrase, and only matches a document that contains nothing else.

    A document is contaminated if verbatim windows and consistent alignments cover ``min_matched_words`` words of one
    item, or all of a shorter item. A passage shared by more than ``family_size`` items, such as an instruction, is
    matched once for all of them.
    """

    window_words: int = 8
    min_matched_words: int = 13
    min_template_words: int = 6
    min_phrase_letters: int = 10
    family_size: int = 32

    @property
    def min_literal_words(self) -> int:
        return (self.window_words + 1) // 2


@dataclass(frozen=True)
class WindowShapes:
    """A benchmark's window widths: of ``verbatim`` windows, of ``fixed``-width templates, and of the ``widest``."""

    verbatim: Sequence[int]
    fixed: Sequence[int]
    widest: int


def _window_starts(offsets: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
    """Return the start index of every window that fits within its text. ``widths`` is a scalar or one per text."""
    return concat_ranges(
        offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - widths + 1)
    )


class TemplateTokens:
    """A batch of texts tokenized into literal words and slots, with one slot per run of words of the same kind.

    A name is a capitalised word that is not a stop word, numeral or unit. Space-separated digits are treated as
    separate numbers. A window's ``text`` column is the index of its text in the batch. If a Bloom filter is given,
    only windows that pass it are emitted.
    """

    _LISTED = {
        SlotKind.NUMBER: word_hashes(NUMBER_WORDS),
        SlotKind.UNIT: word_hashes(UNITS),
    }
    _ORDINAL_ENDINGS = word_hashes(["st", "nd", "rd", "th"])
    _STOP_WORDS = word_hashes(STOP_WORDS)

    def __init__(
        self,
        texts: Sequence[str | None],
        rule: TemplateRule,
        bloom_filter: BloomFilter | None = None,
    ):
        self._words = words = Words(texts)
        self._rule = rule
        self._known = bloom_filter
        self._values = words.hashes()
        is_numeric = np.char.isdigit(words.initials())
        gaps = words.starts[1:] - words.ends[:-1]
        kinds = np.where(is_numeric, SlotKind.NUMBER, SlotKind.NONE).astype(np.int8)
        capitalised = np.flatnonzero(np.char.isupper(words.initials()))
        kinds[
            capitalised[
                find_sorted_positions(self._STOP_WORDS, self._values[capitalised]) < 0
            ]
        ] = SlotKind.NAME
        for kind, vocab_hashes in self._LISTED.items():
            kinds[find_sorted_positions(vocab_hashes, self._values) >= 0] = kind
        suffixes = 1 + np.flatnonzero(is_numeric[:-1] & (gaps == 0))
        kinds[
            suffixes[
                find_sorted_positions(self._ORDINAL_ENDINGS, self._values[suffixes])
                >= 0
            ]
        ] = SlotKind.NUMBER

        same_kind = 1 + np.flatnonzero(
            (kinds[1:] == kinds[:-1]) & (kinds[1:] != SlotKind.NONE) & (gaps <= 1)
        )
        separators = words.initials(-1)[same_kind]
        is_joined = (gaps[same_kind - 1] == 0) | (
            np.isin(separators, _JOINER_CHARS)
            & ~(is_numeric[same_kind] & (separators == " "))
        )
        self._first_words = np.delete(np.arange(len(kinds) + 1), same_kind[is_joined])
        self._offsets = self._first_words.searchsorted(words.offsets)
        self._kinds, self._texts = (
            kinds[self._first_words[:-1]],
            words.text[self._first_words[:-1]],
        )
        self._slots, self._slots_before = np.flatnonzero(
            self._kinds
        ), lengths_to_offsets(self._kinds != SlotKind.NONE)
        self._literal = SpanHasher(self._values)
        self._template = SpanHasher(
            np.where(self._kinds, self._kinds, self._values[self._first_words[:-1]])
        )

    def _wanted(self, hashes: np.ndarray) -> np.ndarray:
        return self._known.suspects(hashes) if self._known else np.arange(len(hashes))

    def _windows(
        self, hashes, positions, first_words, end_words, slot_ranges: np.ndarray
    ) -> pa.RecordBatch:
        """Build a batch of windows. Each slot holds hashes of its ``value`` and ``short`` form (a name's last word)."""
        slots = self._slots[concat_ranges(*slot_ranges.reshape(-1, 2).T)]
        kinds = self._kinds[slots]
        slot_ends = self._first_words[slots + 1]
        values = self._literal(self._first_words[slots], slot_ends)
        fields = [
            kinds,
            values,
            np.where(kinds == SlotKind.NAME, self._values[slot_ends - 1], values),
        ]
        slot_structs = pa.StructArray.from_arrays(fields, ["kind", "value", "short"])
        text_ids = self._words.text[first_words]
        return pa.record_batch(
            {
                "text": text_ids,
                "window": hashes,
                "position": positions.astype(np.int32),
                "first_word": (first_words - self._words.offsets[text_ids]).astype(
                    np.int32
                ),
                "end_word": (end_words - self._words.offsets[text_ids]).astype(
                    np.int32
                ),
                "slots": to_list_array(
                    slot_structs,
                    lengths_to_offsets(np.diff(slot_ranges)[:, ::2].sum(axis=1)),
                ),
            }
        )

    def _verbatim(
        self, starts: np.ndarray, widths: np.ndarray | int, is_phrase: bool = False
    ) -> pa.RecordBatch:
        """Build verbatim windows. Their position in a document is irrelevant, so they are deduplicated per document."""
        hashes = self._literal(starts, starts + widths) ^ is_phrase
        ends = starts + widths
        selected = self._wanted(hashes)
        if self._known:
            selected = selected[np.argsort(hashes[selected], kind="stable")]
            selected = selected[
                find_run_starts(hashes[selected], self._words.text[starts[selected]])
            ]
        zeros = np.zeros((len(selected), 2), int)
        return self._windows(
            hashes[selected], zeros[:, 0], starts[selected], ends[selected], zeros
        )

    def _templates(
        self,
        starts: np.ndarray,
        widths: np.ndarray | int,
        min_literals: np.ndarray | int = 1,
        skipped: int = 0,
    ) -> pa.RecordBatch:
        """Build the template windows that have at least one slot and ``min_literals`` literal words.

        A widened window lists only the slots near its ends, since other windows start or end near the remaining ones.
        This keeps the cost of a long run of slots linear in its length.
        """
        ends = starts + widths
        edge_width = self._rule.window_words
        literal_counts = (
            ends - starts - self._slots_before[ends] + self._slots_before[starts]
        )
        selected = np.flatnonzero(
            (literal_counts >= min_literals) & (literal_counts < ends - starts)
        )
        selected = selected[
            self._wanted(self._template(starts[selected], ends[selected]))
        ]
        starts = starts[selected]
        ends = ends[selected]
        is_whole_item = literal_counts[selected] < self._rule.min_literal_words
        head_ends = np.where(is_whole_item, ends, np.minimum(starts + edge_width, ends))
        slot_ranges = self._slots_before[
            np.column_stack(
                [starts, head_ends, np.maximum(ends - edge_width, head_ends), ends]
            )
        ]
        positions = skipped + starts - self._offsets[self._texts[starts]]
        return self._windows(
            self._template(starts, ends),
            positions,
            *self._first_words[[starts, ends]],
            slot_ranges,
        )

    def _dense_starts(self) -> np.ndarray:
        """Return the start token index of every window that is mostly slots."""
        starts = _window_starts(self._offsets, width := self._rule.window_words)
        slot_counts = self._slots_before[starts + width] - self._slots_before[starts]
        return starts[width - slot_counts < self._rule.min_literal_words]

    def _widened(self, dense_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Widen slot-dense windows within their text to contain enough literal words, and return starts and widths.

        Each window is widened once forwards and once backwards, so the slots at both ends of a copied item are covered.
        """
        literals_before = np.arange(len(self._slots_before)) - self._slots_before
        min_literals = self._rule.min_literal_words
        ends = dense_starts + self._rule.window_words
        widened_ends = np.searchsorted(
            literals_before, literals_before[dense_starts] + min_literals
        )
        widened_starts = (
            np.searchsorted(
                literals_before, literals_before[ends] - min_literals, "right"
            )
            - 1
        )
        text_ids = self._texts[dense_starts]
        fits_forwards = widened_ends <= self._offsets[text_ids + 1]
        fits_backwards = widened_starts >= self._offsets[text_ids]
        starts = np.concatenate(
            [dense_starts[fits_forwards], widened_starts[fits_backwards]]
        )
        return (
            starts,
            np.concatenate([widened_ends[fits_forwards], ends[fits_backwards]])
            - starts,
        )

    def item_windows(self) -> Iterator[pa.RecordBatch]:
        """Yield all windows of the benchmark items, with their ``width`` in tokens and the item's ``needed_words``."""
        rule = self._rule
        words = self._words
        num_items = len(self._offsets) - 1
        word_counts = np.diff(words.offsets)
        token_counts = np.diff(self._offsets)
        unspaced_ratio = np.bincount(
            words.text, words.is_character, num_items
        ) / word_counts.clip(1)
        needed_words = np.minimum(
            word_counts,
            np.rint(rule.min_matched_words * (1 + unspaced_ratio)).astype(int),
        )

        def add_match_columns(windows: pa.RecordBatch) -> pa.RecordBatch:
            text_ids = windows["text"].to_numpy()
            word_bounds = (
                words.offsets[text_ids] + windows[column].to_numpy()
                for column in ("first_word", "end_word")
            )
            first, end = map(self._first_words.searchsorted, word_bounds)
            return windows.append_column("width", pa.array(end - first)).append_column(
                "needed_words", needed_words[text_ids]
            )

        letter_counts = np.where(
            words.is_character, _LETTERS_PER_CHARACTER, words.ends - words.starts
        )
        content_letters = np.bincount(
            words.text,
            letter_counts * (find_sorted_positions(self._STOP_WORDS, self._values) < 0),
            num_items,
        )
        is_phrase = (word_counts < rule.min_template_words) & (
            (word_counts < 3) | (content_letters < rule.min_phrase_letters)
        )
        widths = word_counts.clip(1, rule.window_words)
        starts = _window_starts(words.offsets, widths)
        for phrase_flag in (False, True):
            selected_starts = starts[is_phrase[words.text[starts]] == phrase_flag]
            yield add_match_columns(
                self._verbatim(
                    selected_starts, widths[words.text[selected_starts]], phrase_flag
                )
            )

        widths = token_counts.clip(rule.min_template_words, rule.window_words)
        starts = _window_starts(self._offsets, widths)
        literal_counts = token_counts - np.diff(self._slots_before[self._offsets])
        lacks_literals = (token_counts > rule.window_words) & (
            literal_counts < rule.min_literal_words
        )
        regular_spans = starts, widths[self._texts[starts]]
        whole_item_spans = (
            self._offsets[:-1][lacks_literals],
            token_counts[lacks_literals],
        )
        for starts, widths in (
            regular_spans,
            self._widened(self._dense_starts()),
            whole_item_spans,
        ):
            is_whole_item = widths == token_counts[self._texts[starts]]
            yield add_match_columns(
                self._templates(
                    starts, widths, np.where(is_whole_item, 1, rule.min_literal_words)
                )
            )

    def document_windows(
        self, shapes: WindowShapes, skipped: int = 0, tail_tokens: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield windows of the given shapes, with positions offset by ``skipped``, ignoring the last ``tail_tokens``."""
        token_limit = len(self._kinds) - tail_tokens
        word_counts = np.diff(self._words.offsets)
        short_texts = np.flatnonzero(
            (word_counts > 0) & (word_counts < self._rule.min_template_words)
        )
        yield self._verbatim(
            self._words.offsets[short_texts], word_counts[short_texts], is_phrase=True
        )
        for width in shapes.verbatim:
            yield self._verbatim(
                _window_starts(
                    self._words.offsets.clip(max=self._first_words[token_limit]), width
                ),
                width,
            )

        dense_starts = self._dense_starts()
        offsets = self._offsets.clip(max=token_limit)
        for width in shapes.fixed:
            is_regular = width <= self._rule.window_words
            starts = (
                _window_starts(offsets, width)
                if is_regular
                else dense_starts[
                    dense_starts + width <= offsets[self._texts[dense_starts] + 1]
                ]
            )
            yield self._templates(starts, width, skipped=skipped)
        starts, widths = self._widened(dense_starts)
        may_match = (widths <= shapes.widest) & (starts + widths <= token_limit)
        yield self._templates(starts[may_match], widths[may_match], skipped=skipped)

    @classmethod
    def long_document_windows(
        cls,
        text: str,
        rule: TemplateRule,
        bloom_filter: BloomFilter,
        shapes: WindowShapes,
        step: int = CHUNK_CHARS,
    ) -> Iterator[pa.RecordBatch]:
        """Yield one long text's windows chunk by chunk. Chunks overlap by the widest window, so some windows repeat."""
        start, skipped, tail_tokens = 0, 0, 2
        overlap = (
            max(shapes.widest, rule.window_words, rule.min_template_words) + tail_tokens
        )
        while start + step < len(text):
            chunk = cls([text[start : start + step]], rule, bloom_filter)
            if (consumed := len(chunk._kinds) - overlap) < overlap:
                step *= 2
                continue
            # The trailing tokens may be truncated, so leave them for the next chunk.
            yield from chunk.document_windows(shapes, skipped, tail_tokens)
            start = start + chunk._words.starts[chunk._first_words[consumed]] - 1
            skipped = skipped + consumed
        yield from cls([text[start:]], rule, bloom_filter).document_windows(
            shapes, skipped
        )
