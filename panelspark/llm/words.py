"""Vectorised word tokenisation and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.llm.arrays import lengths_to_offsets

# The most common function words, by language code.
_FUNCTION_WORDS = {
    "en": """
        a about all an and are as at be been but by can each for from had has have he her his how i if in is it its not
        of on or she so than that the their there they this to was we were what when which who will with would you
    """,
    "de": """
        aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in ist
        mit nach nicht noch oder sich sie sind über um und von war wie wir wird zu zum zur
    """,
    "fr": """
        a à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus pour
        que qui sa se son sont sur un une vous
    """,
    "es": """
        a al como con de del el en es esta este fue ha la las lo los más no o para pero por que se si sin sobre su sus
        un una y ya
    """,
    "it": "a al alla che come con da dei del della di e è gli ha i il in la le ma nel non per più si sono su un una",
    "pt": "a ao as com como da das de do dos e é em foi mais mas na não no o os para por que se um uma",
    "nl": "aan als bij dat de die dit een en er het hij in is maar met naar niet om ook op te van voor was ze zijn",
    "pl": "a ale by być co czy dla do i jak jego jest już na nie o od oraz po przez się tak to tym w z za że",
    "ru": "а бы был в все вы да для до его же за и из к как мы на не но о он она они от по с так то у что это я",
}
STOP_WORDS_BY_LANGUAGE = {
    language: frozenset(words.split()) for language, words in _FUNCTION_WORDS.items()
}

# Combined English, German, French and Spanish stop words, for rules that use one list for the whole corpus.
STOP_WORDS = frozenset().union(
    *(STOP_WORDS_BY_LANGUAGE[language] for language in ("en", "de", "fr", "es"))
)

# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xEFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
)
UNSPACED_SCRIPT_RANGES += ((0xF900, 0xFAFF), (0x20000, 0x3FFFF))

# Tokenisation uses about 50 bytes of memory per character, so long texts are processed in chunks of this size.
CHUNK_CHARS = 1 << 18

_LETTER, _DIGIT, _UNSPACED = 1, 2, 3
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_characters(code_points: np.ndarray) -> np.ndarray:
    """View code points as one-character strings, for use with the ``numpy.char`` predicates."""
    return code_points.view("<U1")


class SpanHasher:
    """Compute the 64-bit hash of any span of an integer sequence in constant time, using polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        terms = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        terms *= values.astype(np.uint64, copy=False)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms.cumsum(out=self._sums[1:])
        self._inverse_powers = np.full(
            len(values), _HASH_BASE_INVERSE, np.uint64
        ).cumprod()

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        for shift in (32, 29):
            hashes ^= hashes >> np.uint64(shift)
            hashes *= np.uint64(_HASH_BASE)
        return hashes.view(np.int64)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    alphabet = to_characters(np.arange(code_points.max() + 1, dtype=np.uint32))
    classes = np.char.isalnum(alphabet) * np.uint8(_LETTER)
    for first, last in UNSPACED_SCRIPT_RANGES:
        classes[first : last + 1] *= _UNSPACED
    classes[np.char.isdigit(alphabet)] = _DIGIT
    return classes.take(code_points)


class Words:
    """A tokenised batch of texts. A word is a run of letters and digits, or a single character of an unspaced script.

    A number such as 1,250.75 is one word, and ends where letters follow it, as in 7km. ``starts`` and ``ends`` are word
    positions in the concatenated texts, each of which is preceded by a newline. ``text`` holds each word's text index,
    and ``offsets`` holds the index of each text's first word. A null text has no words.
    """

    def __init__(self, texts: Sequence[str | None]):
        texts = [text or "" for text in texts]
        joined = "\n".join(["", *texts, ""])
        self._points = to_code_points(joined)
        classes = _classify_characters(self._points)
        separators = np.flatnonzero(
            (self._points == ord(".")) | (self._points == ord(","))
        )
        classes[
            separators[
                (classes[separators - 1] == _DIGIT)
                & (classes[separators + 1] == _DIGIT)
            ]
        ] = _DIGIT
        transitions = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _UNSPACED))
            + 1
        )
        prev_class = classes[transitions - 1]
        next_class = classes[transitions]
        is_boundary = (prev_class != _LETTER) | (next_class != _DIGIT)
        self.starts = transitions[is_boundary & (next_class > 0)]
        self.ends = transitions[is_boundary & (prev_class > 0)]
        self.is_character = classes[self.starts] == _UNSPACED
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        # Arrow lower-cases code point by code point, so positions stay valid; str.lower may change the length.
        self._hash = SpanHasher(
            to_code_points(pc.utf8_lower(pa.scalar(joined, pa.large_string())).as_py())
        )

    def initials(self, offset: int = 0) -> np.ndarray:
        """Return the character at ``offset`` from each word's start (the first by default), in its original case."""
        return to_characters(self._points[self.starts + offset])

    def hashes(self) -> np.ndarray:
        """Return the hash of each lower-cased word."""
        return self._hash(self.starts, self.ends)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length``, and the hashes of their prefixes of that length."""
        word_indices = np.flatnonzero(self.ends - self.starts > length)
        return word_indices, self._hash(
            self.starts[word_indices], self.starts[word_indices] + length
        )


def split_text_chunks(text: str) -> Iterator[str]:
    """Split a text into chunks of at most :data:`CHUNK_CHARS`, breaking after a space or newline where possible."""
    start = 0
    while (end := start + CHUNK_CHARS) < len(text):
        end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
        yield text[start:end]
        start = end
    yield text[start:]


def iter_word_batches(
    texts: Sequence[str | None],
) -> Iterator[tuple[Words, np.ndarray]]:
    """Tokenise texts in batches of bounded size, yielding the words and the index of each word's source text."""
    chunks, text_indices, batch_chars = [], [], 0
    for text_index, chunk in (
        (i, chunk)
        for i, text in enumerate(texts)
        for chunk in split_text_chunks(text or "")
    ):
        if batch_chars + len(chunk) > CHUNK_CHARS:
            yield (words := Words(chunks)), np.take(text_indices, words.text)
            chunks, text_indices, batch_chars = [], [], 0
        chunks.append(chunk)
        text_indices.append(text_index)
        batch_chars += len(chunk)
    if chunks:
        yield (words := Words(chunks)), np.take(text_indices, words.text)


def word_hashes(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of a word list, comparable with :meth:`Words.hashes`."""
    return np.unique(Words(list(words)).hashes())
