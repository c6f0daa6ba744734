"""Encode texts as token ids inside Spark tasks, using a Hugging Face ``tokenizers`` file."""

import os
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelspark.llm.arrays import lengths_to_offsets

SLICE_BYTES = 2 << 20

_MAX_CACHE_BYTES = 80 << 20
_CACHE_ENTRY_OVERHEAD_BYTES = 130
_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's 12.5%  of\n the Café's cost, in New York, e.g., a.m:\t (see) x. "
# The character that represents a word's leading space in byte-level vocabularies.
_SPACE_MARKER = "Ġ"

# Leading bytes of UTF-8 characters that cannot be whitespace.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so executors do not need a local copy. Its size is independent of the data."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, caching the ids of each distinct word.

    Most tokenizers never merge across word boundaries, so a text's ids are the concatenation of its words' ids. This
    is checked on a probe text, and a tokenizer that fails the check falls back to encoding whole texts. Special token
    strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # A task has a single core, and each extra thread would allocate its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        self._at_word_edge = np.array(
            [
                (
                    token.endswith(self._word_end)
                    if self._word_end
                    else token.startswith(_SPACE_MARKER)
                )
                for token in tokens
            ]
        )
        self._known: dict[str, bytes] = {}
        self._room = _MAX_CACHE_BYTES
        probe_words, _ = _split_into_words(pa.array([_PROBE_TEXT], pa.large_string()))
        self._by_word = [
            b"".join(self._look_up(probe_words.to_pylist()))
        ] == self._encode_each([_PROBE_TEXT])

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        """Encode each text separately and return its token ids as packed 32-bit integers."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.int32).tobytes() for encoding in encodings]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as one text, which halves the cost, then split the ids at word-boundary tokens."""
        (ids,) = self._encode_each(["".join(words)])
        marker_offsets = 4 * np.flatnonzero(
            self._at_word_edge.take(np.frombuffer(ids, np.int32), mode="clip")
        )
        if len(marker_offsets) != len(words):
            return self._encode_each(words)
        bounds = (
            [0, *(marker_offsets + 4).tolist()]
            if self._word_end
            else [*marker_offsets.tolist(), len(ids)]
        )
        return [ids[start:end] for start, end in pairwise(bounds)]

    def _look_up(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        alpha_misses, other_misses = [], []
        for position in [
            position for position, ids in enumerate(encoded) if ids is None
        ]:
            word = words[position]
            (
                alpha_misses if word[0] == " " and word[1:].isalpha() else other_misses
            ).append(position)
        for positions, encode in (
            (alpha_misses, self._encode_together),
            (other_misses, self._encode_each),
        ):
            for batch in batched(positions, _WORDS_PER_CALL):
                new_words = [words[position] for position in batch]
                new_ids = encode(new_words)
                for position, ids in zip(batch, new_ids):
                    encoded[position] = ids
                if self._room > 0:
                    self._known.update(zip(new_words, new_ids))
                    self._room -= _CACHE_ENTRY_OVERHEAD_BYTES * len(batch) + sum(
                        map(len, new_words + new_ids)
                    )
        return encoded

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened ids and per-text offsets, appending ``end_id`` to each text if given. Nulls count as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self._by_word:
            words, part_offsets = _split_into_words(texts)
            dict_array = words.dictionary_encode()
            distinct_words = dict_array.dictionary.to_numpy(
                zero_copy_only=False
            ).tolist()
            encoded_parts = pa.array(
                self._look_up(distinct_words), pa.large_binary()
            ).take(dict_array.indices)
        else:
            encoded_parts = pa.array(
                self._encode_each(texts.to_pylist()), pa.large_binary()
            )
            part_offsets = np.arange(len(texts) + 1)
        offsets = (
            lengths_to_offsets(pc.binary_length(encoded_parts).to_numpy())[part_offsets]
            // 4
        )
        ids = np.frombuffer(encoded_parts.buffers()[2] or b"", np.int32, offsets[-1])
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _split_into_words(
    texts: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts before each word's leading space and before a period or comma that ends a word.

    Returns the flattened parts and each text's offset into them.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    is_split_point = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split_point[spaces] = _IS_WORD_START_BYTE[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split_point[before_punctuation + 1] = _IS_ASCII_LETTER[data[before_punctuation]]
    is_split_point[bounds] = True
    split_points = np.flatnonzero(is_split_point)
    words = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return words, np.searchsorted(split_points, bounds)
