"""Pack tokenized examples into training sequences using vector bin packing.

A sequence has three capacity limits: tokens, segments (attention blocks) and loss tokens. It is filled using the
dot-product heuristic of Panigrahy et al. (2011): among the chunks that fit, pick the one whose demand vector has the
largest dot product with the remaining capacity, both normalized by the limits. This favours large chunks, especially
those that use the resource with the most capacity left.

Each task packs its own partition in bounded-size pools, so no text or tokens are shuffled and there is no key skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelspark.functions.frames import quote_identifier, require_columns, aggregate_by
from panelspark.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    slice_batches_by_bytes,
    to_list_array,
)
from panelspark.llm.tokenization import SLICE_BYTES, TextEncoder, broadcast_tokenizer

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, token_ids {}, "
    "sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"All limits must be positive: {self}.")


class Placement(NamedTuple):
    """A slice of ``length`` tokens at offset ``skipped`` in the pool's chunk number ``piece``; usually the whole chunk."""

    piece: int
    skipped: int
    length: int
    loss_tokens: int


def bin_pack_chunks(
    lengths: np.ndarray,
    loss_tokens: np.ndarray,
    limits: SequenceLimits,
    max_padding: int | None = None,
) -> list[list[Placement]]:
    """Pack chunks into sequences and return the placements for each sequence.

    Every chunk must fit in an empty sequence. Ties are broken in favour of the earlier chunk. If no chunk fits a gap
    of more than ``max_padding`` tokens, the longest one is split to fill it. Once the segment limit has caused such a
    gap, sequences that would have one are trimmed to a power-of-two length, which needs no padding.
    """
    if (
        lengths.max(initial=0) > limits.tokens
        or loss_tokens.max(initial=0) > limits.loss_tokens
    ):
        raise ValueError(f"A piece exceeds {limits}.")
    remaining = lengths.astype(float)
    remaining_loss = loss_tokens.astype(float)
    sequences, hit_segment_limit = [], False
    while remaining.any():
        capacity = limits.tokens
        loss_capacity = limits.loss_tokens
        placements = []
        while capacity and len(placements) < limits.segments:
            fits = (
                (remaining > 0)
                & (remaining <= capacity)
                & (remaining_loss <= loss_capacity)
            )
            if fits.any():
                # Every chunk uses one segment, so that term of the dot product is constant and can be omitted.
                scores = remaining * (
                    capacity / limits.tokens**2
                ) + remaining_loss * (loss_capacity / limits.loss_tokens**2)
                best = (scores * fits).argmax()
            elif max_padding is not None and capacity > max_padding:
                best = remaining.argmax()
            else:
                break
            prompt_tokens = int(remaining[best] - remaining_loss[best])
            if not (
                length := min(
                    int(remaining[best]), capacity, prompt_tokens + loss_capacity
                )
            ):
                break
            loss_count = max(length - prompt_tokens, 0)
            placements.append(
                Placement(
                    int(best), int(lengths[best] - remaining[best]), length, loss_count
                )
            )
            remaining[best], remaining_loss[best] = (
                remaining[best] - length,
                remaining_loss[best] - loss_count,
            )
            capacity = capacity - length
            loss_capacity = loss_capacity - loss_count
        has_gap = max_padding is not None and capacity > max_padding
        hit_segment_limit |= has_gap and len(placements) == limits.segments
        if has_gap and hit_segment_limit:
            excess = (
                limits.tokens
                - capacity
                - 2 ** ((limits.tokens - capacity).bit_length() - 1)
            )
            while excess:
                last = placements.pop()
                length = min(last.length, excess)
                loss_count = min(last.loss_tokens, excess)
                if length < last.length:
                    placements.append(
                        last._replace(
                            length=last.length - length,
                            loss_tokens=last.loss_tokens - loss_count,
                        )
                    )
                remaining[last.piece], remaining_loss[last.piece] = (
                    remaining[last.piece] + length,
                    remaining_loss[last.piece] + loss_count,
                )
                excess -= length
        sequences.append(placements)
    return sequences


def _cut(
    total_length: int, prompt_length: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Split an example into the longest chunks that fit an empty sequence, yielding (start, length, loss tokens)."""
    start = 0
    while start < total_length:
        prompt_tokens = max(prompt_length - start, 0)
        length = min(
            total_length - start, limits.tokens, prompt_tokens + limits.loss_tokens
        )
        yield start, length, max(length - prompt_tokens, 0)
        start += length


def _tokenize_into_chunks(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int, limits: SequenceLimits
) -> pa.Table:
    ids, offsets = encoder(batch["text"], end_id)
    prompt_ids, prompt_offsets = encoder(batch["prompt"])
    prompt_lengths = np.diff(prompt_offsets)
    ids = (
        np.insert(ids, np.repeat(offsets[:-1], prompt_lengths), prompt_ids)
        if len(prompt_ids)
        else ids
    )
    total_lengths = np.diff(offsets) + prompt_lengths
    sizes = enumerate(zip(total_lengths.tolist(), prompt_lengths.tolist()))
    row_indices, starts, lengths, loss_counts = np.array(
        [(i, *chunk) for i, size in sizes for chunk in _cut(*size, limits)]
    ).T
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "loss_tokens": loss_counts,
            "doc_tokens": total_lengths[row_indices],
            "token_ids": to_list_array(ids, lengths_to_offsets(lengths)),
        }
    )


def _gather_placed_chunks(
    pool: pa.Table, sequences: list[list[Placement]], as_bytes: bool = False
) -> pa.Table:
    """Return the placed slices of the pool's chunks, in sequence order."""
    chunk_indices, slice_starts, lengths, loss_counts = (
        np.array(list(chain(*sequences)), np.int64).reshape(-1, 4).T
    )
    ids, offsets = from_list_array(pool["token_ids"].combine_chunks())
    slices = [
        ids[start : start + count]
        for start, count in zip(
            (offsets[chunk_indices] + slice_starts).tolist(), lengths.tolist()
        )
    ]
    if as_bytes:
        token_ids = pa.array(
            [tokens.astype("<i4").tobytes() for tokens in slices], pa.binary()
        )
    else:
        token_ids = pa.array(slices, pa.list_(pa.int32()))
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(chunk_indices),
            "start": pool["start"].to_numpy()[chunk_indices] + slice_starts,
            "length": lengths,
            "loss_tokens": loss_counts,
            "doc_tokens": pool["doc_tokens"].take(chunk_indices),
            "token_ids": token_ids,
        }
    )


def _pack_pools(
    chunk_tables: Iterable[pa.Table],
    limits: SequenceLimits,
    max_padding: int | None,
    pool_size: int,
) -> Iterator[tuple[pa.Table, list[list[Placement]]]]:
    """Yield each pool with its completed sequences. The least-filled eighth is repacked with the next pool."""

    def pack_pool(pool: pa.Table) -> list[list[Placement]]:
        return bin_pack_chunks(
            pool["length"].to_numpy(),
            pool["loss_tokens"].to_numpy(),
            limits,
            max_padding,
        )

    pending = None
    for table in chunk_tables:
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) >= pool_size:
            pool = pending[:pool_size]
            sequences = sorted(
                pack_pool(pool),
                key=lambda placements: sum(
                    placement.length for placement in placements
                ),
            )
            num_to_repack = len(sequences) // 8
            yield pool, sequences[num_to_repack:]
            pending = pa.concat_tables(
                [
                    _gather_placed_chunks(pool, sequences[:num_to_repack]),
                    pending[pool_size:],
                ]
            )
    if pending:
        yield pending, pack_pool(pending)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    max_padding: int | None = None,
    pool_size: int = 1024,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per chunk with its ``token_ids`` and example and sequence offsets.

    An example consists of its prompt tokens, which are masked from the loss, followed by the ``text`` tokens and
    ``end_id``. The last ``loss_tokens`` tokens of a chunk contribute to the loss. An example is split only if it does
    not fit in an empty sequence, or to fill a gap of more than ``max_padding`` tokens, which suits plain text but not
    instruction data. Sequence ids are unique but not consecutive, and depend on the input partitioning, so write the
    result out before reusing it. ``as_bytes`` returns the token ids as one binary value of little-endian 32-bit
    integers instead of an array.

    Null texts and prompts are treated as empty, so every row produces at least ``end_id``. Duplicate rows and null ids
    are packed like any other row. Other columns are ignored, and empty input produces an empty result.
    """
    require_columns(
        examples, ["doc_id", "text", *filter(None, [prompt_column])], "examples"
    )
    tokenizer = broadcast_tokenizer(examples.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        encoder = None
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            encoder = encoder or TextEncoder(tokenizer.value)
            yield _tokenize_into_chunks(batch, encoder, end_id, limits)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool, sequences in _pack_pools(
            tokenize_batches(batches), limits, max_padding, pool_size
        ):
            chunks = _gather_placed_chunks(pool, sequences, as_bytes)
            segment_counts = np.array([len(placements) for placements in sequences])
            positions = lengths_to_offsets(chunks["length"].to_numpy())[:-1]
            offsets = positions - np.repeat(
                positions[lengths_to_offsets(segment_counts)[:-1]], segment_counts
            )
            sequence_ids = next_id + np.repeat(
                np.arange(len(sequences)), segment_counts
            )
            yield from chunks.append_column(
                "sequence_id", [sequence_ids]
            ).append_column("offset", [offsets]).to_batches(1024)
            next_id += len(sequences)

    prompt_expr = quote_identifier(prompt_column) if prompt_column else "''"
    projected = examples.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "text", f"{prompt_expr} AS prompt"
    )
    return projected.mapInArrow(
        pack_partition, _CHUNK_SCHEMA.format("binary" if as_bytes else "array<int>")
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Assemble chunks into one training row per sequence, with ``input_ids``, ``loss_mask`` and ``segment_lengths``.

    A sequence is padded to ``length`` unless its own length is a power of two, which batches well without padding.
    """
    parts_expr = (
        "array_sort(collect_list(struct(offset, length, loss_tokens, token_ids)))"
    )
    grouped = aggregate_by(
        chunks, ["sequence_id"], parts=parts_expr, used="int(sum(length))"
    )
    padding_expr = f"IF(bit_count(used) = 1, 0, {length} - used)"
    mask_expr = "concat(array_repeat(false, int(p.length - p.loss_tokens)), array_repeat(true, int(p.loss_tokens)))"
    return grouped.selectExpr(
        "sequence_id",
        f"concat(flatten(parts.token_ids), array_repeat({pad_id}, {padding_expr})) AS input_ids",
        f"concat(flatten(transform(parts, p -> {mask_expr})), array_repeat(false, {padding_expr})) AS loss_mask",
        "parts.length AS segment_lengths",
    )
