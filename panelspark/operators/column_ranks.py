"""Compute exact order statistics for many columns of a large table without unpivoting it to one row per cell.

This is a distributed radix select. Doubles are mapped to order-preserving integer keys. Each task builds a histogram
of a column by the keys' leading bits, then Spark merges the histograms and finds the bucket containing each requested
rank. The next pass refines only that bucket. Resolving all ranks typically takes two passes and never more than four,
regardless of row count or ties.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.frames import create_local_df, aggregate_by, with_columns
from panelspark.functions.series import SeriesWindow

# Each pass splits a range into at most 2 ** _BUCKET_BITS buckets, which bounds the size of a window partition.
_BUCKET_BITS = 20

# Number of values a task processes per chunk (32 MB).
_CHUNK_CELLS = 4_000_000

_MAGNITUDE_MASK = 2**63 - 1


class _KeyRange(NamedTuple):
    """A range of ``2 ** bits`` keys starting at ``low``. ``size`` is the number of values in it; None until counted."""

    column: int
    low: int = -(2**63)
    bits: int = 64
    size: int | None = None

    @property
    def bucket_bits(self) -> int:
        is_small = self.size is not None and self.size <= 2**_BUCKET_BITS
        return 0 if is_small else max(self.bits - _BUCKET_BITS, 0)


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to order-preserving integers. The conversion is its own inverse."""
    return bits ^ ((bits >> 63) & _MAGNITUDE_MASK)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables large enough to process efficiently, but of bounded size."""
    buffer, cell_count = [], 0
    for batch in batches:
        buffer.append(batch)
        cell_count += batch.num_rows * batch.num_columns
        if cell_count >= _CHUNK_CELLS:
            yield pa.Table.from_batches(buffer)
            buffer, cell_count = [], 0
    if cell_count:
        yield pa.Table.from_batches(buffer)


def _bucket_sizes(df: DataFrame, ranges: Sequence[_KeyRange]) -> DataFrame:
    """Return the ``low`` key and ``size`` of each non-empty bucket per ``range_index``."""
    bounds_by_column = {}
    for index, key_range in enumerate(ranges):
        bounds_by_column.setdefault(key_range.column, []).append(
            (
                index,
                key_range.low,
                key_range.low + 2**key_range.bits - 1,
                key_range.bucket_bits,
            )
        )

    def count_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            for column, column_bounds in zip(chunk.columns, bounds_by_column.values()):
                # Adding zero normalises -0.0 to 0.0, so both map to the same key.
                keys = np.sort(
                    _flip_sortable_bits(
                        (column.drop_null().to_numpy() + 0.0).view(np.int64)
                    )
                )
                for index, low, high, shift in column_bounds:
                    keys_in_range = keys[
                        keys.searchsorted(low) : keys.searchsorted(high, "right")
                    ]
                    lows, sizes = np.unique(
                        keys_in_range >> shift << shift, return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "range_index": np.full(len(lows), index),
                            "low": lows,
                            "size": sizes,
                        }
                    )

    unresolved_df = df.toDF(*(f"_{n}" for n in range(len(df.columns)))).select(
        *(f"_{n}" for n in bounds_by_column)
    )
    partial_counts = unresolved_df.mapInArrow(
        count_by_bucket, "range_index bigint, low bigint, size bigint"
    )
    return aggregate_by(partial_counts, ["range_index", "low"], size="sum(size)")


def _narrow_ranges(
    df: DataFrame, searches: Sequence[tuple[_KeyRange, int]]
) -> list[tuple[_KeyRange, int]]:
    """Narrow each (range, rank) search to the bucket containing the rank and the rank relative to that bucket."""
    range_indexes = {
        key_range: index
        for index, key_range in enumerate(
            dict.fromkeys(key_range for key_range, _ in searches)
        )
    }
    search_rows = (
        (search_id, range_indexes[key_range], rank)
        for search_id, (key_range, rank) in enumerate(searches)
    )
    searches_df = create_local_df(
        df.sparkSession, search_rows, "search int, range_index bigint, rank bigint"
    )
    count_below = f"{SeriesWindow(('range_index',), 'low').running('sum(size)')} - size"
    buckets = with_columns(_bucket_sizes(df, [*range_indexes]), below=count_below).join(
        F.broadcast(searches_df), "range_index"
    )
    # Safe to collect: the result has one row per search.
    matches = {
        row.search: row
        for row in buckets.where("rank > below AND rank <= below + size").collect()
    }
    if len(matches) < len(searches):
        raise ValueError(
            "A rank must lie between 1 and the number of its column's values."
        )
    return [
        (
            _KeyRange(
                key_range.column,
                matches[search_id].low,
                key_range.bucket_bits,
                matches[search_id].size,
            ),
            rank - matches[search_id].below,
        )
        for search_id, (key_range, rank) in enumerate(searches)
    ]


def values_at_ranks(df: DataFrame, ranks: Sequence[Sequence[int]]) -> list[list[float]]:
    """Return each double column's values at that column's ``ranks``, which are 1-based and in ascending value order.

    NULLs are ignored, and the input must not contain NaN. ``df`` is scanned two to four times, so it should be
    materialised or cached.
    """
    searches = {
        (column, rank): (_KeyRange(column), rank)
        for column, column_ranks in enumerate(ranks)
        for rank in column_ranks
    }
    while unresolved := {
        search_key: search for search_key, search in searches.items() if search[0].bits
    }:
        searches.update(zip(unresolved, _narrow_ranges(df, [*unresolved.values()])))
    keys = (
        np.array([searches[column, rank][0].low for rank in column_ranks], np.int64)
        for column, column_ranks in enumerate(ranks)
    )
    return [
        _flip_sortable_bits(column_keys).view(np.float64).tolist()
        for column_keys in keys
    ]
