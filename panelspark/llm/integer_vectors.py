"""Quantize embeddings to integers so that training is deterministic across partitionings and machines."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import require_columns, aggregate_by, with_columns
from panelspark.functions.series import SeriesWindow
from panelspark.functions.tiles import as_matrix

# Up to this squared norm, the squared distance between two vectors, or from a vector to a centroid, fits in int64.
_MAX_SQUARED_NORM = 0.999 * 2**61
_TOP_N_BUCKETS = 1024

# An alias defined with a `type` statement would be pickled by name, forcing tasks to import the package.
Memberships = Iterator[tuple[np.ndarray, np.ndarray]]


def filter_finite_vectors(
    vectors: DataFrame, scale: int, *extra_exprs: str
) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``extra_exprs`` from the rows whose vector components are all finite.

    Rows whose norm is too large for exact distances at this ``scale`` are kept with a null embedding.
    """
    require_columns(vectors, ["vec_id", "embedding"], "vectors")
    finite_df = vectors.where(
        "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    )
    squared_norm_expr = (
        f"aggregate(embedding, 0D, (total, x) -> total + double(x) * x) * {scale**2}"
    )
    embedding_expr = (
        f"IF({squared_norm_expr} <= {_MAX_SQUARED_NORM}D, embedding, NULL) AS embedding"
    )
    return finite_df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", embedding_expr, *extra_exprs
    )


def quantize_vectors(embeddings: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """Convert equal-length vectors to the rows of an int64 matrix, mapping each component x to floor(scale * x)."""
    return np.floor(as_matrix(embeddings).astype(np.float64) * scale).astype(np.int64)


def top_n_per_group(
    df: DataFrame, n: int, order_by: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row ``number``.

    Ranking runs in two stages so that no task receives rows from every input partition.
    """
    ranked_df = with_columns(df, _source=f"spark_partition_id() % {_TOP_N_BUCKETS}")
    for keys in ((*group_by, "_source"), tuple(group_by)):
        ranked_df = with_columns(
            ranked_df, number=SeriesWindow(keys, order_by).row_number()
        ).where(f"number <= {n}")
    return ranked_df.drop("_source")


def compute_floor_means(
    df: DataFrame,
    centroids: np.ndarray,
    assign_batch: Callable[[pa.RecordBatch], Memberships],
) -> np.ndarray:
    """Return a copy of ``centroids`` with each cell set to the exact floor of the mean of its assigned values.

    Cells with no assigned values are unchanged. ``assign_batch`` maps a batch of ``df`` to pairs of same-shaped arrays:
    indices into the flattened centroids, and their values. Each task pre-aggregates to one partial sum per cell.
    """
    num_cells = centroids.size

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, num_cells), np.int64)
        for batch in batches:
            for cells, values in assign_batch(batch):
                np.add.at(totals, cells.ravel(), values.ravel())
                np.add.at(counts, cells.ravel(), 1)
        nonempty_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": nonempty_cells,
                "total": totals[nonempty_cells],
                "members": counts[nonempty_cells],
            }
        )

    partial_sums_df = df.mapInArrow(
        sum_partition, "cell bigint, total bigint, members bigint"
    )
    sums_df = aggregate_by(
        partial_sums_df,
        ["cell"],
        total="sum(CAST(total AS decimal(27, 0)))",
        members="sum(members)",
    )
    means = sums_df.selectExpr(
        "cell", "(total - pmod(total, members)) DIV members AS mean"
    ).toArrow()
    updated_centroids = centroids.copy()
    updated_centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return updated_centroids
