"""K-means clustering of dictionary-encoded embeddings, using exact integer arithmetic.

Quantized embeddings contain many repeated short subvectors, so the vectors are materialized once as pages, with one
dictionary per block of dimensions and one code per vector and block. The encoding is lossless and takes about a quarter
of the space. Each iteration computes the distance from each dictionary entry to the centroids once, then sums those
partial distances by code for each vector. Vectors are never shuffled; tasks emit only per-centroid sums.
"""

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import (
    broadcast_if_small,
    create_local_df,
    aggregate_by,
    with_columns,
)
from panelspark.llm.arrays import lengths_to_offsets, rebatch
from panelspark.llm.integer_vectors import (
    Memberships,
    quantize_vectors,
    filter_finite_vectors,
    top_n_per_group,
    compute_floor_means,
)
from panelspark.llm.shipping import broadcast_model
from panelspark.sources.scratch import materialize

# Limits on the vector components per page and on the vector-to-centroid distances held in memory at once.
_VALUES_PER_PAGE = 1 << 20
_DISTANCES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings. Vectors have ``dimensions`` components, each quantized as floor(``scale`` * x).

    Each dictionary covers ``block_dimensions`` components, which affects performance but never the result. ``seed``
    selects the initial centroids. Centroids are broadcast, so ``dimensions * clusters`` must not exceed eight million.
    """

    dimensions: int = 64
    clusters: int = 16
    rounds: int = 3
    scale: int = 64
    block_dimensions: int = 2
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.dimensions, self.clusters, self.scale, self.block_dimensions) < 1
            or self.rounds < 0
        ):
            raise ValueError(f"Sizes must be positive: {self}.")
        if self.dimensions * self.clusters > 8_000_000:
            raise ValueError(
                f"The centroids would be too large to send to every task: {self}."
            )


@dataclass(frozen=True)
class Page:
    """A batch of vectors encoded as per-block subvector ``dictionaries`` and ``codes`` indexed by block and vector."""

    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(cls, points: np.ndarray, block_dimensions: int) -> "Page":
        dictionaries, codes = [], []
        for start in range(0, points.shape[1], block_dimensions):
            block = points[:, start : start + block_dimensions]
            block_codes = 0
            for column in block.T - block.min():
                keys = block_codes * (column.max() + 1) + column
                block_codes = (
                    pa.array(keys)
                    .dictionary_encode()
                    .indices.to_numpy()
                    .astype(np.int64)
                )
            dictionaries.append(
                np.empty((block_codes.max() + 1, block.shape[1]), np.int64)
            )
            dictionaries[-1][block_codes] = block
            codes.append(block_codes)
        return cls(
            dictionaries,
            np.array(codes, np.min_scalar_type(max(map(len, dictionaries)))),
        )

    def decode(self) -> np.ndarray:
        return np.hstack(
            [entries[codes] for entries, codes in zip(self.dictionaries, self.codes)]
        )

    def to_bytes(self) -> bytes:
        downcast = (
            entries.astype(np.min_scalar_type(-1 - np.abs(entries).max()))
            for entries in self.dictionaries
        )
        np.savez(stream := io.BytesIO(), self.codes, *downcast)
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Page":
        codes, *dictionaries = np.load(io.BytesIO(content)).values()
        return cls([entries.astype(np.int64) for entries in dictionaries], codes)

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return the squared distance from each vector to each centroid."""
        totals = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        block_bounds = pairwise(
            lengths_to_offsets([entries.shape[1] for entries in self.dictionaries])
        )
        for entries, codes, (start, end) in zip(
            self.dictionaries, self.codes, block_bounds
        ):
            diffs = (
                np.subtract.outer(*columns)
                for columns in zip(entries.T, centroids[:, start:end].T)
            )
            totals += sum(diff * diff for diff in diffs).take(codes, axis=0)
        return totals

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
        num_rows = self.codes.shape[1]
        labels = np.zeros(num_rows, np.int32)
        min_distances = np.full(num_rows, 2**63 - 1)
        step = max(_DISTANCES_PER_STEP // num_rows, 1)
        for start in range(0, len(centroids), step):
            distances = self.distances(centroids[start : start + step])
            is_closer = (chunk_min := distances.min(axis=1)) < min_distances
            labels[is_closer], min_distances[is_closer] = (
                start + distances.argmin(axis=1)[is_closer],
                chunk_min[is_closer],
            )
        return labels, min_distances


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, per-row ``assignments`` and per-cluster statistics.

    ``assignments`` has ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has the ``members`` count,
    ``cluster_inertia`` and overall ``inertia`` (sums of distances, null on 64-bit overflow), and ``centroid_sha256``,
    the hash of the centroid's components as comma-separated decimal numbers.
    """

    centroids: np.ndarray
    assignments: DataFrame
    clusters: DataFrame

    def detailed(self) -> DataFrame:
        """Return the assignments joined with their cluster's statistics."""
        clusters = broadcast_if_small(self.clusters, 12 * len(self.centroids))
        return self.assignments.join(clusters, "cluster", "left")


def _encode_pages(rows: DataFrame, settings: ClusterSettings) -> DataFrame:
    """Encode vectors into rows of ``ids`` and ``page``. The page is null for ids with a null embedding."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, max(_VALUES_PER_PAGE // settings.dimensions, 1)):
            valid_rows = chunk.filter(chunk["embedding"].is_valid())
            null_rows = chunk.filter(chunk["embedding"].is_null())
            pages = [(null_rows, None)] if len(null_rows) else []
            if len(valid_rows):
                points = quantize_vectors(valid_rows["embedding"], settings.scale)
                pages.append(
                    (
                        valid_rows,
                        Page.encode(points, settings.block_dimensions).to_bytes(),
                    )
                )
            for page_rows, page in pages:
                ids = pa.ListArray.from_arrays(
                    [0, len(page_rows)], page_rows["vec_id"].combine_chunks()
                )
                yield pa.record_batch(
                    {"ids": ids, "page": pa.array([page], pa.binary())}
                )

    return rows.mapInArrow(encode_batches, "ids array<bigint>, page binary")


def _init_centroids(rows: DataFrame, settings: ClusterSettings) -> np.ndarray:
    hashed_df = with_columns(
        rows.where("embedding IS NOT NULL"),
        draw=f"sha2(concat('{settings.seed}:', vec_id), 256)",
    )
    seeds = (
        top_n_per_group(hashed_df, settings.clusters, "draw NULLS LAST, embedding", [])
        .toArrow()
        .sort_by("number")
    )
    return (
        quantize_vectors(seeds["embedding"], settings.scale)
        if len(seeds)
        else np.empty((0, settings.dimensions), int)
    )


def _update_centroids(pages: DataFrame, centroids: np.ndarray) -> np.ndarray:
    fetch_centroids = broadcast_model(pages.sparkSession, centroids)

    def compute_memberships(batch: pa.RecordBatch) -> Memberships:
        current_centroids = fetch_centroids()
        for page in (
            Page.from_bytes(content.as_py()) for content in batch["page"].drop_null()
        ):
            labels, _ = page.nearest(current_centroids)
            yield current_centroids.shape[1] * labels[:, None] + np.arange(
                current_centroids.shape[1]
            ), page.decode()

    return compute_floor_means(pages.select("page"), centroids, compute_memberships)


def _assign_clusters(pages: DataFrame, centroids: np.ndarray) -> DataFrame:
    fetch_centroids = broadcast_model(pages.sparkSession, centroids)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        final_centroids = fetch_centroids()
        for ids, page in (
            row for batch in batches for row in zip(batch["ids"], batch["page"])
        ):
            result_columns = (
                pa.nulls(len(ids), dtype) for dtype in (pa.int32(), pa.int64())
            )
            if page.is_valid:
                result_columns = Page.from_bytes(page.as_py()).nearest(final_centroids)
            yield pa.record_batch(
                [ids.values, *result_columns], ["vec_id", "cluster", "distance"]
            )

    return pages.mapInArrow(
        assign_batches, "vec_id bigint, cluster int, distance bigint"
    )


def cluster_vectors(
    vectors: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> ClusteringResult:
    """Run k-means on a DataFrame with ``vec_id`` and ``embedding`` columns.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or all vectors if there are
    fewer than the requested clusters. Null ids sort last, and duplicate ids are ordered by embedding. Each iteration
    updates a centroid to the floored mean of its assigned vectors; an empty cluster keeps its centroid. Distance ties
    go to the lowest cluster index.

    Rows are dropped if the vector is null, has the wrong length, or has a null or non-finite component. A vector whose
    distances could overflow 64 bits is excluded from centroid updates and gets a null cluster. Duplicate rows are each
    counted, other columns are ignored, and empty input produces no clusters.
    """
    valid_df = filter_finite_vectors(
        vectors, settings.scale, "size(embedding) AS length"
    )
    valid_df = valid_df.where(f"length = {settings.dimensions}").drop("length")
    pages, centroids = materialize(
        _encode_pages(valid_df, settings), "vector-pages"
    ), _init_centroids(valid_df, settings)
    for _ in range(settings.rounds):
        centroids = _update_centroids(pages, centroids)
    assignments = materialize(_assign_clusters(pages, centroids), "assignments")

    digests = (
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    )
    digests_df = create_local_df(
        vectors.sparkSession, enumerate(digests), "cluster int, centroid_sha256 string"
    )
    totals = aggregate_by(
        assignments,
        ["cluster"],
        members="count(*)",
        total="sum(CAST(distance AS decimal(19, 0)))",
    )
    clusters = (
        digests_df.join(totals, "cluster", "left")
        .fillna(0)
        .selectExpr(
            "cluster",
            "members",
            "try_cast(total AS bigint) AS cluster_inertia",
            "try_cast(sum(total) OVER () AS bigint) AS inertia",
            "centroid_sha256",
        )
    )
    return ClusteringResult(centroids, assignments, clusters)


_ITERATION_SQL = """
assigned_{n} AS (
    SELECT vec_id, point, cluster, centre,
           list_sum([(point[i] - centre[i]) * (point[i] - centre[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM kept, centroids_{n}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), centroids_{next} AS (
    SELECT cluster, coalesce(mean, centre) AS centre FROM centroids_{n} LEFT JOIN (
        SELECT cluster, list((total - (total % n + n) % n) // n ORDER BY i)::BIGINT[] AS mean
        FROM (SELECT cluster, i, sum(x) AS total, count(*) AS n
              FROM assigned_{n}, unnest(point) WITH ORDINALITY AS cells(x, i) GROUP BY ALL)
        GROUP BY ALL
    ) USING (cluster)
)"""

# Brute-force DuckDB reference query for the default settings: compares every vector with every centroid.
VECTOR_CLUSTERS_SQL = f"""
WITH kept AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, point AS centre
    FROM kept QUALIFY cluster < 16
), {", ".join(_ITERATION_SQL.format(n=n, next=n + 1) for n in range(4))}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned_3
"""
