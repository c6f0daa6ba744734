"""Compress embeddings to one byte per subvector by product quantisation (Jégou et al. 2011), in exact integer arithmetic.

Each k-means iteration is a single scan, in which tasks find each subvector's nearest centroid using limb-split matrix
products and emit only partial sums per centroid. Vectors are never shuffled.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelspark.functions.frames import quote_identifier, require_columns, aggregate_by
from panelspark.llm.integer_vectors import (
    Memberships,
    quantize_vectors,
    filter_finite_vectors,
    top_n_per_group,
    compute_floor_means,
)
from panelspark.llm.limb_products import find_nearest_rows
from panelspark.llm.shipping import broadcast_model
from panelspark.operators.joins import skew_aware_join
from panelspark.sources.scratch import materialize

# Number of distances computed per chunk (2 MB).
_DISTANCES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class QuantizerSettings:
    """Product quantiser settings. Each component x is quantised to floor(``scale`` * x).

    Vectors are split into ``parts`` subvectors, each with a codebook of ``entries`` centroids (at most 256). All
    codebooks are broadcast to every task, so training fails if they would hold over ``max_codebook_values`` values.
    """

    scale: int = 256
    parts: int = 16
    entries: int = 64
    rounds: int = 2
    max_codebook_values: int = 8_000_000

    def __post_init__(self):
        if (
            min(self.scale, self.parts) < 1
            or self.rounds < 0
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                f"These settings describe no code of one byte per part: {self}."
            )

    def cut(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Quantise, zero-pad and split vectors of equal dimension into an integer array of shape (parts, rows, subdim)."""
        quantized = quantize_vectors(embeddings, self.scale)
        subdim = max(math.ceil(quantized.shape[1] / self.parts), 1)
        padded = np.pad(
            quantized, ((0, 0), (0, subdim * self.parts - quantized.shape[1]))
        )
        return np.ascontiguousarray(
            padded.reshape(-1, self.parts, subdim).swapaxes(0, 1)
        )


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    """Group rows by embedding dimension, using -1 for null embeddings."""
    dims = pc.list_value_length(rows["embedding"]).fill_null(-1).to_numpy()
    return ((dim, rows.filter(dims == dim)) for dim in np.unique(dims).tolist())


@dataclass(frozen=True)
class Codebooks:
    """Trained codebooks. ``books`` maps each vector dimension to integer centroids of shape (parts, entries, subdim)."""

    settings: QuantizerSettings
    books: dict[int, np.ndarray]

    def sha256(self, dim: int) -> str:
        """Return a digest of the codebooks for one dimension, used to check that two tables' codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.books[dim].ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: bytes, dim: int) -> np.ndarray:
        """Reconstruct an integer vector from its code."""
        return self.books[dim][range(self.settings.parts), list(code)].ravel()[:dim]

    def assign(
        self, embeddings: pa.Array, dim: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, their nearest centroid indices and their squared distances, one chunk at a time."""
        chunk_size = max(
            _DISTANCES_PER_STEP // (self.settings.parts * self.settings.entries), 1
        )
        for start in range(0, len(embeddings), chunk_size):
            subvectors = self.settings.cut(embeddings[start : start + chunk_size])
            yield subvectors, *find_nearest_rows(subvectors, self.books[dim])


def _init_codebooks(vectors: DataFrame, settings: QuantizerSettings) -> Codebooks:
    with_dims = vectors.selectExpr("*", "size(embedding) AS length")
    seeds = materialize(
        top_n_per_group(
            with_dims, settings.entries, "vec_id NULLS LAST, embedding", ["length"]
        ),
        "seeds",
    )
    num_values = (
        aggregate_by(seeds, [], cells=f"coalesce(sum(length + {settings.parts}), 0)")
        .first()
        .cells
    )
    if num_values > settings.max_codebook_values:
        raise ValueError(
            f"Codebooks for all lengths of these vectors need max_codebook_values of {num_values}."
        )
    seeds_by_dim = _group_by_dimension(seeds.toArrow().sort_by("number"))
    return Codebooks(
        settings, {dim: settings.cut(group["embedding"]) for dim, group in seeds_by_dim}
    )


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    fetch_codebooks, books = (
        broadcast_model(vectors.sparkSession, codebooks),
        codebooks.books,
    )
    offsets = dict(
        zip(books, np.cumsum([0, *(book.size for book in books.values())]).tolist())
    )

    def assign_to_centroids(batch: pa.RecordBatch) -> Memberships:
        current = fetch_codebooks()
        for dim, group in _group_by_dimension(batch):
            num_subvectors, num_centroids, subdim = current.books[dim].shape
            for subvectors, nearest, _ in current.assign(group["embedding"], dim):
                centroid_indices = (
                    num_centroids * np.arange(num_subvectors)[:, None] + nearest
                )
                yield offsets[dim] + subdim * centroid_indices[..., None] + np.arange(
                    subdim
                ), subvectors

    new_centroids = compute_floor_means(
        vectors.select("embedding"),
        np.concatenate([book.ravel() for book in books.values()]),
        assign_to_centroids,
    )
    books = {
        dim: new_centroids[offsets[dim] :][: book.size].reshape(book.shape)
        for dim, book in books.items()
    }
    return replace(codebooks, books=books)


def train_codebooks(
    vectors: DataFrame, settings: QuantizerSettings = QuantizerSettings()
) -> Codebooks:
    """Train codebooks on all rows of ``vec_id`` and ``embedding``, separately for each vector dimension.

    Centroids are initialised from the ``entries`` vectors with the smallest ids, or from all if there are fewer. Null
    ids sort last, ties are broken by embedding, and duplicate rows count each time. Each iteration sets a centroid to
    the floored mean of its assigned subvectors, or leaves it unchanged if it has none. Rows that
    :func:`encode_vectors` cannot encode are excluded from training.
    """
    valid_vectors = filter_finite_vectors(vectors, settings.scale).where(
        "embedding IS NOT NULL"
    )
    codebooks = _init_codebooks(valid_vectors, settings)
    for _ in range(settings.rounds if codebooks.books else 0):
        codebooks = _update_codebooks(valid_vectors, codebooks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, label_column: str | None = None
) -> DataFrame:
    """Return each row's ``vec_id``, ``code`` (one byte per subvector), squared ``error`` and ``codebooks_sha256``.

    Ties between centroids are broken by the lower index. Rows whose vector is null, or has a null or non-finite
    component, are dropped. The outputs are null if the vector's dimension has no codebooks or its distances could
    overflow 64 bits; an ``error`` that overflows is also null. Duplicate rows and null ids pass through, and empty
    input gives empty output. ``label_column`` is passed through as ``label``; other columns are ignored.
    """
    require_columns(vectors, filter(None, [label_column]), "vectors")
    passthrough_exprs = (
        [f"{quote_identifier(label_column)} AS label"] if label_column else []
    )
    finite_vectors = filter_finite_vectors(
        vectors, codebooks.settings.scale, *passthrough_exprs
    )
    fetch_codebooks = broadcast_model(vectors.sparkSession, codebooks)
    digests = {dim: codebooks.sha256(dim) for dim in codebooks.books}

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = fetch_codebooks()
        for dim, group in (
            dim_group for batch in batches for dim_group in _group_by_dimension(batch)
        ):
            codes = pa.nulls(len(group), pa.binary())
            errors = pa.nulls(len(group), pa.int64())
            if dim in digests:
                _, *assignments = zip(*fitted.assign(group["embedding"], dim))
                nearest, distances = (
                    np.concatenate(chunks, axis=1) for chunks in assignments
                )
                codes = pa.array(
                    map(np.ndarray.tobytes, nearest.T.astype(np.uint8)), pa.binary()
                )
                errors = pa.array(
                    distances.sum(axis=0),
                    mask=(distances.cumsum(axis=0) < 0).any(axis=0),
                )
            encoded = (
                group.drop_columns("embedding")
                .append_column("code", codes)
                .append_column("error", errors)
            )
            yield encoded.append_column(
                "codebooks_sha256",
                pa.repeat(pa.scalar(digests.get(dim), "string"), len(group)),
            )

    schema = f"{finite_vectors.drop('embedding').schema.toDDL()}, code binary, error bigint, codebooks_sha256 string"
    return finite_vectors.mapInArrow(encode_partition, schema)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` per label, or null on 64-bit overflow. Null labels form one group."""
    codes = materialize(codes, "vector-codes")
    totals = aggregate_by(
        codes, ["label"], label_error="try_sum(error)", key_rows="count(*)"
    )
    return skew_aware_join(codes, totals, "label", spread_by="vec_id")


_ASSIGN_CODES_SQL = """
assigned_{n} AS (
    SELECT vec_id, part, piece, entry, list_sum([(piece[i] - centre[i]) * (piece[i] - centre[i])
                                                FOR i IN range(1, len(piece) + 1)]) AS distance
    FROM parts JOIN books_{n} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), books_{next} AS (
    SELECT part, entry, coalesce(mean, centre) AS centre FROM books_{n} LEFT JOIN (
        SELECT part, entry, list((total - (total % n + n) % n) // n ORDER BY i)::BIGINT[] AS mean
        FROM (SELECT part, entry, i, sum(x) AS total, count(*) AS n
              FROM assigned_{n}, unnest(piece) WITH ORDINALITY AS cells(x, i) GROUP BY ALL)
        GROUP BY ALL
    ) USING (part, entry)
)"""

# Brute-force reference implementation in DuckDB SQL. Assumes the default settings and a single vector dimension.
VECTOR_CODES_SQL = f"""
WITH kept AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point, len(embedding) // 16 AS width
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), parts AS (
    SELECT vec_id, part, point[part * width + 1 : (part + 1) * width] AS piece FROM kept, range(16) AS parts(part)
), books_0 AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, piece AS centre
    FROM parts QUALIFY entry < 64
), {", ".join(_ASSIGN_CODES_SQL.format(n=n, next=n + 1) for n in range(3))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM books_2)
           AS codebooks_sha256
FROM assigned_2 JOIN kept USING (vec_id)
GROUP BY vec_id, label
"""
