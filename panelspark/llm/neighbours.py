"""Approximate nearest neighbour search by Euclidean distance: a forest generates candidates, which are ranked exactly.

A shared *routing tree*, fitted on a sample, partitions the vectors into *cells* small enough for one task. Each vector
is therefore shuffled and stored once, regardless of the number of trees. Each cell fits its own forest on all of its
vectors and stores only row indices in the leaves. A query is routed to its closest cells. Within a cell, a single
priority queue traverses all trees, and each vector in the visited leaves is compared with the query once.

The number of cells and leaves to probe depends on the data, so it is tuned: a sample of the queries is answered by
brute force, and the search uses the smallest budget that reaches the target recall on that sample.
"""

import io
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import (
    broadcast_if_small,
    create_empty_df,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.tiles import as_matrix
from panelspark.llm.arrays import concat_ranges, lengths_to_offsets, find_run_starts
from panelspark.llm.documents import materialize_with_join_hint
from panelspark.llm.projection_forest import ProjectionForest
from panelspark.llm.sampling import hash_sample
from panelspark.llm.shipping import broadcast_model
from panelspark.sources.scratch import materialize

_LOG = logging.getLogger(__name__)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_SAMPLE_VALUES = 8_000_000
_MAX_CELL_VALUES = 2_000_000
_VALUES_PER_STEP = 1_000_000


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    The routing tree is fitted on at most ``fit_rows`` vectors, and recall is measured on ``recall_queries`` queries.
    The training sample is capped at eight million values, and a cell at two million values or ``cell_rows`` vectors.
    An oversized cell is hash-partitioned into parts, and its queries probe all of them. If a vector has more than
    ``max_copies`` duplicates, only those that can appear in a result are indexed.
    """

    neighbours: int = 10
    trees: int = 16
    leaf_rows: int = 64
    target_recall: float = 0.97
    fit_rows: int = 131_072
    recall_queries: int = 200
    cell_rows: int = 32_768
    max_copies: int = 1000
    seed: int = 42


@dataclass(frozen=True)
class SearchReport:
    """Search metrics for one embedding dimension: index size, average work per query and measured recall."""

    rows: int
    cells: int
    visited_cells: int
    leaves: int
    visited_leaves: float
    compared_rows: float
    measured_recall: float


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, with ``reports`` keyed by each embedding dimension that was searched."""

    neighbours: DataFrame
    reports: dict[int, SearchReport]


@dataclass(frozen=True)
class _Cell:
    """An index partition: vectors sorted by id, their ``forest``, and each vector's leaf per tree in ``leaves``."""

    ids: np.ndarray
    vectors: np.ndarray
    leaves: np.ndarray
    forest: ProjectionForest

    @classmethod
    def grow(cls, table: pa.Table, settings: SearchSettings) -> "_Cell":
        ids = table["vec_id"].to_numpy()
        vectors = as_matrix(table["embedding"])
        order = np.lexsort([table["content"].to_numpy(), ids])
        order = order[find_run_starts(ids[order], table["content"].to_numpy()[order])]
        depth = round(
            math.log2(
                max(len(order) / max(settings.leaf_rows, 2 * settings.neighbours), 1)
            )
        )
        forest = ProjectionForest.fit(
            points := vectors[order].astype(np.float64),
            settings.trees,
            depth,
            settings.seed + 1,
        )
        return cls(ids[order], vectors[order], forest.leaves_of(points), forest)

    def to_bytes(self) -> bytes:
        leaves = self.leaves.astype(np.min_scalar_type(self.forest.leaf_count))
        normals = self.forest.normals
        np.savez(
            stream := io.BytesIO(),
            self.ids,
            self.vectors,
            leaves,
            np.float16(normals),
            self.forest.thresholds,
        )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> "_Cell":
        ids, vectors, leaves, normals, thresholds = np.load(
            io.BytesIO(payload)
        ).values()
        return cls(
            ids,
            vectors.astype(np.float64),
            leaves,
            ProjectionForest(normals.astype(np.float64), thresholds),
        )

    @cached_property
    def _norms(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.vectors, self.vectors)

    @cached_property
    def _rows_by_leaf(self) -> tuple[np.ndarray, np.ndarray]:
        leaf_sizes = np.bincount(self.leaves.ravel(), minlength=self.forest.leaf_count)
        return np.argsort(self.leaves, axis=None, kind="stable") // self.leaves.shape[
            1
        ], lengths_to_offsets(leaf_sizes)

    def candidates(self, query: np.ndarray, max_leaves: int) -> np.ndarray:
        """Return the distinct row indices in the first ``max_leaves`` leaves of the query's priority queue."""
        (row_indices, offsets), is_candidate = self._rows_by_leaf, np.zeros(
            len(self.ids), bool
        )
        visited_leaves = np.fromiter(
            islice(self.forest.nearest_leaves(query), max_leaves), int
        )
        is_candidate[
            row_indices[
                concat_ranges(offsets[visited_leaves], offsets[visited_leaves + 1])
            ]
        ] = True
        return np.flatnonzero(is_candidate)

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        indices: np.ndarray,
        dot_products: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest rows among ``indices`` and their exact distances, excluding the query's own id.

        The rows' ``dot_products`` with the query prefilter the candidates, with a tolerance for rounding error. Exact
        distances are then computed from the vector differences.
        """
        approx_scores = np.where(
            self.ids[indices] == query_id,
            np.inf,
            self._norms[indices] - 2 * dot_products,
        )
        if len(indices) > k:
            cutoff = np.partition(approx_scores, k - 1)[k - 1] + 1e-12 * (
                query @ query + self._norms[indices].max()
            )
            indices = indices[approx_scores <= cutoff]
        indices = indices[self.ids[indices] != query_id]
        scores = np.linalg.norm(self.vectors[indices] - query, axis=1)
        top_k = np.argsort(scores, kind="stable")[:k]
        return indices[top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame, input_name: str) -> DataFrame:
    require_columns(vectors, ["vec_id", "embedding"], input_name)
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    projected = vectors.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding")
    return projected.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _points(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return as_matrix(embeddings).astype(np.float64)


def _drop_excess_duplicates(vectors: DataFrame, settings: SearchSettings) -> DataFrame:
    """Add a ``content`` hash column and drop the excess copies of heavily duplicated vectors.

    Ties are broken by the smaller id, so only the lowest few ids of a duplicate group can appear in a result.
    """
    hashed = with_columns(vectors, content="xxhash64(embedding)")
    hot_keys = aggregate_by(hashed, ["content"], copies="count(*)").where(
        f"copies > {settings.max_copies}"
    )
    if (hot_keys := materialize_with_join_hint(hot_keys, "crowded-vectors")).isEmpty():
        return hashed
    # The row_number limit is applied within each task before the shuffle.
    duplicates = (
        hashed.join(hot_keys, "content", "left_semi")
        .select("content", "vec_id")
        .distinct()
    )
    ranked = with_columns(
        duplicates, copy="row_number() OVER (PARTITION BY content ORDER BY vec_id)"
    )
    id_cutoffs = aggregate_by(
        ranked.where(f"copy <= {settings.neighbours + 1}"),
        ["content"],
        last_id="max(vec_id)",
    )
    joined = hashed.join(
        materialize_with_join_hint(id_cutoffs, "needed-copies"), "content", "left"
    )
    return joined.where("last_id IS NULL OR vec_id <= last_id").select(hashed.columns)


def _assign_blocks(
    df: DataFrame, cell_count: int, block_rows: int, block_column: str
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each cell into blocks of about ``block_rows`` rows.

    Return ``df`` with the block number in ``block_column``, and the ``rows`` and ``blocks`` counts per cell.
    """
    sizes = materialize(
        aggregate_by(
            df, ["cell"], rows="count(*)", blocks=f"ceil(count(*) / {block_rows})"
        ),
        "cells",
    )
    joined = df.join(broadcast_if_small(sizes.drop("rows"), 2 * cell_count), "cell")
    return (
        with_columns(joined, **{block_column: "pmod(xxhash64(vec_id), blocks)"}).drop(
            "blocks"
        ),
        sizes,
    )


def _build_index(
    vectors: DataFrame,
    routing_tree: ProjectionForest,
    cell_rows: int,
    settings: SearchSettings,
) -> DataFrame:
    """Materialize the index as one row per part of a ``cell``, with a serialized :class:`_Cell` in ``content``."""
    get_routing_tree = broadcast_model(vectors.sparkSession, routing_tree)

    def route_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "cell", get_routing_tree().leaves_of(_points(batch["embedding"]))[:, 0]
            )

    def build_cell(table: pa.Table) -> pa.Table:
        cell = _Cell.grow(table, settings)
        sizes = {"rows": [len(cell.ids)], "leaves": [cell.forest.leaf_count]}
        return pa.table(
            {"cell": table["cell"][:1], **sizes, "content": [cell.to_bytes()]}
        )

    routed = vectors.mapInArrow(route_vectors, f"{vectors.schema.toDDL()}, cell int")
    parts, _ = _assign_blocks(routed, routing_tree.leaf_count, cell_rows, "part")
    grouped = parts.repartition(2 * routing_tree.leaf_count, "cell", "part").groupBy(
        "cell", "part"
    )
    return materialize(
        grouped.applyInArrow(
            build_cell, "cell int, rows bigint, leaves bigint, content binary"
        ),
        "forests",
    )


def _deserialize_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_Cell, dict[str, pa.Scalar]]]:
    for batch in batches:
        for row in (
            dict(zip(batch.column_names, values)) for values in zip(*batch.columns)
        ):
            yield _Cell.from_bytes(row["content"].as_py()), row


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = with_columns(
        candidates,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)",
    )
    return ranked.where(f"rank <= {k}")


def _find_exact_neighbours(
    index: DataFrame, query_sample: pa.Table, k: int
) -> pa.Table:
    """Find the exact ``k`` nearest neighbours of the sampled queries by brute force.

    Each result has the neighbour's ``cell`` and the earliest queue ``position`` of a leaf that contains it. Here
    ``query_id`` is the query's row index in the sample.
    """
    query_ids = query_sample["vec_id"].to_numpy()
    queries = _points(query_sample["embedding"])

    def search_exhaustively(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell, row in _deserialize_cells(batches):
            all_indices = np.arange(len(cell.ids))
            results = []
            num_steps = 1 + len(queries) * len(all_indices) // _VALUES_PER_STEP
            for query_indices in np.array_split(np.arange(len(queries)), num_steps):
                dot_products = queries[query_indices] @ cell.vectors.T
                leaf_ranks = cell.forest.queue_positions(queries[query_indices])
                for i, query_products, query_ranks in zip(
                    query_indices, dot_products, leaf_ranks
                ):
                    indices, scores = cell.nearest(
                        query_ids[i], queries[i], all_indices, query_products, k
                    )
                    results.append(
                        (
                            np.full(len(indices), i),
                            indices,
                            scores,
                            query_ranks[cell.leaves[indices]].min(axis=1),
                        )
                    )
            query_indices, indices, scores, positions = map(
                np.concatenate, zip(*results)
            )
            columns = [
                query_indices,
                cell.ids[indices],
                scores,
                positions,
                pa.repeat(row["cell"], len(indices)),
            ]
            yield pa.record_batch(
                columns, ["query_id", "vec_id", "score", "position", "cell"]
            )

    return _rank_top_k(
        index.mapInArrow(
            search_exhaustively, f"{_CANDIDATE_SCHEMA}, position bigint, cell int"
        ),
        k,
    ).toArrow()


def _tune_leaf_budgets(
    routing_tree: ProjectionForest,
    query_sample: pa.Table,
    ground_truth: pa.Table,
    settings: SearchSettings,
) -> tuple[np.ndarray, float]:
    """Return the number of leaves to visit in each probed cell, in probe order, and the recall on the sample.

    The n-th cell gets 1/n of the first cell's budget, but at least one leaf per tree.
    """
    if not len(ground_truth):
        return np.array([settings.trees]), 1.0
    cell_ranks = routing_tree.queue_positions(_points(query_sample["embedding"]))[
        ground_truth["query_id"], ground_truth["cell"]
    ]
    positions = ground_truth["position"].to_numpy()
    plans = []
    for num_cells in np.unique(cell_ranks):
        min_budgets = np.where(
            cell_ranks <= num_cells,
            np.where(positions > settings.trees, positions * cell_ranks, 0),
            np.inf,
        )
        if (
            base_budget := np.sort(min_budgets)[
                math.ceil(settings.target_recall * len(min_budgets)) - 1
            ]
        ) < np.inf:
            budgets = np.maximum(
                int(base_budget) // np.arange(1, num_cells + 1), settings.trees
            )
            plans.append((budgets, float(np.mean(min_budgets <= base_budget))))
    return min(plans, key=lambda plan: plan[0].sum())


def _join_queries_to_cells(
    index: DataFrame,
    queries: DataFrame,
    routing_tree: ProjectionForest,
    budgets: np.ndarray,
    block_rows: int,
) -> DataFrame:
    """Join each cell to the queries that probe it, collected in ``visitors``.

    To limit skew, the queries are split into blocks and a hot cell is replicated once per block.
    """
    get_routing_tree = broadcast_model(queries.sparkSession, routing_tree)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            queues = map(get_routing_tree().nearest_leaves, _points(batch["embedding"]))
            cells = [list(islice(queue, len(budgets))) for queue in queues]
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    routed = materialize(
        queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cells array<int>"
        ),
        "routed-queries",
    )
    probes = routed.selectExpr(
        "vec_id", "embedding", "posexplode(cells) AS (choice, cell)"
    )
    probes, sizes = _assign_blocks(probes, routing_tree.leaf_count, block_rows, "block")
    query_blocks = aggregate_by(
        probes,
        ["cell", "block"],
        visitors="collect_list(struct(vec_id, embedding, choice))",
    )
    num_values = routed.count() * len(budgets) * (routing_tree.normals.shape[-1] + 2)
    replicas = index.join(
        broadcast_if_small(sizes.drop("rows"), 2 * routing_tree.leaf_count), "cell"
    )
    replicas = with_columns(replicas, block="explode(sequence(0, blocks - 1))")
    return replicas.join(
        broadcast_if_small(query_blocks, num_values), ["cell", "block"]
    ).select("content", "visitors")


def _search_for_dimension(
    vectors: DataFrame,
    queries: DataFrame,
    num_vectors: int,
    dimension: int,
    settings: SearchSettings,
) -> tuple[DataFrame, SearchReport]:
    k = settings.neighbours
    cell_rows = min(settings.cell_rows, 1 + _MAX_CELL_VALUES // dimension)
    vectors = _drop_excess_duplicates(vectors, settings)
    # Size cells to at most two thirds of capacity so that few overflow. 100 samples per cell give good split planes.
    depth = math.ceil(math.log2(max(1.5 * num_vectors / cell_rows, 1)))
    sample_size = min(
        settings.fit_rows,
        1 + _MAX_SAMPLE_VALUES // dimension,
        max(100 << depth, 4096) if depth else 1,
    )
    points = _points(hash_sample(vectors, sample_size, "vec_id").toArrow()["embedding"])
    routing_tree = ProjectionForest.fit(
        points, 1, min(depth, int(math.log2(max(len(points) / 4, 1)))), settings.seed
    )
    index = _build_index(vectors, routing_tree, cell_rows, settings)

    query_sample = hash_sample(queries, settings.recall_queries, "vec_id").toArrow()
    budgets, recall = _tune_leaf_budgets(
        routing_tree,
        query_sample,
        _find_exact_neighbours(index, query_sample, k),
        settings,
    )
    visited_leaves, compared_rows = (
        vectors.sparkSession.sparkContext.accumulator(0) for _ in range(2)
    )

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, row in _deserialize_cells(batches):
            (query_ids, embeddings, probe_ranks), results = (
                row["visitors"].values.flatten(),
                [],
            )
            for query_id, query, probe_rank in zip(
                query_ids.to_pylist(), _points(embeddings), probe_ranks.to_pylist()
            ):
                indices = cell.candidates(query, budgets[probe_rank])
                indices = indices if len(indices) > k else np.arange(len(cell.ids))
                results.append(
                    cell.nearest(
                        query_id,
                        query,
                        indices,
                        cell.vectors.take(indices, axis=0) @ query,
                        k,
                    )
                )
                visited_leaves.add(
                    min(int(budgets[probe_rank]), cell.forest.leaf_count)
                )
                compared_rows.add(len(indices))
            result_query_ids = query_ids.to_numpy().repeat(
                [len(indices) for indices, _ in results]
            )
            indices, scores = map(np.concatenate, zip(*results))
            yield pa.record_batch(
                {
                    "query_id": result_query_ids,
                    "vec_id": cell.ids[indices],
                    "score": scores,
                }
            )

    candidates = _join_queries_to_cells(
        index, queries, routing_tree, budgets, cell_rows
    ).mapInArrow(search_cells, _CANDIDATE_SCHEMA)
    deduplicated = aggregate_by(
        candidates.repartition("query_id"), ["query_id", "vec_id"], score="min(score)"
    )
    neighbours = materialize(
        _rank_top_k(deduplicated, k).select("query_id", "rank", "vec_id", "score"),
        "neighbours",
    )
    num_indexed, num_leaves = aggregate_by(
        index, [], rows="sum(rows)", leaves="sum(leaves)"
    ).first()
    averages = np.array([visited_leaves.value, compared_rows.value]) / queries.count()
    return neighbours, SearchReport(
        num_indexed,
        routing_tree.leaf_count,
        len(budgets),
        num_leaves,
        *averages.tolist(),
        recall,
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> SearchResult:
    """Find the approximate nearest neighbours of each query in ``vectors``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The neighbours have ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. A query is matched only against vectors of the
    same dimension, and never against its own id. Ties are broken by the smaller id.

    Rows are dropped if the id is null, or if the embedding is null, all zeros, or contains a null or non-finite value.
    Duplicate rows count once, and the minimum distance is used for ids with several vectors. The result is empty if
    there are no valid vectors or queries.
    """
    vectors, queries = _filter_valid_vectors(vectors, "vectors"), _filter_valid_vectors(
        queries, "queries"
    )
    vector_dims, query_dims = (
        df.selectExpr("size(embedding) AS length") for df in (vectors, queries)
    )
    results = [create_empty_df(vectors.sparkSession, _RESULT_SCHEMA)]
    reports = {}
    for dimension, num_vectors in (
        aggregate_by(vector_dims, ["length"], rows="count(*)")
        .join(query_dims.distinct(), "length")
        .collect()
    ):
        filtered_inputs = (
            df.where(f"size(embedding) = {dimension}") for df in (vectors, queries)
        )
        neighbours, reports[dimension] = _search_for_dimension(
            *filtered_inputs, num_vectors, dimension, settings
        )
        _LOG.info(
            "Searched the vectors of length %d: %s.", dimension, reports[dimension]
        )
        results.append(neighbours)
    return SearchResult(reduce(DataFrame.union, results), reports)
