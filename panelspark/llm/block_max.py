"""Exact top-k search over sparse vectors with a block-max inverted index, based on Ding and Suel (2011)."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelspark.llm.arrays import (
    concat_ranges,
    lengths_to_offsets,
    ranks_in_runs,
    find_run_starts,
)

# Scores are rounded to this precision so that floating-point summation order never breaks a tie.
_SCORE_DECIMALS = 12
_ROUNDING_TOLERANCE = 10.0**-_SCORE_DECIMALS

# Approximate cost of accumulating one posting for one query, in multiply-adds of a dense matrix product.
_POSTING_COST = 400

# Terms that occur in no more than this fraction of the queries are never scored by dense matrix multiplication.
_COMMON_TERM_FRACTION = 0.02

# Postings are accumulated in chunks of about this size so that they stay in the CPU cache.
_POSTINGS_PER_STEP = 1 << 14

_MAX_TOPICS = 16
_MAX_TOPIC_CELLS = 4_000_000


class Postings(NamedTuple):
    """Sparse vectors in coordinate (COO) format: parallel arrays of vector IDs, term IDs and positive values."""

    vectors: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, indexer: np.ndarray) -> "Postings":
        return Postings(*(column[indexer] for column in self))


def _assign_topics(postings: Postings, vector_count: int, count: int) -> np.ndarray:
    """Cluster vectors with approximate k-means on the most frequent terms, which separates languages and genres."""
    top_terms = np.argsort(-np.bincount(postings.terms))[
        : min(256, 1 + _MAX_TOPIC_CELLS // vector_count)
    ]
    subset = postings.take(np.isin(postings.terms, top_terms))
    points = np.zeros((vector_count, len(top_terms)), np.float32)
    points[subset.vectors, np.sort(top_terms).searchsorted(subset.terms)] = (
        subset.values
    )
    centroids = points[np.linspace(0, vector_count - 1, count, dtype=int)]
    for _ in range(5):
        topics = (
            points @ centroids.T / np.linalg.norm(centroids, axis=1).clip(1e-9)
        ).argmax(axis=1)
        centroids = np.array(
            [points[topics == topic].sum(axis=0) for topic in range(count)]
        )
    return topics


class _TopK:
    """The running top-k ``vectors`` and ``scores`` for each query. Unfilled entries have a score of zero."""

    def __init__(self, query_count: int, count: int):
        self.vectors = np.full((query_count, count), -1)
        self.scores = np.zeros((query_count, count))

    def floors(self) -> np.ndarray:
        return np.maximum(self.scores[:, -1] - _ROUNDING_TOLERANCE, _ROUNDING_TOLERANCE)

    def offer(
        self, query_ids: np.ndarray, vector_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        thresholds = self.floors()[query_ids]
        if len(vector_ids) > k and (not_full := self.scores[query_ids, -1] == 0).any():
            thresholds[not_full] = np.maximum(
                np.partition(scores[not_full], -k)[:, -k] - _ROUNDING_TOLERANCE,
                _ROUNDING_TOLERANCE,
            )
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        updated_ids = query_ids[np.unique(rows)]
        merged_queries = np.append(updated_ids.repeat(k), query_ids[rows])
        merged_vectors = np.append(self.vectors[updated_ids], vector_ids[columns])
        merged_scores = np.append(
            self.scores[updated_ids], scores[rows, columns].round(_SCORE_DECIMALS)
        )
        order = np.lexsort([merged_vectors, -merged_scores, merged_queries])
        top_idx = order[ranks_in_runs(merged_queries[order]) < k].reshape(-1, k)
        self.vectors[updated_ids], self.scores[updated_ids] = (
            merged_vectors[top_idx],
            merged_scores[top_idx],
        )


class _QueryBatch:
    """A batch of queries indexed by distinct ``terms``. ``rows`` maps frequent terms into the dense ``common`` matrix."""

    def __init__(self, queries: Postings, count: int):
        self.queries = queries
        self._offsets = np.append(find_run_starts(queries.terms), len(queries.terms))
        self.terms = queries.terms[self._offsets[:-1]]
        is_common = np.diff(self._offsets) > _COMMON_TERM_FRACTION * count
        self.rows = np.where(is_common, is_common.cumsum() - 1, -1)
        self.common = np.zeros((is_common.sum(), count))
        postings, rows = self.postings_of(np.flatnonzero(is_common))
        self.common[rows, queries.vectors[postings]] = queries.values[postings]
        self.is_used = self.common > 0

    def postings_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting indices for the given terms and, for each posting, its term's position in ``terms``."""
        starts = self._offsets[terms]
        ends = self._offsets[terms + 1]
        return concat_ranges(starts, ends), np.arange(len(terms)).repeat(ends - starts)

    def dot(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each query's dot product with a single sparse vector."""
        rows, (common_count, query_count) = self.rows[terms], self.common.shape
        postings, term_idx = self.postings_of(terms[rows < 0])
        products = self.queries.values[postings] * values[rows < 0][term_idx]
        dense_scores = (
            np.bincount(rows[rows >= 0], values[rows >= 0], common_count) @ self.common
        )
        return dense_scores + np.bincount(
            self.queries.vectors[postings], products, query_count
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index that groups similar vectors into ``blocks``.

    Each posting list is split into one run per block, and each run stores its maximum weight. ``term_runs`` holds the
    offsets of each term's runs, and ``run_postings`` the offsets of each run's postings. A posting consists of a
    vector's position within its block (``slots``) and its weight (``weights``).
    """

    blocks: list[np.ndarray]
    term_runs: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    run_postings: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, postings: Postings, term_count: int, block_size: int = 1024
    ) -> "BlockMaxIndex":
        """Build an index over all postings, with at most ``block_size`` vectors per block."""
        vector_count = int(postings.vectors.max(initial=0)) + 1
        topics = _assign_topics(
            postings, vector_count, min(1 + vector_count // block_size, _MAX_TOPICS)
        )
        vector_ids = np.argsort(topics, kind="stable")
        slots = np.empty(vector_count, np.uint16)
        block_ids = np.empty(vector_count, np.uint16)
        slots[vector_ids] = ranks_in_runs(topics[vector_ids]) % block_size
        block_ids[vector_ids] = np.cumsum(slots[vector_ids] == 0) - 1

        postings = postings.take(
            np.lexsort([block_ids[postings.vectors], postings.terms])
        )
        posting_blocks = block_ids[postings.vectors]
        starts = find_run_starts(postings.terms, posting_blocks)
        return cls(
            np.split(vector_ids, find_run_starts(block_ids[vector_ids])[1:]),
            lengths_to_offsets(
                np.bincount(postings.terms[starts], minlength=term_count)
            ).astype(np.int32),
            posting_blocks[starts],
            np.nextafter(
                np.maximum.reduceat(postings.values, starts).astype(np.float32), np.inf
            ),
            np.append(starts, len(posting_blocks)).astype(np.int32),
            slots[postings.vectors],
            postings.values,
        )

    def search(
        self, queries: Postings, query_count: int, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the ``count`` vectors with the largest positive dot products for each query.

        The run maxima give an upper bound on the scores in each block. Each query first scores the block with the
        highest bound, then prunes blocks whose bound is below its current top-k threshold. Ties go to the lowest vector
        ID, and missing results are padded with ID -1 and score zero. ``queries`` must be sorted by term.
        """
        batch = _QueryBatch(queries, query_count)
        starts = self.term_runs[batch.terms]
        ends = self.term_runs[batch.terms + 1]
        runs = concat_ranges(starts, ends)
        terms = np.arange(len(starts)).repeat(ends - starts)
        blocks = self.run_blocks[runs]
        order = np.argsort(blocks, kind="stable")
        offsets = lengths_to_offsets(np.bincount(blocks, minlength=len(self.blocks)))
        block_matches = [
            (terms[order[start:end]], runs[order[start:end]])
            for start, end in pairwise(offsets)
        ]
        upper_bounds = [
            batch.dot(terms, self.run_maxima[runs]) for terms, runs in block_matches
        ]

        top_k = _TopK(query_count, count)
        best_blocks = np.argmax(upper_bounds, axis=0)
        for is_first_pass in (True, False):
            for block, (vector_ids, matches, bound) in enumerate(
                zip(self.blocks, block_matches, upper_bounds)
            ):
                is_active = ((best_blocks == block) == is_first_pass) & (
                    bound >= top_k.floors()
                )
                if is_active.any():
                    top_k.offer(
                        np.flatnonzero(is_active),
                        vector_ids,
                        self._score(batch, is_active, *matches, len(vector_ids)),
                    )
        return top_k.vectors, top_k.scores

    def _score(
        self,
        batch: _QueryBatch,
        is_active: np.ndarray,
        terms: np.ndarray,
        runs: np.ndarray,
        block_size: int,
    ) -> np.ndarray:
        """Score the active queries against all vectors in a block, given its ``runs`` for the matching ``terms``.

        Long runs shared by many queries use one dense matrix product; the rest are accumulated posting by posting.
        """
        starts = self.run_postings[runs]
        ends = self.run_postings[runs + 1]
        query_ids = np.flatnonzero(is_active)
        sizes, rows = ends - starts, batch.rows[terms]
        query_counts = np.append(
            np.count_nonzero(batch.is_used & is_active, axis=1), 0
        )[rows]
        is_dense = (query_counts - 1) * sizes * _POSTING_COST > (
            len(query_ids) + _POSTING_COST // 10
        ) * block_size

        dense_weights = np.zeros((is_dense.sum(), block_size))
        postings = concat_ranges(starts[is_dense], ends[is_dense])
        flat_idx = (
            np.arange(0, dense_weights.size, block_size).repeat(sizes[is_dense])
            + self.slots[postings]
        )
        dense_weights.put(flat_idx, self.weights[postings])
        scores = batch.common[rows[is_dense]].take(query_ids, axis=1).T @ dense_weights

        query_postings, run_idx = batch.postings_of(
            terms[sparse_idx := np.flatnonzero(~is_dense)]
        )
        active_idx = np.flatnonzero(is_active[batch.queries.vectors[query_postings]])
        query_postings = query_postings[active_idx]
        run_idx = sparse_idx[run_idx[active_idx]]
        row_starts = block_size * (is_active.cumsum() - 1)
        for start, end in pairwise(
            [
                *find_run_starts(sizes[run_idx].cumsum() // _POSTINGS_PER_STEP),
                len(query_postings),
            ]
        ):
            run_chunk = run_idx[start:end]
            query_chunk = query_postings[start:end]
            postings = concat_ranges(starts[run_chunk], ends[run_chunk])
            flat_idx = (
                row_starts[batch.queries.vectors[query_chunk]].repeat(sizes[run_chunk])
                + self.slots[postings]
            )
            np.add.at(
                scores.ravel(),
                flat_idx,
                batch.queries.values[query_chunk].repeat(sizes[run_chunk])
                * self.weights[postings],
            )
        return scores
