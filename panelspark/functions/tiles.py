"""Per-task kernel that correlates two blocks of assets tile by tile, keeping only the results a screen needs."""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelspark.functions.cones import LOOSE, Cones, is_regular, unit_rows

PAIR_SCHEMA = "asset_a string, asset_b string, return_count bigint, correlation double, score double"
LINK_SCHEMA = "asset string, root string, link_count bigint"

TILE_ASSETS = 1024

# Pairs are ranked by correlation rounded to this many decimals, so that floating-point error does not break ties.
SCORE_DECIMALS = 9

# Below this ratio of variance to mean square, the one-pass formula loses precision to cancellation, so the pair is
# recomputed from centred values.
_CONDITIONING_THRESHOLD = 1e-4
_RECOMPUTE_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 10.0**-SCORE_DECIMALS
_PAIR_FIELDS = "first,second,return_count,correlation,score"


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_return_matrix(
    vectors: pa.Array | pa.ChunkedArray, num_days: int = 1
) -> np.ndarray:
    """Convert return vectors of length ``num_days`` to a matrix, dropping the first day, which has no returns."""
    return as_matrix(vectors)[:, 1:] if len(vectors) else np.empty((0, num_days - 1))


def _centred_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlate each row of ``x`` with the corresponding row of ``y``, using mean-centred values."""
    either_missing = np.isnan(x) | np.isnan(y)
    x, y = (np.where(either_missing, np.nan, matrix) for matrix in (x, y))
    x, y = (matrix - np.nanmin(matrix, axis=1, keepdims=True) for matrix in (x, y))
    x, y = (matrix - np.nanmean(matrix, axis=1, keepdims=True) for matrix in (x, y))
    return np.nansum(x * y, axis=1) / np.sqrt(
        np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1)
    )


def _masked_row_sums(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Sum each row of ``values`` over the columns selected by each row of ``mask``.

    Most missing values are at the start of a series, where a reverse cumulative sum suffices. Only mask rows with
    later gaps need a matrix product.
    """
    valid_counts = mask.sum(axis=1)
    sums = np.pad(values[:, ::-1].cumsum(axis=1), ((0, 0), (1, 0))).take(
        valid_counts, axis=1
    )
    has_gaps = (mask[:, :-1] > mask[:, 1:]).any(axis=1)
    sums[:, has_gaps] = values @ mask[has_gaps].T.astype(float)
    return sums


def pairwise_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation for every pair of rows from ``left`` and ``right``.

    Each pair uses only the columns where neither row is NaN. The correlation is NaN if there are fewer than two such
    columns or either row is constant over them.
    """
    mask_x, mask_y = ~np.isnan(left), ~np.isnan(right)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    counts = _masked_row_sums(mask_x.astype(float), mask_y)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        sum_x = _masked_row_sums(x, mask_y)
        sum_y = _masked_row_sums(y, mask_x).T
        sum_sq_x = _masked_row_sums(x * x, mask_y)
        sum_sq_y = _masked_row_sums(y * y, mask_x).T
        sxx = sum_sq_x - sum_x**2 / counts
        syy = sum_sq_y - sum_y**2 / counts
        correlations = (x @ y.T - sum_x * sum_y / counts) / np.sqrt(sxx * syy)
        is_defined = (counts >= 2) & (sum_sq_x > 0) & (sum_sq_y > 0)
        is_ill_conditioned = (sxx < _CONDITIONING_THRESHOLD * sum_sq_x) | (
            syy < _CONDITIONING_THRESHOLD * sum_sq_y
        )
        recompute_indices = np.argwhere(is_defined & is_ill_conditioned)
        for start in range(0, len(recompute_indices), _RECOMPUTE_BATCH_SIZE):
            rows, columns = recompute_indices[start : start + _RECOMPUTE_BATCH_SIZE].T
            correlations[rows, columns] = _centred_correlations(
                left[rows], right[columns]
            )
    return counts.astype(np.int64), np.where(
        is_defined, np.clip(correlations, -1, 1), np.nan
    )


class _AssetSlice(NamedTuple):
    """A subset of one block's asset indices and their bounding cones, if any."""

    assets: np.ndarray
    cones: Cones | None


class _Tile(NamedTuple):
    """A submatrix of the correlation matrix. Entries that are undefined or covered elsewhere are ``-inf``."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    correlations: np.ndarray

    def transposed(self) -> "_Tile":
        return _Tile(self.columns, self.rows, self.counts.T, self.correlations.T)

    def pairs(self, min_scores: np.ndarray | float) -> np.recarray:
        """Return the pairs scoring at least ``min_scores``, either a scalar or one threshold per row."""
        min_scores = np.broadcast_to(min_scores, len(self.rows))
        idx = np.nonzero(self.correlations >= min_scores[:, None] - _ROUNDING_TOLERANCE)
        values = self.correlations[idx].clip(-1, 1)
        fields = (
            self.rows[idx[0]],
            self.columns[idx[1]],
            self.counts[idx],
            values,
            values.round(SCORE_DECIMALS),
        )
        return np.rec.fromarrays(fields, names=_PAIR_FIELDS)[
            fields[-1] >= min_scores[idx[0]]
        ]


def _nth_largest_score(values: np.ndarray, n: int) -> np.ndarray | float:
    """Return the ``n``-th largest value along the last axis as a rounded score, or ``-inf`` if there are fewer."""
    if values.shape[-1] < n:
        return -np.inf
    return np.partition(values, -n)[..., -n].clip(max=1).round(SCORE_DECIMALS)


class BlockPair:
    """Tiled correlations between two blocks of assets, or within one. Each asset pair appears in at most one tile.

    Assets are identified by their index in name order, which is also the tie-breaker. If the input has ``cone`` and
    ``floor`` (minimum score) columns, each tile prunes assets that cannot meet a floor with any asset on the other
    axis; ``computed_pairs`` counts the pairs left after pruning. If it has ``earlier_buckets``, pairs that share a
    bucket in an earlier hash band have already been compared and are excluded.
    """

    def __init__(self, members: pa.Table, tile_size: int = TILE_ASSETS):
        members = members.sort_by("asset")

        def get_column(name: str, default: float) -> np.ndarray:
            return (
                members[name].to_numpy()
                if name in members.column_names
                else np.full(len(members), default)
            )

        self.computed_pairs = 0
        self._names = members["asset"].combine_chunks()
        self._returns = to_return_matrix(members["returns"])
        self._units = unit_rows(self._returns)
        self._is_regular = is_regular(self._units)
        self._cones = get_column("cone", LOOSE)
        self._floors = get_column("floor", -1.0)
        is_hashed = "earlier_buckets" in members.column_names
        self._earlier_bands = (
            as_matrix(members["earlier_buckets"]).T if is_hashed else ()
        )
        block_ids = dict.fromkeys(
            get_column(column, 0)[0] for column in ("row_block", "column_block")
        )
        self._strips = [
            list(self._cut(get_column("block", 0) == block_id, tile_size))
            for block_id in block_ids
        ]

    def _cut(self, in_block: np.ndarray, size: int) -> Iterator[_AssetSlice]:
        """Split a block into slices of at most ``size`` assets.

        Assets with missing returns get separate slices, as their means and standard deviations differ for each pair.
        """
        in_cone = self._is_regular & (self._cones != LOOSE)
        for group_mask in (in_cone, self._is_regular & ~in_cone, ~self._is_regular):
            indices = np.flatnonzero(in_block & group_mask)
            indices = indices[np.argsort(self._cones[indices], kind="stable")]
            for assets in (
                indices[start : start + size] for start in range(0, len(indices), size)
            ):
                cone_args = (
                    self._units[assets],
                    self._cones[assets],
                    self._floors[assets],
                )
                yield _AssetSlice(
                    assets, Cones.around(*cone_args) if group_mask is in_cone else None
                )

    def _reaching(self, assets: np.ndarray, cones: Cones | None) -> np.ndarray:
        return (
            assets[
                cones.reached_by(self._units[assets], self._floors[assets]).any(axis=1)
            ]
            if cones
            else assets
        )

    def _sides(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        intra_block_pairs = itertools.combinations_with_replacement(self._strips[0], 2)
        for left, right in (
            itertools.product(*self._strips)
            if len(self._strips) == 2
            else intra_block_pairs
        ):
            if left is right:
                yield left.assets, left.assets
            elif len(rows := self._reaching(left.assets, right.cones)):
                if len(columns := self._reaching(right.assets, left.cones)):
                    yield rows, columns

    def _tiles(self) -> Iterator[_Tile]:
        for rows, columns in self._sides():
            self.computed_pairs += (
                math.comb(len(rows), 2) if rows is columns else len(rows) * len(columns)
            )
            if self._is_regular[rows[0]] and self._is_regular[columns[0]]:
                correlations = self._units[rows] @ self._units[columns].T
                counts = np.broadcast_to(self._returns.shape[1], correlations.shape)
            else:
                counts, correlations = pairwise_correlations(
                    self._returns[rows], self._returns[columns]
                )
                correlations[np.isnan(correlations)] = -np.inf
            if rows is columns:
                correlations[np.tri(len(rows), dtype=bool)] = -np.inf
            for buckets in self._earlier_bands:
                correlations[buckets[rows, None] == buckets[columns]] = -np.inf
            yield _Tile(rows, columns, counts, correlations)

    def _named(self, batches: list[np.ndarray]) -> pa.Table:
        pairs = np.concatenate(
            [np.recarray(0, formats="i8,i8,i8,f8,f8", names=_PAIR_FIELDS), *batches]
        )
        first, second, *metrics = (
            np.ascontiguousarray(pairs[field]) for field in pairs.dtype.names
        )
        columns = [self._names.take(first), self._names.take(second), *metrics]
        return pa.table(columns, ["asset_a", "asset_b", *pairs.dtype.names[2:]])

    def best_pairs(self, top_k: int | None, min_score: float = -1.0) -> pa.Table:
        """Return the ``top_k`` pairs scoring at least ``min_score``, or all such pairs if ``top_k`` is None.

        Within each pair, ``asset_a`` sorts before ``asset_b``.
        """
        batches = []
        for tile in self._tiles():
            if top_k:
                candidates = tile.correlations[
                    tile.correlations >= min_score - _ROUNDING_TOLERANCE
                ]
                min_score = max(min_score, _nth_largest_score(candidates, top_k))
            pairs = tile.pairs(min_score)
            pairs["first"], pairs["second"] = np.sort(
                [pairs["first"], pairs["second"]], axis=0
            )
            batches.append(pairs)
            if top_k is not None:
                pairs = np.concatenate(batches)
                batches = [
                    pairs[
                        np.lexsort((pairs["second"], pairs["first"], -pairs["score"]))[
                            :top_k
                        ]
                    ]
                ]
        return self._named(batches)

    def nearest_peers(self, top_k: int, min_score: float = -1.0) -> pa.Table:
        """Return the ``top_k`` peers of each asset (``asset_a``) in these blocks that score at least ``min_score``."""
        thresholds = np.maximum(self._floors, min_score)
        is_seeded = np.zeros(len(self._names), bool)

        def merge_top_k(batches: list[np.ndarray]) -> np.ndarray:
            pairs = np.concatenate(batches)
            pairs = pairs[
                np.lexsort((pairs["second"], -pairs["score"], pairs["first"]))
            ]
            ranks = (
                1
                + np.arange(len(pairs))
                - np.searchsorted(pairs["first"], pairs["first"])
            )
            thresholds[pairs["first"][ranks == top_k]] = pairs["score"][ranks == top_k]
            return pairs[ranks <= top_k]

        batches, num_unmerged = [], 0
        for tile in (
            view for tile in self._tiles() for view in (tile, tile.transposed())
        ):
            if not is_seeded[tile.rows].all() and len(tile.columns) > top_k:
                thresholds[tile.rows] = np.maximum(
                    thresholds[tile.rows], _nth_largest_score(tile.correlations, top_k)
                )
                is_seeded[tile.rows] = True
            batches.append(tile.pairs(thresholds[tile.rows]))
            if (num_unmerged := num_unmerged + len(batches[-1])) > top_k * len(
                thresholds
            ):
                batches, num_unmerged = [merge_top_k(batches)], 0
        return self._named([merge_top_k(batches)] if batches else [])

    def links(self, min_score: float) -> pa.Table:
        """Return each linked asset's degree and root, the smallest asset in its connected component in these blocks.

        One row per asset yields the same connected components as the full edge list, however dense the graph is.
        """
        roots = np.arange(len(self._names))
        link_counts = np.zeros(len(self._names), np.int64)
        for tile in self._tiles():
            pairs = tile.pairs(min_score)
            endpoints = np.array([pairs["first"], pairs["second"]])
            link_counts += np.bincount(endpoints.ravel(), minlength=len(roots))
            while not np.array_equal(*(labels := roots[endpoints])):
                np.minimum.at(roots, labels.max(axis=0), labels.min(axis=0))
                while not np.array_equal(roots, compressed_roots := roots[roots]):
                    roots = compressed_roots
        linked = np.flatnonzero(link_counts)
        names = self._names
        columns = {
            "asset": names.take(linked),
            "root": names.take(roots[linked]),
            "link_count": link_counts[linked],
        }
        return pa.table(columns)
