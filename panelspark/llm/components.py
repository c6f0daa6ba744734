"""Local (union-find) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.frames import can_broadcast, aggregate_by
from panelspark.operators.joins import skew_aware_join
from panelspark.sources.scratch import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of indices in place. ``roots`` maps each index to the smallest index in its component."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left, right = (
            np.minimum(left, right)[is_disjoint],
            np.maximum(left, right)[is_disjoint],
        )
        np.minimum.at(roots, right, left)
        while len(left) and not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, max_cells: int
) -> DataFrame:
    """Replace each node in ``column`` with its ``root`` in ``labels``, if any. ``max_cells`` bounds the size of ``labels``."""
    labels = labels.toDF(column, "new_label")
    if can_broadcast(max_cells):
        joined = df.join(F.broadcast(labels), column, "left")
    else:
        df = materialize(df, "links")
        labels_with_counts = aggregate_by(df, [column], key_rows="count(*)").join(
            labels, column
        )
        joined = skew_aware_join(
            df, labels_with_counts, column, spread_by=", ".join(df.columns), how="left"
        )
    relabel_expr = f"coalesce(new_label, {column}) AS {column}"
    return joined.selectExpr(
        *(relabel_expr if name == column else name for name in df.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``root`` to every ``node`` in the edges ``(a, b)``. Nodes share a root if and only if they are connected.

    Each iteration merges every node into its lowest-priority neighbour and contracts the edges. Priorities are hashes,
    so even a long chain shrinks by a constant factor per iteration. Skew from high-degree nodes is handled by map-side
    aggregation and salted joins. Every iteration is materialized, so losing an executor recomputes at most one.
    """
    iterations = []
    edges = materialize(edges.select("a", "b").where("a != b"), "links")
    while edge_count := edges.count():
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node",
            "IF(xxhash64(a) < xxhash64(b), a, b) AS lowest",
        )
        labels = materialize(
            aggregate_by(endpoints, ["node"], root="min_by(lowest, xxhash64(lowest))"),
            "merged-nodes",
        )
        max_cells = 4 * edge_count
        iterations.append((labels, max_cells))
        contracted = _relabel(
            _relabel(edges, "a", labels, max_cells), "b", labels, max_cells
        ).where("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "links",
        )
    if not iterations:
        return edges.toDF("node", "root")
    roots, max_cells = iterations.pop()
    for labels, label_cells in reversed(iterations):
        roots = _relabel(labels, "root", roots, max_cells)
        max_cells = label_cells
    return roots
