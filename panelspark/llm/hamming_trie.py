"""Find edges between 64-bit fingerprints within a maximum Hamming distance, using a binary trie self-join.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their prefixes, and prunes a pair once
it exceeds ``max_distance``. Almost nothing can be pruned near the root, so every subtree would be compared with
hundreds of others. Instead, the trie is traversed for ``max_distance + 1`` bit rotations (the ``turn`` column), each
requiring an exact match on the first ``64 // (max_distance + 1)`` levels. By the pigeonhole principle, a pair within
the distance matches exactly on at least one of those disjoint bit ranges.

Spark expands the upper levels as a DataFrame of node pairs until both nodes in a pair are small, however skewed the
keys are. Tasks then traverse those pairs to the leaves, representing a trie as a sorted key array and a node as a range.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import broadcast_if_small, aggregate_by, with_columns
from panelspark.llm.arrays import from_list_array, lengths_to_offsets
from panelspark.llm.components import union_components
from panelspark.sources.scratch import materialize

FINGERPRINT_BITS = 64

_LEVELS_PER_STEP = 8
_MAX_FRONTIER_SIZE = 1 << 18
_KEYS_PER_TRAVERSAL = 1 << 16


def traverse_node_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs from ``depth`` and yield the indices of keys within ``max_distance``, as two-row arrays.

    ``pairs`` has five rows: the left node's start and end in ``keys``, the right node's start and end, and the Hamming
    distance so far. Large frontiers are split in half and traversed depth-first to bound memory usage.
    """
    zeros_before = {
        level: lengths_to_offsets(
            keys >> np.uint64(FINGERPRINT_BITS - 1 - level) & np.uint64(1) == 0
        ).astype(np.int32)
        for level in range(depth, FINGERPRINT_BITS)
    }
    stack = [(depth, pairs)]
    while stack:
        level, pairs = stack.pop()
        if level == FINGERPRINT_BITS:
            yield pairs[[0, 2]]
        elif pairs.shape[1] > _MAX_FRONTIER_SIZE:
            stack += [(level, half) for half in np.array_split(pairs, 2, axis=1)]
        elif pairs.size:
            stack.append(
                (
                    level + 1,
                    _expand_child_pairs(pairs, zeros_before[level], max_distance),
                )
            )


def _expand_child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, max_distance: int
) -> np.ndarray:
    left_start, left_end, right_start, right_end, distances = pairs
    left = (
        left_start,
        left_start + zeros_before[left_end] - zeros_before[left_start],
        left_end,
    )
    right = (
        right_start,
        right_start + zeros_before[right_end] - zeros_before[right_start],
        right_end,
    )
    is_same_node = left_start == right_start
    children = []
    for a, b in product((0, 1), repeat=2):
        left_size, right_size, child_distances = (
            left[a + 1] - left[a],
            right[b + 1] - right[b],
            distances + (a != b),
        )
        # When a node is paired with itself, skip mirrored child pairs and self-pairs that hold only one key.
        is_redundant = is_same_node & (left_size < 2 if a == b else a > b)
        valid_indices = np.flatnonzero(
            (left_size > 0)
            & (right_size > 0)
            & (child_distances <= max_distance)
            & ~is_redundant
        )
        children.append(
            [
                row[valid_indices]
                for row in (
                    left[a],
                    left[a + 1],
                    right[b],
                    right[b + 1],
                    child_distances,
                )
            ]
        )
    return np.concatenate(children, axis=1)


def _find_spanning_edges(
    batch: pa.RecordBatch, depth: int, max_distance: int
) -> pa.RecordBatch:
    """Traverse a batch of node pairs and emit an edge from each key to its component's root within the pair."""
    left_keys, left_offsets = from_list_array(batch["left_keys"])
    right_keys, right_offsets = from_list_array(batch["right_keys"])
    keys = np.concatenate([left_keys, right_keys])
    is_same_node = batch["right_keys"].is_null().to_numpy(zero_copy_only=False)
    left_nodes = np.stack([left_offsets[:-1], left_offsets[1:]])
    right_nodes = np.where(
        is_same_node,
        left_nodes,
        len(left_keys) + np.stack([right_offsets[:-1], right_offsets[1:]]),
    )
    pairs = np.vstack([left_nodes, right_nodes, batch["errors"].to_numpy()])
    roots = np.arange(len(keys))
    for matches in traverse_node_pairs(
        keys.view(np.uint64), pairs, depth, max_distance
    ):
        union_components(roots, *matches)
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    rotations = np.repeat(
        np.tile(batch["turn"].to_numpy(), 2),
        np.concatenate([np.diff(left_offsets), np.diff(right_offsets)]),
    )
    return pa.record_batch(
        {
            "turn": rotations[non_roots],
            "a": keys[non_roots],
            "b": keys[roots[non_roots]],
        }
    )


def _rotate_left(value: str, bits: str) -> str:
    return f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, {FINGERPRINT_BITS} - ({bits}))"


def _traverse_on_executors(
    pairs: DataFrame, keys: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Find the edges under pairs of small nodes and rotate their keys back to the original fingerprints."""

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_offsets = (
                from_list_array(batch["left_keys"])[1]
                + from_list_array(batch["right_keys"])[1]
            )
            _, starts, counts = np.unique(
                key_offsets[:-1] // _KEYS_PER_TRAVERSAL,
                return_index=True,
                return_counts=True,
            )
            for start, count in zip(starts, counts):
                yield _find_spanning_edges(
                    batch.slice(start, count), depth, max_distance
                )

    nodes = aggregate_by(
        _filter_keys_by_nodes(keys, pairs),
        ["turn", "node"],
        keys="array_sort(collect_list(key))",
    )
    pairs_with_keys = pairs.join(
        nodes.toDF("turn", "left", "left_keys"), ["turn", "left"]
    )
    pairs_with_keys = pairs_with_keys.join(
        nodes.toDF("turn", "right", "right_keys"), ["turn", "right"]
    )
    pairs_with_keys = pairs_with_keys.selectExpr(
        "turn",
        "errors",
        "left_keys",
        "IF(left = right, NULL, right_keys) AS right_keys",
    )
    edges = pairs_with_keys.mapInArrow(traverse_batches, "turn int, a bigint, b bigint")
    return edges.selectExpr(
        *(
            f"{_rotate_left(endpoint, f'{FINGERPRINT_BITS} - turn')} AS {endpoint}"
            for endpoint in "ab"
        )
    )


def _filter_keys_by_nodes(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    nodes = pairs.selectExpr(
        "turn", "explode(array_distinct(array(left, right))) AS node"
    )
    return keys.join(
        broadcast_if_small(nodes, 4 * pairs.count()), ["turn", "node"], "left_semi"
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, node_capacity: int = 1 << 15
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column. No task receives a
    node with more than ``node_capacity`` keys, and each emits at most one edge per key, so a large group of near
    duplicates never produces a quadratic number of edges.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2 or node_capacity < 1:
        raise ValueError(
            f"The budget must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits and the node capacity positive."
        )
    depth = FINGERPRINT_BITS // (max_distance + 1)
    rotations = fingerprints.selectExpr(
        "fingerprint", f"explode(sequence(0, {max_distance * depth}, {depth})) AS turn"
    )
    keys = rotations.selectExpr("turn", f"{_rotate_left('fingerprint', 'turn')} AS key")
    edge_dfs, oversized_pairs, step = [], None, 0
    while True:
        keys = with_columns(
            keys, node=f"shiftrightunsigned(key, {FINGERPRINT_BITS - depth})"
        )
        nodes = aggregate_by(keys, ["turn", "node"], size="count(*)")
        pairs = (
            _build_root_pairs(nodes)
            if oversized_pairs is None
            else _expand_node_pairs(oversized_pairs, nodes, step)
        )
        pairs = with_columns(pairs, errors="bit_count(left ^ right)")
        pairs = materialize(
            pairs.where(f"errors <= {max_distance} AND (left != right OR size > 1)"),
            "node-pairs",
        )
        edge_dfs.append(
            _traverse_on_executors(
                pairs.where(f"size <= {node_capacity}"), keys, depth, max_distance
            )
        )
        oversized_pairs = pairs.where(f"size > {node_capacity}")
        if oversized_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        keys = materialize(_filter_keys_by_nodes(keys, oversized_pairs), "crowded-keys")
        step = min(_LEVELS_PER_STEP, FINGERPRINT_BITS - depth)
        depth += step


def _build_root_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each node with itself, since the initial prefix must match exactly."""
    return nodes.selectExpr("turn", "node AS left", "node AS right", "size")


def _expand_node_pairs(pairs: DataFrame, nodes: DataFrame, step: int) -> DataFrame:
    """Expand each pair into pairs of the ``nodes`` ``step`` levels below it. ``size`` is that of the larger node."""
    descendants = nodes.selectExpr(
        "turn", f"shiftrightunsigned(node, {step})", "node", "size"
    )
    expanded = pairs.selectExpr("turn", "left AS left_parent", "right AS right_parent")
    for side in ("left", "right"):
        expanded = expanded.join(
            descendants.toDF("turn", f"{side}_parent", side, f"{side}_size"),
            ["turn", f"{side}_parent"],
        )
    unique_pairs = expanded.where("left_parent != right_parent OR left <= right")
    return unique_pairs.selectExpr(
        "turn", "left", "right", "greatest(left_size, right_size) AS size"
    )
