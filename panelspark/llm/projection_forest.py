"""A forest of random projection trees (Dasgupta and Freund 2008), searched with a shared priority queue."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_REFINEMENT_ITERATIONS = 3
_REFINEMENT_SAMPLE_SIZE = 2048


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees of splitting hyperplanes. The root is node 1, and node n has children 2n and 2n + 1.

    ``normals`` and ``thresholds`` are indexed by tree and node. Leaves are numbered consecutively across all trees.
    """

    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int):
        """Fit the forest with a median split at each node, along a random direction refined towards maximum spread."""
        rng = np.random.default_rng(seed)
        normals = rng.normal(size=(trees, 1 << depth, sample.shape[1]))
        normals /= np.linalg.norm(normals, axis=2, keepdims=True)
        thresholds = np.zeros(normals.shape[:2])
        stack = [(tree, 1, sample) for tree in range(trees)]
        while stack:
            tree, node, points = stack.pop()
            if node >= 1 << depth or not len(points):
                continue
            subsample = points[:: 1 + len(points) // _REFINEMENT_SAMPLE_SIZE]
            centred = subsample - subsample.mean(axis=0)
            for _ in range(_REFINEMENT_ITERATIONS):
                direction = np.sign(centred @ normals[tree, node]) @ centred
                if norm := np.linalg.norm(direction):
                    normals[tree, node] = direction / norm
            # The exact direction is not important, so round it to one that can be stored losslessly as float16.
            normals[tree, node] = normals[tree, node].astype(np.float16)
            projections = points @ normals[tree, node]
            thresholds[tree, node] = np.median(projections)
            is_above = projections > thresholds[tree, node]
            if 2 * node < 1 << depth:
                stack += [
                    (tree, 2 * node, points[~is_above]),
                    (tree, 2 * node + 1, points[is_above]),
                ]
        return cls(normals, thresholds)

    @property
    def leaf_count(self) -> int:
        return self.thresholds.size

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in every tree."""
        num_trees, leaves_per_tree = self.thresholds.shape
        nodes = np.ones((len(vectors), num_trees), np.int32)
        for tree in range(num_trees):
            tree_nodes = nodes[:, tree]
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", vectors, self.normals[tree, tree_nodes]
                )
                tree_nodes[:] = 2 * tree_nodes + (
                    projections > self.thresholds[tree, tree_nodes]
                )
        return nodes + leaves_per_tree * np.arange(-1, num_trees - 1, dtype=np.int32)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        A single priority queue holds the unvisited branches of every tree, ordered by the sum of squared distances to
        the hyperplanes that separate them from the query. The search therefore backtracks in whichever tree has the
        smallest accumulated margin.
        """
        num_trees, leaves_per_tree = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    self.normals[tree, node] @ query - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node

    def queue_positions(self, queries: np.ndarray) -> np.ndarray:
        """Return, for each query and leaf, the 1-based position at which :meth:`nearest_leaves` would yield the leaf."""
        margins = np.tensordot(queries, self.normals, (1, 2)) - self.thresholds
        costs = np.zeros((len(queries), len(self.thresholds), 1))
        while (level_width := costs.shape[2]) < self.thresholds.shape[1]:
            level_margins = margins[:, :, level_width : 2 * level_width]
            child_costs = (
                costs[..., None]
                + np.stack(
                    [level_margins.clip(min=0), level_margins.clip(max=0)], axis=-1
                )
                ** 2
            )
            costs = child_costs.reshape(*costs.shape[:2], 2 * level_width)
        return (
            1
            + costs.reshape(len(queries), self.leaf_count)
            .argsort(kind="stable")
            .argsort()
        )
