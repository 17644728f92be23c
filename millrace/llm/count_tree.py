"""An R-tree index over the count vectors of token sets (based on Zhang et al., 2020).

Tokens are hashed into groups, and each set is represented by its token count per group. The sum of the element-wise
minima of two vectors is an upper bound on their sets' overlap. The same sum against a bounding box's upper corner
bounds the overlap with every set in the box, so a search can prune boxes without false negatives.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from millrace.llm.words import concat_ranges

FANOUT = 8

_COORDINATES_PER_STEP = 2**20


def is_similar(overlap, total_size, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold using integer math. Accepts scalars, arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def count_vectors(sets: Sequence[np.ndarray], groups: int) -> np.ndarray:
    return np.array(
        [np.bincount(tokens % groups, minlength=groups) for tokens in sets], np.int32
    )


class CountTree:
    """A packed R-tree. Each node stores only what pruning needs: its upper corner and minimum set size."""

    def __init__(self, points: np.ndarray):
        self._order = _spatial_order(points, np.arange(len(points)))
        corners = points[self._order]
        sizes = points.sum(axis=1)[self._order]
        self._levels = [(corners, sizes)]
        while len(corners) > FANOUT:
            offsets = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, offsets)
            sizes = np.minimum.reduceat(sizes, offsets)
            self._levels.insert(0, (corners, sizes))

    def search(
        self, queries: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of pairs whose upper bound meets the threshold, highest bound first."""
        query_sizes = queries.sum(axis=1)
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        for corners, sizes in self._levels:
            child_counts = np.minimum(FANOUT, len(corners) - node_idx * FANOUT)
            query_idx = np.repeat(query_idx, child_counts)
            node_idx = concat_ranges(node_idx * FANOUT, child_counts)
            bound = _summed_minima(queries, query_idx, corners, node_idx)
            total_size = query_sizes[query_idx] + sizes[node_idx]
            mask = is_similar(bound, total_size, threshold)
            query_idx = query_idx[mask]
            node_idx = node_idx[mask]
            scores = (bound / total_size)[mask]
        order = np.argsort(-scores, kind="stable")
        return query_idx[order], self._order[node_idx[order]]


def connect_similar(
    sets: Sequence[np.ndarray], num_indexed: int, threshold: Fraction
) -> list[int]:
    """Find connected components by linking each sorted token set to similar sets among the first ``num_indexed``.

    Returns the smallest index in each set's component. Pairs already in the same component skip verification.
    """
    points = count_vectors(sets, groups=max(16, sum(map(len, sets)) // len(sets)))
    parents = list(range(len(sets)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    query_idx, point_idx = CountTree(points[:num_indexed]).search(points, threshold)
    for i, j in zip(
        query_idx[query_idx > point_idx].tolist(),
        point_idx[query_idx > point_idx].tolist(),
    ):
        low, high = sorted((find_root(i), find_root(j)))
        if low != high and is_similar(
            _intersection_size(sets[i], sets[j]), len(sets[i]) + len(sets[j]), threshold
        ):
            parents[high] = low
    return [find_root(node) for node in range(len(sets))]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _spatial_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for top-down bulk loading, splitting the highest-variance dimension at a full subtree boundary."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    ordered = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split_idx = subtree_size * max(1, len(indices) // subtree_size // 2)
    return np.concatenate(
        [
            _spatial_order(points, ordered[:split_idx]),
            _spatial_order(points, ordered[split_idx:]),
        ]
    )


def _summed_minima(
    queries: np.ndarray,
    query_idx: np.ndarray,
    corners: np.ndarray,
    node_idx: np.ndarray,
) -> np.ndarray:
    sums = np.empty(len(query_idx), np.int64)
    batch_size = max(1, _COORDINATES_PER_STEP // queries.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = np.minimum(
            queries[query_idx[batch]], corners[node_idx[batch]]
        ).sum(axis=1)
    return sums
