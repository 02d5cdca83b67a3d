"""Score texts generated from the same template using only two representatives.

Auto-generated tickets often differ only in a unique identifier. Such a token adds to a text's norm
but not to its dot product with any other text, so these near-duplicates have the same similarity to
every other row and a constant similarity to each other. The first two rows of a group are enough to
compute both. The second represents the remaining rows and its results are propagated to them, so
the output is the same as scoring every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ticketloom.kernels.batches import ComparisonRanges, run_starts
from ticketloom.kernels.forest import union_components
from ticketloom.kernels.scans import least_similar_neighbours
from ticketloom.kernels.spaces import space_from_features


class DeduplicatedRows:
    """Weighted task rows, reduced to at most two representatives per near-duplicate group.

    Attributes:
        kept: Indices of the representative rows that are scored.
    """

    def __init__(
        self, features: pa.ChunkedArray, ranges: ComparisonRanges, weight: np.ndarray
    ):
        self._space = space_from_features(features)
        profile_ids, self._mutual = self._space.profiles(ranges.task)
        group_key = ranges.camp * len(weight) + profile_ids
        order = np.argsort(group_key, kind="stable")
        starts = run_starts(group_key[order])
        sorted_position = np.argsort(order)
        group_start = np.repeat(starts, np.diff(starts, append=len(order)))[
            sorted_position
        ]
        first_row = order[group_start]
        representative = order[np.minimum(sorted_position, group_start + 1)]

        self.kept, self._stand_in = np.unique(representative, return_inverse=True)
        if len(self.kept) < len(weight):
            self._space = space_from_features(features.take(self.kept))
        self._reach = ranges.among(self.kept)
        self._weight = np.bincount(self._stand_in, weight).astype(np.int64)
        # A representative is not scored against itself, so count pairs among its rows separately.
        is_comparable = (ranges.start[first_row] <= representative) & (
            representative < ranges.stop[first_row]
        )
        self._unmet = (self._weight[self._stand_in] - weight) * is_comparable

    def chains(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each linked row's component root (first row) and each row's weighted degree."""
        root = np.arange(len(self.kept))
        degree = np.zeros(len(self.kept), dtype=np.int64)
        for rows, columns, scores in self._space.scores_above(self._reach, threshold):
            adjacency = scores > threshold
            degree[rows] += np.einsum("ij,j->i", adjacency, self._weight[columns])
            degree[columns] += np.einsum("ij,i->j", adjacency, self._weight[rows])
            i, j = np.nonzero(adjacency & (root[rows, None] != root[columns]))
            root = union_components(root, rows[i], columns[j])
        degree = degree[self._stand_in] + self._unmet * (self._mutual > threshold)
        return self.kept[root[self._stand_in]], degree

    def weakest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run ``least_similar_neighbours`` on the representatives and expand to all rows."""
        results = least_similar_neighbours(
            self._space, self._reach, self._weight, np.arange(len(self.kept))
        )
        min_scores, neighbours, total = (values[self._stand_in] for values in results)
        neighbours = np.where(
            np.isinf(min_scores), np.arange(len(min_scores)), self.kept[neighbours]
        )
        return min_scores, neighbours, total + self._unmet * self._mutual
