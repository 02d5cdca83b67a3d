"""A geometric near-neighbour access tree (GNAT; Brin 1995) for inner-product range search.

Adding one coordinate maps all rows onto the unit sphere, where a higher inner product with a query
means a shorter distance to it. A score window then corresponds to an annulus around the query.

Each node assigns rows to their nearest split point and stores the distance range from every split
point to every subtree. By the triangle inequality, those ranges bound the query's distance to a
subtree, which is pruned if the bounds do not intersect the annulus. Leaf scores are exact integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ticketloom.kernels.batches import run_starts

ARITY = 16
# Number of candidates sampled per split point.
NUM_CANDIDATES = 3
NO_SCORE = np.iinfo(np.int64).min

# Margin added to each annulus; much larger than the rounding error of a distance.
_DISTANCE_TOLERANCE = 1e-5
_PROBE_BATCH_SIZE = 4096


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each integer vector, or 1 for a zero vector."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)


def project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Project vectors with a norm of at most ``radius`` onto the unit sphere."""
    scaled = vectors / radius
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
    )


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point in ``a`` to each point in ``b``."""
    squared_distances = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared_distances, 0))


def farthest_point_sample(candidates: np.ndarray, num_points: int) -> np.ndarray:
    """Greedily select up to ``num_points`` points, each farthest from those already selected."""
    distances = pairwise_distances(candidates, candidates)
    selected = [0]
    while len(selected) < min(num_points, len(candidates)):
        selected.append(distances[selected].min(axis=0).argmax())
    return candidates[selected]


@dataclass(frozen=True)
class Split:
    """Split points and their distance ranges; entry [i, j] is from point i to subtree j's rows."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def measure(
        cls, points: np.ndarray, distances: np.ndarray, subtree_ids: np.ndarray
    ) -> Split:
        """Compute distance ranges from each row's split-point distances and assigned subtree."""
        by_subtree = [distances[subtree_ids == i] for i in range(len(points))]
        nearest = np.column_stack(
            [group.min(axis=0, initial=np.inf) for group in by_subtree]
        )
        farthest = np.column_stack(
            [group.max(axis=0, initial=-np.inf) for group in by_subtree]
        )
        return cls(points, nearest, farthest)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to each subtree's rows."""
        distances = pairwise_distances(queries, self.points)
        lower = np.zeros_like(distances)
        upper = np.full_like(distances, np.inf)
        for dist, nearest, farthest in zip(
            distances.T[:, :, None], self.nearest, self.farthest
        ):
            np.maximum(lower, np.maximum(nearest - dist, dist - farthest), out=lower)
            np.minimum(upper, dist + farthest, out=upper)
        return lower, upper


class Probes:
    """Query vectors with score windows ``low`` to ``high``, for rows of norm up to ``radius``."""

    def __init__(
        self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, radius: float
    ):
        self.vectors = vectors
        self.low = low.copy()
        self.high = high
        self.points = np.pad(vectors / lengths(vectors)[:, None], ((0, 0), (0, 1)))
        self._level = 1.0 + vectors.any(axis=1)
        self._slope = 2 / (radius * lengths(vectors))

    def may_reach(
        self, probe_ids: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return whether each selected probe's annulus intersects the given distance range."""
        inner, outer = (
            np.sqrt(
                np.maximum(
                    self._level[probe_ids] - self._slope[probe_ids] * score[probe_ids],
                    0,
                )
            )
            for score in (self.high, self.low)
        )
        return (lower <= outer + _DISTANCE_TOLERANCE) & (
            upper >= inner - _DISTANCE_TOLERANCE
        )


class GnatTree:
    """An in-memory GNAT over the integer vectors of one task.

    Attributes:
        root: Either a leaf (an array of row indices) or a ``Split`` with one child per split point.
        scored: The number of probe-row pairs that searches could not prune and had to score.
    """

    def __init__(self, vectors: np.ndarray, leaf_rows: int = 512):
        self.vectors = vectors
        self.leaf_rows = leaf_rows
        self.scored = 0
        self.radius = lengths(vectors).max()
        self.root = self._grow(
            np.arange(len(vectors)), project_to_sphere(vectors, self.radius)
        )

    def search(
        self, probes: Probes, k: int, probe_keys: np.ndarray, row_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (probe, row, score) arrays for the top ``k`` rows in each probe's score window.

        Rows with the same key as the probe are excluded, and ties go to the lower row index. Once a
        probe has ``k`` results, its window's lower bound is raised in place to the k-th score.
        """
        top_scores = np.full((len(probe_keys), k), NO_SCORE)
        top_rows = np.full(top_scores.shape, len(row_keys))

        def score_leaf(row_ids: np.ndarray, probe_ids: np.ndarray) -> None:
            scores = self._exact(probes.vectors[probe_ids], row_ids)
            i, j = np.nonzero(
                (scores >= probes.low[probe_ids, None])
                & (scores <= probes.high[probe_ids, None])
            )
            probe = probe_ids[i]
            row = row_ids[j]
            score = scores[i, j]
            is_candidate = (score > top_scores[probe, -1]) | (row < top_rows[probe, -1])
            is_candidate &= probe_keys[probe] != row_keys[row]
            updated = np.unique(probe[is_candidate])
            probe = np.append(probe[is_candidate], np.repeat(updated, k))
            row = np.append(row[is_candidate], top_rows[updated])
            score = np.append(score[is_candidate], top_scores[updated])
            order = np.lexsort((row, ~score, probe))
            top_indices = order[run_starts(probe[order])[:, None] + np.arange(k)]
            top_scores[updated], top_rows[updated] = (
                score[top_indices],
                row[top_indices],
            )
            probes.low[updated] = np.maximum(
                probes.low[updated], top_scores[updated, -1]
            )

        def visit(node: np.ndarray | tuple, probe_ids: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                return score_leaf(node, probe_ids)
            split, children = node
            lower, upper = split.bounds(probes.points[probe_ids])
            # Visit the most promising subtree first: its results narrow the annulus for the rest.
            best_child = np.where(lower <= upper, upper, np.inf).argmin(axis=1)
            for is_first_pass in (True, False):
                for child_id, child in enumerate(children):
                    should_visit = probes.may_reach(
                        probe_ids, lower[:, child_id], upper[:, child_id]
                    )
                    should_visit &= (best_child == child_id) == is_first_pass
                    if should_visit.any():
                        visit(child, probe_ids[should_visit])

        for start in range(0, len(top_scores), _PROBE_BATCH_SIZE):
            visit(
                self.root,
                np.arange(start, min(start + _PROBE_BATCH_SIZE, len(top_scores))),
            )
        is_hit = top_scores > NO_SCORE
        return np.nonzero(is_hit)[0], top_rows[is_hit], top_scores[is_hit]

    def _grow(self, row_ids: np.ndarray, points: np.ndarray) -> np.ndarray | tuple:
        if len(row_ids) <= self.leaf_rows:
            return row_ids
        sample_indices = np.random.default_rng(len(row_ids)).permutation(len(row_ids))[
            : NUM_CANDIDATES * ARITY
        ]
        split_points = farthest_point_sample(
            points[sample_indices], min(ARITY, 2 * len(row_ids) // self.leaf_rows)
        )
        distances = pairwise_distances(points, split_points)
        subtree_ids = distances.argmin(axis=1)
        if np.bincount(subtree_ids).max() > 0.75 * len(row_ids):
            # Split points cannot separate duplicates. Ranges are valid for any partitioning, so
            # rebalance a skewed split evenly.
            order = np.lexsort((distances.min(axis=1), subtree_ids))
            subtree_ids[order] = (
                np.arange(len(row_ids)) * len(split_points) // len(row_ids)
            )
        masks = (subtree_ids == i for i in range(len(split_points)))
        children = [self._grow(row_ids[mask], points[mask]) for mask in masks]
        return Split.measure(split_points, distances, subtree_ids), children

    def _exact(self, queries: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        self.scored += len(queries) * len(row_ids)
        # Matrix multiplication is much faster in float64 than in int64, and is exact up to 2**53.
        dtype = np.float64 if lengths(queries).max() * self.radius < 2**52 else np.int64
        left, right = (
            matrix.astype(dtype, copy=False)
            for matrix in (queries, self.vectors[row_ids])
        )
        return (left @ right.T).astype(np.int64)
