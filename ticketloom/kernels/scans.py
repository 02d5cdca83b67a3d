"""Blockwise aggregations over a task's row pairs that never materialize all pairs at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from ticketloom.kernels.batches import ComparisonRanges, run_starts
from ticketloom.kernels.spaces import SKETCH_ERROR, SimilaritySpace, DenseVectorSpace


class Links(NamedTuple):
    """An edge list of pairs ``low < high`` with their similarity."""

    low: np.ndarray
    high: np.ndarray
    similarity: np.ndarray

    def where(self, mask: np.ndarray) -> Links:
        """Filter the links by a mask."""
        return Links(self.low[mask], self.high[mask], self.similarity[mask])

    def come_before(self, similarity: float, high: int) -> np.ndarray:
        """Return a mask of links before the key, by descending similarity, then ascending ``high``."""
        wins_tie = (self.similarity == similarity) & (self.high < high)
        return (self.similarity > similarity) | wins_tie

    def stronger_than(self, similarity: float, high: int) -> Links:
        """Return the links that sort before the given key, as defined by ``come_before``."""
        return self.where(self.come_before(similarity, high))


def concat_links(blocks: Iterable[Links]) -> Links:
    """Concatenate blocks of links."""
    empty = Links(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return Links(*map(np.concatenate, zip(empty, *blocks)))


def links_above(
    space: SimilaritySpace, ranges: ComparisonRanges, threshold: float, ids: np.ndarray
) -> Iterator[Links]:
    """Yield blocks of pairs strictly above the threshold, with row indices mapped to ``ids``."""
    for rows, columns, scores in space.scores_above(ranges, threshold):
        i, j = np.nonzero(scores > threshold)
        a, b = ids[rows][i], ids[columns][j]
        yield Links(np.minimum(a, b), np.maximum(a, b), scores[i, j])


def top_k_links(
    blocks: Iterable[Links], limit: int
) -> tuple[Links, tuple[float, int] | None]:
    """Return at most ``limit`` of the highest-ranked links, and the cutoff if any were dropped.

    The cutoff is the ``(similarity, high)`` of the highest-ranked dropped link. The result contains
    exactly the links that are ``stronger_than`` it.
    """
    buffered, count, cutoff = [], 0, None
    for block in blocks:
        buffered.append(block.stronger_than(*cutoff) if cutoff else block)
        count += len(buffered[-1].low)
        if count > limit:
            links = concat_links(buffered)
            cutoff = _link_at_rank(links, limit // 2)
            buffered = [links.stronger_than(*cutoff)]
            count = len(buffered[0].low)
    return concat_links(buffered), cutoff


def _link_at_rank(links: Links, rank: int) -> tuple[float, int]:
    similarity = -np.partition(-links.similarity, rank)[rank]
    rank -= np.count_nonzero(links.similarity > similarity)
    high = np.partition(links.high[links.similarity == similarity], rank)[rank]
    return float(similarity), int(high)


def neighbour_sums(
    space: SimilaritySpace,
    ranges: ComparisonRanges,
    threshold: float,
    values: np.ndarray,
) -> np.ndarray:
    """Sum ``values`` over each row's neighbours with a similarity at or above the threshold."""
    sums = np.zeros_like(values)
    for rows, columns, scores in space.scores_above(
        ranges, np.nextafter(threshold, -np.inf)
    ):
        adjacency = (scores >= threshold).astype(values.dtype)
        sums[rows] += adjacency @ values[columns]
        sums[columns] += adjacency.T @ values[rows]
    return sums


def least_similar_neighbours(
    space: SimilaritySpace,
    ranges: ComparisonRanges,
    weight: np.ndarray,
    order: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's minimum similarity, least similar neighbour and weighted similarity sum.

    Row ``i`` of the ranges and of the results is row ``order[i]`` of the space. Ties go to the
    earlier neighbour. A row with no neighbours gets an infinite minimum similarity.
    """
    min_scores = np.full(len(order), np.inf)
    total = np.zeros(len(order))
    neighbours = np.arange(len(order))
    for rows, span in ranges.strips():
        columns = np.arange(span.start, span.stop)
        scores = space.exact(order[rows], order[span])
        excluded = ranges.excludes(rows, columns)
        scores[excluded] = 0
        total[rows] = scores @ weight[span]
        scores[excluded] = np.inf
        min_scores[rows], neighbours[rows] = (
            scores.min(axis=1),
            columns[scores.argmin(axis=1)],
        )
    return min_scores, neighbours, total


def matches_per_label(
    space: SimilaritySpace,
    ranges: ComparisonRanges,
    threshold: float,
    labels: np.ndarray,
    weight: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Aggregate each row's neighbours above the threshold by label. They must be sorted by label.

    Yields ``(row, nearest neighbour, total weight, minimum similarity, maximum similarity)``.
    """
    for rows, columns, scores in space.scores_above(ranges, threshold):
        i, j = np.nonzero(scores > threshold)
        if not len(i):
            continue
        neighbours = columns[j]
        match_scores = scores[i, j]
        starts = run_starts(i * len(labels) + labels[neighbours])
        min_scores = np.minimum.reduceat(match_scores, starts)
        max_scores = np.maximum.reduceat(match_scores, starts)
        is_best = match_scores == np.repeat(
            max_scores, np.diff(starts, append=len(match_scores))
        )
        best = np.minimum.reduceat(np.where(is_best, neighbours, len(labels)), starts)
        yield rows[i[starts]], best, np.add.reduceat(
            weight[neighbours], starts
        ), min_scores, max_scores


def top_k_neighbours(
    space: DenseVectorSpace,
    ranges: ComparisonRanges,
    k: int,
    exclusion_key: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row's ``k`` nearest neighbours as ``(row, rank, neighbour, similarity)``.

    A row's comparison range must not include the row itself. Ties go to the earlier neighbour. If
    ``exclusion_key`` is given, pairs with the same key are skipped.
    """
    for rows, span in ranges.strips():
        approx_scores = space.sketch[rows] @ space.sketch[span].T
        if ranges.start[rows[0]] != ranges.start[rows[-1]]:
            approx_scores[ranges.excludes(rows, np.arange(span.start, span.stop))] = (
                -np.inf
            )
        if exclusion_key is not None:
            approx_scores[exclusion_key[rows, None] == exclusion_key[span]] = -np.inf
        # The maxima of disjoint column blocks come from distinct neighbours, so the smallest of the
        # top k maxima is a lower bound on the scores of the k nearest neighbours.
        block_starts = np.arange(
            0, approx_scores.shape[1], max(1, approx_scores.shape[1] // (8 * k))
        )
        top_maxima = np.sort(
            np.maximum.reduceat(approx_scores, block_starts, axis=1), axis=1
        )[:, -k:]
        candidates = np.flatnonzero(
            (approx_scores > top_maxima[:, :1] - 2 * SKETCH_ERROR).any(axis=0)
        )
        if not len(candidates):
            continue
        scores = space.exact(rows, span.start + candidates)
        scores[approx_scores[:, candidates] == -np.inf] = -np.inf
        row_indices = np.arange(len(rows))
        for rank in range(1, k + 1):
            best = scores.argmax(axis=1)
            best_scores = scores[row_indices, best]
            found = best_scores > -np.inf
            ranks = np.full(found.sum(), rank, dtype=np.int32)
            yield rows[found], ranks, span.start + candidates[best[found]], best_scores[
                found
            ]
            scores[row_indices, best] = -np.inf
