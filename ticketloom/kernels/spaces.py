"""Pairwise similarity within a task, for dense vectors, word counts and clusters.

Each space has a cheap single-precision ``sketch``, whose dot products underestimate the similarity
by at most ``SKETCH_ERROR``. It is used to prune most pairs; the rest are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.functions.vectors import SIMILARITY_DECIMALS
from ticketloom.kernels.batches import (
    CHUNK_ROWS,
    ComparisonRanges,
    matrix_to_binary,
    factorize,
    expand_ranges,
    joined,
    lists_to_matrix,
    run_starts,
    normalize_rows,
)

SKETCH_ERROR = 1e-3

_SCALE = 10.0**SIMILARITY_DECIMALS
_COLUMNS_IN_CACHE = 1024
_WORD_BUCKETS = 128
_WORD_BATCH_SIZE = 256
_TEXT_BATCH_SIZE = 4096


class SimilaritySpace:
    """Base class for computing pairwise similarity between rows."""

    sketch: np.ndarray

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the rows-by-columns similarity matrix, rounded to ``SIMILARITY_DECIMALS``."""
        raise NotImplementedError

    def profiles(self, task_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's profile ID and its similarity to rows with the same task and profile.

        Such rows are equally similar to any third row of the task. By default, profiles are unique.
        """
        return np.arange(len(task_ids)), np.ones(len(task_ids))

    def scores_above(
        self, ranges: ComparisonRanges, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(rows, columns, scores)`` blocks covering all in-range pairs above the threshold.

        All other entries of a block are set to ``-inf``.
        """
        for rows, span in ranges.strips():
            left, right = self.sketch[rows], self.sketch[span]
            blocks = np.array_split(right, -(-len(right) // _COLUMNS_IN_CACHE))
            max_scores = np.concatenate(
                [(left @ block.T).max(axis=0) for block in blocks]
            )
            columns = span.start + np.flatnonzero(max_scores > threshold - SKETCH_ERROR)
            if len(columns):
                scores = self.exact(rows, columns)
                scores[ranges.excludes(rows, columns) | (scores <= threshold)] = -np.inf
                yield rows, columns, scores


class DenseVectorSpace(SimilaritySpace):
    """Cosine similarity of dense vectors."""

    def __init__(self, features: pa.ChunkedArray):
        self.unit = normalize_rows(lists_to_matrix(features))
        self.sketch = self.unit.astype(np.float32)

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        left, right = self.unit[rows], self.unit[columns]
        scaled = left @ right.T
        scaled *= _SCALE
        rounded = np.rint(scaled)
        # The last bit of a score depends on the pair's position in the matrix product. Recompute
        # pairs near a rounding boundary individually so that they get the same value in any tile.
        scaled -= rounded
        i, j = np.nonzero(np.abs(scaled, out=scaled) > 0.495)
        rounded[i, j] = np.rint(np.einsum("ij,ij->i", left[i], right[j]) * _SCALE)
        return np.divide(rounded, _SCALE, out=rounded)


class WordCountSpace(SimilaritySpace):
    """Cosine similarity of word counts. Bucket collisions in the sketch can only overestimate it."""

    def __init__(self, features: pa.ChunkedArray):
        word_ids = factorize(pc.list_flatten(features))
        vocab_size = int(word_ids.max()) + 1
        entries = pc.list_parent_indices(features).to_numpy() * vocab_size + word_ids
        entries, self.count = np.unique(entries, return_counts=True)
        row, self.word = np.divmod(entries, vocab_size)
        self.offsets = np.searchsorted(row, np.arange(len(features) + 1))
        self.square = np.bincount(row, self.count**2)

        frequency_rank = np.argsort(np.argsort(-np.bincount(self.word)))
        bucket = frequency_rank[self.word] % _WORD_BUCKETS
        self.sketch = np.zeros((len(features), _WORD_BUCKETS), dtype=np.float32)
        np.add.at(self.sketch, (row, bucket), self.count / np.sqrt(self.square[row]))

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        scores = np.empty((len(rows), len(columns)))
        for start in range(0, len(columns), _TEXT_BATCH_SIZE):
            batch = slice(start, start + _TEXT_BATCH_SIZE)
            scores[:, batch] = self._cosines(rows, columns[batch])
        return scores

    def _cosines(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        left = expand_ranges(self.offsets, rows)
        right = expand_ranges(self.offsets, columns)
        shared_words = np.intersect1d(self.word[left[0]], self.word[right[0]])
        dots = np.zeros((len(rows), len(columns)))
        for start in range(0, len(shared_words), _WORD_BATCH_SIZE):
            word_batch = shared_words[start : start + _WORD_BATCH_SIZE]
            dots += self._counts(*left, word_batch) @ self._counts(*right, word_batch).T
        dots /= np.sqrt(np.outer(self.square[rows], self.square[columns]))
        return np.round(dots, SIMILARITY_DECIMALS, out=dots)

    def profiles(self, task_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(task_ids)), np.diff(self.offsets))
        task_word_ids = factorize(pa.chunked_array([task_ids[row] << 32 | self.word]))
        is_shared = np.bincount(task_word_ids)[task_word_ids] > 1
        row, count = row[is_shared], self.count[is_shared]
        entries = matrix_to_binary(
            (self.word[is_shared] << 32 | count)[:, None].view(np.uint8)
        )
        signatures = joined(entries, np.searchsorted(row, np.arange(len(task_ids) + 1)))
        profile_key = self.square.astype(np.int64) * len(task_ids) + factorize(
            pa.chunked_array([signatures])
        )
        mutual_similarity = np.bincount(row, count**2, len(task_ids)) / self.square
        return factorize(pa.chunked_array([profile_key])), mutual_similarity.round(
            SIMILARITY_DECIMALS
        )

    def _counts(
        self, entries: np.ndarray, row_indices: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros((row_indices[-1] + 1, len(words)))
        word_mask = np.isin(self.word[entries], words)
        entries = entries[word_mask]
        counts[row_indices[word_mask], np.searchsorted(words, self.word[entries])] = (
            self.count[entries]
        )
        return counts


class CompleteLinkageSpace(SimilaritySpace):
    """Similarity between clusters of another space's rows: the minimum over their member pairs.

    ``cluster_ids`` gives each row's cluster, numbered consecutively from 0.
    """

    def __init__(self, space: SimilaritySpace, cluster_ids: np.ndarray):
        self.space = space
        self.members = np.argsort(cluster_ids, kind="stable")
        self.offsets = np.append(
            run_starts(cluster_ids[self.members]), len(cluster_ids)
        )
        self.sketch = space.sketch[self.members[self.offsets[:-1]]]

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        left, row = expand_ranges(self.offsets, rows)
        right, column = expand_ranges(self.offsets, columns)
        min_scores = np.full((len(rows), len(columns)), np.inf)
        for start in range(0, len(left), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            scores = self.space.exact(self.members[left[chunk]], self.members[right])
            if len(right) > len(columns):
                scores = np.minimum.reduceat(scores, run_starts(column), axis=1)
            for cluster_index, member_scores in zip(row[chunk], scores):
                np.minimum(
                    min_scores[cluster_index],
                    member_scores,
                    out=min_scores[cluster_index],
                )
        return min_scores


class CannotLinkSpace(SimilaritySpace):
    """A wrapper that scores a row and its cannot-link IDs as ``-inf``, in both directions."""

    def __init__(
        self,
        space: SimilaritySpace,
        ids: pa.ChunkedArray,
        cannot_link_ids: pa.ChunkedArray,
    ):
        self.space, self.sketch = space, space.sketch
        target_rows = (
            pc.index_in(pc.list_flatten(cannot_link_ids), ids.combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        a = pc.list_parent_indices(cannot_link_ids).to_numpy()[target_rows >= 0]
        b = target_rows[target_rows >= 0]
        sources = np.append(a, b)
        targets = np.append(b, a)
        self.partners = targets[np.argsort(sources)]
        self.offsets = np.searchsorted(np.sort(sources), np.arange(len(ids) + 1))

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        scores, (entry, row) = self.space.exact(rows, columns), expand_ranges(
            self.offsets, rows
        )
        column = (
            pc.index_in(self.partners[entry], pa.array(columns))
            .fill_null(-1)
            .to_numpy()
        )
        scores[row[column >= 0], column[column >= 0]] = -np.inf
        return scores


def space_from_table(table: pa.Table) -> SimilaritySpace:
    """Build a space from ``features``, with cannot-link constraints if column ``apart`` exists."""
    space = space_from_features(table["features"])
    return (
        CannotLinkSpace(space, table["id"], table["apart"])
        if "apart" in table.column_names
        else space
    )


def space_from_features(features: pa.ChunkedArray) -> SimilaritySpace:
    """Build a dense vector space for float lists, or a word count space for string lists."""
    is_numeric = pa.types.is_floating(features.type.value_type)
    return DenseVectorSpace(features) if is_numeric else WordCountSpace(features)
