"""Test that scoring two representative texts per template matches scoring all pairs."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import linkage
from ticketloom.kernels.batches import BOTH, LEFT, RIGHT, ComparisonRanges
from ticketloom.kernels.look_alikes import DeduplicatedRows

places = st.sampled_from([(0, BOTH), (1, LEFT), (1, RIGHT), (2, LEFT)])
tickets = st.lists(
    st.tuples(
        places,
        st.sampled_from(["abcd", "abce", "aab", ""]),
        st.integers(0, 90),
        st.integers(1, 3),
    ),
    min_size=1,
    max_size=60,
).map(lambda rows: sorted(rows, key=lambda row: row[0]))


def build_pair_layout(rows, bidirectional):
    """Return the deduplicated rows, row weights, similarity matrix and mask of compared pairs."""
    task, side = np.array([row[0] for row in rows]).T
    texts = [[*template, str(code)] for _, template, code, _ in rows]
    weights = np.array([row[3] for row in rows])
    counts = [
        [text.count(word) for word in sorted(set().union(*texts))] for text in texts
    ]
    pair_mask = (task[:, None] == task) & ((side[:, None] != side) | (side == BOTH))
    np.fill_diagonal(pair_mask, False)
    deduplicated = DeduplicatedRows(
        pa.chunked_array([texts]), ComparisonRanges(task, side, bidirectional), weights
    )
    return deduplicated, weights, linkage.cosine_similarities(counts), pair_mask


@settings(max_examples=200)
@given(tickets, st.sampled_from([-0.5, 0, 0.5, 0.7, 0.8]))
def test_connected_components_match_brute_force(rows, threshold):
    deduplicated, weights, similarity, pair_mask = build_pair_layout(rows, False)
    roots, link_counts = deduplicated.chains(threshold)
    adjacency = pair_mask & (similarity > threshold)
    assert link_counts.tolist() == (adjacency @ weights).tolist()
    expected = linkage.components(range(len(rows)), np.argwhere(adjacency).tolist())
    assert all(roots[row] == expected[row] for row in np.flatnonzero(link_counts))


@settings(max_examples=200)
@given(tickets)
def test_least_similar_neighbours_match_brute_force(rows):
    deduplicated, weights, similarity, pair_mask = build_pair_layout(rows, True)
    min_similarity, neighbour, similarity_sum = deduplicated.weakest()
    scores = np.where(pair_mask, similarity, np.inf)
    assert min_similarity.tolist() == scores.min(axis=1).tolist()
    assert (
        neighbour
        == np.where(pair_mask.any(axis=1), scores.argmin(axis=1), range(len(rows)))
    ).all()
    assert np.allclose(similarity_sum, (similarity * pair_mask) @ weights)


def test_only_two_rows_per_template_are_scored():
    texts = [
        ["door", "rattles", ("left", "right")[n % 2], f"code{n}"] for n in range(20_000)
    ]
    ones = np.ones(len(texts), np.int64)
    deduplicated = DeduplicatedRows(
        pa.chunked_array([texts]), ComparisonRanges(ones * 0), ones
    )
    roots, link_counts = deduplicated.chains(0.7)
    assert deduplicated.kept.tolist() == [0, 1, 2, 3]
    assert (roots == np.arange(len(texts)) % 2).all() and (link_counts == 9_999).all()
