"""Test the per-task kernels against brute-force references on many small inputs with frequent ties."""

import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import linkage
from ticketloom.kernels.batches import LEFT, RIGHT, ComparisonRanges, rebatch_by_key
from ticketloom.kernels.forest import agglomerate, union_components, find_roots
from ticketloom.kernels.scans import top_k_neighbours
from ticketloom.kernels.spaces import SKETCH_ERROR, DenseVectorSpace, WordCountSpace

lattice_points = st.lists(
    st.lists(st.integers(-1, 2), min_size=4, max_size=4).filter(any),
    min_size=1,
    max_size=40,
)
texts = st.lists(
    st.lists(st.sampled_from("abcdefg"), min_size=1, max_size=6),
    min_size=1,
    max_size=40,
)


def vectors(rows):
    floats = [list(map(float, row)) for row in rows]
    return DenseVectorSpace(pa.chunked_array([floats], pa.list_(pa.float32())))


def merges_of(space, num_rows, threshold, max_links):
    forest, component = agglomerate(
        space, np.zeros(num_rows, int), np.ones(num_rows), threshold, max_links
    )
    assert (component[forest.parent] == component).all()
    fast_forest, _ = agglomerate(
        space, np.zeros(num_rows, int), np.ones(num_rows), threshold, max_links, False
    )
    roots = find_roots(forest.parent)
    assert (find_roots(fast_forest.parent) == roots).all() and (
        fast_forest.size[roots] == forest.size[roots]
    ).all()
    merged_rows = np.flatnonzero(forest.parent != np.arange(num_rows))
    return {
        (forest.parent[r], r, forest.similarity[r], forest.size[r]) for r in merged_rows
    }


@settings(max_examples=300, deadline=None)
@given(
    lattice_points,
    st.sampled_from([-1, -0.3, 0, 0.5, 0.85]),
    st.sampled_from([1, 10**6]),
)
def test_vector_merges_match_brute_force_for_any_max_links(rows, threshold, max_links):
    expected = linkage.compute_merges(
        range(len(rows)), linkage.cosine_similarities(rows), threshold
    )
    assert merges_of(vectors(rows), len(rows), threshold, max_links) == set(expected)


@settings(max_examples=200, deadline=None)
@given(texts, st.sampled_from([0, 0.5, 0.85]), st.sampled_from([1, 10**6]))
def test_word_count_merges_match_brute_force(rows, threshold, max_links):
    counts = [[row.count(word) for word in "abcdefg"] for row in rows]
    expected = linkage.compute_merges(
        range(len(rows)), linkage.cosine_similarities(counts), threshold
    )
    space = WordCountSpace(pa.chunked_array([rows]))
    assert merges_of(space, len(rows), threshold, max_links) == set(expected)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60)), min_size=20, max_size=60)
)
def test_merges_with_many_ties_match_brute_force(template_code_pairs):
    templates = ["abcd", "abce", "abfe", "wxyz"]
    rows = [[*templates[template], str(code)] for template, code in template_code_pairs]
    counts = [[word in row for word in sorted(set().union(*rows))] for row in rows]
    expected = linkage.compute_merges(
        range(len(rows)), linkage.cosine_similarities(counts), 0.5
    )
    assert merges_of(
        WordCountSpace(pa.chunked_array([rows])), len(rows), 0.5, 1
    ) == set(expected)


def test_word_sketch_is_upper_bound_and_exact_scores_have_no_collisions():
    rng = np.random.default_rng(1)
    rows = [[f"w{n}" for n in rng.integers(0, 900, size)] for size in range(1, 600, 20)]
    space = WordCountSpace(pa.chunked_array([rows]))
    indices = np.arange(len(rows))
    exact_scores = space.exact(indices, indices)
    counts = [[row.count(f"w{n}") for n in range(900)] for row in rows]
    assert np.allclose(
        exact_scores, linkage.cosine_similarities(counts), atol=2e-12, rtol=0
    )
    assert (space.sketch @ space.sketch.T > exact_scores - SKETCH_ERROR).all()


def test_pair_similarity_is_independent_of_tiling():
    space = vectors(np.random.default_rng(2).normal(size=(700, 64)))
    indices = np.arange(700)
    full_matrix = space.exact(indices, indices)
    assert (full_matrix == full_matrix.T).all()
    assert all(
        (space.exact(indices[[r]], indices[r:])[0] == full_matrix[r, r:]).all()
        for r in indices
    )


@settings(max_examples=200, deadline=None)
@given(lattice_points, lattice_points, st.integers(1, 6))
def test_top_k_neighbours_ranks_by_similarity_then_position(queries, corpus, k):
    side = np.repeat([LEFT, RIGHT], [len(queries), len(corpus)])
    key = np.arange(len(side)) % 3
    blocks = top_k_neighbours(
        vectors(queries + corpus), ComparisonRanges(side * 0, side), k, key
    )
    actual = {(row, rank, hit) for block in blocks for row, rank, hit, _ in zip(*block)}
    expected = set()
    for row, scores in enumerate(linkage.cosine_similarities(queries, corpus)):
        hits = [
            h
            for h in len(queries) + np.argsort(-scores, kind="stable")
            if key[h] != key[row]
        ]
        expected |= {(row, rank, hit) for rank, hit in enumerate(hits[:k], start=1)}
    assert actual == expected


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_union_components_uses_smallest_index_as_root(edges):
    roots = union_components(np.arange(31), *map(np.array, zip(*edges)))
    assert dict(enumerate(roots)) == linkage.components(range(31), edges)


@given(st.lists(st.sampled_from("abcd"), max_size=30).map(sorted), st.integers(1, 8))
def test_rebatch_by_key_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = [
        pa.record_batch({"k": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    tables = [table["k"].to_pylist() for table in rebatch_by_key(batches, ["k"])]
    assert sum(tables, []) == keys
    assert sum(len(set(table)) for table in tables) == len(set(keys))


def test_rebatch_by_key_limits_batch_bytes_for_small_groups_of_wide_rows():
    batch = pa.record_batch(
        {"k": np.arange(9000) // 3, "text": [""] * 6000 + ["x" * 9000] * 3000}
    )
    tables = list(rebatch_by_key([batch], ["k"]))
    assert pa.concat_tables(tables) == pa.table(batch)
    assert all(table.num_rows % 3 == 0 and table.nbytes < 5 * 2**20 for table in tables)


def test_text_scoring_peak_memory_is_under_twice_the_output_size():
    words = np.random.default_rng(0).integers(300, size=(40_000, 6))
    space = WordCountSpace(pa.chunked_array([words.astype(str).tolist()]))
    tracemalloc.start()
    scores = space.exact(np.arange(128), np.arange(len(words)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    left, right = (
        [np.bincount(w, minlength=300) for w in s] for s in (words[:128], words[::97])
    )
    assert np.allclose(scores[:, ::97], linkage.cosine_similarities(left, right))
    assert peak_bytes < 2 * scores.nbytes
