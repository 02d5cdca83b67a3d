"""Quantization and pivot pruning reduce shuffle size and tile pairs without losing matches."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import linkage
from tests.support import assert_same_rows, collect_rows, measure_shuffle_bytes
from ticketloom.errors import InvalidInput
from ticketloom.kernels import codes
from ticketloom.kernels.batches import matrix_to_lists, normalize_rows
from ticketloom.similarity import screening
from ticketloom.similarity.linkage import complete_linkage
from ticketloom.similarity.pairs import find_similar_pairs
from ticketloom.similarity.pivots import PivotIndex
from ticketloom.similarity.tiles import find_oversized_groups


def make_clustered_vectors(count, num_clusters, noise_std, dimension, seed=0):
    """Generate synthetic vectors by adding Gaussian noise to random centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, dimension))[
        rng.integers(num_clusters, size=count)
    ]
    return (centroids + noise_std * rng.normal(size=centroids.shape)).astype(np.float32)


def make_items_df(spark, vectors, groups=None):
    groups = np.zeros(len(vectors), int) if groups is None else groups
    table = pa.table(
        {
            "id": np.arange(len(vectors)),
            "g": groups,
            "features": matrix_to_lists(vectors),
        }
    )
    return spark.createDataFrame(table).checkpoint()


def collect_similar_pairs(items, threshold):
    return collect_rows(
        find_similar_pairs(items, ["g"], threshold).select("id_a", "id_b", "similarity")
    )


def brute_force_pairs(vectors, threshold, groups=0):
    similarity = linkage.cosine_similarities(vectors)
    groups = np.broadcast_to(groups, len(vectors))
    is_match = np.triu((similarity > threshold) & (groups[:, None] == groups), 1)
    return [(a, b, similarity[a, b]) for a, b in np.argwhere(is_match).tolist()]


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(2, 8), st.integers(1, 70))
def test_quantization_error_is_within_reported_bound(seed, bits, dimension):
    vectors = np.random.default_rng(seed).standard_cauchy((30, dimension))
    packed, errors = codes.encode(vectors, bits)
    assert packed.shape == (30, bits * -(-dimension // 8))
    decoded = codes.decode(packed, bits)
    normalized = normalize_rows(vectors)
    assert codes.may_exceed(
        decoded @ decoded.T, errors[:, None] + errors, normalized @ normalized.T
    ).all()


def test_closest_cosines_within_and_across_tiles():
    left, right = (
        normalize_rows(make_clustered_vectors(count, 40, 0.5, 8, count))
        for count in (300, 170)
    )
    across = left @ right.T
    within = left @ left.T - 9 * np.eye(300)
    assert all(
        map(
            np.allclose,
            codes.closest_cosines(left, right),
            (across.max(1), across.max(0)),
        )
    )
    assert np.allclose(codes.closest_cosines(left, left)[0], within.max(1))


@pytest.mark.parametrize("floor", [-1, 0.3, 0.8])
def test_closest_cosines_are_exact_above_floor(floor):
    left, right = np.split(
        normalize_rows(make_clustered_vectors(1800, 2000, 0.4, 64)), [1100]
    )
    across = left @ right.T
    within = left @ left.T - 9 * np.eye(1100)
    results = (
        *codes.closest_cosines(left, right, floor),
        codes.closest_cosines(left, left, floor)[0],
    )
    for actual, expected in zip(results, (across.max(1), across.max(0), within.max(1))):
        assert (expected > floor).any()
        assert np.allclose(np.maximum(actual, floor), np.maximum(expected, floor))


def test_settled_rows_are_candidates_only_when_paired_with_unsettled_rows(
    spark, limits
):
    vectors = make_clustered_vectors(600, 200, 0.2, 64)
    items = make_items_df(spark, vectors).selectExpr("*", "id % 5 > 0 AS settled")
    with limits(task_values=64 * 100):
        candidates_df = screening.build_candidate_tiling(
            items, ["g"], 0.85
        ).rows.select("id")
    expected = [
        (a, b)
        for a, b, _ in brute_force_pairs(vectors, 0.85)
        if a % 5 == 0 or b % 5 == 0
    ]
    assert set(collect_rows(candidates_df)) == {
        (row_id,) for pair in expected for row_id in pair
    }


@pytest.mark.parametrize(
    "threshold, code_bits, broadcast_bytes",
    [(0.85, 6, 2**26), (0.6, 2, 0), (-0.9, 8, 2**26)],
)
def test_screened_pairs_match_brute_force(
    spark, limits, threshold, code_bits, broadcast_bytes
):
    vectors = make_clustered_vectors(500, 60, 0.4, 20)
    groups = np.repeat([0, 1, 2, 3], [240, 180, 70, 10])
    vectors[::3] = vectors[0]
    with limits(
        task_values=64 * 36, code_bits=code_bits, broadcast_bytes=broadcast_bytes
    ):
        actual = collect_similar_pairs(make_items_df(spark, vectors, groups), threshold)
    assert_same_rows(actual, brute_force_pairs(vectors, threshold, groups))


def test_pivots_prune_most_tile_pairs_in_dense_data_and_preserve_clusters(
    spark, limits
):
    vectors = np.concatenate(
        [
            make_clustered_vectors(900, 12, 0.2, 64),
            make_clustered_vectors(100, 50, 0.4, 64, seed=1),
        ]
    )
    items = make_items_df(spark, vectors)
    with limits(task_values=64 * 100):
        oversized_groups = find_oversized_groups(items, ["g"])
        index = PivotIndex.build(items, ["g"], oversized_groups, 0.85)
        labels = complete_linkage(items, ["g"], 0.85).frame.select("id", "cluster_id")
    assert (index.tiles, oversized_groups.metrics["tasks"]) == (20, 210)
    assert index.tile_pairs.rows < 210 / 2

    tile_by_id = dict(collect_rows(index.rows.select("id", "tile")))
    assert (
        np.bincount(list(tile_by_id.values())).max() < 1.5 * len(vectors) / index.tiles
    )
    required_pairs = {
        tuple(sorted((tile_by_id[a], tile_by_id[b])))
        for a, b, _ in brute_force_pairs(vectors, 0.85)
    }
    assert required_pairs <= set(collect_rows(index.tile_pairs.frame.drop("g")))
    assert dict(collect_rows(labels)) == linkage.labels(
        range(1000), linkage.cosine_similarities(vectors), 0.85
    )


def test_screening_cuts_shuffle_to_under_a_third_for_high_dimensions(
    spark, limits, monkeypatch
):
    items = make_items_df(spark, make_clustered_vectors(2000, 1000, 0.4, 1024))
    with limits(task_values=1024 * 100):
        screened, screened_bytes = measure_shuffle_bytes(
            spark, lambda: collect_similar_pairs(items, 0.85)
        )
        monkeypatch.setattr(screening, "_SCREEN_ABOVE", 10**6)
        baseline, baseline_bytes = measure_shuffle_bytes(
            spark, lambda: collect_similar_pairs(items, 0.85)
        )
    assert sorted(screened) == sorted(baseline) and len(baseline) > 1000
    assert 0 < screened_bytes < baseline_bytes / 3


def test_rejects_code_bits_above_eight(spark, limits):
    with limits(task_values=64 * 4, code_bits=9), pytest.raises(InvalidInput):
        collect_similar_pairs(
            make_items_df(spark, make_clustered_vectors(50, 5, 0.1, 4)), 0.85
        )
