"""Test complete linkage on Spark against a brute-force reference across code paths and task limits."""

from collections import Counter

import numpy as np
import pytest

from tests.brute_force import linkage
from ticketloom.errors import InvalidInput
from ticketloom.similarity import linkage_passes
from ticketloom.similarity.blocking import RANDOM_CELLS, RARE_WORDS
from ticketloom.similarity.components import connected_components
from ticketloom.similarity.linkage import (
    find_affected_items,
    complete_linkage,
    compute_linkage_merges,
)


def items(spark, features, element_type="float", groups=None):
    rows = [
        (i, "g" if groups is None else groups[i], list(f))
        for i, f in enumerate(features)
    ]
    schema = f"id bigint, program string, features array<{element_type}>"
    return spark.createDataFrame(rows[::-1], schema).checkpoint()


def collect_cluster_labels(df, threshold, blocking=None):
    rows = complete_linkage(df, ["program"], threshold, blocking).frame.collect()
    sizes = Counter(row.cluster_id for row in rows)
    assert all(row.size == sizes[row.cluster_id] for row in rows)
    return {row.id: row.cluster_id for row in rows}


def expected_labels(vectors, threshold):
    return linkage.labels(
        range(len(vectors)), linkage.cosine_similarities(vectors), threshold
    )


def defects(num_rows, seed, spread=0.35, dimension=16):
    """Generate tight clusters of vectors, with about a third of the rows duplicating the first."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_rows // 6, dimension))
    vectors = centres[rng.integers(0, len(centres), num_rows)]
    vectors += spread * rng.normal(size=vectors.shape)
    vectors[rng.random(num_rows) < 1 / 3] = vectors[0]
    return vectors.tolist()


def make_vectors_at_angles(*degrees):
    return [[float(np.cos(a)), float(np.sin(a))] for a in np.radians(degrees)]


def test_does_not_merge_transitively_similar_items(spark):
    assert collect_cluster_labels(
        items(spark, make_vectors_at_angles(0, 20, 45)), 0.85
    ) == {0: 0, 1: 0, 2: 2}


def test_breaks_ties_by_smallest_ids(spark):
    assert collect_cluster_labels(
        items(spark, [[1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]), 0.5
    ) == {0: 0, 1: 0, 2: 2}


def test_threshold_is_exclusive(spark):
    assert collect_cluster_labels(items(spark, [[1.0, 0.0], [0.0, 1.0]]), 0) == {
        0: 0,
        1: 1,
    }
    assert collect_cluster_labels(items(spark, [[1.0, 0.0], [1.0, 0.0]]), 1) == {
        0: 0,
        1: 1,
    }


def test_clusters_do_not_span_groups(spark):
    assert collect_cluster_labels(
        items(spark, make_vectors_at_angles(0, 0, 5), groups="aba"), 0.85
    ) == {0: 0, 1: 1, 2: 0}


def test_empty_input_returns_no_labels(spark):
    assert collect_cluster_labels(items(spark, []), 0.85) == {}


@pytest.mark.parametrize("threshold", [1.01, -1.01, float("nan")])
def test_rejects_invalid_threshold(spark, threshold):
    with pytest.raises(InvalidInput):
        complete_linkage(items(spark, []), ["program"], threshold)


@pytest.mark.parametrize(
    "task_rows", [1000, 150, 40], ids=["one task", "copies", "families"]
)
def test_clusters_are_independent_of_task_row_limit(spark, limits, task_rows):
    vectors = defects(180, seed=1)
    with limits(task_rows=task_rows):
        assert collect_cluster_labels(items(spark, vectors), 0.85) == expected_labels(
            vectors, 0.85
        )


@pytest.mark.parametrize(
    "vectors, threshold, task_links",
    [
        pytest.param(
            np.random.default_rng(2).normal(size=(120, 16)), 0.45, 10**6, id="sparse"
        ),
        pytest.param(
            np.random.default_rng(3).normal(size=(120, 16)), 0.45, 30, id="many links"
        ),
        pytest.param(
            np.random.default_rng(4).normal(1, 0.7, (80, 6)), 0.5, 900, id="dense"
        ),
        pytest.param(
            np.random.default_rng(5).integers(1, 4, (90, 4)), 0.8, 900, id="ties"
        ),
    ],
)
def test_oversized_component_merges_match_brute_force(
    spark, limits, vectors, threshold, task_links
):
    vectors = vectors.astype(float).tolist()
    with limits(task_rows=48, task_links=task_links):
        actual = compute_linkage_merges(
            items(spark, vectors), ["program"], threshold
        ).collect()
    expected = linkage.compute_merges(
        range(len(vectors)), linkage.cosine_similarities(vectors), threshold
    )
    assert sorted(
        (r.kept_id, r.merged_id, r.similarity, r.size) for r in actual
    ) == sorted(expected)


def test_oversized_near_duplicate_and_sparse_components_match_brute_force(
    spark, limits
):
    rng = np.random.default_rng(6)
    vectors = [
        *rng.normal(-5, 0.1, (60, 8)).tolist(),
        *rng.normal(1, 1, (70, 8)).tolist(),
    ]
    with limits(task_rows=48):
        assert collect_cluster_labels(items(spark, vectors), 0.7) == expected_labels(
            vectors, 0.7
        )


def test_only_clusters_with_truncated_links_are_rescored(spark, limits, monkeypatch):
    rng = np.random.default_rng(10)
    original_scan = linkage_passes._scan
    scanned_counts = []

    def scan_spy(df, *args):
        scanned_counts.append(df.count())
        return original_scan(df, *args)

    # A long chain whose links have lower similarity than any in the dense cluster at its start.
    vectors = make_vectors_at_angles(
        *np.cumsum(rng.uniform(1.5, 2.5, 100)), *rng.uniform(0, 1, 60)
    )
    monkeypatch.setattr(linkage_passes, "_scan", scan_spy)
    with limits(task_rows=80, task_links=300):
        actual = compute_linkage_merges(
            items(spark, vectors), ["program"], 0.997
        ).collect()
    expected = linkage.compute_merges(
        range(160), linkage.cosine_similarities(vectors), 0.997
    )
    assert sorted(
        (r.kept_id, r.merged_id, r.similarity, r.size) for r in actual
    ) == sorted(expected)
    assert scanned_counts[0] == 160 and 0 < max(scanned_counts[1:]) < 70


def test_equally_similar_texts_merge_in_id_order(spark, limits):
    texts = [["door", "rattles", "when", "closed", f"code{i}"] for i in range(20)]
    with limits(task_rows=18, task_links=400):
        actual = compute_linkage_merges(
            items(spark, texts, "string"), ["program"], 0.5
        ).collect()
    assert sorted((r.kept_id, r.merged_id, r.similarity, r.size) for r in actual) == [
        (0, i, 0.8, i + 1) for i in range(1, 20)
    ]


def test_templated_texts_over_task_row_limit_match_brute_force(spark, limits):
    codes = [*range(70), 3, 40, 41]
    texts = [
        [*("abcd" if row < 50 else "abce"), str(code)] for row, code in enumerate(codes)
    ]
    texts = [texts[row] for row in np.random.default_rng(1).permutation(73)] + [
        [*"abxy", "7"]
    ]
    counts = [[word in text for word in sorted(set().union(*texts))] for text in texts]
    with limits(task_rows=40, task_links=300):
        assert collect_cluster_labels(
            items(spark, texts, "string"), 0.5
        ) == expected_labels(counts, 0.5)


def test_blocking_preserves_min_similarity_of_oversized_template_clusters(
    spark, limits
):
    texts = [
        [*("abcdefgh", "pqrstuvwxyz", "ab")[row % 3], str(row)] for row in range(150)
    ]
    counts = [[word in text for word in sorted(set().union(*texts))] for text in texts]
    with limits(task_rows=40):
        labels = complete_linkage(
            items(spark, texts, "string"), ["program"], 0.85, RARE_WORDS
        )
    rows = labels.frame.collect()
    assert {row.id: row.cluster_id for row in rows} == expected_labels(counts, 0.85)
    assert all(
        row.weakest == round((8 / 9, 11 / 12, 1)[row.id % 3], 12) for row in rows
    )


def test_rare_word_blocking_matches_brute_force(spark, limits):
    rng = np.random.default_rng(7)
    templates = rng.zipf(1.3, (40, 7)) % 60
    rows = np.column_stack(
        [templates[rng.integers(0, 40, 200)], rng.integers(0, 60, (200, 2))]
    )
    texts = [sorted(f"w{word}" for word in row) for row in rows]
    counts = [np.bincount(row, minlength=60) for row in rows]
    with limits(task_rows=120):
        actual = collect_cluster_labels(items(spark, texts, "string"), 0.85, RARE_WORDS)
    assert actual == expected_labels(counts, 0.85)


def test_random_cell_blocking_respects_threshold_and_finds_most_duplicates(
    spark, limits
):
    vectors = defects(1500, seed=8, spread=0.4, dimension=64)
    with limits(task_rows=400):
        actual = collect_cluster_labels(items(spark, vectors), 0.85, RANDOM_CELLS)
    labels = np.array([actual[i] for i in range(1500)])
    similarity = linkage.cosine_similarities(vectors)
    assert similarity[labels[:, None] == labels].min() > 0.85
    assert (labels[:, None] == labels)[similarity == 1].all()
    num_distinct = len({tuple(vector) for vector in vectors})
    num_exact_clusters = len(set(expected_labels(vectors, 0.85).values()))
    assert (
        num_distinct - len(set(labels))
        >= 0.97 * (num_distinct - num_exact_clusters)
        > 100
    )


def test_only_affected_components_are_reclustered(spark):
    vectors = make_vectors_at_angles(0, 25, 120, 125, 200, 215, 225, 35)
    items_df = items(spark, vectors)
    previous_labels_df = complete_linkage(
        items_df.where("id < 7"), ["program"], 0.85
    ).frame
    unchanged_df = items_df.join(previous_labels_df.select("id", "family"), "id").where(
        "id != 6"
    )
    affected_df = find_affected_items(
        unchanged_df,
        items_df.where("id = 7"),
        ["program"],
        0.85,
        previous_labels_df.where("id = 6"),
    )
    assert collect_cluster_labels(affected_df, 0.85) == {0: 0, 1: 1, 7: 1, 4: 4, 5: 4}


@pytest.mark.parametrize("task_links", [10**6, 40])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, limits, task_links
):
    chain = np.random.default_rng(9).permutation(150).tolist()
    star = [(300, leaf) for leaf in range(200, 260)]
    edges = [*zip(chain, chain[1:]), *star, (-4, -4), (999, 998)]
    with limits(task_links=task_links, window_rows=task_links):
        actual = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    assert dict(actual) == linkage.components(
        {node for edge in edges for node in edge}, edges
    )
