"""Tests for hard negative mining and for the exactness and pruning of GNAT search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit, size

from tests.llm import brute_force
from tests.llm.support import run_duckdb_query, read_table_rows
from tests.support import assert_same_rows, collect_rows
from ticketloom.errors import InvalidInput
from ticketloom.llm import gnat, queries, sql
from ticketloom.llm.hard_negatives import VectorIndex, mine_hard_negatives

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(n_rows, spread, seed=0):
    """Generate synthetic vectors clustered around 12 random unit vectors."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((12, 8))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[np.arange(n_rows) % 12] + spread * rng.standard_normal((n_rows, 8))


def run_mining(spark, rows, anchor_step):
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    extra_columns = {
        name: lit("extra") for name in ("id", "features", "cell", "rank", "is_anchor")
    }
    return mine_hard_negatives(
        vectors.withColumns(extra_columns), col("vec_id") % anchor_step == 0
    )


# max_abs=1 produces many ties and duplicates; the largest value produces scores beyond double precision.
@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.sampled_from([1, 4, 300, 2**29]), st.integers(1, 4))
def test_tree_search_matches_brute_force(seed, max_abs, dimension):
    randint = np.random.default_rng(seed).integers
    rows, probe_vectors = (
        randint(-max_abs, max_abs + 1, (count, dimension)) for count in (150, 12)
    )
    row_keys = randint(3, size=150)
    probe_keys = randint(3, size=12)
    scores = probe_vectors @ rows.T
    low, high = np.sort(scores[:, :2], axis=1).T
    tree = gnat.GnatTree(rows.astype(float), leaf_rows=3)
    probes = gnat.Probes(probe_vectors.astype(float), low, high, tree.radius)
    actual = np.column_stack(tree.search(probes, 4, probe_keys, row_keys)).tolist()
    eligible = (
        (low[:, None] <= scores)
        & (scores <= high[:, None])
        & (probe_keys[:, None] != row_keys)
    )
    assert actual == [
        [probe, row, probe_scores[row]]
        for probe, probe_scores in enumerate(scores)
        for row in sorted(
            np.flatnonzero(eligible[probe]), key=lambda row: -probe_scores[row]
        )[:4]
    ]


def test_tree_search_prunes_most_leaves_on_clustered_data():
    rows = np.floor(256 * make_clustered_vectors(6000, 0.02))
    tree = gnat.GnatTree(rows, leaf_rows=32)
    self_scores = (rows[:60] ** 2).sum(axis=1).astype(np.int64)
    probes = gnat.Probes(
        rows[:60], self_scores * 3 // 10, self_scores * 9 // 10, tree.radius
    )
    assert len(tree.search(probes, 10, np.zeros(60), np.ones(6000))[0]) > 500
    assert tree.scored < 0.25 * 60 * 6000


def test_probe_is_routed_only_to_cells_intersecting_its_annulus(spark):
    rows = list(
        enumerate(
            np.floor(256 * make_clustered_vectors(1200, 0.01)).astype(int).tolist()
        )
    )
    index = VectorIndex.build(
        spark.createDataFrame(rows, "id long, features array<long>")
    )
    probes = index.rows.selectExpr("*", "60000L AS low", "70000L AS high")
    assert probes.select(avg(size(index.further_cells()))).first()[0] < gnat.ARITY / 4


# A small task_rows limit splits the cell containing the duplicates into tiles.
@pytest.mark.parametrize("task_rows", [32_768, 40])
def test_mining_matches_brute_force_with_label_skew_and_duplicates(
    spark, limits, task_rows
):
    vectors = make_clustered_vectors(600, 0.3, seed=1)
    vectors[::3] = vectors[0]
    rows = [
        (n - 50, vector, max(n % 7 - 2, 0)) for n, vector in enumerate(vectors.tolist())
    ]
    with limits(task_rows=task_rows):
        actual = collect_rows(run_mining(spark, rows, 10))
    assert len(actual) > 2000
    assert_same_rows(actual, brute_force.hard_negatives(rows, 10))


def test_mining_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        [1.0, 0.0],
        [1.0, 0.5],
        [0.9, 9.0],
        [0.3, 0.0],
        [0.5],
        [],
        [0.0, 0.0],
        [-1.0, 0.0],
    ]
    vectors += [None, [nan, 0.0], [0.5, inf], [0.5, None], [0.6, 0.0]]
    rows = list(zip(range(13), vectors, [0, 0, 1, 1, 1, 1, 0, 0, 1, 1, 1, 1, None]))
    ignored_rows = [
        rows[0],
        (2, [0.7, 0.0], 5),
        (None, [0.6, 0.0], 1),
        (20, [0.6, 1e30], 1),
    ]
    actual = collect_rows(run_mining(spark, rows + ignored_rows, 1))
    assert_same_rows(actual, brute_force.hard_negatives(rows, 1))
    assert [row[3] for row in sorted(actual) if row[:2] == (0, 1)] == [2, 4]


def test_empty_input_returns_empty_result(spark):
    result = run_mining(spark, [], 1)
    assert (len(result.columns), result.collect()) == (6, [])


def test_rejects_inverted_score_range(spark):
    with pytest.raises(InvalidInput):
        mine_hard_negatives(
            spark.createDataFrame([], VECTORS_SCHEMA), lit(True), percents=(90, 30)
        )


def test_hard_negatives_report_matches_duckdb_and_brute_force(spark, data_dir):
    actual = collect_rows(queries.hard_negatives(spark, data_dir))
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "embeddings")]
    assert_same_rows(actual, brute_force.hard_negatives(rows, 100))
    assert_same_rows(actual, run_duckdb_query(sql.HARD_NEGATIVES, data_dir))
