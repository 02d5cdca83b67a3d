"""Tests for the cluster job's report, validation and incremental updates on a worked example."""

import math

import pytest
from pyspark.sql.functions import col, expr, timestamp_seconds

from tests.support import assert_same_rows, collect_rows, read_part_files
from ticketloom.errors import AuditFailed, InvalidInput
from ticketloom.operators.alignment import align
from ticketloom.operators.clusters import audit_clusters, label_issues
from ticketloom.operators.defects import find_cooccurring_defects
from ticketloom.plans import analytics
from ticketloom.plans.cluster import (
    cluster_labels,
    run_cluster_update,
    run_clustering,
    run_review,
)
from ticketloom.plans.common import read_aligned_issues
from ticketloom.runtime import DIMENSION_SETTING, settings
from ticketloom.sinks.editions import Table
from ticketloom.sinks.report import write_report

# Each row is (issue key, program, vector angle in degrees, vector norm).
# A cosine similarity of 0.85 corresponds to about 31.8 degrees.
EXAMPLE = [
    ("K-9", "A", 0, 1),
    ("K-1", "A", 20, 1),
    ("K-3", "A", 45, 1),
    ("K-10", "A", 120, 1),
    ("K-2", "A", 130, 0.5),
    ("K-7", " A ", 200, 1),
    ("K-5", "A", 210, 1),
    ("K-6", "A", 225, 1),
    ("K-4", "B", 0, 1),
    ("K-11", None, 0, 1),
    ("K-12", "  ", 5, 1),
]

EXPECTED_REPORT = """BGE-M3 issue clusters by Program
Cosine similarity threshold: 0.8500

Program: <Missing Program>
  Cluster 1: K-11, K-12

Program: A
  Cluster 1: K-7, K-5, K-6
  Cluster 2: K-10, K-2
  Cluster 3: K-9, K-1
"""


@pytest.fixture
def example(spark):
    rows = [
        (
            source_row,
            key,
            "text",
            program,
            [norm * f(math.radians(angle)) for f in (math.cos, math.sin)],
        )
        for source_row, (key, program, angle, norm) in enumerate(EXAMPLE)
    ]
    issue_schema = "source_row long, issue_key string, summary string, program string"
    df = spark.createDataFrame(
        rows, f"{issue_schema}, embedding array<float>"
    ).checkpoint()
    return df.drop("embedding"), df.drop("program")


def test_writes_and_overwrites_report(spark, example, tmp_path):
    result = run_clustering(*example, dimension=2)
    assert result.counts == {"aligned": 11, "clusters": 4, "clustered": 9}
    write_report(result.rows, tmp_path, "BGE-M3", 0.85, single_file=True)
    assert read_part_files(spark, tmp_path) == [EXPECTED_REPORT]

    write_report(run_clustering(*example, 0.999, 2).rows, tmp_path, "X", 0.999)
    assert "".join(read_part_files(spark, tmp_path)) == (
        "X issue clusters by Program\nCosine similarity threshold: 0.9990\n\n"
        "No multi-issue clusters found.\n"
    )


@pytest.mark.parametrize(
    "column, value, fault",
    [
        ("source_row", "-1", "bad_source_row"),
        ("source_row", "1", "repeated_source_row"),
        ("embedding", "array(1F)", "bad_shape"),
        ("embedding", "array(1F, float('nan'))", "not_finite"),
        ("embedding", "array(0F, 0F)", "zero_vector"),
        ("issue_key", "'K-9 '", "stale_key"),
    ],
)
def test_invalid_vector_fails_job_with_stop_on_faults(example, column, value, fault):
    issues_df, vectors_df = example
    corrupted_df = vectors_df.withColumn(
        column, expr(f"if(source_row = 0, {value}, {column})")
    )
    with pytest.raises(InvalidInput, match=fault):
        run_clustering(issues_df, corrupted_df, dimension=2, stop_on_faults=True)


def test_invalid_vectors_are_quarantined_by_default(spark, example, tmp_path):
    issues_df, vectors_df = example
    bad_source_row = expr("if(source_row = 0, 'x', string(source_row)) AS source_row")
    result = run_clustering(
        issues_df,
        vectors_df.select(bad_source_row, "embedding"),
        0.85,
        2,
        output_dir=tmp_path,
    )
    assert "K-1, K-3" in [row.issue_keys for row in result.rows.collect()]
    assert result.counts["bad_source_row"] == 1
    errors_df = Table(spark, tmp_path / "vector_faults").read()
    assert collect_rows(errors_df) == [(None, "bad_source_row", None)]


@pytest.mark.parametrize("column", ["issue_key", "summary", "program", "source_row"])
def test_rejects_missing_column(example, column):
    with pytest.raises(InvalidInput, match=column):
        run_clustering(example[0].drop(column), example[1])


def test_rejects_vectors_from_multiple_encoders(example):
    with pytest.raises(InvalidInput, match="several encoders"):
        align(
            example[0], example[1].withColumn("encoder", col("issue_key")), dimension=2
        )


def test_audit_detects_cluster_with_dissimilar_members(spark, example):
    issues_df = align(*example, dimension=2).issues
    invalid_labels_df = spark.createDataFrame(
        [(0, 7), (1, 7), (2, 7), (3, 8)], ["source_row", "cluster_id"]
    )
    with pytest.raises(AuditFailed):
        audit_clusters(invalid_labels_df, issues_df)
    (audit,) = audit_clusters(invalid_labels_df, issues_df, fail=False).collect()
    assert (audit.pairs, audit.row_a, audit.row_b, audit.passes) == (3, 0, 2, False)


def test_cluster_update_applies_inserts_deletes_and_updates(spark, example, tmp_path):
    issues_df = align(*example, dimension=2).issues
    labels_table = Table(spark, tmp_path, ["source_row"])
    labels_table.replace(label_issues(issues_df.where("source_row != 7")).frame)
    updated_program = expr("if(source_row = 4, 'B', program)")
    current_df = issues_df.where("source_row != 0").withColumn(
        "program", updated_program
    )

    result = run_cluster_update(labels_table, current_df)
    changes = {row.cluster_id: row.change for row in result.rows.collect()}
    assert changes == {1: "regrouped", 5: "grown", 9: "same"}
    assert result.counts == {"relabelled": 8}
    columns = ["source_row", "program", "cluster_id", "size"]
    recomputed_df = label_issues(current_df).frame
    assert_same_rows(
        collect_rows(labels_table.read().select(columns)),
        collect_rows(recomputed_df.select(columns)),
    )

    version = labels_table.current()
    assert {
        row.change
        for row in run_cluster_update(labels_table, current_df).rows.collect()
    } == {"same"}
    assert labels_table.current() == version


def test_review_verdicts_are_applied_or_reported(spark, example, tmp_path):
    confirmed = [("K-9", "K-10"), ("K-10", "K-3"), ("K-9", "K-4"), ("K-9", "K-99")]
    rejected = [("K-7", "K-5"), ("K-3", "K-9")]
    rows = [
        (review_id, *pair, pair in confirmed)
        for review_id, pair in enumerate(confirmed + rejected)
    ]
    reviews_df = spark.createDataFrame(
        rows, ["review_id", "key_a", "key_b", "is_duplicate"]
    )
    reviews_df = reviews_df.withColumn("reviewed_at", timestamp_seconds("review_id"))
    with settings(spark, {DIMENSION_SETTING: "2"}):
        result = run_review(*example, reviews_df, tmp_path)
        with pytest.raises(InvalidInput, match="none of the issues has a vector"):
            run_review(example[0], example[1].limit(0), reviews_df, tmp_path)
    stored_labels = sorted(
        collect_rows(Table(spark, tmp_path / "reviewed_labels").read())
    )
    assert [row[3] for row in stored_labels] == [0, 1, 0, 0, 4, 5, 6, 6, 8, 9, 9]
    assert [row[0] for row in stored_labels if row[5]] == [0, 2, 3]
    assert result.counts == {"aligned": 11, "overruled": 1, "ignored": 2}
    assert sorted(
        collect_rows(Table(spark, tmp_path / "unheeded_verdicts").read())
    ) == [
        ("K-3", "K-9", False, "overruled"),
        ("K-4", "K-9", True, "other_program"),
        ("K-9", "K-99", True, "unknown_key"),
    ]


def test_defect_queries_accept_stored_labels(spark, awkward, tmp_path):
    cluster_labels(spark, awkward.folder, tmp_path, threshold=0.85)
    labels_df = Table(spark, tmp_path / "labels").read()
    for name in ("recurring_defects", "triage_queue", "cluster_keywords"):
        result_df = getattr(analytics, name)(spark, awkward.folder, labels=labels_df)
        assert_same_rows(collect_rows(result_df), getattr(awkward, name)())


def test_escaped_defects_account_for_every_complaint(spark, awkward, tmp_path):
    ranked_defects = analytics.escaped_defects(
        spark, awkward.folder, output_dir=tmp_path
    ).collect()
    unusable_ids = collect_rows(
        Table(spark, tmp_path / "unusable_complaints").read().select("complaint_id")
    )
    assert_same_rows(
        unusable_ids,
        [row[:1] for row in awkward.assign_complaints() if "unusable" in row],
    )
    assert sum(row.complaints for row in ranked_defects) + len(unusable_ids) == len(
        awkward.complaints
    )
    errors_df = Table(spark, tmp_path / "vector_faults").read()
    assert_same_rows(collect_rows(errors_df), awkward.vector_faults())


def test_small_tile_size_preserves_cooccurrence_results(spark, awkward):
    labels_df = label_issues(read_aligned_issues(spark, awkward.folder, "vin")).frame
    assert_same_rows(
        collect_rows(find_cooccurring_defects(labels_df, tile_size=2)),
        awkward.defect_cooccurrence(),
    )


def test_vin_with_every_defect_does_not_cause_pair_explosion(spark):
    vin_expr = "explode(array('RIG', string(if(id < 2, 0, id)))) AS vin"
    defect_exprs = ("id AS cluster_id", "2 AS size", "'A' AS program")
    labels_df = spark.range(100_000).selectExpr(*defect_exprs, vin_expr)
    assert collect_rows(find_cooccurring_defects(labels_df)) == [(0, 1, "A", 2, 1.0)]
