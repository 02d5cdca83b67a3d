"""Tests that identically bucketed tables join without a shuffle and match shuffle join results."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, collect_rows, measure_shuffle_bytes
from ticketloom.operators.alignment import align, are_colocated, find_vector_errors
from ticketloom.plans import cluster, embed, workflow
from ticketloom.plans.common import read_issues_and_vectors
from ticketloom.sinks import editions
from ticketloom.sinks.buckets import BUCKET_BYTES, BucketLayout
from ticketloom.sinks.editions import DELETED_COLUMN, Table


def assert_shuffle_free_merge_join(plan):
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_colocated_tables_align_without_shuffle_sort_or_checkpoint(
    spark, awkward, tmp_path, plan_of
):
    output_dir = tmp_path / "it's 100% odd"
    issues_df, vectors_df = read_issues_and_vectors(spark, awkward.folder)
    counts = embed.run_colocation(issues_df, vectors_df, output_dir).counts
    assert counts["issue_vectors"] + counts["unplaced_vectors"] == vectors_df.count()
    assert counts["unplaced_vectors"] and not spark.catalog.listTables()

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    aligned_df = embed.align_vectors(spark, output_dir)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(aligned_df)
    )
    assert_same_rows(actual, awkward.align_vectors())
    assert_shuffle_free_merge_join(plan := plan_of(aligned_df))
    assert ") Sort\n" not in plan and ") Sort [" not in plan
    assert shuffle_bytes == 0 and set(checkpoint_dir.glob("*/*")) <= checkpoints_before
    assert_same_rows(
        collect_rows(cluster.cluster_issues(spark, output_dir)),
        awkward.cluster_issues(),
    )


def test_finds_all_vector_errors_in_bucketed_tables(spark, awkward, tmp_path, plan_of):
    def write_bucketed(name, df, num_buckets):
        layout = BucketLayout("source_row", num_buckets)
        return Table(spark, tmp_path / name).replace(df, buckets=layout).frame

    unbucketed = read_issues_and_vectors(spark, awkward.folder)
    issues_df = write_bucketed("issues", unbucketed[0], 4)
    vectors_df = write_bucketed("vectors", unbucketed[1], 4)
    assert_shuffle_free_merge_join(plan_of(find_vector_errors(issues_df, vectors_df)))
    assert_same_rows(
        collect_rows(find_vector_errors(issues_df, vectors_df)), awkward.vector_faults()
    )
    assert align(issues_df, vectors_df).counts == align(*unbucketed).counts

    rebucketed_df = write_bucketed("vectors", unbucketed[1], 3)
    assert not are_colocated(issues_df, rebucketed_df) and not are_colocated(
        *unbucketed
    )
    assert_same_rows(
        collect_rows(find_vector_errors(issues_df, rebucketed_df)),
        awkward.vector_faults(),
    )


def test_workflow_writes_colocated_tables(spark, awkward, tmp_path, plan_of):
    clustered_df = workflow.pages_to_report(spark, awkward.folder, tmp_path)
    aligned_df = align(*read_issues_and_vectors(spark, tmp_path)).issues
    assert_shuffle_free_merge_join(plan_of(aligned_df))
    assert_same_rows(
        collect_rows(aligned_df), collect_rows(clustered_df.select(*aligned_df.columns))
    )


def test_refresh_preserves_colocation(spark, awkward, tmp_path, plan_of):
    embed.run_colocation(*read_issues_and_vectors(spark, awkward.folder), tmp_path)
    refreshed_df = embed.refresh_vectors(spark, tmp_path, tmp_path, one_encoder=True)
    issues_df, vectors_df = read_issues_and_vectors(spark, tmp_path)
    aligned_df = align(issues_df, vectors_df).issues
    assert_shuffle_free_merge_join(plan_of(aligned_df))
    assert_same_rows(
        collect_rows(aligned_df), collect_rows(align(issues_df, refreshed_df).issues)
    )


def test_upserts_and_compaction_preserve_bucketing(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(editions, "MAX_CHANGED_EDITIONS", 3)
    layout, expected = BucketLayout("id", 4), dict.fromkeys(range(40), -1)
    ids_df = (
        Table(spark, tmp_path / "ids").replace(spark.range(50), buckets=layout).frame
    )
    table = Table(spark, tmp_path / "values", ["id"])
    table.replace(spark.range(40).withColumn("value", lit(-1)), buckets=layout)
    for batch_id in range(4):
        updates_df = spark.range(batch_id, 50, 3).withColumn("value", lit(batch_id))
        table.upsert(updates_df.withColumn(DELETED_COLUMN, col("id") < 10))
        expected |= {
            key: batch_id if key >= 10 else None for key in range(batch_id, 50, 3)
        }
        joined_df = ids_df.join(
            Table(spark, table.folder, ["id"]).read().hint("merge"), "id"
        )
        assert_shuffle_free_merge_join(plan_of(joined_df))
        assert_same_rows(
            collect_rows(joined_df),
            [row for row in expected.items() if None not in row],
        )
    assert len(list(table.editions())) < 4 and table.buckets() == layout


@pytest.mark.parametrize("needed, count", [(3000, 4096), (10**9, 2**16)])
def test_bucket_count_scales_with_table_size_up_to_spark_limit(spark, needed, count):
    assert BucketLayout.sized(spark, "id", needed * BUCKET_BYTES).count == count
