"""Query plan properties that the jobs rely on to scale."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, expr, lit

from ticketloom.errors import InvalidInput
from ticketloom.plans import analytics, cluster, tickets
from ticketloom.runtime import among, get_checkpoint_dir, lookup, materialize, spill
from ticketloom.similarity.tiles import build_all_pairs_tiling, build_probe_tiling
from ticketloom.streaming.complaints import get_label_table


def test_json_fields_are_parsed_once_in_the_jvm(spark, awkward, plan_of):
    plan = plan_of(tickets.retention_counts(spark, awkward.folder))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_unused_columns_are_pruned(spark, awkward, plan_of):
    plan = plan_of(analytics.same_summary_groups(spark, awkward.folder))
    assert (
        "struct<source_row:bigint,issue_key:string,summary:string,program:string>"
        in plan
    )


def test_allowlist_is_broadcast_only_within_size_threshold(
    spark, awkward, limits, plan_of
):
    assert "BroadcastHashJoin" in plan_of(tickets.issue_matches(spark, awkward.folder))
    with limits(broadcast_bytes=100):
        assert "Broadcast" not in plan_of(tickets.issue_matches(spark, awkward.folder))


def test_clustering_oversized_groups_avoids_cross_joins_and_single_partitions(
    spark, awkward, limits, plan_of, monkeypatch
):
    df_class, plans = type(spark.range(1)), []
    checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    with limits(task_rows=40):
        plans.append(plan_of(cluster.cluster_report(spark, awkward.folder)))
    assert len(plans) > 10
    for pattern in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert not any(pattern in plan for plan in plans)


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, limits, plan_of
):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    for name, value in skew_conf.items():
        spark.conf.set(name, value)
    try:
        with limits(broadcast_bytes=0):
            joined = df.join(lookup(df.groupBy("key").count()), "key")
            assert len(joined.collect()) == 40_000
    finally:
        for name in skew_conf:
            spark.conf.unset(name)
    assert "skew=true" in plan_of(joined)


def test_tiling_bounds_task_size_for_skewed_groups(spark, limits):
    items = spark.range(6000).select(
        "id",
        expr("if(id % 3 = 0, -1, id % 50) AS g"),
        array_repeat(lit(1.0), 64).alias("features"),
    )
    with limits(task_values=400 * 64):
        tilings = [
            build_all_pairs_tiling(items, ["g"]),
            build_probe_tiling(items, items, ["g"]),
        ]
    for tiling in tilings:
        assert (
            tiling.rows.groupBy(*tiling.keys).count().agg(F.max("count")).first()[0]
            < 480
        )


def test_single_program_batch_pushes_down_program_filter(spark, tmp_path, plan_of):
    table = get_label_table(spark, tmp_path)
    df = spark.range(90).selectExpr("id", "'P' || id % 9 AS program")
    table.replace(df)
    table.upsert(df.limit(20))
    stored = table.read(among(df.where("id = 3"), "program"))
    scans = [
        line
        for line in plan_of(stored).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(scans) == 3 and all("EqualTo(program,P3)" in scan for scan in scans)
    assert stored.count() == 10


@pytest.mark.parametrize("store", [materialize, spill])
def test_stored_results_use_checkpoint_dir_and_truncate_lineage(spark, tmp_path, store):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    source = tmp_path / "numbers.txt"
    source.write_text("1\n2\n")
    stored = store(spark.read.text(str(source)).distinct())
    source.write_text("")
    assert set(checkpoint_dir.glob("*/*")) - existing_paths
    assert (stored.rows, sorted(row.value for row in stored.frame.collect())) == (
        2,
        ["1", "2"],
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInput, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
