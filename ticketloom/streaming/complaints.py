"""Streaming jobs for customer complaints.

A complaint may be redelivered at any time, so the deduplication state retains every ID seen. Each
micro-batch reads stored vectors only for the programs it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ticketloom.operators.clusters import PROGRAM_BLOCKING_KEYS, DEFAULT_THRESHOLD
from ticketloom.operators.complaints import (
    build_alert_corpus,
    prepare_complaint_items,
    duplicate_alerts,
)
from ticketloom.operators.vehicles import (
    EPISODE_GAP_HOURS,
    merge_episodes,
    aggregate_visits,
)
from ticketloom.runtime import MaterializedFrame, among, materialize
from ticketloom.similarity.linkage import find_affected_items, complete_linkage
from ticketloom.similarity.pairs import validate_threshold
from ticketloom.sinks.editions import Table
from ticketloom.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)


def get_alert_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the alert table written by ``start_alerts``."""
    return Table(spark, f"{output_dir}/alerts")


def start_alerts(
    complaints: DataFrame,
    issues: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append one alert for each complaint that matches one of the aligned issues."""
    validate_threshold(threshold)
    table = get_alert_table(complaints.sparkSession, output_dir)
    corpus = build_alert_corpus(issues)

    def append_alerts(batch: MaterializedFrame, tag: str) -> None:
        candidate_issues = corpus.where(among(batch.frame, "program"))
        table.append(duplicate_alerts(batch.frame, candidate_issues, threshold), tag)

    return start_foreach_batch(
        table, prepare_complaint_items(complaints), append_alerts, trigger
    )


def get_label_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the complaint label and vector table written by ``start_clusters``, keyed by ``id``."""
    return Table(spark, f"{output_dir}/complaint_labels", ["id"], layout="program")


def start_clusters(
    complaints: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain exact clusters of all complaints, recomputing only affected connected components."""
    validate_threshold(threshold)
    table = get_label_table(complaints.sparkSession, output_dir)

    def upsert_labels(batch: MaterializedFrame, tag: str) -> None:
        items = batch.frame
        if table.current():
            existing = table.read(among(items, "program")).withColumnRenamed(
                "embedding", "features"
            )
            items = materialize(
                find_affected_items(existing, items, PROGRAM_BLOCKING_KEYS, threshold)
            ).frame
        items = items.withColumn("embedding", col("features"))
        table.upsert(
            complete_linkage(items, PROGRAM_BLOCKING_KEYS, threshold).frame, tag
        )

    return start_foreach_batch(
        table, prepare_complaint_items(complaints), upsert_labels, trigger
    )


def get_episode_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table written by ``start_episodes``, including single-complaint episodes."""
    return Table(spark, f"{output_dir}/episodes", ["vin"])


def start_episodes(
    complaints: DataFrame,
    output_dir: str,
    gap_hours: int = EPISODE_GAP_HOURS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Sessionize each vehicle's complaints into episodes. A late complaint may merge two episodes."""
    table = get_episode_table(complaints.sparkSession, output_dir)

    def upsert_episodes(batch: MaterializedFrame, tag: str) -> None:
        intervals = aggregate_visits(batch.frame, gap_hours)
        if table.current():
            new_intervals = materialize(intervals)
            intervals = new_intervals.frame.unionByName(
                table.read().join(new_intervals.lookup(), "vin", "left_semi")
            )
        table.upsert(merge_episodes(intervals, gap_hours), tag)

    deduplicated = complaints.select(
        "complaint_id", "vin", "reported_at"
    ).dropDuplicates(["complaint_id"])
    return start_foreach_batch(table, deduplicated, upsert_episodes, trigger)
