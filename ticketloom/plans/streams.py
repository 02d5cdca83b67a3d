"""Backfills that run a streaming job over an entire stored table and return its final state.

Rerunning a backfill with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketloom.encoders import Encoder
from ticketloom.operators.clusters import DEFAULT_THRESHOLD
from ticketloom.plans.common import (
    read_aligned_issues,
    resolve_output_dir,
    read_allowlist,
)
from ticketloom.plans.embed import DEFAULT_ENCODER
from ticketloom.schemas import FieldIds
from ticketloom.streaming import complaints, tickets
from ticketloom.streaming.batches import backfill


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field_ids: FieldIds = FieldIds(),
) -> DataFrame:
    """Clean fetched tickets as they arrive and append the allowlisted ones to the issue table."""
    output_path = resolve_output_dir(spark, output_dir)
    allowlist = read_allowlist(spark, data_dir)
    records = backfill(spark, data_dir, "raw_issues", output_path)
    tickets.start_ingest(records, allowlist, output_path, field_ids).awaitTermination()
    return tickets.get_ingested_issues_table(spark, output_path).read()


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field_ids: FieldIds = FieldIds(),
) -> DataFrame:
    """Count downloaded and retained tickets per program and day, to detect a stale allowlist early."""
    output_path = resolve_output_dir(spark, output_dir)
    allowlist = read_allowlist(spark, data_dir)
    records = backfill(spark, data_dir, "raw_issues", output_path)
    tickets.start_daily_counts(
        records, allowlist, output_path, field_ids
    ).awaitTermination()
    return tickets.get_daily_counts_table(spark, output_path).read()


def stream_latest_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field_ids: FieldIds = FieldIds(),
) -> DataFrame:
    """Maintain the latest version of each ticket, handling duplicate and late-arriving records."""
    output_path = resolve_output_dir(spark, output_dir)
    records = backfill(spark, data_dir, "raw_issues", output_path)
    tickets.start_latest_issues(records, output_path, field_ids).awaitTermination()
    return tickets.get_latest_issues_table(spark, output_path).read()


def stream_pull_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the status of each download, handling out-of-order responses."""
    output_path = resolve_output_dir(spark, output_dir)
    pages = backfill(spark, data_dir, "search_pages", output_path)
    tickets.start_pull_status(pages, output_path).awaitTermination()
    return tickets.get_pull_status_table(spark, output_path).read()


def stream_embed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Embed the summaries of each issue sheet as it arrives."""
    output_path = resolve_output_dir(spark, output_dir)
    files = backfill(spark, data_dir, "issue_csv_files", output_path)
    tickets.start_embed(files, encoder, output_path).awaitTermination()
    return tickets.vector_table(spark, output_path).read()


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Emit one alert for each incoming complaint that matches a known ticket in its program."""
    output_path = resolve_output_dir(spark, output_dir)
    issues = read_aligned_issues(spark, data_dir)
    complaint_stream = backfill(spark, data_dir, "complaints", output_path)
    complaints.start_alerts(
        complaint_stream, issues, output_path, threshold
    ).awaitTermination()
    return complaints.get_alert_table(spark, output_path).read()


def stream_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Cluster similar complaints as they arrive, with exact results after every micro-batch."""
    output_path = resolve_output_dir(spark, output_dir)
    complaint_stream = backfill(spark, data_dir, "complaints", output_path)
    complaints.start_clusters(
        complaint_stream, output_path, threshold
    ).awaitTermination()
    labels = complaints.get_label_table(spark, output_path).read()
    return labels.selectExpr(
        "id AS complaint_id", "program", "cluster_id", "int(size) AS size"
    )


def stream_complaint_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize complaints by vehicle and return the episodes with two or more complaints."""
    output_path = resolve_output_dir(spark, output_dir)
    complaint_stream = backfill(spark, data_dir, "complaints", output_path)
    complaints.start_episodes(complaint_stream, output_path).awaitTermination()
    return (
        complaints.get_episode_table(spark, output_path).read().where("complaints > 1")
    )
