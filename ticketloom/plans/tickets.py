"""Queries over the archive of fetched tickets: field extraction, allowlist matching and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode_outer, expr

from ticketloom.operators import history, matching
from ticketloom.operators.allowlist import Allowlist
from ticketloom.operators.fields import TEXT_FIELDS, profile_field_types, with_fields
from ticketloom.operators.matching import MATCH_FIELDS
from ticketloom.plans.common import (
    JobResult,
    read_fetched_tickets,
    finish_job,
    resolve_output_dir,
    read_allowlist,
)
from ticketloom.runtime import run_concurrently, materialize
from ticketloom.schemas import FieldIds
from ticketloom.sinks.editions import DELETED_COLUMN, Table
from ticketloom.sources.tables import read_table


def issue_fields(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Return the cleaned text fields of every fetched ticket, before any filtering."""
    tickets = read_fetched_tickets(spark, data_dir, field_ids, *TEXT_FIELDS)
    return tickets.select("record_id", "issue_key", *TEXT_FIELDS)


def issue_vins(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Return one row per distinct VIN in each fetched ticket."""
    tickets = read_fetched_tickets(spark, data_dir, field_ids, "vins")
    exploded = tickets.select(
        "record_id", explode_outer("vins").alias("vin"), "issue_key"
    )
    return exploded.where("vin IS NOT NULL")


def field_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of each ticket field by month."""
    return profile_field_types(read_table(spark, data_dir, "raw_issues"))


def issue_matches(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Return all allowlist pairs matching each fetched ticket, flagging the one an ingest selects."""
    tickets = read_fetched_tickets(spark, data_dir, field_ids, *MATCH_FIELDS)
    matches = matching.find_all_matches(tickets, read_allowlist(spark, data_dir))
    return matches.selectExpr("record_id", "vin", "code AS frs", "via_tpv", "chosen")


def retention_counts(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Count the tickets retained by the strict and default ingests for each saved search."""
    tickets = read_fetched_tickets(
        spark, data_dir, field_ids, *MATCH_FIELDS, "whole_vin"
    )
    return matching.count_retention(tickets, read_allowlist(spark, data_dir))


def reject_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field_ids: FieldIds = FieldIds(),
) -> DataFrame:
    """Write tickets rejected by the default ingest to ``quarantine`` and return the reason for each."""
    tickets = read_fetched_tickets(spark, data_dir, field_ids, *MATCH_FIELDS)
    rejected = matching.get_rejected_records(tickets, read_allowlist(spark, data_dir))
    quarantine = Table(spark, f"{resolve_output_dir(spark, output_dir)}/quarantine")
    return quarantine.replace(rejected).frame.drop("fields_json")


def status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field_ids: FieldIds = FieldIds(),
) -> DataFrame:
    """Build each ticket's status intervals and write them to ``status_history``."""
    intervals = history.build_status_history(
        read_fetched_tickets(spark, data_dir, field_ids, "status")
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, output_dir)}/status_history")
        .replace(intervals)
        .frame
    )


def open_backlog(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Return the daily count and age of open tickets per program."""
    return history.backlog_by_day(
        read_fetched_tickets(spark, data_dir, field_ids, "status", "program")
    )


def resolution_times(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Estimate time to resolution per program, accounting for right-censored tickets."""
    tickets = read_fetched_tickets(spark, data_dir, field_ids, "status", "program")
    return history.survival_by_program(history.compute_open_durations(tickets))


def run_upsert(
    target: Table,
    records: DataFrame,
    allowlist: Allowlist,
    field_ids: FieldIds = FieldIds(),
) -> JobResult:
    """Upsert fetched records into a ``keyed_issues`` table, writing only the changed rows."""
    tickets = with_fields(records, *TEXT_FIELDS, "vins", field_ids=field_ids)
    actions = ("inserted", "updated", "deleted")
    merged = materialize(
        history.compute_merge_actions(target.read(), tickets, allowlist),
        **{action: count_if(col("action") == action) for action in actions},
    )
    counts = {action: merged.metrics[action] for action in actions}
    if any(counts.values()):
        changes = merged.frame.where("action != 'unchanged'")
        target.upsert(
            changes.withColumn(DELETED_COLUMN, expr("action = 'deleted'")).drop(
                "action"
            )
        )
    return finish_job("upsert", merged.frame, counts, issues=target.folder)


def upsert_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field_ids: FieldIds = FieldIds(),
) -> DataFrame:
    """Upsert fetched tickets into ``keyed_issues``, seeded from the stored issues on the first run."""
    target = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/keyed_issues", ["issue_key"]
    )

    def initialize_target() -> None:
        if target.current() is None:
            target.replace(
                history.keyed_issues(read_table(spark, data_dir, "issue_rows"))
            )

    allowlist, _ = run_concurrently(
        spark, lambda: read_allowlist(spark, data_dir), initialize_target
    )
    return run_upsert(
        target, read_table(spark, data_dir, "raw_issues"), allowlist, field_ids
    ).rows
