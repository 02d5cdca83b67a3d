"""Streaming jobs for search responses, fetched tickets and issue CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from ticketloom.encoders import Encoder
from ticketloom.functions.dates import utc_day
from ticketloom.functions.text import clean_program
from ticketloom.operators.allowlist import Allowlist
from ticketloom.operators.embedding import BATCH_SIZE, embed
from ticketloom.operators.fields import TEXT_FIELDS, with_fields
from ticketloom.operators.history import filter_nonblank_keys
from ticketloom.operators.matching import (
    MATCH_FIELDS,
    select_best_pair,
    filter_allowlisted_issues,
    build_candidate_pairs,
)
from ticketloom.runtime import MaterializedFrame, among, lookup, materialize
from ticketloom.schemas import FieldIds
from ticketloom.sinks.editions import Table
from ticketloom.sources.issue_csv import read_sheets
from ticketloom.sources.pages import page_headers, summarise_pulls, replay_pagination
from ticketloom.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

log = logging.getLogger(__name__)


def get_ingested_issues_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the issue table written by ``start_ingest``."""
    return Table(spark, f"{output_dir}/issues")


def start_ingest(
    records: DataFrame,
    allowlist: Allowlist,
    output_dir: str,
    field_ids: FieldIds = FieldIds(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Clean incoming records and append those that pass the default allowlist rule."""
    table = get_ingested_issues_table(records.sparkSession, output_dir)

    def append_issues(batch: MaterializedFrame, tag: str) -> None:
        appended = table.append(filter_allowlisted_issues(batch.frame, allowlist), tag)
        log.info("%s: received %d records and kept %d", tag, batch.rows, appended.rows)

    tickets = with_fields(records, *TEXT_FIELDS, "vins", field_ids=field_ids)
    return start_foreach_batch(
        table, tickets.drop("fields_json"), append_issues, trigger
    )


def get_daily_counts_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the daily counts table written by ``start_daily_counts``."""
    return Table(spark, f"{output_dir}/daily_counts", ["fetch_day", "program"])


def start_daily_counts(
    records: DataFrame,
    allowlist: Allowlist,
    output_dir: str,
    field_ids: FieldIds = FieldIds(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Count downloaded, kept and dropped records per program and UTC fetch date."""
    table = get_daily_counts_table(records.sparkSession, output_dir)
    sums = [F.sum(name).alias(name) for name in ("downloaded", "kept", "dropped")]

    def upsert_counts(batch: MaterializedFrame, tag: str) -> None:
        counts = (
            select_best_pair(build_candidate_pairs(batch.frame, allowlist))
            .groupBy(*table.key)
            .agg(count("*").alias("downloaded"), count_if("listed").alias("kept"))
            .withColumn("dropped", expr("downloaded - kept"))
        )
        if table.current():
            counts = (
                counts.withColumn("touched", lit(True))
                .unionByName(table.read(), allowMissingColumns=True)
                .groupBy(*table.key)
                .agg(*sums, bool_or("touched").alias("touched"))
                .where("touched")
                .drop("touched")
            )
        table.upsert(counts, tag)

    tickets = with_fields(
        records, *MATCH_FIELDS, "program", field_ids=field_ids
    ).select(
        "record_id",
        *MATCH_FIELDS,
        utc_day("fetched_at").alias("fetch_day"),
        clean_program("program").alias("program"),
    )
    return start_foreach_batch(table, tickets, upsert_counts, trigger)


def get_latest_issues_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of latest issue versions written by ``start_latest_issues``."""
    return Table(spark, f"{output_dir}/latest_issues", ["issue_key"])


def start_latest_issues(
    records: DataFrame,
    output_dir: str,
    field_ids: FieldIds = FieldIds(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert the latest parseable record per key. Late, older records only increment ``fetches``."""
    table = get_latest_issues_table(records.sparkSession, output_dir)
    output_fields = ("summary", "frs", "severity", "status", "program")
    version = struct("record_id", "fetched_at", *output_fields)
    latest = (
        with_fields(filter_nonblank_keys(records), *output_fields, field_ids=field_ids)
        .where("readable")
        .groupBy("issue_key")
        .agg(
            max_by(version, struct("fetched_at", "record_id")).alias("latest"),
            count("*").alias("fetches"),
        )
        .select("issue_key", "latest.*", "fetches")
    )
    return start_foreach_batch(
        table, latest, lambda batch, tag: table.upsert(batch.frame, tag), trigger
    )


def get_pull_status_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the pull status table written by ``start_pull_status``."""
    return Table(spark, f"{output_dir}/pull_status", ["pull_id"])


def start_pull_status(
    pages: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert each pull's outcome, replaying only the pulls that received a new response."""
    table = get_pull_status_table(pages.sparkSession, output_dir)
    header_table = Table(
        pages.sparkSession, f"{output_dir}/page_headers", layout="pull_id"
    )

    def upsert_status(batch: MaterializedFrame, tag: str) -> None:
        if not header_table.has(tag):
            header_table.append(batch.frame, tag)
        affected_pulls = lookup(batch.frame.select("pull_id").distinct())
        history = header_table.read(among(batch.frame, "pull_id")).join(
            affected_pulls, "pull_id", "left_semi"
        )
        table.upsert(summarise_pulls(replay_pagination(history)), tag)

    return start_foreach_batch(table, page_headers(pages), upsert_status, trigger)


def vector_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the vector table written by ``start_embed``."""
    return Table(spark, f"{output_dir}/vectors")


def start_embed(
    files: DataFrame,
    encoder: Encoder,
    output_dir: str,
    batch_size: int = BATCH_SIZE,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append an embedding and its metadata for each summary in the incoming issue CSV files."""
    table = vector_table(files.sparkSession, output_dir)

    def append_embeddings(batch: MaterializedFrame, tag: str) -> None:
        records = read_sheets(batch.frame).select(
            "file_id", "source_row", "issue_key", "summary"
        )
        table.append(embed(materialize(records).frame, encoder, batch_size), tag)

    return start_foreach_batch(table, files, append_embeddings, trigger)
