"""Download jobs that land issues from the tracker or from its recorded responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_variant_null, max_by, to_json, when

from ticketloom.errors import DownloadFailed
from ticketloom.operators.fields import TEXT_FIELDS, with_fields
from ticketloom.operators.history import diff_pulls
from ticketloom.plans.common import JobResult, finish_job, resolve_output_dir
from ticketloom.runtime import run_concurrently, lookup
from ticketloom.schemas import FieldIds
from ticketloom.sinks.editions import Table
from ticketloom.sources.pages import (
    Download,
    page_headers,
    summarise_pulls,
    replay_pagination,
    unpack_pages,
)
from ticketloom.sources.tables import read_table
from ticketloom.sources.tracker import (
    PAGE_SIZE,
    DownloadCheckpoint,
    Transport,
    fetch_pages,
)


def run_download(pages: DataFrame, output_dir: str) -> JobResult:
    """Write issues from complete pulls to ``landed_issues`` and failures to ``failed_pulls``."""
    return _land_issues(unpack_pages(pages, _serialize_fields), output_dir)


def run_live_download(
    searches: DataFrame,
    transport: Transport,
    output_dir: str,
    field_ids: FieldIds = FieldIds(),
    page_size: int = PAGE_SIZE,
    connections: int = 8,
    resume_within: timedelta | None = None,
) -> JobResult:
    """Download saved searches and land their issues; see ``fetch_pages`` for the arguments.

    Responses are appended to ``search_pages``, so ingestion does not need to query the tracker
    again and downloads can be compared. New ``pull_id`` and ``page_id`` values continue after the
    highest existing ones. No issues are landed unless every search completes.

    Args:
        resume_within: If set, responses are checkpointed to ``download_progress`` as they arrive,
            and a rerun within this interval after a failure fetches only the missing offsets.
    """
    checkpoint_table = Table(searches.sparkSession, f"{output_dir}/download_progress")
    checkpoint = (
        DownloadCheckpoint(checkpoint_table, resume_within) if resume_within else None
    )
    pages_table = Table(searches.sparkSession, f"{output_dir}/search_pages")
    first_page_id = 0
    if pages_table.current():
        max_pull_id, max_page_id = (
            pages_table.read().agg(F.max("pull_id"), F.max("page_id")).first()
        )
        min_new_pull_id = searches.agg(F.min("pull_id")).first()[0] or 0
        pull_id_offset = max((max_pull_id or 0) + 1 - min_new_pull_id, 0)
        first_page_id = (max_page_id or 0) + 1
        searches = searches.withColumn("pull_id", col("pull_id") + pull_id_offset)
    options = field_ids, page_size, connections, first_page_id, checkpoint
    pages = fetch_pages(searches, transport, *options)
    download = unpack_pages(pages, _serialize_fields)
    if failed_pull := download.failed_pulls.first():
        raise DownloadFailed(f"a search could not be read to its end: {failed_pull}")
    pages_table.append(pages)
    if checkpoint:
        checkpoint.close()
    return _land_issues(download, output_dir)


def download_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the issues of each complete pull in the recorded responses, without duplicates."""
    pages = read_table(spark, data_dir, "search_pages")
    return run_download(pages, resolve_output_dir(spark, output_dir)).rows


def pull_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's completion status, failure reason and resume offset."""
    return summarise_pulls(
        replay_pagination(page_headers(read_table(spark, data_dir, "search_pages")))
    )


def pull_changes(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Return the tickets added, removed or changed between consecutive pulls of a saved search."""
    pages = read_table(spark, data_dir, "search_pages")
    download = unpack_pages(
        pages, lambda issues: with_fields(issues, *TEXT_FIELDS, field_ids=field_ids)
    )
    search_names = pages.groupBy("pull_id").agg(
        max_by("search_name", "page_id").alias("search_name")
    )
    complete_pulls = search_names.join(download.failed_pulls, "pull_id", "left_anti")
    return diff_pulls(complete_pulls, download.issues)


def get_latest_pulls(pages: DataFrame) -> DataFrame:
    """Return the response pages from the latest pull of each saved search."""
    latest_pulls = pages.groupBy("search_name").agg(F.max("pull_id").alias("pull_id"))
    return pages.join(lookup(latest_pulls.select("pull_id")), "pull_id", "left_semi")


def _serialize_fields(issues: DataFrame) -> DataFrame:
    fields_json = when(~is_variant_null("fields"), to_json("fields"))
    return issues.withColumn("fields_json", fields_json).drop("fields")


def _land_issues(download: Download, output_dir: str) -> JobResult:
    spark = download.issues.sparkSession
    table = Table(spark, f"{output_dir}/landed_issues")
    landed, failed = run_concurrently(
        spark,
        lambda: table.replace(download.issues),
        lambda: Table(spark, f"{output_dir}/failed_pulls").replace(
            download.failed_pulls
        ),
    )
    counts = {"downloaded": landed.rows, "failed_pulls": failed.rows}
    return finish_job(
        "download", landed.frame, counts, landed_issues=table.current().path
    )
