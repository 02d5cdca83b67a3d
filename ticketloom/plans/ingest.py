"""Ingest jobs that filter search responses against allowlist files and export the issues as CSV.

Both jobs also record skipped inputs in ``refused_allowlists`` and ``failed_pulls``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from ticketloom.functions.text import null_to_empty
from ticketloom.operators.allowlist import Allowlist, load_allowlist
from ticketloom.operators.fields import TEXT_FIELDS, with_fields
from ticketloom.operators.matching import (
    filter_allowlisted_issues,
    with_strict_match_flag,
)
from ticketloom.ordering import number_and_count
from ticketloom.plans.common import (
    JobResult,
    finish_job,
    read_ingest_inputs,
    resolve_output_dir,
)
from ticketloom.runtime import run_concurrently, materialize
from ticketloom.schemas import ISSUE_HEADERS, FieldIds
from ticketloom.sinks.editions import Table
from ticketloom.sinks.text import write_csv
from ticketloom.sources.pages import unpack_pages

STRICT_HEADERS = {
    name: header for name, header in ISSUE_HEADERS.items() if name != "tpv"
}

_ARRIVAL_ORDER = ("pull_id", "issue_offset")


def run_ingest(
    pages: DataFrame,
    allowlist_files: DataFrame,
    output_dir: str,
    field_ids: FieldIds = FieldIds(),
    single_file: bool = False,
) -> JobResult:
    """Write issues that match the default rule to ``issues_csv``, numbered in arrival order."""
    allowlist, tickets, counts = _inputs(
        pages, allowlist_files, output_dir, "vins", field_ids
    )
    issues = filter_allowlisted_issues(tickets, allowlist, _ARRIVAL_ORDER)
    numbered = number_and_count(issues, _ARRIVAL_ORDER, "source_row")
    rows = numbered.frame.select("source_row", *issues.columns)
    csv_dir = f"{output_dir}/issues_csv"
    sort_columns = ["source_row"]
    path = write_csv(
        rows,
        csv_dir,
        ISSUE_HEADERS,
        sort_columns,
        single_file,
        already_sorted=numbered.rows > 0,
    )
    return finish_job("ingest", rows, counts | {"kept": numbered.rows}, issues_csv=path)


def run_strict_ingest(
    pages: DataFrame,
    allowlist_files: DataFrame,
    output_dir: str,
    field_ids: FieldIds = FieldIds(),
    single_file: bool = False,
) -> JobResult:
    """Write issues that match the strict rule to ``kept_csv`` and the rest to ``rejected_csv``."""
    allowlist, tickets, counts = _inputs(
        pages, allowlist_files, output_dir, "whole_vin", field_ids
    )
    flagged = with_strict_match_flag(tickets, allowlist).withColumnRenamed(
        "whole_vin", "vin"
    )
    text_columns = (null_to_empty(name).alias(name) for name in STRICT_HEADERS)
    issues = materialize(
        flagged.select(*_ARRIVAL_ORDER, "kept", *text_columns), kept=count_if("kept")
    )

    def write_subset(name: str, condition: str) -> str:
        csv_dir = f"{output_dir}/{name}"
        return write_csv(
            issues.frame.where(condition),
            csv_dir,
            STRICT_HEADERS,
            _ARRIVAL_ORDER,
            single_file,
        )

    kept_path, rejected_path = run_concurrently(
        pages.sparkSession,
        lambda: write_subset("kept_csv", "kept"),
        lambda: write_subset("rejected_csv", "NOT kept"),
    )
    counts |= {
        "kept": issues.metrics["kept"],
        "rejected": issues.rows - issues.metrics["kept"],
    }
    return finish_job(
        "strict ingest",
        issues.frame,
        counts,
        kept_csv=kept_path,
        rejected_csv=rejected_path,
    )


def ingest_multi(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field_ids: FieldIds = FieldIds(),
) -> DataFrame:
    """Ingest downloaded issues that have any VIN allowlisted with their FRS or with ``FRS.TPV``."""
    inputs = read_ingest_inputs(spark, data_dir)
    return run_ingest(*inputs, resolve_output_dir(spark, output_dir), field_ids).rows


def ingest_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field_ids: FieldIds = FieldIds(),
) -> DataFrame:
    """Ingest all downloaded issues, flagging those whose VIN and FRS match the allowlist exactly."""
    inputs = read_ingest_inputs(spark, data_dir)
    return run_strict_ingest(
        *inputs, resolve_output_dir(spark, output_dir), field_ids
    ).rows


def _inputs(
    pages: DataFrame,
    allowlist_files: DataFrame,
    output_dir: str,
    vin_field: str,
    field_ids: FieldIds,
) -> tuple[Allowlist, DataFrame, dict[str, int]]:
    """Return the allowlist, the downloaded tickets (text fields and ``vin_field``) and the counts."""

    def extract_fields(issues: DataFrame) -> DataFrame:
        return with_fields(issues, *TEXT_FIELDS, vin_field, field_ids=field_ids)

    spark = pages.sparkSession
    allowlist, download = run_concurrently(
        spark,
        lambda: load_allowlist(allowlist_files),
        lambda: unpack_pages(pages, extract_fields),
    )
    _, failed_pulls = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/refused_allowlists").replace(
            allowlist.errors
        ),
        lambda: Table(spark, f"{output_dir}/failed_pulls").replace(
            download.failed_pulls
        ),
    )
    counts = {"failed_pulls": failed_pulls.rows, "downloaded": download.issue_count}
    return allowlist, download.issues, allowlist.counts | counts
