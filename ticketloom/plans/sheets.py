"""Jobs that read, validate and write issue sheets (CSV exports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketloom.errors import AuditFailed
from ticketloom.ordering import number_and_count, number_rows
from ticketloom.plans.common import resolve_output_dir
from ticketloom.runtime import run_concurrently, materialize
from ticketloom.schemas import ISSUE_HEADERS
from ticketloom.sinks.text import write_csv
from ticketloom.sources import issue_csv
from ticketloom.sources.tables import read_table
from ticketloom.sources.text_files import read_text_files


def read_issue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all issue sheets into one DataFrame, with each record's row number and exact text."""
    return issue_csv.read_sheets(read_table(spark, data_dir, "issue_csv_files"))


def check_issue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each issue sheet against the input requirements of the embed and cluster jobs."""
    files = read_table(spark, data_dir, "issue_csv_files")
    return issue_csv.validate_sheets(issue_csv.parse_sheet_rows(files))


def write_issue_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the stored issues to ``issues_csv`` and return the CSV record written for each."""
    issues = read_table(spark, data_dir, "issue_rows")
    csv_dir = f"{resolve_output_dir(spark, output_dir)}/issues_csv"

    def write_and_read_back() -> DataFrame:
        path = write_csv(issues, csv_dir, ISSUE_HEADERS, ["source_row"], single_file)
        return issue_csv.read_written_records(spark, path)

    written, expected = run_concurrently(
        spark,
        write_and_read_back,
        lambda: number_rows(issues.select("source_row"), ["source_row"], "record_no"),
    )
    return expected.join(written, "record_no", "full").select(
        "source_row", "csv_record"
    )


def merge_issue_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Merge all sheets into ``merged_csv`` with a common header and return the records read back.

    Raises:
        AuditFailed: If the output record count differs from the input record count.
    """
    records = materialize(read_issue_csv(spark, data_dir))
    sort_columns = ["file_id", "source_row"]
    csv_dir = f"{resolve_output_dir(spark, output_dir)}/merged_csv"
    path = write_csv(records.frame, csv_dir, ISSUE_HEADERS, sort_columns, single_file)
    written = issue_csv.read_sheets(read_text_files(spark, path))
    merged = number_and_count(written, sort_columns, "record_no")
    if merged.rows != records.rows:
        raise AuditFailed(f"{path} holds {merged.rows} records and not {records.rows}")
    return merged.frame.select("record_no", *ISSUE_HEADERS)
