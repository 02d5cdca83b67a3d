"""Shared job utilities: input readers, output directory resolution and the job result type."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.alignment import align
from ticketloom.operators.allowlist import Allowlist, load_allowlist
from ticketloom.operators.fields import with_fields
from ticketloom.runtime import new_scratch_dir
from ticketloom.schemas import FieldIds
from ticketloom.sources.tables import read_table

log = logging.getLogger("ticketloom")


@dataclass(frozen=True)
class JobResult:
    """A job's main output DataFrame, record counts and output paths."""

    rows: DataFrame
    counts: dict[str, int]
    paths: dict[str, str]


def finish_job(
    job: str, rows: DataFrame, counts: dict[str, int], **paths: str
) -> JobResult:
    """Log a job's counts and output paths, and return its ``JobResult``."""
    log.info("%s: %s", job, counts | paths)
    return JobResult(rows, counts, paths)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory on shared storage."""
    return str(output_dir) if output_dir else new_scratch_dir(spark, "output")


def read_allowlist(spark: SparkSession, data_dir: str) -> Allowlist:
    """Load the allowlist from the ``allowlist_files`` table."""
    return load_allowlist(read_table(spark, data_dir, "allowlist_files"))


def read_fetched_tickets(
    spark: SparkSession, data_dir: str, field_ids: FieldIds, *fields: str
) -> DataFrame:
    """Read the ``raw_issues`` table and extract the requested fields as columns."""
    return with_fields(
        read_table(spark, data_dir, "raw_issues"), *fields, field_ids=field_ids
    )


def read_ingest_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``search_pages`` and ``allowlist_files`` tables."""
    pages = read_table(spark, data_dir, "search_pages")
    return pages, read_table(spark, data_dir, "allowlist_files")


def read_issues_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``issue_rows`` and ``issue_vectors`` tables."""
    return read_table(spark, data_dir, "issue_rows"), read_table(
        spark, data_dir, "issue_vectors"
    )


def read_aligned_issues(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the stored issues that have a valid vector, including any ``extra_columns``."""
    return align(*read_issues_and_vectors(spark, data_dir), extra_columns).issues
