"""End-to-end pipeline that runs the ingest, embed and cluster stages in order."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ticketloom.encoders import Encoder
from ticketloom.errors import InvalidInput
from ticketloom.operators.alignment import align
from ticketloom.operators.clusters import DEFAULT_THRESHOLD, label_issues, list_clusters
from ticketloom.operators.embedding import BATCH_SIZE
from ticketloom.plans.cluster import run_clustering
from ticketloom.plans.common import (
    JobResult,
    finish_job,
    read_ingest_inputs,
    resolve_output_dir,
)
from ticketloom.plans.embed import (
    DEFAULT_ENCODER,
    choose_row_buckets,
    run_embed,
    run_embed_sheets,
)
from ticketloom.plans.ingest import run_ingest
from ticketloom.runtime import run_concurrently, materialize, spill
from ticketloom.schemas import FieldIds
from ticketloom.similarity.pairs import validate_threshold
from ticketloom.sinks.editions import Output, Table
from ticketloom.sinks.report import write_report
from ticketloom.sources.issue_csv import (
    REQUIRED_CLUSTERING_COLUMNS,
    assign_global_row_numbers,
    validate_sheets,
    parse_sheet_rows,
)
from ticketloom.sources.tables import read_table

log = logging.getLogger(__name__)

_ISSUE_COLUMNS = ("source_row", "issue_key", "program", "summary", "embedding")


def run_workflow(
    pages: DataFrame,
    allowlist_files: DataFrame,
    output_dir: str,
    encoder: Encoder,
    threshold: float = DEFAULT_THRESHOLD,
    field_ids: FieldIds = FieldIds(),
    batch_size: int = BATCH_SIZE,
    single_file: bool = False,
    run_id: str = "",
) -> JobResult:
    """Ingest the responses, embed the retained summaries, cluster them and write the report.

    Rerunning with the same output directory resumes the workflow: a stage reruns only if it did not
    complete, or if its settings, the inputs or an upstream stage changed. Recorded responses are
    assumed to be immutable; pass a new ``run_id`` to force a full rerun.

    Returns:
        The embedded issues with their ``cluster_id`` and ``cluster_no`` (null for singletons).
    """
    validate_threshold(threshold)
    spark = pages.sparkSession
    issues_table = Table(spark, f"{output_dir}/issue_rows")
    vectors_table = Table(spark, f"{output_dir}/issue_vectors")
    clustered_table = Table(spark, f"{output_dir}/clustered_issues")
    report = Output(spark, f"{output_dir}/report")

    def ingest() -> dict[str, int]:
        result = run_ingest(pages, allowlist_files, output_dir, field_ids, single_file)
        buckets = choose_row_buckets(spark, result.counts["kept"], encoder.dimension)
        issues_table.replace(result.rows, buckets=buckets)
        return result.counts

    def embed() -> dict[str, int]:
        options = batch_size, single_file, issues_table.buckets()
        return run_embed(issues_table.read(), output_dir, encoder, *options).counts

    def cluster() -> dict[str, int]:
        aligned = align(
            issues_table.read(), vectors_table.read(), ["summary"], encoder.dimension
        )
        labels = label_issues(aligned.issues.drop("summary"), threshold)
        clusters = materialize(list_clusters(labels))
        cluster_numbers = clusters.lookup().select("cluster_id", "cluster_no")
        assignments = labels.frame.select("source_row", "cluster_id").join(
            cluster_numbers, "cluster_id", "left"
        )
        rows = aligned.issues.join(assignments, "source_row").select(
            *_ISSUE_COLUMNS, *cluster_numbers.columns
        )
        run_concurrently(
            spark,
            lambda: Table(spark, f"{output_dir}/vector_faults").replace(aligned.faults),
            lambda: write_report(
                clusters.frame, report.folder, encoder.name, threshold, single_file
            ),
            lambda: clustered_table.replace(rows),
        )
        return aligned.counts | {
            name: labels.metrics[name] for name in ("clusters", "clustered")
        }

    input_fingerprint = _compute_fingerprint(
        pages.drop("body"), allowlist_files.select("file_id", "file_text")
    )
    counts = _run_stages(
        spark,
        f"{output_dir}/_stages",
        (ingest, (run_id, input_fingerprint, field_ids, single_file)),
        (embed, (encoder.name, encoder.dimension)),
        (cluster, (threshold,)),
    )
    return finish_job(
        "workflow", clustered_table.read(), counts, report=report.current().path
    )


def pages_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
    threshold: float = DEFAULT_THRESHOLD,
    run_id: str = "",
) -> DataFrame:
    """Run the full, resumable workflow from recorded responses to the duplicates report."""
    inputs = read_ingest_inputs(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    return run_workflow(*inputs, resolved_dir, encoder, threshold, run_id=run_id).rows


def run_sheet_report(
    files: DataFrame,
    vectors: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    stop_on_faults: bool = False,
    single_file: bool = False,
) -> JobResult:
    """Cluster the sheets' issues using the vectors from ``run_embed_sheets`` and write the report.

    All sheets are treated as one table. Sheets missing a Key, Summary or Program column are skipped
    and counted as ``unusable_sheets``.

    Raises:
        InvalidInput: If the vector table is empty, if every sheet is invalid, or if any sheet
            is invalid and ``stop_on_faults`` is set.
    """
    sample = vectors.selectExpr("encoder", "array_size(embedding)").dropna().first()
    if sample is None:
        raise InvalidInput("the vector table is empty")
    encoder_name, dimension = sample
    rows = spill(
        parse_sheet_rows(files).select(
            "file_id", "source_row", *REQUIRED_CLUSTERING_COLUMNS
        )
    ).frame
    has_missing_columns = "missing_columns != ''"
    sheets = materialize(
        validate_sheets(rows),
        unusable=expr(f"count_if({has_missing_columns})"),
        first=expr(
            f"min_by(missing_columns, if({has_missing_columns}, file_id, NULL))"
        ),
    )
    invalid_count = sheets.metrics["unusable"]
    if invalid_count and (stop_on_faults or invalid_count == sheets.rows):
        raise InvalidInput(
            f"{invalid_count} sheets lack columns, such as {sheets.metrics['first']}"
        )
    valid_sheets = sheets.frame.where(f"NOT {has_missing_columns}")
    vectors = vectors.join(
        sheets.lookup().where(has_missing_columns), "file_id", "left_anti"
    )
    issues, vectors = assign_global_row_numbers(
        valid_sheets, rows.where("source_row >= 0"), vectors
    )
    issues = issues.where("source_row IS NOT NULL")
    result = run_clustering(
        issues, vectors, threshold, dimension, stop_on_faults, output_dir
    )
    clusters = materialize(result.rows).frame
    report = write_report(
        clusters, f"{output_dir}/report", encoder_name, threshold, single_file
    )
    return JobResult(
        clusters, result.counts | {"unusable_sheets": invalid_count}, {"report": report}
    )


def sheets_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Embed and cluster exported issue sheets, for teams without tracker access."""
    files = read_table(spark, data_dir, "issue_csv_files")
    resolved_dir = resolve_output_dir(spark, output_dir)
    vectors = run_embed_sheets(
        files, resolved_dir, encoder, also_needed=("issue_key", "program")
    ).rows
    return run_sheet_report(files, vectors, resolved_dir, threshold).rows


def _compute_fingerprint(*dfs: DataFrame) -> str:
    """Return an order-independent checksum of the rows in the given DataFrames."""
    hashes = reduce(
        DataFrame.union, (df.selectExpr("xxhash64(*) AS hash") for df in dfs)
    )
    return str(hashes.selectExpr("sum(cast(hash AS decimal(28)))").first()[0])


def _run_stages(
    spark: SparkSession,
    marker_dir: str,
    *stages: tuple[Callable[[], dict[str, int]], tuple],
) -> dict[str, int]:
    """Run each stage unless it already completed with the same settings and upstream version."""
    counts: dict[str, int] = {}
    upstream_version = ""
    for stage, settings in stages:
        marker = Output(spark, f"{marker_dir}/{stage.__name__}")
        tag = hashlib.sha256(repr((upstream_version, settings)).encode()).hexdigest()[
            :32
        ]
        if marker.has(tag):
            log.info("the stage %s has already finished", stage.__name__)
        else:
            # A stage overwrites its outputs one at a time, so invalidate its old marker first.
            marker.publish(lambda _: None, "started")
            counts |= stage()
            marker.publish(lambda _: None, tag)
        upstream_version = marker.current().path.rpartition("/")[2]
    return counts
