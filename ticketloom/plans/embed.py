"""Jobs that generate, validate and refresh embeddings of issue summaries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, size, when

from ticketloom.encoders import Encoder, hashed_words, sentence_transformer_encoder
from ticketloom.errors import InvalidInput, require_columns
from ticketloom.functions.text import is_blank
from ticketloom.functions.vectors import unit_vector
from ticketloom.learning import text_encoder
from ticketloom.learning.text_encoder import SubwordEncoder, distil_encoder
from ticketloom.operators import alignment
from ticketloom.operators.embedding import (
    BATCH_SIZE,
    embed,
    refresh,
    compute_vector_changes,
)
from ticketloom.plans.common import (
    JobResult,
    read_aligned_issues,
    finish_job,
    read_issues_and_vectors,
    resolve_output_dir,
)
from ticketloom.runtime import (
    run_concurrently,
    materialize,
    spill,
    get_vector_dimension,
)
from ticketloom.schemas import ISSUE_HEADERS
from ticketloom.sinks.buckets import BucketLayout
from ticketloom.sinks.editions import Table
from ticketloom.sinks.text import write_csv
from ticketloom.sources.issue_csv import parse_sheet_rows
from ticketloom.sources.tables import TABLE_KEYS, read_table
from ticketloom.sources.text_files import get_file_names

log = logging.getLogger(__name__)

# Maps column names to their headers in the metadata CSV.
METADATA_HEADERS = {
    "source_row": "Source row",
    "issue_key": "Key",
    "summary": "Summary",
}

# Name of the encoder that produced the issue_vectors table.
STORED_ENCODER = "SEM-64"

DEFAULT_ENCODER = hashed_words()

# Approximate size of one issue row or of one vector's metadata.
_ROW_BYTES = 256


def choose_row_buckets(
    spark: SparkSession, row_count: int, dimension: int
) -> BucketLayout:
    """Choose a shared bucket layout for a table of ``row_count`` issues and its vector table."""
    return BucketLayout.sized(
        spark, "source_row", row_count * (_ROW_BYTES + 4 * dimension)
    )


def run_embed(
    issues: DataFrame,
    output_dir: str,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
    single_file: bool = False,
    buckets: BucketLayout | None = None,
) -> JobResult:
    """Write a unit vector per non-blank summary to ``issue_vectors`` and export ``metadata_csv``.

    Args:
        issues: Must have ``source_row`` and ``summary``; ``file_id`` and ``issue_key`` are optional.
        buckets: The issue table's bucket layout, so the two tables can be joined without a shuffle.

    Raises:
        InvalidInput: If the input is non-empty but no issue has a summary. Previous outputs
            remain current.
    """

    def validate_metrics(metrics: dict) -> None:
        if not metrics["rows"] and not issues.isEmpty():
            raise InvalidInput("none of the issues has a summary")

    require_columns(issues, "the issue table", "source_row", "summary")
    columns = [
        name for name in ("file_id", *METADATA_HEADERS) if name in issues.columns
    ]
    table = Table(issues.sparkSession, f"{output_dir}/issue_vectors")
    vectors = table.replace(
        embed(issues.select(*columns), encoder, batch_size),
        check=validate_metrics,
        buckets=buckets,
        dimension=F.max(size("embedding")),
        keys=count("issue_key" if "issue_key" in columns else lit(None)),
    )

    headers = dict(METADATA_HEADERS)
    if not vectors.metrics["keys"]:
        del headers["issue_key"]
    sort_columns = [name for name in ("file_id", "source_row") if name in columns]
    metadata_path = write_csv(
        vectors.frame, f"{output_dir}/metadata_csv", headers, sort_columns, single_file
    )
    counts = {"vectors": vectors.rows, "dimension": vectors.metrics["dimension"]}
    paths = {"vector_table": table.current().path, "metadata_csv": metadata_path}
    return finish_job("embed", vectors.frame, counts, **paths)


def run_embed_sheets(
    files: DataFrame,
    output_dir: str,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
    single_file: bool = False,
    stop_on_faults: bool = False,
    also_needed: Sequence[str] = (),
) -> JobResult:
    """Validate issue sheets and embed their summaries with ``run_embed``.

    Sheets that lack a Summary column, have only blank summaries or lack a column in ``also_needed``
    are rejected and recorded in ``refused_sheets``. Rejections fail the job before embedding starts
    if ``stop_on_faults`` is set or no valid sheet remains.
    """
    is_record = col("source_row") >= 0
    columns = dict.fromkeys(["file_id", *METADATA_HEADERS, *also_needed])
    parsed = materialize(
        parse_sheet_rows(files).select(*columns), sheets=count_if(~is_record)
    )
    reason = when(count("summary") == 0, "no_summary_column")
    reason = reason.when(count_if(is_record & ~is_blank("summary")) == 0, "no_summary")
    for name in also_needed:
        reason = reason.when(
            count(name) == 0, f"no_{ISSUE_HEADERS[name].lower()}_column"
        )
    file_names = get_file_names(files)
    rejected_table = Table(files.sparkSession, f"{output_dir}/refused_sheets")
    rejected = rejected_table.replace(
        file_names.join(
            parsed.frame.groupBy("file_id").agg(reason.alias("reason")).dropna(),
            "file_id",
        ),
        first=expr(
            "min_by(file_name || ' has ' || replace(reason, '_', ' '), file_id)"
        ),
    )
    message = f"refused {rejected.rows} sheets; {rejected.metrics['first']}; see {rejected_table.folder}"
    records = parsed.frame.where(is_record)
    if rejected.rows and (stop_on_faults or rejected.rows == parsed.metrics["sheets"]):
        raise InvalidInput(message)
    if rejected.rows:
        log.warning(message)
    if rejected.rows and also_needed:
        records = records.join(rejected.lookup(), "file_id", "left_anti")
    result = run_embed(records, output_dir, encoder, batch_size, single_file)
    return JobResult(
        result.rows, result.counts | {"refused_sheets": rejected.rows}, result.paths
    )


def embed_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Embed each summary in the issue sheets as a unit vector. The default encoder is lexical."""
    files = read_table(spark, data_dir, "issue_csv_files")
    return run_embed_sheets(
        files, resolve_output_dir(spark, output_dir), encoder, batch_size
    ).rows


def embed_semantic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run ``embed_summaries`` with the pretrained multilingual model, which must be installed."""
    return embed_summaries(
        spark, data_dir, output_dir, sentence_transformer_encoder(), batch_size
    )


def embed_learned_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``embed_summaries`` with an encoder distilled from the stored vectors.

    The resulting embeddings can be used to search the stored vectors.
    """
    output_path = resolve_output_dir(spark, output_dir)
    encoder = learn_encoder(
        read_aligned_issues(spark, data_dir, "summary"), output_path
    )
    return embed_summaries(
        spark, data_dir, output_path, encoder, text_encoder.BATCH_SIZE
    )


def learn_encoder(issues: DataFrame, output_dir: str) -> SubwordEncoder:
    """Train an encoder on aligned issues and write its embedding table to ``word_vectors``."""
    spark = issues.sparkSession
    encoder = distil_encoder(issues)
    Table(spark, f"{output_dir}/word_vectors").replace(encoder.table(spark))
    return encoder


def refresh_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
    stored_encoder: str = STORED_ENCODER,
    batch_size: int = BATCH_SIZE,
    one_encoder: bool = False,
) -> DataFrame:
    """Refresh ``issue_vectors``, encoding only issues that are new, edited or have invalid vectors.

    The first run does a full load of the table in the output directory. Later runs upsert their
    changes by source row and skip the write if nothing changed.
    """
    issues, vectors = read_issues_and_vectors(spark, data_dir)
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/issue_vectors",
        TABLE_KEYS["issue_vectors"],
    )
    if table_exists := table.current() is not None:
        vectors = table.read()
    refreshed = spill(
        refresh(issues, vectors, encoder, stored_encoder, batch_size, one_encoder),
        encoded=expr("count_if(action != 'kept')"),
        mixed=expr("min(encoder) != max(encoder)"),
    )
    if table_exists:
        changes = materialize(compute_vector_changes(vectors, refreshed.frame))
        if changes.rows:
            table.upsert(changes.frame)
    else:
        table.replace(refreshed.frame.drop("action"))
    log.info("encoded %(encoded)d of %(rows)d summaries", refreshed.metrics)
    if refreshed.metrics["mixed"]:
        log.warning(
            "the table now mixes encoders, which clustering refuses; see one_encoder"
        )
    return refreshed.frame


def vector_faults(
    spark: SparkSession, data_dir: str, dimension: int | None = None
) -> DataFrame:
    """Return every malformed, orphaned, duplicate or stale stored vector with all of its errors."""
    return alignment.find_vector_errors(
        *read_issues_and_vectors(spark, data_dir), dimension
    )


def align_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int | None = None,
) -> DataFrame:
    """Join issues to their valid vectors, cleaning key and program and L2-normalizing each vector.

    Logs the number of invalid vectors and, if ``output_dir`` is set, lists them in ``vector_faults``.
    """
    aligned = alignment.align(
        *read_issues_and_vectors(spark, data_dir), dimension=dimension
    )
    if output_dir:
        Table(spark, f"{output_dir}/vector_faults").replace(aligned.faults)
    return aligned.issues.withColumn("embedding", unit_vector("embedding"))


def run_colocation(
    issues: DataFrame, vectors: DataFrame, output_dir: str, dimension: int | None = None
) -> JobResult:
    """Write ``issue_rows`` and ``issue_vectors`` with identical bucketing on ``source_row``.

    Jobs that use the output as their data directory can join the two without a shuffle, even after
    ``refresh_vectors``. Vectors with a null or duplicate source row cannot be matched to an issue
    and could skew a bucket, so they go to ``unplaced_vectors``. All other rows are written as is.
    """
    spark = issues.sparkSession
    buckets = choose_row_buckets(
        spark, issues.count(), dimension or get_vector_dimension(spark)
    )
    joinable, unjoinable = alignment.split_joinable_vectors(vectors)
    table_names = ("issue_rows", "issue_vectors", "unplaced_vectors")
    tables = [Table(spark, f"{output_dir}/{name}") for name in table_names]
    write_results = run_concurrently(
        spark,
        lambda: tables[0].replace(issues, buckets=buckets),
        lambda: tables[1].replace(joinable, buckets=buckets),
        lambda: tables[2].replace(unjoinable),
    )
    counts = {name: result.rows for name, result in zip(table_names, write_results)}
    paths = {name: table.current().path for name, table in zip(table_names, tables)}
    return finish_job(
        "co-location",
        write_results[1].frame,
        counts | {"buckets": buckets.count},
        **paths,
    )


def colocate_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int | None = None,
) -> DataFrame:
    """Write issues and vectors with identical bucketing, then join them without a shuffle."""
    output_path = resolve_output_dir(spark, output_dir)
    run_colocation(*read_issues_and_vectors(spark, data_dir), output_path, dimension)
    return align_vectors(spark, output_path, dimension=dimension)


def embedding_coverage(
    spark: SparkSession, data_dir: str, dimension: int | None = None
) -> DataFrame:
    """Count issues per program with a valid, up-to-date vector, and break down the rest by reason."""
    states = alignment.classify_vector_states(
        *read_issues_and_vectors(spark, data_dir), dimension
    )
    return alignment.coverage_by_program(states)
