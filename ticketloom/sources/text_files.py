"""Reads text files as DataFrames of *chunks*, so that no task has to load a whole file.

A chunk is a sequence of complete lines. Its columns are ``file_id``, ``piece`` (its 0-based index
in the file), ``file_text`` and ``is_cut`` (false if it is the file's only chunk). The byte-order
mark is stripped. Any function that accepts a DataFrame of files also accepts one of chunks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    to_date,
    when,
)

from ticketloom.functions.text import drop_byte_order_mark, null_to_empty
from ticketloom.kernels.batches import joined, assign_run_ids, run_starts
from ticketloom.ordering import number_rows, rank_within, with_totals
from ticketloom.runtime import materialize, spill

# Approximate chunk length. A chunk ends with the first line that crosses it.
CHUNK_LENGTH = 2**20


def read_text_files(
    spark: SparkSession,
    path: str,
    any_line_end: bool = False,
    piece_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Read the files under a path or glob pattern as chunks. Raises if the path does not exist.

    Spark splits the files into byte ranges, and each task concatenates the lines that start in its
    split. Only chunk positions are shuffled, to assign indexes. An empty file yields one empty
    chunk, and every line ends in a line feed, including the last line of a file.

    Args:
        any_line_end: Whether to also treat CR and CRLF as line endings, normalizing them to LF.

    Returns:
        Chunks with ``file_name`` and ``modified_at``. File IDs start at 1, in file name order.
    """
    lines = spark.read.text(str(path), lineSep=None if any_line_end else "\n").select(
        input_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("line"),
        col("_metadata.file_modification_time").alias("modified_at"),
        concat("value", lit("\n")).cast("binary").alias("file_text"),
    )

    def concat_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["file_text"]).to_numpy()
            chunk_ids = (np.cumsum(sizes) - sizes) // piece_length
            chunk_starts = run_starts(
                chunk_ids + assign_run_ids(batch, ["file_name", "start"])
            )
            text = joined(batch["file_text"], [*chunk_starts, batch.num_rows])
            yield batch.drop_columns("file_text").take(chunk_starts).append_column(
                "file_text", text
            )

    binary_chunks = lines.mapInArrow(concat_lines, lines.schema.toNullable())
    chunks = spill(
        binary_chunks.withColumn("file_text", col("file_text").cast("string"))
    )
    chunk_keys = ["file_name", "start", "line"]
    ranked = rank_within(
        chunks.frame.select(*chunk_keys),
        chunk_keys[:1],
        chunk_keys[1:],
        "piece",
        chunks.rows,
    )
    ranked = with_totals(
        ranked, chunk_keys[:1], {"is_cut": F.max(col("piece") > 1)}, chunks.rows
    )

    # Empty files yield no rows, so take the names from Spark's file listing, within the JVM.
    listing = Column(spark._jvm.functions.lit(lines._jdf.inputFiles()))
    file_names = spark.range(1, numPartitions=1).select(posexplode(sort_array(listing)))
    file_names = file_names.selectExpr("pos + 1L AS file_id", "col AS file_name")
    index = file_names.join(
        ranked.withColumn("piece", col("piece") - 1), "file_name", "left"
    )
    index = materialize(index.fillna({"piece": 0, "is_cut": False}))
    empty_files = index.frame.where("start IS NULL").withColumn("file_text", lit(""))
    return (
        chunks.frame.join(index.lookup(), chunk_keys)
        .unionByName(empty_files, True)
        .drop(*chunk_keys[1:])
    )


def split_files_into_chunks(
    files: DataFrame, any_line_end: bool = False, piece_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Split each file's ``file_text`` into chunks. Already chunked input is returned unchanged."""
    if "piece" in files.columns:
        return files
    rest_of_line = r"[^\r\n]*+\r?\n?" if any_line_end else r"[^\n]*+\n?"
    text = null_to_empty(drop_byte_order_mark("file_text"))
    chunks = regexp_extract_all(
        text, lit(f"(?s).{{1,{piece_length}}}+{rest_of_line}"), 0
    )
    needs_split = (length("file_text") > piece_length).eqNullSafe(True)
    exploded = posexplode(when(needs_split, chunks).otherwise(array(text))).alias(
        "piece", "file_text"
    )
    return files.select(
        *files.drop("file_text").columns, needs_split.alias("is_cut"), exploded
    )


def get_file_names(files: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``file_name`` for each file in a DataFrame of files or chunks."""
    name_sql = "file_name" if "file_name" in files.columns else "string(file_id)"
    first_chunks = files.where("piece = 0") if "piece" in files.columns else files
    return first_chunks.selectExpr("file_id", f"{name_sql} AS file_name")


def read_allowlist_files(spark: SparkSession, path: str) -> DataFrame:
    """Read allowlist chunks with ``team`` (parent directory) and ``listed_on`` (date modified)."""
    return read_text_files(spark, path, any_line_end=True).withColumns(
        {
            "team": element_at(split("file_name", "/"), -2),
            "listed_on": to_date("modified_at"),
        }
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's files in name order, returning a global 1-based ``line_no`` and ``line``."""
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    sort_keys = ["file_name", "file_block_start", "place"]
    return number_rows(lines, sort_keys, "line_no", start=1).select("line_no", "line")
