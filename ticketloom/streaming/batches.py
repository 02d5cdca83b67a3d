"""Helpers for reading tables as streams and processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketloom.runtime import (
    STATE_STORE_CONFIG,
    MaterializedFrame,
    materialize,
    settings,
)
from ticketloom.schemas import SCHEMAS
from ticketloom.sinks.editions import Output, Table
from ticketloom.sources.tables import conform_to_schema, get_table_path

# Keyword arguments for DataStreamWriter.trigger.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_MIN_ROWS_PER_TASK = 4000
_FILES_PER_CORE = 4


def stream_folder(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip new files with a modification time over a week old.
    return reader.option("maxFileAge", "36500d").parquet(str(source_dir))


def backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Read a stored table as a stream of several micro-batches.

    A directory is read in place, so a restart also picks up newly added files. A single-file table
    is first split into multiple files under ``output_dir``, on the first run only.
    """
    source_path = get_table_path(data_dir, table_name)
    cores = spark.sparkContext.defaultParallelism
    df = conform_to_schema(spark.read.parquet(source_path), table_name)
    if any(file.endswith(f"/{table_name}.parquet") for file in df.inputFiles()):
        staging = Output(spark, f"{output_dir}/arrivals/{table_name}")
        if staging.current() is None:
            row_count = df.count()
            num_splits = num_batches * min(cores, row_count // _MIN_ROWS_PER_TASK + 1)
            staging.publish(
                df.write.option(
                    "maxRecordsPerFile", -(-row_count // num_splits)
                ).parquet
            )
        source_path = staging.current().path
    num_files = len(
        spark.read.schema(SCHEMAS[table_name]).parquet(source_path).inputFiles()
    )
    files_per_batch = min(-(-num_files // num_batches), _FILES_PER_CORE * cores)
    return stream_folder(spark, source_path, table_name, max(1, files_per_batch))


def start_foreach_batch(
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[MaterializedFrame, str], None],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that passes each materialized micro-batch and its tag to ``process_batch``.

    ``process_batch`` must finish by writing to ``table`` with that tag. After a failure Spark
    replays the last batch, which is skipped if the table already has its tag. The state store is
    RocksDB unless the session configures another provider.
    """
    # A stateful stream's session disables adaptive query execution, and therefore skew handling. A
    # union with this empty DataFrame rebinds the batch to the caller's session.
    empty_df = table.spark.range(0).select().limit(0)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, since computing a batch commits the stream's state.
        materialized = materialize(batch_df)
        tag = f"batch{batch_id}"
        if not table.has(tag):
            df = empty_df.unionByName(materialized.frame, allowMissingColumns=True)
            process_batch(MaterializedFrame(df, materialized.metrics), tag)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    missing_config = {
        key: value
        for key, value in STATE_STORE_CONFIG.items()
        if table.spark.conf.get(key, None) is None
    }
    with settings(table.spark, missing_config):
        return writer.option("checkpointLocation", f"{table.folder}/_stream").start()
