"""Shared Spark helpers for the operators: unique keys, intermediate results and added columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from ticketloom.errors import require_columns
from ticketloom.llm.symbols import CHUNK_BYTES, chunks
from ticketloom.ordering import number_rows
from ticketloom.runtime import MaterializedFrame, settings, spill

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep batches small: each is buffered several times, and tasks process small chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
# Scratch directories created by ``store`` in the innermost ``self_cleaning`` or ``run_stages``.
_STEPS: ContextVar[list[str]] = ContextVar("steps")


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique key that preserves the order of their ids.

    The key is ``doc_id`` if that column is unique and non-null. Otherwise it is a surrogate key:
    the row number, ordered by id.

    Attributes:
        rows: The documents, with an added key column.
        key: The name of the key column.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Assign each document a unique key. Reads only ``doc_id`` if it is unique and non-null."""
        require_columns(docs, "documents", "doc_id", "text")
        key = _unused_column_name(docs)
        doc_id = col("doc_id").try_cast("long")
        num_rows, num_distinct_ids = docs.agg(
            count("*"), count_distinct(doc_id)
        ).collect()[0]
        if num_distinct_ids == num_rows:
            return cls(docs.select("*", doc_id.alias(key)), key)
        wrapped_df = docs.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("n")
        )
        sort_keys = [col("row.doc_id").asc_nulls_last(), xxhash64(to_json("row")), "n"]
        return cls(number_rows(wrapped_df, sort_keys, key).select("row.*", key), key)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the key, aliased as ``doc``, and the given columns."""
        return self.rows.select(col(self.key).alias("doc"), *columns)

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join the documents to ``results``, which must have at most one row per ``doc``."""
        result_columns = [name for name in results.columns if name != "doc"]
        keyed_df = results.withColumnRenamed("doc", self.key)
        return (
            self.rows.drop(*result_columns)
            .join(keyed_df, self.key, "left")
            .drop(self.key)
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Drop each ``doc`` listed in ``excluded_df``. If there are few, no text is shuffled."""
        keys = store(excluded_df.select(col("doc").alias(self.key))).lookup()
        return self.rows.join(keys, self.key, "left_anti").drop(self.key)


def store(frame: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Write ``frame`` to shared scratch storage, splitting skewed joins and freeing shuffle files."""
    with settings(frame.sparkSession, _STEP_SETTINGS):
        stored = spill(frame, **metrics)
    _STEPS.get([]).append(stored.scratch)
    return stored


def delete_step(step: MaterializedFrame) -> None:
    """Delete the files written by ``store``. Call only when nothing will read them again."""
    _delete_step_dirs(step.frame.sparkSession, [step.scratch])


def self_cleaning(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to ``store`` its output and then delete its intermediate results."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _STEPS.set(step_dirs := [])
        try:
            frame = job(*args, **kwargs)
        finally:
            _STEPS.reset(token)
        result = store(frame).frame
        _delete_step_dirs(frame.sparkSession, step_dirs)
        return result

    return wrapper


def run_stages(
    frame: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run and ``store`` the stages in order, deleting earlier intermediate results after each."""
    token = _STEPS.set(step_dirs := [])
    try:
        for stage in stages:
            frame = store(stage(frame)).frame
            _delete_step_dirs(frame.sparkSession, step_dirs[:-1])
            del step_dirs[:-1]
    finally:
        _STEPS.reset(token)
    return frame


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns of the same name.

    The struct passes through ``explode``, so it is evaluated once however its fields are used.
    """
    name = _unused_column_name(docs)
    df = docs.select("*", explode(array(struct_col)).alias(name))
    return df.drop(*df.schema[name].dataType.names).select("*", f"{name}.*").drop(name)


def sql_let(body: str, /, **bindings: str) -> str:
    """Wrap the SQL ``body`` in let-bindings, each evaluated once and visible to later bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks, sized by the first input column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunks(columns[0], chunk_bytes)
        results = [func(*(column[chunk] for column in columns)) for chunk in slices]
        # Workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def choose_group_count(frame: DataFrame, num_items: int, max_group_size: int) -> int:
    """Return the group count needed for ``max_group_size``, at least one per shuffle partition."""
    shuffle_partitions = int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, -(-num_items // max_group_size))


def _delete_step_dirs(spark: SparkSession, step_dirs: list[str]) -> None:
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, step_dirs):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _unused_column_name(frame: DataFrame) -> str:
    existing_names = {column.lower() for column in frame.columns}
    name = "_doc"
    while name in existing_names:
        name += "_"
    return name
