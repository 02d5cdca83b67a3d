"""Spark session setup, task size limits and fault-tolerant intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, fields
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from ticketloom.errors import InvalidInput
from ticketloom.functions.vectors import DIMENSION

# Streams keep state for every key, and only the RocksDB store holds it off the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_DEFAULTS = STATE_STORE_CONFIG | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates more classes than the default cache holds, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DIMENSION_SETTING = "spark.ticketloom.dimension"

_LISTED_VALUES = 1000
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("ticketloom")
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. Work that exceeds a limit is split; results are never truncated.

    Each limit is read from the session setting ``spark.ticketloom.<name>``.

    Attributes:
        task_rows: Maximum rows of a group compared pairwise in one task.
        task_values: Maximum vector elements held in one task, at about 16 bytes each.
        task_links: Maximum similar pairs held in one task during clustering.
        window_rows: Maximum rows of a group sorted in one task.
        broadcast_bytes: Maximum measured size at which a lookup table is broadcast.
        code_bits: Bits per element of the quantized codes used to prefilter very large groups.
    """

    task_rows: int = 32_768
    task_values: int = 2**24
    task_links: int = 4_000_000
    window_rows: int = 1_000_000
    broadcast_bytes: int = 64 * 2**20
    code_bits: int = 6

    @classmethod
    def of(cls, spark: SparkSession) -> TaskLimits:
        """Return the limits configured for the session."""
        configured = {
            f.name: spark.conf.get(f"spark.ticketloom.{f.name}", None)
            for f in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in configured.items()
                if value is not None
            }
        )


def get_vector_dimension(spark: SparkSession) -> int:
    """The length that stored vectors must have: the setting ``spark.ticketloom.dimension``."""
    return int(spark.conf.get(DIMENSION_SETTING, str(DIMENSION)))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not sc.master.startswith("local"):
            raise InvalidInput(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="ticketloom-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame materialized to shared storage, with the metrics observed during the write.

    Attributes:
        scratch: The scratch directory, if the DataFrame was written by ``spill``.
    """

    frame: DataFrame
    metrics: dict[str, Any]
    scratch: str | None = None

    @property
    def rows(self) -> int:
        """The number of rows."""
        return self.metrics["rows"]

    @property
    def is_small(self) -> bool:
        """Whether the size is known and within the broadcast limit."""
        size_bytes = self.metrics.get("bytes")
        return (
            size_bytes is not None
            and size_bytes <= TaskLimits.of(self.frame.sparkSession).broadcast_bytes
        )

    def lookup(self) -> DataFrame:
        """Return the DataFrame hinted for a join whose other side may be skewed.

        Small DataFrames are broadcast. Others use a sort-merge join, because adaptive query
        execution can split a skewed partition only when both sides are shuffled. In that case the
        session is also set to force skew join optimization, even if it adds a shuffle.
        """
        if self.is_small:
            return broadcast(self.frame)
        self.frame.sparkSession.conf.set(
            "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
        )
        return self.frame.hint("merge")


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Observe the row count, byte size and given aggregates during the next action on ``frame``."""
    metrics["rows"] = count("*")
    if size_expr := _row_size_sql(
        {f"`{field.name}`": field.dataType for field in frame.schema}
    ):
        metrics["bytes"] = expr(f"coalesce(sum({size_expr}), 0)")
    observation = Observation()
    return (
        frame.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        observation,
    )


def materialize(frame: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Write ``frame`` to a reliable checkpoint, collecting the metrics in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    observed_df, observation = observe_metrics(frame, **metrics)
    return MaterializedFrame(observed_df.checkpoint(), observation.get)


def spill(frame: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize ``frame`` as Parquet. Use this for wide rows and for iterative state.

    Parquet allows column pruning downstream and resets the size estimate to the actual size. A
    checkpoint instead inherits its plan's estimate, which every join multiplies until query
    planning stalls.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_dir(spark, "spill")
    observed_df, observation = observe_metrics(frame, **metrics)
    observed_df.write.parquet(scratch_dir)
    return MaterializedFrame(
        spark.read.schema(frame.schema).parquet(scratch_dir),
        observation.get,
        scratch_dir,
    )


def lookup(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and return it with the join hint from ``MaterializedFrame.lookup``."""
    return materialize(frame).lookup()


def repartition_for_compute(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-heavy rows with an explicit partition count to prevent AQE coalescing."""
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return frame.repartition(max(cores, min(shuffle_partitions, 4 * cores)), *keys)


def has_exchange(frame: DataFrame) -> bool:
    """Return whether the physical plan of ``frame`` contains a shuffle or broadcast exchange."""
    return "Exchange " in frame._jdf.queryExecution().executedPlan().toString()


def repartition_and_sort(frame: DataFrame, column: str) -> DataFrame:
    """Rebalance and sort each partition by ``column`` to enable Parquet data skipping."""
    return frame.hint("rebalance", column).sortWithinPartitions(column)


def among(frame: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches all non-null ``column`` values in ``frame``.

    Uses an IN list if there are few distinct values, and a min/max range otherwise.
    """
    values = frame.select(column).distinct().limit(_LISTED_VALUES + 1).collect()
    if len(values) <= _LISTED_VALUES:
        return col(column).isin([row[0] for row in values])
    return col(column).between(*frame.agg(F.min(column), F.max(column)).first())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _row_size_sql(columns: dict[str, DataType]) -> str | None:
    """Return SQL estimating the columns' in-memory bytes per row, or None if that is expensive."""
    terms = [f"{16 * len(columns)}L"]
    for name, dtype in columns.items():
        if isinstance(dtype, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, _FIXED_WIDTH_TYPES
        ):
            terms.append(f"8L * coalesce(array_size({name}), 0)")
        elif isinstance(dtype, StructType):
            terms.append(
                _row_size_sql(
                    {f"{name}.`{field.name}`": field.dataType for field in dtype}
                )
            )
        elif not isinstance(dtype, _FIXED_WIDTH_TYPES):
            return None
    return " + ".join(terms) if all(terms) else None
