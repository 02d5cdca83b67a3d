"""Parquet directories that are hash-bucketed by one column and sorted by it within each bucket.

Two tables with the same bucket layout can be joined on that column without a shuffle or sort. Spark
reads bucketing metadata only from its catalog, so a directory is temporarily registered as an
external table to write it or to plan its scan. The layout itself is stored alongside the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Target uncompressed size of a bucket, which is written or read by a single task.
BUCKET_BYTES = 512 * 2**20


@dataclass(frozen=True)
class BucketLayout:
    """A bucketing spec. ``column`` should be unique, as all rows with one value share a file."""

    column: str
    count: int

    @classmethod
    def sized(cls, spark: SparkSession, column: str, table_bytes: int) -> BucketLayout:
        """Choose a power-of-two bucket count based on the table size and default parallelism."""
        target_buckets = max(
            -(-table_bytes // BUCKET_BYTES), spark.sparkContext.defaultParallelism
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            column,
            1 << min((target_buckets - 1).bit_length(), max_buckets.bit_length() - 1),
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so that ``write`` produces one file for each."""
        return df.repartition(self.count, self.column)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame repartitioned by ``arrange`` to a new directory."""
        writer = df.write.bucketBy(self.count, self.column).sortBy(self.column)
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path, maxRecordsPerFile=0)

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a directory created by ``write``, exposing its bucketing and sort order to Spark."""
        spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        bucket_clause = f"CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`)"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" {bucket_clause} INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name. The table is dropped on exit, but its files remain."""
    table_name = f"ticketloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
