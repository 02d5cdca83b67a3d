"""Reads input tables from a data directory.

A table is read from the job output ``<name>`` if present, otherwise from the file or directory
``<name>.parquet``. This lets one job's output directory be the next job's data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ticketloom.errors import require_columns
from ticketloom.schemas import SCHEMAS
from ticketloom.sinks.editions import Table

# Columns that clustering does not require.
_OPTIONAL_COLUMNS = {
    "issue_rows": ("found_datetime", "frs", "tpv", "severity", "vin", "status"),
    "issue_vectors": ("vector_row", "issue_key", "summary"),
}

# Key columns of the tables that jobs upsert into.
TABLE_KEYS = {"issue_vectors": ("source_row",)}

# Tables that are far more expensive to parse than to scan, mapped to their unique key.
_EXPENSIVE_TABLE_KEYS = {"search_pages": "page_id", "raw_issues": "record_id"}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast a DataFrame to a table's declared schema, raising if a required column is missing.

    Values that cannot be cast become null, and extra columns are preserved.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    optional = _OPTIONAL_COLUMNS.get(table_name, ())
    require_columns(
        df, table_name, *(column for column in schema.names if column not in optional)
    )
    present_fields = [field for field in schema if field.name in df.columns]
    fields_to_cast = [
        f for f in present_fields if df.schema[f.name].dataType != f.dataType
    ]
    return df.withColumns(
        {f.name: col(f.name).try_cast(f.dataType) for f in fields_to_cast}
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and apply ``conform_to_schema``."""
    table = Table(spark, f"{data_dir}/{table_name}", TABLE_KEYS.get(table_name, ()))
    raw_df = (
        table.read()
        if table.current()
        else spark.read.parquet(get_table_path(data_dir, table_name))
    )
    df = conform_to_schema(raw_df, table_name)
    cores = spark.sparkContext.defaultParallelism
    # Repartition only if the scan would leave most cores idle, so large tables are never shuffled.
    if table_name in _EXPENSIVE_TABLE_KEYS and 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, _EXPENSIVE_TABLE_KEYS[table_name])
    return df
