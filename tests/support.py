"""Test helpers for comparing results and reading sink output."""

import csv
import io
import json
import math
import re
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import numpy as np

from ticketloom.plans.catalog import all_queries
from ticketloom.schemas import SCHEMAS
from ticketloom.sinks.editions import Output
from ticketloom.sources.tables import get_table_path


def limit_settings(limits):
    """Build session settings for the given limits.

    Limiting ``window_rows`` also disables partition coalescing and shrinks Arrow batches, so the
    data spans many partitions and batches.
    """
    settings = {
        f"spark.ticketloom.{name}": str(value) for name, value in limits.items()
    }
    if "window_rows" in limits:
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
        settings["spark.sql.execution.arrow.maxRecordsPerBatch"] = "7"
    return settings


def collect_rows(df):
    """Collect the rows as tuples, with timestamps as timezone-aware datetimes."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def measure_shuffle_bytes(spark, action):
    """Run an action and return its result and the shuffle write bytes from the event log."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        listener_args = (
            "test",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            result = action()
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = "".join(path.read_text() for path in Path(log_dir).rglob("events_*"))
    return result, sum(map(int, re.findall(r'"Shuffle Bytes Written":(\d+)', events)))


def query_rows(spark, name, folder):
    """Run a named query and collect its rows, parsing JSON as its formatting is unspecified."""
    rows = collect_rows(all_queries()[name](spark, folder))
    if name == "download_issues":
        return [(*row[:-1], row[-1] and json.loads(row[-1])) for row in rows]
    return rows


def run_duckdb_query(statement, folder):
    """Run a DuckDB statement against the tables in ``folder`` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(folder, name)).create_view(name)
        table = connection.sql(statement).to_arrow_table()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9)
    return a == b


def _sort_key(row):
    exact_values = (
        value for value in row if not isinstance(value, (float, list, dict))
    )
    return [(value is None, value) for value in exact_values]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row!r}\nexpected {expected_row!r}"
    assert len(actual) == len(expected)


def assert_valid_embeddings(summaries, vectors):
    """Assert that vectors are finite, unit-norm, of one dimension and equal for equal summaries."""
    assert np.allclose(np.linalg.norm(np.array(vectors), axis=1), 1, atol=1e-5)
    assert len(set(zip(summaries, map(tuple, vectors)))) == len(set(summaries))


def read_part_files(spark, folder):
    """Return the text of each part file in an output's current version, sorted by file name."""
    version_dir = Path(Output(spark, folder).current().path)
    return [
        part_file.read_bytes().decode()
        for part_file in sorted(version_dir.glob("part-*"))
    ]


def read_csv_output(spark, folder):
    """Return a CSV output's header and records. Every file must have a BOM and the same header."""
    headers, records = set(), []
    for text in read_part_files(spark, folder):
        assert text.startswith("\N{BYTE ORDER MARK}")
        header, *rows = map(tuple, csv.reader(io.StringIO(text[1:], newline="")))
        headers.add(",".join(header))
        records += rows
    assert len(headers) == 1
    return headers.pop(), records
