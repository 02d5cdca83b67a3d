"""Tests for versioned tables, ordered text files, CSV I/O and the underlying ordering helpers."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, desc, lit, xxhash64

from tests.support import (
    assert_same_rows,
    collect_rows,
    read_csv_output,
    read_part_files,
)
from ticketloom.errors import InvalidInput
from ticketloom.ordering import look_back, number_rows
from ticketloom.sinks import editions
from ticketloom.sinks.editions import DELETED_COLUMN, Table
from ticketloom.sinks.text import write_csv, write_lines
from ticketloom.sources.issue_csv import (
    read_sheets,
    read_written_records,
    parse_sheet_rows,
)
from ticketloom.sources.tables import conform_to_schema, read_table
from ticketloom.sources.text_files import read_lines, read_text_files

# Synthetic values that exercise edge cases in CSV writers and readers.
EDGE_CASE_STRINGS = [
    "",
    None,
    " x ",
    "a,b",
    '"',
    'say ""',
    "\r",
    "a\r\nb\n",
    "C:\\",
    "#",
    "NA",
    "05",
    "\0",
]


def test_upserts_replace_and_delete_by_key_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(editions, "MAX_CHANGED_EDITIONS", 3)
    table = Table(spark, tmp_path, ["key"])

    def upsert(*rows):
        table.upsert(
            spark.createDataFrame(
                rows, f"key string, value int, {DELETED_COLUMN} boolean"
            ),
            "t",
        )
        return sorted(collect_rows(Table(spark, tmp_path, ["key"]).read()))

    table.replace(
        spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "key string, value int")
    )
    assert upsert(("a", 2, False), ("a", 3, None), ("b", 0, True)) == [
        ("a", 2),
        ("a", 3),
        ("c", 1),
    ]
    assert upsert(("a", 4, False), ("b", 5, False)) == [("a", 4), ("b", 5), ("c", 1)]
    assert upsert(("a", 0, True)) == [("b", 5), ("c", 1)]
    assert [(edition.kind, edition.tag) for edition in table.editions()] == [
        ("full", "t")
    ]


@pytest.mark.parametrize("key", [["id"], []])
def test_compacts_small_writes_without_rewriting_large_table(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(editions, "MAX_CHANGED_EDITIONS", 3)
    table = Table(spark, tmp_path, key)
    table.replace(spark.range(50_000).select("id", xxhash64("id").alias("value")))
    for row_id in range(5):
        df = spark.createDataFrame([(row_id, 0)], "id long, value long")
        if key:
            table.upsert(df.withColumn(DELETED_COLUMN, lit(row_id == 0)))
        else:
            table.append(df)
    kind = "changed" if key else "appended"
    assert (
        tmp_path / "_CURRENT"
    ).read_text() == f"edition-000008 {kind}\nedition-000001 full\n"
    counts = (
        Table(spark, tmp_path, key)
        .read()
        .selectExpr("count(*)", "count_if(value = 0)")
        .first()
    )
    assert tuple(counts) == ((49_999, 4) if key else (50_005, 5))


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, tmp_path, ["id"])
    with pytest.raises(InvalidInput):
        table.read()
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stop'), id) AS id"
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
        assert Table(spark, tmp_path, ["id"]).read().count() == 3
    table.upsert(spark.range(5))
    assert table.read().count() == 5
    assert (tmp_path / "notes.txt").read_text() == "not ours"


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_order_and_values(
    spark, limits, tmp_path, single_file
):
    rows = [
        (n, a, b)
        for n, (a, b) in enumerate(
            (a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS
        )
    ]
    df = spark.createDataFrame(rows[::-1], "n int, issue_key string, summary string")
    headers = {"issue_key": "Key", "summary": "Summary"}
    with limits(window_rows=1):
        path = write_csv(df, tmp_path, headers, ["n"], single_file, records_per_file=20)
    expected = [(a or "", b or "") for _, a, b in rows]
    assert (len(read_part_files(spark, tmp_path)) == 1) == single_file
    assert read_csv_output(spark, tmp_path) == ("Key,Summary", expected)
    actual = sorted(collect_rows(read_sheets(read_text_files(spark, path))))
    assert [row[2:4] for row in actual] == expected
    assert (
        dict(collect_rows(read_written_records(spark, path)))[
            2 * len(EDGE_CASE_STRINGS) + 4
        ]
        == ' x ,""""'
    )


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    lines = spark.range(3000).selectExpr(
        "id", "if(id % 7 = 0, '', 'a\r' || id) AS line"
    )
    path = write_lines(lines.repartition(5), tmp_path, ["id"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        actual = collect_rows(read_lines(spark, path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(actual, collect_rows(lines.selectExpr("id + 1", "line")))


def test_read_text_files_includes_empty_files(spark, tmp_path):
    (tmp_path / "b đ.txt").write_text("two\nlines")
    (tmp_path / "a.txt").touch()
    files = read_text_files(spark, tmp_path).select("file_id", "file_text")
    assert sorted(collect_rows(files)) == [(1, ""), (2, "two\nlines\n")]
    with pytest.raises(AnalysisException):
        read_text_files(spark, Path(tmp_path, "missing"))


def test_large_csv_files_parse_correctly_in_chunks(spark, awkward):
    df = parse_sheet_rows(
        read_table(spark, awkward.folder, "issue_csv_files"), piece_length=1000
    )
    assert_same_rows(
        collect_rows(df.where("source_row >= 0")), awkward.read_issue_csv()
    )


@pytest.mark.parametrize("piece_length", [1, 17, 10**6])
def test_csv_parsing_is_independent_of_chunk_boundaries(spark, piece_length):
    rng = random.Random(1)
    fields = ["a", '5" pipe', "", '"x\ny"', '"\n\n"""', '"a,""\r\n"",b\nc"', '""', "é"]
    lines = ["Key,Summary", *(",".join(rng.choices(fields, k=2)) for _ in range(200))]
    text = "\n" * 20 + "".join(
        line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines
    )
    files = spark.createDataFrame(
        [(1, text), (2, "\n" * 40)], "file_id long, file_text string"
    )
    actual = sorted(
        row[:4]
        for row in collect_rows(parse_sheet_rows(files, piece_length=piece_length))
    )
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    assert actual.pop() == (2, -1, None, None)
    assert actual == [
        (1, row_number, *record) for row_number, record in enumerate(records, -1)
    ]


def test_read_sheets_handles_long_fields_and_na_values(spark):
    long_field = 'a "b",\n' * 40_000
    text = 'Summary,Key\n"' + long_field.replace('"', '""') + '",NA\nNone,05'
    files = spark.createDataFrame([(1, text)], "file_id bigint, file_text string")
    actual = sorted(collect_rows(read_sheets(files, na_values=["NA"])))
    assert [row[2:4] for row in actual] == [("", long_field), ("05", "None")]


def test_conform_to_schema_casts_types_and_rejects_missing_columns(spark):
    raw_df = spark.createDataFrame(
        [("x", [1.0]), ("7", [2.0])], ["source_row", "embedding"]
    )
    conformed_df = conform_to_schema(raw_df, "issue_vectors")
    assert conformed_df.dtypes == [
        ("source_row", "bigint"),
        ("embedding", "array<float>"),
    ]
    assert collect_rows(conformed_df) == [(None, [1.0]), (7, [2.0])]
    with pytest.raises(InvalidInput, match="source_row"):
        conform_to_schema(raw_df.drop("source_row"), "issue_vectors")


@pytest.mark.parametrize("window_rows", [10**6, 5])
def test_window_helpers_are_independent_of_partition_size(spark, limits, window_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), n, n if rng.random() < 0.02 else None)
        for n in range(300)
    ]
    df = spark.createDataFrame(rows, "g string, n int, v int")
    with limits(window_rows=window_rows):
        sums = {"total": col("v")}
        lasts = {"last": col("v")}
        actual = collect_rows(look_back(df, ["g"], [desc("n")], sums=sums, lasts=lasts))
        numbered = collect_rows(
            number_rows(df.select("n"), [desc("n")], "number", start=1)
        )
    non_null_rows = [row for row in rows if row[2] is not None]
    preceding = [
        [v for g, m, v in non_null_rows if g == group and m > n] for group, n, _ in rows
    ]
    assert_same_rows(
        actual,
        [
            (*row, sum(values), min(values, default=None))
            for row, values in zip(rows, preceding)
        ],
    )
    assert_same_rows(numbered, [(n, 300 - n) for n in range(300)])
