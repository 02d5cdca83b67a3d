"""Tests that reading a file in byte-range splits yields the same rows as reading it whole."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, substring_index

from tests.support import assert_same_rows, collect_rows
from ticketloom.operators.allowlist import validate_lines, get_line_errors
from ticketloom.runtime import settings
from ticketloom.sources.issue_csv import validate_sheets, read_sheets, parse_sheet_rows
from ticketloom.sources.tables import read_table
from ticketloom.sources.text_files import read_allowlist_files, read_text_files

LINE_COLUMNS = ("file_id", "line_no", "kind", "vin", "frs")


def read_with_split_size(spark, reader, folder, split_bytes):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        with settings(spark, {"spark.sql.files.maxPartitionNum": "12"}):
            return reader(spark, folder)


def round_trip_files(spark, reader, files, folder, split_bytes):
    """Write the files to disk and read them back as splits with their original file IDs."""
    for file in files:
        (folder / str(file.file_id)).write_bytes(file.file_text.encode())
    file_id = substring_index("file_name", "/", -1).cast("long")
    splits_df = read_with_split_size(spark, reader, folder, split_bytes).withColumn(
        "file_id", file_id
    )
    assert splits_df.agg(F.max("piece")).first()[0] > 5
    return splits_df


@pytest.mark.parametrize("window_rows", [10**6, 4])
def test_split_allowlists_preserve_line_numbers_and_sections(
    spark, awkward, limits, tmp_path, window_rows
):
    with limits(window_rows=window_rows):
        files = awkward.table("allowlist_files")
        lines_df = validate_lines(
            round_trip_files(spark, read_allowlist_files, files, tmp_path, 5)
        )
    assert_same_rows(
        collect_rows(lines_df.where("line_no > 0").select(*LINE_COLUMNS)),
        awkward.allowlist_lines(),
    )
    assert_same_rows(
        collect_rows(get_line_errors(lines_df)), awkward.allowlist_errors()
    )


@pytest.mark.parametrize("piece_length", [1, 23])
def test_long_stored_allowlist_can_split_at_any_line_boundary(
    spark, awkward, piece_length
):
    lines_df = validate_lines(
        read_table(spark, awkward.folder, "allowlist_files"), piece_length
    )
    assert_same_rows(
        collect_rows(lines_df.where("line_no > 0").select(*LINE_COLUMNS)),
        awkward.allowlist_lines(),
    )


def test_split_sheets_preserve_row_numbers_and_headers(spark, awkward, tmp_path):
    files = awkward.table("issue_csv_files")
    parsed_df = parse_sheet_rows(
        round_trip_files(spark, read_text_files, files, tmp_path, 301)
    )
    assert_same_rows(
        collect_rows(parsed_df.where("source_row >= 0")), awkward.read_issue_csv()
    )
    assert_same_rows(
        collect_rows(validate_sheets(parsed_df)), awkward.check_issue_csv()
    )


def test_reads_compressed_files_and_quoted_fields_spanning_splits(
    spark, limits, tmp_path
):
    # Synthetic fields with lines that resemble records or the start of a quoted field.
    rng = random.Random(2)
    fields = ["a", '5" pipe', '"\n"', '"x,\n""y"",z\r\n"', "é語"]
    fields.append('"' + "K-1,quoted\n" * 30 + '"')
    text = "\r\n".join(
        ["Key,Summary", *(",".join(rng.choices(fields, k=2)) for _ in range(80))]
    )
    (tmp_path / "1.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(text.encode()))
    with limits(window_rows=9, broadcast_bytes=0):
        splits_df = read_with_split_size(spark, read_text_files, tmp_path, 37)
        actual = sorted(row[:4] for row in collect_rows(read_sheets(splits_df)))
    records = list(csv.reader(io.StringIO(text, newline="")))[1:]
    assert actual == [
        (file_id, n, *record) for file_id in (1, 2) for n, record in enumerate(records)
    ]
    assert splits_df.agg(F.max(length("file_text"))).first()[0] < len(text) / 50
