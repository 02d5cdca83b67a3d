"""Parse issue sheets: CSV files of tickets, each with its own header.

Spark's CSV reader assumes one column order for all files in a directory, provides no record
numbers, and cannot split a file with multiline fields. Sheets are therefore read as chunks using
``text_files`` and parsed with Spark's string functions. Types are never inferred.

A chunk may start inside a quoted field, so its final quote state is computed for both possible
initial states. Chaining these states gives the true record boundaries. Text that continues an
earlier record is then moved to the chunk where that record began, and all chunks are parsed in
parallel.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from ticketloom.functions.text import drop_byte_order_mark, is_blank, null_to_empty
from ticketloom.ordering import look_back, number_rows
from ticketloom.runtime import lookup, spill, repartition_for_compute
from ticketloom.schemas import ISSUE_HEADERS
from ticketloom.sources.text_files import CHUNK_LENGTH, split_files_into_chunks

REQUIRED_CLUSTERING_COLUMNS = ("issue_key", "program", "summary")

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_TO_CLOSING_QUOTE = r'(?:[^"]++|"")*+"'
_CLOSED_FIELD = rf'(?:"{_TO_CLOSING_QUOTE}|(?!"))[^,\n]*+'
# Matches text that both starts and ends outside quotes.
_CLOSED_TEXT = rf"\A(?:{_CLOSED_FIELD}(?:[,\n]|\z))*+\z"
# Matches text that starts inside quotes, up to the end of its first record.
_REST_OF_RECORD = rf"\A{_TO_CLOSING_QUOTE}[^,\n]*+(?:,{_CLOSED_FIELD})*+\n"


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, header first, dropping line terminators and empty lines."""
    return _extract_records(drop_byte_order_mark(text))


def parse_csv_fields(record: Column) -> Column:
    """Parse a CSV record into its field values. Backslash is not an escape character."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    unquoted_fields = when(record.contains('"'), transform(fields, unquote))
    return unquoted_fields.otherwise(split(record, ","))


def parse_sheet_rows(
    files: DataFrame, na_values: Sequence[str] = (), piece_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Parse the same records as ``read_sheets``, plus a header row per file with ``source_row`` -1.

    In every row, including the header row, a column is null if and only if the file lacks it. The
    files are scanned once.
    """
    chunks_df = split_files_into_chunks(files, piece_length=piece_length)
    chunks_df = chunks_df.selectExpr("file_id", "is_cut", "piece", "file_text AS text")
    chunks = spill(chunks_df, cut=count_if("is_cut"))

    unsplit_df = chunks.frame.where("NOT is_cut").select(
        "file_id", _extract_records("text").alias("records")
    )
    runs = unsplit_df.select(
        "file_id",
        _find_header_positions().alias("places"),
        lit(0).alias("first"),
        "records",
    )
    if chunks.metrics["cut"]:
        runs = runs.unionByName(
            _parse_record_runs(chunks.frame.where("is_cut"), chunks.metrics["cut"])
        )
    exploded_records = posexplode_outer("records").alias("number", "record")
    records = runs.select("file_id", "places", "first", exploded_records)

    def get_field_value(index: int) -> Column:
        position = col("places")[index]
        text = null_to_empty(get("fields", position - 1))
        if na_values:
            text = when(text.isin(*na_values), "").otherwise(text)
        return when(position > 0, text)

    return records.withColumn("fields", parse_csv_fields(col("record"))).select(
        "file_id",
        expr("first + coalesce(number, 0) - 1L").alias("source_row"),
        *(
            get_field_value(index).alias(name)
            for index, name in enumerate(ISSUE_HEADERS)
        ),
    )


def read_sheets(files: DataFrame, na_values: Sequence[str] = ()) -> DataFrame:
    """Parse ``file_text`` into one row per record, with a 0-based ``source_row`` per ``file_id``.

    Columns are matched by exact header. A column missing from a file is null, and an empty or
    missing field is ``''``. All other text is preserved, unless it is one of ``na_values``.
    """
    return parse_sheet_rows(files, na_values).where("source_row >= 0")


def validate_sheets(df: DataFrame) -> DataFrame:
    """Report whether each file from ``parse_sheet_rows`` can be embedded and clustered."""
    is_record = col("source_row") >= 0
    has_summary = is_record & ~is_blank("summary")
    missing_headers = (
        when(count(name) == 0, ISSUE_HEADERS[name])
        for name in REQUIRED_CLUSTERING_COLUMNS
    )
    return (
        df.groupBy("file_id")
        .agg(
            count_if(is_record).alias("records"),
            count_if(has_summary).alias("summaries"),
            count_if(has_summary & is_blank("issue_key")).alias("blank_keys"),
            concat_ws(", ", *missing_headers).alias("missing_columns"),
        )
        .selectExpr(
            "*",
            "summaries > 0 AS can_embed",
            "summaries > 0 AND missing_columns = '' AND blank_keys = 0 AS can_cluster",
        )
    )


def assign_global_row_numbers(sheets: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Replace each table's ``file_id`` and per-file ``source_row`` with a global ``source_row``.

    The result is null if a row number is out of range for its file's ``records`` in ``sheets``.
    """
    record_counts = sheets.select("file_id", "records")
    offsets = lookup(
        look_back(record_counts, [], ["file_id"], sums={"first": col("records")})
    )
    global_row = expr(
        "if(source_row BETWEEN 0 AND records - 1, first + source_row, NULL)"
    )
    joined = (table.join(offsets, "file_id", "left") for table in tables)
    return [
        table.withColumn("source_row", global_row).drop(*offsets.columns)
        for table in joined
    ]


def read_written_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ordered CSV part files as 0-based ``record_no`` and raw ``csv_record``, minus headers."""
    records = spark.read.text(path, wholetext=True).select(
        "_metadata.file_name",
        posexplode_outer(split_csv_records("value")).alias("place", "csv_record"),
    )
    numbered_df = number_rows(
        records.where("place > 0"), ["file_name", "place"], "record_no"
    )
    return numbered_df.select("record_no", "csv_record")


def _extract_records(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_RECORD), 0)


def _find_header_positions() -> Column:
    """Return the 1-based position of each of ``ISSUE_HEADERS`` in ``records[0]``, or 0 if absent."""

    def find_positions(header: Column) -> Column:
        return array(*(array_position(header, name) for name in ISSUE_HEADERS.values()))

    return transform(array(parse_csv_fields(get("records", 0))), find_positions)[
        0
    ].cast("array<int>")


def _find_continuation_chunks(chunks: DataFrame, num_chunks: int) -> DataFrame:
    """Find chunks that start inside quotes, with ``run`` set to the chunk where the record began.

    A chunk either preserves the quote state, toggles it, or resets it to a fixed value. A chunk's
    initial state is therefore the value of the last reset, inverted once for each toggle since.
    """
    prefix_scan = partial(
        look_back, group=["file_id"], order=["piece"], max_rows=num_chunks
    )
    toggles = expr("int(from_outside AND NOT from_inside)")
    reset_state = expr("if(from_outside = from_inside, int(from_inside) - flips, NULL)")
    states = prefix_scan(
        prefix_scan(chunks.drop("text"), sums={"flips": toggles}),
        lasts={"settled": reset_state},
    )
    states = states.withColumn("inside", expr("(coalesce(settled, 0) + flips) % 2 = 1"))
    states = prefix_scan(
        states, lasts={"run": expr("if(inside AND rest = 0, NULL, piece)")}
    )
    return states.where("inside").select("file_id", "piece", "run")


def _parse_record_runs(chunks: DataFrame, num_chunks: int) -> DataFrame:
    """Parse the records that begin in each chunk as one run, with its record offset as ``first``."""
    quote_state_columns = {
        "from_outside": ~col("text").rlike(_CLOSED_TEXT),
        "from_inside": ~concat(lit('"'), "text").rlike(_CLOSED_TEXT),
        "rest": length(regexp_extract("text", _REST_OF_RECORD, 0)),
    }
    chunks = spill(
        repartition_for_compute(chunks, "file_id", "piece").withColumns(
            quote_state_columns
        )
    ).frame
    chunks = chunks.join(
        lookup(_find_continuation_chunks(chunks, num_chunks)),
        ["file_id", "piece"],
        "left",
    )
    fragment_sql = "struct(piece, if(rest = 0, text, left(text, rest)) AS text)"
    continuation_text = expr(
        f"array_join(sort_array(collect_list({fragment_sql})).text, '') AS ending"
    )
    continuations = lookup(
        chunks.where("run IS NOT NULL").groupBy("file_id", "run").agg(continuation_text)
    )
    runs = spill(
        chunks.where("run IS NULL OR rest > 0")
        .selectExpr(
            "file_id",
            "substr(text, if(run IS NULL, 0, rest) + 1) AS own",
            "piece AS run",
        )
        .join(continuations, ["file_id", "run"], "left")
        .select(
            "file_id",
            "run",
            _extract_records(concat_ws("", "own", "ending")).alias("records"),
        )
        .withColumn("size", size("records"))
    ).frame
    run_sizes = runs.select(
        "file_id", "run", "size", _find_header_positions().alias("places")
    )
    offsets = look_back(
        run_sizes,
        ["file_id"],
        ["run"],
        sums={"first": col("size")},
        max_rows=num_chunks,
    )
    header_positions = expr("min_by(places, if(size > 0, run, NULL))").over(
        Window.partitionBy("file_id")
    )
    run_metadata = lookup(
        offsets.select("file_id", "run", header_positions.alias("places"), "first")
    )
    # Keep one run for a file without records, so that it still produces a header row.
    retained_runs = runs.join(run_metadata, ["file_id", "run"]).where(
        "size > 0 OR (run = 0 AND places IS NULL)"
    )
    return retained_runs.select("file_id", "places", "first", "records")
