"""Ordered text and CSV sinks. Reading the part files in name order yields the rows in order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, monotonically_increasing_id, when

from ticketloom.functions.text import BYTE_ORDER_MARK
from ticketloom.sinks.editions import Output

# Keeps each part file small enough to open in a spreadsheet and to read whole in one task.
RECORDS_PER_FILE = 250_000

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def _sort_for_write(
    df: DataFrame, order: Sequence[str], single_file: bool
) -> DataFrame:
    if single_file:
        return df.repartition(1).sortWithinPartitions(*order)
    return df.orderBy(*order)


def write_lines(
    lines: DataFrame, output_dir: str, order: Sequence[str], single_file: bool = False
) -> str:
    """Publish the ``line`` column as UTF-8 text, and return the new version's directory.

    ``single_file`` writes everything in one task and is intended for small results.
    """
    writer = _sort_for_write(lines, order, single_file).select("line").write
    return Output(lines.sparkSession, output_dir).publish(
        writer.option("maxRecordsPerFile", 0).text
    )


def format_csv_field(column: str) -> Column:
    """Format a column as a CSV field, quoting and escaping only when required."""
    text = f"coalesce(string(`{column}`), '')"
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return expr(rf"""if({text} RLIKE '[,"\r\n]', {quoted}, {text})""")


def write_csv(
    df: DataFrame,
    output_dir: str,
    headers: Mapping[str, str],
    order: Sequence[str],
    single_file: bool = False,
    records_per_file: int = RECORDS_PER_FILE,
    already_sorted: bool = False,
) -> str:
    """Publish spreadsheet-compatible CSV files, and return the new version's directory.

    Every file starts with a byte-order mark and the header. Empty input still produces one file.

    Args:
        df: Should be cheap to read twice, as sorting samples it first.
        headers: Maps each column to write to its CSV header.
        order: Non-null columns to sort by. They need not be in the output.
        single_file: Write one file from one task; intended for small results.
        already_sorted: Whether ``df`` comes directly from ``number_rows`` and is non-empty.
    """
    record = concat_ws(",", *(format_csv_field(name) for name in headers))
    records_df = df.select(*order, record.alias("record"))
    if single_file or not already_sorted:
        # This all-null row sorts first and is a placeholder for the first file's header.
        header_row = df.sparkSession.range(1, numPartitions=1).select()
        records_df = _sort_for_write(
            records_df.unionByName(header_row, True), order, single_file
        )

    max_records = _ROWS_PER_PARTITION if single_file else records_per_file
    is_first_in_file = (
        monotonically_increasing_id() % _ROWS_PER_PARTITION % max_records == 0
    )
    header = when(is_first_in_file, BYTE_ORDER_MARK + ",".join(headers.values()))
    writer = records_df.select(concat_ws("\n", header, "record")).write
    return Output(df.sparkSession, output_dir).publish(
        writer.option("maxRecordsPerFile", max_records).text
    )
