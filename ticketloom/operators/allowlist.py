"""Allowlists: manually maintained text files of the vehicles and codes whose tickets to keep::

    VIN: <vehicle>
    1. <code>
    2. <code>

A file with any error is rejected entirely, so that a typo cannot leave it partially applied.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    format_string,
    isnotnull,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from ticketloom.bloom import BloomFilter
from ticketloom.errors import InvalidInput, require_columns
from ticketloom.functions.dates import found_day
from ticketloom.functions.text import SPACE, normal_code, normal_vin, strip
from ticketloom.ordering import look_back, top_rows, with_totals
from ticketloom.runtime import TaskLimits, lookup, materialize, repartition_for_compute
from ticketloom.sources.text_files import CHUNK_LENGTH, split_files_into_chunks

log = logging.getLogger(__name__)

# Patterns for the two line types. Group 1 captures the VIN or the code.
HEADER_PATTERN = rf"(?isu)\AVIN{SPACE}*:(.+)"
ENTRY_PATTERN = r"(?s)\A\p{Nd}+\.(.+)"

_LINE_END_PATTERN = r"\r\n|\r|\n"
_FILE_COLUMNS = ("file_id", "team", "listed_on")
_LINE_COLUMNS = ("line_no", "kind", "vin", "frs")


@dataclass(frozen=True)
class ValidatedFiles:
    """Allowlist files after validation.

    Attributes:
        files: Every file, with its ``refused`` flag.
        entries: The distinct ``vin`` and ``frs`` of each accepted file.
        errors: The validation errors of the rejected files, by line.
    """

    files: DataFrame
    entries: DataFrame
    errors: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class Allowlist:
    """The union of the accepted files, ready to be joined to tickets.

    Attributes:
        pairs: Each ``vin`` and ``frs`` with its number of ``files`` and ``last_listed_on``.
        vins: Each listed ``vin``.
        errors: The validation errors of the rejected files.
        sieve: A Bloom filter of the pairs, if there are too many pairs to broadcast.
    """

    pairs: DataFrame
    vins: DataFrame
    errors: DataFrame
    counts: dict[str, int]
    sieve: BloomFilter | None = None

    def mark(
        self, df: DataFrame, vin_col: str, code_col: str, flag_col: str
    ) -> DataFrame:
        """Add ``flag_col``, which is true if the (``vin_col``, ``code_col``) pair is allowlisted.

        Rows that the Bloom filter rules out are not shuffled. With a Bloom filter, the input is
        read twice unless only the allowlisted rows are selected.
        """
        allowed_pairs = self.pairs.selectExpr(
            f"vin AS {vin_col}", f"frs AS {code_col}", f"true AS {flag_col}"
        )
        candidates, non_matches = (
            self.sieve.divide(df, [vin_col, code_col]) if self.sieve else (df, None)
        )
        flagged = candidates.join(allowed_pairs, [vin_col, code_col], "left").fillna(
            {flag_col: False}
        )
        return (
            flagged.unionByName(non_matches.withColumn(flag_col, lit(False)))
            if self.sieve
            else flagged
        )


def validate_lines(files: DataFrame, chunk_length: int = CHUNK_LENGTH) -> DataFrame:
    """Classify and validate the non-blank lines of each file.

    Each file also gets a sentinel line 0 of kind ``file``, so that empty files are not dropped.

    Returns:
        The file's columns, ``line_no``, ``kind``, the section's ``vin``, an entry's ``frs``, the
        line's ``error`` if it has one, and whether its file is ``refused``.
    """
    require_columns(files, "the allowlist table", *_FILE_COLUMNS, "file_text")
    chunks = split_files_into_chunks(
        files, any_line_end=True, piece_length=chunk_length
    )
    line_end_count = r"octet_length(file_text) - octet_length(replace(replace(file_text, '\n'), '\r'))"
    bounds = chunks.selectExpr(
        "coalesce(max(piece), 0) + 1", f"coalesce(max({line_end_count}), 0) + 2"
    )
    max_chunks, max_chunk_lines = bounds.first()
    max_lines = max_chunks * max_chunk_lines
    chunks = _with_line_offsets(chunks, max_chunks)
    vin_aggs = {"first_line": F.min("line_no"), "entries": expr("count_if(frs != '')")}
    lines = with_totals(
        _classify_lines(chunks, max_lines), ["file_id", "vin"], vin_aggs, max_lines
    )
    error_expr = """
        CASE WHEN kind = 'unrecognised' THEN 'unrecognised_line'
             WHEN kind = 'entry' AND vin IS NULL THEN 'entry_before_vin'
             WHEN frs = '' THEN 'empty_frs'
             WHEN kind = 'header' AND line_no = first_line AND entries = 0
                  THEN 'vin_without_entry' END"""
    file_aggs = {"has_vin": bool_or(isnotnull("vin")), "errors": count("error")}
    lines = with_totals(
        lines.withColumn("error", expr(error_expr)), ["file_id"], file_aggs, max_lines
    )
    return lines.selectExpr(
        *_FILE_COLUMNS,
        *_LINE_COLUMNS,
        "if(kind = 'file' AND NOT has_vin, 'no_vin', error) AS error",
        "errors > 0 OR NOT has_vin AS refused",
    )


def get_line_errors(lines: DataFrame) -> DataFrame:
    """Return the errors in the output of ``validate_lines``."""
    return lines.where("error IS NOT NULL").select("file_id", "line_no", "error", "vin")


def validate_files(files: DataFrame) -> ValidatedFiles:
    """Parse and validate every file, materializing the result to avoid recomputation."""
    lines = materialize(
        validate_lines(files)
        .where("kind = 'file' OR error IS NOT NULL OR (kind = 'entry' AND NOT refused)")
        .withColumn("line_no", expr("if(error IS NULL, 0, line_no)"))
        .distinct(),
        allowlist_files=expr("count_if(kind = 'file')"),
        refused_files=expr("count_if(kind = 'file' AND refused)"),
    )
    return ValidatedFiles(
        files=lines.frame.where("kind = 'file'").select(*_FILE_COLUMNS, "refused"),
        entries=lines.frame.where("kind = 'entry' AND NOT refused").select(
            *_FILE_COLUMNS, "vin", "frs"
        ),
        errors=get_line_errors(lines.frame),
        counts={
            name: lines.metrics[name] for name in ("allowlist_files", "refused_files")
        },
    )


def load_allowlist(files: DataFrame) -> Allowlist:
    """Validate the files and merge the accepted ones.

    Raises:
        InvalidInput: If no file is accepted, as every ticket would then be dropped.
    """
    validated = validate_files(files)
    file_count = validated.counts["allowlist_files"]
    rejected_count = validated.counts["refused_files"]
    if rejected_count == file_count:
        first_error = validated.errors.orderBy("file_id", "line_no").first()
        raise InvalidInput(
            f"none of the {file_count} allowlist files is accepted; first fault: {first_error}"
        )
    if rejected_count:
        log.warning("refused %d of %d allowlist files", rejected_count, file_count)

    allowed = materialize(
        validated.entries.groupingSets([("vin", "frs"), ("vin",)], "vin", "frs").agg(
            count("*").alias("files"), F.max("listed_on").alias("last_listed_on")
        ),
        pairs=count("frs"),
    )
    pair_count = allowed.metrics["pairs"]
    log.info(
        "the allowlist holds %d pairs for %d VINs",
        pair_count,
        allowed.rows - pair_count,
    )
    keys = allowed.frame.where("frs IS NOT NULL").select("vin", "frs")
    return Allowlist(
        pairs=allowed.lookup().where("frs IS NOT NULL"),
        vins=allowed.lookup().where("frs IS NULL").select("vin"),
        errors=validated.errors,
        counts=validated.counts
        | {"allowed_pairs": pair_count, "allowed_vins": allowed.rows - pair_count},
        sieve=None if allowed.is_small else BloomFilter.of(keys, pair_count),
    )


def count_by_team(validated: ValidatedFiles) -> DataFrame:
    """Count files, distinct pairs and distinct VINs per team and across all teams."""
    return (
        validated.files.unionByName(validated.entries, allowMissingColumns=True)
        .rollup("team")
        .agg(
            expr("if(grouping(team) = 1, 'all', 'team') AS scope"),
            count("refused").alias("files"),
            count_if("refused").alias("refused_files"),
            count_distinct("vin", "frs").alias("pairs"),
            count_distinct("vin").alias("vins"),
        )
        .fillna({"team": ""})
        .select("scope", "team", "files", "refused_files", "pairs", "vins")
    )


def get_recent_codes(issues: DataFrame, limit: int) -> DataFrame:
    """Return each vehicle's ``limit`` most recent codes by ticket found date, numbered from 1.

    VINs containing a line break are excluded, as the allowlist format cannot represent them.
    """
    code_stats = (
        issues.groupBy(normal_vin("vin").alias("vin"), normal_code("frs").alias("frs"))
        .agg(
            F.max(found_day("found_datetime")).alias("last_day"),
            count("*").alias("records"),
        )
        .where(
            r"last_day IS NOT NULL AND frs != '' AND vin != '' AND NOT vin RLIKE '[\r\n]'"
        )
    )
    return top_rows(code_stats, ["vin"], [desc("last_day"), "frs"], limit, "entry_no")


def format_sections(entries: DataFrame) -> DataFrame:
    """Format the numbered entries of each ``vin`` as one allowlist section, in column ``line``.

    Assumes that each VIN has only a few entries.
    """
    entry = format_string("%d. FRS.%s", "entry_no", "frs").alias("text")
    sorted_entries = sort_array(collect_list(struct("entry_no", entry)))["text"]
    section = format_string("VIN: %s\n%s\n", "vin", array_join(sorted_entries, "\n"))
    return entries.groupBy("vin").agg(section.alias("line"))


def _with_line_offsets(chunks: DataFrame, max_chunks: int) -> DataFrame:
    """Add the number of lines in the preceding chunks of the file. Only the counts are shuffled."""
    if max_chunks == 1:
        return chunks.withColumn("lines_before", lit(0))
    counts = chunks.select(
        "file_id", "piece", regexp_count("file_text", lit(_LINE_END_PATTERN))
    )
    counts = counts.toDF("file_id", "piece", "lines")
    sums = {"lines_before": col("lines")}
    offsets = look_back(counts, ["file_id"], ["piece"], sums=sums, max_rows=max_chunks)
    return chunks.join(lookup(offsets), ["file_id", "piece"])


def _classify_lines(chunks: DataFrame, max_lines: int) -> DataFrame:
    # If every later step is a window partitioned by file, they can all reuse a single shuffle.
    fits_in_window = max_lines <= TaskLimits.of(chunks.sparkSession).window_rows
    chunks = (
        repartition_for_compute(chunks, "file_id")
        if fits_in_window
        else repartition_for_compute(chunks, "file_id", "piece")
    )
    exploded_lines = posexplode(
        split(concat(lit("\n"), "file_text"), _LINE_END_PATTERN)
    )
    lines = chunks.select(
        *_FILE_COLUMNS, "lines_before", exploded_lines.alias("place", "line")
    )
    lines = lines.selectExpr(
        *_FILE_COLUMNS, "int(lines_before + place) AS line_no", "line"
    )

    line, kind = col("line"), col("kind")
    kind_expr = (
        when(col("line_no") == 0, "file")
        .when(line.rlike(ENTRY_PATTERN), "entry")
        .when(line.rlike(HEADER_PATTERN), "header")
        .otherwise("unrecognised")
    )
    parsed_columns = {
        "vin": when(
            kind == "header", normal_vin(regexp_extract(line, HEADER_PATTERN, 1))
        ),
        "frs": when(
            kind == "entry", normal_code(regexp_extract(line, ENTRY_PATTERN, 1))
        ),
    }
    lines = lines.withColumn("line", strip(line)).where("line != '' OR line_no = 0")
    lines = lines.withColumn("kind", kind_expr).withColumns(parsed_columns).drop("line")
    forward_fill = {"vin_above": col("vin")}
    lines = look_back(
        lines, ["file_id"], ["line_no"], lasts=forward_fill, max_rows=max_lines
    )
    return lines.withColumn("vin", coalesce("vin", "vin_above")).select(
        *_FILE_COLUMNS, *_LINE_COLUMNS
    )
