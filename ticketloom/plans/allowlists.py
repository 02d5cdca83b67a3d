"""Queries for validating and maintaining allowlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ticketloom.operators import allowlist, matching
from ticketloom.operators.history import diff_allowlist_versions
from ticketloom.plans.common import (
    read_fetched_tickets,
    resolve_output_dir,
    read_allowlist,
)
from ticketloom.runtime import lookup, materialize
from ticketloom.schemas import FieldIds
from ticketloom.sinks.editions import Table
from ticketloom.sinks.text import write_lines
from ticketloom.sources.tables import read_table


def allowlist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-blank allowlist line with its type and the VIN of its section."""
    lines = allowlist.validate_lines(read_table(spark, data_dir, "allowlist_files"))
    return lines.where("line_no > 0").select("file_id", "line_no", "kind", "vin", "frs")


def allowlist_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List allowlist validation errors by file and line, for the file owners to fix."""
    lines = allowlist.validate_lines(read_table(spark, data_dir, "allowlist_files"))
    return allowlist.get_line_errors(lines)


def allowlist_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load allowed codes per VIN, skipping invalid files and listing them in ``refused_allowlists``."""
    loaded = read_allowlist(spark, data_dir)
    Table(spark, f"{resolve_output_dir(spark, output_dir)}/refused_allowlists").replace(
        loaded.errors
    )
    code_counts = loaded.pairs.groupBy("vin").agg(count("*").alias("vin_codes"))
    return loaded.pairs.join(lookup(code_counts), "vin")


def allowlist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, pairs and VINs per team and overall."""
    files = read_table(spark, data_dir, "allowlist_files")
    return allowlist.count_by_team(allowlist.validate_files(files))


def allowlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs added or removed in each new version of a team's allowlist."""
    return diff_allowlist_versions(
        allowlist.validate_files(read_table(spark, data_dir, "allowlist_files"))
    )


def allowlist_usage(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Count the fetched tickets matching each allowlist pair, including pairs with no matches."""
    tickets = read_fetched_tickets(spark, data_dir, field_ids, *matching.MATCH_FIELDS)
    return matching.count_usage(tickets, read_allowlist(spark, data_dir))


def unlisted_pairs(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Return the VIN and FRS pairs whose tickets are filtered out by the allowlist."""
    tickets = read_fetched_tickets(spark, data_dir, field_ids, *matching.MATCH_FIELDS)
    return matching.count_unlisted(tickets, read_allowlist(spark, data_dir))


def vin_typo_matches(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Find allowlisted VINs that differ from a ticket's VIN by one mistyped character."""
    tickets = read_fetched_tickets(spark, data_dir, field_ids, "vins")
    return matching.suggest_vins(tickets, read_allowlist(spark, data_dir))


def draft_allowlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes_per_vin: int = 2,
) -> DataFrame:
    """Write each vehicle's most recent codes from the stored issues to ``allowlist_draft``."""
    issues = read_table(spark, data_dir, "issue_rows")
    entries = materialize(allowlist.get_recent_codes(issues, codes_per_vin)).frame
    draft_dir = f"{resolve_output_dir(spark, output_dir)}/allowlist_draft"
    write_lines(allowlist.format_sections(entries), draft_dir, ["vin"])
    return entries
