"""Matches tickets against the allowlist. Matches are always exact, never by prefix.

The *default* rule checks each of a ticket's VINs with both its FRS and ``FRS.TPV``. The *strict*
rule treats the VIN field as a single string and uses only the FRS. Tickets require the
``MATCH_FIELDS`` columns from ``with_fields``. Issue keys are not unique, so ``key_cols`` specifies
the columns that identify a ticket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    expr,
    get,
    length,
    levenshtein,
    lit,
    row_number,
    when,
)

from ticketloom.functions.text import non_blank, normal_code, null_to_empty
from ticketloom.operators.allowlist import Allowlist
from ticketloom.ordering import first_row
from ticketloom.runtime import materialize
from ticketloom.schemas import ISSUE_HEADERS

MATCH_FIELDS = ("vins", "frs", "tpv")
RECORD_KEY = ("record_id",)


def build_candidate_pairs(tickets: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Explode tickets into candidate (``vin``, ``code``) pairs, flagging matches as ``listed``.

    A ticket without a VIN or code is retained, with that value null or empty.
    """
    suffixed_code = normal_code(concat_ws(".", "frs", "tpv"))
    codes = when(
        expr("frs != '' AND tpv != ''"), array_distinct(array("frs", suffixed_code))
    )
    ticket_codes = tickets.withColumn(
        "code", explode_outer(codes.otherwise(array("frs")))
    )
    pairs = ticket_codes.withColumn("vin", explode_outer("vins")).drop("vins")
    return allowlist.mark(pairs, "vin", "code", "listed")


def find_all_matches(tickets: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Return each record's allowlisted pairs, flagging the first by VIN and code as ``chosen``."""
    window = Window.partitionBy(*RECORD_KEY).orderBy("vin", "code")
    flags = {"via_tpv": expr("code != frs"), "chosen": row_number().over(window) == 1}
    return build_candidate_pairs(tickets, allowlist).where("listed").withColumns(flags)


def select_best_pair(
    pairs: DataFrame, key_cols: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Select one candidate pair per ticket, preferring matches, then the smallest VIN and code."""
    return first_row(pairs, key_cols, [desc("listed"), "vin", "code"])


def issue_columns() -> list[Column]:
    """Return the issue sheet columns for ``select_best_pair`` output.

    The matched code is used as ``frs``, and nulls become empty strings.
    """
    return [
        null_to_empty("code" if name == "frs" else name).alias(name)
        for name in ISSUE_HEADERS
    ]


def filter_allowlisted_issues(
    tickets: DataFrame, allowlist: Allowlist, key_cols: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return the tickets that match under the default rule, as issue sheet rows."""
    matches = build_candidate_pairs(tickets, allowlist).where("listed")
    return select_best_pair(matches, key_cols).select(*key_cols, *issue_columns())


def with_strict_match_flag(tickets: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Add ``kept``, which is true if the (``whole_vin``, ``frs``) pair is allowlisted."""
    return allowlist.mark(tickets, "whole_vin", "frs", "kept")


def count_retention(tickets: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Count the records retained by the default and strict rules for each ``search_name``."""
    return (
        select_best_pair(
            build_candidate_pairs(with_strict_match_flag(tickets, allowlist), allowlist)
        )
        .groupBy("search_name")
        .agg(
            expr("count(*) AS downloaded"),
            expr("count_if(kept) AS strict_kept"),
            expr("count_if(NOT kept) AS strict_rejected"),
            expr("count_if(listed) AS multi_kept"),
            expr("count_if(listed AND code != frs) AS via_tpv"),
            expr("count_if(listed AND NOT kept) AS multi_only"),
        )
    )


def get_rejected_records(tickets: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Return the records rejected by the default rule, with ``fields_json`` and a ``reason``."""
    pairs = build_candidate_pairs(
        tickets.withColumn("first_vin", get("vins", 0)), allowlist
    )
    reason = """
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN first_vin IS NULL THEN 'no_vin'
             WHEN frs = '' THEN 'no_frs'
             WHEN NOT bool_or(vin_listed) THEN 'vin_not_listed'
             ELSE 'frs_not_listed' END"""
    # Shuffle the large JSON payload for only one unmatched pair per record.
    raw_json = "max(fields_json) FILTER (WHERE NOT listed AND vin <=> first_vin AND code = frs)"
    return (
        _with_vin_listed(pairs, allowlist)
        .groupBy(*RECORD_KEY, "issue_key", "readable", "first_vin", "frs")
        .agg(
            bool_or("listed").alias("kept"),
            expr(reason).alias("reason"),
            expr(raw_json).alias("fields_json"),
        )
        .where("NOT kept")
        .select(*RECORD_KEY, "issue_key", "reason", "fields_json")
    )


def count_usage(tickets: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Count the records matched by each allowlist pair, including pairs with no matches."""
    match_counts = (
        find_all_matches(tickets, allowlist)
        .groupBy("vin", col("code").alias("frs"))
        .agg(*_demand(), count_if("chosen").alias("chosen"))
    )
    all_pairs = allowlist.pairs.select("vin", "frs")
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("records", "chosen", "issues")
    )
    return (
        match_counts.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("vin", "frs")
        .agg(*totals, F.max("last_fetched_at").alias("last_fetched_at"))
    )


def count_unlisted(tickets: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Count rejected records by VIN and FRS to identify candidates for the next allowlist."""
    rejected = (
        build_candidate_pairs(tickets, allowlist)
        .withColumn("kept", bool_or("listed").over(Window.partitionBy(*RECORD_KEY)))
        .where("NOT kept AND vin IS NOT NULL AND code = frs AND code != ''")
    )
    return _with_vin_listed(rejected.groupBy("vin", "frs").agg(*_demand()), allowlist)


def suggest_vins(tickets: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Suggest allowlisted VINs at Levenshtein distance 1 from each unlisted VIN.

    Such strings share the prefix and suffix around the edit position, so an equi-join on a hash of
    (prefix, position, suffix) finds every match.
    """

    def explode_blocking_keys(vin_col: str) -> Column:
        prefix = f"left({vin_col}, i)"
        substitution_key = f"xxhash64({prefix}, i, substring({vin_col}, i + 2))"
        insertion_key = f"xxhash64({prefix}, i, substring({vin_col}, i + 1))"
        keys = f"transform(sequence(0, length({vin_col})), i -> array({substitution_key}, {insertion_key}))"
        return expr(f"explode(flatten({keys}))").alias("gap")

    max_vin_length = allowlist.vins.agg(F.max(length("vin"))).scalar()
    unlisted = (
        tickets.select(explode_outer("vins").alias("vin"))
        .groupBy("vin")
        .agg(count("*").alias("records"))
        .where(length("vin") <= max_vin_length + 1)
        .join(allowlist.vins, "vin", "left_anti")
    )
    # Materialize to re-measure the size: the exploded blocking keys far outnumber the VINs.
    listed = materialize(
        allowlist.vins.toDF("listed_vin").select(
            "*", explode_blocking_keys("listed_vin")
        )
    )
    return (
        unlisted.select("*", explode_blocking_keys("vin"))
        .join(listed.lookup(), "gap")
        .where(levenshtein("vin", "listed_vin", 1) == 1)
        .select("vin", "listed_vin", "records")
        .repartition("vin")
        .distinct()
        .withColumn(
            "candidates", count("*").over(Window.partitionBy("vin")).cast("int")
        )
    )


def _with_vin_listed(df: DataFrame, allowlist: Allowlist) -> DataFrame:
    listed = allowlist.vins.withColumn("vin_listed", lit(True))
    return df.join(listed, "vin", "left").fillna({"vin_listed": False})


def _demand() -> list[Column]:
    return [
        count("*").alias("records"),
        count_distinct(non_blank("issue_key")).alias("issues"),
        F.max("fetched_at").alias("last_fetched_at"),
    ]
