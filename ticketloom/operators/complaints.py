"""Clusters customer complaints and matches them against known tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, desc, lit, min_by

from ticketloom.functions.dates import found_day, utc_day
from ticketloom.functions.text import clean_program, known_vin
from ticketloom.functions.vectors import is_valid_vector
from ticketloom.operators.clusters import (
    PROGRAM_BLOCKING_KEYS,
    DEFAULT_THRESHOLD,
    as_items,
)
from ticketloom.ordering import first_row, rank_within
from ticketloom.runtime import (
    repartition_and_sort,
    materialize,
    spill,
    get_vector_dimension,
)
from ticketloom.similarity.linkage import complete_linkage
from ticketloom.similarity.search import matches_by_label
from ticketloom.similarity.tiles import with_fingerprint


def prepare_complaint_items(complaints: DataFrame, *columns: str) -> DataFrame:
    """Convert complaints with a valid vector to deduplicated items with a cleaned ``program``.

    Also supports streaming input. Rows with the same id are treated as duplicate deliveries.
    """
    valid_complaints = complaints.where(_has_usable_vector(complaints))
    items = as_items(valid_complaints, "complaint_id").withColumn(
        "program", clean_program("program")
    )
    return items.select("id", "program", "features", *columns).dropDuplicates(["id"])


def group_complaints(
    complaints: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per cluster of two or more complaints, with its first complaint's summary."""
    items = materialize(
        prepare_complaint_items(complaints, "summary", "vin", "reported_at")
    ).frame
    return (
        complete_linkage(items, PROGRAM_BLOCKING_KEYS, threshold)
        .frame.where("size > 1")
        .groupBy("cluster_id", "program")
        .agg(
            min_by("summary", "id").alias("summary"),
            count("*").cast("int").alias("size"),
            count_distinct(known_vin("vin")).cast("int").alias("vehicles"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
        )
    )


def assign_to_defects(
    complaints: DataFrame,
    labels: DataFrame,
    issues: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Assign each complaint to its best-matching defect by complete linkage, if any matches."""
    best_matches = _find_best_defect_matches(
        materialize(prepare_complaint_items(complaints)).frame,
        labels,
        issues,
        threshold,
    )
    best_matches = best_matches.selectExpr(
        "id AS complaint_id", "label", "lowest AS fit"
    )
    outcome_expr = "CASE WHEN NOT usable THEN 'unusable' WHEN fit IS NULL THEN 'new' ELSE 'assigned' END"
    return (
        complaints.select(
            "complaint_id", _has_usable_vector(complaints).alias("usable")
        )
        .distinct()
        .join(best_matches, "complaint_id", "left")
        .selectExpr(
            "complaint_id", f"{outcome_expr} AS outcome", "label AS cluster_id", "fit"
        )
    )


def rank_escaped_defects(
    complaints: DataFrame,
    labels: DataFrame,
    issues: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rank each program's defects by number of affected vehicles, then by number of complaints.

    Each valid complaint counts once: towards the known defect that ``assign_to_defects`` gives it,
    whose ``origin`` is ``ticket``, or else towards its cluster among the unmatched complaints. The
    labels must include ``found_datetime``.

    Returns:
        Each defect with a complaint, its counts, and ``lead_days``: the days from its detection in
        testing to the first customer report, or null if either date is unknown.
    """
    items = materialize(prepare_complaint_items(complaints, "vin", "reported_at"))
    best_matches = _find_best_defect_matches(
        items.frame, labels, issues, threshold
    ).select("id", "label")
    assignments = materialize(items.frame.join(best_matches, "id", "left")).frame
    unmatched = complete_linkage(
        assignments.where("label IS NULL"), PROGRAM_BLOCKING_KEYS, threshold
    ).frame
    report_cols = ("program", "vin", "reported_at")
    defect_keys = ["origin", "defect_id"]
    reports = unmatched.selectExpr(
        "'complaint' AS origin", "cluster_id AS defect_id", *report_cols
    ).union(
        assignments.where("label IS NOT NULL").selectExpr(
            "'ticket'", "label", *report_cols
        )
    )
    ticket_stats = labels.groupBy(lit("ticket"), "cluster_id").agg(
        count_distinct("issue_key"), F.min(found_day("found_datetime"))
    )
    defects = (
        reports.groupBy(*defect_keys, "program")
        .agg(
            count("*").alias("complaints"),
            count_distinct(known_vin("vin")).alias("vehicles"),
            F.min("reported_at").alias("first_reported_at"),
        )
        .join(
            ticket_stats.toDF(*defect_keys, "tickets", "first_day"), defect_keys, "left"
        )
        .fillna({"tickets": 0})
        .withColumn("lead_days", datediff(utc_day("first_reported_at"), "first_day"))
    )
    order_by = [desc("vehicles"), desc("complaints"), *defect_keys]
    metric_cols = (
        "tickets",
        "complaints",
        "vehicles",
        "first_reported_at",
        "lead_days",
    )
    ranked = rank_within(
        defects, PROGRAM_BLOCKING_KEYS, order_by, "defect_rank", items.rows
    )
    return ranked.select(*defect_keys, "program", "defect_rank", *metric_cols)


def unusable_complaints(complaints: DataFrame) -> DataFrame:
    """Return the complaints without a valid vector, deduplicated and with ``embedding`` dropped."""
    invalid_complaints = complaints.where(~_has_usable_vector(complaints))
    return invalid_complaints.drop("embedding").dropDuplicates(["complaint_id"])


def build_alert_corpus(issues: DataFrame) -> DataFrame:
    """Prepare aligned issues for ``duplicate_alerts`` and store them partitioned by program."""
    corpus = as_items(issues).selectExpr(
        "program", "id", "features", "issue_key AS key", "0 AS label"
    )
    return spill(
        repartition_and_sort(with_fingerprint(corpus, PROGRAM_BLOCKING_KEYS), "program")
    ).frame


def duplicate_alerts(
    items: DataFrame, corpus: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the complaints that match the corpus, each with its best match and match count.

    ``corpus`` is the output of ``build_alert_corpus``.
    """
    match_cols = (
        "hit_id AS source_row",
        "hit_key AS issue_key",
        "similarity",
        "matches",
    )
    matches = matches_by_label(items, corpus, PROGRAM_BLOCKING_KEYS, threshold)
    return matches.selectExpr("id AS complaint_id", "program", *match_cols)


def _find_best_defect_matches(
    items: DataFrame, labels: DataFrame, issues: DataFrame, threshold: float
) -> DataFrame:
    """Return each matched item's best defect (``label``) and minimum similarity (``lowest``)."""
    members = labels.selectExpr("source_row", "cluster_id AS label").join(
        issues, "source_row"
    )
    candidates = matches_by_label(
        items, materialize(as_items(members)).frame, PROGRAM_BLOCKING_KEYS, threshold
    )
    # A defect qualifies only if all its members match, so the match count must equal its size.
    cluster_sizes = labels.where("source_row = cluster_id").select("cluster_id", "size")
    full_matches = candidates.join(
        cluster_sizes.toDF("label", "matches"), ["label", "matches"]
    )
    return first_row(full_matches, ["id"], [desc("lowest"), "label"])


def _has_usable_vector(complaints: DataFrame) -> Column:
    return is_valid_vector("embedding", get_vector_dimension(complaints.sparkSession))
