"""Defect (cluster) analytics: recurrence, trends, regressions and co-occurrence.

Each function takes cluster labels joined with the issue columns listed in its docstring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    last,
    lit,
    nullif,
    struct,
)

from ticketloom.functions.dates import found_day, week_start
from ticketloom.functions.text import is_blank, known_vin, words
from ticketloom.operators.clusters import PROGRAM_BLOCKING_KEYS
from ticketloom.ordering import rank_within, top_rows
from ticketloom.runtime import MaterializedFrame, lookup, materialize

# Ordered from most to least severe.
SEVERITIES = ("Critical", "High", "Medium", "Low")
FIXED_STATUSES = ("Resolved", "Closed")
DISMISSED_STATUS = "Rejected"

# Target number of a vehicle's defects per self-join tile, to limit the work per task.
_DEFECTS_PER_TILE = 1024


def is_open() -> Column:
    """Return whether a ticket is open. A null status counts as open."""
    return isnull("status") | ~col("status").isin(*FIXED_STATUSES, DISMISSED_STATUS)


def rank_recurring_defects(labels: MaterializedFrame) -> DataFrame:
    """Rank the defects that affect multiple vehicles within each program.

    Requires ``vin`` and ``found_datetime``.
    """
    day = found_day("found_datetime")
    defects = (
        labels.frame.where("size > 1")
        .groupBy("cluster_id", "program")
        .agg(
            count_distinct(known_vin("vin")).cast("int").alias("vehicles"),
            count_distinct("issue_key").cast("int").alias("issues"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .where("vehicles > 1")
    )
    order = [desc("vehicles"), desc("issues"), "cluster_id"]
    return rank_within(
        defects, PROGRAM_BLOCKING_KEYS, order, "defect_rank", labels.rows
    ).select(
        "cluster_id",
        "program",
        "defect_rank",
        "vehicles",
        "issues",
        "first_day",
        "last_day",
    )


def find_rising_defects(
    labels: DataFrame, min_issues: int = 3, lookback_weeks: int = 4
) -> DataFrame:
    """Find the weeks in which a defect's ticket count exceeds its total over the lookback period.

    Requires ``found_datetime``.
    """
    defect_keys = ["cluster_id", "program"]
    return (
        labels.where("size > 1")
        .select(
            *defect_keys,
            "issue_key",
            week_start(found_day("found_datetime")).alias("week"),
        )
        .dropna()
        # Each ticket counts toward its own week and the lookback totals of the following weeks.
        .withColumn("age", explode(lit(list(range(lookback_weeks + 1)))))
        .groupBy(
            *defect_keys, expr("date_add(week, 7 * age) AS week_start"), "issue_key"
        )
        .agg(F.min("age").alias("newest"), F.max("age").alias("oldest"))
        .groupBy("cluster_id", "week_start", "program")
        .agg(
            expr("int(count_if(newest = 0)) AS issues"),
            expr("int(count_if(oldest > 0)) AS earlier_issues"),
        )
        .selectExpr(
            "*",
            "week_start = min(week_start) OVER (PARTITION BY cluster_id) AS is_first",
        )
        .where((col("issues") >= min_issues) & expr("issues > earlier_issues"))
    )


def compute_code_lift(labels: DataFrame) -> DataFrame:
    """Compute each code's lift: its share of a defect divided by its share of the program.

    Requires ``frs``.
    """
    coded_issues = labels.where(~is_blank("frs")).selectExpr(
        "program", "frs", "if(size > 1, cluster_id, NULL) AS cluster_id"
    )
    grouping_sets = [("cluster_id",), ("program", "frs"), ("program",)]
    totals = lookup(
        coded_issues.groupingSets(grouping_sets, "cluster_id", "program", "frs").count()
    )
    cluster_totals = totals.where("program IS NULL").selectExpr(
        "cluster_id", "count AS in_cluster"
    )
    code_totals = totals.where("frs IS NOT NULL").selectExpr(
        "program", "frs", "count AS with_code"
    )
    program_totals = totals.where("frs IS NULL").selectExpr(
        "program", "count AS in_program"
    )
    return (
        coded_issues.groupBy("cluster_id", "frs", "program")
        .agg(count("*").alias("members"))
        .join(cluster_totals, "cluster_id")
        .join(code_totals, ["program", "frs"])
        .join(program_totals, "program")
        .selectExpr(
            "cluster_id",
            "frs",
            "program",
            "int(members) AS members",
            "members / in_cluster AS cluster_share",
            "with_code / in_program AS program_share",
        )
        .withColumn("lift", expr("cluster_share / program_share"))
    )


def extract_keywords(labels: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each defect's top keywords by TF-IDF within its program.

    Requires ``summary``.
    """
    word_counts = materialize(
        labels.withColumn("word", explode(array_distinct(words("summary"))))
        .groupBy(
            "program", "word", expr("if(size > 1, cluster_id, NULL) AS cluster_id")
        )
        .agg(count("*").alias("members"))
    ).frame
    issue_counts = lookup(labels.groupBy("program").agg(count("*").alias("issues")))
    idf = (
        word_counts.groupBy("program", "word")
        .agg(F.sum("members").alias("users"))
        .join(issue_counts, "program")
        .selectExpr("program", "word", "ln(issues / users) AS rarity")
    )
    scored = (
        word_counts.where("cluster_id IS NOT NULL")
        .join(lookup(idf), ["program", "word"])
        .withColumn("score", expr("round(members * rarity, 9)"))
    )
    keywords = top_rows(
        scored, ["cluster_id"], [desc("score"), "word"], top_n, "word_rank"
    )
    return keywords.selectExpr(
        "cluster_id", "word_rank", "word", "int(members) AS members", "score"
    )


def find_cooccurring_defects(
    labels: DataFrame, tile_size: int = _DEFECTS_PER_TILE
) -> DataFrame:
    """Find the pairs of defects in a program that share at least two vehicles.

    Requires ``vin``.

    A test rig has nearly every defect, so a naive self-join on VIN would explode. Instead, each
    defect's busiest vehicle (the one with the most defects) is excluded from the self-join and
    added to the counts afterwards by lookup. No pair is lost: two defects that share two vehicles
    always share one that is the busiest vehicle of neither.
    """
    defect_vins = labels.where("size > 1").select(
        "program", "cluster_id", known_vin("vin").alias("vin")
    )
    defect_vins = materialize(defect_vins.dropna().distinct()).frame
    vehicle_keys = ["program", "vin"]
    defect_counts = lookup(defect_vins.groupBy(*vehicle_keys).count())
    defects = (
        defect_vins.join(defect_counts, vehicle_keys)
        .groupBy("cluster_id")
        .agg(
            expr("max(struct(count, vin)).vin AS busiest"), count("*").alias("vehicles")
        )
    )
    candidates = materialize(
        defect_vins.join(lookup(defects), "cluster_id")
        .join(defect_counts, vehicle_keys)
        .where("vin != busiest AND count > 1")
        .select(
            *vehicle_keys,
            struct("cluster_id", "busiest", "vehicles").alias("defect"),
            ceil(col("count") / tile_size).alias("tiles"),
        )
    ).frame

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return candidates.selectExpr(
            *vehicle_keys,
            f"defect AS {side}",
            f"pmod(xxhash64(defect.cluster_id), tiles) AS tile_{side}",
            f"explode(sequence(0, tiles - 1)) AS tile_{other_side}",
        )

    def with_shared_busiest_vin(
        pairs: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        vin_lookup = defect_vins.selectExpr(
            "cluster_id AS holder", f"vin AS shared_{side}"
        )
        join_condition = expr(
            f"holder = {other_side}.cluster_id AND shared_{side} = {side}.busiest"
        )
        return pairs.join(vin_lookup, join_condition, "left").drop("holder")

    pairs = (
        build_join_side("a", "b")
        .join(
            build_join_side("b", "a").hint("merge"), [*vehicle_keys, "tile_a", "tile_b"]
        )
        .where("a.cluster_id < b.cluster_id")
        .groupBy("program", "a", "b")
        .count()
    )
    shared_count = (
        "count + size(array_distinct(array_compact(array(shared_a, shared_b))))"
    )
    return (
        with_shared_busiest_vin(with_shared_busiest_vin(pairs, "a", "b"), "b", "a")
        .withColumn("shared", expr(shared_count))
        .where("shared > 1")
        .selectExpr(
            "a.cluster_id AS cluster_a",
            "b.cluster_id AS cluster_b",
            "program",
            "int(shared) AS shared_vehicles",
            "shared / (a.vehicles + b.vehicles - shared) AS jaccard",
        )
    )


def build_triage_queue(labels: MaterializedFrame) -> DataFrame:
    """Rank each program's open defects, representing each by its most severe open ticket.

    Requires ``severity`` and ``status``.
    """
    position = nullif(array_position(lit(list(SEVERITIES)), col("severity")), lit(0))
    severity_rank = coalesce(position, lit(len(SEVERITIES) + 1)).alias("mildness")
    defects = (
        labels.frame.where(is_open())
        .groupBy("cluster_id", "program")
        .agg(
            F.min(struct(severity_rank, "source_row", "issue_key", "severity")).alias(
                "lead"
            ),
            count("*").cast("int").alias("open_issues"),
        )
    )
    order = ["lead.mildness", desc("open_issues"), "cluster_id"]
    return rank_within(
        defects, PROGRAM_BLOCKING_KEYS, order, "queue_rank", labels.rows
    ).selectExpr(
        "cluster_id",
        "program",
        "queue_rank",
        "lead.issue_key AS lead_key",
        "lead.severity",
        "open_issues",
    )


def find_regressions(labels: DataFrame) -> DataFrame:
    """Match each open ticket to the latest earlier fixed ticket of the same defect.

    Requires ``status`` and ``found_datetime``.

    The fix must have a different issue key, so each day retains its last fix and the last one with
    another key. The windows therefore cover at most three rows per day, regardless of cluster size.
    """
    dated = labels.where("size > 1").withColumn("day", found_day("found_datetime"))
    dated = dated.where("day IS NOT NULL")
    day_keys = ["cluster_id", "day"]
    open_issues = dated.where(is_open())
    fixes = (
        dated.where(col("status").isin(*FIXED_STATUSES))
        .groupBy(*day_keys, "issue_key")
        .agg(F.max("source_row").alias("source_row"))
    )
    fixes = top_rows(fixes, day_keys, [desc("source_row")], 2, "place")
    timeline = fixes.select(
        *day_keys, struct("source_row", "issue_key", "day").alias("fix")
    )
    timeline = timeline.unionByName(
        open_issues.select(*day_keys).distinct(), allowMissingColumns=True
    )

    # A day's open-ticket row has a null fix and sorts first, so its frame excludes same-day fixes.
    window = Window.partitionBy("cluster_id").orderBy("day", "fix")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    superseded_fix = expr("if(fix.issue_key != latest.issue_key, latest, NULL)")
    prior_fixes = (
        timeline.withColumn("latest", last("fix", True).over(preceding_rows))
        .withColumn("other", last(superseded_fix, True).over(preceding_rows))
        .where("fix IS NULL")
    )
    return (
        open_issues.join(prior_fixes, day_keys)
        .withColumn("fix", expr("if(latest.issue_key = issue_key, other, latest)"))
        .where("fix IS NOT NULL")
        .selectExpr(
            "source_row",
            "issue_key",
            "cluster_id",
            "fix.source_row AS fixed_row",
            "fix.issue_key AS fixed_key",
            "datediff(day, fix.day) AS days_between",
        )
    )
