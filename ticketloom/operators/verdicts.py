"""Compares reviewers' duplicate verdicts with similarity scores and clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from ticketloom.functions.text import strip
from ticketloom.functions.vectors import SIMILARITY_DECIMALS, cosine_similarity
from ticketloom.operators.clusters import (
    PROGRAM_BLOCKING_KEYS,
    DEFAULT_THRESHOLD,
    as_items,
)
from ticketloom.ordering import first_row
from ticketloom.runtime import lookup, materialize
from ticketloom.similarity.components import connected_components
from ticketloom.similarity.linkage import AUDIT_TOLERANCE, continue_linkage
from ticketloom.similarity.pairs import validate_threshold, find_least_similar_pairs
from ticketloom.similarity.tiles import deduplicate_with_weights, with_fingerprint


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``is_duplicate`` per pair of distinct keys, with ``key_a`` < ``key_b``."""
    return (
        reviews.withColumns({"key_a": strip("key_a"), "key_b": strip("key_b")})
        .where("key_a != key_b AND is_duplicate IS NOT NULL")
        .groupBy(
            expr("least(key_a, key_b) AS key_a"),
            expr("greatest(key_a, key_b) AS key_b"),
        )
        .agg(
            expr("max_by(is_duplicate, struct(reviewed_at, review_id)) AS is_duplicate")
        )
    )


def build_reviewed_pairs(reviews: DataFrame, issues: DataFrame) -> DataFrame:
    """Join the latest verdicts to their issues, as ``a`` and ``b``, and add their ``similarity``.

    Each key resolves to its first aligned issue. Pairs with an unknown key are dropped.
    """
    verdicts = get_latest_verdicts(reviews)
    first_per_key = first_row(issues, ["issue_key"], ["source_row"])
    issue_lookup = lookup(first_per_key.select("issue_key", struct("*").alias("issue")))
    return (
        verdicts.join(issue_lookup.toDF("key_a", "a"), "key_a")
        .join(issue_lookup.toDF("key_b", "b"), "key_b")
        .select(*verdicts.columns, "a", "b")
        .withColumn("similarity", cosine_similarity("a.embedding", "b.embedding"))
    )


def calibrate_thresholds(
    pairs: DataFrame, threshold_pcts: Sequence[int] = range(50, 100)
) -> DataFrame:
    """Compute precision and recall against the reviewed pairs at each similarity threshold."""
    # Similarities have twelve decimal places, so scale them to integers for an exact comparison.
    scaled_similarity = f"rint(similarity * 1e{SIMILARITY_DECIMALS})"
    similarity_pct = expr(
        f"ceil({scaled_similarity} / 1e{SIMILARITY_DECIMALS - 2}) AS reached"
    )
    # A placeholder row keeps every threshold in the result even if no pairs were reviewed.
    placeholder_row = pairs.sparkSession.range(1, numPartitions=1).select()
    return (
        pairs.groupBy("is_duplicate", similarity_pct)
        .count()
        .unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("threshold_pct", explode(lit(sorted(set(threshold_pcts)))))
        .groupBy("threshold_pct")
        .agg(
            expr("sum(if(reached > threshold_pct, count, 0)) AS flagged"),
            expr(
                "sum(if(reached > threshold_pct AND is_duplicate, count, 0)) AS confirmed"
            ),
            expr(
                "sum(if(reached <= threshold_pct AND is_duplicate, count, 0)) AS missed"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(confirmed, flagged) AS pair_precision",
            "try_divide(confirmed, confirmed + missed) AS pair_recall",
        )
    )


def group_confirmed_pairs(
    pairs: DataFrame, issues: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Group confirmed pairs into connected components and flag those that qualify as clusters."""
    edges = pairs.where("is_duplicate").selectExpr(
        "a.source_row AS a", "b.source_row AS b"
    )
    members = materialize(
        as_items(issues).join(connected_components(edges), "id")
    ).frame
    min_similarities = (
        find_least_similar_pairs(members, ["component"])
        .groupBy("component")
        .agg(F.min("weakest").alias("min_similarity"))
    )
    meets_threshold = col("min_similarity") + AUDIT_TOLERANCE >= threshold
    return (
        members.groupBy("component")
        .agg(
            min_by("issue_key", "id").alias("master_key"),
            count("*").cast("int").alias("size"),
            count_distinct("program").cast("int").alias("programs"),
        )
        .join(min_similarities, "component")
        .withColumn("passes", (col("programs") == 1) & meets_threshold)
        .withColumnRenamed("component", "master_row")
    )


def cluster_with_constraints(
    issues: DataFrame, verdicts: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Run complete-linkage clustering with must-link and cannot-link constraints.

    Confirmed groups seed the clusters, and rejected pairs are never merged.

    Args:
        issues: Aligned issues.
        verdicts: ``is_duplicate`` for source rows ``a`` and ``b`` in the same program.

    Returns:
        A materialized DataFrame with each issue's ``source_row`` and ``cluster_id``.
    """
    validate_threshold(threshold)
    seed_clusters = connected_components(verdicts.where("is_duplicate")).toDF(
        "id", "cluster_id"
    )
    edges = verdicts.selectExpr("stack(2, a, b, b, a) AS (id, other)", "is_duplicate")
    degrees = lookup(edges.groupBy("id").count())
    # Store each pair on its lower-degree endpoint to avoid collecting a large array for a hot key.
    cannot_link = (
        edges.join(degrees, "id")
        .join(degrees.toDF("other", "other_count"), "other")
        .groupBy("id")
        .agg(
            expr(
                "collect_list(other) FILTER (WHERE NOT is_duplicate AND count <= other_count)"
            )
        )
        .toDF("id", "apart")
    )
    partition_ids = lookup(
        issues.groupBy("program").agg(F.min("source_row").alias("part"))
    )
    # Exact duplicates cluster together, so deduplicate them unless a verdict references them.
    unique_key = when(
        isnotnull("apart") | lit(threshold >= 1), col("id").cast("string")
    )
    items = materialize(
        with_fingerprint(as_items(issues), PROGRAM_BLOCKING_KEYS)
        .join(partition_ids, "program")
        .join(cannot_link.join(seed_clusters, "id", "left"), "id", "left")
        .select(
            "part",
            "id",
            "features",
            "apart",
            coalesce("cluster_id", "id").alias("cluster_id"),
            coalesce(unique_key, "fingerprint").alias("kind"),
        )
    ).frame
    deduplicated = materialize(deduplicate_with_weights(items, ["kind"])).frame
    labels = continue_linkage(deduplicated.drop("kind"), threshold)
    label_lookup = lookup(
        labels.join(deduplicated.select("id", "kind"), "id").drop("id")
    )
    labelled = items.select("id", "kind").join(label_lookup, "kind")
    return materialize(labelled.selectExpr("id AS source_row", "cluster_id")).frame


def find_disagreements(
    pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the reviewed pairs whose clustering contradicts the verdict, with the ``cause``.

    Requires ``cluster_id`` on both issues.
    """
    cause = (
        when(~col("is_duplicate"), "wrongly_joined")
        .when(expr("a.program != b.program"), "other_program")
        .when(col("similarity") <= threshold, "not_similar")
        .otherwise("split_by_linkage")
    )
    return pairs.where("is_duplicate != (a.cluster_id = b.cluster_id)").select(
        "key_a",
        "key_b",
        col("a.cluster_id").alias("cluster_a"),
        col("b.cluster_id").alias("cluster_b"),
        "similarity",
        cause.alias("cause"),
    )
