"""Builds, lists, audits and incrementally updates clusters of duplicate issues.

*Labels* are aligned issues without their vectors, each with its ``cluster_id`` and that cluster's
``size``. An unclustered issue is a singleton cluster.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, max_by

from ticketloom.errors import AuditFailed
from ticketloom.ordering import first_row, collect_ordered_lists, rank_within
from ticketloom.runtime import MaterializedFrame, lookup, materialize, spill
from ticketloom.similarity.blocking import BlockingStrategy
from ticketloom.similarity.linkage import (
    AUDIT_TOLERANCE,
    find_affected_items,
    complete_linkage,
    compute_linkage_merges,
)
from ticketloom.similarity.pairs import find_least_similar_pairs
from ticketloom.similarity.search import matches_across_labels, matches_of_strays
from ticketloom.similarity.tiles import deduplicate_with_weights, with_fingerprint
from ticketloom.sinks.editions import DELETED_COLUMN

log = logging.getLogger(__name__)

# The cosine similarity above which two tickets count as duplicates.
DEFAULT_THRESHOLD = 0.85

PROGRAM_BLOCKING_KEYS = ("program",)


def as_items(df: DataFrame, id_col: str = "source_row") -> DataFrame:
    """Rename the id and embedding columns to match what the ``similarity`` operators expect."""
    return df.withColumnsRenamed({id_col: "id", "embedding": "features"})


def label_issues(
    issues: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    blocking: BlockingStrategy | None = None,
) -> MaterializedFrame:
    """Cluster aligned issues within each program by complete linkage, and audit the result."""
    labels = complete_linkage(
        as_items(issues), PROGRAM_BLOCKING_KEYS, threshold, blocking
    )
    log.info(
        "found %(clusters)d clusters holding %(clustered)d of %(rows)d issues",
        labels.metrics,
    )
    return MaterializedFrame(
        labels.frame.withColumnRenamed("id", "source_row"), labels.metrics
    )


def list_clusters(labels: MaterializedFrame) -> DataFrame:
    """Return one row per non-singleton cluster, numbered per program, with its keys in row order.

    Clusters are ranked by descending size, then lexicographically by keys. As a row holds all keys
    of its cluster, jobs that only need the membership should use the labels.
    """
    members = labels.frame.where("size > 1")
    group_cols = ["program", "cluster_id", "size"]
    max_cluster_size = labels.metrics["largest"]
    clusters = collect_ordered_lists(
        members, group_cols, "source_row", "issue_key", "keys", max_cluster_size
    )
    order_by = [desc("size"), F.slice("keys", 1, 2)]
    cluster_count = labels.metrics["clusters"]
    ranked = rank_within(
        clusters,
        PROGRAM_BLOCKING_KEYS,
        order_by,
        "cluster_no",
        cluster_count,
        ["keys", "cluster_id"],
    )
    return ranked.selectExpr(
        "program",
        "cluster_no",
        "cluster_id",
        "int(size) AS size",
        "array_join(keys, ', ') AS issue_keys",
    )


def summarize_by_program(labels: DataFrame) -> DataFrame:
    """Return cluster statistics per program, including the share of tickets that are redundant."""
    return (
        labels.groupBy("program")
        .agg(
            expr("count(*) AS issues"),
            expr("count_if(size > 1 AND source_row = cluster_id) AS clusters"),
            expr("count_if(size > 1) AS clustered_issues"),
            expr("int(max(if(size > 1, size, 0))) AS largest"),
        )
        .withColumn("duplicate_share", expr("(clustered_issues - clusters) / issues"))
    )


def sweep_thresholds(issues: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Count clusters per program at several thresholds by cutting a single dendrogram."""
    merges = compute_linkage_merges(
        as_items(issues), PROGRAM_BLOCKING_KEYS, min(threshold_pcts) / 100
    )
    unpivot_expr = "stack(2, kept_id, similarity, NULL, merged_id, NULL, similarity) AS (id, grew, joined)"
    nodes = (
        merges.selectExpr("program", "size", unpivot_expr)
        .groupBy("program", "id")
        .agg(
            F.max("grew").alias("grew"),
            F.max("joined").alias("joined"),
            max_by("size", "joined").alias("size"),
        )
        .unionByName(issues.select("program").distinct(), allowMissingColumns=True)
        .withColumn("threshold_pct", explode(lit(sorted(set(threshold_pcts)))))
    )
    is_merge_source = "joined > threshold_pct / 100"
    is_merge_target = "grew > threshold_pct / 100"
    return nodes.groupBy("program", "threshold_pct").agg(
        expr(
            f"count_if({is_merge_target} AND ({is_merge_source}) IS NOT TRUE) AS clusters"
        ),
        expr(f"count_if({is_merge_target} OR {is_merge_source}) AS clustered_issues"),
        expr(f"int(max(if({is_merge_source}, size, 0))) AS largest"),
    )


def audit_clusters(
    labels: DataFrame,
    issues: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    fail: bool = True,
) -> DataFrame:
    """Score all pairs within each given cluster, and report its least similar pair.

    Args:
        labels: ``source_row`` and ``cluster_id``, from any source.
        issues: The aligned issues.
        fail: Raise ``AuditFailed`` if a cluster does not pass.
    """
    members = labels.select("source_row", "cluster_id").join(issues, "source_row")
    members = materialize(
        as_items(members).select("id", "cluster_id", "program", "features")
    ).frame
    pair_struct = (
        "struct(weakest, least(id, partner) AS row_a, greatest(id, partner) AS row_b)"
    )
    audit = materialize(
        find_least_similar_pairs(members, ["cluster_id"])
        .unionByName(members.select("cluster_id", "program"), allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            F.min("program").alias("program"),
            expr("sum(weight) * (sum(weight) - 1) div 2 AS pairs"),
            expr("sum(weight * total) AS total"),
            expr(f"min({pair_struct}) FILTER (WHERE id IS NOT NULL) AS pair"),
        )
        .where("pairs > 0")
        .select(
            "cluster_id",
            "program",
            "pairs",
            col("pair.weakest").alias("min_similarity"),
            expr("total / pairs / 2 AS mean_similarity"),
            "pair.row_a",
            "pair.row_b",
            (col("pair.weakest") + AUDIT_TOLERANCE >= threshold).alias("passes"),
        ),
        failed=expr("count_if(NOT passes)"),
    )
    if fail and audit.metrics["failed"]:
        raise AuditFailed(
            f"{audit.metrics['failed']} clusters hold a pair below {threshold}"
        )
    return audit.frame


def select_representatives(labels: DataFrame) -> DataFrame:
    """Select the member with the highest minimum similarity within each non-singleton cluster."""
    return first_row(
        labels.where("size > 1"), ["cluster_id"], [desc("weakest"), "source_row"]
    )


def match_across_programs(
    labels: DataFrame, issues: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find the clusters whose representative is similar to that of a cluster in another program."""
    representatives = (
        select_representatives(labels)
        .select("source_row", "cluster_id")
        .join(issues, "source_row")
    )
    representatives = representatives.selectExpr(
        "cluster_id AS id", "embedding AS features", "program AS label"
    )
    representatives = materialize(representatives).frame
    return (
        matches_across_labels(representatives, threshold)
        .join(representatives.selectExpr("id", "label AS program"), "id")
        .groupBy("id", "program")
        .agg(
            expr("int(count(*)) AS other_programs"),
            expr("min(struct(-similarity, hit_id, label, similarity)) AS best"),
        )
        .selectExpr(
            "id AS cluster_id",
            "program",
            "other_programs",
            "best.hit_id AS best_cluster_id",
            "best.label AS best_program",
            "best.similarity",
        )
    )


def find_misfiled(issues: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Find the aligned issues that have a duplicate in another program and none in their own.

    Returns:
        Each such issue with its best match, and its number of ``matches`` in that match's program.
    """
    items = as_items(issues).selectExpr(
        "id", "features", "program AS label", "issue_key AS key"
    )
    deduplicated = spill(
        deduplicate_with_weights(with_fingerprint(items, ["label"]))
    ).frame
    unique_issues = deduplicated.where("weight = 1").selectExpr(
        "id", "key AS issue_key", "label AS program"
    )
    match_struct = "struct(-similarity, hit_id, label, hit_key, similarity, matches)"
    return (
        matches_of_strays(deduplicated, threshold)
        .join(unique_issues, "id")
        .groupBy("id", "issue_key", "program")
        .agg(expr(f"min({match_struct}) AS best"))
        .selectExpr(
            "id AS source_row",
            "issue_key",
            "program",
            "best.label AS hit_program",
            "best.hit_id AS hit_row",
            "best.hit_key",
            "best.similarity",
            "best.matches",
        )
    )


def compute_label_changes(
    stored_labels: DataFrame, issues: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the upserts and deletes that bring stored labels up to date with the aligned issues.

    Issues may have been added, removed or edited. Applying the changes is equivalent to a full
    reclustering, provided that the stored labels were computed at the same threshold.
    """
    stored_keys = stored_labels.selectExpr(
        "source_row AS id", "fingerprint", "issue_key", "family"
    )
    items = as_items(issues)
    joined = with_fingerprint(items, PROGRAM_BLOCKING_KEYS).join(
        stored_keys, ["id", "fingerprint", "issue_key"], "full"
    )
    joined = materialize(joined).frame
    added = joined.where("family IS NULL").select(*items.columns)
    removed = joined.where("features IS NULL")
    unchanged = joined.where("family IS NOT NULL AND features IS NOT NULL")

    affected = materialize(
        find_affected_items(unchanged, added, PROGRAM_BLOCKING_KEYS, threshold, removed)
    ).frame
    upserts = complete_linkage(affected, PROGRAM_BLOCKING_KEYS, threshold).frame
    deletes = removed.join(added, "id", "left_anti").select(
        "id", lit(True).alias(DELETED_COLUMN)
    )
    changes = upserts.unionByName(deletes, allowMissingColumns=True)
    return changes.withColumnRenamed("id", "source_row")


def compare_clusters(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Classify each cluster in ``new_labels`` as ``new``, ``same``, ``grown`` or ``regrouped``."""
    previous_members = old_labels.where("size > 1").selectExpr(
        "source_row", "cluster_id AS previous_id", "size AS previous_size"
    )
    overlap_struct = "struct(-count, previous_id, count AS shared, previous_size)"
    change_expr = """
        CASE WHEN closest IS NULL THEN 'new'
             WHEN closest.shared < closest.previous_size OR sources > 1 THEN 'regrouped'
             WHEN closest.shared = size THEN 'same'
             ELSE 'grown' END"""
    return (
        new_labels.where("size > 1")
        .join(previous_members, "source_row", "left")
        .groupBy("cluster_id", "program", "size", "previous_id", "previous_size")
        .count()
        .groupBy("cluster_id", "program", "size")
        .agg(
            expr(
                f"min({overlap_struct}) FILTER (WHERE previous_id IS NOT NULL) AS closest"
            ),
            count("previous_id").alias("sources"),
        )
        .selectExpr(
            "cluster_id",
            "program",
            "int(size) AS size",
            "closest.previous_id",
            "int(coalesce(closest.shared, 0)) AS shared",
            f"{change_expr} AS change",
        )
    )


def compare_labellings(labels_a: DataFrame, labels_b: DataFrame) -> DataFrame:
    """Measure the agreement between two label tables per ``program``, on their common issues.

    Pairs are counted from the sizes of the clusters and of their overlaps, and never enumerated.

    Returns:
        The number of ``issues``; of pairs that share a cluster in the first table (``pairs_a``),
        in the second (``pairs_b``) and in both; of issues whose cluster membership is
        ``unchanged``; and the adjusted Rand index, which is 1 for identical clusterings and about
        0 for independent ones.
    """
    joined = labels_a.selectExpr("source_row", "program", "cluster_id AS a").join(
        labels_b.selectExpr("source_row", "cluster_id AS b"), "source_row"
    )
    overlaps = materialize(
        joined.groupBy("program", "a", "b").agg(count("*").alias("n"))
    ).frame

    def get_cluster_sizes(side: str) -> DataFrame:
        return lookup(
            overlaps.groupBy("program", side).agg(F.sum("n").alias(f"n_{side}"))
        )

    def build_pair_count_expr(size_col: str) -> str:
        return f"sum(cast(n AS decimal(19)) * ({size_col} - 1)) div 2"

    # Scale the numerator and denominator by the total pair count: as integers, zero is exact.
    total_pairs = (
        "cast(cast(issues AS decimal(19)) * (issues - 1) div 2 AS decimal(18))"
    )
    expected_term = "2 * cast(pairs_a AS decimal(18)) * cast(pairs_b AS decimal(18))"
    adjusted_rand = f"""try_divide(double(2 * pairs_both * {total_pairs} - {expected_term}),
        double((pairs_a + pairs_b) * {total_pairs} - {expected_term}))"""
    return (
        overlaps.join(get_cluster_sizes("a"), ["program", "a"])
        .join(get_cluster_sizes("b"), ["program", "b"])
        .groupBy("program")
        .agg(
            F.sum("n").alias("issues"),
            expr(f"{build_pair_count_expr('n_a')} AS pairs_a"),
            expr(f"{build_pair_count_expr('n_b')} AS pairs_b"),
            expr(f"{build_pair_count_expr('n')} AS pairs_both"),
            expr("sum(if(n = n_a AND n = n_b, n, 0)) AS unchanged"),
        )
        .withColumn("adjusted_rand", expr(f"coalesce({adjusted_rand}, 1D)"))
    )
