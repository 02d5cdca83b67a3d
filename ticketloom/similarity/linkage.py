"""Exact complete-linkage clustering for groups of any size.

Every row starts as a singleton cluster. The similarity of two clusters is their minimum pairwise
similarity, and the two most similar clusters are merged while it is strictly above the threshold.
A cluster is identified by its smallest id, and ties are broken by the smallest pair of ids, so the
result does not depend on the partitioning.

A group that fits in one task is clustered in that task. An oversized group is broken down without
changing the result. Each step applies only to data that is still too large after the previous one:

1. Exact duplicates are collapsed into one weighted row.
2. Rows are split into *families*: connected components of the similarity graph, which no cluster
   can span.
3. A family is clustered across tasks by ``linkage_passes``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from ticketloom.errors import AuditFailed
from ticketloom.kernels.batches import (
    ComparisonRanges,
    assign_run_ids,
    run_starts,
    deduplicate_by_fingerprint,
)
from ticketloom.kernels.forest import agglomerate, find_roots
from ticketloom.kernels.scans import least_similar_neighbours
from ticketloom.kernels.spaces import (
    CompleteLinkageSpace,
    space_from_table,
    space_from_features,
)
from ticketloom.ordering import rank_within
from ticketloom.runtime import TaskLimits, MaterializedFrame, lookup, materialize
from ticketloom.similarity.blocking import BlockingStrategy
from ticketloom.similarity.linkage_passes import merge_across_tasks
from ticketloom.similarity.pairs import (
    build_blocked_tiling,
    find_components_in_tiling,
    validate_threshold,
    find_least_similar_pairs,
)
from ticketloom.similarity.search import matches_by_label
from ticketloom.similarity.tiles import (
    dispatch_by_group_size,
    deduplicate_with_weights,
    build_group_tiling,
    with_fingerprint,
)

# How far a cluster's minimum similarity may fall below the threshold before the audit fails.
AUDIT_TOLERANCE = 1e-6

LABEL_COLUMNS = ("cluster_id", "size", "weakest", "family", "fingerprint")

_RESULT_SCHEMA = (
    "cluster_id bigint, size bigint, weakest double, family bigint,"
    " original_id bigint, parent_id bigint, height double, merged_size bigint"
)
_TREE_COLUMNS = ("original_id", "parent_id", "height", "merged_size")


def complete_linkage(
    items: DataFrame,
    group: Sequence[str],
    threshold: float,
    blocking: BlockingStrategy | None = None,
) -> MaterializedFrame:
    """Assign every item to a cluster and validate each cluster against the vectors.

    Args:
        blocking: Strategy used to find families; defaults to comparing all pairs. An approximate
            strategy is applied to every group so that the result does not depend on task limits.

    Returns:
        The items without ``features``, plus ``cluster_id``, the cluster's ``size``, ``weakest``
        (the row's minimum similarity within its cluster), and the ``family`` and ``fingerprint``
        needed by ``find_affected_items``. The metrics ``clusters`` and ``clustered`` count the
        non-singleton clusters and their members, and ``largest`` is the maximum cluster size.

    Raises:
        AuditFailed: If a cluster contains a pair below the threshold.
    """
    labels = _cluster(items, group, threshold, blocking, with_tree=False)
    result = materialize(
        labels.drop(*_TREE_COLUMNS),
        clusters=expr("count_if(size > 1 AND id = cluster_id)"),
        clustered=expr("count_if(size > 1)"),
        largest=expr("coalesce(max(size), 0)"),
        weakest=expr("coalesce(min(weakest), 1D)"),
    )
    if result.metrics["weakest"] + AUDIT_TOLERANCE < threshold:
        raise AuditFailed(
            f"a cluster holds a pair of similarity {result.metrics['weakest']}"
        )
    return result


def continue_linkage(items: DataFrame, threshold: float) -> DataFrame:
    """Resume merging from existing clusters. Takes the same items as ``merge_across_tasks``.

    Returns:
        The ``id`` and the final ``cluster_id`` of every item.
    """
    max_links = TaskLimits.of(items.sparkSession).task_links

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        initial_labels = assign_run_ids(table, ["cluster_id"])
        space = CompleteLinkageSpace(space_from_table(table), initial_labels)
        starts = run_starts(initial_labels)
        forest, _ = agglomerate(
            space,
            task_ids[starts],
            np.bincount(initial_labels),
            threshold,
            max_links,
            False,
        )
        cluster_ids = table["cluster_id"].take(starts[find_roots(forest.parent)])
        yield {"id": table["id"], "cluster_id": cluster_ids.take(initial_labels)}

    def merge_within_tasks(small_df: DataFrame) -> DataFrame:
        tiling = build_group_tiling(small_df, ["part"])
        return tiling.run(kernel, "id bigint, cluster_id bigint", order=["cluster_id"])

    return dispatch_by_group_size(
        items,
        ["part"],
        merge_within_tasks,
        lambda large_df: merge_across_tasks(large_df, threshold, False)[0],
    )


def compute_linkage_merges(
    items: DataFrame, group: Sequence[str], threshold: float
) -> DataFrame:
    """Return every merge performed by ``complete_linkage``.

    Returns:
        The group columns, ``merged_id`` and ``kept_id`` (the two clusters just before the merge),
        their ``similarity``, and the ``size`` of the merged cluster.
    """
    features_df = items.select(*group, "id", "features")
    # A duplicate merges at similarity 1 into the cluster containing its original at that height.
    merges_into_original = "id != original_id AND height < 1"
    merges = materialize(
        _cluster(features_df, group, threshold, None, with_tree=True)
        .where("id != cluster_id")
        .selectExpr(
            *group,
            "id AS merged_id",
            f"if({merges_into_original}, original_id, parent_id) AS kept_id",
            f"if({merges_into_original}, 1D, height) AS similarity",
            "merged_size AS size",
        )
    )
    # Rows tied at similarity 1 merge one at a time, in id order.
    tied_merges = merges.frame.where("similarity >= 1").drop("size")
    ranked_merges = rank_within(
        tied_merges, ["kept_id"], ["merged_id"], "size", merges.rows
    )
    return merges.frame.where("similarity < 1").unionByName(
        ranked_merges.withColumn("size", col("size") + 1)
    )


def find_affected_items(
    existing_items: DataFrame,
    new_items: DataFrame,
    group: Sequence[str],
    threshold: float,
    deleted_items: DataFrame | None = None,
) -> DataFrame:
    """Return the items to recluster after a change. All other labels remain correct.

    These are the new items plus every family that matches a new item or had a member deleted.
    Existing items are compared only with new items, never with each other.

    Args:
        existing_items: Items that are unchanged since they were clustered, with their ``family``.
        new_items: Items that have not been clustered yet.
        deleted_items: The ``family`` of each deleted item.
    """
    labeled_items = existing_items.withColumn("label", col("family"))
    affected_families = matches_by_label(
        new_items, labeled_items, group, threshold
    ).selectExpr("label AS family")
    if deleted_items is not None:
        affected_families = affected_families.union(deleted_items.select("family"))
    affected_items = existing_items.join(
        lookup(affected_families.distinct()), "family", "left_semi"
    )
    return affected_items.select(*new_items.columns).unionByName(new_items)


def _cluster(
    items: DataFrame,
    group: Sequence[str],
    threshold: float,
    blocking: BlockingStrategy | None,
    with_tree: bool,
) -> DataFrame:
    validate_threshold(threshold)
    weighted = with_fingerprint(items, group).withColumn(
        "weight", lit(1).cast("bigint")
    )
    if threshold >= 1:
        singleton_columns = dict.fromkeys(
            ["cluster_id", "family", "original_id", "parent_id"], col("id")
        )
        singleton_columns |= dict.fromkeys(["size", "merged_size"], col("weight"))
        singleton_columns |= dict.fromkeys(["weakest", "height"], lit(1.0))
        return weighted.withColumns(singleton_columns).drop("features", "weight")

    is_exact = blocking is None or blocking.is_exact

    def cluster_by_group(small_df: DataFrame) -> DataFrame:
        return _cluster_within_tasks(small_df, group, threshold, with_tree)

    def deduplicate_and_cluster(df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_with_weights(
            df.select(*group, "id", "features", "fingerprint")
        )
        rows = materialize(deduplicated).frame
        labels = (
            dispatch_by_group_size(rows, group, cluster_by_group, cluster_by_family)
            if is_exact
            else cluster_by_family(rows)
        )
        return df.drop("features").join(
            labels.drop(*group, "id", "weight"), "fingerprint"
        )

    def cluster_by_family(df: DataFrame) -> DataFrame:
        tiling = build_blocked_tiling(
            df.drop("fingerprint"), group, threshold, blocking
        )
        families = find_components_in_tiling(tiling, threshold).withColumnRenamed(
            "family", "part"
        )
        members = df.join(families, "id", "left").withColumn(
            "part", coalesce("part", "id")
        )
        return dispatch_by_group_size(
            materialize(members).frame,
            ["part"],
            lambda small_df: _cluster_within_tasks(
                small_df, ["part"], threshold, with_tree
            ),
            lambda large_df: _cluster_across_tasks(large_df, threshold, with_tree),
        ).drop("part", "links")

    labels = (
        dispatch_by_group_size(
            weighted, group, cluster_by_group, deduplicate_and_cluster
        )
        if is_exact
        else deduplicate_and_cluster(weighted)
    )
    return labels.drop("weight")


def _cluster_within_tasks(
    items: DataFrame, group: Sequence[str], threshold: float, with_tree: bool
) -> DataFrame:
    max_links = TaskLimits.of(items.sparkSession).task_links
    passthrough_columns = [name for name in items.columns if name != "features"]

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        first_indices, weights, inverse = deduplicate_by_fingerprint(table, task_ids)
        space = space_from_features(table["features"].take(first_indices))
        ids = table["id"].to_numpy()[first_indices]

        forest, families = agglomerate(
            space, task_ids[first_indices], weights, threshold, max_links, with_tree
        )
        roots = find_roots(forest.parent)
        members = np.flatnonzero(np.bincount(roots)[roots] > 1)
        members = members[np.argsort(roots[members], kind="stable")]
        min_similarity = np.ones(len(roots))
        ranges = ComparisonRanges(roots[members], both_ways=True)
        min_similarity[members] = least_similar_neighbours(
            space, ranges, weights[members], members
        )[0]

        results = {
            "cluster_id": ids[roots],
            "size": forest.size[roots],
            "weakest": min_similarity,
            "family": ids[families],
            "original_id": ids,
            "parent_id": ids[forest.parent],
            "height": forest.similarity,
            "merged_size": forest.size,
        }
        yield {name: table[name] for name in passthrough_columns} | {
            k: v[inverse] for k, v in results.items()
        }

    return build_group_tiling(items, group).run(
        kernel, _RESULT_SCHEMA, passthrough_columns
    )


def _cluster_across_tasks(
    members: DataFrame, threshold: float, with_tree: bool
) -> DataFrame:
    """Cluster families too large for a single task. The ``part`` column identifies the family."""
    rows = members.select("part", "id", "features", "weight")
    cliques = None if with_tree else _find_clique_families(members, threshold)
    if cliques is not None:
        rows = rows.join(cliques, "id", "left_anti")
    clusters, merges = merge_across_tasks(rows, threshold, with_tree)
    scored = find_least_similar_pairs(
        materialize(rows.join(clusters, "id")).frame, ["cluster_id"]
    )
    labels = materialize(
        scored if cliques is None else scored.unionByName(cliques)
    ).frame
    sizes = labels.groupBy("cluster_id").agg(F.sum("weight").alias("size"))
    return (
        members.drop("features")
        .join(labels.select("id", "cluster_id", "weakest"), "id")
        .join(merges, "id", "left")
        .join(lookup(sizes), "cluster_id")
        .withColumns(
            {
                "family": col("part"),
                "original_id": col("id"),
                "parent_id": coalesce("parent_id", "id"),
                "height": coalesce("height", lit(1.0)),
            }
        )
    )


def _find_clique_families(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``find_least_similar_pairs`` for families in which every pair exceeds the threshold.

    Such a family, e.g. a large set of near-duplicates, forms one cluster regardless of merge order.
    """
    is_fully_linked = expr("min(links + weight) >= sum(weight) AS fully_linked")
    candidate_families = lookup(
        members.groupBy("part").agg(is_fully_linked).where("fully_linked")
    )
    candidates = members.join(
        candidate_families, "part", "left_semi"
    ).withColumnRenamed("part", "cluster_id")
    scored = materialize(find_least_similar_pairs(candidates, ["cluster_id"])).frame
    non_cliques = (
        scored.where(col("weakest") <= threshold).select("cluster_id").distinct()
    )
    return scored.join(lookup(non_cliques), "cluster_id", "left_anti")
