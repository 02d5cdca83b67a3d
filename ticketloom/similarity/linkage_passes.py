"""Complete-linkage clustering for connected components that are too large for a single task.

Each scan compares the current clusters tile by tile and keeps only the top-k links per tile pair,
so the full set of pairs is never materialized, even when nearly all of them are similar. The links
known to be the strongest in the whole component determine the next merges. A sparse component needs
one scan; a dense one is rescanned with its fewer, larger clusters.

A cluster with few neighbours keeps all of its links, regardless of rank. These are carried over
between scans and remapped after merges, so only clusters with truncated links are rescored.

All reciprocal nearest neighbours are merged in parallel (Sumengen et al. 2021, arXiv:2105.11653)
until a component's links fit in one task. This is exact because a merge never increases a cluster's
similarity to a third cluster. All state is persisted in tables on shared storage.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from ticketloom.kernels.batches import (
    ComparisonRanges,
    matrix_to_lists,
    lists_to_matrix,
    assign_run_ids,
    run_starts,
)
from ticketloom.kernels.forest import MARK_BITS, MARKS, MergeForest
from ticketloom.kernels.scans import (
    Links,
    concat_links,
    links_above,
    neighbour_sums,
    top_k_links,
)
from ticketloom.kernels.spaces import CompleteLinkageSpace, space_from_table
from ticketloom.runtime import TaskLimits, lookup, spill
from ticketloom.similarity.components import connected_components
from ticketloom.similarity.tiles import build_all_pairs_tiling, build_group_tiling

_MERGES_SCHEMA = "id bigint, parent_id bigint, height double, merged_size bigint"
_CHUNK_KEYS = ("cluster_id", "piece")
_CHUNKS_PER_TASK = 16
_LINKS_SCHEMA = "part bigint, low bigint, high bigint, similarity double, pairs bigint"
# A task emits all links of a cluster that has at most this many neighbours in that task.
_SMALL_NEIGHBOUR_COUNT = 4


def merge_across_tasks(
    rows: DataFrame, threshold: float, with_tree: bool
) -> tuple[DataFrame, DataFrame]:
    """Cluster rows with columns ``part``, ``id``, ``features`` and ``weight`` within each part.

    The optional ``cluster_id`` column sets the initial clusters, each labelled by its minimum id.
    The optional ``apart`` array holds cannot-link constraints: ids the row is never merged with.

    Returns:
        ``(id, cluster_id)`` for every row, and ``(id, parent_id, height, merged_size)`` for every
        cluster that was merged into another. The latter is only meaningful if ``with_tree`` is set.
    """
    spark = rows.sparkSession
    rows = (
        rows
        if "cluster_id" in rows.columns
        else rows.withColumn("cluster_id", col("id"))
    )
    active = spill(rows.withColumn("is_stale", lit(True)))
    labels = [active.frame.select("id", "cluster_id").limit(0)]
    merges = [spark.createDataFrame([], _MERGES_SCHEMA)]
    carried = spark.createDataFrame([], _LINKS_SCHEMA)
    while active.rows:
        chunks, cluster_sizes = _split_into_chunks(active.frame)
        links, truncated_clusters = _scan(
            chunks.where("is_stale"), cluster_sizes, carried, threshold
        )
        merges.append(
            _find_next_merges(chunks, links.where("is_due").drop("is_due"), with_tree)
        )
        id_mapping = connected_components(
            merges[-1].selectExpr("id AS a", "parent_id AS b")
        )
        remapped = _remap_cluster_ids(
            active.frame.drop("is_stale"), "cluster_id", id_mapping
        )
        pending_parts = lookup(truncated_clusters.select("part").distinct())
        labels.append(
            remapped.join(pending_parts, "part", "left_anti").select("id", "cluster_id")
        )

        stale_clusters = _remap_cluster_ids(
            truncated_clusters, "cluster_id", id_mapping
        ).selectExpr("cluster_id", "true AS is_stale")
        stale_clusters = lookup(stale_clusters.distinct())
        carried = _carry_over_links(
            links.join(pending_parts, "part", "left_semi"), id_mapping, stale_clusters
        )
        pending_rows = remapped.join(pending_parts, "part", "left_semi")
        active = spill(pending_rows.join(stale_clusters, "cluster_id", "left"))
    return reduce(DataFrame.union, labels), reduce(DataFrame.union, merges)


def _remap_cluster_ids(
    rows: DataFrame, column: str, id_mapping: DataFrame
) -> DataFrame:
    """Replace each cluster id in a column with the id of the cluster it was merged into, if any."""
    remapped = rows.join(id_mapping.toDF(column, "moved_to"), column, "left")
    return remapped.withColumn(column, coalesce("moved_to", column)).drop("moved_to")


def _carry_over_links(
    links: DataFrame, id_mapping: DataFrame, stale_clusters: DataFrame
) -> DataFrame:
    """Remap links to the merged clusters, keeping those a rescan of stale clusters would miss."""
    return (
        _remap_cluster_ids(
            _remap_cluster_ids(links, "low", id_mapping), "high", id_mapping
        )
        .join(stale_clusters.toDF("low", "low_stale"), "low", "left")
        .join(stale_clusters.toDF("high", "high_stale"), "high", "left")
        .where("low != high AND (low_stale IS NULL OR high_stale IS NULL)")
        .selectExpr(
            "part",
            "least(low, high) AS low",
            "greatest(low, high) AS high",
            "similarity",
            "low_size * high_size AS pairs",
        )
    )


def _split_into_chunks(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each member a chunk (``piece``), which never spans tiles, and compute cluster sizes."""
    rows_per_chunk = max(
        1, TaskLimits.of(members.sparkSession).task_rows // _CHUNKS_PER_TASK
    )
    clusters = spill(
        members.groupBy("cluster_id").agg(
            F.sum("weight").alias("size"),
            ceil(count("*") / rows_per_chunk).alias("pieces"),
        )
    ).frame
    chunks = members.join(clusters, "cluster_id").select(
        *members.columns,
        (col("pieces") > 1).alias("is_cut"),
        pmod(xxhash64("id"), "pieces").alias("piece"),
    )
    return chunks, clusters


def _scan(
    pieces: DataFrame, clusters: DataFrame, carried: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the known links, and the ``part`` and ``cluster_id`` of clusters with truncated links.

    ``is_due`` marks links that rank above all dropped links, and ``tied`` marks links with exactly
    the same similarity as the cutoff.
    """
    limits = TaskLimits.of(pieces.sparkSession)
    tiling = build_all_pairs_tiling(pieces, ["part"], together=_CHUNK_KEYS)
    link_budget = limits.task_links // max(1, tiling.split_tasks)

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        for start, length in zip(run_starts(task_ids), np.bincount(task_ids)):
            yield _find_strongest_links_in_task(
                table.slice(start, length), threshold, link_budget
            )

    task_results = spill(
        tiling.run(kernel, _LINKS_SCHEMA, order=[*_CHUNK_KEYS, "id"])
    ).frame
    cutoffs = (
        task_results.where("pairs = 0")
        .groupBy("part")
        .agg(expr("max(struct(similarity, -high AS precedence))").alias("cut_off"))
    )
    is_above_cutoff = (
        "cut_off IS NULL OR struct(similarity, -high AS precedence) > cut_off"
    )
    links = spill(
        task_results.where("pairs > 0")
        .unionByName(carried)
        .groupBy("part", "low", "high")
        .agg(F.min("similarity").alias("similarity"), F.sum("pairs").alias("pairs"))
        .join(clusters.selectExpr("cluster_id AS low", "size AS low_size"), "low")
        .join(clusters.selectExpr("cluster_id AS high", "size AS high_size"), "high")
        .where("pairs = low_size * high_size")
        .join(cutoffs, "part", "left")
        .withColumn("is_due", expr(is_above_cutoff))
        .withColumn("tied", expr("similarity <=> cut_off.similarity"))
        .drop("pairs", "cut_off")
    ).frame
    return links, task_results.where("pairs = 0").selectExpr(
        "part", "low AS cluster_id"
    )


def _find_next_merges(
    pieces: DataFrame, links: DataFrame, with_tree: bool
) -> DataFrame:
    """Return the merges for one scan. Tied links are used only in parts with no stronger link."""
    stronger_links = links.where("NOT tied")
    tied_links = links.where("tied").join(
        stronger_links.select("part").distinct(), "part", "left_anti"
    )
    tie_levels = spill(tied_links.select("part", "similarity").distinct())
    if with_tree or not tie_levels.rows:
        return _merge_along_links(stronger_links.unionByName(tied_links).drop("tied"))
    duplicate_merges = spill(
        _merge_duplicates(pieces.join(tie_levels.lookup(), "part"))
    ).frame
    tied_links = tied_links.join(
        duplicate_merges.select("part").distinct(), "part", "left_anti"
    )
    merges = _merge_along_links(stronger_links.unionByName(tied_links).drop("tied"))
    return merges.unionByName(duplicate_merges.drop("part"), allowMissingColumns=True)


def _merge_duplicates(pieces: DataFrame) -> DataFrame:
    """Merge clusters with identical neighbourhoods at the level in the ``similarity`` column.

    This is the distributed equivalent of ``MergeForest.merge_twins``.
    """
    hash_exprs = [
        f"pmod(xxhash64({i}, cluster_id, piece), {2**MARK_BITS})" for i in range(MARKS)
    ]
    passthrough_cols = ["part", *_CHUNK_KEYS, "is_cut"]

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        for rows in map(table.slice, run_starts(task_ids), np.bincount(task_ids)):
            chunk_ids = assign_run_ids(rows, ["side", *_CHUNK_KEYS])
            space, first_rows = CompleteLinkageSpace(
                space_from_table(rows), chunk_ids
            ), rows.take(run_starts(chunk_ids))
            ranges = ComparisonRanges(
                np.zeros(first_rows.num_rows, np.int64), first_rows["side"].to_numpy()
            )
            level = rows["similarity"][0].as_py()
            chunk_hashes = lists_to_matrix(first_rows["marks"])
            hash_sums = matrix_to_lists(
                neighbour_sums(space, ranges, level, chunk_hashes)
            )
            yield {name: first_rows[name] for name in passthrough_cols} | {
                "sums": hash_sums
            }

    hashed_chunks = pieces.withColumn("marks", expr(f"array({', '.join(hash_exprs)})"))
    hash_totals = (
        expr(f"{hash_expr} + sum(sums[{i}])") for i, hash_expr in enumerate(hash_exprs)
    )
    signatures = spill(
        build_all_pairs_tiling(hashed_chunks, ["part"], together=_CHUNK_KEYS)
        .run(kernel, "sums array<bigint>", passthrough_cols, order=[*_CHUNK_KEYS, "id"])
        .where("NOT is_cut")
        .groupBy("part", *_CHUNK_KEYS)
        .agg(concat_ws("-", *hash_totals).alias("neighbours"))
    ).frame
    parents = signatures.groupBy("part", "neighbours").agg(
        F.min("cluster_id").alias("parent_id")
    )
    duplicates = signatures.join(lookup(parents), ["part", "neighbours"]).where(
        "cluster_id != parent_id"
    )
    return duplicates.selectExpr("part", "cluster_id AS id", "parent_id")


def _find_strongest_links_in_task(
    table: pa.Table, threshold: float, link_budget: int
) -> dict:
    """Return the strongest links between a task's chunks, with the number of ``pairs`` each covers.

    Each cluster with truncated links gets a sentinel row with ``pairs = 0`` that holds the cutoff.
    Links of a multi-chunk cluster are never truncated, as all are needed to compute its similarity.
    """
    chunk_ids = assign_run_ids(table, ["side", *_CHUNK_KEYS])
    chunk_starts = run_starts(chunk_ids)
    cluster_ids, sides, is_split = (
        table[c].to_numpy()[chunk_starts] for c in ("cluster_id", "side", "is_cut")
    )
    weights = np.add.reduceat(table["weight"].to_numpy(), chunk_starts)
    # Links refer to chunks by their index in cluster id order, which is also the tie-breaking order.
    sort_order = np.argsort(cluster_ids, kind="stable")
    cluster_ids, is_split, weights = (
        cluster_ids[sort_order],
        is_split[sort_order],
        weights[sort_order],
    )
    partial_links = []
    low_degree_batches = []
    degrees = np.zeros(len(chunk_starts), np.int64)

    def compute_degrees(links: Links) -> np.ndarray:
        return np.bincount(
            np.append(links.low, links.high), minlength=len(chunk_starts)
        )

    def select_low_degree_links(links: Links) -> Links:
        is_low_degree = degrees <= _SMALL_NEIGHBOUR_COUNT
        return links.where(is_low_degree[links.low] | is_low_degree[links.high])

    def iter_unsplit_links() -> Iterator[Links]:
        space = CompleteLinkageSpace(space_from_table(table), chunk_ids)
        ranges = ComparisonRanges(chunk_starts * 0, sides)
        for links in links_above(space, ranges, threshold, np.argsort(sort_order)):
            is_partial = is_split[links.low] | is_split[links.high]
            partial_links.append(
                links.where(
                    is_partial & (cluster_ids[links.low] != cluster_ids[links.high])
                )
            )
            degrees[:] += compute_degrees(links := links.where(~is_partial))
            low_degree_batches.append(select_low_degree_links(links))
            yield links

    retained_links, cutoff = top_k_links(
        iter_unsplit_links(), max(link_budget, 2 * len(chunk_starts))
    )
    sentinels = concat_links([])
    if cutoff:
        low_degree_links = select_low_degree_links(concat_links(low_degree_batches))
        retained_links = concat_links(
            [
                retained_links,
                low_degree_links.where(~low_degree_links.come_before(*cutoff)),
            ]
        )
        truncated_chunks = np.flatnonzero(compute_degrees(retained_links) < degrees)
        sentinels = Links(
            truncated_chunks,
            *(np.full(len(truncated_chunks), value) for value in cutoff[::-1]),
        )
    low, high, similarity = concat_links([sentinels, retained_links, *partial_links])
    pair_counts = weights[low] * weights[high]
    pair_counts[: len(sentinels.low)] = 0
    return {
        "part": np.full(len(low), table["part"][0].as_py()),
        "low": cluster_ids[low],
        "high": cluster_ids[high],
        "similarity": similarity,
        "pairs": pair_counts,
    }


def _merge_along_links(links: DataFrame) -> DataFrame:
    """Compute all merges that the given links allow."""
    max_task_links = TaskLimits.of(links.sparkSession).task_links
    merges = []
    while True:
        oversized_parts = spill(
            links.groupBy("part").count().where(col("count") > max_task_links)
        )
        small_part_links = links.join(oversized_parts.lookup(), "part", "left_anti")
        merges.append(
            build_group_tiling(small_part_links, ["part"]).run(
                _merge_in_task, _MERGES_SCHEMA, order=[]
            )
        )
        if not oversized_parts.rows:
            return spill(reduce(DataFrame.union, merges)).frame
        links = links.join(oversized_parts.lookup(), "part", "left_semi")
        merges.append(spill(_merge_mutual_best_links(links)).frame)
        links = spill(_contract_links(links, merges[-1])).frame


def _merge_in_task(table: pa.Table, _: np.ndarray) -> Iterator[dict]:
    ids, endpoint_indices = np.unique(
        np.append(table["low"], table["high"]), return_inverse=True
    )
    sizes = np.zeros(len(ids), dtype=np.int64)
    sizes[endpoint_indices] = np.append(table["low_size"], table["high_size"])
    forest = MergeForest(sizes)
    forest.merge_along(
        Links(*np.split(endpoint_indices, 2), table["similarity"].to_numpy())
    )
    is_merged = forest.parent != np.arange(len(ids))
    yield {
        "id": ids[is_merged],
        "parent_id": ids[forest.parent[is_merged]],
        "height": forest.similarity[is_merged],
        "merged_size": forest.size[is_merged],
    }


def _merge_mutual_best_links(links: DataFrame) -> DataFrame:
    """Merge every pair of clusters that are reciprocal nearest neighbours."""
    link_expr = "struct(-similarity AS weakness, low, high, low_size + high_size AS size) AS link"
    return (
        links.selectExpr("explode(array(low, high)) AS chooser", link_expr)
        .groupBy("chooser")
        .agg(F.min("link").alias("link"))
        .groupBy("link")
        .count()
        .where("count = 2")
        .selectExpr(
            "link.high AS id",
            "link.low AS parent_id",
            "-link.weakness AS height",
            "link.size AS merged_size",
        )
    )


def _contract_links(links: DataFrame, merges: DataFrame) -> DataFrame:
    """Aggregate links between merged clusters, keeping only those that cover all member pairs."""
    id_mapping = merges.selectExpr(
        "explode(array(id, parent_id))", "struct(parent_id, merged_size)"
    )
    endpoint_exprs = [
        f"coalesce({endpoint}_now, struct({endpoint} AS parent_id, {endpoint}_size AS merged_size))"
        for endpoint in ("low", "high")
    ]
    return (
        links.join(id_mapping.toDF("low", "low_now"), "low", "left")
        .join(id_mapping.toDF("high", "high_now"), "high", "left")
        .selectExpr(
            "part",
            f"least({', '.join(endpoint_exprs)}) AS a",
            f"greatest({', '.join(endpoint_exprs)}) AS b",
            "similarity",
            "low_size * high_size AS pairs",
        )
        .groupBy("part", "a", "b")
        .agg(F.min("similarity").alias("similarity"), F.sum("pairs").alias("pairs"))
        .where("a != b AND pairs = a.merged_size * b.merged_size")
        .selectExpr(
            "part",
            "a.parent_id AS low",
            "b.parent_id AS high",
            "similarity",
            "a.merged_size AS low_size",
            "b.merged_size AS high_size",
        )
    )
