"""Pairwise similarity per group: most and least similar pairs, connected components, quantiles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode_outer,
    struct,
    when,
)

from ticketloom.errors import InvalidInput
from ticketloom.kernels.batches import (
    ComparisonRanges,
    factorize,
    expand_ranges,
    lists_to_matrix,
    run_starts,
    normalize_rows,
)
from ticketloom.kernels.look_alikes import DeduplicatedRows
from ticketloom.kernels.scans import links_above
from ticketloom.kernels.spaces import space_from_features
from ticketloom.runtime import lookup, materialize, spill
from ticketloom.similarity.blocking import BlockingStrategy
from ticketloom.similarity.components import connected_components
from ticketloom.similarity.screening import build_candidate_tiling
from ticketloom.similarity.tiles import (
    Tiling,
    deduplicate_with_weights,
    take_columns,
    find_oversized_groups,
    build_all_pairs_tiling,
    build_random_tiling,
    build_group_tiling,
    with_fingerprint,
)

# Groups above this size are deduplicated before all their pairs are scored.
_DEDUP_ROW_THRESHOLD = 2048

# With this many sampled pairs, a quantile's rank error exceeds 0.004 with probability 1 in 200,000.
_SAMPLED_PAIRS = 400_000
_QUANTILE_GRID_SIZE = 2000


def validate_threshold(threshold: float) -> None:
    """Raise ``InvalidInput`` if the threshold is outside the cosine range [-1, 1]."""
    if not -1 <= threshold <= 1:
        raise InvalidInput(f"the threshold must lie between -1 and 1, not {threshold}")


def build_blocked_tiling(
    items: DataFrame,
    group: Sequence[str],
    threshold: float,
    blocking: BlockingStrategy | None,
) -> Tiling:
    """Tile each group's pairs that share a block or, without blocking, all above the threshold."""
    if blocking is None:
        return build_candidate_tiling(items, group, threshold)
    blocked = spill(blocking.assign(items, group, threshold)).frame
    return build_all_pairs_tiling(
        blocked.withColumn("block", explode("blocks")), [*group, "block"]
    )


def find_similar_pairs(
    items: DataFrame,
    group: Sequence[str],
    threshold: float,
    blocking: BlockingStrategy | None = None,
) -> DataFrame:
    """Return the distinct pairs in each group whose similarity is strictly above the threshold.

    With blocking, only pairs that share a block are returned, each from its first shared block.

    Returns:
        The group columns, ``similarity``, and two copies of every other column except ``features``:
        suffixed ``_a`` for the row with the lower id and ``_b`` for the other.
    """
    validate_threshold(threshold)
    passthrough_fields = [
        field for field in items.schema if field.name not in (*group, "features")
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    column_defs = [
        f"{f.name}_{suffix} {f.dataType.simpleString()}"
        for f in passthrough_fields
        for suffix in "ab"
    ]
    uses_blocking = blocking is not None

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        table, ranges = _prune_redundant_pairs(table, task_ids)
        ids = table["id"].to_numpy()
        earlier_blocks = _EarlierBlocks(table) if uses_blocking else None
        space = space_from_features(table["features"])
        for links in links_above(space, ranges, threshold, np.arange(len(ids))):
            i, j, similarity = (
                links.where(~earlier_blocks.shared(links.low, links.high))
                if earlier_blocks
                else links
            )
            a, b = np.where(ids[i] < ids[j], [i, j], [j, i])
            result = take_columns(table, group, a) | {"similarity": similarity}
            result |= {f"{name}_a": table[name].take(a) for name in passthrough_cols}
            yield result | {
                f"{name}_b": table[name].take(b) for name in passthrough_cols
            }

    tiling = build_blocked_tiling(items, group, threshold, blocking)
    return tiling.run(
        kernel, ", ".join([*column_defs, "similarity double"]), keep=group
    )


def find_components_in_tiling(tiling: Tiling, threshold: float) -> DataFrame:
    """Find connected components of a tiling's weighted rows, linking pairs above the threshold.

    Each task emits one record per linked row rather than one per link.

    Returns:
        For each linked row, its ``id``, ``family`` (the minimum id in its component) and
        ``links``, the total weight of the neighbours found for it.
    """

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        table, ranges = _prune_redundant_pairs(table, task_ids)
        ids = table["id"].to_numpy()
        weights = table["weight"].to_numpy()
        roots, degrees = DeduplicatedRows(table["features"], ranges, weights).chains(
            threshold
        )
        is_linked = degrees > 0
        yield {
            "id": ids[is_linked],
            "family": ids[roots[is_linked]],
            "links": degrees[is_linked],
        }

    task_results = tiling.run(kernel, "id bigint, family bigint, links bigint")
    if not tiling.is_split and "block" not in tiling.keys:
        return task_results
    local_components = materialize(
        task_results.groupBy("id", "family").agg(F.sum("links").alias("links"))
    ).frame
    components = connected_components(
        local_components.selectExpr("id AS a", "family AS b").where("a != b")
    )
    degrees = local_components.groupBy("id").agg(F.sum("links").alias("links"))
    return components.toDF("id", "family").join(degrees, "id")


def find_linked_families(
    items: DataFrame, group: Sequence[str], threshold: float
) -> DataFrame:
    """Find single-linkage clusters: the connected components of pairs above the threshold.

    Returns:
        The items that have a link, without ``features``, plus ``family`` (the minimum id in the
        component), ``family_size`` and ``links``, the number of rows linked directly to this one.
    """
    validate_threshold(threshold)
    fingerprinted = with_fingerprint(items, group)
    deduplicated = deduplicate_with_weights(
        fingerprinted.select(*group, "id", "features", "fingerprint")
    )
    deduplicated = materialize(deduplicated).frame
    components = find_components_in_tiling(
        build_candidate_tiling(deduplicated.drop("fingerprint"), group, threshold),
        threshold,
    )
    duplicate_link_count = (col("weight") - 1) * int(threshold < 1)
    linked = materialize(
        deduplicated.join(components, "id", "left")
        .select(
            "fingerprint",
            "weight",
            coalesce("family", "id").alias("family"),
            (coalesce("links", lit(0)) + duplicate_link_count).alias("links"),
        )
        .where("links > 0")
    ).frame
    component_sizes = linked.groupBy("family").agg(F.sum("weight").alias("family_size"))
    linked_with_sizes = linked.join(lookup(component_sizes), "family")
    return fingerprinted.join(linked_with_sizes, "fingerprint").drop(
        "features", "fingerprint", "weight"
    )


def find_least_similar_pairs(items: DataFrame, group: Sequence[str]) -> DataFrame:
    """Score all pairs in each group and keep the least similar pair for each row.

    Large groups are deduplicated, with the first row representing its duplicates. A group's first
    row is never collapsed with other rows, so the first two ids of a group both appear.

    Returns:
        The group columns, ``id``, ``weight`` (the number of rows it represents), ``weakest`` (its
        minimum similarity to another row, 1 if there is none), ``partner`` (the smallest id with
        that similarity) and ``total``, the sum of its similarities to all other rows.
    """
    weight = col("weight") if "weight" in items.columns else lit(1).cast("bigint")
    rows = items.select(*group, "id", "features", weight.alias("weight"))
    large_groups = find_oversized_groups(rows, group, also_above=_DEDUP_ROW_THRESHOLD)
    if large_groups.rows:
        large_group_rows = with_fingerprint(
            rows.join(large_groups.lookup(), list(group)), group
        )
        large_group_rows = large_group_rows.withColumn(
            "leads", col("id") == col("first_id")
        )
        deduplicated = deduplicate_with_weights(
            large_group_rows, ["fingerprint", "leads"]
        ).select(*rows.columns)
        small_group_rows = rows.join(large_groups.lookup(), list(group), "left_anti")
        tiling = build_all_pairs_tiling(
            materialize(small_group_rows.unionByName(deduplicated)).frame, group
        )
    else:
        tiling = build_group_tiling(rows, group)
    passthrough_cols = [*group, "id", "weight"]

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        ranges = ComparisonRanges(task_ids, table["side"].to_numpy(), both_ways=True)
        unique_rows = DeduplicatedRows(
            table["features"], ranges, table["weight"].to_numpy()
        )
        min_similarity, partner_indices, similarity_sum = unique_rows.weakest()
        result = {
            "weakest": np.minimum(min_similarity, 1),
            "partner": table["id"].take(partner_indices),
        }
        yield {name: table[name] for name in passthrough_cols} | result | {
            "total": similarity_sum
        }

    scored = tiling.run(
        kernel, "weakest double, partner bigint, total double", passthrough_cols
    )
    if tiling.is_split:
        non_self_pair = when(col("partner") != col("id"), struct("weakest", "partner"))
        scored = scored.groupBy(*passthrough_cols).agg(
            F.min("weakest").alias("weakest"),
            F.min(non_self_pair)["partner"].alias("partner"),
            F.sum("total").alias("total"),
        )
    return scored.withColumn("total", expr("total + (weight - 1)"))


def estimate_similarity_quantiles(
    items: DataFrame, group: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Estimate pairwise similarity quantiles for each group, with a rank error within 0.005.

    Each random tile of a group summarises its own pairs, all of them or a random sample, as a grid
    of quantiles. The grids are then pooled, so the cost is linear in the number of rows.

    Returns:
        For each group of two or more rows, ``pairs`` (an exact count) and the ``quantiles`` array.
    """

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        task_starts = run_starts(task_ids)
        tiles = np.split(
            normalize_rows(lists_to_matrix(table["features"])), task_starts[1:]
        )
        grids = pa.array(
            [_compute_quantile_grid(tile) for tile in tiles], pa.list_(pa.float64())
        )
        yield take_columns(table, group, task_starts) | {
            "rows": list(map(len, tiles)),
            "grid": grids,
        }

    tiling = build_random_tiling(items.select(*group, "id", "features"), group)
    row_count_expr = "sum(if(coalesce(place, 0) = 0, rows, 0))"
    return (
        tiling.run(kernel, "rows bigint, grid array<double>", keep=group)
        .select(*group, "rows", posexplode_outer("grid").alias("place", "similarity"))
        .groupBy(*group)
        .agg(
            expr(
                f"cast({row_count_expr} AS decimal(19)) * ({row_count_expr} - 1) div 2"
            ).alias("pairs"),
            percentile_approx("similarity", list(probabilities)).alias("quantiles"),
        )
        .where("pairs > 0")
    )


class _EarlierBlocks:
    """Index of each row's ``blocks`` that sort before the ``block`` of its current task."""

    def __init__(self, table: pa.Table):
        blocks = pc.list_flatten(table["blocks"])
        row_indices = pc.list_parent_indices(table["blocks"])
        is_earlier = pc.less(blocks, table["block"].take(row_indices)).to_numpy()
        row_indices = row_indices.to_numpy()[is_earlier]
        self.block = factorize(blocks)[is_earlier]
        self.offsets = np.searchsorted(row_indices, np.arange(table.num_rows + 1))
        self.entries = np.append(
            np.sort(row_indices << 32 | self.block), np.iinfo(np.int64).max
        )

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that share an earlier block."""
        entry_indices, pair_indices = expand_ranges(self.offsets, a)
        lookup_keys = b[pair_indices] << 32 | self.block[entry_indices]
        is_match = (
            self.entries[np.searchsorted(self.entries, lookup_keys)] == lookup_keys
        )
        return np.bincount(pair_indices[is_match], minlength=len(a)) > 0

    def have_commonest(self, task_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that belong to their task's most frequent earlier block."""
        row_indices = np.repeat(np.arange(len(task_ids)), np.diff(self.offsets))
        task_block_keys = task_ids[row_indices] << 32 | self.block
        unique_keys, counts = np.unique(task_block_keys, return_counts=True)
        ranked_keys = unique_keys[np.lexsort((-counts, unique_keys >> 32))]
        is_most_frequent = np.isin(
            task_block_keys, ranked_keys[run_starts(ranked_keys >> 32)]
        )
        return np.bincount(row_indices[is_most_frequent], minlength=len(task_ids)) > 0


def _prune_redundant_pairs(
    table: pa.Table, task_ids: np.ndarray
) -> tuple[pa.Table, ComparisonRanges]:
    """Return reordered rows and comparison ranges that skip most pairs covered by an earlier block.

    Near-duplicates share all their blocks, so this scores them once rather than once per block.
    """
    sides = table["side"].to_numpy()
    ranges = ComparisonRanges(task_ids, sides)
    if "block" not in table.column_names:
        return table, ranges
    is_covered = _EarlierBlocks(table).have_commonest(task_ids)
    sort_order = np.lexsort((is_covered, sides, task_ids))
    uncovered_cumsum = np.append(0, np.cumsum(~is_covered[sort_order]))
    uncovered_in_range = uncovered_cumsum[ranges.stop] - uncovered_cumsum[ranges.start]
    ranges.stop = np.where(
        is_covered[sort_order], ranges.start + uncovered_in_range, ranges.stop
    )
    ranges.camp = 2 * ranges.camp + is_covered[sort_order]
    return table.take(sort_order), ranges


def _compute_quantile_grid(unit_vectors: np.ndarray) -> np.ndarray:
    num_rows = len(unit_vectors)
    if num_rows * (num_rows - 1) // 2 <= 2 * _SAMPLED_PAIRS:
        scores = (unit_vectors @ unit_vectors.T)[np.tri(num_rows, k=-1, dtype=bool)]
    else:
        rng, samples = np.random.default_rng(num_rows), []
        for _ in range(-(-_SAMPLED_PAIRS // num_rows)):
            partner_indices = (
                np.arange(num_rows) + rng.integers(1, num_rows, num_rows)
            ) % num_rows
            samples.append(
                np.einsum("ij,ij->i", unit_vectors, unit_vectors[partner_indices])
            )
        scores = np.concatenate(samples)
    if len(scores) <= _QUANTILE_GRID_SIZE:
        return scores
    ranks = (np.arange(_QUANTILE_GRID_SIZE) + 0.5) * len(scores) / _QUANTILE_GRID_SIZE
    return np.sort(scores)[ranks.astype(np.int64)]
