"""Partition the pairwise comparisons within each group into tasks of bounded size.

A group within the task limits is a single task. An oversized group is hash-partitioned into tiles,
and each task processes one tile pair. Tasks score their rows with matrix products and emit only the
results, so the pairs of a group are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ticketloom.functions.vectors import fingerprint
from ticketloom.kernels.batches import BOTH, LEFT, RIGHT, assign_run_ids, rebatch_by_key
from ticketloom.runtime import (
    TaskLimits,
    MaterializedFrame,
    materialize,
    repartition_for_compute,
)

# Takes the sorted rows of complete tasks and each row's task ID; yields result columns.
Kernel = Callable[[pa.Table, np.ndarray], Iterable[Mapping[str, Any]]]

_TILE_PAIRS_PER_PARTITION = 4
_LOW_REPLICATION_FACTOR = 8

# Approximate minimum memory cost of a row, in vector elements, regardless of feature length.
_MIN_ROW_VALUES = 64
# Memory cost of indexing and counting one token, in vector elements.
_WORD_VALUES = 8


@dataclass(frozen=True)
class Tiling:
    """Rows annotated with their task keys and their side of the comparison.

    Attributes:
        split_tasks: The number of tasks created for oversized groups.
        guests: A small table broadcast to every task. If set, the other rows are not shuffled.
        is_mutual: Whether this is a self-comparison rather than queries against a corpus.
    """

    rows: DataFrame
    keys: Sequence[str]
    split_tasks: int = 0
    guests: pa.Table | None = None
    is_mutual: bool = True

    @property
    def is_split(self) -> bool:
        """Whether a group may span several tasks, so that partial results must be merged."""
        return self.split_tasks > 0 or self.guests is not None

    def run(
        self,
        kernel: Kernel,
        output_ddl: str,
        keep: Sequence[str] = (),
        order: Sequence[str] = ("id",),
    ) -> DataFrame:
        """Apply a kernel that yields the input columns ``keep`` plus those in ``output_ddl``."""
        input_schema = self.rows.schema
        fields = [
            *(input_schema[name] for name in keep),
            *StructType.fromDDL(output_ddl),
        ]
        schema = StructType(fields).toNullable()
        arrow_schema = to_arrow_schema(schema)
        keys = list(self.keys)
        broadcast_rows = self.guests
        sort_keys = [*keys, "side", *order]

        def add_broadcast_rows(batch: pa.RecordBatch) -> pa.Table:
            combined = pa.concat_tables(
                [broadcast_rows, pa.table(batch).cast(broadcast_rows.schema)]
            )
            return combined.sort_by(
                [(key, "ascending") for key in sort_keys]
            ).combine_chunks()

        def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            for table in (
                rebatch_by_key(batches, keys)
                if broadcast_rows is None
                else map(add_broadcast_rows, batches)
            ):
                for output in kernel(table, assign_run_ids(table, keys)):
                    result = pa.table(
                        {name: output[name] for name in arrow_schema.names}
                    )
                    if result.num_rows:
                        yield from result.cast(arrow_schema).to_batches()

        df = (
            self._spread().sortWithinPartitions(*sort_keys)
            if broadcast_rows is None
            else self.rows
        )
        return df.mapInArrow(apply_kernel, schema)

    def _spread(self) -> DataFrame:
        if not self.split_tasks:
            return self.rows.repartition(*self.keys)
        # Tile pairs are compute-heavy for their size, so AQE must not coalesce the partitions.
        spark = self.rows.sparkSession
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            4 * min(self.split_tasks, spark.sparkContext.defaultParallelism),
            self.split_tasks // _TILE_PAIRS_PER_PARTITION,
        )
        return self.rows.repartition(num_partitions, *self.keys)


def take_columns(
    table: pa.Table, names: Iterable[str], row_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the named columns at the given row indices, for use as kernel output."""
    return {name: table[name].take(row_indices) for name in names}


def find_oversized_groups(
    df: DataFrame, group: Sequence[str], also_above: int | None = None
) -> MaterializedFrame:
    """Find groups that are too large for one task or have more than ``also_above`` rows.

    Returns:
        The group keys, ``group_rows``, ``first_id`` and the number of ``tiles`` to split it into.
    """
    group_sizes = df.groupBy(*group).agg(
        expr("count(*) AS group_rows"),
        expr("min(id) AS first_id"),
        _tile_count_expr(df).alias("tiles"),
    )
    # A task holds two tiles, so a group of up to two tiles does not need splitting.
    group_sizes = group_sizes.withColumn("tiles", expr("if(tiles > 2, tiles, 1)"))
    oversized = group_sizes.where(
        "tiles > 1" + (f" OR group_rows > {also_above}" if also_above else "")
    )
    return store_with_tile_counts(oversized)


def store_with_tile_counts(groups: DataFrame) -> MaterializedFrame:
    """Materialize groups with metrics: total ``tiles`` and ``tasks``, and max ``copies`` per row."""
    num_tasks = expr("sum(tiles * (tiles + 1) div 2)")
    return materialize(
        groups, tiles=F.sum("tiles"), tasks=num_tasks, copies=F.max("tiles")
    )


def dispatch_by_group_size(
    df: DataFrame,
    group: Sequence[str],
    process_small: Callable[[DataFrame], DataFrame],
    process_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``process_small`` to groups that fit in a task and ``process_large`` to any others."""
    oversized = find_oversized_groups(df, group)
    if not oversized.rows:
        return process_small(df)
    small_df = df.join(oversized.lookup(), list(group), "left_anti")
    large_df = df.join(oversized.lookup(), list(group), "left_semi")
    return process_small(small_df).unionByName(process_large(large_df))


def build_group_tiling(df: DataFrame, group: Sequence[str]) -> Tiling:
    """Build one task per group. Every group must fit in a single task."""
    return Tiling(df.withColumn("side", lit(BOTH)), group)


def build_random_tiling(df: DataFrame, group: Sequence[str]) -> Tiling:
    """Build one task per random tile of a group. Rows in different tiles are never compared."""
    oversized = find_oversized_groups(df, group)
    if not oversized.rows:
        return build_group_tiling(df, group)
    num_tiles = coalesce("tiles", lit(1))
    tiled_df = df.join(oversized.lookup(), list(group), "left")
    tiled_df = tiled_df.select(
        *df.columns, pmod(xxhash64("id"), num_tiles).alias("tile_a")
    )
    return build_group_tiling(tiled_df, [*group, "tile_a"])


def build_all_pairs_tiling(
    df: DataFrame, group: Sequence[str], together: Sequence[str] = ("id",)
) -> Tiling:
    """Build tasks that compare every pair of rows in a group exactly once.

    Rows with equal values in the ``together`` columns are co-located in one tile.
    """
    oversized = find_oversized_groups(df, group)
    if not oversized.rows:
        return build_group_tiling(df, group)
    return replicate_to_tile_pairs(
        assign_hashed_tiles(df, group, oversized, together),
        group,
        oversized.metrics["tasks"],
    )


def assign_hashed_tiles(
    df: DataFrame,
    group: Sequence[str],
    oversized: MaterializedFrame,
    together: Sequence[str] = ("id",),
) -> DataFrame:
    """Assign each row a ``tile`` by hash, and list all tiles of its group in ``partner_tiles``."""
    num_tiles = coalesce("tiles", lit(1))
    return _prepare_for_replication(df, group, oversized).select(
        *df.columns,
        pmod(xxhash64(*together), num_tiles).alias("tile"),
        sequence(lit(0), num_tiles - 1).alias("partner_tiles"),
    )


def replicate_to_tile_pairs(
    df: DataFrame, group: Sequence[str], num_tasks: int
) -> Tiling:
    """Replicate each row to every task that pairs its ``tile`` with one of its ``partner_tiles``."""
    tile = col("tile")
    partner = col("partner_tiles")
    replicated_df = df.withColumn("partner_tiles", explode(partner)).withColumns(
        {
            "tile_a": least(tile, partner),
            "tile_b": greatest(tile, partner),
            "side": when(tile == partner, BOTH)
            .when(tile < partner, LEFT)
            .otherwise(RIGHT),
        }
    )
    return Tiling(
        replicated_df.drop("partner_tiles"), [*group, "tile_a", "tile_b"], num_tasks
    )


def build_probe_tiling(
    queries: DataFrame,
    corpus: DataFrame,
    group: Sequence[str],
    prune_corpus: Callable[[DataFrame], DataFrame] | None = None,
) -> Tiling:
    """Build tasks that compare each query (left) with each corpus row (right) of its group once.

    ``prune_corpus`` may reduce the corpus to fewer rows that give the same results. It is applied
    only when a group needs more than one tile.
    """
    df = _union_queries_and_corpus(queries, corpus)
    is_query = col("side") == LEFT
    tile_counts = df.groupBy(*group).agg(
        _tile_count_expr(df, f"side = {LEFT}").alias("_down"),
        _tile_count_expr(df, f"side = {RIGHT}").alias("_across"),
    )
    query_tiles = coalesce("_down", lit(1))
    corpus_tiles = coalesce("_across", lit(1))
    metrics = {
        "tasks": F.sum(query_tiles * corpus_tiles),
        "copies": F.max(greatest(query_tiles, corpus_tiles)),
    }
    oversized = materialize(
        tile_counts.where(query_tiles * corpus_tiles > 1), **metrics
    )
    if not oversized.rows:
        return Tiling(df, group, is_mutual=False)
    if prune_corpus is not None:
        return build_probe_tiling(
            queries, materialize(prune_corpus(corpus)).frame, group
        )

    tile = pmod(xxhash64("id"), when(is_query, query_tiles).otherwise(corpus_tiles))
    replication_factor = when(is_query, corpus_tiles).otherwise(query_tiles)
    joined_df = df.join(oversized.lookup(), list(group), "left")
    if oversized.metrics["copies"] > _LOW_REPLICATION_FACTOR:
        # Repartition only the high-fan-out rows first, so that they are replicated in parallel.
        is_high_fanout = replication_factor > _LOW_REPLICATION_FACTOR
        joined_df = joined_df.where(~is_high_fanout).unionByName(
            repartition_for_compute(joined_df.where(is_high_fanout), "id")
        )
    tiled_df = joined_df.withColumn(
        "_other", explode(sequence(lit(0), replication_factor - 1))
    ).select(
        *df.columns,
        when(is_query, tile).otherwise(col("_other")).alias("tile_a"),
        when(is_query, col("_other")).otherwise(tile).alias("tile_b"),
    )
    return Tiling(
        tiled_df,
        [*group, "tile_a", "tile_b"],
        oversized.metrics["tasks"],
        is_mutual=False,
    )


def try_broadcast_queries(
    queries: DataFrame, corpus: DataFrame, group: Sequence[str]
) -> Tiling | None:
    """Build a probe tiling by broadcasting the queries, or return None if they are too large.

    Unlike ``build_probe_tiling``, this avoids shuffling the corpus, which keeps it cheap to match a
    small incremental batch against a large stored table.
    """
    limits = TaskLimits.of(queries.sparkSession)
    num_queries, size_bytes = queries.selectExpr(
        "count(*)", "sum(8L * array_size(features))"
    ).first()
    if (
        num_queries > limits.task_rows // 2
        or (size_bytes or 0) > limits.broadcast_bytes
    ):
        return None
    df = _union_queries_and_corpus(queries, corpus)
    schema = to_arrow_schema(df.schema.toNullable())
    broadcast_rows = df.where(col("side") == LEFT).toArrow().cast(schema)
    return Tiling(
        df.where(col("side") == RIGHT), group, guests=broadcast_rows, is_mutual=False
    )


def with_fingerprint(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add a ``fingerprint`` column shared by duplicates: rows with the same group and features."""
    return df.withColumn("fingerprint", fingerprint(*group, "features"))


def deduplicate_with_weights(
    df: DataFrame, keys: Sequence[str] = ("fingerprint",)
) -> DataFrame:
    """Keep the lowest-``id`` row per key, with the number of rows it represents as ``weight``."""
    weight = F.sum("weight") if "weight" in df.columns else count("*")
    value_columns = [name for name in df.columns if name not in (*keys, "weight")]
    return (
        df.groupBy(*keys)
        .agg(
            min_by(struct(*value_columns), "id").alias("_first"), weight.alias("weight")
        )
        .select(*keys, "_first.*", "weight")
    )


def _prepare_for_replication(
    df: DataFrame, group: Sequence[str], oversized: MaterializedFrame
) -> DataFrame:
    """Join the tile counts. If fan-out is high, repartition first to parallelize replication."""
    if oversized.metrics["copies"] > _LOW_REPLICATION_FACTOR:
        df = repartition_for_compute(df, "id")
    return df.join(oversized.lookup(), list(group), "left")


def _union_queries_and_corpus(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    left = queries.withColumn("side", lit(LEFT))
    right = corpus.withColumn("side", lit(RIGHT))
    return left.unionByName(right, allowMissingColumns=True)


def _tile_count_expr(df: DataFrame, predicate: str = "true") -> Column:
    """Return an aggregate for the number of tiles needed by a group's rows matching ``predicate``.

    Every row is shuffled once per tile. So once there are enough tile pairs to keep all cores busy,
    tiles grow to the memory limit before the tile count increases.
    """
    spark = df.sparkSession
    limits = TaskLimits.of(df.sparkSession)
    tiles_for_parallelism = max(
        3, math.isqrt(8 * spark.sparkContext.defaultParallelism)
    )
    tiles_for_runtime = f"ceil(2 * count_if({predicate}) / {limits.task_rows})"
    has_token_features = df.schema["features"].dataType.elementType == StringType()
    row_values = f"{_WORD_VALUES if has_token_features else 1}L * array_size(features)"
    total_values = f"sum(if({predicate}, greatest({row_values}, {_MIN_ROW_VALUES}), 0))"
    tiles_for_memory = f"ceil(2 * {total_values} / {limits.task_values})"
    return expr(
        f"greatest(least({tiles_for_runtime}, {tiles_for_parallelism}), {tiles_for_memory}, 1)"
    )
