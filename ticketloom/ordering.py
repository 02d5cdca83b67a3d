"""Skew-tolerant ranking, running aggregates and other order-dependent operations.

A window function processes each group in a single task, so these functions use one directly only
when the groups are known to be small. Otherwise they range-partition the rows, process each
partition independently, and combine the results using per-partition aggregates. ``order`` must
always be unique within a group.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from ticketloom.runtime import TaskLimits, MaterializedFrame, lookup, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id puts the row number in the low 33 bits and the partition ID above.
_PARTITION_ID_SHIFT = 33


def top_rows(
    frame: DataFrame, group: Order, order: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``output_col``.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn(output_col, rank).where(col(output_col) <= limit)


def first_row(frame: DataFrame, group: Order, order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(frame, group, order, 1, "_place").drop("_place")


def group_size_bound(materialized: MaterializedFrame, group: Sequence[str]) -> int:
    """Return an upper bound on group size. Groups are counted only if the table is large."""
    if materialized.rows <= TaskLimits.of(materialized.frame.sparkSession).window_rows:
        return materialized.rows
    return materialized.frame.groupBy(*group).count().agg(F.max("count")).first()[0]


def number_rows(
    frame: DataFrame, order: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers. The result is materialized, so it is cheap to reuse."""
    return number_and_count(frame, order, output_col, start).frame


def number_and_count(
    frame: DataFrame, order: Order, output_col: str, start: int = 0
) -> MaterializedFrame:
    """Number the rows as ``number_rows`` does, and also return the row count."""
    partitioned = _range_partition(frame, order)
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    row_number = partition_offset + col("_place") % 2**_PARTITION_ID_SHIFT
    numbered = partitioned.withColumn(output_col, row_number).drop("_slice", "_place")
    return MaterializedFrame(numbered, {"rows": sum(sizes.values())})


def rank_within(
    frame: DataFrame,
    group: Sequence[str],
    order: Order,
    output_col: str,
    max_rows: int | None = None,
    then_by: Order = (),
) -> DataFrame:
    """Number the rows of each group from 1. See ``look_back`` for ``max_rows`` and ``then_by``."""
    counted = look_back(
        frame,
        group,
        order,
        sums={output_col: lit(1)},
        max_rows=max_rows,
        then_by=then_by,
    )
    return counted.withColumn(output_col, (col(output_col) + 1).cast("int"))


def look_back(
    frame: DataFrame,
    group: Sequence[str],
    order: Order,
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    max_rows: int | None = None,
    then_by: Order = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Args:
        group: Grouping columns, which must not contain nulls.
        sums: Expressions to sum, by output column name. Sums start at 0 in each group.
        lasts: Expressions to take the last non-null value of, by output column name.
        max_rows: Upper bound on group size. Computed from the data if omitted.
        then_by: Tie-breakers for ``order`` that hold large values. Unlike ``order``, they are
            never sampled to determine partition boundaries.
    """
    sums, lasts = sums or {}, lasts or {}
    limit = TaskLimits.of(frame.sparkSession).window_rows
    if max_rows is None or max_rows > limit:
        materialized = materialize(frame)
        frame = materialized.frame
        max_rows = group_size_bound(materialized, group)
    if max_rows <= limit:
        window = Window.partitionBy(*group).orderBy(*order, *then_by)
        return frame.withColumns(_build_window_columns(window, sums, lasts))

    partitioned = _range_partition(frame, [*group, *order], then_by)
    partition_keys = [*group, "_slice"]
    partial_aggs = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(f"_{name}") for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), col("_place"))).alias(f"_{name}")
            for name, value in lasts.items()
        ),
    )
    prefix_aggs = partial_aggs.withColumns(
        _build_window_columns(
            Window.partitionBy(*group).orderBy("_slice"),
            {f"_{name}": col(f"_{name}") for name in sums},
            {f"_{name}": col(f"_{name}") for name in lasts},
        )
    )
    return (
        partitioned.withColumns(
            _build_window_columns(
                Window.partitionBy(*partition_keys).orderBy("_place"), sums, lasts
            )
        )
        .join(prefix_aggs, partition_keys)
        .select(
            *frame.columns,
            *((col(name) + col(f"_{name}")).alias(name) for name in sums),
            *(coalesce(name, f"_{name}").alias(name) for name in lasts),
        )
    )


def with_totals(
    frame: DataFrame,
    group: Sequence[str],
    aggregates: Mapping[str, Column],
    max_rows: int,
) -> DataFrame:
    """Add group-level aggregates to each row. ``max_rows`` is an upper bound on group size."""
    if max_rows <= TaskLimits.of(frame.sparkSession).window_rows:
        window = Window.partitionBy(*group)
        return frame.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    materialized = materialize(frame).frame
    totals = materialized.groupBy(*group).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return materialized.join(lookup(totals), list(group), "left")


def collect_ordered_lists(
    frame: DataFrame,
    group: Sequence[str],
    id_col: str,
    value_col: str,
    output_col: str,
    max_rows: int,
) -> DataFrame:
    """Collect each group's values into the array ``output_col``, ordered by an integer ID.

    Use only when the output requires a single value per group. If ``max_rows`` exceeds the window
    row limit, ID ranges are collected and sorted in parallel, so that the final task for a group
    only concatenates the chunks.
    """

    def build_sorted_list_sql(sort_key: str, item: str) -> str:
        return f"sort_array(collect_list(struct({sort_key} AS place, {item} AS item))).item"

    limit = TaskLimits.of(frame.sparkSession).window_rows
    sorted_values = expr(build_sorted_list_sql(id_col, value_col)).alias(output_col)
    if max_rows <= limit:
        return frame.groupBy(*group).agg(sorted_values)
    chunks = frame.groupBy(*group, expr(f"{id_col} div {limit} AS pack")).agg(
        sorted_values
    )
    return chunks.groupBy(*group).agg(
        expr(f"flatten({build_sorted_list_sql('pack', output_col)})").alias(output_col)
    )


def _range_partition(frame: DataFrame, order: Order, then_by: Order = ()) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID and an increasing row ID.

    The result is materialized because range boundaries are sampled and could change if recomputed.
    """
    partitioned = frame.repartitionByRange(*order).sortWithinPartitions(
        *order, *then_by
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_cols)).frame


def _build_window_columns(
    window: WindowSpec, sums: Mapping[str, Column], lasts: Mapping[str, Column]
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: coalesce(F.sum(value).over(preceding), lit(0))
        for name, value in sums.items()
    }
    return totals | {
        name: last(value, True).over(preceding) for name, value in lasts.items()
    }
