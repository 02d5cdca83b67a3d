"""Pivot-based partitioning that co-locates similar vectors so that whole tile pairs can be pruned.

A few rows of each group are sampled as *pivots*. Every row is assigned to the cell of its nearest
pivot, and the cells are concatenated and split into evenly sized tiles. The part of a cell in one
tile is a *shell*: its rows lie between an inner and an outer angle from the pivot. The angle between
two rows is at least the angle between their pivots minus both outer angles, and at least the
difference between their angles to their nearest pivots. Two tiles need to be compared only if these
lower bounds fail to prune some pair of their shells.

This prunes most tile pairs when tickets form large, dense clusters, as templated tickets do, and
none when vectors are uniformly distributed. The resulting row pairs are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ticketloom.errors import InvalidInput
from ticketloom.kernels import codes
from ticketloom.kernels.batches import LEFT, RIGHT, ComparisonRanges, matrix_to_binary
from ticketloom.kernels.spaces import SKETCH_ERROR, DenseVectorSpace
from ticketloom.ordering import look_back
from ticketloom.runtime import TaskLimits, MaterializedFrame, lookup, materialize, spill
from ticketloom.similarity.tiles import Tiling, take_columns, build_all_pairs_tiling

_PIVOTS_PER_TILE = 4


@dataclass(frozen=True)
class PivotIndex:
    """Tile assignments for grouped rows, and the tile pairs that may contain a similar pair.

    Attributes:
        rows: The group columns, ``id``, ``tile``, the quantized vector (``code``) and its
            quantization ``error``.
        tile_pairs: The group columns, ``tile_a`` and ``tile_b``, where ``tile_a <= tile_b``.
        tiles: The total number of tiles across all groups.
    """

    rows: DataFrame
    tile_pairs: MaterializedFrame
    tiles: int
    code_bits: int

    @classmethod
    def build(
        cls,
        items: DataFrame,
        group: Sequence[str],
        oversized_groups: MaterializedFrame,
        threshold: float,
    ) -> PivotIndex:
        """Index the groups from ``find_oversized_groups`` to find pairs above the threshold."""
        code_bits = TaskLimits.of(items.sparkSession).code_bits
        if not 2 <= code_bits <= 8:
            raise InvalidInput(
                f"a code has from 2 to 8 bits per element, not {code_bits}"
            )
        items_with_sizes = items.select(*group, "id", "features").join(
            oversized_groups.lookup(), list(group)
        )
        # All of a group's pivots are replicated to each tile, so cap their count at the tile size.
        pivot_count_expr = f"least({_PIVOTS_PER_TILE} * tiles, group_rows / tiles)"
        sampled = items_with_sizes.where(
            f"id = first_id OR pmod(xxhash64(id, 'pivot'), group_rows) < {pivot_count_expr}"
        )
        pivots = materialize(sampled).frame
        num_tiles = oversized_groups.metrics["tiles"]
        assignments = spill(
            _assign_nearest_pivots(
                items_with_sizes, pivots, group, num_tiles, code_bits, threshold
            )
        ).frame

        cell_keys = ["region", "pivot"]
        cell_sizes = assignments.groupBy(*group, *cell_keys).count()
        cell_offsets = look_back(
            cell_sizes, group, cell_keys, sums={"start": col("count")}
        )
        tile_expr = "(start + pmod(xxhash64(id), count)) * tiles div group_rows"
        cells = lookup(cell_offsets.join(oversized_groups.lookup(), list(group)))
        rows = assignments.join(cells, [*group, *cell_keys]).withColumn(
            "tile", expr(tile_expr)
        )

        shells = rows.groupBy(*group, col("tile").alias("home"), *cell_keys).agg(
            F.min("id").alias("id"),
            F.min("inner").alias("inner"),
            F.max("outer").alias("outer"),
        )
        pivot_vectors = pivots.selectExpr(*group, "id AS pivot", "features")
        shells = materialize(shells.join(pivot_vectors, [*group, "pivot"])).frame
        self_pairs = shells.selectExpr(*group, "home AS tile_a", "home AS tile_b")
        tile_pairs = materialize(
            _find_candidate_tile_pairs(shells, group, threshold)
            .unionByName(self_pairs)
            .distinct()
        )
        return cls(
            rows.select(*group, "id", "tile", "code", "error"),
            tile_pairs,
            num_tiles,
            code_bits,
        )


def _assign_nearest_pivots(
    rows: DataFrame,
    pivots: DataFrame,
    group: Sequence[str],
    num_tasks: int,
    code_bits: int,
    threshold: float,
) -> DataFrame:
    """Return each row's nearest ``pivot``, bounds on the angle to it, ``code`` and ``region``.

    Cells of the same dense cluster share a region, which co-locates them in the same tiles. Outliers
    far from every pivot would widen all shells, so they are assigned to a separate region.
    """
    # Two shells of this angular radius can only just be pruned if their pivots are orthogonal.
    max_radius = (math.pi / 2 - math.acos(threshold)) / 2

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        space = DenseVectorSpace(table["features"])
        ranges = ComparisonRanges(task_ids, table["side"].to_numpy())
        for row_indices, span in ranges.strips():
            scores = space.sketch[row_indices] @ space.sketch[span].T
            scores[ranges.excludes(row_indices, np.arange(span.start, span.stop))] = (
                -np.inf
            )
            max_scores, (code, error) = scores.max(axis=1), codes.encode(
                space.unit[row_indices], code_bits
            )
            first_nearby_pivot = span.start + (
                scores > math.cos(2 * max_radius)
            ).argmax(axis=1)
            yield take_columns(table, [*group, "id"], row_indices) | {
                "region": np.where(
                    max_scores > math.cos(max_radius),
                    first_nearby_pivot - ranges.start[row_indices],
                    -1,
                ),
                "pivot": table["id"].take(span.start + scores.argmax(axis=1)),
                "inner": codes.safe_arccos(max_scores + SKETCH_ERROR),
                "outer": codes.safe_arccos(max_scores - SKETCH_ERROR),
                "code": matrix_to_binary(code),
                "error": error.astype(np.float32),
            }

    common_cols = [*group, "id", "features"]
    rows_and_pivots = rows.selectExpr(
        *common_cols, "pmod(xxhash64(id), tiles) AS tile", f"{LEFT} AS side"
    ).union(
        pivots.selectExpr(*common_cols, "explode(sequence(0, tiles - 1))", str(RIGHT))
    )
    output_schema = "region bigint, pivot bigint, inner float, outer float, code binary, error float"
    return Tiling(rows_and_pivots, [*group, "tile"], num_tasks).run(
        kernel, output_schema, keep=[*group, "id"]
    )


def _find_candidate_tile_pairs(
    shells: DataFrame, group: Sequence[str], threshold: float
) -> DataFrame:
    """Return the tile pairs with at least one shell pair that the angular bounds cannot prune."""

    def kernel(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        space = DenseVectorSpace(table["features"])
        ranges = ComparisonRanges(task_ids, table["side"].to_numpy())
        tile_ids, inner, outer = (
            table[name].to_numpy() for name in ("home", "inner", "outer")
        )
        for row_indices, span in ranges.strips():
            pivot_similarities = space.sketch[row_indices] @ space.sketch[span].T
            is_candidate = codes.may_exceed(
                pivot_similarities, outer[row_indices, None] + outer[span], threshold
            )
            radial_gap = np.maximum(
                inner[row_indices, None] - outer[span],
                inner[span] - outer[row_indices, None],
            )
            is_candidate &= radial_gap <= codes.safe_arccos(threshold)
            i, j = np.nonzero(
                is_candidate
                & ~ranges.excludes(row_indices, np.arange(span.start, span.stop))
            )
            tile_a, tile_b = np.sort(
                [tile_ids[row_indices[i]], tile_ids[span.start + j]], axis=0
            )
            yield take_columns(table, group, row_indices[i]) | {
                "tile_a": tile_a,
                "tile_b": tile_b,
            }

    return build_all_pairs_tiling(shells, group).run(
        kernel, "tile_a bigint, tile_b bigint", keep=group
    )
