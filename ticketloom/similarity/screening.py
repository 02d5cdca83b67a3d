"""Candidate screening that shuffles each vector only to tasks where it may have a match.

Without screening, a group of t tiles shuffles each vector t times. Screening shuffles quantized
codes instead, at a fifth of the size, packed into one value per tile, and only to the tiles that
``pivots`` cannot prune. A row is a *candidate* if it may have a match there, allowing for the
quantization error of both codes. Full vectors are then shuffled for the candidates, so every pair
above the threshold is scored exactly as it would be without screening.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StringType

from ticketloom.kernels import codes
from ticketloom.kernels.batches import BOTH, joined, run_starts
from ticketloom.runtime import MaterializedFrame, lookup, spill
from ticketloom.similarity.pivots import PivotIndex
from ticketloom.similarity.tiles import (
    Tiling,
    find_oversized_groups,
    assign_hashed_tiles,
    replicate_to_tile_pairs,
    store_with_tile_counts,
    build_group_tiling,
)

log = logging.getLogger(__name__)

# Screening itself costs about four shuffles per vector, so it does not pay off with few tiles.
_SCREEN_ABOVE = 8


def build_candidate_tiling(
    items: DataFrame, group: Sequence[str], threshold: float
) -> Tiling:
    """Build a tiling that compares each within-group pair above the threshold exactly once.

    Other pairs are compared at most once, and a row with no match may not appear in any task.
    A pair may be skipped if the optional ``settled`` column is true for both rows.
    """
    oversized_groups = find_oversized_groups(items, group)
    if not oversized_groups.rows:
        return build_group_tiling(items, group)
    has_token_features = items.schema["features"].dataType.elementType == StringType()
    if has_token_features or oversized_groups.metrics["copies"] <= _SCREEN_ABOVE:
        return replicate_to_tile_pairs(
            assign_hashed_tiles(items, group, oversized_groups),
            group,
            oversized_groups.metrics["tasks"],
        )

    groups_to_screen = store_with_tile_counts(
        oversized_groups.frame.where(col("tiles") > _SCREEN_ABOVE)
    )
    index = PivotIndex.build(items, group, groups_to_screen, threshold)
    settled = items.select("id", "settled") if "settled" in items.columns else None
    candidates = find_candidate_rows(index, group, threshold, settled)
    log.info(
        "screened %d of %d pairs of tiles, and sent on %d vectors",
        index.tile_pairs.rows,
        groups_to_screen.metrics["tasks"],
        candidates.metrics["trips"],
    )
    unscreened_rows = assign_hashed_tiles(
        items.join(groups_to_screen.lookup(), list(group), "left_anti"),
        group,
        oversized_groups,
    )
    rows = items.join(candidates.lookup(), "id").unionByName(unscreened_rows)
    num_pruned_tasks = groups_to_screen.metrics["tasks"] - index.tile_pairs.rows
    return replicate_to_tile_pairs(
        rows, group, oversized_groups.metrics["tasks"] - num_pruned_tasks
    )


def find_candidate_rows(
    index: PivotIndex,
    group: Sequence[str],
    threshold: float,
    settled: DataFrame | None = None,
) -> MaterializedFrame:
    """Return the ``id``, ``tile`` and ``partner_tiles`` of each row that may have a match.

    Args:
        settled: Every ``id`` with its ``settled`` flag. Pairs of settled rows are skipped.
    """
    code_bits = index.code_bits
    packed_cols = ("id", "error", "settled")

    def pack_tiles(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        for rows in map(table.slice, run_starts(task_ids), np.bincount(task_ids)):
            packed = {name: [rows[name].to_numpy().tobytes()] for name in packed_cols}
            packed["code"] = joined(rows["code"].combine_chunks(), [0, rows.num_rows])
            yield {name: rows[name][:1] for name in (*group, "tile")} | packed

    def screen_tile_pairs(table: pa.Table, task_ids: np.ndarray) -> Iterator[dict]:
        for packed_tiles in map(
            table.slice, run_starts(task_ids), np.bincount(task_ids)
        ):
            tiles = [
                _Tile(packed_tiles, row_index, code_bits)
                for row_index in range(packed_tiles.num_rows)
            ]
            max_cosines = tiles[0].closest_cosines(tiles[-1], threshold)
            for tile, other, cosines in zip(tiles, tiles[::-1], max_cosines):
                candidate_ids = tile.ids[
                    codes.may_exceed(
                        cosines, tile.errors + other.errors.max(), threshold
                    )
                ]
                tile_ids = {"tile": tile.number, "other": other.number}
                yield {"id": candidate_ids} | {
                    name: np.full(len(candidate_ids), tile_id)
                    for name, tile_id in tile_ids.items()
                }

    tile_keys = [*group, "tile"]
    symmetric_pairs_expr = "stack(2, tile_a, tile_b, tile_b, tile_a) AS (tile, other)"
    partner_tiles_agg = collect_set("other").alias("partner_tiles")
    partner_tiles = index.tile_pairs.frame.selectExpr(*group, symmetric_pairs_expr)
    partner_tiles = lookup(partner_tiles.groupBy(*tile_keys).agg(partner_tiles_agg))
    rows = index.rows.withColumn("side", lit(BOTH))
    rows = (
        rows.withColumn("settled", lit(False))
        if settled is None
        else rows.join(settled, "id")
    )
    packed_tiles = Tiling(rows, tile_keys, index.tiles).run(
        pack_tiles,
        "id binary, error binary, settled binary, code binary",
        tile_keys,
        ["settled", "id"],
    )
    tiling = replicate_to_tile_pairs(
        packed_tiles.join(partner_tiles, tile_keys), group, index.tile_pairs.rows
    )
    candidates = tiling.run(
        screen_tile_pairs, "id bigint, tile bigint, other bigint", order=[]
    )
    replica_count = expr("coalesce(sum(size(partner_tiles)), 0)")
    return spill(
        candidates.groupBy("id", "tile").agg(partner_tiles_agg), trips=replica_count
    )


class _Tile:
    """A deserialized tile, with ``unsettled`` rows ordered before ``settled`` rows."""

    def __init__(self, packed_tiles: pa.Table, row_index: int, code_bits: int):
        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(packed_tiles[name][row_index].as_buffer(), dtype)

        self.number = packed_tiles["tile"][row_index].as_py()
        self.ids = unpack_column("id", np.int64)
        self.errors = unpack_column("error", np.float32)
        self.directions = codes.decode(
            unpack_column("code", np.uint8).reshape(len(self.ids), -1), code_bits
        )
        num_unsettled = np.count_nonzero(~unpack_column("settled", np.bool_))
        self.unsettled = slice(num_unsettled)
        self.settled = slice(num_unsettled, None)

    def closest_cosines(
        self, other: _Tile, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run ``codes.closest_cosines`` across two tiles or within one, skipping settled pairs."""
        cutoff = codes.cosine_cutoff(self.errors.max() + other.errors.max(), threshold)
        self_max = np.full(len(self.ids), -np.inf, np.float32)
        other_max = (
            self_max if other is self else np.full(len(other.ids), -np.inf, np.float32)
        )
        slice_pairs = [
            (self.unsettled, other.unsettled),
            (self.unsettled, other.settled),
        ]
        if other is not self:
            slice_pairs.append((self.settled, other.unsettled))
        for rows, columns in slice_pairs:
            left = self.directions[rows]
            right = (
                left if other is self and rows == columns else other.directions[columns]
            )
            row_max, column_max = codes.closest_cosines(left, right, cutoff)
            self_max[rows] = np.maximum(self_max[rows], row_max)
            other_max[columns] = np.maximum(other_max[columns], column_max)
        return self_max, other_max
