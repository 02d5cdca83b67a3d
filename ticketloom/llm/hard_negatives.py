"""Exact hard negative mining for contrastive training, using a distributed GNAT index.

A good negative has a different label from its anchor and scores almost as high as a positive, but
not so high that it is probably mislabelled. This is a range search over scores; see ``gnat``.

The root's split points partition the table into *cells*, whose distance ranges Spark aggregates.
A probe searches its own cell first, then only the cells that its narrowed annulus still intersects.
Each cell is split into task-sized tiles, and each task builds a local tree with exact leaf scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    xxhash64,
)

from ticketloom.errors import InvalidInput, require_columns
from ticketloom.functions.vectors import is_finite, squared_norm
from ticketloom.kernels.batches import LEFT, factorize, lists_to_matrix, run_starts
from ticketloom.llm import gnat
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import self_cleaning, store
from ticketloom.llm.labelled import smallest
from ticketloom.ordering import first_row, top_rows
from ticketloom.similarity.tiles import build_probe_tiling

# Target rows per cell, and a cap on root split points because the root is sent to every task.
_CELL_ROWS, _ROOT_POINTS = 2**14, 256
_PROBE_COLUMNS = ("id", "window")
_MAX_SCORE = 2**63 - 1


@self_cleaning
def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Find each anchor's top positives and, for each positive, the negatives scoring just below it.

    Each component x is quantised to floor(scale * x), and scores are inner products of the
    quantised vectors. Results are ranked by descending score, then ascending id. A positive that
    scores below 0 has an empty score window.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    its norm is so large that its scores could exceed 62 bits. Vectors with fewer dimensions are
    zero-padded. Rows are deduplicated by id, keeping the smallest label and vector. Other columns
    are ignored, and empty input produces empty output.

    Args:
        vectors: A DataFrame with ``vec_id``, ``embedding`` and ``label``.
        is_anchor: A predicate selecting the anchor rows.
        positives: The number of top same-label rows per anchor, excluding the anchor itself.
        negatives: The number of top different-label rows per positive.
        percents: The minimum and maximum score of a negative, as percentages of its positive's.

    Returns:
        ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``.
    """
    require_columns(vectors, "the vectors", "vec_id", "embedding", "label")
    min_percent, max_percent = percents
    if (
        min(positives, negatives, scale) < 1
        or not 0 <= min_percent <= max_percent <= 100
    ):
        raise InvalidInput(
            "need positive counts and scale, and rising percents from 0 to 100"
        )
    index = VectorIndex.build(_quantise_vectors(vectors, is_anchor, scale))
    anchors = index.rows.where("is_anchor").select("id", "label", "features", "cell")

    unbounded_window = {
        "window": lit(0),
        "low": lit(-_MAX_SCORE),
        "high": lit(_MAX_SCORE),
    }
    positive_hits = index.search(
        anchors.withColumns(unbounded_window), positives, same=["label"], other="id"
    )
    score_windows = positive_hits.selectExpr(
        "id",
        "hit_id AS window",
        "score AS positive_score",
        f"bigint(ceil({min_percent} * cast(score AS decimal(19)) / 100)) AS low",
        f"bigint(floor({max_percent} * cast(score AS decimal(19)) / 100)) AS high",
    )
    probes = store(anchors.join(score_windows.where("low <= high"), "id")).frame
    return (
        index.search(probes, negatives, other="label")
        .join(probes.select(*_PROBE_COLUMNS, "positive_score"), list(_PROBE_COLUMNS))
        .selectExpr(
            "id AS anchor_id",
            "window AS positive_id",
            "rank",
            "hit_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )


@dataclass(frozen=True)
class VectorIndex:
    """Materialised rows of ``id``, integer ``features`` and ``cell``, with their GNAT root split.

    Attributes:
        radius: The largest L2 norm of any row.
    """

    rows: DataFrame
    root: gnat.Split
    radius: float

    @classmethod
    def build(cls, df: DataFrame) -> VectorIndex:
        """Pick root split points from a bounded sample, then compute cells and distance ranges."""
        materialized = store(
            df,
            radius=sqrt(greatest(F.max(squared_norm("features")), lit(1.0))),
            dimension=greatest(F.max(size("features")), lit(1)),
        )
        radius = materialized.metrics["radius"]
        dimension = materialized.metrics["dimension"]
        padding = expr(f"array_repeat(0L, {dimension} - size(features))")
        df = materialized.frame.withColumn("features", concat("features", padding))

        num_cells = min(max(materialized.rows // _CELL_ROWS, gnat.ARITY), _ROOT_POINTS)
        hashed = df.select("features", xxhash64("id").alias("draw"))
        sample = smallest(
            hashed, materialized.rows, gnat.NUM_CANDIDATES * num_cells
        ).toArrow()["features"]
        candidates = (
            lists_to_matrix(sample) if len(sample) else np.zeros((1, dimension))
        )
        split_points = gnat.farthest_point_sample(
            gnat.project_to_sphere(candidates, radius), num_cells
        )

        def compute_distances(features: pa.Array) -> np.ndarray:
            return gnat.pairwise_distances(
                gnat.project_to_sphere(lists_to_matrix(features), radius), split_points
            )

        @arrow_udf("long")
        def assign_cell(features: pa.Array) -> pa.Array:
            return pa.array(compute_distances(features).argmin(axis=1))

        def compute_batch_ranges(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for features, cell in (batch.columns for batch in batches):
                split = gnat.Split.measure(
                    split_points, compute_distances(features), cell.to_numpy()
                )
                populated = np.flatnonzero(np.isfinite(split.nearest))
                ranges = [
                    populated,
                    split.nearest.flat[populated],
                    split.farthest.flat[populated],
                ]
                yield pa.record_batch(ranges, ["entry", "nearest", "farthest"])

        with_cells = store(df.withColumn("cell", assign_cell("features"))).frame
        ranges = (
            with_cells.select("features", "cell")
            .mapInArrow(
                compute_batch_ranges, "entry long, nearest double, farthest double"
            )
            .groupBy("entry")
            .agg(F.min("nearest"), F.max("farthest"))
        )
        flat_indices, nearest, farthest = (
            column.to_numpy() for column in ranges.toArrow().columns
        )
        root = gnat.Split.measure(
            split_points, np.zeros((0, len(split_points))), np.zeros(0)
        )
        root.nearest.flat[flat_indices], root.farthest.flat[flat_indices] = (
            nearest,
            farthest,
        )
        return cls(with_cells, root, radius)

    def search(
        self, probes: DataFrame, k: int, *, other: str, same: Sequence[str] = ()
    ) -> DataFrame:
        """Return the top ``k`` rows within each probe's score window.

        Args:
            probes: Materialised rows keyed by ``id`` and ``window``, with ``features``, the score
                bounds ``low`` and ``high``, and the ``cell`` to search first.
            other: A column in which a hit must differ from its probe.
            same: Columns in which a hit must match its probe.

        Returns:
            ``id``, ``window``, ``hit_id``, ``score`` and the 1-based ``rank``.
        """
        shared_cols = ["id", "features", *same, col(other).alias("key")]
        candidates = self.rows.select(*shared_cols, "cell")

        def search_cells(queries: DataFrame, cells: Column) -> DataFrame:
            routed = store(
                queries.select(
                    *shared_cols, "window", "low", "high", cells.alias("cell")
                )
            )
            probe_cells = routed.frame.withColumn("cell", explode("cell"))
            tiling = build_probe_tiling(probe_cells, candidates, ["cell", *same])
            return tiling.run(
                lambda *args: _search_task_trees(*args, k),
                "hit_id long, score long",
                _PROBE_COLUMNS,
            )

        def select_top_k(hits: DataFrame) -> DataFrame:
            return top_rows(hits, _PROBE_COLUMNS, [desc("score"), "hit_id"], k, "rank")

        own_cell_hits = store(select_top_k(search_cells(probes, array("cell")))).frame
        kth_scores = own_cell_hits.where(col("rank") == k).select(
            *_PROBE_COLUMNS, "score"
        )
        with_kth_score = probes.join(kth_scores, list(_PROBE_COLUMNS), "left")
        other_cell_hits = search_cells(
            with_kth_score.withColumn("low", greatest("low", "score")),
            self.further_cells(),
        )
        return select_top_k(own_cell_hits.drop("rank").unionByName(other_cell_hits))

    def further_cells(self) -> Column:
        """Return the cells that a probe's annulus intersects, excluding its own ``cell``."""
        root, radius = self.root, self.radius

        @arrow_udf("array<long>")
        def find_candidate_cells(
            features: pa.Array, low: pa.Array, high: pa.Array, cell: pa.Array
        ) -> pa.Array:
            probes = gnat.Probes(
                lists_to_matrix(features), low.to_numpy(), high.to_numpy(), radius
            )
            probe_ids = np.arange(len(cell))
            intersects = probes.may_reach(
                probe_ids[:, None], *root.bounds(probes.points)
            )
            intersects[probe_ids, cell.to_numpy()] = False
            return sym.list_array(
                np.nonzero(intersects)[1], sym.counts_to_bounds(intersects.sum(axis=1))
            )

        return find_candidate_cells("features", "low", "high", "cell")


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    within_norm_limit = (
        sqrt(squared_norm("embedding")) * scale + sqrt(size("embedding")) < 2**31
    )
    quantised = vectors.where(is_finite("embedding") & within_norm_limit).select(
        col("vec_id").cast("long").alias("id"),
        "label",
        transform("embedding", lambda x: floor(scale * x.cast("double"))).alias(
            "features"
        ),
        is_anchor.alias("is_anchor"),
    )
    quantised = quantised.where("id IS NOT NULL AND label IS NOT NULL")
    num_ids, num_distinct_ids = vectors.agg(
        count("vec_id"), count_distinct("vec_id")
    ).collect()[0]
    return (
        quantised
        if num_distinct_ids == num_ids
        else first_row(quantised, ["id"], ["label", "features", "is_anchor"])
    )


def _search_task_trees(table: pa.Table, task_ids: np.ndarray, k: int) -> Iterator[dict]:
    """Build and search one tree per task. Within a task, probes must precede the rows to index."""
    vectors = lists_to_matrix(table["features"])
    keys = factorize(table["key"])
    task_starts = run_starts(task_ids)
    row_starts = task_starts + np.bincount(
        task_ids, table["side"].to_numpy() == LEFT
    ).astype(np.int64)
    spans = np.column_stack(
        (task_starts, row_starts, task_starts + np.bincount(task_ids))
    )
    results = []
    for start, row_start, stop in spans[(np.diff(spans) > 0).all(axis=1)]:
        tree = gnat.GnatTree(vectors[row_start:stop])
        low, high = (
            table[name][start:row_start].to_numpy() for name in ("low", "high")
        )
        probes = gnat.Probes(vectors[start:row_start], low, high, tree.radius)
        probe_ids, row_ids, scores = tree.search(
            probes, k, keys[start:row_start], keys[row_start:stop]
        )
        results.append((start + probe_ids, row_start + row_ids, scores))
    if results:
        probe_ids, row_ids, scores = map(np.concatenate, zip(*results))
        hit_cols = {"hit_id": table["id"].take(row_ids), "score": scores}
        yield {name: table[name].take(probe_ids) for name in _PROBE_COLUMNS} | hit_cols
