"""Blocking strategies that limit comparisons within a group to candidate pairs.

A strategy assigns each row to a few blocks, and only rows that share a block are compared.
"""

from collections.abc import Callable, Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sqrt,
)

from ticketloom.kernels.batches import (
    CHUNK_ROWS,
    matrix_to_lists,
    lists_to_matrix,
    normalize_rows,
)
from ticketloom.runtime import lookup

# Probability that random_cells misses a pair at the threshold. It is lower for more similar pairs.
MISS_RATE = 0.01

_RANDOM_SEED = 7
# Unit vectors are scaled by this factor and rounded. Their dot products are then exact in float32,
# so a row's cell assignment does not depend on its batch.
_QUANTIZATION_SCALE = 2**11


class BlockingStrategy(NamedTuple):
    """A strategy for assigning rows to blocks.

    Attributes:
        assign: Takes the items, group columns and threshold, and adds the array column ``blocks``.
        is_exact: Whether every pair above the threshold is retained. Only an exact strategy may be
            replaced by a cheaper all-pairs comparison, since the result would otherwise change.
    """

    assign: Callable[[DataFrame, Sequence[str], float], DataFrame]
    is_exact: bool


def rare_words(items: DataFrame, group: Sequence[str], threshold: float) -> DataFrame:
    """Block token lists by their rarest tokens, retaining every pair above the threshold.

    If the tokens shared by two texts account for at most ``threshold`` of one text's L2 norm, their
    cosine similarity cannot exceed the threshold. A text's most frequent tokens, up to that
    fraction of its norm, therefore need no block (prefix filtering; see Bayardo, Ma and Srikant
    2007, "Scaling up all pairs similarity search").
    """
    if threshold < 0:
        return items.withColumn("blocks", array(lit("")))
    tokens = items.select("id", explode("features").alias("block"))
    token_frequencies = lookup(
        tokens.groupBy("block").agg(F.count("*").alias("frequency"))
    )
    item_window = Window.partitionBy("id")
    squared_norm = F.sum(col("count") * col("count"))
    cumulative_share = squared_norm.over(
        item_window.orderBy(desc("frequency"), "block")
    ) / squared_norm.over(item_window)
    blocks = (
        tokens.join(token_frequencies, "block")
        .repartition("id")
        .groupBy("id", "block", "frequency")
        .count()
        .withColumn("length", sqrt(cumulative_share))
        .where(col("length") > threshold - 1e-9)
    )
    return items.join(
        blocks.groupBy("id").agg(collect_list("block").alias("blocks")), "id"
    )


def random_cells(items: DataFrame, group: Sequence[str], threshold: float) -> DataFrame:
    """Block vectors by their largest random projections. A few similar pairs may be missed.

    A group of n rows uses about 4 sqrt(n) directions, reducing the cost from O(n^2) to O(n^1.5).
    The directions come from a fixed seed, so nothing is trained or broadcast.
    """

    @arrow_udf("array<int>")
    def assign_cells(features: pa.Array, num_cells: pa.Array) -> pa.Array:
        vectors = _quantize_vectors(lists_to_matrix(features))
        cell_counts = num_cells.to_numpy()
        directions = np.random.default_rng(_RANDOM_SEED).standard_normal(
            (cell_counts.max(), vectors.shape[1])
        )
        directions = _quantize_vectors(directions)
        assignments = []
        for count in np.unique(cell_counts).tolist():
            subset = vectors[cell_counts == count]
            top_k = compute_cells_per_row(count, threshold)
            for start in range(0, len(subset), CHUNK_ROWS):
                projections = subset[start : start + CHUNK_ROWS] @ directions[:count].T
                assignments.append(
                    matrix_to_lists(
                        projections.argpartition(-top_k)[:, -top_k:].astype(np.int32)
                    )
                )
        return pa.concat_arrays(assignments).take(
            np.argsort(np.argsort(cell_counts, kind="stable"))
        )

    cells_per_group = lookup(
        items.groupBy(*group).agg(ceil(4 * sqrt(F.count("*"))).alias("_cells"))
    )
    blocks = assign_cells("features", "_cells").alias("blocks")
    return items.join(cells_per_group, list(group)).select(*items.columns, blocks)


def compute_cells_per_row(num_cells: int, threshold: float) -> int:
    """Return how many top-scoring cells each row must be assigned to in order to meet ``MISS_RATE``.

    The projections of two vectors onto a random direction are normally distributed, with their
    cosine similarity as the correlation. This gives the probability that each of one row's cells is
    also assigned to the other.
    """
    normal = NormalDist()
    conditional_std = max(1 - threshold**2, 1e-6) ** 0.5
    quantiles: list[float] = []
    for top_k in range(1, num_cells):
        quantiles.append(normal.inv_cdf(1 - top_k / (num_cells + 1)))
        miss_probs = [
            normal.cdf((quantiles[-1] - threshold * q) / conditional_std)
            for q in quantiles
        ]
        if np.prod(miss_probs) <= MISS_RATE:
            return top_k
    return num_cells


def _quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.rint(normalize_rows(vectors) * _QUANTIZATION_SCALE).astype(np.float32)


RARE_WORDS = BlockingStrategy(rare_words, is_exact=True)
RANDOM_CELLS = BlockingStrategy(random_cells, is_exact=False)
