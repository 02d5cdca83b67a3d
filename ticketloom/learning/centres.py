"""Spherical k-means, for broad defect themes and for the cells of the search index.

MLlib's k-means initialization depends on partitioning, so its result varies between Spark clusters.
Here initialization depends only on the vectors, and every iteration uses the full dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from ticketloom.errors import AuditFailed, InvalidInput
from ticketloom.kernels.batches import (
    CHUNK_ROWS,
    matrix_to_lists,
    lists_to_matrix,
    normalize_rows,
)
from ticketloom.learning.totals import sum_batch_matrices
from ticketloom.runtime import get_vector_dimension

_MAX_CENTROID_BYTES = 32 * 2**20


@dataclass(frozen=True)
class VoronoiPartition:
    """Clusters defined by the nearest row of ``pivots``; ``centres`` are their unit centroids."""

    pivots: np.ndarray
    centres: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> VoronoiPartition:
        """Load a model stored by ``table``. It assigns new vectors exactly as the original did."""
        return cls(df_to_matrix(df, "pivot"), df_to_matrix(df))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of each cluster's ``number``, centroid (``direction``) and ``pivot``."""
        return matrices_to_df(spark, self.centres, pivot=self.pivots)


def max_centroids(spark: SparkSession) -> int:
    """Return the limit on the number of centroids, which are all sent to every task."""
    return _MAX_CENTROID_BYTES // (8 * get_vector_dimension(spark))


def closest(unit_vectors: np.ndarray, centroids: np.ndarray, k: int = 1) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` nearest centroids, in no particular order."""
    index_chunks = []
    for start in range(0, len(unit_vectors), CHUNK_ROWS):
        scores = unit_vectors[start : start + CHUNK_ROWS] @ centroids.T
        nearest = (
            scores.argmax(1)[:, None] if k == 1 else scores.argpartition(-k)[:, -k:]
        )
        index_chunks.append(nearest.astype(np.int32))
    return np.concatenate(index_chunks)


def divide(
    vectors_df: DataFrame, k: int, max_steps: int = 100, settled: float = 0.03
) -> VoronoiPartition:
    """Fit spherical k-means with at most ``k`` clusters on an ``embedding`` column of valid vectors.

    The initial centroids are the ``k`` distinct vectors with the smallest hashes. Iteration stops
    when the fraction of rows closer to another cluster's centroid than to their own is at most
    ``settled``.

    Raises:
        AuditFailed: If the algorithm does not converge within ``max_steps`` iterations.
    """
    if not 1 <= k <= (max_k := max_centroids(vectors_df.sparkSession)):
        raise InvalidInput(f"the number of centres must lie between 1 and {max_k}")
    vectors_df = vectors_df.select("embedding")
    pivots = _start(vectors_df, k)
    if not len(pivots):
        return VoronoiPartition(pivots, pivots)
    model, _ = _kmeans_step(vectors_df, pivots, None)
    for _ in range(max_steps):
        next_model, reassigned_fraction = _kmeans_step(
            vectors_df, model.centres, model.pivots
        )
        if reassigned_fraction <= settled:
            return model
        model = next_model
    raise AuditFailed(f"the centres have not settled after {max_steps} steps")


def nearest_cells(embedding: Column | str, pivots: np.ndarray, k: int) -> Column:
    """Return the indices of the ``k`` pivots nearest to each vector."""

    @arrow_udf("array<int>")
    def find_cells(features: pa.Array) -> pa.Array:
        return matrix_to_lists(
            closest(normalize_rows(lists_to_matrix(features)), pivots, k)
        )

    return find_cells(embedding)


def assign_themes(vectors_df: DataFrame, model: VoronoiPartition) -> DataFrame:
    """Add each vector's one-based ``theme_no`` and its ``centre_similarity`` to that theme."""
    pivots, centroids = model.pivots, model.centres

    @arrow_udf("theme_no int, centre_similarity double")
    def predict_theme(features: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(lists_to_matrix(features))
        cluster_ids = closest(unit_vectors, pivots)[:, 0]
        similarity = np.einsum("ij,ij->i", unit_vectors, centroids[cluster_ids]).clip(
            -1, 1
        )
        return pa.StructArray.from_arrays(
            [cluster_ids + 1, similarity], ["theme_no", "centre_similarity"]
        )

    return vectors_df.withColumn("theme", predict_theme("embedding")).select(
        *vectors_df.columns, "theme.*"
    )


def matrices_to_df(
    spark: SparkSession, matrix: np.ndarray, **extra_matrices: np.ndarray
) -> DataFrame:
    """Convert small matrices to a DataFrame of one-based ``number``, ``direction`` and any extras."""
    numbers = np.arange(1, len(matrix) + 1, dtype=np.int32)
    list_columns = {
        name: matrix_to_lists(rows)
        for name, rows in {"direction": matrix, **extra_matrices}.items()
    }
    return spark.createDataFrame(pa.table({"number": numbers} | list_columns)).coalesce(
        1
    )


def df_to_matrix(df: DataFrame, column: str = "direction") -> np.ndarray:
    """Collect a matrix from a DataFrame created by ``matrices_to_df``."""
    table = df.select("number", column).toArrow().sort_by("number")
    return lists_to_matrix(table[column]) if table.num_rows else np.empty((0, 0))


def _start(vectors_df: DataFrame, k: int) -> np.ndarray:
    hashed_df = vectors_df.withColumn("hash", xxhash64("embedding"))
    smallest_hashes_df = hashed_df.select("hash").distinct().orderBy("hash").limit(k)
    seeds_df = hashed_df.join(
        broadcast(smallest_hashes_df), "hash", "left_semi"
    ).dropDuplicates(["hash"])
    table = seeds_df.toArrow().sort_by("hash")
    return (
        normalize_rows(lists_to_matrix(table["embedding"]))
        if table.num_rows
        else np.empty((0, 0))
    )


def _kmeans_step(
    vectors_df: DataFrame, pivots: np.ndarray, previous_pivots: np.ndarray | None
) -> tuple[VoronoiPartition, float]:
    """Run one k-means iteration and return the updated model and the fraction of rows reassigned."""
    shape = (len(pivots), pivots.shape[1] + 2)

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalize_rows(lists_to_matrix(batch["embedding"]))
        cluster_ids = closest(unit_vectors, pivots)[:, 0]
        reassigned = cluster_ids != (
            cluster_ids
            if previous_pivots is None
            else closest(unit_vectors, previous_pivots)[:, 0]
        )
        columns = (*unit_vectors.T, np.ones(len(unit_vectors)), reassigned)
        return np.column_stack(
            [np.bincount(cluster_ids, column, len(pivots)) for column in columns]
        )

    totals = sum_batch_matrices(vectors_df, shape, sum_by_cluster)
    sizes, reassigned = totals[:, -2], totals[:, -1]
    non_empty = sizes > 0
    # Cast to single precision to drop the low-order bits, which depend on summation order.
    centroids = normalize_rows(
        totals[non_empty, :-2].astype(np.float32).astype(np.float64)
    )
    return (
        VoronoiPartition(pivots[non_empty], centroids),
        reassigned.sum() / sizes.sum(),
    )
