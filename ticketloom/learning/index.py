"""Persistent inverted file (IVF) index for approximate ticket search (Jégou et al. 2011).

Tickets are clustered into about sqrt(n) cells. A query probes its nearest cells first, then any
other cell likely to contain a better match than its lowest-ranked hit. The probed cells depend only
on the query and the index, so results are independent of how queries are batched.
"""

from __future__ import annotations

import logging
import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode

from ticketloom.errors import InvalidInput
from ticketloom.kernels.batches import CHUNK_ROWS, lists_to_matrix, normalize_rows
from ticketloom.learning.centres import (
    closest,
    divide,
    matrices_to_df,
    max_centroids,
    nearest_cells,
    df_to_matrix,
)
from ticketloom.learning.totals import sum_batch_matrices
from ticketloom.runtime import (
    among,
    run_concurrently,
    repartition_and_sort,
    materialize,
)
from ticketloom.similarity.search import best_hits, nearest
from ticketloom.sinks.editions import Output

log = logging.getLogger(__name__)

# Looser than for theme clustering, since every row is assigned to its nearest centroid regardless.
_CONVERGENCE_TOLERANCE = 0.1
_PIVOTS_SCHEMA = "number int, direction array<double>, tightness array<double>"
_ENTRIES_SCHEMA = "cell int, id bigint, key string, features array<float>"


def build_index(issues: DataFrame, index_dir: str) -> str:
    """Build and publish an index of all aligned issues, and return the new version's path.

    Each cell stores its ``tightness``: the mean and mean square of its rows' cosine similarities to
    the centroid.
    """
    spark = issues.sparkSession
    num_cells = max(1, math.isqrt(issues.count()))
    max_cells = max_centroids(spark)
    if num_cells > max_cells:
        log.warning(
            "using %d cells and not %d, as all go to every task; searches take longer",
            max_cells,
            num_cells,
        )
    centroids = divide(
        issues, min(num_cells, max_cells), settled=_CONVERGENCE_TOLERANCE
    ).pivots
    entries_df = issues.select(
        nearest_cells("embedding", centroids, 1)[0].alias("cell"),
        col("source_row").alias("id"),
        col("issue_key").alias("key"),
        col("embedding").alias("features"),
    )

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalize_rows(lists_to_matrix(batch["embedding"]))
        cell_ids = closest(unit_vectors, centroids)[:, 0]
        cosine = np.einsum("ij,ij->i", unit_vectors, centroids[cell_ids])
        return np.column_stack(
            [np.bincount(cell_ids, cosine**power, len(centroids)) for power in range(3)]
        )

    def write_centroids(path: str) -> None:
        totals = sum_batch_matrices(
            issues.select("embedding"), (len(centroids), 3), compute_moments
        )
        tightness = (totals[:, 1:] / totals[:, :1]).round(6)
        matrices_to_df(spark, centroids, tightness=tightness).write.parquet(
            f"{path}/pivots"
        )

    def write_index(path: str) -> None:
        write_entries = repartition_and_sort(entries_df, "cell").write.parquet
        run_concurrently(
            spark,
            lambda: write_centroids(path),
            lambda: write_entries(f"{path}/entries"),
        )

    return Output(spark, index_dir).publish(write_index)


def search_index(
    queries: DataFrame, index_dir: str, top_k: int, recall: float = 0.96
) -> DataFrame:
    """Approximate ``nearest`` over all indexed issues. Some true neighbours may be missed.

    Args:
        queries: Materialized items with ``id`` and ``features``.
        recall: Target probability of probing the cell that contains a true neighbour.
    """
    spark = queries.sparkSession
    version = Output(spark, index_dir).current()
    if version is None:
        raise InvalidInput(f"no finished index in {index_dir}")
    cells_df = spark.read.schema(_PIVOTS_SCHEMA).parquet(f"{version.path}/pivots")
    centroids = df_to_matrix(cells_df)
    tightness = df_to_matrix(cells_df, "tightness")
    entries_df = spark.read.schema(_ENTRIES_SCHEMA).parquet(f"{version.path}/entries")
    if not len(centroids):
        # The index is empty, so return no rows with the expected schema.
        return nearest(entries_df, entries_df, ["cell"], top_k)

    def probe_cells(routed_df: DataFrame) -> DataFrame:
        probes_df = materialize(routed_df).frame.withColumn("cell", explode("cell"))
        # Entries are clustered by cell on disk, so a small batch reads only the cells it probes.
        return nearest(
            probes_df, entries_df.where(among(probes_df, "cell")), ["cell"], top_k
        )

    # No cell is empty, so probing top_k cells always yields enough hits.
    num_probes = min(top_k, len(centroids))
    z_score = NormalDist().inv_cdf(recall)

    @arrow_udf("array<int>")
    def find_extra_cells(features: pa.Array, min_similarity: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(lists_to_matrix(features))
        threshold = min_similarity.to_numpy()[:, None]
        chunks = (
            slice(row, row + CHUNK_ROWS)
            for row in range(0, len(unit_vectors), CHUNK_ROWS)
        )
        return pa.concat_arrays(
            [
                _find_candidate_cells(
                    unit_vectors[s],
                    threshold[s],
                    centroids,
                    tightness,
                    num_probes,
                    z_score,
                )
                for s in chunks
            ]
        )

    initial_hits = probe_cells(
        queries.withColumn("cell", nearest_cells("features", centroids, num_probes))
    )
    initial_hits = materialize(best_hits(initial_hits, top_k)).frame
    thresholds_df = queries.join(
        initial_hits.groupBy("id").agg(F.min("similarity").alias("last_hit")), "id"
    )
    extra_hits = probe_cells(
        thresholds_df.withColumn("cell", find_extra_cells("features", "last_hit"))
    )
    return best_hits(initial_hits.unionByName(extra_hits), top_k)


def _find_candidate_cells(
    unit_vectors: np.ndarray,
    threshold: np.ndarray,
    centroids: np.ndarray,
    tightness: np.ndarray,
    num_probed: int,
    z_score: float,
) -> pa.Array:
    """Find cells beyond the nearest ``num_probed`` that may hold a row of similarity ``threshold``.

    If a row has cosine similarity s to the query and c to its centroid, the query's similarity to
    that centroid is approximately normal, with mean s c and variance (1 - s^2)(1 - c^2) / dimension.
    """
    mean, mean_sq = tightness.T
    variance = (1 - threshold**2) * (1 - mean_sq) / unit_vectors.shape[
        1
    ] + threshold**2 * (mean_sq - mean**2)
    is_candidate = unit_vectors @ centroids.T >= threshold * mean - z_score * np.sqrt(
        np.maximum(variance, 0)
    )
    np.put_along_axis(
        is_candidate, closest(unit_vectors, centroids, num_probed), False, axis=1
    )
    offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.nonzero(is_candidate)[1].astype(np.int32)
    )
