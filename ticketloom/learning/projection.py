"""Dimensionality reduction by projecting embeddings onto their top singular vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ticketloom.errors import InvalidInput
from ticketloom.kernels.batches import matrix_to_lists, lists_to_matrix, normalize_rows
from ticketloom.learning.totals import sum_batch_matrices
from ticketloom.runtime import get_vector_dimension


def fit_projection(df: DataFrame, num_components: int) -> np.ndarray:
    """Return the top ``num_components`` orthonormal components of ``embedding``, one per row.

    Unlike in PCA, the vectors are not centred, because their dot products must be preserved.
    """
    dimension = get_vector_dimension(df.sparkSession)
    if not 1 <= num_components <= dimension:
        raise InvalidInput(f"cannot keep {num_components} of {dimension} dimensions")

    def compute_second_moments(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalize_rows(lists_to_matrix(batch["embedding"]))
        return unit_vectors.T @ unit_vectors

    moments = sum_batch_matrices(
        df.select("embedding"), (dimension, dimension), compute_second_moments
    )
    components = np.linalg.eigh(moments).eigenvectors.T[::-1][:num_components]
    largest_loadings = components[
        np.arange(num_components), np.abs(components).argmax(axis=1)
    ]
    return components * np.sign(largest_loadings)[:, None]


def project(df: DataFrame, components: np.ndarray) -> DataFrame:
    """Add the ``reduced`` projection of each unit embedding and the squared norm it ``retained``."""

    @arrow_udf("reduced array<float>, retained double")
    def project_batch(features: pa.Array) -> pa.Array:
        reduced = np.einsum(
            "id,kd->ik", normalize_rows(lists_to_matrix(features)), components
        )
        retained = np.square(reduced).sum(axis=1).clip(max=1)
        columns = [matrix_to_lists(reduced.astype(np.float32)), retained]
        return pa.StructArray.from_arrays(columns, ["reduced", "retained"])

    return df.withColumn("short", project_batch("embedding")).select(
        *df.columns, "short.*"
    )
