"""Distributed sum of fixed-shape matrices computed from the rows of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_batch_matrices(
    df: DataFrame,
    shape: tuple[int, int],
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches. Each task shuffles a partial sum instead of its rows."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
