"""Helpers for labelled training data: the holdout split and bounded-size sampling."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count_if, crc32, lit

from ticketloom.llm.corpus import store


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout excluded from training. False for null."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the documents that are not held out."""
    return labels.where(~held_out()).select("doc_id", col(label_col).alias("label"))


def settled(labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``, dropping invalid and conflicting labels."""
    valid_labels = labels.select("doc_id", col("label").try_cast("int")).where(
        "label IN (0, 1)"
    )
    mean_labels = (
        valid_labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    return mean_labels.where("label IN (0, 1)").withColumn(
        "label", col("label").cast("int")
    )


def smallest(df: DataFrame, total_rows: int, limit: int) -> DataFrame:
    """Return the ``limit`` rows, out of ``total_rows``, with the smallest 64-bit hash in ``draw``.

    Rows with a hash far above the expected cutoff are filtered out first, so no task collects more
    than a few times the limit.
    """
    fraction = min((2 * limit + 100) / max(total_rows, 1), 1.0)
    return (
        df.where(col("draw") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("draw")
        .limit(limit)
    )


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows // 2`` rows per ``label``, taking the smallest ``draw`` values."""
    materialized = store(df, ones=count_if(col("label") == 1))
    class_counts = (
        materialized.rows - materialized.metrics["ones"],
        materialized.metrics["ones"],
    )
    class_samples = [
        smallest(materialized.frame.where(col("label") == label), count, max_rows // 2)
        for label, count in enumerate(class_counts)
    ]
    return reduce(DataFrame.union, class_samples)
