"""Computes and incrementally refreshes embeddings of issue summaries."""

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import ArrayType, FloatType

from ticketloom.encoders import EncodeFn, Encoder
from ticketloom.errors import InvalidInput, require_columns
from ticketloom.functions.text import strip
from ticketloom.functions.vectors import fingerprint
from ticketloom.kernels.batches import normalize_rows
from ticketloom.operators.alignment import classify_vector_states
from ticketloom.runtime import spill, repartition_for_compute
from ticketloom.sinks.editions import DELETED_COLUMN

BATCH_SIZE = 16


def filter_nonblank_summaries(df: DataFrame) -> DataFrame:
    """Trim ``summary`` and drop the rows where it is blank."""
    require_columns(df, "the table to embed", "summary")
    return df.withColumn("summary", strip("summary")).where("summary != ''")


def embed(df: DataFrame, encoder: Encoder, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a unit-length ``embedding`` and the ``encoder`` name, dropping rows with blank summaries.

    Summaries are trimmed and deduplicated before encoding. This saves inference time and gives
    identical summaries identical vectors, even if the model's floating-point output varies by
    batch. ``df`` is read twice.
    """
    if batch_size < 1:
        raise InvalidInput(f"the batch size must be positive, not {batch_size}")
    nonblank = filter_nonblank_summaries(df)
    vectors = _encode_summaries(
        repartition_for_compute(nonblank.select("summary").distinct()),
        encoder,
        batch_size,
    )
    return nonblank.join(vectors.hint("merge"), "summary").select(
        *df.columns, "embedding", lit(encoder.name).alias("encoder")
    )


def _encode_summaries(
    summaries: DataFrame, encoder: Encoder, batch_size: int
) -> DataFrame:
    def make_predict_fn() -> EncodeFn:
        encode = encoder.load()

        def predict(texts: np.ndarray) -> np.ndarray:
            vectors = np.asarray(encode(texts.tolist()), dtype=np.float64)
            if vectors.shape != (len(texts), encoder.dimension):
                raise ValueError(
                    f"{encoder.name} gave {vectors.shape} for {len(texts)} texts"
                )
            if not (np.isfinite(vectors).all() and vectors.any(axis=1).all()):
                raise ValueError(f"{encoder.name} gave a vector without a direction")
            return normalize_rows(vectors).astype(np.float32)

        return predict

    encode_udf = predict_batch_udf(
        make_predict_fn, return_type=ArrayType(FloatType()), batch_size=batch_size
    )
    return summaries.withColumn("embedding", encode_udf("summary"))


def refresh(
    issues: DataFrame,
    vectors: DataFrame,
    encoder: Encoder,
    stored_encoder: str,
    batch_size: int = BATCH_SIZE,
    enforce_same_encoder: bool = False,
) -> DataFrame:
    """Return a current vector for each issue with a summary, encoding only missing or stale ones.

    Args:
        stored_encoder: Fallback encoder name for stored vectors that do not record one.
        enforce_same_encoder: Also replace vectors from other encoders, so that all are comparable.

    Returns:
        The vector table, with ``action`` set to ``kept``, ``added`` or ``replaced``.
    """
    source_encoder = coalesce("encoder", lit(stored_encoder))
    action = (
        when(col("state") == "no_vector", "added")
        .when(col("state") != "up_to_date", "replaced")
        .when(lit(enforce_same_encoder) & (source_encoder != encoder.name), "replaced")
        .otherwise("kept")
    )
    refresh_plan = spill(
        filter_nonblank_summaries(
            classify_vector_states(issues, vectors, encoder.dimension)
        )
        .withColumns({"action": action, "encoder": source_encoder})
        .select("source_row", "issue_key", "summary", "action", "embedding", "encoder")
    ).frame
    to_encode = refresh_plan.where("action != 'kept'").drop("embedding", "encoder")
    return refresh_plan.where("action = 'kept'").unionByName(
        embed(to_encode, encoder, batch_size)
    )


def compute_vector_changes(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Compute the upserts and deletes by ``source_row`` that turn ``stored`` into ``refreshed``."""
    encoded = refreshed.where("action != 'kept'").drop("action")
    digest = fingerprint(*(name for name in encoded.columns if name in stored.columns))
    digest_if_unique = when(count("*") == 1, F.max(digest)).alias("digest")
    stored_digests = stored.groupBy("source_row").agg(digest_if_unique)
    upserts = encoded.withColumn("digest", digest).join(
        stored_digests, ["source_row", "digest"], "left_anti"
    )
    deletes = stored_digests.select("source_row").join(
        refreshed, "source_row", "left_anti"
    )
    return upserts.drop("digest").unionByName(
        deletes.withColumn(DELETED_COLUMN, lit(True)), True
    )
