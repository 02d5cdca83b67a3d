"""Logistic regression model for duplicate ticket detection, trained on human-labelled pairs."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    datediff,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    xxhash64,
)

from ticketloom.errors import AuditFailed
from ticketloom.functions.dates import found_day
from ticketloom.functions.text import known_vin, non_blank, words
from ticketloom.ordering import number_rows
from ticketloom.runtime import run_concurrently, materialize

NUM_FOLDS = 5
ISSUE_COLUMNS = ("summary", "found_datetime", "frs", "severity", "vin")
INTERCEPT = "intercept"

# The intercept and the coefficient of each feature, keyed by name.
Model = Mapping[str, float]

# One model per held-out fold. The last value matches no fold, so its model trains on all pairs.
_HELD_OUT_FOLDS = range(NUM_FOLDS + 1)


def evidence() -> dict[str, Column]:
    """Return the numeric feature expressions for a pair of issues ``a`` and ``b``."""

    def fields_match(normalize, name: str) -> Column:
        return normalize(f"a.{name}") == normalize(f"b.{name}")

    summary_words = [words(f"{side}.summary") for side in "ab"]
    days_apart = F.abs(
        datediff(*(found_day(f"{side}.found_datetime") for side in "ab"))
    )
    features = {
        "similarity": col("similarity"),
        "closeness": F.expr("least(greatest(similarity, 0.6), 0.85)"),
        "shared_words": try_divide(
            size(array_intersect(*summary_words)), size(array_union(*summary_words))
        ),
        "same_program": fields_match(col, "program"),
        "same_vin": fields_match(known_vin, "vin"),
        "same_frs": fields_match(non_blank, "frs"),
        "same_severity": fields_match(non_blank, "severity"),
        "nearness_in_time": 1 / (1 + days_apart / 30),
    }
    return {
        name: coalesce(expr.cast("double"), lit(0.0)) for name, expr in features.items()
    }


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Replace the issue columns ``a`` and ``b`` with the feature struct ``evidence``."""
    features = (expr.alias(name) for name, expr in evidence().items())
    return pairs.withColumn("evidence", struct(*features)).drop("a", "b")


def probability(model: Model) -> Column:
    """Return the predicted duplicate probability for rows from ``with_pair_features``."""
    terms = (
        f"{w!r}D" if n == INTERCEPT else f"{w!r}D * evidence.{n}"
        for n, w in model.items()
    )
    return F.expr(f"round(1 / (1 + exp(-({' + '.join(terms)}))), 6)")


def cross_validate(pairs: DataFrame, max_steps: int = 200) -> tuple[DataFrame, Model]:
    """Add a ``fold`` and an out-of-fold ``probability`` to each labelled pair.

    Also returns the final model, trained on all pairs.

    Raises:
        AuditFailed: If a model does not converge within ``max_steps`` iterations.
    """
    metrics = {}
    for held_out in _HELD_OUT_FOLDS:
        metrics[f"pairs{held_out}"] = F.expr(f"count_if(fold != {held_out})")
        metrics[f"confirmed{held_out}"] = F.expr(
            f"count_if(fold != {held_out} AND is_duplicate)"
        )
    fold = pmod(xxhash64("key_a", "key_b"), lit(NUM_FOLDS)).cast("int")
    features_df = with_pair_features(pairs).withColumn("fold", fold)
    examples = materialize(features_df.hint("rebalance"), **metrics)
    if any(
        examples.metrics[f"pairs{fold_id}"] == examples.rows
        for fold_id in range(NUM_FOLDS)
    ):
        examples = materialize(_assign_folds_round_robin(examples.frame), **metrics)

    feature_names = examples.frame.schema["evidence"].dataType.names
    training_df = examples.frame.select(
        "fold",
        col("is_duplicate").cast("double").alias("label"),
        array_to_vector(array("evidence.*")).alias("features"),
    )

    def fit(held_out: int) -> Model:
        count, positives = (
            examples.metrics[f"{n}{held_out}"] for n in ("pairs", "confirmed")
        )
        if positives in (0, count):
            return {INTERCEPT: math.log((positives + 1) / (count - positives + 1))}
        estimator = LogisticRegression(regParam=2 / count, maxIter=max_steps, tol=1e-3)
        model = estimator.fit(training_df.where(col("fold") != held_out))
        if model.summary.totalIterations >= max_steps:
            raise AuditFailed(f"the weights have not settled after {max_steps} steps")
        return {INTERCEPT: model.intercept} | dict(
            zip(feature_names, map(float, model.coefficients))
        )

    *fold_models, final_model = run_concurrently(
        pairs.sparkSession, *(partial(fit, n) for n in _HELD_OUT_FOLDS)
    )
    oof_probability = array(*map(probability, fold_models))[col("fold")]
    return (
        examples.frame.withColumn("probability", oof_probability).drop("evidence"),
        final_model,
    )


def _assign_folds_round_robin(examples: DataFrame) -> DataFrame:
    """Assign folds round-robin, for datasets so small that hashing leaves a fold empty."""
    numbered_df = number_rows(examples, ["key_a", "key_b"], "fold")
    return numbered_df.withColumn("fold", (col("fold") % NUM_FOLDS).cast("int"))
