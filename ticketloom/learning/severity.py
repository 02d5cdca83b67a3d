"""Naive Bayes classifier that predicts a ticket's severity from the words in its summary.

The model is a table of word counts. Holding out a fold only requires excluding its counts, so a
single aggregation trains every cross-validation model as well as the model on all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    col,
    element_at,
    explode,
    expr,
    floor,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from ticketloom.functions.text import words
from ticketloom.operators.defects import SEVERITIES
from ticketloom.operators.embedding import filter_nonblank_summaries
from ticketloom.runtime import MaterializedFrame, materialize

NUM_FOLDS = 5
NO_FOLD = -1

# Pseudocount added to each word's counts, distributed according to the class priors.
_SMOOTHING = 2

# Words in a phrase are correlated, so each word's contribution is down-weighted by this factor.
_EVIDENCE_WEIGHT = 0.5

# Fixed-point resolution of the weights. Integer sums do not depend on row order.
_UNIT = 1e-9

_CLASSES = range(len(SEVERITIES))


def build_examples(issues: DataFrame) -> DataFrame:
    """Return issues that have a summary, with their ``severity`` (null if unknown) and a ``fold``.

    Identical summaries share a fold to prevent leakage between training and validation data.
    """
    return filter_nonblank_summaries(issues).select(
        "source_row",
        "summary",
        when(col("severity").isin(*SEVERITIES), col("severity")).alias("severity"),
        pmod(xxhash64("summary"), lit(NUM_FOLDS)).cast("int").alias("fold"),
    )


def train(examples: DataFrame) -> MaterializedFrame:
    """Compute class ``weights`` per ``word`` and held-out ``fold``. ``NO_FOLD`` uses all folds."""
    labelled_df = examples.where("severity IS NOT NULL")
    class_counts = array(
        *(F.sum(expr(f"if(severity = '{s}', count, 0)")) for s in SEVERITIES)
    )

    def count_out_of_fold(df: DataFrame, *keys: str) -> DataFrame:
        other_folds = explode(
            array_remove(lit(list(range(NO_FOLD, NUM_FOLDS))), col("fold"))
        )
        counts_df = (
            df.groupBy(*keys, "fold", "severity")
            .count()
            .withColumn("fold", other_folds)
        )
        return counts_df.groupBy(*keys, "fold").agg(class_counts.alias("counts"))

    total_sql = "aggregate(counts, 0L, (a, b) -> a + b)"
    priors_sql = (
        f"transform(counts, n -> (n + 1) / ({total_sql} + {len(SEVERITIES)})) AS shares"
    )
    priors = materialize(count_out_of_fold(labelled_df).selectExpr("fold", priors_sql))
    lift_sql = f"(n / share + {_SMOOTHING}) / ({total_sql} + {_SMOOTHING})"
    weights_sql = (
        f"zip_with(counts, shares, (n, share) -> {_EVIDENCE_WEIGHT}D * ln({lift_sql}))"
    )
    weights_df = (
        count_out_of_fold(
            labelled_df.withColumn("word", explode(_distinct_words())), "word"
        )
        .join(priors.lookup(), "fold")
        .selectExpr("word", "fold", f"{weights_sql} AS weights")
        .union(
            priors.frame.selectExpr(
                "''", "fold", "transform(shares, share -> ln(share))"
            )
        )
    )
    fixed_point_weights = transform("weights", lambda weight: floor(weight / _UNIT))
    return materialize(weights_df.withColumn("weights", fixed_point_weights))


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted`` severity and ``confidence``, using each row's ``fold`` model."""
    # Append the empty token to every summary, since its weights are the log priors.
    tokens_df = examples.withColumn(
        "word", explode(array_append(_distinct_words(), ""))
    )
    class_scores = (expr(f"coalesce(sum(weights[{c}]), 0) * {_UNIT}") for c in _CLASSES)
    best_class = array_position("scores", array_max("scores")).cast("int")
    sum_exp_sql = "aggregate(scores, 0D, (total, score) -> total + exp(score - array_max(scores)))"
    return (
        tokens_df.join(model, ["word", "fold"], "left")
        .groupBy("source_row", "severity", "fold")
        .agg(array(*class_scores).alias("scores"))
        .withColumn("predicted", element_at(lit(list(SEVERITIES)), best_class))
        .withColumn("confidence", expr(f"1 / {sum_exp_sql}"))
        .drop("scores")
    )


def _distinct_words() -> Column:
    return array_distinct(words("summary"))
