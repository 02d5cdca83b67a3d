"""Jobs that train a model on the tickets, save it, and return its output for those tickets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ticketloom.learning import duplicates, severity
from ticketloom.learning.centres import assign_themes, divide, matrices_to_df
from ticketloom.learning.projection import fit_projection, project
from ticketloom.operators.verdicts import build_reviewed_pairs
from ticketloom.plans.common import read_aligned_issues, resolve_output_dir
from ticketloom.runtime import run_concurrently, materialize
from ticketloom.sinks.editions import Table
from ticketloom.sources.tables import read_table

log = logging.getLogger(__name__)


def learn_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each reviewed pair's out-of-fold duplicate probability and save ``duplicate_model``."""
    issues = read_aligned_issues(spark, data_dir, *duplicates.ISSUE_COLUMNS)
    pairs = build_reviewed_pairs(
        read_table(spark, data_dir, "duplicate_reviews"), issues
    )
    predictions, model = duplicates.cross_validate(pairs)
    scored = materialize(
        predictions.select(
            "key_a", "key_b", "is_duplicate", "similarity", "fold", "probability"
        ),
        error=expr("avg(pow(probability - int(is_duplicate), 2))"),
    )
    log.info(
        "held-out mean squared error over %(rows)d pairs: %(error)s", scored.metrics
    )
    weights = (lit(weight).alias(name) for name, weight in model.items())
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/duplicate_model")
    table.replace(spark.range(1, numPartitions=1).select(*weights))
    return scored.frame


def learn_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold severity predictions from ticket summaries and save ``severity_model``."""
    examples = severity.build_examples(read_table(spark, data_dir, "issue_rows"))
    model = severity.train(examples)
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/severity_model")
    scored, _ = run_concurrently(
        spark,
        lambda: materialize(
            severity.predict(examples, model.lookup()),
            accuracy=expr("avg(int(predicted = severity))"),
        ),
        lambda: table.replace(model.frame.where(col("fold") == severity.NO_FOLD)),
    )
    log.info("held-out accuracy: %(accuracy)s", scored.metrics)
    return scored.frame


def learn_themes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_themes: int = 20,
) -> DataFrame:
    """Cluster tickets from all programs into broad themes and save the centroids to ``theme_centres``."""
    issues = read_aligned_issues(spark, data_dir)
    model = divide(issues, num_themes)
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/theme_centres")
    table.replace(model.table(spark))
    assignments = assign_themes(issues, model)
    return assignments.select("source_row", "program", "theme_no", "centre_similarity")


def compress_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = 32,
) -> DataFrame:
    """Reduce dimensionality with minimal loss, saving ``projection`` and ``reduced_vectors``."""
    issues = read_aligned_issues(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    components = fit_projection(issues, dimension)
    Table(spark, f"{output_path}/projection").replace(matrices_to_df(spark, components))
    reduced = project(issues, components).select(
        "source_row", "issue_key", "reduced", "retained"
    )
    return Table(spark, f"{output_path}/reduced_vectors").replace(reduced).frame
