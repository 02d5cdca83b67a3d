"""Validates stored vectors against the issue table and joins the valid ones to their issues.

Tables bucketed identically by ``source_row`` are *co-located*. They use a bucketed sort-merge join,
so no vector is shuffled or rewritten. Other tables are joined once and the result is materialized.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from ticketloom.errors import InvalidInput, require_columns
from ticketloom.functions.text import clean_program, is_blank, null_to_empty, strip
from ticketloom.functions.vectors import is_finite, is_zero
from ticketloom.runtime import (
    MaterializedFrame,
    lookup,
    has_exchange,
    spill,
    get_vector_dimension,
)

log = logging.getLogger(__name__)

VECTOR_ERRORS = (
    "bad_source_row",
    "repeated_source_row",
    "bad_shape",
    "not_finite",
    "zero_vector",
    "stale_key",
    "empty_key",
)
VECTOR_STATES = ("blank_summary", "no_vector", "faulty", "outdated", "up_to_date")


@dataclass(frozen=True)
class Alignment:
    """The issues with a valid vector, and the validation errors of the rejected vectors.

    Attributes:
        issues: ``source_row``, the stripped ``issue_key``, the cleaned ``program``, ``embedding``
            as stored, and any additional issue columns requested. Cheap to read repeatedly.
        faults: One row per vector and validation error.
        counts: The number of ``aligned`` issues, and the number of vectors per error type found.
    """

    issues: DataFrame
    faults: DataFrame
    counts: dict[str, int]


def are_colocated(issues: DataFrame, vectors: DataFrame) -> bool:
    """Return whether Spark can join the two tables on ``source_row`` without a shuffle."""
    join_keys = _alias_vector_columns(issues, vectors).select("source_row")
    return not has_exchange(
        join_keys.join(issues.select("source_row").hint("merge"), "source_row")
    )


def split_joinable_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split vectors with a unique, non-null ``source_row`` from the rest, which can never align."""
    flagged = vectors.join(_find_duplicate_source_rows(vectors), "source_row", "left")
    is_joinable = expr("source_row IS NOT NULL AND repeated IS NULL")
    joinable, unjoinable = (
        flagged.where(condition).select(*vectors.columns)
        for condition in (is_joinable, ~is_joinable)
    )
    return joinable, unjoinable


def find_vector_errors(
    issues: DataFrame, vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return ``vector_row``, ``fault`` and ``source_row`` per failed ``VECTOR_ERRORS`` check."""
    return _explode_errors(
        _join_and_validate(issues, vectors, dimension, are_colocated(issues, vectors))
    )


def align(
    issues: DataFrame,
    vectors: DataFrame,
    columns: Sequence[str] = (),
    dimension: int | None = None,
    stop_on_faults: bool = False,
) -> Alignment:
    """Join each issue to its vector, provided that it has exactly one and that vector is valid.

    Raises:
        InvalidInput: If a required column is missing, if the vectors have different
            ``encoder`` values, if there are vectors and all are invalid, or if any is invalid and
            ``stop_on_faults`` is set.
    """
    colocated = are_colocated(issues, vectors)
    rows = _join_and_validate(issues, vectors, dimension, colocated).select(
        "source_row",
        strip("issue_key").alias("issue_key"),
        clean_program("program").alias("program"),
        "embedding",
        *columns,
        "vector_row",
        "encoder",
        "faults",
    )
    metrics = {
        "aligned": expr("count_if(faults = '')"),
        "mixed": expr("min(encoder) != max(encoder)"),
        **{
            error: expr(f"count_if(contains(faults, '{error}'))")
            for error in VECTOR_ERRORS
        },
    }
    if colocated:
        totals = rows.agg(*(value.alias(name) for name, value in metrics.items()))
        validated = MaterializedFrame(rows, totals.first().asDict())
    else:
        validated = spill(rows, **metrics)
    if validated.metrics["mixed"]:
        raise InvalidInput(
            "the vectors come from several encoders and cannot be compared"
        )
    error_counts = {
        error: validated.metrics[error]
        for error in VECTOR_ERRORS
        if validated.metrics[error]
    }
    if error_counts and (stop_on_faults or not validated.metrics["aligned"]):
        raise InvalidInput(f"the vectors do not fit the issues: {error_counts}")
    if error_counts:
        log.warning("set aside faulty vectors: %s", error_counts)
    return Alignment(
        issues=validated.frame.where("faults = ''").drop(
            "vector_row", "encoder", "faults"
        ),
        faults=_explode_errors(validated.frame),
        counts={"aligned": validated.metrics["aligned"]} | error_counts,
    )


def classify_vector_states(
    issues: DataFrame, vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return each issue with its stored vector and the first of ``VECTOR_STATES`` that applies."""
    per_issue = (
        _alias_vector_columns(issues, vectors)
        .groupBy("source_row")
        .agg(
            expr("count(*) > 1 AS repeated"),
            expr("max(array_size(embedding)) AS max_dimension"),
            expr(
                "any_value(struct(stored_key, stored_summary, embedding, encoder)) AS vector"
            ),
        )
        .select("source_row", "repeated", "max_dimension", "vector.*")
    )
    state = (
        when(is_blank("summary"), "blank_summary")
        .when(isnull("repeated"), "no_vector")
        .when(col("faults") != "", "faulty")
        .when(strip("stored_summary") == strip("summary"), "up_to_date")
        .otherwise("outdated")
    )
    joined = _known(issues).join(per_issue, "source_row", "left")
    return _with_error_flags(joined, dimension).withColumn("state", state)


def coverage_by_program(states: DataFrame) -> DataFrame:
    """Count the issues in each state per program, given ``classify_vector_states`` output."""
    return states.groupBy(clean_program("program").alias("program")).agg(
        count("*").alias("issues"),
        *(count_if(col("state") == state).alias(state) for state in VECTOR_STATES),
        F.max("max_dimension").alias("max_dimension"),
    )


def _known(issues: DataFrame) -> DataFrame:
    return issues.drop("embedding", "encoder").withColumn("known", lit(True))


def _alias_vector_columns(issues: DataFrame, vectors: DataFrame) -> DataFrame:
    """Alias the vector columns to avoid name collisions with the issue columns.

    ``stored_key`` is null if the vector table has no ``issue_key`` column.
    """
    require_columns(
        issues, "the issue table", "source_row", "issue_key", "summary", "program"
    )
    require_columns(vectors, "the vector table", "source_row", "embedding")

    def column_or_null(name: str, value: Column, data_type: str = "string") -> Column:
        return value if name in vectors.columns else lit(None).cast(data_type)

    return vectors.select(
        column_or_null("vector_row", col("vector_row"), "bigint").alias("vector_row"),
        col("source_row").try_cast("bigint").alias("source_row"),
        column_or_null("issue_key", null_to_empty("issue_key")).alias("stored_key"),
        column_or_null("summary", col("summary")).alias("stored_summary"),
        column_or_null("encoder", col("encoder")).alias("encoder"),
        "embedding",
    )


def _find_duplicate_source_rows(vectors: DataFrame) -> DataFrame:
    flagged = vectors.groupBy("source_row").agg(expr("count(*) > 1 AS repeated"))
    return lookup(flagged.where("repeated"))


def _join_and_validate(
    issues: DataFrame, vectors: DataFrame, dimension: int | None, colocated: bool
) -> DataFrame:
    stored_vectors = _alias_vector_columns(issues, vectors)
    known_issues = _known(issues)
    if colocated:
        is_duplicate = expr("count(source_row) OVER (PARTITION BY source_row) > 1")
        stored_vectors = stored_vectors.withColumn("repeated", is_duplicate)
        known_issues = known_issues.hint("merge")
        return _with_error_flags(
            stored_vectors.join(known_issues, "source_row", "left"), dimension
        )
    joined = stored_vectors.join(known_issues, "source_row", "left")
    return _with_error_flags(
        joined.join(_find_duplicate_source_rows(stored_vectors), "source_row", "left"),
        dimension,
    )


def _with_error_flags(df: DataFrame, dimension: int | None) -> DataFrame:
    dimension = dimension or get_vector_dimension(df.sparkSession)
    error_conditions = {
        "bad_source_row": "known IS NULL",
        "repeated_source_row": "repeated",
        "bad_shape": f"NOT array_size(embedding) <=> {int(dimension)}",
        "not_finite": "NOT finite",
        "zero_vector": "finite AND zero",
        "stale_key": "known AND stored_key != coalesce(issue_key, '')",
        "empty_key": "known AND keyless",
    }
    flags = ", ".join(
        f"if({error_conditions[error]}, '{error}', NULL)" for error in VECTOR_ERRORS
    )
    check_columns = {
        "finite": is_finite("embedding"),
        "zero": is_zero("embedding"),
        "keyless": is_blank("issue_key"),
    }
    return df.withColumns(check_columns).withColumn(
        "faults", expr(f"concat_ws(' ', {flags})")
    )


def _explode_errors(validated: DataFrame) -> DataFrame:
    error_expr = "explode(split(nullif(faults, ''), ' ')) AS fault"
    return validated.selectExpr("vector_row", error_expr, "source_row")
