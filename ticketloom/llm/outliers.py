"""Flag documents whose text statistics are outliers for their language and source.

Each document is represented as a vector of transformed statistics. For each group, the minimum
covariance determinant (MCD) estimator fits the most tightly clustered fraction of the documents, so
outliers cannot bias the location or covariance. The fit runs concentration steps (C-steps;
Rousseeuw and Van Driessen 1999) over all documents from two initializations: the mean and the
median. The estimate is then reweighted by refitting on all inliers, and its covariance is shrunk
towards the pooled covariance, with stronger shrinkage for smaller groups.

Each C-step needs the moments of the documents closest to the group's centre. Moments are partially
aggregated into narrow distance bands before the shuffle, and the innermost bands are selected. No
task has to hold a whole group, regardless of its size, and the estimates stay in a DataFrame
regardless of the number of groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    log2,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from ticketloom.errors import InvalidInput, require_columns
from ticketloom.kernels.batches import matrix_to_lists, lists_to_matrix
from ticketloom.learning.totals import sum_batch_matrices
from ticketloom.llm import symbols as sym
from ticketloom.llm import text_statistics
from ticketloom.llm.corpus import Corpus, store, text_udf, with_struct_fields
from ticketloom.ordering import first_row
from ticketloom.runtime import MaterializedFrame

# Maps each coordinate's SQL expression to its sampling variance. The square root of a proportion
# over n units has variance 1 / (4n); for repetition, the unit is the line. The corpus mean of each
# variance is added to every covariance diagonal. Otherwise, a single symbol in a group that has
# none would give an infinite distance.
COORDINATES = {
    "ln((word_chars + 1) / (n_words + 1))": "1 / pow(n_words + 1, 2)",
    "sqrt(n_symbols / (word_chars + 1))": "0.25D / (word_chars + 1)",
    "sqrt(n_upper / (word_chars + 1))": "0.25D / (word_chars + 1)",
    "sqrt((n_digits + n_marks) / (word_chars + 1))": "0.25D / (word_chars + 1)",
    "sqrt(dup_line_words / (n_words + 1))": "0.25D / (n_lines + 1)",
    "sqrt(n_repeat_words / (n_words + 1))": "0.25D / (n_lines + 1)",
}
_NUM_DIMENSIONS = len(COORDINATES)
_COORDINATE_COLUMNS = [f"x{i}" for i in range(_NUM_DIMENSIONS)]
_TRIL_INDICES = np.tril_indices(_NUM_DIMENSIONS)
_ESTIMATE_SCHEMA = "group long, start int, centre array<double>, whitening array<double>, log_det double"
_BANDS_PER_DOUBLING = 32
# An estimate has converged when a C-step reduces its log-determinant by less than this.
_TOLERANCE = 1e-3
# Fraction of a normal distribution treated as inliers in the reweighting step.
_INLIER_QUANTILE = 0.975
# Minimum size for a per-group estimate, and the pooled covariance's shrinkage weight in documents.
_SMALL_SAMPLE_SIZE = 2 * _NUM_DIMENSIONS


def with_outlier_verdicts(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    *,
    support: float = 0.75,
    level: float = 0.999,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Check each document against two fixed quality rules, then flag outliers within its group.

    Null is a valid grouping value. Null or empty text has no words and fails the fixed rules.
    Groups with fewer than twelve inliers fall back to the corpus-wide estimate. Documents tied at
    the support cutoff are all included with fractional weight. Rows with a null or duplicate ID
    each get a result, empty input gives empty output, and output columns overwrite existing columns
    of the same name.

    Args:
        support: Fraction of each group used to fit its estimate, from 0.5 to 1.
        level: Fraction of normally distributed data that would be kept.

    Returns:
        The documents with the counts from ``text_statistics`` and the following columns.
        ``base_failed``: whether the document has fewer than ``min_words`` words, or more than
        ``max_repeat_percent`` of its words in repeated runs. These are excluded from fitting.
        ``distance``: the Mahalanobis distance from the group's estimate, null if ``base_failed``.
        It is scaled down for shorter-than-average texts, whose proportions have higher variance.
        ``kept``: whether the document passes both the fixed rules and the distance threshold.
    """
    require_columns(docs, "documents", *by)
    corpus = Corpus.of(docs)
    stats_udf = text_udf(
        lambda t: sym.struct_array(**text_statistics.count(t)), text_statistics.SCHEMA
    )
    keyed_docs = corpus.select(xxhash64(to_json(struct(*by))).alias("group"), "text")
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    metric_exprs = dict(zip(_COORDINATE_COLUMNS, COORDINATES.values(), strict=True)) | {
        "length": "n_words + 1"
    }
    doc_stats = store(
        with_struct_fields(keyed_docs, stats_udf("text")).drop("text"),
        **{
            name: avg(when(~base_failed, F.expr(expr)))
            for name, expr in metric_exprs.items()
        },
    )
    *noise, mean_length = (doc_stats.metrics[name] or 1.0 for name in metric_exprs)
    vectors = doc_stats.frame.withColumns(
        dict(zip(_COORDINATE_COLUMNS, map(F.expr, COORDINATES), strict=True))
    )

    estimates = robust_estimates(vectors.where(~base_failed), support, noise)
    with_estimates = vectors.join(
        estimates.lookup().where(col("ordinary") >= _SMALL_SAMPLE_SIZE), "group", "left"
    )
    if estimates.metrics["small"]:
        global_vectors = vectors.where(~base_failed).withColumn(
            "group", lit(0).cast("long")
        )
        (global_estimate,) = robust_estimates(
            global_vectors, support, noise
        ).frame.collect()
        fallback = {
            name: coalesce(name, lit(global_estimate[name]))
            for name in ("centre", "whitening")
        }
        with_estimates = with_estimates.withColumns(fallback)
    length_factor = least((col("n_words") + 1) / mean_length, lit(1.0))
    distance = when(~base_failed, sqrt(length_factor * _squared_mahalanobis()))
    scored_docs = with_estimates.select(
        "doc",
        *text_statistics.STATISTIC_NAMES,
        base_failed.alias("base_failed"),
        distance.alias("distance"),
    )
    is_inlier = col("distance") <= chi_square_quantile(level, _NUM_DIMENSIONS) ** 0.5
    return corpus.attach(
        store(scored_docs.withColumn("kept", coalesce(is_inlier, lit(False)))).frame
    )


def robust_estimates(
    vectors: DataFrame,
    support: float = 0.75,
    noise: Sequence[float] = (1e-12,) * _NUM_DIMENSIONS,
) -> MaterializedFrame:
    """Reweight and shrink ``mcd_estimates``, adding each group's inlier count as ``ordinary``."""
    cutoff = chi_square_quantile(_INLIER_QUANTILE, _NUM_DIMENSIONS)
    truncation_factor = _truncation_factor(_INLIER_QUANTILE)
    with_estimates = vectors.join(
        mcd_estimates(vectors, support, noise).lookup(), "group"
    )
    group_moments = store(
        with_estimates.where(_squared_mahalanobis() <= cutoff)
        .groupBy("group")
        .agg(_aggregate_moments())
    )

    def sum_within_group_scatter(batch: pa.RecordBatch) -> np.ndarray:
        counts, _, covariances = _moments_to_covariances(
            lists_to_matrix(batch["moments"])
        )
        return np.append(np.tensordot(counts, covariances, 1), sum(counts - 1))[None]

    (totals,) = sum_batch_matrices(
        group_moments.frame, (1, _NUM_DIMENSIONS**2 + 1), sum_within_group_scatter
    )
    pooled_cov = totals[:-1].reshape(_NUM_DIMENSIONS, _NUM_DIMENSIONS) / max(
        totals[-1], 1
    )

    def shrink_covariances(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, centres, group_cov = _moments_to_covariances(
                lists_to_matrix(batch["moments"])
            )
            weight = counts[:, None, None]
            shrunk_cov = (
                (weight * group_cov + _SMALL_SAMPLE_SIZE * pooled_cov)
                / (weight - 1 + _SMALL_SAMPLE_SIZE)
                / truncation_factor
            )
            whitening = np.linalg.inv(np.linalg.cholesky(shrunk_cov + np.diag(noise)))
            columns = [
                counts,
                matrix_to_lists(centres),
                matrix_to_lists(whitening[:, _TRIL_INDICES[0], _TRIL_INDICES[1]]),
            ]
            names = ["group", "ordinary", "centre", "whitening"]
            yield pa.record_batch([batch["group"], *columns], names)

    schema = (
        "group long, ordinary double, centre array<double>, whitening array<double>"
    )
    small_group_count = count_if(col("ordinary") < _SMALL_SAMPLE_SIZE)
    return store(
        group_moments.frame.mapInArrow(shrink_covariances, schema),
        small=small_group_count,
    )


def mcd_estimates(
    vectors: DataFrame, support: float, noise: Sequence[float]
) -> MaterializedFrame:
    """Fit an MCD estimate for each ``group`` over the columns ``x0``, ``x1`` and so on.

    Args:
        noise: A positive variance to add to each coordinate.

    Returns:
        Each group's ``centre``, the ``log_det`` of its covariance, and ``whitening``: the lower
        triangle, in row-major order, of the matrix that transforms that covariance to the identity.
    """
    if not 0.5 <= support <= 1:
        raise InvalidInput(f"support must lie between 0.5 and 1, not {support}")
    truncation_factor = _truncation_factor(support)

    def update_estimate(bands: pa.Table) -> pa.Table:
        return _concentration_step(bands, support, truncation_factor, noise)

    band = floor(log2(_squared_mahalanobis() + 1e-4) * _BANDS_PER_DOUBLING).alias(
        "band"
    )
    estimates = store(_initial_estimates(vectors, noise), moving=count_if("moving"))
    while estimates.metrics["moving"]:
        updated = (
            vectors.join(estimates.lookup().where("moving"), "group")
            .groupBy("group", "start", "log_det", band)
            .agg(_aggregate_moments())
            .groupBy("group", "start")
            .applyInArrow(update_estimate, f"{_ESTIMATE_SCHEMA}, moving boolean")
        )
        converged = estimates.frame.where("NOT moving")
        estimates = store(updated.unionByName(converged), moving=count_if("moving"))
    return store(
        first_row(estimates.frame, ["group"], ["log_det", "start"]).drop("moving")
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile (inverse CDF) for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 200.0 + dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    shapes = (dof / 2 + k for k in range(400))
    return sum(
        exp(shape * log(value / 2) - value / 2 - lgamma(shape + 1)) for shape in shapes
    )


def _truncation_factor(fraction: float) -> float:
    """Return the covariance scale factor for a normal truncated to its central ``fraction``."""
    return (
        _chi_square_cdf(
            chi_square_quantile(fraction, _NUM_DIMENSIONS), _NUM_DIMENSIONS + 2
        )
        / fraction
    )


def _aggregate_moments() -> Column:
    products = [
        col(_COORDINATE_COLUMNS[i]) * col(_COORDINATE_COLUMNS[j])
        for i, j in zip(*_TRIL_INDICES, strict=True)
    ]
    return array(count("*"), *map(F.sum, [*_COORDINATE_COLUMNS, *products])).alias(
        "moments"
    )


def _moments_to_covariances(
    moments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert each row of ``_aggregate_moments`` output to a count, centre and covariance."""
    means = moments / moments[:, :1]
    second_moments = np.zeros((len(moments), _NUM_DIMENSIONS, _NUM_DIMENSIONS))
    centres, (i, j) = means[:, 1 : _NUM_DIMENSIONS + 1], _TRIL_INDICES
    second_moments[:, i, j] = second_moments[:, j, i] = means[:, _NUM_DIMENSIONS + 1 :]
    return (
        moments[:, 0],
        centres,
        second_moments - centres[:, :, None] * centres[:, None],
    )


def _squared_mahalanobis() -> Column:
    terms = [[] for _ in _COORDINATE_COLUMNS]
    for flat_idx, (i, j) in enumerate(zip(*_TRIL_INDICES, strict=True)):
        terms[i].append(
            f"whitening[{flat_idx}] * ({_COORDINATE_COLUMNS[j]} - centre[{j}])"
        )
    return F.expr(" + ".join(f"pow({' + '.join(row)}, 2)" for row in terms))


def _initial_estimates(vectors: DataFrame, noise: Sequence[float]) -> DataFrame:
    """Build two initial estimates per group: mean with standard deviation, and median with IQR."""

    def build_estimate_sql(init_id: int, centres: list[str], spreads: list[str]) -> str:
        scales = [
            f"1 / hypot({spread}, {noise_var**0.5:e})"
            for spread, noise_var in zip(spreads, noise)
        ]
        whitening = [
            scales[i] if i == j else "0" for i, j in zip(*_TRIL_INDICES, strict=True)
        ]
        return f"""struct({init_id} AS start, array({", ".join(centres)}) AS centre,
            array({", ".join(whitening)}) AS whitening, double('inf') AS log_det, true AS moving)"""

    # Round to limit the number of distinct values the exact percentile holds in memory.
    quartiles = [
        f"percentile(floor({x} * 200) / 200D, array(0.25, 0.5, 0.75))"
        for x in _COORDINATE_COLUMNS
    ]
    mean_init = build_estimate_sql(
        0,
        [f"avg({x})" for x in _COORDINATE_COLUMNS],
        [f"stddev_pop({x})" for x in _COORDINATE_COLUMNS],
    )
    median_init = build_estimate_sql(
        1,
        [f"{q}[1]" for q in quartiles],
        [f"({q}[2] - {q}[0]) / 1.349" for q in quartiles],
    )
    estimates = vectors.groupBy("group").agg(
        F.expr(f"array({mean_init}, {median_init})").alias("starts")
    )
    return estimates.select("group", inline("starts"))


def _concentration_step(
    bands: pa.Table, support: float, truncation_factor: float, noise: Sequence[float]
) -> pa.Table:
    """Refit a group's estimate on its innermost distance bands, weighting the last fractionally."""
    moments = lists_to_matrix(bands.sort_by("band")["moments"])
    counts = moments[:, 0]
    support_size = np.ceil(support * counts.sum())
    support_moments = (
        np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1) @ moments
    )
    _, (centre,), (covariance,) = _moments_to_covariances(support_moments[None])
    cholesky_factor = np.linalg.cholesky(
        covariance / truncation_factor + np.diag(noise)
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "group": bands["group"][:1],
            "start": bands["start"][:1],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor)[_TRIL_INDICES]],
            "log_det": [log_det],
            "moving": [log_det < bands["log_det"][0].as_py() - _TOLERANCE],
        }
    )
