"""Tests for text statistics and outlier detection with robust covariance estimates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    read_table_rows,
    read_texts_by_id,
)
from ticketloom.llm import queries, text_statistics
from ticketloom.llm.outliers import (
    chi_square_quantile,
    mcd_estimates,
    robust_estimates,
    with_outlier_verdicts,
)

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a",
    "é",
    "語",
    "#",
    "|",
    "\n",
    "\n",
    "\r",
    "\t",
    "\0",
    "\xa0",
    "longer-than-8 ",
]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_text_statistics_match_brute_force(texts):
    counts = text_statistics.count(pa.array(["ignored", *texts], pa.string())[1:])
    assert list(zip(*(counts[name] for name in BASE_COLUMNS))) == list(
        map(brute_force.statistics, texts)
    )


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_robust_estimate_resists_masking_by_twenty_percent_outliers(spark):
    rng = np.random.default_rng(1)
    cov_factor = np.tril(rng.normal(size=(6, 6))) + 3 * np.eye(6)
    inliers = rng.normal(size=(4000, 6)) @ cov_factor.T + 5
    outliers = rng.normal(30, 0.5, (1000, 6))
    columns = {
        f"x{i}": values
        for i, values in enumerate(np.concatenate((inliers, outliers)).T)
    }
    vectors = spark.createDataFrame(
        pa.table(columns | {"group": np.zeros(5000, np.int64)})
    )
    (estimate,) = robust_estimates(vectors).frame.collect()
    whitening = np.zeros((6, 6))
    whitening[np.tril_indices(6)] = estimate.whitening

    def compute_outlier_rate(points):
        squared_distances = np.square((points - estimate.centre) @ whitening.T).sum(
            axis=1
        )
        return np.mean(squared_distances > chi_square_quantile(0.999, 6))

    assert np.allclose(estimate.centre, 5, atol=0.3)
    assert compute_outlier_rate(outliers) == 1 and compute_outlier_rate(inliers) < 0.005
    assert np.allclose(np.corrcoef(whitening @ inliers.T), np.eye(6), atol=0.1)


def test_mcd_estimate_matches_exhaustive_subset_search(spark):
    rng = np.random.default_rng(2)
    groups = rng.normal(size=(5, 16, 6))
    groups[:, :2] += rng.normal(0, 12, (5, 2, 6))
    columns = {f"x{i}": values for i, values in enumerate(groups.reshape(-1, 6).T)}
    vectors = spark.createDataFrame(
        pa.table(columns | {"group": np.repeat(np.arange(5), 16)})
    )
    estimates = mcd_estimates(vectors, 14 / 16, [1e-12] * 6).frame.collect()
    assert len(estimates) == 5
    for estimate in estimates:
        subsets = map(np.array, combinations(groups[estimate.group], 14))
        best_subset = min(subsets, key=lambda points: np.linalg.det(np.cov(points.T)))
        assert np.allclose(estimate.centre, best_subset.mean(axis=0))


def test_rejects_text_that_only_violates_group_correlation(spark):
    rng = random.Random(3)

    def make_text(n_uppercase, n_numeric):
        words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(400)]
        words[:n_uppercase] = map(str.upper, words[:n_uppercase])
        words[-n_numeric:] = (
            str(rng.randrange(10**4, 10**5)) for _ in range(n_numeric)
        )
        return " ".join(words)

    texts = [
        make_text(30, 130),
        *(make_text(count, count) for count in range(10, 160, 3)),
    ]
    kept_by_id = collect_by_id(with_outlier_verdicts(documents(spark, texts)), "kept")
    assert [doc_id for doc_id in kept_by_id if not kept_by_id[doc_id]] == [0]


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(1)

    def make_text(separator):
        return separator.join(
            "".join(rng.choices("abcdefg", k=rng.randrange(2, 9))) for _ in range(90)
        )

    texts = [make_text(" ") for _ in range(20)] + [make_text(" | ") for _ in range(20)]
    texts += [make_text("! "), "too short", make_text(" ")]
    sources = [None] + ["prose"] * 20 + [None] * 19 + ["alone", "prose", "also alone"]
    actual = collect_by_id(
        with_outlier_verdicts(documents(spark, texts, sources)), "kept", "distance"
    )
    assert {doc_id for doc_id, (is_kept, _) in actual.items() if not is_kept} == {
        0,
        20,
        40,
        41,
    }
    assert actual[41][1] is None


def test_outlier_report_matches_brute_force_and_quality_labels(spark, data_dir):
    actual = collect_by_id(
        queries.quality_outliers(spark, data_dir), *BASE_COLUMNS, "base_failed", "kept"
    )
    for doc_id, text in read_texts_by_id(data_dir).items():
        counts = brute_force.statistics(text)
        base_failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert actual[doc_id][:6] == (*counts, base_failed) and not (
            base_failed and actual[doc_id][6]
        )
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if not actual[row["doc_id"]][5]
    ]
    retention_rates = [
        np.mean([actual[row["doc_id"]][6] for row in labels if row["quality"] == q])
        for q in (0, 1)
    ]
    assert retention_rates[0] < 0.25 and retention_rates[1] > 0.98
