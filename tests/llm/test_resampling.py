"""Tests for bit-sliced importance weights and importance resampling of documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    make_overlapping_texts,
    prose,
    run_duckdb_query,
    read_table_rows,
    read_texts_by_id,
)
from tests.support import assert_same_rows, collect_rows
from ticketloom.errors import InvalidInput
from ticketloom.llm import queries, sql
from ticketloom.llm.resampling import (
    HashedNgramFeatures,
    LogRatioBitPlanes,
    resample,
    with_importance,
)

RESULT_COLUMNS = ("n_features", "weight", "score", "rank")


@settings(deadline=None)
@given(
    st.lists(st.integers(-40_000, 40_000), min_size=1, max_size=150),
    st.integers(0, 3000),
)
def test_bit_plane_sums_match_integer_sums(log_ratios, num_features):
    randint = np.random.default_rng(num_features).integers
    doc_ids = randint(3, size=num_features)
    bucket_ids = randint(len(log_ratios), size=num_features)
    expected = [
        sum(log_ratios[b] for b in bucket_ids[doc_ids == doc_id]) for doc_id in range(4)
    ]
    assert (
        LogRatioBitPlanes(np.array(log_ratios)).sums(doc_ids, bucket_ids, 4).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "longest, buckets, percent", [(1, 10_000, 10), (3, 65, 100), (1, 1, 0)]
)
def test_weights_scores_and_ranks_match_brute_force(spark, longest, buckets, percent):
    rng = random.Random(longest)
    texts = [*make_overlapping_texts(rng, 90), "Ha, HA! É é", "ho " * 70_000]
    target_texts = [prose(rng, 200, 12), None, "ha é"]
    options = {"percent": percent, "features": HashedNgramFeatures(longest, buckets)}
    result_df = with_importance(
        documents(spark, texts), documents(spark, target_texts), **options
    )
    expected = brute_force.importance(
        dict(enumerate(texts)), target_texts, longest, buckets, percent
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == expected


def test_breaks_ties_by_lowest_id_and_allows_empty_target(spark):
    texts = ["same words"] * 1500
    docs_df = documents(spark, texts)
    actual = collect_by_id(
        with_importance(docs_df, docs_df.limit(0), percent=50, min_words=2),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.importance(
        dict(enumerate(texts)), [], percent=50, min_words=2
    )
    assert len({score for _, _, score, rank in actual.values() if rank}) < 750


def test_resampling_favors_target_distribution(spark):
    rng = random.Random(2)
    texts = [prose(rng, 40, 30 if doc_id < 100 else 5000) for doc_id in range(1000)]
    target_df = documents(spark, [prose(rng, 10**5, 30)])
    sampled_ranks = collect_by_id(resample(documents(spark, texts), target_df), "rank")
    assert sorted(sampled_ranks.values()) == list(range(1, 101))
    assert sum(doc_id < 100 for doc_id in sampled_ranks) > 75


def test_rejects_invalid_options(spark):
    docs_df = documents(spark, ["a"])
    with pytest.raises(InvalidInput):
        with_importance(docs_df, docs_df, percent=101)
    with pytest.raises(InvalidInput):
        HashedNgramFeatures(buckets=0)


def test_importance_ranks_query_matches_brute_force_and_duckdb(spark, data_dir):
    actual = collect_rows(queries.importance_ranks(spark, data_dir))
    target_texts = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    expected = brute_force.importance(read_texts_by_id(data_dir), target_texts)
    assert_same_rows(actual, [(doc_id, *row) for doc_id, row in expected.items()])
    assert_same_rows(actual, run_duckdb_query(sql.IMPORTANCE_RANKS, data_dir))
