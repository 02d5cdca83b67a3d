"""Tests that Bloom pre-filtering, used for allowlists too large to broadcast, preserves results."""

from dataclasses import replace

import pytest

from tests.support import (
    assert_same_rows,
    query_rows,
    collect_rows,
    measure_shuffle_bytes,
)
from ticketloom.bloom import BloomFilter
from ticketloom.operators.fields import TEXT_FIELDS
from ticketloom.operators.matching import build_candidate_pairs
from ticketloom.plans.common import read_fetched_tickets, read_allowlist
from ticketloom.schemas import FieldIds

# Large enough to broadcast the sample allowlist's Bloom filter, but not the allowlist itself.
BROADCAST_BYTES = 20_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, limits):
    df = spark.range(100_000).selectExpr(
        "string(id) AS vin", "if(id % 7 = 0, NULL, 'x') AS frs"
    )
    keys_df = df.where("vin % 5 = 0")
    candidates_df, unmatched_df = BloomFilter.of(keys_df, 20_000).divide(
        df, ["vin", "frs"]
    )
    assert unmatched_df.where("vin % 5 = 0").isEmpty()
    assert (
        100_000 - unmatched_df.count() == candidates_df.count() < 20_000 + 0.01 * 80_000
    )
    with limits(broadcast_bytes=10_000):
        assert BloomFilter.of(keys_df, 20_000) is None


@pytest.mark.parametrize(
    "name",
    [
        "ingest_multi",
        "ingest_strict",
        "retention_counts",
        "reject_reasons",
        "stream_ingest",
    ],
)
def test_bloom_filter_preserves_query_results(spark, sample, limits, name):
    with limits(broadcast_bytes=BROADCAST_BYTES):
        assert_same_rows(
            query_rows(spark, name, sample.folder), getattr(sample, name)()
        )


def test_unlisted_pairs_are_filtered_before_shuffle(spark, sample, limits, plan_of):
    tickets_df = read_fetched_tickets(
        spark, sample.folder, FieldIds(), *TEXT_FIELDS, "vins"
    )
    checkpointed_df = tickets_df.select("record_id", *TEXT_FIELDS, "vins").checkpoint()
    with limits(broadcast_bytes=BROADCAST_BYTES):
        bloom_allowlist = read_allowlist(spark, sample.folder)

    def measure_join(allowlist):
        listed_df = build_candidate_pairs(checkpointed_df, allowlist).where("listed")
        return measure_shuffle_bytes(spark, lambda: collect_rows(listed_df))

    (actual, filtered_bytes), (expected, baseline_bytes) = map(
        measure_join, [bloom_allowlist, replace(bloom_allowlist, sieve=None)]
    )
    assert_same_rows(actual, expected)
    assert filtered_bytes < baseline_bytes / 2
    assert (
        plan_of(
            build_candidate_pairs(tickets_df, bloom_allowlist).where("listed")
        ).count("parseJson")
        == 1
    )
