"""Tests for apportioning blocks to sources and shards, and for applying the mix plan."""

import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, prose, read_table_rows
from tests.support import collect_rows
from ticketloom.llm import queries
from ticketloom.llm.mixing import apportion, plan_mix, apply_mix_plan


# A small window_rows limit forces the high-cardinality code path for totals and ranks.
@pytest.mark.parametrize("window_rows", [10**6, 10])
def test_apportion_matches_sequential_sainte_lague(spark, limits, window_rows):
    rng, rows, expected = random.Random(1), [], {}
    for house in range(60):
        choices = rng.choice([[0], [0, 1, 3, 5], range(1000), [1, 2, 3, 10**6]])
        votes = {party: rng.choice(choices) for party in range(rng.randrange(1, 30))}
        seats = rng.choice([0, 1, 7, 40, 500])
        rows += [(house, party, count, seats) for party, count in votes.items()]
        expected |= {
            (house, p): allocated
            for p, allocated in brute_force.sainte_lague(votes, seats).items()
        }
    parties = spark.createDataFrame(
        rows, "house int, party int, votes long, seats long"
    )
    with limits(window_rows=window_rows):
        actual = apportion(parties, ["house"], "party", "votes", 30).collect()
    assert {(row.house, row.party): row.won for row in actual} == expected


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    sources = ["big"] * 200 + ["Small"] * 3 + ["mid"] * 60 + [None] * 20 + ["void"] * 2
    texts = [
        prose(rng, rng.randrange(200)).replace(" w1", "\nw1") for _ in sources[:-2]
    ]
    return [*texts, None, " "], sources


@pytest.mark.parametrize(
    "weights, by_source, share",
    [
        ((1, 2, 3), {"Small": 1, "big": 2, "mid": 3, "void": 1, None: 2}, 1.0),
        (
            {"big": 1, None: 0.5},
            {"Small": 0, "big": 1, "mid": 0, "void": 0, None: 0.5},
            0.2,
        ),
        ((1,), {"Small": 1, "big": 1, "mid": 1, "void": 1, None: 1}, 5.0),
    ],
)
def test_sampled_words_per_source_are_close_to_target(
    spark, corpus, weights, by_source, share
):
    (texts, sources), source_sizes, sampled_words = corpus, Counter(), Counter()
    plan = plan_mix(
        documents(spark, *corpus), weights, share=share, block_words=8, shard_words=3000
    )
    actual = collect_by_id(plan, "size", "source_size", "target", "taken")
    for doc_id, (size, *_, n_sampled) in actual.items():
        assert (
            size == len(brute_force.split_on_whitespace(texts[doc_id]))
            and 0 <= n_sampled <= 3 * size
        )
        source_sizes[sources[doc_id]] += size
        sampled_words[sources[doc_id]] += n_sampled
    targets = brute_force.mix_targets(
        source_sizes, by_source, share * source_sizes.total()
    )
    for doc_id, (_, source_size, target, _) in actual.items():
        assert source_size == source_sizes[sources[doc_id]] and target == pytest.approx(
            targets[sources[doc_id]]
        )
    assert all(abs(sampled_words[source] - targets[source]) <= 16 for source in targets)


def test_mix_matches_plan_and_truncates_at_most_one_document_per_shard(spark, corpus):
    plan = plan_mix(documents(spark, *corpus), (1, 2, 3), shard_words=3000)
    word_counts, truncations = Counter(), Counter()
    for row in apply_mix_plan(plan).collect():
        assert corpus[0][row.doc_id].startswith(row.text) and row.epoch in (0, 1, 2)
        assert len(brute_force.split_on_whitespace(row.text)) == row.size
        word_counts[row.doc_id] += row.size
        truncations[row.source, row.shard] += row.text != corpus[0][row.doc_id]
    assert (
        word_counts == Counter(collect_by_id(plan, "taken"))
        and max(truncations.values()) == 1
        and len(truncations) > 8
    )


def test_sampling_depends_on_seed_not_partitioning(spark, corpus):
    docs = documents(spark, *corpus)
    baseline, repartitioned, reseeded = (
        collect_by_id(plan_mix(df, (1, 2, 3), seed=seed), "taken")
        for df, seed in ((docs, 1), (docs.repartition(7), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded


def test_source_mix_report_meets_targets(spark, data_dir):
    sources_by_id = {
        row["doc_id"]: row["source"] for row in read_table_rows(data_dir, "documents")
    }
    actual = collect_rows(queries.source_mix(spark, data_dir))
    source_sizes = Counter()
    sampled_words = Counter()
    for doc_id, size, _, _, n_sampled, _ in actual:
        source_sizes[sources_by_id[doc_id]] += size
        sampled_words[sources_by_id[doc_id]] += n_sampled
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))}
    assert len(actual) == len(sources_by_id)
    assert sampled_words == pytest.approx(
        brute_force.mix_targets(source_sizes, weights, source_sizes.total()), abs=32
    )
