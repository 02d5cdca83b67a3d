"""Tests for the distilled text encoder against held-out texts and embeddings."""

import random
import re
import unicodedata

import numpy as np
import pytest

from tests.brute_force import linkage
from tests.brute_force.expected import scores
from tests.brute_force.values import strip
from tests.support import measure_shuffle_bytes
from ticketloom.errors import AuditFailed
from ticketloom.kernels.batches import normalize_rows
from ticketloom.kernels.ranking import ranking_loss
from ticketloom.learning import text_encoder
from ticketloom.learning.subwords import extract_subwords
from ticketloom.learning.text_encoder import distil_encoder
from ticketloom.plans import search
from ticketloom.plans.common import read_aligned_issues
from ticketloom.runtime import settings


@pytest.fixture(scope="module")
def issues(spark, sample):
    return read_aligned_issues(spark, sample.folder, "summary")


@pytest.fixture(scope="module")
def encoder(issues):
    return distil_encoder(issues)


@pytest.fixture(scope="module")
def typed(sample):
    """Return complaints with a non-blank summary, an embedding and a program that has tickets."""
    programs = sample.by_program
    return [
        c
        for c in sample.usable_complaints
        if strip(c.summary) and c.program in programs
    ]


def test_ranking_loss_passes_gradient_check_and_is_zero_at_target():
    predicted, target, direction = np.random.default_rng(1).normal(size=(3, 9, 5))
    target = normalize_rows(target)
    after, before = (
        ranking_loss(predicted + step * direction, target)[0] for step in (1e-6, -1e-6)
    )
    slope = np.sum(ranking_loss(predicted, target)[1] * direction)
    assert (after - before) / 2e-6 == pytest.approx(slope, rel=1e-5)
    assert ranking_loss(target, target)[0] == pytest.approx(0)


def test_extract_subwords_normalizes_text_and_emits_ngrams():
    composed, decomposed, empty = extract_subwords(
        ["Đỗ xe", unicodedata.normalize("NFD", "đỗ, XE"), "?"]
    )
    assert composed == decomposed and empty == [""]
    assert set(composed) >= {"đỗ", "~do", "~do~xe", "#<do", "#do>", "#<xe>"}


def test_embeddings_are_robust_to_misspellings(encoder, typed):
    rng = random.Random(1)

    def add_typo(match):
        index = rng.randrange(len(match[0]))
        return match[0][: index + 1] + match[0][index:]

    def mean_cosine(perturb):
        predicted = encoder.load()([perturb(complaint.summary) for complaint in typed])
        return np.diag(
            linkage.cosine_similarities(predicted, [c.embedding for c in typed])
        ).mean()

    # Add synthetic noise: strip all accents, or duplicate one letter in every word.
    baseline = mean_cosine(str)
    unaccented = mean_cosine(
        lambda t: re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", t))
    )
    assert baseline > 0.77 and unaccented > baseline - 0.03
    assert mean_cosine(lambda text: re.sub(r"\w+", add_typo, text)) > 0.6


def test_duplicates_by_text_agree_with_held_out_embeddings(
    spark, sample, encoder, typed
):
    alerts = search.duplicates_by_text(spark, sample.folder, encoder).collect()
    complaints, tickets = (
        {row.id: row for row in rows} for rows in (typed, sample.aligned)
    )
    actual = {
        a.complaint_id: a.source_row for a in alerts if a.complaint_id in complaints
    }
    expected = {
        alert[0] for alert in sample.stream_duplicate_alerts()
    } & complaints.keys()
    assert len(expected & actual.keys()) >= 0.9 * len(expected)
    # Stored embeddings of one defect can have similarity as low as 0.75, which text cannot predict.
    assert len(expected & actual.keys()) >= 0.85 * len(actual)
    similarities = [
        scores([complaints[c]], [tickets[row]])[0, 0] for c, row in actual.items()
    ]
    assert np.mean(np.array(similarities) > 0.75) >= 0.98

    report = search.encoder_recall(spark, sample.folder, encoder).toPandas()
    totals = report[["queries", "matching", "flagged", "confirmed"]].sum().tolist()
    assert totals == [
        len(typed),
        len(expected),
        len(actual),
        len(expected & actual.keys()),
    ]
    assert np.average(report.mean_cosine, weights=report.queries) > 0.8
    assert np.average(report.hit_recall, weights=report.queries) > 0.63


def test_sharded_training_is_partition_invariant_and_respects_max_bytes(
    spark, issues, monkeypatch
):
    monkeypatch.setattr(text_encoder, "_SHARD_ROWS", 150)
    options = {"max_bytes": 256 * 900, "tolerance": 1}
    first = distil_encoder(issues, **options)
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        second = distil_encoder(issues.repartition(3), **options)
    assert 800 < len(first.parts) <= 900 and first.parts == second.parts
    assert first.name == second.name and np.allclose(
        first.vectors, second.vectors, atol=1e-5
    )


def test_training_shuffle_size_does_not_grow_with_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    vocab_size = 2000

    def run_round(num_partitions):
        shards_df = spark.range(6 * cores, numPartitions=num_partitions).selectExpr(
            "id AS shard",
            "array(1F, float(id)) AS embedding",
            f"sequence(0, {vocab_size - 1}) AS parts",
        )
        state = np.zeros((vocab_size, 3), np.float32)
        args = shards_df, state, np.ones(vocab_size), np.zeros(vocab_size), 0
        return (
            state,
            measure_shuffle_bytes(spark, lambda: text_encoder._train_round(*args))[1],
        )

    (base_state, base_bytes), (scaled_state, scaled_bytes) = run_round(
        cores
    ), run_round(6 * cores)
    assert base_state.any() and np.allclose(base_state, scaled_state, atol=1e-6)
    assert 0 < scaled_bytes < 1.2 * base_bytes


def test_raises_when_training_does_not_converge(issues):
    with pytest.raises(AuditFailed, match="not settled"):
        distil_encoder(issues, max_rounds=1)
