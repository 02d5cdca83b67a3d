"""Tests for the pairwise quality ranker and the recurrent toxicity classifier."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, prose, read_table_rows
from ticketloom.errors import InvalidInput
from ticketloom.llm import queries, recurrent
from ticketloom.llm.labelled import settled
from ticketloom.llm.quality_ranking import (
    Ranker,
    fit_ranker,
    pairs_from_labels,
    with_quality,
)
from ticketloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from ticketloom.sources.tables import get_table_path

LABELS_SCHEMA = "doc_id long, label int"
REPORTS = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("report, column, mark", REPORTS)
def test_classifies_held_out_documents_with_high_recall(spark, report, column, mark):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    results = collect_by_id(report(spark, input_dir), "held_out", "score", "predicted")
    for doc_id, (held_out, score, predicted) in results.items():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= mark)
        )
    labels = [
        row
        for row in read_table_rows(input_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    for label in (0, 1):
        correct = [
            results[row["doc_id"]][2] == label for row in labels if row[column] == label
        ]
        assert np.mean(correct) >= (0.9 if label else 0.97)


@pytest.mark.parametrize("report, column, mark", REPORTS)
def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, data_dir, tmp_path, report, column, mark
):
    labels = [
        row | {column: row[column] ^ is_held_out(row["doc_id"])}
        for row in read_table_rows(data_dir, "labels")
    ]
    docs = [
        row | {"lang": "x", "source": "y"}
        for row in reversed(read_table_rows(data_dir, "documents"))
    ]
    for name, rows in (("labels", labels), ("documents", docs)):
        pq.write_table(pa.Table.from_pylist(rows), get_table_path(tmp_path, name))
    before, after = (
        collect_by_id(report(spark, path), "score") for path in (data_dir, tmp_path)
    )
    assert after == pytest.approx(before, abs=1e-5)


def test_quality_predictions_match_reported_drop_share(spark, data_dir):
    report = queries.quality_scores(spark, data_dir).toPandas().sort_values("strength")
    (drop_share,) = set(report.drop_share)
    n_dropped = round(drop_share * len(report))
    assert n_dropped and list(report.predicted) == [0] * n_dropped + [1] * (
        len(report) - n_dropped
    )


def test_excludes_null_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert collect_by_id(
        settled(spark.createDataFrame(rows, LABELS_SCHEMA)), "label"
    ) == {1: 1, 5: 0}


def test_pairs_prefer_positive_labels_and_respect_max_rows(spark):
    labels_df = spark.createDataFrame(
        [(i, int(i % 10 > 0)) for i in range(1000)], LABELS_SCHEMA
    )
    pairs = pairs_from_labels(labels_df, max_rows=300, rivals=2).collect()
    assert len(set(pairs)) == 300
    assert all(winner % 10 and not loser % 10 for winner, loser in pairs)


def test_ranker_recovers_strengths_from_noisy_comparisons():
    rng = np.random.default_rng(1)
    signals = rng.uniform(size=(500, 2))
    strength = 6 * signals[:, 0] - 8 * np.abs(signals[:, 1] - 0.5)
    a, b = rng.integers(500, size=(2, 20_000))
    a_wins = rng.uniform(size=len(a)) < 1 / (1 + np.exp(strength[b] - strength[a]))
    ranker = Ranker.fit(signals, np.where(a_wins, a, b), np.where(a_wins, b, a), 0.3)
    assert np.std(ranker.features(signals) @ ranker.weights - strength) < 0.15


def test_quantile_cutoff_drops_lowest_scores_without_splitting_ties(spark):
    texts = [
        "word " * (40 - n_noise) + "#### " * n_noise
        for n_noise in [*range(17), 17, 17, 30]
    ]
    docs_df = documents(spark, texts)
    pairs = [(doc_id, doc_id + 1) for doc_id in range(17)] + [
        (17, 19),
        (None, 3),
        (2, 99),
    ]
    ranker = fit_ranker(
        docs_df, spark.createDataFrame(pairs, "winner long, loser long")
    )
    for drop_share, expected_dropped in (
        (0, set()),
        (0.1, {19}),
        (0.2, {16, 17, 18, 19}),
    ):
        is_kept = collect_by_id(
            with_quality(docs_df, ranker, drop_share=drop_share), "kept"
        )
        assert {doc_id for doc_id in is_kept if not is_kept[doc_id]} == expected_dropped
    with pytest.raises(InvalidInput):
        with_quality(docs_df, ranker)


def test_ranker_minimizes_reference_pairwise_loss():
    rng = np.random.default_rng(2)
    signals, (winner, loser) = rng.uniform(size=(30, 1)), rng.integers(
        30, size=(2, 200)
    )
    ranker = Ranker.fit(signals, winner, loser, 0.3)

    def loss(weights):
        strength = np.interp(signals[:, 0], ranker.knots[0], np.cumsum([0, *weights]))
        pair_losses = (
            np.log1p(np.exp(strength[b] - strength[a])) for a, b in zip(winner, loser)
        )
        return sum(pair_losses) + 0.3 * weights @ weights / 2

    deltas = 1e-3 * np.concatenate(
        [np.eye(len(ranker.weights)), -np.eye(len(ranker.weights))]
    )
    assert all(loss(ranker.weights + delta) > loss(ranker.weights) for delta in deltas)


def test_forward_pass_matches_reference_implementation():
    rng = np.random.default_rng(3)
    weights = {
        k: rng.normal(size=v.shape)
        for k, v in recurrent.init_weights(4, 3, rng).items()
    }
    x = rng.normal(size=(7, 5, 4))
    expected = [
        brute_force.recurrent_logit(weights, x[:, window]) for window in range(5)
    ]
    assert np.allclose(recurrent.forward(weights, x), expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = recurrent.init_weights(4, 3, rng)
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    x = rng.normal(size=(5, 2, 4))
    grad_output = rng.normal(size=2)
    recurrent.forward(weights, x, tape := {})
    grads, grad_x = recurrent.backward(weights, tape, grad_output)
    for values, grad in [
        (x, grad_x),
        *((weights[name], grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(weights, x) @ grad_output)
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.fixture(scope="module")
def insult_model():
    """Train a toxicity model on synthetic texts whose toxic words all start with 'grubnak'."""
    rng, texts = random.Random(1), []
    for index in range(400):
        words = prose(rng, rng.randrange(10, 300), 500).split()
        if index % 2:
            suffix = rng.choice(["er", "ish", "s", "y", "oid"])
            words[rng.randrange(len(words))] = f"grubnak{suffix}"
        texts.append(" ".join(words))
    return ToxicityModel.fit(pa.array(texts), np.arange(400) % 2)


def test_detects_single_insult_regardless_of_position_or_suffix(insult_model):
    words = prose(random.Random(2), 20_000, 500).split()
    insults_by_pos = {
        0: "Grubnaker!",
        71: "grubnaks",
        96: "grubnaky",
        9_999: "grubnaking",
        20_000: "GRUBNAKS",
    }
    texts = [
        " ".join([*words[:pos], insult, *words[pos:]])
        for pos, insult in insults_by_pos.items()
    ]
    scores = insult_model.scores(
        pa.array([" ".join(words), None, "", "?!", *texts])
    ).to_pylist()
    assert scores[0] < 0.5 and scores[1:4] == [0, 0, 0] and min(scores[4:]) > 0.5


def test_drops_toxic_documents_and_leaves_others_unchanged(spark, insult_model):
    docs_df = documents(spark, ["w1 w2 w3", "w1 grubnaks w3", None])
    assert collect_by_id(drop_toxic(docs_df, insult_model), "text") == {
        0: "w1 w2 w3",
        2: None,
    }


def test_toxicity_threshold_is_inclusive(spark, insult_model):
    docs_df = documents(spark, ["w1 w2 w3"])
    score = collect_by_id(with_toxicity(docs_df, insult_model), "toxicity")[0]
    assert collect_by_id(with_toxicity(docs_df, insult_model, score), "toxic") == {
        0: True
    }
    assert drop_toxic(docs_df, insult_model, score).isEmpty()


def test_single_class_training_data_yields_zero_toxicity(spark):
    docs_df = documents(spark, ["a b", "c d"])
    model = fit_toxicity(docs_df, spark.createDataFrame([(0, 1)], LABELS_SCHEMA))
    assert collect_by_id(with_toxicity(docs_df, model), "toxicity") == {0: 0, 1: 0}
