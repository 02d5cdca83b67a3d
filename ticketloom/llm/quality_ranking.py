"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's strength is a weighted sum of its features. One document is preferred to another with
probability sigmoid(difference of strengths), so the weights are fitted by logistic regression on
the feature differences of preference pairs. The model only learns relative strengths, so the
threshold is derived from the corpus as a quantile of all strengths.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from ticketloom.errors import InvalidInput
from ticketloom.kernels.batches import matrix_to_lists, lists_to_matrix
from ticketloom.llm import labelled, text_statistics
from ticketloom.llm.corpus import Corpus, store, text_udf
from ticketloom.ordering import first_row
from ticketloom.runtime import lookup

# Number of segments in the piecewise linear encoding of each metric.
_NUM_LINEAR_SEGMENTS = 16
# Bin width and maximum absolute strength, which together bound the size of the histogram.
_BIN, _STRONGEST = 1 / 256, 128.0


def measures(texts: pa.Array) -> np.ndarray:
    """Compute log-scaled length metrics and length-normalised counts for each text."""
    counts = text_statistics.count(texts)
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    per_char = [
        counts[name] / n_chars
        for name in ("n_symbols", "n_upper", "n_digits", "n_marks")
    ]
    per_word = [
        counts[name] / n_words
        for name in (
            "n_short_words",
            "n_distinct_words",
            "n_repeat_words",
            "dup_line_words",
        )
    ]
    n_lines = np.maximum(counts["n_lines"], 1)
    log_lengths = np.log1p(
        [counts["n_words"], counts["word_chars"] / n_words, counts["n_words"] / n_lines]
    )
    return np.column_stack(
        [*log_lengths, *per_char, *per_word, counts["n_dup_lines"] / n_lines]
    )


@dataclass(frozen=True)
class Ranker:
    """A Bradley-Terry ranking model. Without ``knots`` it is unfitted and scores all texts equally.

    Attributes:
        knots: Boundaries of the linear segments for each metric.
        weights: Change in strength across each segment.
    """

    knots: np.ndarray | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls, metrics: np.ndarray, winner: np.ndarray, loser: np.ndarray, ridge: float
    ) -> Ranker:
        """Fit the weights by minimising the pairwise logistic loss with Newton's method."""
        levels = np.linspace(0, 1, _NUM_LINEAR_SEGMENTS + 1)
        quantile_knots = np.quantile(metrics, levels[::2], axis=0)
        uniform_knots = quantile_knots[0] + levels[1::2, None] * (
            quantile_knots[-1] - quantile_knots[0]
        )
        unfitted = cls(
            np.sort(np.concatenate((quantile_knots, uniform_knots)), axis=0).T
        )
        features = unfitted.features(metrics)
        differences = features[winner] - features[loser]
        weights = np.zeros(differences.shape[1])
        for _ in range(100):
            misrank_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
            hessian = differences.T @ (
                differences * (misrank_prob * (1 - misrank_prob))[:, None]
            )
            neg_gradient = differences.T @ misrank_prob - ridge * weights
            step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), neg_gradient)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(unfitted.knots, weights)

    def features(self, metrics: np.ndarray) -> np.ndarray:
        """Encode each metric as its relative position in each segment, clipped to [0, 1]."""
        scaled = (metrics[:, :, None] - self.knots[:, :-1]) / np.maximum(
            np.diff(self.knots), 1e-9
        )
        return (np.clip(scaled, 0, 1) * (np.diff(self.knots) > 0)).reshape(
            len(metrics), -1
        )

    def strengths(self, texts: pa.Array) -> pa.Array:
        """Compute each document's strength from its full text."""
        if self.knots is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array((self.features(measures(texts)) * self.weights).sum(axis=1))


def pairs_from_labels(
    labels: DataFrame, max_rows: int = 10_000, rivals: int = 4
) -> DataFrame:
    """Build ``(winner, loser)`` pairs from ``(doc_id, label)``, preferring label 1 to label 0.

    Samples at most ``max_rows`` labelled documents and pairs each at least ``rivals`` times, so
    the number of pairs grows linearly rather than quadratically.
    """
    hashed_labels = labelled.settled(labels).withColumn("draw", xxhash64("doc_id"))
    sample = labelled.balanced_sample(hashed_labels, max_rows).toArrow().sort_by("draw")
    losers, winners = (
        sample.filter(pc.field("label") == label)["doc_id"] for label in (0, 1)
    )
    pairs_per_round = (
        max(len(losers), len(winners)) if len(losers) and len(winners) else 0
    )
    round_idx, pair_idx = np.divmod(
        np.arange(pairs_per_round * rivals), max(pairs_per_round, 1)
    )
    pairs = {
        "winner": winners.take(pair_idx % max(len(winners), 1)),
        "loser": losers.take((pair_idx + round_idx) % max(len(losers), 1)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 20_000, ridge: float = 0.3
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` ``(winner, loser)`` pairs of document ids.

    Features come from the text only. Pairs with a null or unknown id are ignored, and duplicate
    pairs count each time. If several texts share an id, the one whose metrics sort first is used.
    """
    hashed_pairs = store(
        pairs.select("winner", "loser", xxhash64("winner", "loser").alias("draw"))
    )
    sampled_pairs = store(
        labelled.smallest(hashed_pairs.frame, hashed_pairs.rows, max_pairs)
    ).frame
    ids = lookup(
        sampled_pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    )
    metrics_udf = text_udf(
        lambda texts: matrix_to_lists(measures(texts)), "array<double>"
    )
    sampled_docs = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    sampled_docs = sampled_docs.select("doc_id", metrics_udf("text").alias("measures"))
    sample = (
        first_row(sampled_docs, ["doc_id"], ["measures"]).toArrow().sort_by("doc_id")
    )

    pairs_table = sampled_pairs.toArrow().sort_by("draw")
    known_ids = sample["doc_id"].combine_chunks()
    row_indices = pa.table(
        {
            side: pc.index_in(pairs_table[side], known_ids)
            for side in ("winner", "loser")
        }
    )
    winner, loser = (side.to_numpy() for side in row_indices.drop_null().columns)
    if not len(winner):
        return Ranker()
    return Ranker.fit(lists_to_matrix(sample["measures"]), winner, loser, ridge)


def with_quality(
    docs: DataFrame,
    ranker: Ranker,
    *,
    drop_share: float | None = None,
    labels: DataFrame | None = None,
    pass_score: float = 0.3,
) -> DataFrame:
    """Score each document's full text and flag those above a corpus-wide strength quantile.

    Ties at the threshold are all kept. Null text is scored as an empty string. Rows with null or
    duplicate ids each get a result, empty input gives empty output, and output columns overwrite
    existing columns of the same name.

    Args:
        drop_share: The quantile, given as the maximum fraction of documents to drop.
        labels: ``(doc_id, label)`` rows used to pick the quantile with the fewest
            misclassifications. Mutually exclusive with ``drop_share``.
        pass_score: The score assigned to a strength exactly at the threshold.

    Returns:
        The documents with ``strength``, a ``score`` in [0, 1] that increases with strength, the
        ``drop_share`` applied, and ``kept``, which is true if the score is at least ``pass_score``.
    """
    if (drop_share is None) == (labels is None) or not 0 <= (drop_share or 0) <= 1:
        raise InvalidInput("give either a drop_share from 0 to 1 or labels")
    corpus = Corpus.of(docs)
    strength = text_udf(ranker.strengths, "double")("text").alias("strength")
    doc_strengths = store(corpus.select("doc_id", strength)).frame
    thresholds, shares, errors = _quantiles(doc_strengths, labels)
    if drop_share is None:
        best_shares = shares[errors == errors.min()]
        drop_share = best_shares[(len(best_shares) - 1) // 2] if errors.min() < 0 else 0
    threshold = float(thresholds[np.searchsorted(shares, drop_share, "right") - 1])

    odds_against = exp(threshold - col("strength") - log(pass_score / (1 - pass_score)))
    scored = doc_strengths.select(
        "doc", "strength", (1 / (1 + odds_against)).alias("score")
    )
    decision_columns = {
        "drop_share": lit(float(drop_share)),
        "kept": col("score") >= pass_score,
    }
    return corpus.attach(scored.withColumns(decision_columns))


def _quantiles(
    doc_strengths: DataFrame, labels: DataFrame | None
) -> tuple[np.ndarray, ...]:
    """Return ascending thresholds, the fraction of documents below each, and their error counts.

    Computed from a histogram. Misclassifications are counted relative to keeping every document.
    """
    if labels is None:
        doc_strengths = doc_strengths.withColumn("label", lit(None).cast("int"))
    else:
        doc_strengths = doc_strengths.join(labelled.settled(labels), "doc_id", "left")
    clipped = greatest(least("strength", lit(_STRONGEST)), lit(-_STRONGEST))
    histogram = (
        doc_strengths.groupBy(floor(clipped / _BIN).alias("bin"))
        .agg(
            count("*").alias("docs"),
            expr("count_if(label = 1) - count_if(label = 0) AS net"),
        )
        .toArrow()
        .sort_by("bin")
    )
    bins, doc_counts, net_positives = (
        column.to_numpy() for column in histogram.columns
    )
    if not len(bins):
        return (np.zeros(1),) * 3
    thresholds = _BIN * np.concatenate(
        ([bins[0] - 1], (bins[:-1] + bins[1:] + 1) / 2, [bins[-1] + 2])
    )
    return (
        thresholds,
        np.append(0, np.cumsum(doc_counts)) / doc_counts.sum(),
        np.append(0, np.cumsum(net_positives)),
    )
