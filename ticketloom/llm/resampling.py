"""Sample documents that resemble a target dataset, using importance resampling on hashed n-grams.

Words are hashed into buckets. A bucket's *log ratio* is the log of its relative frequency in the
target over that in the corpus, and a document's weight is its mean log ratio. Adding Gumbel noise
and taking the top scores then samples without replacement (Xie et al. 2023, arXiv:2302.03169).

Weights are summed with bit-sliced arithmetic. Plane i of a document has one bit per bucket, equal
to bit i of that bucket's count. The log ratios are sliced the same way, in two's complement. Each
bit set in both planes i and j contributes 2**(i + j), so the sum is an exact integer that does not
depend on summation order.

The texts are read twice and never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    expr,
    lit,
    ln,
    sha2,
    substring,
)

from ticketloom.errors import InvalidInput, require_columns
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import (
    Corpus,
    self_cleaning,
    store,
    text_udf,
    with_struct_fields,
)
from ticketloom.ordering import number_rows

# Fixed-point scale: log ratios, weights and scores are integer thousandths of a natural logarithm.
SCALE = 1000


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``longest``, joined by a space and hashed into ``buckets``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if min(self.longest, self.buckets) < 1:
            raise InvalidInput(f"need positive sizes, not {self}")

    def of(self, words: sym.Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket id of each feature, including duplicates."""
        tokens = words.spellings()
        word_text_indices = words.owners()
        ngram_text_indices = []
        ngrams = []
        for length in range(1, self.longest + 1):
            starts = np.flatnonzero(sym.within_text_mask(words.bounds, length))
            parts = (tokens.take(starts + offset) for offset in range(length))
            ngrams.append(pc.binary_join_element_wise(*parts, b" "))
            ngram_text_indices.append(word_text_indices[starts])
        encoded = pa.concat_arrays(ngrams).dictionary_encode()
        hashes = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(False)), np.int64
        )
        return (
            np.concatenate(ngram_text_indices),
            (hashes % self.buckets)[encoded.indices.to_numpy()],
        )

    def totals(self, docs: DataFrame) -> np.ndarray:
        """Count features per bucket across all texts. Each task shuffles one subtotal per bucket."""

        def count_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for texts in (batch["text"] for batch in batches):
                for chunk_slice in sym.chunks(texts):
                    bucket_ids = self.of(
                        sym.Words(texts[chunk_slice], sym.LOWERCASE_ALNUM_TABLE)
                    )[1]
                    counts += np.bincount(bucket_ids, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        subtotals = docs.select("text").mapInArrow(
            count_features, "bucket long, count long"
        )
        bucket_counts = (
            subtotals.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
        return totals


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's log ratio from the corpus and target ``totals``, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (target_counts + 1) * corpus_total / ((corpus_counts + 1) * target_total)
    return np.array([floor(SCALE * log(ratio)) for ratio in ratios])


def to_bit_planes(
    vector_indices: np.ndarray,
    bucket_ids: np.ndarray,
    values: np.ndarray,
    bit_widths: np.ndarray,
    num_buckets: int,
) -> np.ndarray:
    """Convert sparse vectors to bit planes: ``bit_widths[n]`` rows for vector n, lowest bit first."""
    plane_bounds = sym.counts_to_bounds(bit_widths)
    planes = np.zeros((plane_bounds[-1], -(-num_buckets // 64)), np.uint64)
    offsets = plane_bounds[vector_indices] * planes.shape[1] + bucket_ids // 64
    masks = np.uint64(1) << (bucket_ids % 64).astype(np.uint64)
    values = values % (1 << bit_widths[vector_indices])
    while len(values):
        np.bitwise_or.at(
            planes.reshape(-1), offsets, masks * (values & 1).astype(np.uint64)
        )
        active = values > 1
        offsets = offsets[active] + planes.shape[1]
        masks = masks[active]
        values = values[active] >> 1
    return planes


class LogRatioBitPlanes:
    """Bucket log ratios as bit planes. The last plane is the sign bit and has a negative place value."""

    def __init__(self, log_ratios: np.ndarray):
        bit_width = int(np.abs(log_ratios).max()).bit_length() + 1
        bucket_ids = np.arange(len(log_ratios))
        self.buckets = len(log_ratios)
        self.planes = to_bit_planes(
            bucket_ids * 0, bucket_ids, log_ratios, np.array([bit_width]), self.buckets
        )
        self.worth = np.append(1 << np.arange(bit_width - 1), -(1 << bit_width - 1))

    def sums(
        self, text_indices: np.ndarray, bucket_ids: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Sum the log ratios per text, given the text index and bucket id of every feature."""
        flat_indices, counts = np.unique(
            text_indices * self.buckets + bucket_ids, return_counts=True
        )
        text_indices, bucket_ids = np.divmod(flat_indices, self.buckets)
        bit_widths = np.zeros(num_texts, np.int64)
        np.maximum.at(bit_widths, text_indices, np.frexp(counts)[1].astype(np.int64))
        planes = to_bit_planes(
            text_indices, bucket_ids, counts, bit_widths, self.buckets
        )
        plane_sums = np.zeros(len(planes), np.int64)
        for ratio_plane, place_value in zip(self.planes, self.worth, strict=True):
            plane_sums += place_value * np.bitwise_count(planes & ratio_plane).sum(
                axis=1, dtype=np.int64
            )
        return sym.sums(
            plane_sums << sym.unroll(bit_widths)[1], sym.counts_to_bounds(bit_widths)
        )


def with_importance(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Compute each full text's importance weight against ``target`` and rank the sampled documents.

    A null or empty text has no features and a weight of 0. An empty target is treated as uniform.
    The noise is derived from the seed and the id, with a null id treated as an empty string, and
    ties go to the smaller id. Rows with a null or duplicate id each get a result, empty input gives
    empty output, and output columns overwrite existing columns of the same name.

    Args:
        percent: Percentage of the documents with at least ``min_words`` words to sample. The sample
            size is rounded down.

    Returns:
        The documents with ``n_words``, ``n_features``, ``weight`` (the mean log ratio, rounded
        down), ``score`` (weight plus noise) and a 1-based ``rank``, which is null if not sampled.
    """
    require_columns(target, "the target", "text")
    if not 0 <= percent <= 100:
        raise InvalidInput(f"percent must lie between 0 and 100, not {percent}")
    corpus = Corpus.of(docs)
    log_ratios = LogRatioBitPlanes(
        compute_bucket_log_ratios(features.totals(corpus.rows), features.totals(target))
    )

    def compute_weights(texts: pa.Array) -> pa.Array:
        words = sym.Words(texts, sym.LOWERCASE_ALNUM_TABLE)
        text_indices, bucket_ids = features.of(words)
        feature_counts = np.bincount(text_indices, minlength=len(texts))
        weight = log_ratios.sums(text_indices, bucket_ids, len(texts)) // np.maximum(
            feature_counts, 1
        )
        return sym.struct_array(
            n_words=words.counts(), n_features=feature_counts, weight=weight
        )

    weights = text_udf(compute_weights, "n_words long, n_features long, weight long")(
        "text"
    )
    weighted = with_struct_fields(corpus.select("doc_id", "text"), weights)
    scored = weighted.withColumn("score", col("weight") + _gumbel_noise(seed)).drop(
        "doc_id", "text"
    )
    return corpus.attach(
        _with_sample_rank(scored, col("n_words") >= min_words, percent)
    )


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return only the documents sampled by ``with_importance`` with the given options."""
    return with_importance(docs, target, **options).where(col("rank").isNotNull())


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), expr("coalesce(string(doc_id), '')")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * ln(-ln(uniform)))


@self_cleaning
def _with_sample_rank(scores: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank`` to the sampled rows. Only eligible rows at or above the cutoff score are sorted."""
    scored = store(scores).frame
    # Scores are integers within a few tens of thousands of zero, which bounds the histogram's size.
    histogram = scored.where(eligible).groupBy("score").count().toArrow()
    score_values, counts = (
        c.to_numpy() for c in histogram.sort_by([("score", "descending")]).columns
    )
    sample_size = int(counts.sum()) * percent // 100
    if not sample_size:
        return scored.withColumn("rank", lit(None).cast("long"))
    cutoff = int(score_values[np.searchsorted(np.cumsum(counts), sample_size)])
    candidates = scored.where(eligible & (col("score") >= cutoff)).select(
        "doc", "score"
    )
    ranks = number_rows(candidates, [desc("score"), "doc"], "rank", start=1)
    return scored.join(
        ranks.where(col("rank") <= sample_size).drop("score"), "doc", "left"
    )
