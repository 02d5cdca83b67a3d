"""Score documents for toxicity with a small recurrent network over word and subword embeddings.

Each word's embedding is concatenated with its pooled character n-gram embeddings, so the model
generalizes to unseen variants of a word. A bidirectional GRU with attention pooling scores each
overlapping window of a text, and the text's score is the maximum over its windows.

Labels are document-level, so training uses multiple-instance learning: it alternates between
finding each text's highest-scoring window and training on that window with the text's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, octet_length, struct, xxhash64

from ticketloom.errors import require_columns
from ticketloom.llm import labelled, recurrent
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import text_udf, with_struct_fields
from ticketloom.ordering import first_row
from ticketloom.runtime import lookup

WINDOW, STRIDE = 96, 72
_WIDTH, _HIDDEN = 8, 8
_GRAM_LENGTHS, _GRAM_BITS = (3, 5, 7), 18
_WINDOW_BATCH_SIZE = 512
_STEPS_PER_ROUND, _WINDOWS_PER_POOL = 60, 24
_NETWORK_RATE, _VECTOR_RATE = 0.01, 3.0
# Label noise: the assumed probability of a toxic label that the text's top window does not explain.
# The loss down-weights such texts, so the model does not memorize their harmless words.
_UNEXPLAINED = 0.05


class _WindowedTexts:
    """A batch of texts encoded as overlapping windows of word ids.

    Attributes:
        hashes: The hash of each distinct word.
        grams: The hashed character n-grams of those words, with word offsets in ``gram_bounds``.
        windows: The word ids of each window. Short texts are padded with the first unused id.
        window_bounds: The offset of each text's first window. A text without words has no windows.
    """

    def __init__(self, texts: pa.Array):
        words = sym.Words(texts, sym.LOWERCASE_ALNUM_TABLE)
        self.codes, first_indices = sym.factorize(words.grams(1))
        self.hashes = words.grams(1)[first_indices]
        self.owners = words.owners()
        self.grams, self.gram_bounds = _hash_char_ngrams(words, first_indices)

        max_starts = np.maximum(words.counts() - WINDOW, 0)
        window_counts = (-(-max_starts // STRIDE) + 1) * (words.counts() > 0)
        text_ids, window_indices = sym.unroll(window_counts)
        positions = (
            words.bounds[text_ids]
            + np.minimum(window_indices * STRIDE, max_starts[text_ids])
        )[:, None]
        positions = positions + np.arange(WINDOW)
        positions[positions >= words.bounds[text_ids + 1, None]] = len(self.codes)
        self.windows = np.append(self.codes, len(first_indices)).astype(np.int32)[
            positions
        ]
        self.window_bounds = sym.counts_to_bounds(window_counts)

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-grams of the given words and the n-gram count per word."""
        starts = self.gram_bounds[word_ids]
        stops = self.gram_bounds[word_ids + 1]
        return sym.gather_ranges(self.grams, starts, stops), stops - starts


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Row 0 of ``word_vectors`` is shared by all out-of-vocabulary words."""

    vocabulary: np.ndarray
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: recurrent.Weights

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        rounds: int = 4,
        seed: int = 0,
        *,
        min_texts: int = 3,
        skip_near_copies: bool = True,
    ) -> ToxicityModel:
        """Train on texts with binary labels (0 or 1). Training is deterministic.

        Args:
            min_texts: Minimum document frequency for a word to get its own embedding. Rarer words
                rely on their character n-grams.
            skip_near_copies: Drop near-duplicates, i.e. texts that share more than half of their
                word 5-grams with earlier texts of the same label.
        """
        keep_mask = _novel_text_mask(texts, labels) | (not skip_near_copies)
        windowed, labels = _WindowedTexts(texts.filter(keep_mask)), labels[keep_mask]
        rng = np.random.default_rng(seed)
        model, initial_scores = cls._start(windowed, labels, min_texts, rng)
        has_words = np.diff(windowed.window_bounds) > 0
        clean_indices, toxic_indices = (
            np.flatnonzero(labels[has_words] == label) for label in (0, 1)
        )
        if not len(clean_indices) or not len(toxic_indices):
            model.network["output"][:], model.network["output_bias"][:] = 0, -np.inf
            return model

        optimizer = recurrent.Adam(model.network)
        steps = _STEPS_PER_ROUND
        sample_size = _WINDOWS_PER_POOL
        embedding_ids = sym.find(model.vocabulary, windowed.hashes) + 1
        clean_windows = np.flatnonzero(
            np.repeat(labels == 0, np.diff(windowed.window_bounds))
        )
        targets = np.repeat(np.float32([1, 0, 0]), sample_size)
        for round_index in range(rounds):
            top_windows = _segment_argmax(
                model.logits(windowed) if round_index else initial_scores,
                windowed.window_bounds,
            )
            for step in range(steps):
                pools = (
                    top_windows[toxic_indices],
                    top_windows[clean_indices],
                    clean_windows,
                )
                batch = windowed.windows[
                    np.concatenate([rng.choice(pool, sample_size) for pool in pools])
                ]
                lr_scale = 1 - (round_index * steps + step) / (rounds * steps)
                model._learn(
                    windowed, embedding_ids, batch, targets, optimizer, lr_scale
                )
        return model

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum window toxicity probability, or 0 if it has no words."""
        windowed = _WindowedTexts(texts)
        logits = self.logits(windowed)
        scores = np.zeros(len(texts))
        max_logits = logits[_segment_argmax(logits, windowed.window_bounds)].astype(
            np.float64
        )
        scores[np.diff(windowed.window_bounds) > 0] = 0.5 + 0.5 * np.tanh(
            max_logits / 2
        )
        return pa.array(scores)

    def logits(self, windowed: _WindowedTexts) -> np.ndarray:
        """Compute the logit of every window."""
        embedding_ids = sym.find(self.vocabulary, windowed.hashes) + 1
        embeddings = self._inputs(
            embedding_ids, windowed.grams, np.diff(windowed.gram_bounds)
        )
        logits = np.empty(len(windowed.windows), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = recurrent.forward(
                self.network, embeddings.take(windowed.windows[batch].T, 0)
            )
        return logits

    def _inputs(
        self, embedding_ids: np.ndarray, grams: np.ndarray, gram_counts: np.ndarray
    ) -> np.ndarray:
        """Build the input embedding of each word, plus a final zero row for padding."""
        embeddings = np.zeros((len(embedding_ids) + 1, 2 * _WIDTH), np.float32)
        bounds = sym.counts_to_bounds(gram_counts)
        embeddings[:-1, :_WIDTH] = self.word_vectors.take(embedding_ids, 0)
        for chunk in sym.split_by_size(gram_counts, 2**16):
            vectors = self.gram_vectors.take(
                grams[bounds[chunk.start] : bounds[chunk.stop]], 0
            )
            pooled = np.add.reduceat(vectors, bounds[chunk] - bounds[chunk.start])
            embeddings[chunk, _WIDTH:] = pooled / np.sqrt(gram_counts[chunk, None])
        return embeddings

    def _learn(
        self,
        windowed: _WindowedTexts,
        embedding_ids: np.ndarray,
        batch: np.ndarray,
        targets: np.ndarray,
        optimizer: recurrent.Adam,
        lr_scale: float,
    ) -> None:
        """Take one gradient step on the logistic loss of a batch of windows."""
        word_ids, inverse = np.unique(
            np.append(batch.T, len(embedding_ids)), return_inverse=True
        )
        word_ids, inverse = word_ids[:-1], inverse[:-1]
        grams, gram_counts = windowed.grams_of(word_ids)
        x = self._inputs(embedding_ids[word_ids], grams, gram_counts)[inverse].reshape(
            WINDOW, len(batch), -1
        )
        logits = recurrent.forward(self.network, x, tape := {})
        probs = 0.5 + 0.5 * np.tanh(logits / 2)
        d_logits = (
            probs - targets * probs / (probs + _UNEXPLAINED * (1 - probs))
        ) / len(batch)
        grads, d_x = recurrent.backward(self.network, tape, d_logits)
        optimizer.step(grads, _NETWORK_RATE * lr_scale)

        # Plain SGD updates scale with how often a word contributes, so rare words barely change.
        d_words = np.zeros((len(word_ids) + 1, 2 * _WIDTH), np.float32)
        _scatter_add_rows(
            d_words, inverse, -_VECTOR_RATE * lr_scale * d_x.reshape(len(inverse), -1)
        )
        _scatter_add_rows(
            self.word_vectors, embedding_ids[word_ids], d_words[:-1, :_WIDTH]
        )
        d_grams = np.repeat(
            d_words[:-1, _WIDTH:] / np.sqrt(gram_counts[:, None]), gram_counts, axis=0
        )
        _scatter_add_rows(self.gram_vectors, grams, d_grams)

    @classmethod
    def _start(
        cls,
        windowed: _WindowedTexts,
        labels: np.ndarray,
        min_texts: int,
        rng: np.random.Generator,
    ) -> tuple[ToxicityModel, np.ndarray]:
        """Return an untrained model and an initial toxicity score for each window.

        The first dimension of each embedding is initialized to how strongly its word or n-gram is
        associated with toxic texts. Otherwise training would have to find the few relevant words
        in a long text by chance.
        """
        word_text_pairs = np.sort(windowed.codes << 32 | windowed.owners)
        word_ids, text_ids = np.divmod(
            word_text_pairs[np.diff(word_text_pairs, prepend=-1) > 0], 2**32
        )
        word_freqs_by_label = [
            np.bincount(
                word_ids[labels[text_ids] == label], minlength=len(windowed.hashes)
            )
            for label in (0, 1)
        ]
        gram_counts = np.diff(windowed.gram_bounds)
        gram_freqs_by_label = np.zeros((2, 2**_GRAM_BITS))
        for chunk in sym.split_by_size(gram_counts, 2**18):
            grams = windowed.grams[
                windowed.gram_bounds[chunk.start] : windowed.gram_bounds[chunk.stop]
            ]
            for gram_freqs, word_freqs in zip(
                gram_freqs_by_label, word_freqs_by_label, strict=True
            ):
                gram_freqs += np.bincount(
                    grams,
                    np.repeat(word_freqs[chunk], gram_counts[chunk]),
                    len(gram_freqs),
                )

        frequent_words = np.flatnonzero(
            word_freqs_by_label[0] + word_freqs_by_label[1] >= min_texts
        )
        frequent_words = frequent_words[np.argsort(windowed.hashes[frequent_words])]
        word_vectors = np.zeros((len(frequent_words) + 1, _WIDTH), np.float32)
        gram_vectors = np.zeros((2**_GRAM_BITS, _WIDTH), np.float32)
        word_vectors[1:, 0], gram_vectors[:, 0] = _log_ratio_lower_bound(
            *word_freqs_by_label
        )[frequent_words], _log_ratio_lower_bound(*gram_freqs_by_label)
        network = recurrent.init_weights(2 * _WIDTH, _HIDDEN, rng)
        model = cls(
            windowed.hashes[frequent_words], word_vectors, gram_vectors, network
        )
        embeddings = model._inputs(
            sym.find(model.vocabulary, windowed.hashes) + 1, windowed.grams, gram_counts
        )
        return model, embeddings.sum(axis=1)[windowed.windows].max(axis=1)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 2**23,
    **options,
) -> ToxicityModel:
    """Train on a sample of the documents labelled toxic (1) or clean (0) by ``(doc_id, label)``.

    The sample contains untruncated texts and is capped at ``max_rows`` and ``max_bytes``, with both
    limits split evenly between the labels. For duplicate ids, the text that sorts first is used.
    Null and conflicting labels are ignored. If either class is missing, nothing can be learned and
    the model scores every text 0. ``options`` are passed to ``ToxicityModel.fit``.
    """
    require_columns(docs, "documents", "doc_id", "text")
    valid_labels = labelled.settled(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = labelled.balanced_sample(
        valid_labels.withColumn("draw", xxhash64("doc_id")), max_rows
    )
    texts = docs.select("doc_id", "text").join(lookup(sampled_labels), "doc_id")
    eligible_texts = texts.where(octet_length("text").between(1, max_bytes // 2))
    cumulative_bytes = expr(
        "sum(octet_length(text)) OVER (PARTITION BY label ORDER BY draw)"
    )
    sample = first_row(eligible_texts, ["doc_id"], ["text"]).withColumn(
        "filled", cumulative_bytes
    )
    sample = sample.where(col("filled") <= max_bytes // 2).toArrow().sort_by("draw")
    return ToxicityModel.fit(sample["text"], sample["label"].to_numpy(), **options)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and a ``toxic`` flag for scores at or above ``threshold``.

    Every window of every text is scored row by row, without a shuffle. Null texts and texts without
    words score 0. Rows with null or duplicate ids each produce a result, empty input yields empty
    output, and result columns overwrite existing columns of the same name.
    """
    require_columns(docs, "documents", "text")
    scored = with_struct_fields(docs, struct(_toxicity_score(model).alias("toxicity")))
    return scored.withColumn("toxic", col("toxicity") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the documents that ``with_toxicity`` would flag, leaving the rest unchanged."""
    return docs.where(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    # Large chunks amortize the cost of computing character n-grams for each distinct word.
    return text_udf(model.scores, "double", 2**21)("text")


def _hash_char_ngrams(
    words: sym.Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed byte n-grams of the given words, padded with spaces, and per-word offsets."""
    padded = np.pad(words.normal, 1)
    lengths = words.stops[word_indices] - words.starts[word_indices]
    bounds = sym.counts_to_bounds(lengths)
    grams = np.empty((lengths.sum(), len(_GRAM_LENGTHS)), np.int32)
    for chunk in sym.split_by_size(lengths, 2**16):
        data = sym.gather_ranges(
            padded,
            words.starts[word_indices[chunk]],
            words.stops[word_indices[chunk]] + 2,
        )
        padded_bounds = sym.counts_to_bounds(lengths[chunk] + 2)
        data[padded_bounds[:-1]] = data[padded_bounds[1:] - 1] = sym.SPACE
        word_ids, positions = sym.unroll(lengths[chunk])
        blocks = sym.sliding_uint64(data)[padded_bounds[word_ids] + positions]
        remaining_bytes = lengths[chunk][word_ids] + 2 - positions
        for column, length in enumerate(_GRAM_LENGTHS):
            unused_bits = (64 - 8 * np.minimum(remaining_bytes, length)).astype(
                np.uint64
            )
            buckets = sym.mix(blocks << unused_bits >> unused_bits) >> (64 - _GRAM_BITS)
            grams[bounds[chunk.start] : bounds[chunk.stop], column] = buckets
    return grams.ravel(), bounds * len(_GRAM_LENGTHS)


def _novel_text_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of texts sharing at most half their word 5-grams with earlier same-label texts.

    Many near-duplicates of one toxic text would make all of its words appear toxic.
    """
    hash_chunks = [np.zeros(0, np.uint64)]
    text_id_chunks = [np.zeros(0, np.int64)]
    for chunk in sym.chunks(texts):
        words = sym.Words(texts[chunk], sym.LOWERCASE_ALNUM_TABLE)
        starts = np.flatnonzero(sym.within_text_mask(words.bounds, 5))
        text_id_chunks.append(words.owners()[starts] + chunk.start)
        hash_chunks.append(
            sym.salt_hashes(words.grams(5)[starts], labels[text_id_chunks[-1]])
        )
    text_ids = np.concatenate(text_id_chunks)
    _, first_indices, codes = np.unique(
        np.concatenate(hash_chunks), return_index=True, return_inverse=True
    )
    return (
        np.bincount(
            text_ids,
            np.where(text_ids[first_indices][codes] == text_ids, 1, -1),
            len(texts),
        )
        >= 0
    )


def _log_ratio_lower_bound(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return the toxic-to-clean log frequency ratio minus two standard errors, floored at 0."""
    expected = (clean_counts + 1) * (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    std_error = np.sqrt(1 / (toxic_counts + 1) + 1 / (clean_counts + 1))
    return np.maximum(np.log((toxic_counts + 1) / expected) - 2 * std_error, 0)


def _segment_argmax(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each non-empty segment."""
    counts = np.diff(bounds)
    order = np.lexsort((values, np.repeat(np.arange(len(counts)), counts)))
    return order[bounds[1:][counts > 0] - 1]


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = row_indices[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(
        table.reshape(-1), flat_indices.ravel(), values.astype(table.dtype).ravel()
    )
