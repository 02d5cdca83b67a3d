"""Positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document. Each shard covers a few megabytes of text and stores one
posting list per term, so list size does not grow with the corpus, even for frequent terms. A search
shuffles only the posting lists of its query terms. Each distinct phrase is routed to the shards
that contain its rarest term, where the posting lists are intersected.

Words are runs of ASCII letters, digits and characters from any other script. A-Z is lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    split,
)

from ticketloom.errors import InvalidInput, require_columns
from ticketloom.functions.vectors import fingerprint
from ticketloom.kernels.batches import assign_run_ids, run_starts
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import Corpus, store
from ticketloom.runtime import lookup

_POSTINGS_SCHEMA = (
    "shard long, term binary, positions binary, docs array<long>, n_words array<long>"
)
_MATCHES_SCHEMA = "doc long, start int, stop int, phrase string"
_WINDOWS_SCHEMA = "item_id string, item_start int, words binary"


@dataclass(frozen=True)
class PhraseIndex:
    """Inverted index backed by a plain postings table that can be saved and reloaded.

    Each row holds the word ``positions`` of a ``term`` within a ``shard``, as 32-bit integers. Each
    shard also has a metadata row with a null term, listing its ``docs`` and their ``n_words``.
    """

    postings: DataFrame

    @classmethod
    def build(cls, corpus: Corpus, shard_bytes: int = 2**23) -> PhraseIndex:
        """Index every word in the corpus without a shuffle and materialize the postings."""

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in sym.chunks(batch["text"], shard_bytes):
                    yield from _build_shard_postings(batch[chunk])
            pa.default_memory_pool().release_unused()

        return cls(
            store(
                corpus.select("text").mapInArrow(index_partition, _POSTINGS_SCHEMA)
            ).frame
        )

    def lengths(self) -> DataFrame:
        """Return the word count (``n_words``) of each ``doc``."""
        shard_metadata = self.postings.where(col("docs").isNotNull())
        return shard_metadata.select(inline(arrays_zip("docs", "n_words"))).toDF(
            "doc", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window_size: int = 13,
        slop: int = 0,
        block_bytes: int = 2**22,
    ) -> DataFrame:
        """Find all occurrences of each sliding window of the ``(item_id, text)`` items.

        Args:
            window_size: Words per window. A shorter item yields one window, and an empty item none.
            slop: Maximum number of extra words between a window's words, which must stay in order.
                Use 0 for exact phrase matching. Only the shortest match at each start position is
                returned.
            block_bytes: Approximate bytes of window text that a task searches for at a time.

        Returns:
            One row per match with the ``doc``, the word offsets ``start`` and ``stop`` (exclusive),
            the ``item_id`` as a string, and ``item_start``, the window's word offset in the item.
        """
        windows = extract_windows(items, window_size)
        matches = self.find(windows, slop, block_bytes).join(
            lookup(windows.drop("words")), "phrase"
        )
        return matches.select("doc", "start", "stop", "item_id", "item_start")

    def find(
        self, windows: DataFrame, slop: int = 0, block_bytes: int = 2**22
    ) -> DataFrame:
        """Return ``(doc, start, stop, phrase)`` matches for the output of ``extract_windows``.

        Phrases are deduplicated, so one shared by several items is searched for and reported once.
        """
        if slop < 0:
            raise InvalidInput(f"slop must be at least 0, not {slop}")
        phrases = store(windows.select("phrase", "words").distinct()).frame
        terms = array_distinct(split(col("words").cast("string"), " ")).cast(
            "array<binary>"
        )
        phrase_terms = phrases.select("phrase", explode(terms).alias("term"))
        query_postings = self.postings.join(
            lookup(phrase_terms.select("term").distinct()), "term", "left_semi"
        )
        term_shards = store(query_postings.select("term", "shard")).frame
        rarest_terms = (
            phrase_terms.join(
                lookup(term_shards.groupBy("term").count()), "term", "left"
            )
            .groupBy("phrase")
            .agg(expr("min(struct(count, term)).term AS term"))
        )
        routed_phrases = (
            phrases.join(rarest_terms, "phrase")
            .join(term_shards.hint("merge"), "term")
            .drop("term")
        )

        def search_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            postings, shard = [], None
            for batch in batches:
                run_ids = assign_run_ids(batch, ["shard", "is_phrase"])
                for rows in map(batch.slice, run_starts(run_ids), np.bincount(run_ids)):
                    if postings and postings[0]["shard"][0] != rows["shard"][0]:
                        postings, shard = [], None
                    if not rows["is_phrase"][0].as_py():
                        postings.append(rows)
                        continue
                    shard = shard or _Shard(pa.Table.from_batches(postings))
                    for chunk in sym.chunks(rows["words"], block_bytes):
                        yield from shard.matches(
                            _Phrases(rows[chunk], shard.terms), slop
                        )

        search_input = (
            query_postings.unionByName(self.postings.where(col("docs").isNotNull()))
            .unionByName(routed_phrases, allowMissingColumns=True)
            .withColumn("is_phrase", col("phrase").isNotNull())
        )
        sorted_input = search_input.repartition("shard").sortWithinPartitions(
            "shard", "is_phrase"
        )
        return store(sorted_input.mapInArrow(search_shards, _MATCHES_SCHEMA)).frame


def extract_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return ``item_id``, ``item_start``, ``words`` and a ``phrase`` hash per sliding window."""
    require_columns(items, "items", "item_id", "text")
    if window_size < 1:
        raise InvalidInput(f"a window must have at least 1 word, not {window_size}")

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in sym.chunks(batch["text"])
        ):
            words = sym.Words(rows["text"], sym.LOWERCASE_ALNUM_TABLE)
            lengths = np.minimum(words.counts(), window_size)
            item_idx, start = sym.unroll((words.counts() - lengths + 1) * (lengths > 0))
            window_idx, offset = sym.unroll(lengths[item_idx])
            tokens = words.spellings().take(
                (words.bounds[item_idx] + start)[window_idx] + offset
            )
            window_texts = pc.binary_join(
                sym.list_array(tokens, sym.counts_to_bounds(lengths[item_idx])), b" "
            )
            columns = [
                rows["item_id"].take(item_idx),
                start.astype(np.int32),
                window_texts,
            ]
            yield pa.record_batch(columns, ["item_id", "item_start", "words"])

    distinct_items = items.select(col("item_id").cast("string"), "text").distinct()
    windows = distinct_items.mapInArrow(generate_windows, _WINDOWS_SCHEMA)
    return store(windows.withColumn("phrase", fingerprint("words"))).frame


class _Phrases:
    """A batch of phrases, each stored as the slice ``first`` to ``first + length`` of ``words``.

    Words are encoded as indices into a shard's terms. Unknown words map to ``len(terms)``.
    """

    def __init__(self, rows: pa.RecordBatch, terms: pa.Array):
        words = sym.Words(rows["words"], sym.LOWERCASE_ALNUM_TABLE)
        term_ids = pc.index_in(words.spellings(), terms).fill_null(len(terms))
        self.names = rows["phrase"]
        self.words = term_ids.to_numpy().astype(np.int64)
        self.first = words.bounds[:-1]
        self.length = words.counts()
        self.longest = self.length.max()


class _Shard:
    """One shard's posting lists for ``terms``, packed into a sorted array of (term, position)."""

    def __init__(self, postings: pa.Table):
        self.docs = pc.list_flatten(postings["docs"]).to_numpy()
        self.doc_bounds = sym.counts_to_bounds(
            pc.list_flatten(postings["n_words"]).to_numpy()
        )
        self.terms = postings["term"].combine_chunks()
        posting_lists = sym.Bytes(postings["positions"])
        self.bounds = np.append(posting_lists.bounds, posting_lists.bounds[-1]) // 4
        self.counts = np.diff(self.bounds)
        entries = np.repeat(
            np.arange(len(self.counts)) << 32, self.counts
        ) | posting_lists.data.view("<i4")
        self.entries = np.append(entries, np.iinfo(np.int64).max)

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or past the shard if none."""
        next_entries = self.entries[
            np.searchsorted(self.entries, (term_ids << 32) + positions)
        ]
        return np.minimum(next_entries - (term_ids << 32), 2**31)

    def matches(self, phrases: _Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield matches in bounded batches for the phrases whose terms all occur in this shard."""
        term_freqs = self.counts[phrases.words]
        missing_cumsum = sym.counts_to_bounds(term_freqs == 0)
        candidates = np.flatnonzero(
            missing_cumsum[phrases.first + phrases.length]
            == missing_cumsum[phrases.first]
        )
        offsets = np.minimum(
            np.arange(phrases.longest), phrases.length[candidates, None] - 1
        )
        posting_sizes = term_freqs[phrases.first[candidates, None] + offsets]
        offsets = np.take_along_axis(offsets, np.argsort(posting_sizes, axis=1), axis=1)

        for chunk in sym.split_by_size(posting_sizes.min(axis=1) * (slop + 1), 2**20):
            phrase_idx, start, stop = self._intersect(
                phrases, candidates[chunk], offsets[chunk], slop
            )
            doc_idx = np.searchsorted(self.doc_bounds, start, "right") - 1
            columns = {
                "doc": self.docs[doc_idx],
                "start": (start - self.doc_bounds[doc_idx]).astype(np.int32),
                "stop": (stop - self.doc_bounds[doc_idx]).astype(np.int32),
                "phrase": phrases.names.take(phrase_idx),
            }
            yield pa.record_batch(columns).filter(stop <= self.doc_bounds[doc_idx + 1])

    def _intersect(
        self, phrases: _Phrases, phrase_idx: np.ndarray, offsets: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return each match's phrase index, start and stop, given offsets sorted rarest first."""
        phrase_starts = phrases.first[phrase_idx]
        rarest_terms = phrases.words[phrase_starts + offsets[:, 0]]
        row, candidate_idx = sym.unroll(self.counts[rarest_terms] * (slop + 1))
        position = (
            self.entries[self.bounds[rarest_terms[row]] + candidate_idx // (slop + 1)]
            & 0xFFFFFFFF
        )
        start = position - offsets[row, 0] - candidate_idx % (slop + 1)
        row, start = np.divmod(np.unique((row << 32 | start)[start >= 0]), 2**32)

        for column in offsets.T:
            offset = column[row]
            next_pos = self.next_position(
                phrases.words[phrase_starts[row] + offset], start + offset
            )
            within_slop = next_pos - (start + offset) <= slop * (offset > 0)
            row, start = row[within_slop], start[within_slop]

        length = phrases.length[phrase_idx[row]]
        stop = start + (1 if slop else length)
        for offset in range(1, phrases.longest if slop else 0):
            active_idx = np.flatnonzero(offset < length)
            term_ids = phrases.words[phrase_starts[row[active_idx]] + offset]
            stop[active_idx] = self.next_position(term_ids, stop[active_idx]) + 1
        return np.stack((phrase_idx[row], start, stop))[
            :, stop - start <= length + slop
        ]


def _build_shard_postings(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one shard's postings and metadata row, using its first ``doc`` as the shard ID."""
    tokens, doc_lengths = [], []
    for chunk in sym.chunks(docs["text"]):
        words = sym.Words(docs["text"][chunk], sym.LOWERCASE_ALNUM_TABLE)
        tokens.append(words.spellings())
        doc_lengths.append(words.counts())
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<i4")
    posting_lists = sym.binary_array(
        positions.view(np.uint8), 4 * sym.counts_to_bounds(np.bincount(term_ids))
    )

    column_names = ["shard", "term", "positions", "docs", "n_words"]
    shard_id = docs["doc"][0]
    null_lists = pa.nulls(len(posting_lists), pa.list_(pa.int64()))
    null_binary = pa.nulls(1, pa.binary())
    yield pa.record_batch(
        [
            pa.repeat(shard_id, len(posting_lists)),
            encoded.dictionary,
            posting_lists,
            null_lists,
            null_lists,
        ],
        column_names,
    )
    list_bounds = np.array([0, docs.num_rows])
    metadata = [
        sym.list_array(docs["doc"], list_bounds),
        sym.list_array(np.concatenate(doc_lengths), list_bounds),
    ]
    yield pa.record_batch(
        [pa.repeat(shard_id, 1), null_binary, null_binary, *metadata], column_names
    )
