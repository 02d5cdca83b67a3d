"""Deduplicate long byte substrings using suffix arrays and longest previous factors.

The longest previous factor of a position is the longest string that starts there and also at an
earlier position. In suffix order, that earlier position is the nearest smaller one before or after
it (Crochemore and Ilie 2008).

A single task cannot sort all suffixes, but a global sort is not needed. Two suffixes that share
their first ``min_bytes`` have the same anchor within those bytes, so suffixes are partitioned by
anchor and each group gets its own suffix array. Adjacent suffixes that share an anchor are shuffled
together as one piece of text.

If an anchor is skewed (too many suffixes for one task), its pieces are deduplicated: only the first
occurrence is processed further, and each duplicate becomes a factor that points to it. If too many
distinct pieces remain, they are split again using longer anchors. Hashes only control partitioning;
every factor is based on an exact byte match.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from ticketloom.errors import InvalidInput
from ticketloom.kernels.batches import expand_ranges
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import (
    Corpus,
    choose_group_count,
    self_cleaning,
    store,
    text_udf,
    with_struct_fields,
)
from ticketloom.llm.repeats import (
    SPANS_SCHEMA,
    Passages,
    Windows,
    remove_spans,
    collect_spans,
    find_runs,
    find_shared_passages,
)
from ticketloom.runtime import MaterializedFrame

_PIECES_SCHEMA = "key long, doc long, start int, text binary"
_FACTORS_SCHEMA = "doc long, start int, length int, source_doc long, source_start int"
# Long texts are read in overlapping segments to bound the memory used per text.
_SEGMENT_BYTES = 2**17
# A key is skewed if its suffix count exceeds this multiple of the target group size.
_SKEWED_GROUPS = 2


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    keep_first: bool = True,
    group_suffixes: int = 2**16,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts at an earlier position.

    Positions are ordered by document and then by offset in the UTF-8 text. A duplicate may be in
    the same document as its source and overlap it, but never spans documents. Null texts are treated
    as empty, and a duplicate row counts as a later occurrence. Rows with a null or duplicate id each
    get a result, empty input gives empty output, and output columns overwrite existing columns of
    the same name.

    Args:
        keep_first: If false, also remove the first occurrence of a duplicated substring.
        group_suffixes: Number of suffixes a task sorts at a time. Does not affect the result.

    Returns:
        The documents with ``n_bytes``, the maximal ``removed`` spans, the ``kept`` bytes, and those
        bytes decoded as ``text``, with partially removed characters replaced by U+FFFD.
    """
    corpus = Corpus.of(docs)
    factors = previous_factors(corpus, min_bytes, group_suffixes)
    location_cols = [("doc", "start")] + (
        [] if keep_first else [("source_doc", "source_start")]
    )
    locations = [
        struct(col(doc).alias("doc"), col(start).alias("start"))
        for doc, start in location_cols
    ]
    spans = factors.select(inline(array(*locations)), "length")
    spans = spans.withColumn("stop", col("start") + col("length"))
    docs_with_spans = corpus.attach(store(collect_spans(spans, "removed")).frame)
    remove_spans_udf = text_udf(
        _remove_byte_spans, f"n_bytes long, removed {SPANS_SCHEMA}, kept binary"
    )
    cleaned = with_struct_fields(docs_with_spans, remove_spans_udf("text", "removed"))
    return cleaned.withColumn("text", make_valid_utf8(col("kept").cast("string")))


@self_cleaning
def previous_factors(
    corpus: Corpus, min_bytes: int, group_suffixes: int = 2**16
) -> DataFrame:
    """Find matches with earlier text that together cover all duplicates of at least ``min_bytes``.

    Returns:
        The ``doc``, ``start``, ``length``, ``source_doc`` and ``source_start`` of each duplicate.
    """
    if min_bytes < 2:
        raise InvalidInput(f"min_bytes must be at least 2, not {min_bytes}")
    texts = corpus.select(
        lit(0).alias("start"), col("text").cast("binary").alias("text")
    )
    candidates = find_shared_passages(
        corpus,
        _split_into_segments(texts, min_bytes),
        sym.Bytes,
        min_bytes,
        across_documents=False,
    )
    passages = replace(
        candidates, frame=_split_into_segments(candidates.frame, min_bytes)
    )
    pieces, duplicate_factors = partition_passages(
        passages, _SKEWED_GROUPS * group_suffixes
    )

    def find_group_factors(group: pa.Table) -> pa.Table:
        return _find_maximal_factors(group, min_bytes)

    num_groups = choose_group_count(pieces, passages.windows, group_suffixes)
    bucketed = pieces.withColumn("key", pmod(xxhash64("key"), lit(num_groups)))
    factors = bucketed.groupBy("key").applyInArrow(find_group_factors, _FACTORS_SCHEMA)
    return reduce(DataFrame.unionByName, duplicate_factors, factors)


def partition_passages(
    passages: Passages, max_suffixes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split passages into ``(key, doc, start, text)`` pieces with at most ``max_suffixes`` per key.

    Also returns the factors of the pieces dropped as duplicates. The final anchor spans a whole
    window, so pieces with the same key are identical and deduplicate to a single piece.
    """
    window_size = passages.length
    pieces = []
    duplicate_factors = []
    for anchor in sorted(
        {(window_size + 1) // 2, window_size - window_size // 8, window_size}
    ):
        counts = passages.scan(
            partial(_count_suffixes_by_key, anchor=anchor), "key long, suffixes long"
        )
        keyed_pieces = passages.scan(
            partial(_split_by_anchor, anchor=anchor), _PIECES_SCHEMA
        )
        skewed_keys = _find_skewed_keys(counts, max_suffixes)
        pieces.append(
            keyed_pieces.join(skewed_keys.lookup(), "key", "left_anti")
            if skewed_keys.rows
            else keyed_pieces
        )
        if not skewed_keys.rows:
            break
        deduped, factors = _deduplicate_pieces(
            keyed_pieces.join(skewed_keys.lookup(), "key", "left_semi")
        )
        skewed_keys = _find_skewed_keys(
            deduped.withColumn("suffixes", F.length("text") - window_size + 1),
            max_suffixes,
        )
        duplicate_factors.append(factors)
        pieces.append(deduped.join(skewed_keys.lookup(), "key", "left_anti"))
        if not skewed_keys.rows:
            break
        skewed_pieces = store(
            deduped.join(skewed_keys.lookup(), "key", "left_semi")
        ).frame
        passages = replace(passages, frame=skewed_pieces)
    else:
        # Only reachable through hash collisions between distinct windows.
        pieces.append(passages.frame)
    return reduce(DataFrame.unionByName, pieces), duplicate_factors


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the given suffixes of ``data`` by their first ``depth`` bytes, zero-padded at the end.

    Returns the sorted start offsets and the length of each suffix's longest common prefix (LCP)
    with its predecessor, capped at ``depth``.
    """
    # Presort by the first eight bytes as one integer so the full sort runs on nearly sorted input.
    starts = starts[np.argsort(sym.sliding_uint64(data)[starts].byteswap())]
    suffixes = sliding_window_view(
        np.concatenate((data, np.zeros(depth, np.uint8))), depth
    )
    starts = starts[
        np.argsort(suffixes[starts].view(f"S{depth}").ravel(), kind="stable")
    ]
    lcp = np.zeros(len(starts), np.int64)
    for block_start in range(1, len(starts), 1024):
        rows = suffixes[starts[block_start - 1 : block_start + 1024]]
        mismatches = np.ones((len(rows) - 1, depth + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :depth])
        lcp[block_start : block_start + 1024] = mismatches.argmax(axis=1)
    return starts, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of each suffix's longest earlier match.

    Takes the output of ``build_suffix_array``. A match shorter than ``min_bytes``, which must be
    positive, is reported with length 0.
    """
    left_source, left_lcp = _find_previous_smaller(positions, lcp, min_bytes)
    reverse_scan = _find_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_bytes
    )
    right_source, right_lcp = (values[::-1] for values in reverse_scan)
    source = np.where(left_lcp >= right_lcp, left_source, right_source)
    return np.maximum(left_lcp, right_lcp), source


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's previous smaller position and their common prefix length by pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        is_larger = positions[pointers[active]] > positions[active]
        active = active[is_larger & (match_lengths[active] >= min_bytes)]
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
    return positions[pointers], np.where(match_lengths >= min_bytes, match_lengths, 0)


def _find_maximal_factors(pieces: pa.Table, min_bytes: int) -> pa.Table:
    """Find the previous factors within one group, excluding those contained in an earlier factor."""
    sorted_pieces = pieces.sort_by([("doc", "ascending"), ("start", "ascending")])
    windows = Windows(sorted_pieces, sym.Bytes, min_bytes)
    bounds = windows.symbols.bounds
    positions, lcp = _sort_suffixes(sorted_pieces["text"].combine_chunks(), min_bytes)
    length, source = longest_previous_factors(positions, lcp, min_bytes)

    matches = np.flatnonzero(length)
    matches = matches[np.argsort(positions[matches])]
    start = positions[matches]
    source = source[matches]
    piece_end = np.repeat(bounds[1:], np.diff(bounds))
    length = np.minimum.reduce(
        [length[matches], piece_end[start] - start, piece_end[source] - source]
    )
    is_maximal = np.diff(np.maximum.accumulate(start + length), prepend=0) > 0
    matches = [
        *windows.places(start[is_maximal]),
        length[is_maximal].astype(np.int32),
        *windows.places(source[is_maximal]),
    ]
    return pa.table(matches, ["doc", "start", "length", "source_doc", "source_start"])


def _sort_suffixes(texts: pa.Array, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Build suffix and LCP arrays over the concatenated texts, for suffixes of at least ``min_bytes``.

    Corresponding suffixes of identical texts are adjacent, so only the first occurrence is sorted.
    """
    (codes, first_indices), pieces = sym.factorize(texts), sym.Bytes(texts)
    bounds = pieces.bounds
    sizes = np.diff(pieces.bounds)
    suffix_codes, offsets = sym.unroll(sizes[first_indices] - min_bytes + 1)
    starts, lcp = build_suffix_array(
        pieces.data, bounds[first_indices[suffix_codes]] + offsets, sizes.max()
    )
    text_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[starts]
    occurrences, rank = expand_ranges(
        sym.counts_to_bounds(np.bincount(codes)), codes[text_indices]
    )
    shift = (
        bounds[np.argsort(codes, kind="stable")][occurrences]
        - bounds[text_indices][rank]
    )
    return starts[rank] + shift, np.where(shift == 0, lcp[rank], sizes.max())


def _count_suffixes_by_key(windows: Windows, anchor: int) -> pa.RecordBatch:
    keys = windows.anchors(anchor)
    starts, run_lengths = find_runs(windows.valid, keys)
    codes, first_indices = sym.factorize(keys[starts])
    suffix_counts = np.bincount(codes, run_lengths).astype(np.int64)
    return pa.record_batch(
        {"key": keys[starts[first_indices]].view(np.int64), "suffixes": suffix_counts}
    )


def _split_by_anchor(windows: Windows, anchor: int) -> pa.RecordBatch:
    """Split the text of each run of suffixes sharing an anchor into pieces of bounded length."""
    keys = windows.anchors(anchor)
    starts, run_lengths = find_runs(windows.valid, keys)
    max_windows = windows.length - anchor + 1
    run, piece_index = sym.unroll(-(-run_lengths // max_windows))
    stops = (
        np.minimum(
            starts[run] + (piece_index + 1) * max_windows, (starts + run_lengths)[run]
        )
        + windows.length
        - 1
    )
    starts = starts[run] + piece_index * max_windows
    doc, doc_offset = windows.places(starts)
    key = keys[starts].view(np.int64)
    text = sym.substrings(windows.symbols.data, starts, stops)
    return pa.record_batch({"key": key, "doc": doc, "start": doc_offset, "text": text})


def _find_skewed_keys(counts: DataFrame, max_suffixes: int) -> MaterializedFrame:
    totals = counts.groupBy("key").agg(F.sum("suffixes").alias("suffixes"))
    return store(totals.where(col("suffixes") > max_suffixes).select("key"))


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct piece, and its duplicates as factors pointing to it."""
    stored_pieces = store(pieces).frame
    first_occurrence = F.min(struct("doc", "start")).alias("first")
    deduped = store(
        stored_pieces.groupBy("key", "text")
        .agg(first_occurrence)
        .select("key", "first.*", "text")
    )
    sources = deduped.lookup().toDF("key", "source_doc", "source_start", "text")
    matched = stored_pieces.join(sources, ["key", "text"])
    duplicates = matched.where("doc != source_doc OR start != source_start")
    return deduped.frame, duplicates.withColumn("length", F.length("text")).drop(
        "key", "text"
    )


def _split_into_segments(passages: DataFrame, min_bytes: int) -> DataFrame:
    offsets = sequence(lit(0), F.length("text") - min_bytes, lit(_SEGMENT_BYTES))
    segments = transform(
        offsets,
        lambda offset: struct(
            (col("start") + offset).alias("start"),
            substring("text", offset + 1, _SEGMENT_BYTES + min_bytes - 1).alias("text"),
        ),
    )
    return passages.where(F.length("text") >= min_bytes).select("doc", inline(segments))


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    text_bytes = sym.Bytes(texts)
    kept_bytes, removed_spans = remove_spans(text_bytes, spans)
    return sym.struct_array(
        n_bytes=np.diff(text_bytes.bounds), removed=removed_spans, kept=kept_bytes
    )
