"""Deduplicate passages across documents using a prefix-partitioned, word-level suffix tree.

Spark computes prefix counts for the top of the tree and stores them as tables. A prefix with too
many suffixes for one task is extended until its suffixes fit. The subtrees below these prefixes are
partitioned into groups, and each group is built independently (Mansour, Allam, Skiadopoulos and
Kalnis 2011, arXiv:1109.6884).

An internal node at depth ``min_words`` represents a repeat. For a given leaf, the repeat is
right-maximal if no earlier document takes the same branch, and left-maximal if none has the same
preceding word. Tasks emit only these boundaries, so the tree is never needed below that depth.

Duplicate text would only add identical paths, so passages are first split into pieces by
content-defined chunking, and one document's pieces represent all their duplicates in the tree.
Hashes are used only for partitioning: every repeat is verified by exact word comparison.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    substring_index,
    when,
    xxhash64,
)

from ticketloom.errors import InvalidInput
from ticketloom.kernels.batches import run_starts
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import (
    Corpus,
    delete_step,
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
    assign_groups,
    find_runs,
    find_shared_passages,
)
from ticketloom.runtime import MaterializedFrame

_BOUNDARIES_SCHEMA = "doc long, word int, opens boolean"
_SKEW_INFO_SCHEMA = "struct<parts: long, first: struct<doc: long, start: int>>"
# A piece starts at each window whose hash is a strict local minimum within this radius.
_SPLIT_RADIUS = 12
_WINDOWS_PER_PIECE = 128
# Quantization steps per full group, and the fraction of a group above which a prefix is skewed.
_COUNT_STEPS, _NEARLY_FULL = 256, 3 / 4


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, *, group_suffixes: int = 2**16, waves: int = 3
) -> DataFrame:
    """Remove every sequence of ``min_words`` words also found in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Repeats within a single
    document are kept. Null texts are treated as empty, and a duplicate row counts as a later copy.
    Rows with null or duplicate ids each produce a result, empty input yields empty output, and
    result columns overwrite existing columns of the same name.

    Args:
        group_suffixes: Target number of suffixes (subtree leaves) that a task processes at a time.
        waves: Number of sequential passes in which the groups are built. Each pass holds only its
            share of the suffixes on disk. Neither setting affects the result.

    Returns:
        The documents with the original word count ``n_words``, the ``removed`` word spans, and
        ``text`` without those spans. Whitespace around a span is preserved.
    """
    corpus = Corpus.of(docs)
    spans = maximal_repeats(corpus, min_words, group_suffixes, waves)
    docs_with_spans = corpus.attach(spans.withColumnRenamed("spans", "removed"))
    remove_spans_udf = text_udf(
        _remove_word_spans, f"text string, n_words long, removed {SPANS_SCHEMA}"
    )
    return with_struct_fields(docs_with_spans, remove_spans_udf("text", "removed"))


@self_cleaning
def maximal_repeats(
    corpus: Corpus, min_words: int, group_suffixes: int = 2**16, waves: int = 3
) -> DataFrame:
    """Return the word ``spans`` that each ``doc`` repeats from earlier ones. Spans may overlap."""
    if min_words < 2:
        raise InvalidInput(f"min_words must be at least 2, not {min_words}")
    pieces = build_deduplicated_pieces(
        _find_cross_document_passages(corpus, min_words), group_suffixes
    )
    passages = _refine_shared_passages(pieces.where("text IS NOT NULL"), min_words)
    leaves = partition_suffixes(passages, group_suffixes)

    def find_group_boundaries(group: pa.Table) -> pa.Table:
        return _find_repeat_boundaries(group, min_words)

    unpivot_expr = "stack(2, start, true, stop, false) AS (word, opens)"
    boundary_dfs = [pieces.where("text IS NULL").selectExpr("doc", unpivot_expr)]
    for wave in range(waves):
        wave_leaves = leaves.where(col("group") % waves == wave)
        boundary_dfs.append(
            store(
                wave_leaves.groupBy("group").applyInArrow(
                    find_group_boundaries, _BOUNDARIES_SCHEMA
                )
            ).frame
        )

    def collect_sorted_positions(condition):
        return sort_array(collect_list(when(condition, col("word"))))

    spans = arrays_zip(
        collect_sorted_positions(col("opens")), collect_sorted_positions(~col("opens"))
    ).cast(SPANS_SCHEMA)
    return (
        reduce(DataFrame.unionByName, boundary_dfs)
        .groupBy("doc")
        .agg(spans.alias("spans"))
    )


def build_deduplicated_pieces(passages: Passages, group_size: int) -> DataFrame:
    """Split passages into ``(piece, doc, start, stop, text)`` rows that cover each window once.

    ``text`` is null for a piece found to duplicate one in an earlier document. To limit skew,
    identical pieces totalling more than ``group_size`` words are salted across several partitions,
    each of which keeps the text of its earliest document.
    """
    raw_pieces = store(
        passages.scan(_split_into_pieces, "doc long, start int, stop int, text binary")
    )
    keyed_pieces = raw_pieces.frame.withColumn("key", xxhash64("text"))
    num_parts = expr(f"ceil(sum(stop - start) / {group_size}) AS parts")
    skewed_keys = store(keyed_pieces.groupBy("key").agg(num_parts).where("parts > 1"))
    salt = pmod(xxhash64("doc", "start"), "parts")
    is_first_doc = col("doc") == F.min("doc").over(Window.partitionBy("text", salt))
    pieces = keyed_pieces.join(skewed_keys.lookup(), "key", "left").select(
        "doc", "start", "stop", when(is_first_doc, col("text")).alias("text")
    )
    pieces_with_ids = store(pieces.withColumn("piece", monotonically_increasing_id()))
    delete_step(raw_pieces)
    return pieces_with_ids.frame


def find_skewed_prefixes(passages: Passages, group_size: int) -> MaterializedFrame:
    """Return the ``length`` and ``prefix`` of nodes whose suffixes fill or nearly fill a group.

    A single scan counts suffixes at every prefix length without exploding them into rows. Each
    chunk applies unbiased stochastic rounding to quantize its counts, so it emits at most about one
    row per quantization step of suffixes. The error for a full group is roughly 1/16, which only
    affects group balance. The ``longest`` metric is the maximum length, or 0 if none is skewed.
    """
    step = max(1, group_size // _COUNT_STEPS)

    def count_prefixes(windows: Windows) -> pa.RecordBatch:
        words = windows.symbols
        suffixes = np.flatnonzero(windows.valid)
        count_arrays = []
        doc, start = windows.places(suffixes)
        dither = assign_groups(sym.salt_hashes(doc.view(np.uint64), start), step)
        for length in _prefix_lengths(windows.length):
            codes, first_indices = sym.factorize(windows.prefixes(length)[suffixes])
            frequencies = (np.bincount(codes) + dither[first_indices]) // step * step
            prefix_starts = suffixes[first_indices[frequencies > 0]]
            frequencies = frequencies[frequencies > 0]
            prefix = sym.substrings(
                words.data, *words.byte_ranges(prefix_starts, prefix_starts + length)
            )
            lengths = np.full(len(prefix_starts), length)
            count_arrays.append(
                sym.struct_array(length=lengths, prefix=prefix, uses=frequencies)
            )
        return pa.RecordBatch.from_struct_array(pa.concat_arrays(count_arrays))

    counts = passages.scan(count_prefixes, "length long, prefix binary, uses long")
    counts = counts.groupBy("length", "prefix").agg(F.sum("uses").alias("uses"))
    skewed_prefixes = counts.where(col("uses") > _NEARLY_FULL * group_size)
    max_length = expr("coalesce(max(length), 0)")
    return store(
        skewed_prefixes.selectExpr("length", "string(prefix) AS prefix"),
        longest=max_length,
    )


def partition_suffixes(passages: Passages, group_size: int) -> DataFrame:
    """Assign each suffix of the single-spaced passages to a ``group``, keyed on a rare prefix.

    A single lookup on a suffix's first word gives the length at which that word's prefixes become
    rare. A full window that is still too frequent is a maximum-depth node with too many leaves.
    These are salted across several groups, and the first leaf is replicated to each for comparison.

    Returns:
        ``group``, ``doc``, ``start``, and the window's words as ``path``. The ``before`` and
        ``after`` flags indicate whether ``path`` also includes the preceding and following word.
    """
    depth = passages.length
    num_groups = choose_group_count(passages.frame, passages.windows, group_size)
    suffixes = (
        passages.frame.selectExpr("doc", "start", "split(string(text), ' ') AS words")
        .withColumn("at", explode(sequence(lit(1), size("words") - depth + 1)))
        .withColumns(
            {
                "start": expr("start + at - 1"),
                "before": expr("at > 1"),
                "after": expr(f"at + {depth} <= size(words)"),
                "prefix": element_at("words", col("at")),
                "crowd": lit(None).cast(_SKEW_INFO_SCHEMA),
            }
        )
    )
    skewed_prefixes = find_skewed_prefixes(passages, group_size)
    suffixes = suffixes.join(
        _get_rare_prefix_lengths(skewed_prefixes, depth).lookup(), "prefix", "left"
    )
    suffixes = suffixes.withColumn(
        "prefix", _slice_words(col("at"), coalesce("length", lit(1)))
    )
    has_skewed_windows = skewed_prefixes.metrics["longest"] == depth
    if (
        has_skewed_windows
        and (
            frequent_windows := _find_frequent_windows(
                suffixes, skewed_prefixes, group_size
            )
        ).rows
    ):
        suffixes = suffixes.drop("crowd").join(
            frequent_windows.lookup(), "prefix", "left"
        )
        suffixes = _get_frequent_window_boundaries(suffixes, frequent_windows, depth)

    salts_expr = """if(crowd.first = (doc, start),
        sequence(0, crowd.parts - 1), array(pmod(xxhash64(doc, start), crowd.parts)))"""
    group = pmod(xxhash64("prefix", "part"), lit(num_groups)).alias("group")
    path = _slice_words(
        expr("at - int(before)"), expr(f"{depth} + int(before) + int(after)")
    )
    return suffixes.withColumn("part", explode(expr(salts_expr))).select(
        group, "doc", "start", "before", "after", path.cast("binary").alias("path")
    )


class Subtrees:
    """The suffix subtrees of one group, built top-down, one word per level.

    Attributes:
        leaves: Suffixes that still share a node with another suffix, stably sorted by node.
        nodes: The node id of each of those suffixes.
    """

    def __init__(self, leaves: np.ndarray, nodes: np.ndarray):
        self.leaves, self.nodes = leaves, nodes

    def branch(self, words: np.ndarray) -> Subtrees:
        """Advance each suffix along the edge for its word, pruning nodes with a single suffix."""
        edges = self.nodes << 32 | words
        order = np.argsort(edges, kind="stable")
        sizes = np.diff(run_starts(edges[order]), append=len(edges))
        is_internal = sizes > 1
        leaves = self.leaves[order[np.repeat(is_internal, sizes)]]
        return Subtrees(
            leaves, np.repeat(np.arange(is_internal.sum()), sizes[is_internal])
        )

    def only(self, suffix_mask: np.ndarray) -> Subtrees:
        """Filter the leaves by a mask over all suffixes, preserving node ids."""
        leaf_mask = suffix_mask[self.leaves]
        return Subtrees(self.leaves[leaf_mask], self.nodes[leaf_mask])

    def followers(self, doc: np.ndarray) -> np.ndarray:
        """Return a mask of all suffixes whose document differs from their node's first suffix's."""
        first_leaves = self.leaves[run_starts(self.nodes)][self.nodes]
        is_repeat = np.zeros(len(doc), bool)
        is_repeat[self.leaves] = doc[self.leaves] != doc[first_leaves]
        return is_repeat


def _find_repeat_boundaries(leaves: pa.Table, depth: int) -> pa.Table:
    """Build one group's subtrees down to ``depth`` and return the boundaries of maximal repeats."""
    doc, start, has_previous, has_next = (
        leaves[c].to_numpy() for c in ("doc", "start", "before", "after")
    )
    # Most paths are duplicates, so dictionary-encode them to tokenize each only once.
    paths = leaves["path"].combine_chunks().dictionary_encode()
    path_words = sym.Words(paths.dictionary)
    word_ids = path_words.spellings().dictionary_encode().indices.to_numpy()
    window_starts = path_words.bounds[paths.indices.to_numpy()] + has_previous

    tree = Subtrees(np.argsort(doc), np.zeros(len(doc), np.int64))
    for level in range(depth):
        tree = tree.branch(word_ids[window_starts[tree.leaves] + level])

    def can_extend(has_word: np.ndarray, offset: int) -> np.ndarray:
        candidates = tree.only(has_word)
        return candidates.branch(
            word_ids[window_starts[candidates.leaves] + offset]
        ).followers(doc)

    is_repeat = tree.followers(doc)
    is_start = is_repeat & ~can_extend(has_previous, -1)
    is_end = is_repeat & ~can_extend(has_next, depth)
    return pa.table(
        _build_boundary_columns(
            doc[is_start], start[is_start], doc[is_end], start[is_end] + depth
        )
    )


def _find_cross_document_passages(corpus: Corpus, min_words: int) -> Passages:
    texts = corpus.select(lit(0).alias("start"), "text")
    return find_shared_passages(
        corpus, texts, sym.Words, min_words, across_documents=True
    )


def _refine_shared_passages(pieces: DataFrame, min_words: int) -> Passages:
    """Find candidate passages shared between pieces and map them back to document positions."""
    shared = _find_cross_document_passages(Corpus(pieces, "piece"), min_words)
    doc_passages = shared.frame.toDF("piece", "offset", "text").join(
        pieces.drop("text"), "piece"
    )
    doc_passages = doc_passages.selectExpr("doc", "start + offset AS start", "text")
    return Passages(store(doc_passages).frame, sym.Words, min_words, shared.windows)


def _split_into_pieces(windows: Windows) -> pa.RecordBatch:
    """Split passages into single-spaced pieces of bounded length.

    Boundaries are content-defined, so identical passages are mostly split at the same positions.
    """
    max_hash = np.iinfo(np.uint64).max
    hashes = np.where(windows.valid, windows.prefixes(windows.length), max_hash)
    padding = np.full(_SPLIT_RADIUS, max_hash, np.uint64)
    rolling_min = sym.rolling_reduce(
        np.concatenate((padding, hashes, padding)), _SPLIT_RADIUS, np.minimum
    )
    is_boundary = hashes < np.minimum(
        rolling_min[: len(hashes)], rolling_min[_SPLIT_RADIUS + 1 :]
    )
    first_windows, run_lengths = find_runs(windows.valid, np.cumsum(is_boundary))
    run_ids, piece_indices = sym.unroll(-(-run_lengths // _WINDOWS_PER_PIECE))
    word_counts = (
        np.minimum(
            run_lengths[run_ids] - piece_indices * _WINDOWS_PER_PIECE,
            _WINDOWS_PER_PIECE,
        )
        + windows.length
        - 1
    )
    first_windows = first_windows[run_ids] + piece_indices * _WINDOWS_PER_PIECE

    words = windows.symbols
    single_spaced = sym.gather_ranges(
        np.append(words.data, np.uint8(0)), words.starts, words.stops + 1
    )
    bounds = sym.counts_to_bounds(words.stops + 1 - words.starts)
    single_spaced[bounds[1:] - 1] = sym.SPACE
    text = sym.substrings(
        single_spaced, bounds[first_windows], bounds[first_windows + word_counts] - 1
    )
    doc, start = windows.places(first_windows)
    stop = (start + word_counts).astype(np.int32)
    return pa.record_batch({"doc": doc, "start": start, "stop": stop, "text": text})


def _slice_words(first: Column, count: Column) -> Column:
    return concat_ws(" ", F.slice("words", first, count))


def _prefix_lengths(depth: int) -> list[int]:
    return sorted({min(2**level, depth) for level in range(depth.bit_length() + 1)})


def _get_rare_prefix_lengths(
    skewed_prefixes: MaterializedFrame, depth: int
) -> MaterializedFrame:
    """Map each first word (``prefix``) to the next ``length`` after its longest skewed prefix."""
    by_first_word = skewed_prefixes.frame.groupBy(
        substring_index("prefix", " ", 1).alias("prefix")
    )
    return store(
        by_first_word.agg(expr(f"int(least(2 * max(length), {depth})) AS length"))
    )


def _find_frequent_windows(
    suffixes: DataFrame, candidates: MaterializedFrame, group_size: int
) -> MaterializedFrame:
    """Return windows with too many leaves for a group, with their ``parts`` and ``first`` leaf."""
    skew_info = expr(
        f"struct(ceil(count(*) / {group_size}) AS parts, min((doc, start)) AS first)"
    )
    leaves = suffixes.join(candidates.lookup(), "prefix", "left_semi")
    return store(
        leaves.groupBy("prefix").agg(skew_info.alias("crowd")).where("crowd.parts > 1")
    )


def _get_frequent_window_boundaries(
    suffixes: DataFrame, frequent_windows: MaterializedFrame, depth: int
) -> DataFrame:
    """Force repeat boundaries around each frequent window, since no group has all its branches."""
    for side, offset in (("before", -1), ("after", 1)):
        adjacent_window = when(col(side), _slice_words(col("at") + offset, lit(depth)))
        boundary_flags = frequent_windows.lookup().selectExpr(
            "prefix AS beside", "true AS is_edge"
        )
        flagged_suffixes = suffixes.withColumn("beside", adjacent_window).join(
            boundary_flags, "beside", "left"
        )
        can_extend = expr(f"{side} AND is_edge IS NULL AND crowd IS NULL")
        suffixes = flagged_suffixes.withColumn(side, can_extend).drop(
            "beside", "is_edge"
        )
    return suffixes


def _build_boundary_columns(
    start_doc: np.ndarray, start: np.ndarray, stop_doc: np.ndarray, stop: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "doc": np.concatenate((start_doc, stop_doc)),
        "word": np.concatenate((start, stop)),
        "opens": np.arange(len(start) + len(stop)) < len(start),
    }


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = sym.Words(texts)
    cleaned_texts, removed_spans = remove_spans(words, spans)
    return sym.struct_array(
        text=cleaned_texts.view(pa.string()),
        n_words=words.counts(),
        removed=removed_spans,
    )
