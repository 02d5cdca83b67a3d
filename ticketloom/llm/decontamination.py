"""Detect documents that overlap with a benchmark, to keep test data out of the training set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

from ticketloom.llm.corpus import Corpus, self_cleaning, store
from ticketloom.llm.phrase_index import PhraseIndex, extract_windows
from ticketloom.runtime import lookup

# Count the words covered by the union of the spans. Each span is packed as start * 2**32 + length.
_SPAN_START_SQL = "shiftright(span, 32)"
_SPAN_STOP_SQL = f"{_SPAN_START_SQL} + (span & {2**32 - 1})"
_COVERED_WORDS_SQL = f"""aggregate(
    sort_array(spans),
    named_struct('words', 0L, 'reach', 0L),
    (seen, span) -> named_struct(
        'words', seen.words + greatest({_SPAN_STOP_SQL} - greatest({_SPAN_START_SQL}, seen.reach), 0),
        'reach', greatest({_SPAN_STOP_SQL}, seen.reach)),
    seen -> seen.words)"""


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with the benchmark items ``(item_id, text)``.

    A word counts as a hit if it is part of a match from ``PhraseIndex.search``, which documents
    ``window`` and ``slop``. Null or empty text has no words or hits and is never contaminated.
    Items with the same id count as one. Items with a null id produce hits but are not listed.
    Documents with null or duplicate ids each get a result, empty input produces empty output, and
    output columns overwrite existing columns of the same name.

    Returns:
        The documents with ``n_words``, ``n_hit``, ``items`` (matching item ids as sorted strings)
        and ``contaminated`` (true if there are hits covering at least ``min_percent`` of the words).
    """
    corpus = Corpus.of(docs)
    return corpus.attach(
        _compute_contamination(corpus, benchmark, window, slop, min_percent)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the documents flagged by ``with_contamination`` and return the rest unchanged."""
    corpus = Corpus.of(docs)
    contamination_df = _compute_contamination(
        corpus, benchmark, window, slop, min_percent
    )
    return corpus.without(contamination_df.where("contaminated"))


@self_cleaning
def _compute_contamination(
    corpus: Corpus, benchmark: DataFrame, window: int, slop: int, min_percent: int
) -> DataFrame:
    index = PhraseIndex.build(corpus)
    windows = extract_windows(benchmark, window)
    matches = index.find(windows, slop)
    hits_df = (
        matches.groupBy("doc")
        .agg(expr("collect_set(shiftleft(bigint(start), 32) + stop - start) AS spans"))
        .select("doc", expr(_COVERED_WORDS_SQL).alias("n_hit"))
        .join(_matched_items_per_doc(matches, windows), "doc")
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.lengths()
        .join(hits_df, "doc", "left")
        .select(
            "doc",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array()).alias("items"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _matched_items_per_doc(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the sorted ``items`` per ``doc``. Phrases with the same item set share a join key."""
    phrase_items = windows.select("phrase", "item_id").distinct()
    digest = (bit_xor(xxhash64(lit(seed), "item_id")) for seed in (1, 2))
    item_set_keys = store(
        phrase_items.groupBy("phrase").agg(struct(*digest).alias("kind"))
    )
    items_by_key = lookup(
        phrase_items.join(item_set_keys.lookup(), "phrase")
        .select("kind", "item_id")
        .distinct()
    )
    return (
        matches.join(item_set_keys.lookup(), "phrase")
        .select("doc", "kind")
        .distinct()
        .join(items_by_key, "kind")
        .groupBy("doc")
        .agg(expr("sort_array(collect_set(item_id)) AS items"))
    )
