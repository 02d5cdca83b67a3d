"""Tests for substring deduplication with suffix arrays (bytes) and suffix trees (words)."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    make_overlapping_texts,
    prose,
    run_duckdb_query,
    read_texts_by_id,
)
from tests.support import assert_same_rows, collect_rows
from ticketloom.errors import InvalidInput
from ticketloom.llm import queries, sql, suffix_trees
from ticketloom.llm.corpus import Corpus
from ticketloom.llm.repeats import Passages
from ticketloom.llm.suffix_arrays import (
    longest_previous_factors,
    previous_factors,
    remove_repeated_bytes,
    partition_passages,
    build_suffix_array,
)
from ticketloom.llm.suffix_trees import (
    build_deduplicated_pieces,
    partition_suffixes,
    remove_repeated_words,
)
from ticketloom.llm.symbols import Bytes, Words


@given(st.lists(st.sampled_from([1, 2, 255]), min_size=1, max_size=60).map(bytes))
def test_longest_previous_factors_match_brute_force(text):
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), np.arange(len(text)), len(text)
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    for start, length, source in zip(
        suffix_array, *longest_previous_factors(suffix_array, lcp, 1)
    ):
        match_lengths = [
            len(os.path.commonprefix([text[start:], text[i:]])) for i in range(start)
        ]
        assert length == max(match_lengths, default=0)
        assert not length or match_lengths[source] == length


# Tiny group sizes create hot keys, forcing splits down to individual frequent strings.
@pytest.mark.parametrize(
    "length, keep_first, group",
    [(200, False, 2**16), (24, True, 2**16), (24, True, 12), (9, False, 12)],
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, keep_first, group):
    texts = make_overlapping_texts(random.Random(length), 50)
    docs_df = documents(spark, texts)
    result_df = remove_repeated_bytes(
        docs_df, length, keep_first=keep_first, group_suffixes=group
    )
    expected = brute_force.repeated_bytes(dict(enumerate(texts)), length, keep_first)
    assert collect_by_id(result_df, "removed", "kept") == expected


def make_near_duplicates(count):
    """Generate copies of a synthetic text of about 1 KB, each with one word replaced."""
    rng = random.Random(5)
    words = prose(rng, 170).split()
    positions = (rng.randrange(len(words)) for _ in range(count))
    return [
        " ".join([*words[:pos], prose(rng, 1), *words[pos + 1 :]]) for pos in positions
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_remove_repeated_bytes_handles_many_near_duplicates(spark, keep_first):
    texts = make_near_duplicates(300)
    docs_df = documents(spark, texts)
    result_df = remove_repeated_bytes(
        docs_df, keep_first=keep_first, group_suffixes=300
    )
    expected = brute_force.repeated_bytes(dict(enumerate(texts)), 200, keep_first)
    assert collect_by_id(result_df, "removed", "kept") == expected


def test_cost_per_document_does_not_grow_with_near_duplicate_count(spark):
    def measure_cost_per_document(count):
        docs_df = documents(spark, make_near_duplicates(count))
        texts_df = docs_df.selectExpr(
            "doc_id AS doc", "0 AS start", "binary(text) AS text"
        )
        pieces_df = partition_passages(Passages(texts_df, Bytes, 200, 0), 2**17)[0]
        sizes_df = pieces_df.selectExpr(
            "key", "length(text) AS bytes", "length(text) - 199 AS suffixes"
        )
        _, byte_counts, suffix_counts = zip(
            *sizes_df.groupBy("key").sum("bytes", "suffixes").collect()
        )
        assert max(suffix_counts) <= 2**17
        return (
            np.array(
                [sum(byte_counts), previous_factors(Corpus.of(docs_df), 200).count()]
            )
            / count
        )

    assert (
        measure_cost_per_document(4000) < 1.25 * measure_cost_per_document(1000)
    ).all()


@pytest.mark.parametrize("group", [2**16, 12])
def test_every_factor_matches_an_earlier_source(spark, group):
    texts = make_overlapping_texts(random.Random(1), 50)
    factors = previous_factors(Corpus.of(documents(spark, texts)), 30, group).collect()
    assert factors
    for doc_id, start, length, source_doc_id, source_start in factors:
        assert length >= 30 and (source_doc_id, source_start) < (doc_id, start)
        duplicate = texts[doc_id].encode()[start:]
        source = texts[source_doc_id].encode()[source_start:]
        assert len(duplicate) >= length and duplicate[:length] == source[:length]


def test_finds_repeats_across_segment_boundaries(spark):
    long_text = prose(random.Random(2), 70_000)
    excerpt = long_text[2**17 - 150 : 2**17 + 150]
    docs_df = documents(
        spark,
        [
            long_text,
            f"é{excerpt}é",
            long_text[:-1] + "!",
            "è" + "é" * 120,
            "é" * 120 + "è",
        ],
    )
    actual = collect_by_id(remove_repeated_bytes(docs_df), "text")
    assert actual == {
        0: long_text,
        1: "éé",
        2: "!",
        3: "èé",
        4: "\N{REPLACEMENT CHARACTER}",
    }


def test_long_run_of_identical_bytes_collapses_to_one(spark):
    assert collect_by_id(
        remove_repeated_bytes(documents(spark, ["a" * 300_000])), "text"
    ) == {0: "a"}


@pytest.mark.parametrize("length, group", [(13, 2**16), (13, 10), (4, 2**16), (2, 10)])
def test_remove_repeated_words_matches_brute_force(spark, length, group):
    texts = make_overlapping_texts(random.Random(length), 80)
    result = remove_repeated_words(
        documents(spark, texts), length, group_suffixes=group
    )
    result = collect_by_id(result, "removed", "text")
    actual = {
        doc_id: (spans, brute_force.split_on_whitespace(text))
        for doc_id, (spans, text) in result.items()
    }
    assert actual == brute_force.repeated_words(dict(enumerate(texts)), length)


def make_word_passages(spark, texts, length):
    df = documents(spark, texts).selectExpr(
        "doc_id AS doc", "0 AS start", "binary(text) AS text"
    )
    return Passages(
        df, Words, length, sum(len(text.split()) - length + 1 for text in texts)
    )


def test_long_texts_are_deduplicated_and_split_into_bounded_pieces(spark):
    long_text = prose(random.Random(6), 3000) + " again" * 2000
    passages = make_word_passages(
        spark, [long_text, long_text.replace(" ", " \n"), long_text], 13
    )
    pieces = build_deduplicated_pieces(passages, 2**16).collect()
    assert all((piece.text is None) == (piece.doc > 0) for piece in pieces)
    assert sum(piece.stop - piece.start - 12 for piece in pieces) == passages.windows
    assert max(piece.stop - piece.start for piece in pieces) <= 140


def test_frequent_window_is_split_across_groups_with_first_leaf_replicated(
    spark, limits
):
    passages = make_word_passages(spark, [f"b{n} so on a{n}" for n in range(600)], 2)
    with limits(broadcast_bytes=0):
        leaves = partition_suffixes(passages, 30).collect()
    frequent_leaves = [leaf for leaf in leaves if leaf.path == b"so on"]
    assert {leaf.doc for leaf in frequent_leaves} == set(range(600))
    assert {leaf.group for leaf in frequent_leaves} == {
        leaf.group for leaf in frequent_leaves if leaf.doc == 0
    }
    assert np.bincount([leaf.group for leaf in leaves]).max() < 200


def test_top_tree_levels_are_counted_in_one_scan_without_join(
    spark, monkeypatch, plan_of
):
    passages = make_word_passages(
        spark, [f"of the a{n} b{n} c{n}" for n in range(900)], 4
    )
    stored_dfs = []
    original_store = suffix_trees.store

    def store_spy(frame, **metrics):
        stored_dfs.append(frame)
        return original_store(frame, **metrics)

    monkeypatch.setattr(suffix_trees, "store", store_spy)
    leaves = partition_suffixes(passages, 600).collect()
    assert ["Join" in plan_of(df) for df in stored_dfs] == [False, False]
    assert sorted(collect_rows(stored_dfs[0])) == [(1, "of"), (1, "the"), (2, "of the")]
    assert sorted(collect_rows(stored_dfs[1])) == [("of", 4), ("the", 2)]
    assert (
        len(leaves)
        == len({(leaf.doc, leaf.start) for leaf in leaves})
        == passages.windows
    )
    assert np.bincount([leaf.group for leaf in leaves]).max() < 600


def test_preserves_first_document_and_whitespace_around_repeats(spark):
    docs_df = documents(spark, ["a b c a b c", "x\ta  b\nc\ny", "A b c"])
    assert collect_by_id(remove_repeated_words(docs_df, 3), "text") == {
        0: "a b c a b c",
        1: "x\t\ny",
        2: "A b c",
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_rejects_repeat_length_of_one(spark, remove):
    with pytest.raises(InvalidInput):
        remove(documents(spark, ["a"]), 1)


def test_repeated_bytes_query_matches_brute_force(spark, data_dir):
    texts = read_texts_by_id(data_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (spans, retained) in brute_force.repeated_bytes(
            texts, 200, False
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert_same_rows(collect_rows(queries.repeated_bytes(spark, data_dir)), expected)


def test_repeated_words_query_matches_duckdb(spark, data_dir):
    actual = collect_rows(queries.repeated_words(spark, data_dir))
    assert_same_rows(actual, run_duckdb_query(sql.REPEATED_WORDS, data_dir))
    assert any(row[2] for row in actual)
