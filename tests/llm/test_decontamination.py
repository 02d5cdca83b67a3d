"""Tests for the positional phrase index and benchmark decontamination."""

import hashlib
import random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    run_duckdb_query,
    read_table_rows,
    read_texts_by_id,
)
from tests.support import assert_same_rows, collect_rows
from ticketloom.llm import queries, sql
from ticketloom.llm.corpus import Corpus
from ticketloom.llm.decontamination import decontaminate, with_contamination
from ticketloom.llm.phrase_index import PhraseIndex, extract_windows

BENCHMARK_SCHEMA = "item_id string, text string"


@pytest.mark.parametrize(
    "window, slop, block_bytes", [(4, 0, 2**22), (3, 2, 2**22), (13, 1, 200)]
)
def test_persisted_index_search_matches_brute_force(
    spark, tmp_path, window, slop, block_bytes
):
    rng = random.Random(window)
    texts = [prose(rng, rng.randrange(60), 4) for _ in range(40)] + [
        None,
        "",
        "W1, É-w2; é",
        "w1",
    ]
    items = [(str(n), prose(rng, n, 4)) for n in (0, 1, 2, 5, 9)]
    items += [
        ("copy", texts[3]),
        ("accent", "w1 É w2"),
        ("absent", "w1 zzz"),
        (None, "é"),
        ("x", None),
    ]
    built_index = PhraseIndex.build(
        Corpus.of(documents(spark, texts)), shard_bytes=2000
    )
    built_index.postings.write.parquet(str(tmp_path / "index"))
    index = PhraseIndex(spark.read.parquet(str(tmp_path / "index")))
    actual = collect_rows(
        index.search(
            spark.createDataFrame(items * 2, BENCHMARK_SCHEMA),
            window,
            slop,
            block_bytes,
        )
    )
    assert_same_rows(
        actual, brute_force.phrase_matches(dict(enumerate(texts)), items, window, slop)
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    rng = random.Random(1)
    item = " ".join(f"q{n}" for n in range(15))
    quote = " ".join(item.upper().split()[1:14])
    texts = [
        f"{quote} {prose(rng, 247)}",
        f"{quote} {prose(rng, 248)}",
        quote[3:],
        item,
        "Short one",
        None,
    ]
    items = spark.createDataFrame(
        [("10", item), ("9", quote), (None, "short one"), ("7", "")], BENCHMARK_SCHEMA
    )
    docs = documents(spark, texts)
    assert collect_by_id(
        with_contamination(docs, items), "n_words", "n_hit", "items", "contaminated"
    ) == {
        0: (260, 13, ["10", "9"], True),
        1: (261, 13, ["10", "9"], False),
        2: (12, 0, [], False),
        3: (15, 15, ["10", "9"], True),
        4: (2, 2, [], True),
        5: (0, 0, [], False),
    }
    assert collect_by_id(decontaminate(docs, items), "text") == {
        n: texts[n] for n in (1, 2, 5)
    }


def test_shared_preamble_matches_once_per_document_and_window(spark):
    rng = random.Random(2)
    preamble = " ".join(f"p{n}" for n in range(20))
    docs = documents(spark, [f"{preamble} {prose(rng, 30)}" for _ in range(200)])
    items = spark.createDataFrame(
        [(str(n), f"{preamble} q{n}") for n in range(100)], BENCHMARK_SCHEMA
    )
    assert (
        PhraseIndex.build(Corpus.of(docs)).find(extract_windows(items, 13)).count()
        == 200 * 8
    )
    actual = collect_by_id(with_contamination(docs, items), "n_hit", "items")
    assert actual == dict.fromkeys(range(200), (20, sorted(map(str, range(100)))))


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        decontaminate(
            documents(spark, ["a b"]), spark.createDataFrame([], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_contamination_report_matches_duckdb_and_brute_force(spark, data_dir):
    actual = collect_rows(queries.benchmark_contamination(spark, data_dir))
    assert_same_rows(actual, run_duckdb_query(sql.BENCHMARK_CONTAMINATION, data_dir))
    assert any(row[-1] for row in actual)
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    reference = brute_force.contamination(read_texts_by_id(data_dir), items)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
        )
        for doc_id, (n_words, n_hit, item_ids) in reference.items()
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
