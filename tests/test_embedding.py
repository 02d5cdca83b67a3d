"""Tests for the encoders and the embedding operator."""

import re
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.brute_force.values import words
from tests.support import collect_rows, read_csv_output
from ticketloom.encoders import (
    Encoder,
    hashed_words,
    sentence_transformer_encoder,
    tokenize_texts,
)
from ticketloom.errors import InvalidInput
from ticketloom.operators.embedding import embed
from ticketloom.plans.embed import refresh_vectors, run_embed, run_embed_sheets
from ticketloom.sinks.editions import Table
from ticketloom.sources.tables import read_table


def summaries(spark, *texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "source_row bigint, summary string"
    )


def test_skips_blank_summaries_and_omits_missing_key_column(spark, tmp_path):
    result = run_embed(
        summaries(spark, " a ", None, "  ", "b"), tmp_path, hashed_words(8)
    )
    assert result.counts == {"vectors": 2, "dimension": 8}
    metadata = read_csv_output(spark, tmp_path / "metadata_csv")
    assert metadata == ("Source row,Summary", [("0", "a"), ("3", "b")])


def test_embed_deduplicates_texts_and_respects_batch_size(spark):
    def encode_randomly(texts):
        assert len(texts) <= 3
        return np.random.default_rng().normal(size=(len(texts), 4))

    summaries_df = summaries(spark, *(f"text {i % 40}" for i in range(400)))
    rows = embed(
        summaries_df, Encoder("UNSTEADY", 4, lambda: encode_randomly), batch_size=3
    ).collect()
    assert len(rows) == 400 and len({tuple(row.embedding) for row in rows}) == 40


@pytest.mark.parametrize("vector", [[0, 0], [1, float("nan")], [1, 2, 3]])
def test_invalid_encoder_output_fails_job(spark, vector):
    broken_encoder = Encoder("BROKEN", 2, lambda: lambda texts: [vector] * len(texts))
    with pytest.raises(PythonException, match="BROKEN gave"):
        embed(summaries(spark, "a"), broken_encoder).collect()


@pytest.mark.parametrize("text", ["Key\nK-1", "Summary\n \n"])
def test_sheet_without_summaries_fails_job_with_stop_on_faults(spark, tmp_path, text):
    files_df = spark.createDataFrame([(1, text)], "file_id bigint, file_text string")
    with pytest.raises(InvalidInput, match="no summary"):
        run_embed_sheets(files_df, tmp_path, hashed_words(), stop_on_faults=True)


def test_run_without_valid_input_fails_and_preserves_existing_vectors(spark, tmp_path):
    def make_sheet_df(text):
        return spark.createDataFrame(
            [(1, "a.csv", text)], ["file_id", "file_name", "file_text"]
        )

    run_embed_sheets(make_sheet_df("Key,Summary\nK-1,door"), tmp_path, hashed_words())
    with pytest.raises(InvalidInput, match="a.csv has no summary column"):
        run_embed_sheets(make_sheet_df("Key,Title\nK-1,door"), tmp_path, hashed_words())
    with pytest.raises(InvalidInput, match="none of the issues has a summary"):
        run_embed(summaries(spark, " ", None), tmp_path, hashed_words())
    assert Table(spark, tmp_path / "issue_vectors").read().count() == 1
    assert read_csv_output(spark, tmp_path / "metadata_csv")[1] == [
        ("0", "K-1", "door")
    ]


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    def make_issues_df(*texts):
        return summaries(spark, *texts).selectExpr(
            "*", "'K' AS issue_key", "'A' AS program"
        )

    run_embed(make_issues_df("a", "b", "c"), tmp_path, hashed_words())
    Table(spark, tmp_path / "issue_rows").replace(
        make_issues_df("a", "edited", " ", "new")
    )
    refreshed_df = refresh_vectors(spark, tmp_path, tmp_path)
    written_df = spark.read.parquet(
        Table(spark, tmp_path / "issue_vectors").current().path
    )
    assert sorted(row.source_row for row in written_df.collect()) == [1, 2, 3]
    stored_df = read_table(spark, tmp_path, "issue_vectors")
    assert sorted(collect_rows(stored_df)) == sorted(
        collect_rows(refreshed_df.select(*stored_df.columns))
    )
    assert sorted(row.summary for row in stored_df.collect()) == ["a", "edited", "new"]


def test_hashing_encoder_tokenization_matches_reference():
    texts = ["किला", "काली", "ดี", "ดู", "Cửa_sổ kêu ½ İ", "ΟΔΟΣ 🚗x", ""]
    assert tokenize_texts(texts) == list(map(words, texts))


def test_hashing_encoder_uses_bag_of_words_without_truncation():
    long_text = "word " * 5000
    vectors = hashed_words().load()(
        ["Door, rattles!", "rattles door", "?!", long_text, f"{long_text}end"]
    )
    assert (vectors[0] == vectors[1]).all() and vectors[2].any()
    assert (vectors[3] != vectors[4]).any()


def test_sentence_transformer_loads_lazily_without_fallback(monkeypatch):
    encoder = sentence_transformer_encoder()
    assert (encoder.name, encoder.dimension) == ("BGE-M3", 1024)
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="needs sentence-transformers"):
        encoder.load()

    def make_fake_model(name):
        def tokenize(texts, add_special_tokens, return_offsets_mapping):
            return {
                "offset_mapping": [
                    [m.span() for m in re.finditer(r"\w+", t)] for t in texts
                ]
            }

        def encode(texts, batch_size, normalize_embeddings):
            assert name == "BAAI/bge-m3" and batch_size == 2 and normalize_embeddings
            assert all(len(text.split()) <= 6 for text in texts)
            return np.array(
                [["a" in text, "b" in text] for text in texts], dtype=np.float32
            )

        return SimpleNamespace(encode=encode, tokenizer=tokenize, max_seq_length=10)

    fake_module = SimpleNamespace(SentenceTransformer=make_fake_model)
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_module)
    assert encoder.load()(["aa " * 12 + "b b", "b" * 50]).tolist() == [[12, 2], [0, 1]]
