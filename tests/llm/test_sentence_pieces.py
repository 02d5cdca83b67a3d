"""Tests that encoding via the table of distinct chunks matches encoding each full text."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    collect_by_id,
    documents,
    make_overlapping_texts,
    sentencepiece_model_path,
    prose,
    read_texts_by_id,
)
from tests.support import assert_same_rows, collect_rows
from ticketloom.errors import InvalidInput
from ticketloom.llm import queries
from ticketloom.llm.sentence_pieces import (
    WORD_BOUNDARY_MARKER,
    SentencePieceModel,
    build_chunk_table,
    decode_ids,
    encode,
)
from ticketloom.llm.symbols import from_varints, to_varints

EDGE_CASE_TEXTS = [
    " ",
    "  a",
    "a  ",
    " " * 45 + "b",
    f"a{WORD_BOUNDARY_MARKER}b {WORD_BOUNDARY_MARKER} c",
    "<s><unk>",
    "🦜\0\r\nﬁ",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(sentencepiece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=sentencepiece_model_path())


def altered(output_dir, extra_fields):
    """Write a copy of the model with extra serialised fields appended and return its path."""
    path = output_dir / "altered.model"
    path.write_bytes(Path(sentencepiece_model_path()).read_bytes() + extra_fields)
    return path


@settings(deadline=None)
@given(
    texts=st.lists(st.text(f" {WORD_BOUNDARY_MARKER}\nthe€語") | st.text(), max_size=5)
)
def test_concatenated_chunk_ids_match_full_text_encoding(model, library, texts):
    chunks, offsets = model.chunks(pa.array(texts, pa.string()))
    chunk_token_ids = model.segment(chunks).to_pylist()
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert sum(chunk_token_ids[start:stop], []) == library.encode(text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**31 - 1)), st.integers(0, 9))
def test_varints_round_trip(values, split_index):
    offsets = [0, min(split_index, len(values)), len(values)]
    decoded = from_varints(to_varints(np.array(values, np.int32), np.array(offsets)))
    assert [array.tolist() for array in decoded] == [values, offsets]


# Smaller broadcast limits send some or all chunks through a shuffle join.
@pytest.mark.parametrize("common_bytes", [2**24, 600, 0])
def test_encode_and_decode_match_sentencepiece(
    spark, limits, model, library, common_bytes
):
    rng = random.Random(1)
    texts = [
        *make_overlapping_texts(rng, 40),
        *EDGE_CASE_TEXTS,
        prose(rng, 60_000),
        "x" * 50_000,
    ]
    with limits(broadcast_bytes=common_bytes):
        encoded_df = encode(documents(spark, texts), model, common_bytes)
    actual = collect_by_id(
        encoded_df.withColumn("back", decode_ids("ids", model)),
        "ids",
        "n_tokens",
        "back",
    )
    expected = enumerate(library.encode(text or "") for text in texts)
    assert actual == {
        doc_id: (ids, len(ids), library.decode(ids) or "") for doc_id, ids in expected
    }
    assert all(
        actual[doc_id][2] == (text or "").replace(WORD_BOUNDARY_MARKER, " ")
        for doc_id, text in enumerate(texts)
    )


def test_chunk_table_deduplicates_and_counts_chunks(spark, model):
    rows = build_chunk_table(
        documents(spark, ["to be  to", "be to", None]), model
    ).collect()
    chunk_counts = [
        (row.chunk.decode().replace(WORD_BOUNDARY_MARKER, "_"), row.uses)
        for row in rows
    ]
    assert sorted(chunk_counts) == [("__to", 1), ("_be", 2), ("_to", 2)]


def test_encode_applies_model_normaliser(spark, tmp_path):
    # Configure the normaliser to omit the leading marker and collapse repeated spaces.
    path = altered(tmp_path, b"\x1a\x04\x18\x00\x20\x01")
    actual = collect_by_id(
        encode(documents(spark, EDGE_CASE_TEXTS), SentencePieceModel.load(path)), "ids"
    )
    assert actual == dict(
        enumerate(SentencePieceProcessor(model_file=str(path)).encode(EDGE_CASE_TEXTS))
    )


def test_rejects_model_with_pieces_spanning_whitespace(tmp_path):
    # Add a vocabulary piece that spans two words.
    with pytest.raises(InvalidInput, match="cross"):
        SentencePieceModel.load(
            altered(
                tmp_path, b"\x0a\x07\x0a\x05" + f"a{WORD_BOUNDARY_MARKER}b".encode()
            )
        )


def test_piece_encodings_query_matches_sentencepiece(spark, data_dir, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, text in read_texts_by_id(data_dir).items()
        for ids in [library.encode(text)]
    ]
    assert_same_rows(collect_rows(queries.piece_encodings(spark, data_dir)), expected)
