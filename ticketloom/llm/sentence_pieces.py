"""Encode texts as SentencePiece ids using a lookup table of distinct chunks, and decode them.

SentencePiece represents whitespace as a marker. If no piece has a marker after another character,
no piece can span two *chunks*, where a chunk is a run of markers plus the following word. A text's
ids are then the concatenation of its chunks' ids, so each distinct chunk is tokenized only once.

The ids are joined back in two parts. The most frequent chunks, up to a size limit, are broadcast.
The rest, which no longer include hot keys, go through a shuffle join and are reassembled into their
documents by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    lit,
    log2,
    posexplode_outer,
)
from sentencepiece import SentencePieceProcessor

from ticketloom.errors import InvalidInput, require_columns
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import (
    Corpus,
    delete_step,
    store,
    text_udf,
    with_struct_fields,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# A serialized normalizer spec with no character map, no leading marker and no whitespace collapsing.
# Appending it to a model overrides the model's own spec, so normalized text passes through unchanged.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Bytes of text to split per batch. Larger batches have a lower proportion of distinct chunks.
_TEXT_BYTES = 2**22


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece model whose pieces never cross chunk boundaries.

    Attributes:
        whole: The unmodified model, used to normalize and decode.
        verbatim: The same model with normalization disabled, used to tokenize chunks.
    """

    whole: SentencePieceProcessor
    verbatim: SentencePieceProcessor

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceModel:
        """Load a model file on the driver. The model is serialized to executors with their tasks.

        Raises:
            InvalidInput: If a piece, or a run of unknown characters, could span two chunks.
        """
        proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if WORD_BOUNDARY_MARKER not in pieces or any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", p)
            for p in pieces
        ):
            raise InvalidInput(f"the pieces of {path} can cross white space")
        return cls(
            processor,
            SentencePieceProcessor(model_proto=proto + _IDENTITY_NORMALIZER_SPEC),
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split the texts, returning a flat array of chunks and each text's bounds in it."""
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        normalized = sym.Bytes(
            pa.array([self.whole.normalize(text) for text in raw_texts], pa.binary())
        )
        marker = WORD_BOUNDARY_MARKER.encode()
        matches = np.flatnonzero(normalized.data == marker[0])
        matches = matches[
            (normalized.data[matches + 1] == marker[1])
            & (normalized.data[matches + 2] == marker[2])
        ]
        is_boundary = np.zeros(len(normalized.data) + 1, bool)
        is_boundary[
            matches[np.diff(matches, prepend=-2 * len(marker)) > len(marker)]
        ] = True
        is_boundary[normalized.bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        return sym.binary_array(normalized.data, chunk_bounds), np.searchsorted(
            chunk_bounds, normalized.bounds
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk."""
        ids = self.verbatim.encode(chunks.to_pylist(), num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))


def build_chunk_table(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return each distinct ``chunk`` as bytes, with its frequency (``uses``) and token ``ids``."""
    require_columns(docs, "documents", "text")

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in sym.chunks(batch["text"], _TEXT_BYTES):
                counts = model.chunks(batch["text"][batch_slice])[0].value_counts()
                yield pa.record_batch(counts.flatten(), ["chunk", "uses"])

    partial_counts = docs.select("text").mapInArrow(
        count_chunks, "chunk binary, uses long"
    )
    chunk_counts = partial_counts.groupBy("chunk").agg(F.sum("uses").alias("uses"))
    return chunk_counts.withColumn(
        "ids", text_udf(model.segment, "array<int>")("chunk")
    )


def encode(
    docs: DataFrame, model: SentencePieceModel, max_broadcast_bytes: int = 2**24
) -> DataFrame:
    """Encode each full text as the model's token ids, without BOS or EOS ids.

    A null or empty text has no ids, and a chunk of any length is tokenized as one unit. Rows with a
    null or duplicate id each get a result, empty input gives empty output, and output columns
    overwrite existing columns of the same name.

    Args:
        max_broadcast_bytes: Maximum size of the broadcast part of the chunk table. Does not affect
            the result.

    Returns:
        The documents with their token ``ids`` and token count ``n_tokens``.
    """
    corpus = Corpus.of(docs)
    packed_ids = arrow_udf(_pack_ids, "binary")("ids")
    chunk_table = store(
        build_chunk_table(corpus.rows, model).withColumn("ids", packed_ids)
    )
    is_frequent = _frequent_chunks_filter(chunk_table.frame, max_broadcast_bytes)
    frequent_chunks = (
        chunk_table.frame.where(is_frequent).toArrow().sort_by([("uses", "descending")])
    )
    columns = [frequent_chunks[name].combine_chunks() for name in ("chunk", "ids")]
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(columns)

    def extract_rare_chunks(texts: pa.Array) -> pa.Array:
        chunks, bounds = model.chunks(texts)
        is_rare = _lookup_slots(chunks, broadcast_lookup.value[0]) == 0
        return sym.list_array(
            chunks.filter(is_rare), sym.counts_to_bounds(is_rare)[bounds]
        )

    def pack_slots(texts: pa.Array) -> pa.Array:
        chunks, bounds = model.chunks(texts)
        return sym.to_varints(_lookup_slots(chunks, broadcast_lookup.value[0]), bounds)

    def assemble_ids(slots: pa.Array, rare_ids: pa.Array) -> pa.Array:
        return _assemble_token_ids(
            slots,
            broadcast_lookup.value[1],
            pc.split_pattern(rare_ids, b"\0").flatten(),
        )

    rare_chunks_col = text_udf(extract_rare_chunks, "array<binary>", _TEXT_BYTES)(
        "text"
    )
    rare_chunks = corpus.select(
        posexplode_outer(rare_chunks_col).alias("position", "chunk")
    )
    rare_lookup = chunk_table.frame.where(~is_frequent).hint("merge")
    rare_matches = store(
        rare_chunks.join(rare_lookup, "chunk").select("doc", "position", "ids")
    )
    delete_step(chunk_table)
    sorted_ids_sql = (
        "sort_array(collect_list(struct(position, string(ids) AS ids))).ids"
    )
    concatenated_ids = expr(f"binary(array_join({sorted_ids_sql}, char(0))) AS ids")
    rare_ids_by_doc = store(
        rare_matches.frame.repartition("doc").groupBy("doc").agg(concatenated_ids)
    )
    delete_step(rare_matches)

    # Slots are much smaller than the text, which is then shuffled only if the caller uses it downstream.
    slots = text_udf(pack_slots, "binary", _TEXT_BYTES)("text")
    corpus_with_slots = Corpus(corpus.rows.withColumn("n_tokens", slots), corpus.key)
    encoded = text_udf(assemble_ids, "ids array<int>, n_tokens long")("n_tokens", "ids")
    return with_struct_fields(corpus_with_slots.attach(rare_ids_by_doc.frame), encoded)


def decode_ids(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string."""

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy()
        bounds = sym.counts_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = (
            model.whole.decode(flat_ids[start:stop].tolist())
            for start, stop in pairwise(bounds)
        )
        return pa.array([text or "" for text in texts], pa.string())

    return decode(ids)


def _frequent_chunks_filter(chunk_table: DataFrame, max_bytes: int) -> Column:
    """Build a predicate that selects the most frequent chunks, up to ``max_bytes`` in total."""
    # Rank chunks by frequency per byte so that one very long chunk cannot use up the size budget.
    row_bytes = expr("8L + octet_length(chunk) + octet_length(ids)")
    level = floor(8 * log2(col("uses") / row_bytes))
    histogram = (
        chunk_table.groupBy(level.alias("level"))
        .agg(F.sum(row_bytes).alias("bytes"))
        .toArrow()
    )
    histogram = histogram.sort_by([("level", "descending")])
    excluded_levels = histogram["level"].filter(
        np.cumsum(histogram["bytes"].to_numpy()) > max_bytes
    )
    return level > excluded_levels[0].as_py() if len(excluded_levels) else lit(True)


def _pack_ids(ids: pa.Array) -> pa.Array:
    """Encode id lists as varints, offset by 1 so that a zero byte can delimit lists."""
    bounds = sym.counts_to_bounds(pc.list_value_length(ids).to_numpy())
    return sym.to_varints(ids.flatten().to_numpy() + 1, bounds)


def _lookup_slots(chunks: pa.Array, frequent_chunks: pa.Array) -> np.ndarray:
    """Return each chunk's slot: its 1-based index in ``frequent_chunks``, or 0 for a rare chunk."""
    return pc.index_in(chunks, frequent_chunks).fill_null(-1).to_numpy() + 1


def _assemble_token_ids(
    packed_slots: pa.Array, frequent_ids: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Resolve each text's slots to token ids. The n-th zero slot maps to the n-th entry of ``rare_ids``."""
    slots, text_bounds = sym.from_varints(packed_slots)
    is_rare = slots == 0
    id_lists = pa.concat_arrays([frequent_ids.take(slots[~is_rare] - 1), rare_ids])
    order = (
        np.where(is_rare, np.cumsum(is_rare) + (~is_rare).sum(), np.cumsum(~is_rare))
        - 1
    )
    ordered_ids = sym.Bytes(id_lists.take(order))
    ids, bounds = sym.from_varints(
        sym.binary_array(ordered_ids.data, ordered_ids.bounds[text_bounds])
    )
    return sym.struct_array(
        ids=sym.list_array(ids - 1, bounds), n_tokens=np.diff(bounds)
    )
