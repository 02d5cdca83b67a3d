"""Pre- and post-processing steps that scale suffix-based deduplication to a corpus of any size.

A *window* is a fixed number of consecutive symbols (bytes or words), and a *span* is a range of
symbols in a document. ``find_shared_passages`` filters out text that cannot contain a duplicate
window. ``remove_spans`` removes the detected duplicates from the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from ticketloom.kernels.batches import run_starts
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import Corpus, choose_group_count, store

Unit = type[sym.Bytes] | type[sym.Words]

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"

_ANCHOR_DTYPE = np.dtype(
    [("key", "u8"), ("doc", "i8"), ("start", "i4"), ("stop", "i4"), ("known", "?")]
)
_ANCHORS_PER_BUCKET = 2**19


class Windows:
    """Sliding windows over a chunk of ``(doc, start, text)`` passages, indexed by start position."""

    def __init__(self, passages: pa.RecordBatch, unit: Unit, length: int):
        self.symbols = unit(passages["text"])
        self.length = length
        self.valid = sym.within_text_mask(self.symbols.bounds, length)
        self._doc = passages["doc"].to_numpy()
        self._start = passages["start"].to_numpy()

    @classmethod
    def of(cls, batch: pa.RecordBatch, unit: Unit, length: int) -> Iterator[Windows]:
        """Yield the windows for each chunk of a batch, with each chunk sorted in corpus order."""
        for chunk_slice in sym.chunks(batch["text"]):
            sorted_chunk = batch[chunk_slice].sort_by(
                [("doc", "ascending"), ("start", "ascending")]
            )
            yield cls(sorted_chunk, unit, length)

    def prefixes(self, length: int) -> np.ndarray:
        """Return the hash of the first ``length`` symbols of each window."""
        return self.symbols.grams(length)[: len(self.valid)]

    def anchors(self, length: int) -> np.ndarray:
        """Return each window's minimum ``length``-gram hash, which adjacent windows often share."""
        return sym.rolling_reduce(
            self.symbols.grams(length), self.length - length + 1, np.minimum
        )

    def places(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document and the start offset within it for each given window."""
        row = np.searchsorted(self.symbols.bounds, window_indices, "right") - 1
        start = self._start[row] + window_indices - self.symbols.bounds[row]
        return self._doc[row], start.astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Materialized ``(doc, start, text)`` rows and their total count of ``length``-symbol windows."""

    frame: DataFrame
    unit: Unit
    length: int
    windows: int

    def scan(self, func: Callable[[Windows], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to the windows of each chunk and return the resulting rows."""
        unit, length = self.unit, self.length

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(func, Windows.of(batch, unit, length))

        return self.frame.mapInArrow(map_batches, schema)


def find_runs(mask: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run where ``mask`` is true and no key changes."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    for key in keys:
        continues_run[1:-1] &= key[:-1] == key[1:]
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, (np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts).astype(
        np.int32
    )


def assign_groups(keys: np.ndarray, num_groups: int) -> np.ndarray:
    """Hash-partition the keys and return the group id of each."""
    return (sym.mix(keys) % np.uint64(num_groups)).astype(np.int64)


def pack(group: np.ndarray, records: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
    """Pack fixed-width records into one row per group, which makes them far cheaper to shuffle.

    Returns the ``group`` and ``records`` columns, the records' sort order and each row's bounds.
    """
    order = np.argsort(
        group.astype(np.min_scalar_type(group.max(initial=0))), kind="stable"
    )
    bounds = np.append(run_starts(group[order]), len(order))
    packed = sym.binary_array(
        records.take(order).view(np.uint8), bounds * records.itemsize
    )
    return {"group": group[order[bounds[:-1]]], "records": packed}, order, bounds


def find_shared_passages(
    corpus: Corpus,
    segments: DataFrame,
    unit: Unit,
    length: int,
    *,
    across_documents: bool,
) -> Passages:
    """Return candidate passages that together contain every duplicate window.

    Identical windows have the same anchor, and one anchor covers many consecutive windows
    (winnowing; Schleimer, Wilkerson and Aiken 2003). Only anchors need to be shuffled, because a
    unique anchor implies that its windows are unique. Hash collisions only add false positives.

    Args:
        segments: Passages that contain each window of the corpus exactly once.
        across_documents: Whether to count only duplicates in a different document.
    """
    anchor_length = (length + 1) // 2
    total_bytes = corpus.rows.agg(F.sum(octet_length("text"))).collect()[0][0] or 0
    # Two in every (length - anchor_length + 2) windows start a run, and a word takes at least two bytes.
    estimated_anchors = (
        total_bytes * (2 if unit is sym.Bytes else 1) // (length - anchor_length + 2)
    )
    num_buckets = choose_group_count(segments, estimated_anchors, _ANCHORS_PER_BUCKET)

    def pack_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in sym.chunks(batch["text"], 2**23):
                chunks = Windows.of(batch[chunk_slice], unit, length)
                anchors = np.concatenate(
                    [_extract_anchors(windows, anchor_length) for windows in chunks]
                )
                is_duplicate, first_indices = _find_duplicate_anchors(
                    anchors, across_documents
                )
                anchors["known"] = (
                    is_duplicate
                    if across_documents
                    else is_duplicate | anchors["known"]
                )
                # Salt all but the first occurrence of a known duplicate so hot keys don't skew a bucket.
                needs_salt = anchors["known"].copy()
                needs_salt[first_indices] = False
                salted_keys = sym.salt_hashes(
                    anchors["doc"].view(np.uint64), anchors["start"] >> 12
                )
                bucket_ids = assign_groups(
                    np.where(needs_salt, salted_keys, anchors["key"]), num_buckets
                )
                yield pa.record_batch(pack(bucket_ids, anchors)[0])

    def find_candidate_spans(packed_anchors: pa.Table) -> pa.Table:
        anchors = sym.Bytes(packed_anchors["records"]).data.view(_ANCHOR_DTYPE)
        duplicates = anchors[
            anchors["known"] | _find_duplicate_anchors(anchors, across_documents)[0]
        ]
        docs, row = np.unique(duplicates["doc"], return_inverse=True)
        row, start, stop = _merge_spans(row, duplicates["start"], duplicates["stop"])
        return pa.table({"doc": docs[row], "start": start, "stop": stop})

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in sym.chunks(batch["text"])
            ):
                symbols, (row, start, stop) = unit(chunk["text"]), _merged(
                    chunk["spans"]
                )
                base = symbols.bounds[row]
                text = sym.substrings(
                    symbols.data, *symbols.byte_ranges(base + start, base + stop)
                )
                columns = {"doc": chunk["doc"].take(row), "start": start, "text": text}
                yield pa.record_batch(
                    columns | {"windows": stop - start - (length - 1)}
                )

    # An anchor's bucket depends on its batch, so a retried task must see the same batches.
    spans = (
        segments.sortWithinPartitions("doc", "start")
        .mapInArrow(pack_anchors, "group long, records binary")
        .groupBy("group")
        .applyInArrow(find_candidate_spans, "doc long, start int, stop int")
    )
    spans_by_doc = store(collect_spans(spans, "spans")).frame
    docs_with_spans = corpus.select("text").join(spans_by_doc, "doc")
    passages = docs_with_spans.mapInArrow(
        extract_passages, "doc long, start int, text binary, windows int"
    )
    stored = store(passages, windows=F.sum("windows"))
    return Passages(
        stored.frame.drop("windows"), unit, length, stored.metrics["windows"] or 0
    )


def collect_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Aggregate ``(doc, start, stop)`` rows into one array of distinct spans per document."""
    # Pack the length rather than the stop, or spans of equal length would collide on a few hash codes.
    packed = expr("collect_set(shiftleft(bigint(start), 32) + stop - start)")
    start_sql = "shiftright(span, 32)"
    unpack_sql = f"transform({output_col}, span -> struct({start_sql}, {start_sql} + (span & {2**32 - 1})))"
    spans_by_doc = spans.groupBy("doc").agg(packed.alias(output_col))
    return spans_by_doc.withColumn(output_col, expr(unpack_sql).cast(SPANS_SCHEMA))


def remove_spans(
    symbols: sym.Bytes | sym.Words, spans: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Remove the spans from each text and return the remaining bytes and the merged, sorted spans."""
    row, start, stop = _merged(spans)
    byte_start, byte_stop = symbols.byte_ranges(
        symbols.bounds[row] + start, symbols.bounds[row] + stop
    )
    boundaries = np.concatenate(
        ([0], np.column_stack((byte_start, byte_stop)).ravel(), [len(symbols.data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_bounds = np.searchsorted(row, np.arange(len(spans) + 1))
    text_bounds = (
        symbols.text_bounds - sym.counts_to_bounds(byte_stop - byte_start)[span_bounds]
    )
    merged = sym.list_array(sym.struct_array(start=start, stop=stop), span_bounds)
    return sym.binary_array(symbols.data[keep_mask], text_bounds), merged


def _extract_anchors(windows: Windows, anchor: int) -> np.ndarray:
    """Return one record per run of windows sharing an anchor, with ``known`` set if it recurs in the run."""
    ngram_hashes = windows.symbols.grams(anchor)
    keys = sym.rolling_reduce(ngram_hashes, windows.length - anchor + 1, np.minimum)
    starts, run_lengths = find_runs(windows.valid, keys)
    records = np.zeros(len(starts), _ANCHOR_DTYPE)
    records["key"], (records["doc"], records["start"]) = keys[starts], windows.places(
        starts
    )
    records["stop"] = records["start"] + run_lengths + (windows.length - 1)
    anchor_starts = np.flatnonzero(ngram_hashes[: len(keys)] == keys)
    records["known"] = np.searchsorted(
        anchor_starts, starts + run_lengths - 1
    ) > np.searchsorted(anchor_starts, starts)
    return records


def _find_duplicate_anchors(
    anchors: np.ndarray, across_documents: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of anchors with a duplicate key, and the index of each key's first anchor."""
    codes, first_indices = sym.factorize(np.ascontiguousarray(anchors["key"]))
    source_ids = anchors["doc"] if across_documents else np.arange(len(anchors))
    is_duplicate = np.zeros(len(first_indices), bool)
    is_duplicate[codes[source_ids != source_ids[first_indices][codes]]] = True
    return is_duplicate[codes], first_indices


def _merged(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return _merge_spans(row, *(field.to_numpy() for field in spans.flatten().flatten()))


def _merge_spans(
    row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row."""
    starts = np.sort(row << 32 | start)
    stops = np.sort(row << 32 | stop)
    has_gap = np.ones(len(row) + 1, bool)
    has_gap[1:-1] = starts[1:] > stops[:-1]
    starts = starts[has_gap[:-1]]
    stops = stops[has_gap[1:]]
    return starts >> 32, starts.astype(np.int32), stops.astype(np.int32)
