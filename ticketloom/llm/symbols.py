"""Flat byte and word array representations of text, for vectorized processing of documents."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.kernels.batches import run_starts

# Bytes of text per chunk: small enough for the derived arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
# Per-row overhead added to the text size, which caps the row count of a chunk of very short texts.
_ROW_BYTES = 256

# A translation table maps word delimiters to a space and all other bytes to their normalized form.
SPACE = 0x20
# Split on whitespace, without normalization.
CASE_SENSITIVE_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
# Treat runs of ASCII alphanumerics and non-ASCII bytes as words, and lowercase A-Z.
LOWERCASE_ALNUM_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else SPACE for b in range(256)
).lower()

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with its integer salt into a new hash."""
    return mix(hashes + (salts.astype(np.uint64) + np.uint64(1)) * HASH_MULTIPLIER)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive range lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def unroll(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand range lengths into each element's range index and its position within that range."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) - counts_to_bounds(counts)[range_ids]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment delimited by ``bounds``."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), bounds))
    return np.diff(counts_to_bounds(values)[bounds])


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode values in order of appearance, returning the codes and each code's first index."""
    codes = pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
    return codes, run_starts(np.maximum.accumulate(codes))


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices that each total under ``limit``, excluding their last item."""
    split_points = run_starts(counts_to_bounds(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise([*split_points, len(sizes)])]


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices containing about ``chunk_bytes`` bytes of text each."""
    return split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()


def gather_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Concatenate the given ranges of an array."""
    lengths, gathered = stops - starts, [data[:0]]
    for chunk in split_by_size(lengths, 2**16):
        shift = np.repeat(
            starts[chunk] - counts_to_bounds(lengths[chunk])[:-1], lengths[chunk]
        )
        gathered.append(data[shift + np.arange(len(shift))])
    return np.concatenate(gathered)


def substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract the given byte ranges as an Arrow binary array."""
    return binary_array(
        gather_ranges(data, starts, stops), counts_to_bounds(stops - starts)
    )


def to_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment of integers as varints, seven bits per byte, least significant first.

    The high bit of each byte is the continuation bit. Only the value 0 produces a zero byte.
    """
    shifts = np.arange(
        0, max(int(values.max(initial=0)).bit_length(), 1), 7, values.dtype
    )
    shifted = values[:, None] >> shifts
    significant = shifted[(shifted > 0) | (shifts == 0)]
    data = significant.astype(np.uint8) | (significant > 0x7F).view(np.uint8) << 7
    return binary_array(
        data, np.flatnonzero(np.concatenate(([True], data < 0x80)))[bounds]
    )


def from_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_varints`` into the original 32-bit integers and bounds."""
    raw = Bytes(encoded)
    varint_bounds = np.flatnonzero(np.concatenate(([True], raw.data < 0x80)))
    values = (raw.data[varint_bounds[:-1]] & 0x7F).astype(np.int32)
    pending = np.flatnonzero(np.diff(varint_bounds) > 1)
    byte_index = 1
    while len(pending):
        next_bytes = raw.data[varint_bounds[pending] + byte_index].astype(np.int32)
        values[pending] |= (next_bytes & 0x7F) << 7 * byte_index
        pending = pending[next_bytes >= 0x80]
        byte_index = byte_index + 1
    return values, np.searchsorted(varint_bounds, raw.bounds)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    blocks = sliding_uint64(data)
    lengths = stops - starts
    hashes = salt_hashes(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    range_ids, block_indices = unroll((lengths - 1) >> 3)
    block_starts = starts[range_ids] + 8 * (block_indices + 1)
    tail_blocks = (
        blocks[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(stops[range_ids] - block_starts, 8)]
    )
    np.add.at(hashes, range_ids, salt_hashes(mix(tail_blocks), block_indices))
    return hashes


def rolling_reduce(
    values: np.ndarray, length: int, combine: Callable, width: int = 1
) -> np.ndarray:
    """Reduce sliding windows of ``length`` items by doubling. Each input spans ``width`` items."""
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left * HASH_MULTIPLIER
    left ^= left >> 32
    left += right
    return left


class Bytes:
    """A batch of texts as flat bytes. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = self.text_bounds = bounds - bounds[0]

    def grams(self, length: int) -> np.ndarray:
        """Hash every byte n-gram of size ``length``, including those that cross text boundaries."""
        width = min(length, 8)
        blocks = sliding_uint64(self.data)[: max(len(self.data) - width + 1, 0)]
        return rolling_reduce(
            mix(blocks & _LOW_BYTE_MASKS[width]), length, _combine_hashes, width
        )

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol ranges unchanged, as they are already byte offsets into ``data``."""
        return starts, stops


class Words:
    """A batch of tokenized texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.

    Attributes:
        data: The concatenated bytes of the texts, with offsets in ``text_bounds``.
        normal: The same bytes, normalized by the translation table.
        starts: The start byte offset of each word.
        stops: The exclusive end byte offset of each word.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = CASE_SENSITIVE_TABLE,
    ):
        raw = Bytes(texts)
        self.data, self.text_bounds = raw.data, raw.bounds
        self.normal = np.frombuffer(
            raw.data.tobytes().translate(translation_table), np.uint8
        )
        is_word_byte = self.normal != SPACE
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[raw.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, raw.bounds)
        self._hashes: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def spellings(self) -> pa.Array:
        """Return the normalized form of each word."""
        return binary_array(
            self.normal[self.normal != SPACE],
            counts_to_bounds(self.stops - self.starts),
        )

    def grams(self, length: int) -> np.ndarray:
        """Hash every word n-gram of size ``length``, including those that cross text boundaries."""
        if self._hashes is None:
            self._hashes = hash_ranges(self.normal, self.starts, self.stops)
        return rolling_reduce(self._hashes, length, _combine_hashes)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges to byte offsets into ``data``."""
        return self.starts[starts], self.stops[stops - 1]


def within_text_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask over ``grams(length)`` of the n-grams that lie within a single text."""
    counts = np.diff(bounds)
    ngram_counts = np.maximum(counts - length + 1, 0)
    pattern = np.tile([True, False], len(counts))
    mask = np.repeat(
        pattern, np.column_stack((ngram_counts, counts - ngram_counts)).ravel()
    )
    return mask[: max(bounds[-1] - length + 1, 0)]
