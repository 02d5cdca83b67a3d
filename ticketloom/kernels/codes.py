"""Scalar quantization of vectors to a few bits per element, with a per-vector angular error.

Angles obey the triangle inequality. If the angle between two codes exceeds a threshold plus both
their errors, the angle between the original vectors exceeds that threshold, however coarse the
quantization is.
"""

import numpy as np

from ticketloom.kernels.batches import normalize_rows
from ticketloom.kernels.spaces import SKETCH_ERROR

# A square block of scores with this many rows fits in the CPU cache.
_BLOCK_ROWS = 512
# This fraction of the dimensions is enough to prune nearly all pairs of unrelated vectors.
_PREFIX_FRACTION = 5 / 8


def safe_arccos(cosines: np.ndarray) -> np.ndarray:
    """Compute the arccosine, clipping values that rounding has pushed outside [-1, 1]."""
    return np.arccos(np.clip(cosines, -1, 1))


def encode(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantize each vector to a row of bytes, and return the codes and their angular errors.

    Elements are scaled by the vector's maximum absolute value, quantized uniformly and packed into
    bit planes. Only the direction is preserved.
    """
    max_level = 2 ** (bits - 1) - 1
    vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))
    quantized = np.rint(
        vectors * (max_level / np.abs(vectors).max(axis=1, keepdims=True))
    )
    angular_error = safe_arccos(
        np.einsum("ij,ij->i", normalize_rows(vectors), normalize_rows(quantized))
    )
    levels = (quantized + max_level).astype(np.uint8)
    return (
        np.hstack([np.packbits(levels >> bit & 1, axis=1) for bit in range(bits)]),
        angular_error,
    )


def decode(codes: np.ndarray, bits: int) -> np.ndarray:
    """Decode quantized codes to single-precision unit vectors."""
    planes = enumerate(np.hsplit(codes, bits))
    levels = sum(np.unpackbits(plane, axis=1) << bit for bit, plane in planes)
    return normalize_rows(levels.astype(np.float32) - (2 ** (bits - 1) - 1))


def closest_cosines(
    left: np.ndarray, right: np.ndarray, threshold: float = -np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's maximum cosine to any other vector on the opposite side.

    Maxima at or below the threshold may be underestimated, which allows most pairs to be pruned
    using a prefix of their dimensions. If both sides are the same array, each pair is scored once.
    """
    best_left = np.full(len(left), -np.inf, np.float32)
    best_right = (
        best_left if right is left else np.full(len(right), -np.inf, np.float32)
    )
    truncated_left = _truncate_with_tail_norm(left)
    truncated_right = _truncate_with_tail_norm(right)
    for row_start in range(0, len(left), _BLOCK_ROWS):
        for column_start in range(row_start * (right is left), len(right), _BLOCK_ROWS):
            columns = slice(column_start, column_start + _BLOCK_ROWS)
            upper_bounds = (
                truncated_left[row_start : row_start + _BLOCK_ROWS]
                @ truncated_right[columns].T
            )
            rows = row_start + np.flatnonzero(
                upper_bounds.max(axis=1) > threshold - SKETCH_ERROR
            )
            if not len(rows):
                continue
            scores = left[rows] @ right[columns].T
            if right is left and row_start == column_start:
                scores[np.arange(len(rows)), rows - column_start] = -np.inf
            best_left[rows] = np.maximum(best_left[rows], scores.max(axis=1))
            best_right[columns] = np.maximum(best_right[columns], scores.max(axis=0))
    return best_left, best_right


def cosine_cutoff(errors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the cosine at or below which codes with these errors rule out a similar pair."""
    return np.cos(np.minimum(safe_arccos(threshold) + errors, np.pi)) - SKETCH_ERROR


def may_exceed(cosines: np.ndarray, errors: np.ndarray, threshold: float) -> np.ndarray:
    """Check whether the true cosines can exceed the threshold, given the angular errors."""
    return cosines > cosine_cutoff(errors, threshold)


def _truncate_with_tail_norm(vectors: np.ndarray) -> np.ndarray:
    """Replace each vector's tail with its norm, so that dot products become upper bounds."""
    prefix_length = max(0, int(_PREFIX_FRACTION * vectors.shape[1]) - 1)
    return np.column_stack(
        (vectors[:, :prefix_length], np.linalg.norm(vectors[:, prefix_length:], axis=1))
    )
