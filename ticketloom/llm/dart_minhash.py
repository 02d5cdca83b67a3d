"""DartMinHash signatures for estimating weighted Jaccard similarity.

Each element has a weight-rank plane covered with random points ("darts") at unit density. Darts are
generated by hashing, so they are the same for all sets. A dart hits a set if it lies below the
element's weight in that set. Each dart maps to one signature coordinate, which keeps the hit of
lowest rank. Two signatures then match in a coordinate with probability sum(min) / sum(max) of the
weights.

The plane is divided into dyadic regions, and those into areas with one dart on average, so hits can
be enumerated in rank order. A signature of k coordinates needs about k log k darts plus one per
unit of weight, whereas MinHash needs k hashes per element (Christiani 2020, arXiv:2005.11547).
"""

from __future__ import annotations

from itertools import count
from math import exp, factorial

import numpy as np

from ticketloom.llm import symbols as sym

# Poisson(1) lookup table for the number of darts in an area, indexed by its hash's top 16 bits.
_DART_COUNT_TABLE = np.searchsorted(
    np.cumsum([exp(-1) / factorial(darts) for darts in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_EMPTY = np.iinfo(np.uint64).max
_AREA_BATCH_SIZE = 2**15


def minhash_signatures(
    set_ids: np.ndarray,
    hashes: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    signature_size: int,
) -> np.ndarray:
    """Return one row of ``signature_size`` coordinates per set. Empty sets share one signature.

    Args:
        set_ids: Zero-based set index of each entry.
        hashes: Well-mixed 64-bit hash of each entry's element, unique within a set.
        weights: Positive weight of each entry. Weights close to one are the fastest to process.
    """
    signatures = np.full(num_sets * signature_size, _EMPTY)
    entry, region = sym.unroll(np.ceil(np.log2(weights + 1)).astype(np.int64))
    set_ids = set_ids[entry]
    seed = sym.salt_hashes(hashes[entry], region)
    # Fraction of the weight region [2**region - 1, 2**(region + 1) - 1) that lies below the weight.
    coverage = np.minimum((weights[entry] + 1) / 2.0**region - 1, 1)

    for rank_region in count():
        if not len(set_ids):
            return signatures.reshape(num_sets, signature_size)
        scaled_weights = coverage * 2.0**rank_region
        area_counts = np.ceil(scaled_weights).astype(np.int64) << region
        for batch in sym.split_by_size(area_counts, _AREA_BATCH_SIZE):
            row, dart, rank = _find_dart_hits(
                seed[batch], region[batch], scaled_weights[batch], area_counts[batch]
            )
            coordinate = (dart & np.uint64(0xFFFF)).view(
                np.int64
            ) * signature_size >> 16
            sort_key = (
                np.uint64(rank_region << 58)
                | rank << 26
                | (dart * sym.HASH_MULTIPLIER) >> 38
            )
            np.minimum.at(
                signatures, set_ids[batch][row] * signature_size + coordinate, sort_key
            )
        # Darts in later regions have higher ranks, so they cannot change a complete signature.
        is_incomplete = (
            (signatures == _EMPTY)
            .reshape(num_sets, signature_size)
            .any(axis=1)[set_ids]
        )
        set_ids = set_ids[is_incomplete]
        region = region[is_incomplete]
        coverage = coverage[is_incomplete]
        seed = sym.mix(seed[is_incomplete])


def _find_dart_hits(
    seed: np.ndarray,
    region: np.ndarray,
    scaled_weights: np.ndarray,
    area_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, hash and 32-bit local rank of each dart below the weight in one rank region.

    A region's areas form columns along the weight axis, each with ``2**region`` areas along the
    rank axis. ``scaled_weights`` holds the weights in units of these columns.
    """
    row, area = sym.unroll(area_counts)
    area_hashes = sym.salt_hashes(seed[row], area)
    area_idx, dart_idx = sym.unroll(
        _DART_COUNT_TABLE[(area_hashes >> 48).view(np.int64)]
    )
    dart = sym.salt_hashes(area_hashes[area_idx], dart_idx)
    row = row[area_idx]
    area = area[area_idx]
    region = region[row]
    column = area >> region
    is_hit = (dart >> 16 & np.uint64(0xFFFF)) < (scaled_weights[row] - column) * 2**16
    rank = ((area - (column << region)) << 32 | (dart >> 32).view(np.int64)) >> region
    return row[is_hit], dart[is_hit], rank[is_hit].view(np.uint64)
