"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with 16-bit floating-point registers.

The leading bits of a hash select a bucket. Each register stores the leading-zero count and the next
few bits of the smallest remainder in its bucket. The register of an empty bucket is 0.
"""

from __future__ import annotations

import math

import numpy as np

from tillstream.llm.arrays import mix64, offsets_to_row_indices

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_BUCKETS = 1 << BUCKET_BITS
# The chance of underestimating by this many standard errors is about one in three million.
MARGIN_STANDARD_ERRORS = 5

# Row ``i`` holds the ``i``-th bucket that each empty bucket probes during densification.
_DENSIFICATION_ORDER = (
    mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=0)
)
_INVERSE_POWERS_OF_TWO = 0.5 ** np.arange(1, 33)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each set of 64-bit hashes."""
    register_idx = offsets_to_row_indices(offsets) * NUM_BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    remainders = (((hashes << BUCKET_BITS) >> 11) | 1) * 2.0**-53
    minima = np.ones((len(offsets) - 1) * NUM_BUCKETS)
    np.minimum.at(minima, register_idx, remainders)
    # Empty buckets stay at 1.0, whose fraction 0.5 and exponent 1 encode to a register of 0.
    fractions, exponents = np.frexp(minima)
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((1 - exponents) << MANTISSA_BITS | mantissas)
        .astype(np.uint16)
        .reshape(-1, NUM_BUCKETS)
    )


def choose_band_width(similarity: float, miss_probability: float) -> int:
    """Return the widest LSH band whose miss rate at ``similarity`` is within ``miss_probability``."""
    valid_widths = (
        width
        for width in range(1, NUM_BUCKETS + 1)
        if (1 - similarity**width) ** (NUM_BUCKETS // width) <= miss_probability
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of ``width`` registers in each sketch."""
    num_bands = NUM_BUCKETS // width
    register_hashes = mix64(_densify(registers) * NUM_BUCKETS + np.arange(NUM_BUCKETS))
    return (
        register_hashes[:, : num_bands * width]
        .reshape(-1, num_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones.

    Otherwise, all small sets would collide on their empty bands. Every sketch uses the same probe
    order, which keeps the collision probability equal to the similarity (Shrivastava, 2017).
    """
    tagged = registers.astype(np.int64) * NUM_BUCKETS + np.arange(NUM_BUCKETS)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        source_buckets = probes[buckets]
        tagged[rows, buckets] = tagged[rows, source_buckets]
        still_empty = registers[rows, source_buckets] == 0
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    return tagged


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to others, corrected for chance collisions."""
    is_filled = registers != 0
    num_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (num_matches - expected_collisions(size, other_sizes)) / num_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions from truncation for disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed. The mantissa divides each power-of-two range
    into equal intervals, and two minima collide if they fall in the same interval.
    """
    rate = size / NUM_BUCKETS
    other_rates = other_sizes[:, None] / NUM_BUCKETS
    survival = np.exp(-(rate + other_rates) * _INVERSE_POWERS_OF_TWO)
    overlap = rate * other_rates / (rate + other_rates) * survival * (1 - survival)
    return (
        NUM_BUCKETS * (overlap * _INVERSE_POWERS_OF_TWO).sum(axis=1) / 2**MANTISSA_BITS
    )


def min_estimate_threshold(similarity: float) -> float:
    """Return the estimate below which a pair can be assumed not to reach ``similarity``."""
    standard_error = math.sqrt(similarity * (1 - similarity) / NUM_BUCKETS)
    # Near 1, the number of mismatched registers has a heavier tail than a normal distribution.
    return similarity - MARGIN_STANDARD_ERRORS * (standard_error + 1 / NUM_BUCKETS)
