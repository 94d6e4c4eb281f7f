"""HyperMinHash sketches of word-shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash as a 16-bit register that
encodes the number of leading zeros and the ten mantissa bits after the leading one. An empty bucket is 0.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from contactloom.llm.hashing import GOLDEN_RATIO_64, mix64
from contactloom.llm.texts import Texts, sizes_to_offsets

BUCKETS = 256
MANTISSA_BITS = 10
# Number of hash bits compared within a bucket. A double can represent this many bits exactly.
VALUE_BITS = 52
BAND_REGISTERS = 4
BANDS = BUCKETS // BAND_REGISTERS

# Row *i* holds the source bucket that each empty bucket probes on its *i*-th densification attempt.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes per text. The set for text *i* is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_size: int) -> "ShingleSets":
        """Build sets of ``shingle_size``-word shingles. A non-empty text with fewer words yields a single shingle."""
        words = texts.lowered().words()
        remaining = words.remaining()
        shingle_hashes = words.hashes.copy()
        for offset in range(1, shingle_size):
            shingle_hashes *= GOLDEN_RATIO_64
            shingle_hashes[:-offset] += words.hashes[offset:] * (
                remaining[:-offset] > offset
            )
        is_shingle_start = remaining >= shingle_size
        is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
        hashes = mix64(shingle_hashes[is_shingle_start])
        text_ids = words.owners[is_shingle_start]
        is_first = (
            ~pd.Series(hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64)
            .duplicated()
            .to_numpy()
        )
        return cls(
            hashes[is_first],
            text_ids[is_first],
            sizes_to_offsets(np.bincount(text_ids[is_first], minlength=len(texts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return an order-independent 128-bit fingerprint for each set."""
        prefix_sums = (
            np.append(np.uint64(0), np.cumsum(hashes))
            for hashes in (self.hashes, mix64(self.hashes))
        )
        return np.column_stack(
            [np.diff(prefix_sum[self.bounds]) for prefix_sum in prefix_sums]
        )


def sketch(sets: ShingleSets) -> np.ndarray:
    """Compute HyperMinHash sketches, with one row of registers per set."""
    min_hashes = np.full(len(sets.sizes) * BUCKETS, 2**VALUE_BITS, np.uint64)
    register_indices = sets.owners * BUCKETS + (sets.hashes & (BUCKETS - 1)).view(
        np.int64
    )
    np.minimum.at(min_hashes, register_indices, sets.hashes >> (64 - VALUE_BITS) | 1)
    fractions, bit_lengths = np.frexp(min_hashes)
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((VALUE_BITS + 1 - bit_lengths) << MANTISSA_BITS | mantissas)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Return the LSH key for each band of each sketch.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in a probe order shared
    by all sketches. Corresponding registers of two sets then match with probability equal to their Jaccard
    similarity, even for small sets.
    """
    source_buckets = np.tile(np.arange(BUCKETS), (len(registers), 1))
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        source_buckets[rows, buckets] = probes[buckets]
        still_empty = registers[rows, probes[buckets]] == 0
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    densified = (
        source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
    ).view(np.uint64)
    register_hashes = mix64(densified + (np.arange(BUCKETS, dtype=np.uint64) << 32))
    return register_hashes.reshape(-1, BANDS, BAND_REGISTERS).sum(axis=2).view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one non-empty set to several others, correcting for register collisions.

    Bucket minima are exponentially distributed with rates *a* and *b*, and a register near *x* covers an average
    width of ``x / (2 ln 2 * 2 ** MANTISSA_BITS)``. Integrating over *x* gives the collision probability.
    """
    num_matches = ((other_registers == registers) & (registers > 0)).sum(axis=1)
    num_nonempty = np.count_nonzero(other_registers | registers, axis=1)
    a, b = size / BUCKETS, other_sizes / BUCKETS
    overlap = a * b / (a + b) ** 2 * (1 - np.exp(-a - b) * (1 + a + b))
    expected_collisions = BUCKETS * overlap / (2 * math.log(2) * 2**MANTISSA_BITS)
    return (num_matches - expected_collisions) / (num_nonempty - expected_collisions)


def jaccard_lower_bound(similarity: float, num_stddevs: float = 6.0) -> float:
    """Return a high-probability lower bound on the Jaccard estimate for sets with the given true similarity."""
    return similarity - num_stddevs * math.sqrt(similarity * (1 - similarity) / BUCKETS)


def min_shared_bands(similarity: float, false_negative_rate: float) -> int:
    """Return the minimum number of bands shared by sets of this similarity, allowing for ``false_negative_rate``.

    The result is always at least 1.
    """
    match_prob = similarity**BAND_REGISTERS
    cumulative_prob = 0.0
    for num_bands in range(BANDS):
        cumulative_prob += (
            math.comb(BANDS, num_bands)
            * match_prob**num_bands
            * (1 - match_prob) ** (BANDS - num_bands)
        )
        if cumulative_prob > false_negative_rate:
            return max(num_bands, 1)
    return BANDS
