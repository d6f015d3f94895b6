"""Word shingles and their signatures, after Li and König, "b-Bit Minwise Hashing", 2010."""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.arrays import splitmix64, lengths_to_offsets
from tallyloom.llm.words import WHITESPACE_SPLIT_TABLE, Words

NUM_PERMUTATIONS = 256
BITS_PER_HASH = 2

# False-negative bound for a pair exactly at the threshold. It applies separately to sharing no
# band and to the similarity estimate falling below the cutoff.
MISS_RATE = 2e-7

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BANDS = 64
_LOW_BITS_MASK = np.uint64(sum(1 << bit for bit in range(0, 64, BITS_PER_HASH)))


class Banding(NamedTuple):
    """LSH banding parameters and the minimum estimated similarity for verifying a candidate."""

    bands: int
    rows: int
    min_estimate: float

    @classmethod
    def for_threshold(cls, threshold: float) -> "Banding":
        """Choose the most selective banding and highest cutoff that satisfy :data:`MISS_RATE`."""
        choices = [
            (rows, -bands)
            for rows in range(1, NUM_PERMUTATIONS + 1)
            for bands in range(1, min(NUM_PERMUTATIONS // rows, _MAX_BANDS) + 1)
            if 0 < threshold <= 1 and (1 - threshold**rows) ** bands <= MISS_RATE
        ]
        if not choices:
            raise ValueError(
                f"no banding finds the pairs at a similarity of {threshold}"
            )
        rows, negated_bands = max(choices)
        match_prob = threshold + (1 - threshold) / 2**BITS_PER_HASH
        binomial_pmf = (
            math.comb(NUM_PERMUTATIONS, count)
            * match_prob**count
            * (1 - match_prob) ** (NUM_PERMUTATIONS - count)
            for count in range(NUM_PERMUTATIONS + 1)
        )
        min_matches = sum(tail <= MISS_RATE for tail in accumulate(binomial_pmf))
        return cls(-negated_bands, rows, _correct_for_collisions(min_matches))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text shorter than ``width`` words forms a single shingle. A text with no words has none.
    """
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that short texts still form one full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[offset : offset + len(shingles)]
    shingles = splitmix64(shingles)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _unique_values(shingles[a:b])
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def min_shingle_hashes(texts: pa.Array, width: int = 5) -> np.ndarray:
    """Return each text's minimum shingle hash.

    Two texts share this hash with probability equal to their Jaccard similarity.
    """
    min_hashes = [
        shingles[0] if len(shingles) else 0 for shingles in shingle_sets(texts, width)
    ]
    return np.array(min_hashes, np.uint64).view(np.int64)


def compute_minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the rehashed minimum of each set under each permutation. Sets must be non-empty."""
    elements = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    seeds = splitmix64(
        _HASH_MULTIPLIER * np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
    )
    minhashes = np.empty((NUM_PERMUTATIONS, len(sets)), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(minhashes, seeds.astype(np.uint32) | 1, strict=True):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts, out=row
        )
    return splitmix64(np.ascontiguousarray(minhashes.T) + seeds)


def pack_signatures(minhashes: np.ndarray) -> np.ndarray:
    """Pack the low bits of the MinHash values into 64-bit words."""
    low_bits = (minhashes & np.uint64(2**BITS_PER_HASH - 1)).reshape(
        len(minhashes), -1, 64 // BITS_PER_HASH
    )
    return (low_bits << np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64)).sum(axis=2)


def band_keys(minhashes: np.ndarray, banding: Banding) -> np.ndarray:
    """Hash each band's full-width MinHash values into a key. Similar sets very likely share one."""
    banded = minhashes[:, : banding.bands * banding.rows].reshape(
        len(minhashes), banding.bands, -1
    )
    return banded.sum(axis=2).view(np.int64)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of sets by popcount over their packed signatures."""
    xor_bits = left ^ right
    mismatch_bits = xor_bits
    for shift in range(1, BITS_PER_HASH):
        mismatch_bits = mismatch_bits | (xor_bits >> np.uint64(shift))
    num_mismatches = np.bitwise_count(mismatch_bits & _LOW_BITS_MASK).sum(
        axis=1, dtype=np.int64
    )
    return _correct_for_collisions(NUM_PERMUTATIONS - num_mismatches)


def _correct_for_collisions(num_matches: np.ndarray | int) -> np.ndarray | float:
    """Convert a match count to a similarity, correcting for chance collisions in the low bits."""
    collision_prob = 0.5**BITS_PER_HASH
    return (num_matches / NUM_PERMUTATIONS - collision_prob) / (1 - collision_prob)


def _unique_values(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
