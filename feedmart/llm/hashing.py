"""Word and n-gram hashing on NumPy arrays. Hashes are deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Models index their weights by the top bits of a 32-bit multiplicative hash.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
GOLDEN_32 = np.uint32(0x9E3779B1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def word_hashes(text: str) -> np.ndarray:
    """Split on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    """Return the bucket index of each 64-bit hash."""
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int32)


def character_buckets(text: str, max_length: int) -> np.ndarray:
    """Return the bucket of each character n-gram up to ``max_length``, keeping duplicates."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = [code_points * GOLDEN_32]
    for offset in range(1, max_length):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:]) * GOLDEN_32
        )
    return (np.concatenate(hashes) >> (32 - BUCKET_BITS)).view(np.int32)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive groups of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def part_indices(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Return the source array index for each element of the concatenated ``parts``."""
    return np.repeat(np.arange(len(parts)), [len(part) for part in parts])
