"""BagMinHash signatures and exact pairwise overlap for bags (multisets) of word shingles.

The similarity of two bags is their weighted Jaccard index: the sum of the per-shingle minimum
counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from feedmart.llm.hashing import (
    GOLDEN_GAMMA,
    mix64,
    part_indices,
    positions_within_groups,
    count_unique,
    word_hashes,
)

# Elements in at most this many bags are counted pairwise, the rest by matrix multiplication.
RARE_ELEMENT_THRESHOLD = 12
COLUMNS_AT_ONCE = 1024


class ShingleBag(NamedTuple):
    """Distinct 64-bit shingle hashes and their occurrence counts."""

    shingles: np.ndarray
    counts: np.ndarray


def build_shingle_bag(text: str, shingle_size: int) -> ShingleBag:
    """Count lowercase word shingles. Text under ``shingle_size`` words, even empty, yields one."""
    words = word_hashes(text.lower())
    num_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(shingle_size, len(words))):
        shingles = shingles * GOLDEN_GAMMA + words[offset : offset + num_shingles]
    return ShingleBag(*count_unique(shingles))


def compute_minhash_signatures(
    bags: Sequence[ShingleBag], num_slots: int
) -> np.ndarray:
    """Return one signature per bag. Slots collide with probability equal to the bags' similarity.

    Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). A shingle's
    weight is split into unit levels, grouped into tiers: 1, 2, 3-4, 5-8 and so on. Each tier has a
    Poisson process whose rate is the tier's width. Each point is assigned one level of its tier and
    one slot, and counts for a bag whose weight reaches that level. A slot keeps its earliest point.
    A weight of w thus needs log w processes, each stopping at the bag's maximum slot value.
    """
    weights = np.concatenate([bag.counts for bag in bags])
    tier_counts = 1 + np.frexp(weights - 1)[1]
    tiers = positions_within_groups(tier_counts)
    bag_ids = np.repeat(part_indices([bag.counts for bag in bags]), tier_counts)
    shingles = np.repeat(np.concatenate([bag.shingles for bag in bags]), tier_counts)
    seeds = mix64(shingles + tiers.astype(np.uint64))
    lower_bounds = (1 << tiers) >> 1
    widths = np.maximum(lower_bounds, 1)
    thresholds = (np.repeat(weights, tier_counts) - lower_bounds) / widths * 2.0**32

    signatures = np.full((len(bags), num_slots), np.inf)
    last_times, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # All processes use the same growing batch sizes, so equal points are bitwise identical.
        draw_indices = np.arange(
            num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64
        )
        time_hashes = mix64(seeds + draw_indices[:, None] * GOLDEN_GAMMA)
        placement_hashes = mix64(time_hashes)
        wait_times = -np.log(((time_hashes >> 12).view(np.int64) + 0.5) / 2.0**52)
        times = last_times + np.cumsum(wait_times, axis=0) / widths
        slots = ((placement_hashes >> 32) * num_slots >> 32).view(np.int64)
        is_accepted = (placement_hashes & 0xFFFFFFFF).view(np.int64) < thresholds
        flat_indices = (bag_ids * num_slots + slots).ravel()
        points = np.where(is_accepted, times, np.inf).ravel()
        np.minimum.at(signatures.reshape(-1), flat_indices, points)

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_ids])
        seeds = seeds[active]
        bag_ids = bag_ids[active]
        widths = widths[active]
        thresholds = thresholds[active]
        last_times = times[-1][active]
        num_drawn = num_drawn + len(draw_indices)
    return signatures


def compute_lsh_band_keys(
    bags: Sequence[ShingleBag], num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return ``num_bands`` hashes per bag, each covering ``rows_per_band`` signature slots."""
    slot_hashes = mix64(
        compute_minhash_signatures(bags, num_bands * rows_per_band).view(np.uint64)
    )
    return (
        slot_hashes.reshape(len(bags), num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def bag_to_set(bag: ShingleBag) -> np.ndarray:
    """Expand a bag into a set with one element per occurrence, preserving overlap between bags."""
    occurrence_indices = positions_within_groups(bag.counts).astype(np.uint64)
    return (np.repeat(bag.shingles, bag.counts) + occurrence_indices).view(np.int64)


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the intersection size of every pair of different sets as a symmetric matrix."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = part_indices(sets)[order]
    counts = count_unique(elements)[1]
    frequencies = np.repeat(counts, counts)
    intersections = np.zeros((len(sets), len(sets)), np.int32)

    is_rare = (frequencies > 1) & (frequencies <= RARE_ELEMENT_THRESHOLD)
    rare_elements = elements[is_rare]
    rare_set_ids = set_ids[is_rare]
    for offset in range(1, min(RARE_ELEMENT_THRESHOLD, len(sets))):
        matches = np.flatnonzero(rare_elements[offset:] == rare_elements[:-offset])
        flat_indices = (
            rare_set_ids[matches] * len(sets) + rare_set_ids[matches + offset]
        )
        np.add.at(intersections.reshape(-1), flat_indices, np.int32(1))
    intersections = intersections + intersections.T

    counts = counts[counts > RARE_ELEMENT_THRESHOLD]
    set_ids = set_ids[frequencies > RARE_ELEMENT_THRESHOLD]
    for start in range(0, len(counts), COLUMNS_AT_ONCE):
        batch = counts[start : start + COLUMNS_AT_ONCE]
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[set_ids[: batch.sum()], np.repeat(np.arange(len(batch)), batch)] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
        set_ids = set_ids[batch.sum() :]
    return intersections


def cluster_by_similarity(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Return the lowest index in each set's connected component at similarity >= ``threshold``."""
    intersections = compute_intersection_sizes(sets)
    sizes = np.array([len(elements) for elements in sets])
    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        roots[frontier] = root
        while frontier:
            node = frontier.pop()
            union_sizes = sizes + sizes[node] - intersections[node]
            neighbors = np.flatnonzero(
                (roots < 0) & (intersections[node] / union_sizes >= threshold)
            )
            roots[neighbors] = root
            frontier.extend(neighbors)
    return roots
