"""Greedy maximum coverage: repeatedly select the source that adds the most uncovered hosts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import bit_mask
from feedmart.operators.skew import measured, skew_join

# Candidate sources per pass. At most 2 ** SHORTLIST overlap counts are collected to the driver.
SHORTLIST = 16


class Pick(NamedTuple):
    """A source and its marginal gain: the number of uncovered hosts it would add."""

    source: str
    new_hosts: int

    def rank(self) -> tuple[int, str]:
        return -self.new_hosts, self.source


def greedy_cover(pairs_df: DataFrame, max_picks: int) -> list[Pick]:
    """Return up to ``max_picks`` greedy picks from materialized, distinct ``(source, host)`` pairs.

    Ties are broken by ascending source. One pass over the data usually yields several picks:
    marginal gains never increase, so a candidate that still outranks the best source outside the
    shortlist is guaranteed to be next. When none does, the gains of all sources are recomputed.
    """
    selected: list[Pick] = []
    while len(selected) < max_picks:
        uncovered_df = _filter_uncovered_pairs(pairs_df, selected)
        gains_df = (
            uncovered_df.groupBy("source").count().orderBy(F.desc("count"), "source")
        )
        top_picks = [Pick(*row) for row in gains_df.take(SHORTLIST + 1)]
        if not top_picks:
            break
        shortlist = [pick.source for pick in top_picks[:SHORTLIST]]
        best_excluded = top_picks[SHORTLIST] if len(top_picks) > SHORTLIST else None
        selected += _iter_guaranteed_picks(
            shortlist,
            _count_hosts_by_source_mask(uncovered_df, shortlist),
            best_excluded,
        )
    return selected[:max_picks]


def _filter_uncovered_pairs(pairs_df: DataFrame, selected: Sequence[Pick]) -> DataFrame:
    if not selected:
        return pairs_df
    covered_df = pairs_df.filter(
        F.col("source").isin([pick.source for pick in selected])
    ).select("host")
    return measured(
        skew_join(pairs_df, measured(covered_df.distinct()), ["host"], "left_anti")
    )


def _count_hosts_by_source_mask(
    pairs_df: DataFrame, shortlist: Sequence[str]
) -> dict[int, int]:
    """Count hosts by the exact set of shortlisted sources that list them, encoded as a bitmask."""
    bit_index = F.array_position(F.lit(list(shortlist)), F.col("source")) - 1
    shortlisted_df = pairs_df.filter(F.col("source").isin(*shortlist))
    masks_df = shortlisted_df.groupBy("host").agg(
        F.bit_or(bit_mask(bit_index)).alias("mask")
    )
    return dict(masks_df.groupBy("mask").count().collect())


def _iter_guaranteed_picks(
    shortlist: Sequence[str], counts_by_mask: dict[int, int], best_excluded: Pick | None
) -> Iterator[Pick]:
    source_bits = {source: 1 << bit_index for bit_index, source in enumerate(shortlist)}
    while counts_by_mask:
        candidates = (
            Pick(
                source,
                sum(
                    count for mask, count in counts_by_mask.items() if mask & source_bit
                ),
            )
            for source, source_bit in source_bits.items()
        )
        pick = min(candidates, key=Pick.rank)
        if best_excluded and best_excluded.rank() < pick.rank():
            return
        yield pick
        counts_by_mask = {
            mask: count
            for mask, count in counts_by_mask.items()
            if not mask & source_bits[pick.source]
        }
