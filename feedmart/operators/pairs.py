"""Operators for source pairs, whose columns are suffixed ``_a`` and ``_b`` by side.

In each group of duplicate sources, only the representative (the smallest source, in the ``leader``
column) is compared with others. The other members' pairs are derived from its pairs, so a feed
with thousands of mirrors needs no more comparisons than a single feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.skew import block_join, skew_join
from feedmart.operators.twins import select_representatives


def alias_for_side(side: str, columns: Sequence[str]) -> list[Column]:
    """Alias columns with the suffix for side ``a`` or ``b``."""
    return [F.col(column).alias(f"{column}_{side}") for column in columns]


def sort_pair_sides(columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that swap ``columns`` between sides so that side ``a`` sorts first."""
    a, b = (
        F.struct(*(F.col(f"{name}_{side}").alias(name) for name in columns))
        for side in "ab"
    )
    sides = {"a": F.least(a, b), "b": F.greatest(a, b)}
    return {f"{name}_{side}": sides[side][name] for side in sides for name in columns}


def with_representatives(sources_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each source's representative (``leader``) and group size (``twins``) by ``group_keys``."""
    representatives_df = select_representatives(
        sources_df.select(*group_keys, "source"), "source"
    )
    return skew_join(
        sources_df, representatives_df.withColumnRenamed("source", "leader"), group_keys
    )


def is_representative() -> Column:
    """Check whether a source is the representative of its duplicate group."""
    return F.col("source") == F.col("leader")


def expand_representative_pairs(
    representative_pairs_df: DataFrame,
    sources_df: DataFrame,
    side_columns: Sequence[str] = (),
    **intra_group_metrics: Column,
) -> DataFrame:
    """Expand representative pairs to all group members, and add the pairs within each group.

    Args:
        representative_pairs_df: Pairs of representatives, with ``source``, ``twins`` and
            ``side_columns`` for each side, plus the pair's metrics.
        sources_df: All sources, as returned by :func:`with_representatives`.
        intra_group_metrics: Each metric's value for two members of the same group, as an
            expression over ``sources_df``.

    Returns:
        One row per pair, with ``source_a < source_b``, its ``side_columns`` and its metrics.
    """
    input_columns = ("source", "twins", *side_columns)
    self_pairs_df = sources_df.filter(
        is_representative() & (F.col("twins") > 1)
    ).select(
        *alias_for_side("a", input_columns),
        *alias_for_side("b", input_columns),
        *(metric.alias(name) for name, metric in intra_group_metrics.items()),
    )
    pairs_df = representative_pairs_df.unionByName(self_pairs_df)
    for side in "ab":
        join_key = f"leader_{side}"
        member_columns = alias_for_side(side, ("leader", "source", "twins"))
        keyed_pairs_df = pairs_df.withColumnRenamed(f"source_{side}", join_key)
        pairs_df = block_join(
            sources_df.select(member_columns),
            keyed_pairs_df,
            [join_key],
            f"twins_{side}",
        )
    is_canonical_pair = (F.col("leader_a") != F.col("leader_b")) | (
        F.col("source_a") < F.col("source_b")
    )
    output_columns = ("source", *side_columns)
    return (
        pairs_df.filter(is_canonical_pair)
        .withColumns(sort_pair_sides(output_columns))
        .select(
            *(f"{name}_{side}" for name in output_columns for side in "ab"),
            *intra_group_metrics,
        )
    )
