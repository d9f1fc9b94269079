"""Exact Jaccard similarity join over the host sets of sources, without an all-pairs comparison.

Jaccard similarity is the intersection size divided by the union size. With hosts ordered by
ascending frequency, two similar sets must share a host in their prefixes, since too few hosts would
remain to reach the threshold otherwise. Candidate pairs therefore come from joining on prefix hosts
only. This is prefix and positional filtering, after Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). A frequent host like ``localhost`` counts towards every
similarity, but rarely generates a candidate.

Deduplication reduces the work further. Sources with identical sets are compared through one
representative (``leader``), and hosts with identical sources collapse into one host with a
``weight``. Both get ids when materialized, so candidate generation and verification shuffle
collision-free integers instead of names.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.components import connected_components
from feedmart.operators.pairs import (
    alias_for_side,
    is_representative,
    expand_representative_pairs,
    sort_pair_sides,
    with_representatives,
)
from feedmart.operators.skew import block_join, measured, skew_join
from feedmart.operators.twins import (
    FINGERPRINT_COLUMNS,
    compute_set_fingerprints,
    select_representatives,
)
from feedmart.scratch import materialize
from feedmart.session import JobPool

# Hosts are ordered by tier. Hosts with the same frequency are hashed into this many tiers.
TIERS_PER_FREQUENCY = 16

# When more sets than this share a prefix host, they are first compared with a single anchor set.
CROWD = 64

# Columns describing each side of a pair. Size comes first, so that the smaller set sorts first.
_SET_COLUMNS = ("hosts", "source", "twins")
_MEMBER_COLUMNS = (*_SET_COLUMNS, "remaining")


@dataclass(frozen=True)
class SetIndex:
    """Index of host sets for similarity joins at a fixed threshold.

    Attributes:
        sources: each ``source`` with its ``id``, its number of ``hosts``, its representative
            (``leader``), and the number of identical sets in its group (``twins``).
        members: for each representative, the weighted hosts it shares with any other source, with
            their ``frequency``. ``remaining`` is the total weight of this tier and all later ones.
    """

    sources: DataFrame
    members: DataFrame
    threshold: Fraction

    @classmethod
    def build(cls, pairs: DataFrame, threshold: float) -> SetIndex:
        """Build the index from distinct ``(source, host)`` pairs."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        pairs = materialize(pairs)
        with JobPool(pairs.sparkSession) as pool:
            sources_future = pool.submit(_summarize_sources, pairs)
            weighted_future = pool.submit(_build_weighted_pairs, pairs)
        members = _with_remaining(weighted_future.result(), sources_future.result())
        return cls(
            sources_future.result(),
            members,
            Fraction(threshold).limit_denominator(1_000_000),
        )

    def similar_pairs(self) -> DataFrame:
        """Return all source pairs at or above the threshold, with set sizes and ``shared_hosts``."""
        representative_pairs = self._named(
            self._compare(_join_on_host(*self._prefixes()))
        )
        return expand_representative_pairs(
            representative_pairs, self.sources, ["hosts"], shared_hosts=F.col("hosts")
        )

    def families(self) -> DataFrame:
        """Return each ``source`` with its ``family``, the smallest source in its connected component.

        A component needs only enough edges to connect it. When many sets share a prefix host, each
        is first compared with one anchor set; after that, only sets in different components are
        compared. A large group of near-duplicates thus costs about one comparison per set.
        """
        smaller, larger = self._prefixes()
        anchor = F.min(F.struct(*(f"{name}_b" for name in _MEMBER_COLUMNS))).alias(
            "anchor"
        )
        host_groups = larger.groupBy("host").agg(F.count("*").alias("sets"), anchor)
        anchors = measured(
            host_groups.filter(F.col("sets") > CROWD).select("host", "anchor.*")
        )
        if anchors.isEmpty():
            edges = self._links(_join_on_host(smaller, larger))
        else:
            all_prefixes = larger.toDF(*smaller.columns)
            components = connected_components(
                self._links(skew_join(all_prefixes, anchors, ["host"]))
            )
            edges = self._links(
                _join_across_families(smaller, larger, components)
            ).union(components)
        roots = connected_components(self._named(edges)).withColumnRenamed(
            "node", "leader"
        )
        joined = skew_join(self.sources, roots, ["leader"], "left")
        return joined.select("source", F.coalesce("root", "leader").alias("family"))

    def _named(self, pairs: DataFrame) -> DataFrame:
        """Replace the source ids in each pair with source names."""
        resolved = materialized = materialize(pairs)
        for side in ("source_a", "source_b"):
            names = self.sources.select(
                F.col("id").alias(side), F.col("source").alias("name")
            )
            resolved = skew_join(resolved, names, [side], keys_from=materialized)
            resolved = resolved.drop(side).withColumnRenamed("name", side)
        return resolved

    def _reaches(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check ``overlap / (size_a + size_b - overlap) >= threshold`` using integer arithmetic."""
        union_size = size_a + size_b - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _prefixes(self) -> tuple[DataFrame, DataFrame]:
        """Return the prefixes (possible first shared hosts) for a pair's smaller and larger set."""
        remaining = F.col("remaining")
        set_size = F.col("hosts")

        def select_prefix(side: str, min_other_size: Column) -> DataFrame:
            prefix = self.members.filter(
                self._reaches(remaining, set_size, min_other_size)
            )
            return prefix.select(
                "host", "frequency", *alias_for_side(side, _MEMBER_COLUMNS)
            )

        return select_prefix("a", set_size), select_prefix("b", remaining)

    def _compare(self, prefix_matches: DataFrame) -> DataFrame:
        """Apply the positional filter, compute each candidate's overlap, and keep similar pairs.

        The hosts of the smaller set are looked up in the larger one.
        """
        size_a = F.col("hosts_a")
        size_b = F.col("hosts_b")
        candidates = materialize(
            prefix_matches.filter(F.col("source_a") != F.col("source_b"))
            .filter(
                self._reaches(F.least("remaining_a", "remaining_b"), size_a, size_b)
            )
            .select(
                *(
                    column.alias(name)
                    for name, column in sort_pair_sides(_SET_COLUMNS).items()
                )
            )
            .distinct()
        )
        members_a = self.members.select(
            *alias_for_side("a", ("source", "hosts")), "host", "weight"
        )
        members_b = self.members.select(*alias_for_side("b", ("source",)), "host")
        return (
            block_join(members_a, candidates, ["source_a"], "hosts_a")
            .join(members_b, ["source_b", "host"], "left_semi")
            .groupBy(candidates.columns)
            .agg(F.sum("weight").alias("shared_hosts"))
            .filter(self._reaches(F.col("shared_hosts"), size_a, size_b))
        )

    def _links(self, prefix_matches: DataFrame) -> DataFrame:
        return self._compare(prefix_matches).select("source_a", "source_b")


def _summarize_sources(pairs: DataFrame) -> DataFrame:
    sets = with_representatives(
        measured(compute_set_fingerprints(pairs, "source", "host")), FINGERPRINT_COLUMNS
    )
    summary = sets.select("source", "leader", "twins", F.col("members").alias("hosts"))
    return _assign_ids(summary)


def _assign_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``id`` and materialize it, since a retried task could assign different ids."""
    return materialize(df.withColumn("id", F.monotonically_increasing_id()))


def _build_weighted_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs with hosts that have identical sources collapsed into one weighted host.

    Hosts that appear in only one set are dropped, since they cannot contribute to an overlap.
    """
    frequency = F.col("members")
    tier = frequency * TIERS_PER_FREQUENCY + F.pmod(
        F.xxhash64("host"), F.lit(TIERS_PER_FREQUENCY)
    )
    shared_hosts = compute_set_fingerprints(pairs, "host", "source").filter(
        frequency > 1
    )
    hosts = select_representatives(shared_hosts, "host").select(
        "host",
        F.col("twins").alias("weight"),
        frequency.alias("frequency"),
        tier.alias("tier"),
    )
    joined = skew_join(pairs, _assign_ids(hosts), ["host"])
    return materialize(joined.drop("host").withColumnRenamed("id", "host"))


def _with_remaining(weighted_pairs: DataFrame, sources: DataFrame) -> DataFrame:
    # Window over a source's tiers instead of its hosts, so partitions stay small for huge feeds.
    tier_window = Window.partitionBy("source").orderBy(F.desc("tier"))
    tiers = (
        weighted_pairs.groupBy("source", "tier")
        .agg(F.sum("weight").alias("weight"))
        .select("source", "tier", F.sum("weight").over(tier_window).alias("remaining"))
        .join(sources.filter(is_representative()).drop("leader"), "source")
    )
    members = skew_join(weighted_pairs, tiers, ["source", "tier"]).drop(
        "source", "tier"
    )
    return materialize(members.withColumnRenamed("id", "source"))


def _join_on_host(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    return block_join(smaller, larger, ["host"], "frequency")


def _join_across_families(
    smaller: DataFrame, larger: DataFrame, components: DataFrame
) -> DataFrame:
    """Join prefixes across different ``components`` without generating same-component pairs."""

    def with_family(df: DataFrame, side: str) -> DataFrame:
        source_col = f"source_{side}"
        joined = skew_join(
            df, components.withColumnRenamed("node", source_col), [source_col], "left"
        )
        return joined.withColumn(f"family_{side}", F.coalesce("root", source_col)).drop(
            "root"
        )

    larger = materialize(with_family(larger, "b"))
    host_families = larger.select("host", "frequency", "family_b").distinct()
    family_matches = _join_on_host(with_family(smaller, "a"), host_families)
    family_matches = family_matches.filter(F.col("family_a") != F.col("family_b"))
    return block_join(family_matches, larger, ["host", "family_b"], "frequency")
