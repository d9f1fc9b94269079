"""Propagate malware risk over the bipartite graph of feeds and the hosts they list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import total
from feedmart.model import FEED_LINES, MALWARE
from feedmart.operators.frames import union_all
from feedmart.operators.listings import get_source_host_pairs
from feedmart.operators.skew import find_hot_keys, measured, salted_join, skew_join
from feedmart.operators.twins import (
    FINGERPRINT_COLUMNS,
    compute_set_fingerprints,
    select_representatives,
)
from feedmart.scratch import materialize
from feedmart.sources.dataset import read_tables


def propagate_risk(
    feed_lines: DataFrame, malware: DataFrame, iterations: int
) -> DataFrame:
    """Return the ``risk`` and ``source_count`` of each listed host that is not known malware.

    Known malware is fixed at risk 1 and other hosts start at 0. Each iteration assigns every source
    the mean risk of its hosts, then every unknown host the mean risk of its sources. Equivalent
    hosts always score the same, so each group uses one representative, weighted by group size.
    """
    if iterations < 1:
        raise ValueError("risk needs at least one pass to spread")
    pairs = materialize(get_source_host_pairs(feed_lines))
    known_malware = malware.select(
        F.col("url").alias("host"), F.lit(True).alias("known")
    ).distinct()
    hosts = materialize(
        compute_set_fingerprints(pairs, "host", "source").join(
            known_malware, "host", "left"
        )
    )
    representatives = measured(select_representatives(hosts, "host"))
    edges = materialize(
        skew_join(pairs, representatives.drop(*FINGERPRINT_COLUMNS), ["host"])
    )

    is_unknown = F.col("known").isNull()
    source_stats = edges.groupBy("source").agg(
        F.sum("twins").alias("hosts"),
        total(F.when(~is_unknown, F.col("twins"))).alias("mass"),
    )
    risks = _run_bipartite_propagation(
        edges.filter(is_unknown), source_stats, iterations
    )
    risk_by_fingerprint = materialize(
        representatives.join(risks, "host").select(*FINGERPRINT_COLUMNS, "risk")
    )
    scored = skew_join(
        hosts.filter(is_unknown), risk_by_fingerprint, FINGERPRINT_COLUMNS
    )
    return scored.select("host", F.col("members").alias("source_count"), "risk")


def _run_bipartite_propagation(
    edges: DataFrame, source_stats: DataFrame, iterations: int
) -> DataFrame:
    """Score the hosts in ``edges``, given each source's size and known risk in ``source_stats``.

    All iterations form one query plan, so Spark shuffles the edges once per join key and reuses them.
    """
    hot_keys = {key: find_hot_keys(edges, [key]) for key in ("source", "host")}

    def join_edges(risks: DataFrame, key: str) -> DataFrame:
        return salted_join(
            edges, risks, [key], "inner", hot_keys[key], F.xxhash64("source", "host")
        )

    contributions = source_stats
    for _ in range(iterations):
        source_risks = contributions.groupBy("source").agg(
            (F.sum("mass") / F.sum("hosts")).alias("risk")
        )
        host_risks = (
            join_edges(source_risks, "source")
            .groupBy("host")
            .agg(F.avg("risk").alias("risk"))
        )
        weighted_risk = (F.col("twins") * F.col("risk")).alias("mass")
        contributions = union_all(
            [
                source_stats,
                join_edges(host_risks, "host").select("source", weighted_risk),
            ]
        )
    return host_risks


def malware_risk_spread(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Score hosts that are not known malware by propagating risk through shared feeds."""
    return propagate_risk(
        *read_tables(spark, data_dir, (FEED_LINES, MALWARE.lake)).values(), iterations
    )
