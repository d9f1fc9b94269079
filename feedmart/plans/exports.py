"""Blocklist exports: text lists and a Bloom filter for DNS resolvers, CIDR ranges for firewalls.

Each export is published under its ``location`` as a new version that fully replaces the
previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.model import BLOCKLISTS, FEED_LINES, MALWARE
from feedmart.operators.bloom import FILTER_SCHEMA, build_filter, probe_filter
from feedmart.operators.counting import blockwise_running_totals
from feedmart.operators.frames import union_all, union_with_label
from feedmart.operators.listings import listings
from feedmart.operators.names import get_active_names, live_urls, collapse_subdomains
from feedmart.operators.ranges import ipv4_to_long, format_cidr, aggregate_cidr_blocks
from feedmart.scratch import materialize, resolve_output_folder
from feedmart.sources.dataset import read_table, read_tables
from feedmart.sources.text import publish_lines, read_lines
from feedmart.sources.versions import VersionedFolder

# Syntax for a blocked hostname in the hosts and adblock formats.
HOSTS_PREFIX = "0.0.0.0 "
RULE_PREFIX, RULE_SUFFIX = "||", "^"


def export_hosts_file(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish all active entries in hosts format, globally sorted by name across the part files.

    Returns the published lines with their line numbers.
    """
    names = get_active_names(read_tables(spark, data_dir, BLOCKLISTS.lakes).values())
    lines = names.orderBy("name").select(F.concat(F.lit(HOSTS_PREFIX), "name"))
    published = read_lines(
        spark, publish_lines(lines, resolve_output_folder(spark, location))
    )
    numbered = blockwise_running_totals(
        published, {"line_no": F.lit(1)}, [], "file_name", ["line"]
    )
    return numbered.select("line_no", "line")


def export_minimal_rules(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the minimal set of adblock rules that blocks all active hosts.

    A rule also blocks subdomains, so those are omitted. Returns each rule with its subdomain count.
    """
    names = get_active_names(read_tables(spark, data_dir, BLOCKLISTS.lakes).values())
    rule = F.concat(F.lit(RULE_PREFIX), "name", F.lit(RULE_SUFFIX))
    rules = materialize(
        collapse_subdomains(names).select(rule.alias("rule"), "covered_names")
    )
    publish_lines(rules.select("rule"), resolve_output_folder(spark, location))
    return rules


def export_firewall_ranges(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the active IPv4 entries as a minimal set of CIDR blocks, one per line.

    DNS resolvers cannot block these. Returns each block with its size and malware address count.
    """
    lake_dfs = read_tables(spark, data_dir, BLOCKLISTS.lakes)
    addresses = materialize(
        union_with_label({table.name: live_urls(df) for table, df in lake_dfs.items()})
        .withColumn("first", evaluate_once(ipv4_to_long(F.col("url"))))
        .dropna(subset="first")
        .groupBy("first")
        .agg(
            F.bool_or(F.col("table_name") == MALWARE.name).cast("long").alias("weight")
        )
    )
    blocks = materialize(
        aggregate_cidr_blocks(addresses).select(
            format_cidr(F.col("first"), F.col("size")).alias("cidr"),
            F.col("first").alias("first_address"),
            F.col("size").alias("addresses"),
            F.col("weight").alias("malware_addresses"),
        )
    )
    publish_lines(
        blocks.orderBy("first_address").select("cidr"),
        resolve_output_folder(spark, location),
    )
    return blocks


def blocklist_membership_filter(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of all blocked hosts and test the archived hosts against it.

    ``maybe_blocked`` is computed from the published filter alone and has no false negatives.
    """
    lake_dfs = read_tables(spark, data_dir, BLOCKLISTS.lakes).values()
    export_folder = VersionedFolder(spark, resolve_output_folder(spark, location))
    version = export_folder.draft()
    build_filter(union_all(lake_dfs), "url").write.parquet(version.path)
    export_folder.publish(version)

    shards = spark.read.schema(FILTER_SCHEMA).parquet(export_folder.published().path)
    hosts = listings(read_table(spark, data_dir, FEED_LINES)).distinct()
    return probe_filter(shards, hosts, "host", "maybe_blocked")
