"""Streaming alerts on the hosts in incoming feed lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.model import (
    ADS,
    BIGINT,
    FEED_LINES,
    FEED_MANIFEST,
    MALWARE,
    MONITORING,
    TIMESTAMP,
    URL_MAPPING,
    Field,
    Table,
)
from feedmart.operators.coincidence import find_cooccurring_sightings
from feedmart.operators.frames import cached
from feedmart.operators.listings import listings
from feedmart.operators.records import deduplicate_manifest, route_to_tables
from feedmart.operators.shares import hint_shuffle_hash
from feedmart.operators.skew import (
    find_hot_keys_from_counts,
    is_hot,
    is_broadcastable,
    get_microbatch_hot_keys,
    skew_join,
)
from feedmart.scratch import materialize_bucketed, resolve_output_folder
from feedmart.sources.dataset import read_table, stream_table
from feedmart.sources.store import Store
from feedmart.streaming.memory import BatchSummary, HourlyPartitionedLog
from feedmart.streaming.tables import LiveTables, StreamJob, merge_greatest

MALVERTISING_MAX_GAP = timedelta(hours=1)

NEW_HOSTS = Table(
    MONITORING,
    "new_hosts",
    (Field("host"), Field("first_run", TIMESTAMP), Field("first_source")),
    ("host",),
)
MALVERTISING = Table(
    MONITORING,
    "malvertising",
    (
        Field("host"),
        Field("run_ts", TIMESTAMP),
        Field("malware_sources", BIGINT),
        Field("ads_sources", BIGINT),
    ),
    ("host", "run_ts"),
)
MATCHES = Table(
    MONITORING,
    "matches",
    (Field("host"), Field("run_ts", TIMESTAMP), Field("table_name"), Field("source")),
)
SIGHTINGS = Table(
    MONITORING, "sightings", (*MATCHES.fields, Field("landed_at", TIMESTAMP))
)


def build_new_hosts_job(
    store: Store, lines: DataFrame, url_mapping: DataFrame
) -> StreamJob:
    """Build a job that upserts the earliest listing of each host missing from the URL mapping."""
    tables = LiveTables(store, NEW_HOSTS.name, {NEW_HOSTS: _merge_earliest})
    known_hosts = url_mapping.select(F.col("url").alias("host")).dropna()
    if not is_broadcastable(known_hosts):
        # Bucket and sort the mapping once to avoid shuffling it in every micro-batch.
        known_hosts = materialize_bucketed(known_hosts, "host")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Picking the earliest source requires a sort, so deduplicate each feed's daily repeats first.
        per_source = batch_df.groupBy("host", "first_source").agg(
            F.min("run_ts").alias("first_run")
        )
        tables.apply(
            {
                NEW_HOSTS: _get_earliest_per_host(per_source).join(
                    known_hosts, "host", "left_anti"
                )
            }
        )

    stream_df = listings(lines, "run_ts", F.col("source").alias("first_source"))
    return StreamJob(tables, stream_df, process_batch)


def _get_earliest_per_host(df: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("first_run", "first_source")).alias("first")
    return df.groupBy("host").agg(earliest).select("host", "first.*")


def _merge_earliest(
    stored: DataFrame, changes: DataFrame, _: Sequence[str]
) -> DataFrame:
    return _get_earliest_per_host(stored.unionByName(changes))


def stream_new_host_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return incoming hosts missing from the warehouse, with the feed that listed each first."""
    store = Store(spark, resolve_output_folder(spark, location))
    url_mapping = read_table(spark, data_dir, URL_MAPPING.table)
    build_new_hosts_job(
        store, stream_table(spark, data_dir, FEED_LINES), url_mapping
    ).catch_up()
    return store.read(NEW_HOSTS)


def find_malvertising_matches(sightings: DataFrame) -> DataFrame:
    """Return the malware and ad sources of each match, keyed by host and malware run timestamp."""
    malware = sightings.filter(F.col("table_name") == MALWARE.name)
    ads = sightings.filter(F.col("table_name") == ADS.name).drop("run_ts")
    matches = find_cooccurring_sightings(
        malware, ads, MALVERTISING_MAX_GAP
    ).unionByName(
        find_cooccurring_sightings(ads, malware, MALVERTISING_MAX_GAP, ["run_ts"])
    )
    return matches.select("host", "run_ts", "table_name", "source").distinct()


def build_malvertising_job(
    store: Store, manifest: DataFrame, lines: DataFrame
) -> StreamJob:
    """Build a job that alerts on hosts co-occurring in a malware feed and a separate ad feed.

    A new match requires a new sighting, so each micro-batch checks only its own hosts and the hours
    around its landing times, however old, and recomputes counts only for the affected alerts.
    """
    tables = LiveTables(store, MALVERTISING.name, {MALVERTISING: merge_greatest})
    sighting_log = HourlyPartitionedLog(tables, SIGHTINGS, "landed_at")
    match_log = HourlyPartitionedLog(tables, MATCHES, "run_ts")
    feeds = hint_shuffle_hash(
        deduplicate_manifest(manifest).select("table_name", "source")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_summary = sighting_log.append(
            route_to_tables(batch_df, feeds, hot=get_microbatch_hot_keys(batch_df)),
            batch_id,
        )
        if not batch_summary.hours:
            return
        window_sightings = sighting_log.around(batch_summary, MALVERTISING_MAX_GAP)
        with (
            cached(_find_candidate_hosts(window_sightings, batch_summary)) as hosts,
            cached(
                _filter_candidate_sightings(window_sightings.drop("batch"), hosts)
            ) as candidates,
        ):
            match_summary = match_log.append(
                find_malvertising_matches(candidates), batch_id
            )
        with match_log.groups_of(match_summary, MALVERTISING.key) as affected_matches:
            tables.apply(
                {
                    MALVERTISING: _count_sources_by_category(
                        affected_matches.drop("batch").distinct()
                    )
                }
            )

    return StreamJob(
        tables, listings(lines, "source", "run_ts", "landed_at"), process_batch
    )


def _find_candidate_hosts(
    sightings: DataFrame, batch_summary: BatchSummary
) -> DataFrame:
    """Return ``contested`` hosts: those seen in both categories, at least once in this batch.

    ``count`` holds each host's number of sightings. Hot keys are included even if not contested, so
    that a join can handle skew without scanning the sightings again.
    """
    is_malware = F.col("table_name") == MALWARE.name
    is_candidate = (
        F.bool_or(batch_summary.is_new) & F.bool_or(is_malware) & F.bool_or(~is_malware)
    )
    hosts = sightings.groupBy("host").agg(
        is_candidate.alias("contested"), F.count("*").alias("count")
    )
    return hosts.filter(F.col("contested") | is_hot(F.col("count")))


def _filter_candidate_sightings(sightings: DataFrame, hosts: DataFrame) -> DataFrame:
    candidate_hosts = hosts.filter("contested").select("host")
    hot_keys = find_hot_keys_from_counts(hosts, ["host"])
    return skew_join(sightings, candidate_hosts, ["host"], "left_semi", hot=hot_keys)


def _count_sources_by_category(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*MALVERTISING.key).agg(
        F.count_if(F.col("table_name") == MALWARE.name).alias("malware_sources"),
        F.count_if(F.col("table_name") == ADS.name).alias("ads_sources"),
    )


def stream_malvertising_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Alert when a host appears in both a malware feed and an ad feed within an hour."""
    store = Store(spark, resolve_output_folder(spark, location))
    manifest = read_table(spark, data_dir, FEED_MANIFEST)
    build_malvertising_job(
        store, manifest, stream_table(spark, data_dir, FEED_LINES)
    ).catch_up()
    return store.read(MALVERTISING)
