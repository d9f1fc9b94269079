"""Reports on download outcomes and their consistency with the manifest and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.keys import null_to_blank
from feedmart.functions.lines import feed_format
from feedmart.functions.measures import micros_between, to_minutes
from feedmart.model import BLOCKLISTS, FEED_LINES, FEED_MANIFEST, FEED_RESPONSES, Model
from feedmart.operators.frames import union_all
from feedmart.operators.listings import get_latest_snapshots, listings
from feedmart.operators.records import is_declared_table, is_http_ok, split_bodies
from feedmart.operators.skew import measured, skew_join
from feedmart.scratch import materialize
from feedmart.sources.dataset import read_table, read_tables


def describe_downloads(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the download outcome, body size and body MD5 for each manifest row."""
    body = F.when(is_http_ok(), null_to_blank("body"))
    response_stats = responses.select(
        "source",
        "status",
        F.octet_length(body).cast("long").alias("body_bytes"),
        F.md5(body).alias("body_md5"),
    )
    outcome = (
        F.when(is_http_ok(), "ok")
        .when(F.col("status").isNull(), "no_answer")
        .otherwise("skipped")
    )
    return skew_join(manifest, response_stats, ["source"], "left").select(
        "source_pos",
        "source",
        "status",
        outcome.alias("outcome"),
        feed_format(F.col("source")).alias("feed_format"),
        "body_bytes",
        "body_md5",
    )


def check_manifest(
    manifest: DataFrame, responses: DataFrame, model: Model = BLOCKLISTS
) -> DataFrame:
    """Return one row per source and failed check, with its manifest and response row counts."""
    manifest_stats = (
        manifest.groupBy("source", "table_name")
        .count()
        .groupBy("source")
        .agg(
            F.sum("count").alias("manifest_rows"),
            F.count("*").alias("tables"),
            F.bool_and(is_declared_table(model)).alias("all_known"),
        )
    )
    response_stats = responses.groupBy("source").agg(
        F.count("*").alias("response_rows"),
        F.count("status").alias("answers"),
        F.count_if(is_http_ok()).alias("successes"),
    )
    in_manifest = F.col("manifest_rows") > 0
    checks = {
        "unknown_table": ~F.col("all_known"),
        "listed_twice": F.col("manifest_rows") > F.col("tables"),
        "several_tables": F.col("tables") > 1,
        "no_answer": in_manifest & (F.col("answers") == 0),
        "failed": in_manifest & (F.col("answers") > 0) & (F.col("successes") == 0),
        "unlisted": ~in_manifest,
    }
    problems = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return (
        manifest_stats.join(response_stats, "source", "full")
        .fillna(0)
        .select(
            "source",
            F.explode(problems).alias("problem"),
            "manifest_rows",
            "response_rows",
        )
        .filter(F.col("problem").isNotNull())
    )


def manifest_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the manifest against the downloads for unknown tables, duplicates and failed feeds."""
    return check_manifest(
        *read_tables(spark, data_dir, (FEED_MANIFEST, FEED_RESPONSES)).values()
    )


def summarize_server_timings(responses: DataFrame) -> DataFrame:
    """Aggregate download counts, failure counts and valid durations (in minutes) per server."""
    micros = micros_between("started_at", "finished_at")
    duration = F.when(micros >= 0, micros)
    return responses.groupBy(
        F.regexp_extract("source", "://([^/]*)", 1).alias("server")
    ).agg(
        F.count("*").alias("downloads"),
        (F.count("*") - F.count_if(is_http_ok())).alias("failed"),
        F.count(duration).alias("timed"),
        to_minutes(F.sum(duration)).alias("total_min"),
        to_minutes(F.max(duration)).alias("longest_min"),
    )


def server_download_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report download failures and durations in minutes for each feed server."""
    return summarize_server_timings(read_table(spark, data_dir, FEED_RESPONSES))


def compare_with_archive(
    responses: DataFrame, lines: DataFrame, factor: float
) -> DataFrame:
    """Return successful responses that deviate from their source's latest archived snapshot.

    Each response is checked independently because a load ingests all of them. ``finding`` is
    ``emptied`` if there are no hosts, ``shrunk`` or ``swollen`` if the host count changed by more
    than ``factor``, or ``replaced`` if the count is plausible but less than ``1 / factor`` of the
    previous hosts remain.
    """
    response_key = ["response_id", "source"]
    ok_responses = responses.filter(is_http_ok()).select(
        *response_key, "status", "body"
    )
    archived_hosts = materialize(
        listings(get_latest_snapshots(lines), "source").distinct()
    )
    baseline = measured(
        archived_hosts.groupBy("source").agg(F.count("*").alias("previous_hosts"))
    )
    downloaded_hosts = materialize(
        listings(split_bodies(ok_responses), *response_key).distinct()
    )
    flagged_archive = archived_hosts.withColumn("kept", F.lit(True))
    joined = skew_join(downloaded_hosts, flagged_archive, ["source", "host"], "left")
    counts = (
        union_all([ok_responses.select(response_key), joined])
        .groupBy(response_key)
        .agg(F.count("host").alias("hosts"), F.count("kept").alias("kept_hosts"))
    )
    prev_count, host_count, retained_count = map(
        F.col, ("previous_hosts", "hosts", "kept_hosts")
    )
    finding = (
        F.when(host_count == 0, "emptied")
        .when(host_count * factor < prev_count, "shrunk")
        .when(host_count > prev_count * factor, "swollen")
        .when(retained_count * factor < prev_count, "replaced")
    )
    return (
        skew_join(counts, baseline, ["source"], keys_from=responses)
        .filter(finding.isNotNull())
        .select(
            *response_key,
            prev_count,
            host_count,
            retained_count,
            finding.alias("finding"),
        )
    )


def suspect_downloads(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Detect error pages and truncated bodies returned with HTTP 200 before they are loaded."""
    responses, lines = read_tables(
        spark, data_dir, (FEED_RESPONSES, FEED_LINES)
    ).values()
    return compare_with_archive(responses, lines, factor)
