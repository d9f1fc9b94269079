"""Reports on parser output and on feed content that its simple rules misinterpret."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.functions.hosts import IP_ADDRESS_PATTERN, matches
from feedmart.functions.lines import (
    BYTE_ORDER_MARK,
    HOSTS_COMMENT,
    INDENT_PATTERN,
    ADBLOCK_RULE_PATTERN,
    feed_format,
    is_adblock,
    classify_line,
    classify_listing_action,
    split_tokens,
)
from feedmart.model import BLOCKLISTS, FEED_LINES, FEED_MANIFEST, FEED_RESPONSES, Model
from feedmart.operators.counting import count_distinct_lines
from feedmart.operators.listings import listings
from feedmart.operators.records import (
    map_tokens_to_fields,
    filter_successful_downloads,
    is_declared_table,
    is_http_ok,
    route_to_tables,
    split_bodies,
    tokenize,
)
from feedmart.operators.skew import measured, prefilter_by_keys
from feedmart.sources.dataset import read_table, read_tables

LINE_CLASSES = ("blank", "comment", "rule", "plain")


def parse_records_with_lineage(
    manifest: DataFrame, lines: DataFrame, model: Model = BLOCKLISTS
) -> DataFrame:
    """Return one record per manifest row and archived line, deduplicating redelivered lines."""
    deduped = (
        filter_successful_downloads(lines, "line")
        .select("source", "run_ts", "line_no", "line")
        .distinct()
    )
    routed = route_to_tables(
        tokenize(deduped), manifest.filter(is_declared_table(model)), keys_from=lines
    )
    return map_tokens_to_fields(routed, model).select(
        "source_pos", "run_ts", "line_no", "table_name", "source", *model.value_columns
    )


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived lines into records for each feed's table, with line-level lineage."""
    return parse_records_with_lineage(
        *read_tables(spark, data_dir, (FEED_MANIFEST, FEED_LINES)).values()
    )


def parse_responses_strictly(responses: DataFrame) -> DataFrame:
    """Return the distinct ``(source, ip, url)`` entries that the feeds actually block.

    An Adblock rule must start its line, ignoring indentation. A hosts file line ends at its first
    ``#`` and is either a bare host or an IP address followed by any number of hosts.
    """
    body = F.col("body")
    line = F.col("line")
    tokens = F.col("tokens")
    body_no_bom = F.when(
        body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    parsed_tokens = F.when(
        is_adblock(F.col("source")),
        F.regexp_extract_all(line, F.lit(INDENT_PATTERN + ADBLOCK_RULE_PATTERN), 1),
    ).otherwise(split_tokens(F.substring_index(line, HOSTS_COMMENT, 1)))
    is_bare_host = F.size(tokens) == 1
    first_token = F.get(tokens, 0)
    remaining_tokens = F.slice(tokens, 2, F.size(tokens))
    ip = F.when(is_bare_host, "").otherwise(first_token)
    hosts = F.when(is_bare_host, tokens).when(
        matches(first_token, IP_ADDRESS_PATTERN), remaining_tokens
    )
    return (
        split_bodies(
            filter_successful_downloads(responses, "body").select(
                "source", body_no_bom.alias("body")
            )
        )
        .select("source", evaluate_once(parsed_tokens).alias("tokens"))
        .select("source", ip.alias("ip"), F.explode(hosts).alias("url"))
        .distinct()
    )


def strict_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse downloads strictly, skipping inline comments and allow rules but keeping aliases."""
    return parse_responses_strictly(read_table(spark, data_dir, FEED_RESPONSES))


def profile_formats(lines: DataFrame) -> DataFrame:
    """Count lines by class per source, flagging sources that mostly use the other format."""
    classified = lines.filter(is_http_ok()).withColumn(
        "class", evaluate_once(classify_line(F.col("line")))
    )
    class_conditions = {
        f"{name}_lines": F.col("class") == name for name in LINE_CLASSES
    }
    source = F.col("source")
    rule_count = F.col("rule_lines")
    plain_count = F.col("plain_lines")
    return (
        count_distinct_lines(classified, ["source", "run_ts"], **class_conditions)
        .groupBy(source, feed_format(source).alias("feed_format"))
        .agg(*(F.sum(name).alias(name) for name in class_conditions))
        .withColumn(
            "mismatch",
            F.when(is_adblock(source), plain_count > rule_count).otherwise(
                rule_count > plain_count
            ),
        )
    )


def feed_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feeds whose content does not match the format inferred from their URL."""
    return profile_formats(read_table(spark, data_dir, FEED_LINES))


def find_wrongly_blocked(lines: DataFrame) -> DataFrame:
    """Return hosts found in allow rules or commented-out rules, with source counts per intent.

    These hosts are cheap to find. If there are few, all others are filtered out before the shuffle.
    """
    intent = F.col("intent")
    classified = lines.withColumn(
        "intent", classify_listing_action(F.col("source"), F.col("line"))
    )
    candidate_hosts = measured(
        listings(classified.filter(intent != "block")).distinct()
    )
    allow_count, disabled_count, block_count = (
        F.count_if(intent == action) for action in ("allow", "disabled", "block")
    )
    return (
        prefilter_by_keys(
            listings(classified, "source", intent), candidate_hosts, ["host"]
        )
        .distinct()
        .groupBy("host")
        .agg(
            allow_count.alias("allowing_sources"),
            disabled_count.alias("disabling_sources"),
            block_count.alias("blocking_sources"),
            F.when(block_count > 0, "conflict")
            .otherwise("never_blocked")
            .alias("finding"),
        )
        .filter(F.col("allowing_sources") + F.col("disabling_sources") > 0)
    )


def wrongly_blocked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts loaded as blocked against a feed's intent, and whether any feed blocks them."""
    return find_wrongly_blocked(read_table(spark, data_dir, FEED_LINES))
