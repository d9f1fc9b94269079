"""Reports on the contents of the blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.hosts import last_labels
from feedmart.model import (
    ADS,
    BLOCKLISTS,
    LAKE_AUDIT,
    MALWARE,
    ETL_TIMESTAMP_COLUMN,
    URL_MAPPING,
)
from feedmart.operators.frames import union_all, union_with_label
from feedmart.operators.names import extract_resolvable_names
from feedmart.operators.skew import measured, skew_join
from feedmart.operators.star import denormalize_facts
from feedmart.sources.dataset import read_lake, read_table, read_tables


def blocklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every warehouse fact, denormalized with its IP address and host."""
    return denormalize_facts(read_tables(spark, data_dir, BLOCKLISTS.warehouse))


def categorize_hosts(urls: DataFrame, ads: DataFrame, malware: DataFrame) -> DataFrame:
    """Categorize each URL mapping row by the facts referencing it, with their last load time."""
    fact_stats = (
        union_with_label({ADS.name: ads, MALWARE.name: malware})
        .groupBy(F.col("hash_key_url").alias("hash_key"))
        .agg(
            F.count_if(F.col("table_name") == ADS.name).alias("address_count"),
            F.bool_or(F.col("table_name") == MALWARE.name).alias("is_malware"),
            F.max(ETL_TIMESTAMP_COLUMN).alias("last_loaded"),
        )
    )
    is_ad = F.col("address_count") > 0
    is_malware = F.col("is_malware")
    category = (
        F.when(is_ad & is_malware, "both")
        .when(is_ad, ADS.name)
        .when(is_malware, MALWARE.name)
        .otherwise("none")
    )
    return (
        urls.join(fact_stats, "hash_key", "left")
        .select(
            "hash_key",
            "url",
            category.alias("category"),
            "address_count",
            "last_loaded",
        )
        .fillna(0, "address_count")
    )


def host_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every known host as advertising, malware, both or neither."""
    tables = (URL_MAPPING.table, ADS.fact.table, MALWARE.fact.table)
    return categorize_hosts(*read_tables(spark, data_dir, tables).values())


def find_delisted(lake: DataFrame, audit: DataFrame) -> DataFrame:
    """Return entries absent from their table's latest load, with the number of loads missed.

    ``lake`` is the union of all lake tables, labeled by ``table_name``. Missed loads are counted
    on a timeline with one row per table and run, which is then joined to the entries.
    """
    lake_rows = lake.filter(F.col(ETL_TIMESTAMP_COLUMN).isNotNull()).withColumnRenamed(
        ETL_TIMESTAMP_COLUMN, "last_seen"
    )
    loads = audit.filter(F.col("inserting_row_count") > 0).withColumnRenamed(
        ETL_TIMESTAMP_COLUMN, "last_seen"
    )
    run_key = ["table_name", "last_seen"]
    later_runs_window = (
        Window.partitionBy("table_name")
        .orderBy(F.desc("last_seen"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = (
        union_with_label(
            {"lake": lake_rows.select(run_key), "audit": loads.select(run_key)}, "side"
        )
        .groupBy(run_key)
        .agg(
            *(
                F.bool_or(F.col("side") == side).alias(side)
                for side in ("lake", "audit")
            )
        )
        .select(
            *run_key,
            F.count_if("audit").over(later_runs_window).alias("missed_runs"),
            F.bool_or("lake").over(later_runs_window).alias("superseded"),
        )
        .filter("superseded")
    )
    value_cols = BLOCKLISTS.value_columns
    entries = (
        lake_rows.fillna("", value_cols)
        .groupBy("table_name", *value_cols)
        .agg(F.max("last_seen").alias("last_seen"))
    )
    delisted = skew_join(entries, measured(timeline), run_key, keys_from=lake_rows)
    return delisted.select("table_name", *value_cols, "last_seen", "missed_runs")


def delisted_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries removed from the feeds, with the number of loads since they were last seen."""
    return find_delisted(
        read_lake(spark, data_dir), read_table(spark, data_dir, LAKE_AUDIT)
    )


def count_hosts_by_domain(lake: DataFrame) -> DataFrame:
    """Count distinct resolvable hostnames per domain, per TLD and overall; ``''`` marks totals."""
    name = F.col("name")
    hostnames = (
        extract_resolvable_names(lake, "table_name")
        .groupBy(name)
        .agg(
            F.bool_or(F.col("table_name") == ADS.name).alias("is_ad"),
            F.bool_or(F.col("table_name") == MALWARE.name).alias("is_malware"),
        )
    )
    # A rollup over empty input has no grand total, so always add one row with a null name.
    placeholder = lake.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("is_ad")
    )
    return (
        union_all([hostnames, placeholder])
        .withColumns({"tld": last_labels(name, 1), "domain": last_labels(name, 2)})
        .rollup("tld", "domain")
        .agg(
            F.count_if("is_ad").alias("ads_names"),
            F.count_if("is_malware").alias("malware_names"),
            F.count(name).alias("all_names"),
            F.grouping("tld").alias("overall"),
        )
        .filter(F.col("tld").isNotNull() | (F.col("overall") == 1))
        .drop("overall")
        .fillna("")
    )


def domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked hosts per domain, per top-level domain and overall, for ads and malware."""
    return count_hosts_by_domain(read_lake(spark, data_dir))
