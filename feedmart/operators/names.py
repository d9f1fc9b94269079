"""Extract resolvable host names from lake tables and collapse subdomains into parent rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.functions.hosts import is_resolvable, normal_form, parent_domains
from feedmart.model import ETL_TIMESTAMP_COLUMN
from feedmart.operators.frames import union_all
from feedmart.operators.incremental import high_watermark_subquery
from feedmart.operators.skew import measured, skew_join


def extract_resolvable_names(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Normalize ``url`` into ``name``, keeping only names that a DNS resolver could block."""
    names_df = df.select(
        *keep_columns, evaluate_once(normal_form(F.col("url"))).alias("name")
    )
    return names_df.filter(is_resolvable(F.col("name")))


def live_urls(lake: DataFrame) -> DataFrame:
    """Return the ``url`` of every row in a lake table's latest load."""
    return lake.filter(
        F.col(ETL_TIMESTAMP_COLUMN) == high_watermark_subquery(lake)
    ).select("url")


def get_active_names(lake_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct resolvable names from the latest load of each lake table."""
    return extract_resolvable_names(union_all(map(live_urls, lake_dfs))).distinct()


def collapse_subdomains(names_df: DataFrame) -> DataFrame:
    """Given distinct names, return those with no listed parent domain and their subdomain counts."""
    names_df = measured(names_df)
    parents_df = names_df.select(
        "name", F.explode(parent_domains(F.col("name"))).alias("parent")
    )
    covered_df = skew_join(parents_df, names_df.toDF("parent"), ["parent"], "left_semi")
    roles_df = covered_df.unpivot([], ["name", "parent"], "role", "member")
    return (
        union_all([names_df, roles_df.withColumnRenamed("member", "name")])
        .groupBy("name")
        .agg(
            F.count_if(F.col("role") == "parent").alias("covered_names"),
            F.count_if(F.col("role") == "name").alias("listed_parents"),
        )
        .filter(F.col("listed_parents") == 0)
        .drop("listed_parents")
    )
