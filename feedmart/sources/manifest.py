"""Readers for configuration files: the feed-to-table manifest and the warehouse load targets."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.files import FileSystem
from feedmart.model import BLOCKLISTS, FEED_MANIFEST, Model, Target
from feedmart.operators.constraints import enforce_schema


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed manifest as ``(source_pos, table_name, source)`` rows.

    A ``.json`` file maps table names to lists of URLs, and positions follow the file's order.
    Any other path is read as a Parquet table, for manifests too large to edit by hand.
    """
    if not path.endswith(".json"):
        return enforce_schema(spark.read.parquet(path), FEED_MANIFEST)
    sources_by_table = F.from_json(
        "value", "map<string,array<string>>", {"mode": "FAILFAST"}
    )
    feeds = F.transform(
        F.map_entries(sources_by_table),
        lambda entry: F.transform(
            F.array_compact(entry["value"]),
            lambda source: F.struct(
                entry["key"].alias("table_name"), source.alias("source")
            ),
        ),
    )
    exploded_feeds = F.posexplode(F.flatten(F.array_compact(feeds))).alias(
        "position", "feed"
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(exploded_feeds)
        .select(F.col("position").cast("long").alias("source_pos"), "feed.*")
    )


def read_targets(
    spark: SparkSession, path: str, model: Model = BLOCKLISTS
) -> list[Target]:
    """Read the ordered warehouse load targets from a JSON mapping of schema to table names."""
    targets_by_name = {target.table.full_name: target for target in model.targets}
    config = json.loads(FileSystem(spark, path).read_text(path))
    names = dict.fromkeys(
        f"{schema}.{name}" for schema, tables in config.items() for name in tables
    )
    if unknown_names := [name for name in names if name not in targets_by_name]:
        raise ValueError(f"{path} names unknown tables: {', '.join(unknown_names)}")
    return [targets_by_name[name] for name in names]
