"""Per-feed cost report: download and load time compared with the records contributed."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import select_by_key
from feedmart.functions.measures import MICROS_PER_MINUTE, micros_between
from feedmart.model import BLOCKLISTS, FEED_MANIFEST, FEED_RESPONSES, Model
from feedmart.operators.records import deduplicate_manifest, parse_response_records
from feedmart.operators.skew import skew_join
from feedmart.plans.lake import LakeLoad
from feedmart.scratch import materialize
from feedmart.sources.dataset import open_store_for_run, read_tables
from feedmart.sources.store import Store


def load_and_measure_costs(
    store: Store,
    manifest: DataFrame,
    responses: DataFrame,
    run_ts: datetime,
    model: Model = BLOCKLISTS,
) -> DataFrame:
    """Load the lake, and return each feed's record count, new record count and timings in minutes.

    ``new_records`` counts distinct records not already in the lake, even if other feeds also supply
    them. A table's feeds load together, so ``load_min`` is ``table_min`` prorated by record count.
    """
    started_at = datetime.now(UTC)
    feeds = deduplicate_manifest(manifest, model)
    records = materialize(parse_response_records(responses, feeds, model))
    load = LakeLoad.prepare(store, feeds, records, model)
    steps = load.publish(model.lakes, run_ts)
    table_minutes = {
        s.table_name: (s.load_timestamp - started_at) / timedelta(minutes=1)
        for s in steps
    }
    minutes_per_record = {
        name: table_minutes[name] / max(n, 1)
        for name, n in load.ledger.accepted.items()
    }

    # Use a struct as the join key, so that null fields compare equal.
    record_key = F.struct("table_name", *model.value_columns).alias("record")
    new_keys = materialize(
        load.ledger.records.filter(F.col("copies") == 0).select(record_key)
    )
    valid_records = records.filter(~F.col("too_long")).select("last_pos", record_key)
    new_records = skew_join(valid_records, new_keys, ["record"], "left_semi").distinct()
    download_micros = F.greatest(micros_between("started_at", "finished_at"), F.lit(0))
    download_times = responses.groupBy("source").agg(
        F.sum(download_micros).alias("micros")
    )

    def lookup_by_table(values: dict[str, float]) -> Column:
        return select_by_key(
            F.col("table_name"), {name: F.lit(value) for name, value in values.items()}
        )

    return (
        feeds.join(load.ledger.feeds.select("last_pos", "accepted"), "last_pos", "left")
        .join(new_records.groupBy("last_pos").count(), "last_pos", "left")
        .join(download_times, "source", "left")
        .fillna(0)
        .select(
            "table_name",
            "source",
            F.col("accepted").alias("records"),
            F.col("count").alias("new_records"),
            (F.col("micros") / MICROS_PER_MINUTE).alias("download_min"),
            (F.col("accepted") * lookup_by_table(minutes_per_record)).alias("load_min"),
            lookup_by_table(table_minutes).alias("table_min"),
        )
    )


def feed_run_costs(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Load the lake, and report each feed's download and load minutes with its new record count."""
    store, run_ts = open_store_for_run(
        spark, data_dir, BLOCKLISTS.lakes, location, run_ts
    )
    inputs = read_tables(spark, data_dir, (FEED_MANIFEST, FEED_RESPONSES)).values()
    return load_and_measure_costs(store, *inputs, run_ts)
