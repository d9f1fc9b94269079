"""Compute the change set for a lake load with one pass over the feeds and one shuffle.

The audit reports a table's row count after each feed, as if feeds were loaded sequentially. This
needs no loop: a record only affects the count at the first manifest position where it appears,
adding one row and removing its stored copies. These row count deltas are called movements.
The stored rows form the initial delta, whose position is null and therefore sorts first.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedmart.functions.columns import total
from feedmart.model import ETL_TIMESTAMP_COLUMN, Table
from feedmart.operators.counting import line_bitmap_agg, line_bitmap_bucket
from feedmart.operators.frames import Tables, union_all, union_with_label
from feedmart.operators.incremental import with_etl_timestamp
from feedmart.operators.skew import measured, skew_join
from feedmart.scratch import HIGH_COMPRESSION_CODEC, materialize


@dataclass(frozen=True)
class RecordChangeSet:
    """A run's length-checked records compared with the rows already stored in ``lakes``.

    Duplicate records and the rows of a very large feed are partially aggregated before the
    shuffle, so neither causes skew.

    ``entries`` has one row per distinct incoming or stored record, one per feed that produced
    records, and one per table summarizing its stored rows. ``accepted`` holds the number of valid
    records per table.
    """

    lakes: Tables
    entries: DataFrame
    accepted: Mapping[str, int]

    @classmethod
    def tally(
        cls, records_df: DataFrame, lakes: Tables, archived: bool = False
    ) -> RecordChangeSet:
        """Aggregate by record and by feed in one pass, and materialize to shared scratch storage.

        Archived lines may have been delivered twice but must count once. With ``archived``, feeds
        are counted by distinct line number, using one bitmap row per 64 line numbers.
        """

        def count_lines(condition: Column) -> Column:
            return (
                F.bit_count(line_bitmap_agg(condition))
                if archived
                else F.count_if(condition)
            )

        too_long = F.col("too_long")
        source = F.col("source")
        # Keep the source only on rejected records, so accepted ones are deduplicated across feeds.
        incoming_df = records_df.withColumn("source", F.when(too_long, source))
        record_keys = [*_record_columns(lakes), "source"]
        feed_keys = ["table_name", "last_pos", "times_listed"]
        if archived:
            incoming_df = incoming_df.select("*", line_bitmap_bucket())
            feed_keys = [*feed_keys, "word"]
        observation = Observation()
        feed_accepted_count = F.when(~F.col("is_record"), F.col("accepted"))
        accepted_totals = (
            total(F.when(F.col("table_name") == lake.name, feed_accepted_count)).alias(
                lake.name
            )
            for lake in lakes
        )
        entries_df = materialize(
            _union_with_stored(incoming_df, lakes)
            .groupingSets(
                [record_keys, feed_keys], *dict.fromkeys(record_keys + feed_keys)
            )
            .agg(
                (F.grouping("source") == 0).alias("is_record"),
                F.min("first_pos").alias("first_pos"),
                F.count("stored").alias("copies"),
                F.max(ETL_TIMESTAMP_COLUMN).alias(ETL_TIMESTAMP_COLUMN),
                count_lines(~too_long).alias("accepted"),
                count_lines(too_long).alias("rejected"),
            )
            .observe(observation, *accepted_totals),
            codec=HIGH_COMPRESSION_CODEC,
        )
        return cls(lakes, entries_df, observation.get)

    @property
    def records(self) -> DataFrame:
        """Valid records, each with its ``first_pos`` in the manifest and stored ``copies`` count."""
        return self.entries.filter(F.col("is_record") & F.col("source").isNull())

    @property
    def rejects(self) -> DataFrame:
        """Distinct records per ``source`` that exceed a length limit."""
        return self.entries.filter(F.col("source").isNotNull())

    @property
    def feeds(self) -> DataFrame:
        """The ``accepted`` and ``rejected`` counts of feeds with records, by ``last_pos``."""
        return self.entries.filter(F.col("last_pos").isNotNull())

    def upserted(self, lake: Table, run_ts: datetime) -> DataFrame:
        """Return the lake table with one new row per incoming record and all other rows unchanged.

        Nearly all rows come from the change set itself. Only stored duplicates absent from this
        run are read from the table, so that each keeps its own ETL timestamp. New and existing rows
        go to separate tasks and thus separate files, which lets a watermark filter skip old files.
        """
        records_df = self.records.filter(F.col("table_name") == lake.name)
        is_incoming = F.col("first_pos").isNotNull()
        incoming_df = with_etl_timestamp(records_df.filter(is_incoming), run_ts)
        stored_unique_df = records_df.filter(~is_incoming & (F.col("copies") == 1))
        # Join on a struct because struct equality is null-safe for its fields.
        join_key = F.struct(*lake.key).alias("record")
        duplicate_keys_df = measured(
            records_df.filter(~is_incoming & (F.col("copies") > 1)).select(join_key)
        )
        stored_duplicates_df = skew_join(
            self.lakes[lake].select("*", join_key),
            duplicate_keys_df,
            ["record"],
            "left_semi",
        )
        return union_all(
            df.select(lake.columns)
            for df in (incoming_df, stored_unique_df, stored_duplicates_df)
        )

    def movements(self) -> DataFrame:
        """Return row count deltas (``growth``) and ``accepted`` counts by manifest ``position``."""
        is_record = F.col("is_record")
        stored_count = F.col("copies")
        return self.entries.filter(~is_record | (F.col("accepted") > 0)).select(
            "table_name",
            F.coalesce("last_pos", "first_pos").alias("position"),
            F.when(is_record, 1 - stored_count).otherwise(stored_count).alias("growth"),
            F.when(~is_record, F.col("accepted")).alias("accepted"),
        )


def compute_archive_changes(records_df: DataFrame, lakes: Tables) -> DataFrame:
    """Compute :meth:`RecordChangeSet.movements` for multiple archived runs in one pass.

    Each delta uses its run's timestamp as the ETL timestamp. Redelivered lines count once.
    """
    incoming_df = records_df.filter(~F.col("too_long")).select(
        "*", line_bitmap_bucket()
    )
    record_keys = _record_columns(lakes)
    line_bucket_keys = ["table_name", "run_ts", "last_pos", "word"]
    # Pack run and position into one number: a struct would force a sort-based aggregation.
    load_order = F.unix_micros("run_ts").cast("decimal(18)") * F.lit(
        Decimal(2**64)
    ) + F.col("first_pos")
    is_record = F.grouping("word") == 1
    stored_count = F.count("stored")
    return (
        _union_with_stored(incoming_df, lakes)
        .groupingSets(
            [record_keys, line_bucket_keys],
            *dict.fromkeys(record_keys + line_bucket_keys),
        )
        .agg(
            is_record.alias("is_record"),
            F.min("run_ts").alias(ETL_TIMESTAMP_COLUMN),
            F.min_by("first_pos", load_order).alias("first_pos"),
            F.when(is_record, 1 - stored_count).otherwise(stored_count).alias("growth"),
            F.when(~is_record, F.bit_count(line_bitmap_agg(F.lit(True)))).alias(
                "accepted"
            ),
        )
        .filter(~F.col("is_record") | F.col(ETL_TIMESTAMP_COLUMN).isNotNull())
        .withColumn("position", F.coalesce("last_pos", "first_pos"))
        .select("table_name", ETL_TIMESTAMP_COLUMN, "position", "growth", "accepted")
    )


def _record_columns(lakes: Tables) -> list[str]:
    return [
        "table_name",
        *dict.fromkeys(column for lake in lakes for column in lake.key),
    ]


def _union_with_stored(incoming_df: DataFrame, lakes: Tables) -> DataFrame:
    stored_df = union_with_label({lake.name: df for lake, df in lakes.items()})
    return union_all([incoming_df, stored_df.withColumn("stored", F.lit(True))])
