"""Line-level archive of each run's downloads, for replays, history reports and streaming.

The archive is the largest table and is append-only. It is therefore a plain Parquet directory
that is never rewritten and can serve as a streaming source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.files import FileSystem
from feedmart.model import FEED_LINES, FEED_RESPONSES
from feedmart.operators.counting import running_total
from feedmart.operators.frames import create_local_df
from feedmart.operators.records import is_http_ok, split_bodies
from feedmart.operators.skew import skew_join
from feedmart.scratch import materialize, resolve_output_folder
from feedmart.sources.dataset import flat_path, read_table, resolve_run_timestamp

# The high bits of line_no hold a source's attempt number within a run, the low bits the line index.
LINE_BITS = 32

# Identifies a download attempt, even if response ids have been reassigned.
ATTEMPT_KEY = ["source", "status", "landed_at"]


def build_new_archive_rows(
    responses: DataFrame, run_ts: datetime, archived: DataFrame
) -> DataFrame:
    """Build archive rows for attempts that got a response and are not in the run's ``archived`` rows.

    A successful body is kept in full, including empty lines, so a replay loads the same data.
    Any other attempt produces one null line. Later attempts get higher line numbers.
    """
    attempts = responses.filter(F.col("status").isNotNull()).withColumn(
        "landed_at", F.greatest("started_at", "finished_at")
    )
    archived_attempts = archived.select(
        *ATTEMPT_KEY, F.shiftright("line_no", LINE_BITS).alias("n")
    )
    archived_attempts = materialize(archived_attempts.distinct())
    archived_counts = archived_attempts.groupBy(ATTEMPT_KEY).agg(
        F.count("*").alias("known")
    )
    attempt_offsets = archived_attempts.groupBy("source").agg(
        (F.max("n") + 1).alias("taken")
    )
    new_attempts = (
        attempts.select("response_id", *ATTEMPT_KEY)
        .withColumn(
            "alike",
            F.row_number().over(Window.partitionBy(ATTEMPT_KEY).orderBy("response_id")),
        )
        .join(archived_counts, ATTEMPT_KEY, "left")
        .filter(F.col("alike") > F.coalesce("known", F.lit(0)))
    )
    ranked = running_total(
        materialize(new_attempts), F.lit(1), ["source"], ["response_id"]
    )
    attempt_no = F.coalesce("taken", F.lit(0)) + F.col("running_total") - 1
    joined = skew_join(
        ranked, materialize(attempt_offsets), ["source"], "left", keys_from=responses
    )
    attempt_numbers = materialize(
        joined.select("response_id", attempt_no.alias("try_no"))
    )
    downloads = attempts.join(attempt_numbers, "response_id").withColumns(
        {"run_ts": F.lit(run_ts), "body": F.when(is_http_ok(), F.col("body"))}
    )
    line_no = F.shiftleft("try_no", LINE_BITS) + F.col("line_no")
    lines = split_bodies(downloads, keep_empty=True).withColumn("line_no", line_no)
    return lines.select(FEED_LINES.columns)


def add_to_archive(responses: DataFrame, run_ts: datetime, data_dir: str) -> None:
    """Append a run's downloads to the archive in ``data_dir``, skipping those already archived."""
    spark = responses.sparkSession
    path = flat_path(data_dir, FEED_LINES)
    if FileSystem(spark, path).exists(path):
        archived = read_table(spark, data_dir, FEED_LINES).filter(
            F.col("run_ts") == F.lit(run_ts)
        )
    else:
        archived = create_local_df(spark, [], FEED_LINES.struct)
    build_new_archive_rows(responses, run_ts, archived).write.mode("append").parquet(
        path
    )


def archive_downloads(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Append the latest downloads to the archive at ``location``, and return the run's lines."""
    run_ts = resolve_run_timestamp(run_ts, location)
    location = resolve_output_folder(spark, location)
    add_to_archive(read_table(spark, data_dir, FEED_RESPONSES), run_ts, location)
    return read_table(spark, location, FEED_LINES).filter(
        F.col("run_ts") == F.lit(run_ts)
    )
