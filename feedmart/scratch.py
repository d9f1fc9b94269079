"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedmart.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For Parquet files rewritten on every run. Snappy, the default, cannot compress hash keys.
HIGH_COMPRESSION_CODEC = "zstd"

# A task writes up to MAX_OPEN_FILES partitions at once; beyond that, Spark sorts the remaining
# rows by partition. Parquet's default single-file buffer size is split across the open files.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 128 * 2**20 // MAX_OPEN_FILES


def is_local_mode(spark: SparkSession) -> bool:
    """Return True if all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-"))
        folder = sc.getCheckpointDir()
    return f"{folder.rstrip('/')}/feedmart"


def resolve_output_folder(spark: SparkSession, location: str | None = None) -> str:
    """Return ``location`` if given, otherwise a unique output path in the shared folder."""
    return location or f"{get_shared_folder(spark)}/output/{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, *partition_by: str, codec: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss, has no lineage, supports column pruning,
    and has accurate size statistics for join planning. It lasts until the application ends.
    """
    spark = df.sparkSession
    folder = _create_work_folder(spark)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        with _enable_concurrent_writers(spark):
            writer.parquet(folder, compression=codec)
    else:
        writer.parquet(folder, compression=codec)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_bucketed(df: DataFrame, join_key: str) -> DataFrame:
    """Like :func:`materialize`, but write sorted buckets so joins on ``join_key`` avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"feedmart_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(num_buckets, join_key)
        .write.bucketBy(num_buckets, join_key)
        .sortBy(join_key)
    )
    writer.saveAsTable(table_name, "parquet", path=_create_work_folder(spark))
    bucketed_df = spark.table(table_name)
    # The DataFrame already has the bucket metadata, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so partitioned writes can skip the sort."""
    previous_value = spark.conf.get(OPEN_FILES_SETTING)
    # Spark falls back to sorting when the limit is reached, not when it is exceeded.
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES + 1)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_value)


def _create_work_folder(spark: SparkSession) -> str:
    parent = f"{get_shared_folder(spark)}/work"
    return FileSystem(spark, parent).new_temporary_folder(parent)
