"""Plain text I/O: read downloaded feeds and export lists for DNS resolvers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.skew import measured, skew_join
from feedmart.sources.versions import VersionedFolder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of UTF-8 files as ``(file_name, line)`` rows. Large files are read in splits.

    Lines are split on LF only, so CRs are preserved. A file's leading byte-order mark is dropped.
    """
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))


def read_feed_folder(folder: str, index_df: DataFrame) -> DataFrame:
    """Read the non-empty lines of downloaded feed files and join them to their feed metadata.

    ``index_df`` has one row per ``file_name``. Its other columns, such as ``source``, replace
    ``file_name`` in the result.
    """
    lines_df = read_lines(index_df.sparkSession, folder).filter(F.col("line") != "")
    joined_df = skew_join(lines_df, measured(index_df), ["file_name"])
    return joined_df.select(*index_df.drop("file_name").columns, "line")


def publish_lines(lines_df: DataFrame, location: str) -> str:
    """Publish a single-column DataFrame as text files, replacing any export at ``location``.

    Returns the output folder. If the input is sorted, reading the files by name preserves its order.
    """
    export_folder = VersionedFolder(lines_df.sparkSession, location)
    version = export_folder.draft()
    lines_df.write.text(version.path, lineSep="\n")
    export_folder.publish(version)
    return version.path
