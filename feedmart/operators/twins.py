"""Deduplication of identical sets: sources with the same hosts, or hosts with the same sources.

Feeds mirror each other, and most hosts of a large feed appear in exactly the same feeds, so such
duplicates can be processed through a single representative. Sets are compared by fingerprint (the
set size plus a 128-bit digest), so no set ever has to be collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("digest_1", "digest_2")
FINGERPRINT_COLUMNS = (*DIGEST_COLUMNS, "members")


def compute_set_fingerprints(
    pairs: DataFrame, key_col: str, member_col: str
) -> DataFrame:
    """Fingerprint the set of ``member_col`` values per ``key_col``. ``pairs`` must be distinct."""
    digests = (
        F.bit_xor(F.xxhash64(F.lit(name), member_col)).alias(name)
        for name in DIGEST_COLUMNS
    )
    return pairs.groupBy(key_col).agg(*digests, F.count("*").alias("members"))


def select_representatives(df: DataFrame, key_col: str) -> DataFrame:
    """Group by all other columns; return the minimum ``key_col`` and the group size, ``twins``."""
    group_cols = [column for column in df.columns if column != key_col]
    return df.groupBy(group_cols).agg(
        F.min(key_col).alias(key_col), F.count("*").alias("twins")
    )
