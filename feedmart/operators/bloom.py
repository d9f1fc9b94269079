"""A distributed Bloom filter, stored as a table so no single machine has to hold or build it.

Each value sets a few bits in one 64-bit word, so a lookup is a single equi-join on the word index.
The index is ``xxhash64(value) mod words``; bit positions come from the lowest 6-bit groups of the
hash of that hash. The table has one row per shard of consecutive words.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import bit_mask, floor_div

FILTER_SCHEMA = "shard BIGINT, words BIGINT, bits ARRAY<BIGINT>"
WORDS_PER_SHARD = 4096

# Two bytes per member, for a false positive rate of about 0.4%.
MEMBERS_PER_WORD = 4
BITS_PER_VALUE = 6


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from a column's non-null values. Input need not be deduplicated."""
    non_null_df = df.filter(F.col(column).isNotNull())
    (cardinality,) = non_null_df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column))
    ).first()
    num_words = max(math.ceil(cardinality / MEMBERS_PER_WORD), 64)
    masks_df = non_null_df.select(
        _word_index(column, num_words).alias("word"), _bit_mask(column).alias("bits")
    )
    zero_words_df = df.sparkSession.range(num_words).select("id", F.lit(0).cast("long"))
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return (
        masks_df.union(zero_words_df)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(floor_div(F.col("word"), WORDS_PER_SHARD).alias("shard"))
        .agg(
            F.lit(num_words).cast("long").alias("words"),
            sorted_words["bits"].alias("bits"),
        )
    )


def probe_filter(
    filter_df: DataFrame, values_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` to distinct values: true for all members and for rare false positives."""
    (num_words,) = filter_df.select("words").first()
    words_df = filter_df.select(
        "shard", F.posexplode("bits").alias("place", "stored")
    ).select(
        (F.col("shard") * WORDS_PER_SHARD + F.col("place")).alias("word"), "stored"
    )
    missing_bits = _bit_mask(column).bitwiseAND(F.bitwise_not("stored"))
    return (
        values_df.withColumn("word", _word_index(column, num_words))
        .join(words_df, "word")
        .select(*values_df.columns, (missing_bits == 0).alias(output_col))
    )


def _word_index(column: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_words))


def _bit_mask(column: str) -> Column:
    digest = F.xxhash64(F.xxhash64(column))
    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        (bit_mask(F.shiftright(digest, 6 * index)) for index in range(BITS_PER_VALUE)),
    )
