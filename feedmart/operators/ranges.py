"""Aggregate IPv4 addresses into the minimal set of CIDR blocks that covers them exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.functions.hosts import matches
from feedmart.operators.frames import union_all
from feedmart.scratch import materialize

OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS_BITS = 32
# Address bits merged per pass, which limits each group to 256 blocks.
BITS_PER_PASS = 8


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 address to a long, or null if it is invalid or has leading zeros."""
    octets = (
        F.split_part(address, F.lit("."), F.lit(position)).cast("long")
        for position in (4, 3, 2, 1)
    )
    address_long = sum(octet * 256**power for power, octet in enumerate(octets))
    return F.when(
        matches(address, rf"{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}"), address_long
    )


def format_cidr(start_address: Column, block_size: Column) -> Column:
    """Format a block in CIDR notation, e.g. ``10.0.4.8/30``."""
    octets = (
        F.shiftright(start_address, bits).bitwiseAND(255) for bits in (24, 16, 8, 0)
    )
    return F.concat_ws(
        "/", F.concat_ws(".", *octets), ADDRESS_BITS - F.bit_count(block_size - 1)
    )


def aggregate_cidr_blocks(addresses_df: DataFrame) -> DataFrame:
    """Aggregate addresses into CIDR blocks with ``first``, ``size`` and summed ``weight``.

    The input must hold distinct numeric addresses in ``first``. Each is assigned to the largest
    fully populated, aligned block that contains it. Each pass merges blocks within one more octet,
    and only blocks that span the whole octet continue to the next pass.
    """
    pending_df, finalized_dfs = addresses_df, []
    for bits in range(0, ADDRESS_BITS, BITS_PER_PASS):
        merged_df = materialize(_merge_adjacent_blocks(pending_df, 1 << bits))
        fills_group = F.col("size") == 1 << (bits + BITS_PER_PASS)
        finalized_dfs.append(merged_df.filter(~fills_group))
        pending_df = merged_df.filter(fills_group)
        if pending_df.isEmpty():
            break
    return union_all([*finalized_dfs, pending_df])


def _merge_adjacent_blocks(blocks_df: DataFrame, block_size: int) -> DataFrame:
    """Merge adjacent blocks of ``block_size`` addresses within each aligned group of 256 blocks."""
    start_address = F.col("first")
    block_index = F.col("place")

    def merged_size_if_full(num_blocks: int) -> Column:
        # Blocks are sorted and distinct, so a range is full if both ends are at the expected index.
        range_start = start_address - start_address % (num_blocks * block_size)
        start_index = block_index - ((start_address - range_start) / block_size).cast(
            "int"
        )
        has_last_block = (
            F.get("firsts", start_index + num_blocks - 1)
            == range_start + (num_blocks - 1) * block_size
        )
        return F.when(
            (F.get("firsts", start_index) == range_start) & has_last_block,
            F.lit(num_blocks * block_size).cast("long"),
        )

    largest_size = F.coalesce(
        *(merged_size_if_full(1 << bits) for bits in range(BITS_PER_PASS, -1, -1))
    )
    return (
        blocks_df.groupBy(start_address - start_address % (block_size << BITS_PER_PASS))
        .agg(F.sort_array(F.collect_list(F.struct("first", "weight"))).alias("members"))
        .select("members", evaluate_once(F.col("members.first")).alias("firsts"))
        .select("firsts", F.posexplode("members").alias("place", "member"))
        .select("firsts", "place", "member.*")
        .withColumn("size", largest_size)
        .groupBy((start_address - start_address % F.col("size")).alias("first"), "size")
        .agg(F.sum("weight").alias("weight"))
    )
