"""Deterministic surrogate keys. Keys are hashed from values, so fact loads need no key lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.hosts import matches

# Start and length of the five groups of hex digits in a UUID.
UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
KEY_LENGTH = 36
KEY_BYTES = 16
HASH_KEY_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def null_to_blank(value: Column | str) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(value, F.lit(""))


def blank_to_null(value: Column | str) -> Column:
    """Replace ``''`` with null."""
    return F.nullif(value, F.lit(""))


def hash_key(value: Column | str) -> Column:
    """Return the MD5 of the UTF-8 value in UUID format. Null and ``''`` hash to the same key."""
    return _as_uuid(F.md5(null_to_blank(value)))


def pack_key(key: Column, value: str | None = None) -> Column:
    """Encode a key as 16 bytes, or as zero bytes if it can be derived from the ``value`` column.

    Hex strings compress poorly in shuffles. Malformed keys are kept verbatim after a 17-byte prefix.
    """
    digest = F.unhex(F.replace(key, F.lit("-")))
    verbatim = F.concat(F.lit(bytes(KEY_BYTES + 1)), key.cast("binary"))
    packed = F.when(matches(key, HASH_KEY_PATTERN), digest).otherwise(verbatim)
    return (
        F.when(key == hash_key(value), F.lit(b"")).otherwise(packed)
        if value
        else packed
    )


def unpack_key(packed: Column, value: str | None = None) -> Column:
    """Decode a key encoded by :func:`pack_key`."""
    size = F.length(packed)
    hex_digits = F.when(size == KEY_BYTES, F.lower(F.hex(packed)))
    if value:
        hex_digits = hex_digits.when(size == 0, F.md5(null_to_blank(value)))
    # One part is always empty. A conditional branch would recompute the digits for each UUID group.
    return F.concat(
        _as_uuid(hex_digits), F.substr(packed, F.lit(KEY_BYTES + 2)).cast("string")
    )


def key_name(column: str) -> str:
    """Return the name of the fact table's key column for a lake column."""
    return f"hash_key_{column}"


def mapping_columns(column: str) -> list[Column]:
    """Return the mapping table columns for a lake column: its surrogate key and its value."""
    return [hash_key(column).alias("hash_key"), blank_to_null(column).alias(column)]


def fact_columns(*columns: str) -> list[Column]:
    """Return the fact table columns: one surrogate key per lake column."""
    return [hash_key(column).alias(key_name(column)) for column in columns]


def _as_uuid(hex_digits: Column) -> Column:
    # Slicing binary is faster than slicing a string, which must scan for character boundaries.
    hex_bytes = hex_digits.cast("binary")
    groups = (
        F.substring(hex_bytes, start, size).cast("string")
        for start, size in UUID_GROUPS
    )
    return F.concat_ws("-", *groups)
