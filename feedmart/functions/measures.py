"""Helpers for timestamps, durations and numeric metrics."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.columns import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros_to_datetime(micros: int | None) -> datetime | None:
    """Convert ``unix_micros`` to a UTC datetime. Collecting a timestamp would give local time."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed ``end - start`` in microseconds, independent of the session time zone."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_minutes(micros: Column) -> Column:
    """Convert microseconds to minutes with two decimal places, rounding ties up."""
    micros_per_hundredth = MICROS_PER_MINUTE // 100
    return floor_div(micros + micros_per_hundredth // 2, micros_per_hundredth) / 100


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return a step's duration in minutes, clamped to 0 if the clock moved backwards."""
    return to_minutes(F.greatest(micros_between(start, end), F.lit(0)))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")
