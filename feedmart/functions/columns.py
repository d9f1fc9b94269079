"""General-purpose column helpers that complement Spark's built-in functions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def select_by_key(selector: Column, choices: Mapping[str, Column]) -> Column:
    """Return the choice whose key equals ``selector``, or null if no key matches."""
    return F.coalesce(
        *(F.when(selector == key, value) for key, value in choices.items())
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that, once selected, downstream expressions do not recompute it.

    Spark inlines a projected expression into every filter on it, but does not inline generators.
    """
    return F.explode(F.array(value))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set. Only the lowest six bits of ``position`` are used."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
