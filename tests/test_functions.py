"""Tests for hash key, hostname, duration and other column expressions."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedmart.functions.columns import floor_div
from feedmart.functions.hosts import (
    address_shape,
    host_fault,
    is_resolvable,
    normal_form,
    parent_domains,
)
from feedmart.functions.keys import blank_to_null, hash_key
from feedmart.functions.measures import elapsed_minutes, is_finite
from tests.support import day, make_df, collect_tuples


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function and returns ``{value: result}``."""

    def apply(column_fn, values, value_type="STRING"):
        df = make_df(spark, f"value {value_type}", zip(values))
        return dict(
            collect_tuples(
                df.select("value", column_fn(F.col("value")).alias("result"))
            )
        )

    return apply


def test_hash_key_is_md5_formatted_as_uuid(evaluate):
    expected = {
        None: "d41d8cd9-8f00-b204-e980-0998ecf8427e",
        "": "d41d8cd9-8f00-b204-e980-0998ecf8427e",
        "0.0.0.0": "f1f17934-834a-e261-3699-701054ef9684",
        "a.example": "af60befa-758e-782d-f5bd-f9901187616d",
        "A.example": "dfd63bbd-4993-46de-be9a-78db19c8c930",
        "bücher.example": "a5ab8974-9d75-288b-dff7-91b0ba3955d8",
    }
    assert evaluate(hash_key, expected) == expected


def test_blank_to_null_converts_only_empty_string(evaluate):
    assert evaluate(blank_to_null, ["", " ", None]) == {"": None, " ": " ", None: None}


def test_normalization_only_lowercases_ascii_and_strips_one_trailing_dot(evaluate):
    expected = {
        "A.Example.": "a.example",
        "a..": "a.",
        "İÄ.TEST": "İÄ.test",
        "A. ": "a. ",
        "": "",
    }
    assert evaluate(normal_form, expected) == expected


def test_is_resolvable_accepts_only_valid_hostnames(evaluate):
    valid = ["a.example", "_x.a-b.c9", "a." * 126 + "b"]
    invalid = [
        "localhost",
        "10.0.0.1",
        "*.a.example",
        "a.example/x",
        "a.example\n",
        "a." * 126 + "bb",
    ]
    actual = evaluate(is_resolvable, valid + invalid)
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_parent_domains_exclude_top_level_domain(evaluate):
    expected = {"a.b.c.d": ["b.c.d", "c.d"], "c.d": []}
    assert evaluate(parent_domains, expected) == expected


def test_classifies_ip_address_formats(evaluate):
    expected = {
        "": "missing",
        "255.0.099.7": "ipv4",
        "256.0.0.1": "other",
        "1.2.3.4\n": "other",
        "::ffff:1.2.3.4": "ipv6",
        "cafe": "other",
        "fe80::1%lo0": "other",
    }
    assert evaluate(address_shape, expected) == expected


def test_host_validation_reports_first_failed_check(evaluate):
    expected = {
        "A_b.example": None,
        "": "empty",
        "999.1.1.1": "address",
        "*.é/x": "wildcard",
        "é/x": "path",
        "é x": "non_ascii",
        "a.example:80": "bad_character",
        "a" * 254: "too_long",
        "localhost": "single_label",
        "a-.example": "bad_label",
        "a..example": "bad_label",
        "a" * 63 + ".example": None,
        "a" * 64 + ".example": "bad_label",
    }
    assert evaluate(host_fault, expected) == expected


def test_elapsed_minutes_rounds_half_up_and_clamps_at_zero(evaluate):
    minutes = {100: 1.67, 160.5: 2.68, 0.3: 0.01, 0.299999: 0.0, -60: 0.0}
    expected = {
        day(1) + timedelta(seconds=seconds): value for seconds, value in minutes.items()
    }
    actual = evaluate(
        lambda end: elapsed_minutes(F.lit(day(1)), end), expected, "TIMESTAMP"
    )
    assert actual == expected


def test_floor_division_is_exact_for_large_and_negative_numbers(evaluate):
    expected = {value: value // 3 for value in (-4, -3, 0, 2, 2**62 + 1)}
    assert evaluate(lambda value: floor_div(value, 3), expected, "BIGINT") == expected


def test_is_finite_rejects_null_infinity_and_nan(evaluate):
    actual = evaluate(is_finite, [0.5, None, math.inf, -math.inf, math.nan], "DOUBLE")
    assert [value for value, finite in actual.items() if finite] == [0.5]
