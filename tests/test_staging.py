"""Validating staged JSON records. The broken payloads are made up for the tests."""

from __future__ import annotations

import json
from random import Random

import pytest

from feedmart.model import ADS, MALWARE, STAGED_RECORDS
from feedmart.plans.staging import (
    ADS_BY_HOST,
    get_valid_records,
    validate_staged_records,
)
from tests.support import assert_rows_equal, make_df, collect_tuples

CASES = [
    (ADS.name, '{"ip": "::1", "url": " a.example "}', ("ok", "::1", " a.example ")),
    (ADS.name, '{"ip":"","url":"é\U0001f600"}', ("ok", "", "é\U0001f600")),
    (ADS.name, '\n{"url": "a", "ip": null} ', ("ok", None, "a")),
    (ADS.name, '{"url": "a"}', ("missing_field", None, None)),
    (ADS.name, '{"URL": 1}', ("extra_field", None, None)),
    (MALWARE.name, '{"ip": "", "url": "a"}', ("extra_field", None, None)),
    (
        MALWARE.name,
        '{"\\u0075rl": "\\"\\\\\\ud83d\\ude00"}',
        ("ok", None, '"\\\U0001f600'),
    ),
    (MALWARE.name, '{"url": "12"}', ("ok", None, "12")),
    (MALWARE.name, '{"url": 12}', ("wrong_type", None, None)),
    (MALWARE.name, '{"url": ["a"]}', ("wrong_type", None, None)),
    (MALWARE.name, '{"url": 1, "url": "last"}', ("ok", None, "last")),
    (MALWARE.name, '{"url": "a"} {}', ("malformed", None, None)),
    (MALWARE.name, '{"url": "a"},{"end": 0}]', ("malformed", None, None)),
    (MALWARE.name, '{"url": NaN}', ("malformed", None, None)),
    (MALWARE.name, '{"url": "raw\ttab"}', ("malformed", None, None)),
    (MALWARE.name, "null", ("malformed", None, None)),
    (MALWARE.name, None, ("malformed", None, None)),
    ("Malware", '{"url": "a"}', ("unknown_table", None, None)),
    (None, None, ("unknown_table", None, None)),
]


def get_validation_results(spark, records):
    staged_df = make_df(
        spark, STAGED_RECORDS, [(n, *record) for n, record in enumerate(records)]
    )
    return {
        records[row[0]]: row[1:]
        for row in collect_tuples(validate_staged_records(staged_df))
    }


@pytest.fixture(scope="module")
def outcomes(spark):
    return get_validation_results(spark, [case[:2] for case in CASES])


@pytest.mark.parametrize(("table_name", "payload", "expected"), CASES)
def test_validation_returns_expected_status_and_values(
    outcomes, table_name, payload, expected
):
    assert outcomes[table_name, payload] == expected


def reference_validation_result(payload):
    try:
        record = json.loads(payload)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None
    if record.keys() != {"ip", "url"}:
        return (
            "missing_field" if record.keys() < {"ip", "url"} else "extra_field",
            None,
            None,
        )
    if not all(isinstance(value, str | None) for value in record.values()):
        return "wrong_type", None, None
    return "ok", record["ip"], record["url"]


def test_validation_matches_stdlib_parser_on_fuzzed_payloads(spark):
    rng = Random(0)
    seed_payloads = [
        '{"ip": "1", "url": "a"}',
        '{"url": "\\"\\n", "ip": null}',
        '{"ip":[1],"url":2}',
    ]
    insertions = [
        *"{}[]\",:\\ \t\n\x0c0-.es/'é",
        "",
        "",
        "null",
        '"url":',
        '"end"',
        "\ufeff",
    ]

    def mutate(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(insertions)
            + text[position + rng.randrange(3) :]
        )

    mutated_payloads = [mutate(rng.choice(seed_payloads)) for _ in range(5000)]
    records = [
        (ADS.name, payload)
        for payload in [*mutated_payloads, *map(mutate, mutated_payloads)]
    ]
    assert get_validation_results(spark, records) == {
        record: reference_validation_result(record[1]) for record in records
    }


def test_huge_numbers_and_deeply_nested_values_are_wrong_type_not_malformed(spark):
    nested_template = '[0, {"a": ' * 700 + "%s" + "}]" * 700
    expected = {
        "-" + "9" * 1200 + ".5e" + "1" * 1200: ("wrong_type", None, None),
        "0" + "9" * 1200: ("malformed", None, None),
        "[" * 1200 + "]" * 1200: ("wrong_type", None, None),
        "[" * 1200 + "]" * 1199: ("malformed", None, None),
        nested_template % '"]"': ("wrong_type", None, None),
        nested_template % "[1,]": ("malformed", None, None),
        nested_template % 1 + ', "url": "12345,[1]"': ("ok", None, "12345,[1]"),
    }
    records = [(MALWARE.name, f'{{"url": {value}}}') for value in expected]
    results = get_validation_results(spark, records)
    assert [results[record] for record in records] == list(expected.values())


def test_records_are_validated_before_columns_are_renamed(spark):
    payloads = [
        *['{"ip": null, "url": "a"}'] * 2,
        '{"ip": "", "url": "a"}',
        '{"ip":"","host":"b"}',
    ]
    staged_df = make_df(
        spark, STAGED_RECORDS, [(n, ADS.name, text) for n, text in enumerate(payloads)]
    )
    valid_df = get_valid_records(staged_df, ADS_BY_HOST)
    assert valid_df.columns == ["ip", "host"]
    assert_rows_equal(valid_df, [(None, "a"), ("", "a")])
