"""Reading feed lines and bodies. All text, corrupted or not, is made up for the tests."""

from __future__ import annotations

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmart.functions.lines import extract_host
from feedmart.model import ADS, BLOCKLISTS, MALWARE, Field, Model, RecordType
from feedmart.operators.records import (
    map_tokens_to_fields,
    deduplicate_manifest,
    parse_response_records,
    split_bodies,
    tokenize,
)
from tests.support import assert_rows_equal, downloads, make_df, key, collect_tuples

HOSTS = "https://lists.example/hosts"
ADBLOCK = "https://lists.example/rules.txt"
ROUTED_SCHEMA = "table_name STRING, source STRING, text STRING, line STRING"

# Each case is (source, line, expected ads record, expected malware url).
CASES = [
    (HOSTS, "0.0.0.0 a.example", ("0.0.0.0", "a.example"), ""),
    (HOSTS, "  127.0.0.1\tb.example\r", ("127.0.0.1", "b.example"), ""),
    (HOSTS, "0.0.0.0\xa0a.example", ("0.0.0.0", "a.example"), ""),
    (HOSTS, "0.0.0.0 a.example alias.example", ("0.0.0.0", "a.example"), ""),
    (HOSTS, "0.0.0.0 a.example#note", ("0.0.0.0", "a.example#note"), ""),
    (HOSTS, "a.example # note", ("a.example", "#"), ""),
    (HOSTS, "\ufeff# title", ("\ufeff#", "title"), ""),
    (HOSTS, "A.example. ", ("", "A.example."), "A.example."),
    (HOSTS, "o'neil\\.example", ("", "o'neil\\.example"), "o'neil\\.example"),
    (HOSTS, "||a.example^", ("", "||a.example^"), "||a.example^"),
    (HOSTS, "\t# comment", None, None),
    (HOSTS, " \r", None, None),
    (HOSTS, None, None, None),
    (ADBLOCK, "||a.example^$third-party", ("", "a.example"), "a.example"),
    (ADBLOCK, "@@||ok.example^", ("", "ok.example"), "ok.example"),
    (ADBLOCK, "# ||old.example^", ("", "old.example"), "old.example"),
    (ADBLOCK, "|||a.example^||b.example^", ("", "a.example"), "a.example"),
    (ADBLOCK, "||*.a.example/p q^", ("", "*.a.example/p q"), "*.a.example/p q"),
    (ADBLOCK, "||a|b^", None, None),
    (ADBLOCK, "||^", None, None),
    (ADBLOCK, "||a.example", None, None),
    (ADBLOCK, "0.0.0.0 a.example", None, None),
    (ADBLOCK.upper(), "||a.example^", ("", "||a.example^"), "||a.example^"),
    (ADBLOCK + "?v=1", "a.example", ("", "a.example"), "a.example"),
]


def parse(spark, record_type, lines, model=BLOCKLISTS):
    """Map each ``(source, line)`` to its parsed record, omitting lines that produce none."""
    df = make_df(
        spark,
        ROUTED_SCHEMA,
        [(record_type.name, source, line, line) for source, line in lines],
    )
    records = map_tokens_to_fields(tokenize(df), model).select(
        "source", "text", *record_type.lake.key
    )
    return {row[:2]: row[2:] for row in collect_tuples(records)}


@pytest.fixture(scope="module")
def parsed(spark):
    return {
        record_type: parse(spark, record_type, [case[:2] for case in CASES])
        for record_type in (ADS, MALWARE)
    }


@pytest.mark.parametrize(("source", "line", "ads", "malware"), CASES)
def test_line_parses_to_expected_record(parsed, source, line, ads, malware):
    assert parsed[ADS].get((source, line)) == ads
    assert parsed[MALWARE].get((source, line), (None,)) == (malware,)


def test_token_separators_match_unicode_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    df = make_df(spark, "character STRING", zip(characters))
    line = F.concat(F.lit("a"), "character", F.lit("b"))
    separators = df.filter(extract_host(F.lit(HOSTS), line) == "b")
    assert_rows_equal(separators, zip(filter(str.isspace, characters)))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab#. \t\r\x1c\x85 \U0001f600", max_size=8), min_size=50))
def test_hosts_line_parsing_matches_str_split(spark, lines):
    tokens_by_line = {line: line.split() for line in lines}
    expected = {
        (HOSTS, line): ("", *tokens[:2])[-2:]
        for line, tokens in tokens_by_line.items()
        if tokens and tokens[0][0] != "#"
    }
    assert parse(spark, ADS, [(HOSTS, line) for line in lines]) == expected


def test_very_long_lines_are_not_truncated(spark):
    host = "aé\U0001f600" * 100_000
    lines = [
        (HOSTS, " " * 100_000 + f"0.0.0.0 {host}"),
        (ADBLOCK, "|" * 100_000 + f"{host}^"),
    ]
    assert [url for _, url in parse(spark, ADS, lines).values()] == [host, host]


def test_trailing_fields_without_tokens_are_null(spark):
    wide_type = RecordType("wide", (Field("a"), Field("b"), Field("c")))
    records = parse(
        spark, wide_type, [(HOSTS, "x"), (HOSTS, "x y")], Model((wide_type,))
    )
    assert records == {(HOSTS, "x"): ("", "x", None), (HOSTS, "x y"): ("", "x", "y")}


def test_length_limit_is_applied_per_table(spark):
    short_type = RecordType("short", (Field("url", limit=3),))
    model = Model((MALWARE, short_type, RecordType("open", (Field("url"),))))
    feeds = [
        (record_type.name, HOSTS, 200, "abcd") for record_type in model.record_types
    ]
    manifest, responses = downloads(spark, *feeds)
    records = parse_response_records(
        responses, deduplicate_manifest(manifest, model), model
    )
    assert_rows_equal(
        records.select("table_name", "too_long"),
        [("malware", False), ("short", True), ("open", False)],
    )


def test_splitting_large_body_preserves_non_empty_lines_in_order(spark):
    lines = [f"{n}.\U0001f600.example\r" if n % 7 else "" for n in range(40_000)]
    lines[20_000:20_000] = ["x" * 200_000, *[""] * 70_000, "a\rb\x85c d"]
    bodies = make_df(
        spark, "source STRING, body STRING", [("a", "\n".join(lines)), ("b", "")]
    )
    numbered_lines = sorted(
        collect_tuples(split_bodies(bodies).select("line_no", "line"))
    )
    assert [line for _, line in numbered_lines] == [line for line in lines if line]
    assert len(dict(numbered_lines)) == len(numbered_lines)


def test_large_body_is_distributed_across_partitions(spark):
    body = "\n".join(key(str(i)) for i in range(150_000))
    lines = split_bodies(make_df(spark, "source STRING, body STRING", [("a", body)]))
    partition_counts = (
        lines.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(count for _, count in collect_tuples(partition_counts)) < 75_000
