"""Guess costs and the scan built on them. Every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import re
from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm import queries
from feedmart.llm.credentials import BASE_KINDS, find_secrets, findings, redact_secrets
from feedmart.llm.guessing import PasswordStrengthEstimator
from tests.llm.prose import prose, texts, with_extra_columns
from tests.support import assert_rows_equal

GUESSER = PasswordStrengthEstimator(["horse", "battery"])
HEX = "9f2c41d07be3a6581cd04e7f93ab25d6"


@pytest.mark.parametrize(
    ("value", "cut"),
    [
        ("P@ssw0rd", ["word"]),
        ("horse1987-04-23", ["word", "date"]),
        ("zxcvbnm,batteryk#", ["walk", "word", "brute_force"]),
        ("x7Qx7Qx7Qx7Qabcdefg", ["repeat", "walk"]),
        ("", []),
    ],
)
def test_segments_values_by_pattern(value, cut):
    assert [segment.kind for segment in GUESSER.cheapest(value)] == cut


@settings(deadline=None)
@given(st.lists(st.sampled_from("pass word 19 99 qwe r aa Z é".split()), max_size=7))
def test_segmentation_covers_value_at_minimum_cost(fragments):
    value = "".join(fragments)
    candidates = list(GUESSER.candidates(value))

    @cache
    def min_bits(start):
        return min(
            (s.bits + min_bits(s.end) for s in candidates if s.start == start),
            default=0,
        )

    assert GUESSER.bits(value) == pytest.approx(min_bits(0))
    assert "".join(value[s.start : s.end] for s in GUESSER.cheapest(value)) == value


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("db_pwd: k9!Tq#2vLx", [("credential", "k9!Tq#2vLx")]),
        ("postgres://me:Zr8*mQ1p@db.example/x", [("credential", "Zr8*mQ1p")]),
        ("The password is Hq7^ppW3.", [("credential", "Hq7^ppW3")]),
        ("passphrase = 'grim velvet otter'", [("credential", "grim velvet otter")]),
        ("password=changeme", [("assign", "changeme")]),
        (f'😀 token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        ("pwd: changeme, pwd: xxxxxxxxxxxxxxxx, pwd: qwertyuiop", []),
        ("pwd=${DB_PASSWORD} pwd: <put yours> The password is incorrect.", []),
    ],
)
def test_detects_base_kinds_and_high_entropy_values_in_credential_contexts(
    text, expected
):
    assert [
        (finding.kind, text[finding.start : finding.end])
        for finding in findings(text, GUESSER)
    ] == expected


def reference_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = (
        (f"(?ai){assignment_pattern}", 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    )
    spans = sorted(
        (match.start(group), kind, match.end(group))
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in spans]


TEXT_FRAGMENTS = [
    "ToKen",
    "toKen",
    "api_key",
    "ApiKey",
    "=",
    " : ",
    '"',
    "AKIA",
    "A1B2C3",
    HEX[:16],
    "é",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_base_kinds_match_reference_regexes(text):
    actual = [
        finding[:3] for finding in findings(text, GUESSER) if finding.kind in BASE_KINDS
    ]
    assert actual == reference_spans(text)


def test_scans_and_redacts_edge_case_rows(spark):
    filler = prose(Random(0), 60_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, f"token={HEX}!")] * 2,
        (3, f"{filler} {HEX * 300}."),
    ]
    docs = with_extra_columns(texts(spark, rows), "secrets")
    secret_counts = find_secrets(docs).selectExpr("doc_id", "size(secrets)")
    assert_rows_equal(secret_counts, [(1, 0), (2, 0), (None, 3), (None, 3), (3, 1)])
    expected = [
        (1, None),
        (2, ""),
        *[(None, "token=<secret>")] * 2,
        (3, f"{filler} <secret>."),
    ]
    assert_rows_equal(redact_secrets(docs).select("doc_id", "text"), expected)
    assert find_secrets(docs.limit(0)).isEmpty()


def test_secret_scan_hashes_only_base_kinds(spark, tmp_path):
    rows = [(1, f"secret={HEX} pwd=k9!Tq#2vLx"), (2, None)]
    texts(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:0:39,hex:7:39"
    assert_rows_equal(
        queries.secret_scan(spark, str(tmp_path)).drop("max_bits"),
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                f"{base_spans},credential:44:54",
            ),
            (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ],
    )


def test_assignment_span_covers_full_match(spark, tmp_path):
    rows = [(1, '😀 API_KEY" : "changeme" token=short'), (2, "pwd=token=k9Tq2vLx")]
    texts(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.secret_scan(spark, str(tmp_path)).select(
            "doc_id", "base_sha256", "spans"
        ),
        [
            (1, hashlib.sha256(b"assign:2:22").hexdigest(), "assign:2:22"),
            (
                2,
                hashlib.sha256(b"assign:4:18").hexdigest(),
                "assign:4:18,credential:4:18",
            ),
        ],
    )
