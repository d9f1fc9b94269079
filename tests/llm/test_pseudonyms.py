"""Tests for format-preserving, consistent and reversible pseudonymization. All PII is synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from feedmart.llm import queries
from feedmart.llm.feistel import FeistelCipher
from feedmart.llm.pseudonyms import pseudonymize, depseudonymize
from feedmart.scratch import materialize
from tests.llm.prose import prose, texts, with_extra_columns
from tests.support import assert_rows_equal, collect_multiset, make_df, collect_tuples

PII_SAMPLES = {
    "email": ["jo.doe+1@mail.example.com", "émile@example.org"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "ipv4": ["192.0.2.55"],
    "date": ["1987-04-23", "23.04.1987", "04/23/1987", "2099-12-31"],
    "ssn": ["667-05-1120"],
    "card": ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"],
    "phone": ["+1 (017) 555-7713", "017-555-7713", "+44 20 7946 0958"],
}
LOOKALIKES = """4111111111111112 2023-02-30 1899-12-31 256.1.1.1 1.2.3.4.5 01.2.3.4 666-12-3456
    DE00 3704 0044 0532 0130 00, ab4111111111111111 3.14159 +1 2 3 me@home"""
FILLER = prose(Random(0), 60_000)
EDGE_CASE_TEXTS = [None, "", LOOKALIKES, f"{FILLER} (192.0.2.55), 1987-04-23T10:00!"]


@pytest.fixture(scope="module")
def originals(spark):
    values = [value for values in PII_SAMPLES.values() for value in values]
    docs_df = texts(
        spark, [(None, text) for text in (*values, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS)]
    )
    return with_extra_columns(
        docs_df.withColumn("original", F.col("text")), "pii_kinds"
    )


@pytest.fixture(scope="module")
def hidden(originals):
    return materialize(pseudonymize(originals, "a key"))


@pytest.fixture(scope="module")
def new(hidden):
    return dict(collect_tuples(hidden.select("original", "text")))


def passes_luhn(card_number):
    digits = [int(digit) for digit in re.findall("[0-9]", card_number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def test_feistel_cipher_is_a_key_dependent_permutation(spark):
    radices = [3, 10, 4]
    domain = [list(digits) for digits in product(*map(range, radices))]
    encrypted_cols = (
        FeistelCipher(key).digits("", F.col("digits"), F.lit(radices)).alias(key)
        for key in "ab"
    )
    rows = collect_tuples(
        make_df(spark, "digits ARRAY<BIGINT>", zip(domain)).select(
            "digits", *encrypted_cols
        )
    )
    assert sorted(row[1] for row in rows) == domain
    assert sum(a in (plaintext, b) for plaintext, a, b in rows) < 10


def test_pseudonyms_are_valid_and_preserve_format(hidden, new):
    def get_format_mask(text):
        return re.sub("[^\\W\\d]", "a", re.sub("[0-9]", "0", text))

    pii_kinds = dict(collect_tuples(hidden.select("original", "pii_kinds")))
    for kind, values in PII_SAMPLES.items():
        assert all(
            pii_kinds[v] == [kind]
            and new[v] != v
            and get_format_mask(new[v]) == get_format_mask(v)
            for v in values
        )
    assert all(passes_luhn(new[card]) for card in PII_SAMPLES["card"])
    for iban in (new[value].replace(" ", "") for value in PII_SAMPLES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert ipaddress.ip_address(new["192.0.2.55"])


def test_pseudonyms_are_consistent_across_formats_and_documents(new):
    date_cases = zip(
        PII_SAMPLES["date"], ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"), strict=False
    )
    assert len({datetime.strptime(new[value], fmt) for value, fmt in date_cases}) == 1
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    assert new["+1 (017) 555-7713"] == "+1 ({}) {}-{}".format(
        *new["017-555-7713"].split("-")
    )
    assert (
        new[EDGE_CASE_TEXTS[-1]]
        == f"{FILLER} ({new['192.0.2.55']}), {new['1987-04-23']}T10:00!"
    )


def test_null_empty_and_invalid_values_are_unchanged(hidden):
    no_pii_df = hidden.filter("size(pii_kinds) = 0").select("text")
    assert_rows_equal(no_pii_df, zip(EDGE_CASE_TEXTS[:3] * 2))


def test_depseudonymize_restores_original_text(originals, hidden):
    assert collect_multiset(
        depseudonymize(hidden, "a key").drop("pii_kinds")
    ) == collect_multiset(originals.drop("pii_kinds"))
    assert pseudonymize(originals.limit(0), "a key").isEmpty()


def test_replaces_only_pii_in_sample_documents(spark, sample_dir):
    pii_pattern = (
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    with pytest.warns(UserWarning, match=queries.PSEUDONYM_KEY_CONF):
        result_df = queries.pseudonymized_texts(spark, sample_dir)
    pseudonymized = dict(collect_tuples(result_df.select("doc_id", "text")))
    for doc_id, text, *_ in collect_tuples(
        queries.read(spark, sample_dir, "documents")
    ):
        assert re.split(pii_pattern, pseudonymized[doc_id]) == re.split(
            pii_pattern, text
        )
        for value in re.findall(pii_pattern, text):
            assert (value in pseudonymized[doc_id]) == (
                value.isdigit() and not passes_luhn(value)
            )
