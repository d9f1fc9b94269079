"""Tests that license detection matches wording regardless of formatting and ignores fragments."""

from __future__ import annotations

import textwrap
from importlib import resources
from random import Random

from feedmart.llm import queries
from feedmart.llm.license_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS, MIT
from feedmart.llm.licenses import scan_licenses
from tests.llm.prose import prose, texts, with_extra_columns
from tests.support import assert_rows_equal, make_df, collect_tuples


def dressed(text):
    """Add a fake copyright header and comment markers, and alter spelling, case and wrapping."""
    respelled = (
        text.replace("license", "licence")
        .replace("HOLDER", "OWNER")
        .replace(" and ", " & ")
    )
    lines = [
        line
        for paragraph in respelled.split("\n\n")
        for line in textwrap.wrap(paragraph.swapcase(), 47)
    ]
    header = [
        "Copyright (c) 2019-2021 A. Nobody",
        "© Example Ltd. All rights reserved.",
    ]
    return "\r\n".join(f" * {line}" for line in (*header, *lines))


def test_matches_full_texts_paragraphs_and_lines(spark):
    filler = prose(Random(0), 60_000)
    expected = {
        MIT.replace("free of charge", "for a fee"): ([], None, False),
        f"The MIT License (MIT)\n\nCopyright 2020 Nobody\n\n{MIT}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"A tool.\n\n{FULL_TEXTS['GPL-2.0']}\n\nUse it.": (
            ["GPL-2.0"],
            "copyleft",
            False,
        ),
        f"{filler}\nLICENSED!! UNDER!! CC BY-NC 4.0": (
            ["CC-BY-NC-4.0"],
            "restricted",
            False,
        ),
        "It was never released under the MIT License.": ([], None, False),
        "// SPDX-License-Identifier: MIT\ncode\n(c) 2001 A. Nobody. All rights reserved.": (
            [ALL_RIGHTS_RESERVED, "MIT"],
            "proprietary",
            False,
        ),
    }
    cases = [*expected, *map(dressed, FULL_TEXTS.values())]
    actual = [
        row[1:]
        for row in sorted(collect_tuples(scan_licenses(texts(spark, enumerate(cases)))))
    ]
    assert actual[: len(expected)] == list(expected.values())
    assert [
        (license_ids, is_full_match)
        for license_ids, _, is_full_match in actual[len(expected) :]
    ] == [([license_id], True) for license_id in FULL_TEXTS]


def test_detects_license_header_above_code(spark):
    license_ids = ["Apache-2.0", "AGPL-3.0", "LGPL-3.0"]
    headers = [
        textwrap.indent(FULL_TEXTS[license_id], "# ", lambda line: True)
        for license_id in license_ids
    ]
    docs = texts(spark, enumerate(f"{header}\n\nimport os\n" for header in headers))
    actual = scan_licenses(docs).selectExpr(
        "doc_id", "array_join(licenses, ',')", "whole_text"
    )
    assert_rows_equal(
        actual, [(n, license_id, False) for n, license_id in enumerate(license_ids)]
    )


def test_detects_long_licenses_by_full_text_or_prefix(spark):
    license_dir = resources.files("feedmart.llm") / "license_files"
    license_ids = "Apache-2.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-3.0 MPL-2.0 Unlicense".split()
    full_texts = {
        license_id: (license_dir / f"{license_id}.txt").read_text(encoding="utf-8")
        for license_id in license_ids
    }
    cases = [(text, license_id, True) for license_id, text in full_texts.items()]
    cases += [(full_texts["Apache-2.0"].split("APPENDIX")[0], "Apache-2.0", True)]
    # These two modified licenses are synthetic test data.
    cases += [
        (full_texts["CC-BY-SA-4.0"].replace("-ShareAlike", ""), "CC-BY-4.0", False)
    ]
    cases += [(full_texts["Unlicense"].replace("any purpose", "study"), "", False)]
    docs = texts(spark, enumerate(text for text, _, _ in cases))
    actual = scan_licenses(docs).selectExpr(
        "doc_id", "array_join(licenses, ',')", "whole_text"
    )
    assert_rows_equal(
        actual,
        [
            (n, license_id, is_full_match)
            for n, (_, license_id, is_full_match) in enumerate(cases)
        ],
    )


def test_scans_edge_case_rows_with_custom_catalogue(spark):
    entries = [
        ("A", "copyleft", "Share it"),
        ("B", None, "share it!"),
        ("C", None, None),
    ]
    catalogue = make_df(spark, "license_id STRING, terms STRING, text STRING", entries)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "SHARE IT"),
        (4, "SHARE IT"),
        (None, "x"),
    ]
    docs = with_extra_columns(texts(spark, rows), "licenses", "terms", "lines")
    actual = scan_licenses(docs, catalogue).selectExpr(
        "doc_id", "array_join(licenses, '')", "terms"
    )
    unlicensed = [(doc_id, "", None) for doc_id in (1, 2, 3, None)]
    assert_rows_equal(actual, [*unlicensed, (4, "AB", "copyleft")])
    assert scan_licenses(docs.limit(0), catalogue).isEmpty()


def test_detects_licenses_declared_in_sample_documents(spark, sample_dir):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "MIT License",
    }
    docs = collect_tuples(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            ",".join(
                license_id for license_id in markers if markers[license_id] in text
            ),
        )
        for doc_id, text in docs
    ]
    assert_rows_equal(
        queries.license_scan(spark, sample_dir).select("doc_id", "licenses"), expected
    )
