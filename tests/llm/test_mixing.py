"""Tests for source mixing: exact targets, exponentially tilted rates and rounded copy counts."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import pytest

from feedmart.llm import queries
from feedmart.llm.mixing import TOLERANCE, mix_sources, replicate_rows
from tests.llm.prose import with_extra_columns
from tests.support import assert_rows_equal, collect_multiset, make_df, collect_tuples

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
COLUMNS = ("source", "size", "source_size", "target", "rate", "copies")


def reference_targets(source_sizes):
    """Allocate 150% of all words by weights 3, 1, 2, redistributing any excess over 2x a source."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(source_sizes.values()) - sum(capped.values()),
            weights.keys() - capped,
        )
        allocations = {
            s: remaining_budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        newly_capped = {
            s: 2 * source_sizes[s]
            for s in uncapped
            if allocations[s] > 2 * source_sizes[s]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_balanced(mixed_df):
    rows_by_source = defaultdict(list)
    for source, *metrics in collect_tuples(mixed_df.select(*COLUMNS)):
        rows_by_source[source].append(metrics)
    source_sizes = {
        source: sum(row[0] for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        doc_sizes, reported_sizes, targets, rates, copies = zip(
            *rows_by_source[source], strict=True
        )
        assert set(reported_sizes) == {source_sizes[source]} and targets[
            0
        ] == pytest.approx(target)
        assert math.sumprod(doc_sizes, rates) == pytest.approx(target, rel=TOLERANCE)
        assert (
            abs(math.sumprod(doc_sizes, copies) - target)
            <= max(doc_sizes) / 2 + TOLERANCE * target
        )
        assert all(
            abs(r - c) < 1 and c <= 2 for r, c in zip(rates, copies, strict=True)
        )
        tilts = [
            math.log(r) / s for s, r in zip(doc_sizes, rates, strict=True) if 0 < r < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_edge_case_mix_is_balanced_and_independent_of_partitioning(spark, as_if_large):
    rng = Random(0)
    sources = ["hot"] * 200 + ["", "Z", "null", "￿", "😀", None] * 30
    rows = [(n, "w\t" * rng.randint(1, 90), source) for n, source in enumerate(sources)]
    rows += [(900, None, "wordless"), (901, " ", "Z"), (None, "a b", "Z"), rows[0]]
    docs = with_extra_columns(
        make_df(spark, SCHEMA, rows), "size", "target", "copies", "tilt", "_draw"
    )

    mixed_df = mix_sources(docs, **queries.MIX_OPTIONS)
    assert mixed_df.count() == len(rows)
    assert_balanced(mixed_df)
    assert collect_multiset(mixed_df) == collect_multiset(
        mix_sources(docs.repartition(3), **queries.MIX_OPTIONS)
    )


def test_applies_named_weights_and_replicates_rows(spark):
    rows = [(1, "w " * 60_000, "wanted"), (2, "a b", "unlisted"), (3, None, "wanted")]
    mixed_df = mix_sources(
        make_df(spark, SCHEMA, rows), {"wanted": 1, None: 2}, budget=9, max_copies=3
    )
    expected = [(1, 60_000, copy) for copy in (1, 2, 3)]
    assert_rows_equal(
        replicate_rows(mixed_df).select("doc_id", "size", "copy"), expected
    )


def test_empty_input_returns_empty_output(spark):
    assert mix_sources(make_df(spark, SCHEMA, []), **queries.MIX_OPTIONS).isEmpty()


def test_sample_documents_are_balanced(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    mixed_df = queries.source_mix(spark, sample_dir).filter("taken = size * copies")
    assert_balanced(docs.join(mixed_df, "doc_id", "left"))
