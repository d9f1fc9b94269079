"""Tests for exact detection and removal of benchmark contamination."""

from __future__ import annotations

import re
from random import Random

import duckdb
import pytest

from feedmart.llm import queries
from feedmart.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.prose import prose, texts, with_extra_columns
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    get_physical_plan,
    collect_tuples,
)


def items(spark, rows):
    return with_extra_columns(
        make_df(spark, "item_id BIGINT, text STRING", rows), "doc_id"
    )


def brute_force(text, benchmark, window):
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in benchmark
    ):
        size = min(window, len(item_tokens))
        ngrams = [
            item_tokens[offset : offset + size]
            for offset in range(len(item_tokens) - size + 1)
            if item_tokens
        ]
        for start in range(len(doc_tokens)):
            if doc_tokens[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_tokens),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2000])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("feedmart.llm.decontamination.BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)

    def generate_text(word_count):
        tokens = rng.choices(["a", "A", "é", "É", "b1", "😀"], k=word_count)
        return "".join(
            token + rng.choice([" ", ",\n", "_", "\x00"]) for token in tokens
        )

    benchmark = [
        (9 + n, generate_text(count)) for n, count in enumerate((0, 2, 3, 4, 12, 20))
    ]
    benchmark += [
        (None, generate_text(6)),
        (1, None),
        (100, benchmark[4][1]),
        benchmark[5],
    ]
    docs = [(n, generate_text(rng.randrange(60))) for n in range(80)] + [
        (80, None),
        (81, "?"),
    ]
    actual = find_contamination(texts(spark, docs), items(spark, benchmark), window=4)
    assert sorted(
        collect_tuples(actual.select("doc_id", "n_words", "n_hit", "items"))
    ) == [(doc_id, *brute_force(text, benchmark, 4)) for doc_id, text in docs]


def test_removes_contaminated_spans_or_documents_and_preserves_edge_case_rows(spark):
    filler = prose(Random(1), 60_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "One two."),
        (3, "One two."),
        (None, "Fine"),
        (4, "Clean"),
    ]
    contaminated_cases = {
        (4, " So: ONE two, three! And then one two three four"): " So: And then ",
        (None, "one two three"): "",
        (5, f"{filler} two three four. End"): f"{filler} End",
    }
    docs = with_extra_columns(
        texts(spark, [*clean_rows, *contaminated_cases]), "spans", "n_hit", "item_id"
    )
    benchmark = items(spark, [(0, "One two three four")])

    filtered_df = drop_contaminated(docs, benchmark, 3)
    trimmed_df = cut_contaminated_spans(docs, benchmark, 3)
    assert filtered_df.columns == trimmed_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
    trimmed_rows = [(doc_id, text) for (doc_id, _), text in contaminated_cases.items()]
    assert_rows_equal(trimmed_df.select("doc_id", "text"), clean_rows + trimmed_rows)


def test_empty_tables(spark):
    actual = find_contamination(texts(spark, [(1, "a b")]), items(spark, []))
    assert_rows_equal(actual.select("doc_id", "n_words", "n_hit"), [(1, 2, 0)])
    assert drop_contaminated(texts(spark, []), items(spark, [(0, "a")])).isEmpty()


def test_ngram_generation_and_join_share_one_codegen_stage(spark, sample_dir):
    overlap = queries.benchmark_overlap(spark, sample_dir)
    overlap.collect()
    final_plan = get_physical_plan(overlap).partition("Initial Plan")[0]
    (stage_id,) = re.findall(r"\*\((\d+)\) BroadcastHashJoin", final_plan)
    assert final_plan.count(f"*({stage_id}) Generate") == 2


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(
        queries.benchmark_overlap(spark, sample_dir).toArrow(), expected
    )
