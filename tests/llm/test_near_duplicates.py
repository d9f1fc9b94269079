"""Tests that MinHash estimates weighted Jaccard without bias and clusters match brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from feedmart.llm import near_duplicates, queries
from feedmart.llm.bags import (
    ShingleBag,
    compute_intersection_sizes,
    compute_minhash_signatures,
)
from feedmart.llm.hashing import mix64
from feedmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.prose import prose, texts, with_extra_columns, words
from tests.support import assert_rows_equal, collect_tuples


def brute_force(docs):
    def count_shingles(text):
        tokens = text.lower().split()
        return Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )

    bags = {doc_id: count_shingles(text) for doc_id, text in docs if text is not None}
    clusters = {doc_id: doc_id for doc_id, _ in docs}
    for a, b in combinations(bags, 2):
        intersection_size = sum(
            min(bags[a][s], bags[b][s]) for s in bags[a].keys() & bags[b].keys()
        )
        if 5 * intersection_size >= 4 * (
            bags[a].total() + bags[b].total() - intersection_size
        ):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return list(clusters.items())


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"x{rng.random()}"
    return edited


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([5, 1, 0], [6, 0, 2]),
        ([1000, 1], [700, 40]),
        ([1] * 900, [1] * 700 + [2] * 200),
    ],
)
def test_minhash_match_rate_estimates_weighted_jaccard(first, second):
    weights = np.array([first, second])
    num_hashes = 4096
    shingles = mix64(np.arange(1, len(first) + 1, dtype=np.uint64))
    bags = [ShingleBag(shingles[counts > 0], counts[counts > 0]) for counts in weights]
    signatures = compute_minhash_signatures(bags, num_hashes)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=2 / num_hashes**0.5
    )
    assert np.array_equal(
        signatures[1:], compute_minhash_signatures(bags[1:], num_hashes)
    )


def test_intersection_sizes_are_exact_for_rare_and_common_elements(monkeypatch):
    monkeypatch.setattr("feedmart.llm.bags.COLUMNS_AT_ONCE", 7)
    rng = Random(0)
    sets = [{int(rng.paretovariate(0.4)) % 999 for _ in range(150)} for _ in range(40)]
    intersection_sizes = compute_intersection_sizes(
        [np.array(list(elements)) for elements in sets]
    )
    for a, b in combinations(range(len(sets)), 2):
        assert (
            intersection_sizes[a, b]
            == intersection_sizes[b, a]
            == len(sets[a] & sets[b])
        )


@pytest.mark.parametrize("crowded_blocks", [1, 100])
def test_clusters_match_brute_force_when_groups_span_many_blocks(
    spark, as_if_large, monkeypatch, crowded_blocks
):
    monkeypatch.setattr("feedmart.llm.near_duplicates.CROWDED_BLOCKS", crowded_blocks)
    monkeypatch.setattr("feedmart.llm.near_duplicates.BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr("feedmart.llm.rows.BROADCAST_ROWS", 0)
    rng = Random(1)
    original = words(rng, 200)
    edit_chain = [words(rng, 150)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(60)]
    singletons = [words(rng, 30) for _ in range(10)]
    token_lists = (
        [original] * 20
        + variants
        + edit_chain
        + singletons
        + [["la"] * n for n in (50, 55, 200)]
    )
    docs = [
        (n, " ".join(tokens))
        for n, tokens in enumerate(rng.sample(token_lists, len(token_lists)))
    ]
    assert_rows_equal(find_near_duplicates(texts(spark, docs)), brute_force(docs))


def test_near_duplicates_and_shared_passages_avoid_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr("feedmart.llm.near_duplicates.BLOCK_DOCUMENTS", 20)
    original_compare = near_duplicates._compare
    row_counts = []

    def compare_spy(tiles, threshold):
        row_counts.append(tiles.count())
        return original_compare(tiles, threshold)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    rng = Random(2)
    original = words(rng, 300)
    passage = prose(rng, 100)
    variants = [" ".join(apply_random_edits(rng, original, 1)) for _ in range(400)]
    texts_with_passage = [
        f"{passage} {prose(rng, rng.randint(18, 60))}" for _ in range(400)
    ]
    clusters = find_near_duplicates(
        texts(spark, enumerate(variants + texts_with_passage))
    )
    assert_rows_equal(clusters, [(n, 0 if n < 400 else n) for n in range(800)])
    assert sum(row_counts) < 440


def test_regrouping_keeps_first_document_when_not_a_bucket_representative(
    spark, monkeypatch
):
    monkeypatch.setattr("feedmart.llm.near_duplicates.CROWDED_BLOCKS", 1)
    monkeypatch.setattr("feedmart.llm.near_duplicates.BLOCK_DOCUMENTS", 1)
    tokens = words(Random(4), 204)
    docs = [(1, " ".join(tokens)), (2, " ".join(tokens[:174]))]
    assert_rows_equal(find_near_duplicates(texts(spark, docs)), [(1, 1), (2, 1)])


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = prose(Random(3), 60_000)
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (5, "Two words"),
        (7, long_text),
        (9, "a b c d e f g h"),
    ]
    expected += [(11, "a"), (11, "b"), (11, None), (None, "same"), (None, "same")]
    duplicates = [
        (4, " \n"),
        (6, "two\tWORDS"),
        (8, f"{long_text} more"),
        (10, "a b c d e f g h i"),
    ]
    duplicates += [(1, None), (5, "Two words"), (11, "b"), (11, None)]
    docs = with_extra_columns(
        texts(spark, duplicates + expected), "class_id", "node", "count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_compares_every_distinct_text_of_duplicate_doc_id(spark, tmp_path):
    a, b, c, d = (prose(Random(seed), 200) for seed in range(4))
    rows = [(1, a), (5, f"{a} x"), (5, b), (5, b), (5, c), (7, f"{b} x"), (8, c)]
    docs = texts(spark, [*rows, (9, d), (9, d.upper())])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected_kept = [(1, 1, True), (5, 5, True), (5, 5, True), (9, 9, True)]
    expected_dropped = [(5, 1, False), (7, 5, False), (8, 5, False), (9, 9, False)]
    assert_rows_equal(
        queries.duplicate_classes(spark, str(tmp_path)),
        expected_kept + expected_dropped,
    )
    deduplicated_df = drop_near_duplicates(docs).selectExpr("doc_id", "lower(text)")
    assert_rows_equal(deduplicated_df, [(1, a), (5, b), (5, c), (9, d)])


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(texts(spark, [])).isEmpty()


def test_sample_document_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = collect_tuples(
        queries.read(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        queries.duplicate_classes(spark, data_dir).drop("kept"), brute_force(docs)
    )
