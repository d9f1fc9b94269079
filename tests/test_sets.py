"""Tests comparing set and graph operators with brute-force reference implementations."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random

import pytest

from feedmart.functions.measures import EPOCH
from feedmart.operators.coincidence import find_cooccurring_sightings
from feedmart.operators.components import connected_components
from feedmart.operators.cover import greedy_cover
from feedmart.operators.similarity import SetIndex
from tests.support import assert_rows_equal, make_df, setting, collect_tuples


def make_source_host_df(spark, host_sets):
    rows = [(source, host) for source, hosts in host_sets.items() for host in hosts]
    return make_df(spark, "source STRING, host STRING", rows)


def generate_overlapping_sets(seed):
    """Generate overlapping host sets by feed, including exact duplicates and a host common to all."""
    rng = Random(seed)
    hosts = [f"h{i}" for i in range(150)]
    host_sets = [{"localhost"}, {"localhost"}, {"localhost", "h0"}]
    while len(host_sets) < 60:
        sample_rate = rng.choice((0, 0.6, 0.9, 1))
        sampled_hosts = {
            host for host in sorted(rng.choice(host_sets)) if rng.random() < sample_rate
        }
        host_sets.append(
            sampled_hosts | {"localhost", *rng.sample(hosts, rng.choice((0, 0, 2, 20)))}
        )
    names = [f"{rng.choice('aBｚ😀')}{i}" for i in range(len(host_sets))]
    return dict(zip(names, host_sets, strict=True))


def reference_similar_pairs(host_sets, threshold):
    return [
        (a, b, len(host_sets[a]), len(host_sets[b]), len(host_sets[a] & host_sets[b]))
        for a, b in combinations(sorted(host_sets), 2)
        if len(host_sets[a] & host_sets[b]) / len(host_sets[a] | host_sets[b])
        >= threshold
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("seed", "threshold"), [(1, 0.5), (2, 0.2), (3, 0.8), (4, 1.0)]
)
def test_similar_pairs_match_reference(spark, seed, threshold):
    host_sets = generate_overlapping_sets(seed)
    index = SetIndex.build(make_source_host_df(spark, host_sets), threshold)
    assert_rows_equal(
        index.similar_pairs(), reference_similar_pairs(host_sets, threshold)
    )


def test_families_match_reference_when_large_groups_link_via_representative(
    spark, monkeypatch
):
    monkeypatch.setattr("feedmart.operators.similarity.CROWD", 2)
    host_sets = generate_overlapping_sets(5)
    families_df = SetIndex.build(make_source_host_df(spark, host_sets), 0.5).families()
    assert_rows_equal(
        families_df,
        reference_connected_components(
            host_sets, reference_similar_pairs(host_sets, 0.5)
        ).items(),
    )


def test_thousands_of_near_duplicates_form_one_family(spark):
    common_hosts = {f"h{i}" for i in range(10)}
    host_sets = {f"s{i:04}": common_hosts | {f"own{i}"} for i in range(5000)}
    families_df = SetIndex.build(make_source_host_df(spark, host_sets), 0.5).families()
    assert_rows_equal(families_df.groupBy("family").count(), [("s0000", 5000)])


def test_thousands_of_identical_sets_yield_all_pairs(spark):
    host_sets = {f"mirror{i}": {"a", "b"} for i in range(2000)} | {
        "fork": {"a", "b", "c"}
    }
    pairs_df = SetIndex.build(
        make_source_host_df(spark, host_sets), 0.5
    ).similar_pairs()
    assert_rows_equal(
        pairs_df.groupBy("hosts_a").count(), [(2, 2000 * 1999 // 2), (3, 2000)]
    )


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        SetIndex.build(make_source_host_df(spark, {}), threshold)


@pytest.mark.parametrize("at_once", [8, 1000])
def test_connected_components_resolve_long_chains_across_batches(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr("feedmart.operators.components.NODES_AT_ONCE", at_once)
    rng = Random(0)
    chain = rng.sample(range(200), 200)
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)
    ]
    edges = [*pairwise(chain), *random_edges, (400, 400), (401, 402), (402, 401)]
    rng.shuffle(edges)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "8"):
        components_df = connected_components(make_df(spark, "a INT, b INT", edges))
    roots = reference_connected_components(range(403), edges)
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_hub_with_degree_above_task_limit_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr("feedmart.operators.components.NODES_AT_ONCE", 1)
    edges = [(hub, spoke) for spoke in range(20) for hub in (98, 99)]
    components_df = connected_components(make_df(spark, "a INT, b INT", edges))
    assert_rows_equal(components_df, [(node, 0) for node in (*range(1, 20), 98, 99)])


@pytest.mark.parametrize("shortlist", [2, 16])
def test_greedy_cover_matches_naive_greedy_reference(spark, monkeypatch, shortlist):
    monkeypatch.setattr("feedmart.operators.cover.SHORTLIST", shortlist)
    host_sets, covered, expected = generate_overlapping_sets(6), set(), []
    for _ in range(8):
        best_source = min(
            host_sets, key=lambda source: (-len(host_sets[source] - covered), source)
        )
        expected.append((best_source, len(host_sets[best_source] - covered)))
        covered |= host_sets[best_source]
    assert greedy_cover(make_source_host_df(spark, host_sets), 8) == expected


def test_greedy_cover_stops_when_all_hosts_are_covered(spark):
    host_sets = {"b": {"x", "y"}, "a": {"x", "y"}, "c": {"y"}}
    assert greedy_cover(make_source_host_df(spark, host_sets), 10) == [("a", 2)]


def test_cooccurring_sightings_match_range_join(spark):
    rng, max_gap = Random(0), timedelta(hours=1)
    offsets = [timedelta(microseconds=n) for n in (-1, 0, 1)]
    timestamps = [
        EPOCH + step * max_gap / 2 + offset
        for step, offset in product(range(-4, 5), offsets)
    ]

    def generate_sightings():
        choices = (range(60), "aaabc", timestamps, (1, 2))
        return [tuple(map(rng.choice, choices)) for _ in range(400)]

    left_rows = generate_sightings()
    right_rows = generate_sightings()
    expected = {
        (*sighting[:3], label)
        for sighting, (host, source, landed_at, label) in product(left_rows, right_rows)
        if sighting[0] == host
        and sighting[1] != source
        and abs(sighting[2] - landed_at) <= max_gap
    }
    schema = "host INT, source STRING, landed_at TIMESTAMP, label INT"
    left_df = make_df(spark, schema, left_rows).drop("label")
    right_df = make_df(spark, schema, right_rows)
    assert (
        set(
            collect_tuples(
                find_cooccurring_sightings(left_df, right_df, max_gap, ["label"])
            )
        )
        == expected
    )
