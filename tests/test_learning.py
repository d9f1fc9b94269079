"""Tests for model quality on holdout data, which must not leak into training."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random
from statistics import fmean
from string import ascii_lowercase

import pytest

from feedmart.learning import capacity, classifier, delisting, name_patterns, scoring
from feedmart.model import (
    ADS,
    FEED_LINES,
    FEED_MANIFEST,
    LAKE,
    LAKE_AUDIT,
    LAKE_STAGE,
    MALWARE,
)
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    make_archive_rows,
    roc_auc,
    assert_rows_equal,
    day,
    make_df,
    key,
    run_sql,
    query_cte,
    collect_tuples,
    write_data_dir,
)

WORDS = ["".join(letters) for letters in product("bdklm", "aeio", "nrst", "aou")]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def is_held_out(url):
    return key(url)[0] in "012"


def test_classifier_separates_malware_hosts_from_ad_hosts(spark, large_dir):
    predictions = collect_tuples(classifier.malware_host_classifier(spark, large_dir))
    labels_sql = (
        "SELECT url, bool_or(table_name = 'malware') FROM stored_lake GROUP BY url"
    )
    examples = query_cte(large_dir, "stored_lake", labels_sql)

    holdout = [(url, label) for url, label in examples if url and is_held_out(url)]
    assert sorted(row[:2] for row in predictions) == sorted(holdout)
    assert all(0 <= score <= 1 for _, _, score in predictions)
    assert roc_auc(row[1:] for row in predictions) >= 0.8


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    true_labels = {f"{word}.ads.example": ADS.name for word in WORDS}
    true_labels |= {
        f"{word}-login.test": MALWARE.name for word in [*WORDS, "\n", "\U0001f600"]
    }
    altered_labels = {
        url: ADS.name if is_held_out(url) else label
        for url, label in true_labels.items()
    }

    def train_and_score(labels, model_name):
        lake = make_df(spark, "url STRING, table_name STRING", labels.items())
        predictions = classifier.train_and_score_holdout(
            lake, str(tmp_path / model_name)
        )
        return dict(collect_tuples(predictions.select("url", "score")))

    assert train_and_score(altered_labels, "relabelled") == pytest.approx(
        train_and_score(true_labels, "true")
    )


def test_scores_are_constant_with_single_class_training_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, {MALWARE.lake: [(url, None) for url in (*WORDS, "", None)]}
    )
    location = str(tmp_path / "model")
    two_class_rows = [(url, (ADS, MALWARE)[i % 2].name) for i, url in enumerate(WORDS)]
    classifier.train_and_score_holdout(
        make_df(spark, "url STRING, table_name STRING", two_class_rows), location
    )
    assert (
        scoring.load_published_model(spark, location).numFeatures
        == classifier.NUM_FEATURES
    )

    predictions = classifier.malware_host_classifier(spark, data_dir, location)
    assert_rows_equal(
        predictions, [(url, True, 0.5) for url in WORDS if is_held_out(url)]
    )


def test_hostnames_are_clustered_by_pattern(spark):
    # Synthetic phishing and algorithmically generated hostnames.
    expected = {
        **{
            f"login.{word}-verify.test": ("login.{word}-verify", "campaign")
            for word in WORDS
        },
        **{
            f"{word}-verify.pages.test": ("{word}-verify.pages", "campaign")
            for word in WORDS
        },
        **{
            f"parcel-{number}.test": ("parcel-{number}", "campaign")
            for number in range(100, 999)
        },
        "xk7q2zr9w.test": ("{random}", "generated"),
        "Plainly.test.": ("{word}", "plain"),
        "192.0.2.1": ("{address}", "address"),
        "*.a.test": ("{wildcard}", "malformed"),
    }
    family_sizes = Counter(family for family, _ in expected.values())
    hosts = make_df(spark, "url STRING", zip([*expected, *expected, "", None]))
    assert_rows_equal(
        name_patterns.cluster_names(hosts),
        [
            (url, family, kind, family_sizes[family])
            for url, (family, kind) in expected.items()
        ],
    )


def test_campaign_family_is_stable_when_unrelated_hosts_grow_100x(spark):
    rng = Random(0)
    campaign_hosts = [f"parcel-{number}.test" for number in range(200)]
    for noise_count in (2_000, 200_000):
        noise_hosts = [
            "".join(rng.choices(ascii_lowercase, k=6)) + ".test"
            for _ in range(noise_count)
        ]
        families = name_patterns.cluster_names(
            make_df(spark, "url STRING", zip(campaign_hosts + noise_hosts))
        )
        actual = families.filter("family = 'parcel-{number}' AND kind = 'campaign'")
        assert_rows_equal(actual.select("url"), zip(campaign_hosts))


def test_forecasts_outperform_historical_mean_baseline(spark, sample_dir):
    forecasts = collect_tuples(capacity.feed_volume_forecast(spark, sample_dir))
    baseline_sql = """
        SELECT table_name, source, etl_timestamp, inserting_row_count,
               avg(inserting_row_count) FILTER (etl_timestamp < '2024-02-23')
                   OVER (PARTITION BY table_name, source) AS mean
        FROM lake_audit WHERE inserting_row_count > 0
        QUALIFY etl_timestamp >= '2024-02-23' AND mean IS NOT NULL
    """
    baseline = collect_tuples(run_sql(baseline_sql, sample_dir))

    def compute_mape(rows):
        return fmean(abs(forecast - actual) / actual for *_, actual, forecast in rows)

    assert sorted(row[:4] for row in forecasts) == sorted(row[:4] for row in baseline)
    assert compute_mape(forecasts) < compute_mape(baseline)


def test_forecast_trend_is_robust_to_outliers_and_ignores_future_data(spark):
    growing = {run: 100 + 2 * run for run in range(20)} | {
        12: None,
        15: 0,
        18: 9000,
        21: 7,
    }
    counts_by_source = {
        "growing": growing,
        "dying": {run: 200 - 10 * run for run in range(20)} | {25: 5},
        "young": {19: 40, 20: 1},
        "no history": {20: 10},
    }
    audit_rows = [
        (day(run), LAKE_STAGE, LAKE, ADS.name, source, count, None, None, None)
        for source, counts_by_run in counts_by_source.items()
        for run, count in counts_by_run.items()
    ]
    forecasts = capacity.forecast_volumes(
        make_df(spark, LAKE_AUDIT, audit_rows), cutoff=day(20)
    )
    assert_rows_equal(
        forecasts.select("source", "actual", "forecast"),
        [("growing", 7, 142.0), ("dying", 5, 0.0), ("young", 1, 40.0)],
    )


def test_load_time_regression_is_null_for_constant_size_and_flat_for_constant_duration(
    spark,
):
    loads = {
        "line": [(1, 3), (2, 5)],
        "flat": [(1, 0.1), (9, 0.1)],
        "none": [(4, 1), (4, 2)],
    }
    schema = "table_name STRING, inserting_row_count BIGINT, execution_time_min DOUBLE"
    audit = make_df(
        spark, schema, [(name, *load) for name in loads for load in loads[name]]
    )
    assert_rows_equal(
        capacity.fit_load_times(audit),
        [
            ("line", 2, 1.0, 2.0, 1.0),
            ("flat", 2, 0.1, 0.0, None),
            ("none", 2, None, None, None),
        ],
    )


DROPPED_HOSTS_SQL = """
    SELECT h.source, h.host, later.host IS NULL
    FROM (
        SELECT source, max(run_ts) FILTER (run_ts < '2024-03-05') AS run_ts, max(run_ts) AS last
        FROM snapshots GROUP BY source HAVING last >= '2024-03-05'
    ) s
    JOIN held h USING (source, run_ts)
    LEFT JOIN held later ON later.source = h.source AND later.host = h.host AND later.run_ts = last
"""


def test_delisted_hosts_score_higher(spark, large_dir):
    predictions = collect_tuples(delisting.delisting_predictor(spark, large_dir))
    assert sorted(row[:3] for row in predictions) == sorted(
        query_cte(large_dir, "snapshots", DROPPED_HOSTS_SQL)
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    assert roc_auc(row[2:] for row in predictions) >= 0.57


def test_delistings_and_relistings_are_counted_across_full_snapshot_history(spark):
    rows = [
        row
        for run in range(100)
        for row in make_archive_rows("s", run, "b" if run in (3, 9) else "ab")
    ]
    lines = make_df(spark, FEED_LINES, rows)
    manifest = make_df(spark, FEED_MANIFEST, [])
    snapshots = delisting.explode_listing_snapshots(
        delisting.build_listing_histories(manifest, lines, day(100))
    )
    actual = snapshots.filter("host = 'a' AND (leaves OR age = 0)").select(
        "age", "chances", "exits"
    )
    assert_rows_equal(actual, [(97, 2, 0), (91, 7, 1), (0, 97, 2)])


def test_future_snapshots_do_not_leak_into_delisting_scores(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables[FEED_LINES] = [
        (
            row
            if row[1] < delisting.DEFAULT_CUTOFF
            else (*row[:4], "||other.test^", row[5])
        )
        for row in tables[FEED_LINES]
    ]
    original, altered = (
        sorted(collect_tuples(delisting.delisting_predictor(spark, data_dir)))
        for data_dir in (odd_dir, write_data_dir(tmp_path, tables))
    )
    assert [row[:3] for row in original] == sorted(
        query_cte(odd_dir, "snapshots", DROPPED_HOSTS_SQL)
    )
    assert [row[3] for row in altered] == pytest.approx([row[3] for row in original])


@pytest.mark.parametrize(
    "job",
    [
        capacity.feed_volume_forecast,
        classifier.malware_host_classifier,
        delisting.delisting_predictor,
        name_patterns.malware_name_families,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
