"""End-to-end CLI tests: ingest feed files, query the store and export the results."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from feedmart.cli import build_parser, main
from feedmart.jobs import discover_jobs
from feedmart.model import ADS, BLOCKLISTS, MALWARE, ETL_TIMESTAMP_COLUMN, Model
from feedmart.plans.etl import PHISHING
from feedmart.sources.store import Store
from tests.support import assert_rows_equal, key

PHISHING_ONLY = Model((PHISHING,))

BLOCKED_HOSTS_SQL = """
    SELECT ip, url FROM dwh.ads_and_trackers
    JOIN dwh.hash_key_ip_mapping i ON i.hash_key = hash_key_ip
    JOIN dwh.hash_key_url_mapping u ON u.hash_key = hash_key_url
"""


def write_feeds(feed_dir, hosts_text):
    (feed_dir / "hosts").write_text(hosts_text)
    (feed_dir / "threats.txt").write_text("! title\n||bad.example^\n")
    filenames = {ADS.name: "hosts", MALWARE.name: "threats.txt"}
    manifest = {
        table: [(feed_dir / filename).as_uri()] for table, filename in filenames.items()
    }
    (feed_dir / "feeds.json").write_text(json.dumps(manifest))
    return str(feed_dir / "feeds.json")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return the store root after two ETL runs, the second executed one stage at a time."""
    base_dir = tmp_path_factory.mktemp("cli")
    root = str(base_dir / "store")
    feeds_path = write_feeds(base_dir, "0.0.0.0 a.example\nb.example\n")
    main(
        [
            "run",
            root,
            "--feeds",
            feeds_path,
            "--archive",
            "--strict",
            "--run-ts",
            "2024-03-01T02:00",
        ]
    )
    write_feeds(base_dir, "0.0.0.0 a.example\nc.example\n")
    second_run_args = ["--run-ts", "2024-03-02T03:00+01:00"]
    main(
        [
            "run",
            root,
            "--feeds",
            feeds_path,
            "--archive",
            "--lake-only",
            *second_run_args,
        ]
    )
    main(["warehouse", root, *second_run_args])
    return root


def test_sql_resolves_schema_qualified_tables(root, tmp_path):
    main(["sql", root, BLOCKED_HOSTS_SQL, "--output", str(tmp_path / "result")])
    assert_rows_equal(
        pq.read_table(tmp_path / "result"),
        [("0.0.0.0", "a.example"), (None, "b.example"), (None, "c.example")],
    )


def test_job_runs_against_store_with_job_specific_options(root, capsys):
    main(["job", "blocklist_changes", root])
    assert "|b.example  |removed|" in capsys.readouterr().out
    main(["job", "top_listed_hosts", root, "--top", "1"])
    assert capsys.readouterr().out.count(".example") == 2


def test_unused_directories_contain_no_active_files(spark, root, capsys):
    main(["unused", root])
    unused_dirs = tuple(capsys.readouterr().out.splitlines())
    dfs = Store(spark, root).read_all(BLOCKLISTS.tables).values()
    active_files = [
        file.replace("file:///", "file:/") for df in dfs for file in df.inputFiles()
    ]
    assert unused_dirs
    assert all(
        path.startswith(f"file:{root}") for path in (*unused_dirs, *active_files)
    )
    assert not any(file.startswith(unused_dirs) for file in active_files)


def test_loads_custom_model_by_import_path(store, tmp_path):
    (tmp_path / "feeds.json").write_text(
        json.dumps({"phishing": ["data:,login.example"]})
    )
    model_ref = f"{__name__}:PHISHING_ONLY"
    main(
        [
            "run",
            store.root,
            "--feeds",
            str(tmp_path / "feeds.json"),
            "--model",
            model_ref,
        ]
    )
    assert_rows_equal(
        store.read(PHISHING.fact.table).drop(ETL_TIMESTAMP_COLUMN),
        [(key("login.example"),)],
    )


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="feed_lines.parquet does not exist"):
        main(["job", "feed_churn", str(tmp_path)])


def test_every_job_has_a_subcommand():
    parser = build_parser()
    for name, job in discover_jobs().items():
        assert parser.parse_args(["job", name, "data"]).job is job
