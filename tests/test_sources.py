"""Tests for configuration files, downloads and text files. No test uses the network."""

from __future__ import annotations

import gzip
import json
import subprocess
import sys
import zlib
from urllib.error import HTTPError

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle

from feedmart.model import ADS, FEED_MANIFEST, MALWARE, URL_MAPPING
from feedmart.reports.downloads import describe_downloads
from feedmart.sources.dataset import flat_path, read_table
from feedmart.sources.fetch import Fetcher, http_get, land_feeds
from feedmart.sources.manifest import read_manifest, read_targets
from feedmart.sources.text import read_feed_folder
from feedmart.sources.transfers import decode, decode_transfer
from tests.support import assert_rows_equal, collect_multiset, make_df


def write_json(tmp_path, content):
    path = tmp_path / "config.json"
    path.write_text(json.dumps(content, indent=2))
    return str(path)


def test_manifest_positions_preserve_file_order(spark, tmp_path):
    path = write_json(tmp_path, {"malware": ["z", "a"], "none": [], ADS.name: ["z"]})
    manifest_df = read_manifest(spark, path)
    assert manifest_df.columns == FEED_MANIFEST.columns
    assert_rows_equal(
        manifest_df, [(0, "malware", "z"), (1, "malware", "a"), (2, ADS.name, "z")]
    )


def test_malformed_manifest_raises_instead_of_returning_no_rows(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_manifest(spark, write_json(tmp_path, {"malware": "not a list"})).collect()


def test_read_manifest_accepts_table_path(spark, odd_dir):
    manifest_df = read_manifest(spark, flat_path(odd_dir, FEED_MANIFEST))
    assert collect_multiset(manifest_df) == collect_multiset(
        read_table(spark, odd_dir, FEED_MANIFEST)
    )


def test_read_targets_resolves_table_names_in_config_order(spark, tmp_path):
    path = write_json(tmp_path, {"dwh": ["hash_key_url_mapping", "malware"]})
    assert read_targets(spark, path) == [URL_MAPPING, MALWARE.fact]
    with pytest.raises(ValueError, match="dwh.spam"):
        read_targets(spark, write_json(tmp_path, {"dwh": ["spam"]}))


def test_feeds_are_fetched_once_and_land_unchanged(spark, store, tmp_path):
    body = "\ufeff0.0.0.0 é.example\r\n"
    feed_path = tmp_path / "hosts"
    feed_path.write_bytes(body.encode())
    missing_uri = (tmp_path / "missing").as_uri()
    sources = [feed_path.as_uri(), missing_uri, "not an address", feed_path.as_uri()]
    manifest_df = make_df(
        spark, FEED_MANIFEST, [(n, ADS.name, s) for n, s in enumerate(sources)]
    )

    responses_df = land_feeds(store, manifest_df, Fetcher(pause_seconds=0))
    feed_path.write_text("changed after the download")

    assert_rows_equal(
        responses_df.select("source", "status", "body"),
        [
            (feed_path.as_uri(), 200, body),
            (missing_uri, None, None),
            ("not an address", None, None),
        ],
    )
    assert_rows_equal(
        describe_downloads(manifest_df, responses_df).select(
            "source_pos", "outcome", "body_bytes"
        ),
        [(0, "ok", 23), (1, "no_answer", None), (2, "no_answer", None), (3, "ok", 23)],
    )


@pytest.mark.parametrize(
    ("statuses", "tries", "outcome"),
    [
        ([None, 503, 200], 3, (200, "text")),
        ([404, 200], 1, (404, None)),
        ([206, 200], 1, (206, None)),
        ([500, 500, 500, 200], 3, (500, None)),
    ],
)
def test_retries_only_transient_failures(statuses, tries, outcome):
    requests = []

    def fake_transport(source):
        requests.append(source)
        if (status := statuses[len(requests) - 1]) is None:
            raise TimeoutError
        return status, "text"

    response = Fetcher(fake_transport, attempts=3, pause_seconds=0).download("a")
    assert (len(requests), (response["status"], response["body"])) == (tries, outcome)


def test_download_tasks_run_on_workers_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).download('data:,text'))"
    worker = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(Fetcher()),
        capture_output=True,
        check=True,
        cwd=tmp_path,
    )
    assert b"'status': 200, 'body': 'text'" in worker.stdout


def test_http_get_returns_status_on_http_error(monkeypatch):
    def raise_forbidden(request, timeout):
        raise HTTPError(request.full_url, 403, "Forbidden", {}, None)

    monkeypatch.setattr("feedmart.sources.fetch.urlopen", raise_forbidden)
    assert http_get("https://lists.example/hosts") == (403, None)


def test_decode_uses_declared_charset_with_utf8_fallback():
    assert decode("é".encode("latin-1"), "iso-8859-1") == "é"
    assert decode("é".encode(), "no-such-charset") == "é"
    assert decode(b"a\xff", None) == "a\N{REPLACEMENT CHARACTER}"


def test_feed_files_are_split_on_lf_only_and_tagged_with_source(spark, tmp_path):
    contents = {
        "a": "\ufeff\ufeffone\r\n\nlone\rreturn\n \nlast",
        "b": "same\nsame\n",
        "c": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    index_df = make_df(
        spark, "file_name STRING, source STRING", [(n, n.upper()) for n in contents]
    )
    source_a_rows = [
        ("A", line) for line in ("\ufeffone\r", "lone\rreturn", " ", "last")
    ]
    assert_rows_equal(
        read_feed_folder(str(tmp_path), index_df), source_a_rows + [("B", "same")] * 2
    )


@pytest.mark.parametrize(
    ("content", "content_type", "encoding", "text"),
    [
        (
            gzip.compress("é\r".encode("utf-16-le")),
            'text/plain; Charset="UTF-16LE"',
            "GZIP",
            "é\r",
        ),
        (zlib.compress(gzip.compress(b"a")), None, "gzip, deflate", "a"),
        (
            zlib.compress(b"\xc3\xa9", wbits=-15),
            "text/plain; charset=nonsense",
            "deflate",
            "é",
        ),
        (b"\xc3\xa9", "text/plain; charset=us-ascii", None, "\ufffd\ufffd"),
        (gzip.compress(b"cut off")[:-1], None, "gzip", None),
        (b"", None, "gzip", None),
        (b"a", None, "br", None),
        (None, None, None, None),
    ],
    ids=range(8),
)
def test_decode_transfer_respects_content_type_and_encoding(
    content, content_type, encoding, text
):
    assert decode_transfer(content, content_type, encoding) == text
