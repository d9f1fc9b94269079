"""End-to-end tests that each pipeline stage's output propagates to the final corpus mix."""

from __future__ import annotations

import re
import subprocess
import sys
from collections import Counter
from functools import partial
from random import Random

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from feedmart.llm import queries
from feedmart.llm.__main__ import main
from feedmart.llm.bags import compute_lsh_band_keys, build_shingle_bag
from feedmart.llm.credentials import findings
from feedmart.llm.extraction import main_blocks
from feedmart.llm.guessing import PasswordStrengthEstimator
from feedmart.llm.language import spectrum
from feedmart.llm.quality import measure
from feedmart.llm.toxicity import ToxicityModel
from feedmart.scratch import materialize
from tests.llm.prose import prose, with_extra_columns
from tests.support import make_df, get_physical_plan, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
QUESTION = prose(Random(99), 12)


@pytest.fixture(autouse=True)
def own_key(spark):
    spark.conf.set(queries.PSEUDONYM_KEY_CONF, "made up for the test")
    yield
    spark.conf.unset(queries.PSEUDONYM_KEY_CONF)


def write_documents(spark, data_dir, rows):
    docs_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "pii_kinds", "target"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", [(0, QUESTION)])
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(0)
    languages = ["north", "south"] * 20
    rows = [
        (i, prose(rng, 80, lang), lang, "ab"[i % 2], 0)
        for i, lang in enumerate(languages)
    ]
    # The email address is synthetic.
    rows += [(40, f"{prose(rng, 80)} jo@example.com", None, None, None), rows[3]]
    rows += [
        (50, None, "north", "a", None),
        (51, "", None, "a", 0),
        (52, "404", "north", "b", 3),
    ]
    rows += [(60, *rows[0][1:]), (61, f"{rows[1][1]} os", *rows[1][2:])]
    rows += [(70, f"{prose(rng, 60_000)} {QUESTION}", "north", "a", 0)]
    data_dir = write_documents(spark, tmp_path, rows)

    docs_df = queries.read(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs_df, data_dir))
        )
    ids = [
        sorted(doc_id for (doc_id,) in collect_tuples(df.select("doc_id")))
        for df in outputs
    ]

    clean_ids = list(range(41))
    assert all(df.columns == docs_df.columns for df in outputs[:-1])
    assert ids[:-1] == [
        sorted([*clean_ids, 3, 60, 61, 70]),
        [*clean_ids, 70],
        clean_ids,
        clean_ids,
    ]
    assert max(Counter(ids[-1]).values()) == 2 and len(ids[-1]) == pytest.approx(
        61.5, abs=1.5
    )
    ((text,),) = collect_tuples(
        outputs[-1].where("doc_id = 40").select("text").distinct()
    )
    assert "@" in text and "jo@example" not in text


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "query",
    [queries.license_scan, queries.benchmark_overlap, queries.pseudonymized_texts],
)
def test_query_plan_has_no_python_udfs_or_cartesian_products(spark, sample_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian", get_physical_plan(query(spark, sample_dir))
    )


def test_cli_writes_all_result_rows(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, str(tmp_path / "texts")])
    pages_df = queries.read(spark, sample_dir, "pages")
    assert spark.read.parquet(str(tmp_path / "texts")).count() == pages_df.count()


def test_pickled_tasks_run_without_package_installed(tmp_path):
    tasks = (
        ToxicityModel().judge,
        main_blocks,
        measure,
        spectrum,
        partial(findings, guesser=PasswordStrengthEstimator()),
        lambda text: compute_lsh_band_keys([build_shingle_bag(text, 5)], 2, 2),
    )
    script = "import pickle, sys\nfor task in pickle.load(sys.stdin.buffer): task('<p>fool pwd=x')"
    command = [sys.executable, "-I", "-c", script]
    subprocess.run(command, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True)
