"""Command-line interface. See ``python -m feedmart --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.jobs import Job, discover_jobs
from feedmart.model import FEED_MANIFEST, ORPHAN_KEYS, REJECTED_RECORDS, Model, Target
from feedmart.operators.constraints import ConstraintError, SchemaError
from feedmart.operators.records import is_http_ok
from feedmart.plans import etl, warehouse
from feedmart.plans.archive import add_to_archive
from feedmart.plans.relational import export_tables
from feedmart.plans.warehouse import OrphanPolicy
from feedmart.session import build_session
from feedmart.sources.database import Database
from feedmart.sources.dataset import check_not_backdated
from feedmart.sources.fetch import land_feeds
from feedmart.sources.manifest import read_manifest, read_targets
from feedmart.sources.store import Store

log = logging.getLogger(__name__)

# Read database credentials from environment variables to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "FEEDMART_DB_USER", "password": "FEEDMART_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid input, exit with an error message and a non-zero status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except (ConstraintError, SchemaError, FileNotFoundError, ConnectionError) as error:
        raise SystemExit(f"feedmart: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="feedmart", description="DNS blocklist ETL on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that is configured"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_store_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("store", help="root folder of the installation")
        subparser.add_argument(
            "--model",
            type=pkgutil.resolve_name,
            default="feedmart.model:BLOCKLISTS",
            help="the installation's declaration; default: %(default)s",
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_store_command("run", _run)
    run_parser.add_argument(
        "--feeds", required=True, help="JSON file or Parquet table of the feeds"
    )
    run_parser.add_argument(
        "--archive", action="store_true", help="also keep the downloads line by line"
    )
    run_parser.add_argument(
        "--lake-only", action="store_true", help="stop after the lake is loaded"
    )
    _add_load_options(run_parser)
    _add_load_options(add_store_command("warehouse", _load_warehouse))

    sql_parser = add_store_command("sql", _query)
    sql_parser.add_argument("statement")
    _add_output_options(sql_parser)
    add_store_command("export", _export).add_argument("url", help="JDBC address")
    add_store_command("import", _import).add_argument("url", help="JDBC address")
    add_store_command("unused", _list_unused)

    job_parser = subparsers.add_parser(
        "job", help="Run a single load, report, model, export or stream."
    )
    job_subparsers = job_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = job_subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_job_options(subparser, job)
    return parser


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tables", help="JSON file that picks and orders the warehouse tables"
    )
    parser.add_argument(
        "--run-ts",
        type=utc_time,
        default=datetime.now(UTC),
        help="the run's stamp; default: now",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on faulty feeds or keys instead of going on",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of the job's keyword arguments that has a supported type."""
    converters = {int: int, float: float, str | None: str, Model: pkgutil.resolve_name}
    converters |= {datetime: utc_time, datetime | None: utc_time}
    hints = get_type_hints(job)
    parameters = inspect.signature(job).parameters
    kwarg_names = [name for name in list(parameters)[2:] if hints[name] in converters]
    parser.add_argument("data_dir", help="a store, or a folder of <table>.parquet")
    for name in kwarg_names:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=converters[hints[name]],
            default=parameters[name].default,
            help=(
                "as package.module:NAME"
                if hints[name] is Model
                else "default: %(default)s"
            ),
        )
    _add_output_options(parser)
    parser.set_defaults(command=_run_job, job=job, keywords=kwarg_names)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download the feeds, then load the lake and the warehouse."""
    store = Store(spark, options.store)
    targets = [] if options.lake_only else _resolve_targets(spark, options)
    responses = land_feeds(store, read_manifest(spark, options.feeds))
    total, succeeded = responses.agg(F.count("*"), F.count_if(is_http_ok())).first()
    log.info("downloaded %d of %d feeds", succeeded, total)
    if options.archive:
        add_to_archive(responses, options.run_ts, store.root)
    etl.run(
        store,
        store.read(FEED_MANIFEST),
        responses,
        options.run_ts,
        options.model,
        targets,
        strict_feeds=options.strict,
        orphans=_get_orphan_policy(options),
    )


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the warehouse from the current lake tables."""
    store = Store(spark, options.store)
    targets = _resolve_targets(spark, options)
    check_not_backdated(store, options.run_ts, options.model.data_tables)
    warehouse.load_targets(store, options.run_ts, targets, _get_orphan_policy(options))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL against the datalake, dwh and quality schemas."""
    # Skip the file sink metadata check: no stream writes here directly, and multi-path reads warn.
    spark.conf.set("spark.sql.streaming.fileStreamSink.ignoreMetadata", "true")
    store = Store(spark, options.store, catalog_prefix="")
    store.create(
        filter(store.has, (*options.model.tables, REJECTED_RECORDS, ORPHAN_KEYS))
    )
    _output_result(spark.sql(options.statement), options)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export lake, warehouse and audit tables to a relational database."""
    store = Store(spark, options.store)
    export_tables(
        store.read_all(options.model.tables), _get_database(spark, options), store
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bootstrap a store's empty tables from a relational database."""
    database = _get_database(spark, options)
    etl.bootstrap_tables(
        Store(spark, options.store), {t: database.read(t) for t in options.model.tables}
    )


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the paths of superseded table versions. Nothing is deleted."""
    for path in Store(spark, options.store).unused():
        print(path)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {name: getattr(options, name) for name in options.keywords}
    _output_result(options.job(spark, options.data_dir, **kwargs), options)


def _get_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, options.url, credentials)


def _resolve_targets(
    spark: SparkSession, options: argparse.Namespace
) -> Sequence[Target]:
    model = options.model
    return (
        read_targets(spark, options.tables, model) if options.tables else model.targets
    )


def _get_orphan_policy(options: argparse.Namespace) -> OrphanPolicy:
    return OrphanPolicy.REFUSE if options.strict else OrphanPolicy.REPORT


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
