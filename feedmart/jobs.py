"""Discover jobs by name and load their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "feedmart.plans",
    "feedmart.reports",
    "feedmart.learning",
    "feedmart.streaming",
)
FRAGMENT_PACKAGE = "feedmart.operators"

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions whose first parameters are ``(spark, data_dir)``, by name."""
    modules = (
        importlib.import_module(f"{package}.{module.name}")
        for package in JOB_PACKAGES
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_duckdb_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with default options, or None if it has none.

    The queries read the tables of a flat data directory as views. They favor clear correctness
    over performance, and the tests compare job output against them.
    """
    package = job.__module__.rpartition(".")[0]
    sql_path = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return (
        expand_sql_fragments(sql_path.read_text("utf-8"))
        if sql_path.is_file()
        else None
    )


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the shared CTEs of that name."""

    def load_fragment(match: re.Match) -> str:
        path = resources.files(FRAGMENT_PACKAGE) / "sql" / f"{match[1]}.sql"
        return expand_sql_fragments(path.read_text("utf-8").strip())

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)
