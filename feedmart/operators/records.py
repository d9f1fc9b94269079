"""Convert downloads to records: route each feed to its table, then split, parse and validate it."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import select_by_key, evaluate_once
from feedmart.functions.lines import bind_fields, extract_address, extract_host
from feedmart.model import BLOCKLISTS, Model, Table
from feedmart.operators.constraints import apply_length_limits
from feedmart.operators.skew import HotKeys, skew_join

HTTP_OK = 200

# Bodies are split into chunks at the first line ending after this many characters.
PIECE_LENGTH = 65_535


def is_http_ok() -> Column:
    """Check for HTTP 200, the only status treated as success; 206, for example, is a partial body."""
    return F.col("status") == HTTP_OK


def filter_successful_downloads(downloads_df: DataFrame, text_column: str) -> DataFrame:
    """Return the rows of successful downloads whose ``text_column`` (body or line) is not null."""
    return downloads_df.filter(is_http_ok() & F.col(text_column).isNotNull())


def split_bodies(bodies_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``body`` into one row per non-empty ``line``, splitting on LF and preserving CR.

    One feed can account for much of the data, so bodies are chunked and rebalanced across tasks
    to avoid skew. ``line_no`` increases within a body, with gaps between chunks. With
    ``keep_empty``, joining the lines with LF restores the body, and a null body yields a null line.
    """
    keep_columns = [column for column in bodies_df.columns if column != "body"]
    chunks = F.regexp_extract_all(
        "body", F.lit(rf"(?s).{{1,{PIECE_LENGTH}}}+[^\n]*+"), 0
    )
    line_no = F.col("piece_no").cast("long") * (PIECE_LENGTH + 1) + F.col("place") + 1
    lines = F.split("piece", "\n")
    line_filter = F.col("line") != ""
    if keep_empty:
        chunks = F.when(F.col("body") != "", chunks).otherwise(F.array("body"))
        lines = F.coalesce(lines, F.array("piece"))
        # Every chunk after the first starts with the LF that ended the previous line.
        line_filter = (F.col("piece_no") == 0) | (F.col("place") > 0)
    return (
        bodies_df.select(
            *keep_columns, F.posexplode_outer(chunks).alias("piece_no", "piece")
        )
        .hint("rebalance")
        .select(*keep_columns, "piece_no", F.posexplode(lines).alias("place", "line"))
        .filter(line_filter)
        .select(*keep_columns, line_no.alias("line_no"), "line")
    )


def is_declared_table(model: Model = BLOCKLISTS) -> Column:
    """Check whether a manifest row refers to one of the model's lake tables."""
    return F.col("table_name").isin([lake.name for lake in model.lakes])


def deduplicate_manifest(
    manifest_df: DataFrame, model: Model = BLOCKLISTS
) -> DataFrame:
    """Deduplicate the manifest on ``(table_name, source)`` so repeated feeds are parsed once.

    Each row includes ``first_pos``, ``last_pos`` and ``times_listed``.
    """
    return (
        manifest_df.filter(is_declared_table(model))
        .groupBy("table_name", "source")
        .agg(
            F.min("source_pos").alias("first_pos"),
            F.max("source_pos").alias("last_pos"),
            F.count("*").alias("times_listed"),
        )
    )


def route_to_tables(
    downloads_df: DataFrame,
    feeds_df: DataFrame,
    keys_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Route bodies or lines to every table that their source is listed under."""
    return skew_join(downloads_df, feeds_df, ["source"], keys_from=keys_from, hot=hot)


def tokenize(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with the tokens ``_address`` and ``_host``, dropping lines with no host."""
    source, line = F.col("source"), F.col("line")
    return (
        lines_df.withColumn("_host", evaluate_once(extract_host(source, line)))
        .filter(F.col("_host") != "")
        .withColumn("_address", evaluate_once(extract_address(source, line)))
        .drop("line")
    )


def get_record_fields(lake: Table) -> dict[str, Column]:
    """Map a lake table's key columns to expressions over a tokenized line."""
    values = bind_fields(F.col("_address"), F.col("_host"), len(lake.key))
    return dict(zip(lake.key, values, strict=True))


def map_tokens_to_fields(routed_df: DataFrame, model: Model = BLOCKLISTS) -> DataFrame:
    """Replace each routed row's tokens with its target table's fields, for all tables at once.

    Fields that are not in the target table's schema are null.
    """
    exprs_by_column = defaultdict(dict)
    for lake in model.lakes:
        for column, expr in get_record_fields(lake).items():
            exprs_by_column[column][lake.name] = expr
    fields = {
        column: select_by_key(F.col("table_name"), exprs)
        for column, exprs in exprs_by_column.items()
    }
    return routed_df.withColumns(fields).drop("_address", "_host")


def field_limits(model: Model = BLOCKLISTS) -> dict[str, Column]:
    """Map each record column to its length limit in the row's target table, or null if unlimited."""

    def build_limit_expr(column: str) -> Column:
        limits = {
            lake.name: lake.limits.get(column)
            for lake in model.lakes
            if column in lake.key
        }
        limit_exprs = {name: F.lit(value).cast("int") for name, value in limits.items()}
        is_uniform = len(set(limits.values())) == 1
        return (
            limit_exprs.popitem()[1]
            if is_uniform
            else select_by_key(F.col("table_name"), limit_exprs)
        )

    return {column: build_limit_expr(column) for column in model.value_columns}


def parse_response_records(
    responses_df: DataFrame, feeds_df: DataFrame, model: Model = BLOCKLISTS
) -> DataFrame:
    """Parse response bodies into records with the feed columns and a ``too_long`` flag."""
    bodies_df = route_to_tables(
        filter_successful_downloads(responses_df, "body").select("source", "body"),
        feeds_df,
        responses_df,
    )
    return apply_length_limits(
        map_tokens_to_fields(tokenize(split_bodies(bodies_df)), model),
        field_limits(model),
    )


def parse_archive_records(
    lines_df: DataFrame,
    feeds_df: DataFrame,
    model: Model = BLOCKLISTS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Parse archived lines into records with the line and feed columns and a ``too_long`` flag."""
    routed_df = route_to_tables(
        tokenize(filter_successful_downloads(lines_df, "line")), feeds_df, lines_df, hot
    )
    return apply_length_limits(
        map_tokens_to_fields(routed_df, model), field_limits(model)
    )


def accepted(records_df: DataFrame, lake: Table) -> DataFrame:
    """Return the records for a lake table that passed length validation."""
    return records_df.filter((F.col("table_name") == lake.name) & ~F.col("too_long"))
