"""Validate staged JSON records against their declared schema and load the valid ones."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import any_of, select_by_key, evaluate_once
from feedmart.functions.payloads import (
    JsonObject,
    parse_marked,
    build_simple_object_pattern,
)
from feedmart.model import ADS, BLOCKLISTS, IP, STAGED_RECORDS, URL, Model, RecordType
from feedmart.operators.incremental import with_etl_timestamp
from feedmart.scratch import resolve_output_folder
from feedmart.sources.dataset import read_table, resolve_run_timestamp
from feedmart.sources.store import Store

VALIDATED = "validated"
ADS_BY_HOST = RecordType(
    ADS.name, (replace(IP, renamed=""), replace(URL, renamed="host"))
)


def validate_staged_records(
    staged_df: DataFrame, model: Model = BLOCKLISTS
) -> DataFrame:
    """Return a ``verdict`` for each staged record and, if it is ``ok``, the parsed fields.

    A record must be a single standard JSON object with exactly its table's declared fields, each
    a string or null. No types are coerced. An invalid record gets the first applicable verdict of
    ``unknown_table``, ``malformed``, ``extra_field``, ``missing_field`` and ``wrong_type``.
    """
    fields_by_table = {
        record_type.name: [field.name for field in record_type.fields]
        for record_type in model.record_types
    }
    all_field_names = dict.fromkeys(
        name for names in fields_by_table.values() for name in names
    )
    table_name = F.col("table_name")
    payload = F.col("payload")
    is_plain = F.col("is_plain")
    parsed = JsonObject(F.col("parsed"))

    def check_per_table(predicate: Callable[[list[str]], Column]) -> Column:
        return select_by_key(
            table_name,
            {table: predicate(names) for table, names in fields_by_table.items()},
        )

    def extract_field(name: str) -> Column:
        captures = {
            table: F.regexp_extract(
                payload, build_simple_object_pattern(names), names.index(name) + 1
            )
            for table, names in fields_by_table.items()
            if name in names
        }
        regex_value = F.when(is_plain, select_by_key(table_name, captures))
        return regex_value.when(F.col("verdict") == "ok", parsed.text(name)).alias(name)

    verdict = (
        F.when(
            table_name.isNull() | ~table_name.isin(*fields_by_table), "unknown_table"
        )
        .when(is_plain, "ok")
        .when(parsed.is_malformed, "malformed")
        .when(check_per_table(parsed.has_other_than), "extra_field")
        .when(check_per_table(parsed.lacks_any_of), "missing_field")
        .when(any_of(map(parsed.holds_non_text, all_field_names)), "wrong_type")
        .otherwise("ok")
    )
    matches_simple_pattern = check_per_table(
        lambda names: payload.rlike(build_simple_object_pattern(names))
    )
    return (
        staged_df.withColumn("is_plain", evaluate_once(matches_simple_pattern))
        .withColumn("parsed", evaluate_once(parse_marked(F.when(~is_plain, payload))))
        .withColumn("verdict", evaluate_once(verdict))
        .select("record_id", "verdict", *map(extract_field, all_field_names))
    )


def get_valid_records(staged_df: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the distinct valid records of one type.

    Fields are validated under their declared names, then renamed to their stored column names.
    """
    validated_df = validate_staged_records(
        staged_df.filter(F.col("table_name") == record_type.name), Model((record_type,))
    )
    renamed_columns = (
        F.col(field.name).alias(field.stored.name) for field in record_type.fields
    )
    return (
        validated_df.filter(F.col("verdict") == "ok")
        .select(*renamed_columns)
        .distinct()
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged records against their table's schema and report each failure reason."""
    return validate_staged_records(read_table(spark, data_dir, STAGED_RECORDS))


def load_renamed_records(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
    record_type: RecordType = ADS_BY_HOST,
) -> DataFrame:
    """Load the valid staged records of one type, applying its column renames.

    Records are deduplicated, given the run timestamp and published to the ``validated`` schema.
    """
    store = Store(spark, resolve_output_folder(spark, location))
    table = replace(record_type.lake, schema=VALIDATED)
    records = get_valid_records(
        read_table(spark, data_dir, STAGED_RECORDS), record_type
    )
    store.replace(
        {table: with_etl_timestamp(records, resolve_run_timestamp(run_ts, location))}
    )
    return store.read(table)
