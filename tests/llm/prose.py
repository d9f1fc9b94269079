"""Test helpers for generating synthetic text and document DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "north": "th wh ing ou ea sh ly ble nd er".split(),
    "south": "ción ñ ll que os as ado rr ja í".split(),
    "east": "про ст ова ни ко ть ли же да ём".split(),
}


def words(rng: Random, word_count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    ]


def prose(rng: Random, word_count: int, language: str = "north") -> str:
    return " ".join(words(rng, word_count, language))


def texts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named dummy columns, plus some that may collide with an operator's internal ones."""
    internal_columns = (
        "_result",
        "_key",
        "_plan",
        "_row",
        "_spans",
        "key",
        "words",
        "digest",
        "a.b",
    )
    return df.withColumns(
        dict.fromkeys((*internal_columns, *column_names), F.lit("clutter"))
    )
