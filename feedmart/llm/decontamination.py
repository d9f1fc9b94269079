"""Find and remove benchmark passages in training text using only DataFrame functions.

The word windows (n-grams) of all benchmark items form a broadcast hash set. Every document window
probes it, and hits are verified word by word. Only hits and one row per document are shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once, total
from feedmart.functions.keys import null_to_blank
from feedmart.llm.rows import let, lookup_join, unique_column_name
from feedmart.operators.frames import union_all
from feedmart.operators.skew import skew_join
from feedmart.scratch import materialize

WINDOW_WORDS = 10

# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Larger window sets are split into shards of about this size, with one corpus scan per shard.
BROADCAST_BYTES = 256 << 20
BYTES_PER_ENTRY = 64


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters. Null gives an empty array."""
    lowercased = F.translate(
        null_to_blank(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{SEPARATORS}]+"), 0)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``items`` and ``spans`` per document.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item,
    or the whole item if shorter. ``n_hit`` counts the words covered by any matching window, and
    ``spans`` gives their ranges as zero-based word offsets with exclusive ends. ``items`` lists the
    matching item ids, sorted as strings; an item with a null id matches but is not listed.

    Null and empty texts have no words, in either input. Texts are never truncated. Rows are
    deduplicated by id and text, even if the id is null; ``text_key``, a hash of the text,
    distinguishes rows that share an id. Other columns are ignored. An empty benchmark matches
    nothing, and empty ``docs`` gives empty output.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window))
    entry_bytes = F.octet_length("passage") + BYTES_PER_ENTRY * (1 + F.size("items"))
    total_bytes, lengths = windows.agg(
        total(entry_bytes), F.collect_set("length")
    ).first()
    lengths = sorted(lengths) or [window]
    num_shards = math.ceil(total_bytes / BROADCAST_BYTES)
    if num_shards <= 1:
        hits = _scan(docs, windows, lengths)
    else:
        shards = (
            windows.filter(F.pmod("key", F.lit(num_shards)) == i)
            for i in range(num_shards)
        )
        hits = union_all(materialize(_scan(docs, shard, lengths)) for shard in shards)

    hit_positions = F.transform(
        "runs", lambda run: F.sequence(run.start, run.start + run.length - 1)
    )
    return (
        hits.groupBy("doc_id", "text_key", "n_words")
        .agg(F.collect_set("run").alias("runs"), F.collect_set("items").alias("items"))
        .withColumn(
            "hit",
            evaluate_once(F.sort_array(F.array_distinct(F.flatten(hit_positions)))),
        )
        .select(
            "doc_id",
            "text_key",
            "n_words",
            F.size("hit").cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
            _find_consecutive_runs(F.col("hit")).alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return rows with no :func:`find_contamination` hits, keeping all columns and duplicates."""
    key_col = unique_column_name(docs, "_key")
    contaminated = _find_contaminated_documents(docs, benchmark, window).select(
        F.col("key").alias(key_col)
    )
    keyed_docs = docs.withColumn(key_col, _document_key(F.xxhash64("text")))
    return lookup_join(keyed_docs, contaminated, key_col, "left_anti").drop(key_col)


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``.

    All rows and columns are preserved. Uncontaminated and null texts are unchanged.
    """
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_spans")
    contaminated = materialize(
        _find_contaminated_documents(docs, benchmark, window).toDF(key_col, spans_col)
    )
    keyed_docs = docs.withColumn(key_col, _document_key(F.xxhash64("text")))
    cleaned_text = F.when(
        F.col(spans_col).isNotNull(), _remove_spans(F.col("text"), F.col(spans_col))
    )
    joined = skew_join(keyed_docs, contaminated, [key_col], "left")
    return joined.withColumn("text", F.coalesce(cleaned_text, "text")).drop(
        key_col, spans_col
    )


def _with_word_hashes(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols`` plus each text's ``words`` and their ``hashes``."""
    tokenized = df.select(
        *passthrough_cols, evaluate_once(tokenize_words(F.col("text"))).alias("words")
    )
    return tokenized.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )


def _slice_window(array_col: str, length_col: str = "length") -> Column:
    return F.slice(array_col, F.col("start") + 1, F.col(length_col))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the hash ``key``, ``length``, ``passage`` and ``items`` of each distinct window."""
    return (
        _with_word_hashes(benchmark, F.col("item_id").cast("string"))
        .filter(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
        .groupBy(
            F.xxhash64(_slice_window("hashes")).alias("key"),
            "length",
            F.array_join(_slice_window("words"), " ").alias("passage"),
        )
        .agg(F.collect_set("item_id").alias("items"))
    )


def _scan(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Return a row for each verified hit and for the start of each document.

    The generators and the join compile into one loop, so a document's words are never copied.
    """
    last_start = F.greatest(F.size("hashes") - lengths[0], F.lit(0))
    probes = (
        _with_word_hashes(docs, "doc_id", F.xxhash64("text").alias("text_key"))
        .withColumn("start", F.explode_outer(F.sequence(F.lit(0), last_start)))
        .withColumn("tried", F.explode_outer(F.lit(lengths)))
    )
    join_condition = (F.xxhash64(_slice_window("hashes", "tried")) == F.col("key")) & (
        F.array_join(_slice_window("words"), " ") == F.col("passage")
    )
    is_hit = F.col("key").isNotNull()
    return (
        probes.join(F.broadcast(windows), join_condition, "left")
        .filter(is_hit | (F.col("start") == 0))
        .select(
            "doc_id",
            "text_key",
            F.size("words").cast("long").alias("n_words"),
            F.when(is_hit, F.struct("start", "length")).alias("run"),
            "items",
        )
    )


def _find_consecutive_runs(numbers: Column) -> Column:
    """Return the start and exclusive end of each run of consecutive values in a sorted array."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers, lambda n, i: ~F.get(numbers, i + step).eqNullSafe(n + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _document_key(text_key: Column) -> Column:
    """Build a null-safe join key from the document id and text hash."""
    return F.struct("doc_id", text_key.alias("text_key"))


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    contaminated = find_contamination(docs, benchmark, window).filter(
        F.col("n_hit") > 0
    )
    return contaminated.select(_document_key(F.col("text_key")).alias("key"), "spans")


def _remove_spans(text: Column, spans: Column) -> Column:
    # Prepend a space so that piece 0 contains no word and piece n + 1 starts with word n.
    pieces = F.split(
        F.concat(F.lit(" "), text), f"(?<=[{SEPARATORS}])(?=[^{SEPARATORS}])"
    )

    def concat_outside_spans(parts: Column) -> Column:
        starts = F.concat(F.array(F.lit(-1)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(parts)))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(parts, start + 2, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    return F.substr(let(pieces, concat_outside_spans), F.lit(2))
