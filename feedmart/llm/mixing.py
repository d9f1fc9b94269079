"""Resample sources to target word counts using entropy balancing.

Among all sampling rates that meet each source's target, those that minimize relative entropy to a
uniform rate of 1 are ``min(max_copies, exp(tilt * size))``, with one tilt parameter per source
(Hainmueller, "Entropy Balancing for Causal Effects", 2012). Rates therefore change most for long
documents, and few documents are affected. Newton's method solves the convex dual for the tilts,
and Pareto order sampling (Rosén, 1997) rounds the rates to integer copy counts.

Per-source state is held in DataFrames throughout, so this scales to millions of sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import total
from feedmart.llm.rows import unique_column_name
from feedmart.llm.training import hash_to_uniform
from feedmart.operators.counting import running_total
from feedmart.operators.skew import skew_join
from feedmart.scratch import materialize

# Relative tolerance on each target. The rounding step compensates for the remaining error.
TOLERANCE = 1e-3
MAX_STEPS = 100

# Radix selection finds the cutoff priority a few bits per pass, without sorting the documents.
PRIORITY_BITS = 56
BITS_PER_PASS = 8

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add per-row ``size``, ``rate`` and ``copies``, and per-source ``source_size`` and ``target``.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed. ``weights`` is
    either a mapping from source to weight, defaulting to 0, or a sequence assigned round-robin to
    the sources in code point order, nulls last. Each source's sampled word count is within half a
    document, or 0.1%, of its target. Results are deterministic.

    Null is treated as a separate source. Null and empty texts have size 0 and get no copies; texts
    are never truncated. Rows with the same id and text tie and get the same number of copies, so
    they count as a single document in the error bound. Empty input produces empty output.
    """
    key_col, draw_col, plan_col = (
        unique_column_name(docs, name) for name in ("_key", "_draw", "_plan")
    )
    sized_docs = docs.withColumns(
        {
            key_col: _source_key(F.col("source")),
            draw_col: hash_to_uniform("doc_id", "text", F.lit(seed)),
            "size": word_count(F.col("text")),
        }
    )
    sizes = materialize(
        sized_docs.select(
            F.col(key_col).alias("key"), F.col(draw_col).alias("draw"), "size"
        )
    )
    histogram = materialize(
        sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sources = _with_targets(
        _compute_source_weights(histogram, weights), budget, max_copies
    )
    sources = _with_tilts(sources, histogram, max_copies)
    sources = materialize(
        sources.join(
            _compute_priority_cutoffs(sources, sizes, max_copies), "key", "left"
        )
    )

    plan_struct = F.struct("source_size", "target", "tilt", "cutoff")
    docs_with_plan = skew_join(
        sized_docs,
        sources.select(F.col("key").alias(key_col), plan_struct.alias(plan_col)),
        [key_col],
    )
    rate, source_plan = F.col("rate"), F.col(plan_col)
    rounds_up = F.coalesce(
        _rounding_priority(rate, F.col(draw_col)) <= source_plan.cutoff, F.lit(False)
    )
    return (
        docs_with_plan.withColumns(
            {"source_size": source_plan.source_size, "target": source_plan.target}
        )
        .withColumn("rate", _sampling_rate(source_plan.tilt, max_copies))
        .withColumn("copies", F.floor(rate) + rounds_up.cast("long"))
        .drop(key_col, draw_col, plan_col)
    )


def replicate_rows(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    sampled_docs = mixed_docs.filter(F.col("copies") > 0)
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("null"))


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    size = F.col("size")
    return F.when(
        size > 0, F.least(F.exp(tilt * size), F.lit(float(max_copies)))
    ).otherwise(0.0)


def _rounding_priority(rate: Column, uniform_draw: Column) -> Column:
    """Return the Pareto sampling priority, or null if ``rate`` is an integer.

    It falls in the lower half of its range with probability equal to the rate's fractional part.
    """
    fraction = rate - F.floor(rate)
    round_down_weight = uniform_draw * (1 - fraction)
    normalized_priority = round_down_weight / (
        round_down_weight + (1 - uniform_draw) * fraction
    )
    return F.when(
        fraction > 0, F.floor(normalized_priority * float(1 << PRIORITY_BITS - 1))
    )


def _compute_source_weights(histogram: DataFrame, weights: Weights) -> DataFrame:
    """Compute each source's ``source_size``, ``weight`` and word-weighted mean size ``typical``."""
    sum_of_squares = F.sum(F.col("words").cast("double") * F.col("size"))
    sources = histogram.groupBy("key").agg(
        F.sum("words").alias("source_size"),
        F.try_divide(sum_of_squares, F.sum("words")).alias("typical"),
    )
    if isinstance(weights, Mapping):
        keys = F.array(*(_source_key(F.lit(source)) for source in weights))
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        weight = F.coalesce(F.try_element_at(weight_map, "key"), F.lit(0.0))
        return materialize(sources.withColumn("weight", weight))
    weight_index = ((F.col("running_total") - 1) % len(weights)).cast("int")
    ranked = running_total(sources, F.lit(1), [], ["key"])
    weighted = ranked.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
    )
    return materialize(weighted.drop("running_total"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no new cap is hit."""
    cap = max_copies * F.col("source_size")
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = words_per_weight * F.col("weight") >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            F.count_if(is_capped),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(words_per_weight * F.col("weight"), cap)
            )
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _with_tilts(sources: DataFrame, histogram: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's ``tilt`` and ``wanted``, the word shortfall with all rates rounded down.

    The gradient of the dual is the expected word count minus the target, and its Hessian is
    diagonal, so each Newton step is one aggregation. A step that would leave the bracketing
    interval falls back to bisection.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    source_size = F.col("source_size")
    # Even a one-word document has rate 0 at the minimum tilt and is capped at the maximum.
    min_tilt = F.lit(-750.0)
    max_tilt = F.lit(math.log(max_copies) + 1)
    boundary_tilt = F.when(target <= 0, min_tilt).when(
        target >= max_copies * source_size, max_tilt
    )
    state = sources.withColumns(
        {
            "tilt": boundary_tilt.otherwise(
                F.log(target / source_size) / F.col("typical")
            ),
            "low": F.least(F.log(F.try_divide(target, source_size)), F.lit(0.0)),
            "high": max_tilt,
        }
    )
    rate = _sampling_rate(tilt, max_copies)
    gradient = F.col("taken") - target
    aggregations = (
        F.sum(F.col("words") * rate).alias("taken"),
        (target - F.sum(F.col("words") * F.floor(rate))).alias("wanted"),
        total(F.when(rate < max_copies, rate * F.col("words") * F.col("size"))).alias(
            "curvature"
        ),
    )
    has_converged = F.abs(gradient) <= TOLERANCE * target
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "curvature")
    in_bracket = (newton_tilt > low) & (newton_tilt < high)
    next_tilt = (
        F.when(has_converged, tilt)
        .when(in_bracket, newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_STEPS):
        # Round to single precision, since the low-order digits of the sums depend on row order.
        state = state.drop("wanted").withColumn(
            "tilt", tilt.cast("float").cast("double")
        )
        observation = Observation()
        state = materialize(
            skew_join(histogram, state, ["key"])
            .groupBy(*state.columns)
            .agg(*aggregations)
            .observe(observation, F.count_if(~has_converged).alias("unsolved"))
            .withColumns({"tilt": next_tilt, "low": low, "high": high})
            .drop("taken", "curvature")
        )
        if not observation.get["unsolved"]:
            return state
    raise ArithmeticError(
        f"the rates missed their targets after {MAX_STEPS} Newton steps"
    )


def _compute_priority_cutoffs(
    sources: DataFrame, sizes: DataFrame, max_copies: int
) -> DataFrame:
    """Find the priority ``cutoff`` for rounding up that brings each source closest to its target.

    Uses radix selection: each pass sums the words in 256 priority bands, then narrows to the last
    band that starts below the target, until that band contains a single priority.
    """
    priority = F.col("priority")
    shortfall = F.col("wanted")
    words = F.col("words")
    rate = _sampling_rate(F.col("tilt"), max_copies)
    prioritized = skew_join(sizes, sources.select("key", "tilt"), ["key"]).withColumn(
        "priority", _rounding_priority(rate, F.col("draw"))
    )
    preceding_words = (
        F.sum(words).over(Window.partitionBy("key").orderBy("band")) - words
    )
    cutoff_bands = sources.select("key", shortfall, F.lit(0).cast("long").alias("band"))
    for bits in range(PRIORITY_BITS, 0, -BITS_PER_PASS):
        banded = prioritized.withColumn("band", F.shiftright(priority, bits))
        observation = Observation()
        cutoff_bands = materialize(
            skew_join(
                banded, cutoff_bands.select("key", shortfall, "band"), ["key", "band"]
            )
            .groupBy(
                "key",
                shortfall,
                F.shiftright(priority, bits - BITS_PER_PASS).alias("band"),
            )
            .agg(F.sum("size"), F.min(priority), F.max(priority))
            .toDF("key", "wanted", "band", "words", "first", "last")
            .withColumn("wanted", shortfall - preceding_words)
            .filter(shortfall > 0)
            .groupBy("key")
            .agg(
                F.max(F.struct("band", shortfall, words, "first", "last")).alias(
                    "border"
                )
            )
            .select("key", "border.*")
            .observe(
                observation,
                F.count_if(F.col("first") < F.col("last")).alias("unsettled"),
            )
        )
        if not observation.get["unsettled"]:
            break
    overshoots = (2 * shortfall < words).cast("long")
    return cutoff_bands.select("key", (F.col("first") - overshoots).alias("cutoff"))
