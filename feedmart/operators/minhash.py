"""Find sources with near-duplicate host sets using MinHash LSH and per-source theta sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.operators.pairs import (
    alias_for_side,
    is_representative,
    expand_representative_pairs,
    with_representatives,
)
from feedmart.operators.skew import block_join, measured, skew_join
from feedmart.scratch import materialize

# The probability that two sets match in at least one band is 99.8% at a Jaccard similarity of 0.8
# and 0.5% at a similarity of 0.2.
BANDS = 16
HASHES_PER_BAND = 5

# Sketches are exact up to 2 ** 10 hosts; above that, similarity has a standard error of about 0.02.
SKETCH_PRECISION = 10


def build_set_sketches(listings_df: DataFrame) -> DataFrame:
    """Compute the MinHash signature ``bands`` and a theta ``sketch`` of each source's hosts.

    Duplicate hosts affect neither, so only partial aggregates are shuffled, never the hosts.
    """

    def band_hash_sql(band_index: int) -> str:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return (
            f"xxhash64({', '.join(f'min(xxhash64({seed}, digest))' for seed in seeds)})"
        )

    return (
        listings_df.select("source", F.xxhash64("host").alias("digest"))
        .groupBy("source")
        .agg(
            F.array(
                *(F.expr(band_hash_sql(band_index)) for band_index in range(BANDS))
            ).alias("bands"),
            F.theta_sketch_agg("digest", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_similar_pairs(
    listings_df: DataFrame, threshold: float, min_hosts: int
) -> DataFrame:
    """Return the source pairs whose estimated Jaccard similarity is at least ``threshold``.

    Both sources must have at least ``min_hosts`` hosts. Sources with identical signatures are
    treated as duplicates. The rest are compared only if they match in at least one band.
    """
    has_min_hosts = F.theta_sketch_estimate("sketch") >= min_hosts
    sketches_df = materialize(build_set_sketches(listings_df).filter(has_min_hosts))
    sources_df = materialize(with_representatives(sketches_df, ["bands"]))
    representatives_df = sources_df.filter(is_representative())
    pairs_df = _find_candidate_pairs(representatives_df)
    for side in "ab":
        side_sketches_df = representatives_df.select(
            alias_for_side(side, ("source", "twins", "sketch"))
        )
        pairs_df = pairs_df.join(side_sketches_df, f"source_{side}")

    # Estimate both counts from the union's sample of hosts, so its error cancels out in the ratio.
    union_sketch = F.theta_union("sketch_a", "sketch_b", SKETCH_PRECISION + 1)
    intersection_sketch = F.theta_intersection(
        F.theta_intersection("sketch_a", "sketch_b"), "either"
    )
    similarity = F.theta_sketch_estimate(intersection_sketch) / F.theta_sketch_estimate(
        "either"
    )
    similar_pairs_df = (
        pairs_df.withColumn("either", evaluate_once(union_sketch))
        .select(
            "source_a",
            "source_b",
            "twins_a",
            "twins_b",
            evaluate_once(similarity).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
    return expand_representative_pairs(
        similar_pairs_df, sources_df, similarity=F.lit(1.0)
    )


def _find_candidate_pairs(sketches_df: DataFrame) -> DataFrame:
    """Return source pairs that share an LSH bucket, each only from its first matching band."""
    bucket_keys = ["band_no", "band"]
    bands_df = sketches_df.select(
        "source", "bands", F.posexplode("bands").alias(*bucket_keys)
    )
    shared_buckets_df = bands_df.groupBy(bucket_keys).count().filter(F.col("count") > 1)
    bands_df = measured(skew_join(bands_df, shared_buckets_df, bucket_keys))
    left_df, right_df = (
        bands_df.select(
            *bucket_keys, "count", *alias_for_side(side, ("source", "bands"))
        )
        for side in "ab"
    )
    matches_earlier_band = F.arrays_overlap(
        F.slice("bands_a", 1, F.col("band_no")), F.col("bands_b")
    )
    return (
        block_join(left_df, right_df, bucket_keys, "count")
        .filter((F.col("source_a") < F.col("source_b")) & ~matches_earlier_band)
        .select("source_a", "source_b")
    )
