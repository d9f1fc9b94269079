"""Cluster near-duplicate documents using BagMinHash LSH and exact multiset overlap.

1. Sketch each text before any shuffle, and collapse exact duplicates into one representative.
2. Form candidate groups (``hood``) from representatives that share an LSH bucket, directly or
   transitively. Each is linked only to its buckets' smallest ids, so a bucket of any size costs
   one row per member.
3. Regroup oversized groups by their members' rarest shingles, since boilerplate can put many
   unrelated texts in one group. This prefix filtering never separates a similar pair.
4. Split each group into blocks of bounded size. A task compares the shingle bags of one or two
   blocks exactly, and returns a spanning forest rather than all similar pairs.
5. Compare every block with its group's anchor first. Members of the anchor's cluster need no
   further comparison with each other, so a huge group of near duplicates takes linear work. Only
   the remaining members are compared with all blocks, which keeps the result complete.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import total
from feedmart.llm.bags import (
    compute_lsh_band_keys,
    bag_to_set,
    cluster_by_similarity,
    build_shingle_bag,
)
from feedmart.llm.rows import (
    broadcast_if_small,
    lookup_join,
    materialized_lookup_join,
    make_text_udf,
    unique_column_name,
)
from feedmart.operators.components import connected_components
from feedmart.scratch import materialize

# A block holds about this many documents or shingles, whichever is reached first.
BLOCK_DOCUMENTS = 1024
SHINGLES_PER_BLOCK = 1 << 20
# Above this many blocks, regrouping is cheaper than comparing all pairs. Results are identical.
CROWDED_BLOCKS = 8

TILE_KEY_COLUMNS = ("hood", "first", "second")
PASSTHROUGH_COLUMNS = ("doc_id", "hood", "first", "shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares a band with probability 1 - (1 - s ** rows) ** bands. The
    defaults miss 6 in 100,000 pairs at 0.8, and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component.

    Two documents are linked if the weighted Jaccard index of their bags of lowercase word shingles
    is greater than or equal to the threshold. Texts are never truncated, and a text shorter than
    the shingle size becomes a single shingle. Blank texts are therefore duplicates of each other,
    while each null text forms a singleton cluster.

    Rows with a null id are excluded. Rows with the same id and text are deduplicated, and distinct
    texts that share an id are separate documents. Other columns are ignored. Empty input produces
    empty output.
    """
    return mark_near_duplicates(docs, likeness).drop("kept")


def mark_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Like :func:`find_near_duplicates`, but also flag one document per cluster as ``kept``."""
    return _compute_dedup_decisions(
        *_split_duplicate_ids(docs.select("doc_id", "text")), likeness
    ).drop("node")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`find_near_duplicates`.

    The retained row has the cluster's smallest id. Rows with a null id are all kept uncompared.
    """
    unique_id_docs, variants = _split_duplicate_ids(docs)
    duplicates = _compute_dedup_decisions(unique_id_docs, variants, likeness).filter(
        ~F.col("kept")
    )
    duplicates = broadcast_if_small(materialize(duplicates.select("node")))
    deduplicated = unique_id_docs.join(duplicates.toDF("doc_id"), "doc_id", "left_anti")
    if variants is None:
        return deduplicated
    return deduplicated.union(
        variants.join(duplicates, "node", "left_anti").select("row.*")
    )


def _split_duplicate_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into rows with a unique or null id, and variants of the duplicate ids.

    The variants have one ``row`` struct per distinct id and text, with a surrogate key ``node``
    that collides with no other node or id. They are ``None`` if there are no duplicate ids.
    """
    duplicate_ids = materialize(_find_duplicate_ids(docs))
    if duplicate_ids.isEmpty():
        return docs, None
    duplicate_ids = broadcast_if_small(duplicate_ids)
    unique_id_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    # Only rows with duplicate ids are shuffled, and at most one per id, text and task.
    distinct_docs = materialize(
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .select("doc_id", _text_digest(), F.struct("*").alias("row"))
        .groupBy("doc_id", "digest")
        .agg(F.any_value("row").alias("row"))
    )
    for seed in count():
        variants = distinct_docs.select(
            F.xxhash64(F.lit(seed), "doc_id", "digest").alias("node"), "row"
        )
        if _find_duplicate_ids(
            unique_id_docs.select("doc_id").union(variants.select("node"))
        ).isEmpty():
            return unique_id_docs, variants


def _find_duplicate_ids(docs: DataFrame) -> DataFrame:
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    return counts.filter(F.col("count") > 1).select("doc_id")


def _compute_dedup_decisions(
    unique_id_docs: DataFrame, variants: DataFrame | None, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``doc_id``, ``class_id`` and ``kept`` for each document.

    The input DataFrames come from :func:`_split_duplicate_ids`.
    """
    if variants is None:
        clusters = _cluster_documents(unique_id_docs, likeness)
        return clusters.selectExpr("doc_id AS node", "*", "doc_id = class_id AS kept")
    texts = unique_id_docs.select("doc_id", "text").union(
        variants.select("node", "row.text")
    )
    clusters = _cluster_documents(texts, likeness).toDF("node", "root")
    with_doc_ids = lookup_join(
        clusters, variants.select("node", "row.doc_id"), "node", "left"
    )
    members = materialize(
        with_doc_ids.withColumn("doc_id", F.coalesce("doc_id", "node"))
    )
    canonical_docs = members.groupBy("root").agg(
        F.min(F.struct("doc_id", "node")).alias("first")
    )
    return lookup_join(members, canonical_docs, "root").selectExpr(
        "node", "doc_id", "first.doc_id AS class_id", "node = first.node AS kept"
    )


def _cluster_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Implement :func:`find_near_duplicates` for rows with unique ids."""
    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    band_keys_udf = make_text_udf(
        partial(_compute_text_band_keys, likeness), "array<long>"
    )
    sketches = materialize(
        texts.select("doc_id", _text_digest(), band_keys_udf("text").alias("keys"))
    )
    representatives = materialize(
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id"), F.any_value("keys"), F.count("*"))
        .toDF("digest", "node", "keys", "copies")
    )
    members = _find_candidate_groups(
        representatives.select("node", F.explode("keys").alias("key"))
    )
    shingle_set_udf = make_text_udf(
        partial(_build_shingle_sets, likeness), "array<long>"
    )
    bags = materialize(
        texts.join(broadcast_if_small(members), "doc_id")
        .select(*members.columns, shingle_set_udf("text").alias("elements"))
        .withColumn("shingles", F.size("elements"))
    )
    components = connected_components(_find_verified_edges(bags, likeness.threshold))
    digest_roots = (
        representatives.join(broadcast_if_small(components), "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select("digest", F.coalesce("root", "node").alias("root"))
    )
    clustered = lookup_join(sketches.drop("keys"), digest_roots, "digest", "left")
    return clustered.select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))


def _text_digest() -> Column:
    return F.unhex(F.md5("text")).alias("digest")


def _compute_text_band_keys(likeness: SimilarityConfig, texts: list[str]) -> np.ndarray:
    bags = [build_shingle_bag(text, likeness.shingle_words) for text in texts]
    return compute_lsh_band_keys(bags, likeness.bands, likeness.rows)


def _build_shingle_sets(
    likeness: SimilarityConfig, texts: list[str]
) -> list[np.ndarray]:
    return [
        bag_to_set(build_shingle_bag(text, likeness.shingle_words)) for text in texts
    ]


def _find_candidate_groups(
    buckets: DataFrame, leader_candidate: Column | str = "node"
) -> DataFrame:
    """Return the ``doc_id`` and group id (``hood``) of each node that shares a bucket with another.

    A bucket's leader is its smallest ``leader_candidate``; buckets without one produce no edges.
    ``led`` is the total size of the buckets a node leads, so it peaks where the group is densest.
    """
    leaders = materialize(
        buckets.groupBy("key")
        .agg(F.min(leader_candidate).alias("leader"), F.count("*").alias("led"))
        .filter(F.col("leader").isNotNull() & (F.col("led") > 1))
    )
    edges = materialized_lookup_join(buckets, leaders.drop("led"), "key").filter(
        "node != leader"
    )
    components = connected_components(edges.select("node", "leader"))
    component_nodes = components.select(
        F.explode(F.array("node", "root")), "root", F.lit(0)
    )
    memberships = component_nodes.union(leaders.select("leader", "leader", "led")).toDF(
        "doc_id", "hood", "led"
    )
    return materialize(
        memberships.groupBy("doc_id").agg(
            F.min("hood").alias("hood"), F.sum("led").alias("led")
        )
    )


def _count_required_blocks(among: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the rows matching ``among``."""
    n_shingles = total(F.when(among, F.col("shingles")))
    return F.ceil(
        F.greatest(F.count_if(among) / BLOCK_DOCUMENTS, n_shingles / SHINGLES_PER_BLOCK)
    )


def _find_large_groups(bags: DataFrame) -> DataFrame:
    """Find groups with multiple ``blocks``, using the member with highest ``led`` as ``anchor``."""
    anchor = F.max(F.struct("led", "doc_id"))["doc_id"].alias("anchor")
    block_counts = bags.groupBy("hood").agg(
        _count_required_blocks(F.lit(True)).alias("blocks"), anchor
    )
    return materialize(block_counts.filter(F.col("blocks") > 1))


def _regroup_by_prefix_filter(bags: DataFrame, threshold: float) -> DataFrame:
    """Regroup bags by shared rare elements, dropping those that cannot match any other bag.

    At threshold t, two similar bags share at least t of the larger and 2t / (1 + t) of the smaller.
    Their rarest common element is therefore within the first 1 - t of the larger bag and the first
    (1 - t) / (1 + t) of the smaller.
    """

    def is_in_prefix(min_overlap: float) -> Column:
        return (
            F.col("rank")
            <= F.col("shingles") - F.floor(min_overlap * F.col("shingles")) + 1
        )

    postings = bags.selectExpr("doc_id AS node", "shingles", "explode(elements) AS key")
    doc_frequencies = postings.groupBy("key").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(
        F.asc_nulls_first("count"), "key"
    )
    buckets = materialize(
        lookup_join(postings, doc_frequencies, "key", "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("count").isNotNull() & is_in_prefix(threshold))
        .select(
            "node",
            "key",
            is_in_prefix(2 * threshold / (1 + threshold)).alias("may_lead"),
        )
    )
    members = _find_candidate_groups(buckets, F.when(F.col("may_lead"), F.col("node")))
    return bags.drop("hood", "led").join(broadcast_if_small(members), "doc_id")


def _find_verified_edges(bags: DataFrame, threshold: float) -> DataFrame:
    """Return edges with the same connected components as the similar pairs within each group."""
    large_groups = _find_large_groups(bags)
    oversized_groups = large_groups.filter(F.col("blocks") > CROWDED_BLOCKS)
    if not oversized_groups.isEmpty():
        bags_to_regroup, other_bags = (
            materialized_lookup_join(bags, oversized_groups, "hood", how)
            for how in ("semi", "anti")
        )
        bags = materialize(
            other_bags.unionByName(
                _regroup_by_prefix_filter(bags_to_regroup, threshold)
            )
        )
        large_groups = _find_large_groups(bags)
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), n_blocks)
    all_blocks = F.sequence(F.lit(0), n_blocks - 1)
    bags = materialized_lookup_join(bags, large_groups, "hood", "left").withColumn(
        "is_anchor", F.col("doc_id").eqNullSafe(F.col("anchor"))
    )
    assigned_blocks = F.when(F.col("is_anchor"), all_blocks).otherwise(
        F.array(block_id)
    )
    single_block_tiles = bags.withColumn(
        "first", F.explode(assigned_blocks)
    ).withColumn("second", F.col("first"))
    edges = materialize(_compare(single_block_tiles, threshold))
    if not large_groups.isEmpty():
        # The anchor was replicated to every block, so count it only in the block it hashes to.
        members = materialized_lookup_join(edges, large_groups, "hood").filter(
            F.col("first") == block_id
        )
        edges = edges.union(
            materialize(_compare(_replicate_to_block_pairs(bags, members), threshold))
        )
    return edges.filter("doc_id != root").select("doc_id", "root")


def _replicate_to_block_pairs(bags: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate the members' bags to all block pairs, except pairs within the anchor's cluster."""
    in_core = F.col("in_core")
    n_outer_blocks = F.col("outer")
    n_inner_blocks = F.col("inner")
    block_counts = members.groupBy("hood").agg(
        _count_required_blocks(~in_core).alias("outer"),
        _count_required_blocks(in_core).alias("inner"),
    )
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(
        in_core, n_outer_blocks + F.pmod(doc_hash, n_inner_blocks)
    ).otherwise(F.pmod(doc_hash, n_outer_blocks))
    block_assignments = lookup_join(
        members, block_counts.filter(n_outer_blocks > 0), "hood"
    ).select(
        "doc_id",
        block_id.alias("own"),
        F.when(in_core, n_outer_blocks)
        .otherwise(n_outer_blocks + n_inner_blocks)
        .alias("partners"),
    )
    return (
        lookup_join(bags, block_assignments, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .filter("own != other")
        .withColumns(
            {"first": F.least("own", "other"), "second": F.greatest("own", "other")}
        )
    )


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    """Cluster the documents in each tile (one block or a pair of blocks) by exact similarity.

    Each member gets its cluster's ``root``, and ``in_core`` if that cluster contains the anchor.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        roots = cluster_by_similarity(
            [bag.values.to_numpy() for bag in tile["elements"]], threshold
        )
        in_core = np.isin(roots, roots[tile["is_anchor"].to_numpy()])
        passthrough = {name: tile[name] for name in PASSTHROUGH_COLUMNS}
        return pa.table(
            {**passthrough, "root": tile["doc_id"].take(roots), "in_core": in_core}
        )

    long_columns = (
        F.col(name).cast("long") for name in (*PASSTHROUGH_COLUMNS, "second")
    )
    schema = (
        ", ".join(f"{name} long" for name in (*PASSTHROUGH_COLUMNS, "root"))
        + ", in_core boolean"
    )
    members = tiles.select(*long_columns, "is_anchor", "elements")
    return members.groupBy(*TILE_KEY_COLUMNS).applyInArrow(cluster_tile, schema)
