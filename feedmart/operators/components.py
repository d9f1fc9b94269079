"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even long chains
converge in few iterations, and the edge count never grows. In the small-star step each task merges
all edges of the nodes in its partition, so an iteration shuffles the edges only once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.skew import skew_join
from feedmart.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of nodes a task buffers in memory before flushing their star edges.
NODES_AT_ONCE = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list; ``root`` is the component's minimum node.

    Root nodes have no row of their own. Duplicate edges and self-loops are ignored.
    """
    src, dst = edges_df.columns
    stars_df = _merge_local_components(
        edges_df.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
    )
    while not (
        unconverged_df := materialize(_find_unconverged_nodes(stars_df))
    ).isEmpty():
        # Each local merge leaves one edge per node, so high-degree nodes cause no skew here.
        stars_df = _merge_local_components(
            _large_star(stars_df, unconverged_df)
            .repartition("node")
            .sortWithinPartitions("node")
        )
    return stars_df


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots or are also a root, with their ``smallest`` root."""
    endpoints_df = edges_df.union(edges_df.select("root", F.lit(None))).toDF(
        "root", "above"
    )
    stats_df = endpoints_df.groupBy("root").agg(
        F.min("above").alias("smallest"), F.count("*").alias("roles")
    )
    return stats_df.filter(F.col("smallest").isNotNull() & (F.col("roles") > 1)).drop(
        "roles"
    )


def _large_star(edges_df: DataFrame, unconverged_df: DataFrame) -> DataFrame:
    """Reconnect each node to the smallest neighbour of its current root."""
    joined_df = skew_join(edges_df, unconverged_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _merge_local_components(edges_df: DataFrame) -> DataFrame:
    # Merging depends on row order, so a retried task may produce different edges. Materialize
    # them before any shuffle, which could otherwise mix the output of both attempts.
    return materialize(
        edges_df.mapInArrow(partial(_build_star_edges, NODES_AT_ONCE), edges_df.schema)
    )


def _build_star_edges(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert edges to stars with union-find, never flushing between a node's consecutive rows."""

    def build_star_batch() -> pa.RecordBatch:
        roots = [_find_root(parents, node) for node in parents]
        return pa.RecordBatch.from_pydict(
            {"node": list(parents), "root": roots}, batch.schema
        )

    parents, previous_node = {}, None
    for batch in batches:
        for node, root in zip(
            batch["node"].to_pylist(), batch["root"].to_pylist(), strict=True
        ):
            if len(parents) >= at_once and node != previous_node:
                yield build_star_batch()
                parents.clear()
            min_root, max_root = sorted(
                (_find_root(parents, node), _find_root(parents, root))
            )
            if min_root != max_root:
                parents[max_root] = min_root
            previous_node = node
    if parents:
        yield build_star_batch()


def _find_root(parents: dict, node):
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parents[node]
    return node
