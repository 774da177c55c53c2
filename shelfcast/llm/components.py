"""Distributed connected components for graphs of any size.

Large-star and small-star steps alternate until every component is a star around its minimum node (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Before each small-star step, every task runs union-find on its
local edges. This shortens paths and leaves even a high-degree node with one edge per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize

_BATCHES_PER_MERGE = 100


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with the minimum id of its ``component``. Root nodes are omitted."""
    endpoints = [F.col(name).cast("long") for name in pairs_df.columns]
    edges_df = pairs_df.select(
        F.greatest(*endpoints).alias("id"), F.least(*endpoints).alias("component")
    )
    while True:
        merged_df = edges_df.hint("rebalance", "component").mapInArrow(
            _merge_locally, "id long, component long"
        )
        edges_df = materialize(_small_star(merged_df), "components")
        neighbours_by_node = (
            edges_df.toDF("node", "other")
            .union(edges_df.select("component", "id"))
            .groupBy("node")
        )
        node_stats_df = neighbours_by_node.agg(
            F.min("other").alias("least"), F.count("*").alias("degree")
        )
        internal_nodes_df = materialize(
            node_stats_df.filter("least < node AND degree > 1"), "inner-nodes"
        )
        if internal_nodes_df.isEmpty():
            return edges_df
        joined_df = edges_df.join(
            internal_nodes_df, F.col("component") == F.col("node"), "left"
        )
        edges_df = joined_df.select(
            "id", F.coalesce("least", "component").alias("component")
        )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours_df = edges_df.groupBy("id").agg(
        F.collect_set("component").alias("smaller")
    )
    star_df = neighbours_df.select(
        F.explode(F.array_append("smaller", F.col("id"))), F.array_min("smaller")
    )
    return star_df.toDF("id", "component").filter("id != component").distinct()


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_MERGE):
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(ids))
        node_indices = node_indices.reshape(endpoints.shape)
        while (node_indices[0] != node_indices[1]).any():
            np.minimum.at(roots, node_indices.max(axis=0), node_indices.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            node_indices = roots[node_indices]
        is_non_root = ids != ids[roots]
        yield pa.record_batch(
            [ids[is_non_root], ids[roots[is_non_root]]], names=["id", "component"]
        )
