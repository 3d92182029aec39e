"""Find connected components in a large graph of fingerprints.

The iterations follow Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each
edge is first redirected to its parent's smallest parent. Edges are then hash-partitioned into
shards by their larger endpoint, and a union-find replaces each shard's edges with star graphs. This
merges everything connected within a shard in one step and never increases the edge count.

Each shard assigns a node at most one parent, which bounds skew: regardless of component size, the
number of edges a node contributes to a task never exceeds the number of shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.llm.batches import ColumnBatch, map_groups
from deskclock.operators.skew import join_dimension
from deskclock.storage.scratch import materialize

EDGES_SCHEMA = "node long, parent long"
EDGES_PER_SHARD = 1 << 18


class UnionFind:
    """Union-find over distinct, ascending ``nodes``. The smallest node in each set is its root."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self._root = np.arange(len(nodes))

    def link(self, endpoints: np.ndarray) -> None:
        """Union the endpoints of each edge, given as a ``(2, n)`` array of node indices."""
        root = self._root
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        self._root = root

    def stars(self) -> ColumnBatch:
        """Return an edge from each non-root node to its root."""
        parents = self.nodes[self._root]
        is_non_root = parents != self.nodes
        return {"node": self.nodes[is_non_root], "parent": parents[is_non_root]}


def find_connected_components(
    edges_df: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, returned as ``parent``.

    ``edges_df`` must have non-null ``node`` and ``parent`` columns, with ``parent < node``.
    """
    edges_df = materialize(edges_df)
    num_shards = math.ceil(max(edges_df.count(), 1) / edges_per_shard)
    shard = F.pmod(F.xxhash64("node"), F.lit(num_shards)).alias("shard")
    while True:
        edges_df = materialize(
            map_groups(
                edges_df.select(shard, "*"), "shard", _to_star_edges, EDGES_SCHEMA
            )
        )
        parents_df = edges_df.groupBy("node").agg(
            F.min("parent").alias("parent"),
            (F.min("parent") < F.max("parent")).alias("several"),
        )
        parents_df = materialize(parents_df)
        grandparents_df = parents_df.select(
            F.col("node").alias("parent"), F.col("parent").alias("onward")
        )
        joined_df = join_dimension(edges_df, grandparents_df, ["parent"])
        multi_parent_df = parents_df.where("several").select("node")
        if (
            multi_parent_df.union(
                joined_df.where(F.isnotnull("onward")).select("node")
            ).count()
            == 0
        ):
            return parents_df.drop("several")
        edges_df = joined_df.select(
            "node", F.coalesce("onward", "parent").alias("parent")
        )


def _to_star_edges(shard: pa.Table) -> ColumnBatch:
    endpoints = np.concatenate([shard["node"].to_numpy(), shard["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(nodes)
    union_find.link(node_indices.reshape(2, -1))
    return union_find.stars()
