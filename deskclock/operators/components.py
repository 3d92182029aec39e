"""Connected components for many independent graphs of any size and diameter.

Graphs with a small edge count are solved in a single task. Larger graphs are contracted by
alternating large-star and small-star passes (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), which need a logarithmic number of passes and never add edges.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.operators.skew import join_skewed, split_by_group_size
from deskclock.storage.scratch import materialize

MAX_EDGES_PER_TASK = 1_000_000


def find_component_roots(
    edges: DataFrame,
    graph_keys: Sequence[str],
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Map each non-root ``node`` to its component's root (smallest node), as ``parent``.

    ``edges`` must have non-null ``graph_keys``, ``node`` and ``parent`` columns, with
    ``parent < node``.
    """
    edges = materialize(edges.select(*graph_keys, "node", "parent").distinct())
    small_graphs, large_graphs = split_by_group_size(
        edges, edges.groupBy(*graph_keys).count(), graph_keys, max_edges_per_task
    )
    roots = _find_roots_locally(small_graphs, graph_keys)
    if large_graphs is None:
        return roots
    return roots.unionByName(
        find_roots_by_star_contraction(large_graphs.drop("count"), graph_keys)
    )


def _find_roots_locally(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        ids, endpoints = np.unique(
            edges_pdf[["node", "parent"]].to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(ids))
        while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
            )
            while (root[root] != root).any():
                root = root[root]
        roots_pdf = pd.DataFrame({"node": ids, "parent": ids[root]})[ids != ids[root]]
        return roots_pdf.assign(**{key: edges_pdf[key].iloc[0] for key in graph_keys})

    return edges.groupBy(*graph_keys).applyInPandas(union_find, edges.schema)


def find_roots_by_star_contraction(
    edges: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`find_component_roots` without loading a whole graph into one task.

    ``edges`` must be materialized and deduplicated.
    """
    node = F.col("node")
    parent = F.col("parent")
    smallest = F.col("smallest")

    def select_edges(df: DataFrame, source: str, target: str) -> DataFrame:
        return df.select(
            *graph_keys, F.col(source).alias("node"), F.col(target).alias("parent")
        )

    def with_smallest_neighbor(df: DataFrame) -> DataFrame:
        min_neighbors = df.groupBy(*graph_keys, "node").agg(
            F.min(F.least(node, parent)).alias("smallest")
        )
        return join_skewed(df, min_neighbors, [*graph_keys, "node"], "inner")

    def add_reverse_edges(df: DataFrame) -> DataFrame:
        return df.unionByName(select_edges(df, "parent", "node"))

    def has_converged(df: DataFrame) -> bool:
        """Check that all components are stars: any node with a smaller neighbor has degree 1."""
        neighbors = add_reverse_edges(df).groupBy(*graph_keys, "node")
        node_stats = neighbors.agg(
            F.min(parent).alias("smallest"), F.count("*").alias("degree")
        )
        return node_stats.where("smallest < node and degree > 1").count() == 0

    while not has_converged(edges):
        larger_neighbors = with_smallest_neighbor(add_reverse_edges(edges)).where(
            parent > node
        )
        large_star = materialize(
            select_edges(larger_neighbors, "parent", "smallest").distinct()
        )
        smaller_neighbors = with_smallest_neighbor(large_star)
        small_star = smaller_neighbors.withColumn(
            "node", F.when(parent == smallest, node).otherwise(parent)
        )
        edges = materialize(select_edges(small_star, "node", "smallest").distinct())
    return edges
