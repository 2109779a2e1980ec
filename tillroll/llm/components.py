"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step consists of a per-node minimum, which is partially aggregated before the shuffle, and a join, whose skewed
keys Spark splits. No task ever holds an entire component or all the neighbours of a node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tillroll.workspace import PersistFn


def connected_components(edges_df: DataFrame, persist: PersistFn) -> DataFrame:
    """Return each non-root ``id`` with its ``root``, the smallest ID in its connected component.

    ``edges_df`` has the same two columns, with ``id`` greater than ``root`` in every row. Converges in
    O(log^2 n) iterations for n nodes.
    """
    while True:
        edges_df = persist(_large_star(edges_df, persist).distinct())
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = persist(_small_star(edges_df, persist))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node 0 to ``num_nodes`` - 1 over the given undirected edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _large_star(edges_df: DataFrame, persist: PersistFn) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        persist(_min_neighbours(edges_df)).withColumnRenamed("id", "root"),
        "root",
        "left",
    )
    return joined_df.select("id", coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame, persist: PersistFn) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    source = when(col("root") == col("smallest"), col("id")).otherwise(col("root"))
    joined_df = edges_df.join(persist(_min_neighbours(edges_df)), "id")
    return joined_df.select(source.alias("id"), col("smallest").alias("root"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "id")).alias("is_greater", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_greater").alias("is_greater"), count("*").alias("links")
    )
    return degrees_df.filter((col("is_greater") == 1) & (col("links") > 1)).isEmpty()
