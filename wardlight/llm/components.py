"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.support.scratch import materialize, drop_scratch_tables
from wardlight.support.skew import lookup_join


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a task's 2 x m edge array to one edge from each node to its component's minimum.

    Connectivity is preserved, and a component of n nodes needs n - 1 edges regardless of density.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` in the edge list with its `root`, the component's smallest node.

    `edges_df` has columns `high` and `low`, with high > low. In each iteration, a node picks its
    smallest neighbor as its parent. The edge to that parent is redirected to the grandparent, and
    its other edges move to the parents of both endpoints (based on Liu and Tarjan, 2019). Path
    lengths halve and the edge count never grows. Each iteration is materialized to a scratch table,
    which is dropped once the next one is written.
    """
    current_df = materialize(edges_df.select("high", "low").distinct())
    while True:
        parents_df = current_df.groupBy("high").agg(F.min("low").alias("parent"))
        joined_df = lookup_join(current_df.select("high", "low"), parents_df, "high")
        joined_df = lookup_join(
            joined_df, parents_df.toDF("low", "beyond"), "low", "left"
        )
        src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("beyond", "low")
        rewired_df = joined_df.filter(src != dst).select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        previous_df = current_df
        current_df = materialize(rewired_df.distinct())
        drop_scratch_tables(previous_df)
        if _is_star_forest(current_df):
            return current_df.toDF("node", "root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    not_converged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(not_converged.alias("open"))
        .filter("open")
        .isEmpty()
    )
