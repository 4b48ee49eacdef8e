"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from tamis.llm.corpus import materialize
from tamis.operators.joins import join_salted


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` has two node columns; edges may be in either direction and may be duplicated. In each iteration, a
    node takes its smallest neighbour as its parent, reattaches its other smaller neighbours to that parent, and then
    points to its grandparent (pointer jumping). Path lengths halve and the edge count never grows. The parent lookup
    is salted, so nodes that share a root do not all land in one task. Every iteration is materialized, so losing an
    executor costs at most one iteration.
    """
    node, root = col("node"), col("root")
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    while True:
        edges = materialize(edges.filter(node != root).distinct())
        if _is_forest_of_stars(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root").alias("choice"))
        lookups = edges.select(root.alias("node"), node.alias("via")).union(parents)
        resolved = join_salted(lookups, parents.toDF("via", "choice"), ["via"], "left")
        edges = resolved.select("node", coalesce("choice", "via").alias("root"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("n_out"), count("*").alias("n_links")
    )
    return degrees.filter((col("n_out") > 0) & (col("n_links") > 1)).isEmpty()
