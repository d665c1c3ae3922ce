"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.storage import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the two columns ``node`` and ``other``. Large-star and small-star steps
    alternate until only stars are left (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). The number of iterations is logarithmic in the length of the longest chain,
    and no step increases the edge count.
    """
    workspace = Workspace(edges.sparkSession)
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    current_edges = workspace.keep(oriented_edges.filter("node != other").distinct())
    node_stats = None
    while True:
        # Materialise the node stats before joining them back to the edges. Spark can split a
        # high-degree node's edges across tasks only if it shuffles both sides for the join itself.
        symmetric_edges = current_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        node_stats = workspace.keep(
            _neighbour_stats(symmetric_edges), replacing=node_stats
        )
        # Convergence check: in a star, a node with a smaller neighbour has no other edges.
        if node_stats.filter("smallest < node AND degree > 1").isEmpty():
            return current_edges.withColumnRenamed("other", "root")
        current_edges = workspace.keep(
            _large_star(symmetric_edges.join(node_stats, "node")),
            replacing=current_edges,
        )
        node_stats = workspace.keep(
            _neighbour_stats(current_edges), replacing=node_stats
        )
        current_edges = workspace.keep(
            _small_star(current_edges.join(node_stats, "node")), replacing=current_edges
        )


def _neighbour_stats(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )


def _large_star(edges_with_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = edges_with_stats.filter("other > node")
    return larger_neighbours.selectExpr(
        "other AS node", "least(node, smallest) AS other"
    ).distinct()


def _small_star(edges_with_stats: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = edges_with_stats.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return new_edges.distinct()
