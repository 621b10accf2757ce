"""Compute connected components with the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of a chain, and no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.operators.groups import with_group_aggregate
from awardlake.sources.scratch import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, ["node"], "least", F.min, F.col("other"), spread_by="other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("other > node")
    return larger_neighbours.selectExpr(
        "other AS node", "least(least, node) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_edges = _with_min_neighbour(edges).selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )
    return rewired_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check that every component is a star: a node with a smaller neighbour has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, is_child)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("up"), F.count("*").alias("all")
    )
    return degrees.filter("up > 0 AND all > 1").isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges between ``node`` and ``other``.

    Root nodes themselves are omitted from the result.
    """
    oriented_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
    return edges.withColumnRenamed("other", "root")
