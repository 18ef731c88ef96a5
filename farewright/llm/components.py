"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.llm.rows import join_group_columns
from farewright.sources.scratch import materialize, materialize_with_totals


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (`node`, `other`) with its smallest reachable node as `component`.

    Edges are undirected and may be duplicated; self-loops and edges with a null endpoint are ignored. The edge
    count never grows, and the number of steps is logarithmic in the size of the largest component. Each step is
    materialized to the shared scratch directory, so losing an executor only requires recomputing the current step.
    """
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        edges = materialize(edges.distinct())
        neighbourhoods = _aggregate_neighbourhoods(
            edges.union(edges.select("other", "node"))
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        nodes, totals = materialize_with_totals(
            neighbourhoods, unsettled="count_if(least < node AND degree > 1)"
        )
        if not totals.unsettled:
            return nodes.selectExpr("node", "least AS component")
        edges = _small_star(_large_star(edges, nodes))


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edges = edges.selectExpr("other AS node", "node AS larger")
    return join_group_columns(reversed_edges, nodes, ["node"], "degree").selectExpr(
        "larger AS node", "least AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges = materialize(edges)
    joined = join_group_columns(
        edges, _aggregate_neighbourhoods(edges), ["node"], "degree"
    )
    return joined.selectExpr("IF(other = least, node, other) AS node", "least AS other")
