"""Connected components via alternating small-star and large-star steps, which converge quickly even on long chains.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are never collected:
a node's minimum neighbour is computed by partial aggregation, and joins are salted to handle high-degree nodes.
"""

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
    when,
)

from gazelake.operators.groups import join_salted
from gazelake.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given an edge list of two id columns, return each ``node`` with its minimum reachable id as ``component``.

    The minimum node of a component has no row, so the result is itself an edge list with the same components.
    """
    src, dst = map(col, edge_list.columns)
    oriented = (
        edge_list.where(src != dst)
        .select(greatest(src, dst), least(src, dst))
        .toDF("node", "component")
    )
    edges = materialize(oriented.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_salted(edges, _min_neighbours(edges), ["node"], ["component"])
    new_node = when(col("component") == col("smallest"), col("node")).otherwise(
        col("component")
    )
    return joined.select(new_node.alias("node"), col("smallest").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = _min_neighbours(edges).toDF("component", "smallest")
    joined = join_salted(edges, min_neighbours, ["component"], ["node"], "left")
    return joined.select("node", coalesce("smallest", "component").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("is_larger_end", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_larger_end").alias("links_down"), count("*").alias("links")
    )
    return degrees.where((col("links_down") == 1) & (col("links") > 1)).count() == 0
