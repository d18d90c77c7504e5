"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. Edges point from a node to a smaller parent, and each iteration combines
    the small-star and large-star operations of Kiveris et al. (2014): a node's other parents are
    linked to its smallest parent, and each parent is replaced by its own smallest parent. The edge
    count never grows, path lengths halve, and no adjacency list is collected into a single task.
    """
    edges = _orient_edges(edge_list, *map(F.col, edge_list.columns))
    while True:
        unconverged = checkpointed(_find_unconverged_nodes(edges))
        if not (count := unconverged.count()):
            return edges.withColumnRenamed("parent", "root")
        joined = lookup(edges, unconverged, count, ["node"], ["parent"])
        joined = lookup(
            joined,
            unconverged.toDF("parent", "grandparent"),
            count,
            ["parent"],
            ["node"],
        )
        new_src = F.expr("if(lowest < parent, lowest, node)")
        edges = _orient_edges(joined, new_src, F.coalesce("grandparent", "parent"))


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return checkpointed(df.filter(src != dst).select(*endpoints).distinct())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and degree above 1, with their ``lowest`` parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, null) AS (node, parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes.filter("lowest IS NOT NULL AND degree > 1").drop("degree")
