"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.operators.joins import lookup_join
from lesionlake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest id in its component (`parent`), omitting the smallest node itself.

    `edges` has two columns of non-null ids. Small-star and large-star steps (Kiveris et al., 2014) alternate until
    every component is a star, which takes a polylogarithmic number of iterations. Each step is a per-node min
    aggregation and a many-to-one join, so no task holds a node's adjacency list in memory.
    """
    id_cols = edges.columns
    links = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("parent")
    ).filter("node != parent")
    links = materialize(links)
    while _count_unconverged_nodes(links):
        links = materialize(_large_star(materialize(_small_star(links))))
    return links


def _join_min_parent(links: DataFrame, join_key: str) -> DataFrame:
    min_parents = links.groupBy(F.col("node").alias("child")).agg(
        F.min("parent").alias("smallest")
    )
    return lookup_join(links, F.col(join_key), min_parents, "child")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    joined = _join_min_parent(links, "node")
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's children to its smallest parent, if it has one."""
    joined = _join_min_parent(links, "parent")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent").distinct()


def _count_unconverged_nodes(links: DataFrame) -> int:
    """Count nodes that have multiple parents, or both a parent and children."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.max("is_child").alias("has_parent")
    )
    return degrees.filter("has_parent AND degree > 1").count()
