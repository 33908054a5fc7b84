"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.storage import stage


def _smallest_neighbour(directed: DataFrame) -> DataFrame:
    """(u, low): the smallest of a node and its neighbours, summed map-side so hubs stay cheap."""
    return directed.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def _relink(directed: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them."""
    linked = directed.join(_smallest_neighbour(directed), "u")
    to_low = F.explode(F.array("u", "v")).alias("u")
    return linked.select(to_low, F.col("low").alias("v")).filter("u <> v").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(src long, dst long)`` with the smallest node they reach.

    Alternates two relinking steps until nothing changes: first every node links its
    larger neighbours to the smallest node it knows, then its smaller ones.  Each
    step keeps at most one link per (node, hub), so the graph never grows, and paths
    shorten geometrically.  Every round is a stored table, so a lost executor costs
    one step.  Nodes without an edge to another node are absent from the result.

    Nulls and self-links are ignored; repeated links count once.
    Returns ``node long, component long``.
    """
    links = stage(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                  .filter("u is not null and v is not null and src is not null and dst is not null and u <> v")
                  .distinct(), "components")
    seen = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _smallest_neighbour(both)
        larger = (both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        links = stage(_relink(larger.distinct()), "components")
        state = _state(links)
        if state == seen:
            break
        seen = state
    roots = links.select("v").distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select(F.col("v").alias("node"), F.col("v").alias("component"))))
