"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import keep


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none to a smaller one."""
    uses = edges.select(F.col("v").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("u").alias("node"), F.lit(0).alias("up")))
    uses = uses.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("root"))
    return uses.where("up > 1 or (up = 1 and root = 0)").isEmpty()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link: the smallest node that links lead to.

    Alternating large-star and small-star steps (Kiveris et al., 2014): every
    node hands its larger neighbours, then its smaller ones, to its smallest
    neighbour, until every node points at the smallest of its component. The
    rounds grow with the logarithm of the component's size; each is a few
    aggregates and joins over the links, written to the shared folder. Null
    ends and links of a node with itself are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"), F.col(a).alias("x"), F.col(b).alias("y"))
    edges = keep(edges.where("x <> y").select("v", "u").distinct(), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.least(F.min("u"), "v").alias("m"))
        large = both.join(low, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        ends = F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m")))
        edges = large.join(low, "v").select(ends.alias("e")).select("e.v", F.col("e.m").alias("u"))
        edges = keep(edges.where("v <> u").distinct(), "links")
    roots = edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(roots)
