"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Each step points nodes at the smallest neighbour, first from larger to
    smaller neighbours and then among the smaller ones, until only stars are
    left: every node has one link to a smaller node, which has none itself. Every step is an aggregate and a join; steps are stored, so a lost
    executor repeats one step at most.
    """
    edges = store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u != v").distinct(), "component-links")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "component-least")
        # Larger neighbours move to the smallest one.
        edges = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        edges = store(edges, "component-links")
        smallest = store(edges.groupBy("u").agg(F.min("v").alias("m")), "component-least")
        # Smaller neighbours, and the node itself, move to the smallest of them.
        moved = edges.join(smallest, "u")
        edges = store(moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(smallest.select("u", F.col("m").alias("v"))).where("u != v").distinct(), "component-links")
        ends = (edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
                .union(edges.select("v", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")))
        if ends.where("down > 1 or down = 1 and up = 1").isEmpty():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
