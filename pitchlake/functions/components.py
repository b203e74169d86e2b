"""Connected components of a graph held as a table of links.

Large-star and small-star steps alternate: every node's neighbours are linked to
the smallest of them, until each component is one star around its smallest node.
The number of links never grows, and each step is one aggregation and one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import checkpointed


def star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links (a, b), a > b. Large: link each node's larger neighbours to its smallest neighbour or
    itself. Small: link each node and its smaller neighbours to the smallest of these."""
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = sides.groupBy("a").agg(F.min("b").alias("least"))
    near = sides.join(least.select(F.col("a").alias("node"), F.least("a", "least").alias("least")),
                      F.col("a") == F.col("node"))
    if large:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select("b", "least").unionByName(near.select(F.col("a").alias("b"), "least")).select(
            F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: any two linked nodes, of a type with an order);
    component is the smallest node reachable. Links from a node to itself and links with a null count for nothing."""
    links = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := links.agg(mark).first()[0]) != before:
        before = now
        links = checkpointed(star(star(links, large=True), large=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
