"""Connected components of a graph given as links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the least node among them and itself; `larger`: only those above the node."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    else:
        out = moved.select(F.col("b").alias("x"), F.col("m").alias("y")).unionByName(least.select(F.col("a").alias("x"), F.col("m").alias("y")))
    return out.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node that it is linked to over any number of links, for every node of `a` and `b`.

    Turns the links into stars in a number of rounds that grows with the logarithm of the
    longest chain. Each round's links are checkpointed. Null ends and links of a node to
    itself are dropped.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    while True:
        # In a set of stars, no node is both the root of a link and the end of one or of two.
        ends = links.groupBy(F.col("b").alias("a")).agg(F.count("*").alias("n"))
        if ends.where("n > 1").isEmpty() and links.join(ends, "a", "left_semi").isEmpty():
            break
        links = _star(_star(links, True), False).checkpoint()
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
