"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node onto the node's smallest neighbour."""
    both = links.select(F.col("node").alias("n"), F.col("low").alias("m")).unionByName(
        links.select(F.col("low").alias("n"), F.col("node").alias("m")))
    lowest = both.groupBy("n").agg(F.least(F.col("n"), F.min("m")).alias("to"))
    return (both.where("m > n").join(lowest, "n")
            .select(F.col("m").alias("node"), F.col("to").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours onto the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("low").alias("to"))
    moved = links.join(lowest, "node").where("low > to").select(F.col("low").alias("node"), F.col("to").alias("low"))
    return moved.unionByName(lowest.select("node", F.col("to").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every linked node but the smallest of each: ``(node, component)``, the component being that smallest node.

    Nodes are integers.  Links have no direction; repeated links, links of a
    node to itself and links with a NULL end change nothing.  Nodes without links to
    others are not in the result.  Both
    contractions keep the number of links from growing, and each round's links
    are written to the shared folder.
    """
    scratch = Scratch(links.sparkSession, "components")
    now = scratch.save(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("low")).distinct())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return now.select("node", F.col("low").alias("component"))
        seen = state
        now = scratch.save(_small_star(_large_star(now)))
        scratch.drop_all_but_last()
