"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.sources.stages import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link to another one; ``links`` has columns a and b.

    A component is named by its smallest node. Each round ties the larger neighbours of a node, then
    the smaller ones, to the smallest neighbour, which keeps components whole and halves distances,
    so the rounds grow with the logarithm of the longest chain. Rounds are stored, and the smallest
    neighbour is found by a partial aggregation, so a node with very many links is no hot spot.
    """
    ties = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")).distinct()
    while True:
        ends = ties.select(F.inline(F.array(
            F.struct("node", F.col("lower").alias("other")),
            F.struct(F.col("lower").alias("node"), F.col("node").alias("other")))))
        lowest = ends.groupBy("node").agg(F.least(F.min("other"), "node").alias("lowest"))
        larger = (ends.join(lowest, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("lowest").alias("lower")).distinct())
        lowest = larger.groupBy("node").agg(F.min("lower").alias("lowest"))
        ties = stored(larger.join(lowest, "node").select(F.inline(F.array(
            F.struct("node", F.col("lowest").alias("lower")),
            F.struct(F.col("lower").alias("node"), F.col("lowest").alias("lower")))))
            .where("node <> lower").distinct(), "components")
        # Done when each node has one tie and nothing is tied to a node that has one itself.
        tied_twice = ties.groupBy("node").count().where("count > 1")
        if (tied_twice.isEmpty() and ties.join(
                ties.select(F.col("node").alias("lower")), "lower", "left_semi").isEmpty()):
            roots = ties.select(F.col("lower").alias("node"), "lower").distinct()
            return ties.unionByName(roots).withColumnRenamed("lower", "component")
