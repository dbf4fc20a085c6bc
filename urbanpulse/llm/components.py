"""Connected components of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of a link (a, b); a component is named by its smallest id.

    Links are turned, round by round, towards the smallest neighbour of each end, until every id
    points at the smallest one of its component. Rounds grow with the logarithm of the longest
    chain. Links of an id with itself and repeated links change nothing.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    state = None
    while True:
        # Larger neighbours of an id are linked to the smallest one around it.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        turned = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Smaller neighbours and the id itself are linked to the smallest of them.
        least = turned.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(turned.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"),
                                                               F.col("least").alias("b"))))
            .alias("x")).select("x.*").filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
