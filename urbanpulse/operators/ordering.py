"""Positions within sorted groups without funnelling a group through one task.

``row_number().over(Window.partitionBy(group))`` sorts a whole group inside a
single task, which fails once one group holds a large share of the data. Here
rows are range-partitioned on (group, order) keys instead, so a large group is
spread over many tasks; each task numbers its rows, and a small table of
per-(task, group) counts turns local numbers into group positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.session import checkpoint_root


def _key(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions_within_groups(df: DataFrame, group_cols: list[str], order_cols: list,
                            name: str = "position",
                            num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group in ``order_cols`` order.

    Meant for few, possibly very large groups (a handful of report classes, or
    one global ranking); a NULL group value is its own group.

    ``order_cols`` are column names (ascending) or Column sort expressions. The
    result is range-partitioned and sorted on (group, order), so writing it out
    yields files whose concatenation in part order is the full sort.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [_key(c) for c in order_cols]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("__pid", F.spark_partition_id())
              .withColumn("__local", F.monotonically_increasing_id()))
    # Range bounds come from a sample, so a second run could cut elsewhere: the
    # counts and the numbered rows must both come from the same stored rows.
    checkpoint_root(spark)
    tagged = tagged.checkpoint()
    # Rows of one group occupy a contiguous run of range partitions.
    counts = tagged.groupBy("__pid", *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    offsets = offsets.select(F.col("__pid").alias("__opid"),
                             *[F.col(c).alias(f"__o_{c}") for c in group_cols],
                             "__first", "__offset")
    cond = F.col("__pid") == F.col("__opid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    # The offsets table has at most (partitions + groups) rows; broadcasting it
    # keeps the range partitioning and sort order of the large side.
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    return (joined.withColumn(name, (F.col("__local") - F.col("__first") + F.col("__offset")
                                     + 1).cast("int"))
            .drop("__pid", "__local", "__first", "__offset", "__opid",
                  *[f"__o_{c}" for c in group_cols]))
