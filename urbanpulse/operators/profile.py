"""Column profiles computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and its ``non_null`` count.

    A single global aggregation (partial per partition, then one tiny merge)
    followed by an unpivot of that one row.
    """
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count(F.col(c)).cast("long").alias(f"c{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null"))
            for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))
