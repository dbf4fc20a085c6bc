"""Splitting one parsed table into outputs without repeating the parse.

``df.where(cond)`` on top of a costly projection is pushed below it by the
optimizer, which then evaluates the projection's expressions again inside the
filter condition (once per use). Routing rows with a generator (an
array of zero or one struct, then ``inline``) keeps the projection evaluated
once per row and the selection a cheap per-row step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, keep: Column, columns: list) -> DataFrame:
    """Rows of ``df`` where ``keep`` is true, projected to ``columns``."""
    row = F.struct(*columns)
    row_type = df.select(row).schema[0].dataType.simpleString()
    empty = F.array().cast(f"array<{row_type}>")
    return df.select(F.inline(F.when(F.coalesce(keep, F.lit(False)), F.array(row))
                              .otherwise(empty)))
