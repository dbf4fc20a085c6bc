"""Array, map and text-index column jobs built from higher-order functions.

All of these are row-local (no shuffle): the work of one row never leaves the
task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_arrays(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Mean (0.0 for an empty array), minimum and maximum (NULL when empty)."""
    arr = F.col(col)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    mean = F.when(F.size(arr) > 0, total / F.size(arr)).otherwise(F.lit(0.0))
    return df.select(*keys, mean.alias("mean"), F.array_min(arr).alias("min_value"),
                     F.array_max(arr).alias("max_value"))


def tidy_arrays(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Values de-duplicated in first-seen order, and non-negatives then negatives,
    each keeping their original order (zero counts as non-negative)."""
    arr = F.col(col)
    split = F.concat(F.filter(arr, lambda x: x >= 0), F.filter(arr, lambda x: x < 0))
    return df.select(*keys, arr.alias(col), F.array_distinct(arr).alias(f"distinct_{col}"),
                     split.alias(f"split_{col}"))


def shift_map_values(df: DataFrame, col: str, delta: int, keys: list[str],
                     name: str = "shifted") -> DataFrame:
    """Adds a constant to every value of a map column; keys unchanged."""
    return df.select(*keys, F.transform_values(F.col(col), lambda k, v: v + F.lit(delta))
                     .alias(name))


def consecutive_differences(col: str):
    """Column: differences between consecutive elements (empty for fewer than two)."""
    arr = F.col(col)
    return F.when(F.size(arr) < 2, F.array().cast("array<int>")).otherwise(
        F.transform(F.slice(arr, 2, F.size(arr) - 1), lambda x, i: x - F.get(arr, i)))


def position_index(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per record and character, the ascending 0-based code-point offsets.

    Empty and NULL texts are left out. The index of one record is built inside
    its row (distinct characters, then the offsets of each), so no shuffle.
    """
    chars = F.regexp_extract_all(F.col(text_col), F.lit("(?s)."), 0)
    staged = df.where(F.col(text_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(id_col), chars.alias("__chars"))
    entries = F.transform(
        F.array_distinct("__chars"),
        lambda c: F.struct(
            c.alias("character"),
            F.filter(F.sequence(F.lit(0), F.size("__chars") - 1),
                     lambda i: F.get(F.col("__chars"), i) == c).alias("positions")))
    return staged.select(F.col(id_col), F.inline(entries))
