"""Text-index job over a folder of tables (``listings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.operators import arrays as A
from urbanpulse.sources.tables import read_table


def listing_name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional character index of listing names: (id, character, positions)."""
    return A.position_index(read_table(spark, tables_dir, "listings"), "id", "name")
