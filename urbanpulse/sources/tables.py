"""Named Parquet tables in a folder: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
