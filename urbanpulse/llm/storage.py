"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from urbanpulse.session import work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes the rows once and reads them back, so that later uses neither compute them
    again nor depend on the executors that did."""
    spark = frame.sparkSession
    folder = work_dir(spark, purpose)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
