"""Intermediate results kept in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from urbanpulse.session import work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes the rows and reads them back, so that loops neither compute them again nor depend
    on the executors that did."""
    folder = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
