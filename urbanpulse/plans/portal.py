"""Portal jobs over a folder of tables (``portal_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.operators import portal as PO
from urbanpulse.sources.tables import read_table

# Two-digit years of the standard archive request.
DEFAULT_YEARS = range(21, 25)


def extract_archive_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PO.extract_links(read_table(spark, tables_dir, "portal_pages"))


def archives_for_months(spark: SparkSession, tables_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    return PO.archives_for_months(extract_archive_links(spark, tables_dir),
                                  PO.month_requests(spark, years))
