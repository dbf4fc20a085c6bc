"""Monthly trip-archive links on the open-data portal's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A monthly trip archive link: attachment uuid (lowercase hex 8-4-4-4-12), then
# trips_<year>_<month>_<MonthName>-csv.aspx.
ARCHIVE_LINK_PATTERN = (
    r"/getattachment/[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    r"/trips_[0-9]{2,}_[0-9]+_[A-Za-z]+-csv\.aspx"
)
_PARTS = r"/trips_([0-9]+)_([0-9]+)_"


def extract_links(pages: DataFrame, pattern: str = ARCHIVE_LINK_PATTERN,
                  html_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """(page_id, pos, link, year, month) for every non-overlapping match, in page order."""
    found = pages.select(id_col, F.posexplode(F.regexp_extract_all(F.col(html_col),
                                                                   F.lit(pattern), 0)))
    return found.select(
        F.col(id_col).alias("page_id"), F.col("pos").cast("int").alias("pos"),
        F.col("col").alias("link"),
        F.regexp_extract("col", _PARTS, 1).try_cast("int").alias("year"),
        F.regexp_extract("col", _PARTS, 2).try_cast("int").alias("month"))


def archive_name(link: Column) -> Column:
    """``trips_<year>_<month>_<MonthName>``, the name of a link's archive without its ending."""
    return F.regexp_extract(link, r"/(trips_[0-9]+_[0-9]+_[A-Za-z]+)-csv\.aspx$", 1)


def month_requests(spark: SparkSession, years, months=range(1, 13)) -> DataFrame:
    """A request table of every (year, month) pair."""
    rows = [(int(y), int(m)) for y in years for m in months]
    return spark.createDataFrame(rows, "year int, month int")


def archives_for_months(links: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested (year, month), the first matching link by (page_id, pos);
    NULL when no page has one. Raises on a requested month outside 1..12."""
    bad = requests.where(~F.col("month").between(1, 12)).limit(1).collect()
    if bad:
        raise ValueError(f"month out of range in request: {bad[0].asDict()}")
    keyed = links.select(
        F.regexp_extract("link", _PARTS, 1).alias("__y"),
        F.substring(F.regexp_extract("link", _PARTS, 2), 1, 2).alias("__m"),
        "page_id", "pos", "link")
    req = requests.select("year", "month",
                          F.col("year").cast("string").alias("__y"),
                          F.lpad(F.col("month").cast("string"), 2, "0").alias("__m"))
    # The request list is supplied by the caller and small; links are many.
    hits = keyed.join(F.broadcast(req), ["__y", "__m"], "inner").groupBy("year", "month").agg(
        F.min(F.struct("page_id", "pos", "link")).getField("link").alias("link"))
    return requests.select("year", "month").join(hits, ["year", "month"], "left")
