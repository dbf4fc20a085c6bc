"""Access-log jobs over a folder of tables (``access_log``: file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.operators import logs as L
from urbanpulse.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Requests with the named columns only; the others are never built."""
    parsed, _ = L.parse_access_log(read_table(spark, tables_dir, "access_log"), columns=columns)
    return parsed


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of every line that fits the log format."""
    return _requests(spark, tables_dir, *L.PARSED_COLUMNS).select(*L.PARSED_COLUMNS)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not fit the log format, with the reason."""
    _, rejects = L.parse_access_log(read_table(spark, tables_dir, "access_log"))
    return rejects.select("file_name", "line_no", "value", "reason")


def flag_bot_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["file_name", "line_no", "ip", "user_agent"]
    return L.flag_bots(_requests(spark, tables_dir, *columns)).select(*columns, "is_bot")


def human_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.human_ips(_requests(spark, tables_dir, "ip", "user_agent"))


def hits_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per_hour(_requests(spark, tables_dir, "local_ts"))


def hits_per_hour_dash_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per_hour_dash_referrer(_requests(spark, tables_dir, "local_ts", "referrer"))


def _human_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of everyone but bots; lines that were shipped twice count once."""
    requests = _requests(spark, tables_dir, "file_name", "line_no", "ip", "page", "local_ts",
                         "utc_offset", "user_agent")
    return L.flag_bots(requests).where("NOT is_bot").dropDuplicates(["file_name", "line_no"])


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of everyone but bots."""
    return L.visitor_sessions(_human_requests(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ways of human visitors through the site, from page to page."""
    return L.page_transitions(_human_requests(spark, tables_dir))
