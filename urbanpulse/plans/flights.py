"""Flight jobs over a folder of tables (``flight_lines``: file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.operators import flights as FL
from urbanpulse.session import work_dir
from urbanpulse.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_lines")


def split_valid_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.split_valid_lines(_lines(spark, tables_dir))


def normalize_clock_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.clock_fields(_lines(spark, tables_dir))


def structure_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights, _ = FL.load_flights(_lines(spark, tables_dir))
    return flights


def flight_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejects = FL.load_flights(_lines(spark, tables_dir))
    return rejects


def normalize_flight_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.normalize_flight_dates(structure_flights(spark, tables_dir))


def adjust_flight_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.adjust_flight_times(structure_flights(spark, tables_dir))


def classify_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.classify_flights(structure_flights(spark, tables_dir))


def order_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.order_flights(structure_flights(spark, tables_dir))


def route_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.route_punctuality(_lines(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.missed_connections(structure_flights(spark, tables_dir))


def flights_load_split(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None,
                       origins=tuple(FL.DEFAULT_ORIGINS)) -> DataFrame:
    """The whole flight job: load, reject, keep origins, write one sorted folder per
    (origin, delayed) class, and return the written report read back."""
    out_dir = out_dir or work_dir(spark, "flight-split")
    flights, rejects = FL.load_flights(_lines(spark, tables_dir))
    report = FL.split_report(flights, origins)
    FL.write_split_report(report, f"{out_dir}/report")
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    # Partition folder names are read back with their declared types.
    written = spark.read.schema(report.schema).parquet(f"{out_dir}/report")
    return written.select("origin_code", "delayed", "position", "file_name", "line_no",
                          "fl_date", "adjusted_dep_minute", "adjusted_arr_minute")
