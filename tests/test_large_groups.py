"""Positions and searches that must hold at any size and place."""

from pyspark.sql import functions as F

from urbanpulse.operators.flights import split_report, write_split_report
from urbanpulse.operators.ordering import positions_within_groups
from urbanpulse.operators.spatial import radius_join
from urbanpulse.session import work_dir

FLIGHTS = 900_000


def test_flight_positions_in_written_report(spark):
    airport = F.struct(F.lit("ACT").alias("code"))
    rows = spark.range(FLIGHTS).select(
        F.lit("f").alias("file_name"), F.col("id").alias("line_no"), airport.alias("origin"),
        F.lit("1/2/2023 12:00:00 AM").alias("fl_date_raw"), F.lit(5).alias("dep_minute"),
        (F.col("id") % 3).cast("double").alias("dep_delay"),
        (F.hash("id") % 700 + 700).cast("int").alias("arr_minute"), F.lit(0.0).alias("arr_delay"))
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        folder = work_dir(spark, "split-report")
        write_split_report(split_report(rows), folder)
        got = (spark.read.parquet(folder).groupBy("delayed").agg(
            F.count("*").alias("n"), F.countDistinct("position").alias("distinct"),
            F.min("position").alias("first"), F.max("position").alias("last")).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert sum(r.n for r in got) == FLIGHTS
    assert all(r.first == 1 and r.n == r.distinct == r["last"] for r in got)


def test_positions_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(400_000).select((F.hash("id") % 1000).alias("v"), "id")
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = positions_within_groups(rows, [], ["v", "id"]).agg(
            F.count("*"), F.countDistinct("position"), F.max("position")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert tuple(got) == (400_000,) * 3


def test_search_near_pole_and_impossible_places(spark):
    left = spark.createDataFrame(
        [(1, 90.0, 0.0), (2, 40.4, -3.7), (3, 95.0, 0.0), (4, None, 1.0), (5, 70.0001, 20.0)],
        "a int, latitude double, longitude double")
    right = spark.createDataFrame(
        [(10, 89.9999, 120.0), (11, 40.4005, -3.7), (12, 95.0, 0.0), (13, 70.0001, 20.002)],
        "b int, latitude double, longitude double")
    found = radius_join(left, right, 100.0).select("a", "b").collect()
    assert sorted(map(tuple, found)) == [(1, 10), (2, 11), (5, 13)]
