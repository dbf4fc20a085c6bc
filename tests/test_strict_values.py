"""Odd values that must not pass as numbers, times or dates."""

import pytest
from pyspark.sql import functions as F

from urbanpulse.functions.clock import minute_from_clock_map, minute_from_hhmm, minute_from_total
from urbanpulse.functions.numbers import parse_number
from urbanpulse.operators import flights, logs
from urbanpulse.operators.city import licence_decision_date, price_value
from urbanpulse.operators.tables import DuplicateKeyError, upsert_columns


def _values(spark, texts, convert):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in rows.select("i", convert(F.col("t")).alias("v")).orderBy("i").collect()]


def test_numbers(spark):
    texts = ["-4.00", " 3 ", ".5", "1e2", "NaN", "5d", "Infinity", "7\n", "", None]
    assert _values(spark, texts, parse_number) == [-4.0, 3.0, 0.5, 100.0] + [None] * 6
    assert _values(spark, ["$1,200.00", "$100d", "NaN", ""], price_value) == [1200.0, None, None, None]


def test_clock_times_and_dates(spark):
    assert _values(spark, ["650", "2400", "7x0"], minute_from_hhmm) == [410, None, None]
    clock = lambda t: minute_from_clock_map(F.create_map(F.lit("hours"), t))
    assert _values(spark, ["7", "7\n"], clock) == [420, None]
    assert _values(spark, ["1/2/2020", "1/2/2020\n"], licence_decision_date)[1] is None
    total = lambda t: minute_from_total(t.cast("int"))
    assert _values(spark, ["1439", "1440", "2975", "-1", None], total) == [1439, 0, 95, None, None]


def test_flight_line_ending_in_carriage_return_has_another_field(spark):
    line = ";".join(["x"] * 13)
    rows = spark.createDataFrame([("f", 2, line), ("f", 3, line + ";;"), ("f", 4, line + ";\r")],
                                 "file_name string, line_no long, value string")
    got = flights.split_valid_lines(rows).orderBy("line_no").collect()
    assert [r.is_valid for r in got] == [True, True, False]


def test_leap_second_is_rejected(spark):
    # Made-up requests for the test.
    line = '1.2.3.4 - - [31/Mar/2024:23:59:{} +0100] "GET /a HTTP/1.1" 200 5 "-" "agent"'
    rows = spark.createDataFrame([("f", 1, line.format(59)), ("f", 2, line.format(60))],
                                 "file_name string, line_no long, value string")
    parsed, rejects = logs.parse_access_log(rows)
    assert [r.line_no for r in parsed.collect()] == [1]
    assert [r.line_no for r in rejects.collect()] == [2]


def test_repeated_patch_key_is_refused(spark):
    table = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        upsert_columns(table, spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string"), ["k"])
