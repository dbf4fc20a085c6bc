import pytest
from pyspark.sql import functions as F

from urbanpulse.operators import flights as FL
from urbanpulse.plans import flights as P
from urbanpulse.plans import flights_sql as S

from .compare import assert_same

CASES = [
    (P.split_valid_flight_lines, S.SPLIT_VALID_FLIGHT_LINES_SQL),
    (P.normalize_clock_times, S.NORMALIZE_CLOCK_TIMES_SQL),
    (P.structure_flights, S.STRUCTURE_FLIGHTS_SQL),
    (P.flight_rejects, S.FLIGHT_REJECTS_SQL),
    (P.normalize_flight_dates, S.NORMALIZE_FLIGHT_DATES_SQL),
    (P.adjust_flight_times, S.ADJUST_FLIGHT_TIMES_SQL),
    (P.classify_flights, S.CLASSIFY_FLIGHTS_SQL),
    (P.order_flights, S.ORDER_FLIGHTS_SQL),
    (P.route_punctuality, S.ROUTE_PUNCTUALITY_SQL),
    (P.missed_connections, S.MISSED_CONNECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_flight_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_loaded_plus_rejected_equals_data_lines(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/flight_lines.parquet")
    flights, rejects = FL.load_flights(lines)
    assert flights.count() + rejects.count() == lines.where("line_no <> 1").count()


def test_adjusted_minute_rounding(spark):
    rows = [(10, 30.0), (23 * 60 + 50, -20.0), (600, -2.5), (600, 2.5), (None, 1.0)]
    df = spark.createDataFrame(rows, "m int, d double")
    got = [r.a for r in df.select(FL.adjusted_minute(F.col("m"), F.col("d")).alias("a"))
           .collect()]
    assert got == [0, 10, 602, 597, None]


def test_split_job_writes_one_sorted_folder_per_class(spark, tables_dir, tmp_path):
    out = str(tmp_path / "split")
    back = P.flights_load_split(spark, tables_dir, out_dir=out)
    expected = P.order_flights(spark, tables_dir)
    assert_rows = sorted(tuple(r) for r in back.select(
        "origin_code", "delayed", "position", "file_name", "line_no",
        "adjusted_arr_minute").collect())
    assert assert_rows == sorted(tuple(r) for r in expected.collect())
    import os
    folders = sorted(d for d in os.listdir(f"{out}/report") if d.startswith("origin_code="))
    assert folders == ["origin_code=ABE", "origin_code=ACK", "origin_code=ACT"]
    for origin in folders:
        for cls in os.listdir(f"{out}/report/{origin}"):
            part = spark.read.parquet(f"{out}/report/{origin}/{cls}")
            files = sorted(f for f in os.listdir(f"{out}/report/{origin}/{cls}")
                           if f.endswith(".parquet"))
            positions = []
            for f in files:
                positions += [r.position for r in spark.read.parquet(
                    f"{out}/report/{origin}/{cls}/{f}").collect()]
            assert positions == list(range(1, part.count() + 1))


def test_missed_connections_by_hand(spark):
    # Made-up flights: number, from, to, reported departure and arrival, their delays. Planned times
    # are the reported ones less the delays.
    rows = [(1, 10, 20, 1380, 60, 0, 60),  # planned to land at 00:00 the next day, lands at 01:00
            (2, 20, 30, 45, 100, 0, 0), (3, 20, 30, 44, 100, 0, 0),  # 45 minutes: missed; 44: none
            (4, 20, 10, 60, 100, 0, 0),  # leads back
            (5, 20, 40, 240, 300, 0, 0), (6, 20, 40, 241, 300, 0, 0),  # 240 minutes: reached; 241
            (7, 20, 40, 75, 300, 20, 0)]  # planned at 00:55, leaves at 01:15
    flights = spark.createDataFrame(
        [("f", n, "3/1/2023 12:00:00 AM" if n == 1 else "3/2/2023", (o,), (d,), dm, am, float(dd),
          float(ad)) for n, o, d, dm, am, dd, ad in rows] * 2,
        "file_name string, line_no int, fl_date_raw string, origin struct<airport_id: long>, "
        "dest struct<airport_id: long>, dep_minute int, arr_minute int, dep_delay double, "
        "arr_delay double")
    assert [tuple(r) for r in FL.missed_connections(flights).collect()] == [(20, 3, 1, 1 / 3)]
