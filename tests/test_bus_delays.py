"""Bus delays from messages in any order, on messages made up for the test."""

import datetime
import itertools

from urbanpulse.session import work_dir
from urbanpulse.streaming import bus_delays as BD

SCHEMA = "value binary, offset long, timestamp timestamp"
START = datetime.datetime(2024, 3, 1, 10)
VALUES = [
    (b"7;Sol;3", 0), (b"7;Sol;+5", 59), (b"9;Sol;-2", 60), (b"7;sol;0", 1), (b";;007", 2),
    (b"7;Sol", 3), (b"7;Sol;3;", 3), (b"7;Sol; 3", 3), (b"7;Sol;3\n", 3), (b"7;Sol;2147483648", 3),
    (b"7;Sol;1.5", 3), (b"7;\xff;3", 3), (None, 3), (b"", 3), (b"7;Sol;", 3),
]


def test_order_batches_and_restarts_do_not_matter(spark):
    rows = [(v, n, START + datetime.timedelta(minutes=m)) for n, (v, m) in enumerate(VALUES)]
    for order in (rows, rows[::-1]):
        root = work_dir(spark, "bus-delays")
        for part in itertools.batched(order, 8):  # each run goes on from the checkpoint
            spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{root}/landing")
            stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/landing")
            got = BD.run_bus_delays(spark, stream, f"{root}/out")
        assert sorted((r.zone, r.hour_start.hour, *r[2:]) for r in got.collect()) == [
            ("", 10, 1, 7.0, 7), ("Sol", 10, 2, 4.0, 5), ("Sol", 11, 1, -2.0, -2),
            ("sol", 10, 1, 0.0, 0)]
        aside = {r.offset: r.reason for r in spark.read.parquet(f"{root}/out/unreadable").collect()}
        assert aside == {5: "not_three_parts", 6: "not_three_parts", 7: "no_whole_minutes",
                         8: "no_whole_minutes", 9: "no_whole_minutes", 10: "no_whole_minutes",
                         11: "not_utf8", 12: "no_value", 13: "not_three_parts",
                         14: "no_whole_minutes"}
