"""Bike status from messages in any order, on messages made up for the test."""

import datetime
import itertools

from urbanpulse.session import work_dir
from urbanpulse.streaming import bike_status as BS

SCHEMA = "key binary, value binary, partition int, offset long, timestamp timestamp"
START = datetime.datetime(2024, 3, 1)


def _messages():
    rows = [
        (b"b1", b'{"bike": 1, "battery": 50, "status": "free"}', 0, 5, 10),
        (b"b1", b'{"bike": 1, "battery": 40, "status": "used", "note": "x"}', 0, 6, 20),
        (b"b1", b'{"bike": 1, "battery": 30}', 1, 2, 20),  # same time, larger partition
        (b"b1", b'{"bike": 1, "batt', 1, 9, 99),
        (b"b2", b'{"bike": 2}', 0, 1, 1), (b"b2", None, 0, 2, 2),
        (b"b3", None, 0, 3, 1), (b"b3", b'{"bike": 3, "extra": [1]}', 0, 4, 2),
        (None, b'{"bike": 4}', 0, 7, 1), (b"b5", b'{"bike": 5} {}', 0, 8, 1),
        (b"b5", b"[1]", 0, 9, 1), (b"b5", b"\xff", 0, 10, 1),
    ]
    return [(k, v, p, o, START + datetime.timedelta(seconds=s)) for k, v, p, o, s in rows]


def test_order_batches_and_restarts_do_not_matter(spark):
    rows = _messages()
    for number, order in enumerate((rows, rows[::-1], rows[5:] + rows[:5])):
        root = work_dir(spark, "bike-status")
        for part in itertools.batched(order, 4):  # each run goes on from the checkpoint
            spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{root}/landing")
            stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/landing")
            got = BS.run_bike_status(spark, stream, f"{root}/out{number}")
        again = BS.run_bike_status(spark, stream, f"{root}/out{number}")
        for table in (got, again):
            assert sorted((r.key, r.bike, r.battery, r.status, r.note, r.updated_at.second)
                          for r in table.collect()) == [
                ("b1", 1, 30, None, None, 20), ("b3", 3, None, None, None, 2)]
        aside = spark.read.parquet(f"{root}/out{number}/unreadable").collect()
        assert sorted((r.offset, r.reason) for r in aside) == [
            (7, "no_key"), (8, "not_an_object"), (9, "not_an_object"), (9, "not_an_object"),
            (10, "not_utf8")]
