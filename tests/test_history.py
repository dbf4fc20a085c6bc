import datetime

import pytest

from urbanpulse.session import work_dir
from urbanpulse.sources import history as H

D = [datetime.date(2024, m, 1) for m in range(1, 6)]
SCHEMA = "id long, name string, size double"
NAN = float("nan")

# Made-up deliveries: changes of value, case and NULL, a row that leaves and returns, a repeated row.
DELIVERIES = [
    [(1, "a", 1.0), (2, None, NAN), (3, "", None), (4, "x", 0.5)],
    [(1, "A", 1.0), (2, None, NAN), (3, None, None), (3, None, None)],
    [(1, "A", 1.0), (2, None, NAN), (3, None, None), (4, "x", 0.5)],
    [],
]


def _rows(frame):
    return sorted(map(repr, map(tuple, frame.collect())))


def test_each_date_gives_back_its_delivery(spark):
    folder = work_dir(spark, "history")
    with pytest.raises(FileNotFoundError):
        H.read_history(spark, folder)
    for date, rows in zip(D, DELIVERIES):
        for _ in range(2):  # applied again, a delivery changes nothing
            H.apply_delivery(spark, folder, spark.createDataFrame(rows, SCHEMA), date)
            history = H.read_history(spark, folder)
            valid = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
            assert _rows(valid) == sorted({repr(r) for r in rows})
    for date, rows in zip(D, DELIVERIES):
        valid = history.where((history.valid_from <= date) & (
            history.valid_to.isNull() | (history.valid_to > date)))
        assert _rows(valid.drop("valid_from", "valid_to")) == sorted({repr(r) for r in rows})
    assert _rows(history.where("id IN (2, 4)")) == sorted(map(repr, [
        (2, None, NAN, D[0], D[3]), (4, "x", 0.5, D[0], D[1]), (4, "x", 0.5, D[2], D[3])]))
    with pytest.raises(H.OutdatedDelivery):
        H.apply_delivery(spark, folder, spark.createDataFrame([], SCHEMA), D[1])


def test_a_corrected_delivery_replaces_the_first_try(spark):
    folder = work_dir(spark, "history")
    for date, rows in [(D[0], [(1, "a", 1.0)]), (D[1], [(1, "wrong", 1.0)]), (D[1], [(1, "a", 1.0)])]:
        H.apply_delivery(spark, folder, spark.createDataFrame(rows, SCHEMA), date)
    assert _rows(H.read_history(spark, folder)) == [repr((1, "a", 1.0, D[0], None))]
    H.start_release(spark, f"{folder}/{D[2]}")  # a delivery that failed before it was published
    assert H.read_history(spark, folder).count() == 1
