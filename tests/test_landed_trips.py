"""Trips from landed files: CSV with columns in any order, monthly reports, headers that grow.

The files are made up for the test.
"""

import io
import os
import zipfile

from urbanpulse.plans import trips as P
from urbanpulse.session import work_dir
from urbanpulse.sources import archives
from urbanpulse.streaming import bronze as B
from urbanpulse.streaming import evolving as EV


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as f:
        f.write(text if isinstance(text, bytes) else text.encode())


def test_csv_files_with_columns_in_any_order(spark):
    folder = work_dir(spark, "trip-csv")
    put(folder, "a.csv", "﻿fecha;idBike;address_unlock;trip_minutes;dock_lock\n"
                         '2023-01-02;7337.0;"C/ Mayor; ""2""\nbajo ";nan;\n\n2023-01-03;;;;\n')
    put(folder, "b.csv", "address_unlock;unlock_date;fecha;idBike\r\n"
                         " Sol ;2023-02-01T10:00:00.123456;2023-02-30;x\r\n")
    got = sorted(P.load_trip_csv(spark, folder).collect(), key=lambda r: r.source_member)
    assert [(r.source_member, str(r.fecha), r.idBike, r.trip_minutes, r.address_unlock,
             str(r.unlock_date)) for r in got] == [
        ("a.csv", "2023-01-02", "7337", None, 'C/ Mayor; "2"\nbajo ', "None"),
        ("b.csv", "None", None, None, " Sol ", "2023-02-01 10:00:00.123456")]
    assert P.load_trip_csv(spark, f"{folder}/none").count() == 0


def test_month_reports(spark):
    folder = work_dir(spark, "trip-zips")
    header = "fecha;trip_minutes;address_unlock\n"
    for name, rows in {"trips_23_01_January": "2023-01-01;30;A\n2022-12-31;60;B\n2023-01-01;;B\n"
                                              "2023-01-01;30;A\n", "trips_23_02_February": "",
                       "trips_23_04_April": "2023-04-01;5;A\n"}.items():
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as z:
            z.writestr(f"{name}.csv", header + rows)
        put(folder, f"{name}.zip", packed.getvalue())
    links = [(23, m, n and f"/getattachment/x/trips_23_{m:02}_{n}-csv.aspx") for m, n in (
        (1, "January"), (2, "February"), (3, "March"), (4, None))]
    chosen = spark.createDataFrame(links, "year int, month int, link string")
    got = sorted(tuple(r) for r in P.month_reports(spark, chosen, folder).collect())
    assert [r[3:] for r in got] == [(4, 2.0, ["A", "B"], 4), (0, 0.0, [], 0), (None,) * 4, (None,) * 4]
    none = P.month_reports(spark, chosen.where("month > 2"), folder).collect()
    assert len(none) == 2 and none[0].total_uses is None


def test_month_reports_find_the_archive_of_a_trip_without_a_pattern_search(spark):
    folder = f"{work_dir(spark, 'trip-zips')}/a.zip/b"  # only the file's own name counts
    for name, rows in {"trips_23_01_January": ";;\n2023-01-01;;\n;x;\n;nan; A \n2023-01-01;6\n",
                       "trips_23_02_February": "2023-02-01;3;A\n2023-02-01;3;A\n"}.items():
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as z:
            z.writestr("same.csv", "fecha;trip_minutes;address_unlock\n" + rows)
        put(folder, f"{name}.zip", packed.getvalue())
    chosen = spark.createDataFrame(
        [(23, 1, "/x/trips_23_01_January-csv.aspx"), (23, 2, "/x/trips_23_02_February-csv.aspx"),
         (22, 2, "/x/trips_23_02_February-csv.aspx"), (23, 3, "/x/other"), (None, None, None)],
        "year int, month int, link string")
    reports = P.month_reports(spark, chosen, folder)
    february = (2, 0.1, ["A"], 2)
    assert {(r.year, r.month): tuple(r)[3:] for r in reports.collect()} == {
        (23, 1): (2, 0.1, [" A "], 1), (23, 2): february, (22, 2): february,
        (23, 3): (None,) * 4, (None, None): (None,) * 4}
    plan = reports._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract(link" in plan and "regexp_extract(archive_path" not in plan


def test_odd_lines_of_archived_files(spark, monkeypatch):
    folder = work_dir(spark, "odd-zips")
    # Made up for the test: short, long, blank and repeated lines, and bytes that are not UTF-8.
    odd = (b'\xef\xbb\xbfa; b ;a;c\n1;2;3;4\n1;2;3;4\n\n;;;\n5\n;6;;;7\n;;;;8\r\n"x;""y""\nz";\xff;nan\n')
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("in/odd.CSV", odd)
        z.writestr("many.csv", "b\n" + "".join(f"{i}\n" for i in range(2 * archives.CHUNK_ROWS + 1)))
        z.writestr("empty.csv", "")
        z.writestr("header.csv", "a;b\n")
        z.writestr("__MACOSX/._odd.csv", b"\x00\x05")
    put(folder, "1.zip", packed.getvalue())
    put(folder, "2.zip", packed.getvalue())
    for in_place in (True, False):  # else Spark hands over the files' content
        monkeypatch.setattr(archives, "on_local_path", lambda *_: in_place)
        table = archives.read_zipped_csv(spark, f"{folder}/*.zip", ["a", "b", "none"])
        rows = [tuple(r) for r in table.collect()]
        for path in (f"{folder}/1.zip", f"{folder}/2.zip"):
            got = [r[:4] for r in rows if r[4].removeprefix("file:") == path]
            assert [r[:3] for r in got if r[3] == "odd.CSV"] == [
                ("3", "2", None), ("3", "2", None), (None, None, None), ("", "6", None),
                ("", "", None), ("nan", "\ufffd", None)]
            assert got[6:] == [(None, str(i), None, "many.csv")
                               for i in range(2 * archives.CHUNK_ROWS + 1)]
        # Lines become Arrow columns without a table of Python objects in between.
        assert "MapInArrow" in table._jdf.queryExecution().executedPlan().toString()


def test_archives_are_read_in_place(spark):
    folder = work_dir(spark, "trip zips")
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("a.csv", "fecha;idBike\n" + "2023-01-01;5\n" * 25_000)
    put(folder, "50 % ñ.zip", packed.getvalue())
    links = spark.createDataFrame([(23, 1, "/getattachment/x/trips_23_01_January-csv.aspx")],
                                  "year int, month int, link string")
    put(folder, "trips_23_01_January.zip", packed.getvalue())
    limit = "spark.sql.sources.binaryFile.maxLength"  # of files that Spark hands over whole
    spark.conf.set(limit, 1000)
    try:
        assert P.load_trip_archives(spark, f"{folder}/*.zip").count() == 50_000
        assert P.month_reports(spark, links, folder).first().total_uses == 25_000
    finally:
        spark.conf.unset(limit)


def test_headers_that_grow_and_files_that_are_refused(spark):
    root = work_dir(spark, "evolving")
    dataset = {"landing_path": f"{root}/landing", "options": {"sep": ";"}, "datasource": "d",
               "dataset": "t", "schema_hints": {"day": "date"}}
    put(f"{root}/landing", "1.csv", "day;n\n2023-01-01;1\n")
    EV.ingest_evolving(spark, dataset, f"{root}/bronze")
    put(f"{root}/landing", "2.csv", "day;n;note\n2023-01-02;2;x\n")
    put(f"{root}/landing", "3.csv", "n;day\n3;2023-01-03\n")  # another order
    put(f"{root}/landing", "4.csv", "day\n2023-01-04\n")
    for _ in range(2):  # the second run finds nothing new
        EV.ingest_evolving(spark, dataset, f"{root}/bronze")
        table = EV.read_evolving(spark, f"{root}/bronze", dataset)
        assert sorted((str(r.day), r.n, r.note, r.source_file[-5:]) for r in table.collect()) == [
            ("2023-01-01", 1, None, "1.csv"), ("2023-01-02", 2, "x", "2.csv"),
            ("2023-01-04", None, None, "4.csv")]
        assert dict(table.dtypes)["day"] == "date"
    refused = EV.refused_files(spark, f"{root}/bronze", dataset).collect()
    assert [(r.source_file[-5:], r.header) for r in refused] == [("3.csv", ["n", "day"])]


def test_new_columns_of_text_are_typed_without_reading_all_files(spark):
    root = work_dir(spark, "text-columns")
    options = {"sep": ";", "header": "true"}
    put(root, "1.csv", "n;note\n1;\n2; free text ;\n")
    put(root, "none.csv", "n;note\n1;x\n")
    files = [f"{root}/1.csv", f"{root}/none.csv"]
    os.remove(files[1])
    assert EV.infer_schema(spark, files, options, ["note"])["note"].dataType.typeName() == "string"


def test_types_of_new_columns_are_those_of_all_rows(spark):
    root = work_dir(spark, "types")
    options = {"sep": ";", "header": "true"}
    for number, (first, second) in enumerate([
            ("1", "2.5"), ("1", "x"), ("x", "1"), ("", "7"), ('""', "7"), ("", ""), ("2023-01-01", "2023"),
            ("true", "5"), ("x;more", "1"), ("NaN", "1"), ("v", ""), ("a", "2023-01-01T10:00:00"),
            ("2023-01-01", "2023-01-01T10:00:00"), ("1\n2023-01-01", "2023-01-01"), ('"1\n2"', "3")]):
        put(f"{root}/{number}", "1.csv", f"n;v\n1;{first}\n")
        put(f"{root}/{number}", "2.csv", f"n;v\n\n1;{second}\n")
        files = [f"{root}/{number}/{x}.csv" for x in (1, 2)]
        for more in [{}] + [{"multiLine": "true"}, {"nullValue": "x"}] * (first in ("x", '"1\n2"')):
            full = spark.read.options(**options, **more, inferSchema="true").csv(files).schema
            assert EV.infer_schema(spark, files, options | more, ["v"])["v"] == full["v"], (first, second)
    put(root, "header.csv", "n;v\n")
    assert EV.infer_schema(spark, [f"{root}/header.csv"], options, ["n", "v"]).names == ["n", "v"]


def test_a_file_that_lands_during_a_batch_waits_for_its_own(spark, monkeypatch):
    root = work_dir(spark, "late-file")
    dataset = {"landing_path": f"{root}/landing", "datasource": "d", "dataset": "t"}
    put(f"{root}/landing", "1.csv", "a,b\n1,2\n")
    headers_of = EV.headers_of

    def late(*args):  # lands once the headers of the batch are known
        found = headers_of(*args)
        put(f"{root}/landing", "2.csv", "b,a\n2,1\n")
        return found

    monkeypatch.setattr(EV, "headers_of", late)
    EV.ingest_evolving(spark, dataset, f"{root}/bronze")
    EV.ingest_evolving(spark, dataset, f"{root}/bronze")
    got = EV.read_evolving(spark, f"{root}/bronze", dataset).collect()
    assert [(r.a, r.b) for r in got] == [(1, 2)]
    assert EV.refused_files(spark, f"{root}/bronze", dataset).count() == 1


def test_datasets_are_ingested_together_and_partitioned_by_day(spark):
    root = work_dir(spark, "datasets")
    put(f"{root}/a", "1.csv", "x,y z\n1,2\n3,4\n")
    put(f"{root}/b", "1.csv", "5\n")
    day = B.run_date(spark)
    common = {"source": "files", "format": "csv", "datasource": "d"}
    datasets = [
        common | {"dataset": "a", "landing_path": f"{root}/a", "schema": "x int, `y z` int",
                  "options": {"header": "true"}, "incremental": True},
        common | {"dataset": "b", "landing_path": f"{root}/b", "schema": "n int"}]
    for rows in ([(1, 2), (3, 4)], [(1, 2), (3, 4), (6, 7)]):
        B.ingest_datasets(spark, datasets, f"{root}/bronze")
        first, second = (B.read_bronze(spark, f"{root}/bronze", x) for x in datasets)
        assert sorted((r.x, r.y_z) for r in first.collect()) == rows
        assert [r.n for r in second.collect()] == [5]
        assert {(r.year, r.month, r.day) for r in first.collect()} <= {
            (d.year, d.month, d.day) for d in (day, B.run_date(spark))}
        put(f"{root}/a", "2.csv", "x,y z\n6,7\n")
