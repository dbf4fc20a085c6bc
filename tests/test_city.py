import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from urbanpulse.operators import city as C
from urbanpulse.operators import tables as TB
from urbanpulse.plans import city as P
from urbanpulse.plans import city_sql as S
from urbanpulse.sources.releases import (NothingReleased, publish, released_tables,
                                         start_release)

from .compare import assert_same, duckdb_rows

CASES = [
    (P.prepare_listings, S.PREPARE_LISTINGS_SQL),
    (P.listings_by_area, S.LISTINGS_BY_AREA_SQL),
    (P.listing_stats, S.LISTING_STATS_SQL),
    (P.listings_above_price, S.LISTINGS_ABOVE_PRICE_SQL),
    (P.neighbourhoods_lacking_bedrooms, S.NEIGHBOURHOODS_LACKING_BEDROOMS_SQL),
    (P.neighbourhoods_lacking_reviews, S.NEIGHBOURHOODS_LACKING_REVIEWS_SQL),
    (P.pending_premises, S.PENDING_PREMISES_SQL),
    (P.licence_totals, S.LICENCE_TOTALS_SQL),
    (P.flag_recent_licence, S.FLAG_RECENT_LICENCE_SQL),
    (P.premises_by_area, S.PREMISES_BY_AREA_SQL),
    (P.area_summary, S.AREA_SUMMARY_SQL),
    (P.rank_neighbourhoods, S.RANK_NEIGHBOURHOODS_SQL),
    (P.update_opening_hours, S.UPDATE_OPENING_HOURS_SQL),
    (P.premises_with_terraces, S.PREMISES_WITH_TERRACES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_city_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def _haversine(lat1, lon1, lat2, lon2, r=6378100.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def test_nearby_premises_equals_brute_force(spark, tables_dir):
    listings = spark.read.parquet(f"{tables_dir}/listings.parquet").collect()
    acts = P.geolocate_premises(spark, tables_dir).where(
        (F.col("id_seccion") == "G") & F.col("latitude").isNotNull()).collect()
    expected = {}
    for li in listings:
        found = set()
        if li.latitude is not None and li.longitude is not None:
            for a in acts:
                if _haversine(li.latitude, li.longitude, a.latitude, a.longitude) <= 100.0:
                    found.add(a.id_local)
        expected[li.id] = sorted(found)
    got = {r.id: list(r.nearby) for r in P.nearby_premises(spark, tables_dir).collect()}
    assert got == expected
    assert any(v for v in got.values())


def test_radius_join_plan_has_no_nested_loop(spark, tables_dir):
    plan = P.nearby_premises(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_utm_example_point(spark):
    df = spark.createDataFrame([(440000.0, 4474000.0), (0.0, 4474000.0)], "x double, y double")
    acts = df.select(F.col("x").alias("coordenada_x_local"), F.col("y").alias("coordenada_y_local"))
    rows = C.geolocate(acts).collect()
    assert abs(rows[0].longitude - -3.707199) < 1e-6 and abs(rows[0].latitude - 40.414460) < 1e-6
    assert rows[1].longitude is None and rows[1].latitude is None


def test_most_reviewed_thresholds(spark, tables_dir):
    got = {(r.district, r.neighbourhood): r.threshold
           for r in P.most_reviewed_listings(spark, tables_dir).collect()}
    _, rows = duckdb_rows(S.MOST_REVIEWED_THRESHOLDS_SQL, tables_dir)
    expected = {(d, n): t for d, n, t in rows}
    for k, v in got.items():
        assert abs(v - expected[k]) < 1e-9


def test_percentile_example(spark):
    rows = [(i, "A", "B", n, None, None) for i, n in enumerate([0, 1, 5, 10, 100])]
    listings = spark.createDataFrame(
        rows, "id long, district string, neighbourhood string, number_of_reviews int, "
              "latitude double, longitude double")
    nearby = spark.createDataFrame([], "id long, nearby array<long>")
    got = C.most_reviewed_listings(listings, nearby).collect()
    assert [(r.id, r.threshold) for r in got] == [(4, 28.0)]


def test_premises_complete_keeps_empty_and_null_apart(spark, tables_dir):
    complete = P.premises_complete(spark, tables_dir)
    assert complete.count() == spark.read.parquet(f"{tables_dir}/premises.parquet").count()
    assert complete.where(F.col("terraza_info").isNull()).count() == 0
    assert complete.where(F.size("terraza_info") == 0).count() > 0
    assert complete.where(F.col("licencias").isNull()).count() > 0


def test_upsert_rows_is_idempotent_and_refuses_repeats(spark, tables_dir):
    target = spark.read.parquet(f"{tables_dir}/premises.parquet")
    updates = target.where(F.col("id_local") % 7 == 0).withColumn(
        "hora_cierre2", F.lit("UPDATED"))
    once = TB.upsert_rows(target, updates, ["id_local"])
    twice = TB.upsert_rows(once, updates, ["id_local"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == target.count()
    with pytest.raises(TB.DuplicateKeyError):
        TB.upsert_rows(target, updates.unionByName(updates), ["id_local"])


def test_upsert_columns_sets_null_and_inserts(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "c", "z")],
                                   "k long, v string, w string")
    patch = spark.createDataFrame([(1, None), (3, "new"), (None, "nul")], "k long, v string")
    got = {r.k: (r.v, r.w) for r in TB.upsert_columns(target, patch, ["k"], True).collect()}
    assert got == {1: (None, "x"), 2: ("b", "y"), None: ("nul", "z"), 3: ("new", None)}


MARTS = {"premises_complete", "licence_totals", "activity_mart", "nearby_premises",
         "premises_by_area", "listings_by_area", "area_summary", "listing_stats",
         "area_activity_summary", "most_reviewed_listings"}


def _stored(spark, marts):
    return {name: sorted(map(repr, table.collect()))
            for name, table in released_tables(spark, marts).items()}


def test_city_marts_rerun_changes_nothing(spark, tables_dir, tmp_path):
    marts = str(tmp_path / "marts")
    first = sorted(map(tuple, P.refresh_city_marts(spark, tables_dir, marts).collect()))
    stored = _stored(spark, marts)
    second = sorted(map(tuple, P.refresh_city_marts(spark, tables_dir, marts).collect()))
    assert first == second and set(stored) == MARTS
    assert _stored(spark, marts) == stored
    assert first == sorted(map(tuple, P.rank_neighbourhoods(spark, tables_dir).collect()))


def test_city_marts_forget_a_vanished_district(spark, tables_dir, tmp_path):
    less, marts = str(tmp_path / "tables"), str(tmp_path / "old")
    for name in ("premises", "terraces", "licences", "activities", "listings"):
        table = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        if "id_distrito_local" in table.columns:
            table = table.where("id_distrito_local <> 1")
        table.write.parquet(f"{less}/{name}.parquet")
    P.refresh_city_marts(spark, tables_dir, marts)
    before = _stored(spark, marts)
    again = P.refresh_city_marts(spark, less, marts).collect()
    after = _stored(spark, marts)
    fresh = P.refresh_city_marts(spark, less, str(tmp_path / "new")).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, fresh))
    assert after == _stored(spark, str(tmp_path / "new")) and after != before
    for name in ("premises_complete", "nearby_premises", "activity_mart"):  # each as its job gives it
        assert after[name] == sorted(map(repr, getattr(P, name)(spark, less).collect()))
    assert {r.mart: r.rows for r in P.mart_sizes(spark, marts).collect()} == {
        name: len(rows) for name, rows in after.items()}


def test_a_failed_refresh_publishes_nothing(spark, tables_dir, tmp_path, monkeypatch):
    marts = str(tmp_path / "marts")
    with pytest.raises(NothingReleased):
        released_tables(spark, marts)
    release = start_release(spark, marts)
    spark.range(3).write.parquet(f"{release}/numbers")
    publish(spark, release)
    monkeypatch.setattr(P.C, "listing_stats", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        P.refresh_city_marts(spark, tables_dir, marts)
    assert [(n, t.count()) for n, t in released_tables(spark, marts).items()] == [("numbers", 3)]


def test_graph_edges_point_at_vertices(spark, tables_dir):
    g = P.build_city_graph(spark, tables_dir)
    ids = g.where("element = 'vertex'").select(F.col("id").alias("vid"))
    edges = g.where("element = 'edge'")
    for end in ("src", "dst"):
        assert edges.join(ids, F.col(end) == F.col("vid"), "left_anti").count() == 0
    assert g.where("element = 'vertex'").groupBy("id").count().where("count > 1").count() == 0


def _records(table, key, fields):
    """Sorted tuples of the chosen fields per key, NULL first."""
    found = {}
    for r in table.collect():
        found.setdefault(r[key], []).append(tuple(r[f] for f in fields))
    order = lambda x: [(v is not None, v) for v in x]
    return {k: sorted(v, key=order) for k, v in found.items()}


def test_nested_records_and_their_projection(spark, odd_dir):
    for table, job, column, fields in (
            ("activities", P.activities_by_premises, "actividades", C.ACTIVITY_FIELDS),
            ("licences", P.licences_by_premises, "licencias", C.LICENCE_FIELDS)):
        want = _records(spark.read.parquet(f"{odd_dir}/{table}.parquet"), "id_local", fields)
        got = {r.id_local: [tuple(x) for x in r[column]] for r in job(spark, odd_dir).collect()}
        assert got == want
    complete = {r.id_local: r for r in P.premises_complete(spark, odd_dir).collect()}
    for r in P.project_nested(spark, odd_dir).collect():
        whole = complete[r.id_local]
        assert [tuple(x) for x in r.terrazas] == [
            (x.nom_terraza, x.mesas_es, x.sillas_es) for x in whole.terraza_info]
        assert (r.licencias and [tuple(x) for x in r.licencias]) == (whole.licencias and [
            (x.id_tipo_situacion_licencia, x.Fecha_Dec_Lic) for x in whole.licencias])


def test_area_counts_collect_no_terrace_records(spark, tables_dir):
    for job in (P.area_summary, P.premises_by_area, P.update_opening_hours):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert "nom_terraza" not in plan and "collect_list(struct" not in plan


def _null_first(value):
    """A sort key in which NULL comes before everything, also inside records."""
    if isinstance(value, tuple | list):
        return (1, [_null_first(v) for v in value])
    return (value is not None, value if value is not None else 0)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_activity_mart_equals_a_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    cells = {}
    for r in spark.read.parquet(f"{folder}/activities.parquet").collect():
        activity = tuple(r[f] for f in C.ACTIVITY_FIELDS)
        cell = (r.id_distrito_local, r.id_barrio_local)
        cells.setdefault(activity, {}).setdefault(cell, []).append(r.id_local)
    want = {}
    for activity, found in cells.items():
        top = min(found, key=lambda c: (-len(found[c]), c))
        districts = Counter()
        for (d, _), ids in found.items():
            districts[d] += len(ids)
        district = min(districts, key=lambda d: (-districts[d], d))
        want[activity] = (sum(districts.values()), *top, len(found[top]), district,
                          districts[district],
                          [(*c, len(found[c]), sorted(found[c])) for c in sorted(found)])
    got = {tuple(r[:6]): (*r[6:12], [tuple(c) for c in r.cells])
           for r in P.activity_mart(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_area_activity_summary_equals_a_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    areas = {}
    for r in P.premises_complete(spark, folder).collect():
        combination = r.actividades and tuple(map(tuple, r.actividades))
        areas.setdefault((r.id_distrito_local, r.id_barrio_local), []).append(
            (combination, len(r.terraza_info) > 0))
    want = {}
    for area, rows in areas.items():
        counts = Counter(x for x, _ in rows)
        top = min(counts, key=lambda x: (-counts[x], _null_first(x)))
        want[area] = (top, counts[top], sum(t for x, t in rows if x == top), len(rows),
                      sum(t for _, t in rows))
    got = {(r[0], r[1]): (r[4] and tuple(map(tuple, r[4])), *r[5:])
           for r in P.area_activity_summary(spark, folder).collect()}
    assert got == want
