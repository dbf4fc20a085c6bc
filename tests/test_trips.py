import pytest

from urbanpulse.plans import trips as P
from urbanpulse.plans import trips_sql as S

from .compare import assert_same

CASES = [
    (P.cleaned_trips, S.CLEAN_TRIPS_QUERY_SQL),
    (P.trips_of_docked_fleet, S.TRIPS_OF_FLEET_SQL),
    (P.undocked_trips_profile, S.UNDOCKED_TRIPS_PROFILE_SQL),
    (P.profile_trip_columns, S.PROFILE_TRIP_COLUMNS_SQL),
    (P.hours_per_day, S.HOURS_PER_DAY_SQL),
    (P.hours_per_weekday, S.HOURS_PER_WEEKDAY_SQL),
    (P.trips_per_day, S.TRIPS_PER_DAY_SQL),
    (P.trips_per_day_station, S.TRIPS_PER_DAY_STATION_SQL),
    (P.monthly_trip_summary, S.MONTHLY_TRIP_SUMMARY_SQL),
    (P.busiest_station_trips, S.BUSIEST_STATION_TRIPS_SQL),
    (P.top_unlock_stations, S.TOP_UNLOCK_STATIONS_SQL),
    (P.modal_unlock_stations, S.MODAL_UNLOCK_STATIONS_SQL),
    (P.bike_relocations, S.BIKE_RELOCATIONS_SQL),
    (P.station_bikes_needed, S.STATION_BIKES_NEEDED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trip_jobs_match_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trip_jobs_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_all_stations_ranked_without_limit(spark, tables_dir):
    from urbanpulse.operators import trips as T
    cleaned = P.cleaned_trips(spark, tables_dir)
    got = [(r.address_unlock, r.trips, r.rank)
           for r in T.top_stations(cleaned, None).orderBy("rank").collect()]
    counts = T.address_counts(cleaned).collect()
    expected = sorted(((r.address_unlock, r.trips) for r in counts),
                      key=lambda x: (-x[1], x[0].encode("utf-8")))
    assert got == [(a, t, i + 1) for i, (a, t) in enumerate(expected)]
    assert [r.rank for r in T.top_stations(cleaned, 0).collect()] != []
