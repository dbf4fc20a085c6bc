"""The trip jobs stated as plain SQL over the ``bike_trips`` table.

These statements are an independent statement of what each job returns; the
tests run them in DuckDB over the same Parquet tables and compare.
"""

_DATA_COLUMNS = [
    "idBike", "fleet", "trip_minutes", "geolocation_unlock", "address_unlock", "unlock_date",
    "locktype", "unlocktype", "geolocation_lock", "address_lock", "lock_date", "station_unlock",
    "dock_unlock", "unlock_station_name", "station_lock", "dock_lock", "lock_station_name",
]
_DOUBLE_COLUMNS = {"idBike", "fleet", "trip_minutes", "station_unlock", "dock_unlock",
                   "station_lock", "dock_lock"}


def _present(c: str) -> str:
    if c in _DOUBLE_COLUMNS:
        return f"({c} IS NOT NULL AND NOT isnan({c}))"
    return f"({c} IS NOT NULL)"


def _id_text(c: str) -> str:
    return (f"CAST(CAST(trunc(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS BIGINT) "
            f"AS VARCHAR) AS {c}")


CLEAN_TRIPS_SQL = f"""
SELECT fecha, {_id_text('idBike')}, {_id_text('fleet')},
       CASE WHEN isnan(trip_minutes) THEN NULL ELSE trip_minutes END AS trip_minutes,
       geolocation_unlock, address_unlock, unlock_date, locktype, unlocktype,
       geolocation_lock, address_lock, lock_date, {_id_text('station_unlock')},
       unlock_station_name, {_id_text('station_lock')}, lock_station_name, source_member
FROM bike_trips
WHERE {' OR '.join(_present(c) for c in _DATA_COLUMNS)}
"""

HOURS_PER_DAY_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL})
SELECT fecha, coalesce(sum(trip_minutes), 0) / 60.0 AS hours
FROM t WHERE fecha IS NOT NULL GROUP BY fecha
"""

HOURS_PER_WEEKDAY_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL})
SELECT (['L','M','X','J','V','S','D'])[isodow(fecha)] AS weekday,
       CAST(isodow(fecha) AS INTEGER) AS day_order,
       coalesce(sum(trip_minutes), 0) / 60.0 AS hours
FROM t WHERE fecha IS NOT NULL GROUP BY isodow(fecha)
"""

TRIPS_PER_DAY_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL})
SELECT fecha, count(*) AS trips FROM t WHERE fecha IS NOT NULL GROUP BY fecha
"""

TRIPS_PER_DAY_STATION_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL})
SELECT fecha, station_unlock, count(*) AS trips
FROM t WHERE fecha IS NOT NULL GROUP BY fecha, station_unlock
"""

BUSIEST_STATION_TRIPS_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
c AS (SELECT address_unlock, count(*) AS n FROM t
      WHERE address_unlock IS NOT NULL GROUP BY address_unlock)
SELECT CAST(max(n) AS BIGINT) AS busiest_trips FROM c
"""

TOP_UNLOCK_STATIONS_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
c AS (SELECT address_unlock, count(*) AS trips FROM t
      WHERE address_unlock IS NOT NULL GROUP BY address_unlock)
SELECT address_unlock, trips, rank FROM (
  SELECT address_unlock, trips,
         CAST(row_number() OVER (ORDER BY trips DESC, address_unlock COLLATE "C") AS INTEGER)
           AS rank
  FROM c) WHERE rank <= 10
"""

MODAL_UNLOCK_STATIONS_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
c AS (SELECT address_unlock, count(*) AS trips FROM t
      WHERE address_unlock IS NOT NULL GROUP BY address_unlock)
SELECT address_unlock, trips FROM c WHERE trips = (SELECT max(trips) FROM c)
"""

MONTHLY_TRIP_SUMMARY_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
d AS (SELECT CAST(year(fecha) AS INTEGER) AS year, CAST(month(fecha) AS INTEGER) AS month,
             address_unlock, trip_minutes FROM t WHERE fecha IS NOT NULL),
m AS (SELECT year, month, count(*) AS total_uses,
             coalesce(sum(trip_minutes), 0) / 60.0 AS total_hours
      FROM d GROUP BY year, month),
a AS (SELECT year, month, address_unlock, count(*) AS n FROM d
      WHERE address_unlock IS NOT NULL GROUP BY year, month, address_unlock),
top AS (SELECT year, month,
               list_sort(list(address_unlock)) AS most_popular_stations,
               CAST(sum(n) AS BIGINT) AS uses_from_most_popular
        FROM (SELECT *, max(n) OVER (PARTITION BY year, month) AS mx FROM a)
        WHERE n = mx GROUP BY year, month)
SELECT m.year, m.month, m.total_uses, m.total_hours,
       coalesce(top.most_popular_stations, []) AS most_popular_stations,
       coalesce(top.uses_from_most_popular, 0) AS uses_from_most_popular
FROM m LEFT JOIN top USING (year, month)
"""

TRIPS_OF_FLEET_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}) SELECT * FROM t WHERE fleet = '1'
"""

CLEAN_TRIPS_COLUMNS_SQL = [
    "fecha", "idBike", "fleet", "trip_minutes", "geolocation_unlock", "address_unlock",
    "unlock_date", "locktype", "unlocktype", "geolocation_lock", "address_lock", "lock_date",
    "station_unlock", "unlock_station_name", "station_lock", "lock_station_name", "source_member",
]

UNDOCKED_TRIPS_PROFILE_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
s AS (SELECT * FROM t WHERE locktype = 'STATION' AND unlocktype IS DISTINCT FROM 'STATION')
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null FROM s"
    for c in CLEAN_TRIPS_COLUMNS_SQL)

PROFILE_TRIP_COLUMNS_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, "
    + (f"CAST(count(DISTINCT {c}) AS BIGINT)" if c in ("fleet", "locktype", "unlocktype")
       else "CAST(NULL AS BIGINT)")
    + " AS distinct_values FROM t"
    for c in CLEAN_TRIPS_COLUMNS_SQL)

CLEAN_TRIPS_QUERY_SQL = CLEAN_TRIPS_SQL

BIKE_RELOCATIONS_SQL = f"""
WITH trips AS (
  SELECT DISTINCT idBike, unlock_date, lock_date, CAST(station_unlock AS BIGINT) AS begins,
         CAST(station_lock AS BIGINT) AS ends
  FROM ({CLEAN_TRIPS_QUERY_SQL}) WHERE idBike IS NOT NULL AND unlock_date IS NOT NULL),
moves AS (
  SELECT ends AS away, lead(begins) OVER (
    PARTITION BY idBike ORDER BY unlock_date NULLS FIRST, lock_date NULLS FIRST,
    begins NULLS FIRST, ends NULLS FIRST) AS brought FROM trips)
SELECT CAST(station AS VARCHAR) AS station, CAST(sum(a) AS BIGINT) AS carried_away,
       CAST(sum(b) AS BIGINT) AS brought_in
FROM (SELECT away AS station, 1 AS a, 0 AS b FROM moves WHERE away <> brought
      UNION ALL SELECT brought, 0, 1 FROM moves WHERE away <> brought)
GROUP BY 1
"""

STATION_BIKES_NEEDED_SQL = f"""
WITH trips AS (
  SELECT DISTINCT idBike, unlock_date, lock_date, station_unlock, station_lock
  FROM ({CLEAN_TRIPS_QUERY_SQL})),
ends AS (SELECT station_unlock AS station, unlock_date AS moment, 1 AS change FROM trips
         UNION ALL SELECT station_lock, lock_date, -1 FROM trips),
known AS (SELECT *, CAST(moment AS DATE) AS day FROM ends
          WHERE station IS NOT NULL AND moment IS NOT NULL),
balances AS (SELECT *, sum(change) OVER (PARTITION BY station, day ORDER BY moment) AS away
             FROM known)
SELECT station, day, count(*) FILTER (change = 1) AS departures,
       count(*) FILTER (change = -1) AS arrivals,
       CAST(greatest(max(away), 0) AS BIGINT) AS bikes_needed
FROM balances GROUP BY station, day
"""
