"""The timetable jobs stated as plain SQL over ``trains`` and ``train_stops``."""

_INT = r"'^[+-]?[0-9]+$'"


def _part(key: str) -> str:
    v = f"clock['{key}']"
    return f"(CASE WHEN regexp_matches({v}, {_INT}) THEN TRY_CAST({v} AS INTEGER) END)"


MINUTE_SQL = (f"(CASE WHEN {_part('hours')} BETWEEN 0 AND 23 "
              f"AND coalesce({_part('minutes')}, 0) BETWEEN 0 AND 59 "
              f"THEN {_part('hours')} * 60 + coalesce({_part('minutes')}, 0) END)")

CLOCK_TIMES_FROM_MAP_SQL = f"""
WITH m AS (SELECT train_id, seq, {MINUTE_SQL} AS minute FROM train_stops)
SELECT train_id, seq, minute,
       CASE WHEN minute IS NOT NULL THEN printf('%02d:%02d', minute // 60, minute % 60) END
         AS hhmm
FROM m
"""

ALL_STATIONS_SQL = "SELECT DISTINCT station FROM train_stops"

TRAINS_AT_STATIONS_SQL = """
SELECT DISTINCT s.station, t.train_id, t.kind, t.number, t.has_wifi
FROM train_stops s JOIN trains t ON s.train_id = t.train_id
"""

STOPS_AT_STATIONS_SQL = f"""
SELECT DISTINCT station, {MINUTE_SQL} AS minute, train_id FROM train_stops
"""

TIME_AT_STATION_SQL = f"""
SELECT train_id, station, minute FROM (
  SELECT train_id, station, {MINUTE_SQL} AS minute,
         row_number() OVER (PARTITION BY train_id, station ORDER BY seq) AS rn
  FROM train_stops) WHERE rn = 1
"""

SHORT_TRIPS_SQL = """
WITH c AS (SELECT DISTINCT train_id, seq, station FROM train_stops),
f AS (SELECT train_id, station, min(seq) AS first_seq FROM c GROUP BY train_id, station)
SELECT DISTINCT f.station AS from_station, n.station AS to_station
FROM f JOIN c n ON n.train_id = f.train_id
 AND n.seq IN (SELECT seq FROM c x WHERE x.train_id = f.train_id AND x.seq > f.first_seq
               ORDER BY seq LIMIT 2)
"""

EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE calls AS (
  SELECT DISTINCT train_id, seq, station, {MINUTE_SQL} AS minute FROM train_stops
  WHERE {MINUTE_SQL} IS NOT NULL),
legs AS (
  SELECT station AS origin, minute AS leaves, lead(station) OVER w AS target,
         lead(minute) OVER w AS arrives
  FROM calls WINDOW w AS (PARTITION BY train_id ORDER BY seq)),
reached AS (
  SELECT * FROM (SELECT station, 360 AS minute FROM train_stops GROUP BY station
                 ORDER BY count(*) DESC, station LIMIT 1)
  UNION
  SELECT target, arrives FROM reached JOIN legs ON origin = station AND leaves >= minute
  WHERE arrives >= leaves)
SELECT station, CAST(min(minute) AS INTEGER) AS minute,
       printf('%02d:%02d', min(minute) // 60, min(minute) % 60) AS hhmm
FROM reached GROUP BY station
"""
