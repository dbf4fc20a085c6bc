"""The flight jobs stated as plain SQL over the ``flight_lines`` table."""

_INT = r"'^\s*[+-]?[0-9]+\s*$'"


def _hhmm(x: str) -> str:
    n = f"(CASE WHEN regexp_matches({x}, {_INT}) THEN TRY_CAST(trim({x}) AS INTEGER) END)"
    return (f"(CASE WHEN CAST(trunc({n} / 100.0) AS INTEGER) BETWEEN 0 AND 23 "
            f"AND {n} % 100 BETWEEN 0 AND 59 "
            f"THEN CAST(trunc({n} / 100.0) AS INTEGER) * 60 + {n} % 100 END)")


def _hhmm_text(m: str) -> str:
    return f"(CASE WHEN {m} IS NOT NULL THEN printf('%02d:%02d', {m} // 60, {m} % 60) END)"


SHAPED_LINES_SQL = """
SELECT file_name, line_no, value,
       string_split(regexp_replace(value, ';+$', ''), ';') AS f,
       value <> '' AND len(string_split(regexp_replace(value, ';+$', ''), ';')) = 13
         AS is_valid
FROM flight_lines WHERE line_no <> 1
"""

SPLIT_VALID_FLIGHT_LINES_SQL = f"""
SELECT file_name, line_no, value, is_valid FROM ({SHAPED_LINES_SQL})
"""

NORMALIZE_CLOCK_TIMES_SQL = f"""
WITH s AS (SELECT file_name, line_no, {_hhmm('f[10]')} AS dep_minute,
                  {_hhmm('f[12]')} AS arr_minute
           FROM ({SHAPED_LINES_SQL}) WHERE is_valid)
SELECT file_name, line_no, dep_minute, {_hhmm_text('dep_minute')} AS dep_hhmm,
       arr_minute, {_hhmm_text('arr_minute')} AS arr_hhmm FROM s
"""

TYPED_LINES_SQL = f"""
SELECT file_name, line_no, value, is_valid, f[1] AS fl_date_raw,
       TRY_CAST(trim(f[2]) AS BIGINT) AS o_id, f[3] AS o_code, f[4] AS o_city, f[5] AS o_state,
       TRY_CAST(trim(f[6]) AS BIGINT) AS d_id, f[7] AS d_code, f[8] AS d_city, f[9] AS d_state,
       {_hhmm('f[10]')} AS dep_minute, TRY_CAST(trim(f[11]) AS DOUBLE) AS dep_delay,
       {_hhmm('f[12]')} AS arr_minute, TRY_CAST(trim(f[13]) AS DOUBLE) AS arr_delay
FROM ({SHAPED_LINES_SQL})
"""

_TYPES_OK = ("o_id IS NOT NULL AND d_id IS NOT NULL AND dep_minute IS NOT NULL AND "
             "arr_minute IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL")

STRUCTURE_FLIGHTS_SQL = f"""
SELECT file_name, line_no, fl_date_raw,
       {{'airport_id': o_id, 'code': o_code, 'city': o_city, 'state': o_state}} AS origin,
       {{'airport_id': d_id, 'code': d_code, 'city': d_city, 'state': d_state}} AS dest,
       dep_minute, dep_delay, arr_minute, arr_delay
FROM ({TYPED_LINES_SQL}) WHERE is_valid AND {_TYPES_OK}
"""

FLIGHT_REJECTS_SQL = f"""
SELECT file_name, line_no, value,
       CASE WHEN NOT is_valid THEN 'shape' ELSE 'type' END AS reason
FROM ({TYPED_LINES_SQL}) WHERE NOT (is_valid AND {_TYPES_OK})
"""


def _adjusted(m: str, d: str) -> str:
    shifted = f"({m} - floor({d} + 0.5))"
    return (f"(CASE WHEN {m} IS NULL OR {d} IS NULL THEN NULL WHEN {shifted} < 0 THEN 0 "
            f"ELSE CAST(fmod({shifted}, 1440) AS INTEGER) END)")


ADJUST_FLIGHT_TIMES_SQL = f"""
WITH a AS (SELECT file_name, line_no, dep_minute AS reported_dep_minute,
                  arr_minute AS reported_arr_minute,
                  {_adjusted('dep_minute', 'dep_delay')} AS adjusted_dep_minute,
                  {_adjusted('arr_minute', 'arr_delay')} AS adjusted_arr_minute
           FROM ({STRUCTURE_FLIGHTS_SQL}))
SELECT *, {_hhmm_text('adjusted_dep_minute')} AS adjusted_dep_hhmm,
          {_hhmm_text('adjusted_arr_minute')} AS adjusted_arr_hhmm FROM a
"""

CLASSIFY_FLIGHTS_SQL = f"""
SELECT file_name, line_no, origin.code AS origin_code, dep_delay, arr_delay,
       (dep_delay <> 0 OR arr_delay <> 0) AS delayed
FROM ({STRUCTURE_FLIGHTS_SQL}) WHERE origin.code IN ('ABE', 'ACK', 'ACT')
"""

ORDER_FLIGHTS_SQL = f"""
WITH c AS (SELECT origin.code AS origin_code, (dep_delay <> 0 OR arr_delay <> 0) AS delayed,
                  file_name, line_no, {_adjusted('arr_minute', 'arr_delay')} AS adjusted_arr_minute
           FROM ({STRUCTURE_FLIGHTS_SQL}) WHERE origin.code IN ('ABE', 'ACK', 'ACT'))
SELECT origin_code, delayed,
       CAST(row_number() OVER (PARTITION BY origin_code, delayed
            ORDER BY adjusted_arr_minute, file_name COLLATE "C", line_no) AS INTEGER) AS position,
       file_name, line_no, adjusted_arr_minute
FROM c
"""

_DATE_SHAPE = r"'^([0-9]+)/([0-9]+)/([0-9]+)$'"

NORMALIZE_FLIGHT_DATES_SQL = f"""
WITH t AS (SELECT file_name, line_no, fl_date_raw,
                  split_part(fl_date_raw, ' ', 1) AS tok FROM ({STRUCTURE_FLIGHTS_SQL})),
p AS (SELECT *, TRY_CAST(regexp_extract(tok, {_DATE_SHAPE}, 1) AS INTEGER) AS mo,
                TRY_CAST(regexp_extract(tok, {_DATE_SHAPE}, 2) AS INTEGER) AS dy,
                TRY_CAST(regexp_extract(tok, {_DATE_SHAPE}, 3) AS INTEGER) AS yr FROM t),
d AS (SELECT file_name, line_no, fl_date_raw,
             CASE WHEN regexp_matches(tok, {_DATE_SHAPE}) AND yr BETWEEN 1987 AND 9999
                  THEN TRY_CAST(printf('%04d-%02d-%02d', yr, mo, dy) AS DATE) END AS fl_date
      FROM p)
SELECT *, strftime(fl_date, '%d/%m/%Y') AS fl_date_text FROM d
"""

ROUTE_PUNCTUALITY_SQL = f"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, o_code, d_code, dep_delay, arr_delay, true AS flown
  FROM ({TYPED_LINES_SQL}) WHERE is_valid AND {_TYPES_OK}
  UNION ALL
  SELECT DISTINCT file_name, line_no, f[3], f[7], NULL, NULL, false
  FROM ({SHAPED_LINES_SQL}) WHERE len(f) = 9)
SELECT o_code AS origin_code, d_code AS dest_code, count(*) FILTER (flown) AS flights,
       count(*) FILTER (dep_delay >= 15 OR arr_delay >= 15) AS late,
       count(*) FILTER (NOT flown) AS cancelled,
       count(*) FILTER (dep_delay >= 15 OR arr_delay >= 15) / nullif(count(*) FILTER (flown), 0)
         AS late_share,
       avg(arr_delay) AS avg_arr_delay
FROM lines GROUP BY ALL
"""

MISSED_CONNECTIONS_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (s.file_name, s.line_no) s.origin.airport_id AS o, s.dest.airport_id AS d,
         epoch(n.fl_date) / 60 + a.adjusted_dep_minute AS leaves,
         epoch(n.fl_date) / 60 + a.adjusted_arr_minute
           + CASE WHEN a.adjusted_arr_minute < a.adjusted_dep_minute THEN 1440 ELSE 0 END AS lands,
         floor(s.dep_delay + 0.5) AS dep_late, floor(s.arr_delay + 0.5) AS arr_late
  FROM ({STRUCTURE_FLIGHTS_SQL}) s
  JOIN ({NORMALIZE_FLIGHT_DATES_SQL}) n USING (file_name, line_no)
  JOIN ({ADJUST_FLIGHT_TIMES_SQL}) a USING (file_name, line_no)
  WHERE n.fl_date IS NOT NULL)
SELECT x.d AS airport_id, count(*) AS connections,
       count(*) FILTER (y.leaves - x.lands + y.dep_late - x.arr_late < 0) AS missed,
       count(*) FILTER (y.leaves - x.lands + y.dep_late - x.arr_late < 0) / count(*) AS missed_share
FROM f x JOIN f y ON y.o = x.d AND y.d <> x.o AND y.leaves - x.lands BETWEEN 45 AND 240
GROUP BY x.d
"""
