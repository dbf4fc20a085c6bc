"""The access-log jobs stated as plain SQL over the ``access_log`` table."""

_PATTERN = (r'(\d+\.\d+\.\d+\.\d+) - - \[(.+)\]\s+"(\w+)\s+(\S+)\s+(\S+)" (\d+) (\d+) '
            r'"(.*)" "(.+)"')

PARSED_REQUESTS_SQL = f"""
WITH m AS (
  SELECT file_name, line_no, value,
         regexp_extract(value, '{_PATTERN}', 2) AS t
  FROM access_log WHERE regexp_matches(value, '{_PATTERN}')),
p AS (
  SELECT *, try_strptime(regexp_extract(t, '^(\\S+) ([+-]\\d{{4}})$', 1), '%d/%b/%Y:%H:%M:%S')
              AS local_ts,
         regexp_extract(t, '^(\\S+) ([+-]\\d{{4}})$', 2) AS utc_offset
  FROM m WHERE regexp_matches(t, '^(\\S+) ([+-]\\d{{4}})$'))
SELECT file_name, line_no,
       regexp_extract(value, '{_PATTERN}', 1) AS ip, local_ts, utc_offset,
       regexp_extract(value, '{_PATTERN}', 3) AS method,
       regexp_extract(value, '{_PATTERN}', 4) AS page,
       regexp_extract(value, '{_PATTERN}', 5) AS protocol,
       TRY_CAST(regexp_extract(value, '{_PATTERN}', 6) AS INTEGER) AS status,
       TRY_CAST(regexp_extract(value, '{_PATTERN}', 7) AS BIGINT) AS bytes,
       regexp_extract(value, '{_PATTERN}', 8) AS referrer,
       regexp_extract(value, '{_PATTERN}', 9) AS user_agent
FROM p WHERE local_ts IS NOT NULL
"""

FLAG_BOT_REQUESTS_SQL = f"""
SELECT file_name, line_no, ip, user_agent, contains(lower(user_agent), 'bot') AS is_bot
FROM ({PARSED_REQUESTS_SQL})
"""

HUMAN_IPS_SQL = f"""
SELECT DISTINCT ip FROM ({PARSED_REQUESTS_SQL}) WHERE NOT contains(lower(user_agent), 'bot')
"""

HITS_PER_HOUR_SQL = f"""
SELECT CAST(hour(local_ts) AS INTEGER) AS hour, count(*) AS hits
FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1
"""

HITS_PER_HOUR_DASH_REFERRER_SQL = f"""
SELECT CAST(hour(local_ts) AS INTEGER) AS hour, count(*) AS hits
FROM ({PARSED_REQUESTS_SQL}) WHERE referrer = '-' GROUP BY 1
"""

VISITOR_SESSIONS_SQL = f"""
WITH people AS (
  SELECT DISTINCT ON (file_name, line_no) ip, page,
         local_ts - to_minutes(CAST(utc_offset[1] || '1' AS INTEGER) * (
           60 * CAST(utc_offset[2:3] AS INTEGER) + CAST(utc_offset[4:5] AS INTEGER))) AS instant
  FROM ({PARSED_REQUESTS_SQL}) WHERE NOT contains(lower(user_agent), 'bot')),
marked AS (
  SELECT *, coalesce(instant - lag(instant) OVER (PARTITION BY ip ORDER BY instant)
                     > INTERVAL 30 MINUTE, true) AS opens
  FROM people),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (
    PARTITION BY ip ORDER BY instant, opens DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT ip, CAST(session AS INTEGER) AS session, min(instant) AS start_utc,
       max(instant) AS end_utc, count(*) AS requests, count(DISTINCT page) AS pages
FROM numbered GROUP BY ALL
"""

PAGE_TRANSITIONS_SQL = f"""
WITH people AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, ip, page,
         local_ts - to_minutes(CAST(utc_offset[1] || '1' AS INTEGER) * (
           60 * CAST(utc_offset[2:3] AS INTEGER) + CAST(utc_offset[4:5] AS INTEGER))) AS instant
  FROM ({PARSED_REQUESTS_SQL}) WHERE NOT contains(lower(user_agent), 'bot')),
placed AS (
  SELECT ip, page, instant - lag(instant) OVER w <= INTERVAL 30 MINUTE AS goes_on,
         lag(page) OVER w AS page_before,
         lead(instant) OVER w - instant <= INTERVAL 30 MINUTE AS is_followed
  FROM people WINDOW w AS (PARTITION BY ip ORDER BY instant, file_name, line_no)),
pairs AS (
  SELECT ip, CASE WHEN goes_on THEN page_before END AS from_page, page AS to_page FROM placed
  UNION ALL SELECT ip, page, NULL FROM placed WHERE is_followed IS NOT TRUE)
SELECT from_page, to_page, count(*) AS times, count(DISTINCT ip) AS visitors
FROM pairs GROUP BY from_page, to_page
"""
