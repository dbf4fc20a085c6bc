import pytest
from pyspark.sql import functions as F

from urbanpulse.operators import logs as L
from urbanpulse.plans import logs as P
from urbanpulse.plans import logs_sql as S

from .compare import assert_same

CASES = [
    (P.parsed_requests, S.PARSED_REQUESTS_SQL),
    (P.flag_bot_requests, S.FLAG_BOT_REQUESTS_SQL),
    (P.human_ips, S.HUMAN_IPS_SQL),
    (P.hits_per_hour, S.HITS_PER_HOUR_SQL),
    (P.hits_per_hour_dash_referrer, S.HITS_PER_HOUR_DASH_REFERRER_SQL),
    (P.visitor_sessions, S.VISITOR_SESSIONS_SQL),
    (P.page_transitions, S.PAGE_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_log_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_parsed_plus_rejected_equals_input(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/access_log.parquet")
    parsed, rejects = L.parse_access_log(lines)
    assert parsed.count() + rejects.count() == lines.count()
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "no_match", "bad_time"}


def test_parse_rules_on_made_up_lines(spark):
    # Made-up log lines for the test.
    rows = [
        ("a", 1, '192.0.2.7 - - [03/Mar/2024:23:05:09 +0200] "GET /a.html HTTP/1.1" 200 512 '
                 '"-" "ExampleBot/1.0"'),
        ("a", 2, '2001:db8::1 - - [03/Mar/2024:23:05:09 +0200] "GET / HTTP/1.1" 200 5 "-" "x"'),
        ("a", 3, '192.0.2.8 - - [03/Mar/2024:23:05:09 +0200] "GET / HTTP/1.1" 304 - "-" "x"'),
        ("a", 4, '192.0.2.9 - - [31/Feb/2024:10:00:00 +0100] "GET / HTTP/1.1" 200 1 "-" "x"'),
        ("a", 5, '192.0.2.9 - - [31/Mar/2024:02:30:00 +0100] "GET / HTTP/1.1" 200 1 "r" "y"'),
        ("a", 6, ""),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    parsed, rejects = L.parse_access_log(lines)
    got = {r.line_no: r for r in parsed.collect()}
    assert sorted(got) == [1, 5]
    assert got[1].local_ts.hour == 23 and got[1].utc_offset == "+0200"
    assert got[5].local_ts.hour == 2 and got[5].referrer == "r"
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {2: "no_match", 3: "no_match", 4: "bad_time", 6: "no_match"}
    flagged = {r.line_no: r.is_bot for r in L.flag_bots(parsed).collect()}
    assert flagged == {1: True, 5: False}
    assert [r.hour for r in L.hits_per_hour(parsed).orderBy("hour").collect()] == [2, 23]
    assert L.hits_per_hour_dash_referrer(parsed).where(F.col("hour") == 23).count() == 1


def test_pattern_is_matched_once_per_line(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/access_log.parquet")
    parsed, _ = L.parse_access_log(lines)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1


def test_sessions_follow_instants_not_wall_times(spark):
    # Made-up requests around a change of the clock; 01:50 +0100 is 00:50 in UTC.
    times = [("2024-03-31 01:50:00", "+0100"), ("2024-03-31 03:20:00", "+0200"),  # 30 minutes
             ("2024-03-31 03:50:01", "+0200"),  # over 30 minutes
             ("2024-03-31 03:50:01", "+0200"), ("2024-03-30 20:20:01", "-0530")]  # 01:50:01 in UTC
    rows = [("192.0.2.1", f"/{i % 2}", t, o) for i, (t, o) in enumerate(times)]
    requests = spark.createDataFrame(rows, "ip string, page string, t string, utc_offset string")
    got = L.visitor_sessions(requests.withColumn("local_ts", F.col("t").cast("timestamp_ntz")))
    assert [(r.session, str(r.start_utc), str(r.end_utc), r.requests, r.pages)
            for r in got.orderBy("session").collect()] == [
        (1, "2024-03-31 00:50:00", "2024-03-31 01:20:00", 2, 2),
        (2, "2024-03-31 01:50:01", "2024-03-31 01:50:01", 3, 2)]


def test_only_wanted_columns_are_parsed(spark, tables_dir):
    plan = P.hits_per_hour(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "referrer" not in plan and "page" not in plan and "status" not in plan


def test_visits_do_not_depend_on_the_time_zone_of_the_session(spark):
    # Made-up requests at 01:55, 02:05, 02:35 and 03:06 in UTC; Madrid's clocks have no 02:05 then.
    times = ["01:55:00", "02:05:00", "02:35:00", "03:06:00"]
    rows = [("192.0.2.1", f"/{i}", f"2024-03-31 {t}", "+0000", "a", i) for i, t in enumerate(times)]
    requests = spark.createDataFrame(
        rows, "ip string, page string, t string, utc_offset string, file_name string, line_no int"
    ).withColumn("local_ts", F.col("t").cast("timestamp_ntz"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        sessions = {r.session: r.requests for r in L.visitor_sessions(requests).collect()}
        pairs = {(r.from_page, r.to_page) for r in L.page_transitions(requests).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sessions == {1: 3, 2: 1}
    assert pairs == {(None, "/0"), ("/0", "/1"), ("/1", "/2"), ("/2", None), (None, "/3"),
                     ("/3", None)}
