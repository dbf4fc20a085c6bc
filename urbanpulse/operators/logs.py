"""Web access-log parsing and request statistics.

Lines are parsed once into a typed request table; lines that do not fit the
format (IPv6 clients, ``-`` byte counts, truncated or junk lines, times that
do not exist) go to a reject table, so parsed plus rejected rows always equal
the input rows. Everything is built from JVM-side regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.clock import minute_number
from urbanpulse.operators.routing import route

# Combined log format with any referrer; the groups are named by LOG_FIELDS.
DEFAULT_LOG_PATTERN = (
    r'(\d+\.\d+\.\d+\.\d+) - - \[(.+)\]\s+"(\w+)\s+(\S+)\s+(\S+)" (\d+) (\d+) "(.*)" "(.+)"'
)
LOG_FIELDS = ["ip", "time", "method", "page", "protocol", "status", "bytes", "referrer",
              "user_agent"]

# Time text of a log line: wall time, a space, a signed UTC offset.
DEFAULT_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
_TIME_SHAPE = r"^(\S+) ([+-]\d{4})\z"
_DEFAULT_TIME_PARTS = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):([0-5]\d)\z"

# English month abbreviations as written in log time stamps, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

PARSED_COLUMNS = ["file_name", "line_no", "ip", "local_ts", "utc_offset", "method", "page",
                  "protocol", "status", "bytes", "referrer", "user_agent"]


def _wall_time(text: Column, time_format: str) -> Column:
    """Wall time as written, as ``timestamp_ntz`` (no shift by any zone)."""
    if time_format == DEFAULT_TIME_FORMAT:
        months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                                for x in (F.lit(m), F.lit(i + 1))])

        def part(i):
            return F.regexp_extract(text, _DEFAULT_TIME_PARTS, i)

        return F.when(
            text.rlike(_DEFAULT_TIME_PARTS),
            F.try_make_timestamp_ntz(part(3).cast("int"),
                                     F.try_element_at(months, F.initcap(F.lower(part(2)))),
                                     part(1).cast("int"), part(4).cast("int"),
                                     part(5).cast("int"), part(6).cast("decimal(8,6)")),
        )
    return F.try_to_timestamp(text, F.lit(time_format)).cast("timestamp_ntz")


def parse_access_log(lines: DataFrame, pattern: str = DEFAULT_LOG_PATTERN,
                     fields: list[str] | None = None,
                     time_format: str = DEFAULT_TIME_FORMAT,
                     value_col: str = "value",
                     columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split log lines into (parsed requests, rejects).

    ``pattern`` is a Java regular expression found anywhere in the line, with
    one group per name in ``fields``; it must yield at least ``ip``, ``time``
    and ``user_agent``. Rejects carry the line and a reason: ``no_match`` or
    ``bad_time``. Other input columns (file name, line number) are kept. Of the
    requests only ``columns`` are built, by default all.
    """
    fields = list(fields or LOG_FIELDS)
    value = F.col(value_col)
    keep = [c for c in lines.columns if c != value_col]
    matched = F.coalesce(value.rlike(pattern), F.lit(False))
    # One match per line: the groups are packed into one string separated by a
    # line feed, which no group can hold ('.' and the classes stop at line ends).
    # Each stage is its own projection so the match is evaluated once per line.
    whole = f"^(?s:.*?)(?:{pattern})(?s:.*)\\z"
    packed = F.regexp_replace(value, whole, "\n".join(f"${i + 1}" for i in range(len(fields))))
    stage = lines.select(*keep, value, matched.alias("__matched"),
                         F.when(matched, F.split(packed, "\n", -1)).alias("__g"))
    extracted = {name: F.get(F.col("__g"), i) for i, name in enumerate(fields)}
    time_text = extracted["time"]
    local_text = F.regexp_extract(time_text, _TIME_SHAPE, 1)
    offset = F.regexp_extract(time_text, _TIME_SHAPE, 2)
    local_ts = F.when(time_text.rlike(_TIME_SHAPE), _wall_time(local_text, time_format))

    typed = {
        "status": lambda c: c.try_cast("int"),
        "bytes": lambda c: c.try_cast("long"),
    }
    extracted_columns = []
    names = []
    for name in fields:
        if name == "time":
            extracted_columns += [local_ts.alias("local_ts"), offset.alias("utc_offset")]
            names += ["local_ts", "utc_offset"]
        else:
            extracted_columns.append(typed.get(name, lambda c: c)(extracted[name]).alias(name))
            names.append(name)
    staged = stage.select(*keep, value, "__matched", *extracted_columns)
    staged = staged.withColumn(
        "__reason",
        F.when(~F.col("__matched"), F.lit("no_match"))
        .when(F.col("local_ts").isNull(), F.lit("bad_time")))
    ok = F.col("__reason").isNull()
    wanted = [c for c in [*keep, *names] if columns is None or c in columns]
    parsed = route(staged, ok, wanted)
    rejects = route(staged, ~ok, [*keep, value, F.col("__reason").alias("reason")])
    return parsed, rejects


def flag_bots(requests: DataFrame) -> DataFrame:
    """Adds ``is_bot``: the user agent contains 'bot' in any letter case."""
    return requests.withColumn(
        "is_bot", F.coalesce(F.lower(F.col("user_agent")).contains("bot"), F.lit(False)))


def human_ips(requests: DataFrame) -> DataFrame:
    """Distinct IPs with at least one request not made by a bot."""
    return flag_bots(requests).where(~F.col("is_bot")).select("ip").distinct()


def hits_per_hour(requests: DataFrame) -> DataFrame:
    """Requests per local hour of day (as written in the line), bots included."""
    return (requests.groupBy(F.hour("local_ts").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("hits")))


def hits_per_hour_dash_referrer(requests: DataFrame) -> DataFrame:
    """Requests per local hour counting only those with referrer '-'."""
    return hits_per_hour(requests.where(F.col("referrer") == "-"))


def with_instant(requests: DataFrame) -> DataFrame:
    """Adds ``instant``: the UTC wall time of a request, its local time less its UTC offset."""
    minutes = (F.substring("utc_offset", 2, 2).cast("int") * 60
               + F.substring("utc_offset", 4, 2).cast("int"))
    signed = F.when(F.col("utc_offset").startswith("-"), -minutes).otherwise(minutes)
    return requests.withColumn("instant", F.col("local_ts") - F.make_dt_interval(
        F.lit(0), F.lit(0), signed))


def _minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def visitor_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The visits of each IP: a new one begins with a request that comes more than
    ``gap_minutes`` after the one before.

    Returns ip, session (from 1 in time order), start_utc, end_utc, requests and pages (distinct).
    ``requests`` has ip, page, local_ts and utc_offset, each request once.

    Requests are first counted by slices of ``gap_minutes``. Those of one slice always belong to
    one visit, so only a row per slice is put in order, however busy a visitor is.
    """
    slices = (with_instant(requests)
              .groupBy("ip", F.floor(minute_number(F.col("instant")) / gap_minutes).alias("slice"), "page")
              .agg(F.count("*").alias("requests"), F.min("instant").alias("first"),
                   F.max("instant").alias("last")))
    ends = slices.groupBy("ip", "slice").agg(F.min("first").alias("first"),
                                             F.max("last").alias("last"))
    by_time = Window.partitionBy("ip").orderBy("slice")
    opens = F.coalesce(F.col("first") - F.lag("last").over(by_time) > _minutes(gap_minutes),
                       F.lit(True))
    sessions = (ends.withColumn("opens", opens.cast("int"))
                .select("ip", "slice", F.sum("opens").over(by_time).cast("int").alias("session")))
    return slices.join(sessions, ["ip", "slice"]).groupBy("ip", "session").agg(
        F.min("first").alias("start_utc"), F.max("last").alias("end_utc"),
        F.sum("requests").alias("requests"), F.count_distinct("page").alias("pages"))


def page_transitions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often each page was requested directly after another one in the same visit, and by how
    many IPs. Visits begin with from_page NULL and end with to_page NULL; ``visitor_sessions`` says
    what a visit is.

    ``requests`` has ip, page, local_ts, utc_offset, file_name and line_no, each request once; the
    last two decide between requests of one second.

    Requests are put in order within a minute, which never parts a visit. Only the first and the
    last one of each minute are then compared with those of the visitor's other minutes.
    """
    place = F.struct("instant", "file_name", "line_no", "page")
    placed = with_instant(requests).select(
        "ip", minute_number(F.col("instant")).alias("minute"), place.alias("request"))
    in_minute = Window.partitionBy("ip", "minute").orderBy("request")
    within = (placed.select("ip", F.col("request.page").alias("from_page"),
                            F.lead("request").over(in_minute).alias("next"))
              .where("next IS NOT NULL").select("ip", "from_page", F.col("next.page").alias("to_page")))
    minutes = placed.groupBy("ip", "minute").agg(F.min("request").alias("first"),
                                                 F.max("request").alias("last"))
    by_time = Window.partitionBy("ip").orderBy("minute")

    def near(earlier: Column, later: Column) -> Column:
        return later["instant"] - earlier["instant"] <= _minutes(gap_minutes)

    before, after = F.lag("last").over(by_time), F.lead("first").over(by_time)
    edges = minutes.select(
        "ip", F.struct(F.when(near(before, F.col("first")), before["page"]).alias("from_page"),
                       F.col("first.page").alias("to_page")).alias("entry"),
        F.when(~F.coalesce(near(F.col("last"), after), F.lit(False)), F.struct(
            F.col("last.page").alias("from_page"), F.lit(None).cast("string").alias("to_page")))
        .alias("exit"))
    between = (edges.select("ip", F.explode(F.array("entry", "exit")).alias("pair"))
               .where("pair IS NOT NULL").select("ip", "pair.*"))
    return (within.unionByName(between).groupBy("from_page", "to_page", "ip")
            .agg(F.count("*").alias("times")).groupBy("from_page", "to_page")
            .agg(F.sum("times").alias("times"), F.count("*").alias("visitors")))
