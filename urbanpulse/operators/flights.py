"""Flight file loading: shape validation, typing, delay adjustment and ordering.

Input is one row per line of ';'-separated flight files (file_name, line_no,
value). Every data line ends up either typed or rejected with a reason, so
the two outputs always add up to the input. Nothing is parsed twice: the
split fields are computed once and reused by every typed column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.clock import MINUTES_PER_DAY, minute_from_hhmm, minute_to_hhmm
from urbanpulse.functions.numbers import parse_number
from urbanpulse.operators.routing import route
from urbanpulse.sources.stages import stored

FIELD_SEPARATOR = ";"

# Positional fields of a flight line, in file order.
FLIGHT_FIELDS = [
    "FL_DATE", "ORIGIN_AIRPORT_ID", "ORIGIN", "ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR",
    "DEST_AIRPORT_ID", "DEST", "DEST_CITY_NAME", "DEST_STATE_ABR",
    "DEP_TIME", "DEP_DELAY", "ARR_TIME", "ARR_DELAY",
]

# Origins of the standard split report.
DEFAULT_ORIGINS = ["ABE", "ACK", "ACT"]

# Earliest year a flight date may carry.
MIN_FLIGHT_YEAR = 1987


def data_lines(lines: DataFrame, has_header: bool = True) -> DataFrame:
    """Drops line 1 of every file when the files carry a header."""
    return lines.where(F.col("line_no") != 1) if has_header else lines


def _fields(value: Column, sep: str) -> Column:
    """Fields of a line once trailing empty fields are removed."""
    q = sep.replace("\\", "\\\\")
    stripped = F.regexp_replace(value, f"(?:\\Q{q}\\E)+\\z", "")
    return F.split(stripped, f"\\Q{q}\\E", -1)


def with_shape(lines: DataFrame, n_fields: int = len(FLIGHT_FIELDS),
               sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Adds ``__fields`` and ``is_valid``: non-empty with exactly ``n_fields`` fields."""
    fields = _fields(F.col("value"), sep)
    staged = lines.withColumn("__fields", fields)
    return staged.withColumn(
        "is_valid",
        F.coalesce((F.col("value") != "") & (F.size("__fields") == n_fields), F.lit(False)))


def split_valid_lines(lines: DataFrame, n_fields: int = len(FLIGHT_FIELDS),
                      sep: str = FIELD_SEPARATOR, has_header: bool = True) -> DataFrame:
    """Every data line with ``is_valid`` by its shape; content is not looked at."""
    return with_shape(data_lines(lines, has_header), n_fields, sep).select(
        "file_name", "line_no", "value", "is_valid")


def _field(i: int) -> Column:
    """1-based positional field of the split line."""
    return F.get(F.col("__fields"), i - 1)


def clock_fields(lines: DataFrame, has_header: bool = True) -> DataFrame:
    """Departure and arrival clock fields of valid-shape lines as minute of day and HH:MM."""
    shaped = with_shape(data_lines(lines, has_header))
    dep = minute_from_hhmm(_field(10))
    arr = minute_from_hhmm(_field(12))
    return route(shaped, F.col("is_valid"), [
        "file_name", "line_no",
        dep.alias("dep_minute"), minute_to_hhmm(dep).alias("dep_hhmm"),
        arr.alias("arr_minute"), minute_to_hhmm(arr).alias("arr_hhmm")])


def _airport(id_field: int) -> Column:
    return F.struct(
        F.trim(_field(id_field)).try_cast("long").alias("airport_id"),
        _field(id_field + 1).alias("code"),
        _field(id_field + 2).alias("city"),
        _field(id_field + 3).alias("state"),
    )


def _typed_lines(lines: DataFrame, has_header: bool, sep: str) -> DataFrame:
    """Data lines with typed fields, ``is_valid`` (by shape), ``typed`` (all types fit) and the
    number of fields."""
    shaped = with_shape(data_lines(lines, has_header), len(FLIGHT_FIELDS), sep)
    typed = shaped.select(
        "file_name", "line_no", "value", "is_valid", F.size("__fields").alias("n_fields"),
        _field(1).alias("fl_date_raw"),
        _airport(2).alias("origin"),
        _airport(6).alias("dest"),
        minute_from_hhmm(_field(10)).alias("dep_minute"),
        parse_number(_field(11)).alias("dep_delay"),
        minute_from_hhmm(_field(12)).alias("arr_minute"),
        parse_number(_field(13)).alias("arr_delay"),
    )
    return typed.withColumn("typed", (
        F.col("origin.airport_id").isNotNull() & F.col("dest.airport_id").isNotNull()
        & F.col("dep_minute").isNotNull() & F.col("arr_minute").isNotNull()
        & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()))


def load_flights(lines: DataFrame, has_header: bool = True,
                 sep: str = FIELD_SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """Typed flights and rejected lines (reason ``shape`` or ``type``).

    A valid-shape line is typed when its airport ids are integers, its clock
    times are real hhmm times and its delays are numbers; otherwise it is a
    type reject (repeated header lines inside a file land there too).
    """
    staged = _typed_lines(lines, has_header, sep).withColumn(
        "__reason", F.when(~F.col("is_valid"), F.lit("shape"))
        .when(~F.col("typed"), F.lit("type")))
    ok = F.col("__reason").isNull()
    flights = route(staged, ok, ["file_name", "line_no", "fl_date_raw", "origin", "dest",
                                 "dep_minute", "dep_delay", "arr_minute", "arr_delay"])
    rejects = route(staged, ~ok, ["file_name", "line_no", "value",
                                  F.col("__reason").alias("reason")])
    return flights, rejects


def flight_date(raw: Column) -> Column:
    """First space-separated token read as month/day/year (year >= 1987); NULL otherwise."""
    token = F.substring_index(raw, " ", 1)
    shape = r"^([0-9]+)/([0-9]+)/([0-9]+)\z"
    month = F.regexp_extract(token, shape, 1).try_cast("int")
    day = F.regexp_extract(token, shape, 2).try_cast("int")
    year = F.regexp_extract(token, shape, 3).try_cast("int")
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = token.rlike(shape) & (year >= MIN_FLIGHT_YEAR) & (year <= 9999)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def normalize_flight_dates(flights: DataFrame) -> DataFrame:
    """Adds ``fl_date`` and its 'dd/MM/yyyy' text; impossible dates are NULL, the flight stays."""
    d = flight_date(F.col("fl_date_raw"))
    return flights.select("file_name", "line_no", "fl_date_raw", d.alias("fl_date"),
                          F.date_format(d, "dd/MM/yyyy").alias("fl_date_text"))


def adjusted_minute(minute: Column, delay: Column) -> Column:
    """Reported time minus the delay rounded half up; below 00:00 floors at 0, past
    midnight wraps. NULL in gives NULL out."""
    shifted = minute.cast("double") - F.floor(delay + F.lit(0.5)).cast("double")
    value = F.when(shifted < 0, F.lit(0.0)).otherwise(shifted % MINUTES_PER_DAY)
    return F.when(minute.isNotNull() & delay.isNotNull(), value.cast("int"))


def adjust_flight_times(flights: DataFrame) -> DataFrame:
    """Delay-adjusted departure and arrival minute of day and 'HH:MM'."""
    dep = adjusted_minute(F.col("dep_minute"), F.col("dep_delay"))
    arr = adjusted_minute(F.col("arr_minute"), F.col("arr_delay"))
    return flights.select(
        "file_name", "line_no",
        F.col("dep_minute").alias("reported_dep_minute"),
        F.col("arr_minute").alias("reported_arr_minute"),
        dep.alias("adjusted_dep_minute"), arr.alias("adjusted_arr_minute"),
        minute_to_hhmm(dep).alias("adjusted_dep_hhmm"),
        minute_to_hhmm(arr).alias("adjusted_arr_hhmm"))


def classify_flights(flights: DataFrame, origins=tuple(DEFAULT_ORIGINS)) -> DataFrame:
    """Flights of the listed origins; delayed when either delay is non-zero."""
    return flights.where(F.col("origin.code").isin(list(origins))).select(
        "file_name", "line_no", F.col("origin.code").alias("origin_code"),
        "dep_delay", "arr_delay",
        ((F.col("dep_delay") != 0) | (F.col("arr_delay") != 0)).alias("delayed"))


def split_report(flights: DataFrame, origins=tuple(DEFAULT_ORIGINS)) -> DataFrame:
    """Flights of the listed origins with delay class, adjusted times, date and
    ``position`` within (origin_code, delayed) by adjusted arrival time of day,
    then file_name and line_no. The date plays no part in the order."""
    picked = flights.where(F.col("origin.code").isin(list(origins)))
    rows = picked.select(
        F.col("origin.code").alias("origin_code"),
        ((F.col("dep_delay") != 0) | (F.col("arr_delay") != 0)).alias("delayed"),
        "file_name", "line_no",
        flight_date(F.col("fl_date_raw")).alias("fl_date"),
        adjusted_minute(F.col("dep_minute"), F.col("dep_delay")).alias("adjusted_dep_minute"),
        adjusted_minute(F.col("arr_minute"), F.col("arr_delay")).alias("adjusted_arr_minute"),
    )
    # A class has at most one count per minute of day, so the table of the flights
    # before each minute stays small however many flights there are; only the
    # flights of one minute are numbered together.
    minute = ["origin_code", "delayed", "adjusted_arr_minute"]
    earlier = (Window.partitionBy("origin_code", "delayed").orderBy("adjusted_arr_minute")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = rows.groupBy(*minute).agg(F.count(F.lit(1)).alias("n")).select(
        *minute, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*minute).orderBy("file_name", "line_no")
    numbered = rows.withColumn("within", F.row_number().over(within)).join(before, minute)
    return numbered.select(*rows.columns, (F.col("before") + F.col("within")).cast("int")
                           .alias("position"))


def order_flights(flights: DataFrame, origins=tuple(DEFAULT_ORIGINS)) -> DataFrame:
    """Position of each flight within its (origin, delayed) class by adjusted arrival."""
    return split_report(flights, origins).select(
        "origin_code", "delayed", "position", "file_name", "line_no", "adjusted_arr_minute")


def write_split_report(report: DataFrame, out_dir: str) -> None:
    """One folder per (origin_code, delayed) holding only its rows, sorted by position.

    Ranges of (origin, delayed, position) are spread over tasks, so the files of a
    folder in name order are the sorted group, and only groups with flights get a folder.
    """
    (report.repartitionByRange("origin_code", "delayed", "position")
     .sortWithinPartitions("origin_code", "delayed", "position")
     .write.mode("errorifexists").partitionBy("origin_code", "delayed").parquet(out_dir))


def route_punctuality(lines: DataFrame, late_minutes: int = 15, has_header: bool = True,
                      sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Per route: flights flown, those at least ``late_minutes`` late at either end, cancelled ones,
    the late share and the mean arrival delay.

    A cancelled flight's line ends after its destination, without times and delays. Both kinds of
    lines are told apart in one pass. Lines equal in file and number count once.
    """
    flown = F.col("is_valid") & F.col("typed")
    cancelled = F.col("n_fields") == len(FLIGHT_FIELDS) - 4
    late = (F.col("dep_delay") >= late_minutes) | (F.col("arr_delay") >= late_minutes)
    found = route(_typed_lines(lines, has_header, sep), flown | cancelled, [
        "file_name", "line_no", F.col("origin.code").alias("origin_code"),
        F.col("dest.code").alias("dest_code"), flown.alias("flown"),
        (flown & late).alias("late"), F.when(flown, F.col("arr_delay")).alias("arr_delay")])
    counted = found.dropDuplicates(["file_name", "line_no"]).groupBy("origin_code", "dest_code").agg(
        F.count_if("flown").alias("flights"), F.count_if("late").alias("late"),
        F.count_if(~F.col("flown")).alias("cancelled"), F.avg("arr_delay").alias("avg_arr_delay"))
    return counted.select(
        "origin_code", "dest_code", "flights", "late", "cancelled",
        F.try_divide("late", "flights").alias("late_share"), "avg_arr_delay")


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 240) -> DataFrame:
    """Per airport: planned changes between two flights, how many are missed by delays, their share.

    A change leaves ``shortest`` to ``longest`` minutes after the planned arrival and does not lead
    back to where the first flight came from. It is missed if the second flight really leaves before
    the first one really lands. Flights without a date are left out; those equal in file and number
    count once.

    Changes are counted, not listed: flights alike in planned and real time are one row with a
    number, and the changes that lead back are counted apart and subtracted. The times of flights
    are stored first, since the counts read them four times.
    """
    dep = adjusted_minute(F.col("dep_minute"), F.col("dep_delay"))
    arr = adjusted_minute(F.col("arr_minute"), F.col("arr_delay"))
    midnight = F.unix_date(flight_date(F.col("fl_date_raw"))) * MINUTES_PER_DAY
    planned = stored(flights.dropDuplicates(["file_name", "line_no"]).select(
        F.col("origin.airport_id").alias("origin"), F.col("dest.airport_id").alias("dest"),
        (midnight + dep).alias("leaves"), F.floor(F.col("dep_delay") + 0.5).alias("dep_late"),
        (midnight + arr + F.when(arr < dep, MINUTES_PER_DAY).otherwise(0)).alias("lands"),
        F.floor(F.col("arr_delay") + 0.5).alias("arr_late")).where("leaves IS NOT NULL"), "planned")
    span = longest - shortest + 1

    def changes(keys: list[str], sign: int) -> DataFrame:
        """Pairs by slices of time as long as the span, so that a flight has partners in two."""
        landed = planned.select(F.col("dest").alias("airport_id"), F.col("origin").alias("other"),
                                "lands", "arr_late").groupBy(*keys, "lands", "arr_late").agg(
            F.count("*").alias("landed"))
        left = planned.select(F.col("origin").alias("airport_id"), F.col("dest").alias("other"),
                              "leaves", "dep_late").groupBy(*keys, "leaves", "dep_late").agg(
            F.count("*").alias("left"))
        slices = F.array_distinct(F.array(*(F.floor((F.col("lands") + x) / span)
                                            for x in (shortest, longest))))
        gap = F.col("leaves") - F.col("lands")
        pairs = (landed.withColumn("slice", F.explode(slices))
                 .join(left.withColumn("slice", F.floor(F.col("leaves") / span)), [*keys, "slice"])
                 .where(gap.between(shortest, longest)))
        late = gap.cast("double") + F.col("dep_late") - F.col("arr_late") < 0
        number = F.col("landed") * F.col("left") * sign
        return pairs.groupBy("airport_id").agg(
            F.sum(number).alias("connections"),
            F.sum(F.when(late, number).otherwise(0)).alias("missed"))

    counted = changes(["airport_id"], 1).unionByName(changes(["airport_id", "other"], -1))
    return (counted.groupBy("airport_id").agg(F.sum("connections").alias("connections"),
                                              F.sum("missed").alias("missed"))
            .where("connections > 0")
            .withColumn("missed_share", F.col("missed") / F.col("connections")))
