"""Bike-share trip jobs over a folder of tables (``bike_trips``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from urbanpulse.operators import trips as T
from urbanpulse.operators.portal import archive_name
from urbanpulse.sources.archives import read_zipped_csv
from urbanpulse.sources.files import read_csv_by_name
from urbanpulse.sources.fs import list_files
from urbanpulse.sources.tables import read_table

# Columns of a raw trip archive member and how each is typed on load.
RAW_TRIP_TYPES = {
    "fecha": "date", "idBike": "double", "fleet": "double", "trip_minutes": "double",
    "geolocation_unlock": "string", "address_unlock": "string", "unlock_date": "timestamp_ntz",
    "locktype": "string", "unlocktype": "string", "geolocation_lock": "string",
    "address_lock": "string", "lock_date": "timestamp_ntz", "station_unlock": "double",
    "dock_unlock": "double", "unlock_station_name": "string", "station_lock": "double",
    "dock_lock": "double", "lock_station_name": "string",
}

# Figures of a month's report: type, and value when the month's archive holds no trips.
REPORT_COLUMNS = {"total_uses": ("long", 0), "total_hours": ("double", 0.0),
                  "most_popular_stations": ("array<string>", []),
                  "uses_from_most_popular": ("long", 0)}


def cleaned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned trips table built from ``bike_trips``."""
    return T.clean_trips(read_table(spark, tables_dir, "bike_trips"))


def trips_of_docked_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trips_of_fleet(cleaned_trips(spark, tables_dir), "1")


def undocked_trips_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.undocked_trips_profile(cleaned_trips(spark, tables_dir))


def profile_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.profile_trip_columns(cleaned_trips(spark, tables_dir))


def hours_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.hours_per_day(cleaned_trips(spark, tables_dir))


def hours_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.hours_per_weekday(cleaned_trips(spark, tables_dir))


def trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trips_per_day(cleaned_trips(spark, tables_dir))


def trips_per_day_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trips_per_day_station(cleaned_trips(spark, tables_dir))


def monthly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.monthly_summary(cleaned_trips(spark, tables_dir))


def busiest_station_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.busiest_station_trips(cleaned_trips(spark, tables_dir))


def top_unlock_stations(spark: SparkSession, tables_dir: str, n: int | None = 10) -> DataFrame:
    return T.top_stations(cleaned_trips(spark, tables_dir), n)


def modal_unlock_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.modal_stations(cleaned_trips(spark, tables_dir))


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.bike_relocations(cleaned_trips(spark, tables_dir))


def station_bikes_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.station_bikes_needed(cleaned_trips(spark, tables_dir))


def typed_trips(raw: DataFrame) -> DataFrame:
    """Trips read as text, typed; values that do not parse and empty fields become NULL."""
    typed = []
    for c, t in RAW_TRIP_TYPES.items():
        if t == "string":
            typed.append(F.when(F.col(c) != "", F.col(c)).alias(c))
        else:
            typed.append(F.when(F.trim(F.col(c)) != "", F.trim(F.col(c))).try_cast(t).alias(c))
    return raw.select(*typed, "source_member")


def typed_archive_trips(spark: SparkSession, archive_glob: str) -> DataFrame:
    """Raw trips of every CSV member of the landed monthly ZIP archives, typed.

    Columns are picked by header name, so members may order them freely.
    """
    return typed_trips(read_zipped_csv(spark, archive_glob, list(RAW_TRIP_TYPES), sep=";"))


def load_trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips of all unpacked monthly CSV files of a folder, whose headers may order the
    columns differently."""
    return T.clean_trips(typed_trips(read_csv_by_name(spark, folder, list(RAW_TRIP_TYPES), ";")))


def load_trip_archives(spark: SparkSession, archive_glob: str,
                       out_path: str | None = None) -> DataFrame:
    """Cleaned trips of all landed archives; written to ``out_path`` when given and
    returned as read back from there."""
    cleaned = T.clean_trips(typed_archive_trips(spark, archive_glob))
    if out_path is None:
        return cleaned
    cleaned.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def month_reports(spark: SparkSession, chosen: DataFrame, archive_dir: str) -> DataFrame:
    """Trips, hours and most-used unlock addresses of each requested month's archive.

    ``chosen`` has one row per request: year, month and link (NULL where the portal has none). Only
    the landed archives that the links name are opened. Late trips count for the archive that holds
    them. Without an archive the figures are NULL; an archive without trips has zeros.
    """
    # Requests are a caller's list of months, so their names and files are few.
    requests = chosen.withColumn("source_member", archive_name(F.col("link")))
    wanted = {r.source_member for r in requests.select("source_member").distinct().collect()}
    landed = [x for x in list_files(spark, archive_dir, ".zip") if _stem(x) in wanted]
    if not landed:
        return chosen.select("year", "month", "link", *(F.lit(None).cast(t).alias(c)
                                                        for c, (t, _) in REPORT_COLUMNS.items()))
    # Taken for every single trip, so without a pattern search along the path.
    archive = F.substring_index(F.substring_index("archive_path", "/", -1), ".zip", 1)
    raw = read_zipped_csv(spark, landed, list(RAW_TRIP_TYPES), sep=";")
    trips = T.clean_trips(typed_trips(raw.withColumn("source_member", archive)))
    opened = spark.createDataFrame([(_stem(x),) for x in landed], "source_member string")
    found = opened.join(T.usage_summary(trips, ["source_member"]), "source_member", "left").select(
        "source_member", *(F.coalesce(c, F.lit(x).cast(t)).alias(c)
                           for c, (t, x) in REPORT_COLUMNS.items()))
    return requests.join(found, "source_member", "left").select("year", "month", "link",
                                                                *REPORT_COLUMNS)


def _stem(path: str) -> str:
    return path.rsplit("/", 1)[-1].removesuffix(".zip")
