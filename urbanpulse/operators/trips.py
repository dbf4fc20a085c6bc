"""Bike-share trip cleaning and summaries.

Trips arrive as monthly archives with float-typed ids (``7337.0``), NaN
minutes and rows that carry nothing but a date. ``clean_trips`` fixes that
once; every summary below works on its output and runs as a partial
(map-side) aggregation followed by one shuffle on a small key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.clock import minute_number
from urbanpulse.operators.ordering import positions_within_groups
from urbanpulse.operators.profile import non_null_profile

# Columns of a cleaned trip row, in output order.
CLEAN_COLUMNS = [
    "fecha", "idBike", "fleet", "trip_minutes", "geolocation_unlock", "address_unlock",
    "unlock_date", "locktype", "unlocktype", "geolocation_lock", "address_lock", "lock_date",
    "station_unlock", "unlock_station_name", "station_lock", "lock_station_name", "source_member",
]

# Float-typed identifiers that are published as integer text.
ID_COLUMNS = ["idBike", "fleet", "station_unlock", "station_lock"]

# Weekday labels from Monday to Sunday.
WEEKDAY_LABELS = ["L", "M", "X", "J", "V", "S", "D"]

# Columns that never count as trip data when deciding whether a row is empty.
NON_DATA_COLUMNS = {"fecha", "source_member"}


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def id_to_text(c: Column) -> Column:
    """``7337.0`` -> ``'7337'``; NULL and NaN -> NULL."""
    return _nan_to_null(c.cast("double")).try_cast("long").cast("string")


def drop_empty_rows(trips: DataFrame) -> DataFrame:
    """Drop rows whose data columns are all NULL or NaN (the date does not count)."""
    data_cols = [c for c in trips.columns if c not in NON_DATA_COLUMNS]
    return trips.dropna(how="all", subset=data_cols)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips: empty rows dropped, NaN minutes NULL, ids as integer text.

    Repeated rows are kept; the dock columns are dropped; text stays exact.
    """
    kept = drop_empty_rows(trips)
    exprs = []
    for name in CLEAN_COLUMNS:
        if name in ID_COLUMNS:
            exprs.append(id_to_text(F.col(name)).alias(name))
        elif name == "trip_minutes":
            exprs.append(_nan_to_null(F.col(name).cast("double")).alias(name))
        else:
            exprs.append(F.col(name))
    return kept.select(*exprs)


def trips_of_fleet(trips: DataFrame, fleet: str = "1") -> DataFrame:
    """Cleaned trips of one fleet (``'1'`` is the docked fleet)."""
    return trips.where(F.col("fleet") == F.lit(str(fleet)))


def undocked_trips(trips: DataFrame) -> DataFrame:
    """Trips that ended docked at a station but did not start docked (NULL unlock included)."""
    return trips.where(
        (F.col("locktype") == "STATION") & ~F.col("unlocktype").eqNullSafe("STATION")
    )


def undocked_trips_profile(trips: DataFrame) -> DataFrame:
    """Non-null count per column among the undocked trips."""
    return non_null_profile(undocked_trips(trips), trips.columns)


def profile_trip_columns(trips: DataFrame,
                         distinct_columns=("fleet", "locktype", "unlocktype")) -> DataFrame:
    """Non-null count per column, and distinct counts of the low-cardinality columns.

    One scan: rows are grouped by the distinct-count columns with non-null
    counts of every other column summed per group (a partial aggregation, so
    only a handful of rows are shuffled); the final table is derived from
    those groups.
    """
    distinct_columns = list(distinct_columns)
    others = [c for c in trips.columns if c not in distinct_columns]
    groups = trips.groupBy(*distinct_columns).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__nn_{c}") for c in others],
    )
    aggs = []
    for c in trips.columns:
        if c in distinct_columns:
            aggs.append(F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("__rows"))),
                                   F.lit(0)).cast("long").alias(f"nn__{c}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"nd__{c}"))
        else:
            aggs.append(F.coalesce(F.sum(f"__nn_{c}"), F.lit(0)).cast("long").alias(f"nn__{c}"))
    wide = groups.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nn__{c}").alias("non_null"),
            (F.col(f"nd__{c}") if c in distinct_columns else F.lit(None).cast("long")).alias(
                "distinct_values"),
        )
        for c in trips.columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def _dated(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("fecha").isNotNull())


def _hours(minutes: Column) -> Column:
    return F.coalesce(F.sum(minutes), F.lit(0.0)) / F.lit(60.0)


def hours_per_day(trips: DataFrame) -> DataFrame:
    """Hours ridden per trip date; NULL minutes ignored, 0 when all are NULL."""
    return _dated(trips).groupBy("fecha").agg(_hours(F.col("trip_minutes")).alias("hours"))


def hours_per_weekday(trips: DataFrame) -> DataFrame:
    """Hours ridden per weekday, labelled L M X J V S D from Monday (day_order 1..7)."""
    day_order = (F.weekday("fecha") + 1).cast("int")
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    per_day = (_dated(trips).groupBy(day_order.alias("day_order"))
               .agg(_hours(F.col("trip_minutes")).alias("hours")))
    return per_day.select(
        F.element_at(labels, F.col("day_order")).alias("weekday"), "day_order", "hours")


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Number of trips per trip date."""
    return _dated(trips).groupBy("fecha").agg(F.count(F.lit(1)).alias("trips"))


def trips_per_day_station(trips: DataFrame, station_col: str = "station_unlock") -> DataFrame:
    """Number of trips per trip date and unlock station; a NULL station is its own group."""
    return (_dated(trips).groupBy("fecha", station_col)
            .agg(F.count(F.lit(1)).alias("trips")))


def address_counts(trips: DataFrame, address_col: str = "address_unlock") -> DataFrame:
    """Trips per non-NULL address (exact text)."""
    return (trips.where(F.col(address_col).isNotNull())
            .groupBy(address_col).agg(F.count(F.lit(1)).alias("trips")))


def busiest_station_trips(trips: DataFrame, address_col: str = "address_unlock") -> DataFrame:
    """Largest number of trips from one address; NULL when no row has an address."""
    return address_counts(trips, address_col).agg(
        F.max("trips").cast("long").alias("busiest_trips"))


def top_stations(trips: DataFrame, n: int | None = 10,
                 address_col: str = "address_unlock") -> DataFrame:
    """The ``n`` busiest addresses ranked 1..n (all of them when ``n`` is None or 0).

    Ties are broken by address in code-point order. With a limit, Spark plans
    a top-k (``TakeOrderedAndProject``) so only ``n`` rows per partition move.
    """
    counts = address_counts(trips, address_col)
    order = [F.col("trips").desc(), F.col(address_col).asc()]
    if n:
        # At most n rows reach the ranking window.
        top = counts.orderBy(*order).limit(int(n))
        return top.select(address_col, "trips",
                          F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    # Every address ranked: positions come from range partitions, not one task.
    return positions_within_groups(counts, [], order, name="rank").select(
        address_col, "trips", "rank")


def modal_stations(trips: DataFrame, address_col: str = "address_unlock") -> DataFrame:
    """Every address tied for the most trips, with that count."""
    counts = address_counts(trips, address_col)
    top = counts.agg(F.max("trips").alias("__max"))
    return (counts.join(F.broadcast(top), F.col("trips") == F.col("__max"))
            .select(address_col, "trips"))


def usage_summary(trips: DataFrame, keys: list[str],
                  address_col: str = "address_unlock") -> DataFrame:
    """Per group of ``keys``: trips, hours, all most-used addresses and their trips summed.

    Trips are first reduced to one row per (group, address) by a partial
    aggregation; the group's maximum is a window over that small table, and a
    second aggregation on the same key reuses its partitioning.
    """
    per_address = (
        trips.groupBy(*keys, F.col(address_col).alias("__addr"))
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("trip_minutes").alias("__minutes"))
    )
    with_max = per_address.withColumn("__max", F.max(
        F.when(F.col("__addr").isNotNull(), F.col("__n"))).over(Window.partitionBy(*keys)))
    is_top = F.col("__addr").isNotNull() & (F.col("__n") == F.col("__max"))
    return with_max.groupBy(*keys).agg(
        F.sum("__n").cast("long").alias("total_uses"),
        (F.coalesce(F.sum("__minutes"), F.lit(0.0)) / F.lit(60.0)).alias("total_hours"),
        F.sort_array(F.collect_list(F.when(is_top, F.col("__addr")))).alias(
            "most_popular_stations"),
        F.coalesce(F.sum(F.when(is_top, F.col("__n"))), F.lit(0)).cast("long").alias(
            "uses_from_most_popular"),
    )


def monthly_summary(trips: DataFrame, address_col: str = "address_unlock") -> DataFrame:
    """``usage_summary`` per calendar month of the trip date."""
    months = _dated(trips).withColumns({"year": F.year("fecha"), "month": F.month("fecha")})
    return usage_summary(months, ["year", "month"], address_col)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips without repeats: equal bike, times and stations are one trip."""
    return trips.dropDuplicates(["idBike", "unlock_date", "lock_date", "station_unlock",
                                 "station_lock"])


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Per station, how often a bike was carried_away from it and brought_in to it: its next trip
    began at another station than its last one had ended at.

    Trips are put in order per bike, and no bike makes more than some trips a day.
    """
    known = distinct_trips(trips.where("idBike IS NOT NULL AND unlock_date IS NOT NULL"))
    begins = F.col("station_unlock").cast("long")
    by_time = Window.partitionBy("idBike").orderBy(
        "unlock_date", "lock_date", begins, F.col("station_lock").cast("long"))
    moves = known.select(F.col("station_lock").alias("left"),
                         F.lead("station_unlock").over(by_time).alias("found")).where("left <> found")
    ends = moves.select(F.inline(F.array(
        F.struct(F.col("left").alias("station"), F.lit(1).alias("away"), F.lit(0).alias("brought")),
        F.struct(F.col("found").alias("station"), F.lit(0).alias("away"), F.lit(1).alias("brought")))))
    return ends.groupBy("station").agg(F.sum("away").alias("carried_away"),
                                       F.sum("brought").alias("brought_in"))


def station_bikes_needed(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and how many bikes must stand there at midnight so
    that every trip finds one, which is the most that departures ever exceed arrivals by.

    An end of a trip counts on the day of its own time, also if the other end is unknown. All ends
    of one moment count together. Moments are put in order within each minute first, then the
    minutes within the day, so no task orders more than a minute's moments or a day's minutes.
    """
    ends = distinct_trips(trips).select(F.inline(F.array(
        F.struct(F.col("station_unlock").alias("station"), F.col("unlock_date").alias("moment"),
                 F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("station_lock").alias("station"), F.col("lock_date").alias("moment"),
                 F.lit(0).alias("departures"), F.lit(1).alias("arrivals")))))
    totals = [F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")]
    moments = (ends.where("station IS NOT NULL AND moment IS NOT NULL")
               .groupBy("station", F.to_date("moment").alias("day"),
                        minute_number(F.col("moment")).alias("minute"), "moment").agg(*totals))

    def balance(by: list[str], order: str) -> Column:
        return F.sum(F.col("departures") - F.col("arrivals")).over(
            Window.partitionBy(*by).orderBy(order))

    minutes = (moments.withColumn("peak", balance(["station", "day", "minute"], "moment"))
               .groupBy("station", "day", "minute").agg(*totals, F.max("peak").alias("peak")))
    before = balance(["station", "day"], "minute") - F.col("departures") + F.col("arrivals")
    return (minutes.withColumn("peak", before + F.col("peak")).groupBy("station", "day")
            .agg(*totals, F.greatest(F.max("peak"), F.lit(0)).alias("bikes_needed")))
