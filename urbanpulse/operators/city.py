"""City marts: premises with their terraces, licences and activities, lodging
listings, proximity between them, and per-area rollups.

Children are aggregated per premises *before* they are joined, so a premises
with many licences and activities never multiplies rows; all three joins
share the key ``id_local`` and reuse one partitioning. Arrays collected into
rows are sorted so results do not depend on input order.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.geo import DEFAULT_EARTH_RADIUS_M, utm_to_lonlat
from urbanpulse.functions.numbers import parse_number
from urbanpulse.operators.spatial import radius_join
from urbanpulse.operators.tables import update_where

# The six fields that describe one economic activity.
ACTIVITY_FIELDS = ["id_seccion", "desc_seccion", "id_division", "desc_division",
                   "id_epigrafe", "desc_epigrafe"]

# The ten fields of a licence record nested under its premises.
LICENCE_FIELDS = ["ref_licencia", "id_tipo_licencia", "desc_tipo_licencia",
                  "id_tipo_situacion_licencia", "desc_tipo_situacion_licencia", "Fecha_Dec_Lic",
                  "rotulo", "fx_carga", "fx_datos_ini", "fx_datos_fin"]

# The 34 fields of a terrace record nested under its premises.
TERRACE_FIELDS = [
    "Superficie_ES", "Superficie_RA", "mesas_es", "mesas_ra", "mesas_aux_es", "mesas_aux_ra",
    "sillas_es", "sillas_ra", "id_periodo_terraza", "desc_periodo_terraza",
    "id_situacion_terraza", "desc_situacion_terraza", "Fecha_confir_ult_decreto_resol",
    "id_ndp_terraza", "id_clase_ndp_terraza", "id_vial", "desc_clase", "desc_nombre",
    "nom_terraza", "num_terraza", "cal_terraza", "desc_ubicacion_terraza",
    "hora_ini_LJ_es", "hora_fin_LJ_es", "hora_ini_LJ_ra", "hora_fin_LJ_ra",
    "hora_ini_VS_es", "hora_fin_VS_es", "hora_ini_VS_ra", "hora_fin_VS_ra",
    "cal_edificio", "fx_carga", "fx_datos_ini", "fx_datos_fin",
]

# Licence status codes.
PENDING = "01"
GRANTED = "02"

# Defaults of the city job.
RETAIL_SECTION = "G"
NEARBY_RADIUS_M = 100.0
RECENT_DAYS = 730
REVIEW_PERCENTILE = 0.8


def area_name(c: Column) -> Column:
    """Area names compared across sources: trimmed and upper-cased (accents kept)."""
    return F.upper(F.trim(c))


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# --- premises assembly -------------------------------------------------------------

def activities_by_premises(activities: DataFrame) -> DataFrame:
    """Per id_local, its activity records (six fields), sorted, duplicates kept."""
    return activities.groupBy("id_local").agg(
        F.sort_array(F.collect_list(F.struct(*ACTIVITY_FIELDS))).alias("actividades"))


def licences_by_premises(licences: DataFrame) -> DataFrame:
    """Per id_local, its licence records (ten fields), sorted, duplicates kept."""
    return licences.groupBy("id_local").agg(
        F.sort_array(F.collect_list(F.struct(*LICENCE_FIELDS))).alias("licencias"))


def terraces_by_premises(terraces: DataFrame) -> DataFrame:
    """Per id_local, its terrace records (34 fields), sorted."""
    return terraces.groupBy("id_local").agg(
        F.sort_array(F.collect_list(F.struct(*TERRACE_FIELDS))).alias("terraza_info"))


def embed_terraces(premises: DataFrame, terraces: DataFrame) -> DataFrame:
    """Premises with ``terraza_info``: their terraces, ``[]`` when none."""
    nested = terraces_by_premises(terraces)
    empty = F.array().cast(nested.schema["terraza_info"].dataType)
    return premises.join(nested, "id_local", "left").withColumn(
        "terraza_info", F.coalesce(F.col("terraza_info"), empty))


def premises_complete(premises: DataFrame, terraces: DataFrame, licences: DataFrame,
                      activities: DataFrame) -> DataFrame:
    """One row per premises with ``terraza_info`` ([] when none), ``licencias`` and
    ``actividades`` (NULL when none)."""
    return (embed_terraces(premises, terraces)
            .join(licences_by_premises(licences), "id_local", "left")
            .join(activities_by_premises(activities), "id_local", "left"))


def has_terrace(c: str = "terraza_info") -> Column:
    return F.coalesce(F.size(F.col(c)) > 0, F.lit(False))


def flag_terraces(premises: DataFrame, terraces: DataFrame) -> DataFrame:
    """Premises with ``has_terrace``; of the terraces only their premises' ids are read."""
    ids = terraces.select("id_local").distinct().withColumn("has_terrace", F.lit(True))
    return premises.join(ids, "id_local", "left").withColumn(
        "has_terrace", F.coalesce("has_terrace", F.lit(False)))


def update_opening_hours(premises: DataFrame, neighbourhood: int = 203,
                         opening: str = "03:00:00", closing: str = "07:00:00") -> DataFrame:
    """Sets opening and closing hours of premises with a terrace (``has_terrace``) in one
    neighbourhood."""
    cond = (F.col("id_barrio_local") == neighbourhood) & F.col("has_terrace")
    return update_where(premises, cond, {"hora_apertura1": opening, "hora_cierre2": closing})


# --- licences ------------------------------------------------------------------------

def licence_decision_date(c: Column) -> Column:
    """Decision date read as day/month/year (1-2 digit day and month, 4-digit year)."""
    shape = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    iso = F.format_string("%s-%02d-%02d", F.regexp_extract(c, shape, 3),
                          F.regexp_extract(c, shape, 2).cast("int"),
                          F.regexp_extract(c, shape, 1).cast("int"))
    return F.when(c.rlike(shape), F.try_to_date(iso, "yyyy-MM-dd"))


def recent_licence_cutoff(as_of: datetime.date | str, days: int = RECENT_DAYS) -> datetime.date:
    if isinstance(as_of, str):
        as_of = datetime.date.fromisoformat(as_of)
    return as_of - datetime.timedelta(days=days)


def flag_recent_licence(premises: DataFrame, licences: DataFrame,
                        as_of: datetime.date | str, days: int = RECENT_DAYS) -> DataFrame:
    """(id_local, recent): a granted licence decided on or after as_of - days."""
    cutoff = recent_licence_cutoff(as_of, days)
    recent_ids = (licences.where((F.col("id_tipo_situacion_licencia") == GRANTED)
                                 & (licence_decision_date(F.col("Fecha_Dec_Lic"))
                                    >= F.lit(cutoff)))
                  .select("id_local").distinct().withColumn("__recent", F.lit(True)))
    return premises.select("id_local").join(recent_ids, "id_local", "left").select(
        "id_local", F.coalesce("__recent", F.lit(False)).alias("recent"))


def licence_totals(licences: DataFrame) -> DataFrame:
    """Per licence type: count, description, pending premises (sorted) and rank."""
    totals = licences.groupBy("id_tipo_licencia").agg(
        F.count(F.lit(1)).alias("licences"),
        F.min("desc_tipo_licencia").alias("description"),
        F.sort_array(F.collect_list(
            F.when(F.col("id_tipo_situacion_licencia") == PENDING, F.col("id_local"))))
        .alias("pending_premises"))
    # One row per licence type: the ranking window is small.
    w = Window.orderBy(F.col("licences").desc(), F.col("id_tipo_licencia").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def pending_premises(licences: DataFrame) -> DataFrame:
    """Distinct premises holding a pending licence of any type."""
    return (licences.where(F.col("id_tipo_situacion_licencia") == PENDING)
            .select("id_local").distinct())


# --- activities ----------------------------------------------------------------------

def activity_mart(activities: DataFrame) -> DataFrame:
    """Per activity: row count, busiest (district, neighbourhood) cell, busiest
    district by total, and every cell with its premises.

    Three aggregation levels (cell, district, activity), each on a smaller
    table than the one before; ties go to the smaller ids.
    """
    cells = activities.groupBy(*ACTIVITY_FIELDS, "id_distrito_local", "id_barrio_local").agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list("id_local")).alias("premises"))
    districts = cells.groupBy(*ACTIVITY_FIELDS, "id_distrito_local").agg(
        F.sum("count").alias("__dsum"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("id_barrio_local").alias("n")))
        .alias("__best_cell"),
        F.collect_list(F.struct(
            F.col("id_distrito_local").cast("int").alias("district"),
            F.col("id_barrio_local").cast("int").alias("neighbourhood"),
            F.col("count").cast("long").alias("count"),
            F.col("premises").alias("premises"))).alias("__cells"))
    per = districts.groupBy(*ACTIVITY_FIELDS).agg(
        F.sum("__dsum").cast("long").alias("rows"),
        F.min(F.struct(F.col("__best_cell.neg").alias("neg"),
                       F.col("id_distrito_local").alias("d"),
                       F.col("__best_cell.n").alias("n"))).alias("__top_cell"),
        F.min(F.struct((-F.col("__dsum")).alias("neg"),
                       F.col("id_distrito_local").alias("d"))).alias("__top_district"),
        F.sort_array(F.flatten(F.collect_list("__cells"))).alias("cells"))
    return per.select(
        *ACTIVITY_FIELDS, "rows",
        F.col("__top_cell.d").cast("int").alias("top_cell_district"),
        F.col("__top_cell.n").cast("int").alias("top_cell_neighbourhood"),
        (-F.col("__top_cell.neg")).cast("long").alias("top_cell_count"),
        F.col("__top_district.d").cast("int").alias("top_district"),
        (-F.col("__top_district.neg")).cast("long").alias("top_district_count"),
        "cells")


def area_activity_summary(complete: DataFrame) -> DataFrame:
    """Per neighbourhood: the commonest activity combination among its premises
    (ties to the smaller array), its premises and terrace counts, and totals."""
    combos = complete.groupBy("id_distrito_local", "id_barrio_local", "actividades").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(has_terrace()).alias("__t"),
        F.min(F.trim("desc_distrito_local")).alias("__district"),
        F.min(F.trim("desc_barrio_local")).alias("__neighbourhood"))
    per = combos.groupBy("id_distrito_local", "id_barrio_local").agg(
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col("actividades").alias("combo"),
                       F.col("__t").alias("t"))).alias("__top"),
        F.min("__district").alias("district"),
        F.min("__neighbourhood").alias("neighbourhood"),
        F.sum("__n").cast("long").alias("total_premises"),
        F.sum("__t").cast("long").alias("total_terraces"))
    return per.select(
        "id_distrito_local", "id_barrio_local", "district", "neighbourhood",
        F.col("__top.combo").alias("top_combination"),
        (-F.col("__top.neg")).cast("long").alias("top_premises"),
        F.col("__top.t").cast("long").alias("top_terraces"),
        "total_premises", "total_terraces")


def geolocate(activities: DataFrame, zone: int = 30) -> DataFrame:
    """Adds longitude and latitude from UTM coordinates (NULL when either is 0)."""
    lon, lat = utm_to_lonlat(F.col("coordenada_x_local"), F.col("coordenada_y_local"), zone)
    return activities.withColumns({"longitude": lon, "latitude": lat})


# --- listings ------------------------------------------------------------------------

def price_value(c: Column) -> Column:
    """'$1,200.00' -> 1200.0; NULL when empty or not a number."""
    cleaned = F.regexp_replace(c, r"[$,]", "")
    return parse_number(cleaned)


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Adds a GeoJSON ``location``, upper-cased trimmed ``district`` and
    ``neighbourhood``, and a numeric ``price_value``."""
    loc = F.when(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("longitude").cast("double"),
                         F.col("latitude").cast("double")).alias("coordinates")))
    return listings.withColumns({
        "location": loc,
        "district": area_name(F.col("neighbourhood_group_cleansed")),
        "neighbourhood": area_name(F.col("neighbourhood_cleansed")),
        "price_value": price_value(F.col("price")),
    })


def nearby_premises(listings: DataFrame, located_activities: DataFrame,
                    radius_m: float = NEARBY_RADIUS_M, section: str | None = RETAIL_SECTION,
                    earth_radius_m: float = DEFAULT_EARTH_RADIUS_M) -> DataFrame:
    """(id, nearby): distinct premises of ``section`` within ``radius_m`` of each
    listing, ascending; ``[]`` when none or when the listing has no location."""
    acts = located_activities
    if section is not None:
        acts = acts.where(F.col("id_seccion") == section)
    points = acts.select("id_local", F.col("latitude").alias("a_lat"),
                         F.col("longitude").alias("a_lon"))
    homes = listings.select("id", "latitude", "longitude")
    pairs = radius_join(homes, points, radius_m, right_lat="a_lat", right_lon="a_lon",
                        earth_radius_m=earth_radius_m)
    found = pairs.groupBy("id").agg(F.sort_array(F.collect_set("id_local")).alias("nearby"))
    return listings.select("id").join(found, "id", "left").select(
        "id", F.coalesce("nearby", F.array().cast("array<bigint>")).alias("nearby"))


def listings_by_area(prepared: DataFrame) -> DataFrame:
    """Per (district, neighbourhood): listing count, ids ascending and district total."""
    per = prepared.groupBy("district", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sort_array(F.collect_list("id")).alias("listing_ids"))
    return per.withColumn(
        "district_listings", F.sum("listings").over(Window.partitionBy("district"))
    ).select("district", "neighbourhood", "listings", "district_listings", "listing_ids")


def listing_stats(prepared: DataFrame) -> DataFrame:
    """Per area: mean price, review count, rating and beds (0 when nothing to average)."""
    def mean(c):
        return F.coalesce(F.avg(_nan_to_null(F.col(c).cast("double"))), F.lit(0.0))
    return prepared.groupBy("district", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        mean("price_value").alias("avg_price"),
        mean("number_of_reviews").alias("avg_reviews"),
        mean("review_scores_rating").alias("avg_rating"),
        mean("beds").alias("avg_beds"))


def most_reviewed(prepared: DataFrame, p: float = REVIEW_PERCENTILE) -> DataFrame:
    """Listings at or above their area's exact ``p`` percentile of review counts
    (linear interpolation), with that ``threshold``."""
    # Spark's exact percentile keeps one count per distinct value, so memory is
    # bounded by distinct review counts, not by listings. Its interpolation is
    # done in binary floating point (10 + 0.2 * 90 gives 28.000000000000014);
    # rounding to 9 decimals restores the exact value for integer counts.
    thresholds = (prepared.where(F.col("number_of_reviews").isNotNull())
                  .groupBy("district", "neighbourhood")
                  .agg(F.round(F.percentile(F.col("number_of_reviews").cast("double"), p), 9)
                       .alias("threshold")))
    return prepared.join(thresholds, ["district", "neighbourhood"], "inner").where(
        F.col("number_of_reviews") >= F.col("threshold"))


def most_reviewed_listings(prepared: DataFrame, nearby: DataFrame,
                           p: float = REVIEW_PERCENTILE) -> DataFrame:
    """The ``most_reviewed`` listings with their nearby premises."""
    return most_reviewed(prepared, p).join(nearby, "id", "left").select(
        "id", "district", "neighbourhood", "number_of_reviews", "threshold",
        F.coalesce("nearby", F.array().cast("array<bigint>")).alias("nearby"))


def listings_above_price(prepared: DataFrame, floor: float = 100.0) -> DataFrame:
    return prepared.where(F.col("price_value") > floor).select("name", "id", "price_value")


def neighbourhoods_lacking(prepared: DataFrame, column: str) -> DataFrame:
    """Areas with at least one listing whose ``column`` is missing or 0."""
    v = F.col(column).cast("double")
    lacking = v.isNull() | F.isnan(v) | (v == 0)
    return prepared.where(lacking).select("district", "neighbourhood").distinct()


# --- area rollups --------------------------------------------------------------------

def premises_by_area(premises: DataFrame, recent: DataFrame) -> DataFrame:
    """``premises`` has ``has_terrace``. Per (trimmed district, trimmed neighbourhood): premises, terraces, recently
    licensed premises and terraces, district totals and premises ids."""
    rows = premises.join(recent, "id_local", "left").select(
        F.trim("desc_distrito_local").alias("district"),
        F.trim("desc_barrio_local").alias("neighbourhood"),
        "id_local", F.col("has_terrace").alias("__t"),
        F.coalesce("recent", F.lit(False)).alias("__r"))
    per = rows.groupBy("district", "neighbourhood").agg(
        F.count(F.lit(1)).alias("premises"),
        F.count_if("__t").alias("terraces"),
        F.count_if("__r").alias("recent_premises"),
        F.count_if(F.col("__t") & F.col("__r")).alias("recent_terraces"),
        F.sort_array(F.collect_list("id_local")).alias("premises_ids"))
    d = Window.partitionBy("district")
    return per.select(
        "district", "neighbourhood", "premises", "terraces", "recent_premises",
        "recent_terraces", F.sum("premises").over(d).alias("district_premises"),
        F.sum("terraces").over(d).alias("district_terraces"), "premises_ids")


def area_summary(by_area: DataFrame, listings_area: DataFrame) -> DataFrame:
    """Full outer merge of premises and listing counts per upper-cased area, with
    missing counts 0 and district totals of premises and listings."""
    counts = ["premises", "terraces", "recent_premises", "recent_terraces"]
    prem = by_area.groupBy(area_name(F.col("district")).alias("district"),
                           area_name(F.col("neighbourhood")).alias("neighbourhood")).agg(
        *[F.sum(c).alias(c) for c in counts])
    lst = listings_area.groupBy(area_name(F.col("district")).alias("district"),
                                area_name(F.col("neighbourhood")).alias("neighbourhood")).agg(
        F.sum("listings").alias("listings"))
    merged = prem.join(lst, ["district", "neighbourhood"], "full")
    filled = merged.select("district", "neighbourhood",
                           *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                             for c in counts + ["listings"]])
    d = Window.partitionBy("district")
    return filled.withColumns({
        "district_premises": F.sum("premises").over(d).cast("long"),
        "district_listings": F.sum("listings").over(d).cast("long"),
    })


def rank_neighbourhoods(summary: DataFrame, tie_break: str = "recent_premises") -> DataFrame:
    """Areas ranked by listings, then ``tie_break``, both descending, then names.

    One row per area: the single ranking window stays small.
    """
    w = Window.orderBy(F.col("listings").desc(), F.col(tie_break).desc(),
                       F.col("district").asc(), F.col("neighbourhood").asc())
    return summary.select(F.row_number().over(w).cast("int").alias("rank"), "district",
                          "neighbourhood", "listings", tie_break)


def premises_with_terraces(premises: DataFrame, terraces: DataFrame,
                           neighbourhood: int) -> DataFrame:
    """Premises of one neighbourhood with each terrace's id, area (m²) and seats;
    premises without a terrace get one row with NULL terrace fields."""
    local = premises.where(F.col("id_barrio_local") == neighbourhood).select("id_local")
    t = terraces.select("id_local", "id_terraza",
                        F.col("Superficie_ES").cast("double").alias("area"),
                        F.col("sillas_es").cast("int").alias("capacity"))
    return local.join(t, "id_local", "left")
