"""City jobs over a folder of tables (premises, terraces, licences, activities, listings)."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import city as C
from urbanpulse.operators import shopping as SH
from urbanpulse.operators import tables as TB
from urbanpulse.session import work_dir
from urbanpulse.sources.releases import publish, released_tables, start_release
from urbanpulse.sources.tables import read_table

# As-of date of the standard city run.
DEFAULT_AS_OF = datetime.date(2024, 6, 1)


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def premises_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.premises_complete(_t(spark, tables_dir, "premises"), _t(spark, tables_dir, "terraces"),
                               _t(spark, tables_dir, "licences"),
                               _t(spark, tables_dir, "activities"))


def geolocate_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.geolocate(_t(spark, tables_dir, "activities")).select(
        "id_local", "id_seccion", "coordenada_x_local", "coordenada_y_local",
        "longitude", "latitude")


def prepared_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.prepare_listings(_t(spark, tables_dir, "listings"))


def prepare_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_listings(spark, tables_dir).select(
        "id", "location", "district", "neighbourhood", "price_value")


def nearby_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.nearby_premises(_t(spark, tables_dir, "listings"),
                             C.geolocate(_t(spark, tables_dir, "activities")))


def _flagged_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.flag_terraces(_t(spark, tables_dir, "premises"), _t(spark, tables_dir, "terraces"))


def update_opening_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.update_opening_hours(_flagged_premises(spark, tables_dir)).select(
        "id_local", "id_barrio_local", "hora_apertura1", "hora_cierre2")


def flag_recent_licence(spark: SparkSession, tables_dir: str,
                        as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    return C.flag_recent_licence(_t(spark, tables_dir, "premises"),
                                 _t(spark, tables_dir, "licences"), as_of)


def premises_by_area(spark: SparkSession, tables_dir: str,
                     as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    return C.premises_by_area(_flagged_premises(spark, tables_dir),
                              flag_recent_licence(spark, tables_dir, as_of))


def listings_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.listings_by_area(prepared_listings(spark, tables_dir))


def area_summary(spark: SparkSession, tables_dir: str,
                 as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    return C.area_summary(premises_by_area(spark, tables_dir, as_of),
                          listings_by_area(spark, tables_dir))


def rank_neighbourhoods(spark: SparkSession, tables_dir: str,
                        as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    return C.rank_neighbourhoods(area_summary(spark, tables_dir, as_of))


def listing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.listing_stats(prepared_listings(spark, tables_dir))


def activities_by_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.activities_by_premises(_t(spark, tables_dir, "activities"))


def licences_by_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.licences_by_premises(_t(spark, tables_dir, "licences"))


def licence_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.licence_totals(_t(spark, tables_dir, "licences"))


def pending_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.pending_premises(_t(spark, tables_dir, "licences"))


def activity_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.activity_mart(_t(spark, tables_dir, "activities"))


def area_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.area_activity_summary(premises_complete(spark, tables_dir))


def most_reviewed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The search for premises starts from the few listings that are kept.
    prepared = prepared_listings(spark, tables_dir)
    nearby = C.nearby_premises(C.most_reviewed(prepared),
                               C.geolocate(_t(spark, tables_dir, "activities")))
    return C.most_reviewed_listings(prepared, nearby)


def listings_above_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.listings_above_price(prepared_listings(spark, tables_dir))


def premises_with_terraces(spark: SparkSession, tables_dir: str,
                           neighbourhood: int = 11) -> DataFrame:
    return C.premises_with_terraces(_t(spark, tables_dir, "premises"),
                                    _t(spark, tables_dir, "terraces"), neighbourhood)


def neighbourhoods_lacking_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.neighbourhoods_lacking(prepared_listings(spark, tables_dir), "bedrooms")


def neighbourhoods_lacking_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.neighbourhoods_lacking(prepared_listings(spark, tables_dir), "number_of_reviews")


def project_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.project_nested(
        premises_complete(spark, tables_dir), ["id_local"],
        {"terrazas": ("terraza_info", ["nom_terraza", "mesas_es", "sillas_es"]),
         "licencias": ("licencias", ["id_tipo_situacion_licencia", "Fecha_Dec_Lic"])})


def build_city_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    from urbanpulse.operators.graph import build_city_graph as graph
    return graph(*[_t(spark, tables_dir, n)
                   for n in ("premises", "terraces", "licences", "activities", "listings")])


def refresh_city_marts(spark: SparkSession, tables_dir: str, marts_dir: str,
                       as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """The whole city job: every mart rebuilt as a new release under ``marts_dir``, which replaces
    the one before once all are written. Returns the neighbourhood ranking.

    Marts that build on others read those back instead of computing them again.
    """
    release = start_release(spark, marts_dir)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{release}/{name}")
        return spark.read.schema(df.schema).parquet(f"{release}/{name}")

    premises = _t(spark, tables_dir, "premises")
    licences = _t(spark, tables_dir, "licences")
    prepared = prepared_listings(spark, tables_dir)
    complete = write("premises_complete", premises_complete(spark, tables_dir))
    recent = C.flag_recent_licence(premises, licences, as_of)
    by_area = write("premises_by_area", C.premises_by_area(
        complete.withColumn("has_terrace", C.has_terrace()), recent))
    listed = write("listings_by_area", C.listings_by_area(prepared))
    write("licence_totals", C.licence_totals(licences))
    write("activity_mart", C.activity_mart(_t(spark, tables_dir, "activities")))
    write("area_activity_summary", C.area_activity_summary(complete))
    nearby = write("nearby_premises", nearby_premises(spark, tables_dir))
    write("most_reviewed_listings", C.most_reviewed_listings(prepared, nearby))
    write("listing_stats", C.listing_stats(prepared))
    summary = write("area_summary", C.area_summary(by_area, listed))
    publish(spark, release)
    return C.rank_neighbourhoods(summary)


def mart_sizes(spark: SparkSession, marts_dir: str) -> DataFrame:
    """(mart, rows) of every mart of the current release."""
    counts = [table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("mart"), "rows")
              for name, table in released_tables(spark, marts_dir).items()]
    return reduce(DataFrame.unionByName, counts)


def city_marts_refresh(spark: SparkSession, tables_dir: str,
                       marts_dir: str | None = None) -> DataFrame:
    return refresh_city_marts(spark, tables_dir, marts_dir or work_dir(spark, "city-marts"))


def shopping_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopping areas of the city's retail premises."""
    return SH.shopping_areas(SH.retail_places(_t(spark, tables_dir, "premises"),
                                              _t(spark, tables_dir, "activities")))
