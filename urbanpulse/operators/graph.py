"""The city as a property graph: vertex and edge tables.

Vertices: district, neighbourhood, premises, licence, activity, terrace and
listing. Edges: PERTENECE_A (neighbourhood to district), UBICADO_EN
(premises or listing to neighbourhood), TIENE (premises to terrace),
TIENE_LICENCIA (premises to licence) and REALIZA (premises to activity).
Areas are keyed by their upper-cased trimmed names so premises and listings
meet in the same neighbourhood vertex. Every table is one projection plus a
distinct; vertices and edges are unions of those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.operators.city import ACTIVITY_FIELDS, area_name

GRAPH_SCHEMA = ["element", "label", "id", "src", "dst", "properties"]


def _props(**cols: Column) -> Column:
    pairs = []
    for k, v in cols.items():
        pairs += [F.lit(k), v.cast("string")]
    return F.map_from_arrays(F.array(*pairs[0::2]), F.array(*pairs[1::2]))


def _vertex(df: DataFrame, label: str, key: Column, **props: Column) -> DataFrame:
    return df.select(F.lit("vertex").alias("element"), F.lit(label).alias("label"),
                     F.concat(F.lit(label + ":"), key).alias("id"),
                     F.lit(None).cast("string").alias("src"),
                     F.lit(None).cast("string").alias("dst"),
                     _props(**props).alias("properties")).dropDuplicates(["id"])


def _edge(df: DataFrame, label: str, src: Column, dst: Column, **props: Column) -> DataFrame:
    edges = df.select(F.lit("edge").alias("element"), F.lit(label).alias("label"),
                      F.concat_ws("->", src, dst).alias("id"), src.alias("src"),
                      dst.alias("dst"), _props(**props).alias("properties"))
    return edges.dropDuplicates(["id"])


def build_city_graph(premises: DataFrame, terraces: DataFrame, licences: DataFrame,
                     activities: DataFrame, listings: DataFrame) -> DataFrame:
    """One table of graph elements: (element, label, id, src, dst, properties)."""
    p_district = area_name(F.col("desc_distrito_local"))
    p_hood = area_name(F.col("desc_barrio_local"))
    l_district = area_name(F.col("neighbourhood_group_cleansed"))
    l_hood = area_name(F.col("neighbourhood_cleansed"))

    def hood_id(d, n):
        return F.concat(F.lit("neighbourhood:"), d, F.lit("/"), n)

    def district_id(d):
        return F.concat(F.lit("district:"), d)

    areas = premises.select(p_district.alias("d"), p_hood.alias("n")).unionByName(
        listings.select(l_district.alias("d"), l_hood.alias("n"))).distinct()
    activity_key = F.sha2(F.to_json(F.struct(*ACTIVITY_FIELDS)), 256)
    licence_key = F.concat_ws("/", F.col("id_local").cast("string"), F.col("ref_licencia"))
    # Children may name premises that the premises table lacks; those get a bare vertex.
    known = premises.select("id_local", "hora_apertura1", "hora_cierre2")
    named = reduce(DataFrame.union, [x.select("id_local") for x in (terraces, licences, activities)])
    unknown = (named.where("id_local is not null").distinct().join(known, "id_local", "left_anti"))
    all_premises = known.unionByName(unknown, allowMissingColumns=True)
    parts = [
        _vertex(areas, "district", F.col("d"), name=F.col("d")),
        _vertex(areas, "neighbourhood", F.concat(F.col("d"), F.lit("/"), F.col("n")),
                name=F.col("n"), district=F.col("d")),
        _vertex(all_premises, "premises", F.col("id_local").cast("string"),
                opening=F.col("hora_apertura1"), closing=F.col("hora_cierre2")),
        _vertex(licences, "licence", licence_key, type=F.col("id_tipo_licencia"),
                status=F.col("id_tipo_situacion_licencia"), decided=F.col("Fecha_Dec_Lic")),
        _vertex(activities, "activity", activity_key, section=F.col("id_seccion"),
                division=F.col("id_division"), epigraph=F.col("id_epigrafe"),
                description=F.col("desc_epigrafe")),
        _vertex(terraces, "terrace", F.col("id_terraza").cast("string"),
                area=F.col("Superficie_ES"), seats=F.col("sillas_es"),
                tables=F.col("mesas_es")),
        _vertex(listings, "listing", F.col("id").cast("string"), name=F.col("name"),
                price=F.col("price"), bedrooms=F.col("bedrooms"),
                reviews=F.col("number_of_reviews")),
        _edge(areas, "PERTENECE_A", hood_id(F.col("d"), F.col("n")), district_id(F.col("d"))),
        _edge(premises, "UBICADO_EN",
              F.concat(F.lit("premises:"), F.col("id_local").cast("string")),
              hood_id(p_district, p_hood)),
        _edge(listings, "UBICADO_EN", F.concat(F.lit("listing:"), F.col("id").cast("string")),
              hood_id(l_district, l_hood)),
        _edge(terraces, "TIENE", F.concat(F.lit("premises:"), F.col("id_local").cast("string")),
              F.concat(F.lit("terrace:"), F.col("id_terraza").cast("string"))),
        _edge(licences, "TIENE_LICENCIA",
              F.concat(F.lit("premises:"), F.col("id_local").cast("string")),
              F.concat(F.lit("licence:"), licence_key)),
        _edge(activities, "REALIZA",
              F.concat(F.lit("premises:"), F.col("id_local").cast("string")),
              F.concat(F.lit("activity:"), activity_key)),
    ]
    return reduce(DataFrame.unionByName, parts)
