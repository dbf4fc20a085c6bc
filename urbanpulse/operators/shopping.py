"""Shopping areas: retail premises linked by chains of near neighbours.

Places are whole centimetres in the plane. A grid cell is so small that all premises in it are
neighbours, so cells, not premises, are linked to areas, and the number of cells is bounded by the
ground that the city covers. To find out whether two cells hold neighbours, only the premises on
the sides that face each other are compared: one per centimetre line at most, however many
premises there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.operators.components import connected_components
from urbanpulse.sources.stages import stored


def retail_places(premises: DataFrame, activities: DataFrame, section: str = "G") -> DataFrame:
    """id_local, x and y in centimetres of premises with an activity of the section; those whose
    coordinates are 0, NULL or not finite are left out."""
    def centimetres(name: str) -> Column:
        c = F.col(name)
        return F.when((F.abs(c) < float("inf")) & (c != 0), F.floor(c * 100 + 0.5))

    retail = activities.where(F.col("id_seccion") == section).select("id_local")
    return (premises.select("id_local", centimetres("coordenada_x_local").alias("x"),
                            centimetres("coordenada_y_local").alias("y"))
            .where("x IS NOT NULL AND y IS NOT NULL").join(retail, "id_local", "left_semi"))


def _facing(places: DataFrame, line: str, across: str, cells: list[tuple[int, int]],
            reach: int) -> DataFrame:
    """Links between cells and those ``cells`` (steps in x and y) further up in ``across``."""
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in cells))
    near = (places.groupBy("cx", "cy", line).agg(F.max(across).alias("edge"), F.min("cell").alias("a"))
            .withColumn("step", F.explode(steps))
            .select((F.col("cx") + F.col("step.i")).alias("cx"),
                    (F.col("cy") + F.col("step.j")).alias("cy"), "a", "edge", F.col(line).alias("at")))
    far = places.groupBy("cx", "cy", line).agg(F.min(across).alias("facing"), F.min("cell").alias("b"))
    dx, dy = F.col("facing") - F.col("edge"), F.col(line) - F.col("at")
    return near.join(far, ["cx", "cy"]).where(dx * dx + dy * dy <= reach * reach).select(
        "a", "b").distinct()


def shopping_areas(places: DataFrame, metres: int = 50) -> DataFrame:
    """Per premises its area, named by the smallest id_local in it, and the premises of that area.

    ``places`` has id_local (unique), x and y in centimetres. Premises at most ``metres`` apart are
    neighbours, and chains of neighbours make an area.
    """
    reach = metres * 100
    side = math.isqrt(reach * reach // 2)  # the largest distance within a cell stays below reach
    gridded = places.select("id_local", "x", "y", F.floor(F.col("x") / side).alias("cx"),
                            F.floor(F.col("y") / side).alias("cy"))
    # A cell is named by its smallest id, so components are named by the smallest of all.
    cells = gridded.groupBy("cx", "cy").agg(F.min("id_local").alias("cell"),
                                            F.count("*").alias("premises"))
    placed = stored(gridded.join(cells, ["cx", "cy"]), "shopping-cells")
    links = _facing(placed, "y", "x", [(i, j) for i in (1, 2) for j in range(-2, 3)], reach)
    links = links.unionByName(_facing(placed, "x", "y", [(0, 1), (0, 2)], reach))
    areas = (placed.select("cell", "premises").distinct()
             .join(connected_components(links).withColumnRenamed("node", "cell"), "cell", "left")
             .withColumn("area", F.coalesce("component", "cell")))
    sizes = areas.groupBy("area").agg(F.sum("premises").alias("area_premises"))
    named = areas.select("cell", "area").join(sizes, "area")
    return placed.select("id_local", "cell").join(named, "cell").select(
        "id_local", "area", "area_premises")
