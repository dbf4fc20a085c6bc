import math
import random

import pytest

from urbanpulse.operators.components import connected_components
from urbanpulse.operators.shopping import shopping_areas
from urbanpulse.plans import city as P


def _areas(places, reach=5000):
    """(id, area, premises) by comparing all pairs; places are (id, x, y) in centimetres."""
    area = {i: i for i, _, _ in places}

    def root(i):
        while area[i] != i:
            i = area[i]
        return i

    for n, (i, x, y) in enumerate(places):
        for j, u, v in places[:n]:
            if (x - u) ** 2 + (y - v) ** 2 <= reach ** 2:
                low, high = sorted((root(i), root(j)))
                area[high] = low
    roots = [root(i) for i, _, _ in places]
    return sorted((i, r, roots.count(r)) for (i, _, _), r in zip(places, roots))


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_areas_equal_those_of_all_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    retail = {r.id_local for r in spark.read.parquet(f"{folder}/activities.parquet").collect()
              if r.id_seccion == "G"}
    places = []
    for r in spark.read.parquet(f"{folder}/premises.parquet").collect():
        x, y = r.coordenada_x_local, r.coordenada_y_local
        if r.id_local in retail and all(v and math.isfinite(v) for v in (x, y)):
            places.append((r.id_local, math.floor(x * 100 + 0.5), math.floor(y * 100 + 0.5)))
    got = P.shopping_areas(spark, folder)
    assert got.columns == ["id_local", "area", "area_premises"]
    assert sorted(map(tuple, got.collect())) == _areas(places)


def test_dense_and_exact_distances(spark):
    rng = random.Random(5)
    spots = [(0, 0), (3000, 4000), (3000, 9001), (-5000, 0), (-5000, 0), (-8536, -3536)]
    spots += [(rng.randrange(20_000, 90_000), rng.randrange(-60_000, 0)) for _ in range(300)]
    ids = rng.sample(range(1000), len(spots))
    places = [(i, x, y) for i, (x, y) in zip(ids, spots)]
    frame = spark.createDataFrame(places, "id_local long, x long, y long")
    want = _areas(places)
    assert sorted(map(tuple, shopping_areas(frame).collect())) == want
    assert 5 < len({area for _, area, _ in want}) < 250
    assert shopping_areas(frame.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    order = random.Random(7).sample(range(100, 400), 300)
    links = [*zip(order, order[1:]), *((50, x) for x in range(51, 90)), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted([(x, min(order)) for x in order]
                                             + [(x, 50) for x in range(50, 90)])
