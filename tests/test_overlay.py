"""Areas under the even-odd rule, common areas of three layers, and exact contact."""

import math
import random

import pytest

from covertally.operators import overlay as O
from tests import fixtures as X

SCHEMA = "id bigint, rings array<array<struct<x:double,y:double>>>"


def _layer(spark, polygons):
    return spark.createDataFrame(list(enumerate(polygons, 1)), SCHEMA)


CROSSING = {
    "two squares that overlap": ([X.square(0, 0, 10, 10), X.square(5, 5, 15, 15)], 150),
    "a bow-tie": ([X.ring((0, 0), (10, 10), (10, 0), (0, 10))], 50),
    "a ring stored twice": ([X.square(0, 0, 10, 10), X.square(0, 0, 10, 10)], 0),
    "a ring stored three times, once reversed": ([X.square(0, 0, 10, 10), X.square(0, 0, 10, 10)[::-1], X.square(0, 0, 10, 10)], 100),
    "a ring that shares part of an edge": ([X.square(0, 0, 10, 10), X.square(2, 10, 8, 14)], 124),
    "a hole on the border": ([X.square(0, 0, 10, 10), X.square(2, 6, 8, 10)], 76),
    "an open ring with a spike": ([[*X.square(0, 0, 10, 10)[:3], {"x": 20.0, "y": 10.0}, {"x": 10.0, "y": 10.0}, {"x": 0.0, "y": 10.0}]], 100),
    "nothing": ([], 0),
}


@pytest.mark.parametrize("shift", [0.0, 2_000_000.0])
def test_areas_follow_the_even_odd_rule(spark, shift):
    moved = [[[{"x": p["x"] + shift, "y": p["y"] - shift} for p in ring] for ring in rings] for rings, _ in CROSSING.values()]
    got = {r.id: r.area_m2 for r in O.polygon_areas(_layer(spark, moved)).collect()}
    for i, (name, (_, area)) in enumerate(CROSSING.items(), 1):
        assert got[i] == pytest.approx(area, abs=1e-6), name
    whole = _layer(spark, [[X.square(-1 + shift, -1 - shift, 30 + shift, 30 - shift)]])
    common = {r.b_id: r.area for r in O.overlay_pairs(whole, _layer(spark, moved), 7.0).collect()}
    for i, (name, (_, area)) in enumerate(CROSSING.items(), 1):
        assert common.get(i, 0) == pytest.approx(area, abs=1e-6), name


def test_common_areas_of_three_layers_of_rectangles(spark):
    rng = random.Random(6)
    boxes = []
    for count, side in ((30, 12), (8, 40), (5, 60)):
        corners = [(rng.uniform(-25, 25), rng.uniform(-25, 25)) for _ in range(count)]
        boxes.append([(x, y, x + rng.uniform(1, side), y + rng.uniform(1, side)) for x, y in corners])
    layers = [_layer(spark, [[X.square(*b)] for b in group]) for group in boxes]
    got = {(r.a_id, r.b_id, r.c_id): r.area for r in O.triple_areas(*layers, 9.0).collect()}
    expected = {}
    for i, a in enumerate(boxes[0], 1):
        for j, b in enumerate(boxes[1], 1):
            for k, c in enumerate(boxes[2], 1):
                w, h = (min(a[d + 2], b[d + 2], c[d + 2]) - max(a[d], b[d], c[d]) for d in (0, 1))
                if w > 0 and h > 0:
                    expected[i, j, k] = w * h
    assert len(expected) > 20
    assert got == pytest.approx(expected)


def test_common_area_of_three_slanted_shapes(spark):
    # Three diagonal half squares and their mirror images, where the lowest edge changes along the way.
    lower, upper = [X.ring((0, 0), (12, 0), (0, 12))], [X.ring((0, 0), (12, 0), (12, 12))]
    tent = [X.ring((0, 0), (12, 0), (6, 4))]
    got = O.triple_areas(_layer(spark, [lower]), _layer(spark, [upper]), _layer(spark, [tent]), 5.0).collect()
    assert [r.area for r in got] == [pytest.approx(24)]
    cut = O.triple_areas(_layer(spark, [lower]), _layer(spark, [upper]), _layer(spark, [[X.square(0.0, 3.0, 12.0, 9.0)]]), 5.0).collect()
    assert [r.area for r in cut] == [pytest.approx(9)]


def test_near_misses_of_one_last_digit_are_told_apart(spark):
    # The point lies on the diagonal of doubles from (0, 0) to (3, 1) only where it is exactly a third.
    base = [X.ring((0, 0), (3 * 2.0**40, 2.0**40), (0, 2.0**41))]
    x, y = 3 * 12345.678, 0.0
    y = next(v for v in (math.nextafter(x / 3, d) for d in (-math.inf, math.inf)) if v * 3 != x)
    on = (3 * 1024.5, 1024.5)
    points = {"on": on, "under": (on[0], math.nextafter(on[1], 0)), "near": (x, min(y, math.nextafter(x / 3, 0)))}
    layer = _layer(spark, [[X.ring(p, (p[0] + 5, p[1] - 900), (p[0] + 9, p[1] - 900))] for p in points.values()])
    got = {r.b_id for r in O.overlay_pairs(_layer(spark, [base]), layer, 5e11).collect()}
    assert got == {1}
