import math

import pytest
from pyspark.sql import functions as F

from covertally.functions.albers import CALIFORNIA_ALBERS, CONUS_ALBERS, reproject_rings_sql
from covertally.functions.columns import whole_acres
from covertally.operators import overlay as O
from covertally.operators import vector as V
from covertally.operators.audits import ring_problems
from tests import fixtures as X
AREAS = {"square": 13500.0, "ell": 6300.0, "triangle": 16200.0, "strip": 1800.0}
PIXELS = {"square": 15, "ell": 7, "triangle": 15, "strip": 2}


def test_polygon_areas(spark):
    got = {r.id: r.area_m2 for r in O.polygon_areas(X.shapes(spark, AREAS)).collect()}
    for name, area in AREAS.items():
        assert got[X.SHAPE_IDS[name]] == pytest.approx(area)


@pytest.mark.parametrize("size", [25.0, 1000.0])
def test_overlay_areas_and_touching_pairs(spark, size):
    names = ["square", "ell", "triangle", "strip"]
    a, b = X.shapes(spark, names), X.shapes(spark, names)
    pairs = O.overlay_pairs(a, b, size).select("a_id", "b_id", "area", whole_acres("area").alias("acres"))
    got = {(r.a_id, r.b_id): (r.area, r.acres) for r in pairs.collect()}
    i = X.SHAPE_IDS
    expect = {("square", "ell"): (3600, 1), ("square", "triangle"): (11700, 3), ("ell", "triangle"): (5400, 1),
              ("strip", "triangle"): (1350, 0), ("strip", "square"): (0, 0), ("strip", "ell"): (0, 0)}
    for (p, q), (area, acres) in expect.items():
        for key in [(i[p], i[q]), (i[q], i[p])]:
            assert got[key][0] == pytest.approx(area, abs=1e-6)
            assert got[key][1] == acres
    for n in names:
        assert got[(i[n], i[n])][0] == pytest.approx(AREAS[n])


def test_disjoint_shapes_do_not_pair(spark):
    far = spark.createDataFrame([(9, "far", [X.ring((1000, 1000), (1030, 1000), (1030, 1030))])],
                                "id bigint, cell string, rings array<array<struct<x:double,y:double>>>")
    assert O.overlay_pairs(X.shapes(spark, ["square"]), far).count() == 0


def test_snap_extent_moves_outward(spark):
    ext = spark.createDataFrame([("a", 100.0, 100.0, 1000.0, 1000.0), ("b", -1000.0, 100.0, -100.0, 1000.0)],
                                "layer string, w double, s double, e double, n double")
    got = {r.layer: (r.w, r.s, r.e, r.n) for r in V.snap_extent(ext).collect()}
    assert got == {"a": (75.0, 75.0, 1005.0, 1005.0), "b": (-1005.0, 75.0, -75.0, 1005.0)}


def test_orientation_and_ring_audit(spark):
    # Made-up rings: a clockwise shell, an open ring with a repeated vertex
    # and a self-crossing bow tie.
    cw = [X.ring((0, 0), (0, 10), (10, 10), (10, 0))]
    open_rep = [[{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 10.0}]]
    bow = [X.ring((0, 0), (10, 10), (10, 0), (0, 10))]
    df = spark.createDataFrame([(1, "a", cw), (2, "b", open_rep), (3, "c", bow)],
                               "id bigint, cell string, rings array<array<struct<x:double,y:double>>>")
    probs = {(r.id, r.problem) for r in ring_problems(df, "cell").collect()}
    assert (1, "orientation") in probs
    assert (2, "not closed") in probs and (2, "repeated vertex") in probs
    assert (3, "self-crossing") in probs
    assert not any(i == 1 and p != "orientation" for i, p in probs)
    oriented = V.orient_layer(X.shapes(spark, ["square"]).select("id", "rings"))
    rings = oriented.collect()[0].rings
    assert (rings[0][0].x, rings[0][0].y) == (15.0, 15.0)
    reversed_shell = spark.createDataFrame([(5, [X.ring((0, 0), (0, 10), (10, 10), (10, 0))])],
                                           "id bigint, rings array<array<struct<x:double,y:double>>>")
    fixed = V.orient_layer(reversed_shell).collect()[0].rings[0]
    assert [(p.x, p.y) for p in fixed] == [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    assert O.polygon_areas(oriented).collect()[0].area_m2 == pytest.approx(13500.0)


def test_reprojection_round_trip(spark):
    pts = [(-2361585.0, 1240215.0), (-2000000.0, 2000000.0), (100.0, -50.0)]
    df = spark.createDataFrame([(1, [[{"x": x, "y": y} for x, y in pts]])],
                               "id bigint, rings array<array<struct<x:double,y:double>>>")
    there = df.select("id", F.expr(reproject_rings_sql(CONUS_ALBERS, CALIFORNIA_ALBERS)).alias("rings"))
    back = there.select(F.expr(reproject_rings_sql(CALIFORNIA_ALBERS, CONUS_ALBERS)).alias("rings")).collect()[0]
    for p, (x, y) in zip(back.rings[0], pts):
        assert p.x == pytest.approx(x, abs=1e-4) and p.y == pytest.approx(y, abs=1e-4)
    same = df.select(F.expr(reproject_rings_sql(CONUS_ALBERS, CONUS_ALBERS)).alias("rings")).collect()[0]
    for p, (x, y) in zip(same.rings[0], pts):
        assert p.x == pytest.approx(x, abs=1e-4) and p.y == pytest.approx(y, abs=1e-4)


def test_conus_albers_origin_is_at_its_reference_point(spark):
    # The projection's own origin (23 N, 96 W) maps to (0, 0).
    from covertally.functions.albers import forward_sql

    df = spark.createDataFrame([(math.radians(23.0), math.radians(-96.0))], "phi double, lam double")
    r = df.select(F.expr(forward_sql(CONUS_ALBERS, "struct(phi, lam)")).alias("p")).collect()[0].p
    assert r.x == pytest.approx(0.0, abs=1e-6) and r.y == pytest.approx(0.0, abs=1e-6)


def _python_reproject(src, dst, x, y):
    """Independent per-point reprojection: the inverse is solved by
    iterating the latitude equation to convergence."""
    k = src.constants
    e, e2, a = src.e, src.e2, src.a
    xx, yy = x - src.false_easting, y - src.false_northing
    rho = math.hypot(xx, k["rho0"] - yy)
    theta = math.atan2(xx, k["rho0"] - yy)
    q = (k["C"] - rho * rho * k["n"] * k["n"] / (a * a)) / k["n"]
    phi = math.asin(q / 2)
    for _ in range(50):
        s = math.sin(phi)
        step = (1 - e2 * s * s) ** 2 / (2 * math.cos(phi)) * (
            q / (1 - e2) - s / (1 - e2 * s * s) + (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))
        phi += step
        if abs(step) < 1e-15:
            break
    lam = k["lam0"] + theta / k["n"]
    kd = dst.constants
    rho2 = a * math.sqrt(kd["C"] - kd["n"] * dst._q(phi)) / kd["n"]
    th2 = kd["n"] * (lam - kd["lam0"])
    return rho2 * math.sin(th2) + dst.false_easting, kd["rho0"] - rho2 * math.cos(th2) + dst.false_northing


def test_reprojection_matches_iterative_inverse(spark, data_root):
    from covertally.plans.vector_jobs import reproject_layer_job
    from covertally.sources.tables import Tables

    d = f"{data_root}/sf0.001"
    src = {r.id: r.rings for r in Tables(spark, d).county_shapes.collect()}
    out = reproject_layer_job(spark, d).collect()
    assert len(out) == len(src)
    for r in out[:10]:
        for ring_in, ring_out in zip(src[r.id], r.rings):
            assert len(ring_in) == len(ring_out)
            for p, q in zip(ring_in, ring_out):
                ex, ey = _python_reproject(CONUS_ALBERS, CALIFORNIA_ALBERS, p.x, p.y)
                assert q.x == pytest.approx(ex, abs=1e-3) and q.y == pytest.approx(ey, abs=1e-3)
