"""Property tests: each example batch runs as one small Spark job."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from covertally.functions.columns import fraction
from covertally.operators import overlay as O
from covertally.operators import vector as V

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=200))
def test_fraction_matches_exact_rational_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, total long")
    got = [r[0] for r in df.select(fraction("n", "total")).collect()]
    for (n, total), g in zip(pairs, got):
        exact = Fraction(200 * n + total, 2 * total)
        expected = Decimal(exact.numerator // exact.denominator) / 100
        if expected < 10000:
            assert g == expected
        else:
            assert g is None


def _rect(x0, y0, x1, y1):
    return [[{"x": float(x0), "y": float(y0)}, {"x": float(x1), "y": float(y0)}, {"x": float(x1), "y": float(y1)},
             {"x": float(x0), "y": float(y1)}, {"x": float(x0), "y": float(y0)}]]


rects = st.tuples(st.integers(-50, 50), st.integers(-50, 50), st.integers(1, 40), st.integers(1, 40))


@SETTINGS
@given(st.lists(rects, min_size=2, max_size=6))
def test_overlay_of_rectangles_is_symmetric_and_matches_closed_form(spark, boxes):
    rows = [(i, _rect(x, y, x + w, y + h)) for i, (x, y, w, h) in enumerate(boxes)]
    layer = spark.createDataFrame(rows, "id bigint, rings array<array<struct<x:double,y:double>>>")
    got = {(r.a_id, r.b_id): r.area for r in O.overlay_pairs(layer, layer, 16.0).collect()}
    for i, (x, y, w, h) in enumerate(boxes):
        for j, (u, v, s, t) in enumerate(boxes):
            dx = min(x + w, u + s) - max(x, u)
            dy = min(y + h, v + t) - max(y, v)
            if dx < 0 or dy < 0:
                assert (i, j) not in got
            else:
                assert abs(got[(i, j)] - dx * dy) < 1e-6
                assert abs(got[(i, j)] - got[(j, i)]) < 1e-6


def test_reports_do_not_depend_on_input_partitioning(spark, data_root):
    from covertally.operators import histogram as H
    from covertally.sources.tables import Tables

    t = Tables(spark, f"{data_root}/sf0.001")
    hist, legend, uses = t.cover_hist, t.cover_legend, t.use_groups
    base = sorted(map(tuple, H.zone_cell_areas(hist, legend, uses).collect()), key=repr)
    for parts in (1, 7):
        again = H.zone_cell_areas(hist.repartition(parts), legend, uses)
        assert sorted(map(tuple, again.collect()), key=repr) == base
    fr = H.major_fractions(hist.repartition(5, "code"), legend)
    assert sorted(map(tuple, fr.collect()), key=repr) == sorted(
        map(tuple, H.major_fractions(hist, legend).collect()), key=repr)


def test_label_skew_shares_sum_to_one(spark, data_root):
    from pyspark.sql import functions as F

    from covertally.plans.histogram_jobs import label_skew_job

    sums = label_skew_job(spark, f"{data_root}/sf0.001").groupBy("level").agg(F.sum("row_share").alias("s")).collect()
    assert {r.level for r in sums} == {"county", "unit", "cell"}
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
