from decimal import Decimal

from covertally.operators import histogram as H
from covertally.operators import legacy as L
from tests import fixtures as X


def test_legacy_load_drops_comments_header_and_withdrawn_lines(spark):
    rows = L.legacy_area_load(X.legacy_lines(spark)).collect()
    assert sorted((r.zone, r.cell) for r in rows) == [("00101", "3_4"), ("04501", "10_20")]
    r = [r for r in rows if r.zone == "04501"][0]
    assert r.has_ag is True and r.total_m2 == 200000.0


def test_bad_lines_go_to_quarantine(spark):
    # Made-up legacy lines: one with a bad flag word, one short of fields.
    lines = X.LEGACY_LINES[:2] + ["123,1_1,10,0,0,10,0,maybe,0,1,0", "123,1_2,10"]
    df = spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(lines)], "file string, line_no int, line string")
    assert L.legacy_area_load(df).count() == 0
    q = sorted((r.line_no, r.problem) for r in L.legacy_quarantine(df).collect())
    assert q == [(3, "has_ag"), (4, "field count")]


def test_compare_zones_keeps_one_sided_zones(spark):
    legacy = L.legacy_area_load(X.legacy_lines(spark))
    derived = H.zone_cell_areas(X.hist(spark), X.legend(spark), X.use_groups(spark))
    got = [tuple(r) for r in L.compare_zones(legacy, derived).collect()]
    d = Decimal
    assert got == [
        ("00101", d("10.0"), d("0.0"), d("0.0"), d("10.0"), d("0.0"), d("0.0"), d("0.0"), d("0.0"), d("0.0"), d("0.0"), d("0.0")),
        ("04501", d("49.4"), d("24.7"), d("12.4"), d("6.2"), d("6.2"), d("44.5"), d("22.2"), d("0.0"), d("15.8"), d("0.0"), d("6.4")),
        ("04507", d("0.0"), d("0.0"), d("0.0"), d("0.0"), d("0.0"), d("222.4"), d("0.0"), d("222.2"), d("0.0"), d("0.0"), d("0.2")),
        ("16058", d("0.0"), d("0.0"), d("0.0"), d("0.0"), d("0.0"), d("2.2"), d("0.0"), d("1.8"), d("0.0"), d("0.2"), d("0.0")),
    ]


def test_compare_totals_text(spark):
    legacy = L.legacy_area_load(X.legacy_lines(spark))
    derived = H.zone_cell_areas(X.hist(spark), X.legend(spark), X.use_groups(spark))
    got = {r.source: tuple(r)[1:] for r in L.compare_totals(legacy, derived).collect()}
    assert got["legacy"] == (" 2.40e+05", " 1.00e+05", " 5.00e+04", " 6.55e+04", " 2.50e+04")
    assert got["derived"] == (" 1.09e+06", " 9.00e+04", " 6.39e+04", " 9.06e+05", " 2.70e+04")
