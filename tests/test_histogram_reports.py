from decimal import Decimal


from covertally.functions.columns import county_number, fraction, scientific
from covertally.operators import histogram as H
from tests import fixtures as X


def test_major_fractions_round_ties_up_and_keep_traces(spark):
    rows = H.major_fractions(X.hist(spark), X.legend(spark)).collect()
    assert len(rows) == 12
    got = {(r.cell, r.unit, r.county, r.major): r.fraction for r in rows}
    assert got[("10_20", "045", "001", "Water")] == Decimal("0.15")
    assert got[("10_20", "045", "001", "Developed")] == Decimal("0.36")
    assert got[("10_20", "045", "001", "Planted/Cultivated")] == Decimal("0.50")
    assert got[("10_20", "045", "013", "Forest")] == Decimal("1.00")
    assert got[("10_20", "045", "013", "Water")] == Decimal("0.00")
    assert got[("9_21", "160", "115", "Shrubland")] == Decimal("0.60")
    assert got[("9_21", "160", "115", "Herbaceous")] == Decimal("0.20")
    assert got[("9_21", "160", "115", "Wetlands")] == Decimal("0.10")
    singles = [r for r in rows if r.fraction == Decimal("1.00")]
    assert len(singles) == 5


def test_zone_cell_areas_expected_rows(spark):
    out = H.zone_cell_areas(X.hist(spark), X.legend(spark), X.use_groups(spark))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("04501", "10_20", 180000, 90000, 63900, 0, 26100, 0, 1, 1, 0, 1, 0),
        ("04507", "10_20", 900000, 0, 0, 899100, 900, 0, 0, 0, 1, 1, 0),
        ("16058", "9_21", 9000, 0, 0, 7200, 0, 900, 0, 0, 1, 0, 1),
    ]


def test_crosstab_null_is_absent_and_zero_is_trace(spark):
    wide = H.fraction_crosstab(X.hist(spark), X.legend(spark), "major")
    r = wide.where("county = '013'").collect()[0]
    assert r.forest == Decimal("1.00") and r.water == Decimal("0.00") and r.developed is None
    assert wide.columns[3:] == ["barren", "developed", "forest", "herbaceous", "planted_cultivated",
                                "shrubland", "water", "wetlands"]


def test_fraction_formula_and_zero_total(spark):
    df = spark.createDataFrame([(29, 200), (1, 1000), (1, 2), (0, 0)], "n long, total long")
    got = [r[0] for r in df.select(fraction("n", "total")).collect()]
    assert got == [Decimal("0.15"), Decimal("0.00"), Decimal("0.50"), None]


def test_county_number_and_scientific(spark):
    df = spark.createDataFrame([("001",), ("115",), ("no data",), ("",), (" 37",), ("0199",)], "c string")
    assert [r[0] for r in df.select(county_number("c")).collect()] == ["01", "58", None, None, None, "10"]
    nums = spark.createDataFrame([(1125.0,), (240000.0,), (None,), (-65500.0,)], "x double")
    assert [r[0] for r in nums.select(scientific("x")).collect()] == [" 1.13e+03", " 2.40e+05", None, "-6.55e+04"]


def test_ordered_report_positions_follow_text_order(spark):
    df = spark.createDataFrame([("45", "b"), ("045", "a"), ("no data", "c"), ("1", "d")], "county string, x string")
    rows = H.ordered_report(df.repartition(3), ["county"]).orderBy("pos").collect()
    assert [r.county for r in rows] == ["045", "1", "45", "no data"]
    assert [r.pos for r in rows] == [1, 2, 3, 4]


def test_zone_cell_areas_plan_has_one_shuffle_and_no_python(spark):
    out = H.zone_cell_areas(X.hist(spark), X.legend(spark), X.use_groups(spark))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
