"""Results that must not depend on partitions, sessions, blanks or touching rings."""

import pytest
from pyspark.sql import functions as F

from covertally.operators import legacy, raster, vector
from covertally.operators.histogram import ordered_report
from covertally.sources import catalog, exports


def _ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in [*points, points[0]]]


def test_positions_match_the_order_over_many_partitions(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        rows = spark.range(20_000).select(F.sha1(F.col("id").cast("string")).alias("k"), "id").repartition(7)
        got = ordered_report(rows, ["k"]).collect()
    finally:
        spark.conf.unset(coalesce)
    assert [r["k"] for r in sorted(got, key=lambda r: r["pos"])] == sorted(r["k"] for r in got)
    assert sorted(r["pos"] for r in got) == list(range(1, 20_001))


@pytest.mark.parametrize("hole", [
    [(10, 4), (10, 6), (5, 6), (5, 4)], [(0, 4), (5, 4), (5, 6), (0, 6)],
    [(4, 0), (6, 0), (6, 5), (4, 5)], [(4, 10), (4, 5), (6, 5), (6, 10)]])
def test_hole_that_touches_its_shell_is_a_hole(spark, hole):
    shell = _ring((0, 0), (10, 0), (10, 10), (0, 10))
    layer = spark.createDataFrame([(1, [shell, _ring(*hole)])], "id bigint, rings array<array<struct<x:double,y:double>>>")
    assert [r["is_hole"] for r in vector.ring_table(layer).orderBy("ring").collect()] == [False, True]


def test_short_and_long_legacy_lines_go_to_quarantine(spark):
    lines = spark.createDataFrame(
        [("z.csv", 1, ",".join(legacy.FIELDS)), ("z.csv", 2, "00145,1_2,5"), ("z.csv", 3, "00145,1_2,5,1,1,1,1,t,t,t,t,9"),
         ("z.csv", 4, "145,1_2,5,1,1,1,1,t,t,t,t")],
        "file string, line_no int, line string")
    parsed = legacy.parse_lines(lines).checkpoint()
    assert [r["line_no"] for r in parsed.where("problem is not null").orderBy("line_no").collect()] == [2, 3]


def test_exports_keep_outer_blanks(spark, tmp_path):
    rows = spark.createDataFrame([(" 045 ", "b ")], "zone string, cell string")
    path = exports.write_report(rows, str(tmp_path), "r", ["zone", "cell"])
    assert [tuple(r) for r in exports.read_report_as_text(spark, path, ["zone", "cell"]).collect()] == [(" 045 ", "b ")]
    path = exports.write_per_zone(rows, str(tmp_path), "z")
    assert [tuple(r)[:2] for r in exports.read_per_zone(spark, path, rows.schema).collect()] == [(" 045 ", "b ")]


def test_published_tables_outlive_the_session(spark):
    root = catalog.storage_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir") + "/covertally"
    assert catalog.current(spark, root, "never published") is None


def test_any_number_of_tile_widths(spark):
    tiles = spark.range(1, 101).select(F.col("id").cast("int").alias("width"))
    assert raster.tile_widths(tiles) == list(range(1, 101))
