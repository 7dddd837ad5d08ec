"""Plans that must hold for tables much larger than those of the tests."""

import re
from pathlib import Path

from pyspark.sql import functions as F

from covertally.operators import common
from covertally.operators import histogram as H
from covertally.operators import overlay as O
from covertally.operators import raster as R
from covertally.operators import vector as V
from covertally.sources.catalog import checkpoint_dir
from covertally.sources.exports import write_report
from covertally.sources.tables import SCHEMAS
from tests import fixtures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_intervals_are_shuffled_to_their_tiles(spark, monkeypatch):
    """A few polygons make many intervals, whose estimated size stays that of the polygons."""
    checkpoint_dir(spark)
    tiles = spark.createDataFrame([(0, 0, 4, list(range(1, 17))), (0, 1, 4, [7] * 16)], SCHEMAS["raster_tiles"])
    rows = spark.range(1).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(3).cast("long"))).alias("row"))
    intervals = rows.select("row", F.lit(2).cast("long").alias("a"), F.lit(5).cast("long").alias("b")).checkpoint()
    few = R.tile_slices(intervals, tiles, [4])
    monkeypatch.setattr(common.bounded_broadcast, "__defaults__", (7,))  # the intervals make eight pieces
    many = R.tile_slices(intervals, tiles, [4])
    assert "BroadcastHashJoin" in _plan(few)
    assert "SortMergeJoin" in _plan(many) and "Broadcast" not in _plan(many)
    expected = [(r, a, v) for r in range(4) for a, v in ((2, [4 * r + 3, 4 * r + 4]), (4, [7, 7]))]
    for slices in (few, many):
        assert sorted((r["row"], r["a"], r["vals"]) for r in slices.collect()) == expected


def test_buckets_of_wide_polygons_are_shuffled(spark, monkeypatch):
    """One wide polygon lies in many buckets, while its estimated size stays that of a few vertices."""
    def square(i, x, y, side):
        return i, [[{"x": float(x + a), "y": float(y + b)} for a, b in ((0, 0), (side, 0), (side, side), (0, side), (0, 0))]]

    layer = "id bigint, rings array<array<struct<x:double,y:double>>>"
    wide = spark.createDataFrame([square(1, 0, 0, 60)], layer)
    others = spark.createDataFrame([square(1, 5, 5, 20), square(2, 60, 60, 20), square(3, 90, 0, 20)], layer)
    few = V.box_pairs(wide, others, 10.0)
    monkeypatch.setattr(common.bounded_broadcast, "__defaults__", (20,))  # the square lies in 49 buckets, its edges in 28
    many = V.box_pairs(wide, others, 10.0)
    assert "BroadcastHashJoin" in _plan(few)
    assert "SortMergeJoin" in _plan(many) and "Broadcast" not in _plan(many)
    expected = [(1, 1, 5.0, 25.0, 5.0, 25.0), (1, 2, 60.0, 60.0, 60.0, 60.0)]
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect())) == expected
    assert sorted(map(tuple, O.overlay_pairs(wide, others, 10.0).collect())) == [(1, 1, 400.0), (1, 2, 0.0)]


def test_code_fractions_sum_after_the_shuffle(spark):
    """Before it, a task would hold nearly all rows that it reads."""
    table = f"{checkpoint_dir(spark)}/code-fractions"
    fixtures.hist(spark).write.parquet(table)
    shares = H.code_fractions(spark.read.schema(SCHEMAS["cover_hist"]).parquet(table))
    below_exchanges = _plan(shares).rsplit("Exchange hashpartitioning", 1)[1]
    assert "Aggregate" not in below_exchanges and "FileScan" in below_exchanges
    found = {(r["cell"], r["code"]): (r["n"], str(r["fraction"])) for r in shares.where("county = '001' and unit = '045'").collect()}
    assert found == {("10_20", 11): (29, "0.15"), ("10_20", 21): (71, "0.36"), ("10_20", 82): (100, "0.50"), ("no data", 81): (3, "1.00")}


def test_report_of_ranges_is_sorted_as_a_whole(spark, tmp_path):
    """Rows that lie in ranges are sorted where they are, and the files follow each other."""
    rows = spark.range(400).selectExpr("cast(id * 7 % 20 as string) as cell", "cast(id * 3 % 400 as string) as name")
    ranges = rows.repartitionByRange(4, "cell")
    folder = write_report(ranges, str(tmp_path), "names", ["cell", "name"], order=["cell", "name"], in_ranges=True)
    files = sorted(f for f in Path(re.sub("^file:", "", folder)).iterdir() if f.name.startswith("part-"))
    lines = [tuple(line.split(",")) for f in files for line in f.read_text().splitlines()[1:]]
    assert len(files) > 1 and lines == sorted(map(tuple, rows.collect()))
