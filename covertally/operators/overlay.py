"""Areas of polygons, of their intersections, and the test whether they share a point.

A polygon is the region inside its rings by the even-odd rule, however they cross,
repeat or turn. It is described by signed edges: each edge, cut where another one
meets it, counts +1 if the inside lies right below it and -1 if it lies right
above. The area is then the signed sum of the areas below the edges, and the area
common to several polygons is the sum, over every choice of one edge from each,
of the product of their signs times the area below the lowest of them.

Edges meet through equi-joins on strips of equal width in x, so no theta join is
planned, and a polygon with many vertices is spread over many strips.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from covertally.operators.common import bounded_broadcast
from covertally.operators.vector import DEFAULT_BUCKET, _bands, _bucketed, _orient, box_pairs, edge_rows, ring_rows
from covertally.sources.catalog import checkpoint_dir

#: Areas up to this many square metres are rounding residue of polygons that only touch.
RESIDUE = 1e-6


def _at(x: Column, p: str = "") -> Column:
    """Height of the edge (p x0, p y0) - (p x1, p y1) at x, exact at both ends."""
    x0, y0, x1, y1 = (F.col(p + c) for c in ("x0", "y0", "x1", "y1"))
    return F.when(x == x1, y1).otherwise(y0 + F.try_divide((x - x0) * (y1 - y0), x1 - x0))


def _edges(layer: DataFrame) -> DataFrame:
    """Edges (id, k, x0, y0, x1, y1, strip_width) from left to right; k tells them apart. Flat polygons have none."""
    rings = ring_rows(layer.select("id", "rings"))
    e = edge_rows(rings, keep=["id", "ring"])
    left, right = (F.struct(F.col("x" + i).alias("x"), F.col("y" + i).alias("y")) for i in "01")
    e = e.select("id", (F.col("ring") * F.lit(1 << 32) + F.col("k")).alias("k"), F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
    # Strips a few edges wide, so that few edges of a long ring meet in one.
    width = e.groupBy("id").agg(((F.max("b.x") - F.min("a.x")) * 4 / F.count("*")).alias("w"))
    return e.join(width.where("w > 0"), "id").select("id", "k", F.col("a.x").alias("x0"), F.col("a.y").alias("y0"),
                                      F.col("b.x").alias("x1"), F.col("b.y").alias("y1"), F.col("w").alias("strip_width"))


def _above(pieces: DataFrame, edges: DataFrame) -> DataFrame:
    """For each piece (id, k, from_x, to_x and its edge): edges above its middle, and where others meet it in between."""
    low, high = F.floor(F.col("from_x") / F.col("strip_width")), F.floor(F.col("to_x") / F.col("strip_width"))
    ours = pieces.withColumn("strip", F.explode(F.sequence(low.cast("long"), high.cast("long"))))
    low, high = F.floor(F.col("x0") / F.col("strip_width")), F.floor(F.col("x1") / F.col("strip_width"))
    theirs = edges.withColumn("strip", F.explode(F.sequence(low.cast("long"), high.cast("long")))).select(
        "id", "strip", *[F.col(c).alias("o_" + c) for c in ("k", "x0", "y0", "x1", "y1")])
    both = ours.join(theirs, ["id", "strip"], "left")
    left, right, middle = F.greatest("from_x", "o_x0"), F.least("to_x", "o_x1"), (F.col("from_x") + F.col("to_x")) / 2
    other = (F.col("k") != F.col("o_k")) & (left <= right)
    both = both.select("*", left.alias("l"), right.alias("r"), middle.alias("m"), other.alias("other"),
                       F.col("o_x0").eqNullSafe(F.col("o_x1")).alias("upright"),
                       (F.when(F.col("o_x0") == F.col("o_x1"), F.col("o_y0")).otherwise(_at(left, "o_")) - _at(left)).alias("d0"),
                       (_at(right, "o_") - _at(right)).alias("d1"))
    gap = _at(F.col("m"), "o_") - _at(F.col("m"))
    covers = F.col("other") & (F.col("o_x0") <= F.col("m")) & (F.col("m") < F.col("o_x1")) & (
        F.floor(F.col("m") / F.col("strip_width")) == F.col("strip"))
    # Equal edges count as if one lay above the other, in a fixed order; their signs then cancel out.
    above = covers & ((gap > 0) | ((gap == 0) & (F.col("o_k") > F.col("k"))))
    met = F.when(~F.col("other") | (F.col("d0") * F.col("d1") > 0), F.array().cast("array<double>")).when(
        F.col("upright") | ((F.col("d0") == 0) & (F.col("d1") == 0)), F.array("l", "r")).otherwise(
        F.array(F.col("l") + F.try_divide((F.col("r") - F.col("l")) * F.col("d0"), F.col("d0") - F.col("d1"))))
    inside = F.filter(met, lambda x: (x > F.col("from_x")) & (x < F.col("to_x")))
    keys = ["id", "k", "x0", "y0", "x1", "y1", "strip_width", "from_x", "to_x"]
    return both.select(*keys, above.cast("int").alias("above"), inside.alias("met")).groupBy(*keys).agg(
        F.sum(F.coalesce("above", F.lit(0))).alias("above"), F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(
            F.size("met") > 0, F.col("met")))))).alias("cuts"))


def signed_edges(layer: DataFrame) -> DataFrame:
    """(id, x0, y0, x1, y1, sign): pieces of edges from left to right, with +1 where the inside lies below, else -1."""
    checkpoint_dir(layer.sparkSession)
    edges = _edges(layer).checkpoint()
    whole = _above(edges.where("x0 < x1").select("*", F.col("x0").alias("from_x"), F.col("x1").alias("to_x")), edges).checkpoint()
    # Only edges that others meet between their ends are looked at again, in pieces.
    cut = whole.where("size(cuts) > 0").withColumn("ends", F.expr("concat(array(x0), cuts, array(x1))"))
    pieces = cut.select(*edges.columns, F.explode(F.expr(
        "transform(sequence(0, size(ends) - 2), i -> struct(ends[i] as from_x, ends[i + 1] as to_x))")).alias("p")).select(*edges.columns, "p.*")
    rows = whole.where("size(cuts) = 0").unionByName(_above(pieces, edges))
    return rows.select("id", F.col("from_x").alias("x0"), _at(F.col("from_x")).alias("y0"), F.col("to_x").alias("x1"),
                       _at(F.col("to_x")).alias("y1"), (1 - 2 * (F.col("above") % 2)).cast("double").alias("sign"))


def polygon_areas(layer: DataFrame) -> DataFrame:
    """(id, area_m2) of every polygon, by the even-odd rule; without an inside it is 0."""
    edges = signed_edges(layer)
    floor = F.min("y0").over(Window.partitionBy("id"))  # a near origin, since coordinates are large
    terms = edges.select("id", (F.col("sign") * (F.col("x1") - F.col("x0")) * ((F.col("y0") - floor) + (F.col("y1") - floor)) / 2).alias("term"))
    areas = terms.groupBy("id").agg(F.greatest(F.sum("term"), F.lit(0.0)).alias("area_m2"))
    return layer.select("id").join(areas, "id", "left").select("id", F.coalesce("area_m2", F.lit(0.0)).alias("area_m2"))


def _within(edges: DataFrame, groups: DataFrame, id_name: str, p: str, strip: float) -> DataFrame:
    """The parts of a polygon's edges inside the box of each group (g, xl, xr, yb) of polygons, strip by strip.

    Positions are measured from the lower left corner of the box. What lies below the box adds nothing.
    """
    boxes = groups.select("g", F.col(id_name).alias("id"), "xl", "xr", "yb").withColumn("strip", F.explode(_bands(F.col("xl"), F.col("xr"), strip)))
    spread = edges.withColumn("strip", F.explode(_bands(F.col("x0"), F.col("x1"), strip)))
    low = F.greatest("x0", "xl", F.col("strip") * strip)
    high = F.least("x1", "xr", (F.col("strip") + 1) * strip)
    part = spread.join(boxes, ["id", "strip"]).where(low < high).select(
        "g", "strip", "sign", (low - F.col("xl")).alias("a"), (high - F.col("xl")).alias("b"),
        (_at(low) - F.col("yb")).alias("u"), (_at(high) - F.col("yb")).alias("v")).where("u > 0 or v > 0")
    crossing = F.col("a") + F.try_divide((F.col("b") - F.col("a")) * F.col("u"), F.col("u") - F.col("v"))
    return part.select("g", "strip", F.col("sign").alias(p + "sign"),
                       F.when(F.col("u") < 0, crossing).otherwise(F.col("a")).alias(p + "x0"),
                       F.greatest("u", F.lit(0.0)).alias(p + "y0"),
                       F.when(F.col("v") < 0, crossing).otherwise(F.col("b")).alias(p + "x1"),
                       F.greatest("v", F.lit(0.0)).alias(p + "y1")).where(f"{p}x0 < {p}x1")


def _below_both(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    """Mean height, over a range, of the lower of two lines, from their heights at its ends."""
    d0, d1 = a0 - b0, a1 - b1
    gap = F.when(d0 * d1 >= 0, F.abs(d0 + d1) / 4).otherwise(F.try_divide(d0 * d0 + d1 * d1, 4 * F.abs(d0 - d1)))
    return (a0 + a1 + b0 + b1) / 4 - gap


def _below_three() -> Column:
    """Mean height of the lowest of three lines: the first two are split where they cross."""
    a0, a1, b0, b1, c0, c1 = (F.col(c) for c in ("a0", "a1", "b0", "b1", "c0", "c1"))
    d0, d1 = a0 - b0, a1 - b1
    t = F.when(d0 * d1 < 0, F.try_divide(d0, d0 - d1)).otherwise(F.lit(1.0))
    middle = F.when(d0 * d1 < 0, a0 + (a1 - a0) * t).otherwise(F.least(a1, b1))
    across = c0 + (c1 - c0) * t
    return t * _below_both(F.least(a0, b0), middle, c0, across) + (1 - t) * _below_both(middle, F.least(a1, b1), across, c1)


def common_areas(edges: Sequence[DataFrame], groups: DataFrame, ids: Sequence[str], strip: float = DEFAULT_BUCKET) -> DataFrame:
    """The columns `ids` of the groups, and `area`: what two or three polygons have in common.

    `edges` are the signed edges of each layer. A group names one polygon of each and
    the box (xl, xr, yb) that their boxes share.
    """
    groups = groups.withColumn("g", F.struct(*ids))
    letters = "abc"[: len(edges)]
    parts = [_within(e, groups, i, p + "_", strip) for e, i, p in zip(edges, ids, letters, strict=True)]
    met = reduce(lambda x, y: x.join(y, ["g", "strip"]), parts)
    low, high = F.greatest(*[F.col(p + "_x0") for p in letters]), F.least(*[F.col(p + "_x1") for p in letters])
    ends = [c for p in letters for c in (_at(low, p + "_").alias(p + "0"), _at(high, p + "_").alias(p + "1"))]
    sign = reduce(lambda x, y: x * y, [F.col(p + "_sign") for p in letters])
    met = met.where(low < high).select("g", (sign * (high - low)).alias("w"), *ends)
    lowest = _below_both(*map(F.col, ("a0", "a1", "b0", "b1"))) if len(letters) == 2 else _below_three()
    return met.groupBy("g").agg(F.sum(F.col("w") * lowest).alias("area")).select("g.*", "area")


def triple_areas(a: DataFrame, b: DataFrame, c: DataFrame, size: float = DEFAULT_BUCKET) -> DataFrame:
    """(a_id, b_id, c_id, area) for every three polygons, one of each layer, with a common area.

    `a` should be the layer of small polygons: the others are only looked at inside their boxes.
    """
    one = box_pairs(a, b, size)
    two = box_pairs(a, c, size).select("a_id", F.col("b_id").alias("c_id"), *[F.col(x).alias("c_" + x) for x in ("xl", "xr", "yb", "yt")])
    groups = one.join(two, "a_id").select("a_id", "b_id", "c_id", F.greatest("xl", "c_xl").alias("xl"), F.least("xr", "c_xr").alias("xr"),
                                          F.greatest("yb", "c_yb").alias("yb"), F.least("yt", "c_yt").alias("yt"))
    groups = groups.where("xl < xr and yb < yt").checkpoint()
    areas = common_areas([signed_edges(layer) for layer in (a, b, c)], groups, ["a_id", "b_id", "c_id"], size)
    return areas.where(F.col("area") > RESIDUE)


@F.pandas_udf(BooleanType())
def _meet_exactly(ax0: pd.Series, ay0: pd.Series, ax1: pd.Series, ay1: pd.Series,
                  bx0: pd.Series, by0: pd.Series, bx1: pd.Series, by1: pd.Series) -> pd.Series:
    """Whether two edges with overlapping boxes share a point, in exact fractions."""

    def meet(*values: float) -> bool:
        a, b, c, d = (tuple(map(Fraction, values[i : i + 2])) for i in (0, 2, 4, 6))
        turn = lambda p, q, r: (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return turn(a, b, c) * turn(a, b, d) <= 0 and turn(c, d, a) * turn(c, d, b) <= 0

    return pd.Series([meet(*row) for row in zip(ax0, ay0, ax1, ay1, bx0, by0, bx1, by1, strict=True)], dtype=bool)


def _turn(a: str, b: str, c: str) -> tuple[Column, Column]:
    """Side of the line a-b on which c lies, and whether doubles are sure of it."""
    (ax, ay), (bx, by), (cx, cy) = ((F.col(p[0] + "x" + p[1]), F.col(p[0] + "y" + p[1])) for p in (a, b, c))
    one, two = (bx - ax) * (cy - ay), (by - ay) * (cx - ax)
    # Each product is off by a few times 2**-53 of its size; zeros are exact.
    return _orient(ax, ay, bx, by, cx, cy), (F.abs(one - two) > (F.abs(one) + F.abs(two)) * 1e-15) | ((one == 0) & (two == 0))


def touching_pairs(a: DataFrame, b: DataFrame, pairs: DataFrame, size: float = DEFAULT_BUCKET) -> DataFrame:
    """Those of the pairs (a_id, b_id) whose rings share at least one point, with coordinates taken exactly."""
    def edges(layer: DataFrame, ids: DataFrame, name: str, p: str) -> DataFrame:
        wanted = layer.select("id", "rings").join(ids.select(F.col(name).alias("id")).distinct(), "id", "left_semi")
        e = edge_rows(ring_rows(wanted), keep=["id"]).select(
            F.col("id").alias(name), *[F.col(c).alias(p + c) for c in ("x0", "y0", "x1", "y1")])
        return _bucketed(e, F.least(p + "x0", p + "x1"), F.least(p + "y0", p + "y1"),
                         F.greatest(p + "x0", p + "x1"), F.greatest(p + "y0", p + "y1"), size)

    met = bounded_broadcast(edges(a, pairs, "a_id", "a")).join(edges(b, pairs, "b_id", "b"), ["bx", "by"]).join(pairs.select("a_id", "b_id"), ["a_id", "b_id"])
    left, right = F.greatest(F.least("ax0", "ax1"), F.least("bx0", "bx1")), F.least(F.greatest("ax0", "ax1"), F.greatest("bx0", "bx1"))
    low, high = F.greatest(F.least("ay0", "ay1"), F.least("by0", "by1")), F.least(F.greatest("ay0", "ay1"), F.greatest("by0", "by1"))
    met = met.where((left <= right) & (low <= high) & (F.floor(left / size) == F.col("bx")) & (F.floor(low / size) == F.col("by")))
    ends = [(F.col("ax" + i) == F.col("bx" + j)) & (F.col("ay" + i) == F.col("by" + j)) for i in "01" for j in "01"]
    turns = [_turn(*t) for t in (("a0", "a1", "b0"), ("a0", "a1", "b1"), ("b0", "b1", "a0"), ("b0", "b1", "a1"))]
    apart = ((turns[0][0] * turns[1][0] > 0) & turns[0][1] & turns[1][1]) | ((turns[2][0] * turns[3][0] > 0) & turns[2][1] & turns[3][1])
    sure = reduce(lambda x, y: x & y, [t[1] for t in turns])
    known = met.select("a_id", "b_id", *[p + c for p in "ab" for c in ("x0", "y0", "x1", "y1")],
                       F.when(reduce(lambda x, y: x | y, ends), True).when(apart, False).when(sure, True).alias("meet"))
    known = known.where("meet is null or meet").checkpoint()
    found, close = known.where("meet").select("a_id", "b_id"), known.where("meet is null")
    if not close.isEmpty():
        exact = close.where(_meet_exactly(*[p + c for p in "ab" for c in ("x0", "y0", "x1", "y1")]))
        found = found.union(exact.select("a_id", "b_id"))
    return found.distinct()


def overlay_pairs(a: DataFrame, b: DataFrame, size: float = DEFAULT_BUCKET) -> DataFrame:
    """(a_id, b_id, area) for every pair of polygons of `a` and `b` sharing at
    least one point; pairs that only touch have area 0."""
    checkpoint_dir(a.sparkSession)
    pairs = box_pairs(a, b, size).checkpoint()
    areas = common_areas([signed_edges(a), signed_edges(b)], pairs, ["a_id", "b_id"], size)
    areas = pairs.select("a_id", "b_id").join(areas.where(F.col("area") > RESIDUE), ["a_id", "b_id"], "left").checkpoint()
    touching = touching_pairs(a, b, areas.where("area is null"), size)
    return areas.where("area is not null").union(touching.withColumn("area", F.lit(0.0)))
