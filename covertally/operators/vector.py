"""Polygon layers as DataFrames: extents, ring cleaning and orientation, edges,
and the pairs of polygons whose boxes meet.

A layer is a DataFrame with a `bigint id` and `rings:
array<array<struct<x:double,y:double>>>` plus attribute columns.  Per-ring
work uses Spark's higher-order functions (`transform`, `aggregate`,
`filter`), so vertices are never exploded unless two layers must meet.
Where they must, edges are exploded into square buckets and equi-joined on
the bucket key, keeping a pair only in the bucket that holds the lower-left
corner of the overlap of their boxes (the reference-point rule), so no
theta join or Cartesian product is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertally.functions.lattice import DEFAULT_LATTICE, Lattice
from covertally.operators.common import bounded_broadcast

# Side in metres of the square buckets used to pair edges and boxes.
DEFAULT_BUCKET = 4000.0

_CLOSE = "IF(size({r}) > 0 AND ({r}[size({r}) - 1] != {r}[0]), concat({r}, array({r}[0])), {r})"
_DEDUP = (
    "filter({r}, (p, i) -> i = 0 OR p != {r}[i - 1])"
)
_SIGNED_AREA = (
    "IF(size({r}) < 3, 0D, aggregate(sequence(0, size({r}) - 2), 0D, (acc, i) -> acc + "
    "(({r}[i].x - {r}[0].x) * ({r}[i + 1].y - {r}[0].y) - ({r}[i + 1].x - {r}[0].x) * ({r}[i].y - {r}[0].y))) / 2)"
)


def _sql(template: str, r: str) -> str:
    return template.format(r=r)


def closed(r: str) -> str:
    """SQL for ring `r` with its closing vertex added when missing."""
    return _sql(_CLOSE, r)


def signed_area_sql(r: str) -> str:
    """SQL for the signed area of closed ring `r` (positive when
    counter-clockwise), measured from its first vertex to limit
    cancellation at large coordinates."""
    return _sql(_SIGNED_AREA, r)


def layer_extent(layer: DataFrame, name: str | None = None) -> DataFrame:
    """Bounding box (w, s, e, n) over every vertex of every ring."""
    pts = layer.select(F.explode(F.flatten("rings")).alias("p"))
    agg = pts.agg(
        F.min("p.x").alias("w"), F.min("p.y").alias("s"), F.max("p.x").alias("e"), F.max("p.y").alias("n")
    )
    if name is not None:
        agg = agg.select(F.lit(name).alias("layer"), "*")
    return agg


def snap_extent(extent: DataFrame, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Move each bound outward onto the lattice's pixel edges; a bound on
    the lattice stays."""
    ox, oy = lattice.x0 % lattice.res, lattice.y0 % lattice.res
    others = [c for c in extent.columns if c not in ("w", "s", "e", "n")]
    return extent.select(
        *others,
        lattice.snap_down(F.col("w"), ox).alias("w"),
        lattice.snap_down(F.col("s"), oy).alias("s"),
        lattice.snap_up(F.col("e"), ox).alias("e"),
        lattice.snap_up(F.col("n"), oy).alias("n"),
    )


def ring_rows(layer: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ring: id, ring (position), pts (closed, consecutive
    repeats removed), plus `keep` columns."""
    keep = keep or []
    exploded = layer.select("id", *keep, F.posexplode("rings").alias("ring", "raw"))
    # Two steps, so the lambda below reads the closed ring as a column
    # instead of rebuilding it for every vertex.
    closed_rings = exploded.select("id", *keep, "ring", "raw", F.expr(closed("raw")).alias("_closed"))
    return closed_rings.select(
        "id", *keep, "ring", "raw", F.expr(_sql(_DEDUP, "_closed")).alias("pts"),
    )


def edge_rows(rings: DataFrame, pts: str = "pts", keep: list[str] | None = None) -> DataFrame:
    """One row per edge of each ring: x0, y0, x1, y1 and its index k."""
    keep = keep or []
    e = rings.select(
        *keep,
        F.expr(
            f"IF(size({pts}) < 2, array(), transform(sequence(0, size({pts}) - 2), "
            f"i -> named_struct('k', i, 'a', {pts}[i], 'b', {pts}[i + 1])))"
        ).alias("_e"),
    )
    # explode_outer keeps the optimizer from copying the edge expression into
    # an inferred non-empty filter; empty rings give one null row, dropped.
    return e.select(*keep, F.explode_outer("_e").alias("_e")).where(F.col("_e").isNotNull()).select(
        *keep,
        F.col("_e.k").alias("k"),
        F.col("_e.a.x").alias("x0"), F.col("_e.a.y").alias("y0"),
        F.col("_e.b.x").alias("x1"), F.col("_e.b.y").alias("y1"),
    )


def _bands(lo: Column, hi: Column, size: float) -> Column:
    """Indices of the bands of width `size` that [lo, hi] touches."""
    return F.sequence(F.floor(lo / size).cast("long"), F.floor(hi / size).cast("long"))


def inner_point(pts: str) -> Column:
    """A point inside a closed ring, null for a flat one: on a line between its two
    lowest vertex heights, halfway between the first two edges that cross it."""
    heights = f"array_sort(array_distinct(transform({pts}, p -> p.y)))"
    level = F.expr(f"get({heights}, 0) + (get({heights}, 1) - get({heights}, 0)) / 2")
    return F.get(F.transform(F.array(level), lambda y: F.get(F.transform(F.array(F.array_sort(F.filter(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(pts) - 2, F.lit(0))),
        lambda i: _crossing(F.get(pts, i), F.get(pts, i + 1), y)), lambda x: x.isNotNull()))),
        lambda xs: F.struct(((F.get(xs, F.lit(0)) + F.get(xs, F.lit(1))) / 2).alias("x"), y.alias("y"))), F.lit(0))), F.lit(0))


def _crossing(a: Column, b: Column, y: Column) -> Column:
    return F.when((a["y"] <= y) != (b["y"] <= y), a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]))


def ring_depths(layer: DataFrame, band: float = DEFAULT_BUCKET) -> DataFrame:
    """(id, ring, depth): how many larger rings of the same row contain the
    ring, by the even-odd crossing rule for a point inside it.

    Rings may touch, so a vertex can lie on another ring; a point inside the
    ring does not lie on a larger one.

    Edges are exploded into horizontal bands and joined with the probe
    points on (id, band), so only edges near a probe's scanline are tested.
    An odd depth marks a hole."""
    rings = ring_rows(layer)
    probes = rings.select(
        "id", F.col("ring").alias("probe_ring"),
        F.expr(f"abs({signed_area_sql('pts')})").alias("probe_area"), inner_point("pts").alias("p"),
    ).select("id", "probe_ring", "probe_area", F.col("p.x").alias("px"), F.col("p.y").alias("py")).where("px is not null")
    probes = probes.withColumn("band", F.floor(F.col("py") / band).cast("long"))
    sized = rings.withColumn("area", F.expr(f"abs({signed_area_sql('pts')})"))
    edges = edge_rows(sized, keep=["id", "ring", "area"]).where(F.col("y0") != F.col("y1"))
    edges = edges.withColumn("band", F.explode(_bands(F.least("y0", "y1"), F.greatest("y0", "y1"), band)))
    hits = probes.join(edges, ["id", "band"]).where(
        (F.col("ring") != F.col("probe_ring"))
        & (F.col("area") > F.col("probe_area"))
        & (F.least("y0", "y1") <= F.col("py"))
        & (F.col("py") < F.greatest("y0", "y1"))
    )
    xcross = F.col("x0") + (F.col("py") - F.col("y0")) * (F.col("x1") - F.col("x0")) / (F.col("y1") - F.col("y0"))
    per_ring = (
        hits.where(xcross > F.col("px"))
        .groupBy("id", "probe_ring", "ring")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") % 2 == 1)
        .groupBy("id", "probe_ring")
        .agg(F.count(F.lit(1)).alias("depth"))
    )
    base = rings.select("id", "ring")
    return base.join(
        per_ring.withColumnRenamed("probe_ring", "ring"), ["id", "ring"], "left"
    ).select("id", "ring", F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))


def ring_table(layer: DataFrame, keep: list[str] | None = None, band: float = DEFAULT_BUCKET) -> DataFrame:
    """One row per cleaned ring with its depth, signed area and a flag
    `is_hole` (odd depth)."""
    rings = ring_rows(layer, keep)
    depths = ring_depths(layer, band)
    return rings.join(depths, ["id", "ring"]).select(
        "*",
        F.expr(signed_area_sql("pts")).alias("signed_area"),
        (F.col("depth") % 2 == 1).alias("is_hole"),
    )


def orient_layer(layer: DataFrame, band: float = DEFAULT_BUCKET) -> DataFrame:
    """Layer with closed rings, consecutive repeats removed, shells
    counter-clockwise and holes clockwise (reversed rings keep their first
    vertex).  Attribute columns are kept; ring order is kept."""
    attrs = [c for c in layer.columns if c not in ("id", "rings")]
    rings = ring_table(layer.select("id", "rings"), band=band)
    wrong = (F.col("is_hole") & (F.col("signed_area") > 0)) | (~F.col("is_hole") & (F.col("signed_area") < 0))
    fixed = rings.select("id", "ring", F.when(wrong, F.reverse("pts")).otherwise(F.col("pts")).alias("pts"))
    regrouped = fixed.groupBy("id").agg(
        F.expr("transform(array_sort(collect_list(struct(ring, pts))), e -> e.pts)").alias("rings")
    )
    return layer.select("id", *attrs).join(regrouped, "id", "left").select(
        "id", *attrs, F.coalesce("rings", F.array().cast("array<array<struct<x:double,y:double>>>")).alias("rings")
    )


# ---------------------------------------------------------------- boxes

def _boxes(layer: DataFrame, id_name: str) -> DataFrame:
    pts = F.flatten("rings")
    return layer.select(
        F.col("id").alias(id_name),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("bw"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("bs"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("be"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("bn"),
    ).where(F.col("bw").isNotNull())


def _bucketed(df: DataFrame, w, s, e, n, size: float) -> DataFrame:
    return df.withColumn("bx", F.explode(_bands(w, e, size))).withColumn("by", F.explode(_bands(s, n, size)))


def box_pairs(a: DataFrame, b: DataFrame, size: float = DEFAULT_BUCKET) -> DataFrame:
    """(a_id, b_id, xl, xr, yb, yt): polygons whose closed boxes meet, with
    the box of the overlap.  Bucketed equi-join with the reference-point
    rule, so each pair appears once."""
    ba = _bucketed(_boxes(a, "a_id"), F.col("bw"), F.col("bs"), F.col("be"), F.col("bn"), size)
    bb = _bucketed(_boxes(b, "b_id"), F.col("bw"), F.col("bs"), F.col("be"), F.col("bn"), size)
    ba = ba.select("a_id", "bx", "by", F.col("bw").alias("aw"), F.col("bs").alias("as_"),
                   F.col("be").alias("ae"), F.col("bn").alias("an"))
    bb = bb.select("b_id", "bx", "by", F.col("bw").alias("bw_"), F.col("bs").alias("bs_"),
                   F.col("be").alias("be_"), F.col("bn").alias("bn_"))
    # A few wide polygons lie in very many buckets, so these are counted before the join.
    j = bounded_broadcast(ba).join(bb, ["bx", "by"])
    xl, xr = F.greatest("aw", "bw_"), F.least("ae", "be_")
    yb, yt = F.greatest("as_", "bs_"), F.least("an", "bn_")
    return j.where(
        (xl <= xr) & (yb <= yt)
        & (F.floor(xl / size) == F.col("bx")) & (F.floor(yb / size) == F.col("by"))
    ).select("a_id", "b_id", xl.alias("xl"), xr.alias("xr"), yb.alias("yb"), yt.alias("yt"))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))
