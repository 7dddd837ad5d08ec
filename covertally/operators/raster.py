"""Raster operators: tiles to pixels, polygons to pixel spans, the label
intervals of three layers, and the joint histogram.

The classified raster is stored as square tiles `(tile_row, tile_col,
width, values)`.  Polygons are never expanded to one row per pixel before
they meet the raster.  Instead:

1. each layer is rasterized into *spans*: runs of columns in one pixel row
   whose centres lie inside one polygon (scanline crossings of the edges,
   paired by the even-odd rule);
2. overlaps inside a layer are resolved in favour of the highest id;
3. the spans of the county, unit and cell layers are merged per pixel row
   into *intervals* with a constant (county, unit, cell) triple, using a
   running window over span starts;
4. intervals are cut at tile borders and equi-joined with the tiles on the
   tile address, so each joined row holds one slice of one tile row; the
   slice is exploded and counted with map-side partial aggregation.

Only step 4 touches pixel-sized data, once, after a join whose other side
is a small fraction of the raster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertally.functions.albers import Albers, reproject_point_sql
from covertally.functions.lattice import DEFAULT_LATTICE, Lattice
from covertally.operators import vector as V
from covertally.operators.common import bounded_broadcast

NO_DATA = "no data"


# ---------------------------------------------------------------- tiles

def well_formed(tiles: DataFrame) -> Column:
    """True for tiles whose value count is a positive multiple of width."""
    n = F.size("values")
    return (F.col("width") > 0) & (n > 0) & (n % F.col("width") == 0)


def clean_tiles(tiles: DataFrame) -> DataFrame:
    """Well-formed tiles, one per address (repeated addresses hold copies).

    Repeated addresses are found from the address columns alone, so only the
    few tiles that have one are shuffled and sorted with their pixels."""
    address = ["tile_row", "tile_col"]
    repeated = bounded_broadcast(tiles.groupBy(*address).count().where(F.col("count") > 1).select(*address))
    good = tiles.where(well_formed(tiles))
    return good.join(repeated, address, "left_anti").select(*tiles.columns).unionByName(
        good.join(repeated, address, "left_semi").dropDuplicates(address).select(*tiles.columns))


def raster_pixels(tiles: DataFrame) -> DataFrame:
    """One row per pixel of every tile present: (row, col, value), with the
    no-data value 0 as null."""
    t = clean_tiles(tiles)
    e = t.select("tile_row", "tile_col", "width", F.posexplode("values").alias("i", "v"))
    w = F.col("width").cast("long")
    return e.select(
        (F.col("tile_row") * w + F.floor(F.col("i") / w)).cast("int").alias("row"),
        (F.col("tile_col") * w + F.col("i") % w).cast("int").alias("col"),
        F.when(F.col("v") != 0, F.col("v")).alias("value"),
    )


def tile_widths(tiles: DataFrame) -> list[int]:
    """Distinct tile widths, read from the width column alone."""
    return sorted(r[0] for r in tiles.select("width").where("width > 0").distinct().collect())


def address_range(ends: tuple[int, int], widths: list[int]) -> tuple[int, int]:
    """First and last tile row (or column) that can hold pixel rows (or columns) `ends`."""
    return min(ends[0] // w for w in widths), max(ends[1] // w for w in widths)


def tiles_under(iv: DataFrame, tiles: DataFrame, widths: list[int]) -> DataFrame:
    """Tiles in the box of the (stored) intervals, by plain address ranges that reach the scan."""
    box = iv.agg(F.min("row"), F.max("row"), F.min("a"), F.max("b")).first()
    if box[0] is None:
        return tiles.where(F.lit(False))
    return tiles.where(F.col("tile_row").between(*address_range(box[:2], widths))
                       & F.col("tile_col").between(*address_range(box[2:], widths)))


# ---------------------------------------------------------------- spans

def stacked_spans(layers: DataFrame, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Rasterize polygons of one or more layers into spans (layer, id,
    label, row, c0, c1).  `layers` has columns layer, id, label, rings.

    A pixel is inside when its centre, nudged by (e, e*e) for vanishing
    e > 0, is inside by the even-odd rule: an edge crosses pixel row r when
    its lower end is at or below the row's centre line and its upper end
    above; crossings are computed from the lower end so neighbours sharing
    an edge agree; sorted crossings pair up as [xa, xb), covering the
    columns whose centres lie in that range.  All layers go through the
    same stages together, keyed by `layer`."""
    rings = V.ring_rows(layers.select("id", "layer", "label", "rings"), keep=["layer", "label"])
    edges = V.edge_rows(rings, keep=["layer", "id", "label"]).where(F.col("y0") != F.col("y1"))
    # Edges fan out into one row per pixel row they cross; spread them over
    # the cluster first, since a polygon file may arrive as a single split.
    edges = edges.repartition("layer", "id", "k")
    lower = F.col("y0") < F.col("y1")
    e = edges.select(
        "layer", "id", "label",
        F.when(lower, F.col("x0")).otherwise(F.col("x1")).alias("xl"),
        F.when(lower, F.col("y0")).otherwise(F.col("y1")).alias("yl"),
        F.when(lower, F.col("x1")).otherwise(F.col("x0")).alias("xh"),
        F.when(lower, F.col("y1")).otherwise(F.col("y0")).alias("yh"),
    )
    r0 = lattice.row_of_crossing(F.col("yl"))
    r1 = lattice.row_of_crossing(F.col("yh")) - 1
    e = e.where(r1 >= r0).select("*", F.explode(F.sequence(r0, r1)).alias("row"))
    yc = lattice.centre_y(F.col("row"))
    x = F.col("xl") + (yc - F.col("yl")) * (F.col("xh") - F.col("xl")) / (F.col("yh") - F.col("yl"))
    crossings = e.select("layer", "id", "label", "row", x.alias("x"))
    paired = crossings.groupBy("layer", "id", "label", "row").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    spans = paired.select(
        "layer", "id", "label", "row",
        F.explode(F.expr("transform(sequence(0, CAST(size(xs) / 2 AS INT) - 1), k -> named_struct('a', xs[2 * k], 'b', xs[2 * k + 1]))")
                  ).alias("p"),
    ).where(F.size("xs") >= 2)
    c0 = lattice.col_of_crossing(F.col("p.a"))
    c1 = lattice.col_of_crossing(F.col("p.b")) - 1
    return spans.select(
        "layer", "id", "label", F.col("row").cast("long").alias("row"), c0.alias("c0"), c1.alias("c1")
    ).where(F.col("c1") >= F.col("c0"))


def layer_spans(layer: DataFrame, label: Column, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Spans (id, label, row, c0, c1) of one layer (see `stacked_spans`)."""
    tagged = layer.select(F.lit("_").alias("layer"), "id", label.alias("label"), "rings")
    return stacked_spans(tagged, lattice).drop("layer")


def resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Disjoint spans per layer and row where overlapping polygons of one
    layer give each pixel to the highest id.

    Spans are grouped per (layer, row) into clusters of mutually overlapping
    runs (a running maximum of span ends).  A cluster of one span, the
    normal case, is kept as is; only pixels of clusters with several spans
    are expanded, decided by the maximum id, and folded back into runs.
    Without a `layer` column all spans form one layer."""
    tagged = "layer" in spans.columns
    s = spans if tagged else spans.withColumn("layer", F.lit("_"))
    order = Window.partitionBy("layer", "row").orderBy("c0", "c1", "id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = s.withColumn("_reach", F.max("c1").over(before))
    marked = marked.withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("c0") > F.col("_reach")), 1).otherwise(0)
    ).withColumn("_cluster", F.sum("_new").over(upto))
    marked = marked.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("layer", "row", "_cluster")))
    single = marked.where(F.col("_size") == 1).select("layer", "id", "label", "row", "c0", "c1")
    multi = marked.where(F.col("_size") > 1)
    pix = multi.select("layer", "id", "label", "row", F.explode(F.sequence("c0", "c1")).alias("col"))
    win = pix.groupBy("layer", "row", "col").agg(F.max(F.struct("id", "label")).alias("w"))
    win = win.select("layer", F.col("w.id").alias("id"), F.col("w.label").alias("label"), "row", "col")
    run = F.col("col") - F.row_number().over(Window.partitionBy("layer", "row", "id").orderBy("col"))
    runs = win.withColumn("_run", run).groupBy("layer", "id", "label", "row", "_run").agg(
        F.min("col").alias("c0"), F.max("col").alias("c1")
    ).drop("_run")
    out = single.unionByName(runs)
    return out if tagged else out.drop("layer")


def rasterize(layer: DataFrame, label: Column, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Resolved spans (id, label, row, c0, c1) of one layer."""
    return resolve_overlaps(layer_spans(layer, label, lattice))


def rasterize_layers(layers: dict[str, tuple[DataFrame, Column]], lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Resolved spans (layer, id, label, row, c0, c1) of several layers,
    computed in one pass: {name: (polygons, label column)}."""
    stacked = None
    for name, (df, label) in layers.items():
        part = df.select(F.lit(name).alias("layer"), "id", label.alias("label"), "rings")
        stacked = part if stacked is None else stacked.unionByName(part)
    return resolve_overlaps(stacked_spans(stacked, lattice))


def expand_spans(spans: DataFrame) -> DataFrame:
    """One row per pixel of each span: (row, col, id, label)."""
    return spans.select(
        F.col("row").cast("int").alias("row"),
        F.explode(F.sequence("c0", "c1")).alias("col"),
        "id", "label",
    ).select("row", F.col("col").cast("int").alias("col"), "id", "label")


# ---------------------------------------------------------------- intervals

LAYERS = ["county", "unit", "cell"]


def label_intervals(spans: DataFrame, names: list[str]) -> DataFrame:
    """Merge resolved spans (layer, id, row, c0, c1) of the layers `names`
    into intervals (row, a, b) with, per layer, the holding polygon
    `<layer>_id` (null where none holds the pixels).  Intervals held by no
    layer are dropped.

    Every span start and every span end + 1 is a boundary; between two
    consecutive boundaries each layer is constant.  A running `last(...
    ignorenulls)` over span starts per row finds, at each boundary, the
    latest span of each layer that started at or before it."""
    payload = "struct<c1:bigint,id:bigint>"
    here = F.struct(F.col("c1").alias("c1"), F.col("id").alias("id"))
    none = F.lit(None).cast(payload)
    # One pass per span: its start (carrying the span) and two boundaries,
    # at the start and one past the end.
    ev = F.array(
        F.struct(F.col("c0").alias("pos"), F.lit(0).alias("kind"), here.alias("span")),
        F.struct(F.col("c0").alias("pos"), F.lit(1).alias("kind"), none.alias("span")),
        F.struct((F.col("c1") + 1).alias("pos"), F.lit(1).alias("kind"), none.alias("span")),
    )
    events = spans.select("row", "layer", F.explode(ev).alias("ev")).select(
        "row", F.col("ev.pos").alias("pos"), F.col("ev.kind").alias("kind"),
        *[F.when(F.col("layer") == n, F.col("ev.span")).otherwise(none).alias(f"_s_{n}") for n in names],
    )
    w = Window.partitionBy("row").orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cur = events.select(
        "row", "pos", "kind",
        *[F.last(f"_s_{n}", ignorenulls=True).over(w).alias(f"_c_{n}") for n in names],
    ).where(F.col("kind") == 1)
    nxt = F.lead("pos").over(Window.partitionBy("row").orderBy("pos"))
    iv = cur.select("*", nxt.alias("_next")).where(F.col("_next").isNotNull() & (F.col("_next") > F.col("pos")))
    cols = [F.col("row"), F.col("pos").alias("a"), (F.col("_next") - 1).alias("b")]
    held = []
    for n in names:
        live = F.col(f"_c_{n}.c1") >= F.col("pos")
        cols.append(F.when(live, F.col(f"_c_{n}.id")).alias(f"{n}_id"))
        held.append(live)
    any_held = held[0]
    for h in held[1:]:
        any_held = any_held | h
    return iv.where(F.coalesce(any_held, F.lit(False))).select(*cols)


def clip_intervals(iv: DataFrame, rows: tuple[int, int], cols: tuple[int, int]) -> DataFrame:
    """Intervals cut to a pixel window (inclusive row and column bounds)."""
    a = F.greatest("a", F.lit(cols[0]))
    b = F.least("b", F.lit(cols[1]))
    others = [c for c in iv.columns if c not in ("a", "b")]
    return iv.where(F.col("row").between(rows[0], rows[1])).select(
        *[c for c in others if c == "row"], a.alias("a"), b.alias("b"), *[c for c in others if c != "row"]
    ).where(F.col("a") <= F.col("b"))


def pixel_window(extent_row, lattice: Lattice = DEFAULT_LATTICE) -> tuple[tuple[int, int], tuple[int, int]]:
    """Inclusive (row, col) bounds of the pixels whose squares share area
    with the box (w, s, e, n)."""
    import math

    w, s, e, n = extent_row
    res = lattice.res
    c_lo = math.floor((w - lattice.x0) / res)
    c_hi = math.ceil((e - lattice.x0) / res) - 1
    r_lo = math.floor((s - lattice.y0) / res)
    r_hi = math.ceil((n - lattice.y0) / res) - 1
    return (r_lo, r_hi), (c_lo, c_hi)


def intervals_near(iv: DataFrame, tiles: DataFrame) -> DataFrame:
    """Intervals cut to the box of some well-formed (stored) tiles."""
    w = F.col("width").cast("long")
    row, col = F.col("tile_row") * w, F.col("tile_col") * w
    box = tiles.agg(F.min(row), F.max(row + w - 1), F.min(col), F.max(col + w - 1)).first()
    return clip_intervals(iv, box[:2], box[2:])


def layer_window(layer: DataFrame, lattice: Lattice = DEFAULT_LATTICE):
    """Pixel window of a layer's vertex box (four numbers to the driver)."""
    ext = V.layer_extent(layer).collect()[0]
    if ext["w"] is None:
        return None
    return pixel_window((ext["w"], ext["s"], ext["e"], ext["n"]), lattice)


# ---------------------------------------------------------------- tiles x intervals

def tile_slices(iv: DataFrame, tiles: DataFrame, widths: list[int]) -> DataFrame:
    """Join intervals with the tiles holding them.  Each output row is one
    interval cut to one tile row, with the matching slice of the tile's
    values in `vals` and its first column in `a`."""
    pieces = None
    for wd in widths:
        p = iv.select(
            "*",
            F.lit(wd).alias("width"),
            F.floor(F.col("row") / wd).cast("int").alias("tile_row"),
            F.explode(F.sequence(F.floor(F.col("a") / wd), F.floor(F.col("b") / wd))).alias("_tc"),
        ).withColumn("tile_col", F.col("_tc").cast("int")).drop("_tc")
        pieces = p if pieces is None else pieces.unionByName(p)
    lo = F.greatest("a", F.col("tile_col") * F.col("width"))
    hi = F.least("b", F.col("tile_col") * F.col("width") + F.col("width") - 1)
    pieces = pieces.select(*[c for c in pieces.columns if c not in ("a", "b")], lo.alias("a"), hi.alias("b"))
    # There are many more pieces than tiles, so they are counted before the join.
    pieces = bounded_broadcast(pieces.withColumnRenamed("width", "_piece_width"))
    j = pieces.join(tiles.select("tile_row", "tile_col", "width", "values"), ["tile_row", "tile_col"]).where(
        F.col("width") == F.col("_piece_width")).drop("_piece_width")
    offset = (F.col("row") - F.col("tile_row") * F.col("width")) * F.col("width") + (
        F.col("a") - F.col("tile_col") * F.col("width")
    )
    length = F.col("b") - F.col("a") + 1
    j = j.where(offset + length <= F.size("values"))
    keep = [c for c in j.columns if c not in ("values", "tile_row", "tile_col", "width")]
    return j.select(*keep, F.slice("values", (offset + 1).cast("int"), length.cast("int")).alias("vals"))


def slice_pixels(slices: DataFrame) -> DataFrame:
    """One row per pixel of each slice: (row, col, value) plus label columns."""
    keep = [c for c in slices.columns if c not in ("row", "a", "b", "vals")]
    # Slices are never empty (a <= b), so the outer explode yields the same
    # rows while keeping the slice expression out of the join condition.
    e = slices.select("row", "a", *keep, F.posexplode_outer("vals").alias("i", "v"))
    return e.select(
        F.col("row").cast("int").alias("row"),
        (F.col("a") + F.col("i")).cast("int").alias("col"),
        F.when(F.col("v") != 0, F.col("v")).alias("value"),
        *keep,
    )


def count_slices(slices: DataFrame, keys: list[str]) -> DataFrame:
    """Pixel counts per `keys` and code (null for no data)."""
    e = slices.select(*keys, F.explode_outer("vals").alias("v"))
    return e.select(*keys, F.when(F.col("v") != 0, F.col("v")).alias("code")).groupBy(*keys, "code").agg(
        F.count(F.lit(1)).alias("n")
    )


# ---------------------------------------------------------------- projection

#: Side, in pixels, of the new tiles, in which positions are interpolated.
BLOCK = 64


def _weights() -> np.ndarray:
    """(pixel, node): quadratic weights of a block's first, middle and last pixel centre."""
    at, half = np.arange(BLOCK, dtype=np.float64), (BLOCK - 1) / 2
    return np.stack([(at - half) * (at - 2 * half) / 2, at * (2 * half - at), at * (at - half) / 2], axis=1) / half**2


def _sample(src: Lattice):
    """Values of a tile in a block of new pixels, given where nine of their centres lie; 0 outside the tile."""
    weights = _weights()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(first, BLOCK)
                tile_row, tile_col, width = (batch.column(c).to_numpy()[:, None, None].astype(np.int64) for c in ("tile_row", "tile_col", "width"))
                values, back = batch.column("values"), batch.column("back").flatten()
                begin, size = values.offsets.to_numpy()[:-1, None, None] - values.offsets[0].as_py(), np.diff(values.offsets.to_numpy())[:, None, None]
                x, y = (np.einsum("ui,nij,vj->nvu", weights, np.asarray(back.field(k)).reshape(-1, 3, 3), weights) for k in range(2))
                column = np.floor((x - src.x0) / src.res).astype(np.int64) - tile_col * width
                row = np.floor((y - src.y0) / src.res).astype(np.int64) - tile_row * width
                held = (column >= 0) & (column < width) & (row >= 0) & (row * width < size)
                out = np.zeros(held.shape, dtype=np.int32)
                out[held] = np.asarray(values.flatten())[(begin + row * width + column)[held]]
                some = np.flatnonzero(out.any(axis=(1, 2)))
                ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * BLOCK * BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(some)) for c in ("by", "bx")]
                    + [pa.ListArray.from_arrays(ends, pa.array(out[some].reshape(-1)))], ["tile_row", "tile_col", "values"])

    return sample


def reproject_tiles(tiles: DataFrame, src: Lattice, src_system: Albers, dst: Lattice, dst_system: Albers) -> DataFrame:
    """Square tiles (tile_row, tile_col, width, values) of a raster moved into another coordinate system.

    Each new pixel takes the value of the old one that holds its centre, and 0
    without one. An old tile finds the new tiles near it, whose pixel centres are
    projected back: exactly at nine points of each, and interpolated in between,
    which is off by less than a millimetre. Only the parts of a new tile that come
    from different old ones are shuffled, to be laid over each other."""
    w, res = F.col("width"), F.lit(src.res)
    west, south = F.lit(src.x0) + F.col("tile_col") * w * res, F.lit(src.y0) + F.col("tile_row") * w * res
    t = clean_tiles(tiles).select("*", west.alias("west"), south.alias("south"), (F.size("values") / w).alias("height"))
    # The box of the moved tile, from its corners and the middles of its sides, which bend a little.
    around = [F.struct((F.col("west") + i * w * res).alias("x"), (F.col("south") + j * F.col("height") * res).alias("y"))
              for i in (0.0, 0.5, 1.0) for j in (0.0, 0.5, 1.0)]
    t = t.select("*", F.array(*around).alias("around"))
    t = t.select("*", F.expr(f"transform(around, p -> {reproject_point_sql(src_system, dst_system, 'p')})").alias("moved"))
    bend = 1 + F.greatest(w, "height") * F.greatest(w, "height") * 1e-6
    for name, axis, origin in (("by", "y", dst.y0), ("bx", "x", dst.x0)):
        low, high = ((end(F.col("moved")[axis]) - origin) / dst.res for end in (F.array_min, F.array_max))
        t = t.withColumn(name, F.explode(F.sequence(F.floor((low - bend) / BLOCK).cast("int"), F.floor((high + bend) / BLOCK).cast("int"))))
    offsets = (0.5, BLOCK / 2, BLOCK - 0.5)
    nodes = [F.struct((F.lit(dst.x0) + (F.col("bx") * BLOCK + i) * dst.res).alias("x"), (F.lit(dst.y0) + (F.col("by") * BLOCK + j) * dst.res).alias("y"))
             for i in offsets for j in offsets]
    t = t.select("tile_row", "tile_col", "width", "values", "by", "bx", F.array(*nodes).alias("nodes"))
    back = F.expr(f"transform(nodes, p -> {reproject_point_sql(dst_system, src_system, 'p')})").alias("back")
    parts = t.select("tile_row", "tile_col", "width", "values", "by", "bx", back).mapInArrow(
        _sample(src), "tile_row int, tile_col int, values array<int>")
    parts = parts.groupBy("tile_row", "tile_col").agg(F.collect_list("values").alias("parts"))
    laid = F.reduce(F.slice("parts", 2, F.size("parts")), F.col("parts")[0], lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y)))
    return parts.select("tile_row", "tile_col", F.lit(BLOCK).alias("width"), laid.alias("values"))


# ---------------------------------------------------------------- alignment

def resample_nearest(pixels: DataFrame, src: Lattice, dst: Lattice,
                     rows: tuple[int, int], cols: tuple[int, int]) -> DataFrame:
    """Sample a raster on lattice `src` at the pixel centres of lattice
    `dst` inside an inclusive (row, col) window: nearest neighbour, each
    target pixel takes the value of the source pixel holding its centre.

    Target pixels are generated per row of the window and matched to their
    source address with an equi-join, so no range join is needed; target
    pixels whose source pixel is absent give no row."""
    spark = pixels.sparkSession
    target_rows = spark.range(rows[0], rows[1] + 1).select(F.col("id").alias("row"))
    target = target_rows.select("row", F.explode(F.sequence(F.lit(cols[0]), F.lit(cols[1]))).alias("col"))
    xc = F.lit(dst.x0) + (F.col("col").cast("double") + 0.5) * F.lit(dst.res)
    yc = F.lit(dst.y0) + (F.col("row").cast("double") + 0.5) * F.lit(dst.res)
    addressed = target.select(
        F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"),
        F.floor((yc - F.lit(src.y0)) / F.lit(src.res)).cast("int").alias("_sr"),
        F.floor((xc - F.lit(src.x0)) / F.lit(src.res)).cast("int").alias("_sc"),
    )
    source = pixels.select(F.col("row").alias("_sr"), F.col("col").alias("_sc"), "value")
    return addressed.join(source, ["_sr", "_sc"]).select("row", "col", "value")
