"""Jobs from polygons and the classified raster to pixel sets, the joint
histogram and zone-cell areas.  Each takes (spark, tables_dir)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertally.functions.albers import CALIFORNIA_ALBERS, CONUS_ALBERS
from covertally.functions.columns import acres_or_null, fraction
from covertally.functions.lattice import DEFAULT_LATTICE, Lattice
from covertally.operators import histogram as H
from covertally.operators import raster as R
from covertally.operators.common import bounded_broadcast
from covertally.plans.histogram_jobs import zone_cell_areas
from covertally.plans.vector_jobs import overlay_area, zone_directory
from covertally.sources.attributes import attribute_legend
from covertally.sources.catalog import checkpoint_dir, publish, storage_root
from covertally.sources.exports import write_report
from covertally.sources.tables import Tables

#: The lattice of rasters in the state's own coordinate system.
STATE_LATTICE = Lattice(15.0, 15.0, 30.0)

def _layers(t: Tables) -> dict[str, tuple[DataFrame, Column]]:
    """Polygons and label of each layer; a unit polygon without a code is labelled ''."""
    return {
        "county": (t.county_shapes, F.col("county")),
        "unit": (t.unit_shapes, F.coalesce(F.col("unit"), F.lit(""))),
        "cell": (t.cell_shapes, F.col("cell")),
    }


def layer_spans(t: Tables, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Resolved spans (layer, id, label, row, c0, c1) of the county, unit
    and cell layers, rasterized in one pass."""
    return R.rasterize_layers(_layers(t), lattice)


def coverage_intervals(t: Tables, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame | None:
    """Label intervals of the three layers cut to the pixel window of the
    cell layer's box; None when there are no cells.  Checkpointed, because
    every raster job reads them more than once."""
    window = R.layer_window(t.cell_shapes, lattice)
    if window is None:
        return None
    checkpoint_dir(t.spark)
    iv = R.clip_intervals(R.label_intervals(layer_spans(t, lattice), R.LAYERS), *window)
    return iv.checkpoint()


def count_tiles(t: Tables, intervals: DataFrame, tiles: DataFrame, widths: list[int]) -> DataFrame:
    """Pixel counts of clean tiles per (county, unit, cell polygon, code).

    Pixels are counted by polygon id; the labels join the counts, not the pixels."""
    counts = R.count_slices(R.tile_slices(intervals, tiles, widths), [f"{name}_id" for name in R.LAYERS])
    columns = []
    for name, (layer, label) in _layers(t).items():
        labels = layer.groupBy(F.col("id").alias(f"{name}_id")).agg(F.max(label).alias(f"{name}_label"))
        counts = counts.join(bounded_broadcast(labels), f"{name}_id", "left")
        columns += [F.col(f"{name}_id").alias(f"{name}_cat"), F.coalesce(f"{name}_label", F.lit(H.NO_DATA)).alias(name)]
    return counts.select(*columns, F.col("code").cast("int").alias("code"), F.col("n").cast("long").alias("n"))


def zonal_histogram(t: Tables, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Pixel counts per (county, unit, cell polygon, code)."""
    spark = t.spark
    iv = coverage_intervals(t, lattice)
    empty = spark.createDataFrame(
        [], "county_cat bigint, county string, unit_cat bigint, unit string, cell_cat bigint, cell string, code int, n bigint")
    if iv is None:
        return empty
    widths = R.tile_widths(t.raster_tiles)
    if not widths:
        return empty
    return count_tiles(t, iv, R.clean_tiles(R.tiles_under(iv, t.raster_tiles, widths)), widths)


def zonal_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint histogram counted from the raster, stored as a table."""
    hist = zonal_histogram(Tables(spark, tables_dir))
    return publish(hist, storage_root(spark), "zonal_histogram")


def joint_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pixel counts per county, unit, cell and code label, with the
    class name of each code ('no data' when missing or unknown)."""
    t = Tables(spark, tables_dir)
    hist = zonal_histogram(t).groupBy("county", "unit", "cell", "code").agg(F.sum("n").cast("long").alias("n"))
    names = bounded_broadcast(t.cover_legend.select("code", F.col("class").alias("code_label")))
    return hist.join(names, "code", "left").select(
        "county", "unit", "cell", "code", F.coalesce("code_label", F.lit(H.NO_DATA)).alias("code_label"), "n"
    )


def raster_zone_areas(t: Tables) -> DataFrame:
    hist = zonal_histogram(t)
    return H.zone_cell_areas(hist, t.cover_legend, t.use_groups)


def raster_zone_areas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-cell areas straight from the raster and polygons, stored."""
    return publish(raster_zone_areas(Tables(spark, tables_dir)), storage_root(spark), "raster_zone_areas",
                   sort_by=["zone", "cell"])


def vector_raster_zone_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: whole acres from the polygon overlay beside acres counted
    from raster pixels."""
    t = Tables(spark, tables_dir)
    vec = zone_directory(overlay_area(spark, tables_dir)).groupBy("zone").agg(
        F.sum("acres").cast("long").alias("vector_acres"))
    ras = raster_zone_areas(t).groupBy("zone").agg(F.sum("total_m2").alias("_m2")).select(
        "zone", acres_or_null("_m2").alias("raster_acres"))
    return vec.join(ras, "zone", "full").where(F.col("zone").isNotNull()).select("zone", "vector_acres", "raster_acres")


def raster_pixels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pixel of every tile with its value (null for no data)."""
    return R.raster_pixels(Tables(spark, tables_dir).raster_tiles)


def rasterize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixels whose centre lies in a grid-cell polygon, with its id and label."""
    spans = R.rasterize(Tables(spark, tables_dir).cell_shapes, F.col("cell"))
    return R.expand_spans(spans).select("row", "col", "id", F.col("label").alias("cell"))


def align_raster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raster pixels inside the snapped extent of the grid-cell layer.
    Tiles outside the window are dropped by address, most of them in the scan."""
    t = Tables(spark, tables_dir)
    window = R.layer_window(t.cell_shapes)
    widths = R.tile_widths(t.raster_tiles)
    if window is None or not widths:
        return spark.createDataFrame([], "row int, col int, value int")
    (r0, r1), (c0, c1) = window
    w = F.col("width")
    tiles = t.raster_tiles.where(
        (F.col("tile_row") <= R.address_range((r0, r1), widths)[1])
        & F.col("tile_col").between(*R.address_range((c0, c1), widths))
        # A tile may have more rows than columns, so its last row depends on its values.
        & (F.col("tile_row") * w + F.size("values") / w - 1 >= r0)
    )
    px = R.raster_pixels(tiles)
    return px.where(F.col("row").between(r0, r1) & F.col("col").between(c0, c1))


def coverage_mask_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixels of the grid region held by a county, unit or cell polygon."""
    iv = coverage_intervals(Tables(spark, tables_dir))
    if iv is None:
        return spark.createDataFrame([], "row int, col int")
    return iv.select(F.col("row").cast("int").alias("row"),
                     F.explode(F.sequence("a", "b")).alias("col")).select("row", F.col("col").cast("int"))


def apply_mask_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raster pixels inside the coverage mask, values unchanged."""
    t = Tables(spark, tables_dir)
    iv = coverage_intervals(t)
    widths = R.tile_widths(t.raster_tiles)
    if iv is None or not widths:
        return spark.createDataFrame([], "row int, col int, value int")
    tiles = R.clean_tiles(R.tiles_under(iv, t.raster_tiles, widths))
    slices = R.tile_slices(iv.select("row", "a", "b"), tiles, widths)
    return R.slice_pixels(slices).select("row", "col", "value")


def reproject_raster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raster in the state's coordinate system, stored as tiles and read back as pixels."""
    tiles = Tables(spark, tables_dir).raster_tiles
    moved = R.reproject_tiles(tiles, DEFAULT_LATTICE, CONUS_ALBERS, STATE_LATTICE, CALIFORNIA_ALBERS)
    stored = publish(moved, storage_root(spark), "state_raster_tiles")
    return R.raster_pixels(stored).where("value is not null")


def crop_fraction_report(t: Tables, doc: str) -> DataFrame:
    """Pixels and share of each value of a crop map in each piece, for the values and labels of one attribute document.

    Fails if the document is absent or lists a value twice. Writes the rows as a long
    CSV, and as a wide one with a column for each value."""
    root, piece = storage_root(t.spark), ["cell", "unit", "county"]
    chosen = t.raster_attrs.where(F.col("doc") == doc)
    if chosen.isEmpty():
        raise ValueError(f"no attribute document named {doc}")
    legend = attribute_legend(chosen).select("value", "label")
    values = [row["value"] for row in legend.orderBy("value").collect()]  # the columns of the wide report
    if len(values) > len(set(values)):
        raise ValueError(f"{doc} lists a value twice")
    counts = zonal_histogram(t).groupBy(*piece, "code").agg(F.sum("n").cast("long").alias("n"))
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy(*piece)))
    rows = counts.join(F.broadcast(legend), F.col("code") == F.col("value")).select(
        *piece, "value", "label", "n", fraction("n", "total").alias("fraction"))
    rows = publish(rows, root, "crop_fractions")
    write_report(rows, root, "crop_fractions_long", rows.columns, order=[*piece, "value"])
    wide = rows.groupBy(*piece).pivot("value", values).agg(F.max("fraction"))
    write_report(wide, root, "crop_fractions_wide", wide.columns, order=piece)
    return rows


def crop_fraction_report_job(spark: SparkSession, tables_dir: str, doc: str = "crops_2013_30m.img.aux.xml") -> DataFrame:
    """The fraction report for the raster read as a crop map."""
    return crop_fraction_report(Tables(spark, tables_dir), doc)


LAND_USES = {"Ag": "ag_m2", "NV": "nv_m2", "Urban": "urban_m2", "Water": "water_m2", "Wetlands": "wetlands_m2"}


def zone_cover_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per zone and land use, area and share in two tables of zone-cell areas, and the change in share.

    The maps may cover different ground, so only shares are compared; what a map lacks is null."""
    def shares(areas: DataFrame, name: str) -> DataFrame:
        sums = areas.where("zone is not null").groupBy("zone").agg(
            F.sum("total_m2").alias("total"), *[F.sum(c).cast("long").alias(c) for c in LAND_USES.values()])
        uses = F.array(*[F.struct(F.lit(use).alias("land_use"), F.col(c).alias("m2")) for use, c in LAND_USES.items()])
        return sums.select("zone", "total", F.inline(uses)).select(
            "zone", "land_use", F.col("m2").alias(f"{name}_m2"), fraction("m2", "total").alias(f"{name}_share"))

    both = shares(old, "old").join(shares(new, "new"), ["zone", "land_use"], "full")
    return both.select("zone", "land_use", "old_m2", "new_m2", "old_share", "new_share",
                       (F.col("new_share") - F.col("old_share")).cast("decimal(7,2)").alias("change"))


def zone_cover_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the older histogram to the current raster."""
    return zone_cover_change(zone_cell_areas(spark, tables_dir), raster_zone_areas(Tables(spark, tables_dir)))


def zone_raster_vector_gap(check: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Raster-counted minus overlay acres of each zone, and whether they agree within a share of the latter."""
    raster, vector = (F.coalesce(F.col(c).cast("decimal(12,1)"), F.lit(0).cast("decimal(12,1)")) for c in ("raster_acres", "vector_acres"))
    share = F.lit(Decimal(str(tolerance)))
    return check.select("zone", "raster_acres", "vector_acres", (raster - vector).cast("decimal(13,1)").alias("gap_acres"),
                        (F.abs(raster - vector) <= share * vector).alias("within_tolerance"))


def zone_raster_vector_gap_job(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """The standing consistency report, stored as a table."""
    gaps = zone_raster_vector_gap(vector_raster_zone_check_job(spark, tables_dir), tolerance)
    return publish(gaps, storage_root(spark), "zone_raster_vector_gap")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state what the raster jobs return.  The polygon
# tests are brute force: every pixel centre of a polygon's box is tested
# against every edge crossing its row, independently of the span algorithm.

_X0, _Y0 = -2361585, 1240215

RASTER_PIXELS_SQL = """
WITH t AS (SELECT DISTINCT ON (tile_row, tile_col) * FROM raster_tiles
           WHERE width > 0 AND len("values") > 0 AND len("values") % width = 0),
p AS (SELECT tile_row, tile_col, width, unnest("values") AS v, unnest(range(len("values"))) AS i FROM t)
SELECT CAST(tile_row * width + i // width AS INT) AS row, CAST(tile_col * width + i % width AS INT) AS col,
       CASE WHEN v <> 0 THEN v END AS value FROM p
"""


def _inside_sql(table: str, label: str) -> str:
    """(id, label, row, col) of lattice pixels whose centre is inside, by
    brute-force crossing parity, keeping the highest id per pixel."""
    return f"""
(WITH rr AS (SELECT id, {label} AS label, unnest(rings) AS r0 FROM {table}),
r AS (SELECT id, label, CASE WHEN len(r0) > 0 AND r0[len(r0)] <> r0[1] THEN list_append(r0, r0[1]) ELSE r0 END AS r FROM rr),
e AS (SELECT id, label, r[i].x AS x0, r[i].y AS y0, r[i + 1].x AS x1, r[i + 1].y AS y1
      FROM (SELECT id, label, r, unnest(range(1, len(r))) AS i FROM r WHERE len(r) > 1)),
e2 AS (SELECT id, label, CASE WHEN y0 < y1 THEN x0 ELSE x1 END AS xl, least(y0, y1) AS yl,
              CASE WHEN y0 < y1 THEN x1 ELSE x0 END AS xh, greatest(y0, y1) AS yh FROM e WHERE y0 <> y1),
b AS (SELECT id, min(least(x0, x1)) AS bw, max(greatest(x0, x1)) AS be, min(least(y0, y1)) AS bs,
             max(greatest(y0, y1)) AS bn FROM e GROUP BY id),
rows_ AS (SELECT id, bw, be, unnest(range(CAST(floor((bs - ({_Y0})) / 30) AS BIGINT),
                                          CAST(ceil((bn - ({_Y0})) / 30) AS BIGINT) + 1)) AS row FROM b),
px AS (SELECT id, row, unnest(range(CAST(floor((bw - ({_X0})) / 30) AS BIGINT),
                                    CAST(ceil((be - ({_X0})) / 30) AS BIGINT) + 1)) AS col FROM rows_),
c AS (SELECT id, row, col, ({_X0}) + (col + 0.5) * 30 AS xc, ({_Y0}) + (row + 0.5) * 30 AS yc FROM px),
ins AS (SELECT c.id, c.row, c.col FROM c JOIN e2 ON c.id = e2.id AND e2.yl <= c.yc AND c.yc < e2.yh
        GROUP BY c.id, c.row, c.col
        HAVING SUM(CASE WHEN e2.xl + (c.yc - e2.yl) * (e2.xh - e2.xl) / (e2.yh - e2.yl) <= c.xc THEN 1 ELSE 0 END) % 2 = 1),
top AS (SELECT row, col, max(id) AS id FROM ins GROUP BY row, col)
SELECT top.id, l.label, top.row, top.col FROM top JOIN (SELECT DISTINCT id, label FROM rr) l ON top.id = l.id)
"""


RASTERIZE_SQL = f"""
SELECT CAST(row AS INT) AS row, CAST(col AS INT) AS col, id, label AS cell FROM {_inside_sql('cell_shapes', 'cell')}
"""
_WINDOW = f"""
win AS (SELECT CAST(floor((min(p.x) - ({_X0})) / 30) AS BIGINT) AS c0, CAST(ceil((max(p.x) - ({_X0})) / 30) AS BIGINT) - 1 AS c1,
               CAST(floor((min(p.y) - ({_Y0})) / 30) AS BIGINT) AS r0, CAST(ceil((max(p.y) - ({_Y0})) / 30) AS BIGINT) - 1 AS r1
        FROM (SELECT unnest(flatten(rings)) AS p FROM cell_shapes))
"""
COVERAGE_MASK_SQL = f"""
WITH {_WINDOW},
held AS (SELECT row, col FROM {_inside_sql('county_shapes', 'county')}
         UNION SELECT row, col FROM {_inside_sql('unit_shapes', "coalesce(unit, '')")}
         UNION SELECT row, col FROM {_inside_sql('cell_shapes', 'cell')})
SELECT CAST(row AS INT) AS row, CAST(col AS INT) AS col FROM held, win
WHERE row BETWEEN r0 AND r1 AND col BETWEEN c0 AND c1
"""
ALIGN_RASTER_SQL = f"""
WITH {_WINDOW}, px AS ({RASTER_PIXELS_SQL})
SELECT row, col, value FROM px, win WHERE row BETWEEN r0 AND r1 AND col BETWEEN c0 AND c1
"""
ZONAL_HISTOGRAM_SQL = f"""
WITH {_WINDOW}, px AS ({RASTER_PIXELS_SQL}),
co AS {_inside_sql('county_shapes', 'county')},
un AS {_inside_sql('unit_shapes', "coalesce(unit, '')")},
ce AS {_inside_sql('cell_shapes', 'cell')}
SELECT co.id AS county_cat, coalesce(co.label, 'no data') AS county,
       un.id AS unit_cat, coalesce(un.label, 'no data') AS unit,
       ce.id AS cell_cat, coalesce(ce.label, 'no data') AS cell,
       px.value AS code, CAST(count(*) AS BIGINT) AS n
FROM px CROSS JOIN win
LEFT JOIN co ON px.row = co.row AND px.col = co.col
LEFT JOIN un ON px.row = un.row AND px.col = un.col
LEFT JOIN ce ON px.row = ce.row AND px.col = ce.col
WHERE px.row BETWEEN r0 AND r1 AND px.col BETWEEN c0 AND c1
  AND (co.id IS NOT NULL OR un.id IS NOT NULL OR ce.id IS NOT NULL)
GROUP BY ALL
"""
APPLY_MASK_SQL = f"""
WITH px AS ({RASTER_PIXELS_SQL}), m AS ({COVERAGE_MASK_SQL})
SELECT px.row, px.col, px.value FROM px JOIN m ON px.row = m.row AND px.col = m.col
"""
JOINT_HISTOGRAM_SQL = f"""
WITH z AS ({ZONAL_HISTOGRAM_SQL})
SELECT z.county, z.unit, z.cell, z.code, coalesce(l.class, 'no data') AS code_label, CAST(sum(z.n) AS BIGINT) AS n
FROM z LEFT JOIN cover_legend l ON z.code = l.code
GROUP BY z.county, z.unit, z.cell, z.code, l.class
"""
