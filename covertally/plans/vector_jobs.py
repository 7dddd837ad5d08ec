"""Jobs over the polygon layers: extents, orientation, areas, reprojection,
the county-unit intersects join, overlay areas and the zone directory.
Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertally.functions.albers import CALIFORNIA_ALBERS, CONUS_ALBERS, reproject_rings_sql
from covertally.functions.columns import county_number, whole_acres, zone_id, zone_label
from covertally.functions.lattice import DEFAULT_LATTICE
from covertally.operators import overlay as O
from covertally.operators import vector as V
from covertally.sources.catalog import publish, storage_root
from covertally.sources.tables import Tables

DEFAULT_STATE = "California"


def layers(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {"county": t.county_shapes, "unit": t.unit_shapes, "cell": t.cell_shapes}


def layer_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex bounding box of each polygon layer."""
    out = None
    for name, df in layers(spark, tables_dir).items():
        e = V.layer_extent(df, name)
        out = e if out is None else out.unionByName(e)
    return out


def snap_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layer boxes snapped outward onto the 30 m pixel lattice."""
    return V.snap_extent(layer_extent_job(spark, tables_dir), DEFAULT_LATTICE)


def read_polygons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three layers as one oriented table (layer, id, label, name, rings)."""
    ls = layers(spark, tables_dir)
    parts = [
        V.orient_layer(ls["county"].select("id", F.col("county").alias("label"), F.col("county_name").alias("name"), "rings")),
        V.orient_layer(ls["unit"].select("id", F.col("unit").alias("label"), F.col("unit_name").alias("name"), "rings")),
        V.orient_layer(ls["cell"].select("id", F.col("cell").alias("label"), F.lit(None).cast("string").alias("name"), "rings")),
    ]
    out = None
    for name, p in zip(["county", "unit", "cell"], parts):
        p = p.select(F.lit(name).alias("layer"), "id", "label", "name", "rings")
        out = p if out is None else out.unionByName(p)
    return out


def whole_acres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area of each county polygon in square metres and whole acres."""
    areas = O.polygon_areas(Tables(spark, tables_dir).county_shapes)
    return areas.select("id", "area_m2", whole_acres("area_m2").alias("acres"))


def reproject_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County polygons moved from the conterminous Albers system into the
    California Albers system, vertex by vertex."""
    counties = Tables(spark, tables_dir).county_shapes
    return counties.select("id", F.expr(reproject_rings_sql(CONUS_ALBERS, CALIFORNIA_ALBERS)).alias("rings"))


def county_unit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(county_id, unit_id, area) of county and unit polygons sharing a point."""
    t = Tables(spark, tables_dir)
    pairs = O.overlay_pairs(t.county_shapes, t.unit_shapes)
    return pairs.select(F.col("a_id").alias("county_id"), F.col("b_id").alias("unit_id"), "area")


def intersects_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County and unit polygon pairs sharing at least one point."""
    return county_unit_pairs(spark, tables_dir).select("county_id", "unit_id")


def overlay_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intersection area summed by county name, FIPS, unit code and unit name."""
    t = Tables(spark, tables_dir)
    pairs = county_unit_pairs(spark, tables_dir)
    c = t.county_shapes.select(F.col("id").alias("county_id"), "county_name", "county")
    u = t.unit_shapes.select(F.col("id").alias("unit_id"), "unit", "unit_name")
    return (
        pairs.join(c, "county_id").join(u, "unit_id")
        .groupBy("county_name", "county", "unit", "unit_name")
        .agg(F.sum("area").alias("area_m2"))
    )


def overlay_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlay areas by county and unit."""
    return overlay_area(spark, tables_dir)


def drop_slivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlay groups whose area rounds to at least one whole acre."""
    areas = overlay_area(spark, tables_dir).select("*", whole_acres("area_m2").alias("acres"))
    return areas.where(F.col("acres") > 0)


def zone_directory(areas: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Zones with names, labels and whole acres from overlay areas."""
    a = areas.select("*", whole_acres("area_m2").alias("acres")).where(
        (F.col("acres") > 0) & F.col("unit").isNotNull()
    )
    cn = county_number("county")
    return a.select(
        F.lit(state).alias("state"), "unit", "unit_name", cn.alias("county_number"), "county_name",
        F.concat("unit", cn).alias("zone"), zone_label("unit", "county_name").alias("label"), "acres",
    )


def zone_directory_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Zone directory; the overlay areas are stored as a table for reuse."""
    stored = publish(overlay_area(spark, tables_dir), storage_root(spark), "overlay_areas")
    return zone_directory(stored, state)


def cell_zone_overlay(cells: DataFrame, units: DataFrame, counties: DataFrame) -> DataFrame:
    """(cell, unit, county, zone, area_m2): exact area of each grid cell inside each unit and county.

    Polygons with the same labels are summed; groups of less than half an acre and units without a code are left out.
    """
    areas = O.triple_areas(cells, units.where("unit is not null"), counties)
    for layer, key, label in ((cells, "a_id", "cell"), (units, "b_id", "unit"), (counties, "c_id", "county")):
        areas = areas.join(layer.select(F.col("id").alias(key), label), key)
    areas = areas.groupBy("cell", "unit", "county").agg(F.sum("area").alias("area_m2")).where(whole_acres("area_m2") > 0)
    return areas.select("cell", "unit", "county", zone_id("unit", "county").alias("zone"), "area_m2")


def cell_zone_overlay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polygon counterpart of the pixel-counted zone-cell areas."""
    t = Tables(spark, tables_dir)
    return cell_zone_overlay(t.cell_shapes, t.unit_shapes, t.county_shapes)


def zone_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone id and label of every unit and county polygon that share at least one point."""
    t = Tables(spark, tables_dir)
    units = t.unit_shapes.select(F.col("id").alias("unit_id"), "unit")
    counties = t.county_shapes.select(F.col("id").alias("county_id"), "county", "county_name")
    met = intersects_join_job(spark, tables_dir).join(units, "unit_id").join(counties, "county_id")
    return met.select("unit_id", "county_id", "unit", "county", "county_name",
                      zone_id("unit", "county").alias("zone"), zone_label("unit", "county_name").alias("label"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state what the extent jobs return.

def _extent_sql(layer: str, table: str) -> str:
    return (f"SELECT '{layer}' AS layer, min(p.x) AS w, min(p.y) AS s, max(p.x) AS e, max(p.y) AS n "
            f"FROM (SELECT unnest(flatten(rings)) AS p FROM {table})")


LAYER_EXTENT_SQL = " UNION ALL ".join(
    _extent_sql(n, t) for n, t in [("county", "county_shapes"), ("unit", "unit_shapes"), ("cell", "cell_shapes")]
)
SNAP_EXTENT_SQL = f"""
SELECT layer, 30 * floor((w - 15) / 30) + 15 AS w, 30 * floor((s - 15) / 30) + 15 AS s,
       30 * ceil((e - 15) / 30) + 15 AS e, 30 * ceil((n - 15) / 30) + 15 AS n FROM ({LAYER_EXTENT_SQL})
"""
