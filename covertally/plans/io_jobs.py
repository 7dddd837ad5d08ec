"""Jobs that read or write files: attribute legends, report exports,
per-zone exports, published tables, and the fraction reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from covertally.operators import histogram as H
from covertally.operators.audits import key_problems
from covertally.plans.histogram_jobs import ZONE_CELL_COLUMNS, zone_cell_areas
from covertally.sources.attributes import attribute_legend
from covertally.sources.catalog import checkpoint_dir, publish, storage_root
from covertally.sources.exports import read_per_zone, read_report_as_text, write_per_zone, write_report
from covertally.sources.features import feature_layers
from covertally.sources.tables import Tables


def attribute_legend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and label pairs from the raster attribute-table documents."""
    return attribute_legend(Tables(spark, tables_dir).raster_attrs)


def feature_layer_load(spark: SparkSession, path: str) -> DataFrame:
    """Polygon layers from GeoJSON files with one feature per line, stored as the table `feature_layers`."""
    return publish(feature_layers(spark.read.text(path)), storage_root(spark), "feature_layers")


def publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the zone-cell areas as the named table `zone_cell_areas_published`,
    replacing any earlier version atomically, and read it back."""
    return publish(zone_cell_areas(spark, tables_dir), storage_root(spark), "zone_cell_areas_published")


def write_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the major-level fractions (cell, unit, major, fraction) as CSV
    and read them back as text."""
    t = Tables(spark, tables_dir)
    longf = H.major_fractions(t.cover_hist, t.cover_legend).select(
        "cell", "unit", "major", F.col("fraction").cast("string").alias("fraction"))
    cols = ["cell", "unit", "major", "fraction"]
    path = write_report(longf, storage_root(spark), "major_fraction_report", cols)
    return read_report_as_text(spark, path, cols)


ZONE_CELL_SCHEMA = StructType(
    [StructField("zone", StringType()), StructField("cell", StringType())]
    + [StructField(c, LongType()) for c in ZONE_CELL_COLUMNS[2:8]]
    + [StructField(c, IntegerType()) for c in ZONE_CELL_COLUMNS[8:]]
)


def export_zones(spark: SparkSession, areas: DataFrame) -> DataFrame:
    """Write one CSV per zone and return (zone, rows) read back from the files."""
    path = write_per_zone(areas.select(*ZONE_CELL_COLUMNS), storage_root(spark), "zone_exports")
    back = read_per_zone(spark, path, ZONE_CELL_SCHEMA)
    return back.groupBy("zone").agg(F.count(F.lit(1)).alias("rows"))


def write_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone CSV export of the zone-cell areas; one row per zone written."""
    return export_zones(spark, zone_cell_areas(spark, tables_dir))


def _check_legend(legend: DataFrame) -> None:
    bad = key_problems(legend, "cover_legend", "code").limit(1).collect()
    if bad:
        raise ValueError(f"legend code is {bad[0]['problem']}: {bad[0]['value']}")


def cover_fraction_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Major and class fractions per piece, long and wide.

    One grouped aggregation of the histogram gives every piece's total and
    its count per major and per class; it is checkpointed in ranges of cell
    and unit and feeds all four exports, which only sort inside these ranges.
    Writes, per level, a long CSV (cell, unit, category,
    fraction) and a wide CSV (one column per category, empty where absent),
    ordered by cell, unit and category; returns the long rows of both
    levels."""
    t = Tables(spark, tables_dir)
    legend = t.cover_legend
    _check_legend(legend)
    root = storage_root(spark)
    checkpoint_dir(spark)
    levels = {"major": H.majors_of(legend), "class": H.classes_of(legend)}
    wide = H.category_wide(t.cover_hist, H.code_lookup(legend), levels).repartitionByRange("cell", "unit").checkpoint()
    longf = H.wide_to_long(wide, levels, with_level=True).select(
        "level", *H.PIECE, "category", "n", "fraction")
    for level, cats in levels.items():
        rows = longf.where(F.col("level") == level)
        write_report(rows, root, f"{level}_fractions_long", ["cell", "unit", "category", "fraction"],
                     order=["cell", "unit", "category"], in_ranges=True)
        wide_level = H.wide_fractions(wide, level, cats)
        write_report(wide_level, root, f"{level}_fractions_wide", wide_level.columns,
                     order=["cell", "unit", "county"], in_ranges=True)
    return longf
