"""Explicit schemas of the input tables and a reader that applies them.

Nothing is inferred from the files: every table is read with the schema
declared here, so a column whose type drifts fails the read instead of
silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RINGS = "array<array<struct<x:double,y:double>>>"

SCHEMAS = {
    "cover_legend": "code int, major string, class string, description string",
    "use_groups": "major string, land_use string",
    "cover_hist": (
        "county_cat int, county string, unit_cat int, unit string, "
        "cell_cat int, cell string, code int, code_label string, n bigint"
    ),
    "legacy_lines": "file string, line_no int, line string",
    "county_shapes": f"id bigint, county_name string, county string, rings {RINGS}",
    "unit_shapes": f"id bigint, unit string, unit_name string, rings {RINGS}",
    "cell_shapes": f"id bigint, cell string, rings {RINGS}",
    "raster_tiles": "tile_row int, tile_col int, width int, values array<int>",
    "raster_attrs": "doc string, xml string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)


def lookup_table(spark: SparkSession, pairs, schema: str = "major string, land_use string") -> DataFrame:
    """A small lookup (such as major group to land use) from literal pairs."""
    return spark.createDataFrame(list(pairs), schema)
