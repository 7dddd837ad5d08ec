"""Small inputs built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covertally.sources.tables import SCHEMAS

# The sixteen land-cover classes with code and major group, and the major
# group to land-use mapping, as used by the reports.
LEGEND_ROWS = [
    (11, "Water", "Open Water", None), (12, "Water", "Perennial Ice/Snow", None),
    (21, "Developed", "Developed, Open Space", None), (22, "Developed", "Developed, Low Intensity", None),
    (23, "Developed", "Developed, Medium Intensity", None), (24, "Developed", "Developed High Intensity", None),
    (31, "Barren", "Barren Land (Rock/Sand/Clay)", None), (41, "Forest", "Deciduous Forest", None),
    (42, "Forest", "Evergreen Forest", None), (43, "Forest", "Mixed Forest", None),
    (52, "Shrubland", "Shrub/Scrub", None), (71, "Herbaceous", "Grassland/Herbaceous", None),
    (81, "Planted/Cultivated", "Pasture/Hay", None), (82, "Planted/Cultivated", "Cultivated Crops", None),
    (90, "Wetlands", "Woody Wetlands", None), (95, "Wetlands", "Emergent Herbaceous Wetlands", None),
]
USE_ROWS = [
    ("Water", "Water"), ("Developed", "Urban"), ("Barren", "NV"), ("Forest", "NV"), ("Shrubland", "NV"),
    ("Herbaceous", "NV"), ("Planted/Cultivated", "Ag"), ("Wetlands", "Wetlands"),
]

# A histogram covering rounding ties, a trace, a cell and unit split between
# counties, an unclassified pixel, an empty label and each missing key.
HIST_ROWS = [
    (1, "001", 1, "045", 1, "10_20", 11, "", 29),
    (1, "001", 1, "045", 1, "10_20", 21, "", 71),
    (1, "001", 1, "045", 1, "10_20", 82, "", 100),
    (2, "013", 1, "045", 1, "10_20", 42, "", 999),
    (2, "013", 1, "045", 1, "10_20", 11, "", 1),
    (3, "115", 2, "160", 2, "9_21", 52, "", 6),
    (3, "115", 2, "160", 2, "9_21", 71, "", 2),
    (3, "115", 2, "160", 2, "9_21", 90, "", 1),
    (3, "115", 2, "160", 2, "9_21", None, "no data", 1),
    (3, "115", 3, "", 2, "9_21", 31, "", 5),
    (None, "no data", 2, "160", 2, "9_21", 41, "", 4),
    (1, "001", 1, "045", None, "no data", 81, "", 3),
    (1, "001", None, "no data", 1, "10_20", 11, "", 7),
]

# Raw lines of one legacy file: a comment, the header, two rows and a row
# withdrawn by a trailing comment.
LEGACY_LINES = [
    "# legacy areas",
    "zone,cell,total_m2,ag_m2,urban_m2,nv_m2,water_m2,has_ag,has_urban,has_nv,has_water",
    " 4501 , 10_20 ,200000,100000,50000,25000,25000,1,1,1,1",
    "101,3_4,40468.6,0,0,40468.6,0,0,0,1,0",
    "16058,9_21,9000,0,0,9000,0,0,0,1,0 # withdrawn",
]


def legend(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LEGEND_ROWS, SCHEMAS["cover_legend"])


def use_groups(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(USE_ROWS, SCHEMAS["use_groups"])


def hist(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(HIST_ROWS, SCHEMAS["cover_hist"])


def legacy_lines(spark: SparkSession) -> DataFrame:
    rows = [("r/zone_04501.csv", i + 1, line) for i, line in enumerate(LEGACY_LINES)]
    return spark.createDataFrame(rows, SCHEMAS["legacy_lines"])


def square(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def ring(*pts):
    out = [{"x": float(x), "y": float(y)} for x, y in pts]
    return out + [out[0]]


# Four shapes with areas and pixel counts worked out by hand on the lattice
# with edges at 15 mod 30.
SHAPES = {
    "square": [ring((15, 15), (135, 15), (135, 135), (15, 135)), ring((45, 45), (45, 75), (75, 75), (75, 45))],
    "ell": [ring((45, 45), (165, 45), (165, 75), (75, 75), (75, 165), (45, 165))],
    "triangle": [ring((15, 15), (195, 15), (15, 195))],
    "strip": [ring((135, 15), (195, 15), (195, 45), (135, 45))],
}
SHAPE_IDS = {"square": 1, "ell": 2, "triangle": 3, "strip": 4}


def shapes(spark: SparkSession, names) -> DataFrame:
    rows = [(SHAPE_IDS[n], n, SHAPES[n]) for n in names]
    return spark.createDataFrame(rows, "id bigint, cell string, rings array<array<struct<x:double,y:double>>>")
