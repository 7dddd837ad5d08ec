"""Jobs over the joint pixel histogram: cleaning, fractions, crosstabs and
the zone-cell area report.  Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertally.functions.columns import county_number, scientific
from covertally.operators import histogram as H
from covertally.sources.catalog import publish, storage_root
from covertally.sources.tables import Tables

ZONE_CELL_COLUMNS = [
    "zone", "cell", "total_m2", "ag_m2", "urban_m2", "nv_m2", "water_m2", "wetlands_m2",
    "has_ag", "has_urban", "has_nv", "has_water", "has_wetlands",
]


def drop_null_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram rows whose county, unit and cell polygon ids are all present."""
    return H.drop_null_keys(Tables(spark, tables_dir).cover_hist)


def drop_sentinels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram rows without placeholder labels."""
    return H.drop_sentinels(Tables(spark, tables_dir).cover_hist)


def counts_to_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each histogram row's count as square metres of 30 m pixels."""
    return H.counts_to_area(Tables(spark, tables_dir).cover_hist)


def piece_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total pixels per piece, unclassified pixels included."""
    return H.piece_totals(Tables(spark, tables_dir).cover_hist)


def attach_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every histogram row with its piece total."""
    return H.attach_totals(Tables(spark, tables_dir).cover_hist)


def attach_legend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram rows with legend major and class."""
    t = Tables(spark, tables_dir)
    return H.attach_legend(t.cover_hist, t.cover_legend)


def reclassify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram rows with major group and land use."""
    t = Tables(spark, tables_dir)
    return H.reclassify(t.cover_hist, t.cover_legend, t.use_groups)


def fraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each code in its piece."""
    return H.code_fractions(Tables(spark, tables_dir).cover_hist)


def major_fractions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per piece and major group."""
    t = Tables(spark, tables_dir)
    return H.major_fractions(t.cover_hist, t.cover_legend)


def class_fractions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per piece and class."""
    t = Tables(spark, tables_dir)
    return H.class_fractions(t.cover_hist, t.cover_legend)


def major_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide major-group fractions per valid piece."""
    t = Tables(spark, tables_dir)
    return H.fraction_crosstab(t.cover_hist, t.cover_legend, "major")


def class_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide class fractions per valid piece."""
    t = Tables(spark, tables_dir)
    return H.fraction_crosstab(t.cover_hist, t.cover_legend, "class")


def land_use_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixel counts per piece and land use."""
    t = Tables(spark, tables_dir)
    return H.land_use_counts(t.cover_hist, t.cover_legend, t.use_groups)


def land_use_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five land-use count columns per valid piece, null where absent."""
    t = Tables(spark, tables_dir)
    return H.land_use_crosstab(t.cover_hist, t.cover_legend, t.use_groups)


def fill_absent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five land-use count columns per valid piece, 0 where absent."""
    return H.fill_absent(land_use_crosstab_job(spark, tables_dir))


def presence_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 presence of each land use per valid piece."""
    wide = land_use_crosstab_job(spark, tables_dir)
    flagged = H.presence_flags(wide)
    return flagged.select("cell", "unit", "county", "has_ag", "has_urban", "has_nv", "has_water", "has_wetlands")


def order_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-use counts numbered in report order (county, unit, cell, land use)."""
    counts = land_use_counts_job(spark, tables_dir)
    return H.ordered_report(counts, ["county", "unit", "cell", "land_use"]).select(
        "pos", "county", "unit", "cell", "land_use", "n"
    )


def unit_cell_fractions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Major fractions per (cell, unit), all counties pooled."""
    t = Tables(spark, tables_dir)
    return H.unit_cell_fractions(t.cover_hist, t.cover_legend)


def county_use_acres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area of each land use per county, square metres and acres."""
    t = Tables(spark, tables_dir)
    return H.county_use_areas(t.cover_hist, t.cover_legend, t.use_groups)


def county_number_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-digit county number of every county label in the data."""
    t = Tables(spark, tables_dir)
    labels = t.cover_hist.select("county").unionByName(t.county_shapes.select("county")).distinct()
    return labels.select("county", county_number("county").alias("county_number"))


def scientific_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram area per county label as three-digit scientific text."""
    hist = Tables(spark, tables_dir).cover_hist
    per = hist.groupBy("county").agg((F.sum("n") * 900).cast("long").alias("total_m2"))
    return per.select("county", "total_m2", scientific("total_m2").alias("text"))


def zone_cell_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-cell area rows computed from the histogram (not stored)."""
    t = Tables(spark, tables_dir)
    return H.zone_cell_areas(t.cover_hist, t.cover_legend, t.use_groups)


def zone_cell_areas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: zone-cell areas, stored as the table `zone_cell_areas`
    sorted by zone and cell, and read back."""
    return publish(zone_cell_areas(spark, tables_dir), storage_root(spark), "zone_cell_areas",
                   sort_by=["zone", "cell"])


def distinct_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot category lists and the export zone list found in the results."""
    t = Tables(spark, tables_dir)
    levels = {"major": H.majors_of(t.cover_legend), "class": H.classes_of(t.cover_legend)}
    long = H.wide_to_long(H.category_wide(t.cover_hist, H.code_lookup(t.cover_legend), levels),
                          levels, with_level=True)
    cats = long.select(F.col("level").alias("kind"), F.col("category").alias("value"))
    uses = H.land_use_counts(t.cover_hist, t.cover_legend, t.use_groups).select(
        F.lit("land_use").alias("kind"), F.col("land_use").alias("value"))
    zones = zone_cell_areas(spark, tables_dir).where(F.col("zone").isNotNull()).select(
        F.lit("zone").alias("kind"), F.col("zone").alias("value"))
    return cats.unionByName(uses).unionByName(zones).distinct()


def label_skew_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and pixels per county, unit and cell label of the histogram,
    with each label's share of its level's rows: the hot keys that decide
    shuffle partition sizes and whether a report needs salting."""
    hist = Tables(spark, tables_dir).cover_hist
    per = None
    for level in ("county", "unit", "cell"):
        p = hist.groupBy(F.col(level).alias("label")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("n").cast("long").alias("pixels")
        ).select(F.lit(level).alias("level"), "label", "rows", "pixels")
        per = p if per is None else per.unionByName(p)
    totals = per.groupBy("level").agg(F.sum("rows").alias("_all"))
    return per.join(F.broadcast(totals), "level").select(
        "level", "label", "rows", "pixels", (F.col("rows") / F.col("_all")).alias("row_share")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; the tests compare them.


def _frac(n: str, total: str) -> str:
    a, b = f"(200 * ({n}) + ({total}))", f"(2 * ({total}))"
    return f"CAST(CAST(({a} - ((({a} % {b}) + {b}) % {b})) // {b} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(6,2))"


_VALID = "cell <> 'no data' AND unit <> 'no data' AND county <> 'no data' AND unit <> ''"
_ZONE = ("unit || CASE WHEN regexp_full_match(county, '[0-9]+') "
         "THEN lpad(CAST(CAST(county AS HUGEINT) // 2 + 1 AS VARCHAR), 2, '0') END")

DROP_NULL_KEYS_SQL = "SELECT * FROM cover_hist WHERE county_cat IS NOT NULL AND unit_cat IS NOT NULL AND cell_cat IS NOT NULL"
DROP_SENTINELS_SQL = f"SELECT * FROM cover_hist WHERE {_VALID}"
COUNTS_TO_AREA_SQL = "SELECT county, unit, cell, code, n, CAST(n * 900 AS BIGINT) AS m2 FROM cover_hist"
PIECE_TOTALS_SQL = "SELECT cell, unit, county, CAST(SUM(n) AS BIGINT) AS total FROM cover_hist GROUP BY cell, unit, county"
ATTACH_TOTALS_SQL = (
    "SELECT county, unit, cell, code, n, CAST(SUM(n) OVER (PARTITION BY cell, unit, county) AS BIGINT) AS total "
    "FROM cover_hist"
)
ATTACH_LEGEND_SQL = "SELECT h.*, l.major, l.class FROM cover_hist h JOIN cover_legend l ON h.code = l.code"
RECLASSIFY_SQL = (
    "SELECT h.county, h.unit, h.cell, h.code, h.n, l.major, g.land_use FROM cover_hist h "
    "JOIN cover_legend l ON h.code = l.code JOIN use_groups g ON l.major = g.major"
)
FRACTION_SQL = f"""
WITH p AS (SELECT cell, unit, county, code, SUM(n) AS n FROM cover_hist GROUP BY ALL),
t AS (SELECT *, SUM(n) OVER (PARTITION BY cell, unit, county) AS total FROM p)
SELECT cell, unit, county, code, CAST(n AS BIGINT) AS n, {_frac('n', 'total')} AS fraction FROM t
"""


def _level_fractions(level: str, where: str = "TRUE", keys: str = "cell, unit, county") -> str:
    return f"""
WITH h AS (SELECT * FROM cover_hist WHERE {where}),
t AS (SELECT {keys}, SUM(n) AS total FROM h GROUP BY ALL),
m AS (SELECT {', '.join('h.' + k.strip() for k in keys.split(','))}, l.{level}, SUM(h.n) AS n
      FROM h JOIN cover_legend l ON h.code = l.code GROUP BY ALL)
SELECT {', '.join('m.' + k.strip() for k in keys.split(','))}, m.{level}, CAST(m.n AS BIGINT) AS n,
       {_frac('m.n', 't.total')} AS fraction
FROM m JOIN t USING ({keys})
"""


MAJOR_FRACTIONS_SQL = _level_fractions("major")
CLASS_FRACTIONS_SQL = _level_fractions("class")
UNIT_CELL_FRACTIONS_SQL = _level_fractions(
    "major", "cell <> 'no data' AND unit <> 'no data' AND unit <> ''", "cell, unit")

_USES = ["Ag", "NV", "Urban", "Water", "Wetlands"]
_USE_COUNTS = f"""
WITH h AS (SELECT * FROM cover_hist WHERE {_VALID}),
j AS (SELECT h.cell, h.unit, h.county, h.n, l.code AS lcode, g.land_use FROM h
      LEFT JOIN cover_legend l ON h.code = l.code LEFT JOIN use_groups g ON l.major = g.major),
w AS (SELECT cell, unit, county, SUM(n) AS total, COUNT(lcode) AS legend_rows,
      {', '.join(f"SUM(CASE WHEN land_use = '{u}' THEN n END) AS {u.lower()}" for u in _USES)}
      FROM j GROUP BY cell, unit, county)
"""
LAND_USE_CROSSTAB_SQL = _USE_COUNTS + (
    "SELECT cell, unit, county, "
    + ", ".join(f"CAST({u.lower()} AS BIGINT) AS {u.lower()}" for u in _USES)
    + " FROM w WHERE legend_rows > 0"
)
FILL_ABSENT_SQL = _USE_COUNTS + (
    "SELECT cell, unit, county, "
    + ", ".join(f"CAST(COALESCE({u.lower()}, 0) AS BIGINT) AS {u.lower()}" for u in _USES)
    + " FROM w WHERE legend_rows > 0"
)
PRESENCE_FLAGS_SQL = _USE_COUNTS + (
    "SELECT cell, unit, county, "
    + ", ".join(f"CASE WHEN COALESCE({u}, 0) <> 0 THEN 1 ELSE 0 END AS has_{u}"
                for u in ["ag", "urban", "nv", "water", "wetlands"])
    + " FROM w WHERE legend_rows > 0"
)
ZONE_CELL_AREAS_SQL = _USE_COUNTS + f"""
SELECT {_ZONE} AS zone, cell, CAST(total * 900 AS BIGINT) AS total_m2,
{', '.join(f"CAST(COALESCE({u}, 0) * 900 AS BIGINT) AS {u}_m2" for u in ["ag", "urban", "nv", "water", "wetlands"])},
{', '.join(f"CASE WHEN COALESCE({u}, 0) <> 0 THEN 1 ELSE 0 END AS has_{u}" for u in ["ag", "urban", "nv", "water", "wetlands"])}
FROM w WHERE legend_rows > 0
"""
LAND_USE_COUNTS_SQL = f"""
SELECT h.cell, h.unit, h.county, g.land_use, CAST(SUM(h.n) AS BIGINT) AS n FROM cover_hist h
JOIN cover_legend l ON h.code = l.code JOIN use_groups g ON l.major = g.major GROUP BY ALL
"""
ORDER_REPORT_SQL = f"""
WITH c AS ({LAND_USE_COUNTS_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY county COLLATE "C", unit COLLATE "C", cell COLLATE "C", land_use COLLATE "C") AS BIGINT) AS pos,
       county, unit, cell, land_use, n FROM c
"""
COUNTY_USE_ACRES_SQL = f"""
SELECT h.county, g.land_use, CAST(SUM(h.n) * 900 AS BIGINT) AS m2,
       CAST(ROUND(SUM(h.n) * 900 / 4046.86, 1) AS DECIMAL(12,1)) AS acres
FROM cover_hist h JOIN cover_legend l ON h.code = l.code JOIN use_groups g ON l.major = g.major
WHERE h.{_VALID.replace(' AND ', ' AND h.')} GROUP BY ALL
"""
COUNTY_NUMBER_SQL = """
WITH v AS (SELECT county FROM cover_hist UNION SELECT county FROM county_shapes)
SELECT county, CASE WHEN regexp_full_match(county, '[0-9]+')
       THEN lpad(CAST(CAST(county AS HUGEINT) // 2 + 1 AS VARCHAR), 2, '0') END AS county_number FROM v
"""


def _crosstab(level: str, cats: list[tuple[str, str]]) -> str:
    cols = ", ".join(
        f"{_frac(f'SUM(CASE WHEN l.{level} = ' + repr(c).replace(chr(34), chr(39)) + ' THEN h.n END)', 'SUM(h.n)')} AS {name}"
        for c, name in cats
    )
    return f"""
SELECT h.cell, h.unit, h.county, {cols}
FROM cover_hist h LEFT JOIN cover_legend l ON h.code = l.code
WHERE h.{_VALID.replace(' AND ', ' AND h.')}
GROUP BY h.cell, h.unit, h.county HAVING COUNT(l.code) > 0
"""


# The eight major groups and sixteen classes of the cover legend with their
# report column names.
MAJOR_COLUMNS = [
    ("Barren", "barren"), ("Developed", "developed"), ("Forest", "forest"), ("Herbaceous", "herbaceous"),
    ("Planted/Cultivated", "planted_cultivated"), ("Shrubland", "shrubland"), ("Water", "water"),
    ("Wetlands", "wetlands"),
]
CLASS_COLUMNS = [
    ("Barren Land (Rock/Sand/Clay)", "barren_land_rock_sand_clay"), ("Cultivated Crops", "cultivated_crops"),
    ("Deciduous Forest", "deciduous_forest"), ("Developed High Intensity", "developed_high_intensity"),
    ("Developed, Low Intensity", "developed_low_intensity"),
    ("Developed, Medium Intensity", "developed_medium_intensity"),
    ("Developed, Open Space", "developed_open_space"),
    ("Emergent Herbaceous Wetlands", "emergent_herbaceous_wetlands"), ("Evergreen Forest", "evergreen_forest"),
    ("Grassland/Herbaceous", "grassland_herbaceous"), ("Mixed Forest", "mixed_forest"),
    ("Open Water", "open_water"), ("Pasture/Hay", "pasture_hay"), ("Perennial Ice/Snow", "perennial_ice_snow"),
    ("Shrub/Scrub", "shrub_scrub"), ("Woody Wetlands", "woody_wetlands"),
]
MAJOR_CROSSTAB_SQL = _crosstab("major", MAJOR_COLUMNS)
CLASS_CROSSTAB_SQL = _crosstab("class", CLASS_COLUMNS)

LABEL_SKEW_SQL = """
WITH per AS (
  SELECT 'county' AS level, county AS label, count(*) AS rows, CAST(sum(n) AS BIGINT) AS pixels FROM cover_hist GROUP BY county
  UNION ALL SELECT 'unit', unit, count(*), CAST(sum(n) AS BIGINT) FROM cover_hist GROUP BY unit
  UNION ALL SELECT 'cell', cell, count(*), CAST(sum(n) AS BIGINT) FROM cover_hist GROUP BY cell)
SELECT level, label, CAST(rows AS BIGINT) AS rows, pixels,
       rows / sum(rows) OVER (PARTITION BY level) AS row_share FROM per
"""
