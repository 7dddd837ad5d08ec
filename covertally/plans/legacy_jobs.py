"""Jobs that load the legacy area inventory and compare it with the areas
derived from the histogram.  Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertally.operators import legacy as L
from covertally.plans.histogram_jobs import zone_cell_areas
from covertally.sources.catalog import checkpoint_dir, publish, storage_root
from covertally.sources.csv_forms import read_zone_files
from covertally.sources.tables import Tables


def legacy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.legacy_area_load(Tables(spark, tables_dir).legacy_lines)


def legacy_area_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed legacy table, stored with its quarantine of unparsable lines."""
    return store_legacy(spark, Tables(spark, tables_dir).legacy_lines)


def legacy_folder_load(spark: SparkSession, path: str) -> DataFrame:
    """Typed legacy table straight from all CSV files that match a path pattern, stored with its quarantine."""
    return store_legacy(spark, read_zone_files(spark, path))


def store_legacy(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Parse numbered lines, store those that fail with the reason, and store and return the typed table."""
    root = storage_root(spark)
    # Parse once; both outputs read the checkpointed lines.
    checkpoint_dir(spark)
    parsed = L.parse_lines(lines).checkpoint()
    publish(parsed.where(F.col("problem").isNotNull()).select("file", "line_no", "line", "problem"),
            root, "legacy_quarantine")
    return publish(parsed.where(F.col("problem").isNull()).select(*L.LEGACY_COLUMNS), root, "legacy_areas")


def normalize_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw legacy zone and cell fields beside their normalised ids."""
    return L.normalize_ids(Tables(spark, tables_dir).legacy_lines)


def acres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each legacy row's areas in acres."""
    return L.row_acres(Tables(spark, tables_dir).legacy_lines)


def zone_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square metres per zone and source."""
    return L.zone_sums(legacy_table(spark, tables_dir), zone_cell_areas(spark, tables_dir))


def grand_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unformatted area totals per source."""
    return L.grand_sums(legacy_table(spark, tables_dir), zone_cell_areas(spark, tables_dir))


def compare_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formatted area totals per source."""
    return L.compare_totals(legacy_table(spark, tables_dir), zone_cell_areas(spark, tables_dir))


def align_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone totals of both sources lined up on zone."""
    return L.align_sources(legacy_table(spark, tables_dir), zone_cell_areas(spark, tables_dir))


def compare_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acres per zone from both sources side by side."""
    return L.compare_zones(legacy_table(spark, tables_dir), zone_cell_areas(spark, tables_dir))


def zone_area_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived minus legacy acres per zone."""
    return L.zone_area_differences(compare_zones_job(spark, tables_dir))


def stack_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tagged union of legacy and derived rows."""
    return L.stack_sources(legacy_table(spark, tables_dir), zone_cell_areas(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state what the jobs above return.

_AREAS = ["total_m2", "ag_m2", "urban_m2", "nv_m2", "water_m2"]
_FLAGS = ["has_ag", "has_urban", "has_nv", "has_water"]
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRUE = "('t','true','y','yes','on','1')"
_FALSE = "('f','false','n','no','off','0')"


def _area_sql(i: int) -> str:
    return f"CASE WHEN trim(f[{i}]) = '' THEN NULL ELSE TRY_CAST(trim(f[{i}]) AS DOUBLE) END"


def _area_ok(i: int) -> str:
    return f"(trim(f[{i}]) = '' OR regexp_matches(trim(f[{i}]), '{_NUM}'))"


def _flag_sql(i: int) -> str:
    t = f"lower(trim(f[{i}]))"
    return f"CASE WHEN {t} IN {_TRUE} THEN true WHEN {t} IN {_FALSE} THEN false END"


def _flag_ok(i: int) -> str:
    t = f"lower(trim(f[{i}]))"
    return f"({t} = '' OR {t} IN {_TRUE} OR {t} IN {_FALSE})"


LEGACY_ROWS_SQL = f"""
WITH kept AS (SELECT * FROM legacy_lines WHERE NOT contains(line, '#')),
hdr AS (SELECT file, MIN(line_no) AS line_no FROM kept GROUP BY file),
data AS (SELECT k.* FROM kept k ANTI JOIN hdr h ON k.file = h.file AND k.line_no = h.line_no),
s AS (SELECT file, line_no, string_split(line, ',') AS f FROM data),
z AS (SELECT *, regexp_replace(f[1], '^ +| +$', '', 'g') AS tz FROM s)
SELECT file, line_no, f[1] AS raw_zone, f[2] AS raw_cell,
  CASE WHEN length(tz) = 3 THEN '00' || tz WHEN length(tz) = 4 THEN '0' || tz ELSE tz END AS zone,
  regexp_replace(f[2], '^ +| +$', '', 'g') AS cell,
  {', '.join(f'{_area_sql(i)} AS {c}' for i, c in enumerate(_AREAS, start=3))},
  {', '.join(f'{_flag_sql(i)} AS {c}' for i, c in enumerate(_FLAGS, start=8))}
FROM z
WHERE len(f) = 11 AND {' AND '.join(_area_ok(i) for i in range(3, 8))} AND {' AND '.join(_flag_ok(i) for i in range(8, 12))}
"""
LEGACY_AREA_LOAD_SQL = f"SELECT zone, cell, {', '.join(_AREAS + _FLAGS)} FROM ({LEGACY_ROWS_SQL})"
NORMALIZE_IDS_SQL = f"SELECT DISTINCT raw_zone, raw_cell, zone, cell FROM ({LEGACY_ROWS_SQL})"
ACRES_SQL = f"""SELECT file, line_no, {', '.join(
    f"CAST(ROUND(COALESCE({c} / 4046.86, 0), 1) AS DECIMAL(12,1)) AS {c.replace('_m2', '_ac')}" for c in _AREAS)}
FROM ({LEGACY_ROWS_SQL})"""


def _with_sources() -> str:
    from covertally.plans.histogram_jobs import ZONE_CELL_AREAS_SQL

    return f"WITH legacy AS ({LEGACY_AREA_LOAD_SQL}), derived AS ({ZONE_CELL_AREAS_SQL})\n"


ZONE_SUMS_SQL = _with_sources() + f"""
SELECT 'legacy' AS source, zone, {', '.join(f'CAST(SUM({c}) AS DOUBLE) AS {c}' for c in _AREAS)},
       CAST(NULL AS DOUBLE) AS wetlands_m2 FROM legacy GROUP BY zone
UNION ALL
SELECT 'derived', zone, {', '.join(f'CAST(SUM({c}) AS DOUBLE)' for c in _AREAS + ['wetlands_m2'])}
FROM derived GROUP BY zone
"""
GRAND_SUMS_SQL = _with_sources() + f"""
SELECT 'legacy' AS source, {', '.join(f'CAST(SUM({c}) AS DOUBLE) AS {c}' for c in _AREAS)} FROM legacy
UNION ALL
SELECT 'derived', {', '.join(f'CAST(SUM({c}) AS DOUBLE)' for c in _AREAS)} FROM derived
"""
ALIGN_SOURCES_SQL = _with_sources() + """
SELECT COALESCE(l.zone, d.zone) AS zone, l.legacy_m2, d.derived_m2 FROM
 (SELECT zone, CAST(SUM(total_m2) AS DOUBLE) AS legacy_m2 FROM legacy GROUP BY zone) l
 FULL JOIN (SELECT zone, CAST(SUM(total_m2) AS BIGINT) AS derived_m2 FROM derived GROUP BY zone) d
 ON l.zone = d.zone
"""
_L = ["total", "ag", "urban", "nv", "water"]
_D = ["total", "ag", "nv", "urban", "wetlands", "water"]
COMPARE_ZONES_SQL = _with_sources() + f"""
SELECT COALESCE(l.zone, d.zone) AS zone,
 {', '.join(f'CAST(ROUND(COALESCE(l.{c} / 4046.86, 0), 1) AS DECIMAL(12,1)) AS legacy_{c}' for c in _L)},
 {', '.join(f'CAST(ROUND(COALESCE(d.{c} / 4046.86, 0), 1) AS DECIMAL(12,1)) AS derived_{c}' for c in _D)}
FROM (SELECT zone, {', '.join(f'SUM({c}_m2) AS {c}' for c in _L)} FROM legacy GROUP BY zone) l
FULL JOIN (SELECT zone, {', '.join(f'SUM({c}_m2) AS {c}' for c in _D)} FROM derived GROUP BY zone) d
ON l.zone = d.zone
ORDER BY 1
"""
ZONE_AREA_DIFFERENCES_SQL = f"""
SELECT zone, {', '.join(f'derived_{c} - legacy_{c} AS diff_{c}' for c in _L)} FROM ({COMPARE_ZONES_SQL})
"""
STACK_SOURCES_SQL = _with_sources() + f"""
SELECT DISTINCT * FROM (
 SELECT 'legacy' AS source, zone, cell, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _AREAS)} FROM legacy
 UNION ALL
 SELECT 'derived', zone, cell, {', '.join(f'CAST({c} AS DOUBLE)' for c in _AREAS)} FROM derived)
"""
