"""Data-check jobs: histogram quarantine, key violations, ring and tile
audits.  Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertally.operators import audits as A
from covertally.operators.legacy import area_audit, legacy_area_load, legacy_rows
from covertally.sources.catalog import publish, storage_root
from covertally.sources.tables import Tables


def histogram_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and pixels per validation reason.  Flagged rows go to the table
    `histogram_quarantine` with their reasons; clean rows to
    `histogram_clean`, unchanged.  The summary is counted from the few columns
    that the rules need."""
    t = Tables(spark, tables_dir)
    flagged = A.histogram_reasons(t.cover_hist, t.cover_legend)
    root = storage_root(spark)
    publish(flagged.where(F.size("reasons") > 0), root, "histogram_quarantine")
    publish(flagged.where(F.size("reasons") == 0).drop("reasons"), root, "histogram_clean")
    return A.quarantine_summary(flagged)


def legacy_area_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What speaks against using the legacy areas as a yardstick, per file, zone and cell."""
    return area_audit(legacy_rows(Tables(spark, tables_dir).legacy_lines))


def key_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated lookup keys and ids wider than their declared widths."""
    t = Tables(spark, tables_dir)
    legacy = legacy_area_load(t.legacy_lines)
    parts = [
        A.key_problems(t.cover_legend, "cover_legend", "code"),
        A.key_problems(t.use_groups, "use_groups", "major"),
        A.width_problems(t.cover_hist, "cover_hist", "unit", 8),
        A.width_problems(t.cover_hist, "cover_hist", "county", 8),
        A.width_problems(t.cover_hist, "cover_hist", "cell", 7),
        A.width_problems(legacy, "legacy_area_load", "zone", 7),
        A.width_problems(legacy, "legacy_area_load", "cell", 7),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ring_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ring problems of the three polygon layers."""
    t = Tables(spark, tables_dir)
    return (A.ring_problems(t.county_shapes, "county")
            .unionByName(A.ring_problems(t.unit_shapes, "unit"))
            .unionByName(A.ring_problems(t.cell_shapes, "cell")))


def tile_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, malformed, empty and missing raster tiles."""
    return A.tile_problems(Tables(spark, tables_dir).raster_tiles)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state what the audit jobs return.

HISTOGRAM_QUARANTINE_SQL = """
WITH f AS (
  SELECT h.n,
    (h.county_cat IS NULL OR h.unit_cat IS NULL OR h.cell_cat IS NULL) AS null_key,
    coalesce(h.cell = 'no data' OR h.unit = 'no data' OR h.county = 'no data' OR h.unit = '', false) AS placeholder,
    h.code IS NULL AS null_code,
    (h.code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cover_legend l WHERE l.code = h.code)) AS unknown_code,
    (h.n IS NULL OR h.n <= 0) AS bad_count
  FROM cover_hist h),
r AS (
  SELECT 'null key' AS reason, n FROM f WHERE null_key
  UNION ALL SELECT 'placeholder label', n FROM f WHERE placeholder
  UNION ALL SELECT 'null code', n FROM f WHERE null_code
  UNION ALL SELECT 'unknown code', n FROM f WHERE unknown_code
  UNION ALL SELECT 'bad count', n FROM f WHERE bad_count),
k AS (SELECT * FROM (VALUES ('null key'), ('placeholder label'), ('null code'), ('unknown code'), ('bad count')) t(reason))
SELECT k.reason, CAST(count(r.reason) AS BIGINT) AS rows, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS pixels
FROM k LEFT JOIN r ON k.reason = r.reason GROUP BY k.reason
"""


def _key_sql(tbl: str, col: str) -> str:
    return f"""
SELECT '{tbl}' AS tbl, '{col}' AS col, 'null' AS problem, CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM {tbl} WHERE {col} IS NULL HAVING count(*) > 0
UNION ALL
SELECT '{tbl}', '{col}', 'duplicate', CAST({col} AS VARCHAR), CAST(count(*) AS BIGINT) FROM {tbl}
WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"""


def _width_sql(tbl: str, source: str, col: str, limit: int) -> str:
    return f"""
SELECT '{tbl}', '{col}', 'too long', {col}, CAST(count(*) AS BIGINT) FROM {source}
WHERE length({col}) > {limit} GROUP BY {col}"""


def _key_violations_sql() -> str:
    from covertally.plans.legacy_jobs import LEGACY_AREA_LOAD_SQL

    legacy = f"({LEGACY_AREA_LOAD_SQL})"
    parts = [
        _key_sql("cover_legend", "code"), _key_sql("use_groups", "major"),
        _width_sql("cover_hist", "cover_hist", "unit", 8), _width_sql("cover_hist", "cover_hist", "county", 8),
        _width_sql("cover_hist", "cover_hist", "cell", 7),
        _width_sql("legacy_area_load", legacy, "zone", 7), _width_sql("legacy_area_load", legacy, "cell", 7),
    ]
    return "\nUNION ALL\n".join(parts)


KEY_VIOLATIONS_SQL = _key_violations_sql()

TILE_AUDIT_SQL = """
WITH b AS (SELECT min(tile_row) r0, max(tile_row) r1, min(tile_col) c0, max(tile_col) c1 FROM raster_tiles),
grid AS (SELECT CAST(r AS INT) AS tile_row, CAST(c AS INT) AS tile_col FROM b,
         range(b.r0, b.r1 + 1) t1(r), range(b.c0, b.c1 + 1) t2(c)),
present AS (SELECT DISTINCT tile_row, tile_col FROM raster_tiles)
SELECT DISTINCT * FROM (
  SELECT tile_row, tile_col, 'repeated' AS problem FROM raster_tiles GROUP BY ALL HAVING count(*) > 1
  UNION ALL SELECT tile_row, tile_col, 'bad length' FROM raster_tiles
    WHERE NOT (width > 0 AND len("values") > 0 AND len("values") % width = 0)
  UNION ALL SELECT tile_row, tile_col, 'no data' FROM raster_tiles
    WHERE len("values") > 0 AND list_max("values") = 0 AND list_min("values") = 0
  UNION ALL SELECT g.tile_row, g.tile_col, 'missing' FROM grid g ANTI JOIN present p
    ON g.tile_row = p.tile_row AND g.tile_col = p.tile_col)
"""
