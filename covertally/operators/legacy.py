"""The legacy zone-cell area inventory and its comparison with derived areas.

The inventory arrives as raw text lines of many small CSV files.  Lines are
parsed with column expressions (no Python per row); a line that fails the
rules goes to a quarantine table with its file and line number instead of
failing the job or silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertally.functions.columns import acres, pad_zone, scientific, trim_spaces

AREA_COLUMNS = ["total_m2", "ag_m2", "urban_m2", "nv_m2", "water_m2"]
FLAG_COLUMNS = ["has_ag", "has_urban", "has_nv", "has_water"]
FIELDS = ["zone", "cell", *AREA_COLUMNS, *FLAG_COLUMNS]
LEGACY_COLUMNS = FIELDS
# Accepted spellings of the legacy true/false flags (compared after trimming
# and lower-casing).
TRUE_WORDS = ["t", "true", "y", "yes", "on", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "off", "0"]
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DERIVED_AREAS = ["total_m2", "ag_m2", "urban_m2", "nv_m2", "water_m2", "wetlands_m2"]


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines without '#' anywhere, minus the first such line of each file
    (its header).  The header position comes from a grouped minimum joined
    back with an anti join, which adaptive execution splits if one file is
    very large."""
    kept = lines.where(~F.col("line").contains("#"))
    headers = kept.groupBy("file").agg(F.min("line_no").alias("line_no"))
    return kept.join(headers, ["file", "line_no"], "left_anti")


def _area(field: Column) -> tuple[Column, Column]:
    t = F.trim(field)
    value = F.when(t == "", F.lit(None).cast("double")).otherwise(t.try_cast("double"))
    ok = (t == "") | t.rlike(NUMBER)
    return value, ok


def _flag(field: Column) -> tuple[Column, Column]:
    t = F.lower(F.trim(field))
    value = F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))
    ok = (t == "") | t.isin(TRUE_WORDS + FALSE_WORDS)
    return value, ok


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines split into typed fields with a null `problem` when the
    line parses, else the reason.  Keeps file, line_no and the raw fields."""
    parts = F.split(F.col("line"), ",", -1)
    base = data_lines(lines).select("file", "line_no", "line", parts.alias("_f"))
    cols = [
        "file",
        "line_no",
        "line",
        F.get("_f", F.lit(0)).alias("raw_zone"),
        F.get("_f", F.lit(1)).alias("raw_cell"),
        pad_zone(trim_spaces(F.get("_f", F.lit(0)))).alias("zone"),
        trim_spaces(F.get("_f", F.lit(1))).alias("cell"),
    ]
    oks = []
    for i, c in enumerate(AREA_COLUMNS, start=2):
        v, ok = _area(F.get("_f", F.lit(i)))
        cols.append(v.alias(c))
        oks.append(F.when(~ok, F.lit(c)))
    for i, c in enumerate(FLAG_COLUMNS, start=7):
        v, ok = _flag(F.get("_f", F.lit(i)))
        cols.append(v.alias(c))
        oks.append(F.when(~ok, F.lit(c)))
    count_ok = F.size("_f") == len(FIELDS)
    problem = F.when(~count_ok, F.lit("field count")).otherwise(
        F.concat_ws(",", *oks)
    )
    return base.select(*cols, problem.alias("problem")).select(
        *[c for c in ["file", "line_no", "line", "raw_zone", "raw_cell", *FIELDS]],
        F.when(F.col("problem") == "", F.lit(None)).otherwise(F.col("problem")).alias("problem"),
    )


def legacy_rows(lines: DataFrame) -> DataFrame:
    """Parsed legacy rows (with file and line_no) that pass every rule."""
    return parse_lines(lines).where(F.col("problem").isNull())


def legacy_area_load(lines: DataFrame) -> DataFrame:
    """Typed legacy table: zone, cell, five areas, four flags."""
    return legacy_rows(lines).select(*LEGACY_COLUMNS)


def legacy_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that failed to parse, with file, line number and reason."""
    return parse_lines(lines).where(F.col("problem").isNotNull()).select("file", "line_no", "line", "problem")


def normalize_ids(lines: DataFrame) -> DataFrame:
    """Distinct raw zone and cell fields with their normalised ids."""
    return legacy_rows(lines).select("raw_zone", "raw_cell", "zone", "cell").distinct()


def row_acres(lines: DataFrame) -> DataFrame:
    """Each legacy row's areas in acres, one decimal, null as 0."""
    return legacy_rows(lines).select(
        "file", "line_no", *[acres(c).alias(c.replace("_m2", "_ac")) for c in AREA_COLUMNS]
    )


def zone_sums(legacy: DataFrame, derived: DataFrame) -> DataFrame:
    """Area per (source, zone): five legacy measures, six derived."""
    leg = legacy.groupBy("zone").agg(
        *[F.sum(c).cast("double").alias(c) for c in AREA_COLUMNS],
        F.lit(None).cast("double").alias("wetlands_m2"),
    )
    der = derived.groupBy("zone").agg(*[F.sum(c).cast("double").alias(c) for c in DERIVED_AREAS])
    return leg.select(F.lit("legacy").alias("source"), "*").unionByName(
        der.select(F.lit("derived").alias("source"), "*")
    )


def grand_sums(legacy: DataFrame, derived: DataFrame) -> DataFrame:
    """One row of area totals per source (derived wetlands only in total)."""
    leg = legacy.agg(*[F.sum(c).cast("double").alias(c) for c in AREA_COLUMNS])
    der = derived.agg(*[F.sum(c).cast("double").alias(c) for c in AREA_COLUMNS])
    return leg.select(F.lit("legacy").alias("source"), "*").unionByName(
        der.select(F.lit("derived").alias("source"), "*")
    )


def compare_totals(legacy: DataFrame, derived: DataFrame) -> DataFrame:
    """Grand totals as three-significant-digit text, one row per source.

    Derived sums stay exact integers until formatting."""
    leg = legacy.agg(*[F.sum(c).alias(c) for c in AREA_COLUMNS])
    der = derived.agg(*[F.sum(c).alias(c) for c in AREA_COLUMNS])
    names = ["total", "ag", "urban", "nv", "water"]

    def fmt(df, source):
        return df.select(F.lit(source).alias("source"),
                         *[scientific(c).alias(n) for c, n in zip(AREA_COLUMNS, names)])

    return fmt(leg, "legacy").unionByName(fmt(der, "derived"))


def align_sources(legacy: DataFrame, derived: DataFrame) -> DataFrame:
    """Zone totals of both sources side by side; zones in one source only
    keep a null on the other side, and null zones never match."""
    leg = legacy.groupBy("zone").agg(F.sum("total_m2").cast("double").alias("legacy_m2"))
    der = derived.groupBy("zone").agg(F.sum("total_m2").cast("long").alias("derived_m2"))
    return leg.join(der, "zone", "full").select("zone", "legacy_m2", "derived_m2")


LEGACY_OUT = ["total", "ag", "urban", "nv", "water"]
DERIVED_OUT = ["total", "ag", "nv", "urban", "wetlands", "water"]


def compare_zones(legacy: DataFrame, derived: DataFrame, precision: int = 12) -> DataFrame:
    """Acres per zone from both sources, 0 where a zone is absent from a
    source; no differences are computed.  Ordered by zone as text."""
    leg = legacy.groupBy("zone").agg(*[F.sum(f"{c}_m2").alias(f"l_{c}") for c in LEGACY_OUT])
    der = derived.groupBy("zone").agg(*[F.sum(f"{c}_m2").alias(f"d_{c}") for c in DERIVED_OUT])
    joined = leg.join(der, "zone", "full")
    return joined.select(
        "zone",
        *[acres(f"l_{c}", precision).alias(f"legacy_{c}") for c in LEGACY_OUT],
        *[acres(f"d_{c}", precision).alias(f"derived_{c}") for c in DERIVED_OUT],
    ).orderBy(F.col("zone").asc_nulls_last())


def zone_area_differences(compared: DataFrame) -> DataFrame:
    """Derived minus legacy acres per zone for the five shared measures."""
    return compared.select(
        "zone", *[(F.col(f"derived_{c}") - F.col(f"legacy_{c}")).alias(f"diff_{c}") for c in LEGACY_OUT]
    )


def stack_sources(legacy: DataFrame, derived: DataFrame) -> DataFrame:
    """Distinct union of legacy and derived rows tagged with their source."""
    cols = ["zone", "cell", *AREA_COLUMNS]
    leg = legacy.select(F.lit("legacy").alias("source"), "zone", "cell",
                        *[F.col(c).cast("double").alias(c) for c in AREA_COLUMNS])
    der = derived.select(F.lit("derived").alias("source"), "zone", "cell",
                         *[F.col(c).cast("double").alias(c) for c in AREA_COLUMNS])
    return leg.unionByName(der).select("source", *cols).distinct()


def area_audit(rows: DataFrame, slack: float = 900.0) -> DataFrame:
    """(file, zone, cell, problem, rows): what speaks against legacy rows as a yardstick.

    A row is 'repeated' if another one, in any file, has its zone and cell; in the
    'wrong file' if that is not named for its zone; has a 'missing value', a 'flag
    mismatch' if a flag denies its area, or 'uses exceed total' by more than `slack`
    square metres (one pixel)."""
    again = rows.groupBy("zone", "cell").count().where("count > 1").select("zone", "cell", F.lit(True).alias("again"))
    total, *areas = map(F.col, AREA_COLUMNS)
    mismatch = F.lit(False)
    for area, flag in zip(areas, FLAG_COLUMNS, strict=True):
        mismatch = mismatch | F.coalesce(F.col(flag) != (area != 0), F.lit(False))
    missing = F.lit(False)
    for c in (*AREA_COLUMNS, *FLAG_COLUMNS):
        missing = missing | F.col(c).isNull()
    uses = sum((F.coalesce(a, F.lit(0.0)) for a in areas), F.lit(0.0))
    problems = {
        "repeated": F.col("again"), "wrong file": F.substring_index("file", "/", -1) != F.concat(F.lit("zone_"), "zone", F.lit(".csv")),
        "missing value": missing, "flag mismatch": mismatch, "uses exceed total": uses > total + slack}
    named = F.array_compact(F.array(*[F.when(holds, name) for name, holds in problems.items()]))
    found = rows.join(again, ["zone", "cell"], "left").select("file", "zone", "cell", F.explode(named).alias("problem"))
    return found.groupBy("file", "zone", "cell", "problem").agg(F.count(F.lit(1)).alias("rows"))
