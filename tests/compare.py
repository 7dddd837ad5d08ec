"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["cover_hist", "cover_legend", "use_groups", "legacy_lines", "county_shapes", "unit_shapes",
          "cell_shapes", "raster_tiles", "raster_attrs"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, Decimal)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return _norm(a, 17) == _norm(b, 17)


def rows_equal(spark_rows, duck_rows, digits: int = 10):
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a == b:
        return True, [], []
    if len(spark_rows) == len(duck_rows):
        sa, sb = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
        if all(len(x) == len(y) and all(_close(u, v, 1e-9) for u, v in zip(x, y)) for x, y in zip(sa, sb)):
            return True, [], []
    return False, list((a - b).items())[:5], list((b - a).items())[:5]


def compare(df, con, sql: str, digits: int = 10):
    spark_rows = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    ok, only_spark, only_duck = rows_equal(spark_rows, duck_rows, digits)
    assert ok, f"{len(spark_rows)} vs {len(duck_rows)} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
