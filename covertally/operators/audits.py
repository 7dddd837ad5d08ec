"""Data checks that report problems as rows instead of failing a job:
histogram quarantine, lookup keys and id widths, ring validity, tile
completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertally.operators import vector as V
from covertally.operators.common import bounded_broadcast
from covertally.operators.histogram import NO_DATA

REASONS = ["null key", "placeholder label", "null code", "unknown code", "bad count"]


def histogram_reasons(hist: DataFrame, legend: DataFrame) -> DataFrame:
    """Histogram rows with `reasons`: an array of every rule the row breaks."""
    codes = bounded_broadcast(legend.select("code", F.lit(True).alias("_known")).dropDuplicates(["code"]))
    j = hist.join(codes, "code", "left")
    checks = [
        ("null key", F.col("county_cat").isNull() | F.col("unit_cat").isNull() | F.col("cell_cat").isNull()),
        ("placeholder label", (F.col("cell") == NO_DATA) | (F.col("unit") == NO_DATA)
         | (F.col("county") == NO_DATA) | (F.col("unit") == "")),
        ("null code", F.col("code").isNull()),
        ("unknown code", F.col("code").isNotNull() & F.col("_known").isNull()),
        ("bad count", F.col("n").isNull() | (F.col("n") <= 0)),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in checks]),
        lambda x: x.isNotNull(),
    )
    return j.select(*hist.columns, reasons.alias("reasons"))


def quarantine_summary(flagged: DataFrame) -> DataFrame:
    """Rows and pixels per reason, all five reasons always present."""
    spark = flagged.sparkSession
    per = flagged.select(F.explode("reasons").alias("reason"), "n").groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("pixels")
    )
    all_reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return all_reasons.join(per, "reason", "left").select(
        "reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("pixels", F.lit(0)).cast("long").alias("pixels"),
    )


def key_problems(df: DataFrame, tbl: str, col: str) -> DataFrame:
    """'null' and 'duplicate' problems of a lookup key column."""
    c = F.col(col)
    nulls = df.where(c.isNull()).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0).select(
        F.lit(None).cast("string").alias("value"), F.lit("null").alias("problem"), "rows")
    dups = df.where(c.isNotNull()).groupBy(c.cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(
        "value", F.lit("duplicate").alias("problem"), "rows")
    return nulls.unionByName(dups).select(F.lit(tbl).alias("tbl"), F.lit(col).alias("col"), "problem", "value", "rows")


def width_problems(df: DataFrame, tbl: str, col: str, limit: int) -> DataFrame:
    """'too long' problems: values longer than `limit` characters."""
    return df.where(F.char_length(col) > limit).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(tbl).alias("tbl"), F.lit(col).alias("col"), F.lit("too long").alias("problem"), "value", "rows")


def tile_problems(tiles: DataFrame) -> DataFrame:
    """(tile_row, tile_col, problem) for repeated, malformed, all-no-data
    and missing tile addresses.

    Missing addresses are found from the gaps between present columns of
    each tile row (a window over the sorted columns) plus the rows that hold
    no tile at all, so the work grows with the tiles present and the gaps,
    not with a generated grid."""
    spark: SparkSession = tiles.sparkSession
    keys = ["tile_row", "tile_col"]
    n = F.size("values")
    bad = ~((F.col("width") > 0) & (n > 0) & (n % F.col("width") == 0))
    empty = (n > 0) & F.forall("values", lambda v: v == 0)
    # One pass over the values tells all that is wrong with the tiles of an address.
    per_address = tiles.select(*keys, bad.alias("bad"), empty.alias("empty")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("times"), F.max("bad").alias("bad"), F.max("empty").alias("empty"))
    problems = per_address.select(*keys, F.explode(F.array_compact(F.array(
        F.when(F.col("times") > 1, "repeated"), F.when(F.col("bad"), "bad length"), F.when(F.col("empty"), "no data"),
    ))).alias("problem"))
    present = tiles.select(*keys).distinct()
    b = present.agg(F.min("tile_row").alias("r0"), F.max("tile_row").alias("r1"),
                    F.min("tile_col").alias("c0"), F.max("tile_col").alias("c1")).collect()[0]
    if b["r0"] is None:
        return problems
    r0, r1, c0, c1 = b["r0"], b["r1"], b["c0"], b["c1"]
    from pyspark.sql import Window

    w = Window.partitionBy("tile_row").orderBy("tile_col")
    gaps = present.select(
        "tile_row", "tile_col",
        F.coalesce(F.lag("tile_col").over(w), F.lit(c0 - 1)).alias("prev"),
        F.lead("tile_col").over(w).alias("next"),
    )
    inner = gaps.where(F.col("tile_col") - F.col("prev") > 1).select(
        "tile_row", F.explode(F.sequence(F.col("prev") + 1, F.col("tile_col") - 1)).alias("tile_col"))
    tail = gaps.where(F.col("next").isNull() & (F.col("tile_col") < c1)).select(
        "tile_row", F.explode(F.sequence(F.col("tile_col") + 1, F.lit(c1))).alias("tile_col"))
    rows = spark.range(r0, r1 + 1).select(F.col("id").cast("int").alias("tile_row"))
    empty_rows = rows.join(present.select("tile_row").distinct(), "tile_row", "left_anti").select(
        "tile_row", F.explode(F.sequence(F.lit(c0), F.lit(c1))).alias("tile_col"))
    missing = inner.unionByName(tail).unionByName(empty_rows).select(
        F.col("tile_row").cast("int"), F.col("tile_col").cast("int"), F.lit("missing").alias("problem"))
    return problems.unionByName(missing)


def _segments_meet(c) -> Column:
    o1 = V._orient(c("ax0"), c("ay0"), c("ax1"), c("ay1"), c("bx0"), c("by0"))
    o2 = V._orient(c("ax0"), c("ay0"), c("ax1"), c("ay1"), c("bx1"), c("by1"))
    o3 = V._orient(c("bx0"), c("by0"), c("bx1"), c("by1"), c("ax0"), c("ay0"))
    o4 = V._orient(c("bx0"), c("by0"), c("bx1"), c("by1"), c("ax1"), c("ay1"))
    return (o1 * o2 <= 0) & (o3 * o4 <= 0)


def ring_problems(layer: DataFrame, name: str, size: float = V.DEFAULT_BUCKET) -> DataFrame:
    """(layer, id, ring, problem) for rings that are not closed, have fewer
    than three distinct vertices, repeat a vertex, cross themselves or run
    the wrong way (shells counter-clockwise, holes clockwise)."""
    rings = V.ring_table(layer.select("id", "rings"), band=size)
    raw = F.col("raw")
    simple = rings.select(
        "id", "ring",
        F.array(
            F.when(F.size(raw) > 0, F.when(raw[F.size(raw) - 1] != raw[0], F.lit("not closed"))),
            F.when(F.size(F.array_distinct(raw)) < 3, F.lit("too few vertices")),
            F.when(F.exists(F.sequence(F.lit(1), F.greatest(F.size(raw) - 1, F.lit(1))),
                            lambda i: (i < F.size(raw)) & (raw[i] == raw[i - 1])), F.lit("repeated vertex")),
            F.when((F.col("is_hole") & (F.col("signed_area") >= 0))
                   | (~F.col("is_hole") & (F.col("signed_area") <= 0)), F.lit("orientation")),
        ).alias("ps"),
    ).select("id", "ring", F.explode("ps").alias("problem")).where(F.col("problem").isNotNull())

    edges = V.edge_rows(rings.select("id", "ring", "pts", F.size("pts").alias("np")), keep=["id", "ring", "np"])

    def side(p):
        e = edges.select("id", "ring", "np", F.col("k").alias(p + "k"),
                         *[F.col(c).alias(p + c) for c in ("x0", "y0", "x1", "y1")])
        return V._bucketed(e, F.least(p + "x0", p + "x1"), F.least(p + "y0", p + "y1"),
                           F.greatest(p + "x0", p + "x1"), F.greatest(p + "y0", p + "y1"), size)

    ea, eb = side("a"), side("b")
    j = bounded_broadcast(ea).join(eb.drop("np"), ["id", "ring", "bx", "by"]).where(F.col("ak") < F.col("bk"))
    last = F.col("np") - 2
    adjacent = (F.col("bk") == F.col("ak") + 1) | ((F.col("ak") == 0) & (F.col("bk") == last))
    xl = F.greatest(F.least("ax0", "ax1"), F.least("bx0", "bx1"))
    xr = F.least(F.greatest("ax0", "ax1"), F.greatest("bx0", "bx1"))
    yb = F.greatest(F.least("ay0", "ay1"), F.least("by0", "by1"))
    yt = F.least(F.greatest("ay0", "ay1"), F.greatest("by0", "by1"))
    crossing = j.where(
        ~adjacent & (xl <= xr) & (yb <= yt)
        & (F.floor(xl / size) == F.col("bx")) & (F.floor(yb / size) == F.col("by"))
        & _segments_meet(F.col)
    ).select("id", "ring", F.lit("self-crossing").alias("problem"))
    out = simple.unionByName(crossing).distinct()
    return out.select(F.lit(name).alias("layer"), F.col("id").cast("long"), F.col("ring").cast("int"), "problem")
