"""Operators on the joint pixel histogram.

The histogram has one row per (county, unit, cell, code) with a pixel count
`n`; a *piece* is one (cell, unit, county) label triple.  Rows may repeat, and
every row counts.  Reports either keep every piece or only *valid* pieces,
whose labels carry no 'no data' placeholder and whose unit is not empty.

Per-piece reports are computed with one grouped aggregation: the legend is
broadcast (it is a lookup of a few dozen codes, size-checked), each row is
mapped to its category on the map side, and conditional sums per category
produce the wide layout with partial aggregation before the shuffle.  Long
layouts unpivot the wide rows, so both layouts cost one shuffle of
pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertally.functions.columns import column_name, fraction, pixel_area, presence, zone_id
from covertally.operators.common import bounded_broadcast, distinct_sorted
from covertally.sources.catalog import checkpoint_dir

PIECE = ["cell", "unit", "county"]
NO_DATA = "no data"
# The five land uses of the area reports, in report order.
LAND_USES = ["Ag", "NV", "Urban", "Water", "Wetlands"]
POLYGON_KEYS = ["county_cat", "unit_cat", "cell_cat"]


def valid_piece() -> Column:
    """True for rows whose cell, unit and county carry no placeholder and
    whose unit is not empty; null labels fail."""
    return (
        (F.col("cell") != NO_DATA)
        & (F.col("unit") != NO_DATA)
        & (F.col("county") != NO_DATA)
        & (F.col("unit") != "")
    )


def drop_sentinels(hist: DataFrame, placeholders: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Drop rows whose labels hold a placeholder for missing data.

    The default rule drops 'no data' in cell, unit and county and '' in unit.
    Comparison is exact, and a null label fails the test."""
    if placeholders is None:
        return hist.where(valid_piece())
    cond = F.lit(True)
    for c, values in placeholders.items():
        cond = cond & ~F.col(c).isin(list(values))
    return hist.where(cond)


def drop_null_keys(hist: DataFrame, keys: Sequence[str] = POLYGON_KEYS) -> DataFrame:
    """Keep rows whose keys are all non-null; labels are not inspected."""
    return hist.dropna(subset=list(keys))


def counts_to_area(hist: DataFrame, side: int = 30) -> DataFrame:
    """Each row's pixel count as square metres."""
    return hist.select("county", "unit", "cell", "code", "n", pixel_area("n", side).alias("m2"))


def piece_totals(hist: DataFrame, keys: Sequence[str] = PIECE) -> DataFrame:
    """All pixels of each piece, unclassified and unknown codes included."""
    return hist.groupBy(*keys).agg(F.sum("n").alias("total"))


def attach_totals(hist: DataFrame, keys: Sequence[str] = PIECE) -> DataFrame:
    """Every histogram row with the total of its piece.

    Totals come from a grouped sum (pre-aggregated map-side) joined back on
    the piece key with a null-safe match, so 'no data' and null labels
    pair up like any other value.  A window over the piece would put all
    rows of a very large piece into one task; the join lets adaptive
    execution split such a key instead."""
    totals = hist.groupBy(*keys).agg(F.sum("n").alias("total")).select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], "total")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_t_{k}"))
        cond = c if cond is None else cond & c
    return hist.join(totals, cond, "inner").select("county", "unit", "cell", "code", "n", "total")


def attach_legend(hist: DataFrame, legend: DataFrame) -> DataFrame:
    """Histogram rows with their legend major and class; null and unknown
    codes drop out.  Legend codes are unique, so no row is multiplied."""
    lookup = bounded_broadcast(legend.select("code", "major", "class"))
    return hist.join(lookup, "code", "inner").select(*hist.columns, "major", "class")


def reclassify(hist: DataFrame, legend: DataFrame, use_groups: DataFrame) -> DataFrame:
    """Histogram rows with major group and land use; rows whose code or
    major has no lookup entry drop out."""
    lookup = bounded_broadcast(
        legend.select("code", "major").join(bounded_broadcast(use_groups.select("major", "land_use")), "major", "inner")
    )
    return hist.join(lookup, "code", "inner").select(
        "county", "unit", "cell", "code", "n", "major", "land_use"
    )


def code_lookup(legend: DataFrame, use_groups: DataFrame | None = None) -> DataFrame:
    """code -> (major, class[, land_use]) with a marker column `in_legend`.

    Majors missing from `use_groups` keep a null land use, so their codes
    still count as legend codes."""
    lk = legend.select("code", "major", "class", F.lit(True).alias("in_legend"))
    if use_groups is not None:
        lk = lk.join(bounded_broadcast(use_groups.select("major", "land_use")), "major", "left")
    return bounded_broadcast(lk)


def _labelled(hist: DataFrame, lookup: DataFrame) -> DataFrame:
    return hist.join(lookup, "code", "left")


def category_wide(
    hist: DataFrame,
    lookup: DataFrame,
    levels: dict[str, list[str]],
    keys: Sequence[str] = PIECE,
) -> DataFrame:
    """One row per piece with `total`, `has_legend` and, for each level
    column and category, the summed n of the piece's rows in that category
    (null where none).  Columns are named `<level>:<category>`."""
    aggs = [F.sum("n").alias("total"), F.max(F.coalesce("in_legend", F.lit(False))).alias("has_legend")]
    for level, cats in levels.items():
        for cat in cats:
            aggs.append(F.sum(F.when(F.col(level) == cat, F.col("n"))).alias(f"{level}:{cat}"))
    return _labelled(hist, lookup).groupBy(*keys).agg(*aggs)


def wide_to_long(wide: DataFrame, levels: dict[str, list[str]], keys: Sequence[str] = PIECE,
                 with_level: bool = False) -> DataFrame:
    """Unpivot `category_wide` rows into (keys, [level,] category, n,
    fraction), keeping only categories the piece reaches."""
    entries = []
    for level, cats in levels.items():
        for cat in cats:
            entries.append(
                F.struct(
                    F.lit(level).alias("level"),
                    F.lit(cat).alias("category"),
                    F.col(f"`{level}:{cat}`").alias("n"),
                )
            )
    exploded = wide.select(*keys, "total", F.explode(F.array(*entries)).alias("e")).where(
        F.col("e.n").isNotNull()
    )
    cols = [*keys]
    if with_level:
        cols.append(F.col("e.level").alias("level"))
    cols += [
        F.col("e.category").alias("category"),
        F.col("e.n").alias("n"),
        fraction("e.n", "total").alias("fraction"),
    ]
    return exploded.select(*cols)


def majors_of(legend: DataFrame) -> list[str]:
    return distinct_sorted(legend, "major")


def classes_of(legend: DataFrame) -> list[str]:
    return distinct_sorted(legend, "class")


def major_fractions(hist: DataFrame, legend: DataFrame, keys: Sequence[str] = PIECE) -> DataFrame:
    """Per piece and major group: pixel count and two-decimal share of the
    piece's total (which includes unclassified pixels)."""
    levels = {"major": majors_of(legend)}
    wide = category_wide(hist, code_lookup(legend), levels, keys)
    return wide_to_long(wide, levels, keys).withColumnRenamed("category", "major")


def class_fractions(hist: DataFrame, legend: DataFrame, keys: Sequence[str] = PIECE) -> DataFrame:
    """Per piece and detailed class: pixel count and two-decimal share."""
    levels = {"class": classes_of(legend)}
    wide = category_wide(hist, code_lookup(legend), levels, keys)
    return wide_to_long(wide, levels, keys).withColumnRenamed("category", "class")


def code_fractions(hist: DataFrame, keys: Sequence[str] = PIECE) -> DataFrame:
    """Per piece and code (null code its own group): count and share.

    Hardly any piece has a code twice, so sums made before the shuffle would
    hold about every row of a file in memory and save nothing."""
    per_code = hist.select(*keys, "code", "n").repartition(*keys, "code").groupBy(*keys, "code").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    return per_code.select(*keys, "code", "n", fraction("n", total).alias("fraction"))


def fractions_long(hist: DataFrame, legend: DataFrame, keys: Sequence[str] = PIECE) -> DataFrame:
    """Major and class fractions in one pass: (level, keys, category, n,
    fraction) with level 'major' or 'class'."""
    levels = {"major": majors_of(legend), "class": classes_of(legend)}
    wide = category_wide(hist, code_lookup(legend), levels, keys)
    return wide_to_long(wide, levels, keys, with_level=True).select(
        "level", *keys, "category", "n", "fraction"
    )


def fraction_crosstab(hist: DataFrame, legend: DataFrame, level: str, keys: Sequence[str] = PIECE,
                      valid_only: bool = True) -> DataFrame:
    """Wide fractions: one row per piece with a legend code, one decimal(6,2)
    column per category of `level` ('major' or 'class'), null where absent.

    Columns come from the legend, so a category absent from the data gives
    an all-null column."""
    cats = distinct_sorted(legend, level)
    src = hist.where(valid_piece()) if valid_only else hist
    wide = category_wide(src, code_lookup(legend), {level: cats}, keys)
    return wide_fractions(wide, level, cats, keys)


def wide_fractions(wide: DataFrame, level: str, cats: list[str], keys: Sequence[str] = PIECE) -> DataFrame:
    """Fraction columns of one level from `category_wide` rows, for pieces
    with a legend code."""
    return wide.where("has_legend").select(
        *keys,
        *[fraction(F.col(f"`{level}:{c}`"), "total").alias(column_name(c)) for c in cats],
    )


def land_use_wide(hist: DataFrame, legend: DataFrame, use_groups: DataFrame,
                  keys: Sequence[str] = PIECE) -> DataFrame:
    """Valid pieces with a legend code: total and per-use pixel counts
    (null where absent).  Columns: keys, total, ag, nv, urban, water, wetlands."""
    levels = {"land_use": LAND_USES}
    wide = category_wide(hist.where(valid_piece()), code_lookup(legend, use_groups), levels, keys)
    return wide.where("has_legend").select(
        *keys, "total", *[F.col(f"`land_use:{u}`").alias(u.lower()) for u in LAND_USES]
    )


USE_COLUMNS = [u.lower() for u in LAND_USES]


def land_use_crosstab(hist: DataFrame, legend: DataFrame, use_groups: DataFrame) -> DataFrame:
    """Five land-use count columns per valid piece, null where absent."""
    return land_use_wide(hist, legend, use_groups).select(*PIECE, *USE_COLUMNS)


def fill_absent(wide: DataFrame, columns: Sequence[str] = USE_COLUMNS) -> DataFrame:
    """Missing pivoted counts become 0."""
    return wide.fillna(0, subset=list(columns))


def presence_flags(wide: DataFrame, columns: Sequence[str] = USE_COLUMNS, prefix: str = "has_") -> DataFrame:
    """0/1 flag per count column: 1 where the count is non-zero."""
    others = [c for c in wide.columns if c not in columns]
    return wide.select(*others, *[presence(F.coalesce(F.col(c), F.lit(0))).alias(prefix + c) for c in columns])


def land_use_counts(hist: DataFrame, legend: DataFrame, use_groups: DataFrame,
                    keys: Sequence[str] = PIECE) -> DataFrame:
    """Per piece and land use, the summed pixel count (placeholders kept)."""
    return (
        reclassify(hist, legend, use_groups)
        .groupBy(*keys, "land_use")
        .agg(F.sum("n").alias("n"))
    )


def zone_cell_areas(hist: DataFrame, legend: DataFrame, use_groups: DataFrame, side: int = 30) -> DataFrame:
    """Per valid piece with a legend code: zone, cell, total area, area of
    each of five land uses (0 where absent) and a 0/1 presence flag for each.

    zone = unit || two-digit county number.  Pieces giving the same
    (zone, cell) stay separate rows."""
    wide = fill_absent(land_use_wide(hist, legend, use_groups))
    area = {u: pixel_area(u, side) for u in ["total", *USE_COLUMNS]}
    report_uses = ["ag", "urban", "nv", "water", "wetlands"]
    return wide.select(
        zone_id("unit", "county").alias("zone"),
        "cell",
        area["total"].alias("total_m2"),
        *[area[u].alias(f"{u}_m2") for u in report_uses],
        *[presence(u).alias(f"has_{u}") for u in report_uses],
    )


def unit_cell_fractions(hist: DataFrame, legend: DataFrame) -> DataFrame:
    """Major fractions per (cell, unit), pooling all counties.

    Rows whose cell or unit is a placeholder, or whose unit is empty, are
    dropped; the county label is ignored."""
    src = hist.where((F.col("cell") != NO_DATA) & (F.col("unit") != NO_DATA) & (F.col("unit") != ""))
    return major_fractions(src, legend, keys=["cell", "unit"])


def county_use_areas(hist: DataFrame, legend: DataFrame, use_groups: DataFrame, side: int = 30) -> DataFrame:
    """Square metres of each land use per county over valid pieces."""
    from covertally.functions.columns import acres

    counts = land_use_counts(hist.where(valid_piece()), legend, use_groups, keys=["county"])
    return counts.select(
        "county", "land_use", pixel_area("n", side).alias("m2")
    ).select("county", "land_use", "m2", acres("m2").alias("acres"))


def ordered_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number rows from 1 in ascending text order of `keys`, nulls last.

    The sort is a range-partitioned global sort; positions come from a
    per-partition count followed by a running offset, so no single task
    holds all rows."""
    ordered = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return with_global_position(ordered, "pos")


def with_global_position(ordered: DataFrame, name: str) -> DataFrame:
    """Add a 1-based position following the current global order.

    Each row gets its rank within its partition; partition sizes are
    counted, turned into offsets with a small window over partitions and
    joined back by partition id. The tagged rows are stored first: a second
    sort would cut its partitions at other places."""
    checkpoint_dir(ordered.sparkSession)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_in_part", F.monotonically_increasing_id()
    ).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_in_part").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    out = tagged.join(F.broadcast(offsets), "_part").select(
        *[c for c in ordered.columns],
        (F.col("_before") + (F.col("_in_part") - F.col("_first")) + 1).alias(name),
    )
    return out
