"""Scalar column expressions used by the reports.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Square metres in one acre, as used by the per-zone comparison.
M2_PER_ACRE = 4046.86
# Acres in one square metre, as used by the overlay directory.
ACRES_PER_M2 = 0.000247105381
# Side of one raster pixel in metres.
PIXEL_SIDE = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fraction(n, total) -> Column:
    """Two-decimal share n/total with halves rounded up, computed exactly.

    floor((200*n + total) / (2*total)) / 100 as decimal(6,2).  Integer
    arithmetic keeps 29/200 at 0.15 (a double would give 0.14 or 0.15
    depending on the engine).  A zero total gives null, and so does a share
    too large for decimal(6,2), which only bad (non-positive) counts in a
    piece can produce.
    """
    n, total = _col(n).cast("long"), _col(total).cast("long")
    a = n * 200 + total
    b = total * 2
    floor_div = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    hundredths = floor_div.cast("decimal(20,0)")
    return F.when(b == 0, F.lit(None)).otherwise(
        (hundredths * F.lit(0.01).cast("decimal(2,2)")).try_cast("decimal(6,2)")
    )


def county_number(county) -> Column:
    """Two-digit county number of a FIPS label: (code div 2) + 1, zero-padded.

    Labels that are not ASCII digits only (such as 'no data', '' or ' 37')
    give null.  Numbers wider than two digits keep their first two.
    """
    c = _col(county)
    value = c.try_cast("decimal(38,0)")
    number = (F.floor(value / 2) + 1).cast("decimal(38,0)").cast("string")
    return F.when(c.rlike(r"^[0-9]+\z"), F.lpad(number, 2, "0")).otherwise(F.lit(None).cast("string"))


def zone_id(unit, county) -> Column:
    """Zone id: unit code followed by the county number; null if either is null."""
    return F.concat(_col(unit), county_number(county))


def zone_label(unit, county_name) -> Column:
    """Zone label: unit code, '_', county name, exact text; null if either is null."""
    return F.concat(_col(unit), F.lit("_"), _col(county_name))


def round_half_away(x, scale: int, precision: int) -> Column:
    """Round a number to `scale` decimals, halves away from zero, as a decimal."""
    return F.round(_col(x).cast("double"), scale).cast(f"decimal({precision},{scale})")


def acres(m2, precision: int = 12) -> Column:
    """Square metres to acres with one decimal; a missing area counts as zero."""
    return round_half_away(F.coalesce(_col(m2).cast("double") / M2_PER_ACRE, F.lit(0.0)), 1, precision)


def acres_or_null(m2, precision: int = 12) -> Column:
    """Square metres to acres with one decimal, keeping null as null."""
    return round_half_away(_col(m2).cast("double") / M2_PER_ACRE, 1, precision)


def whole_acres(m2) -> Column:
    """Square metres to whole acres, halves rounded to even."""
    return F.bround(_col(m2).cast("double") * ACRES_PER_M2, 0).cast("int")


def scientific(x) -> Column:
    """Three significant digits in exponent form after a sign blank: ' 2.40e+05'.

    Halves round up; a null stays null.
    """
    c = _col(x)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("% .2e", c.cast("double"))
    )


def pixel_area(n, side: int = PIXEL_SIDE) -> Column:
    """Pixel count to square metres, exact for whole pixel sides."""
    return _col(n).cast("long") * F.lit(side * side).cast("long")


def presence(x) -> Column:
    """1 where a count or area is non-zero, else 0."""
    return F.when(_col(x) != 0, F.lit(1)).otherwise(F.lit(0))


def trim_spaces(x) -> Column:
    """Remove leading and trailing space characters only (tabs stay);
    Spark's trim strips the space character alone."""
    return F.trim(_col(x))


def pad_zone(x) -> Column:
    """Zero-pad zone ids of length 3 or 4 to five characters; others unchanged."""
    c = _col(x)
    return (
        F.when(F.length(c) == 3, F.concat(F.lit("00"), c))
        .when(F.length(c) == 4, F.concat(F.lit("0"), c))
        .otherwise(c)
    )


def column_name(label: str) -> str:
    """Column name for a category label: lower case, runs of other characters
    than letters and digits turned into one '_', trimmed of '_'."""
    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")
