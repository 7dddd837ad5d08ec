"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables larger than this many rows are shuffled to a join, not broadcast.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that `df` has at most `max_rows`
    rows, and a shuffled join otherwise.

    Without that hint Spark goes by its estimate, which for rows made from few
    polygons or tiles is far too small."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")


def distinct_sorted(df: DataFrame, column: str) -> list[str]:
    """Values of a lookup column (such as legend classes), which become report columns."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())
