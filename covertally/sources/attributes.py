"""Raster attribute tables stored as XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A whole <Row ...>...</Row> element, or a self-closing <Row .../>.
_ROW = r"(?s)<Row\b[^>]*/>|<Row\b[^>]*>.*?</Row>"


def attribute_legend(docs: DataFrame) -> DataFrame:
    """(doc, value, label) per Row element: the Row's index attribute and
    the text of its fifth F field, entities decoded; null when the Row has
    fewer than five F fields, '' for an empty one.

    Documents are cut into Row elements with a pattern and each element is
    read with Spark's XPath functions, so every document is handled in its
    own task and nothing is gathered on the driver."""
    rows = docs.select("doc", F.explode(F.regexp_extract_all("xml", F.lit(_ROW), 0)).alias("row"))
    return rows.select(
        "doc",
        F.expr("xpath_int(row, '/Row/@index')").alias("value"),
        F.when(F.expr("xpath_int(row, 'count(/Row/F)')") >= 5, F.expr("xpath_string(row, '/Row/F[5]')")).alias("label"),
    )
