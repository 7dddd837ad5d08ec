"""Report exports: CSV with a header, and one CSV per zone.  Each export
goes into a new version folder that becomes current only when complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from covertally.sources.catalog import commit, new_version, version_path

ZONE_DIR = "zone_key"
# Spark trims blanks around written fields unless told not to.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report(df: DataFrame, root: str, name: str, columns: list[str], order: list[str] | None = None,
                 in_ranges: bool = False) -> str:
    """Export chosen columns as CSV with a header line (fields with commas
    or quotes are quoted, inner quotes doubled).  Returns the folder.

    With `in_ranges`, the partitions of `df` already hold successive ranges of
    the first columns of `order`, so that rows are only sorted inside them."""
    spark = df.sparkSession
    version = new_version()
    path = version_path(root, name, version)
    out = df.select(*columns)
    if order:
        out = out.sortWithinPartitions(*order) if in_ranges else out.orderBy(*order)
    out.write.option("header", True).option("quote", '"').option("escape", '"').options(**EXACT_TEXT).csv(path)
    commit(spark, root, name, version, path, "csv")
    return path


def read_report_as_text(spark, path: str, columns: list[str]) -> DataFrame:
    """Read an exported report back with every column as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    # An unquoted empty field is null; a quoted one ("") stays empty text.
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", "\u0000").csv(path))


def write_per_zone(df: DataFrame, root: str, name: str, key: str = "zone", sort: str = "cell") -> str:
    """One CSV output per zone: a folder `zone_key=<zone>` holding one file
    with a header and the zone's rows in text order of `sort`.

    Rows are hash-partitioned on the zone, so each zone is written by one
    task into one file; the zone column stays in the rows as text.  Rows
    with a null zone are not exported."""
    spark = df.sparkSession
    version = new_version()
    path = version_path(root, name, version)
    rows = df.where(F.col(key).isNotNull()).withColumn(ZONE_DIR, F.col(key))
    (rows.repartition(ZONE_DIR).sortWithinPartitions(ZONE_DIR, sort)
     .write.partitionBy(ZONE_DIR).option("header", True).option("quote", '"').option("escape", '"')
     .options(**EXACT_TEXT).csv(path))
    commit(spark, root, name, version, path, "csv")
    return path


def read_per_zone(spark, path: str, schema: StructType) -> DataFrame:
    """Read per-zone exports with an explicit schema; the folder key is
    read as text so leading zeros survive."""
    full = StructType(list(schema.fields) + [StructField(ZONE_DIR, StringType())])
    return (spark.read.schema(full).option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "\u0000").option("basePath", path).csv(path))
