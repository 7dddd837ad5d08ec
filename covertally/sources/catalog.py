"""Published tables: versioned folders plus an append-only catalog.

Every publication writes a brand-new folder and then appends one row naming it
to a small catalog table.  Readers take the newest catalog entry.  A job that
stops midway leaves an unreferenced folder behind and the previous version
stays current, so a table is always replaced in full or not at all, and
nothing written earlier is deleted.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "covertally.output.dir"
CATALOG_SCHEMA = "name string, version string, path string, format string"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the context's folder or spark.checkpoint.dir.  Only a local-mode
    session with neither set (a test or a laptop run) gets a fresh private
    folder; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor."""
    sc = spark.sparkContext
    cp = sc.getCheckpointDir()
    if cp:
        return cp
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        conf_dir = tempfile.mkdtemp(prefix="covertally-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Folder for published tables: covertally.output.dir, else a folder
    inside the configured checkpoint folder.

    Spark adds a new subfolder to spark.checkpoint.dir in every session; the
    root leaves it out, so that later sessions find the same tables."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return folder.rstrip("/") + "/covertally"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names; other errors are raised."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(context._jsc.hadoopConfiguration()).exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether an existing path is a folder."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def new_version() -> str:
    """Sortable, unique version name."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _catalog_path(root: str) -> str:
    return f"{root}/_catalog"


def commit(spark: SparkSession, root: str, name: str, version: str, path: str, fmt: str) -> None:
    """Make a fully written folder the current version of `name`."""
    entry = spark.createDataFrame([(name, version, path, fmt)], CATALOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_catalog_path(root))


def version_path(root: str, name: str, version: str) -> str:
    return f"{root}/tables/{name}/{version}"


def current(spark: SparkSession, root: str, name: str):
    """(version, path, format) of the current version of `name`, or None."""
    if not path_exists(spark, _catalog_path(root)):
        return None
    cat = spark.read.schema(CATALOG_SCHEMA).parquet(_catalog_path(root))
    row = cat.where(F.col("name") == name).orderBy(F.col("version").desc()).limit(1).collect()
    if not row:
        return None
    return row[0]["version"], row[0]["path"], row[0]["format"]


def publish(df: DataFrame, root: str, name: str, sort_by: list[str] | None = None) -> DataFrame:
    """Store `df` as the new current version of table `name` and return the
    stored rows.  Rows are written sorted when `sort_by` is given."""
    spark = df.sparkSession
    version = new_version()
    path = version_path(root, name, version)
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.parquet(path)
    commit(spark, root, name, version, path, "parquet")
    return spark.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Rows of the current version of `name`."""
    cur = current(spark, root, name)
    if cur is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    _, path, fmt = cur
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.option("header", True).csv(path)
