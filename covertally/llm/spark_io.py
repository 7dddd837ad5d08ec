"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: A table is sent to every executor only up to this many rows; beyond it Spark shuffles.
BROADCAST_ROWS = 1_000_000


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate results, named by spark.checkpoint.dir.

    Only a local session without that setting gets a private temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Store a result in the shared folder and go on from there, without its lineage."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like checkpointed, for wide tables: Parquet takes a fraction of a checkpoint's space."""
    path = f"{checkpoint_folder(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_or_shuffled(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if the (already stored) table has at most `rows` rows."""
    return frame.hint("broadcast") if frame.count() <= rows else frame.hint("merge")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(frame: DataFrame, base: str) -> str:
    """A column name that the table does not use yet."""
    taken = {c.lower() for c in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base
