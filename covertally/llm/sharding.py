"""Shuffle a corpus at random into shards of equal row counts.

Two passes, as for a deck too large for memory. The first scatters rows into
buckets by a seeded hash of the whole row, each bucket small enough for one
task. The second puts every bucket into a fixed order and then shuffles it with
Fisher-Yates. Buckets laid end to end give one random order of the corpus, and
shards are equal runs of it, so their row counts differ by at most one. Whole
rows are moved and leave in their new order; each shard is stored in its own folder.

The order depends on the rows and the seed alone, never on how Spark happened to
read or move them, so a task that runs again after a loss gives the same rows
the same places. Repeated identical rows are interchangeable. Nulls are
ordinary values; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covertally.llm.spark_io import checkpoint_folder, free_name

BUCKET_BYTES = 32 << 20


def _shuffled(key: str, place: str, seed: int):
    def shuffle(bucket: pa.Table) -> pa.Table:
        keys = bucket.column(key).to_numpy()
        order = np.argsort(keys, kind="stable")
        rng = np.random.default_rng([seed & 0xFFFFFFFF, int(keys.min()) & 0xFFFFFFFF])
        for i in range(len(order) - 1, 0, -1):
            j = int(rng.random() * (i + 1))
            order[i], order[j] = order[j], order[i]
        places = np.empty(len(order), dtype=np.int64)
        places[order] = np.arange(len(order))
        return bucket.append_column(place, pa.array(places))

    return shuffle


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, row_bytes: Column | None = None,
                        bucket_bytes: int = BUCKET_BYTES, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """All rows in shuffled order, with `shard` (0 to shards - 1) and `slot` (place in the shard, from 0).

    Every partition holds whole buckets, in order of shard and slot.
    `row_bytes` estimates the memory of a row (default: 64 bytes) and sets the
    number of buckets. Columns named like the new ones are replaced.
    """
    docs = docs.drop(shard, slot)
    key, bucket, place = (free_name(docs, n) for n in ("key", "bucket", "place"))
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    keyed = docs.withColumn(key, F.xxhash64(F.lit(seed), *hashed))
    total = docs.agg(F.count("*").alias("n"), F.sum(F.lit(64) if row_bytes is None else row_bytes).alias("b")).first()
    rows = total["n"]
    buckets = max(-(-(total["b"] or 0) // bucket_bytes), docs.sparkSession.sparkContext.defaultParallelism)
    in_bucket = F.pmod(F.col(key), F.lit(buckets))
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy(in_bucket.alias("b")).count().select(
        F.col("b").alias(bucket), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    schema = T.StructType([*keyed.schema, T.StructField(bucket, T.LongType()), T.StructField(place, T.LongType())])
    placed = keyed.withColumn(bucket, in_bucket).groupBy(bucket).applyInArrow(_shuffled(key, place, seed), schema)
    base, longer = divmod(rows, shards)
    starts = starts.withColumnRenamed("start", free_name(placed, "start"))
    at = F.col(starts.columns[1]) + F.col(place)
    edge = longer * (base + 1)
    in_long = at < edge
    size = max(base, 1)
    return placed.join(F.broadcast(starts) if buckets <= 100_000 else starts, bucket).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(in_long, F.floor(at / (base + 1))).otherwise(longer + F.floor((at - edge) / size)).cast("int").alias(shard),
        F.when(in_long, at % (base + 1)).otherwise((at - edge) % size).cast("long").alias(slot)
    ).sortWithinPartitions(shard, slot)


def store_shards(placed: DataFrame, folder: str, shard: str = "shard") -> DataFrame:
    """Write shuffled rows into a new folder, a subfolder for each shard, and return the stored table.

    The rows of every file are in order of their slots.
    """
    placed.write.partitionBy(shard).parquet(folder)
    written = placed.sparkSession.read.schema(placed.schema).parquet(folder)
    return written.select(*[F.col(f"`{c}`") for c in placed.columns])


def text_bytes(text: Column) -> Column:
    """Estimated memory of a row with this text."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 64


def shard_plan(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """Store the documents in shards of equal row counts; give the place, size and checksum of each as stored."""
    placed = shuffle_into_shards(docs, shards, seed, text_bytes(F.col("text")))
    text = F.coalesce(F.col("text"), F.lit(""))
    return store_shards(placed, f"{checkpoint_folder(docs.sparkSession)}/shards-{uuid.uuid4().hex}").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
