"""From raw documents to shuffled training shards, in five stages.

Each stage gets the documents that the one before it kept, works on all of
them, and returns them with their columns unchanged; the last adds the place of
each document in the shards. Stages are joined by Parquet tables, so a run can
be resumed from any of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertally.llm import decontamination, jaccard_join, mixing, quality, sharding
from covertally.llm.spark_io import checkpoint_folder, table

SHARDS = 24


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard_join.keep_one_per_group(docs, size=5, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sharding.shuffle_into_shards(docs, SHARDS, seed=17, row_bytes=sharding.text_bytes(F.col("text")))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents`; their results stay in the shared checkpoint folder."""
    docs = table(spark, folder, "documents")
    out = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}"
        result = stage(spark, docs, folder)
        if stage is shuffle_into_shards:
            docs = sharding.store_shards(result, path)
        else:
            result.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
