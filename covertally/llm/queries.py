"""The corpus operators with their production settings, each over whole tables in a folder.

Every function takes a session and the folder that holds the Parquet tables
`documents`, `labels`, `pages` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covertally.llm import (
    decontamination, host_rules, jaccard_join, licences, mixing, quality, sharding, sketch_dedup, suffix_dedup, toxicity,
    url_filter,
)
from covertally.llm.spark_io import table


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return url_filter.judge_addresses(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_join.similar_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return suffix_dedup.repeats_report(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    return licences.find_licences(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_report(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return host_rules.judge_documents(table(spark, folder, "documents"))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.shard_plan(table(spark, folder, "documents"))


def sketched_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return sketch_dedup.near_duplicates(table(spark, folder, "documents"))
