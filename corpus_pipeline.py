"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm import decontamination, mixing, quality_classifier, sharding, simhash_dedup
from listing_analytics.sources.tables import read_table
from listing_analytics.sources.workspace import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_first(docs, "doc_id", "text")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents mixed to the target weights of their kind, language and source; some come more than once."""
    return mixing.mix_documents(docs).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their shard and slot in a reproducible shuffle."""
    return sharding.shard_rows(docs, 8, "doc_id", F.crc32(F.col("text").cast("binary")))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents, each written to the shared folder before the next."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
