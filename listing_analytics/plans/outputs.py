"""Writing cleaned listings as JSON Lines and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.plans.catalog import cleaned_listings
from listing_analytics.schemas import CLEANED_SCHEMA
from listing_analytics.sources import feeds, files
from listing_analytics.sources.workspace import fresh_dir


def sink_json_overwrite(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Replace ``target`` with the cleaned listings as JSON Lines (null fields
    omitted) and read it back with the cleaned schema."""
    target = target or fresh_dir(spark, "cleaned")
    files.write_json_overwrite(cleaned_listings(spark, tables), target)
    return files.read_json(spark, target, CLEANED_SCHEMA)


def sink_json_multi(
    spark: SparkSession, tables: str, primary: str | None = None, secondary: str | None = None
) -> DataFrame:
    """Write the cleaned listings, computed once, to ``primary`` then
    ``secondary``; return both read back, tagged by destination."""
    primary = primary or fresh_dir(spark, "cleaned-primary")
    secondary = secondary or fresh_dir(spark, "cleaned-secondary")
    files.write_json_many(cleaned_listings(spark, tables), [primary, secondary])
    first = files.read_json(spark, primary, CLEANED_SCHEMA).withColumn("destination", F.lit("primary"))
    second = files.read_json(spark, secondary, CLEANED_SCHEMA).withColumn("destination", F.lit("secondary"))
    return first.unionByName(second)


def scan_json_inferred(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the cleaned listings as JSON Lines and read them back with the
    schema the JSON reader infers (columns in name order, types widened)."""
    target = target or fresh_dir(spark, "cleaned")
    files.write_json_overwrite(cleaned_listings(spark, tables), target)
    return feeds.read_json_inferred(spark, target)
