"""What the feed delivered over time: versions of listings, and listings as visitors saw them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.operators import cleaning, features
from listing_analytics.operators.versions import as_of, history
from listing_analytics.plans.feeds import latest_feed_records
from listing_analytics.schemas import LISTING_FIELDS
from listing_analytics.sources.files import replace_table
from listing_analytics.sources.tables import read_table
from listing_analytics.sources.workspace import fresh_dir


def listing_history(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Every version of each listing that the feed delivered, with the time it was valid.

    Consecutive deliveries that are equal in all fields form one version; a
    value that returns after a change starts a new one. The history replaces the
    table ``target`` and is returned read back.
    """
    target = target or fresh_dir(spark, "listing-history")
    replace_table(history(latest_feed_records(spark, tables), "parent_asin", "received_at", "line_id", LISTING_FIELDS), target)
    return spark.read.parquet(target)


def conversions_as_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Every observed conversion with the features that its listing had at that time, so that no later change leaks in."""
    outcomes = read_table(spark, tables, "listing_outcomes").filter("conversion_rate is not null")
    outcomes = outcomes.dropDuplicates(["parent_asin", "observed_at"])
    versions = cleaning.fill_array_defaults(cleaning.fill_numeric_defaults(listing_history(spark, tables)))
    versions = features.with_description_length(features.with_trust(versions))
    values = ["valid_from", "trust_score", "price", "description_length"]
    seen = as_of(outcomes, versions.select("parent_asin", *values), "parent_asin", "observed_at", "valid_from", values)
    return seen.select("parent_asin", "observed_at", "sessions", "conversion_rate", *values)
