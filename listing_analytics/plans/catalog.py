"""Cleaning and profiling queries over the typed ``listings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators import cleaning, profiling
from listing_analytics.plans.sql_text import (
    CLEANED,
    filled_category,
    filled_title,
    joined_description,
    norm,
)
from listing_analytics.sources.tables import read_table

PREVIEW_ROWS = 5
TOP_ROWS = 20
QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def listings(spark: SparkSession, tables: str) -> DataFrame:
    """The typed catalogue."""
    return read_table(spark, tables, "listings")


def cleaned_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing with defaults filled and the three text columns appended."""
    return cleaning.clean_listings(listings(spark, tables))


def fill_text_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Title trimmed of outer spaces and category lower-cased, nulls as 'unknown'."""
    df = cleaning.fill_text_defaults(listings(spark, tables))
    return df.select("parent_asin", "title", "main_category")


FILL_TEXT_DEFAULTS_SQL = f"""
SELECT parent_asin, {filled_title()} AS title, {filled_category()} AS main_category FROM listings
"""


def fill_numeric_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Null rating, rating count and price as zero; NaN kept."""
    df = cleaning.fill_numeric_defaults(listings(spark, tables))
    return df.select("parent_asin", "average_rating", "rating_number", "price")


FILL_NUMERIC_DEFAULTS_SQL = """
SELECT parent_asin, coalesce(average_rating, 0.0::DOUBLE) AS average_rating,
       coalesce(rating_number, 0) AS rating_number, coalesce(price, 0.0::DOUBLE) AS price
FROM listings
"""


def fill_array_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Null images, videos and description as typed empty lists."""
    df = cleaning.fill_array_defaults(listings(spark, tables))
    return df.select("parent_asin", "images", "videos", "description")


FILL_ARRAY_DEFAULTS_SQL = """
SELECT parent_asin, coalesce(images, []) AS images, coalesce(videos, []::VARCHAR[]) AS videos,
       coalesce(description, []::VARCHAR[]) AS description
FROM listings
"""


def description_joined(spark: SparkSession, tables: str) -> DataFrame:
    """Non-null description paragraphs joined by one space."""
    df = listings(spark, tables)
    return df.select("parent_asin", cleaning.join_description(F.col("description")).alias("description_joined"))


DESCRIPTION_JOINED_SQL = f"""
SELECT parent_asin, {joined_description()} AS description_joined FROM listings
"""


def clean_title(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised title for matching and tokenising."""
    return cleaned_listings(spark, tables).select("parent_asin", "clean_title")


CLEAN_TITLE_SQL = f"SELECT parent_asin, {norm(filled_title())} AS clean_title FROM listings"


def clean_description(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised joined description."""
    return cleaned_listings(spark, tables).select("parent_asin", "clean_description")


CLEAN_DESCRIPTION_SQL = f"SELECT parent_asin, {norm(joined_description())} AS clean_description FROM listings"


def clean_feature_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every feature bullet normalised like a title."""
    return cleaning.clean_feature_text(listings(spark, tables)).select("parent_asin", "clean_features")


CLEAN_FEATURE_TEXT_SQL = f"""
SELECT parent_asin, list_transform(features, lambda x: {norm('x')}) AS clean_features FROM listings
"""


def clean_listings(spark: SparkSession, tables: str) -> DataFrame:
    """All 17 cleaned columns of every listing."""
    return cleaned_listings(spark, tables)


CLEAN_LISTINGS_SQL = f"SELECT * FROM {CLEANED}"


def category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Listings per cleaned main category, most frequent first.

    Only ``main_category`` is read from the files; the count is pre-aggregated
    in every task before the shuffle.
    """
    cats = listings(spark, tables).select(cleaning.clean_category(F.col("main_category")).alias("main_category"))
    return profiling.category_counts(cats)


CATEGORY_COUNTS_SQL = f"""
SELECT {filled_category()} AS main_category, count(*) AS count
FROM listings GROUP BY 1 ORDER BY count DESC, main_category
"""


def top_categories(spark: SparkSession, tables: str, n: int = TOP_ROWS) -> DataFrame:
    """The ``n`` largest cleaned categories with their rank."""
    cats = listings(spark, tables).select(cleaning.clean_category(F.col("main_category")).alias("main_category"))
    counts = cats.groupBy("main_category").agg(F.count(F.lit(1)).alias("count"))
    return profiling.top_by_count(counts, "main_category", n)


TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, main_category) AS INTEGER) AS rank, main_category, count
FROM (SELECT {filled_category()} AS main_category, count(*) AS count FROM listings GROUP BY 1)
ORDER BY count DESC, main_category LIMIT {TOP_ROWS}
"""


def known_category_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned listings whose category is not 'unknown'."""
    return cleaning.known_category(cleaned_listings(spark, tables))


KNOWN_CATEGORY_LISTINGS_SQL = f"SELECT * FROM {CLEANED} WHERE main_category <> 'unknown'"


def listing_preview(spark: SparkSession, tables: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` cleaned listings by id, with the report's columns (a top-k)."""
    return profiling.preview(cleaned_listings(spark, tables), n)


def numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """count, mean, sample stddev, min, max of filled price and rating count."""
    raw = listings(spark, tables)
    filled = raw.select(
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("rating_number"), F.lit(0)).alias("rating_number"),
    )
    return profiling.numeric_summary(filled, ("price", "rating_number"))


NUMERIC_SUMMARY_SQL = """
WITH f AS (SELECT coalesce(price, 0.0::DOUBLE) AS price,
                  CAST(coalesce(rating_number, 0) AS DOUBLE) AS rating_number FROM listings)
SELECT 'price' AS column_name, count(price) AS count, avg(price) AS mean, stddev_samp(price) AS stddev,
       min(price) AS min, max(price) AS max FROM f
UNION ALL
SELECT 'rating_number', count(rating_number), avg(rating_number), stddev_samp(rating_number),
       min(rating_number), max(rating_number) FROM f
"""


def distinct_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact number of distinct normalised titles."""
    titles = listings(spark, tables).select(
        cleaning.norm_clean_title(F.col("title")).alias("clean_title")
    )
    return profiling.distinct_count(titles, "clean_title", "distinct_titles")


DISTINCT_TITLES_SQL = f"SELECT count(DISTINCT {norm(filled_title())}) AS distinct_titles FROM listings"


def approx_distinct_titles(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct normalised titles (1% standard error)."""
    titles = listings(spark, tables).select(
        cleaning.norm_clean_title(F.col("title")).alias("clean_title")
    )
    return profiling.approx_distinct(titles, "clean_title", "approx_distinct_titles")


def listings_per_store(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and share of rows per store as stored."""
    return profiling.store_shares(listings(spark, tables).select("store"))


LISTINGS_PER_STORE_SQL = """
SELECT store, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM listings GROUP BY store ORDER BY count DESC, store NULLS LAST
"""


def category_price_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Price count, mean, sample stddev, min and max per cleaned category."""
    df = listings(spark, tables).select(
        cleaning.clean_category(F.col("main_category")).alias("main_category"),
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
    )
    return profiling.grouped_price_summary(df, "main_category")


CATEGORY_PRICE_SUMMARY_SQL = f"""
SELECT main_category, count(*) AS count, avg(price) AS mean, stddev_samp(price) AS stddev,
       min(price) AS min, max(price) AS max
FROM (SELECT {filled_category()} AS main_category, coalesce(price, 0.0::DOUBLE) AS price FROM listings)
GROUP BY main_category
"""


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate price quantiles (1% rank error) after null filling, NaN left out."""
    prices = listings(spark, tables).select(F.coalesce(F.col("price"), F.lit(0.0)).alias("price"))
    return profiling.approx_quantiles(prices, "price", QUANTILE_PROBABILITIES, accuracy=1000)
