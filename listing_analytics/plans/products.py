"""Products beyond single listings: groups bought together, typed details and products listed before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.functions.details import detail, english_date, weight_kg
from listing_analytics.functions.text import tokenize_lower
from listing_analytics.operators.components import components
from listing_analytics.operators.shared_words import MOST_WORDS, closest_short_sets
from listing_analytics.operators.similar_sets import similar_sets
from listing_analytics.plans.catalog import cleaned_listings, listings
from listing_analytics.plans.feeds import clean_feed_records
from listing_analytics.sources.workspace import stored


def linked_groups(df: DataFrame, key: str, linked: str) -> DataFrame:
    """Groups of ids joined by chains of links; ``linked`` lists the ids that a row's ``key`` is linked to, between commas."""
    links = df.select(F.col(key).alias("a"), F.explode(F.split(linked, ",")).alias("_b"))
    links = links.select("a", F.btrim("_b", F.lit(" ")).alias("b")).filter("a <> '' and b <> ''")
    members = stored(components(links), "groups")
    sizes = members.groupBy("root").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "root").select(F.col("node").alias(key), F.col("root").alias("group_id"), "group_size")


def bought_together_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Products that customers buy together, directly or through others; a group's id is its smallest member."""
    return linked_groups(listings(spark, tables), "parent_asin", "bought_together")


def typed_product_details(spark: SparkSession, tables: str) -> DataFrame:
    """Brand, weight in kilograms and first date of sale of every listing, from its free-form details."""
    brand = detail(F.col("details"), "Brand")
    return listings(spark, tables).select(
        "parent_asin",
        F.when(brand != "", brand).alias("brand"),
        weight_kg(detail(F.col("details"), "Item Weight")).alias("weight_kg"),
        english_date(detail(F.col("details"), "Date First Available")).alias("first_available"),
    )




def title_words(cleaned: DataFrame) -> DataFrame:
    """``parent_asin`` and the sorted distinct ``words`` of each of its clean titles that says anything."""
    tokens = F.array_sort(F.array_distinct(F.array_remove(tokenize_lower(F.col("clean_title")), "")))
    titles = cleaned.filter("parent_asin is not null").select("parent_asin", tokens.alias("words")).distinct()
    return titles.filter((F.size("words") > 0) & (F.col("words") != F.array(F.lit("unknown"))))


def closest_titles(new: DataFrame, known: DataFrame, similarity: float = 0.5, best: int = 3) -> DataFrame:
    """For each id of ``new`` the ``best`` ids of ``known`` whose titles share most of their words, ties by id.

    Very many listings may have one title, so only its first ids are matched: no others can be among the best. Ids
    get numbers in their order. Pairs with a long title are found by their rarest words, all others by the words shared.
    """
    number = F.monotonically_increasing_id()
    ids = stored(known.select("parent_asin").distinct().orderBy("parent_asin").withColumn("id", number), "catalogue-ids")
    by_id = Window.partitionBy("words").orderBy("parent_asin")
    leading = known.withColumn("_n", F.row_number().over(by_id)).filter(F.col("_n") <= best).join(ids, "parent_asin")
    leading = stored(leading.select("id", "words", number.alias("number")), "leading-titles")
    titles = stored(new.select("words").distinct().withColumn("number", number), "new-title-sets")
    short = F.size("words") <= MOST_WORDS
    matches = closest_short_sets(titles.filter(short), leading.filter(short).select(F.col("id").alias("number"), "words"), similarity, best)
    pairs = similar_sets(titles, leading, similarity, above=MOST_WORDS).withColumnRenamed("right", "number")
    matches = matches.union(pairs.join(leading, "number").select("left", "id", "similarity"))
    matches = best_matches(matches, "number", "id", best).join(titles, "number").join(new, "words").join(ids.withColumnRenamed("parent_asin", "match_asin"), "id")
    return best_matches(matches, "parent_asin", "match_asin", best).select("parent_asin", "rank", "match_asin", "similarity")


def best_matches(matches: DataFrame, key: str, match: str, best: int) -> DataFrame:
    """The ``best`` matches of each key with their ``rank``, by highest similarity, then by match."""
    highest = matches.groupBy(key, match).agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), match)
    return highest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def find_existing_products(spark: SparkSession, tables: str) -> DataFrame:
    """For each new listing of the feed the catalogue listings with the most similar titles, so that none is listed twice."""
    catalog = cleaned_listings(spark, tables)
    new = clean_feed_records(spark, tables).join(catalog.select("parent_asin").distinct(), "parent_asin", "left_anti")
    return closest_titles(stored(title_words(new), "new-titles"), stored(title_words(catalog), "catalogue-titles"))
