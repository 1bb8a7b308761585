"""Completion of half-typed product titles from the word pairs of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.functions.text import tokenize_lower
from listing_analytics.operators.cleaning import norm_clean_title
from listing_analytics.plans.catalog import listings
from listing_analytics.plans.feeds import scan_listing_feed_typed
from listing_analytics.sources.workspace import stored

COMPLETIONS = 3
#: Words are looked up by their first letters, up to this many; longer beginnings are compared after that.
STEM = 8


def title_words(titles: DataFrame, title: str) -> DataFrame:
    """``_w``, the non-empty tokens of each raw title, which is cleaned in a step of its own and so only once."""
    cleaned = titles.select(norm_clean_title(F.col(title)).alias("_clean"))
    return cleaned.select(F.array_remove(tokenize_lower(F.col("_clean")), "").alias("_w"))


def word_pairs(titles: DataFrame, title: str = "title") -> DataFrame:
    """(word, next_word, count) over all neighbouring words of the titles."""
    words = title_words(titles, title)
    pair = lambda w, i: F.struct(w.alias("word"), F.get("_w", i + 1).alias("next_word"))
    pairs = words.select(F.inline(F.transform("_w", pair))).filter("next_word is not null")
    return pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count"))


def half_typed(titles: DataFrame, title: str = "title") -> DataFrame:
    """Distinct ``draft`` titles whose last word is cut to its first half; titles of one word give none."""
    words = title_words(titles, title).filter(F.size("_w") >= 2)
    last = F.get("_w", F.size("_w") - 1)
    cut = F.left(last, F.greatest(F.floor(F.length(last) / 2).cast("int"), F.lit(1)))
    whole = F.slice("_w", 1, F.size("_w") - 1)
    return words.select(F.concat_ws(" ", whole, cut).alias("draft")).distinct()


def complete_drafts(drafts: DataFrame, pairs: DataFrame, k: int = COMPLETIONS) -> DataFrame:
    """The ``k`` commonest completions of each draft's last, half-typed word.

    ``drafts`` holds cleaned words joined by single spaces. A candidate begins
    with the half-typed word and follows the whole word before it in
    ``pairs``; ties go to the smaller word. Drafts that end alike are looked
    up once, and each candidate is filed under at most STEM beginnings, so a
    common word costs its followers a few rows each, not one per draft.
    """
    parts = F.split("draft", " ")
    typed = drafts.select("draft", F.get(parts, F.size(parts) - 2).alias("word"), F.element_at(parts, -1).alias("begun"))
    typed = typed.filter("word is not null and begun <> ''")
    wanted = typed.select("word", "begun", F.left("begun", F.lit(STEM)).alias("stem")).distinct()
    lengths = F.sequence(F.lit(1), F.least(F.length("next_word"), F.lit(STEM)))
    filed = pairs.withColumn("stem", F.explode(F.transform(lengths, lambda n: F.left("next_word", n))))
    found = wanted.join(filed, ["word", "stem"]).filter(F.startswith("next_word", "begun"))
    order = Window.partitionBy("word", "begun").orderBy(F.col("count").desc(), "next_word")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    kept = F.left("draft", F.length("draft") - F.length("begun"))
    return typed.join(best.drop("stem"), ["word", "begun"]).select(
        "draft", "rank", F.concat(kept, "next_word").alias("completion"), "count"
    )


def complete_draft_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Completions of the feed's titles, each with its last word half typed, from the catalogue's titles."""
    drafts = stored(half_typed(scan_listing_feed_typed(spark, tables)), "drafts")
    return complete_drafts(drafts, word_pairs(listings(spark, tables)))
