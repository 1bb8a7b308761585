"""Completion of partial titles by words that are used alike.

A word seen rarely has few known followers. Its next words are therefore also
drawn from the words whose vectors are most like its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.functions.scores import uniform_draw
from listing_analytics.operators.counting import words
from listing_analytics.operators.features import with_title_tokens
from listing_analytics.operators.word_vectors import most_similar, word_vectors
from listing_analytics.plans.catalog import cleaned_listings
from listing_analytics.sources.workspace import fresh_dir, stored

SUGGESTIONS = 3
#: Alike words asked for followers, and how many occurrences of the word itself their word counts for.
ALIKE, BORROWED = 10, 3.0
#: Share of listings whose titles are held out when measuring completion.
HOLDOUT_SHARE = 0.1


def similar_title_words(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Up to five words used most like each title word; the vectors of all words stay as a table in ``folder``."""
    titles = with_title_tokens(cleaned_listings(spark, tables))
    folder = folder or fresh_dir(spark, "title-word-vectors")
    vectors = word_vectors(titles, "title_tokens")
    vectors.write.mode("overwrite").parquet(folder)
    return most_similar(spark.read.schema(vectors.schema).parquet(folder))


def title_pairs(cleaned: DataFrame) -> DataFrame:
    """(word, next_word) for every adjacent pair of non-empty title tokens."""
    pair = lambda w, i: F.struct(w.alias("word"), F.get("title_tokens", i + 1).alias("next_word"))
    pairs = with_title_tokens(cleaned).select(F.inline(F.transform("title_tokens", pair)))
    return pairs.filter((F.col("word") != "") & (F.col("next_word") != ""))


def follower_chances(cleaned: DataFrame) -> DataFrame:
    """(word, next_word, count, seen, chance): how often each word follows each title word, of how many followers."""
    pairs = stored(title_pairs(cleaned).groupBy("word", "next_word").count(), "word-pairs")
    totals = pairs.groupBy("word").agg(F.sum("count").alias("seen"))
    return pairs.join(totals, "word").withColumn("chance", F.col("count") / F.col("seen"))


def best(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` next words with the highest score for each word; ties go to the smaller next word."""
    order = Window.partitionBy("word").orderBy(F.desc("score"), "next_word")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("word", "rank", "next_word", "score")


def next_words_by_use(cleaned: DataFrame, chances: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` likeliest next words of every title word that has a follower, itself or through words used like it.

    The score is the chance of a next word, as if the alike words had been seen
    BORROWED more times in the word's place, each in proportion to its
    similarity. Vectors are learned on titles and descriptions.
    """
    texts = with_title_tokens(cleaned).select(F.explode(F.array("title_tokens", words(F.col("clean_description")))).alias("sentence"))
    in_titles = with_title_tokens(cleaned).select(F.explode("title_tokens").alias("word")).distinct()
    vectors = stored(word_vectors(texts, "sentence").join(in_titles, "word", "left_semi"), "word-vectors")
    alike = stored(most_similar(vectors, ALIKE), "alike-words")
    share = F.col("similarity") / F.sum("similarity").over(Window.partitionBy("word"))
    followers = chances.select(F.col("word").alias("similar_word"), "next_word", "chance")
    borrowed = alike.withColumn("share", share).join(followers, "similar_word")
    borrowed = borrowed.select("word", "next_word", (BORROWED * F.col("share") * F.col("chance")).alias("weight"))
    weights = chances.select("word", "next_word", F.col("count").cast("double").alias("weight")).union(borrowed)
    scored = weights.groupBy("word", "next_word").agg(F.sum("weight").alias("weight"))
    seen = chances.select("word", "seen").distinct()
    total = F.coalesce(F.col("seen"), F.lit(0)) + BORROWED
    return best(scored.join(seen, "word", "left").withColumn("score", F.col("weight") / total), k)


def partial_titles(cleaned: DataFrame) -> DataFrame:
    """Distinct ``partial_title``: every cleaned title of two or more words without its last word."""
    tokens = with_title_tokens(cleaned).select(F.array_remove("title_tokens", "").alias("_w")).filter(F.size("_w") > 1)
    return tokens.select(F.concat_ws(" ", F.slice("_w", F.lit(1), F.size("_w") - 1)).alias("partial_title")).distinct()


def complete(partials: DataFrame, table: DataFrame) -> DataFrame:
    """Each ``partial_title`` with the next words that ``table`` has for its last word."""
    last = F.element_at(F.split(F.rtrim(F.lower("partial_title")), " "), -1)
    found = partials.withColumn("word", last).join(table, "word")
    return found.select("partial_title", "rank", F.concat_ws(" ", "partial_title", "next_word").alias("completion"), "score")


def embedding_title_completion(spark: SparkSession, tables: str) -> DataFrame:
    """Three completions of every title that lacks its last word."""
    cleaned = cleaned_listings(spark, tables)
    return complete(partial_titles(cleaned), next_words_by_use(cleaned, follower_chances(cleaned)))


def completion_accuracy(spark: SparkSession, tables: str, holdout: float = HOLDOUT_SHARE) -> DataFrame:
    """How often the true next word of held-out titles is among the suggestions, with word vectors and by frequency alone.

    Listings are split by a keyed hash of their id; suggestions come from the
    other titles. Every pair of adjacent words in a held-out title is a test.
    """
    cleaned = cleaned_listings(spark, tables)
    held = uniform_draw(F.col("parent_asin"), 42) < F.lit(holdout)
    train, tests = cleaned.filter(~held), title_pairs(cleaned.filter(held))
    chances = follower_chances(train)
    methods = {"embedding": next_words_by_use(train, chances), "frequency": best(chances.withColumn("score", F.col("chance")), SUGGESTIONS)}

    def measure(method: str) -> DataFrame:
        tried = tests.join(methods[method], ["word", "next_word"], "left")
        counted = tried.agg(F.count("*").alias("pairs"), F.count("rank").alias("hits"))
        return counted.select(F.lit(method).alias("method"), "*", (F.col("hits") / F.col("pairs")).alias("accuracy"))

    return reduce(DataFrame.union, map(measure, methods))
