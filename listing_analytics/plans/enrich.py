"""Per-listing features, title n-grams and quality checks of cleaned listings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.functions.scores import TRUST_MIN_RATINGS, TRUST_PENALTY, trust_score as trust_expr
from listing_analytics.operators import cleaning, features, quality
from listing_analytics.operators.sentiment import with_sentiment
from listing_analytics.plans.catalog import cleaned_listings, listings
from listing_analytics.plans.sql_text import CLEANED, strip, trust, words
from listing_analytics.schemas import LISTING_FIELDS
from listing_analytics.sources.files import replace_table
from listing_analytics.sources.workspace import fresh_dir

SUGGESTIONS_PER_WORD = 3

log = logging.getLogger(__name__)


def trust_score(spark: SparkSession, tables: str) -> DataFrame:
    """Trust of every cleaned listing: rating, reduced by 20% under 10 ratings."""
    return features.with_trust(cleaned_listings(spark, tables)).select(
        "parent_asin", "average_rating", "rating_number", "trust_score"
    )


def conversion_label(spark: SparkSession, tables: str) -> DataFrame:
    """The synthetic regression target keyed on the listing id."""
    return features.with_conversion_label(cleaned_listings(spark, tables)).select(
        "parent_asin", "conversion_rate"
    )


def description_length(spark: SparkSession, tables: str) -> DataFrame:
    """Description paragraphs per cleaned listing."""
    return features.with_description_length(cleaned_listings(spark, tables)).select(
        "parent_asin", "description_length"
    )


def title_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased clean title split at every ASCII whitespace character."""
    return features.with_title_tokens(cleaned_listings(spark, tables)).select(
        "parent_asin", "clean_title", "title_tokens"
    )


def title_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacent token pairs of each cleaned title."""
    tokens = features.with_title_tokens(cleaned_listings(spark, tables))
    return features.with_title_bigrams(tokens).select("parent_asin", "title_bigrams")


def feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """All feature rows, NaN ones included, with a ``features`` array."""
    return features.feature_rows(cleaned_listings(spark, tables))


def feature_vectors(spark: SparkSession, tables: str, report: bool = True) -> DataFrame:
    """[trust_score, price, description_length] per cleaned listing, NaN rows left out.

    With ``report`` the number of rows left out is counted (one aggregate) and, if there are any, logged as a warning.
    """
    if report and (left_out := nan_feature_rows(spark, tables)):
        log.warning("feature rows left out for a NaN feature: %d", left_out)
    return features.drop_nan_features(feature_rows(spark, tables)).select("parent_asin", "features")


def nan_feature_rows(spark: SparkSession, tables: str) -> int:
    """How many feature rows :func:`feature_vectors` leaves out for a NaN feature."""
    rows = feature_rows(spark, tables)
    return rows.filter(features.nan_feature(rows)).count()


def scaled_rows(spark: SparkSession, tables: str, keep: tuple[str, ...] = ("parent_asin",)) -> DataFrame:
    """Feature rows (NaN rows left out) with ``scaled_features``: each feature
    divided by its sample standard deviation over all feature rows."""
    rows = features.drop_nan_features(features.feature_rows(cleaned_listings(spark, tables), keep=keep))
    return features.scale_features(rows, features.feature_deviations(rows))


def scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features scaled by their sample standard deviation, not centred."""
    return scaled_rows(spark, tables).select("parent_asin", "scaled_features")


def category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency index of the cleaned category of every listing (0 = most frequent)."""
    cleaned = cleaned_listings(spark, tables).select("parent_asin", "main_category")
    return features.with_label_index(cleaned).select("parent_asin", "main_category", "category_index")


def bigram_vocabulary(cleaned) -> DataFrame:
    """(bigram, count, listings) over the title bigrams of cleaned listings.

    A row's bigrams are sorted, so that each one's first occurrence in the row
    is told by its neighbour and both figures come out of a single aggregate.
    """
    grams = features.with_title_bigrams(features.with_title_tokens(cleaned))
    grams = grams.select(F.array_sort("title_bigrams").alias("_sorted"))
    new = lambda gram, i: (~F.get("_sorted", i - 1).eqNullSafe(gram)).cast("int")
    marked = F.transform("_sorted", lambda gram, i: F.struct(gram.alias("bigram"), new(gram, i).alias("_new")))
    return grams.select(F.inline(marked)).groupBy("bigram").agg(
        F.count(F.lit(1)).alias("count"), F.sum("_new").alias("listings")
    )


def title_bigram_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct title bigrams with occurrences and number of titles holding them."""
    return bigram_vocabulary(cleaned_listings(spark, tables))


def next_words(vocabulary: DataFrame, k: int = SUGGESTIONS_PER_WORD) -> DataFrame:
    """For each first token, the ``k`` most frequent following tokens.

    Bigrams with an empty token are ignored. The rank filter lets Spark keep
    only the top ``k`` per word inside every task before the shuffle, so a
    word followed by very many others sends at most ``k`` rows per task.
    """
    pairs = vocabulary.select(
        F.substring_index("bigram", " ", 1).alias("word"),
        F.substring_index("bigram", " ", -1).alias("next_word"),
        "count",
    ).filter((F.col("word") != "") & (F.col("next_word") != ""))
    w = Window.partitionBy("word").orderBy(F.col("count").desc(), F.col("next_word").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("word", "rank", "next_word", "count")


def next_word_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Top three next words of every title word, as auto-completion candidates."""
    return next_words(title_bigram_vocabulary(spark, tables))


def listing_quality_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Thin-content flags of every cleaned listing."""
    return quality.quality_flags(cleaned_listings(spark, tables))


def hi_res_image_check(spark: SparkSession, tables: str) -> DataFrame:
    """Image counts and high-resolution availability per listing."""
    return quality.hi_res_summary(listings(spark, tables).select("parent_asin", "images"))


RANGE_FLAGS = ["bad_price", "bad_rating", "bad_rating_number", "bad_store", "valid"]


def metadata_range_validation(
    spark: SparkSession, tables: str, quarantine: str | None = None, accepted: str | None = None
) -> DataFrame:
    """Range-check flags of every raw listing.

    The failing listings, whole and with their flags, are written to the
    ``quarantine`` table, the valid ones are cleaned and written to
    ``accepted``; both are replaced on rerun.
    """
    replace_table(validate_and_clean(spark, tables, quarantine), accepted or fresh_dir(spark, "accepted-listings"))
    return quality.range_checks(listings(spark, tables)).select("parent_asin", *RANGE_FLAGS)


def validate_and_clean(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Write listings failing a range check, with their flags, to ``quarantine``
    (replaced on rerun) and return the valid rest, cleaned."""
    quarantine = quarantine or fresh_dir(spark, "range-quarantine")
    checked = quality.range_checks(listings(spark, tables))
    replace_table(checked.filter(~F.col("valid")), quarantine)
    return cleaning.clean_listings(checked.filter(F.col("valid")).select(*LISTING_FIELDS))


def duplicate_listing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Ids with more than one row: rows and distinct versions."""
    return quality.repeated_ids(listings(spark, tables))


def trusted_listings(spark: SparkSession, tables: str) -> DataFrame:
    return features.with_trust(cleaned_listings(spark, tables))


def store_trust_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Listings, mean trust and share with few ratings per store as stored."""
    return quality.store_trust(trusted_listings(spark, tables))


def category_trust_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Listings, mean rating, mean trust and total ratings per cleaned category."""
    return quality.category_trust(trusted_listings(spark, tables))


def sentiment_trust_score(spark: SparkSession, tables: str) -> DataFrame:
    """Trust score adjusted by the sentiment of description and feature text."""
    cleaned = cleaned_listings(spark, tables)
    trusted = cleaned.withColumn(
        "trust_score", trust_expr(F.col("average_rating"), F.col("rating_number"), TRUST_MIN_RATINGS, TRUST_PENALTY)
    )
    return with_sentiment(trusted).select(
        "parent_asin", "trust_score", "positive_words", "negative_words", "sentiment", "sentiment_trust_score"
    )


# The same results in plain SQL over views named after the tables.

TRUST_SCORE_SQL = f"SELECT parent_asin, average_rating, rating_number, {trust()} AS trust_score FROM {CLEANED}"

CONVERSION_LABEL_SQL = f"""
SELECT parent_asin,
       average_rating * (CAST('0x' || substr(md5('42:' || coalesce(parent_asin, '')), 1, 8) AS UBIGINT)
                         / 4294967296.0) AS conversion_rate
FROM {CLEANED}
"""

DESCRIPTION_LENGTH_SQL = f"SELECT parent_asin, CAST(len(description) AS INTEGER) AS description_length FROM {CLEANED}"

CATEGORY_INDEX_SQL = f"""
WITH c AS (SELECT parent_asin, main_category FROM {CLEANED}),
     n AS (SELECT main_category, row_number() OVER (ORDER BY count(*) DESC, main_category) - 1 AS idx
           FROM c GROUP BY main_category)
SELECT c.parent_asin, c.main_category, CAST(n.idx AS DOUBLE) AS category_index
FROM c JOIN n ON c.main_category = n.main_category
"""

LISTING_QUALITY_FLAGS_SQL = f"""
WITH f AS (
  SELECT parent_asin,
         len(images) = 0 AS no_images,
         clean_description = 'unknown' OR len({words('clean_description')}) < 10 AS short_description,
         rating_number < 10 AS few_ratings,
         clean_title IN ('unknown', '') AS missing_title
  FROM {CLEANED})
SELECT *, no_images OR short_description OR few_ratings OR missing_title AS flagged FROM f
"""


def _usable(url: str) -> str:
    return f"({url} IS NOT NULL AND {strip(url)} <> '')"


HI_RES_IMAGE_CHECK_SQL = f"""
SELECT parent_asin,
       CAST(len(coalesce(images, [])) AS INTEGER) AS image_count,
       CAST(len(list_filter(coalesce(images, []), lambda x: {_usable('x.hi_res')})) AS INTEGER) AS hi_res_count,
       len(list_filter(coalesce(images, []), lambda x: {_usable('x.hi_res')})) > 0 AS has_hi_res,
       coalesce({_usable("list_filter(coalesce(images, []), lambda x: x.variant = 'MAIN')[1].hi_res")}, false) AS main_hi_res
FROM listings
"""

METADATA_RANGE_VALIDATION_SQL = f"""
WITH f AS (
  SELECT parent_asin,
         coalesce(isnan(price) OR price < 0, false) AS bad_price,
         coalesce(isnan(average_rating) OR average_rating < 1 OR average_rating > 5, false) AS bad_rating,
         coalesce(rating_number < 0, false) AS bad_rating_number,
         coalesce({strip('store')} = '', false) AS bad_store
  FROM listings)
SELECT *, NOT (bad_price OR bad_rating OR bad_rating_number OR bad_store) AS valid FROM f
"""

STORE_TRUST_SUMMARY_SQL = f"""
SELECT store, count(*) AS listings, avg({trust()}) AS mean_trust,
       avg(CASE WHEN rating_number < 10 THEN 1.0 ELSE 0.0 END) AS few_ratings_share
FROM {CLEANED} GROUP BY store
"""

CATEGORY_TRUST_PROFILE_SQL = f"""
SELECT main_category, count(*) AS listings, avg(average_rating) AS mean_rating, avg({trust()}) AS mean_trust,
       CAST(sum(rating_number) AS BIGINT) AS total_ratings
FROM {CLEANED} GROUP BY main_category
"""

# Lower-cased clean title split at every single ASCII whitespace character,
# trailing empty tokens dropped ('' gives ['']).
_SPLIT = "[ \\t\\n\\v\\f\\r]"
_TOKENS = (
    f"(CASE WHEN lower(clean_title) <> '' AND regexp_replace(lower(clean_title), '{_SPLIT}+$', '') = '' "
    f"THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(lower(clean_title), '{_SPLIT}+$', ''), '{_SPLIT}') END)"
)
_BIGRAMS = "list_transform(range(len(tokens) - 1), lambda i: tokens[i + 1] || ' ' || tokens[i + 2])"

TITLE_TOKENS_SQL = f"SELECT parent_asin, clean_title, {_TOKENS} AS title_tokens FROM {CLEANED}"

TITLE_BIGRAMS_SQL = f"""
SELECT parent_asin, {_BIGRAMS} AS title_bigrams
FROM (SELECT parent_asin, {_TOKENS} AS tokens FROM {CLEANED})
"""

TITLE_BIGRAM_VOCABULARY_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, {_TOKENS} AS tokens FROM {CLEANED}),
     g AS (SELECT rid, unnest({_BIGRAMS}) AS bigram FROM t)
SELECT bigram, count(*) AS count, count(DISTINCT rid) AS listings FROM g GROUP BY bigram
"""

NEXT_WORD_SUGGESTIONS_SQL = f"""
WITH v AS ({TITLE_BIGRAM_VOCABULARY_SQL}),
     p AS (SELECT split_part(bigram, ' ', 1) AS word, split_part(bigram, ' ', 2) AS next_word, count FROM v),
     r AS (SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY count DESC, next_word) AS INTEGER) AS rank,
                  next_word, count FROM p WHERE word <> '' AND next_word <> '')
SELECT * FROM r WHERE rank <= 3
"""

_FEATURES = f"""
SELECT parent_asin, {trust()} AS t, price AS p, CAST(len(description) AS DOUBLE) AS d FROM {CLEANED}
"""
_KEPT = f"""
SELECT * FROM ({_FEATURES})
WHERE t IS NOT NULL AND p IS NOT NULL AND NOT isnan(t) AND NOT isnan(p) AND NOT isnan(d)
"""

FEATURE_VECTORS_SQL = f"SELECT parent_asin, [t, p, d] AS features FROM ({_KEPT})"


def _scaled(col: str) -> str:
    s = f"stddev_samp({col}) OVER ()"
    return f"CASE WHEN {s} IS NULL OR {s} = 0 OR isnan({s}) THEN 0.0 ELSE {col} / {s} END"


SCALED_FEATURES_SQL = f"""
SELECT parent_asin, [{_scaled('t')}, {_scaled('p')}, {_scaled('d')}] AS scaled_features FROM ({_KEPT})
"""

DUPLICATE_LISTING_REPORT_SQL = """
SELECT parent_asin, count(*) AS rows,
       count(DISTINCT {'a': main_category, 'b': title, 'c': average_rating, 'd': rating_number, 'e': features,
                       'f': description, 'g': price, 'h': images, 'i': videos, 'j': store, 'k': categories,
                       'l': details, 'm': bought_together}) AS versions
FROM listings WHERE parent_asin IS NOT NULL GROUP BY parent_asin HAVING count(*) > 1
"""
