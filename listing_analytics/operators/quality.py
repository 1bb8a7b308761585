"""Listing quality checks: thin content, image resolution, value ranges,
repeated ids and trust profiles.

Checks are per-row projections. The profiles and the repeated-id report are
grouped aggregates with partial aggregation, so a store or id holding a large
share of rows is pre-reduced in every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.scores import TRUST_MIN_RATINGS
from listing_analytics.functions.text import UNKNOWN, WS_CLASS, strip_ws
from listing_analytics.operators.counting import words
from listing_analytics.schemas import LISTING_FIELDS

MIN_DESCRIPTION_WORDS = 10
RATING_RANGE = (1.0, 5.0)


def quality_flags(
    cleaned: DataFrame,
    min_words: int = MIN_DESCRIPTION_WORDS,
    min_ratings: int = TRUST_MIN_RATINGS,
    default: str = UNKNOWN,
) -> DataFrame:
    """Flags of thin listings: no images, short description, few ratings, missing title.

    Only the first ``min_words`` words of a description are counted, which tell whether it is short.
    """
    desc = F.col("clean_description")
    first = F.regexp_extract(desc, f"^[{WS_CLASS}]*+(?:[^{WS_CLASS}]++[{WS_CLASS}]*+){{0,{min_words}}}", 0)
    no_images = F.coalesce(F.size("images"), F.lit(0)) == 0
    short = (desc == F.lit(default)) | (F.size(words(first)) < F.lit(min_words))
    few = F.coalesce(F.col("rating_number"), F.lit(0)) < F.lit(min_ratings)
    missing = F.col("clean_title").isin(default, "")
    return cleaned.select(
        "parent_asin",
        no_images.alias("no_images"),
        short.alias("short_description"),
        few.alias("few_ratings"),
        missing.alias("missing_title"),
    ).withColumn(
        "flagged",
        F.col("no_images") | F.col("short_description") | F.col("few_ratings") | F.col("missing_title"),
    )


def _usable_url(url):
    return url.isNotNull() & (strip_ws(url) != F.lit(""))


def hi_res_summary(listings: DataFrame) -> DataFrame:
    """Per listing: image count, images with a usable hi_res URL, and whether the
    first ``MAIN`` image has one. URLs are not fetched."""
    images = F.coalesce(F.col("images"), F.array())
    hi = F.filter(images, lambda im: _usable_url(im["hi_res"]))
    main = F.filter(images, lambda im: im["variant"] == F.lit("MAIN"))
    first_main = F.try_element_at(main, F.lit(1))
    main_ok = F.coalesce(F.when(first_main.isNotNull(), _usable_url(first_main["hi_res"])), F.lit(False))
    return listings.select(
        "parent_asin",
        F.size(images).cast("int").alias("image_count"),
        F.size(hi).cast("int").alias("hi_res_count"),
        (F.size(hi) > 0).alias("has_hi_res"),
        main_ok.alias("main_hi_res"),
    )


def range_checks(listings: DataFrame, rating_range: tuple[float, float] = RATING_RANGE) -> DataFrame:
    """Raw listings with four failed-check flags and ``valid``; null passes."""
    price, rating = F.col("price"), F.col("average_rating")
    lo, hi = rating_range
    checks = {
        "bad_price": F.coalesce(F.isnan(price) | (price < 0), F.lit(False)),
        "bad_rating": F.coalesce(F.isnan(rating) | (rating < lo) | (rating > hi), F.lit(False)),
        "bad_rating_number": F.coalesce(F.col("rating_number") < 0, F.lit(False)),
        "bad_store": F.coalesce(strip_ws(F.col("store")) == F.lit(""), F.lit(False)),
    }
    flagged = listings.withColumns(checks)
    return flagged.withColumn(
        "valid", ~(F.col("bad_price") | F.col("bad_rating") | F.col("bad_rating_number") | F.col("bad_store"))
    )


def row_digest(fields: list[str] = LISTING_FIELDS) -> F.Column:
    """SHA-256 of a row's fields as JSON text: equal rows give equal digests
    (nulls equal nulls, NaN equals NaN, lists and maps compared in order)."""
    return F.sha2(F.to_json(F.struct(*[F.col(n) for n in fields])), 256)


def repeated_ids(listings: DataFrame, key: str = "parent_asin") -> DataFrame:
    """(id, rows, versions) for ids with more than one row.

    Only the id and a 32-byte digest are shuffled, never whole rows: a first
    aggregate over (id, digest) collapses identical copies map-side, a second
    counts copies and versions per id.
    """
    fields = [n for n in listings.columns]
    per_version = (
        listings.filter(F.col(key).isNotNull())
        .select(key, row_digest(fields).alias("_digest"))
        .groupBy(key, "_digest")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_id = per_version.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_id.filter(F.col("rows") > 1)


def store_trust(trusted: DataFrame, min_ratings: int = TRUST_MIN_RATINGS) -> DataFrame:
    """Per store as stored: listings, mean trust and share with few ratings."""
    few = (F.coalesce(F.col("rating_number"), F.lit(0)) < F.lit(min_ratings)).cast("double")
    return trusted.groupBy("store").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("trust_score").alias("mean_trust"),
        F.avg(few).alias("few_ratings_share"),
    )


def category_trust(trusted: DataFrame) -> DataFrame:
    """Per cleaned category: listings, mean rating, mean trust, total ratings."""
    return trusted.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("average_rating").alias("mean_rating"),
        F.avg("trust_score").alias("mean_trust"),
        F.sum(F.col("rating_number").cast("bigint")).alias("total_ratings"),
    )
