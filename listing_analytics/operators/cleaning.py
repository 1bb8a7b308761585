"""Null filling and text normalisation of listings.

All steps are single projections, so Catalyst collapses them into one
``Project`` inside whole-stage code generation and prunes unused columns
down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.text import UNKNOWN, norm_text, trim_spaces
from listing_analytics.schemas import CLEANED_FIELDS, LISTING_FIELDS, field_type

NUMERIC_DEFAULT_FIELDS = ("average_rating", "rating_number", "price")
ARRAY_DEFAULT_FIELDS = ("images", "videos", "description")


def clean_title_text(title: Column, default: str = UNKNOWN) -> Column:
    """Title as filled: outer U+0020 removed, case kept, null as ``default``."""
    return F.coalesce(trim_spaces(title), F.lit(default))


def clean_category(category: Column, default: str = UNKNOWN) -> Column:
    """Category as filled: outer U+0020 removed, lower-cased, null as ``default``."""
    return F.coalesce(F.lower(trim_spaces(category)), F.lit(default))


def norm_clean_title(title: Column, default: str = UNKNOWN) -> Column:
    """``clean_title`` straight from a raw title: filled, then normalised."""
    return norm_text(clean_title_text(title, default), default)


def join_description(description: Column) -> Column:
    """Non-null paragraphs joined by one space; null or [] gives ''."""
    return F.coalesce(F.concat_ws(" ", description), F.lit(""))


def empty_array(name: str) -> Column:
    """A typed empty array for a declared array field."""
    return F.array().cast(field_type(name))


def fill_text_defaults(df: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Fill title and main_category: trimmed of outer spaces, category lower-cased,
    null as ``default``. Only null is filled; '' stays ''."""
    return df.withColumns(
        {
            "title": clean_title_text(F.col("title"), default),
            "main_category": clean_category(F.col("main_category"), default),
        }
    )


def fill_numeric_defaults(df: DataFrame) -> DataFrame:
    """Null rating, rating count and price become zero; NaN and negatives stay.

    ``coalesce`` rather than ``fillna``, which would also replace NaN.
    """
    return df.withColumns(
        {
            name: F.coalesce(F.col(name), F.lit(0).cast(field_type(name)))
            for name in NUMERIC_DEFAULT_FIELDS
        }
    )


def fill_array_defaults(df: DataFrame) -> DataFrame:
    """Null images, videos and description become typed empty arrays."""
    return df.withColumns(
        {name: F.coalesce(F.col(name), empty_array(name)) for name in ARRAY_DEFAULT_FIELDS}
    )


def add_clean_text(df: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Append clean_title, description_joined and clean_description (in that order)
    to filled listings."""
    joined = join_description(F.col("description"))
    return df.withColumns(
        {
            "clean_title": norm_text(F.col("title"), default),
            "description_joined": joined,
            "clean_description": norm_text(joined, default),
        }
    )


def clean_listings(df: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """The full cleaning of typed listings: every row and field kept, defaults
    filled and the three derived text columns appended, in declared order."""
    filled = fill_array_defaults(fill_numeric_defaults(fill_text_defaults(df, default)))
    return add_clean_text(filled, default).select(*CLEANED_FIELDS)


def clean_feature_text(df: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Normalise every feature bullet like a title; null features stay null."""
    return df.withColumn(
        "clean_features", F.transform(F.col("features"), lambda x: norm_text(x, default))
    )


def known_category(df: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Cleaned listings whose category is not the default (an empty category passes)."""
    return df.filter(F.col("main_category") != F.lit(default))


def select_listing_fields(df: DataFrame) -> DataFrame:
    """The 14 declared listing fields in order."""
    return df.select(*LISTING_FIELDS)
