"""Declared schemas of raw and cleaned listings."""

from __future__ import annotations

from pyspark.sql import types as T

IMAGE_TYPE = T.StructType(
    [
        T.StructField("thumb", T.StringType()),
        T.StructField("large", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("hi_res", T.StringType()),
    ]
)

# The 14 listing fields in their declared order.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("main_category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("rating_number", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("price", T.DoubleType()),
        T.StructField("images", T.ArrayType(IMAGE_TYPE)),
        T.StructField("videos", T.ArrayType(T.StringType())),
        T.StructField("store", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("details", T.MapType(T.StringType(), T.StringType())),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("bought_together", T.StringType()),
    ]
)

LISTING_FIELDS = [f.name for f in LISTING_SCHEMA.fields]

# Columns that cleaning appends, in order.
DERIVED_TEXT_FIELDS = ["clean_title", "description_joined", "clean_description"]

CLEANED_SCHEMA = T.StructType(
    LISTING_SCHEMA.fields + [T.StructField(n, T.StringType()) for n in DERIVED_TEXT_FIELDS]
)

CLEANED_FIELDS = [f.name for f in CLEANED_SCHEMA.fields]


def field_type(name: str) -> T.DataType:
    """Declared type of a listing field."""
    return LISTING_SCHEMA[name].dataType
