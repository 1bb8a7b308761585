"""Model features of cleaned listings: trust, label, lengths, tokens and vectors.

Everything here is a projection except the two steps that need a statistic of
the whole table (feature scaling and label numbering). Those compute a small
aggregate — three standard deviations collected as numbers, or one row per
category joined back — and nothing larger reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.scores import (
    LABEL_SEED,
    TRUST_MIN_RATINGS,
    TRUST_PENALTY,
    synthetic_conversion,
    trust_score,
)
from listing_analytics.functions.text import ngrams, tokenize_lower
from listing_analytics.sources.workspace import broadcast_if_small, stored

FEATURE_NAMES = ("trust_score", "price", "description_length")


def with_trust(
    cleaned: DataFrame, min_ratings: int = TRUST_MIN_RATINGS, penalty: float = TRUST_PENALTY
) -> DataFrame:
    """Append ``trust_score`` (see :func:`trust_score`)."""
    return cleaned.withColumn(
        "trust_score", trust_score(F.col("average_rating"), F.col("rating_number"), min_ratings, penalty)
    )


def with_conversion_label(cleaned: DataFrame, seed: int = LABEL_SEED, key: str = "parent_asin") -> DataFrame:
    """Append the synthetic ``conversion_rate``: rating times a keyed uniform draw."""
    return cleaned.withColumn("conversion_rate", synthetic_conversion(F.col("average_rating"), F.col(key), seed))


def with_description_length(cleaned: DataFrame) -> DataFrame:
    """Append ``description_length``: paragraphs in the (filled) description."""
    return cleaned.withColumn(
        "description_length", F.coalesce(F.size("description"), F.lit(0)).cast("int")
    )


def with_title_tokens(cleaned: DataFrame) -> DataFrame:
    """Append ``title_tokens``: clean_title lower-cased, split at each ASCII space character."""
    return cleaned.withColumn("title_tokens", tokenize_lower(F.col("clean_title")))


def with_title_bigrams(tokens: DataFrame, n: int = 2) -> DataFrame:
    """Append ``title_bigrams``: adjacent token pairs joined by one space."""
    return tokens.withColumn("title_bigrams", ngrams(F.col("title_tokens"), n))


def feature_rows(
    cleaned: DataFrame,
    keep: Sequence[str] = ("parent_asin",),
    min_ratings: int = TRUST_MIN_RATINGS,
    penalty: float = TRUST_PENALTY,
) -> DataFrame:
    """``keep`` columns plus the three features as doubles and ``features`` as an
    array, NaN rows included; see :func:`drop_nan_features`."""
    t = trust_score(F.col("average_rating"), F.col("rating_number"), min_ratings, penalty)
    feats = [
        t.cast("double").alias("trust_score"),
        F.col("price").cast("double").alias("price"),
        F.coalesce(F.size("description"), F.lit(0)).cast("double").alias("description_length"),
    ]
    rows = cleaned.select(*keep, *feats)
    return rows.withColumn("features", F.array(*[F.col(n) for n in FEATURE_NAMES]))


def nan_feature(rows: DataFrame) -> F.Column:
    """True when any feature is NaN or null."""
    cond = F.lit(False)
    for n in FEATURE_NAMES:
        cond = cond | F.isnan(F.col(n)) | F.col(n).isNull()
    return cond


def drop_nan_features(rows: DataFrame) -> DataFrame:
    """Feature rows with every feature a number."""
    return rows.filter(~nan_feature(rows))


def feature_deviations(rows: DataFrame) -> list[float]:
    """Sample standard deviation of each feature (0 where undefined), from one
    aggregate pass; the scaling itself then runs as a plain projection."""
    stats = rows.agg(*[F.stddev_samp(n).alias(n) for n in FEATURE_NAMES]).first()
    return [float(stats[n]) if stats[n] is not None else 0.0 for n in FEATURE_NAMES]


def scale_features(rows: DataFrame, deviations: Sequence[float], out: str = "scaled_features") -> DataFrame:
    """Divide each feature by its deviation, without centring; a zero or
    undefined deviation gives 0."""
    scaled = [
        F.col(n) / F.lit(s) if s != 0.0 and s == s else F.lit(0.0)
        for n, s in zip(FEATURE_NAMES, deviations)
    ]
    return rows.withColumn(out, F.array(*[c.cast("double") for c in scaled]))


def label_numbers(cleaned: DataFrame, label: str = "main_category") -> DataFrame:
    """(label, index): 0 for the most frequent label, ties by label ascending.

    The window runs over the per-label counts, one row per distinct label, not
    over the listings.
    """
    counts = cleaned.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("_n").desc(), F.col(label).asc())
    return counts.select(label, (F.row_number().over(w) - 1).cast("double").alias(f"{label}_index"))


def with_label_index(cleaned: DataFrame, label: str = "main_category", out: str = "category_index") -> DataFrame:
    """Append the label's frequency index as ``out``.

    The per-label table is written once and broadcast if it is small, as it
    nearly always is, so the listings themselves are not shuffled.
    """
    numbers = stored(label_numbers(cleaned, label).withColumnRenamed(f"{label}_index", out), "label-numbers")
    return cleaned.join(broadcast_if_small(numbers), on=label, how="left")
