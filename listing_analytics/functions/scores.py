"""Scoring expressions: trust, reproducible uniform draws and the synthetic label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRUST_MIN_RATINGS = 10
TRUST_PENALTY = 0.8
LABEL_SEED = 42


def trust_score(
    rating: Column,
    rating_count: Column,
    min_ratings: int = TRUST_MIN_RATINGS,
    penalty: float = TRUST_PENALTY,
) -> Column:
    """Rating, scaled by ``penalty`` when the rating count is null or below
    ``min_ratings``; a null rating gives null."""
    few = rating_count.isNull() | (rating_count < F.lit(min_ratings))
    return F.when(rating.isNull(), F.lit(None).cast("double")).when(
        few, rating * F.lit(float(penalty))
    ).otherwise(rating)


def uniform_draw(key: Column, seed: int = LABEL_SEED) -> Column:
    """A value in [0, 1) from the first 8 hex digits of md5('<seed>:<key>').

    Unlike ``rand(seed)`` it depends only on the key, never on partitioning or
    row order; a null key hashes as ''.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key, F.lit(""))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def synthetic_conversion(rating: Column, key: Column, seed: int = LABEL_SEED) -> Column:
    """Synthetic regression target: rating (null as 0) times a keyed uniform draw.
    It is noise, not a conversion rate, and can exceed 1."""
    return F.coalesce(rating, F.lit(0.0)) * uniform_draw(key, seed)
