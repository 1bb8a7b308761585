"""Lexicon sentiment of listing copy and the sentiment-adjusted trust score.

Sentiment is counted over the words of the cleaned description and the
cleaned feature bullets with one regular-expression scan for both lexicons on
the JVM side: no UDF and no explode, so every listing is scored inside one
projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.text import WS_CLASS, norm_text

# Words that signal a favourable description of a product.
POSITIVE_WORDS = (
    "durable", "sturdy", "premium", "soft", "comfortable", "reliable", "excellent", "great",
    "perfect", "easy", "best", "quality", "love", "beautiful", "strong", "lightweight",
    "versatile", "elegant", "safe", "smooth", "fast", "secure", "stylish", "handy",
)

# Words that signal a problem or an unfavourable description.
NEGATIVE_WORDS = (
    "broken", "cheap", "flimsy", "poor", "bad", "defective", "damaged", "fragile", "weak",
    "difficult", "slow", "worst", "disappointing", "leak", "leaks", "cracked", "faulty",
    "unsafe", "rough", "noisy", "missing", "fake", "refund", "return",
)

# How far sentiment may move the 0-5 trust score, in rating points.
SENTIMENT_WEIGHT = 0.5


def listing_text(df: DataFrame) -> Column:
    """Cleaned description and feature bullets, space-separated; the bullets are joined first, so that they are cleaned at once."""
    return F.concat_ws(" ", F.col("clean_description"), norm_text(F.concat_ws(" ", F.col("features"))))


def _hits(text: Column, lexicon: tuple[str, ...]) -> Column:
    """The whole words of ``text`` found in ``lexicon``; the word boundary in front rules out most places at once."""
    pattern = rf"\b(?<![^{WS_CLASS}])(?:{'|'.join(lexicon)})(?![^{WS_CLASS}])"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def with_sentiment(trusted: DataFrame, weight: float = SENTIMENT_WEIGHT) -> DataFrame:
    """Append positive_words, negative_words, sentiment in [-1, 1] and
    ``sentiment_trust_score`` = trust_score + weight x sentiment, kept in [0, 5]
    (null when trust_score is null)."""
    found = trusted.withColumn("_hits", _hits(listing_text(trusted), POSITIVE_WORDS + NEGATIVE_WORDS))
    among = lambda lexicon: F.size(F.filter("_hits", lambda w: w.isin(*lexicon)))
    staged = found.withColumns({"positive_words": among(POSITIVE_WORDS), "negative_words": among(NEGATIVE_WORDS)})
    hits = F.col("positive_words") + F.col("negative_words")
    sentiment = F.when(hits == 0, F.lit(0.0)).otherwise(
        (F.col("positive_words") - F.col("negative_words")).cast("double") / hits
    )
    # greatest/least skip nulls, so a null trust score is kept null explicitly.
    clipped = F.least(F.greatest(F.col("trust_score") + F.lit(weight) * F.col("sentiment"), F.lit(0.0)), F.lit(5.0))
    adjusted = F.when(F.col("trust_score").isNotNull(), clipped)
    return staged.withColumn("sentiment", sentiment).withColumn("sentiment_trust_score", adjusted).drop("_hits")
