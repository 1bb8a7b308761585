"""Fit the listing models once, keep them, score listings they never saw and measure how good they are."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators import listing_models
from listing_analytics.operators.features import drop_nan_features, feature_rows
from listing_analytics.plans.catalog import cleaned_listings
from listing_analytics.plans.feeds import clean_feed_records
from listing_analytics.plans.models import outcome_labels
from listing_analytics.sources.tables import read_table
from listing_analytics.sources.workspace import fresh_dir, stored

KEPT = ("parent_asin", "main_category")
HOLDOUT_PARTS = 5


def fit_listing_models(spark: SparkSession, tables: str, folder: str) -> None:
    """Fit all models on the catalogue and keep them, with their reports, in ``folder``.

    ``models`` holds the fitted pipeline; ``coefficients``, ``accuracy`` (on the
    training rows) and ``centers`` report on that very fit.
    """
    rows = stored(feature_rows(cleaned_listings(spark, tables), keep=KEPT), "feature-rows")
    labels = outcome_labels(spark, tables).select("parent_asin", "label")
    listing_models.keep(listing_models.fit(rows, rows.join(labels, "parent_asin")), rows, folder)


def score_new_listings(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Expected conversion, category and cluster of the feed's listings that the catalogue does not have yet.

    The models are fitted on the catalogue, kept in ``folder`` and applied as loaded back from there.
    """
    folder = folder or fresh_dir(spark, "listing-models")
    fit_listing_models(spark, tables, folder)
    known = read_table(spark, tables, "listings").select("parent_asin").distinct()
    new = clean_feed_records(spark, tables).filter("parent_asin is not null").join(known, "parent_asin", "left_anti")
    scored = listing_models.apply(PipelineModel.load(f"{folder}/models"), feature_rows(new))
    return scored.select("parent_asin", "prediction", "predicted_category", "cluster")


def held_out(key: str, parts: int = HOLDOUT_PARTS) -> F.Column:
    """Whether a listing is kept from the fit: one of ``parts`` equal shares of all ids; null ids never are."""
    number = F.conv(F.substring(F.md5(F.col(key)), 1, 8), 16, 10).cast("bigint")
    return F.coalesce(number % parts == 0, F.lit(False))


def holdout_report(rows: DataFrame) -> DataFrame:
    """Errors of both models on the held-out rows, beside those of guessing the mean and the commonest category.

    ``rows`` are feature rows with ``main_category``, ``label`` (null if
    unknown) and ``held_out``. Only the other rows take part in the fit, scaling included.
    """
    train, test = rows.filter(~F.col("held_out")), rows.filter("held_out")
    scored = listing_models.apply(listing_models.fit(train, train.filter("label is not null")), test)
    common = train.groupBy("main_category").count().orderBy(F.desc("count"), "main_category").limit(1)
    guesses = train.agg(F.avg("label").alias("_mean")).join(common.select(F.col("main_category").alias("_common")), how="left")
    error = lambda guess: F.sqrt(F.avg((F.col("label") - F.col(guess)) ** 2))
    share = lambda guess: F.avg(F.col("main_category").eqNullSafe(F.col(guess)).cast("double"))
    return scored.join(F.broadcast(guesses)).agg(
        F.count("label").alias("test_rows"),
        error("prediction").alias("rmse"),
        error("_mean").alias("baseline_rmse"),
        share("predicted_category").alias("accuracy"),
        share("_common").alias("baseline_accuracy"),
    )


def holdout_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """How well the conversion and category models do on a fifth of the listings that the fit never saw."""
    rows = drop_nan_features(feature_rows(cleaned_listings(spark, tables), keep=KEPT))
    labels = outcome_labels(spark, tables).select("parent_asin", "label")
    rows = rows.join(labels, "parent_asin", "left").withColumn("held_out", held_out("parent_asin"))
    return holdout_report(stored(rows, "feature-rows"))
