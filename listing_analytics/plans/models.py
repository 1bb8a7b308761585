"""Learned jobs: conversion regression, category classifier, product clusters
and the end-to-end train-and-score job.

All fits use Spark MLlib estimators, which train with distributed aggregates
(normal equations, gradients, cluster sums) over the partitioned rows; only
model parameters of fixed size reach the driver.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.scores import synthetic_conversion
from listing_analytics.operators import features, listing_models
from listing_analytics.plans.catalog import cleaned_listings
from listing_analytics.plans.enrich import scaled_rows
from listing_analytics.sources.tables import read_table
from listing_analytics.sources.workspace import fresh_dir, stored

BIN_WIDTH = 0.05


def outcome_labels(spark: SparkSession, tables: str) -> DataFrame:
    """One label per listing: mean conversion over distinct observations.

    Exact repeats are removed first (hashing on id and time spreads even a hot
    id), then the per-id aggregate runs with partial aggregation, so one id
    holding many observations is pre-reduced in every task.
    """
    outcomes = read_table(spark, tables, "listing_outcomes").filter(F.col("conversion_rate").isNotNull())
    distinct = outcomes.dropDuplicates()
    return distinct.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.avg("conversion_rate").alias("label"),
    )


def _vector(df: DataFrame, array_col: str = "scaled_features") -> DataFrame:
    return df.withColumn("_x", array_to_vector(F.col(array_col)))


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Scaled feature rows whose listing has an observed label.

    A shuffle join on the listing id; adaptive execution splits a skewed id and
    broadcasts the labels only when their measured size is below the threshold.
    """
    labels = outcome_labels(spark, tables).select("parent_asin", "label")
    return scaled_rows(spark, tables).join(labels, on="parent_asin", how="inner")


def fit_regression(rows: DataFrame, label: str = "label"):
    """Ordinary least squares with intercept and no regularisation, solved from
    the distributed normal equations."""
    lr = LinearRegression(
        featuresCol="_x", labelCol=label, predictionCol="prediction",
        regParam=0.0, elasticNetParam=0.0, standardization=False, solver="normal", fitIntercept=True,
    )
    return lr.fit(rows)


def conversion_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Observed conversion label and the least-squares prediction of every training row.

    The fit passes over the training rows more than once and the predictions
    need them again, so they are joined once and kept as a narrow table.
    """
    rows = _vector(stored(training_rows(spark, tables).select("parent_asin", "scaled_features", "label"), "training-rows"))
    model = fit_regression(rows)
    return model.transform(rows).select("parent_asin", "label", "prediction")


def regression_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """The three coefficients (scaled units) and the intercept."""
    rows = _vector(training_rows(spark, tables))
    model = fit_regression(rows)
    terms = list(zip(features.FEATURE_NAMES, [float(c) for c in model.coefficients]))
    terms.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(terms, "term string, value double")


def density_grid(scored: DataFrame, width: float = BIN_WIDTH, actual: str = "label") -> DataFrame:
    """Rows per (actual, predicted) cell of side ``width``."""
    return scored.groupBy(
        F.floor(F.col(actual) / F.lit(width)).cast("bigint").alias("actual_bin"),
        F.floor(F.col("prediction") / F.lit(width)).cast("bigint").alias("predicted_bin"),
    ).agg(F.count(F.lit(1)).alias("count"))


def actual_vs_predicted(spark: SparkSession, tables: str) -> DataFrame:
    """Density grid of observed against predicted conversion."""
    return density_grid(conversion_regression(spark, tables))


def category_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """True and predicted category of every listing; a listing with a NaN feature has no prediction."""
    rows = stored(features.feature_rows(cleaned_listings(spark, tables), keep=("parent_asin", "main_category")), "feature-rows")
    scored = listing_models.apply(listing_models.fit(rows, models=["category"]), rows)
    return scored.select("parent_asin", "main_category", "category_index", "predicted_index", "predicted_category")


def classifier_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of training rows whose predicted category is the true one."""
    return listing_models.accuracy(category_classifier(spark, tables))


def product_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every listing by its scaled features; a listing with a NaN feature has none."""
    rows = stored(features.feature_rows(cleaned_listings(spark, tables)), "feature-rows")
    scaled = features.scale_features(rows, features.feature_deviations(features.drop_nan_features(rows)))
    scored = listing_models.apply(listing_models.fit(rows, models=["cluster"]), scaled)
    return scored.select("parent_asin", "scaled_features", "cluster")


def cluster_centers(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster centres in scaled units, one row per cluster."""
    rows = stored(features.feature_rows(cleaned_listings(spark, tables)), "feature-rows")
    return listing_models.centers(listing_models.fit(rows, models=["cluster"]))


def train_and_score(cleaned: DataFrame, folder: str) -> DataFrame:
    """Fit the regression (on the synthetic label), the category classifier and
    5-means, keep them with their reports in ``folder``, and score every cleaned listing with all three.

    A listing with a NaN feature takes no part in the fits and gets null scores.
    """
    keep = ("parent_asin", "clean_title", "main_category", "average_rating")
    rows = features.feature_rows(cleaned, keep=keep)
    rows = stored(rows.withColumn("conversion_rate", synthetic_conversion(F.col("average_rating"), F.col("parent_asin"))), "feature-rows")
    fitted = listing_models.fit(rows, rows.withColumn("label", F.col("conversion_rate")))
    listing_models.keep(fitted, rows, folder)
    return listing_models.apply(fitted, rows).select(
        "parent_asin", "clean_title", "conversion_rate", "prediction", "category_index", "predicted_index", "cluster"
    )


def train_and_score_listings(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The modelling job on all cleaned listings; the fitted models and their reports stay in ``folder``."""
    return train_and_score(cleaned_listings(spark, tables), folder or fresh_dir(spark, "listing-models"))


# The labels in plain SQL over views named after the tables.
OUTCOME_LABELS_SQL = """
SELECT parent_asin, count(*) AS observations, CAST(sum(sessions) AS BIGINT) AS sessions,
       avg(conversion_rate) AS label
FROM (SELECT DISTINCT * FROM listing_outcomes WHERE conversion_rate IS NOT NULL)
GROUP BY parent_asin
"""
