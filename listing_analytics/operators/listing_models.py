"""The three listing models as one fitted pipeline that can be saved, loaded and applied to other listings.

Features are scaled by the standard deviations of the rows that the models are
fitted on. The category labels travel with the pipeline, so naming a predicted
category needs no join. A listing with a feature that is no number takes no
part in the fit and gets null results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators.features import FEATURE_NAMES, drop_nan_features, nan_feature

#: What each model adds to a listing.
RESULTS = {"conversion": ["prediction"], "category": ["predicted_index", "predicted_category"], "cluster": ["cluster"]}
WORKING = ("_raw", "_x", "_margins", "_chances")


def fit(rows: DataFrame, labelled: DataFrame | None = None, models: Sequence[str] = tuple(RESULTS), clusters: int = 5, seed: int = 42) -> PipelineModel:
    """Fit the ``models`` named: conversion (least squares), category (multinomial) and cluster (k-means).

    ``rows`` are feature rows with their ``main_category``; ``labelled`` are
    those of them that have a ``label``, the observed conversion.
    """
    usable = drop_nan_features(rows)
    assembler = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=False, withStd=True).fit(assembler.transform(usable))
    ready = lambda df: scaler.transform(assembler.transform(drop_nan_features(df)))
    stages = [assembler, scaler]
    if "conversion" in models:
        regression = LinearRegression(
            featuresCol="_x", labelCol="label", predictionCol="prediction", regParam=0.0, standardization=False, solver="normal"
        )
        stages.append(regression.fit(ready(labelled)))
    if "category" in models:
        categories = StringIndexer(inputCol="main_category", outputCol="category_index", stringOrderType="frequencyDesc").fit(usable)
        classifier = LogisticRegression(
            featuresCol="_x", labelCol="category_index", predictionCol="predicted_index", probabilityCol="_chances",
            rawPredictionCol="_margins", family="multinomial", regParam=0.0, maxIter=100,
        ).fit(categories.transform(ready(usable)))
        names = IndexToString(inputCol="predicted_index", outputCol="predicted_category", labels=categories.labels)
        # Categories that the fit never saw share one further number.
        stages += [categories.setHandleInvalid("keep"), classifier, names]
    if "cluster" in models:
        stages.append(KMeans(featuresCol="_x", predictionCol="cluster", k=clusters, seed=seed).fit(ready(usable)))
    return PipelineModel(stages)


def apply(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the results of all models to feature rows, and with a category model the ``category_index`` of the true category."""
    scored = model.transform(rows).drop(*WORKING)
    results = [n for names in RESULTS.values() for n in names if n in scored.columns]
    return scored.withColumns({n: F.when(~nan_feature(rows), F.col(n)) for n in results})


def stage(model: PipelineModel, kind: type):
    """The fitted model of one kind."""
    return next(s for s in model.stages if isinstance(s, kind))


def coefficients(model: PipelineModel) -> DataFrame:
    """The coefficients of the conversion model, in scaled units, and its intercept."""
    regression = stage(model, LinearRegressionModel)
    terms = [*zip(FEATURE_NAMES, map(float, regression.coefficients)), ("intercept", float(regression.intercept))]
    return SparkSession.active().createDataFrame(terms, "term string, value double")


def centers(model: PipelineModel) -> DataFrame:
    """The cluster centres in scaled units."""
    rows = [(i, *map(float, c)) for i, c in enumerate(stage(model, KMeansModel).clusterCenters())]
    return SparkSession.active().createDataFrame(rows, "cluster int, " + ", ".join(f"{n} double" for n in FEATURE_NAMES))


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of scored rows whose predicted category is the true one; null results are left out."""
    known = scored.filter(F.col("predicted_category").isNotNull())
    right = (F.col("predicted_category") == F.col("main_category")).cast("double")
    return known.agg(F.count("*").alias("rows"), F.avg(right).alias("accuracy"))


def keep(model: PipelineModel, rows: DataFrame, folder: str) -> None:
    """Keep the fitted models and the reports on that very fit; ``rows`` are those that they were fitted on."""
    model.write().overwrite().save(f"{folder}/models")
    reports = {"coefficients": coefficients(model), "accuracy": accuracy(apply(model, rows)), "centers": centers(model)}
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{folder}/{name}")
