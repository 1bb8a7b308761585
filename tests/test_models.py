"""Scaling and least squares checked with numpy; classifier and clusters for shape."""

import numpy as np
import pytest

from listing_analytics.plans import enrich, models


@pytest.fixture(scope="module")
def tables(medium):
    return medium


def test_scaled_features_divide_by_sample_deviation(spark, tables):
    x = np.array([r.features for r in enrich.feature_vectors(spark, tables).collect()])
    sd = x.std(axis=0, ddof=1)
    scaled = np.array([r.scaled_features for r in enrich.scaled_features(spark, tables).collect()])
    assert np.allclose(np.sort(scaled, axis=0), np.sort(x / sd, axis=0))


def test_regression_is_least_squares(spark, tables):
    rows = models.training_rows(spark, tables).select("scaled_features", "label").collect()
    x = np.array([r.scaled_features for r in rows])
    y = np.array([r.label for r in rows])
    design = np.column_stack([x, np.ones(len(x))])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    coef = {r.term: r.value for r in models.regression_coefficients(spark, tables).collect()}
    got = np.array([coef["trust_score"], coef["price"], coef["description_length"], coef["intercept"]])
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-9)
    preds = models.conversion_regression(spark, tables).collect()
    assert len(preds) == len(rows)
    assert np.allclose(sorted(r.prediction for r in preds), sorted(design @ beta), atol=1e-8)
    grid = models.actual_vs_predicted(spark, tables).collect()
    assert sum(r["count"] for r in grid) == len(rows)


def test_predictions_do_not_join_the_training_rows_again(spark, small):
    plan = models.conversion_regression(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "training-rows" in plan and "Join" not in plan and "Exchange" not in plan


def test_classifier_and_clusters(spark, tables):
    acc = models.classifier_accuracy(spark, tables).first()
    assert acc.rows > 0 and 0.0 <= acc.accuracy <= 1.0
    clusters = models.product_clusters(spark, tables)
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(5))
    assert models.cluster_centers(spark, tables).count() == 5


def test_zero_deviation_feature_gets_zero_coefficient(spark):
    # Made-up rows whose middle feature is constant zero after scaling.
    rows = spark.createDataFrame(
        [([1.0, 0.0, 2.0], 1.0), ([2.0, 0.0, 1.0], 2.5), ([3.0, 0.0, 5.0], 2.9), ([4.0, 0.0, 3.0], 4.2)],
        "scaled_features array<double>, label double",
    )
    model = models.fit_regression(models._vector(rows))
    x = np.array([[1, 2], [2, 1], [3, 5], [4, 3]], float)
    beta, *_ = np.linalg.lstsq(np.column_stack([x, np.ones(4)]), [1.0, 2.5, 2.9, 4.2], rcond=None)
    assert model.coefficients[1] == 0.0
    assert np.allclose([model.coefficients[0], model.coefficients[2], model.intercept], beta, atol=1e-6)
