"""Saved listing models on data, made up for the tests, whose right answers are known."""

import random

import pytest
from pyspark.ml import PipelineModel

from listing_analytics.operators import listing_models
from listing_analytics.plans import scoring
from listing_analytics.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(spark):
    """Conversion is a plane over the features and the category follows the price, so both can be learned."""
    rng = random.Random(1)
    data = []
    for i in range(400):
        trust, price, length = rng.uniform(1, 5), rng.choice([1.0, 2.0, 50.0, 51.0]), float(rng.randrange(6))
        label = 0.1 + 0.02 * trust - 0.001 * price + 0.005 * length if i % 3 else None
        data.append((f"id{i}", "cheap" if price < 10 else "dear", trust, price, length, label))
    data.append(("broken", "cheap", float("nan"), 1.0, 1.0, 0.5))
    return spark.createDataFrame(data, "parent_asin string, main_category string, trust_score double, price double, description_length double, label double")


def test_models_learn_what_holds(rows, tmp_path):
    fitted = listing_models.fit(rows, rows.filter("label is not null"))
    listing_models.keep(fitted, rows, str(tmp_path))
    spark = rows.sparkSession
    new = spark.createDataFrame([("n", 3.0, 50.5, 2.0), ("m", 3.0, float("nan"), 2.0)], "parent_asin string, trust_score double, price double, description_length double")
    scored = {r.parent_asin: r for r in listing_models.apply(PipelineModel.load(f"{tmp_path}/models"), new).collect()}
    assert scored["n"].prediction == pytest.approx(0.1 + 0.06 - 0.0505 + 0.01)
    assert scored["n"].predicted_category == "dear" and 0 <= scored["n"].cluster < 5
    assert (scored["m"].prediction, scored["m"].predicted_category, scored["m"].cluster) == (None, None, None)
    report = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert (report.rows, report.accuracy) == (400, 1.0)
    assert spark.read.parquet(f"{tmp_path}/centers").count() == 5
    assert {r.term for r in spark.read.parquet(f"{tmp_path}/coefficients").collect()} == {*listing_models.FEATURE_NAMES, "intercept"}


def test_holdout_report_beats_guessing(rows):
    usable = listing_models.drop_nan_features(rows).withColumn("held_out", scoring.held_out("parent_asin"))
    report = scoring.holdout_report(usable).first()
    test = [r for r in usable.collect() if r.held_out]
    train = [r for r in usable.collect() if not r.held_out]
    labels = [r.label for r in train if r.label is not None]
    mean = sum(labels) / len(labels)
    errors = [(r.label - mean) ** 2 for r in test if r.label is not None]
    common = max(("cheap", "dear"), key=lambda c: sum(r.main_category == c for r in train))
    assert report.test_rows == len(errors) > 20
    assert report.rmse < 1e-9 and report.baseline_rmse == pytest.approx((sum(errors) / len(errors)) ** 0.5)
    assert report.accuracy == 1 and report.baseline_accuracy == pytest.approx(sum(r.main_category == common for r in test) / len(test))


def test_only_new_listings_are_scored(spark, odd, tmp_path):
    scored = scoring.score_new_listings(spark, odd, str(tmp_path))
    known = {r.parent_asin for r in read_table(spark, odd, "listings").select("parent_asin").collect()}
    found = scored.collect()
    assert found and not known & {r.parent_asin for r in found}
    assert all(r.prediction is not None or r.cluster is None for r in found)
