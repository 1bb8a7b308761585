"""Price limits, drift and lost orders against plain-Python readings of the same rows."""

import math
from collections import Counter, defaultdict

import pytest

from listing_analytics.plans import enrich, feeds, models, reports
from listing_analytics.plans.catalog import cleaned_listings
from listing_analytics.sources.tables import read_table


def test_prices_beyond_the_limits(spark, odd):
    groups = defaultdict(list)
    for r in cleaned_listings(spark, odd).select("parent_asin", "main_category", "price").collect():
        if r.price > 0:
            groups[r.main_category].append(r)
    expected = []
    for name, rows in groups.items():
        prices = sorted(r.price for r in rows)
        q1, q3 = (prices[math.ceil(len(prices) * p) - 1] for p in (0.25, 0.75))
        ratio = (q3 / q1) ** 1.5
        expected += [(r.parent_asin, name, r.price) for r in rows if r.price < q1 / ratio or r.price > q3 * ratio]
    found = reports.price_outliers(spark, odd).collect()
    assert Counter((r.parent_asin, r.main_category, r.price) for r in found) == Counter(expected) != Counter()
    same = spark.createDataFrame([("a", 5.0)] * 4 + [("b", float("nan")), ("b", -1.0), ("b", None)], "g string, p double")
    assert reports.outlying_prices(same, "g", "p").count() == 0


def test_drift_is_the_largest_gap_between_shares(spark):
    rows = lambda values: spark.createDataFrame(values, "month int, size double, kind string")
    before = [(0, float(i % 7), "ab"[i % 2]) for i in range(50)]
    later = [(1, 3.0, "a"), (1, 9.0, "c"), (1, 3.0, "a"), (2, 0.0, "b")] + [(3, s, k) for _, s, k in before]
    found = {(r.month, r.feature): (r.records, r.distance) for r in reports.drift(rows(before), rows(later), "month", ["size"], "kind").collect()}
    for month in (1, 2, 3):
        now = [r for r in later if r[0] == month]
        upto = lambda some, x: sum(r[1] <= x for r in some) / len(some)
        gap = max(abs(upto(now, x) - upto(before, x)) for x in range(10))
        share = lambda some, k: sum(r[2] == k for r in some) / len(some)
        assert found[month, "size"] == (len(now), pytest.approx(gap))
        assert found[month, "kind"] == (len(now), pytest.approx(sum(abs(share(now, k) - share(before, k)) for k in "abc") / 2))
    alone = reports.drift(rows(before).limit(0), rows(later), "month", ["size"], "kind").collect()
    assert len(alone) == 6 and all(r.distance is None for r in alone)


def test_feed_months_are_reported(spark, medium):
    found = reports.feed_drift_report(spark, medium).collect()
    months = {r.month for r in found}
    assert len(found) == 4 * len(months) and all(0 <= r.distance <= 1 for r in found)
    assert sum(r.records for r in found if r.feature == "price") <= feeds.latest_feed_records(spark, medium).count()


def test_lost_orders_add_up(spark, odd):
    predictions, orders, sessions, defects = defaultdict(list), Counter(), Counter(), defaultdict(set)
    for r in models.conversion_regression(spark, odd).collect():
        predictions[r.parent_asin].append(r.prediction)
    for r in {tuple(r): r for r in read_table(spark, odd, "listing_outcomes").collect()}.values():
        if r.conversion_rate is not None:
            orders[r.parent_asin] += r.sessions * r.conversion_rate
            sessions[r.parent_asin] += r.sessions
    for r in enrich.listing_quality_flags(spark, odd).collect():
        defects[r.parent_asin] |= {d for d in reports.DEFECTS if r[d]}
    found = reports.lost_orders_report(spark, odd).collect()
    assert {r.parent_asin for r in found} == set(predictions)
    for r in found:
        rate = sum(predictions[r.parent_asin]) / len(predictions[r.parent_asin])
        assert r.sessions == sessions[r.parent_asin] and r.observed_orders == pytest.approx(orders[r.parent_asin])
        assert r.lost_orders == pytest.approx(r.sessions * rate - r.observed_orders)
        assert {d for d in reports.DEFECTS if r[d]} == defects[r.parent_asin]
