"""Sketches, previews and the JSON sinks of the cleaned catalogue."""

import math

import pytest

from listing_analytics.plans import catalog, outputs
from listing_analytics.schemas import CLEANED_SCHEMA
from listing_analytics.sources import files
from tests.helpers import bag, table_rows


@pytest.fixture(scope="module", params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_titles_within_5_percent(spark, tables):
    exact = catalog.distinct_titles(spark, tables).first().distinct_titles
    est = catalog.approx_distinct_titles(spark, tables).first().approx_distinct_titles
    assert abs(est - exact) <= 0.05 * exact


def test_price_quantiles_rank_error(spark, tables):
    filled = [0.0 if r["price"] is None else r["price"] for r in table_rows(tables, "listings")]
    prices = sorted(p for p in filled if not math.isnan(p))
    n = len(prices)
    got = catalog.approx_price_quantiles(spark, tables).collect()
    assert [r.probability for r in got] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert [r.value for r in got] == sorted(r.value for r in got)
    for r in got:
        assert r.value in prices
        lo = sum(p < r.value for p in prices)
        hi = sum(p <= r.value for p in prices)
        assert lo - 0.01 * n <= r.probability * n <= hi + 0.01 * n


def test_preview_takes_first_ids(spark, tables):
    ids = sorted(r["parent_asin"] for r in table_rows(tables, "listings") if r["parent_asin"] is not None)
    got = [r.parent_asin for r in catalog.listing_preview(spark, tables).collect()]
    assert got == ids[:5]


def test_json_overwrite_replaces_and_refuses_own_input(spark, small, scratch):
    target = f"{scratch}/out"
    expected = bag(catalog.clean_listings(spark, small).collect())
    assert bag(outputs.sink_json_overwrite(spark, small, target).collect()) == expected
    assert bag(outputs.sink_json_overwrite(spark, small, target).collect()) == expected
    again = files.read_json(spark, target, CLEANED_SCHEMA)
    with pytest.raises(ValueError):
        files.write_json_overwrite(again, target)


def test_json_multi_tags_two_equal_copies(spark, small, scratch):
    rows = outputs.sink_json_multi(spark, small, f"{scratch}/a", f"{scratch}/b").collect()
    expected = bag(catalog.clean_listings(spark, small).collect())
    for dest in ("primary", "secondary"):
        part = [tuple(r)[:-1] for r in rows if r.destination == dest]
        assert bag(part) == expected


def test_further_destinations_get_the_lines_unparsed(spark, scratch, monkeypatch):
    # Made-up rows: line breaks, quotes, NaN, an empty row and a repeated one.
    rows = [("a\r\nb\u2028\t\"c", float("nan"), [None, ""]), (None, None, None), ("é", 1e-300, []), ("é", 1e-300, [])]
    df = spark.createDataFrame(rows, "t string, n double, l array<string>")
    targets = [f"{scratch}/{name}" for name in "abc"]
    for _ in range(2):
        with monkeypatch.context() as patched:
            patched.setattr(files, "read_json", None)
            files.write_json_many(df, targets)
        first, *others = (sorted(r.value for r in files.read_lines(spark, t).collect()) for t in targets)
        assert len(first) == 4 and others == [first, first]
        assert bag(files.read_json(spark, targets[2], df.schema).collect()) == bag(df.collect())


def test_inferred_scan_reads_every_row(spark, small, scratch):
    df = outputs.scan_json_inferred(spark, small, f"{scratch}/inf")
    assert df.columns == sorted(df.columns)
    assert df.count() == catalog.clean_listings(spark, small).count()
