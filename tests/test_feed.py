"""Feed queries checked against plain-Python readings of the same lines."""

import json
from collections import Counter
from datetime import timedelta

import pytest

from listing_analytics.plans import feeds
from listing_analytics.schemas import LISTING_FIELDS
from tests.helpers import bag, table_rows


def strict_object(line):
    """The parsed object when the stripped line is exactly one JSON object."""
    s = line.strip()
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        value = json.loads(s)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def title_of(obj):
    if "title" not in obj:
        return "UNKNOWN"
    t = obj["title"]
    if t is None:
        return "None"
    if isinstance(t, str):
        return t.lstrip()
    return json.dumps(t, separators=(",", ":"))


@pytest.fixture(scope="module", params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_valid_lines_and_quarantine_split_the_feed(spark, tables):
    rows = table_rows(tables, "listing_feed")
    valid = {r["line_id"]: r["line"].strip() for r in rows if strict_object(r["line"]) is not None}
    got = {r.line_id: r.record for r in feeds.scan_json_tolerant(spark, tables).collect()}
    assert got == valid
    bad = feeds.feed_quarantine(spark, tables).collect()
    assert {r.line_id for r in bad} == {r["line_id"] for r in rows} - set(valid)
    assert all(r.line == next(x["line"] for x in rows if x["line_id"] == r.line_id) for r in bad[:50])


def test_title_extraction_and_frequency(spark, tables):
    rows = table_rows(tables, "listing_feed")
    expected = {}
    for r in rows:
        obj = strict_object(r["line"])
        if obj is not None:
            expected[r["line_id"]] = title_of(obj)
    got = {r.line_id: r.title for r in feeds.title_extraction(spark, tables).collect()}
    assert got == expected
    freq = {r.title: r["count"] for r in feeds.title_frequency(spark, tables).collect()}
    assert freq == dict(Counter(expected.values()))


def test_title_count_job_round_trips(spark, tables, scratch):
    got = feeds.title_count_job(spark, tables, f"{scratch}/titles").collect()
    expected = feeds.title_frequency(spark, tables).collect()
    assert bag(got) == bag(expected)


def test_clean_listing_feed_writes_two_copies(spark, small, scratch):
    p, s = f"{scratch}/p", f"{scratch}/s"
    got = feeds.clean_listing_feed(spark, small, p, s).collect()
    expected = feeds.clean_feed_records(spark, small).collect()
    assert bag(got) == bag(expected)
    again = feeds.clean_listing_feed(spark, small, p, s).collect()
    assert bag(again) == bag(expected)
    from listing_analytics.schemas import CLEANED_SCHEMA

    assert bag(spark.read.schema(CLEANED_SCHEMA).json(s).collect()) == bag(expected)


def test_upsert_keeps_newest_record(spark, tables, scratch):
    catalog = table_rows(tables, "listings")
    typed = feeds.latest_feed_records(spark, tables).collect()
    best = {}
    for r in typed:
        k = (r.received_at, r.line_id)
        if r.parent_asin not in best or k > best[r.parent_asin][0]:
            best[r.parent_asin] = (k, r)
    ids = {r["parent_asin"] for r in catalog if r["parent_asin"] is not None}
    merged = feeds.upsert_feed_into_catalog(spark, tables, f"{scratch}/cat").collect()
    assert len(merged) == len({*ids, *best})
    assert len({r.parent_asin for r in merged}) == len(merged)
    for r in merged:
        if r.parent_asin in best:
            assert r.source == "feed"
            assert bag([[r[n] for n in LISTING_FIELDS]]) == bag([[best[r.parent_asin][1][n] for n in LISTING_FIELDS]])
        else:
            assert r.source == "catalog" and r.parent_asin in ids
    rerun = feeds.upsert_feed_into_catalog(spark, tables, f"{scratch}/cat").collect()
    assert bag(rerun) == bag(merged)


def test_arrivals_by_hour(spark, tables):
    from datetime import datetime, timezone

    expected = {}
    for r in table_rows(tables, "listing_feed"):
        y, m, d, h = r["feed_file"].split("/")[1:5]
        hour = datetime(int(y), int(m), int(d), int(h), tzinfo=timezone.utc)
        received = r["received_at"].astimezone(timezone.utc)
        e = expected.setdefault(hour, [0, 0, 0])
        e[0] += 1
        e[1] += strict_object(r["line"]) is not None
        e[2] += received > hour + timedelta(hours=2)
    got = {
        r.hour.replace(tzinfo=timezone.utc): [r.lines, r.valid, r.late]
        for r in feeds.feed_arrivals_by_hour(spark, tables).collect()
    }
    assert got == expected


def test_cleaning_job_writes_reports(spark, small, scratch):
    feeds.clean_listing_feed(spark, small, f"{scratch}/p", f"{scratch}/s", f"{scratch}/r")
    counts = spark.read.parquet(f"{scratch}/r/category_counts").collect()
    assert sum(r["count"] for r in counts) == feeds.clean_feed_records(spark, small).count()
    assert spark.read.parquet(f"{scratch}/r/distinct_titles").count() == 1
    assert spark.read.parquet(f"{scratch}/r/preview").count() <= 5
