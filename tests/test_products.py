"""Versions over time, groups of linked products and typed details, on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from listing_analytics.functions.details import detail, english_date, weight_kg
from listing_analytics.operators.versions import as_of, history
from listing_analytics.plans import history as plans
from listing_analytics.plans.catalog import cleaned_listings
from listing_analytics.plans.feeds import clean_feed_records, upsert_feed_into_catalog
from listing_analytics.operators import shared_words
from listing_analytics.operators.shared_words import closest_short_sets
from listing_analytics.plans.products import closest_titles, find_existing_products, linked_groups, title_words
from listing_analytics.schemas import LISTING_FIELDS

NAN = float("nan")
DAY = lambda n, hour=0: dt.datetime(2026, 1, 1) + dt.timedelta(days=n, hours=hour)


def delivered(spark):
    rows = [
        ("a", DAY(0), 1, NAN, {"x": "1", "y": None}),
        ("a", DAY(1), 2, NAN, {"y": None, "x": "1"}),  # the same, entries in another order
        ("a", DAY(2), 9, 2.0, {"x": "1"}),
        ("a", DAY(2), 3, 5.0, {"x": "1"}),  # an earlier line of the same moment does not count
        ("a", DAY(3), 4, NAN, {"x": "1", "y": None}),  # the first value returns
        ("b", DAY(5), 5, None, None),
        ("b", DAY(6), 6, None, None),
    ]
    return spark.createDataFrame(rows, "id string, at timestamp, line long, price double, details map<string,string>")


def test_history_keeps_runs_of_equal_records(spark):
    found = history(delivered(spark).repartition(4), "id", "at", "line", ["id", "price", "details"]).collect()
    assert sorted((r.id, r.valid_from, r.valid_to, str(r.price)) for r in found) == [
        ("a", DAY(0), DAY(2), "nan"), ("a", DAY(2), DAY(3), "2.0"), ("a", DAY(3), None, "nan"), ("b", DAY(5), None, "None"),
    ]


def test_events_meet_the_version_of_their_time(spark):
    rng = random.Random(2)
    versions = {(rng.choice("abc"), DAY(rng.randrange(6), rng.randrange(24))): i for i in range(30)}
    events = [(rng.choice("abcd"), DAY(rng.randrange(7), rng.randrange(24)), i) for i in range(200)]
    frame = spark.createDataFrame([(k, t, v) for (k, t), v in versions.items()], "id string, since timestamp, value int")
    seen = as_of(spark.createDataFrame(events, "id string, at timestamp, n int"), frame, "id", "at", "since", ["since", "value"])
    latest = lambda key, at: max(((t, v) for (k, t), v in versions.items() if k == key and t <= at), default=(None, None))
    assert {r.n: (r.since, r.value) for r in seen.collect()} == {n: latest(k, t) for k, t, n in events}


def test_last_version_is_the_current_feed_record(spark, odd):
    last = plans.listing_history(spark, odd).filter("valid_to is null").select(*LISTING_FIELDS)
    current = upsert_feed_into_catalog(spark, odd).filter("source = 'feed'").select(*LISTING_FIELDS)
    as_text = lambda df: sorted(r.t for r in df.select(F.to_json(F.struct(*LISTING_FIELDS)).alias("t")).collect())
    assert as_text(last) == as_text(current) != []


def test_groups_follow_chains_and_hubs(spark):
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    hub = [("hub", ",".join(f"h{i}" for i in range(300))), ("h5", " h6 ,h5,, "), ("h5", " h6 ,h5,, ")]
    ignored = [("alone", "alone"), (None, "x1"), ("", "x2"), ("x3", None), ("x4", " , ")]
    rows = spark.createDataFrame(chain + hub + ignored, "id string, linked string").repartition(5)
    found = {r.id: (r.group_id, r.group_size) for r in linked_groups(rows, "id", "linked").collect()}
    assert found == {f"c{i:02}": ("c00", 41) for i in range(41)} | {f"h{i}": ("h0", 301) for i in range(300)} | {"hub": ("h0", 301)}
    assert linked_groups(rows.limit(0), "id", "linked").count() == 0


def test_typed_details(spark):
    weights = {"2 pounds": 0.90718474, "8  OUNCES": 0.226796185, "1.50 Kilograms": 1.5, "1. pounds": None, "-1 pounds": None, "2 pounds\n": None, "2pounds": None, "": None, None: None}
    dates = {"June 27, 2021": dt.date(2021, 6, 27), "may 1, 2020": dt.date(2020, 5, 1), "February 29, 2021": None, "Jun 27, 2021": None, "June 271, 2021": None, "June 0, 2021": None, "June 1, 0000": None, None: None}
    text = lambda values: spark.createDataFrame([(v,) for v in values], "t string")
    found = {r.t: r.w for r in text(weights).select("t", weight_kg(F.col("t")).alias("w")).collect()}
    assert {k: v and round(v, 9) for k, v in found.items()} == weights
    assert {r.t: r.d for r in text(dates).select("t", english_date(F.col("t")).alias("d")).collect()} == dates
    entries = [({"brand": "x", "Brand": " y "}, "y"), ({"bRAND": "p", "BRAND": "q"}, "q"), ({"Brand": None, "brand": "x"}, None), ({"Brands": "x"}, None), ({}, None), (None, None)]
    rows = spark.createDataFrame([(i, e) for i, (e, _) in enumerate(entries)], "i int, details map<string,string>")
    assert {r.i: r.b for r in rows.select("i", detail(F.col("details"), "Brand").alias("b")).collect()} == {i: b for i, (_, b) in enumerate(entries)}


def test_closest_titles_equal_a_comparison_of_all(spark, odd):
    titles = lambda df: {(r.parent_asin, frozenset(r.words)) for r in title_words(df).collect()}
    known = {r.parent_asin for r in cleaned_listings(spark, odd).select("parent_asin").collect()}
    old, new = titles(cleaned_listings(spark, odd)), {t for t in titles(clean_feed_records(spark, odd)) if t[0] not in known}
    best = {}
    for key, words in new:
        for match, others in old:
            if 2 * len(words & others) >= len(words | others):
                pair = best.setdefault(key, {})
                pair[match] = max(pair.get(match, 0), len(words & others) / len(words | others))
    expected = {(key, rank + 1, match, s) for key, found in best.items() for rank, (match, s) in enumerate(sorted(found.items(), key=lambda m: (-m[1], m[0]))[:3])}
    assert {tuple(r) for r in find_existing_products(spark, odd).collect()} == expected != set()


def test_closest_titles_of_all_lengths(spark):
    # Made-up titles of 1 to 60 words; ids have several titles, titles several ids, and many are near copies.
    rng = random.Random(7)
    words = [f"w{i}" for i in range(80)]
    bases = [rng.sample(words, n) for n in (1, 2, 3, 5, 8, 11, 12, 13, 14, 18, 24, 25, 40, 60) for _ in range(3)]
    title = lambda base: tuple(sorted((set(base) - set(rng.sample(base, rng.randrange(len(base) // 3 + 1)))) | set(rng.sample(words, rng.randrange(len(base) // 2 + 1)))))
    side = lambda name, ids, rows: sorted({(f"{name}{rng.randrange(ids)}", title(rng.choice(bases))) for _ in range(rows)})
    new, known = side("n", 150, 250), side("k", 400, 900)
    best = {}
    for key, ours in new:
        for match, theirs in known:
            alike = len(set(ours) & set(theirs)) / len(set(ours) | set(theirs))
            if alike >= 0.5:
                pair = best.setdefault(key, {})
                pair[match] = max(pair.get(match, 0), alike)
    expected = {(key, n + 1, match, s) for key, found in best.items() for n, (match, s) in enumerate(sorted(found.items(), key=lambda m: (-m[1], m[0]))[:3])}
    frame = lambda rows: spark.createDataFrame([(k, list(w)) for k, w in rows], "parent_asin string, words array<string>")
    assert {tuple(r) for r in closest_titles(frame(new), frame(known)).collect()} == expected != set()
    assert closest_titles(frame(new), frame(known).limit(0)).count() == closest_titles(frame(new).limit(0), frame(known)).count() == 0


def test_alike_titles_are_not_compared_in_pairs(spark):
    # Made-up titles that differ in one word: each new one is similar to all of the catalogue.
    titles = lambda name, n: spark.range(n).select(F.col("id").alias("number"), F.array(*map(F.lit, "abcd"), F.concat(F.lit(name), "id")).alias("words"))
    pairs = closest_short_sets(titles("n", 200), titles("k", 5000), 0.5, 3)
    assert pairs.count() <= 200 * 16 * 3
    assert {r.id for r in pairs.filter("similarity > 0.6").collect()} == {0, 1, 2}


def test_short_titles_are_sent_instead_of_their_choices(spark, monkeypatch):
    # Made-up titles of 12 words, of which 2,510 choices have at least half; all but the last word are common.
    common = [F.lit(f"w{i}") for i in range(11)]
    titles = spark.range(100).select(F.col("id").alias("number"), F.array(*common, F.concat(F.lit("x"), F.col("id") % 40)).alias("words"))
    counts = shared_words.word_counts(titles, titles)
    assert counts.sum() == 2 * 100 * 12
    sent = shared_words.filed(titles, 0.5, counts, 32, None)
    assert sent.count() == 100 * 7 and sent.agg(F.sum(F.size("words"))).first()[0] == 100 * sum(range(6, 13))
    first = sent.filter("size(words) = 12").select(F.col("words")[0].alias("word")).distinct()
    assert first.count() == 40  # the rare word leads
    # Drawing the choices in many turns changes nothing.
    pairs = lambda: {(r.number, r.id, r.similarity) for r in closest_short_sets(titles, titles, 0.5, 3).filter("similarity = 1").collect()}
    at_once = pairs()
    monkeypatch.setattr(shared_words, "AT_ONCE", 5000)
    assert pairs() == at_once == {(n, m, 1.0) for n in range(100) for m in range(n % 40, 100, 40)}
