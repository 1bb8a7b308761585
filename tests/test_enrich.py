"""Tokens, n-grams, suggestions, repeated ids and sentiment against plain Python."""

import math
import re
from collections import Counter

import pytest

from listing_analytics.operators import quality
from listing_analytics.operators.sentiment import with_sentiment
from listing_analytics.plans import enrich
from listing_analytics.schemas import LISTING_FIELDS
from tests.helpers import norm, table_rows


@pytest.fixture(scope="module", params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def java_split(s):
    """Split at every single ASCII whitespace character, trailing empties dropped."""
    parts = re.split(r"[ \t\n\x0b\x0c\r]", s.lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and s != "" else parts


def bigrams(tokens):
    return [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


def test_tokens_and_bigrams(spark, tables):
    rows = enrich.title_tokens(spark, tables).collect()
    for r in rows:
        assert r.title_tokens == java_split(r.clean_title)
    grams = Counter(tuple(r.title_bigrams) for r in enrich.title_bigrams(spark, tables).collect())
    assert grams == Counter(tuple(bigrams(r.title_tokens)) for r in rows)
    assert java_split("red  mug") == ["red", "", "mug"] and bigrams(["red", "", "mug"]) == ["red ", " mug"]


def test_vocabulary_and_next_words(spark, tables):
    titles = [r.title_tokens for r in enrich.title_tokens(spark, tables).collect()]
    count, holders = Counter(), Counter()
    for t in titles:
        g = bigrams(t)
        count.update(g)
        holders.update(set(g))
    vocab = {r.bigram: (r["count"], r.listings) for r in enrich.title_bigram_vocabulary(spark, tables).collect()}
    assert vocab == {g: (count[g], holders[g]) for g in count}
    follow = {}
    for g, c in count.items():
        a, b = g.split(" ", 1)
        if a and b:
            follow.setdefault(a, []).append((-c, b))
    expected = {(a, i + 1, b, -c) for a, lst in follow.items() for i, (c, b) in enumerate(sorted(lst)[:3])}
    got = {(r.word, r.rank, r.next_word, r["count"]) for r in enrich.next_word_suggestions(spark, tables).collect()}
    assert got == expected


def test_duplicate_report(spark, tables):
    groups = {}
    for r in table_rows(tables, "listings"):
        if r["parent_asin"] is None:
            continue
        groups.setdefault(r["parent_asin"], []).append(tuple(norm(_plain(r[n])) for n in LISTING_FIELDS))
    expected = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    got = {r.parent_asin: (r.rows, r.versions) for r in enrich.duplicate_listing_report(spark, tables).collect()}
    assert got == expected


def _plain(v):
    """NaN as a comparable marker; lists and maps element by element."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def test_feature_vectors_leave_out_nan_rows(spark, tables):
    rows = enrich.feature_rows(spark, tables).collect()
    kept = [r for r in rows if not any(x is None or math.isnan(x) for x in r.features)]
    got = enrich.feature_vectors(spark, tables).collect()
    assert len(got) == len(kept)
    assert enrich.nan_feature_rows(spark, tables) == len(rows) - len(kept)


def test_sentiment_scores(spark):
    # Made-up listings: one favourable, one unfavourable, one neutral.
    df = spark.createDataFrame(
        [
            ("a", "durable and comfortable mug", ["Great Quality"], 4.0),
            ("b", "flimsy handle arrived broken", None, 4.0),
            ("c", "a mug", [], None),
        ],
        "parent_asin string, clean_description string, features array<string>, trust_score double",
    )
    got = {r.parent_asin: r for r in with_sentiment(df).collect()}
    assert (got["a"].positive_words, got["a"].negative_words, got["a"].sentiment) == (4, 0, 1.0)
    assert got["a"].sentiment_trust_score == 4.5
    assert (got["b"].negative_words, got["b"].sentiment, got["b"].sentiment_trust_score) == (2, -1.0, 3.5)
    assert got["c"].sentiment == 0.0 and got["c"].sentiment_trust_score is None


def test_validate_and_clean_splits_rows(spark, tables, scratch):
    flags = enrich.metadata_range_validation(spark, tables).collect()
    cleaned = enrich.validate_and_clean(spark, tables, f"{scratch}/bad").collect()
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert len(cleaned) == sum(r.valid for r in flags)
    assert len(bad) == sum(not r.valid for r in flags)
    assert all(not r.valid for r in bad)


def test_range_validation_quarantines_failures(spark, tables, scratch):
    flags = enrich.metadata_range_validation(spark, tables, f"{scratch}/q").collect()
    assert spark.read.parquet(f"{scratch}/q").count() == sum(not r.valid for r in flags)


def test_sentiment_scans_the_text_once(spark):
    text = "great\u2003leaks leak greatest great"
    df = spark.createDataFrame([("a", 4.0, text, ["Great!", None, "", "re-turn"])], "parent_asin string, trust_score double, clean_description string, features array<string>")
    scored = with_sentiment(df)
    assert scored.select("positive_words", "negative_words").first() == (3, 3)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_only_the_first_words_tell_a_short_description(spark):
    # Made-up descriptions around the limit of three words, with odd spaces.
    texts = {None: True, "": True, " \t": True, "a": True, "a b": True, " a\u2003b\n": True, "unknown": True, "a b c": False, "\na  b\u00a0c d ": False, "é \U0001F600 x" * 9: False}
    rows = spark.createDataFrame([(str(i), t, [], 1, "t") for i, t in enumerate(texts)], "parent_asin string, clean_description string, images array<string>, rating_number int, clean_title string")
    flags = quality.quality_flags(rows, min_words=3)
    assert {int(r.parent_asin): r.short_description for r in flags.collect()} == dict(enumerate(texts.values()))
    assert "regexp_extract_all(clean_description" not in flags._jdf.queryExecution().optimizedPlan().toString()
