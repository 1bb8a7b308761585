"""Title completion against a plain-Python reading of the same titles."""

from collections import Counter, defaultdict

from listing_analytics.plans import catalog, drafts, feeds


def test_completions_equal_a_plain_count(spark, medium, odd):
    for tables in (medium, odd):
        words = lambda df: [[w for w in r.t if w] for r in df.select(drafts.tokenize_lower(drafts.norm_clean_title(df.title)).alias("t")).collect()]
        followers = defaultdict(Counter)
        for title in words(catalog.listings(spark, tables)):
            for word, following in zip(title, title[1:]):
                followers[word][following] += 1
        expected = set()
        for *whole, last in filter(lambda t: len(t) > 1, words(feeds.scan_listing_feed_typed(spark, tables))):
            begun = last[: max(1, len(last) // 2)]
            found = [(-n, w) for w, n in followers[whole[-1]].items() if w.startswith(begun)]
            for rank, (n, w) in enumerate(sorted(found)[:3], 1):
                expected.add((" ".join([*whole, begun]), rank, " ".join([*whole, w]), -n))
        got = [tuple(r) for r in drafts.complete_draft_titles(spark, tables).collect()]
        assert len(got) == len(set(got)) and set(got) == expected and expected


def test_drafts_typed_by_hand(spark):
    # Made-up titles: a tie, a beginning longer than the lookup, one word only, nothing to offer.
    titles = spark.createDataFrame(
        [("Red Mug",), ("red  mat",), ("red mug",), ("big understanding",), ("big understatement",), (None,), ("",)], "title string"
    )
    typed = spark.createDataFrame([("a red m",), ("big understand",), ("big under",), ("red",), ("red x",), ("",), (None,)], "draft string")
    got = sorted(tuple(r) for r in drafts.complete_drafts(typed, drafts.word_pairs(titles)).collect())
    assert got == [
        ("a red m", 1, "a red mug", 2),
        ("a red m", 2, "a red mat", 1),
        ("big under", 1, "big understanding", 1),
        ("big under", 2, "big understatement", 1),
        ("big understand", 1, "big understanding", 1),
    ]
    assert drafts.complete_drafts(typed, drafts.word_pairs(titles.limit(0))).count() == 0


def test_titles_are_cleaned_once_for_their_words(spark):
    titles = spark.createDataFrame([("  Big  RED\tmug ",), (None,), ("!",)], "title string")
    words = drafts.title_words(titles, "title")
    assert [r._w for r in words.collect()] == [["big", "red", "mug"], ["unknown"], []]
    assert words._jdf.queryExecution().optimizedPlan().toString().count("[^a-z0-9") == 1
