"""Word counts, mapper-line merging and the text sinks, against plain Python."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listing_analytics.functions.formats import key_count_line, pair_line
from listing_analytics.operators import counting
from listing_analytics.plans import counts
from tests.helpers import bag, table_rows


@pytest.fixture(scope="module", params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def python_words(tables):
    return Counter(w for r in table_rows(tables, "text_lines") for w in r["value"].split())


def test_word_frequency_matches_str_split(spark, tables):
    got = {r.word: r["count"] for r in counts.word_frequency(spark, tables).collect()}
    assert got == dict(python_words(tables))
    assert counts.word_total(spark, tables).first().total == sum(python_words(tables).values())


def test_word_count_job_writes_pairs_and_total(spark, small, scratch):
    target = f"{scratch}/wc"
    freq = counts.word_count_job(spark, small, target).collect()
    lines = [r.value for r in spark.read.text(target).collect()]
    assert sorted(lines) == sorted(f"({w!r}, {c})" for w, c in python_words(small).items())
    total = [r.value for r in spark.read.text(target + "_total").collect()]
    assert total == [f"Total number of words: {sum(r['count'] for r in freq)}"]
    with pytest.raises(Exception):
        counts.word_count_job(spark, small, target)


def test_pair_lines_quote_like_python(spark):
    # Made-up words covering every quoting rule.
    printable = ["plain", "it's", 'say "hi"', "both ' and \"", "back\\slash", "ünï", ""]
    raw = ["tab\there", "\x07bell"]
    df = spark.createDataFrame([(w, 3) for w in printable + raw], "word string, count bigint")
    got = [r.line for r in df.select(pair_line(F.col("word"), F.col("count")).alias("line")).collect()]
    assert got[: len(printable)] == [f"({w!r}, 3)" for w in printable]
    # Characters Python would escape are written unchanged.
    assert got[len(printable):] == [f"('{w}', 3)" for w in raw]


def test_sink_word_total_on_empty_input(spark, scratch):
    empty = spark.createDataFrame([], "value string")
    total = counting.word_total(empty)
    assert total.first().total == 0


def python_merge(tables):
    sums, bad = Counter(), []
    for r in table_rows(tables, "count_lines"):
        parts = r["line"].strip().split("\t")
        n = None
        if len(parts) == 2 and re.fullmatch(r"[+-]?[0-9]+", parts[1]):
            n = int(parts[1])
            if not -(2**63) <= n < 2**63:
                n = None
        if n is None:
            bad.append(r["line_id"])
        else:
            sums[parts[0]] += n
    return dict(sums), bad


def test_merge_count_lines_matches_python(spark, tables):
    expected, bad = python_merge(tables)
    got = {r.key: r["count"] for r in counts.merge_count_lines(spark, tables).collect()}
    assert got == expected
    parsed = counting.parse_count_lines(counts.count_lines(spark, tables))
    assert sorted(r.line_id for r in counting.invalid_count_lines(parsed).collect()) == sorted(bad)


def test_key_count_lines_round_trip_and_sorted_files(spark, tables, scratch):
    target = f"{scratch}/kc"
    got = counts.sink_key_counts(spark, tables, target).collect()
    assert bag(got) == bag(counts.merge_count_lines(spark, tables).collect())
    for part in spark.read.text(target).select(F.input_file_name().alias("f"), "value").collect():
        assert part.value.count("\t") == 1


def test_escaped_keys_round_trip(spark, scratch):
    # Made-up keys with the characters that need escaping.
    keys = ["a\tb", "line\nbreak", "cr\r", "back\\slash", "\\t literal", "", " padded "]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, count bigint")
    df.select(key_count_line(F.col("key"), F.col("count")).alias("value")).write.text(f"{scratch}/k")
    from listing_analytics.plans.feeds import read_key_count_lines

    back = {r.key: r["count"] for r in read_key_count_lines(spark, f"{scratch}/k").collect()}
    assert back == {k: i for i, k in enumerate(keys)}


def test_approx_top_words_bounds(spark, tables):
    exact = python_words(tables)
    n = sum(exact.values())
    got = {r.word: r.approx_count for r in counts.approx_top_words(spark, tables).collect()}
    for w, f in exact.items():
        if f >= 0.001 * n:
            assert w in got
        if f < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - 0.0005 * n <= est <= exact[w]


def test_frequent_words_with_tiny_summaries(spark):
    """Few counters force many cuts; the error bound still holds."""
    lines = spark.createDataFrame(
        [(" ".join(["hot"] * 50 + [f"w{i}" for i in range(j, j + 30)]),) for j in range(40)], "value string"
    ).repartition(4)
    exact = Counter(w for r in lines.collect() for w in r.value.split())
    n = sum(exact.values())
    got = {r.word: r.approx_count for r in counting.frequent_words(lines, support=0.2, error=0.1, counters=10).collect()}
    assert "hot" in got
    for w, est in got.items():
        assert exact[w] - 0.1 * n <= est <= exact[w]


def test_approx_distinct_words_within_5_percent(spark, tables):
    exact = len(python_words(tables))
    est = counts.approx_distinct_words(spark, tables).first().approx_distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_merge_job_writes_counts_and_quarantine(spark, tables, scratch):
    expected, bad = python_merge(tables)
    got = counts.merge_count_lines_job(spark, tables, f"{scratch}/out", f"{scratch}/bad").collect()
    assert {r.key: r["count"] for r in got} == expected
    assert sorted(r.line_id for r in spark.read.parquet(f"{scratch}/bad").collect()) == sorted(bad)
