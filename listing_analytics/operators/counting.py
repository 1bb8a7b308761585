"""Word, title and key counts.

Every count is a ``groupBy`` whose partial aggregation runs before the
shuffle, so a hot word or key (``the``, ``UNKNOWN``) is collapsed to one row
per map task instead of being sent whole to a single reducer. Totals are
summed per line and never need a shuffle of words at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.records import record_title, strict_object
from listing_analytics.functions.text import WS_CLASS, strip_ws
from listing_analytics.sources.workspace import stored

# A word is a maximal run of characters outside the 29-character whitespace set.
WORD_PATTERN = f"[^{WS_CLASS}]+"

# Count part of a mapper line: an optionally signed run of ASCII digits.
COUNT_PATTERN = r"^[+-]?[0-9]+$"


def words(text: Column) -> Column:
    """The words of a text as an array; never an empty word, [] for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def word_frequency(lines: DataFrame, text: str = "value") -> DataFrame:
    """(word, count) over every line; case, punctuation and Unicode are kept."""
    exploded = lines.select(F.explode(words(F.col(text))).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_total(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row ``total``: number of words over every line, 0 for no input.

    Summed from per-line word counts, so the words themselves never leave
    their task.
    """
    return lines.agg(
        F.coalesce(F.sum(F.size(words(F.col(text)))), F.lit(0)).cast("bigint").alias("total")
    )


def strict_titles(feed: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Title of every line that is exactly one strict JSON object (others dropped)."""
    titles = F.transform(F.array(strict_object(F.col(line))), lambda o: record_title(o, F.col(line)))
    # Exploding the list drops lines without a title and, unlike a filter, does not parse them again.
    return feed.select(*keep, F.explode(F.filter(titles, lambda t: t.isNotNull())).alias("title"))


def title_frequency(feed: DataFrame, line: str = "line") -> DataFrame:
    """(title, count): records per raw title over strict JSON object lines."""
    titles = strict_titles(feed, line, keep=())
    return titles.groupBy("title").agg(F.count(F.lit(1)).alias("count"))


def parse_count_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse ``key<TAB>count`` lines.

    The line is stripped of outer whitespace first; a valid line has exactly one
    tab and a signed decimal count that fits 64 bits. Adds ``key``, ``count``
    (null when invalid) and ``problem`` (null when valid).
    """
    s = strip_ws(F.col(line))
    parts = F.split(s, "\t", -1)
    tabs = F.size(parts) - F.lit(1)
    raw_count = F.element_at(parts, -1)
    digits_ok = F.regexp_like(raw_count, F.lit(COUNT_PATTERN))
    parsed = F.when(digits_ok, F.expr("try_cast(regexp_replace(_raw_count, '^[+]', '') AS BIGINT)"))
    problem = (
        F.when(s == F.lit(""), F.lit("empty line"))
        .when(F.col("_tabs") == 0, F.lit("no tab"))
        .when(F.col("_tabs") > 1, F.lit("more than one tab"))
        .when(~F.col("_digits_ok"), F.lit("count is not an integer"))
        .when(F.col("_parsed").isNull(), F.lit("count out of 64-bit range"))
    )
    staged = lines.select(
        *keep,
        F.col(line),
        F.element_at(parts, 1).alias("_key"),
        raw_count.alias("_raw_count"),
        tabs.alias("_tabs"),
        F.coalesce(digits_ok, F.lit(False)).alias("_digits_ok"),
    ).withColumn("_parsed", parsed)
    return staged.select(
        *keep,
        F.col(line),
        F.when(problem.isNull(), F.col("_key")).alias("key"),
        F.when(problem.isNull(), F.col("_parsed")).alias("count"),
        problem.alias("problem"),
    )


def merge_counts(parsed: DataFrame) -> DataFrame:
    """(key, count): the sum of the counts of valid parsed lines per exact key."""
    valid = parsed.filter(F.col("problem").isNull())
    return valid.groupBy("key").agg(F.sum("count").cast("bigint").alias("count"))


def invalid_count_lines(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that failed to parse, with the reason."""
    return parsed.filter(F.col("problem").isNotNull()).select(*keep, "line", "problem")



# Counters kept per task by the frequent-words summary; the estimate of a word
# is at most (words seen) / (SUMMARY_COUNTERS + 1) below its true count.
SUMMARY_COUNTERS = 4000


def frequent_words(
    lines: DataFrame,
    text: str = "value",
    support: float = 0.001,
    error: float = 0.0005,
    counters: int = SUMMARY_COUNTERS,
) -> DataFrame:
    """(word, approx_count) of every word with count >= ``support`` x N, where N
    is the number of words, and of no word below ``error`` x N.

    One pass: words are split on the JVM side, every task keeps a bounded
    Misra-Gries summary, and the summaries (at most ``counters`` rows per task)
    are summed per word. Each estimate lies in [f - N/(counters+1), f], so with
    N/(counters+1) <= ``error`` x N a cut at ``error`` x N returns every word at
    ``support`` and none below ``error``. ``support`` must be at least twice
    ``error``.
    """
    if counters + 1 < 1.0 / error or support < 2 * error:
        raise ValueError("need counters + 1 >= 1/error and support >= 2 * error")
    def summarise(batches):
        # Misra-Gries in weighted merge form: each Arrow batch is counted
        # exactly, merged into the running summary, and the summary is cut back
        # to ``counters`` entries by subtracting the (counters+1)-th largest
        # count.
        import pandas as pd

        summary, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            ws = batch["word"]
            if not len(ws):
                continue
            total += len(ws)
            summary = summary.add(ws.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object), "count": summary.values.astype("int64")})
        yield pd.DataFrame({"word": [None], "count": [total]})

    words_df = lines.select(F.explode(words(F.col(text))).alias("word"))
    summaries = words_df.mapInPandas(summarise, "word string, count bigint")
    # The row without a word holds the number of all words.
    summed = stored(summaries.groupBy("word").agg(F.sum("count").alias("approx_count")), "word-summaries")
    n = summed.filter("word is null").agg(F.coalesce(F.sum("approx_count"), F.lit(0))).first()[0]
    return summed.filter(F.col("word").isNotNull() & (F.col("approx_count") >= error * n))


def approx_distinct_words(lines: DataFrame, text: str = "value", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words, as one row."""
    return lines.select(F.explode(words(F.col(text))).alias("word")).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_distinct_words")
    )
