"""Word counts over text lines and the reducer stage over mapper count lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.formats import key_count_line, pair_line, total_line
from listing_analytics.operators import counting, profiling
from listing_analytics.plans.feeds import read_key_count_lines
from listing_analytics.plans.sql_text import strip, words
from listing_analytics.sources import files
from listing_analytics.sources.tables import read_table
from listing_analytics.sources.workspace import fresh_dir

TOP_ROWS = 20
TOTAL_SUFFIX = "_total"


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def word_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every whitespace-separated word, case and punctuation kept."""
    return counting.word_frequency(text_lines(spark, tables))


def word_total(spark: SparkSession, tables: str) -> DataFrame:
    """Total number of words as one row."""
    return counting.word_total(text_lines(spark, tables))


def top_words(spark: SparkSession, tables: str, n: int = TOP_ROWS) -> DataFrame:
    """The ``n`` most frequent words with their 1-based rank (a top-k)."""
    return profiling.top_by_count(word_frequency(spark, tables), "word", n)


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Words holding at least 0.1% of all words, from bounded per-task summaries."""
    return counting.frequent_words(text_lines(spark, tables))


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated vocabulary size of the text lines."""
    return counting.approx_distinct_words(text_lines(spark, tables))


def write_word_counts(counts: DataFrame, target: str) -> None:
    """One ``('word', 3)`` line per word; fails if ``target`` exists."""
    files.write_lines(pair_line(F.col("word"), F.col("count")), counts, target)


def write_word_total(counts: DataFrame, target: str) -> None:
    """The line ``Total number of words: N`` into ``target + '_total'``; fails if it exists.

    The total is summed from the per-word counts, a one-row aggregate.
    """
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"))
    files.write_lines(total_line(F.col("total")), total.coalesce(1), target + TOTAL_SUFFIX)


def word_count_job(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The word-count job: write one quoted pair line per word to ``target`` and
    the grand total to ``target + '_total'``; both refuse an existing folder.

    The counts are computed once, into a table in the shared folder that both
    writes read; returns that table.
    """
    target = target or fresh_dir(spark, "word-counts")
    table = fresh_dir(spark, "word-count-table")
    word_frequency(spark, tables).write.parquet(table)
    counts = spark.read.parquet(table)
    write_word_counts(counts, target)
    write_word_total(counts, target)
    return counts


def sink_word_counts(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the pair lines and read the folder back as ``line`` rows."""
    target = target or fresh_dir(spark, "word-count-lines")
    write_word_counts(word_frequency(spark, tables), target)
    return files.read_lines(spark, target).withColumnRenamed("value", "line")


def sink_word_total(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the total line into ``target + '_total'`` and read it back."""
    target = target or fresh_dir(spark, "word-count-lines")
    total = word_total(spark, tables)
    files.write_lines(total_line(F.col("total")), total.coalesce(1), target + TOTAL_SUFFIX)
    return files.read_lines(spark, target + TOTAL_SUFFIX).withColumnRenamed("value", "line")


def count_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "count_lines")


def merge_count_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of counts per exact key over the valid mapper lines."""
    return counting.merge_counts(counting.parse_count_lines(count_lines(spark, tables)))


def merge_count_lines_job(
    spark: SparkSession, tables: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The reducer stage: quarantine invalid lines (with line_id and reason),
    write ``key<TAB>count`` lines sorted within each file, and return the
    written folder read back."""
    target = target or fresh_dir(spark, "merged-counts")
    quarantine = quarantine or fresh_dir(spark, "count-quarantine")
    # Two scans of the lines rather than a cached copy of all of them: parsing
    # is a cheap projection, and the quarantine holds only the bad lines.
    parsed = counting.parse_count_lines(count_lines(spark, tables))
    files.replace_table(counting.invalid_count_lines(parsed), quarantine)
    merged = counting.merge_counts(parsed)
    files.write_sorted_lines(merged, "key", key_count_line(F.col("key"), F.col("count")), target)
    return read_key_count_lines(spark, target)


def sink_key_counts(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the merged counts as escaped ``key<TAB>count`` lines, keys sorted
    within each file, and read them back as (key, count)."""
    target = target or fresh_dir(spark, "key-counts")
    merged = merge_count_lines(spark, tables)
    files.write_sorted_lines(merged, "key", key_count_line(F.col("key"), F.col("count")), target)
    return read_key_count_lines(spark, target)


# The same results in plain SQL over views named after the tables.
WORD_FREQUENCY_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({words('value')}) AS word FROM text_lines) GROUP BY word
"""

WORD_TOTAL_SQL = f"SELECT CAST(coalesce(sum(len({words('value')})), 0) AS BIGINT) AS total FROM text_lines"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_FREQUENCY_SQL}) ORDER BY count DESC, word LIMIT {TOP_ROWS}
"""

MERGE_COUNT_LINES_SQL = f"""
WITH s AS (SELECT string_split({strip('line')}, chr(9)) AS parts FROM count_lines),
     v AS (SELECT parts[1] AS key, TRY_CAST(parts[2] AS BIGINT) AS n FROM s
           WHERE len(parts) = 2 AND regexp_matches(parts[2], '^[+-]?[0-9]+$'))
SELECT key, CAST(sum(n) AS BIGINT) AS count FROM v WHERE n IS NOT NULL GROUP BY key
"""
