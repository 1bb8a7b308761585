"""The cleaning and counting jobs on folders of text and JSON Lines files.

Each job keeps a record of the files it has taken in ``state``. Run again, it
reads only those that landed since, and its result covers all files as if they
had been read at once. Subfolders are read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.schemas import CLEANED_SCHEMA
from listing_analytics.sources.files import read_json
from listing_analytics.streaming import jobs


def landing_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stream of the lines of all files in ``folder``, in a column called ``name``; only a line feed ends a line."""
    lines = spark.readStream.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.withColumnRenamed("value", name)


def clean_listing_files(spark: SparkSession, folder: str, output: str, state: str) -> DataFrame:
    """Append the cleaned records of new feed files to ``output`` as JSON Lines; returns all of ``output``."""
    jobs.clean_feed_stream(landing_lines(spark, folder, "line"), output, state).awaitTermination()
    return read_json(spark, output, CLEANED_SCHEMA)


def count_words_in_files(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """(word, count) over all text files taken so far."""
    jobs.word_count_stream(landing_lines(spark, folder, "value"), f"{state}/counts", f"{state}/taken").awaitTermination()
    return jobs.read_running_counts(spark, f"{state}/counts", "word")


def count_titles_in_files(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """(title, count) over all feed files taken so far."""
    jobs.title_count_stream(landing_lines(spark, folder, "line"), f"{state}/counts", f"{state}/taken").awaitTermination()
    return jobs.read_running_counts(spark, f"{state}/counts", "title")


def merge_count_files(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """(key, count) summed over all ``key<TAB>count`` files taken so far; malformed lines go to ``state/set_aside``."""
    lines = landing_lines(spark, folder, "line").select("line", "_metadata.file_path")
    for query in jobs.count_merge_stream(lines, f"{state}/counts", f"{state}/set_aside", f"{state}/taken", keep=("file_path",)):
        query.awaitTermination()
    return jobs.read_running_counts(spark, f"{state}/counts", "key")
