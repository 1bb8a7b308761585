"""Queries over the raw JSON Lines feed (``listing_feed``).

The feed table holds one row per physical line of a landed feed file. Lines
are parsed in place with ``from_json``, so the same plan that reads the table
also filters, types and counts it without an extra pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.formats import key_count_line, unescape_key
from listing_analytics.functions.records import is_strict_object
from listing_analytics.operators import cleaning, counting, profiling
from listing_analytics.schemas import CLEANED_SCHEMA, LISTING_FIELDS
from listing_analytics.sources import feeds, files
from listing_analytics.sources.tables import read_table
from listing_analytics.sources.workspace import fresh_dir

# A line is late when it lands more than one hour after the end of its nominal
# hour, i.e. more than two hours after the hour's start.
LATE_AFTER_START = "INTERVAL 2 HOURS"


def feed(spark: SparkSession, tables: str) -> DataFrame:
    """The raw feed lines."""
    return read_table(spark, tables, "listing_feed")


def scan_json_tolerant(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that are exactly one strict JSON object, as (line_id, record)."""
    return feeds.valid_feed_lines(feed(spark, tables))


def quarantine_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that are not one strict JSON object, unchanged, for replay."""
    return feeds.invalid_feed_lines(feed(spark, tables))


def feed_quarantine(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the invalid lines to a quarantine folder (Parquet, replaced on rerun)
    and return the folder read back."""
    target = target or fresh_dir(spark, "feed-quarantine")
    bad = quarantine_lines(spark, tables)
    files.replace_table(bad, target)
    return spark.read.parquet(target)


def title_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """(line_id, title) of every strict JSON object line."""
    return counting.strict_titles(feed(spark, tables))


def title_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Records per raw title over the strict JSON object lines."""
    return counting.title_frequency(feed(spark, tables))


def title_count_job(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The title-count job: count records per raw title and write ``key<TAB>count``
    lines, keys escaped and sorted within each output file.

    Returns the written folder read back and unescaped, as (title, count).
    """
    target = target or fresh_dir(spark, "title-counts")
    counts = title_frequency(spark, tables)
    files.write_sorted_lines(counts, "title", key_count_line(F.col("title"), F.col("count")), target)
    return read_key_count_lines(spark, target).withColumnRenamed("key", "title")


def read_key_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>count`` lines back as (key, count), splitting at the last tab.

    Escaped keys never hold a raw tab, so the last tab is the only one.
    """
    lines = files.read_lines(spark, path)
    value = F.col("value")
    cut = F.length(value) - F.locate("\t", F.reverse(value)) + F.lit(1)
    return lines.select(
        unescape_key(F.substring(value, F.lit(1), cut - F.lit(1))).alias("key"),
        F.substring(value, cut + F.lit(1), F.lit(1 << 30)).cast("bigint").alias("count"),
    )


def scan_listing_feed_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed line parsed with the declared 14-field schema, as the JSON Lines
    reader does in PERMISSIVE mode."""
    return feeds.typed_feed_records(feed(spark, tables))


def clean_feed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Typed feed records cleaned like the catalogue: 17 columns."""
    return cleaning.clean_listings(scan_listing_feed_typed(spark, tables))


def clean_listing_feed(
    spark: SparkSession,
    tables: str,
    primary: str | None = None,
    secondary: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """The cleaning job end to end.

    Parses every feed line with the declared schema, cleans the records,
    writes them as JSON Lines to ``primary`` and then ``secondary`` (each
    replaced, the cleaned rows computed once) and returns ``primary`` read
    back with the cleaned schema. A rerun replaces both outputs. The
    job's reports on the written rows (preview, category counts,
    known-category preview, price and rating-count summary, distinct clean
    titles) are written as small tables under ``reports``.
    """
    primary = primary or fresh_dir(spark, "cleaned-primary")
    secondary = secondary or fresh_dir(spark, "cleaned-secondary")
    files.write_json_many(clean_feed_records(spark, tables), [primary, secondary])
    cleaned = files.read_json(spark, primary, CLEANED_SCHEMA)
    reports = reports or fresh_dir(spark, "cleaning-reports")
    for name, report in cleaning_report(cleaned).items():
        report.write.mode("overwrite").parquet(f"{reports}/{name}")
    return cleaned


def cleaning_report(cleaned: DataFrame, preview_rows: int = 5) -> dict[str, DataFrame]:
    """The reports the cleaning job prints about its output."""
    return {
        "preview": profiling.preview(cleaned, preview_rows),
        "category_counts": profiling.category_counts(cleaned),
        "known_category_preview": profiling.preview(cleaning.known_category(cleaned), preview_rows),
        "numeric_summary": profiling.numeric_summary_nan_aware(cleaned),
        "distinct_titles": profiling.distinct_count(cleaned, "clean_title", "distinct_titles"),
    }


def latest_feed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Typed feed records with their line's arrival time and id, null ids left out."""
    records = feeds.typed_feed_records(feed(spark, tables), keep=("line_id", "received_at"))
    return records.filter(F.col("parent_asin").isNotNull())


def merge_current(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """One current record per listing id.

    Feed records beat catalogue rows; among feed records the latest
    ``received_at`` wins, then the larger ``line_id``. The winner is chosen by
    ``max_by`` in a grouped aggregate, which Spark pre-reduces in every map
    task, so an id with very many versions never sends them all to one task.
    """
    row = F.struct(*[F.col(n) for n in LISTING_FIELDS], F.col("source"))
    order = F.struct(F.col("_rank"), F.col("received_at"), F.col("line_id"))
    base = catalog.filter(F.col("parent_asin").isNotNull()).select(
        *LISTING_FIELDS,
        F.lit("catalog").alias("source"),
        F.lit(0).alias("_rank"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("bigint").alias("line_id"),
    )
    newer = records.select(
        *LISTING_FIELDS, F.lit("feed").alias("source"), F.lit(1).alias("_rank"), "received_at", "line_id"
    )
    winners = base.unionByName(newer).groupBy("parent_asin").agg(F.max_by(row, order).alias("_row"))
    return winners.select("_row.*")


def upsert_feed_into_catalog(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Merge the feed into the catalogue, write the merged table (replaced on
    rerun, so a rerun gives the same table) and return it read back."""
    target = target or fresh_dir(spark, "catalog")
    merged = merge_current(read_table(spark, tables, "listings"), latest_feed_records(spark, tables))
    files.replace_table(merged, target)
    return spark.read.parquet(target)


def arrivals_by_hour(lines: DataFrame) -> DataFrame:
    """Per nominal hour: all lines, strict JSON object lines and late lines."""
    hour = feeds.nominal_hour(F.col("feed_file"))
    late = F.col("received_at") > F.col("hour") + F.expr(LATE_AFTER_START)
    staged = lines.select(hour.alias("hour"), "received_at", is_strict_object(F.col("line")).alias("_valid"))
    return staged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_valid")).alias("valid"),
        F.count_if(late).alias("late"),
    )


def feed_arrivals_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, valid records and late lines per nominal feed hour."""
    return arrivals_by_hour(feed(spark, tables))
