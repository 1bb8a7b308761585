"""Taking in feed files as they land, each exactly once, and merging them into the catalogue.

The job is a stream over the folder in which files land; its checkpoint knows
which files were taken. Every run writes its own folders: the lines set aside,
the merged catalogue, and last the ledger of the files taken. A run counts
only once its ledger is complete, so a failed one leaves the state before it
readable, and its repetition takes the same files again and replaces what it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.records import typed_records
from listing_analytics.schemas import LISTING_FIELDS, LISTING_SCHEMA
from listing_analytics.sources.workspace import broadcast_if_small, complete_parts, stored

#: How lines are delivered: each file holds the lines of one feed file.
LINE_SCHEMA = "line_id bigint, feed_file string, line_no int, received_at timestamp, line string"

#: Up to this many ids of one run are broadcast.
DELIVERED_IDS = 2_000_000


def usable_records(line: Column) -> Column:
    """The typed records of a line that have an id."""
    records = F.coalesce(typed_records(line, LISTING_SCHEMA), F.array().cast(f"array<{LISTING_SCHEMA.simpleString()}>"))
    return F.filter(records, lambda r: r.parent_asin.isNotNull())


def merged_catalog(before: DataFrame, records: DataFrame) -> DataFrame:
    """One current row per listing id: the newest record wins, the catalogue's own rows being the oldest.

    ``_first`` tells which file brought an id that the catalogue did not have.
    """
    rows = before.unionByName(records)
    order = F.struct("_delivered", "_line")
    old = F.max(F.col("_first").isNull())
    current = rows.groupBy("parent_asin").agg(
        F.max_by(F.struct(*LISTING_FIELDS, "_delivered", "_line"), order).alias("_r"), F.when(~old, F.min("_first")).alias("_first")
    )
    return current.select("_r.*", "_first")


def catalog_rows(listings: DataFrame) -> DataFrame:
    """The catalogue as it stands before the first file."""
    first = F.lit(None).cast("struct<landed_at: timestamp, feed_file: string>")
    return listings.filter("parent_asin is not null").select(
        *LISTING_FIELDS, F.lit(None).cast("timestamp").alias("_delivered"), F.lit(None).cast("bigint").alias("_line"), first.alias("_first")
    )


def updated_catalog(before: DataFrame, records: DataFrame) -> DataFrame:
    """:func:`merged_catalog` for a catalogue that has one row per id already: only rows with new records are merged, all others pass as they are."""
    ids = broadcast_if_small(stored(records.select("parent_asin").distinct(), "delivered-ids"), DELIVERED_IDS)
    touched = merged_catalog(before.join(ids, "parent_asin", "left_semi"), records)
    return before.join(ids, "parent_asin", "left_anti").unionByName(touched)


def take_files(lines: DataFrame, before: DataFrame, state: str, run: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write the outputs of one run over the ``lines`` of newly landed files; ``merge`` adds their records to the catalogue ``before``."""
    parsed = lines.withColumn("_records", usable_records(F.col("line")))
    lost = F.size("_records") == 0
    parsed.filter(lost).select(lines.columns).write.mode("overwrite").parquet(f"{state}/set_aside/part={run}")
    ledger = parsed.groupBy("feed_file").agg(
        F.max("received_at").alias("landed_at"),
        F.count("*").alias("lines"),
        F.sum(F.size("_records")).alias("records"),
        F.count_if(lost).alias("set_aside"),
    )
    landed = ledger.select("feed_file", F.struct("landed_at", "feed_file").alias("_first"))
    records = parsed.join(landed, "feed_file").select(
        F.explode("_records").alias("_r"), F.col("received_at").alias("_delivered"), F.col("line_id").alias("_line"), "_first"
    )
    merge(before, records.select("_r.*", "_delivered", "_line", "_first")).write.mode("overwrite").parquet(f"{state}/catalog/part={run}")
    ledger.write.mode("overwrite").parquet(f"{state}/ledger/part={run}")


def load_new_files(spark: SparkSession, landing: str, listings: DataFrame, state: str) -> None:
    """Take all files in the folders of ``landing`` that no earlier run took; without any, nothing changes.

    ``state`` holds the job's outputs and its checkpoint. Older versions of the catalogue stay there.
    """

    def take(lines: DataFrame, run: int) -> None:
        earlier = [n for n in complete_parts(spark, f"{state}/ledger") if n < run]
        before = spark.read.parquet(f"{state}/catalog/part={earlier[-1]}") if earlier else catalog_rows(listings)
        take_files(lines, before, state, run, updated_catalog if earlier else merged_catalog)

    landed = spark.readStream.schema(LINE_SCHEMA).parquet(f"{landing}/*/")
    stream = landed.writeStream.foreachBatch(take).option("checkpointLocation", f"{state}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()


def current_catalog(spark: SparkSession, state: str) -> DataFrame:
    """The catalogue after the last complete run, with ``source`` telling where a record comes from."""
    last = complete_parts(spark, f"{state}/ledger")[-1]
    source = F.when(F.col("_delivered").isNull(), "catalog").otherwise("feed")
    return spark.read.parquet(f"{state}/catalog/part={last}").select(*LISTING_FIELDS, source.alias("source"))


def taken_files(spark: SparkSession, state: str) -> DataFrame:
    """Every file taken so far: its lines, records, lines set aside, and the listings that it was the first to bring."""
    runs = complete_parts(spark, f"{state}/ledger")
    files = spark.read.parquet(*[f"{state}/ledger/part={n}" for n in runs])
    catalog = spark.read.parquet(f"{state}/catalog/part={runs[-1]}").filter("_first is not null")
    new = catalog.groupBy(F.col("_first.feed_file").alias("feed_file")).agg(F.count("*").alias("new_listings"))
    return files.join(new, "feed_file", "left").select(
        "feed_file", "landed_at", "lines", "records", "set_aside", F.coalesce("new_listings", F.lit(0)).cast("bigint").alias("new_listings")
    )
