"""Reproducible shuffling of rows into equal shards.

Every row gets a global row number, and a seeded Feistel permutation of the
numbers 0 to n-1 decides where it goes. The permuted number alone gives shard
and slot, so the place of any row can be computed, and found again, from its
number, the row count and the seed. Nothing is sorted globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.sources.tables import read_table

ROUNDS = 4
WALKS = 17


def _feistel(x: Column, n: Column, seed: int) -> Column:
    """One pass of a permutation of 0 to a*b-1, the smallest near-square grid holding n."""
    a = F.ceil(F.sqrt(n)).cast("long")
    b = F.ceil(n / a).cast("long")

    def round_(s: Column, i: Column) -> Column:
        left = F.pmod(s["l"] + F.pmod(F.xxhash64(F.lit(seed), i, s["r"]), a), a)
        return F.struct(left.alias("l"), s["r"].alias("r"))

    def mirrored(s: Column, i: Column) -> Column:
        right = F.pmod(s["r"] + F.pmod(F.xxhash64(F.lit(~seed), i, s["l"]), b), b)
        return F.struct(s["l"].alias("l"), right.alias("r"))

    start = F.struct(F.pmod(x, a).alias("l"), F.floor(x / a).cast("long").alias("r"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(2 * ROUNDS)),
        start,
        lambda s, i: F.when(i % 2 == 1, round_(s, i)).otherwise(mirrored(s, i)),
        lambda s: s["l"] + s["r"] * a,
    )


def permuted(x: Column, n: Column, seed: int = 0) -> Column:
    """The place of row number ``x`` in a seeded shuffle of 0 to ``n``-1.

    A number that lands beyond n-1 is permuted again until it falls inside
    (cycle walking). Fewer than sqrt(n)+1 places lie beyond, so WALKS steps
    always suffice up to n = 256, and a longer walk has a probability under
    n**-8; it raises an error rather than give a wrong place.
    """
    inside = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALKS)),
        _feistel(x, n, seed),
        lambda y, _: F.when(y < n, y).otherwise(_feistel(y, n, seed)),
    )
    return F.when(inside < n, inside).otherwise(F.raise_error(F.lit("cycle walk too long")).cast("long"))


def number_rows(df: DataFrame, key: str, ties: Column | None = None, buckets: int = 4096) -> DataFrame:
    """Add ``row_number`` (0 to n-1, without gaps) and ``row_count`` (n).

    Rows are hashed on ``key`` and ``ties`` into a fixed number of buckets and
    numbered within their bucket, which starts where the buckets before it
    end. So rows that share a key, or have none, are spread if their ties
    differ. The numbers depend on these columns only, not on files, partitions
    or retries; rows equal in both are interchangeable. Only the per-bucket
    counts are broadcast.
    """
    order = [F.col(key)] + ([ties] if ties is not None else [])
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("_bucket")
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = df.groupBy(bucket).agg(F.count("*").alias("_n")).select(
        "_bucket",
        F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_start"),
        F.sum("_n").over(whole).alias("row_count"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_within", within)
        .join(F.broadcast(starts), "_bucket")
        .withColumn("row_number", F.col("_start") + F.col("_within") - 1)
        .drop("_bucket", "_within", "_start")
    )


def shard_rows(df: DataFrame, shards: int, key: str, ties: Column | None = None, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards``-1) and ``slot`` (0, 1, ... in each shard).

    Shard sizes differ by one row at most. Null and repeated keys are placed
    like any others; an empty input stays empty. Input columns named shard or
    slot are replaced.
    """
    rows = df.drop("shard", "slot", "row_number", "row_count")
    place = permuted(F.col("row_number"), F.col("row_count"), seed)
    return (
        number_rows(rows, key, ties)
        .withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_place", "row_number", "row_count")
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over eight shards, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(docs, 8, "doc_id", F.col("text_crc32")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
