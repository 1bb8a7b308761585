"""Scan versions of texts for secrets, each distinct content once per rule version.

Every version is addressed by the digest of its content. A ledger keeps which
contents have been scanned under which version of the rules and what was found,
so a later run scans only new pairs of the two. Findings are joined back to
every version that has the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.sources.workspace import broadcast_if_small, fresh_dir, stored
from listing_analytics.sources.tables import read_table

#: Kind of secret, its pattern, the group whose length counts and the least length.
RULES = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
#: To be raised with every change of RULES.
RULES_VERSION = 1
LEDGER = "blob binary, rules int, spans array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, in code points, by start and then by order of the rules."""
    spans = []
    for number, (kind, pattern, group, least) in enumerate(RULES):
        for match in re.finditer(pattern, text, re.ASCII):
            if match.end(group) - match.start(group) >= least:
                spans.append((match.start(), number, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan_new(versions: DataFrame, id_col: str, text_col: str, ledger: str) -> None:
    """Scan what the ledger has no entry for under RULES_VERSION, and add it to the ledger."""
    spark = versions.sparkSession
    blobs = versions.select(F.col(id_col).alias("_id"), blob_of(F.col(text_col)).alias("blob"), F.col(text_col).alias("text"))
    first = blobs.groupBy("blob").agg(F.min("_id").alias("_first"))
    known = read_ledger(spark, ledger)
    if known is not None:
        first = first.join(known.filter(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    first = broadcast_if_small(stored(first.withColumnRenamed("blob", "_blob"), "new-blobs"))
    fresh = blobs.join(first, (F.col("blob") == F.col("_blob")) & F.col("_id").eqNullSafe(F.col("_first")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")] for t in batch.column(1)]
            rules = pa.array([RULES_VERSION] * len(found), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), rules, pa.array(found, kinds)], ["blob", "rules", "spans"])

    fresh.select("blob", "text").mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger)


def blob_of(text: Column) -> Column:
    """The address of a content: its SHA-256; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger's entries; None where there is no ledger yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(LEDGER).parquet(ledger) if exists else None


def scan_versions(versions: DataFrame, id_col: str, text_col: str, ledger: str) -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end) for every row, also for those without secrets.

    ``ledger`` is a folder that this and later runs share; it is made if
    missing. Repeated and null ids keep all their rows. Null and empty texts
    have no spans.
    """
    scan_new(versions, id_col, text_col, ledger)
    found = read_ledger(versions.sparkSession, ledger).filter((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
    found = stored(found.select("blob", "spans").dropDuplicates(["blob"]), "findings")
    rows = versions.select(id_col, blob_of(F.col(text_col)).alias("blob"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return rows.join(broadcast_if_small(found), "blob", "left").select(id_col, F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    spans = scan_versions(read_table(spark, tables, "documents").select("doc_id", "text"), "doc_id", "text", fresh_dir(spark, "secret-ledger"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spans.select("doc_id", *[number(kind) for kind, *_ in RULES], F.sha2(listed.cast("binary"), 256).alias("base_sha256"), listed.alias("spans"))
