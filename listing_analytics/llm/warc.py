"""Write web pages to WARC archives and read them back, in chunks.

A payload is handled as rows of record identifier and chunk number. In the
archive every chunk is a record of its own: the first is the response, the
others continue it, as the format provides for long records. Payloads are
measured chunk by chunk, with a digest that is carried on, so reading an
archive never needs a whole payload at once.

Archives are plain text files to Spark. A record is told from the next one by
the blank lines and the version line between them; payloads are cut wherever
they hold the version's words, so none contains that mark.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.sources.workspace import broadcast_if_small, fresh_dir, stored
from listing_analytics.sources.tables import read_table

VERSION = "WARC/1.1"
END = "\r\n\r\n"
CHUNK = 1 << 20
#: What a revisit record says of its payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(pages: DataFrame, payload: str) -> DataFrame:
    """Replace ``payload`` by rows of ``chunk`` (from 0), ``first``, ``last`` and ``body`` (binary, up to CHUNK bytes).

    A page's chunks follow each other in order. Null and empty payloads have
    one empty chunk.
    """
    others = [c for c in pages.columns if c != payload]
    pieces = F.split(F.coalesce(payload, F.lit("")), f"(?<=W)(?={VERSION[1:]})")
    spots = lambda piece: F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(piece) / CHUNK), F.lit(1)).cast("int") - 1)
    bodies = F.transform(pieces, lambda p: F.transform(spots(p), lambda i: F.substring(p.cast("binary"), i * CHUNK + 1, F.lit(CHUNK))))
    rows = pages.select(*others, F.flatten(bodies).alias("_bodies")).withColumn("_count", F.size("_bodies"))
    rows = rows.select(*others, "_count", F.posexplode("_bodies").alias("chunk", "body"))
    return rows.select(*others, "chunk", (F.col("chunk") == 0).alias("first"), (F.col("chunk") == F.col("_count") - 1).alias("last"), "body")


def digests(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``payload_bytes`` and ``payload_digest`` (SHA-1, base32) of every payload, from its chunks in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, size = hashlib.sha1(), 0
        for batch in batches:
            ends, sizes, found = [], [], []
            for at, (first, last, body) in enumerate(zip(*(batch.column(i) for i in range(3)))):
                if first.as_py():
                    state, size = hashlib.sha1(), 0
                data = body.as_buffer()
                state.update(data)
                size += data.size
                if last.as_py():
                    ends.append(at)
                    sizes.append(size)
                    found.append(base64.b32encode(state.digest()).decode())
            kept = batch.take(pa.array(ends, pa.int64()))
            columns = [*kept.columns[3:], pa.array(sizes, pa.int64()), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "payload_bytes", "payload_digest"])

    rows = chunks.select("first", "last", "body", *keys)
    schema = rows.select(*keys).schema.add("payload_bytes", "long").add("payload_digest", "string")
    return rows.mapInArrow(run, schema)


def _header(name: str, value: Column | str) -> Column:
    """A header line; none where the value is null."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def _record_id(*parts: Column) -> Column:
    """A record's name, drawn from what it holds, so that other records can refer to it."""
    digest = F.md5(F.concat_ws("/", *[p.cast("string") for p in parts]))
    groups = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def write_archives(pages: DataFrame, id_col: str, url_col: str, payload: str, path: str, least: int = 0) -> None:
    """Write a record for every page to compressed archives in the new folder ``path``, one file for each task.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest id is stored as the response and the others as revisits of it.
    Null payloads are empty ones. Rows that repeat an id and its payload are
    stored alike. Line breaks in URLs are left out.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(payload).alias("payload"))
    rows = rows.withColumn("mark", F.xxhash64("payload"))
    known = stored(digests(chunked(rows.select("id", "mark", "payload"), "payload"), ["id", "mark"]), "payload-digests")
    first = known.filter(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n"))
    first = stored(first.filter("n > 1").drop("n"), "repeated-payloads")
    repeats = known.join(broadcast_if_small(first), "payload_digest").filter(~F.col("id").eqNullSafe(F.col("refers_to")))
    repeats = repeats.select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), "refers_to").distinct()
    repeats = broadcast_if_small(stored(repeats, "revisits"))
    rows = rows.join(repeats, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
    sha1 = F.sha1(F.coalesce("payload", F.lit("")).cast("binary"))
    rows = rows.withColumns({"digest": base32(sha1), "size": F.coalesce(F.octet_length("payload"), F.lit(0))})
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    kind = F.when(~F.col("first"), "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    origin = _record_id(F.col("id"), F.col("digest"))
    head = F.concat(
        F.lit(VERSION),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(F.col("first"), origin).otherwise(_record_id(F.col("id"), F.col("digest"), F.col("chunk")))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.translate("url", "\r\n", "")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", F.when(kind == "revisit", SAME_PAYLOAD)),
        _header("WARC-Refers-To", F.when(kind == "revisit", _record_id(F.col("refers_to"), F.col("digest")))),
        _header("WARC-Segment-Number", F.when(~(F.col("first") & F.col("last")), F.col("chunk") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~F.col("first"), origin)),
        _header("WARC-Segment-Total-Length", F.when(F.col("last") & ~F.col("first"), F.col("size"))),
        _header("Page-ID", F.col("id")),
        _header("Refers-To-Page", F.col("refers_to")),
        _header("Payload-Length", F.col("size")),
        _header("Last-Segment", F.when(F.col("last"), "yes")),
        _header("Content-Type", "text/html"),
        _header("Content-Length", F.octet_length("body")),
        F.lit(END),
    )
    record = F.concat(head.cast("binary"), F.col("body")).cast("string")
    chunked(rows, "payload").select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def base32(sha1: Column) -> Column:
    """A SHA-1 given in hexadecimal, in upper-case base32."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    groups = [F.conv(F.substring(sha1, 1 + 5 * i, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*[F.substring(letters, F.shiftright(g, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives: ``id``, ``url``, ``type``, ``refers_to``, ``first``, ``last``, ``body`` and the stated ``size`` and ``digest``.

    Compressed files are not split, so a record's chunks stay together and in order.
    """
    lines = spark.read.option("lineSep", f"{END}{VERSION}\r\n").text(path)
    data = F.col("value").cast("binary")
    end = F.position(F.lit(END), F.col("value"))
    head = F.substring("value", F.lit(1), end + 1)
    value = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r]*)", 1), F.lit(""))
    refers_to = F.regexp_extract("head", r"\r\nRefers-To-Page: ([^\r]*)", 1)
    start = F.octet_length(head) + 3
    rows = lines.select(head.alias("head"), F.substring(data, start, F.octet_length(data)).alias("rest"))
    return rows.select(
        value("Page-ID").alias("id"),
        value("WARC-Target-URI").alias("url"),
        F.when(refers_to == "", "response").otherwise("revisit").alias("type"),
        refers_to.alias("refers_to"),
        (value("WARC-Type") != "continuation").alias("first"),
        value("Last-Segment").isNotNull().alias("last"),
        value("Payload-Length").cast("long").alias("size"),
        F.substring(value("WARC-Payload-Digest"), 6, 32).alias("digest"),
        F.substring(F.col("rest"), F.lit(1), value("Content-Length").cast("int")).alias("body"),
    )


def page_archive_records(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe every record; responses are measured anew."""
    path = fresh_dir(spark, "warc")
    write_archives(read_table(spark, tables, "pages"), "page_id", "url", "html", path)
    records = digests(read_archives(spark, path), ["id", "type", "refers_to", "size", "digest"])
    revisit = F.col("type") == "revisit"
    return records.select(
        F.col("id").cast("long").alias("page_id"),
        F.when(revisit, F.col("size")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.nullif("refers_to", F.lit("")).cast("long").alias("refers_to"),
    )
