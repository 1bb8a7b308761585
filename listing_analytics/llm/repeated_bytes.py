"""Remove long byte strings that already occur earlier in a corpus.

A suffix array of a corpus takes many times its size, so only sampled suffixes
are compared and the result for all others is induced from them. Every string
of ``length`` bytes has an anchor, its ANCHOR-gram with the smallest hash, and
equal strings have it in the same place. Neighbouring strings mostly share
their anchor; together they form a run, told by the hash of all its text. A run
seen before is repeated as a whole. Only where an anchor occurs in different
runs are these cut into blocks and, where blocks differ too, into single
strings. Sorting, grouping and spilling to disk are left to Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.byte_hash import WindowHasher
from listing_analytics.sources.workspace import broadcast_if_small, stored
from listing_analytics.sources.tables import read_table

ANCHOR = 32
PIECE = 1 << 20
#: Strings in a block, from one step to the next.
BLOCKS = (8, 1)
#: Most rows, of two or three numbers each, that are broadcast.
FEW = 3_000_000


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    reach = 1
    low = values
    while 2 * reach <= size:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[: len(values) - size + 1], low[size - reach :])


def runs_of(data: np.ndarray, length: int, hasher: WindowHasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, text hash, start, number of strings and anchor place of every run in a text, a piece at a time."""
    for base in range(0, len(data) - length + 1, PIECE):
        part = data[base : base + PIECE + length - 1]
        hasher.load(part)
        grams = hasher.rolling(ANCHOR)
        place = np.uint64((1 << 21) - 1)
        ranked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        anchor = (window_minima(ranked, length - ANCHOR + 1) & place).astype(np.int64)
        start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        count = np.diff(np.append(start, len(anchor)))
        anchor = anchor[start]
        yield grams[anchor], hasher.between(start, start + count + length - 1), start + base, count, anchor - start


def blocks_of(data: np.ndarray, spans: tuple[np.ndarray, ...], size: int, length: int, hasher: WindowHasher) -> Iterator[tuple[np.ndarray, ...]]:
    """The same for runs cut into blocks of up to ``size`` strings, counted from their old anchor.

    A block's anchor is the text that all strings of a whole block share, also
    where the run holds only part of the block.
    """
    order = np.argsort(spans[0])
    start, count, place = (s[order] for s in spans)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    block = (np.repeat(place, count) - at) // size
    new = np.flatnonzero((at == 0) | np.append(True, block[1:] != block[:-1]))
    latest = (np.repeat(start + place, count) - block * size)[new]
    start, count = (np.repeat(start, count) + at)[new], np.diff(np.append(new, len(at)))
    for base in range(0, len(data) - length + 1, PIECE):
        hasher.load(data[base : base + PIECE + length + size])
        inside = (start >= base) & (start < base + PIECE)
        first, some = start[inside] - base, count[inside]
        core = latest[inside] - base
        core = hasher.between(core, core - size + 1 + length)
        yield core, hasher.between(first, first + some + length - 1), first + base, some, np.zeros(len(some), np.int64)


def find_runs(texts: DataFrame, length: int, size: int | None = None) -> DataFrame:
    """``anchor``, ``run``, ``start``, ``count``, ``place`` and ``again`` for every run, with its text's ``row`` and ``doc``.

    ``again`` tells that the run occurs further ahead in the same text. With
    ``size``, the runs in the column ``spans`` are cut into blocks instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher()
        for batch in batches:
            for i in range(batch.num_rows):
                row, doc, text = (batch.column(k)[i] for k in range(3))
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if size:
                    spans = tuple(batch.column(3)[i].values.field(k).to_numpy() for k in range(3))
                    found = list(blocks_of(data, spans, size, length, hasher))
                else:
                    found = list(runs_of(data, length, hasher))
                if found:
                    anchor, hashed, start, count, place = map(np.concatenate, zip(*found))
                    again = np.ones(len(start), bool)
                    again[np.unique(hashed, return_index=True)[1]] = False
                    same = {"row": np.full(len(start), row.as_py()), "doc": np.full(len(start), doc.as_py())}
                    hashes = {"anchor": anchor.view(np.int64), "run": hashed.view(np.int64)}
                    where = {"start": start, "count": count.astype(np.int32), "place": place.astype(np.int32)}
                    yield pa.RecordBatch.from_pydict(same | hashes | where | {"again": again})

    return texts.mapInArrow(run, "row long, doc long, anchor long, run long, start long, count int, place int, again boolean")


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join the other columns of ``spans`` as one list of structs per ``row``, each span once; broadcast if there are few."""
    lists = spans.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct(*[c for c in spans.columns if c != "row"])).alias("spans"))
    lists = stored(lists, "span-lists")
    few = (lists.agg(F.sum(F.size("spans"))).first()[0] or 0) <= FEW
    return texts.join(F.broadcast(lists) if few else lists, F.col("row") == F.col("_row"), how).drop("_row")


def judge(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs seen earlier, and those not seen whose anchor also occurs in other runs."""
    runs = stored(runs, "runs")
    anchors = stored(runs.groupBy(F.col("anchor").alias("_anchor")).count().filter("count > 1").select("_anchor"), "repeated-anchors")
    shared = stored(runs.join(broadcast_if_small(anchors, FEW), F.col("anchor") == F.col("_anchor")).drop("_anchor"), "shared-runs")
    first = shared.groupBy(F.col("run").alias("_run")).agg(F.min("doc").alias("first"), F.min("anchor").alias("_anchor"), F.count("*").alias("n"))
    first = stored(first, "distinct-runs")
    mixed = stored(first.groupBy("_anchor").count().filter("count > 1").select("_anchor"), "mixed-anchors")
    several = broadcast_if_small(stored(first.filter("n > 1").select("_run", "first"), "repeated-runs"), FEW)
    judged = shared.join(several, F.col("run") == F.col("_run"), "left").withColumn("seen", F.expr("again or coalesce(doc > first, false)"))
    # Stored, so that the tables broadcast for one step are not built again, all at once, for the union of all steps.
    judged = stored(judged.select("row", "start", "count", "place", "seen", F.when(~F.col("seen"), F.col("anchor")).alias("anchor")), "judged-runs")
    unseen = judged.filter("not seen").join(broadcast_if_small(mixed, FEW), F.col("anchor") == F.col("_anchor"), "left_semi")
    return judged.filter("seen"), unseen.select("row", "start", "count", "place")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``start`` and ``end`` of overlapping spans that cover all repeated strings of the texts."""
    seen, unseen = judge(find_runs(texts, length))
    found = [seen]
    for size in BLOCKS:
        seen, unseen = judge(find_runs(with_spans(texts, unseen, "inner"), length, size))
        found.append(seen)
    return reduce(DataFrame.union, found).select("row", "start", (F.col("start") + F.col("count") + length - 1).alias("end"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans covered by overlapping or touching ones."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(starts) else np.empty(0, np.int64)
    return starts[new], ends[np.append(new[1:] - 1, len(ends) - 1)] if len(new) else ends


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Every row's id with ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the text left over.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a row with a smaller id, or further ahead in the same text.
    What is removed is judged on the input. Null and empty texts stay empty.
    Rows with equal ids are not compared with each other; rows without an id
    come after all others. ``kept`` is binary, as a cut may split a character.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(id_col).cast("long"), last).alias("doc"), data.alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc", "text"))
    texts = rows.select("row", "doc", "text")
    spans = with_merged_spans(repeated_spans(texts, length))
    joined = with_spans(rows.select(id_col, "text", "row"), spans, "left").select(id_col, "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2)):
                text, kept, at = text.as_py(), [], 0
                for s in sorted(found.as_py() or [], key=lambda s: s["start"]):
                    kept.append(text[at : s["start"]])
                    at = s["end"]
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), len(found.as_py() or []), hashlib.sha256(kept).hexdigest(), kept))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*out))], [id_col, *names])

    schema = joined.select(id_col).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(cut, schema.add("kept_sha256", "string").add("kept", "binary"))


def with_merged_spans(spans: DataFrame) -> DataFrame:
    """``row``, ``start`` and ``end`` of the maximal spans of each text."""

    def merge(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            out = []
            for one in batch:
                starts, ends = merged(*(one.values.field(i).to_numpy() for i in range(2)))
                out.append([{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())])
            yield pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    lists = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    whole = F.arrow_udf(merge, "array<struct<start:long,end:long>>")(F.col("spans"))
    return lists.select("row", F.explode(whole).alias("s")).select("row", "s.start", "s.end")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeats(docs).drop("kept")
