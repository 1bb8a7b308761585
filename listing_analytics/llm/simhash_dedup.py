"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A text's fingerprint holds 64 majority votes over the hashes of its word
shingles; near copies differ in few bits. Fingerprints are dealt to shards by
the upper part of a vantage-point tree: each node splits them by their Hamming
distance to a chosen fingerprint. By the triangle inequality two fingerprints
within reach of each other can only part where both lie near the boundary, so
those near it are also sent, as visitors, to the shards beyond. Each shard goes
on splitting its own rows in the same way and compares what is left exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators.components import components
from listing_analytics.sources.workspace import broadcast_if_small, stored
from listing_analytics.sources.tables import read_table

BLOCK = 1 << 16
SAMPLE = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text: bit i is 1 if set in over half of its shingles' XXH64 values.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    n = max(1, len(words) - shingle + 1)
    if not words:
        return 0
    votes = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spots = range(at, min(n, at + BLOCK))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in spots]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def text_digest(text: Column) -> Column:
    """SHA-256 of a text, empty for a null."""
    return F.coalesce(F.unhex(F.sha2(text.cast("binary"), 256)), F.lit(b""))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id``, ``digest`` (of the text) and ``fp`` (the fingerprint as a signed 64-bit integer) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(2)]
            fps = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fps], ["id", "digest", "fp"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text).alias("digest"), text.cast("binary"))
    return rows.mapInArrow(run, "id long, digest binary, fp long")


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x ^ y)


def _vantage(points: np.ndarray) -> tuple[np.uint64, int]:
    """Of a few candidates, the point with the widest spread of distances, and the median distance to it."""
    spread = [(_distance(points, p).std(), p) for p in points[:: max(1, len(points) // 8)][:8]]
    best = max(spread, key=lambda x: x[0])[1]
    return best, int(np.median(_distance(points, best)))


def plan_shards(sample: np.ndarray, levels: int) -> list[tuple[np.uint64, int]]:
    """The upper ``levels`` of the tree, fitted on a sample, as (vantage point, radius) in heap order."""
    parts, nodes = [sample], []
    for _ in range(levels):
        split = []
        for part in parts:
            centre, radius = _vantage(part if len(part) else sample)
            near = _distance(part, centre) <= radius
            nodes.append((centre, radius))
            split += [part[near], part[~near]]
        parts = split
    return nodes


def assign_shards(fps: np.ndarray, nodes: list[tuple[np.uint64, int]], reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the fingerprint, shard, and whether it is at home there.

    Visitors go to shards after their home only: of two fingerprints within
    reach, the one with the earlier home visits the other.
    """
    index, home, node = np.arange(len(fps)), np.ones(len(fps), bool), np.zeros(len(fps), np.int64)
    first = 0
    while first < len(nodes):
        centre = np.array([n[0] for n in nodes], np.uint64)[node]
        radius = np.array([n[1] for n in nodes], np.int64)[node]
        d = _distance(fps[index], centre).astype(np.int64)
        near = d <= radius
        left, right = np.where(home, near, d <= radius + reach), d > radius - reach
        index = np.concatenate([index[left], index[right]])
        home = np.concatenate([(home & near)[left], (home & ~near)[right]])
        node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        first = 2 * first + 1
    return index, node - first, home


def _links(points: np.ndarray, queries: np.ndarray, fps: np.ndarray, reach: int, leaf: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``fps``, one of ``points`` and one of ``queries``, within ``reach`` bits."""
    if not len(points) or not len(queries):
        return
    if len(points) > leaf:
        centre, radius = _vantage(fps[points])
        of_points, of_queries = _distance(fps[points], centre).astype(int), _distance(fps[queries], centre).astype(int)
        near = of_points <= radius
        if 0 < near.sum() < len(points):
            yield from _links(points[near], queries[of_queries <= radius + reach], fps, reach, leaf)
            yield from _links(points[~near], queries[of_queries > radius - reach], fps, reach, leaf)
            return
    step = max(1, (1 << 20) // len(points))
    for at in range(0, len(queries), step):
        some = queries[at : at + step]
        q, p = np.nonzero(_distance(fps[some][:, None], fps[points][None, :]) <= reach)
        yield some[q], points[p]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of a[i] and b[i]; ``root`` names each position's group by its smallest member."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def shard_links(fps: np.ndarray, home: np.ndarray, reach: int, leaf: int = 256) -> np.ndarray:
    """For each fingerprint of a shard, the position of the first one it is linked to, directly or through others."""
    root, ends, waiting = np.arange(len(fps)), [], 0
    for pair in _links(np.flatnonzero(home), np.arange(len(fps)), fps, reach, leaf):
        ends.append(pair)
        waiting += len(pair[0])
        if waiting > 1 << 20:
            _join(root, *map(np.concatenate, zip(*ends)))
            ends, waiting = [], 0
    if ends:
        _join(root, *map(np.concatenate, zip(*ends)))
    return root


def tree_levels(count: int, shard_rows: int, shards: int = 8, largest: int = 1 << 20) -> int:
    """Levels of the tree that are dealt out for ``count`` fingerprints.

    Every level sends more fingerprints to further shards, so there are no
    more than ``shards`` until each holds its ``largest`` number; the tree goes on inside the shards.
    """
    rows = min(max(shard_rows, count / shards), largest)
    return max(0, int(np.ceil(np.log2(max(1, count) / rows))))


def near_links(prints: DataFrame, bits: int, shard_rows: int = 16384) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fp`` values within ``bits`` differing bits.

    Within a shard a group of k linked values gives k-1 links, not all pairs;
    the components over all shards are those of the full set of pairs. The
    tree is fitted on a sample of fixed size; see :func:`tree_levels` for its depth.
    """
    levels = tree_levels(prints.count(), shard_rows)
    sample = np.array([r.fp for r in prints.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()], np.int64).view(np.uint64)
    nodes = plan_shards(sample, levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            index, shard, home = assign_shards(fps, nodes, bits)
            yield pa.RecordBatch.from_pydict({"shard": shard, "fp": fps[index].view(np.int64), "home": home})

    def link(shard: pa.Table) -> pa.Table:
        fps = shard["fp"].to_numpy().view(np.uint64)
        root = shard_links(fps, shard["home"].to_numpy(), bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": fps[linked].view(np.int64), "b": fps[root[linked]].view(np.int64)})

    dealt = prints.select("fp").mapInArrow(deal, "shard long, fp long, home boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def linked_prints(rows: DataFrame, bits: int) -> DataFrame:
    """``fp``, ``first`` (its smallest id) and ``root`` (the smallest fingerprint reachable over links) of the distinct fingerprints."""
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(prints, bits)).withColumnRenamed("node", "fp")
    return prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` (hex) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Null and empty
    texts have fingerprint 0 and are linked with each other. Equal
    fingerprints are compared once, however many rows share them. A null id is
    kept as it is and never names a component that has other ids.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = linked_prints(rows, bits)
    lowest = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    named = prints.join(lowest, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates, unchanged: the one with the smallest id.

    A null id comes after all others, and rows of a group that share the
    smallest id are told apart by the digest of their text. Rows of different
    groups are all kept, also if they have the same id or none.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    texts = rows.groupBy("fp", "id", "digest").agg(F.count("*").alias("copies"))
    lead = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "digest", "copies")).alias("lead")
    leads = texts.groupBy("fp").agg(lead).join(linked_prints(rows, bits).select("fp", "root"), "fp")
    first = leads.groupBy("root").agg(F.min("lead").alias("lead"))
    first = first.select(F.col("lead.id").alias("_id"), F.col("lead.digest").alias("_digest"), F.col("lead.copies").alias("_copies"))
    first = broadcast_if_small(stored(first, "first-of-group"))
    same = docs[id_col].cast("long").eqNullSafe(F.col("_id")) & (text_digest(docs[text_col]) == F.col("_digest"))
    kept = docs.join(first, same)
    repeated = kept.filter("_copies > 1").dropDuplicates(["_id", "_digest"])
    return kept.filter("_copies = 1").select(docs["*"]).union(repeated.select(docs["*"]))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents"), "doc_id", "text")
