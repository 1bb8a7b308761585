"""Text operators against plain-Python versions on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from listing_analytics.llm import mixing, quality_classifier, repeated_bytes, secret_scan, sharding, simhash_dedup

SCHEMA = "doc_id long, text string, lang string, source string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, n) for n in (80, 200, 60, 120)]
    passage = words(rng, 40)
    near = base[1].split(" ")
    near[100] = "changed"
    long = " ".join([words(rng, 3000), passage, "ab " * 200, words(rng, 3000)])
    return [*base, base[0], " ".join(near), f"{base[2]} {passage}", f"{passage} {base[3]}", long, "", None, " ", "short", "é" * 150, "é" * 151]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "en" if i % 3 else None, f"s{i % 2}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_bytes_equal_a_scan_of_all_strings(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        starts = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected[i * 3] = (len(data), int(gone.sum()), starts, hashlib.sha256(kept).hexdigest(), kept)
    found = repeated_bytes.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in found} == expected
    assert sum(r.n_removed for r in found) > 500
    twice = repeated_bytes.remove_repeats(docs.union(docs)).collect()
    assert sorted(map(str, twice)) == sorted(map(str, found + found))
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts):
    def fingerprint(text):
        parts = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i : i + 3]), 42) for i in range(max(1, len(parts) - 2))] if parts else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(docs, "doc_id", "text").collect()}
    assert found == {i * 3: (f"{p:016x}", group[i] * 3) for i, p in enumerate(prints)}
    kept = [r.doc_id for r in simhash_dedup.keep_first(docs.union(docs), "doc_id", "text").collect()]
    assert sorted(kept) == sorted({c for _, c in found.values()})


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    rng = random.Random(11)
    a, b, c, d, e, f = (words(rng, 80) for _ in range(6))
    copy = lambda text: text.upper()  # Case does not change a fingerprint.
    rows = [(None, a), (None, b), (None, b), (None, copy(b)), (7, c), (7, d), (8, copy(d)), (7, copy(c)), (9, e), (3, copy(e)), (9, f), (None, copy(f)), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, (r.text or "").lower()) for r in simhash_dedup.keep_first(docs, "doc_id", "text").collect()]
    expected = [(None, a), (None, b), (7, c), (7, d), (3, e), (9, f), (None, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_shards_of_a_tree_find_all_links():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 1 << 63, 300, np.uint64)
    points = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) for _ in range(4)]))
    nodes = simhash_dedup.plan_shards(points[::3], 3)
    index, shard, home = simhash_dedup.assign_shards(points, nodes, 3)
    assert np.bincount(index[home], minlength=len(points)).tolist() == [1] * len(points)
    together = {(a, b) for s in range(8) for a in index[(shard == s) & home] for b in index[shard == s]}
    close = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3)
    assert len(close) > 2 * len(points)
    assert all((a, b) in together or (b, a) in together for a, b in close)


def leaky_documents(spark):
    """Eight made-up items, of which documents 0 to 7 hold one each and document 8 none."""
    rng = random.Random(4)
    items = [words(rng, 40) for _ in range(8)]
    texts = [f"{words(rng, 30)} {item} {words(rng, 9)}" for item in items] + [words(rng, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def test_shards_are_even_and_reproducible(spark, docs):
    placed = sharding.shard_rows(docs.withColumn("slot", F.lit("clash")), 4, "doc_id").collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard_rows(docs.repartition(5), 4, "doc_id").collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in placed}
    n = spark.range(1000).select(sharding.permuted(F.col("id"), F.lit(1000)).alias("p")).distinct()
    assert n.agg(F.count("*"), F.min("p"), F.max("p")).first()[:] == (1000, 0, 999)
    assert sharding.shard_rows(docs.limit(0), 4, "doc_id").count() == 0


def test_rows_without_a_key_are_spread_over_the_buckets(spark):
    rows = spark.range(600).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.col("id").alias("tie"))
    numbered = sharding.number_rows(rows, "doc_id", F.col("tie")).collect()
    assert sorted(r.row_number for r in numbered) == list(range(600))
    unnamed = [r.row_number for r in numbered if r.doc_id is None]
    assert max(unnamed) - min(unnamed) >= 2 * len(unnamed) * 0.9


def test_mix_meets_weights_and_hands_on_shortages(spark):
    rows = [(i, s, "x" if i % 2 else None) for i, s in enumerate(["a"] * 600 + ["b"] * 300 + ["c"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, part string")
    levels = {"source": F.col("source"), "part": F.col("part")}
    mixed = mixing.mix_sources(docs, F.col("doc_id"), levels, F.lit(10), {"a": 1.0, "b": 2.0, "c": 7.0}, epochs=2)
    used = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert used["c"] == 20
    assert used["b"] == pytest.approx(590, abs=12) and used["a"] == pytest.approx(300, abs=12)
    assert mixed.groupBy("doc_id", "epoch").count().filter("count > 1").count() == 0
    assert mixing.mix_sources(docs.limit(0), F.col("doc_id"), levels, F.lit(10), {}).count() == 0


def test_mix_of_rows_without_ids(spark):
    rng = random.Random(4)
    rows = [(None if i % 4 else i, words(rng, 10), "en", f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    levels = {"source": F.col("source")}
    for ids in (docs, docs.withColumn("doc_id", F.lit(None).cast("long"))):
        mixed = mixing.mix_sources(ids, F.xxhash64("doc_id", "text"), levels, F.lit(10), {}, share=0.5)
        assert [r["count"] for r in mixed.groupBy("source").count().collect()] == [100, 100, 100]


def test_classifier_learns_repetition(spark):
    rng = random.Random(3)
    good = [(i, words(rng, 60), 1) for i in range(150)]
    bad = [(200 + i, " ".join([words(rng, 1)] * 50), 0) for i in range(150)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality").filter(~quality_classifier.held_out("doc_id"))
    weights = quality_classifier.fit_quality(rows.drop("quality"), labels, "doc_id", "text", "quality")
    scored = quality_classifier.score_quality(rows.withColumn("score", F.lit("clash")), "text", weights).filter(quality_classifier.held_out("doc_id")).collect()
    right = [(r.score >= 0.5) == (r.quality == 1) for r in scored]
    assert len(right) > 50 and sum(right) / len(right) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("a " * 600_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(odd, "text", weights).collect())


def test_secrets_are_scanned_once_per_content(spark, tmp_path):
    # The credentials are made up for the test.
    secret = "é token: 'abc=def123' AKIA" + "Q" * 16 + " " + "0f" * 12 + " passwd=ab"
    versions = spark.createDataFrame([(1, secret), (2, None), (3, secret), (None, "API_KEY=xyz12345"), (5, "")], "path long, text string")
    ledger = str(tmp_path / "ledger")
    found = {(r.path, tuple((s.kind, s.start, s.end) for s in r.spans)) for r in secret_scan.scan_versions(versions, "path", "text", ledger).collect()}
    spans = (("assign", 2, 20), ("access", 22, 42), ("hex", 43, 67))
    assert found == {(1, spans), (2, ()), (3, spans), (None, (("assign", 0, 16),)), (5, ())}
    assert spark.read.parquet(ledger).count() == 3
    more = versions.union(spark.createDataFrame([(6, "new")], "path long, text string"))
    assert secret_scan.scan_versions(more, "path", "text", ledger).count() == 6
    assert spark.read.parquet(ledger).count() == 4
