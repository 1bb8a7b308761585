"""Document quality from learned subword embeddings.

A document is the average of learned vectors for its words, for pairs of
neighbouring words and for the byte n-grams inside words, hashed into a fixed
number of buckets, with a softmax over the two classes on top. Embeddings and output weights are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled rows.
Because the average is linear, scoring needs one number per bucket: what its
vector adds to the log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.byte_hash import WindowHasher
from listing_analytics.sources.tables import read_table

BITS = 17
NGRAMS = (3, 4, 5)
PIECE = 1 << 19
#: Zero vectors averaged in with each text, so a handful of words is no strong evidence.
PADDING = 40


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buffers of about PIECE bytes with the start and the document index of each text piece in them.

    Long texts are cut at a space. Every piece begins with a space and the
    buffer ends with one, so all words are framed by white space.
    """
    parts, owners, size = [], [], 0

    def packed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        return np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8), starts, np.array(owners)

    for owner, text in enumerate(texts):
        at = 0
        while at < len(text) or not at:
            end = at + PIECE
            if end < len(text):
                end = max(text.rfind(b" ", at, end), at) + 1 if b" " in text[at + 1 : end] else end
            parts.append(text[at:end])
            owners.append(owner)
            size += end - at if end <= len(text) else len(text) - at
            at = max(end, 1)
            if size >= PIECE:
                yield packed()
                parts, owners, size = [], [], 0
    if parts:
        yield packed()


def _tokens(data: np.ndarray, hasher: WindowHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and buckets of the words, of the word pairs, then of the n-grams of each size.

    A pair's hash is the exclusive or of its words', so all immediate
    repetitions share one bucket, whatever the word. An n-gram may begin or end with the white space around a word, which marks
    the word's edge, but has none inside.
    """
    blank = data <= 32
    data = np.where(blank, 32, data).astype(np.uint8)
    hasher.load(data)
    shift = np.uint64(64 - BITS)
    edges = np.flatnonzero(blank)
    start, end = edges[:-1] + 1, edges[1:]
    start, end = start[end > start], end[end > start]
    words = hasher.between(start, end)
    yield start, (words >> shift).astype(np.int64)
    yield start[1:], ((words[1:] ^ words[:-1]) >> shift).astype(np.int64)
    blanks = np.concatenate([[0], np.cumsum(blank)])
    for n in NGRAMS:
        spots = np.flatnonzero(blanks[n - 1 : -1] == blanks[1 : len(blanks) - n + 1])
        yield spots, (hasher.rolling(n)[spots] >> shift).astype(np.int64)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's words and n-grams and the share of each."""
    counts = np.zeros(1 << BITS)
    hasher = WindowHasher()
    for data, _, _ in _pieces([text]):
        for _, buckets in _tokens(data, hasher):
            counts += np.bincount(buckets, minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (counts[found] / (PADDING + counts.sum())).astype(np.float32)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 1) -> np.ndarray:
    """Fit embeddings and softmax on (buckets, shares, class) and return each bucket's log-odds; the last entry is the bias.

    A step is divided by the sum of squared shares, so documents of any length
    move their average equally far. Without rows all log-odds are 0.
    """
    rng = np.random.default_rng(seed)
    vectors = (rng.random((1 << BITS, size), np.float32) - 0.5) / size
    out, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            buckets, share, label = rows[i]
            hidden = share @ vectors[buckets]
            z = hidden @ out + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = out @ error
            out -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            if len(share):
                vectors[buckets] -= np.outer(share * (step / (share @ share)), back)
    odds = out[:, 1] - out[:, 0]
    return np.append(vectors @ odds, bias[1] - bias[0]).astype(np.float32)


def log_odds(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The log-odds of class 1 for each text: the mean over all its tokens, plus the bias."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    hasher = WindowHasher()
    for data, starts, owners in _pieces(texts):
        values, tokens = np.zeros(len(data)), np.zeros(len(data))
        for spots, buckets in _tokens(data, hasher):
            values[spots] += weights[buckets]
            tokens[spots] += 1
        np.add.at(total, owners, np.add.reduceat(values, starts))
        np.add.at(count, owners, np.add.reduceat(tokens, starts))
    return total / (PADDING + count) + weights[-1]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = 3000) -> np.ndarray:
    """Train on at most ``sample`` labelled rows, drawn by a hash of the id; rows with a null label are left out."""
    wanted = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("_label"))
    drawn = F.broadcast(wanted.orderBy(F.xxhash64(id_col), "_label").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                buckets, shares = features(text.as_py() or b"")
                yield pa.RecordBatch.from_pydict({"b": [buckets.tobytes()], "s": [shares.tobytes()], "y": pa.array([label.as_py()], pa.int32())})

    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("_text")).join(drawn, id_col)
    rows = texts.select("_text", "_label").mapInArrow(run, "b binary, s binary, y int").collect()
    rows.sort(key=lambda r: (bytes(r.b), bytes(r.s), r.y))
    return train([(np.frombuffer(r.b, np.int32), np.frombuffer(r.s, np.float32), r.y) for r in rows])


def score_quality(docs: DataFrame, text_col: str, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of class 1, to every row from its whole text.

    Null and empty texts get the score of the bias alone. An input column
    named score is replaced.
    """
    rows = docs.drop("score")
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(1 / (1 + np.exp(-log_odds([t.as_py() or b"" for t in texts], shared.value))))

    scored: Column = F.arrow_udf(score, "double")(F.col(text_col).cast("binary"))
    return rows.withColumn("score", scored)


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more by a classifier learned from ``labelled`` texts and their ``labels``."""
    weights = fit_quality(labelled, labels, "doc_id", "text", "quality")
    scored = score_quality(docs.withColumn("_row", F.struct(*docs.columns)), "text", weights)
    return scored.filter(F.col("score") >= 0.5).select("_row.*")


def held_out(id_col: str) -> Column:
    """Whether a row is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and class of every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").filter(~held_out("doc_id"))
    weights = fit_quality(docs, labels, "doc_id", "text", "quality")
    return score_quality(docs, "text", weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
