"""Word vectors from neighbour counts, and the words used most alike.

A word's vector has one dimension for each word seen directly before it and one
for each seen directly after it. Dimensions are named by a 64-bit hash, so no
vocabulary is gathered anywhere: the vectors are one grouped count. Words seen
once have a vector like all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words of a block; each block of words is compared with every other in a task of its own.
BLOCK = 8192


def word_vectors(sentences: DataFrame, words: str) -> DataFrame:
    """``word``, ``contexts`` and ``weights`` of every word in the lists ``words``; weights have length 1 as a vector.

    Empty and null words are skipped, as if their neighbours stood side by
    side. A word that only ever stands alone has an empty vector.
    """
    kept = sentences.select(F.filter(words, lambda w: w != "").alias("_w"))
    beside = lambda side, step: lambda w, i: F.struct(w.alias("word"), F.lit(side).alias("side"), F.get("_w", i + step).alias("other"))
    seen = kept.select(F.inline(F.concat(F.transform("_w", beside("before", -1)), F.transform("_w", beside("after", 1)))))
    counts = seen.groupBy("word", "side", "other").agg(F.count("other").alias("n"))
    entry = F.when(F.col("n") > 0, F.struct(F.xxhash64("side", "other").alias("context"), F.col("n").cast("double").alias("n")))
    vectors = counts.groupBy("word").agg(F.collect_list(entry).alias("_e"), F.sqrt(F.sum(F.col("n").cast("double") ** 2)).alias("_length"))
    return vectors.select("word", F.col("_e.context").alias("contexts"), F.transform("_e.n", lambda n: n / F.col("_length")).alias("weights"))


def entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, context and weight of all vector entries of a table."""
    lists = rows["contexts"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(rows)), sizes), lists.flatten().to_numpy(), rows["weights"].combine_chunks().flatten().to_numpy()


def most_similar(vectors: DataFrame, count: int = 5) -> DataFrame:
    """``word``, ``rank`` (from 1), ``similar_word`` and ``similarity`` of the ``count`` words most like each word.

    The similarity is the exact cosine of the two vectors; words that share no
    context are not listed, ties go to the smaller word. ``vectors`` is a
    stored table with one row per word.

    Every block of words meets every other, and only the best of each meeting
    leave its task. The work grows with the square of the vocabulary, which
    grows far more slowly than the text.
    """
    blocks = 1 + vectors.count() // BLOCK

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("word")
        asks = cell["asks"].to_numpy()
        asked, members = cell.filter(pa.array(asks)), cell.filter(pa.array(~asks))
        rows, contexts, weights = entries(members)
        order = np.argsort(contexts, kind="stable")
        rows, contexts, weights = rows[order], contexts[order], weights[order]
        asking, wanted, shares = entries(asked)
        first, last = np.searchsorted(contexts, wanted), np.searchsorted(contexts, wanted, side="right")
        ends = np.searchsorted(asking, np.arange(len(asked) + 1))
        names, others = asked["word"].to_pylist(), members["word"].to_pylist()
        found = []
        for i, name in enumerate(names):
            scores = np.zeros(len(members))
            for e in range(ends[i], ends[i + 1]):
                here = slice(first[e], last[e])
                scores[rows[here]] += shares[e] * weights[here]
            near = np.flatnonzero(scores)
            # Rounded, so that the order of the additions decides no tie. Members are in the order of their words.
            near = near[np.argsort(-scores[near].round(9), kind="stable")[: count + 1]]
            found += [(name, others[j], min(float(scores[j].round(9)), 1.0)) for j in near if others[j] != name][:count]
        columns = zip(*found) if found else ([], [], [])
        return pa.table(dict(zip(("word", "similar_word", "similarity"), map(pa.array, columns, (pa.string(), pa.string(), pa.float64())))))

    own = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    askers = vectors.select("*", F.lit(True).alias("asks"), own.alias("a"), every.alias("b"))
    members = vectors.select("*", F.lit(False).alias("asks"), every.alias("a"), own.alias("b"))
    found = askers.union(members).groupBy("a", "b").applyInArrow(compare, "word string, similar_word string, similarity double")
    rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("similarity"), "similar_word"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("word", "rank", "similar_word", "similarity")
