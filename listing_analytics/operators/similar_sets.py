"""Pairs of similar word sets, without comparing all pairs.

Words are put in order from the rarest to the commonest. Two sets of which at
least a share ``similarity`` of all words is common must share one of their
first words in that order, so only these few are joined; common words, which
would bring most sets together, are hardly ever among them. How many words are
needed depends on both sizes, so sets are joined by bands of sizes. Each set
also has a short bitmap: two sets differ in at least as many words as their
bitmaps in bits, which rules out most of the joined pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.sources.workspace import broadcast_if_small, stored

#: Each band of sizes ends at so many times its start.
BAND = 1.25
#: The bitmap has so many numbers of 64 bits.
MAPS = 8
#: Pairs of sets that are compared at once in a task.
AT_ONCE = 1 << 18
#: About so many sets at most are listed together under one word.
TOGETHER = 20_000


def rarest_first(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """``_rare``: the words of each set from the rarest on, with their counts."""
    spread = sets.select("number", F.explode("words").alias("_word")).join(counts, "_word")
    order = F.array_sort(F.collect_list(F.struct("_count", "_word")))
    return spread.groupBy("number").agg(order.alias("_rare"))


def bitmap(words: str, part: int) -> Column:
    """Part of a set's bitmap, in which each word flips one bit."""
    bit = lambda w: F.pmod(F.xxhash64(w), F.lit(64 * MAPS)).cast("int")
    flip = lambda w: F.when(F.floor(bit(w) / 64) == part, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(w) % 64)).otherwise(F.lit(0).cast("bigint"))
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, w: bits.bitwiseXOR(flip(w)))


def close_bitmaps(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Numbers of the sets of two lists that may be similar by their sizes and bitmaps."""
    share = (1 - similarity) / (1 + similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for left, right in zip(batch["left"], batch["right"]):
                ours, theirs = (side.values.to_numpy().reshape(-1, 2 + MAPS).T for side in (left, right))
                for some in np.array_split(ours, ours.shape[1] * theirs.shape[1] // AT_ONCE + 1, axis=1):
                    apart = np.zeros((some.shape[1], theirs.shape[1]), np.uint16)
                    for a, b in zip(some[2:], theirs[2:]):
                        apart += np.bitwise_count((a[:, None] ^ b).view(np.uint64))
                    i, j = np.nonzero(apart <= (some[1][:, None] + theirs[1]) * share + 1e-6)
                    found.append((some[0][i], theirs[0][j]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["left", "right"])

    return compare


def similar_sets(left: DataFrame, right: DataFrame, similarity: float, above: int = 0) -> DataFrame:
    """``left`` and ``right``, the numbers, and ``similarity`` of every pair of sets that is at least so similar.

    Both sides have a ``number`` of its own for each row and distinct ``words``. Pairs of which neither set has more
    than ``above`` words are left out.
    """
    size = F.size("words")
    sizes = [side.select(size.alias("_other")).distinct() for side in (left, right)]
    close = (F.least(size, "_other") >= similarity * F.greatest(size, "_other") - 1e-9) & (F.greatest(size, "_other") > above)
    maps = F.array(*(bitmap("words", i) for i in range(MAPS))).alias("maps")
    left, right = (
        stored(side.filter(size > 0).join(F.broadcast(other), close, "left_semi").select("number", "words", maps), "word-sets")
        for side, other in ((left, sizes[1]), (right, sizes[0]))
    )
    counts = left.select("words").union(right.select("words")).select(F.explode("words").alias("_word")).groupBy("_word").agg(F.count("*").alias("_count"))
    counts = broadcast_if_small(stored(counts, "word-counts"))
    band = lambda n: F.floor(F.log(n / (above + 1)) / F.log(F.lit(BAND)) + 1e-9).cast("int")

    def postings(side: DataFrame, name: str, own: str, other: str) -> DataFrame:
        count = F.size("_rare")
        bands = rarest_first(side, counts).withColumn(own, band(count))
        bands = bands.withColumn(other, F.explode(F.sequence(band(count * (similarity - 1e-6)), band(count / (similarity - 1e-6)))))
        least = F.greatest(count * similarity, F.pow(F.lit(BAND), F.col(other)) * (above + 1))
        needed = F.ceil((count + least) * (similarity / (1 + similarity)) - 1e-4).cast("int")
        first = F.slice("_rare", F.lit(1), F.greatest(count - needed + 1, F.lit(0)))
        kept = bands.filter(F.greatest(own, other) >= 0).join(side.select("number", "maps"), "number")
        entry = F.concat(F.array("number", count.cast("bigint")), "maps").alias("_entry")
        kept = kept.select("number", own, other, entry, F.inline(first))
        kept = kept.withColumn("_block", F.pmod(F.xxhash64("number"), F.floor(F.col("_count") / TOGETHER) + 1))
        return kept.groupBy("_word", own, other, "_block").agg(F.flatten(F.collect_list("_entry")).alias(name)).drop("_block")

    pairs = postings(left, "left", "_l", "_r").join(postings(right, "right", "_r", "_l"), ["_word", "_l", "_r"]).select("left", "right")
    pairs = pairs.mapInArrow(close_bitmaps(similarity), "left bigint, right bigint").distinct()
    pairs = pairs.join(left.select(F.col("number").alias("left"), F.col("words").alias("_a")), "left")
    pairs = pairs.join(right.select(F.col("number").alias("right"), F.col("words").alias("_b")), "right")
    shared = F.size(F.array_intersect("_a", "_b"))
    scored = pairs.select("left", "right", (shared / (F.size("_a") + F.size("_b") - shared)).alias("similarity"))
    return scored.filter(F.col("similarity") >= similarity)
