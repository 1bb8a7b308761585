"""The ids whose short word sets are most like a given one, without comparing sets in pairs.

Two sets meet under each choice of words that is large enough to be all that
they share. Of the sets with one choice, the shortest are the most similar to
any other set with these words, so a choice keeps only its few best ids. The
work thus grows with the number of sets, however many of them are alike.

A set has far more choices than words, so sets are sent instead of choices:
words are put in order from the rarest to the commonest, and a set is filed
under each word that can come first in a choice, with the words after it. The
choices are drawn where both sides meet. Rare words come first so that no word
leads very many sets. Words and choices are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets with more words have too many choices: 12 words have 2,510 of at least half of them.
MOST_WORDS = 12
#: Choices that are compared at once in a task.
AT_ONCE = 1 << 21
#: An id and the size of its set in one number, ordered by size.
SIZE_AT = 56
ID = (1 << SIZE_AT) - 1
#: Words are counted in so many groups, by hash; their order needs no exact counts.
COUNTERS = 1 << 12


def choices(words: int, least: float) -> np.ndarray:
    """A column of 0 and 1 for each choice of at least ``least`` of so many words that has the first one."""
    bits = (np.arange(1, 1 << words, 2)[None, :] >> np.arange(words)[:, None]) & 1
    return bits[:, bits.sum(0) >= least - 1e-9]


def best_ids(keys: np.ndarray, ids: np.ndarray, best: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The smallest of ``ids`` for each key, then the next one of another id, up to ``best``; keys are in order."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    for _ in range(best):
        if not len(keys):
            return
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield keys[start], ids[start]
        taken = np.repeat(ids[start], np.diff(np.append(start, len(keys))))
        left = (ids ^ taken) & ID != 0
        keys, ids = keys[left], ids[left]


def word_counts(*sides: DataFrame) -> np.ndarray:
    """How often the words of each group occur in the sets of all sides."""
    group = lambda w: F.pmod(F.xxhash64(w), F.lit(COUNTERS))
    counts = np.zeros(COUNTERS, np.int64)
    for side in sides:
        for group_of, n in side.select(F.explode(F.transform("words", group)).alias("group")).groupBy("group").count().collect():
            counts[group_of] += n
    return counts


def filed(sets: DataFrame, similarity: float, counts: np.ndarray, parts: int, best: int | None) -> DataFrame:
    """Each set's number and size as ``id`` with the hashes of its ``words`` from each on that can lead a choice.

    Sets with the same leading word share a ``part``. With ``best``, of sets that are equal from a word on only the best ids are kept.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["number"].to_numpy()
            sizes = np.diff(batch["hashes"].offsets.to_numpy())
            hashes = batch["hashes"].flatten().to_numpy()
            ends = np.cumsum(sizes)
            for size in map(int, np.unique(sizes)):
                rows = np.flatnonzero(sizes == size)
                words = hashes[ends[rows, None] - size + np.arange(size)]
                words = np.take_along_axis(words, np.lexsort((words, counts[words % COUNTERS])), axis=1)
                ids = numbers[rows] + (size << SIZE_AT)
                for first in range(size - int(np.ceil(size * similarity - 1e-9)) + 1 if size else 0):
                    left = words[:, first:]
                    found = [(left, ids)]
                    if best:
                        alike = left.sum(1)
                        some, at = np.unique(alike, return_index=True)
                        found = [(left[at[np.searchsorted(some, keys)]], kept) for keys, kept in best_ids(alike, ids, best)]
                    for left, kept in found:
                        cut = pa.array(np.arange(len(left) + 1) * left.shape[1], pa.int32())
                        lists = pa.ListArray.from_arrays(cut, pa.array(left.ravel()))
                        yield pa.RecordBatch.from_arrays([pa.array(left[:, 0] % parts), pa.array(kept), lists], ["part", "id", "words"])

    return sets.select("number", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).mapInArrow(
        file, "part bigint, id bigint, words array<bigint>"
    )


class Filed:
    """The filed sets of one part."""

    def __init__(self, table: pa.Table) -> None:
        lists = table["words"].combine_chunks()
        self.ids = table["id"].to_numpy()
        self.hashes = lists.flatten().to_numpy()
        self.lengths = lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.leading = self.hashes[self.starts]

    def drawn(self, similarity: float, leading: np.ndarray, turn: int, turns: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The choices led by one of the words ``leading``: their hashes, ids and sizes; each turn draws another share of them."""
        kinds = np.where(np.isin(self.leading, leading), (self.ids >> SIZE_AT) << 8 | self.lengths, 0)
        for kind in map(int, np.unique(kinds[kinds > 0])):
            length = kind & 255
            chosen = choices(length, (kind >> 8) * similarity)
            rows = np.flatnonzero(kinds == kind)
            for some in np.array_split(rows, len(rows) * chosen.shape[1] // AT_ONCE + 1):
                keys = self.hashes[self.starts[some, None] + np.arange(length)] @ chosen
                row, column = np.nonzero(keys % turns == turn)
                yield keys[row, column], self.ids[some][row], chosen.sum(0)[column]


def closest(
    keys: np.ndarray, sets: np.ndarray, shared: np.ndarray, listed: list[tuple[np.ndarray, np.ndarray]], similarity: float, best: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers of the ``sets`` that drew the choices ``keys``, with their ``best`` ids among those ``listed`` by choice, and the similarity."""
    pairs = [(sets[:0], sets[:0], np.zeros(0))]
    for known_keys, ids in listed:
        at = np.minimum(np.searchsorted(known_keys, keys), len(known_keys) - 1)
        same = known_keys[at] == keys
        ours, theirs = sets[same], ids[at[same]]
        alike = shared[same] / ((ours >> SIZE_AT) + (theirs >> SIZE_AT) - shared[same])
        enough = alike >= similarity
        pairs.append((ours[enough] & ID, theirs[enough] & ID, alike[enough]))
    numbers, ids, alike = map(np.concatenate, zip(*pairs))
    # Sets of up to 12 words have 90 different similarities, so the place among them fits where sizes stand.
    values, place = np.unique(-alike, return_inverse=True)
    for numbers, ids in best_ids(numbers, ids + (place << SIZE_AT), best):
        yield numbers, ids & ID, -values[ids >> SIZE_AT]


def closest_short_sets(new: DataFrame, known: DataFrame, similarity: float, best: int) -> DataFrame:
    """``number``, ``id`` and ``similarity`` of pairs among which are the ``best`` ids of ``known`` for each set of ``new``.

    Both sides have a ``number`` and distinct ``words``, at most MOST_WORDS; in ``known`` it is the id, which may have
    several sets. Of equally similar ids the smaller are the better.
    """
    total = known.agg(F.sum(F.expr("shiftleft(1L, size(words) - 1)"))).first()[0] or 0
    parts = max(32, 4 * int(total) // AT_ONCE)
    counts = word_counts(new, known)

    def meet(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if ours.num_rows and theirs.num_rows:
            ours, theirs = Filed(ours), Filed(theirs)
            turns = int((1 << theirs.lengths - 1).sum()) // AT_ONCE + 1
            for turn in range(turns):
                drawn = [*theirs.drawn(similarity, ours.leading, turn, turns)]
                listed = [*best_ids(*(np.concatenate(column) for column in [*zip(*drawn)][:2]), best)] if drawn else []
                for keys, sets, shared in ours.drawn(similarity, theirs.leading, turn, turns):
                    found += closest(keys, sets, shared, listed, similarity, best)
        return pa.table([np.concatenate(column) for column in zip(*found)], ["number", "id", "similarity"])

    ours, theirs = filed(new, similarity, counts, parts, None), filed(known, similarity, counts, parts, best)
    return ours.groupBy("part").cogroup(theirs.groupBy("part")).applyInArrow(meet, "number bigint, id bigint, similarity double")
