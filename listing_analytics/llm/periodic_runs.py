"""Periodic runs: stretches of words that repeat with a fixed period, found while a text is read.

The finder reads a text word by word. Whenever an aligned block of a power of
two words is complete, it becomes a catcher: later words whose last ``size``
words equal the block, at a distance of about two to four block sizes, show
that the text repeats at that distance. The match is then followed to its left
end at once and to its right end as words arrive, so all squares (a stretch
followed by itself) of one period merge into one run. Blocks get exact names
from the names of their halves, so no hash can lead to a false match, and a
word whose last words equal no earlier block costs only a few lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT_TYPE = "struct<words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class RunFinder:
    """Finds the maximal runs of a sequence that is appended to item by item."""

    def __init__(self) -> None:
        self.items: list = []
        #: Names of blocks by the names of their halves, and the names of the aligned blocks in order, per size.
        self.names: list[dict] = []
        self.blocks: list[list[int]] = []
        #: Names of the stretches that equal a completed block, by their end, until the next stretch of that size is read.
        self.recent: list[dict[int, int]] = []
        #: Period of every repetition that reaches the newest item, and where it starts.
        self.open: dict[int, int] = {}
        self.closed: dict[tuple[int, int], int] = {}

    def extend(self, items: Iterable) -> None:
        """Append all ``items``."""
        known, repeats = self.items, self.open
        for item in items:
            i = len(known)
            known.append(item)
            if repeats:
                for period in [p for p in repeats if known[i - p] != item]:
                    self._close(period, i)
            if i and known[i - 1] == item:
                self._catch(i - 1, 1, 1)
            if i > 1 and known[i - 2] == item:
                self._catch(i - 2, 2, 1)
            if i:
                self._compare_suffixes(i)

    def _compare_suffixes(self, i: int) -> None:
        """Look up the last 2, 4, 8 ... items among the completed blocks, then complete those that end at ``i``."""
        size, level, end = 2, 0, i + 1
        left, name = self.items[i - 1], self.items[i]
        while True:
            if level == len(self.names):
                self.names.append({})
                self.blocks.append([])
                self.recent.append({})
            names = self.names[level]
            if end % size:
                name = names.get((left, name))
                if name is None:
                    return
            else:
                name = names.setdefault((left, name), len(names))
                self.blocks[level].append(name)
            self.recent[level][end] = name
            blocks, start = self.blocks[level], end - size
            first = max((start - 4 * size + 1) // size + 1, 0)
            for block in range(first, (start - 2 * size + 1) // size + 1):
                if blocks[block] == name:
                    self._catch(block * size, start - block * size, size)
            left = self.recent[level].pop(end - size, None)
            if left is None:
                return
            size, level = 2 * size, level + 1

    def _catch(self, start: int, period: int, size: int) -> None:
        """Open the repetition of ``period`` that holds the item at ``start``, unless it is open or has a smaller period."""
        if period in self.open or any(p <= size and p < period and s <= start for p, s in self.open.items()):
            return
        items = self.items
        while start and items[start - 1] == items[start - 1 + period]:
            start -= 1
        self.open[period] = start

    def _close(self, period: int, end: int) -> None:
        start = self.open.pop(period)
        if end - start >= 2 * period:
            self.closed[start, end] = min(period, self.closed.get((start, end), period))

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run so far that holds a square, in order."""
        found = dict(self.closed)
        for period, start in self.open.items():
            if len(self.items) - start >= 2 * period:
                key = start, len(self.items)
                found[key] = min(period, found.get(key, period))
        return sorted((start, end - start, period) for (start, end), period in found.items())


def text_runs(text: bytes, min_length: int, min_exponent: int) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs that are long enough, and the words outside the repetitions, joined by single spaces."""
    words = text.split()
    finder = RunFinder()
    finder.extend(words)
    runs = [r for r in finder.runs() if r[1] >= max(min_length, min_exponent * r[2])]
    if not runs:
        return len(words), runs, b" ".join(words)
    keep = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return len(words), runs, b" ".join(w for w, k in zip(words, keep) if k)


def find_runs(docs: DataFrame, text_col: str, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Add the number of ``words``, the ``runs`` and the ``collapsed`` text to every row.

    Words are separated by ASCII white space. A run is a stretch of words with
    smallest period q, of at least ``min_length`` words and ``min_exponent``
    times q, that no neighbouring word extends. The collapsed text keeps the
    first q words of each run, unless another run repeats them. Null and empty texts have no words, no
    runs and an empty collapsed text. Rows are judged one by one, so repeated
    rows and ids do no harm. Input columns named like the results are replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [text_runs(t.as_py() or b"", min_length, min_exponent) for t in texts]
            runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in f[1]] for f in found], pa.list_(RUN_TYPE))
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), runs, pa.array([f[2].decode() for f in found], pa.string())],
                ["words", "runs", "collapsed"],
            )

    rows = docs.withColumn("_found", F.arrow_udf(run, RESULT_TYPE)(F.col(text_col).cast("binary")))
    return rows.withColumns({n: F.col(f"_found.{n}") for n in ("words", "runs", "collapsed")}).drop("_found")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for every document."""
    found = find_runs(docs.select("doc_id", "text"), "text")
    # The longest run: greatest length, then smallest start and period.
    order = F.transform("runs", lambda r: F.struct(r.length.alias("l"), (-r.start).alias("s"), (-r.period).alias("p")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    longest = F.col("_longest")
    return found.withColumn("_longest", F.array_max(order)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-longest.s).alias("start"),
        longest.l.alias("length"),
        (-longest.p).alias("period"),
        F.floor(F.lit(1000) * longest.l / -longest.p).cast("bigint").alias("exponent_milli"),
        _digest(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")).alias("runs_sha256"),
        _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
