"""Align the tokens of two tokenizers and tell which tokens stand for each other.

Both tokenizers cover the same bytes, so their tokens can be compared by the
byte offsets at which they end. Where both end together a group closes. Long
stretches of one-to-one groups are skipped by comparing both offset arrays at
the current difference of their indices, in steps that double; only irregular
groups are walked token by token, after which the difference is updated.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.sources.workspace import stored
from listing_analytics.sources.tables import read_table

#: Texts longer than this are cut, at a single space between two letters, which no token of either kind crosses.
PIECE = 1 << 18
CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
#: How the byte-level tokenizer splits a text before it merges bytes: English endings, then words, numbers, signs and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Rows of the pair table that are broadcast, the most frequent first.
BROADCAST_PAIRS = 1_000_000
RESULTS = {n: pa.int64() for n in ("n_a", "n_b", "n_groups", "n_links")} | {
    "groups": pa.string(),
    "pairs": pa.list_(pa.int64()),
    "links": pa.list_(pa.int64()),
}
RESULT_TYPE = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, pairs: array<bigint>, links: array<bigint>>"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a piece tokenizer (b), from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        alphabet, model = byte_alphabet(), json.loads(byte_level)["model"]
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if all(c in alphabet for c in token)}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary do not follow the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.a_sizes, self.b_sizes = np.array([len(t) for t in self.a_bytes]), np.array([len(t) for t in self.b_bytes])
        self.a_names, self.b_names = [str(i) for i in range(len(self.a_bytes))], [str(i) for i in range(len(self.b_bytes))]
        self.a_starts = [f"{n}|" for n in self.a_names]

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a space and the text by both tokenizers, or null if the pieces do not spell it; byte-level tokens always do."""
        spaced, b = " " + text, self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != spaced.encode():
            return None
        return self.a.encode_ordinary(spaced), b


@cache
def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """The tokenizers, built once in every Python worker."""
    return TokenizerPair(byte_level, pieces)


def equal_stretch(a: list[int], b: list[int], i: int, j: int) -> int:
    """For how many entries ``a`` from ``i`` on equals ``b`` from ``j`` on: doubling steps forward, then halving ones."""
    start, step = i, 4
    while i < len(a) and a[i : i + step] == b[j : j + step]:
        i, j, step = i + step, j + step, 2 * step
    while step > 1:
        step //= 2
        if i < len(a) and a[i : i + step] == b[j : j + step]:
            i, j = i + step, j + step
    return min(i, len(a)) - start


def common_ends(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int]]:
    """Groups as (tokens of a so far, tokens of b so far, number of one-to-one groups in a row, else 0).

    ``a`` and ``b`` hold the end offset of every token, rising to the same last value.
    """
    i, shift = 0, 0
    while i < len(a):
        if a[i] == b[i + shift]:
            skipped = equal_stretch(a, b, i, i + shift)
            i += skipped
            yield i, i + shift, skipped
            continue
        j = i + shift
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        shift = j - i
        yield i, j, 0


def align(a: list[int], b: list[int], pair: TokenizerPair) -> tuple[list[str], np.ndarray]:
    """The groups of the tokens of one text as text, and the links as first id times 2^32 plus second id.

    A link joins two tokens whose bytes overlap: one for every offset at which a token of either kind ends.
    """
    a_ids, b_ids = np.array(a), np.array(b)
    a_ends, b_ends = pair.a_sizes[a_ids].cumsum(), pair.b_sizes[b_ids].cumsum()
    a_starts, b_names = list(map(pair.a_starts.__getitem__, a)), list(map(pair.b_names.__getitem__, b))
    groups, i, j = [], 0, 0
    for a_next, b_next, single in common_ends(a_ends.tolist(), b_ends.tolist()):
        if single:
            groups += map(add, a_starts[i:a_next], b_names[j:b_next])
        else:
            groups.append(f"{''.join(a_starts[i:a_next])[:-1].replace('|', ',')}|{','.join(b_names[j:b_next])}")
        i, j = a_next, b_next
    ends = np.concatenate([a_ends, b_ends])
    ends.sort(kind="stable")
    ends = ends[np.append(True, ends[1:] != ends[:-1])]
    return groups, (a_ids[a_ends.searchsorted(ends)] << 32) + b_ids[b_ends.searchsorted(ends)]


def pieces(text: str) -> Iterator[str]:
    """The text, cut at spaces between letters if it is very long; the spaces at the cuts are left out."""
    start = 0
    while len(text) - start > PIECE and (cut := CUT.search(text, start + PIECE)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def align_text(text: str, pair: TokenizerPair, digest: bool) -> dict:
    """One result of :func:`align_texts`."""
    sizes, codes, counts, written, parts = np.zeros(4, np.int64), [], [], hashlib.sha256(), []
    for number, piece in enumerate(pieces(text) if text else ()):
        ids = pair.encode(piece)
        if ids is None:
            return align_text("", pair, digest)
        groups, links = align(*ids, pair)
        sizes += len(ids[0]), len(ids[1]), len(groups), len(links)
        line = ";" * (number > 0) + ";".join(groups)
        written.update(line.encode()) if digest else parts.append(line)
        found = np.unique(links, return_counts=True)
        codes.append(found[0])
        counts.append(found[1])
    result = dict(zip(("n_a", "n_b", "n_groups", "n_links"), sizes.tolist()))
    if len(codes) > 1:
        together, places = np.unique(np.concatenate(codes), return_inverse=True)
        codes, counts = [together], [np.bincount(places, np.concatenate(counts)).astype(np.int64)]
    result["groups"] = written.hexdigest() if digest and sizes[0] else "".join(parts)
    return result | {"pairs": codes[0] if codes else np.array([], np.int64), "links": counts[0] if codes else np.array([], np.int64)}


def align_texts(docs: DataFrame, text_col: str, byte_level: str, pieces_file: str, digest: bool = False) -> DataFrame:
    """Add the alignment of both tokenizers' tokens of a space and the text to every row.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    links. ``groups`` lists the ids of each group, such as ``12,7|9;3|4``, or
    with ``digest`` the SHA-256 of that. ``pairs`` holds the distinct linked
    ids (first id times 2^32 plus second id) and ``links`` how often each is
    linked. Texts that are null, empty or not spelled by the tokens have
    zeros, '' and empty lists. The tokenizer files are read on the driver and
    sent to the tasks. Input columns named like the results are replaced.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = tokenizer_pair(*files.value)
        for texts in batches:
            found = [align_text(t.as_py() or "", pair, digest) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[n] for f in found], t) for n, t in RESULTS.items()], list(RESULTS))

    rows = docs.withColumn("_found", F.arrow_udf(run, RESULT_TYPE)(F.col(text_col)))
    return rows.withColumns({n: F.col(f"_found.{n}") for n in RESULTS}).drop("_found")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` is linked in all rows, and whether no other pair of its second id is linked more often."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "links")).alias("_e")).groupBy(F.col("_e.pairs").alias("pair"))
    counts = stored(counts.agg(F.sum("_e.links").alias("count")), "linked-pairs")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(second.alias("_b")).agg(F.max("count").alias("_highest"))
    return counts.join(highest, second == F.col("_b")).select("pair", "count", (F.col("count") == F.col("_highest")).alias("best"))


def split_by_count(counts: DataFrame, rows: int) -> tuple[DataFrame, DataFrame | None]:
    """The most frequent pairs, at most ``rows`` of them, and the rest, or null if nothing is left."""
    power = F.floor(F.log2("count")).cast("int")
    sizes = sorted(((r.p, r.n) for r in counts.groupBy(power.alias("p")).agg(F.count("*").alias("n")).collect()), reverse=True)
    kept = [p for (p, _), total in zip(sizes, accumulate(n for _, n in sizes)) if total <= rows]
    if len(kept) == len(sizes):
        return counts, None
    limit = F.lit(kept[-1] if kept else 64)
    return counts.filter(power >= limit), counts.filter(power < limit)


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best``, the links whose pair is the best of its second id, and ``count_sum``, the sum of the links' counts.

    ``aligned`` has a unique ``_row``. Frequent pairs, which occur in nearly
    every row, are looked up in a broadcast table of bounded size; only rare ones are shuffled, if there are
    more pairs than that.
    """
    frequent, rest = split_by_count(counts, BROADCAST_PAIRS)
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "links")).alias("_e")).select("_row", F.col("_e.pairs").alias("pair"), F.col("_e.links").alias("_n"))
    found = links.join(F.broadcast(frequent), "pair")
    if rest is not None:
        found = found.union(links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rest, "pair"))
    sums = found.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("_n")).otherwise(0)).alias("n_best"), F.sum(F.col("_n") * F.col("count")).alias("count_sum")
    )
    return aligned.join(sums, "_row", "left").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in every document.

    ``tokenizers`` is the folder with both files, by default the one that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    aligned = align_texts(docs, "text", f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True)
    aligned = stored(aligned.drop("text").withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    result = with_link_counts(aligned, stored(pair_counts(aligned), "pair-counts"))
    return result.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
