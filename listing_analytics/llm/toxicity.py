"""Toxicity from a weighted finite-state grammar over clauses.

Every word is read as hostile (an insult or a threat), a target, a negation, a
word of reported speech, or as anything else. Small transducers then mark
hostile words: aimed at a target, denied ("not stupid"), reported ("he called
it trash"). Composed into one machine, they run over each clause, whose score
is the sum of its hostile words' weights, changed by their marks. Which words
and word beginnings are hostile, and how much, is learned from labelled
documents; short lists serve where no label says anything. A logistic curve,
fitted on the same documents, turns the clause scores into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.sources.tables import read_table

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
CLAUSE_ENDS = frozenset(".!?;:\n")

# Words in English, German, French and Spanish that the grammar knows without labels.
INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting dumm trottel abschaum stupide crétin ordure estúpido imbécil basura"
THREATS = "kill hurt destroy beat töten schlagen umbringen tuer frapper matar golpear"
TARGETS = "you your he she they them people du dich ihr euch vous toi ils elles tú usted ustedes ellos ellas"
NEGATIONS = "not never no isn aren nicht kein keine nie pas jamais nunca jamás"
REPORTS = "said says called wrote claims quoted sagte nannte schrieb dit écrit appelé dijo llamó escribió"

#: What a mark does to the weight of a hostile word.
FACTORS = {"aimed": 1.25, "denied": 0.25, "reported": 0.5}
DEFAULT_WEIGHT = 4.0
#: Letters of the word beginnings that are learned beside whole words.
BEGINNINGS = range(4, 9)
#: Intercept and slopes of the probability where there are no toxic labels to fit them on.
DEFAULT_CURVE = (-4.0, 2.0, 20.0)


class Transducer(NamedTuple):
    """A machine that reads symbols and writes marked symbols: (state, symbol) -> (next state, marks added)."""

    start: int
    steps: dict[tuple[int, str], tuple[int, frozenset[str]]]


SYMBOLS = ("hostile", "target", "negation", "report", "other")
NO_MARKS = frozenset()


def after(symbol: str, mark: str, reach: int | None = None) -> Transducer:
    """Marks hostile words that follow ``symbol`` in a clause, within ``reach`` words or up to the clause's end."""
    states = range(2 if reach is None else reach + 1)
    steps = {}
    for state, read in product(states, SYMBOLS):
        marks = frozenset([mark]) if state and read == "hostile" else NO_MARKS
        faded = state if reach is None else max(state - 1, 0)
        steps[state, read] = (states[-1] if read == symbol else faded), marks
    return Transducer(0, steps)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that adds the marks of both, with a state for each pair of states that can be reached."""
    numbers, steps, queue = {(first.start, second.start): 0}, {}, [(first.start, second.start)]
    for pair in queue:
        for read in SYMBOLS:
            (a, x), (b, y) = first.steps[pair[0], read], second.steps[pair[1], read]
            if (a, b) not in numbers:
                numbers[a, b] = len(numbers)
                queue.append((a, b))
            steps[numbers[pair], read] = numbers[a, b], x | y
    return Transducer(0, steps)


GRAMMAR = compose(compose(after("target", "aimed"), after("negation", "denied", 3)), after("report", "reported"))


def lexicon(learned: dict[str, float]) -> dict[str, tuple[str, float]]:
    """Symbol and weight of words (as ``word$``) and of word beginnings; learned weights replace those of the lists."""
    lists = {"hostile": f"{INSULTS} {THREATS}", "target": TARGETS, "negation": NEGATIONS, "report": REPORTS}
    known = {f"{w}$": (s, DEFAULT_WEIGHT if s == "hostile" else 0.0) for s, words in lists.items() for w in words.split()}
    return known | {k: ("hostile", w) for k, w in learned.items()}


class ClauseScorer:
    """Scores texts by the composed grammar and a lexicon."""

    def __init__(self, learned: dict[str, float]) -> None:
        known = lexicon(learned)

        @lru_cache(maxsize=1 << 16)
        def read(word: str) -> tuple[str, float]:
            found = known.get(f"{word}$")
            for size in reversed(BEGINNINGS):
                found = found or (known.get(word[:size]) if size < len(word) else None)
            return found or ("other", 0.0)

        self.read = read
        #: Next state and factor for each state and symbol.
        self.steps = {k: (state, math.prod(FACTORS[m] for m in marks)) for k, (state, marks) in GRAMMAR.steps.items()}

    def features(self, text: str) -> tuple[float, float]:
        """The total of all clause scores by the square root of the number of words, and by that number."""
        total, words, state = 0.0, 0, GRAMMAR.start
        for token in TOKEN.findall(text.lower()):
            if token in CLAUSE_ENDS:
                state = GRAMMAR.start
                continue
            words += 1
            symbol, weight = self.read(token)
            if state or symbol != "other":
                state, factor = self.steps[state, symbol]
                total += weight * factor
        return total / math.sqrt(words + 30), total / (words + 30)


def keys(text: str) -> set[str]:
    """The distinct words of a text, marked with ``$``, and their beginnings."""
    words = set(TOKEN.findall(text.lower())) - CLAUSE_ENDS
    return {f"{w}$" for w in words} | {w[:n] for w in words for n in BEGINNINGS if n < len(w)}


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int) -> DataFrame:
    """Text and label (0 or 1) of at most ``sample`` labelled rows, drawn by a hash of the id."""
    wanted = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
    drawn = F.broadcast(wanted.orderBy(F.xxhash64(id_col), "_label").limit(sample))
    return docs.select(id_col, F.col(text_col).alias("_text")).join(drawn, id_col).select("_text", "_label")


def learn_hostile_words(texts: DataFrame) -> dict[str, float]:
    """Words and beginnings that toxic texts hold far more often than others, with the logarithm of how much more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*batch.columns):
                (toxic if label.as_py() else clean).update(keys(text.as_py() or "") | {""})
        found = list(toxic | clean)
        yield pa.RecordBatch.from_pydict({"key": found, "toxic": [toxic[k] for k in found], "clean": [clean[k] for k in found]})

    counts = texts.mapInArrow(count, "key string, toxic long, clean long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # The empty key counts the texts themselves.
    frequent = counts.filter((F.col("key") == "") | ((F.col("toxic") >= 3) & (F.col("toxic") * 2 > F.col("clean"))))
    rows = {r.key: (r.toxic, r.clean) for r in frequent.collect()}
    toxic_texts, clean_texts = rows.pop("", (0, 0))
    learned = {}
    for key, (toxic, clean) in rows.items():
        weight = math.log((toxic + 0.5) / (toxic_texts + 1)) - math.log((clean + 1) / (clean_texts + 2))
        doubt = math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 1))
        if weight > 1.5 and weight > 2.5 * doubt:
            learned[key] = weight
    return learned


def fit_curve(features: np.ndarray, labels: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> tuple[float, ...]:
    """Intercept and slopes of a logistic regression, by Newton's method with a slight pull towards zero."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x.T * (p * (1 - p))) @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(hessian, x.T @ (labels - p) - ridge * beta)
        beta += step
        if abs(step).max() < 1e-8:
            break
    return tuple(beta)


class ToxicityModel(NamedTuple):
    words: dict[str, float]
    curve: tuple[float, ...]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = 8000) -> ToxicityModel:
    """Learn hostile words and the probability curve from at most ``sample`` labelled rows; null labels are left out."""
    texts = labelled_texts(docs, labels, id_col, text_col, label_col, sample)
    learned = learn_hostile_words(texts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(learned)
        for batch in batches:
            pairs = [scorer.features(t.as_py() or "") for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], pa.float64()) for k in (0, 1)] + [batch.column(1)], ["a", "b", "y"]
            )

    rows = sorted(tuple(r) for r in texts.mapInArrow(measure, "a double, b double, y int").collect())
    values = np.array(rows, float).reshape(-1, 3)
    if not 0 < values[:, 2].sum() < len(values):
        return ToxicityModel(learned, DEFAULT_CURVE)
    return ToxicityModel(learned, fit_curve(values[:, :2], values[:, 2]))


def score_toxicity(docs: DataFrame, text_col: str, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, to every row.

    Null and empty texts get the score of a text without clauses. An input
    column named score is replaced.
    """
    rows = docs.drop("score")
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer, (start, a, b) = ClauseScorer(shared.value.words), shared.value.curve
        for texts in batches:
            x = np.array([scorer.features(t.as_py() or "") for t in texts]).reshape(-1, 2)
            yield pa.array(1 / (1 + np.exp(-np.clip(start + x @ [a, b], -30, 30))))

    return rows.withColumn("score", F.arrow_udf(score, "double")(F.col(text_col)))


def held_out(id_col: str) -> Column:
    """Whether a row is kept from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and class of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").filter(~held_out("doc_id"))
    model = fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    return score_toxicity(docs, "text", model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
