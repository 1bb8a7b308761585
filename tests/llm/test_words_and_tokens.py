"""Periodic runs, token alignment and toxicity against plain-Python versions, on rows made up for the tests."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listing_analytics.llm import periodic_runs, token_alignment, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def all_runs(items, exponent=2):
    """Every maximal repetition, by comparing all items at every distance."""
    found = {}
    for period in range(1, len(items) // 2 + 1):
        i = 0
        while i + period < len(items):
            j = i
            while j + period < len(items) and items[j] == items[j + period]:
                j += 1
            if j - i + period >= exponent * period:
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_comparison_at_every_distance():
    rng = random.Random(3)
    for _ in range(3000):
        size, letters = rng.randint(0, 70), rng.choice([1, 2, 3, 5])
        items = [rng.randrange(letters) for _ in range(size)]
        if size > 4 and rng.random() < 0.6:
            start = rng.randrange(size)
            period = 1 + rng.randrange(1 + (size - start) // 2)
            items = [items[i] if i < start else items[start + (i - start) % period] for i in range(size)]
        finder = periodic_runs.RunFinder()
        finder.extend(items[: size // 2])
        finder.extend(items[size // 2 :])
        assert finder.runs() == all_runs(items)


def test_collapsed_texts(spark):
    texts = ["x " + "go on " * 9 + "end", "a b  c\td", "no " * 5, "no " * 6, "", None, " \n", "word " * 50_000]
    docs = spark.createDataFrame([(i % 6, t, i) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    found = {r.text: r for r in periodic_runs.find_runs(docs, "text").collect()}
    assert found[texts[0]].collapsed == "x go on end" and [tuple(r) for r in found[texts[0]].runs] == [(1, 18, 2)]
    assert found[texts[1]].collapsed == "a b c d" and found[texts[1]].words == 3
    assert found[texts[2]].runs == [] and found[texts[3]].collapsed == "no" == found[texts[3]].text[:2]
    assert all(found[t].collapsed == "" and found[t].runs == [] and found[t].words == 0 for t in ("", None, " \n"))
    assert found[texts[7]].collapsed == "word"
    report = periodic_runs.run_report(docs).collect()
    assert sorted((r.n_runs, r.length, r.period, r.exponent_milli) for r in report if r.n_runs) == [(1, 6, 1, 6000), (1, 18, 2, 9000), (1, 50_000, 1, 50_000_000)]
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_common_ends_close_every_group():
    rng = random.Random(4)
    for _ in range(3000):
        ends = sorted(rng.sample(range(1, 130), rng.randint(1, 60)))
        kept = rng.choice([(1, 1), (0.95, 0.97), (0.5, 0.6)])
        a, b = ([e for e in ends if e == ends[-1] or rng.random() < k] for k in kept)
        groups, i, j = [], 0, 0
        for a_next, b_next, single in token_alignment.common_ends(a, b):
            groups += [(i + k + 1, j + k + 1) for k in range(single)] or [(a_next, b_next)]
            i, j = a_next, b_next
        assert groups == [(a.index(e) + 1, b.index(e) + 1) for e in sorted(set(a) & set(b))]


needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


@pytest.fixture(scope="module")
def files():
    return f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"


@needs_tokenizers
def test_links_equal_overlaps_of_all_tokens(spark, files):
    with open(files[0]) as a, open(files[1], "rb") as b:
        pair = token_alignment.TokenizerPair(a.read(), b.read())
    texts = ["The cat's pyjamas, unbelievable!", "naïve – 猫 \U0001f600", "<|endoftext|> <s> x", "two  spaces", "▁", "", None, "aa bb " * 60_000, "The cat's pyjamas, unbelievable!"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    aligned = token_alignment.align_texts(docs, "text", *files).withColumn("_row", F.col("doc_id")).cache()
    found = {r.doc_id: r for r in aligned.collect()}
    links, expected = Counter(), {}
    for i, text in enumerate(texts):
        ids = pair.encode(text) if text else None
        if ids is None:
            assert (found[i].n_a, found[i].n_b, found[i].groups, found[i].pairs) == (0, 0, "", [])
            continue
        spans = []
        for tokens, sizes in zip(ids, (pair.a_sizes, pair.b_sizes)):
            ends = [0]
            for t in tokens:
                ends.append(ends[-1] + int(sizes[t]))
            spans.append(list(zip(tokens, ends, ends[1:])))
        near = 4  # overlapping tokens of these texts are never further apart in their order, shifts aside
        overlaps, low = [], 0
        for t, start, end in spans[0]:
            while spans[1][low][2] <= start:
                low += 1
            overlaps += [(t, u) for u, s, e in spans[1][low : low + 4 * near] if s < end and e > start]
        expected[i] = overlaps
        links.update(overlaps)
        assert (found[i].n_a, found[i].n_b, found[i].n_links) == (len(ids[0]), len(ids[1]), len(overlaps))
        groups = [g.split("|") for g in found[i].groups.split(";")]
        assert len(groups) == found[i].n_groups
        assert [",".join(side) for side in zip(*groups)] == [",".join(map(str, tokens)) for tokens in ids]
    assert len(expected) == 6 and found[4].n_a == 0
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    wanted = {i: (sum(links[p] == best[p[1]] for p in o), sum(links[p] for p in o)) for i, o in expected.items()}
    for limit in (1_000_000, 12):
        token_alignment.BROADCAST_PAIRS, before = limit, token_alignment.BROADCAST_PAIRS
        counted = token_alignment.with_link_counts(aligned, token_alignment.pair_counts(aligned).cache()).collect()
        token_alignment.BROADCAST_PAIRS = before
        assert {r.doc_id: (r.n_best, r.count_sum) for r in counted} == {i: wanted.get(i, (0, 0)) for i in range(len(texts))}
    assert token_alignment.align_texts(docs.limit(0), "text", *files).count() == 0


def test_marks_change_what_an_insult_weighs():
    scorer = toxicity.ClauseScorer({})
    plain = scorer.features("that one is an idiot")[0]
    assert scorer.features("and you are an idiot")[0] == pytest.approx(1.25 * plain)
    assert scorer.features("that is not an idiot")[0] == pytest.approx(0.25 * plain)
    assert scorer.features("someone said also idiot ")[0] * 34**0.5 == pytest.approx(0.5 * plain * 35**0.5)
    assert scorer.features("it is not. an idiot")[0] == pytest.approx(plain)
    assert scorer.features("") == (0, 0)


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    # Made-up hostile words, so that only the labels can tell.
    rows = [(i, " ".join(rng.sample([word() for _ in range(40)] + ["zorkel", "vuntari"] * 2 * (i % 3 == 0), 40)), i % 3 == 0) for i in range(600)]
    rows += [(1000, None, True), (1001, "", False), (1002, "quiet " * 100_000 + "zorkel", None)]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, None if y is None else int(y)) for i, _, y in rows if i % 2], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, "text", model).collect()}
    right = [(scores[i] >= 0.3) == y for i, _, y in rows[:600] if i % 2 == 0]
    assert len(scores) == len(rows) and sum(right) / len(right) > 0.95
    assert scores[1000] == scores[1001] and scores[1002] < 0.3
    untrained = toxicity.fit_toxicity(docs, labels.limit(0), "doc_id", "text", "toxic")
    assert untrained == ({}, toxicity.DEFAULT_CURVE)
    assert toxicity.score_toxicity(docs.limit(0), "text", untrained).count() == 0
