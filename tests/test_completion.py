"""Word vectors and title completion against plain counts."""

import hashlib
from collections import Counter, defaultdict
from math import sqrt

import pytest

from listing_analytics.operators import word_vectors
from listing_analytics.plans import completion, enrich


def neighbour_vectors(titles):
    """Counted neighbours of every word, as vectors of length 1."""
    counts = defaultdict(Counter)
    for title in titles:
        title = [w for w in title if w]
        for i, word in enumerate(title):
            counts[word].update([("before", w) for w in title[i - 1 : i] if i] + [("after", w) for w in title[i + 1 : i + 2]])
    return {w: {c: n / sqrt(sum(m * m for m in v.values())) for c, n in v.items()} for w, v in counts.items()}


@pytest.mark.parametrize("block", [word_vectors.BLOCK, 90])
def test_similar_words_equal_all_pairs(spark, small, odd, scratch, monkeypatch, block):
    monkeypatch.setattr(word_vectors, "BLOCK", block)
    for n, tables in enumerate((small, odd)):
        vectors = neighbour_vectors(r.title_tokens for r in enrich.title_tokens(spark, tables).collect())
        found = defaultdict(list)
        for r in completion.similar_title_words(spark, tables, f"{scratch}/{n}").collect():
            found[r.word].append((r.rank, r.similar_word, r.similarity))
        for word, vector in vectors.items():
            near = {o: sum(x * other.get(c, 0) for c, x in vector.items()) for o, other in vectors.items() if o != word}
            best = sorted((round(-s, 9), o) for o, s in near.items() if s > 0)[:5]
            got = sorted(found.pop(word, []))
            assert [rank for rank, *_ in got] == list(range(1, len(best) + 1))
            assert [s for *_, s in got] == pytest.approx([-s for s, _ in best], abs=1e-6)
            assert [near[o] for _, o, _ in got] == pytest.approx([s for *_, s in got], abs=1e-6)
        assert not found
        kept = spark.read.parquet(f"{scratch}/{n}")
        assert {r.word for r in kept.select("word").collect()} == set(vectors)


def test_words_without_neighbours_have_an_empty_vector(spark):
    rows = spark.createDataFrame([(["alone"],), (["", "a", "", "b", None],), ([],), (None,)], "w array<string>")
    got = {r.word: r for r in word_vectors.word_vectors(rows, "w").collect()}
    assert set(got) == {"alone", "a", "b"}
    assert got["alone"].contexts == [] and got["a"].weights == [1.0]
    assert word_vectors.most_similar(word_vectors.word_vectors(rows, "w")).count() == 0
    assert word_vectors.most_similar(word_vectors.word_vectors(rows.limit(0), "w")).count() == 0


def test_a_rare_word_borrows_the_followers_of_words_used_alike(spark):
    # Made-up titles: teal was seen once, between the same words as blue and red.
    titles = ["a blue mug", "a blue mug", "a blue hat", "a red mug", "a red hat", "a teal mug", "the cat sat"]
    cleaned = spark.createDataFrame([(t, "") for t in titles], "clean_title string, clean_description string")
    table = completion.next_words_by_use(cleaned, completion.follower_chances(cleaned))
    partials = spark.createDataFrame([("my teal",), ("my cat",), ("my zebra",), ("",), (None,)], "partial_title string")
    got = sorted((r.partial_title, r.rank, r.completion) for r in completion.complete(partials, table).collect())
    assert got == [("my cat", 1, "my cat sat"), ("my teal", 1, "my teal mug"), ("my teal", 2, "my teal hat")]


def test_every_title_is_completed(spark, small):
    done = completion.embedding_title_completion(spark, small).collect()
    titles = [[w for w in r.title_tokens if w] for r in enrich.title_tokens(spark, small).collect()]
    assert {r.partial_title for r in done} == {" ".join(t[:-1]) for t in titles if len(t) > 1}
    assert all(r.completion.startswith(r.partial_title + " ") and 1 <= r.rank <= 3 and 0 < r.score <= 1 for r in done)


def test_accuracy_counts_the_pairs_held_out(spark, medium):
    held = lambda asin: int(hashlib.md5(f"42:{asin or ''}".encode()).hexdigest()[:8], 16) / 2**32 < 0.1
    train, tests = defaultdict(Counter), []
    for r in enrich.title_tokens(spark, medium).collect():
        for a, b in zip(r.title_tokens, r.title_tokens[1:]):
            if a and b:
                tests.append((a, b)) if held(r.parent_asin) else train[a].update([b])
    top = {a: [w for w, _ in sorted(n.items(), key=lambda x: (-x[1], x[0]))[:3]] for a, n in train.items()}
    got = {r.method: r for r in completion.completion_accuracy(spark, medium).collect()}
    assert got["frequency"].pairs == got["embedding"].pairs == len(tests)
    assert got["frequency"].hits == sum(b in top.get(a, []) for a, b in tests)
    assert got["embedding"].accuracy > 0.95 * got["frequency"].accuracy
