"""Page archives, URL verdicts and vector search on small rows made up for the tests."""

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from listing_analytics.llm import url_filter, vector_search, warc


def test_archives_give_back_every_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    mark = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(1, "http://a/", "x" * 5000 + "é" * 700), (2, None, mark * 3), (3, "http://b/\r\nX: y", None), (4, "", "same"), (5, "", "same"), (6, "", "WARC/1.1\r\n"), (7, "", "")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    path = str(tmp_path / "archives")
    warc.write_archives(rows, "page_id", "url", "html", path, least=1)
    chunks = warc.read_archives(spark, path).collect()
    body = {}
    for c in chunks:
        body[int(c.id)] = body.get(int(c.id), b"") + bytes(c.body)
    assert body == {i: b"" if i == 5 else (html or "").encode() for i, _, html in pages}
    assert {(int(c.id), c.refers_to) for c in chunks if c.type == "revisit"} == {(5, "4")}
    for r in warc.digests(warc.read_archives(spark, path), ["id"]).collect():
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body[int(r.id)]).digest()).decode()


def test_archives_follow_the_standard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    payloads = {1: "x" * 2500, 2: "same", 3: "same", 4: "", 5: "é\r\n\r\nWARC/1.1\r\n"}
    rows = spark.createDataFrame([(i, f"http://{i}/", t) for i, t in payloads.items()], "page_id long, url string, html string")
    warc.write_archives(rows.coalesce(1), "page_id", "url", "html", str(tmp_path / "a"), least=1)
    # A reader that knows nothing but the standard: header lines, a blank line, as many bytes as stated, two line ends.
    data = b"".join(gzip.open(f).read() for f in sorted((tmp_path / "a").glob("*.gz")))
    records = {}
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n" and fields["WARC-Record-ID"] not in records
        records[fields["WARC-Record-ID"]] = fields, rest[:size]
        data = rest[size + 4 :]
    whole = {}
    for name, (fields, body) in records.items():
        if fields["WARC-Type"] == "continuation":
            first = records[fields["WARC-Segment-Origin-ID"]][0]
            assert first["WARC-Segment-Number"] == "1"
            whole[first["WARC-Target-URI"]][int(fields["WARC-Segment-Number"])] = body
        elif fields["WARC-Type"] == "revisit":
            assert fields["WARC-Profile"] == warc.SAME_PAYLOAD and body == b""
            whole[fields["WARC-Target-URI"]] = {1: records[fields["WARC-Refers-To"]][1]}
        else:
            whole[fields["WARC-Target-URI"]] = {1: body}
    assert {url: b"".join(parts[n] for n in sorted(parts)) for url, parts in whole.items()} == {f"http://{i}/": t.encode() for i, t in payloads.items()}
    assert sum(f["WARC-Type"] == "continuation" for f, _ in records.values()) == 3


def test_urls_follow_the_longest_rule_or_the_model(spark):
    urls = [f"http://h{i}.shop.org/item/{i}" for i in range(60)] + [f"http://h{i}.com/de/qqzz{i}zz" for i in range(60)]
    urls += ["http://www.Example.org/es/1?x", "http://example.org/en/12", "ftp://x.net/item/7", "ftp://x.net/qqzz8zz", None, "", "no scheme", "a://org"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.url: r for r in url_filter.judge_urls(pages).collect()}
    assert (found["http://www.Example.org/es/1?x"].host, found["http://www.Example.org/es/1?x"].rule) == ("www.example.org", "example.org/es/")
    assert found["http://example.org/en/12"].verdict == "block"
    assert (found["ftp://x.net/item/7"].verdict, found["ftp://x.net/qqzz8zz"].verdict) == ("allow", "block")
    assert found["ftp://x.net/item/7"].rule is None and found[None].host == "" and found["a://org"].path == ""
    assert url_filter.judge_urls(pages).count() == len(urls)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_search_finds_the_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 24))
    vectors[:500] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 100 == 0, "vec_id", "embedding", 10).collect()
    hits = 0
    for query in range(0, 4000, 100):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(4000), -scores.round(9))) if i != query][:10]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        assert len(got) == 10
        hits += len(set(best) & set(got))
    assert hits / 400 >= 0.9
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 100 == 0, "vec_id", "embedding").count() == 0


def test_repeated_rows_take_no_places_among_the_nearest(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 8))
    vectors[150:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    other = (3, (vectors[0] * 2).tolist())
    table = spark.createDataFrame(rows * 2 + [rows[0]] * 60 + [other], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id").isin(1, 155), "vec_id", "embedding").collect()
    for query in (1, 155):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[3] = max(scores[3], 2 * scores[0])
        best = [i for i in np.lexsort((np.arange(200), -scores.round(9))) if i != query][:20]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == best
