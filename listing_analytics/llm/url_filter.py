"""Keep or drop web pages by their URL.

Host and path rules decide where one fits. All other URLs are judged by two
variable-order character models, one learned from the URLs that rules accept
and one from those they reject: the mean log-likelihood ratio per character is
held against a threshold calibrated on labelled URLs left out of the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.sources.workspace import broadcast_if_small, stored
from listing_analytics.sources.tables import read_table

#: (host, path, verdict): a rule fits the host and its subdomains where the URL's path starts with the rule's.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null where none fits."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for h, p, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        chosen = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _grams(df: DataFrame, text: str, order: int) -> DataFrame:
    """A row for every character of ``text`` and context length 0 to ``order``: the context with the character."""
    spots = df.filter(F.length(text) > 0).withColumn("_at", F.explode(F.sequence(F.lit(1), F.length(text))))
    lengths = F.sequence(F.lit(1), F.least(F.col("_at"), F.lit(order + 1)))
    return spots.withColumn("_k", F.explode(lengths)).withColumn(
        "gram", F.substring(F.col(text), F.col("_at") - F.col("_k") + 1, F.col("_k"))
    )


def gram_ratios(labelled: DataFrame, text: str, accepted: str, order: int, strength: float) -> DataFrame:
    """What each gram adds to the log-likelihood ratio of accepted to rejected texts.

    Each context's estimates are smoothed towards those of the context one
    character shorter. The ratio of the longest gram seen counts for a
    character; ``gain`` is its difference to the next shorter gram, so the
    sum over all seen grams of a character is the ratio of the longest.
    """
    counts = (
        _grams(labelled, text, order)
        .groupBy("gram")
        .agg(F.count_if(accepted).alias("a"), F.count_if(~F.col(accepted)).alias("r"))
        .withColumn("context", F.expr("left(gram, length(gram) - 1)"))
    )
    contexts = counts.groupBy("context").agg(F.sum("a").alias("ca"), F.sum("r").alias("cr"))
    table = counts.join(contexts, "context").withColumn("size", F.length("gram"))
    smooth = lambda n, total, below: (F.col(n) + strength * below) / (F.col(total) + strength)
    ratio = F.log(F.col("pa")) - F.log(F.col("pr"))
    uniform = F.lit(1 / 256)
    level = (
        table.filter("size = 1")
        .withColumns({"pa": smooth("a", "ca", uniform), "pr": smooth("r", "cr", uniform)})
        .select("gram", "pa", "pr", ratio.alias("gain"))
    )
    levels = [level]
    for size in range(2, order + 2):
        below = level.select(F.col("gram").alias("tail"), F.col("pa").alias("ba"), F.col("pr").alias("br"))
        level = (
            table.filter(F.col("size") == size)
            .withColumn("tail", F.expr("substring(gram, 2)"))
            .join(below, "tail")
            .withColumns({"pa": smooth("a", "ca", F.col("ba")), "pr": smooth("r", "cr", F.col("br"))})
            .select("gram", "pa", "pr", (ratio - F.log("ba") + F.log("br")).alias("gain"))
        )
        levels.append(level)
    return reduce(DataFrame.union, levels).select("gram", "gain")


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: list[tuple[str, str, str]] = RULES,
    order: int = 3,
    strength: float = 2.0,
    held_out: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every page.

    ``score`` is the mean log-likelihood ratio per character; it decides where
    ``rule`` is null. One labelled URL in ``held_out`` is kept from the counts
    and sets the threshold: midway between the mean scores of accepted and of
    rejected URLs. Null or empty URLs score 0, and without labelled URLs of
    both kinds the threshold is 0; a score at the threshold is accepted.
    Repeated URLs are judged alike. Input columns with the new names are
    replaced.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rows = pages.drop("host", "path", "rule", "verdict", "score").withColumns({"host": host, "path": path})
    rows = rows.withColumn("_fit", longest_rule(F.col("host"), F.col("path"), rules))
    # Equal URLs are counted and judged once.
    urls = rows.select(F.coalesce(F.col(url), F.lit("")).alias("_url"), F.col("_fit.verdict").alias("_label")).distinct()
    spare = F.pmod(F.xxhash64("_url"), F.lit(held_out)) == 0
    known = urls.filter(F.col("_label").isNotNull() & ~spare).withColumn("_ok", F.col("_label") == "allow")
    ratios = broadcast_if_small(stored(gram_ratios(known, "_url", "_ok", order, strength), "url-grams"))
    sums = _grams(urls.select("_url"), "_url", order).join(ratios, "gram").groupBy("_url").agg(F.sum("gain").alias("_sum"))
    scored = urls.join(sums, "_url", "left").select(
        "_url", "_label", F.coalesce(F.col("_sum") / F.length("_url"), F.lit(0.0)).alias("score")
    )
    mean_of = lambda label: F.avg(F.when(spare & (F.col("_label") == label), F.col("score")))
    scored = stored(scored, "url-scores")
    threshold = scored.agg(F.coalesce((mean_of("allow") + mean_of("block")) / 2, F.lit(0.0)))
    by_score = F.when(F.col("score") >= threshold.scalar(), "allow").otherwise("block")
    return (
        rows.withColumn("_url", F.coalesce(F.col(url), F.lit("")))
        .join(scored.select("_url", "score"), "_url")
        .withColumns({"rule": F.col("_fit.rule"), "verdict": F.coalesce("_fit.verdict", by_score)})
        .drop("_url", "_fit")
    )


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
