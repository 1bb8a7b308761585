"""Mix sources to target weights within a token budget.

Sources form a tree, such as domain, language and source. The budget is handed
down from the root: children share their parent's budget by weight, and what
one of them cannot fill goes to its siblings. A subtree asks for no more than
all it holds, so only a shortage that its own members cannot make up reaches
the level above. A leaf then takes whole epochs of its documents and a prefix
of one more, each epoch in a seeded order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.sources.workspace import broadcast_if_small, stored
from listing_analytics.sources.tables import read_table

#: Weight of a node among its siblings, by path; a node not named has weight 1.
WEIGHTS = {"article": 6.0, "book": 3.0, "note": 1.0, "article/en": 3.0, "book/en": 3.0, "note/en": 3.0}
BUCKETS = 1024


def token_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("long")


def domain_of(tokens: Column) -> Column:
    """Kind of text by its length: note, article or book; ``tokens`` is evaluated once."""
    kind = lambda n: F.when(n < 100, "note").when(n < 2000, "article").otherwise("book")
    return F.get(F.transform(F.array(tokens), kind), 0)


def share_out(nodes: DataFrame, parent: str) -> DataFrame:
    """Add ``given``: each node's part of its parent's ``budget``, by ``weight`` and at most its ``capacity``.

    Nodes that fill up first, in order of capacity over weight, get all they
    hold; the others share the rest by weight.
    """
    order = Window.partitionBy(parent).orderBy(F.col("capacity") / F.col("weight"), "path")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    siblings = Window.partitionBy(parent)
    full = nodes.withColumn("_full", F.col("capacity") * rest <= (F.col("budget") - before) * F.col("weight"))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(siblings)
    return full.withColumn(
        "given", F.when(F.col("_full"), F.col("capacity")).otherwise(left * F.col("weight") / open_weight)
    ).drop("_full")


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], share: float, epochs: int) -> DataFrame:
    """``given`` tokens for every leaf with its ``tokens``; the whole budget is ``share`` of all tokens."""
    named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    path = lambda depth: F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels[:depth]])
    above = leaves.agg(F.lit("").alias("parent"), (F.sum("tokens") * share).cast("double").alias("budget"))
    for depth in range(1, len(levels) + 1):
        nodes = leaves.withColumns({"parent": path(depth - 1) if depth > 1 else F.lit(""), "path": path(depth)})
        nodes = nodes.groupBy("parent", "path").agg((F.sum("tokens") * epochs).cast("double").alias("capacity"))
        weight = F.coalesce(F.try_element_at(named, "path"), F.lit(1.0)) if weights else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight).filter("weight > 0").join(above, "parent")
        above = share_out(nodes, "parent").select(F.col("path").alias("parent"), F.col("given").alias("budget"))
    return leaves.withColumn("parent", path(len(levels))).join(above, "parent").drop("parent").withColumnRenamed("budget", "given")


def plan_mix(
    docs: DataFrame, levels: list[str], weights: dict[str, float], share: float, epochs: int, seed: int
) -> DataFrame:
    """For each leaf, the number of ``whole`` epochs and the highest ``cut`` order value taken from the next.

    ``docs`` needs ``_key``, the level columns and ``tokens``. The cut is
    found from token sums over BUCKETS ranges of the order value and then
    inside one range only, so no task sorts a whole leaf.
    """
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    given = budgets(stored(leaves, "leaf-tokens"), levels, weights, share, epochs)
    given = given.withColumn("whole", F.floor(F.col("given") / F.col("tokens") + 1e-9).cast("int"))
    given = stored(given.withColumn("_left", F.col("given") - F.col("whole") * F.col("tokens")), "leaf-budgets")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"g.{c}")) for c in levels]
    rows = docs.alias("d").join(broadcast_if_small(given).alias("g"), same)
    rows = rows.select(*[F.col(f"g.{c}") for c in levels], "d.tokens", "_left", order_value("_key", F.col("whole"), seed).alias("_order"))
    rows = rows.withColumn("_bucket", F.shiftright("_order", 63 - BUCKETS.bit_length() + 1))
    sums = rows.groupBy(*levels, "_left", "_bucket").agg(F.sum("tokens").alias("_sum"))
    upto = Window.partitionBy(*levels).orderBy("_bucket")
    sums = sums.withColumn("_before", F.sum("_sum").over(upto) - F.col("_sum"))
    edge = sums.filter("_before <= _left and _before + _sum > _left").select(*levels, F.col("_bucket").alias("_edge"), "_before")
    edge = broadcast_if_small(stored(edge, "leaf-edges"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in levels]
    near = rows.alias("r").join(edge.alias("e"), [*same, F.col("_bucket") == F.col("_edge")])
    near = near.select(*[F.col(f"r.{c}") for c in levels], "_order", "_left", "_before", "tokens", "_edge")
    upto = Window.partitionBy(*levels).orderBy("_order")
    near = near.withColumn("_taken", F.col("_before") + F.sum("tokens").over(upto))
    below = F.shiftleft("_edge", 63 - BUCKETS.bit_length() + 1) - 1
    cuts = near.groupBy(*levels).agg(F.coalesce(F.max(F.when(F.expr("_taken <= _left"), F.col("_order"))), F.min(below)).alias("cut"))
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"c.{c}")) for c in levels]
    planned = given.alias("g").join(cuts.alias("c"), same, "left")
    return planned.select(*[F.col(f"g.{c}") for c in levels], "given", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"))


def order_value(key: str, epoch: Column, seed: int) -> Column:
    """A row's place in an epoch: 63 bits drawn from its key, the epoch and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col(key)), 1)


def mix_sources(
    docs: DataFrame,
    key: Column,
    levels: dict[str, Column],
    tokens: Column,
    weights: dict[str, float],
    share: float = 1.0,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The rows of the mix: every column of ``docs`` plus ``epoch``, a row for each time it is used.

    ``levels`` names the tree's levels from the top, each with its column. The
    budget is ``share`` of all tokens, and no row is used over ``epochs``
    times. A leaf never gets more tokens than its budget and falls short by
    less than one document. Nulls form a branch of their own. Rows without
    tokens come along with every whole epoch, and leaves of only such rows are
    left out. ``key`` tells rows apart; those with equal keys in a leaf are taken together.
    """
    inner = {f"_{k}": v for k, v in levels.items()}
    rows = docs.drop("epoch")
    thin = stored(rows.select(key.alias("_key"), *[c.alias(k) for k, c in inner.items()], tokens.alias("tokens")), "mix-tokens")
    plan = plan_mix(thin, list(inner), weights, share, epochs, seed).select(
        *[F.col(k).alias(f"{k}_leaf") for k in inner], F.col("whole").alias("_whole"), F.col("cut").alias("_cut")
    )
    plan = broadcast_if_small(stored(plan, "mix-plan"))
    # Levels become columns before the join, which would evaluate an expression several times a row.
    keyed = rows.select(F.struct("*").alias("_row"), key.alias("_key"), *[c.alias(k) for k, c in inner.items()])
    same = [F.col(k).eqNullSafe(F.col(f"{k}_leaf")) for k in inner]
    in_last = order_value("_key", F.col("_whole"), seed) <= F.col("_cut")
    last = F.when(in_last, F.col("_whole")).otherwise(F.col("_whole") - 1)
    used = keyed.join(plan, same).withColumn("_last", last).filter("_last >= 0")
    return used.select("_row.*", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("epoch"))


def document_levels(text: Column) -> dict[str, Column]:
    """The tree of documents: kind of text, language, source."""
    return {"domain": domain_of(token_count(text)), "lang": F.col("lang"), "source": F.col("source")}


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source and more) mixed to WEIGHTS within as many tokens as they hold."""
    return mix_sources(docs, F.xxhash64("doc_id", "text"), document_levels(F.col("text")), token_count(F.col("text")), WEIGHTS)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Documents mixed to the weights of their kind, language and source, within as many tokens as there are."""
    docs = read_table(spark, tables, "documents")
    docs = docs.select("doc_id", "lang", "source", token_count(F.col("text")).alias("tokens"), F.xxhash64("doc_id", "text").alias("_text_key"))
    docs = docs.withColumn("domain", domain_of(F.col("tokens")))
    levels = {c: F.col(c) for c in ("domain", "lang", "source")}
    return mix_sources(docs, F.col("_text_key"), levels, F.col("tokens"), WEIGHTS).drop("_text_key")
