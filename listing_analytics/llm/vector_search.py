"""Nearest vectors by a permutation index.

A few hundred pivots are drawn from the vectors. Every vector is represented by
its nearest pivots in order, and entered in the inverted file of each with its
place in that order. A query goes through the files of its own nearest pivots
and adds up how far the two orders agree, which gives the footrule distance to
every vector. The nearest by that distance are ranked again by their exact
inner products. The index is built in blocks, and each block of queries meets
each block of the index once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.sources.workspace import stored
from listing_analytics.sources.tables import read_table

PIVOTS = 128
#: Nearest pivots kept of each vector.
ORDERED = 32
#: Part of a block ranked again by inner product, and the least number of vectors.
SHARE, LEAST = 0.25, 1500
INDEX_BLOCK, QUERY_BLOCK = 8192, 2048


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first, by inner product."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :ORDERED]


class PermutationIndex:
    """Inverted files of the pivots over one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray) -> None:
        self.vectors, self.pivots = vectors, pivots
        orders = pivot_orders(vectors, pivots)
        self.kept = orders.shape[1]
        at = np.argsort(orders, axis=None, kind="stable")
        rows, places = np.divmod(at, self.kept)
        ends = np.cumsum(np.bincount(orders.ravel(), minlength=len(pivots)))[:-1]
        self.files = list(zip(np.split(rows, ends), np.split((self.kept - places).astype(np.int32), ends)))

    def candidates(self, order: np.ndarray) -> np.ndarray:
        """Rows nearest by footrule distance to a query's pivot order; rows tied with the last of them come along.

        With k pivots kept, the distance is k(k+1) less twice the sum, over
        shared pivots, of k minus the later of the two places.
        """
        agreement = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order):
            rows, weights = self.files[pivot]
            agreement[rows] += np.minimum(weights, self.kept - place)
        wanted = max(LEAST, int(SHARE * len(agreement)))
        if wanted >= len(agreement):
            return np.arange(len(agreement))
        return np.flatnonzero(agreement >= np.partition(agreement, -wanted)[-wanted])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(rows: DataFrame, queries: Column, id_col: str, vector_col: str, count: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the vectors found nearest to each query.

    ``queries`` selects the query rows; every other row is a candidate for
    them. The score is the inner product in double precision; ties go to the
    smaller id. Rows without an id, with an unusable vector or with a vector
    of another length than most take no part. Rows sharing a query's id count
    as the query itself. Repeated rows count once, and an id with several
    vectors is listed once, with its best score. A vector shared by very many
    ids is indexed with the smallest of them only, as no others can be among
    the nearest.
    """
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks"))
    named = named.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    valid = stored(named.groupBy("id", "vector").agg(F.max("asks").alias("asks")), "vectors")
    length = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.filter(F.size("vector") == (length.n if length else 0))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = stored(valid.withColumn("copy", copy).filter(F.col("copy") <= count + 1), "vector-index")
    drawn = index.filter("copy = 1").orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    pivots = np.array([r.vector for r in drawn])
    asked = valid.filter("asks")
    index_blocks, query_blocks = 1 + index.count() // INDEX_BLOCK, 1 + asked.count() // QUERY_BLOCK

    def search(cell: pa.Table) -> pa.Table:
        ids, vectors = cell["id"].to_numpy(), cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        is_query = cell["query"].to_numpy()
        members, found = ids[~is_query], {"query_id": [], "vec_id": [], "score": []}
        if len(members) and is_query.any():
            part = PermutationIndex(vectors[~is_query], pivots)
            orders = pivot_orders(vectors[is_query], pivots)
            for query, vector, order in zip(ids[is_query], vectors[is_query], orders):
                near = part.candidates(order)
                near = near[members[near] != query]
                scores = (part.vectors[near] * vector).sum(axis=1)
                order = np.lexsort((members[near], -scores))
                _, first = np.unique(members[near][order], return_index=True)
                best = order[np.sort(first)[:count]]
                found["query_id"].append(np.full(len(best), query))
                found["vec_id"].append(members[near][best])
                found["score"].append(scores[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({k: np.concatenate([np.empty(0, kinds[k]), *v]) for k, v in found.items()})

    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    members = index.select("id", "vector", F.lit(False).alias("query"), block(index_blocks).alias("i"), every(query_blocks).alias("q"))
    askers = asked.select("id", "vector", F.lit(True).alias("query"), every(index_blocks).alias("i"), block(query_blocks).alias("q"))
    found = members.union(askers).groupBy("i", "q").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth id."""
    rows = read_table(spark, tables, "embeddings")
    return nearest(rows, F.col("vec_id") % 20 == 0, "vec_id", "embedding")
