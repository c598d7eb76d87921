"""Exact top-k inner-product search over an impact-ordered index.

Vectors are dealt into blocks. In a block, every dimension's postings are sorted
by value and cut into segments whose quantised impact is the segment's bound.
For a query, segments of all dimensions are processed by descending impact, in
tiers. What a vector can still gain is bounded by the impact reached, so
processing stops once most vectors are proven to be outside the top k; the
others, possible members, are scored exactly. A first search of one block gives
every query a score that its top k reaches in any case, from which the proofs in
all blocks start. Queries are processed together, as matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.exact_integers import LARGEST, exact_products, integer_matrix, is_finite
from tidemill.sources.tables import read_source
from tidemill.workspace import store

SCALE = 1024
BLOCK_VECTORS = 4096
#: Queries sent to a block together, and those searched at once there.
BLOCK_QUERIES = 4096
QUERY_RUN = 256
SEGMENTS = 16
#: Shares of a query's posting segments that are processed before each attempt at a proof.
TIERS = (0.5, 1.0)
#: Share of a block's vectors up to which possible members are scored exactly.
FEW = 0.1


class Block:
    """The impact-ordered index of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")  # postings of each dimension by ascending value
        cuts = np.unique(np.linspace(0, len(ids), SEGMENTS + 1).astype(int))
        in_order = np.take_along_axis(vectors, order, axis=0).astype(np.float64)
        self.lowest, self.highest = in_order[cuts[:-1]], in_order[cuts[1:] - 1]
        # which segment holds each vector, as one column per segment of each dimension
        segments = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        self.postings = np.zeros((len(ids), len(cuts) - 1, vectors.shape[1]))
        self.postings[order, segments[:, None], np.arange(vectors.shape[1])] = 1
        self.postings = self.postings.reshape(len(ids), -1)
        self.reach = np.abs(in_order).max(axis=0, initial=0)

    def search(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of its k best other rows; those below its floor may be missing."""
        wide = queries.astype(np.float64)[:, None, :]
        # the most a posting of each segment can add, above the least that its dimension adds
        impacts = np.maximum(self.lowest * wide, self.highest * wide)
        least = np.minimum(self.lowest * wide, self.highest * wide).min(axis=1)
        impacts = (impacts - least[:, None, :]).reshape(len(queries), -1)
        # float64 sums may be off by less than this
        start = least.sum(axis=1) + np.abs(wide[:, 0, :]) @ self.reach * 2.0**-40
        possible = np.ones((len(queries), len(self.ids)), dtype=bool)
        possible[own[:, None] == self.ids] = False
        waiting = np.arange(len(queries))
        for tier in TIERS:
            at = int((1 - tier) * (impacts.shape[1] - 1))
            reached = np.partition(impacts[waiting], at, axis=1)[:, at]  # what is left adds no more than this
            most = np.maximum(impacts[waiting], reached[:, None]) @ self.postings.T + start[waiting, None]
            most[~possible[waiting]] = -np.inf
            if most.shape[1] > k:
                # k vectors that score at least this prove that no vector below it belongs to the top k
                leaders = np.argpartition(-most, k - 1, axis=1)[:, :k]
                scores = exact_products(queries[waiting, None, :], self.vectors[leaders])[:, 0, :]
                proven = np.where(np.take_along_axis(most, leaders, axis=1).min(axis=1) > -np.inf, scores.min(axis=1), -LARGEST)
                floors[waiting] = np.maximum(floors[waiting], proven)
            possible[waiting] &= most >= floors[waiting, None].astype(np.float64) * (1 - np.sign(floors[waiting, None]) * 2.0**-50)
            waiting = waiting[possible[waiting].sum(axis=1) > max(4 * k, FEW * len(self.ids))]
            if not len(waiting):
                break
        found = []
        for query, members in zip(queries, possible):
            members = np.flatnonzero(members)
            scores = exact_products(query[None, :], self.vectors[members])[0]
            if len(members) > k:
                enough = scores >= np.partition(scores, -k)[-k]
                members, scores = members[enough], scores[enough]
            best = np.lexsort((self.ids[members], -scores))[:k]
            found.append((self.ids[members][best], scores[best]))
        return found


def _search_blocks(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query, query_id, vec_id, score``: up to k rows of each ``block`` and ``query_block`` for each query."""

    def searched(rows: pa.Table, questions: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and questions.num_rows:
            width = max(t["embedding"].combine_chunks().value_lengths().to_numpy().max() for t in (rows, questions))
            block = Block(rows["vec_id"].to_numpy(), integer_matrix(rows["embedding"], SCALE, width))
            numbers, own, floors = (questions[name].to_numpy().copy() for name in ("query", "vec_id", "floor"))
            queries = integer_matrix(questions["embedding"], SCALE, width)
            for first in range(0, len(queries), QUERY_RUN):
                run = slice(first, first + QUERY_RUN)
                for number, query_id, (ids, scores) in zip(numbers[run], own[run], block.search(queries[run], own[run], floors[run], k)):
                    found.append((np.full(len(ids), number), np.full(len(ids), query_id), ids, scores))
        columns = zip(*found) if found else ([np.array([], dtype=np.int64)],) * 4
        return pa.table({name: np.concatenate(parts) for name, parts in zip(("query", "query_id", "vec_id", "score"), columns)})

    keys = ["block", "query_block"]
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(searched, "query long, query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest scores of each query against all other rows.

    ``is_query`` is a condition on ``vec_id``. Components count as floor(1024 * x).
    Ties go to the smaller id, and a query with fewer than k other rows gets all of
    them. Left out are rows without an id and vectors that are null or hold a null
    or non-finite component. Vectors of different lengths are compared as if the
    shorter ended in zeros; scores beyond a long count as the nearest long.
    Repeated ids count as the query's own row. A repeated query row gets one list,
    and each of several vectors under one id its own.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null").where(is_finite("embedding"))
    blocks = max(1, -(-usable.count() // BLOCK_VECTORS))
    # repeated rows ask once; different vectors under one id are queries of their own
    queries = store(usable.where(is_query).distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    stored = usable.select(dealt(blocks).alias("block"), every(query_blocks).alias("query_block"), "vec_id", "embedding")
    asked = queries.withColumn("query_block", dealt(query_blocks)).withColumn("floor", F.lit(-LARGEST))
    if blocks > 1:
        first = _search_blocks(stored.where("block = 0"), asked.withColumn("block", F.lit(0)), k)
        reached = first.groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
        asked = store(asked.join(reached, "query", "left").withColumn("floor", F.coalesce("least", "floor")).drop("least", "n"), "query-floors")
    found = _search_blocks(stored, asked.withColumn("block", every(blocks)), k)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(read_source(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")
