"""Exact top-k search by inner product with the threshold algorithm.

Candidates lie in hashed blocks.  In each, every dimension has a list of the
candidates sorted by that component.  The queries of a block read the lists
together from their ends in step and score what they meet.  A query stops when
no candidate still unseen can reach its k-th best score.  The best of all blocks
are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from dimloom.llm.vectors import Best, Products, matrix, widest


class SortedLists:
    """The candidates of a block with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.products = ids, Products(vectors)
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Best:
        """The ``k`` best candidates of each query but itself."""
        n = len(self.ids)
        best, active = Best(len(queries), k), np.arange(len(queries))
        seen = np.zeros(n, dtype=bool)
        depth, step = 0, 16
        while depth < n and len(active):
            until = min(n, depth + step)
            asked = queries[active]
            ends = np.concatenate([self.order[n - until:n - depth, (asked > 0).any(axis=0)].ravel(), self.order[depth:until, (asked < 0).any(axis=0)].ravel()])
            met = np.unique(ends) if until < n else np.arange(n)
            met = met[~seen[met]]
            seen[met] = True
            scores = self.products(asked, met)
            far = scores >= best.kth[active, None]
            far &= query_ids[active, None] != self.ids[met]
            if len(met) > k:
                # No more than the best of these can matter, and the query itself may be one of them.
                far &= scores >= np.partition(scores, len(met) - k - 1, axis=1)[:, len(met) - k - 1, None]
            who, which = np.nonzero(far)
            best.add(active[who], self.ids[met[which]], scores[who, which])
            depth, step = until, step * 2
            if depth < n:
                reachable = (np.maximum(asked, 0) * self.values[n - depth] + np.minimum(asked, 0) * self.values[depth - 1]).sum(axis=1)
                active = active[best.kth[active] <= reachable]
        return best


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` highest inner products of each query.

    Both tables hold vec_id and ``vector``, an array of integers whose products
    fit a long.  A query is no candidate of its own; equal scores rank by the
    smaller vec_id.  Rows with a null id or vector take no part, repeated ids
    count once with their greatest vector, shorter vectors end in zeros.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        width = widest(asked.column("vector"), rows.column("vector"))
        ids = asked.column("vec_id").to_numpy()
        best = SortedLists(rows.column("vec_id").to_numpy(), matrix(rows.column("vector"), width)).top(ids, matrix(asked.column("vector"), width), k)
        return pa.table({"query_id": ids[best.search], "vec_id": best.ids, "score": best.scores})

    queries, candidates = tidy(queries), tidy(candidates)
    blocks, parts = 1 + candidates.count() // block_rows, 1 + queries.count() // query_rows
    asked = (queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    rows = (candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    best = asked.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
