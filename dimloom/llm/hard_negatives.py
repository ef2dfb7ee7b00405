"""Hard negatives for contrastive training, by lists that the anchors of a cluster share.

Anchors that point in similar directions form a cluster.  For it, the candidates
of a block are sorted once by the highest score that any member could reach with
them: a member lies within some angle of the cluster's centre, so a candidate
can't be closer to it than its own angle to the centre less that.  Every member
walks this one list and stops when nothing further down can change its result.

The first walk finds each anchor's positives, the second the negatives just
below the score of each.  The clusters only decide how soon a walk ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from dimloom.llm.tables import saved
from dimloom.llm.vectors import Best, Products, matrix, widest

#: Anchors from which the centres are found; with fewer anchors, all of them.
SAMPLE = 4096
#: The most centres; larger clusters are dealt out to several tasks.
CENTRES = 256
_STEP = 512


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return vectors / np.maximum(length, 1e-300)[:, None], length


class SharedList:
    """A block's candidates in the order of the best score that any of the anchors can reach."""

    def __init__(self, anchors: np.ndarray, candidates: np.ndarray) -> None:
        self.anchors, self.products = anchors, Products(candidates)
        directions, self.length = _directions(anchors)
        centre = directions.sum(axis=0)
        centre /= max(np.sqrt((centre ** 2).sum()), 1e-300)
        spread = np.arccos(np.clip(directions @ centre, -1, 1)).max(initial=0)
        others, lengths = _directions(candidates)
        angle = np.arccos(np.clip(others @ centre, -1, 1))
        bound = lengths * np.cos(np.maximum(angle - spread, 0))
        self.order = np.argsort(-bound, kind="stable")
        self.bound = bound[self.order]

    def walk(self, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors still walking, the next candidates, and their scores.

        The caller keeps ``needed`` at the least score that still matters to each anchor.
        """
        active = np.arange(len(self.anchors))
        for begin in range(0, len(self.order), _STEP):
            # Rounding must not end a walk too soon.
            reachable = self.length[active] * self.bound[begin]
            active = active[reachable + np.abs(reachable) * 1e-9 + 1e-6 >= needed[active]]
            if not len(active):
                return
            rows = self.order[begin:begin + _STEP]
            yield active, rows, self.products(self.anchors[active], rows)


def _prepared(anchors: pa.Table, rows: pa.Table) -> tuple[SharedList, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    width = widest(anchors.column("vector"), rows.column("vector"))
    shared = SharedList(matrix(anchors.column("vector"), width), matrix(rows.column("vector"), width))
    return shared, *(t.column(c).to_numpy() for t in (anchors, rows) for c in ("vec_id", "label"))


def _positives(k: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        shared, ids, labels, row_ids, row_labels = _prepared(anchors, rows)
        best = Best(len(ids), k)
        for active, at, scores in shared.walk(best.kth):
            who, which = np.nonzero((scores >= best.kth[active, None]) & (labels[active, None] == row_labels[at]) & (ids[active, None] != row_ids[at]))
            best.add(active[who], row_ids[at[which]], scores[who, which])
        return pa.table({"anchor_id": ids[best.search], "vec_id": best.ids, "score": best.scores})
    return search


def _negatives(k: int, least_percent: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        shared, ids, labels, row_ids, row_labels = _prepared(anchors, rows)
        positives = anchors.column("positives").combine_chunks()
        lengths = np.asarray(positives.value_lengths()).astype(np.int64)
        of = np.repeat(np.arange(len(ids)), lengths)
        positive_ids, most = (positives.flatten().field(f).to_numpy() for f in ("vec_id", "score"))
        least = -(-most * least_percent // 100)
        place = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        best = Best(len(of), k)
        needed = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(needed, of, least)
        highest = np.full(len(ids), np.iinfo(np.int64).min)
        np.maximum.at(highest, of, most)
        search_of = np.full((len(ids), int(lengths.max(initial=0))), -1)
        search_of[of, place] = np.arange(len(of))
        for active, at, scores in shared.walk(needed):
            who, which = np.nonzero((scores >= needed[active, None]) & (scores <= highest[active, None]) & (labels[active, None] != row_labels[at]))
            found, who, which = scores[who, which], active[who], row_ids[at[which]]
            for one in search_of.T:
                own = one[who]
                fits = (own >= 0) & (found <= most[own]) & (found >= np.maximum(least[own], best.kth[own]))
                best.add(own[fits], which[fits], found[fits])
            needed[:] = np.iinfo(np.int64).max
            np.minimum.at(needed, of, np.maximum(least, best.kth))
        return pa.table({"anchor_id": ids[of[best.search]], "positive_id": positive_ids[best.search], "positive_score": most[best.search],
                         "negative_id": best.ids, "negative_score": best.scores})
    return search


def _centres(anchors: DataFrame, count: int) -> np.ndarray:
    """Directions of about equally many anchors each, found from a sample of them."""
    share = max(1, count // SAMPLE)
    sample = anchors.filter(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(share)) == 0).select("vector").limit(2 * SAMPLE).toArrow()
    directions, _ = _directions(matrix(sample.column("vector"), widest(sample.column("vector"))))
    directions = np.unique(directions, axis=0)
    centres = directions[np.linspace(0, len(directions) - 1, min(len(directions), CENTRES, 1 + count // 2048)).astype(int)] if len(directions) else directions
    for _ in range(8 if len(centres) > 1 else 0):
        nearest = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _directions(sums)[0], centres)
    return centres


def _clustered(anchors: DataFrame, part_rows: int) -> tuple[DataFrame, int]:
    """``anchors`` with ``part``, and the number of parts: one for each cluster, or several for a large one."""
    centres = _centres(anchors, anchors.count())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(pa.chunked_array([batch.column("vector")]), max(centres.shape[1], widest(pa.chunked_array([batch.column("vector")]))))
            cluster = np.argmax(vectors[:, :centres.shape[1]] @ centres.T, axis=1) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster.astype(np.int32))], [*batch.schema.names, "cluster"])

    if not len(centres):
        return anchors.withColumn("part", F.lit(0)), 1
    assigned = saved(anchors.mapInArrow(assign, "vec_id long, label long, vector array<long>, cluster int"), "anchor-clusters")
    sizes = {r.cluster: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    shares = [1 + sizes.get(c, 0) // part_rows for c in range(len(centres))]
    first = np.cumsum([0, *shares]).tolist()

    def of_cluster(values: list[int]) -> Column:
        return F.element_at(F.lit(values), F.col("cluster") + 1)

    part = of_cluster(first[:-1]) + F.pmod(F.xxhash64("vec_id"), of_cluster(shares)).cast("int")
    return assigned.withColumn("part", part.cast("int")).drop("cluster"), first[-1]


def mine_hard_negatives(anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        block_rows: int = 8192, part_rows: int = 1024) -> DataFrame:
    """The closest rows of other labels that score no higher than a positive, for each anchor and each of its positives.

    Both tables hold vec_id, label and ``vector``, an array of integers whose
    products fit a long; a score is an inner product, and smaller ids win ties.
    An anchor's positives are its ``positives`` best other rows of its label.
    Negatives score from ``least_percent`` to 100 percent of the positive; up to
    ``negatives`` are returned as anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.  A positive without any has
    no row.  Rows with a null id, label or vector take no part; of repeated ids
    the row with the greatest vector counts; shorter vectors end in zeros.
    """
    def tidy(df: DataFrame) -> DataFrame:
        rows = df.filter("vec_id is not null and label is not null and vector is not null")
        return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct("vector", F.col("label").cast("long").alias("label"))).alias("row")).select(
            "vec_id", "row.label", "row.vector")

    anchors, parts = _clustered(saved(tidy(anchors), "anchors"), part_rows)
    candidates = saved(tidy(candidates), "candidates")
    blocks = 1 + candidates.count() // block_rows
    rows = (candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("block", "part"))

    def searched(asked: DataFrame, search, schema: str) -> DataFrame:
        return asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("block", "part").cogroup(rows).applyInArrow(search, schema)

    def ranked(found: DataFrame, keys: list[str], score: str, ident: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), ident)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    best = ranked(searched(anchors, _positives(positives), "anchor_id long, vec_id long, score long"), ["anchor_id"], "score", "vec_id", positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = searched(anchors.join(saved(best, "positives"), "vec_id"), _negatives(negatives, least_percent),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
