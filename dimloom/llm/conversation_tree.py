"""The tree of all conversation beginnings, to train on each shared beginning once.

Every distinct run of first turns is a node, and its parent lacks the last of
them.  The tree is built from its deepest level up.  At each level the nodes
that are left from below, cut by their last turn, meet the conversations that
end there; rows of the same turns become one node, which sums up what its
subtree has found so far.  Nothing looks at a level twice.  What no other
conversation shares is a chain, which hangs on its node as one row, so there are
only as many levels to go through as conversations have turns in common.

A turn is represented by a fixed-width mark (a digest of role and text, and its
words), so texts aren't moved, and a node is known by the marks of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from dimloom.llm.source_mix import document_size
from dimloom.llm.tables import saved

_DIGEST, _WORDS = 32, 10
#: Characters of a turn's mark.
MARK = _DIGEST + _WORDS
#: Ids that one piece of a list can hold.
_PIECE = 4096


def turn_mark(role: Column, text: Column) -> Column:
    """A digest of a turn and its number of words; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(document_size(text).cast("string"), _WORDS, "0"))


def marked_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns``, its turn marks in order, from rows (conv_id, turn, role, text).

    A null turn comes first.  Rows with the same turn number are all kept, in an
    order that depends on their content alone.  Rows without conv_id are dropped.
    """
    marks = turns.filter("conv_id is not null").select("conv_id", F.struct("turn", turn_mark(F.col("role"), F.col("text")).alias("mark")).alias("turn"))
    return marks.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["mark"].alias("turns"))


def _cut(trail: str, depth: Column) -> Column:
    return F.substring(F.col(trail), F.lit(1), (depth * MARK).cast("int"))


def _depth(trail: str) -> Column:
    return (F.length(trail) / MARK).cast("int")


def _with_shared_depth(whole: DataFrame) -> DataFrame:
    """``whole`` with ``shared``, the turns at its start that a conversation has in common with any other."""
    begins = whole.filter("trail != ''").select("conv_id", "trail", F.explode(F.sequence(F.lit(1), _depth("trail"))).alias("shared"))
    begins = begins.select("conv_id", "shared", *[F.xxhash64(F.lit(seed), _cut("trail", F.col("shared"))).alias(f"key{seed}") for seed in (0, 1)])
    common = begins.groupBy("key0", "key1").count().filter("count > 1").select("key0", "key1")
    deepest = begins.join(common, ["key0", "key1"]).groupBy("conv_id").agg(F.max("shared").alias("shared"))
    return whole.join(deepest, "conv_id", "left").fillna(0, "shared")


_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def beginnings_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of ``conversations`` (conv_id, turns), and where each conversation ends.

    Nodes: conv_id (the smallest that begins so), depth, parent_conv_id (null
    for the root), n_convs, n_children, n_leaves and saved_tokens (words that
    training each node once saves in the subtree), and ``ends``, null if no
    conversation ends there.  Ends: ``ends`` and conv_id of every conversation.
    A conversation without turns ends at the root; no conversations make no
    nodes.  Each id should occur once.
    """
    def number(value: int) -> Column:
        return F.lit(value).cast("long")

    trails = saved(conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.array_join("turns", ""), F.lit("")).alias("trail")), "conversation-trails")
    # Copies of a conversation are one row from here on.
    whole = saved(trails.groupBy("trail").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "whole-conversations")
    repeated = whole.filter("n_convs > 1").select("trail", F.col("conv_id").alias("ends"))
    ends = trails.join(repeated, "trail", "left").select(F.coalesce("ends", "conv_id").alias("ends"), "conv_id")

    words = F.transform(F.sequence(F.lit(1), _depth("trail")), lambda d: F.substring(F.col("trail"), (d * MARK - _WORDS + 1).cast("int"), F.lit(_WORDS)).try_cast("long"))

    def saved_from(depth: Column) -> Column:
        """Words that copies save from a turn on."""
        later = F.aggregate(F.slice(words, depth, F.length("trail")), number(0), lambda total, n: total + F.coalesce(n, number(0)))
        return F.when(F.col("n_convs") > 1, (F.col("n_convs") - 1) * later).otherwise(number(0))

    whole = saved(_with_shared_depth(whole), "shared-depths")
    alone = whole.filter(_depth("trail") > F.col("shared"))
    begin, depth = F.col("shared") + 1, F.col("depth")
    chains = alone.withColumn("depth", F.explode(F.sequence(begin, _depth("trail")))).select(
        F.when(depth == begin, _cut("trail", F.col("shared"))).alias("parent"), "conv_id", depth.cast("long").alias("depth"), "n_convs",
        (depth < _depth("trail")).cast("long").alias("n_children"), number(1).alias("n_leaves"), saved_from(depth).alias("saved_tokens"),
        F.when(depth == _depth("trail"), F.col("conv_id")).alias("ends"))
    entering = saved(
        whole.filter(_depth("trail") == F.col("shared")).select(
            "shared", "trail", "conv_id", "n_convs", number(0).alias("n_children"), number(0).alias("n_leaves"), number(0).alias("saved_tokens"), F.col("conv_id").alias("ends"))
        .unionByName(alone.withColumn("saved_tokens", saved_from(begin)).select(
            "shared", _cut("trail", F.col("shared")).alias("trail"), "conv_id", "n_convs", number(1).alias("n_children"), number(1).alias("n_leaves"),
            "saved_tokens", F.lit(None).cast("long").alias("ends"))), "ended-conversations")

    nodes = None
    below = None
    for length in range(entering.agg(F.max("shared")).first()[0] or 0, -1, -1):
        rows = entering.filter(F.col("shared") == length).drop("shared")
        if below is not None:
            rows = rows.unionByName(below.select(_cut("trail", F.lit(length)).alias("trail"), "conv_id", "n_convs", number(1).alias("n_children"),
                                                 "n_leaves", "saved_tokens", F.lit(None).cast("long").alias("ends")))
        last = F.coalesce(F.right("trail", F.lit(_WORDS)).try_cast("long"), number(0))
        below = rows.groupBy("trail").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS], F.max("ends").alias("ends"))
        below = saved(below.withColumns({"n_leaves": F.greatest("n_leaves", number(1)), "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * last}), "tree-level")
        nodes = below if nodes is None else nodes.unionByName(below)
    parents = nodes.select(F.col("trail").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    met = nodes.select(F.when(F.col("trail") != "", _cut("trail", _depth("trail") - 1)).alias("parent"), "conv_id", _depth("trail").cast("long").alias("depth"), *_SUMS, "ends")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends"]
    hanging = met.unionByName(chains.filter("parent is not null")).join(parents, "parent").select(*columns)
    root = met.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)
    inner = chains.filter("parent is null").withColumn("parent_conv_id", F.col("conv_id")).select(*columns)
    return hanging.unionByName(root).unionByName(inner), ends


def id_list_digests(members: DataFrame, group: str, member: str) -> DataFrame:
    """``group`` and the SHA-256 of its ascending, comma-joined ids in ``member``.

    Ids are first joined in pieces of close ids.  A group's pieces then stream
    through one hash in order, so memory stays bounded however large the group.
    """
    pieces = members.groupBy(group, F.floor(F.col(member) / _PIECE).alias("piece")).agg(F.array_join(F.array_sort(F.collect_set(member)), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or name != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], [group, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], [group, "sha256"])

    ordered = pieces.repartition(group).sortWithinPartitions(group, "piece").select(group, "ids")
    return ordered.mapInArrow(digest, f"{group} long, sha256 string")
