"""Ordered scans over a total order that stay balanced under skew.

A window partitioned by a group key sends every row of a group to one task,
so one hot group (a shared intake ticket, a triage queue) can hold a third of
the data in a single task.  These operators instead range-partition on the
whole sort order, which splits a hot group across many tasks, compute each
partition locally, and stitch partition boundaries with a summary that has
one row per partition (its size is bounded by the partition count, so it is
safe to broadcast).

The range-partitioned data is checkpointed to the session's checkpoint folder
before it is read twice: range boundaries come from sampling, and the
partition ids must be the same for the local pass and the summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.session import scratch_root, shuffle_partitions

_PID = "_scan_pid"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder (never local)."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: So many rows fit into the memory of a task with ease.
ROWS_IN_A_TASK = 400_000


def dealt(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df`` partitioned by ``columns``, into more parts than the session's number where ``rows`` are too many for that."""
    parts = -(-rows // ROWS_IN_A_TASK)
    return df.repartition(parts, *columns) if parts > shuffle_partitions(df.sparkSession) else df.repartition(*columns)


def ordered_scan(df: DataFrame, order: Sequence[str], carry: Sequence[str] = (),
                 running_sum: Mapping[str, Column] | None = None,
                 running_max: Mapping[str, Column] | None = None,
                 index: str | None = None, start: int = 0,
                 num_partitions: int | None = None) -> DataFrame:
    """Scan ``df`` in ascending ``order`` (a total order, nulls first).

    Adds, per row:

    * ``_prev`` and ``_next``: structs of the ``carry`` columns of the previous
      and next row in the global order (NULL at either end);
    * each ``running_sum`` / ``running_max`` column: the inclusive prefix sum
      or maximum over the global order;
    * ``index`` (if named): the dense position ``start, start+1, ...``.
    """
    running_sum = dict(running_sum or {})
    running_max = dict(running_max or {})
    if index:
        running_sum[index] = F.lit(1)
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    order_cols = _cols(order)

    staged = df
    for name, expr in {**running_sum, **running_max}.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    tagged = checkpoint(staged.repartitionByRange(n, *order_cols).withColumn(_PID, F.spark_partition_id()))

    w = Window.partitionBy(_PID).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols: dict[str, Column] = {}
    agg_cols: list[Column] = [F.count(F.lit(1)).alias("_scan_rows")]
    if carry:
        carried = F.struct(*[F.col(c) for c in carry])
        ordering = F.struct(*order_cols)
        local_cols["_prev"] = F.lag(carried).over(w)
        local_cols["_next"] = F.lead(carried).over(w)
        agg_cols += [F.min_by(carried, ordering).alias("_scan_first"),
                     F.max_by(carried, ordering).alias("_scan_last")]
    for name in running_sum:
        local_cols[f"_l_{name}"] = F.sum(f"_v_{name}").over(upto)
        agg_cols.append(F.sum(f"_v_{name}").alias(f"_t_{name}"))
    for name in running_max:
        local_cols[f"_l_{name}"] = F.max(f"_v_{name}").over(upto)
        agg_cols.append(F.max(f"_v_{name}").alias(f"_t_{name}"))
    local = tagged.withColumns(local_cols) if local_cols else tagged

    # One row per non-empty partition: offsets and boundary rows.
    ws = Window.orderBy(_PID)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = tagged.groupBy(_PID).agg(*agg_cols)
    summary_cols = [F.col(_PID)]
    if carry:
        summary_cols += [F.lag("_scan_last").over(ws).alias("_scan_plast"),
                         F.lead("_scan_first").over(ws).alias("_scan_nfirst")]
    for name in running_sum:
        summary_cols.append(F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}"))
    for name in running_max:
        summary_cols.append(F.max(f"_t_{name}").over(before).alias(f"_o_{name}"))
    summary = summary.select(*summary_cols)

    out = local.join(F.broadcast(summary), _PID)
    final: dict[str, Column] = {}
    if carry:
        final["_prev"] = F.coalesce(F.col("_prev"), F.col("_scan_plast"))
        final["_next"] = F.coalesce(F.col("_next"), F.col("_scan_nfirst"))
    for name in running_sum:
        total = F.col(f"_o_{name}") + F.col(f"_l_{name}")
        final[name] = (total - 1 + F.lit(start)).cast("long") if name == index else total
    for name in running_max:
        final[name] = F.greatest(F.col(f"_o_{name}"), F.col(f"_l_{name}"))
    out = out.withColumns(final)
    drop = [_PID, "_scan_plast", "_scan_nfirst"]
    for name in {**running_sum, **running_max}:
        drop += [f"_v_{name}", f"_l_{name}", f"_o_{name}"]
    return out.drop(*[c for c in drop if c in out.columns])


def dense_keys(df: DataFrame, order: Sequence[str], key: str, start: int = 0,
               num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start+1 .. start+n`` in ``order`` without a single-task window.

    Rows are range-partitioned and sorted on ``order``; each row's position in
    its partition comes from ``monotonically_increasing_id`` (partition id in
    the upper bits), and the partition's offset from a per-partition count.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    order_cols = _cols(order)
    tagged = checkpoint(df.repartitionByRange(n, *order_cols)
                        .sortWithinPartitions(*order_cols)
                        .withColumn(_PID, F.spark_partition_id())
                        .withColumn("_scan_mono", F.monotonically_increasing_id()))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_scan_rows"))
    ws = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_scan_rows").over(ws), F.lit(0)).alias("_scan_off"))
    local_pos = F.col("_scan_mono") - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(key, (F.lit(start) + F.col("_scan_off") + local_pos + 1).cast("long"))
            .drop(_PID, "_scan_mono", "_scan_off"))


def same_group(struct_col: str, group: Sequence[str]) -> Column:
    """True when the neighbour struct exists and belongs to this row's group."""
    cond = F.col(struct_col).isNotNull()
    for g in group:
        cond = cond & F.col(f"{struct_col}.{g}").eqNullSafe(F.col(g))
    return cond


def neighbour(struct_col: str, field: str, group: Sequence[str]) -> Column:
    """A field of the previous/next row, NULL when it is in another group."""
    return F.when(same_group(struct_col, group), F.col(f"{struct_col}.{field}"))


def _overlap_runs(df: DataFrame, group: str, ident: str, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Index non-empty intervals by (group, start, id) and find each one's run end."""
    iv = df.select(group, ident, start, end).where(
        F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    iv = checkpoint(ordered_scan(iv, [group, start, ident], index="_ov_idx").select(group, ident, start, end, "_ov_idx"))
    no_long = F.lit(None).cast("long")
    starts = iv.select(F.col(group).alias("_g"), F.lit(0).alias("_open"), F.col(start).alias("_t"),
                       F.lit(1).alias("_kind"), F.col("_ov_idx").alias("_start_idx"), no_long.alias("_q_idx"))
    # An unbounded end sorts after every start of its group.
    ends = iv.select(F.col(group).alias("_g"), F.when(F.col(end).isNull(), 1).otherwise(0).alias("_open"),
                     F.col(end).alias("_t"), F.lit(0).alias("_kind"), no_long.alias("_start_idx"),
                     F.col("_ov_idx").alias("_q_idx"))
    scanned = ordered_scan(starts.unionByName(ends), ["_g", "_open", "_t", "_kind", "_start_idx", "_q_idx"],
                           running_max={"_hi": F.col("_start_idx")})
    runs = scanned.where(F.col("_kind") == 0).select(F.col("_g").alias(group), F.col("_q_idx").alias("_ov_idx"),
                                                     "_hi")
    return iv, runs


def overlapping_pairs(df: DataFrame, group: str, ident: str, start: str, end: str) -> DataFrame:
    """Pairs of half-open ``[start, end)`` intervals of one group that overlap.

    ``end`` NULL means unbounded; empty intervals overlap nothing.  Intervals
    are sorted by (group, start, id); the intervals overlapping interval ``i``
    from later in that order form a contiguous run ending at the last one that
    starts before ``i`` ends.  That run end is found by one ordered scan over
    starts and ends together, so the work is proportional to the number of
    intervals plus the number of overlapping pairs, with no per-group
    cross product.  Returns (group, first_id, second_id) with first_id < second_id.
    """
    iv, runs = _overlap_runs(df, group, ident, start, end)
    runs = runs.where(F.col("_hi") > F.col("_ov_idx"))
    pairs = runs.select(F.col("_ov_idx").alias("_i"),
                        F.explode(F.sequence(F.col("_ov_idx") + 1, F.col("_hi"))).alias("_j"))
    left = iv.select(F.col("_ov_idx").alias("_i"), F.col(group), F.col(ident).alias("_id_i"))
    right = iv.select(F.col("_ov_idx").alias("_j"), F.col(ident).alias("_id_j"))
    out = pairs.join(left, "_i").join(right, "_j")
    return out.select(group, F.least("_id_i", "_id_j").alias("first_id"),
                      F.greatest("_id_i", "_id_j").alias("second_id"))


def overlap_counts(df: DataFrame, group: str, ident: str, start: str, end: str) -> DataFrame:
    """Number of overlapping pairs per group, without listing the pairs."""
    _, runs = _overlap_runs(df, group, ident, start, end)
    return runs.groupBy(group).agg(F.sum(F.col("_hi") - F.col("_ov_idx")).alias("overlaps"))
