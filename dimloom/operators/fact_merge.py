"""Merging a staged batch into an existing timespan fact.

``merge_fact`` is the corrected merge: intervals are tracked by work item,
whole timestamps are compared, late intervals are rejected and every touched
item is re-folded so its ends are capped at the next start and exactly one
row is current.  Untouched items pass through without being re-read.

``legacy_stage`` and ``legacy_merge`` reproduce the original three-step merge
with its faults, on surrogate and date/time keys: an insert guarded by the
current row of (staff, item), a supersede that needs both the start date
and the start time to differ, and a close that compares the end date or the
end time.  They exist to compare an old warehouse with the corrected load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.calendar import date_key, in_calendar
from dimloom.functions.keys import round_to_second
from dimloom.operators.intervals import FACT_COLUMNS, accept_in_landing_order, build_intervals
from dimloom.operators.sequence import checkpoint, dense_keys

PRIOR_LANDING = "0001-01-01 00:00:00"


def merge_fact(prior: DataFrame | None, batch_clean: DataFrame, assignees: DataFrame,
               refresh: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (new fact, late rows) after merging clean deliveries of a batch.

    ``prior`` rows of touched items re-enter as deliveries landed before the
    batch, so the fold, the end capping and the current flag are recomputed
    for those items only.  Items in ``refresh`` (work_item_id), such as items
    whose header landed in this batch, are re-folded too so they pick up a
    new assignee.
    """
    touched = batch_clean.select("work_item_id")
    if refresh is not None:
        touched = touched.unionByName(refresh.select("work_item_id"))
    touched = touched.distinct()
    deliveries = batch_clean.select("state_history_id", "work_item_id", "status_id", "location_id", "start_date",
                                    "end_date", "landed_at")
    if prior is not None:
        held = prior.join(touched, "work_item_id", "left_semi").select(
            F.col("history_id").alias("state_history_id"), "work_item_id", "status_id", "location_id",
            F.col("start_ts").alias("start_date"), F.col("end_ts").alias("end_date"),
            F.lit(PRIOR_LANDING).cast("timestamp_ntz").alias("landed_at"))
        deliveries = held.unionByName(deliveries)
    deliveries = deliveries.join(assignees, "work_item_id")
    decided = accept_in_landing_order(deliveries)
    late = decided.where(~F.col("accepted")).drop("accepted", "staff_id")
    rebuilt = build_intervals(decided.where("accepted").drop("accepted"), counted=deliveries)
    if prior is None:
        return rebuilt, late
    kept = prior.join(touched, "work_item_id", "left_anti").select(*FACT_COLUMNS)
    return kept.unionByName(rebuilt.select(*FACT_COLUMNS)), late


# ---------------------------------------------------------------- legacy merge

LEGACY_COLUMNS = ["staff_sk", "location_sk", "status_sk", "work_item_sk", "start_date_sk", "start_time_sk",
                  "end_date_sk", "end_time_sk", "snapshot_current"]


def _legacy_keys(ts: Column, prefix: str) -> dict[str, Column]:
    """Date cut from the raw timestamp, time rounded on its own; -1 outside the calendar."""
    d = F.to_date(ts)
    r = round_to_second(ts)
    dkey = F.when(ts.isNotNull() & in_calendar(d), date_key(d)).otherwise(F.lit(-1)).cast("int")
    tkey = F.when(ts.isNotNull(), F.hour(r) * 10000 + F.minute(r) * 100 + F.second(r)).otherwise(F.lit(-1)).cast("int")
    return {f"{prefix}_date_sk": dkey, f"{prefix}_time_sk": tkey}


def legacy_stage(history: DataFrame, items: DataFrame, location_dim: DataFrame, employee_dim: DataFrame,
                 status_dim: DataFrame, work_item_dim: DataFrame) -> DataFrame:
    """Stage the fact as originally written: SK lookups on current versions, a
    nine-column dedupe and a current flag from string maxima."""
    rows = history.where(F.col("start_date").isNotNull()).join(
        items.select("work_item_id", "assigned_to"), "work_item_id", "left")

    def current(dim: DataFrame, src: str, sk: str, alias: str) -> DataFrame:
        return dim.where("is_current").select(F.col(src).alias(alias), F.col(sk))

    staged = (rows
              .join(current(location_dim, "source_location_id", "location_sk", "_loc"),
                    F.col("location_id").cast("string") == F.col("_loc"))
              .join(current(employee_dim, "source_staff_id", "staff_sk", "_staff"),
                    F.col("assigned_to").cast("string") == F.col("_staff"))
              .join(current(status_dim, "source_status_id", "status_sk", "_st"),
                    F.col("status_id").cast("string") == F.col("_st"))
              .join(current(work_item_dim, "source_work_item_id", "work_item_sk", "_wi"),
                    F.col("work_item_id").cast("string") == F.col("_wi")))
    staged = staged.select("staff_sk", "location_sk", "status_sk", "work_item_sk",
                           *[c.alias(k) for k, c in _legacy_keys(F.col("start_date"), "start").items()],
                           *[c.alias(k) for k, c in _legacy_keys(F.col("end_date"), "end").items()])
    staged = staged.dropDuplicates()
    start_s = F.concat(F.col("start_date_sk").cast("string"), F.col("start_time_sk").cast("string"))
    end_raw = F.concat(F.when(F.col("end_date_sk") == -1, F.lit(99999999)).otherwise(F.col("end_date_sk")).cast("string"),
                       F.when(F.col("end_time_sk") == -1, F.lit(99999999)).otherwise(F.col("end_time_sk")).cast("string"))
    end_s = F.concat(F.col("end_date_sk").cast("string"), F.col("end_time_sk").cast("string"))
    g = ["staff_sk", "location_sk", "work_item_sk"]
    maxima = staged.groupBy(*g).agg(F.max(start_s).alias("_ms"),
                                    F.replace(F.max(end_raw), F.lit("99999999"), F.lit("-1")).alias("_me"))
    flagged = staged.join(maxima, g).withColumn("snapshot_current", (start_s == F.col("_ms")) & (end_s == F.col("_me")))
    return flagged.select(*LEGACY_COLUMNS)


def legacy_merge(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """Insert, supersede and close as originally written; returns the new fact with ``rn``."""
    # The staged batch feeds every step; materialize it once.
    src = checkpoint(source.select(*LEGACY_COLUMNS))
    if target is None:
        target = src.limit(0).withColumn("rn", F.lit(None).cast("long"))
    tgt = target.select("rn", *LEGACY_COLUMNS)
    max_rn = tgt.agg(F.max("rn")).first()[0] or 0

    # Step 1: insert rows unmatched on the version key, unless the row is
    # current and the target holds a current row of the same (staff, item).
    version_key = ["staff_sk", "work_item_sk", "start_date_sk", "start_time_sk", "status_sk"]
    unmatched = src.join(tgt.select(*version_key), version_key, "left_anti")
    guard = tgt.where("snapshot_current").select("staff_sk", "work_item_sk").distinct()
    guarded = unmatched.alias("s").join(
        guard.alias("g"), (F.col("s.staff_sk").eqNullSafe(F.col("g.staff_sk"))) &
        (F.col("s.work_item_sk").eqNullSafe(F.col("g.work_item_sk"))) & F.col("s.snapshot_current"), "left_anti")
    inserts1 = guarded.select(*LEGACY_COLUMNS)
    t1 = tgt.unionByName(inserts1.withColumn("rn", F.lit(None).cast("long")))

    # Step 2: current target rows whose (staff, location, item) has a current
    # source row with a different start date and a different start time are
    # ended at that start; each matched source row is inserted.
    # Both are read off the source rows of the same track, so the target moves once.
    track = ["staff_sk", "location_sk", "work_item_sk"]
    s_cur = src.where("snapshot_current").groupBy(*track).agg(F.collect_list(F.struct(*LEGACY_COLUMNS)).alias("_src"))
    later = F.filter("_src", lambda s: (s.start_date_sk != F.col("start_date_sk")) & (s.start_time_sk != F.col("start_time_sk")))
    t1 = t1.join(s_cur, track, "left").withColumn("_later", F.when(F.col("snapshot_current") & (F.size(later) > 0), later))
    new_end = F.array_max(F.transform("_later", lambda s: F.struct(s.start_date_sk.alias("date"), s.start_time_sk.alias("time"))))
    ended = {"end_date_sk": F.coalesce(new_end.date, "end_date_sk"), "end_time_sk": F.coalesce(new_end.time, "end_time_sk"),
             "snapshot_current": F.col("snapshot_current") & F.col("_later").isNull()}
    row = F.struct("rn", *[ended.get(c, F.col(c)).alias(c) for c in LEGACY_COLUMNS])
    inserts2 = F.transform("_later", lambda s: F.struct(F.lit(None).cast("long").alias("rn"), *[s[c].alias(c) for c in LEGACY_COLUMNS]))
    t2 = t1.select(F.explode(F.when(F.col("_later").isNull(), F.array(row)).otherwise(F.concat(F.array(row), inserts2))).alias("_row")).select("_row.*")

    # Step 3: rows equal on every key column and the start, where the source
    # has a greater end date or a greater end time, take the source end and flag.
    close_key = ["staff_sk", "location_sk", "status_sk", "work_item_sk", "start_date_sk", "start_time_sk"]
    closes = F.struct(F.col("end_date_sk").alias("date"), F.col("end_time_sk").alias("time"), F.col("snapshot_current").alias("current"))
    s_close = src.groupBy(*close_key).agg(F.collect_set(closes).alias("_closes"))
    close = F.array_max(F.filter("_closes", lambda c: (c.date > F.col("end_date_sk")) | (c.time > F.col("end_time_sk"))))
    t3 = t2.join(s_close, close_key, "left").withColumn("_close", close)
    t3 = checkpoint(t3.select("rn", *[F.coalesce(f"_close.{end}", c).alias(c) if end else F.col(c) for c, end in
                                      ((c, {"end_date_sk": "date", "end_time_sk": "time", "snapshot_current": "current"}.get(c)) for c in LEGACY_COLUMNS)]))

    # New rows continue the row number in (item, start date, start time) order.
    old = t3.where(F.col("rn").isNotNull())
    new = dense_keys(t3.where(F.col("rn").isNull()).drop("rn"),
                     ["work_item_sk", "start_date_sk", "start_time_sk", "staff_sk", "location_sk", "status_sk",
                      "end_date_sk", "end_time_sk", "snapshot_current"], "rn", start=int(max_rn))
    return old.unionByName(new.select("rn", *LEGACY_COLUMNS))
