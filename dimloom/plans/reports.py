"""Close-of-play and flow reports over the timespan fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.calendar import fiscal_calendar
from dimloom.operators.daily import close_of_play, expand_daily, sla_status
from dimloom.operators.daily import state_on_day as _state_on_day
from dimloom.operators.intervals import latest_per_key
from dimloom.plans.common import intervals, tables

REPORT_DAY = dt.date(2024, 6, 28)


def state_on_day(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The close-of-play state of every work item on ``day``."""
    return _state_on_day(intervals(spark, root), day)


def status_counts_on_day(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """How many work items were in each status at close of play on ``day``."""
    (statuses,) = tables(spark, root, "statuses")
    counts = state_on_day(spark, root, day).groupBy("status_id").agg(F.count(F.lit(1)).alias("items"))
    names = statuses.select("status_id", F.col("description").alias("status_name"))
    return counts.join(names, "status_id", "left").select("status_id", "status_name", "items")


AS_OF_DAY = dt.date(2024, 12, 31)
AS_OF = dt.datetime(2025, 1, 1)
OPEN_STATUSES = (1, 2, 4)
DONE, ACTIVE, ON_HOLD, QUEUED, WITHDRAWN = 3, 2, 4, 1, 5


def _ts_sql(ts: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ'{ts:%Y-%m-%d %H:%M:%S}'"


def _seconds(start: str, end: str):
    """Whole seconds from ``start`` to ``end`` (SQL expressions)."""
    return F.expr(f"timestampdiff(SECOND, {start}, {end})")


def item_targets(items: DataFrame) -> DataFrame:
    """Target and completion dates of each item's latest-landed header."""
    latest = latest_per_key(items, "work_item_id", ["target_date", "completed_date"],
                            ["landed_at", "completed_date", "target_date"])
    return latest.select("work_item_id", F.to_date("target_date").alias("target_date"),
                         F.to_date("completed_date").alias("completed_date"))


def assignee_workload_on_day(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Open work per assignee at close of play on ``day``, split by status."""
    rows = state_on_day(spark, root, day).where(F.col("status_id").isin(*OPEN_STATUSES))
    return rows.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("open_items"),
        F.count_if(F.col("status_id") == QUEUED).alias("queued"),
        F.count_if(F.col("status_id") == ACTIVE).alias("active"),
        F.count_if(F.col("status_id") == ON_HOLD).alias("on_hold"))


def expand_daily_states(spark: SparkSession, root: str, as_of_day: dt.date = AS_OF_DAY) -> DataFrame:
    """Every interval expanded to one row per calendar day it touches."""
    return expand_daily(intervals(spark, root), as_of_day)


def close_of_play_daily(spark: SparkSession, root: str, as_of_day: dt.date = AS_OF_DAY) -> DataFrame:
    """The state of each item at close of play on every day it was tracked."""
    return close_of_play(intervals(spark, root, sequence=True), as_of_day)


def sla_overdue_daily(spark: SparkSession, root: str, as_of_day: dt.date = AS_OF_DAY) -> DataFrame:
    """Per item and tracked day: past target or not, and by how many days."""
    (items,) = tables(spark, root, "work_items")
    # Dates join the intervals, which are far fewer than their days.
    dated = intervals(spark, root, sequence=True).join(item_targets(items), "work_item_id", "left")
    return sla_status(close_of_play(dated, as_of_day, keep=("target_date", "completed_date"))).select(
        "work_item_id", "day", "status_id", "target_date", "completed_date", "days_over_sla", "is_overdue")


def overdue_by_office_on_day(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Overdue work items per office at close of play on ``day``."""
    (items,) = tables(spark, root, "work_items")
    rows = state_on_day(spark, root, day).withColumn("day", F.lit(day))
    rows = sla_status(rows, item_targets(items))
    return rows.groupBy("location_id").agg(F.count(F.lit(1)).alias("items"),
                                           F.count_if("is_overdue").alias("overdue"),
                                           F.max("days_over_sla").alias("max_days_over"))


def office_backlog_daily(spark: SparkSession, root: str, as_of_day: dt.date = AS_OF_DAY) -> DataFrame:
    """Items not done or withdrawn per office at close of play each day."""
    (offices,) = tables(spark, root, "offices")
    daily = close_of_play_daily(spark, root, as_of_day).where(~F.col("status_id").isin(DONE, WITHDRAWN))
    counts = daily.groupBy("day", "location_id").agg(F.count(F.lit(1)).alias("open_items"),
                                                     F.count_if(F.col("status_id") == ON_HOLD).alias("on_hold"),
                                                     F.count_if(F.col("status_id") == QUEUED).alias("queued"))
    names = offices.select(F.col("location_id").cast("short").alias("location_id"), "office_name")
    return counts.join(names, "location_id", "left").select("day", "location_id", "office_name", "open_items",
                                                            "on_hold", "queued")


def time_in_status_per_item(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Total time each item spent in each status; open intervals count up to ``as_of``."""
    fact = intervals(spark, root)
    return (fact.groupBy("work_item_id", "status_id")
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.sum(_seconds("start_ts", f"coalesce(end_ts, {_ts_sql(as_of)})")).alias("seconds"))
            .withColumn("days", F.col("seconds") / F.lit(86400.0)))


def first_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Time from an item's first state until it first became active."""
    fact = intervals(spark, root)
    per = fact.groupBy("work_item_id").agg(
        F.min("start_ts").alias("first_start"),
        F.min(F.when(F.col("status_id") == ACTIVE, F.col("start_ts"))).alias("first_active"))
    return per.withColumn("response_seconds", _seconds("first_start", "first_active"))


def longest_open_items(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, n: int = 100) -> DataFrame:
    """The ``n`` items open longest at ``as_of``; a top-k report, so the limit is the feature."""
    fact = intervals(spark, root)
    per = fact.groupBy("work_item_id").agg(
        F.min("start_ts").alias("first_start"),
        F.max_by("status_id", F.col("is_current").cast("int")).alias("status_id"),
        F.max(F.col("is_current").cast("int")).alias("_has_current"))
    open_items = per.where((F.col("_has_current") == 1) & ~F.col("status_id").isin(DONE, WITHDRAWN))
    aged = open_items.withColumn(
        "age_days", F.floor(_seconds("first_start", _ts_sql(as_of))
                            / 86400).cast("int"))
    top = aged.orderBy(F.col("age_days").desc(), F.col("work_item_id")).limit(n)
    w = Window.orderBy(F.col("age_days").desc(), F.col("work_item_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "work_item_id", "status_id",
                      "first_start", "age_days")


def office_moves_per_item(spark: SparkSession, root: str) -> DataFrame:
    """How often each item moved between offices over its state history."""
    fact = intervals(spark, root, sequence=True)
    moved = F.col("prev_location_id").isNotNull() & (F.col("prev_location_id") != F.col("location_id"))
    per = fact.groupBy("work_item_id").agg(
        F.count_if(moved).alias("moves"),
        F.count_distinct("location_id").alias("offices"),
        F.max_by("location_id", F.col("is_current").cast("int")).alias("last_location_id"))
    return per.where(F.col("moves") > 0)


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transitions between consecutive statuses across all items."""
    fact = intervals(spark, root, sequence=True).where(F.col("prev_status_id").isNotNull())
    return fact.groupBy(F.col("prev_status_id").alias("from_status_id"), F.col("status_id").alias("to_status_id")) \
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("work_item_id").alias("items"))


def reopened_items(spark: SparkSession, root: str) -> DataFrame:
    """Items that became active again after being marked done."""
    fact = intervals(spark, root, sequence=True)
    done = fact.where(F.col("status_id") == DONE).groupBy("work_item_id").agg(F.min("start_ts").alias("first_done_ts"))
    active = fact.where(F.col("status_id") == ACTIVE).join(done, "work_item_id")
    per = active.groupBy("work_item_id", "first_done_ts").agg(
        F.min(F.when(F.col("start_ts") > F.col("first_done_ts"), F.col("start_ts"))).alias("reopened_ts"),
        F.count_if(F.col("prev_status_id") == DONE).alias("reopenings"))
    return per.where(F.col("reopened_ts").isNotNull())


def completions_by_fiscal_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Completed items per fiscal quarter (June start) and priority."""
    items, priorities = tables(spark, root, "work_items", "priorities")
    fact = intervals(spark, root)
    done = fact.where(F.col("status_id") == DONE).groupBy("work_item_id").agg(F.min("start_ts").alias("_done"))
    prio = latest_per_key(items, "work_item_id", ["priority_id"], ["landed_at", "priority_id"])
    names = priorities.select("priority_id", F.col("description").alias("priority"))
    fiscal = fiscal_calendar(F.to_date("_done"))
    rows = done.join(prio, "work_item_id", "left").withColumns(fiscal)
    return (rows.groupBy("fiscal_year", "fiscal_quarter", "priority_id").agg(F.count(F.lit(1)).alias("completed"))
            .join(names, "priority_id", "left")
            .select("fiscal_year", "fiscal_quarter", "priority_id", "priority", "completed"))


def pause_time_per_item(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """On-hold time in the state history against the paused days the item reports."""
    (items,) = tables(spark, root, "work_items")
    fact = intervals(spark, root).where(F.col("status_id") == ON_HOLD)
    held = fact.groupBy("work_item_id").agg(
        F.sum(_seconds("start_ts", f"coalesce(end_ts, {_ts_sql(as_of)})")).alias("hold_seconds"))
    reported = latest_per_key(items, "work_item_id", ["days_paused_for"], ["landed_at", "days_paused_for"]) \
        .where(F.col("days_paused_for").isNotNull())
    j = held.join(reported, "work_item_id", "full")
    return j.select("work_item_id", F.coalesce(F.col("hold_seconds"), F.lit(0)).cast("long").alias("hold_seconds"),
                    F.col("days_paused_for").cast("int").alias("reported_days"),
                    (F.coalesce(F.col("hold_seconds"), F.lit(0)) / F.lit(86400.0)
                     - F.col("days_paused_for")).cast("double").alias("gap_days"))


def items_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Work items with no usable state interval."""
    (items,) = tables(spark, root, "work_items")
    first = items.groupBy("work_item_id").agg(F.min("landed_at").alias("first_landed"))
    tracked = intervals(spark, root).select("work_item_id").distinct()
    return first.join(tracked, "work_item_id", "left_anti")


def cycle_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours to completion per priority."""
    (items,) = tables(spark, root, "work_items")
    latest = latest_per_key(items, "work_item_id", ["priority_id", "start_date", "completed_date"],
                            ["landed_at", "completed_date"])
    done = latest.where(F.col("completed_date").isNotNull() & (F.col("completed_date") >= F.col("start_date")))
    hours = _seconds("start_date", "completed_date") / F.lit(3600.0)
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], 10000)
    return done.groupBy("priority_id").agg(F.count(F.lit(1)).alias("items"), q.alias("_q")).select(
        "priority_id", "items", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"))


def sla_breach_rate_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Share of completed items finished after target, per priority and fiscal quarter."""
    (items,) = tables(spark, root, "work_items")
    latest = latest_per_key(items, "work_item_id", ["priority_id", "target_date", "completed_date"],
                            ["landed_at", "completed_date", "target_date"])
    done = latest.where(F.col("completed_date").isNotNull() & F.col("target_date").isNotNull())
    done = done.withColumns(fiscal_calendar(F.to_date("completed_date")))
    agg = done.groupBy("priority_id", "fiscal_year", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("completed"),
        F.count_if(F.col("completed_date") > F.col("target_date")).alias("breached"))
    return agg.withColumn("breach_rate", F.col("breached") / F.col("completed"))


def page_work_items(spark: SparkSession, root: str, offset: int = 100, size: int = 50) -> DataFrame:
    """One page of current item headers in due-date order; paging is the feature."""
    (items,) = tables(spark, root, "work_items")
    latest = latest_per_key(items, "work_item_id", ["target_date", "subject"],
                            ["landed_at", "completed_date", "target_date"])
    order = [F.col("target_date").asc_nulls_last(), F.col("work_item_id")]
    page = latest.orderBy(*order).offset(offset).limit(size)
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) + offset).cast("long").alias("position"), "work_item_id",
                       "target_date", "subject")


def distinct_items_per_office_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct items with a state change per office and month."""
    history, offices = tables(spark, root, "state_history", "offices")
    known = offices.select(F.col("location_id").cast("short").alias("location_id"))
    rows = history.where(F.col("start_date").isNotNull()).join(known, "location_id", "left_semi")
    return rows.groupBy("location_id", F.trunc(F.to_date("start_date"), "month").alias("month")).agg(
        F.approx_count_distinct("work_item_id", 0.005).alias("items"), F.count(F.lit(1)).alias("rows"))


def rejects_per_landing(spark: SparkSession, root: str) -> DataFrame:
    """State rows rejected per landing and reason, to watch source quality over time."""
    from dimloom.plans.common import classified_history
    rej = classified_history(spark, root).where(F.col("reason").isNotNull())
    return rej.groupBy("landed_at", "reason").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.count_distinct("work_item_id").alias("items"))


def time_in_status_by_office_month(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Hours spent in each status per office and start month; open intervals run to ``as_of``."""
    fact = intervals(spark, root)
    secs = _seconds("start_ts", f"coalesce(end_ts, {_ts_sql(as_of)})")
    return (fact.groupBy("location_id", F.trunc(F.to_date("start_ts"), "month").alias("month"), "status_id")
            .agg(F.count(F.lit(1)).alias("intervals"), F.count_distinct("work_item_id").alias("items"),
                 (F.sum(secs) / F.lit(3600.0)).alias("hours")))


def status_dwell_percentiles(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Approximate median and 90th percentile hours per status visit, per office and status.

    Shows where work waits; open intervals count up to ``as_of``.
    """
    fact = intervals(spark, root)
    hours = _seconds("start_ts", f"coalesce(end_ts, {_ts_sql(as_of)})") / F.lit(3600.0)
    q = F.percentile_approx(hours, [0.5, 0.9], 10000)
    return (fact.groupBy("location_id", "status_id")
            .agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("location_id", "status_id", "visits", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours")))
