"""Close-of-play views of the timespan fact.

The close-of-play state of an item on a day is the interval with the latest
start among those touching the day.  Because each end is capped at the next
start, every interval owns a contiguous run of days (from its start day to
the day before the next interval's start day, or its own end day), so daily
states come from expanding owned days only, with no per-(item, day)
aggregation and no shuffle on the item.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lit_date(day: dt.date | str) -> Column:
    return F.lit(str(day)).cast("date")


def expand_daily(intervals: DataFrame, as_of_day: dt.date | str) -> DataFrame:
    """One row per interval and each day it touches; open ones run to ``as_of_day``."""
    asof = _lit_date(as_of_day)
    first = F.to_date("start_ts")
    last = F.coalesce(F.to_date("end_ts"), asof)
    return (intervals.where(first <= asof)
            .select("work_item_id", "start_ts", "status_id",
                    F.explode(F.sequence(first, last)).alias("day")))


def owned_days(intervals: DataFrame, as_of_day: dt.date | str) -> DataFrame:
    """``intervals`` with the run of days at whose close each is the item's state, ``first_day`` to ``last_day``.

    Needs ``next_start_ts`` from ``build_intervals(..., sequence=True)``.
    Intervals that own no day drop out.
    """
    asof = _lit_date(as_of_day)
    first = F.to_date("start_ts")
    nxt = F.to_date("next_start_ts")
    own_end = F.coalesce(F.to_date("end_ts"), asof)
    last = F.when(nxt.isNotNull() & (nxt <= asof), F.least(own_end, F.date_sub(nxt, 1))).otherwise(own_end)
    return intervals.where(first <= asof).withColumns({"first_day": first, "last_day": last}).where("last_day >= first_day")


def close_of_play(intervals: DataFrame, as_of_day: dt.date | str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (item, day) tracked: the state at the end of that day, and the columns in ``keep``."""
    return owned_days(intervals, as_of_day).select("work_item_id", F.explode(F.sequence("first_day", "last_day")).alias("day"),
                                                   "status_id", "location_id", "staff_id", *keep)


def by_month(runs: DataFrame) -> DataFrame:
    """The runs of ``owned_days`` cut where a month ends, with ``month``, its first day."""
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("interval 1 month"))
    return (runs.withColumn("month", F.explode(months))
            .withColumns({"first_day": F.greatest("first_day", "month"), "last_day": F.least("last_day", F.last_day("month"))}))


def state_on_day(intervals: DataFrame, day: dt.date | str) -> DataFrame:
    """Close-of-play state of every item on one day, by a filter and a grouped max."""
    d = _lit_date(day)
    touching = intervals.where((F.to_date("start_ts") <= d) &
                               (F.col("end_ts").isNull() | (F.to_date("end_ts") >= d)))
    best = F.max_by(F.struct("status_id", "location_id", "staff_id", "start_ts"),
                    F.struct("start_ts", "history_id", "status_id")).alias("_s")
    return (touching.groupBy("work_item_id").agg(best)
            .select("work_item_id", "_s.status_id", "_s.location_id", "_s.staff_id", "_s.start_ts"))


def sla_status(daily: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Days over target for (item, day) rows.

    ``targets`` has work_item_id, target_date, completed_date as dates; without
    it ``daily`` has these dates.
    """
    j = daily if targets is None else daily.join(targets, "work_item_id", "left")
    until = F.least(F.col("day"), F.col("completed_date"))
    days = F.when(F.col("target_date").isNotNull(),
                  F.greatest(F.lit(0), F.datediff(until, F.col("target_date"))))
    return j.withColumn("days_over_sla", days.cast("int")) \
        .withColumn("is_overdue", F.coalesce(F.col("days_over_sla") > 0, F.lit(False)))
