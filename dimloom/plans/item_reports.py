"""How work items ran their course: completion, targets, load per assignee, restated figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.keys import ts_lit
from dimloom.operators.intervals import classify_history, clean_rows, latest_per_key
from dimloom.operators.sequence import dealt, ordered_scan
from dimloom.plans.common import intervals, tables
from dimloom.plans.reports import ACTIVE, AS_OF, DONE, WITHDRAWN

_MONDAY = dt.date(1900, 1, 1)
MONTH_ENDS = [dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1) for year in (2023, 2024) for month in range(1, 13)]
#: A day's rows land by this time of the next morning.
LANDING_TIME = dt.time(2)


def _apart(unit: str, start: str, end: str) -> Column:
    """Whole units from ``start`` to ``end``."""
    return F.expr(f"timestampdiff({unit}, {start}, {end})")


def peak_active_items(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The most items each assignee had active at one time, and when that was first reached.

    Starts count up and ends down.  All of an assignee's intervals end, so one
    running sum over everybody's changes is back at zero where the next one
    begins, and a queue with a large share of all items needs no task of its own.
    """
    active = intervals(spark, root).where(F.col("status_id") == ACTIVE)
    active = active.select("staff_id", "start_ts", F.coalesce("end_ts", ts_lit(as_of)).alias("end_ts")).where("end_ts > start_ts")
    changes = active.select("staff_id", F.explode(F.array(F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("change")),
                                                          F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy("staff_id", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    counted = ordered_scan(changes, ["staff_id", "at"], running_sum={"items": F.col("change")})
    return counted.groupBy("staff_id").agg(F.max("items").alias("peak_items"), F.min_by("at", F.struct(-F.col("items"), F.col("at"))).alias("peak_start"))


def watched_items(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each item that had started, with its priority, assignee and the ``days`` until it was done, withdrawn or last seen."""
    (items,) = tables(spark, root, "work_items")
    now = ts_lit(as_of)
    per_item = intervals(spark, root).groupBy("work_item_id").agg(
        F.min("start_ts").alias("first_start"), F.min(F.when(F.col("status_id") == DONE, F.col("start_ts"))).alias("done"), F.max("staff_id").alias("staff_id"),
        F.max(F.when(F.col("is_current") & (F.col("status_id") == WITHDRAWN), F.col("start_ts"))).alias("withdrawn"))
    watched = (per_item.where(F.col("first_start") <= now).withColumn("until", F.least(F.coalesce("done", "withdrawn", now), now))
               .withColumn("days", _apart("DAY", "first_start", "until").cast("int"))
               .join(latest_per_key(items, "work_item_id", ["priority_id"], ["landed_at", "priority_id"]), "work_item_id"))
    by_now = {f"is_{c}": F.coalesce(F.col(c) <= now, F.lit(False)) for c in ("done", "withdrawn")}
    return watched.withColumns(by_now).select("work_item_id", "priority_id", "staff_id", "days", *by_now)


def completion_curve(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Share of items done within each number of days, per priority.

    Items not done count among those at risk for as long as they were watched
    (the product-limit estimate), so recent items do not pull the curve down.
    """
    watched = watched_items(spark, root, as_of)
    counts = watched.groupBy("priority_id", "days").agg(F.count(F.lit(1)).alias("items"), F.count_if("is_done").alias("done_items"))
    # From here on there is one row per priority and day of age.
    by_days = Window.partitionBy("priority_id").orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("items").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    left = F.product(1 - F.col("done_items") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("share_done", 1 - left).where("done_items > 0").select("priority_id", "days", "at_risk", "done_items", "share_done")


def reconcile_completions(spark: SparkSession, root: str) -> DataFrame:
    """When each item was completed by its header and by its history, and how far these lie apart."""
    (items,) = tables(spark, root, "work_items")
    header = latest_per_key(items, "work_item_id", ["completed_date"], ["landed_at", "completed_date"]).withColumnRenamed("completed_date", "header_completed")
    done = intervals(spark, root).where(F.col("status_id") == DONE).groupBy("work_item_id").agg(F.min("start_ts").alias("history_completed"))
    both = header.join(done, "work_item_id", "left").where("header_completed is not null or history_completed is not null")
    kind = (F.when(F.col("history_completed").isNull(), "header_only").when(F.col("header_completed").isNull(), "history_only")
            .when(F.col("header_completed") == F.col("history_completed"), "equal").otherwise("differ"))
    return both.select("work_item_id", kind.alias("kind"), "header_completed", "history_completed",
                       (_apart("MICROSECOND", "header_completed", "history_completed") / F.lit(1e6)).alias("gap_seconds"))


def _weekdays_until(day: str) -> Column:
    """Mondays to Fridays from a fixed Monday up to ``day``."""
    days = F.datediff(F.col(day), F.lit(_MONDAY))
    return 5 * F.floor(days / 7) + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def sla_in_working_days(spark: SparkSession, root: str) -> DataFrame:
    """Completed items against their SLA in working days, which leave out weekends and 25 December."""
    (items,) = tables(spark, root, "work_items")
    latest = latest_per_key(items, "work_item_id", ["sla", "start_date", "completed_date"], ["landed_at", "completed_date", "target_date", "start_date", "sla"])
    done = latest.where("completed_date >= start_date").select("work_item_id", "sla", F.to_date("start_date").alias("first"), F.to_date("completed_date").alias("last"))
    holidays = F.transform(F.sequence(F.year("first"), F.year("last")), lambda y: F.make_date(y, F.lit(12), F.lit(25)))
    holidays = F.size(F.filter(holidays, lambda d: (d > F.col("first")) & (d <= F.col("last")) & (F.weekday(d) < 5)))
    working = (_weekdays_until("last") - _weekdays_until("first") - holidays).cast("int")
    return done.select("work_item_id", "sla", F.datediff("last", "first").alias("calendar_days"), working.alias("working_days"), (working > F.col("sla")).alias("breached"))


def target_moves_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """How far targets moved after the first promise, and how many late completions the moves hide."""
    (items,) = tables(spark, root, "work_items")
    first = F.struct("landed_at", F.col("target_date").isNull().alias("none"), "target_date")
    last = F.struct("landed_at", "completed_date", "target_date", "priority_id")
    both = items.groupBy("work_item_id").agg(F.min(first).alias("first"), F.max(last).alias("last"))
    both = both.select(F.col("first.target_date").alias("first_target"), "last.target_date", "last.completed_date", "last.priority_id")
    both = both.where("first_target is not null and target_date is not null")
    moved = F.col("first_target") != F.col("target_date")
    late_first, late_last = (F.coalesce(F.col("completed_date") > F.col(c), F.lit(False)) for c in ("first_target", "target_date"))
    return both.groupBy("priority_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(moved).alias("moved_items"),
        F.avg(F.when(moved, _apart("MICROSECOND", "first_target", "target_date") / F.lit(86400e6))).alias("mean_move_days"),
        F.count("completed_date").alias("completed"), F.count_if(late_first).alias("late_to_first"), F.count_if(late_last).alias("late_to_last"),
        F.count_if(late_first & ~late_last).alias("hidden_late"))


def _month_end_states(clean: DataFrame, month_ends: list[dt.date], rows: int) -> DataFrame:
    """The status of every item at close of play on each of ``month_ends``, from deliveries with ``seen``, the first of these that knows them.

    What counts is the item's latest start so far, as earlier intervals end
    there at the latest.  So first that start is found for each month end, and
    only its deliveries are folded.  There are up to ``rows`` deliveries.
    """
    deliveries = clean.where(F.col("seen") < len(month_ends))
    latest = deliveries.groupBy("work_item_id", "seen").agg(F.max("start_date").alias("start_date"))
    # One row per item and month end at most.
    by_month = Window.partitionBy("work_item_id").orderBy("seen")
    latest = latest.withColumns({"start_date": F.max("start_date").over(by_month), "until": F.coalesce(F.lead("seen").over(by_month), F.lit(len(month_ends)))})
    latest = latest.select("work_item_id", "start_date", F.explode(F.sequence(F.col("seen"), F.col("until") - 1)).alias("month"))
    start = ("work_item_id", "start_date")
    folded = (dealt(latest, rows, *start).join(dealt(deliveries, rows, *start), list(start)).where("seen <= month").groupBy("work_item_id", "month", "start_date", "status_id")
              .agg(F.min("state_history_id").alias("history_id"), F.max("end_date").alias("end_date")))
    last = folded.groupBy("work_item_id", "month").agg(F.max(F.struct("start_date", "history_id", "status_id", "end_date")).alias("state"))
    day = F.element_at(F.array(*[F.lit(d) for d in month_ends]), F.col("month") + 1)
    return last.select("work_item_id", day.alias("day"), "state.*").where("end_date is null or to_date(end_date) >= day").select("work_item_id", "day", "status_id")


def restated_month_ends(spark: SparkSession, root: str, month_ends: list[dt.date] = MONTH_ENDS) -> DataFrame:
    """Items per status at each month end, as reported the next morning and as the full history has it now."""
    history, items, statuses, offices = tables(spark, root, "state_history", "work_items", "statuses", "offices")

    def index(known: Column, limits: list[Column]) -> Column:
        """The place of the first limit that ``known`` does not pass."""
        return sum((F.when(known > limit, 1).otherwise(0) for limit in limits[1:]), F.when(known > limits[0], 1).otherwise(0))

    started = index(F.to_date("start_date"), [F.lit(day) for day in month_ends])
    mornings = [ts_lit(dt.datetime.combine(day + dt.timedelta(days=1), LANDING_TIME)) for day in month_ends]
    clean = clean_rows(classify_history(history, statuses, offices)).withColumn("seen", started)
    headers = items.groupBy("work_item_id").agg(F.min("landed_at").alias("known_from"))
    clean, rows = clean.join(headers, "work_item_id"), history.count()
    reported = _month_end_states(clean.withColumn("seen", F.greatest("seen", index(F.greatest("landed_at", "known_from"), mornings))), month_ends, rows)
    both = (reported.withColumn("reported", F.lit(1)).withColumn("restated", F.lit(0))
            .unionByName(_month_end_states(clean, month_ends, rows).withColumn("reported", F.lit(0)).withColumn("restated", F.lit(1))))
    per_item = dealt(both, 2 * rows, "work_item_id").groupBy("day", "status_id", "work_item_id").agg(F.sum("reported").alias("reported"), F.sum("restated").alias("restated"))
    counts = per_item.groupBy("day", "status_id").agg(F.sum("reported").alias("reported_items"), F.sum("restated").alias("restated_items"),
                                                      F.count_if(F.col("reported") != F.col("restated")).alias("differing_items"))
    names = statuses.select("status_id", F.col("description").alias("status_name"))
    return counts.join(names, "status_id").select("day", "status_id", "status_name", "reported_items", "restated_items", "differing_items")
