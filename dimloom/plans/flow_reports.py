"""How work items flow: their routes, the backlog's movements, who completed them and what is likely done soon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.operators.sequence import ordered_scan
from dimloom.plans.common import intervals, tables
from dimloom.plans.item_reports import completion_curve, watched_items
from dimloom.plans.reports import AS_OF, DONE, WITHDRAWN
from dimloom.plans.staff import staff_postings

#: The last day before the first month, and the last day of each month.
MONTH_BOUNDS = [dt.date(2022 + (month + 11) // 12, (month + 11) % 12 + 1, 1) - dt.timedelta(days=1) for month in range(1, 26)]


def status_routes(spark: SparkSession, root: str) -> DataFrame:
    """The routes that items take through the statuses, how common each is and how long it takes.

    A route is known by its length and a digest of its numbered steps.  The
    digest adds up in any order, so no item's history is gathered in one place.
    """
    steps = intervals(spark, root, sequence=True).where(~F.col("prev_status_id").eqNullSafe(F.col("status_id")))
    steps = ordered_scan(steps.select("work_item_id", "position", "start_ts", "status_id"), ["work_item_id", "position"], index="step")
    begins = steps.groupBy("work_item_id").agg(F.min("step").alias("_first"))
    numbered = steps.join(begins, "work_item_id").withColumn("_number", F.col("step") - F.col("_first"))
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "_number", "status_id")).alias(f"_digest{seed}") for seed in (0, 1)]
    items = numbered.groupBy("work_item_id").agg(*digest, F.count(F.lit(1)).alias("steps"), F.max_by("status_id", "step").alias("last_status_id"),
                                                 F.expr("timestampdiff(MICROSECOND, min(start_ts), max(start_ts)) / 86400e6D").alias("_days"))
    routes = items.groupBy("steps", "_digest0", "_digest1").agg(F.min("work_item_id").alias("example_item"), F.first("last_status_id").alias("last_status_id"),
                                                               F.count(F.lit(1)).alias("items"), F.avg("_days").alias("mean_days"))
    every_item = intervals(spark, root).where("is_current").count()
    return routes.select("example_item", "steps", "last_status_id", "items", (F.col("items") / F.lit(every_item)).alias("share"), "mean_days")


def forecast_open_items(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """How likely each open item is done within the next ``days`` days, from how long items of its priority took."""
    watched = watched_items(spark, root, as_of)
    still_open = watched.where("not is_done and not is_withdrawn").withColumnRenamed("days", "age_days")
    curve = completion_curve(spark, root, as_of).select(F.col("priority_id").alias("_priority"), "days", (1 - F.col("done_items") / F.col("at_risk")).alias("_left"))
    # One row per priority and age meets the curve's rows of the next days.
    ages = still_open.select("priority_id", "age_days").distinct()
    ahead = F.col("priority_id").eqNullSafe(F.col("_priority")) & (F.col("days") > F.col("age_days")) & (F.col("days") <= F.col("age_days") + days)
    chances = ages.join(curve, ahead, "left").groupBy("priority_id", "age_days").agg((1 - F.coalesce(F.product("_left"), F.lit(1.0))).alias("done_in_30_days"))
    chances = chances.withColumnsRenamed({"priority_id": "_p", "age_days": "_age"})
    return still_open.join(chances, F.col("priority_id").eqNullSafe(F.col("_p")) & (F.col("age_days") == F.col("_age"))).select(
        "work_item_id", "priority_id", "staff_id", "age_days", "done_in_30_days")


def completions_by_role_held(spark: SparkSession, root: str) -> DataFrame:
    """Completed items by the role that their assignee held then and holds now."""
    (employees,) = tables(spark, root, "staff_employees")
    done = (intervals(spark, root).where(F.col("status_id") == DONE).groupBy("work_item_id")
            .agg(F.min(F.struct("start_ts", "staff_id")).alias("_done")).select(F.col("_done.start_ts").alias("_at"), F.col("_done.staff_id").alias("staff_id")))
    postings = staff_postings({"employee": employees}).select(F.col("staff_id").alias("_staff"), "start_ts", "end_ts", "role_id", "is_current")
    # A person's postings don't overlap, so at most one covers a moment.
    then = postings.select("_staff", "start_ts", "end_ts", F.col("role_id").alias("role_then"))
    covers = (F.col("staff_id") == F.col("_staff")) & (F.col("start_ts") <= F.col("_at")) & (F.col("end_ts").isNull() | (F.col("end_ts") > F.col("_at")))
    now = postings.where("is_current").select(F.col("_staff").alias("staff_id"), F.col("role_id").alias("role_now"))
    credited = done.join(then, covers, "left").join(now, "staff_id", "left")
    per_person = credited.groupBy("role_then", "role_now", "staff_id").agg(F.count(F.lit(1)).alias("completed"))
    return per_person.groupBy("role_then", "role_now").agg(F.sum("completed").alias("completed"), F.count("staff_id").alias("staff"))


def backlog_movements(spark: SparkSession, root: str, bounds: list[dt.date] = MONTH_BOUNDS) -> DataFrame:
    """Per month and office, the open items at both ends of the month and what moved between them.

    An item's last interval so far tells its state at each month's end.  An
    interval is the last one from its own start to the next, so each finds its
    month ends by itself.
    """
    ends = F.filter(F.transform(F.array(*[F.lit(d) for d in bounds]), lambda d, i: F.struct(i.alias("month"), d.alias("day"))),
                    lambda m: (m["day"] >= F.to_date("start_ts")) & (F.col("next_start_ts").isNull() | (m["day"] < F.to_date("next_start_ts"))))
    states = intervals(spark, root, sequence=True).select("work_item_id", "status_id", "location_id", "end_ts", F.explode(ends).alias("m"))
    is_open = ~F.col("status_id").isin(DONE, WITHDRAWN) & (F.col("end_ts").isNull() | (F.to_date("end_ts") >= F.col("m.day")))
    states = states.select("work_item_id", "m.month", "status_id", F.when(is_open, F.col("location_id")).alias("closing"))
    # At most one row per item and month.
    before = F.lag(F.struct("closing")).over(Window.partitionBy("work_item_id").orderBy("month"))
    moved = states.withColumn("_before", before).where("month > 0").withColumn("opening", F.col("_before.closing"))
    came, left = F.col("closing"), F.col("opening")

    def side(office: Column, **counts: Column) -> Column:
        names = ("opening", "new_items", "moved_in", "reopened", "moved_out", "done", "withdrawn", "lapsed", "closing")
        return F.struct(office.alias("location_id"), *[F.coalesce(counts.get(n, F.lit(False)), F.lit(False)).cast("long").alias(n) for n in names])

    gone = left.isNotNull() & came.isNull()
    sides = F.array(
        side(left, opening=F.lit(True), moved_out=came != left, done=gone & (F.col("status_id") == DONE), withdrawn=gone & (F.col("status_id") == WITHDRAWN),
             lapsed=gone & ~F.col("status_id").isin(DONE, WITHDRAWN)),
        side(came, closing=F.lit(True), moved_in=came != left, new_items=F.col("_before").isNull(), reopened=F.col("_before").isNotNull() & left.isNull()))
    rows = moved.select("month", F.explode(sides).alias("s")).select("month", "s.*").where("location_id is not null")
    first_day = F.date_add(F.element_at(F.array(*[F.lit(d) for d in bounds]), F.col("month")), 1)
    sums = [c for c in rows.columns if c not in ("month", "location_id")]
    return rows.groupBy(first_day.alias("month"), "location_id").agg(*[F.sum(c).alias(c) for c in sums])
