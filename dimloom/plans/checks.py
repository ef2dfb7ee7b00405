"""Checks and profiles of the raw landing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.operators.checks import (conflicting_keys, in_range, max_length, not_null, readiness,
                                      rule_violations, unresolved_references, violating_rows)
from dimloom.operators.sequence import dealt, overlapping_pairs
from dimloom.plans.common import tables
from dimloom.session import new_output_dir
from dimloom.sources.landing import LANDING_KEYS
from dimloom.sources.sinks import write_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References in the landings that point to no lookup or parent row."""
    h, w, e, m, st, of, pr, ro = tables(spark, root, "state_history", "work_items", "staff_employees",
                                        "staff_managers", "statuses", "offices", "priorities", "staff_roles")
    refs = [
        (h, "work_item_id", w, "work_item_id", "state_history.work_item_id"),
        (h, "status_id", st, "status_id", "state_history.status_id"),
        (h, "location_id", of, "location_id", "state_history.location_id"),
        (w, "priority_id", pr, "priority_id", "work_items.priority_id"),
        (w, "assigned_to", e, "staff_id", "work_items.assigned_to"),
        (e, "role", ro, "role_id", "staff_employees.role"),
        (e, "location", of, "location_id", "staff_employees.location"),
        (m, "role", ro, "role_id", "staff_managers.role"),
        (m, "location", of, "location_id", "staff_managers.location"),
    ]
    return _union([unresolved_references(c, col, p, k, n) for c, col, p, k, n in refs])


def column_rules() -> dict[str, list]:
    """Declared not-null, length and 0-255 range rules of the source tables."""
    staff = [max_length("forename", 20), max_length("surname", 20), max_length("initials", 3),
             max_length("image_url", 150)]
    return {
        "work_items": [not_null("description"), not_null("sla"), not_null("subject"), not_null("priority_id"),
                       not_null("assigned_to"), max_length("description", 256), max_length("subject", 256),
                       in_range("sla", 0, 255), in_range("priority_id", 0, 255), in_range("days_paused_for", 0, 255)],
        "state_history": [not_null("work_item_id"), not_null("status_id"), not_null("location_id"),
                          in_range("status_id", 0, 255), in_range("location_id", 0, 255)],
        "staff_employees": staff,
        "staff_managers": staff,
    }


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows breaking each rule; the violating rows are written for review."""
    rules = column_rules()
    frames = dict(zip(rules, tables(spark, root, *rules)))
    out = new_output_dir(spark, "column_rules")
    write_table(_union([violating_rows(frames[t], t, r) for t, r in rules.items()]), f"{out}/violations")
    return _union([rule_violations(frames[t], t, r) for t, r in rules.items()])


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered more than once with different content in one landing."""
    names = list(LANDING_KEYS)
    return _union([conflicting_keys(df, n, LANDING_KEYS[n]) for n, df in zip(names, tables(spark, root, *names))])


def check_systems_ready(spark: SparkSession, root: str) -> DataFrame:
    """Per landing, whether every raw table of the work-item system has rows."""
    w, h, e, m = tables(spark, root, "work_items", "state_history", "staff_employees", "staff_managers")
    r = readiness({"work_items": w, "state_history": h, "employees": e, "managers": m})
    return r.select("landed_at", "has_work_items", "has_state_history", "has_employees", "has_managers",
                    "ready", "missing")


def check_interval_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of raw state intervals of one item that overlap in time."""
    (h,) = tables(spark, root, "state_history")
    iv = h.groupBy("work_item_id", "state_history_id").agg(
        F.min("start_date").alias("_start"), F.max("end_date").alias("_end")).where(F.col("_start").isNotNull())
    return overlapping_pairs(iv, "work_item_id", "state_history_id", "_start", "_end")


def landing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct and NULL keys, largest key and landings of each landing table."""
    parts = []
    for name, df in zip(LANDING_KEYS, tables(spark, root, *LANDING_KEYS)):
        k = F.col(LANDING_KEYS[name])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(k).alias("distinct_keys"),
                            F.count_if(k.isNull()).alias("null_keys"), F.max(k).alias("max_key"),
                            F.count_distinct("landed_at").alias("landings"),
                            F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
                     .select(F.lit(name).alias("table_name"), *[F.col(c).cast("long").alias(c) for c in
                                                                ["rows", "distinct_keys", "null_keys", "max_key",
                                                                 "landings"]], "first_landed", "last_landed"))
    return _union(parts)


def history_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """How often each state interval was delivered, repeated exactly or changed.

    All deliveries of an interval move to one task, which counts copies, then contents, then intervals.
    """
    (h,) = tables(spark, root, "state_history")
    content = [c for c in h.columns if c != "landed_at"]
    copies = dealt(h, h.count(), "state_history_id").groupBy(*h.columns).agg(F.count(F.lit(1)).alias("_copies"))
    before = F.lag("landed_at").over(Window.partitionBy("state_history_id").orderBy("landed_at"))
    copies = copies.withColumn("_new_landing", F.col("landed_at").isNotNull() & ~F.col("landed_at").eqNullSafe(before))
    contents = copies.groupBy(*content).agg(
        F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"), F.count_if("_new_landing").alias("_landings"),
        F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"))
    per = contents.groupBy("state_history_id").agg(
        F.sum("_copies").alias("deliveries"), F.sum("_rows").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_contents"),
        F.sum("_landings").alias("landings"), F.min("_first").alias("first_landed"), F.max("_last").alias("last_landed"))
    return per.select("state_history_id", "deliveries", "distinct_rows", (F.col("deliveries") - F.col("distinct_rows")).alias("exact_repeats"),
                      "distinct_contents", "landings", "first_landed", "last_landed")


def new_rows_per_landing(spark: SparkSession, root: str) -> DataFrame:
    """Per landing, state contents never delivered before against re-sent ones."""
    (h,) = tables(spark, root, "state_history")
    content = F.struct(*[F.col(c) for c in h.columns if c != "landed_at"])
    per = h.groupBy(content.alias("_c"), "landed_at").agg(F.count(F.lit(1)).alias("_rows"))
    per = per.withColumn("_first", F.min("landed_at").over(Window.partitionBy("_c")))
    agg = per.groupBy("landed_at").agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("_distinct"),
                                       F.count_if(F.col("_first") == F.col("landed_at")).alias("new_contents"))
    return agg.select("landed_at", F.col("rows").cast("long"), F.col("new_contents").cast("long"),
                      (F.col("_distinct") - F.col("new_contents")).cast("long").alias("resent_contents"),
                      (F.col("rows") - F.col("_distinct")).cast("long").alias("repeated_rows"))


def late_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """State rows landing after a later-starting interval of the same item had landed."""
    (h,) = tables(spark, root, "state_history")
    rows = h.where(F.col("start_date").isNotNull())
    per_landing = rows.groupBy("work_item_id", "landed_at").agg(F.max("start_date").alias("_max_start"))
    w = Window.partitionBy("work_item_id").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_landing.select("work_item_id", "landed_at", F.max("_max_start").over(w).alias("_earlier_max"))
    j = rows.join(earlier, ["work_item_id", "landed_at"]).where(F.col("_earlier_max") > F.col("start_date"))
    lag = F.floor(F.expr("timestampdiff(SECOND, start_date, _earlier_max)") / 86400).cast("int")
    return j.select("state_history_id", "work_item_id", "start_date", "landed_at", lag.alias("lag_days"))
