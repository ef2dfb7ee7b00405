"""The sample load's derivation rules and key assignment.

These seed a warehouse from a source system: numbered lookups from distinct
names, a staff sample by id percentile, sample SLA and priority rules, and one
open starting state per work item.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.keys import ts_lit
from dimloom.functions.predicates import first_digit
from dimloom.operators.relational import fold_text
from dimloom.operators.sequence import dense_keys
from dimloom.plans.common import tables

LOOKUP_AS_OF = dt.datetime(2025, 1, 1)


def numbered_lookup(values: DataFrame, column: str, as_of: dt.datetime, user: str,
                    number: str = "number") -> DataFrame:
    """Distinct values of ``column`` numbered 1..n in binary order, with audit columns."""
    distinct = values.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    keyed = dense_keys(distinct, [column], number)
    return keyed.withColumn("created_date", ts_lit(as_of)).withColumn("created_by", F.lit(user))


def role_lookup_from_names(spark: SparkSession, root: str, as_of: dt.datetime = LOOKUP_AS_OF) -> DataFrame:
    """Role names folded for case and trailing blanks, numbered as a lookup."""
    (roles,) = tables(spark, root, "staff_roles")
    forms = roles.where(F.col("role").isNotNull()).select(fold_text(F.col("role")).alias("role_name"))
    keyed = numbered_lookup(forms, "role_name", as_of, "loader", "role_number")
    return keyed.select("role_name", F.col("role_number").cast("int"), F.col("_rows").cast("long").alias("role_ids"),
                        "created_date", "created_by")


def top_percent(df: DataFrame, order: list[str], pct: float, highest: bool = False) -> DataFrame:
    """The first ceil(n * pct / 100) rows in ``order`` (the last ones with ``highest``)."""
    n = df.count()
    keep = math.ceil(n * pct / 100)
    ranked = dense_keys(df, order, "_rank")
    kept = ranked.where(F.col("_rank") > n - keep) if highest else ranked.where(F.col("_rank") <= keep)
    return kept.drop("_rank")


def staff_sample_top_percent(spark: SparkSession, root: str, pct: float = 49) -> DataFrame:
    """The lowest ``pct`` percent of distinct employee ids."""
    (staff,) = tables(spark, root, "staff_employees")
    ids = staff.where(F.col("staff_id").isNotNull()).select("staff_id").distinct()
    return top_percent(ids, ["staff_id"], pct)


def _first_starts(items: DataFrame) -> DataFrame:
    return items.groupBy("work_item_id").agg(F.min("start_date").alias("start_date"))


def sample_work_item_rules(spark: SparkSession, root: str) -> DataFrame:
    """Sample SLA (first digit), target date and priority of each work item."""
    (items,) = tables(spark, root, "work_items")
    base = _first_starts(items)
    sla = first_digit(F.col("work_item_id"))
    prio = F.col("work_item_id") % 2 + 1 + F.when(F.col("work_item_id") >= 50, 1).otherwise(0)
    return base.select("work_item_id", sla.cast("short").alias("sla"), "start_date",
                       (F.col("start_date") + F.make_dt_interval(sla)).alias("target_date"),
                       prio.cast("short").alias("priority_id"))


def initial_history_from_items(spark: SparkSession, root: str) -> DataFrame:
    """One open starting state row per work item, numbered by item id."""
    (items,) = tables(spark, root, "work_items")
    base = dense_keys(_first_starts(items), ["work_item_id"], "state_history_id")
    digit = first_digit(F.col("work_item_id"))
    return base.select("state_history_id", "work_item_id", digit.cast("short").alias("status_id"),
                       digit.cast("short").alias("location_id"), "start_date",
                       F.lit(None).cast("timestamp_ntz").alias("end_date"),
                       F.lit(None).cast("int").alias("elapsed_days"))


def assign_work_item_keys(spark: SparkSession, root: str, start: int = 1000) -> DataFrame:
    """Dense surrogate keys for every work item, continuing after ``start``."""
    (items,) = tables(spark, root, "work_items")
    ids = items.select("work_item_id").distinct()
    keyed = dense_keys(ids, ["work_item_id"], "work_item_sk", start=start)
    return keyed.select("work_item_id", F.col("work_item_id").cast("string").alias("source_work_item_id"),
                        "work_item_sk")
