"""Timespan fact jobs: build it, list its rejects, number and key its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.keys import date_time_keys
from dimloom.operators.intervals import FACT_COLUMNS, rejects
from dimloom.operators.sequence import dense_keys
from dimloom.plans.common import classified_history, intervals, tables
from dimloom.session import new_output_dir
from dimloom.sources.sinks import write_table


def build_state_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact from all landings; write it and its rejects, return the fact."""
    out = new_output_dir(spark, "state_intervals")
    classified = classified_history(spark, root)
    write_table(rejects(classified), f"{out}/rejects")
    fact = intervals(spark, root)
    return write_table(fact.select(*FACT_COLUMNS), f"{out}/fact")


def history_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every state row that cannot enter the fact, with the first reason; written apart."""
    out = new_output_dir(spark, "history_rejects")
    return write_table(rejects(classified_history(spark, root)), f"{out}/rejects")


def history_date_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Date and time keys of every state row's start and end."""
    (history,) = tables(spark, root, "state_history")
    return history.select("state_history_id", "landed_at",
                          *[c.alias(k) for k, c in date_time_keys(F.col("start_date"), "start").items()],
                          *[c.alias(k) for k, c in date_time_keys(F.col("end_date"), "end").items()])


def fact_row_numbers(spark: SparkSession, root: str, last_rn: int = 0) -> DataFrame:
    """Load-order row numbers for the fact, continuing after ``last_rn``."""
    fact = intervals(spark, root)
    keyed = dense_keys(fact, ["work_item_id", "start_date_key", "start_time_key", "status_id", "history_id"],
                       "rn", start=last_rn)
    return keyed.select("work_item_id", "start_ts", "status_id", "rn")


def state_sequence_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Position of each interval within its item, the item's count and latest start."""
    fact = intervals(spark, root, sequence=True)
    per_item = fact.groupBy("work_item_id").agg(F.min("position").alias("_first"),
                                                F.count(F.lit(1)).alias("intervals"),
                                                F.max("start_ts").alias("latest_start"))
    return (fact.join(per_item, "work_item_id")
            .select("work_item_id", "start_ts", "status_id",
                    (F.col("position") - F.col("_first") + 1).cast("int").alias("seq"),
                    F.col("intervals").cast("int").alias("intervals"), "latest_start"))


def state_fact_with_keys(spark: SparkSession, root: str) -> DataFrame:
    """The fact in star-schema form: surrogate keys of the versions valid when each interval began.

    Work item and employee keys come from the version valid at the interval's
    start (the earliest version if the member landed later); status and
    office keys from their single-batch dimensions; -1 marks a member with no
    version.
    """
    from dimloom.operators.relational import resolve_as_of
    from dimloom.plans.dimensions import (employee_dimension, location_dimension, status_dimension,
                                          work_item_dimension)
    statuses, offices = tables(spark, root, "statuses", "offices")
    fact = intervals(spark, root)
    key = ["work_item_id", "start_ts", "status_id"]
    fact = fact.withColumn("_item", F.col("work_item_id").cast("string")) \
        .withColumn("_staff", F.col("staff_id").cast("string")) \
        .withColumn("_status", F.col("status_id").cast("string")) \
        .withColumn("_office", F.col("location_id").cast("string"))
    fact = resolve_as_of(fact, key, "_item", "start_ts", work_item_dimension(spark, root), "source_work_item_id",
                         "work_item_sk", "work_item_sk")
    fact = resolve_as_of(fact, key, "_staff", "start_ts", employee_dimension(spark, root), "source_staff_id",
                         "staff_sk", "staff_sk")
    fact = resolve_as_of(fact, key, "_status", "start_ts", status_dimension(statuses), "source_status_id",
                         "status_sk", "status_sk")
    fact = resolve_as_of(fact, key, "_office", "start_ts", location_dimension(offices), "source_location_id",
                         "location_sk", "location_sk")
    return fact.select("work_item_id", "start_ts", "status_id", "work_item_sk", "staff_sk", "status_sk",
                       "location_sk", "start_date_key", "start_time_key", "end_date_key", "end_time_key",
                       "is_current")
