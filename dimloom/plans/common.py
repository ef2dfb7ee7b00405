"""Shared staging for the work-item jobs.

The timespan fact and the replayed dimensions feed many reports.  Within a
session each is built once for each state of a landing folder and written as a
table under the shared scratch folder; later jobs read that table, as reports
read a warehouse table, until rows land or change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.keys import date_time_keys
from dimloom.operators.intervals import (FACT_COLUMNS, build_intervals, classify_history, clean_rows,
                                          item_assignees)
from dimloom.session import new_output_dir
from dimloom.sources.landing import landing_state, read_landing

_WRITTEN: dict[tuple[str, str, str, str], str] = {}


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_landing(spark, root, n) for n in names]


def written_table(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` written once per session and state of the landing folder, then read back."""
    key = (spark.sparkContext.applicationId, root, landing_state(spark, root), name)
    path = _WRITTEN.get(key)
    if path is None:
        path = new_output_dir(spark, f"tables/{name}")
        build().write.mode("overwrite").option("compression", "zstd").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def classified_history(spark: SparkSession, root: str) -> DataFrame:
    history, items, statuses, offices = tables(spark, root, "state_history", "work_items", "statuses", "offices")
    return classify_history(history, statuses, offices, item_assignees(items))


def intervals(spark: SparkSession, root: str, sequence: bool = False) -> DataFrame:
    """The timespan fact over all landed state rows as one batch.

    With ``sequence=True`` it also carries the ordering columns of
    ``build_intervals(..., sequence=True)``.
    """
    def build() -> DataFrame:
        history, items, statuses, offices = tables(spark, root, "state_history", "work_items", "statuses", "offices")
        return build_intervals(clean_rows(classify_history(history, statuses, offices)), sequence=True,
                               assignees=item_assignees(items)).drop(*keys)

    # The date and time keys follow from the timestamps, so they are not stored.
    keys = {**date_time_keys(F.col("start_ts"), "start"), **date_time_keys(F.col("end_ts"), "end")}
    fact = written_table(spark, root, "state_intervals", build).withColumns(keys)
    return fact if sequence else fact.select(*FACT_COLUMNS)
