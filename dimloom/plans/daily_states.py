"""A stored close-of-play table, brought up to date load by load.

The table holds the state of every work item at the end of each day.  A load
adds the days that changed, with how they changed; of a day that several loads
wrote, the last one counts.  Months without a change get nothing new.

A load works on the items that it can change: those that landed with it, and
those with a start since the last load's day.  Other items only go on in the
state that they were left in.  What landed is stored once, with the load that
took it.

Each load writes into a folder of its own and then adds itself to the ``loads``
table.  That one small file commits it, so a failed load leaves the table as it
was.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.keys import ts_lit
from dimloom.operators.daily import by_month, owned_days
from dimloom.operators.intervals import classify_history, clean_rows, item_intervals, latest_per_key
from dimloom.operators.sequence import checkpoint
from dimloom.plans.common import tables
from dimloom.plans.item_reports import LANDING_TIME, MONTH_ENDS
from dimloom.session import new_output_dir
from dimloom.sources.sinks import table_exists

#: One row for each load and month that it changed, and one without a month for the load itself.
_LOADS = "load_no int, month date, rows_added long, rows_removed long, rows_changed long, as_of_day date, version string"
_STATE = ["status_id", "location_id", "staff_id"]
_STATE_TYPES = "status_id short, location_id short, staff_id long"
#: What each load stores in its folder.
_STORED = {
    "deliveries": ("state_history_id long, work_item_id long, status_id short, location_id short, start_date timestamp_ntz, "
                   "end_date timestamp_ntz, landed_at timestamp_ntz"),
    "headers": "work_item_id long, assigned_to long, landed_at timestamp_ntz",
    "runs": f"work_item_id long, first_day date, last_day date, {_STATE_TYPES}, is_open boolean",
    "daily": f"load_no int, work_item_id long, day date, {_STATE_TYPES}, change string",
    "open": f"work_item_id long, {_STATE_TYPES}",
}
#: Items fall into so many groups, of which a load marks those that it works on.
_GROUPS = 2**24
_GROUP = f"pmod(xxhash64(work_item_id), {_GROUPS})"


def _loads(spark: SparkSession, warehouse: str) -> DataFrame:
    path = f"{warehouse}/loads"
    return spark.read.schema(_LOADS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], _LOADS)


def _committed(loads: list[Row]) -> list[Row]:
    return sorted((r for r in loads if r.month is None), key=lambda r: r.load_no)


def _read(spark: SparkSession, name: str, folders: list[str]) -> DataFrame:
    schema = _STORED[name]
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders]) if folders else spark.createDataFrame([], schema)


def _write(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """``rows`` stored and read back."""
    columns = [column.split()[0] for column in _STORED[name].split(", ")]
    rows.select(*columns).write.option("compression", "zstd").parquet(f"{folder}/{name}")
    return _read(rows.sparkSession, name, [folder])


def _marks(items: DataFrame) -> DataFrame:
    """The groups of ``items`` as bits, which stay small enough to broadcast however many items there are."""
    return (items.selectExpr(f"{_GROUP} div 64 as word", f"int({_GROUP} % 64) as bit")
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def _among(rows: DataFrame, marks: DataFrame, marked: bool = True) -> DataFrame:
    """The rows of items in marked groups, or in the others; they stay in their tasks."""
    found = rows.withColumn("word", F.expr(f"{_GROUP} div 64")).join(F.broadcast(marks), "word", "left")
    return found.where(F.expr(f"coalesce(getbit(bits, int({_GROUP} % 64)), 0) = {int(marked)}")).drop("word", "bits")


def _held(daily: DataFrame) -> DataFrame:
    """What all loads together left of ``daily``: for each item, month and state its days, as bits from the first on."""
    packed = (daily.groupBy("work_item_id", F.trunc("day", "month").alias("month"), "load_no", *_STATE, (F.col("change") == "remove").alias("gone"))
              .agg(F.expr("bit_or(shiftleft(1L, day(day) - 1))").alias("days")))
    later = Window.partitionBy("work_item_id", "month").orderBy(F.desc("load_no")).rangeBetween(Window.unboundedPreceding, -1)
    return (packed.withColumn("later", F.expr("bit_or(days)").over(later)).withColumn("days", F.expr("days & ~coalesce(later, 0L)"))
            .where("not gone and days != 0").drop("load_no", "gone", "later"))


def _each_day(packed: DataFrame) -> DataFrame:
    """One row for each of the ``days`` of a month."""
    return (packed.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(30)))).where("getbit(days, place) = 1")
            .withColumn("day", F.expr("date_add(month, place)")).drop("month", "days", "place"))


def stored_daily_states(spark: SparkSession, warehouse: str) -> DataFrame:
    """The table after its last load: the state of each item at close of play on every day it was tracked."""
    daily = _read(spark, "daily", [f"{warehouse}/{r.version}" for r in _committed(_loads(spark, warehouse).collect())])
    return _each_day(_held(daily)).select("work_item_id", "day", *_STATE)


def _changes(before: DataFrame, runs: DataFrame) -> DataFrame:
    """The days on which ``runs`` differ from what ``before`` holds of the same items, and how."""
    now = by_month(runs).selectExpr("work_item_id", "month", *_STATE, "0L as old", "shiftleft(2L, day(last_day) - 1) - shiftleft(1L, day(first_day) - 1) as new")
    both = (before.selectExpr("work_item_id", "month", *_STATE, "days as old", "0L as new").unionByName(now)
            .groupBy("work_item_id", "month", *_STATE).agg(F.expr("bit_or(old)").alias("old"), F.expr("bit_or(new)").alias("new")))
    month = Window.partitionBy("work_item_id", "month")
    both = both.withColumns({"any_old": F.expr("bit_or(old)").over(month), "any_new": F.expr("bit_or(new)").over(month)})
    kinds = {"add": "new & ~any_old", "remove": "old & ~any_new", "change": "new & ~old & any_old"}
    changed = F.array(*[F.struct(F.lit(kind).alias("change"), F.expr(days).alias("days")) for kind, days in kinds.items()])
    return _each_day(both.select("work_item_id", "month", *_STATE, F.inline(changed)).where("days != 0"))


def refresh(spark: SparkSession, warehouse: str, landed: dict[str, DataFrame], as_of_day: dt.date, load_no: int) -> None:
    """Bring the stored table up to ``as_of_day`` with the landings in ``landed``, which no earlier load took.

    ``landed`` has the new rows of state_history and work_items and the whole
    lookups statuses and offices.  A ``load_no`` that is already committed does nothing.
    """
    loads = _loads(spark, warehouse).collect()
    if any(r.load_no >= load_no for r in loads):
        return
    earlier = _committed(loads)
    last_day = earlier[-1].as_of_day if earlier else as_of_day
    folders, version = [f"{warehouse}/{r.version}" for r in earlier], f"versions/{uuid.uuid4().hex}"
    folder = f"{warehouse}/{version}"

    # Rows whose item is not known yet are kept too, and count once its header lands.
    deliveries = _write(clean_rows(classify_history(landed["state_history"], landed["statuses"], landed["offices"])), "deliveries", folder)
    headers = _write(landed["work_items"], "headers", folder)
    # An earlier day than the last load's can end the days of any item.
    due = F.to_date("start_date").between(last_day + dt.timedelta(days=1), as_of_day) | F.lit(as_of_day < last_day)
    touched = [deliveries, headers, _read(spark, "deliveries", folders).where(due)]
    marks = checkpoint(_marks(touched[0].select("work_item_id").union(touched[1].select("work_item_id")).union(touched[2].select("work_item_id"))))

    staff = latest_per_key(_among(_read(spark, "headers", [*folders, folder]), marks), "work_item_id", ["assigned_to"], ["landed_at", "assigned_to"])
    clean = _among(_read(spark, "deliveries", [*folders, folder]), marks)
    runs = owned_days(item_intervals(clean, staff.withColumnRenamed("assigned_to", "staff_id")), as_of_day)
    runs = _write(runs.withColumn("is_open", F.col("end_ts").isNull()), "runs", folder)

    # The other items have new days only where their last state is still open.
    others = _among(_read(spark, "open", folders[-1:]), marks, marked=False)
    changes = _changes(_held(_among(_read(spark, "daily", folders), marks)), runs)
    if as_of_day > last_day:
        days = F.explode(F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(as_of_day)))
        changes = changes.unionByName(others.withColumns({"day": days, "change": F.lit("add")}))
    daily = _write(changes.withColumn("load_no", F.lit(load_no)), "daily", folder)
    _write(others.unionByName(runs.where("is_open").select("work_item_id", *_STATE)), "open", folder)

    counts = daily.groupBy(F.trunc("day", "month").alias("month")).agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in ("add", "remove", "change")])
    report = [(load_no, None, None, None, None, as_of_day, version)]
    report += [(load_no, r.month, r["add"], r["remove"], r["change"], as_of_day, version) for r in counts.collect()]
    spark.createDataFrame(report, _LOADS).coalesce(1).write.mode("append").parquet(f"{warehouse}/loads")


def refresh_daily_states(spark: SparkSession, root: str, warehouse: str | None = None, month_ends: list[dt.date] = MONTH_ENDS) -> DataFrame:
    """How many stored days each load added, removed or changed, by month.

    One load for each month end takes what had landed by the next morning, and a
    last one takes the rest.  Without ``warehouse`` a new table is filled;
    loads that ``warehouse`` already holds are not repeated.
    """
    raw = dict(zip(names := ("state_history", "work_items", "statuses", "offices"), tables(spark, root, *names), strict=True))
    warehouse = warehouse or new_output_dir(spark, "daily_states")
    taken = F.lit(True)
    for load_no, day in enumerate([*month_ends, None], 1):
        until = F.lit(True) if day is None else F.col("landed_at") <= ts_lit(dt.datetime.combine(day + dt.timedelta(days=1), LANDING_TIME))
        landed = raw | {name: raw[name].where(taken & until) for name in ("state_history", "work_items")}
        refresh(spark, warehouse, landed, day or month_ends[-1], load_no)
        taken = ~until
    return _loads(spark, warehouse).where("month is not null").select("load_no", "month", "rows_added", "rows_removed", "rows_changed")
