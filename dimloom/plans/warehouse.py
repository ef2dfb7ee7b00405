"""Stored warehouses and their loads.

A warehouse is a folder.  Each load merges the landings that no earlier load
took into the stored tables, writes all tables as a new version and then adds
itself to the ``loads`` table.  Readers follow that table, so a version shows
once it is complete, and a failed load leaves the last one as it was.

What was taken is recorded per table and landing, in the version itself.  So a
table can land later than the others, and nothing of it is skipped.

``fact_merge_legacy`` replays the original fact merge for comparison.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.keys import date_time_keys, ts_lit
from dimloom.functions.predicates import legacy_active_flag
from dimloom.operators.extracts import merge_extracts
from dimloom.operators.fact_merge import legacy_merge, legacy_stage
from dimloom.operators.intervals import (FACT_COLUMNS, WORK_ITEM_FACT, as_deliveries, build_intervals, classify_history, clean_rows,
                                          item_assignees, latest_per_key, rejects)
from dimloom.operators.scd import merge_dimension, replay_landings
from dimloom.operators.sequence import dense_keys
from dimloom.plans.common import intervals, tables
from dimloom.plans.dimensions import (EMPLOYEE_SPEC, LOCATION_SPEC, LOOKUP_AS_OF, STAFF_SPEC, STATUS_SPEC, WORK_ITEM_SPEC,
                                      employee_dimension, location_dimension, stage_locations, stage_staff,
                                      stage_statuses, stage_work_items, status_dimension, work_item_dimension)
from dimloom.session import new_output_dir
from dimloom.sources.sinks import read_version, table_exists, write_table, write_version
from dimloom.specs import WarehouseSpec

LOAD_CUT = LEGACY_CUT = dt.datetime(2024, 1, 1)

_LOADS = "load_no int, table_name string, rows_before long, rows_added long, rows_changed long, rows_after long, version string"
_TAKEN = "table_name string, landed_at timestamp_ntz, rows long, load_no int"
LOAD_COLUMNS = ["load_no", "table_name", "rows_before", "rows_added", "rows_changed", "rows_after"]


def loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """The committed loads of a warehouse, one row for each load and table."""
    path = f"{warehouse}/loads"
    return spark.read.schema(_LOADS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], _LOADS)


def merge_fact_landings(stored: dict[str, DataFrame], raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fact, its rejects and the items' assignments after the landings in ``raw``, which no load has taken."""
    new = {}
    headers = raw["work_items"].select("work_item_id", "assigned_to", "landed_at")
    history = raw["state_history"]
    if stored:
        headers = headers.unionByName(stored["assignments"])
        # A row that named something unknown is tried again, as that may have landed since.
        again = F.col("reason").startswith("unknown_")
        history = history.unionByName(stored["rejects"].where(again).drop("reason"))
    new["assignments"] = latest_per_key(headers, "work_item_id", ["assigned_to", "landed_at"], ["landed_at", "assigned_to"])
    assignees = item_assignees(new["assignments"])
    new["rejects"] = rejects(classify_history(history, raw["statuses"], raw["offices"], assignees))
    clean = clean_rows(classify_history(history, raw["statuses"], raw["offices"])).drop("elapsed_days")
    if stored:
        new["rejects"] = new["rejects"].unionByName(stored["rejects"].where(~again))
        clean = clean.unionByName(as_deliveries(stored["state_fact"]), allowMissingColumns=True)
    new["state_fact"] = build_intervals(clean, assignees=assignees, mergeable=True)
    return new


def merge_landings(stored: dict[str, DataFrame], raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The warehouse tables after the landings in ``raw``, all later than those ``stored`` holds."""
    assigned = raw["work_items"].select("landed_at", F.col("assigned_to").alias("staff_id")).distinct()
    staged = {
        "employee": (EMPLOYEE_SPEC, stage_staff(raw["staff_employees"], raw["staff_roles"], assigned, with_manager=True)),
        "manager": (STAFF_SPEC, stage_staff(raw["staff_managers"], raw["staff_roles"])),
        "work_item": (WORK_ITEM_SPEC, stage_work_items(raw["work_items"], raw["priorities"])),
    }
    new = {name: replay_landings(rows, spec, target=stored.get(name)).dimension for name, (spec, rows) in staged.items()}
    as_of = ts_lit(LOOKUP_AS_OF)
    new["location"] = merge_dimension(stored.get("location"), stage_locations(raw["offices"]), LOCATION_SPEC, as_of)[0]
    new["status"] = merge_dimension(stored.get("status"), stage_statuses(raw["statuses"]), STATUS_SPEC, as_of)[0]
    # Stored rows pass through the merge with their values, so no join is needed to count what changed.
    values = F.struct(*[c for c in FACT_COLUMNS if c not in WORK_ITEM_FACT.key])
    if stored:
        stored = stored | {"state_fact": stored["state_fact"].withColumn("stored", values)}
    new |= merge_fact_landings(stored, raw)
    action = F.when(F.col("stored").isNull(), "insert").when(~F.col("stored").eqNullSafe(values), "change") if stored else F.lit("insert")
    new["state_fact"] = new["state_fact"].withColumn("action", action).drop("stored")
    return new


def merge_declared(system: WarehouseSpec, stored: dict[str, DataFrame], raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables that ``system`` declares after the landings in ``raw``, and the keys skipped for contradicting rows."""
    new, skipped = {}, []
    for spec in system.dimensions:
        rows = system.stages[spec.name](raw)
        result = replay_landings(rows.withColumn("_row", F.struct(*rows.columns)), spec, target=stored.get(spec.name))
        new[spec.name] = result.dimension
        skipped.append(result.conflicts.select(F.lit(spec.name).alias("table_name"), F.col(spec.business_key).cast("string").alias("member"), "landed_at"))
    if system.fact:
        spec = system.fact
        landings = reduce(DataFrame.union, [raw[name].select("landed_at") for name in system.required_landings]).distinct()
        last = ts_lit(stored["taken"].agg(F.max("landed_at")).first()[0]) if stored else F.lit(None)
        new[spec.name], left_out = merge_extracts(stored.get(spec.name), system.stages[spec.name](raw), landings, last, spec, system.fact_value)
        skipped.append(left_out.select(F.lit(spec.name).alias("table_name"), F.concat_ws(",", *spec.entity).alias("member"), "landed_at"))
    return new | {"skipped": reduce(DataFrame.unionByName, [*([stored["skipped"]] if stored else []), *skipped])}


WORK_ITEM_SYSTEM = WarehouseSpec(
    name="work_items",
    required_landings=("work_items", "state_history", "staff_employees", "staff_managers"),
    dimensions=(EMPLOYEE_SPEC, replace(STAFF_SPEC, name="manager"), WORK_ITEM_SPEC, LOCATION_SPEC, STATUS_SPEC),
    fact=WORK_ITEM_FACT,
    merge=merge_landings,
    # Rows to try again, and who each item is assigned to.
    helpers=("rejects", "assignments"),
)
TABLE_KEYS = WORK_ITEM_SYSTEM.table_keys


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = [*WORK_ITEM_SYSTEM.required_landings, "staff_roles", "offices", "priorities", "statuses"]
    return dict(zip(names, tables(spark, root, *names)))


def stored_tables(spark: SparkSession, warehouse: str, system: WarehouseSpec = WORK_ITEM_SYSTEM) -> dict[str, DataFrame]:
    """The tables of the last committed version; none before the first load."""
    last = loads(spark, warehouse).orderBy(F.desc("load_no")).first()
    stored = {} if last is None else read_version(spark, f"{warehouse}/{last.version}", [*system.table_keys, *system.helpers, "taken"])
    return {name: rows.drop("action") for name, rows in stored.items()}


def _ready(rows: dict[str, DataFrame], system: WarehouseSpec = WORK_ITEM_SYSTEM) -> bool:
    return all(not rows[name].isEmpty() for name in system.required_landings)


def _changes(name: str, before: DataFrame | None, after: DataFrame, system: WarehouseSpec) -> DataFrame:
    """Rows of a table before and after a load, and how many keys are new or hold other values.

    A merge that knows this already tells it in the column ``action``.
    """
    if "action" in after.columns:
        added, changed = (F.count_if(F.coalesce(F.col("action") == kind, F.lit(False))) for kind in ("insert", "change"))
        return after.agg((F.count(F.lit(1)) - added).alias("rows_before"), added.alias("rows_added"), changed.alias("rows_changed"),
                         F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(name))
    keys = list(system.table_keys[name])
    left_out = {*keys, *(spec.surrogate_key for spec in system.dimensions), "reported_end", "landed_at"}
    values = F.struct(*[c for c in after.columns if c not in left_out])
    old = (after.limit(0) if before is None else before).select(*keys, values.alias("_old"))
    joined = after.select(*keys, values.alias("_new")).join(old, keys, "left")
    had = F.col("_old").isNotNull()
    return joined.agg(F.count_if(had).alias("rows_before"), F.count_if(~had).alias("rows_added"),
                      F.count_if(had & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("rows_changed"),
                      F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(name))


def taken_landings(spark: SparkSession, warehouse: str, system: WarehouseSpec = WORK_ITEM_SYSTEM) -> DataFrame:
    """Each landing that a committed load took: table_name, landed_at, rows and load_no."""
    stored = stored_tables(spark, warehouse, system)
    return stored["taken"] if stored else spark.createDataFrame([], _TAKEN)


def _not_taken(rows: DataFrame, name: str, taken: DataFrame) -> DataFrame:
    """``rows`` of the landings that are still to load."""
    return rows.join(taken.where(F.col("table_name") == name).select("landed_at"), "landed_at", "left_anti").select(*rows.columns)


def _whole_landings(rows: dict[str, DataFrame], system: WarehouseSpec, taken: DataFrame) -> dict[str, DataFrame]:
    """``rows`` of the landings that every required table has, without those from before the last one taken."""
    last = taken.agg(F.max("landed_at")).first()[0]
    landings = reduce(DataFrame.intersect, [rows[name].select("landed_at") for name in system.required_landings])
    landings = landings if last is None else landings.where(F.col("landed_at") > ts_lit(last))
    return rows | {name: rows[name].join(landings, "landed_at", "left_semi").select(*rows[name].columns) for name in system.required_landings}


def load_gathered(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str, before: dt.datetime | None = None,
                  system: WarehouseSpec = WORK_ITEM_SYSTEM) -> bool:
    """Load all landings that no load took yet, or those of them ``before`` a time; False if a required table has none.

    ``raw`` holds what has arrived.  A landing is a table's rows of one
    ``landed_at``, which arrive together.  Each dimension's own landings have to
    arrive in order, those of different tables don't.
    """
    stored = stored_tables(spark, warehouse, system)
    taken = stored.get("taken", spark.createDataFrame([], _TAKEN))
    rows = dict(raw)
    for name in system.required_landings:
        rows[name] = _not_taken(raw[name] if before is None else raw[name].where(F.col("landed_at") < ts_lit(before)), name, taken)
    if system.whole_landings:
        rows = _whole_landings(rows, system, taken)
    if not _ready(rows, system):
        return False
    load_no = 1 + (loads(spark, warehouse).agg(F.max("load_no")).first()[0] or 0)
    counted = [rows[name].groupBy("landed_at").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "landed_at", "rows", F.lit(load_no).alias("load_no"))
               for name in system.required_landings]
    merged = system.merge(stored, rows) if system.merge else merge_declared(system, stored, rows)
    version = f"versions/{uuid.uuid4().hex}"
    written = write_version(merged | {"taken": reduce(DataFrame.unionByName, [taken, *counted]).coalesce(1)}, f"{warehouse}/{version}")
    report = reduce(DataFrame.unionByName, [_changes(name, stored.get(name), written[name], system) for name in system.table_keys])
    report = report.select(F.lit(load_no).alias("load_no"), *LOAD_COLUMNS[1:], F.lit(version).alias("version"))
    # This one small file commits the load.
    report.coalesce(1).write.mode("append").parquet(f"{warehouse}/loads")
    return True


#: How long after its landing time a table arrives, where it does so late, and when the loads run.
LATE_TABLES = {"state_history": dt.timedelta(days=31)}
QUARTER_STARTS = [dt.datetime(2023 + (quarter + 1) // 4, (quarter + 1) % 4 * 3 + 1, 1) for quarter in range(9)]


def load_late_tables(spark: SparkSession, root: str, late: dict[str, dt.timedelta] = LATE_TABLES, load_times: list[dt.datetime] = QUARTER_STARTS,
                     warehouse: str | None = None) -> DataFrame:
    """What each of several loads takes, and changes in the fact, when some tables arrive later than the others.

    Without ``warehouse`` a new one is filled.  Every load sees what has arrived
    by its time; a load at which a required table has nothing new takes nothing.
    """
    raw = _raw(spark, root)
    warehouse = warehouse or new_output_dir(spark, "warehouse")
    runs, number = [], loads(spark, warehouse).agg(F.max("load_no")).first()[0] or 0
    for at in load_times:
        arrived = {name: rows.where(F.col("landed_at") < ts_lit(at - late.get(name, dt.timedelta()))) if name in WORK_ITEM_SYSTEM.required_landings else rows
                   for name, rows in raw.items()}
        ready = load_gathered(spark, arrived, warehouse)
        number += ready
        runs.append((at, ready, number))
    taken = taken_landings(spark, warehouse).groupBy("load_no").pivot("table_name", list(WORK_ITEM_SYSTEM.required_landings)).agg(F.sum("rows"))
    fact = loads(spark, warehouse).where("table_name = 'state_fact'").select("load_no", "rows_after", "rows_added", "rows_changed")
    counts = dict(zip(("work_item_rows", "state_history_rows", "employee_rows", "manager_rows"), WORK_ITEM_SYSTEM.required_landings, strict=True))
    counts |= {"fact_rows": "rows_after", "fact_added": "rows_added", "fact_changed": "rows_changed"}
    runs = spark.createDataFrame(runs, "load_at timestamp_ntz, ready boolean, load_no int")
    return runs.join(taken, "load_no", "left").join(fact, "load_no", "left").select("load_at", "ready", *[
        F.coalesce(F.when(F.col("ready") | F.lit(name == "fact_rows"), F.col(source)), F.lit(0)).cast("long").alias(name) for name, source in counts.items()])


def load_warehouse_batch(spark: SparkSession, root: str, warehouse: str | None = None, cut: dt.datetime = LOAD_CUT) -> DataFrame:
    """Load the landings before ``cut``, then the later ones, and report per load and table what changed.

    Where one of the two would lack a required table, all landings make one
    load.  Without ``warehouse`` a new one is filled.
    """
    raw = _raw(spark, root)
    warehouse = warehouse or new_output_dir(spark, "warehouse")
    early, late = ({n: df.where(F.col("landed_at") < ts_lit(cut) if first else F.col("landed_at") >= ts_lit(cut))
                    for n, df in raw.items() if n in WORK_ITEM_SYSTEM.required_landings} for first in (True, False))
    for before in (cut, None) if _ready(early) and _ready(late) else (None,):
        load_gathered(spark, raw, warehouse, before)
    return loads(spark, warehouse).select(*LOAD_COLUMNS)


def gathered_loads(spark: SparkSession, root: str) -> DataFrame:
    """Which landings each load takes when rows gather until every required table has some.

    Rows are counted per landing first.  The walk over landings is sequential
    and sees one row for each, however many rows they hold.
    """
    raw = _raw(spark, root)
    names = WORK_ITEM_SYSTEM.required_landings
    counts = reduce(DataFrame.unionByName, [raw[n].groupBy("landed_at").agg(F.count(F.lit(1)).alias("rows")).withColumn("name", F.lit(n)) for n in names])
    landings = counts.groupBy("landed_at").pivot("name", list(names)).agg(F.sum("rows")).na.fill(0).coalesce(1).sortWithinPartitions("landed_at")
    columns = ["work_item_rows", "state_history_rows", "employee_rows", "manager_rows"]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, total, first, last, size, before = 1, [0] * len(names), None, None, 0, []

        def row(ready: bool) -> pd.DataFrame:
            waited = [n for n, had in zip(names, before if ready else total) if not had]
            return pd.DataFrame([[number, ready, first, last, size, *total, ",".join(waited)]],
                                columns=["load_no", "ready", "first_landed", "last_landed", "landings", *columns, "waited_for"])

        for batch in batches:
            for landed_at, *rows in batch[["landed_at", *names]].itertuples(index=False):
                first, last, size, before = first if size else landed_at, landed_at, size + 1, total
                total = [a + b for a, b in zip(total, rows)]
                if all(total):
                    yield row(True)
                    number, total, size = number + 1, [0] * len(names), 0
        if size:
            yield row(False)

    return landings.mapInPandas(gather, "load_no int, ready boolean, first_landed timestamp_ntz, last_landed timestamp_ntz, landings long, "
                                + ", ".join(f"{c} long" for c in columns) + ", waited_for string")


def publish_fact_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The fact rows that each quarter's landings added or changed, under row numbers that never change.

    Each load reads the fact that the one before stored, numbers its new rows
    after the greatest number in use, and writes what changed apart.  A quarter
    whose changes ``warehouse`` already holds publishes nothing again.

    Stored rows pass through the merge with their numbers and values, so the
    fact moves once a load.  It is written once too: new rows are stored with
    their numbers among the changes.
    """
    raw = dict(zip(names := ("state_history", "work_items", "statuses", "offices"), tables(spark, root, *names), strict=True))
    warehouse = warehouse or new_output_dir(spark, "published_fact")
    quarter = F.date_trunc("quarter", "landed_at").cast("timestamp_ntz")
    # A handful of quarters, however many rows land in them.
    quarters = sorted(r.quarter for r in raw["state_history"].select(quarter.alias("quarter")).union(raw["work_items"].select(quarter)).distinct().collect())
    key, stored, published = list(WORK_ITEM_FACT.key), {}, []
    # The date and time keys follow from the timestamps, so they are not stored.
    date_keys = {**date_time_keys(F.col("start_ts"), "start"), **date_time_keys(F.col("end_ts"), "end")}
    values = [c for c in FACT_COLUMNS if c not in key and c not in date_keys]
    for load_no, begin in enumerate(quarters, 1):
        folder = f"{warehouse}/load_no={load_no}"
        if not table_exists(spark, f"{folder}/changes/_SUCCESS"):
            rows = raw | {name: raw[name].where(quarter == ts_lit(begin)) for name in ("state_history", "work_items")}
            merged = merge_fact_landings(stored, rows)
            fact = merged["state_fact"]
            if not stored:
                fact = fact.withColumn("stored", F.when(F.lit(False), F.struct(F.lit(0).cast("long").alias("rn"), *values)))
            differs = ~F.struct(*[F.col(f"stored.{c}") for c in values]).eqNullSafe(F.struct(*values))
            action = F.when(F.col("stored").isNull(), "insert").when(differs, "change")
            merged["state_fact"] = fact.select(*key, *values, "reported_end", "landed_at", F.col("stored.rn").alias("rn"), action.alias("action"))
            fact = write_version(merged, f"{folder}/merged")["state_fact"]
            added = dense_keys(fact.where("rn is null").drop("rn"), key, "rn", start=fact.agg(F.max("rn")).first()[0] or 0)
            write_table(fact.where("rn is not null and action is not null").unionByName(added), f"{folder}/changes")
        changes = spark.read.parquet(f"{folder}/changes")
        fact = spark.read.parquet(f"{folder}/merged/state_fact").where("rn is not null").unionByName(changes.where("action = 'insert'"))
        stored = read_version(spark, f"{folder}/merged", ("rejects", "assignments")) | {"state_fact": fact.withColumn("stored", F.struct("rn", *values))}
        published.append(changes.withColumns(date_keys).select(F.lit(load_no).alias("load_no"), "rn", "action", *FACT_COLUMNS))
    return reduce(DataFrame.unionByName, published)


def fact_merge_legacy(spark: SparkSession, root: str, cut: dt.datetime = LEGACY_CUT) -> DataFrame:
    """The original fact merge over two loads, landings before ``cut`` and the rest.

    Each load sees only its own raw landings, as the original emptied them
    after every load.  Surrogate keys resolve against the current versions of
    the dimensions; a leaver's staff row is not current, as originally.
    """
    raw = _raw(spark, root)
    emp = employee_dimension(spark, root)
    emp = emp.withColumn("is_current", F.col("is_current") & legacy_active_flag(F.col("end_date"), F.col("valid_from")))
    dims = dict(location_dim=location_dimension(raw["offices"]), employee_dim=emp,
                status_dim=status_dimension(raw["statuses"]), work_item_dim=work_item_dimension(spark, root))
    cut_lit = ts_lit(cut)
    fact = None
    for before in (True, False):
        sel = (F.col("landed_at") < cut_lit) if before else (F.col("landed_at") >= cut_lit)
        staged = legacy_stage(raw["state_history"].where(sel), raw["work_items"].where(sel), **dims)
        fact = legacy_merge(fact, staged)
    return fact


def clear_loaded_landings(spark: SparkSession, root: str, warehouse: str | None = None,
                          system: WarehouseSpec = WORK_ITEM_SYSTEM) -> DataFrame:
    """Empty one system's landing tables of the landings that ``warehouse`` has loaded.

    Input tables are never deleted: the rows still to load are written as a
    new landing version, the loaded ones to an archive beside it, and only the
    system's own tables are touched.  Without ``warehouse`` a new one first
    loads what landed before ``LOAD_CUT``.  Without a committed load nothing is
    cleared.  Returns per table the rows before, cleared and kept.
    """
    raw = _raw(spark, root)
    if warehouse is None:
        warehouse = new_output_dir(spark, "warehouse")
        load_gathered(spark, raw, warehouse, LOAD_CUT)
    taken = taken_landings(spark, warehouse, system)
    out = new_output_dir(spark, "landings")
    parts = []
    for name in system.required_landings:
        loaded = taken.where(F.col("table_name") == name).select("landed_at")
        archived = write_table(raw[name].join(loaded, "landed_at", "left_semi").select(*raw[name].columns), f"{out}/archive/{name}.parquet")
        kept = write_table(_not_taken(raw[name], name, taken), f"{out}/{name}.parquet")
        parts.append(archived.select(F.lit(1).alias("cleared")).unionByName(kept.select(F.lit(0).alias("cleared"))).agg(
            F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("cleared") == 1).alias("rows_cleared"), F.count_if(F.col("cleared") == 0).alias("rows_kept"))
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_cleared", "rows_kept"))
    return reduce(DataFrame.unionByName, parts)


def legacy_fact_differences(spark: SparkSession, root: str, cut: dt.datetime = LEGACY_CUT) -> DataFrame:
    """Per work item, the original fact merge against the corrected fact.

    Legacy rows carry work item surrogate keys; they are mapped back to item
    ids through the work item dimension.  Reports interval and current-row
    counts on both sides and whether the current status agrees.
    """
    legacy = fact_merge_legacy(spark, root, cut)
    raw = _raw(spark, root)
    items = work_item_dimension(spark, root).select(
        "work_item_sk", F.col("source_work_item_id").cast("long").alias("work_item_id"))
    statuses = status_dimension(raw["statuses"]).select(
        "status_sk", F.col("source_status_id").cast("short").alias("legacy_status_id"))
    # Counted per version first, so that the many rows of the fact need not meet the dimension.
    versions = (legacy.join(statuses, "status_sk", "left")
                .groupBy("work_item_sk").agg(
                    F.count(F.lit(1)).alias("legacy_intervals"),
                    F.count_if("snapshot_current").alias("legacy_current_rows"),
                    F.max(F.when(F.col("snapshot_current"), F.col("legacy_status_id"))).alias("legacy_status_id")))
    old = versions.join(items, "work_item_sk").groupBy("work_item_id").agg(
        F.sum("legacy_intervals").alias("legacy_intervals"), F.sum("legacy_current_rows").alias("legacy_current_rows"),
        F.max("legacy_status_id").alias("legacy_status_id"))
    new = intervals(spark, root).groupBy("work_item_id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.max(F.when(F.col("is_current"), F.col("status_id"))).alias("status_id"))
    j = new.join(old, "work_item_id", "full")
    return j.select("work_item_id", F.coalesce("intervals", F.lit(0)).alias("intervals"),
                    F.coalesce("legacy_intervals", F.lit(0)).alias("legacy_intervals"),
                    F.coalesce("legacy_current_rows", F.lit(0)).alias("legacy_current_rows"),
                    "status_id", "legacy_status_id",
                    F.col("status_id").eqNullSafe(F.col("legacy_status_id")).alias("same_current_status"))
