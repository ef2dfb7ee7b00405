"""Dimension builds of the work-item warehouse.

Staff and work-item dimensions replay every landing of their landing logs in
order (as_of = landed_at); the office and status dimensions are merged from
their lookups in one batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.keys import ts_lit
from dimloom.functions.predicates import active_flag, full_name, has_letter, legacy_active_flag
from dimloom.operators.intervals import latest_per_key
from dimloom.operators.scd import ReplayResult, merge_dimension, replay_landings
from dimloom.operators.sequence import overlap_counts
from dimloom.plans.common import tables, written_table
from dimloom.session import new_output_dir
from dimloom.sources.sinks import write_table
from dimloom.specs import DimensionSpec

LOOKUP_AS_OF = dt.datetime(2025, 1, 1)

STAFF_SPEC = DimensionSpec("staff", business_key="staff_id", surrogate_key="staff_sk",
                           type1=("image_url",), type2=("staff_name", "role", "start_date", "end_date"),
                           carried=("is_active",))
EMPLOYEE_SPEC = DimensionSpec("employee", business_key="staff_id", surrogate_key="staff_sk",
                              type1=("image_url",), type2=("staff_name", "role", "start_date", "end_date"),
                              carried=("is_active", "manager_id"))
WORK_ITEM_SPEC = DimensionSpec("work_item", business_key="work_item_id", surrogate_key="work_item_sk",
                               type2=("start_date", "target_date", "completed_date", "sla", "priority"))
LOCATION_SPEC = DimensionSpec("location", business_key="source_location_id", surrogate_key="location_sk",
                              type2=("office_name", "city", "county", "office_postcode"))
STATUS_SPEC = DimensionSpec("status", business_key="source_status_id", surrogate_key="status_sk",
                            type1=("status_name", "status_description"))

STAFF_COLUMNS = ["staff_sk", "source_staff_id", "staff_name", "role", "image_url", "start_date", "end_date",
                 "is_active", "valid_from", "valid_to", "is_current"]
EMPLOYEE_COLUMNS = STAFF_COLUMNS[:8] + ["manager_id"] + STAFF_COLUMNS[8:]
WORK_ITEM_COLUMNS = ["work_item_sk", "source_work_item_id", "start_date", "target_date", "completed_date",
                     "sla", "priority", "valid_from", "valid_to", "is_current"]


def stage_staff(staff: DataFrame, roles: DataFrame, assigned: DataFrame | None = None,
                with_manager: bool = False, legacy: bool = False) -> DataFrame:
    """Staff deliveries reshaped to dimension columns.

    Rows need a staff id and a letter in the forename or surname; with
    ``assigned`` (landed_at, staff_id) only staff assigned work in the same
    landing are kept.  ``legacy=True`` reproduces the original staging: the
    active flag uses a far-future default end, and ``manager_id`` holds the
    employee's own source id.
    """
    rows = staff.where(F.col("staff_id").isNotNull() & (has_letter(F.col("forename")) | has_letter(F.col("surname"))))
    if assigned is not None:
        rows = rows.join(assigned, ["landed_at", "staff_id"], "left_semi")
    role_names = roles.select(F.col("role_id").alias("role"), F.col("role").alias("_role_name"))
    rows = rows.withColumn("_row", F.struct(*[F.col(c) for c in staff.columns])).join(role_names, "role", "left")
    cols = {
        "staff_name": full_name(F.col("forename"), F.col("surname")),
        "role": F.col("_role_name"),
        "image_url": F.col("image_url"),
        "start_date": F.to_date("start_date"),
        "end_date": F.to_date("end_date"),
        "is_active": (legacy_active_flag if legacy else active_flag)(F.to_date("end_date"), F.col("landed_at")),
    }
    if with_manager:
        cols["manager_id"] = F.col("staff_id").cast("long") if legacy else F.lit(None).cast("long")
    return rows.select("staff_id", "landed_at", "_row", *[v.alias(k) for k, v in cols.items()])


def stage_work_items(items: DataFrame, priorities: DataFrame) -> DataFrame:
    names = priorities.select("priority_id", F.col("description").alias("priority"))
    rows = items.withColumn("_row", F.struct(*[F.col(c) for c in items.columns])).join(names, "priority_id", "left")
    return rows.select("work_item_id", "landed_at", "_row",
                       F.to_date("start_date").alias("start_date"), F.to_date("target_date").alias("target_date"),
                       F.to_date("completed_date").alias("completed_date"), F.col("sla").cast("int").alias("sla"),
                       "priority")


def _replay(spark: SparkSession, root: str, name: str, run: Callable[[], ReplayResult]) -> ReplayResult:
    """A replay written once per session: dimension, actions and conflicts."""
    cache: dict[str, ReplayResult] = {}

    def part(which: str) -> DataFrame:
        def build() -> DataFrame:
            if "r" not in cache:
                cache["r"] = run()
            return getattr(cache["r"], which)
        return written_table(spark, root, f"{name}_{which}", build)

    return ReplayResult(part("dimension"), part("actions"), part("conflicts"))


def employee_replay(spark: SparkSession, root: str) -> ReplayResult:
    def run() -> ReplayResult:
        staff, roles, items = tables(spark, root, "staff_employees", "staff_roles", "work_items")
        assigned = items.select("landed_at", F.col("assigned_to").alias("staff_id")).distinct()
        return replay_landings(stage_staff(staff, roles, assigned, with_manager=True), EMPLOYEE_SPEC)
    return _replay(spark, root, "employee", run)


def manager_replay(spark: SparkSession, root: str) -> ReplayResult:
    def run() -> ReplayResult:
        staff, roles = tables(spark, root, "staff_managers", "staff_roles")
        return replay_landings(stage_staff(staff, roles), STAFF_SPEC)
    return _replay(spark, root, "manager", run)


def work_item_replay(spark: SparkSession, root: str) -> ReplayResult:
    def run() -> ReplayResult:
        items, priorities = tables(spark, root, "work_items", "priorities")
        return replay_landings(stage_work_items(items, priorities), WORK_ITEM_SPEC)
    return _replay(spark, root, "work_item", run)


def _staff_dimension(result: ReplayResult, columns: list[str]) -> DataFrame:
    return result.dimension.withColumn("source_staff_id", F.col("staff_id").cast("string")).select(*columns)


def employee_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _staff_dimension(employee_replay(spark, root), EMPLOYEE_COLUMNS)


def manager_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _staff_dimension(manager_replay(spark, root), STAFF_COLUMNS)


def work_item_dimension(spark: SparkSession, root: str) -> DataFrame:
    result = work_item_replay(spark, root)
    return result.dimension.withColumn("source_work_item_id", F.col("work_item_id").cast("string")) \
        .select(*WORK_ITEM_COLUMNS)


def _write_replay(spark: SparkSession, name: str, dim: DataFrame, result: ReplayResult) -> DataFrame:
    out = new_output_dir(spark, name)
    write_table(result.conflicts, f"{out}/conflicts")
    return write_table(dim, f"{out}/dimension")


def build_employee_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Employee dimension from every landing; writes the table and the conflicting keys."""
    result = employee_replay(spark, root)
    return _write_replay(spark, "employee_dimension", _staff_dimension(result, EMPLOYEE_COLUMNS), result)


def build_manager_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Manager dimension from every landing; writes the table and the conflicting keys."""
    result = manager_replay(spark, root)
    return _write_replay(spark, "manager_dimension", _staff_dimension(result, STAFF_COLUMNS), result)


def build_work_item_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Work item dimension from every landing; writes the table and the conflicting keys."""
    result = work_item_replay(spark, root)
    dim = result.dimension.withColumn("source_work_item_id", F.col("work_item_id").cast("string")) \
        .select(*WORK_ITEM_COLUMNS)
    return _write_replay(spark, "work_item_dimension", dim, result)


def stage_locations(offices: DataFrame) -> DataFrame:
    return offices.select(F.col("location_id").cast("string").alias("source_location_id"), "office_name", "city",
                          F.lit(None).cast("string").alias("county"),
                          F.lit(None).cast("string").alias("office_postcode"))


def stage_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.select(F.col("status_id").cast("string").alias("source_status_id"),
                           F.col("description").alias("status_name"),
                           F.col("description").alias("status_description"))


def location_dimension(offices: DataFrame, target: DataFrame | None = None,
                       as_of: dt.datetime = LOOKUP_AS_OF) -> DataFrame:
    return merge_dimension(target, stage_locations(offices), LOCATION_SPEC, ts_lit(as_of))[0]


def status_dimension(statuses: DataFrame, target: DataFrame | None = None,
                     as_of: dt.datetime = LOOKUP_AS_OF) -> DataFrame:
    return merge_dimension(target, stage_statuses(statuses), STATUS_SPEC, ts_lit(as_of))[0]


def build_location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Office dimension, Type 2 on every attribute, merged from the office lookup."""
    (offices,) = tables(spark, root, "offices")
    out = new_output_dir(spark, "location_dimension")
    return write_table(location_dimension(offices), f"{out}/dimension")


def build_status_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Status dimension, Type 1 on name and description, merged from the status lookup."""
    (statuses,) = tables(spark, root, "statuses")
    out = new_output_dir(spark, "status_dimension")
    return write_table(status_dimension(statuses), f"{out}/dimension")


def dimension_merge_actions(spark: SparkSession, root: str) -> DataFrame:
    """The action the work item merge takes for each distinct delivery."""
    return work_item_replay(spark, root).actions.select("work_item_id", "landed_at", "action")


def version_health(dim: DataFrame, name: str, key: str) -> DataFrame:
    """Keys, versions, keys with several or no open versions, and overlapping version pairs."""
    overlaps = overlap_counts(dim.withColumn("_vid", F.col("valid_from")), key, "_vid", "valid_from", "valid_to")
    per_key = (dim.groupBy(key).agg(F.count(F.lit(1)).alias("_v"),
                                    F.count_if(F.col("valid_to").isNull()).alias("_open"))
               .join(overlaps, key, "left"))
    stats = per_key.agg(F.count(F.lit(1)).alias("keys"), F.sum("_v").alias("versions"),
                        F.count_if(F.col("_open") > 1).alias("multi_open"),
                        F.count_if(F.col("_open") == 0).alias("no_open"),
                        F.coalesce(F.sum("overlaps"), F.lit(0)).alias("overlaps"))
    return stats.select(F.lit(name).alias("dimension"),
                        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                          for c in ["keys", "versions", "multi_open", "no_open", "overlaps"]])


def check_open_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version health of the employee, manager and work item dimensions."""
    parts = [version_health(employee_dimension(spark, root), "employee", "source_staff_id"),
             version_health(manager_dimension(spark, root), "manager", "source_staff_id"),
             version_health(work_item_dimension(spark, root), "work_item", "source_work_item_id")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def current_staff_roster(spark: SparkSession, root: str) -> DataFrame:
    """Open employee and manager versions with role and the office of their latest delivery."""
    employees, managers, offices = tables(spark, root, "staff_employees", "staff_managers", "offices")
    names = offices.select(F.col("location_id").alias("location"), "office_name")

    def roster(dim: DataFrame, raw: DataFrame, kind: str) -> DataFrame:
        loc = latest_per_key(raw.where(F.col("staff_id").isNotNull()), "staff_id", ["location"],
                             ["landed_at", "location"]).join(names, "location", "left")
        loc = loc.select(F.col("staff_id").cast("string").alias("source_staff_id"), "office_name")
        return (dim.where("is_current").join(loc, "source_staff_id", "left")
                .select(F.lit(kind).alias("kind"), "source_staff_id", "staff_name", "role", "is_active",
                        "office_name"))

    return roster(employee_dimension(spark, root), employees, "employee").unionByName(
        roster(manager_dimension(spark, root), managers, "manager"))


STAFF_COMPARED = ["forename", "surname", "initials", "role", "image_url", "location", "start_date", "end_date"]


def staff_changes_between_landings(spark: SparkSession, root: str) -> DataFrame:
    """Whether each distinct employee delivery changes anything against the previous landing."""
    (staff,) = tables(spark, root, "staff_employees")
    rows = staff.where(F.col("staff_id").isNotNull()).dropDuplicates()
    landings = rows.select("staff_id", "landed_at").distinct()
    w = Window.partitionBy("staff_id").orderBy("landed_at")
    landings = landings.withColumn("_prev_landed", F.lag("landed_at").over(w))
    cur = rows.join(landings, ["staff_id", "landed_at"])
    prev = rows.select("staff_id", F.col("landed_at").alias("_prev_landed"),
                       *[F.col(c).alias(f"_p_{c}") for c in STAFF_COMPARED])
    paired = cur.join(prev, ["staff_id", "_prev_landed"], "left")
    diffs = {c: ~F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in STAFF_COMPARED}
    any_diff = F.lit(False)
    for d in diffs.values():
        any_diff = any_diff | d
    row_key = ["staff_id", "landed_at", *[c for c in staff.columns if c not in ("staff_id", "landed_at")]]
    summary = paired.groupBy(*row_key).agg(
        F.max(F.col("_prev_landed")).alias("_prev"),
        F.bool_or(~any_diff).alias("_equal"),
        *[F.bool_or(d).alias(f"_d_{c}") for c, d in diffs.items()])
    listed = F.concat_ws(",", *[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in STAFF_COMPARED])
    changed = F.when(F.col("_prev").isNull(), F.lit("")).when(F.col("_equal"), F.lit("")).otherwise(listed)
    kind = F.when(F.col("_prev").isNull(), "new").when(changed == "", "same").otherwise("changed")
    return summary.select("staff_id", "landed_at", kind.alias("kind"), changed.alias("changed_columns"))
