"""Staff jobs: the postings that people held, and a staff dimension derived from HR extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.predicates import first_digit, full_name, has_letter, row_changed
from dimloom.operators.intervals import close_intervals
from dimloom.operators.relational import fold_text, join_case_insensitive
from dimloom.operators.scd import replay_landings
from dimloom.plans.common import tables
from dimloom.session import new_output_dir
from dimloom.sources.sinks import write_table
from dimloom.specs import DimensionSpec, FactSpec

POSTING_FACT = FactSpec("staff_posting", entity=("kind", "staff_id"))
POSTING_COLUMNS = ["kind", "staff_id", "start_ts", "role_id", "location_id", "end_ts",
                   "start_date_key", "start_time_key", "end_date_key", "end_time_key", "is_current"]

HR_STAFF_SPEC = DimensionSpec("hr_staff", business_key="source_staff_id", surrogate_key="staff_sk",
                              type2=("staff_name", "role", "start_date"), carried=("initials", "location"))
HR_STAFF_COLUMNS = ["staff_sk", "source_staff_id", "staff_name", "initials", "role", "location", "start_date",
                    "valid_from", "valid_to", "is_current"]


def staff_postings(staff: dict[str, DataFrame]) -> DataFrame:
    """One row per period a staff member held a role at an office, from the deliveries of each kind of staff.

    A posting starts with the landing that first shows it.  Staff delivered in
    several forms in one landing are skipped in that landing.
    """
    deliveries = reduce(DataFrame.unionByName, [
        rows.where(F.col("staff_id").isNotNull()).select(F.lit(kind).alias("kind"), "staff_id", "landed_at", F.col("role").alias("role_id"),
                                                         F.col("location").alias("location_id"), "end_date") for kind, rows in staff.items()])
    told = F.struct("role_id", "location_id", "end_date")
    single = (deliveries.groupBy("kind", "staff_id", "landed_at").agg(F.min(told).alias("told"), F.max(told).alias("_other"))
              .where(F.col("told").eqNullSafe(F.col("_other"))).select("kind", "staff_id", F.col("landed_at").alias("start_ts"), "told.*"))
    # One row per staff member and landing is left, so the landings bound a window.
    by_staff = Window.partitionBy("kind", "staff_id").orderBy("start_ts")
    held = ["role_id", "location_id"]
    before = F.lag(F.struct(*held)).over(by_staff)
    last_end = F.last("end_date").over(by_staff.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    starts = (single.withColumns({"_before": before, "_last_end": last_end})
              .where(F.col("_before").isNull() | row_changed([F.col(c) for c in held], [F.col(f"_before.{c}") for c in held])))
    left = F.when(F.lead("start_ts").over(by_staff).isNull() & F.col("_last_end").isNotNull(), F.greatest("_last_end", "start_ts"))
    starts = starts.withColumn("reported_end", left).drop("_before", "_last_end", "end_date")
    return close_intervals(starts, POSTING_FACT).select(*POSTING_COLUMNS)


def build_staff_posting_fact(spark: SparkSession, root: str) -> DataFrame:
    """The posting fact over all landings of employees and managers; writes and returns it."""
    employees, managers = tables(spark, root, "staff_employees", "staff_managers")
    return write_table(staff_postings({"employee": employees, "manager": managers}), f"{new_output_dir(spark, 'staff_posting_fact')}/fact")


def _assigned_since_last_extract(items: DataFrame, extracts: DataFrame) -> DataFrame:
    """landed_at of each extract and the staff whose work items landed since the one before."""
    extracts = extracts.select("landed_at").distinct()
    # One row per extract, and one per landing of work items.
    before = extracts.select(F.col("landed_at").alias("extract"), F.lag("landed_at").over(Window.orderBy("landed_at")).alias("previous"))
    landings = items.select("landed_at").distinct().join(
        before, (F.col("landed_at") <= F.col("extract")) & (F.col("previous").isNull() | (F.col("landed_at") > F.col("previous"))))
    return items.select("landed_at", F.col("assigned_to").alias("person_id")).distinct().join(landings, "landed_at").select(
        F.col("extract").alias("landed_at"), "person_id").distinct()


def stage_hr_staff(people: DataFrame, employments: DataFrame, roles: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staff rows derived from full HR extracts, and the employments whose title no role has.

    Titles match role names up to case and trailing blanks; of several roles the
    one with the smallest id counts.  Only people whose work items landed since
    the extract before are kept.
    """
    names = roles.groupBy(fold_text(F.col("role")).alias("_name")).agg(F.min_by("role", "role_id").alias("role"))
    titled = join_case_insensitive(employments, names, "job_title", "_name", "left")
    unmatched = titled.where(F.col("_name").isNull()).select(*employments.columns)
    kept = titled.where(F.col("_name").isNotNull()).join(_assigned_since_last_extract(items, employments), ["landed_at", "person_id"], "left_semi")
    rows = kept.join(people, ["person_id", "landed_at"]).where(has_letter(F.col("first_name")) | has_letter(F.col("last_name")))
    initial = [F.coalesce(F.substring(F.trim(c), 1, 1), F.lit("")) for c in ("first_name", "last_name")]
    staged = rows.select(F.col("person_id").cast("string").alias("source_staff_id"), "landed_at", full_name(F.col("first_name"), F.col("last_name")).alias("staff_name"),
                         F.concat(*initial).alias("initials"), "role", first_digit(F.col("person_id")).alias("location"), F.to_date("hire_date").alias("start_date"))
    return staged.withColumn("_row", F.struct(*HR_STAFF_SPEC.attributes)), unmatched


def load_staff_from_hr(spark: SparkSession, root: str) -> DataFrame:
    """Staff dimension from all HR extracts in order; writes it, the skipped people and the titles without a role."""
    staged, unmatched = stage_hr_staff(*tables(spark, root, "hr_people", "hr_employments", "staff_roles", "work_items"))
    result = replay_landings(staged, HR_STAFF_SPEC)
    out = new_output_dir(spark, "hr_staff")
    write_table(result.conflicts, f"{out}/skipped_people")
    write_table(unmatched.groupBy("landed_at", "job_title").agg(F.count(F.lit(1)).alias("people")), f"{out}/unmatched_titles")
    return write_table(result.dimension.select(*HR_STAFF_COLUMNS), f"{out}/dimension")
