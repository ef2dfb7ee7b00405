"""The HR warehouse: people, job titles, and who held which title when.

Only its declaration is here; the loader is that of the work item warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.predicates import full_name
from dimloom.operators.relational import fold_text
from dimloom.plans.common import tables
from dimloom.plans.warehouse import load_gathered, stored_tables
from dimloom.session import new_output_dir
from dimloom.specs import DimensionSpec, FactSpec, WarehouseSpec


def stage_people(raw: dict[str, DataFrame]) -> DataFrame:
    return raw["hr_people"].where("person_id is not null").select("person_id", "landed_at", full_name(F.col("first_name"), F.col("last_name")).alias("person_name"))


def stage_titles(raw: dict[str, DataFrame]) -> DataFrame:
    """Titles without regard to case and trailing blanks."""
    return stage_titles_held(raw).where("job_title is not null").select("job_title", "landed_at")


def stage_titles_held(raw: dict[str, DataFrame]) -> DataFrame:
    return raw["hr_employments"].select("person_id", "landed_at", fold_text(F.col("job_title")).alias("job_title"))


HR_SYSTEM = WarehouseSpec(
    name="hr",
    required_landings=("hr_people", "hr_employments"),
    dimensions=(DimensionSpec("person", business_key="person_id", surrogate_key="person_sk", type2=("person_name",)),
                DimensionSpec("job_title", business_key="job_title", surrogate_key="job_title_sk")),
    fact=FactSpec("title_held", entity=("person_id",)),
    fact_value="job_title",
    stages={"person": stage_people, "job_title": stage_titles, "title_held": stage_titles_held},
    whole_landings=True,
)


def load_hr_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load all extracts that both HR tables have and return who held which title when.

    Without ``warehouse`` a new one is filled.  The people skipped in an extract
    are in the warehouse's table ``skipped``.
    """
    warehouse = warehouse or new_output_dir(spark, "hr_warehouse")
    raw = dict(zip(HR_SYSTEM.required_landings, tables(spark, root, *HR_SYSTEM.required_landings), strict=True))
    load_gathered(spark, raw, warehouse, system=HR_SYSTEM)
    fact = stored_tables(spark, warehouse, HR_SYSTEM).get("title_held")
    return fact if fact is not None else spark.createDataFrame([], "person_id long, start_ts timestamp_ntz, job_title string, end_ts timestamp_ntz, is_current boolean")
