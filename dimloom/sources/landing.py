"""Typed scans of the raw landing tables.

Each landing table is a log: every row carries ``landed_at``, the batch that
delivered it.  Tables are read with an explicit schema so a drifting source is
caught at the scan, and Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

LANDING_SCHEMAS: dict[str, T.StructType] = {
    "state_history": T.StructType([
        T.StructField("state_history_id", T.LongType()),
        T.StructField("work_item_id", T.LongType()),
        T.StructField("status_id", T.ShortType()),
        T.StructField("location_id", T.ShortType()),
        T.StructField("start_date", _TS),
        T.StructField("end_date", _TS),
        T.StructField("elapsed_days", T.IntegerType()),
        T.StructField("landed_at", _TS),
    ]),
    "work_items": T.StructType([
        T.StructField("work_item_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("sla", T.ShortType()),
        T.StructField("subject", T.StringType()),
        T.StructField("priority_id", T.ShortType()),
        T.StructField("start_date", _TS),
        T.StructField("target_date", _TS),
        T.StructField("completed_date", _TS),
        T.StructField("days_paused_for", T.ShortType()),
        T.StructField("paused_until_date", _TS),
        T.StructField("is_new", T.BooleanType()),
        T.StructField("assigned_to", T.LongType()),
        T.StructField("landed_at", _TS),
    ]),
    "staff_employees": T.StructType([
        T.StructField("staff_id", T.LongType()),
        T.StructField("forename", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("initials", T.StringType()),
        T.StructField("role", T.IntegerType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("location", T.IntegerType()),
        T.StructField("start_date", _TS),
        T.StructField("end_date", _TS),
        T.StructField("landed_at", _TS),
    ]),
    "staff_roles": T.StructType([
        T.StructField("role_id", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("created_date", _TS),
        T.StructField("created_by", T.StringType()),
    ]),
    "offices": T.StructType([
        T.StructField("location_id", T.IntegerType()),
        T.StructField("office_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "priorities": T.StructType([
        T.StructField("priority_id", T.ShortType()),
        T.StructField("description", T.StringType()),
    ]),
    "statuses": T.StructType([
        T.StructField("status_id", T.ShortType()),
        T.StructField("description", T.StringType()),
    ]),
}
LANDING_SCHEMAS["hr_people"] = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("landed_at", _TS),
])
LANDING_SCHEMAS["hr_employments"] = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("hire_date", _TS),
    T.StructField("landed_at", _TS),
])
LANDING_SCHEMAS["staff_managers"] = LANDING_SCHEMAS["staff_employees"]

# The growing landing logs of the work-item system, and the key of each.
LANDING_KEYS: dict[str, str] = {
    "work_items": "work_item_id",
    "state_history": "state_history_id",
    "staff_employees": "staff_id",
    "staff_managers": "staff_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landing table under ``root`` with its declared schema."""
    schema = LANDING_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def landing_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder with a landing table's files and a pattern for their names; a table is one file or a folder of them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table_path(root, name), "*") if files.getFileStatus(path).isDirectory() else (root, f"{name}.parquet")


def landing_state(spark: SparkSession, root: str) -> str:
    """Files, bytes and last change of every landing table under ``root``; it differs once rows land."""
    state = []
    for name in LANDING_SCHEMAS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            content = files.getContentSummary(path)
            state.append(f"{name}:{content.getFileCount()}:{content.getLength()}:{files.getFileStatus(path).getModificationTime()}")
    return ",".join(state)


def landing_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Scan several landing tables; all of them when ``names`` is None."""
    return {n: read_landing(spark, root, n) for n in (names or LANDING_SCHEMAS)}


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Cast ``df`` to ``schema`` by name; absent columns take a default or NULL."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small lookup given as literal rows."""
    return spark.createDataFrame(rows, schema)


def ingest_raw(df: DataFrame, root: str, name: str, landed_at: Column, mode: str = "append") -> DataFrame:
    """Land rows from another source as one batch of a landing table.

    The rows are conformed to the table's schema (missing columns NULL) and
    stamped with ``landed_at``; the batch is appended to the table's folder.
    """
    schema = LANDING_SCHEMAS[name]
    rows = conform(df, schema, {"landed_at": landed_at})
    rows.write.mode(mode).parquet(table_path(root, name))
    return rows
