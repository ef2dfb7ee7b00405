"""Dimension merges: a hand-traced batch, reloads, and a sequential replay."""

import datetime as dt
import os
import random

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.keys import ts_lit
from dimloom.operators.scd import merge_dimension, replay_landings
from dimloom.plans import dimensions
from dimloom.specs import DimensionSpec

AS_OF = dt.datetime(2020, 6, 15, 12, 0, 0)
SPEC = DimensionSpec("staff", business_key="bk", surrogate_key="sk", type1=("image",), type2=("role",))
DIM_SCHEMA = T.StructType([
    T.StructField("sk", T.LongType()), T.StructField("bk", T.StringType()), T.StructField("image", T.StringType()),
    T.StructField("role", T.StringType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()), T.StructField("is_current", T.BooleanType())])
SRC_SCHEMA = T.StructType([T.StructField("bk", T.StringType()), T.StructField("role", T.StringType()),
                           T.StructField("image", T.StringType())])


def test_hand_traced_merge(spark):
    t0 = dt.datetime(2020, 1, 1)
    t1 = dt.datetime(2020, 3, 1)
    target = spark.createDataFrame([
        (1, "10", "a", "Analyst", t0, t1, False),
        (2, "10", "a", "Lead", t1, None, True),
        (3, "20", None, None, t0, None, True),
        (4, "30", "c", "Clerk", t0, None, True),
        (5, "40", "d", "Clerk", t0, None, True),
    ], DIM_SCHEMA)
    source = spark.createDataFrame([("10", "Lead", "b"), ("20", "Buyer", None), ("30", "Lead", "e"),
                                    ("50", "Clerk", None), (None, "Clerk", None)], SRC_SCHEMA)
    result, actions = merge_dimension(target, source, SPEC, ts_lit(AS_OF))
    got = {(r.sk, r.bk, r.role, r.image, r.valid_to, r.is_current) for r in result.collect()}
    assert got == {
        (1, "10", "Analyst", "b", t1, False),
        (2, "10", "Lead", "b", None, True),
        (3, "20", None, None, AS_OF, False),
        (4, "30", "Clerk", "e", AS_OF, False),
        (5, "40", "Clerk", "d", None, True),
        (6, "50", "Clerk", None, None, True),
        (7, "20", "Buyer", None, None, True),
        (8, "30", "Lead", "e", None, True),
    }
    acts = {(r.bk, r.action) for r in actions.collect()}
    assert acts == {("10", "none"), ("20", "version"), ("30", "version"), ("50", "insert")}


def test_reloading_lookups_changes_nothing(spark, sf01):
    (offices,) = [spark.read.parquet(os.path.join(sf01, "offices.parquet"))]
    first = dimensions.location_dimension(offices)
    again = dimensions.location_dimension(offices, target=first, as_of=dt.datetime(2025, 2, 1))
    assert sorted(first.collect()) == sorted(again.collect())


def _letter(s):
    return isinstance(s, str) and regex.search(r"\p{L}", s) is not None


def _name(f, s):
    parts = [p.strip() for p in (f, s) if isinstance(p, str)]
    return " ".join(parts)


def _nulls_equal(a, b):
    def n(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v
    return tuple(n(x) for x in a) == tuple(n(x) for x in b)


def replay_sequentially(rows: pd.DataFrame, key: str, type1: list, type2: list, carried: list) -> dict:
    """Apply landings one at a time, as the merge is specified (independent of the library)."""
    dim: dict = {}
    for landing, batch in rows.groupby("landed_at", sort=True):
        batch = batch.drop_duplicates(subset=["_raw"])
        counts = batch.groupby(key)["_raw"].transform("count")
        for _, r in batch[counts == 1].iterrows():
            versions = dim.setdefault(r[key], [])
            new = {c: r[c] for c in type1 + type2 + carried}
            opened = [v for v in versions if v["valid_to"] is None]
            if not versions:
                versions.append({**new, "valid_from": landing, "valid_to": None})
            else:
                if not opened or not _nulls_equal([opened[0][c] for c in type2], [r[c] for c in type2]):
                    for v in opened:
                        v["valid_to"] = landing
                    versions.append({**new, "valid_from": landing, "valid_to": None})
                for v in versions:
                    for c in type1:
                        v[c] = r[c]
    return dim


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def test_manager_dimension_matches_sequential_replay(spark, sf01):
    staff = pd.read_parquet(os.path.join(sf01, "staff_managers.parquet"))
    roles = pd.read_parquet(os.path.join(sf01, "staff_roles.parquet")).set_index("role_id")["role"].to_dict()
    staff = staff[staff.staff_id.notna() & (staff.forename.map(_letter) | staff.surname.map(_letter))].copy()
    staff["_raw"] = staff.apply(lambda r: tuple(_norm(x) for x in r), axis=1)
    staff["staff_name"] = [_name(f, s) for f, s in zip(staff.forename, staff.surname)]
    staff["role_name"] = staff.role.map(lambda r: roles.get(r) if pd.notna(r) else None)
    staff["sd"] = staff.start_date.map(lambda t: None if pd.isna(t) else t.date())
    staff["ed"] = staff.end_date.map(lambda t: None if pd.isna(t) else t.date())
    staff["image_url"] = staff.image_url.map(_norm)
    expected = replay_sequentially(staff, "staff_id", ["image_url"], ["staff_name", "role_name", "sd", "ed"], [])
    want = {(str(int(k)), _norm(v["valid_from"]), _norm(v["valid_to"]), v["staff_name"], v["role_name"], v["sd"],
             v["ed"], v["image_url"]) for k, vs in expected.items() for v in vs}
    got_df = dimensions.manager_dimension(spark, sf01)
    got = {(r.source_staff_id, r.valid_from, r.valid_to, r.staff_name, r.role, r.start_date, r.end_date, r.image_url)
           for r in got_df.collect()}
    assert got == want
    sks = [r.staff_sk for r in got_df.collect()]
    assert sorted(sks) == list(range(1, len(sks) + 1))


def test_work_item_dimension_matches_sequential_replay(spark, sf01):
    items = pd.read_parquet(os.path.join(sf01, "work_items.parquet"))
    prios = pd.read_parquet(os.path.join(sf01, "priorities.parquet")).set_index("priority_id")["description"].to_dict()
    items = items.copy()
    items["_raw"] = items.apply(lambda r: tuple(_norm(x) for x in r), axis=1)
    for c in ["start_date", "target_date", "completed_date"]:
        items[c + "_d"] = items[c].map(lambda t: None if pd.isna(t) else t.date())
    items["sla_i"] = items.sla.map(lambda v: None if pd.isna(v) else int(v))
    items["prio"] = items.priority_id.map(lambda p: prios.get(p))
    t2 = ["start_date_d", "target_date_d", "completed_date_d", "sla_i", "prio"]
    expected = replay_sequentially(items, "work_item_id", [], t2, [])
    want = {(str(int(k)), _norm(v["valid_from"]), _norm(v["valid_to"]), *[v[c] for c in t2])
            for k, vs in expected.items() for v in vs}
    got_df = dimensions.work_item_dimension(spark, sf01)
    got = {(r.source_work_item_id, r.valid_from, r.valid_to, r.start_date, r.target_date, r.completed_date, r.sla,
            r.priority) for r in got_df.collect()}
    assert got == want
    current = got_df.groupBy("source_work_item_id").agg(F.count_if("is_current").alias("n"))
    assert current.where("n != 1").count() == 0


def test_employee_dimension_matches_sequential_replay(spark, sf01):
    staff = pd.read_parquet(os.path.join(sf01, "staff_employees.parquet"))
    items = pd.read_parquet(os.path.join(sf01, "work_items.parquet"))
    roles = pd.read_parquet(os.path.join(sf01, "staff_roles.parquet")).set_index("role_id")["role"].to_dict()
    assigned = set(zip(items.landed_at, items.assigned_to))
    keep = [(l, s) in assigned for l, s in zip(staff.landed_at, staff.staff_id)]
    staff = staff[staff.staff_id.notna() & (staff.forename.map(_letter) | staff.surname.map(_letter)) & keep].copy()
    staff["_raw"] = staff.apply(lambda r: tuple(_norm(x) for x in r), axis=1)
    staff["staff_name"] = [_name(f, s) for f, s in zip(staff.forename, staff.surname)]
    staff["role_name"] = staff.role.map(lambda r: roles.get(r) if pd.notna(r) else None)
    staff["sd"] = staff.start_date.map(lambda t: None if pd.isna(t) else t.date())
    staff["ed"] = staff.end_date.map(lambda t: None if pd.isna(t) else t.date())
    staff["image_url"] = staff.image_url.map(_norm)
    staff["active"] = [pd.isna(e) or pd.Timestamp(e.date()) > l for e, l in zip(staff.end_date, staff.landed_at)]
    expected = replay_sequentially(staff, "staff_id", ["image_url"], ["staff_name", "role_name", "sd", "ed"],
                                   ["active"])
    want = {(str(int(k)), _norm(v["valid_from"]), _norm(v["valid_to"]), v["staff_name"], v["role_name"], v["sd"],
             v["ed"], v["image_url"], bool(v["active"])) for k, vs in expected.items() for v in vs}
    got_df = dimensions.employee_dimension(spark, sf01)
    got = {(r.source_staff_id, r.valid_from, r.valid_to, r.staff_name, r.role, r.start_date, r.end_date, r.image_url,
            r.is_active) for r in got_df.collect()}
    assert got == want
    assert got_df.where(F.col("manager_id").isNotNull()).count() == 0


def test_replay_tells_rows_apart_without_storing_their_texts(spark):
    draw = random.Random(5)
    rows = [(str(i), AS_OF, "Clerk", None, draw.randbytes(5000).hex(), None) for i in range(200)]
    # The same key twice in one landing: a copy is one delivery, a value in another column is not.
    rows += [rows[0], ("1", AS_OF, "Clerk", None, None, rows[1][4])]
    staged = spark.createDataFrame(rows, "bk string, landed_at timestamp_ntz, role string, image string, text string, note string")
    staged = staged.withColumn("_row", F.struct(*staged.columns)).drop("text", "note")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def stored() -> int:
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = stored()
    result = replay_landings(staged, SPEC)
    assert [r.bk for r in result.conflicts.collect()] == ["1"]
    assert result.dimension.count() == 199
    assert stored() - before < 200_000
