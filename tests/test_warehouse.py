"""Loads merge what gathered into the stored warehouse, and equal a build from all landings."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from dimloom.plans import dimensions, facts, hr_warehouse as HR, warehouse as W

BUILT = {"employee": (dimensions.build_employee_dimension, "staff_sk"), "manager": (dimensions.build_manager_dimension, "staff_sk"),
         "work_item": (dimensions.build_work_item_dimension, "work_item_sk"), "location": (dimensions.build_location_dimension, "location_sk"),
         "status": (dimensions.build_status_dimension, "status_sk"), "state_fact": (facts.build_state_intervals, None)}


def _rows(df, drop=()):
    return Counter(tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect())


def test_failed_load_leaves_the_last_version(spark, sf001, monkeypatch):
    raw, stored = W._raw(spark, sf001), tempfile.mkdtemp(prefix="run-")
    assert W.load_gathered(spark, raw, stored, W.LOAD_CUT)
    before = W.stored_tables(spark, stored)["state_fact"].count()

    def fail(*_):
        raise OSError("made up for the test")
    monkeypatch.setattr(W, "_changes", fail)
    with pytest.raises(OSError):
        W.load_gathered(spark, raw, stored)
    assert W.loads(spark, stored).agg(F.max("load_no")).first()[0] == 1
    assert W.stored_tables(spark, stored)["state_fact"].count() == before


def test_clearing_follows_the_committed_load(spark, sf001):
    raw, stored = W._raw(spark, sf001), tempfile.mkdtemp(prefix="run-")
    assert all(r.rows_cleared == 0 for r in W.clear_loaded_landings(spark, sf001, stored).collect())
    cut = dt.datetime(2024, 6, 1)
    W.load_gathered(spark, raw, stored, cut)
    for r in W.clear_loaded_landings(spark, sf001, stored).collect():
        assert r.rows_kept == raw[r.table_name].where(F.col("landed_at") >= cut).count()
        assert r.rows_before == r.rows_cleared + r.rows_kept == raw[r.table_name].count()


def test_gathered_loads_take_each_row_once(spark, sf001):
    raw = W._raw(spark, sf001)
    found = W.gathered_loads(spark, sf001).orderBy("load_no").collect()
    columns = ["work_item_rows", "state_history_rows", "employee_rows", "manager_rows"]
    for column, name in zip(columns, W.WORK_ITEM_SYSTEM.required_landings):
        assert sum(r[column] for r in found) == raw[name].count()
        for r in found:
            rows = raw[name].where(F.col("landed_at").between(F.lit(r.first_landed), F.lit(r.last_landed))) if len(found) < 20 else None
            assert rows is None or rows.count() == r[column]
    assert all(r.ready == all(r[c] for c in columns) for r in found)
    assert all(r.ready for r in found[:-1])


def _hr_rows(spark):
    """Extracts of a few people, made up for the test: titles change, contradict each other, end and come back."""
    day = [dt.datetime(2024, month, 1, 2) for month in range(1, 8)]
    titles = {1: ["Clerk", "clerk ", "Judge", "Judge", None, "Clerk", "Clerk"], 2: ["", "Clerk", ("Clerk", "Judge"), "Clerk", "", "Clerk", ("a", "b")],
              3: [("a", "b"), "", "Judge", ("a", None), "", "", ""], 4: ["Clerk", ("a", "b"), "", "", "", "Clerk", ""]}
    held = [(person, title, None, at) for person, row in titles.items() for at, told in zip(day, row) if told != "" for title in (told if isinstance(told, tuple) else (told, told))]
    people = [(person, "Ann", "Lee" if at < day[3] or person != 1 else "Day", at) for person in titles for at in day]
    # An extract that only one of the tables has isn't loaded.
    held.append((1, "Other", None, dt.datetime(2024, 3, 15)))
    return {"hr_people": spark.createDataFrame(people, "person_id long, first_name string, last_name string, landed_at timestamp_ntz"),
            "hr_employments": spark.createDataFrame(held, "person_id long, job_title string, hire_date timestamp_ntz, landed_at timestamp_ntz")}, day


def test_hr_extracts_loaded_one_by_one_or_together_agree(spark):
    raw, day = _hr_rows(spark)
    together, apart = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    assert W.load_gathered(spark, raw, together, system=HR.HR_SYSTEM) and not W.load_gathered(spark, raw, together, system=HR.HR_SYSTEM)
    for until in (*day[1:4], day[5], None):
        assert W.load_gathered(spark, raw, apart, until, HR.HR_SYSTEM)
    one, many = (W.stored_tables(spark, place, HR.HR_SYSTEM) for place in (together, apart))
    for name in ("title_held", "skipped", "person", "job_title"):
        keys = [c for c in one[name].columns if c.endswith("_sk")]
        assert _rows(one[name], keys) == _rows(many[name], keys), name
    found = {(r.person_id, r.start_ts.month): (r.job_title, r.end_ts and r.end_ts.month, r.is_current) for r in one["title_held"].collect()}
    assert found == {(1, 1): ("clerk", 3, False), (1, 3): ("judge", 5, False), (1, 5): (None, 6, False), (1, 6): ("clerk", None, True),
                     (2, 2): ("clerk", 5, False), (2, 6): ("clerk", None, True), (3, 3): ("judge", 5, True), (4, 1): ("clerk", 3, False), (4, 6): ("clerk", 7, True)}
    assert {(r.member, r.landed_at.month) for r in one["skipped"].where("table_name = 'title_held'").collect()} == {("2", 3), ("2", 7), ("3", 1), ("3", 4), ("4", 2)}
    assert [(r.person_name, r.is_current) for r in one["person"].where("person_id = 1").orderBy("valid_from").collect()] == [("Ann Lee", False), ("Ann Day", True)]
