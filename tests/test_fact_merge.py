"""Hand-traced fact merge cases, corrected and original behaviour.

Each case starts from one target interval T: staff 1, office 1, status 1,
item 1, from 10 June 09:00, open and current.
"""

import datetime as dt
import glob
import os

import pytest

from dimloom.operators.fact_merge import LEGACY_COLUMNS, legacy_merge

D = dt.datetime
T_START = D(2020, 6, 10, 9, 0)
H_SCHEMA = ("state_history_id long, work_item_id long, status_id short, location_id short, start_date timestamp_ntz, "
            "end_date timestamp_ntz, landed_at timestamp_ntz")


def _history(spark, rows):
    return spark.createDataFrame(rows, H_SCHEMA)


def _assignees(spark, staff=1):
    return spark.createDataFrame([(i, staff) for i in (1, 2)], "work_item_id long, staff_id long")


LANDED = D(2020, 6, 12, 2)


# ------------------------------------------------------------------ legacy

def _legacy_row(spark, rows):
    schema = ("staff_sk long, location_sk long, status_sk long, work_item_sk long, start_date_sk int, "
              "start_time_sk int, end_date_sk int, end_time_sk int, snapshot_current boolean")
    return spark.createDataFrame(rows, schema)


T_LEGACY = (1, 1, 1, 1, 20200610, 90000, -1, -1, True)


def _legacy(spark, source_rows):
    target = legacy_merge(None, _legacy_row(spark, [T_LEGACY]))
    out = legacy_merge(target, _legacy_row(spark, source_rows))
    return sorted(tuple(r[c] for c in LEGACY_COLUMNS) for r in out.collect())


def test_legacy_transition(spark):
    got = _legacy(spark, [(1, 1, 2, 1, 20200611, 100000, -1, -1, True)])
    assert got == [(1, 1, 1, 1, 20200610, 90000, 20200611, 100000, False),
                   (1, 1, 2, 1, 20200611, 100000, -1, -1, True)]


def test_legacy_row_with_several_later_ones(spark):
    """The target row ends at the latest of them; all are inserted again beside it, and the target is stored once before numbering."""
    stored = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "rdd-*")
    before = len(glob.glob(stored))
    got = _legacy(spark, [(1, 1, 2, 1, 20200611, 100000, -1, -1, True), (1, 1, 3, 1, 20200612, 110000, -1, -1, True)])
    assert got == [(1, 1, 1, 1, 20200610, 90000, 20200612, 110000, False),
                   (1, 1, 2, 1, 20200611, 100000, -1, -1, True), (1, 1, 3, 1, 20200612, 110000, -1, -1, True)]
    assert len(glob.glob(stored)) - before <= 2 * 3


def test_legacy_same_day_change_is_lost(spark):
    got = _legacy(spark, [(1, 1, 2, 1, 20200610, 150000, -1, -1, True)])
    assert got == [T_LEGACY]


def test_legacy_same_time_change_is_lost(spark):
    got = _legacy(spark, [(1, 1, 2, 1, 20200611, 90000, -1, -1, True)])
    assert got == [T_LEGACY]


def test_legacy_late_row_ends_target_before_it_starts(spark):
    got = _legacy(spark, [(1, 1, 2, 1, 20200609, 80000, -1, -1, True)])
    assert got == [(1, 1, 1, 1, 20200610, 90000, 20200609, 80000, False),
                   (1, 1, 2, 1, 20200609, 80000, -1, -1, True)]


def test_legacy_move_is_lost(spark):
    got = _legacy(spark, [(1, 2, 2, 1, 20200611, 100000, -1, -1, True)])
    assert got == [T_LEGACY]


def test_legacy_reassignment_leaves_two_current_rows(spark):
    got = _legacy(spark, [(2, 1, 2, 1, 20200611, 100000, -1, -1, True)])
    assert got == [T_LEGACY, (2, 1, 2, 1, 20200611, 100000, -1, -1, True)]


def test_legacy_close_only(spark):
    got = _legacy(spark, [(1, 1, 1, 1, 20200610, 90000, 20200612, 170000, True)])
    assert got == [(1, 1, 1, 1, 20200610, 90000, 20200612, 170000, True)]


def test_legacy_row_numbers_continue(spark):
    target = legacy_merge(None, _legacy_row(spark, [T_LEGACY]))
    out = legacy_merge(target, _legacy_row(spark, [(1, 1, 2, 1, 20200611, 100000, -1, -1, True),
                                                   (1, 1, 1, 2, 20200611, 100000, -1, -1, True)]))
    assert sorted(r.rn for r in out.collect()) == [1, 2, 3]
