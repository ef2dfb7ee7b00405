"""The stored close-of-play table follows its loads, and writes only months that changed."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from dimloom.plans import daily_states as D, reports
from dimloom.plans.item_reports import MONTH_ENDS
from dimloom.plans.sql import load
from tests.oracle import duck


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_loads_match_sql_and_end_at_the_whole_history(spark, data_dir, data):
    root = os.path.join(data_dir, data)
    if not os.path.isdir(root):
        pytest.skip(f"{data} is not present")
    stored, month_ends = tempfile.mkdtemp(prefix="run-"), MONTH_ENDS[:2]
    found = Counter(tuple(r) for r in D.refresh_daily_states(spark, root, stored, month_ends).collect())
    # The statement has a load for each of 24 months; here the third takes all the rest.
    expected = duck(root).sql(load("refresh_daily_states")).filter(f"load_no <= {len(month_ends)}").fetchall()
    assert Counter(r for r in found.elements() if r[0] <= len(month_ends)) == Counter(expected)
    table = D.stored_daily_states(spark, stored)
    whole = reports.close_of_play_daily(spark, root, month_ends[-1]).select(*table.columns)
    assert table.exceptAll(whole).isEmpty() and whole.exceptAll(table).isEmpty()

    files = {os.path.join(at, name) for at, _, names in os.walk(stored) for name in names}
    assert Counter(tuple(r) for r in D.refresh_daily_states(spark, root, stored, month_ends).collect()) == found
    assert files == {os.path.join(at, name) for at, _, names in os.walk(stored) for name in names}, "a repeated run writes nothing"


_HISTORY = ("state_history_id long, work_item_id long, status_id short, location_id short, start_date timestamp_ntz, end_date timestamp_ntz, "
            "elapsed_days int, landed_at timestamp_ntz")
_ITEMS = "work_item_id long, assigned_to long, landed_at timestamp_ntz"


def _landed(spark, history, items):
    lookups = {"statuses": spark.range(1, 4).selectExpr("smallint(id) as status_id"), "offices": spark.range(1, 4).selectExpr("smallint(id) as location_id")}
    return {"state_history": spark.createDataFrame(history, _HISTORY), "work_items": spark.createDataFrame(items, _ITEMS), **lookups}


def test_a_load_stores_only_what_it_changes(spark):
    stored, start = tempfile.mkdtemp(prefix="run-"), dt.datetime(2024, 1, 5)
    closed = [(i, i, 1, 1, start, start + dt.timedelta(days=2), 2, start) for i in range(1000)]
    D.refresh(spark, stored, _landed(spark, closed, [(i, 7, start) for i in range(1000)]), dt.date(2024, 1, 31), 1)
    first = set(os.listdir(f"{stored}/versions"))
    later = dt.datetime(2024, 2, 5)
    D.refresh(spark, stored, _landed(spark, [(1000, 1000, 1, 1, later, later, 0, later)], [(1000, 7, later)]), dt.date(2024, 2, 29), 2)
    (second,) = set(os.listdir(f"{stored}/versions")) - first
    files = [os.path.join(at, name) for at, _, names in os.walk(f"{stored}/versions/{second}") for name in names if name.endswith(".parquet")]
    assert sum(spark.read.parquet(file).count() for file in files) < 10
