"""Intervals of ordinary items, which one task orders, and of items whose deliveries fill many."""

import datetime as dt
import random

import pytest
from dimloom.plans import checks, reports
from dimloom.sources.landing import LANDING_SCHEMAS


def at(hours: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def deliveries(spark):
    draw = random.Random(5)
    rows = []
    for number in range(3000):
        start = draw.randint(0, 4000)
        end = draw.choice([None, at(start + draw.randint(0, 60))])
        rows.append((number, draw.choice([1, draw.randint(2, 200)]), draw.randint(1, 5), draw.randint(1, 3), at(start), end, None, at(start + draw.randint(1, 900))))
    return spark.createDataFrame(rows + rows[::7], LANDING_SCHEMAS["state_history"])


def test_redeliveries_move_once_and_are_counted(spark, deliveries, tmp_path):
    deliveries.write.parquet(f"{tmp_path}/state_history.parquet")
    counted = checks.history_redeliveries(spark, str(tmp_path))
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    again = counted.where("exact_repeats = 1 and deliveries = 2 and distinct_rows = 1 and distinct_contents = 1 and landings = 1")
    assert (counted.count(), again.count()) == (3000, len(range(0, 3000, 7)))


def test_targets_join_intervals_and_not_their_days(spark, sf001):
    plan = reports.sla_overdue_daily(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
