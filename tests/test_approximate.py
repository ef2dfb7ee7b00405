"""Approximate aggregates against exact DuckDB values."""

import pytest

from dimloom.plans import reports
from tests.oracle import duck


def test_distinct_items_within_two_percent(spark, sf01):
    got = {(r.location_id, r.month): (r.items, r.rows) for r in reports.distinct_items_per_office_month(spark, sf01).collect()}
    exact = duck(sf01).sql("""
        SELECT location_id, CAST(date_trunc('month', start_date) AS DATE) AS month,
               count(DISTINCT work_item_id) AS items, count(*) AS rows
        FROM state_history
        WHERE start_date IS NOT NULL AND location_id IN (SELECT location_id FROM offices)
        GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for loc, month, items, rows in exact:
        approx, n = got[(loc, month)]
        assert n == rows
        assert abs(approx - items) <= 0.02 * items


def test_cycle_time_percentiles_within_rank_tolerance(spark, sf01):
    got = {r.priority_id: r for r in reports.cycle_time_percentiles(spark, sf01).collect()}
    con = duck(sf01)
    hours = con.sql("""
        WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_item_id
                     ORDER BY landed_at DESC, completed_date DESC NULLS LAST) rn FROM work_items) WHERE rn = 1)
        SELECT priority_id, date_diff('second', start_date, completed_date) / 3600.0 AS h
        FROM l WHERE completed_date IS NOT NULL AND completed_date >= start_date""").fetchall()
    by = {}
    for p, h in hours:
        by.setdefault(p, []).append(h)
    assert set(by) == set(got)
    for p, values in by.items():
        values.sort()
        n = len(values)
        r = got[p]
        assert r.items == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_status_dwell_percentiles_within_rank_tolerance(spark, sf01):
    from dimloom.plans.sql import load
    got = {(r.location_id, r.status_id): r for r in reports.status_dwell_percentiles(spark, sf01).collect()}
    sql = load("time_in_status_per_item").split("SELECT work_item_id, status_id, count(*)")[0]
    rows = duck(sf01).sql(sql + """
        SELECT location_id, status_id,
               date_diff('second', start_ts, COALESCE(end_ts, TIMESTAMP '2025-01-01 00:00:00')) / 3600.0 AS h
        FROM fact""").fetchall()
    by = {}
    for loc, st, h in rows:
        by.setdefault((loc, st), []).append(h)
    assert set(by) == set(got)
    for key, values in by.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.visits == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
