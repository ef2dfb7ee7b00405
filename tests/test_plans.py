"""Plan shape: no Python UDFs, pushed-down scans and pruned columns."""

from dimloom.plans import facts, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in (reports.status_counts_on_day, reports.close_of_play_daily, reports.time_in_status_per_item,
                facts.history_date_time_keys):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(facts.history_date_time_keys(spark, sf001))
    assert "ReadSchema: struct<state_history_id:bigint,start_date:timestamp_ntz,end_date:timestamp_ntz,landed_at" in plan
