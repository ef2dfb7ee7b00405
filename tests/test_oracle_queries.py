"""Each job against its independent DuckDB statement, on sf0.01 and on the odd-rows copy."""

import os

import pytest

from dimloom.plans import calendar, checks, dimensions, facts, flow_reports, hr_warehouse, item_reports, reports, samples, staff
from dimloom.plans.sql import available, load
from tests.oracle import assert_same_rows, duck

JOBS = {
    "build_state_intervals": facts.build_state_intervals,
    "history_rejects": facts.history_rejects,
    "history_date_time_keys": facts.history_date_time_keys,
    "fact_row_numbers": facts.fact_row_numbers,
    "state_sequence_numbers": facts.state_sequence_numbers,
    "state_on_day": reports.state_on_day,
    "status_counts_on_day": reports.status_counts_on_day,
    "assignee_workload_on_day": reports.assignee_workload_on_day,
    "expand_daily_states": reports.expand_daily_states,
    "close_of_play_daily": reports.close_of_play_daily,
    "sla_overdue_daily": reports.sla_overdue_daily,
    "overdue_by_office_on_day": reports.overdue_by_office_on_day,
    "office_backlog_daily": reports.office_backlog_daily,
    "time_in_status_per_item": reports.time_in_status_per_item,
    "first_response_time": reports.first_response_time,
    "longest_open_items": reports.longest_open_items,
    "office_moves_per_item": reports.office_moves_per_item,
    "status_transition_counts": reports.status_transition_counts,
    "reopened_items": reports.reopened_items,
    "completions_by_fiscal_quarter": reports.completions_by_fiscal_quarter,
    "pause_time_per_item": reports.pause_time_per_item,
    "items_without_history": reports.items_without_history,
    "cycle_time_percentiles": reports.cycle_time_percentiles,
    "sla_breach_rate_by_priority": reports.sla_breach_rate_by_priority,
    "page_work_items": reports.page_work_items,
    "distinct_items_per_office_month": reports.distinct_items_per_office_month,
    "date_calendar_attributes": calendar.date_calendar_attributes,
    "date_week_numbers": calendar.date_week_numbers,
    "date_period_bounds": calendar.date_period_bounds,
    "date_fiscal_calendar": calendar.date_fiscal_calendar,
    "date_relative_offsets": calendar.date_relative_offsets,
    "date_holidays": calendar.date_holidays,
    "build_time_dimension": calendar.build_time_dimension,
    "check_foreign_keys": checks.check_foreign_keys,
    "check_column_rules": checks.check_column_rules,
    "check_unique_keys": checks.check_unique_keys,
    "check_systems_ready": checks.check_systems_ready,
    "check_interval_overlaps": checks.check_interval_overlaps,
    "landing_profile": checks.landing_profile,
    "history_redeliveries": checks.history_redeliveries,
    "new_rows_per_landing": checks.new_rows_per_landing,
    "late_history_rows": checks.late_history_rows,
    "staff_changes_between_landings": dimensions.staff_changes_between_landings,
    "build_location_dimension": dimensions.build_location_dimension,
    "build_status_dimension": dimensions.build_status_dimension,
    "build_employee_dimension": dimensions.build_employee_dimension,
    "build_manager_dimension": dimensions.build_manager_dimension,
    "build_work_item_dimension": dimensions.build_work_item_dimension,
    "dimension_merge_actions": dimensions.dimension_merge_actions,
    "check_open_versions": dimensions.check_open_versions,
    "current_staff_roster": dimensions.current_staff_roster,
    "role_lookup_from_names": samples.role_lookup_from_names,
    "staff_sample_top_percent": samples.staff_sample_top_percent,
    "initial_history_from_items": samples.initial_history_from_items,
    "sample_work_item_rules": samples.sample_work_item_rules,
    "assign_work_item_keys": samples.assign_work_item_keys,
    "rejects_per_landing": reports.rejects_per_landing,
    "time_in_status_by_office_month": reports.time_in_status_by_office_month,
    "peak_active_items": item_reports.peak_active_items,
    "completion_curve": item_reports.completion_curve,
    "reconcile_completions": item_reports.reconcile_completions,
    "sla_in_working_days": item_reports.sla_in_working_days,
    "target_moves_by_priority": item_reports.target_moves_by_priority,
    "restated_month_ends": item_reports.restated_month_ends,
    "status_routes": flow_reports.status_routes,
    "forecast_open_items": flow_reports.forecast_open_items,
    "completions_by_role_held": flow_reports.completions_by_role_held,
    "backlog_movements": flow_reports.backlog_movements,
    "build_staff_posting_fact": staff.build_staff_posting_fact,
    "load_staff_from_hr": staff.load_staff_from_hr,
    "load_hr_warehouse": hr_warehouse.load_hr_warehouse,
}

# Approximate jobs are checked against exact values with a tolerance elsewhere.
APPROXIMATE = {"cycle_time_percentiles", "distinct_items_per_office_month"}


ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not present")
    return path


@pytest.mark.parametrize("name", [n for n in available() if n in JOBS and n not in APPROXIMATE])
def test_matches_sql(spark, root, name):
    con = duck(root)
    df = JOBS[name](spark, root)
    sql = load(name)
    assert_same_rows(df, con, sql)
