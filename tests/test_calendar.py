"""Calendar and time-of-day rules on known days and seconds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimloom.functions.keys import date_time_keys
from dimloom.plans.calendar import (DATE_DIMENSION_COLUMNS, date_attributes, date_spine, time_attributes,
                                    time_dimension)

AS_OF = dt.date(2020, 6, 15)

# date: (week_of_year, week_of_month, current_week, fiscal_month, fiscal_quarter, fiscal_year)
KNOWN_DAYS = {
    dt.date(1970, 1, 1): (1, 1, -2633, 8, 3, 1970),
    dt.date(2000, 12, 31): (54, 6, -1015, 7, 3, 2001),
    dt.date(2020, 5, 31): (23, 6, -2, 12, 4, 2020),
    dt.date(2020, 6, 1): (23, 1, -2, 1, 1, 2021),
    dt.date(2021, 1, 1): (1, 1, 28, 8, 3, 2021),
    dt.date(2050, 12, 30): (53, 5, 1593, 7, 3, 2051),
}


@pytest.fixture(scope="module")
def dim(spark):
    return date_attributes(date_spine(spark), F.lit(AS_OF))


def test_date_dimension_size_and_columns(dim):
    assert dim.count() == 29584
    assert len(DATE_DIMENSION_COLUMNS) == 41 and dim.columns == DATE_DIMENSION_COLUMNS
    assert dim.where(F.col("week_of_year") > 54).count() == 0


def test_known_days(dim):
    rows = {r.date: (r.week_of_year, r.week_of_month, r.current_week, r.fiscal_month, r.fiscal_quarter, r.fiscal_year)
            for r in dim.where(F.col("date").isin(list(KNOWN_DAYS))).collect()}
    assert rows == KNOWN_DAYS


def test_names_and_bounds(dim):
    r = dim.where(F.col("date") == dt.date(2024, 2, 29)).first()
    assert (r.date_key, r.day_suffix, r.week_day_name, r.week_day_name_short, r.week_day_first) == \
        (20240229, "th", "Thursday", "THU", "T")
    assert (r.month_year, r.mmyyyy, r.quarter_name, r.dow_in_month, r.is_weekend) == ("FEB2024", "022024", "First", 5,
                                                                                       False)
    assert (r.first_of_quarter, r.last_of_quarter, r.last_of_month) == \
        (dt.date(2024, 1, 1), dt.date(2024, 3, 31), dt.date(2024, 2, 29))
    assert (r.first_of_week, r.last_of_week) == (dt.date(2024, 2, 25), dt.date(2024, 3, 2))
    x = dim.where(F.col("date") == dt.date(2023, 12, 25)).first()
    assert (x.is_holiday, x.holiday_name, x.special_days) == (True, "Christmas", None)
    v = dim.where(F.col("date") == dt.date(2023, 2, 14)).first()
    assert (v.is_holiday, v.holiday_name, v.special_days) == (False, None, "Valentines Day")


def test_legacy_calendar_faults(spark):
    legacy = date_attributes(date_spine(spark), F.lit(AS_OF), legacy=True)
    r = legacy.where(F.col("date") == dt.date(1970, 1, 31)).first()
    assert (r.month_year, r.dow_in_month, r.quarter_name) == ("JAN1", 31, "First")
    q = legacy.where(F.col("date") == dt.date(1999, 8, 1)).first()
    assert (q.quarter_name, q.first_of_quarter) == ("third", dt.date(2020, 4, 1))


@pytest.mark.parametrize("legacy,expected", [
    (False, {0: (12, "AM", 0), 123000: (12, "PM", 45000), 235959: (11, "PM", 86399)}),
    (True, {0: (12, "AM", -3600), 123000: (12, "AM", 41400), 235959: (11, "PM", 82799)}),
])
def test_time_attributes(spark, legacy, expected):
    dim = time_dimension(spark, legacy=legacy)
    assert dim.count() == 86401
    rows = {r.time_key: (r.hour12, r.am_pm, r.elapsed_seconds) for r in dim.where(F.col("time_key").isin(list(expected))).collect()}
    assert rows == expected
    unknown = dim.where("time_key = -1").first()
    assert unknown.time == (None if legacy else "23:59:59")


def test_keys_round_before_splitting(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 23, 59, 59, 600000),), (None,),
                                (dt.datetime(2051, 1, 1, 0, 0, 0),)], "ts timestamp_ntz")
    keys = [tuple(r) for r in df.select(*[c.alias(k) for k, c in date_time_keys(F.col("ts"), "t").items()]).collect()]
    assert keys == [(20240101, 0), (-1, -1), (-1, -1)]
