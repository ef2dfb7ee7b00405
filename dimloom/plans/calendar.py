"""Date and time-of-day dimensions.

``date_dimension`` and ``time_dimension`` generate complete dimensions from
``spark.range``; the other jobs compute the same columns for the days and
seconds at which state intervals start or end, so their size follows the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions import calendar as cal
from dimloom.functions.keys import rounded_date, second_of_day
from dimloom.plans.common import tables

RELATIVE_AS_OF = dt.date(2020, 6, 15)

DATE_DIMENSION_COLUMNS = [
    "date_key", "date", "day", "day_suffix", "weekday", "week_day_name", "week_day_name_short",
    "week_day_first", "dow_in_month", "day_of_year", "week_of_month", "week_of_year", "month",
    "month_name", "month_name_short", "month_first", "quarter", "quarter_name", "year", "mmyyyy",
    "month_year", "is_weekend", "is_holiday", "holiday_name", "special_days", "fiscal_year",
    "fiscal_quarter", "fiscal_month", "first_of_year", "last_of_year", "first_of_quarter",
    "last_of_quarter", "first_of_month", "last_of_month", "first_of_week", "last_of_week",
    "current_year", "current_quarter", "current_month", "current_week", "current_day",
]


def date_spine(spark: SparkSession, start: dt.date = cal.CALENDAR_START,
               end_exclusive: dt.date = cal.UNKNOWN_DATE) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end_exclusive``."""
    n = (end_exclusive - start).days
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def add_unknown_date(dim: DataFrame) -> DataFrame:
    unknown = dim.sparkSession.range(1).select(F.lit(cal.UNKNOWN_KEY).cast("int").alias("date_key"),
                                               F.lit(cal.UNKNOWN_DATE).alias("date"))
    return dim.unionByName(unknown, allowMissingColumns=True)


def date_attributes(days: DataFrame, as_of: Column, legacy: bool = False) -> DataFrame:
    """All 41 date dimension columns for a frame with a ``date`` column."""
    d = F.col("date")
    cols = {**cal.calendar_attributes(d, legacy), **cal.week_numbers(d), **cal.holidays(d),
            **cal.fiscal_calendar(d), **cal.period_bounds(d, as_of, legacy), **cal.relative_offsets(d, as_of)}
    return days.select(*[cols[c].alias(c) for c in DATE_DIMENSION_COLUMNS])


def history_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct calendar days on which a state row starts or ends (rounded to the second)."""
    (history,) = tables(spark, root, "state_history")
    days = history.select(F.explode(F.array(rounded_date(F.col("start_date")),
                                            rounded_date(F.col("end_date")))).alias("date"))
    return days.where(F.col("date").isNotNull() & cal.in_calendar(F.col("date"))).distinct()


def build_date_dimension(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """The full date dimension, 1970 through 2050; later dates have the unknown member's key.

    Relative columns count from the day of the latest state landing.
    """
    (history,) = tables(spark, root, "state_history")
    as_of = history.agg(F.max(F.to_date("landed_at"))).first()[0] or RELATIVE_AS_OF
    dim = date_attributes(date_spine(spark), F.lit(as_of), legacy)
    return add_unknown_date(dim)


def _days_with(spark: SparkSession, root: str, names: list[str], as_of: dt.date = RELATIVE_AS_OF,
               unknown: bool = False) -> DataFrame:
    dim = date_attributes(history_days(spark, root), F.lit(as_of))
    dim = dim.select("date_key", "date", *[c for c in names if c not in ("date_key", "date")])
    return add_unknown_date(dim) if unknown else dim


CALENDAR_ATTRIBUTE_COLUMNS = [
    "date_key", "date", "day", "day_suffix", "weekday", "week_day_name", "week_day_name_short",
    "week_day_first", "dow_in_month", "day_of_year", "month", "month_name", "month_name_short",
    "month_first", "quarter", "quarter_name", "year", "mmyyyy", "month_year", "is_weekend",
]


def date_calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar name and number columns for each day intervals start or end, plus the unknown member."""
    return _days_with(spark, root, CALENDAR_ATTRIBUTE_COLUMNS, unknown=True)


def date_week_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-based week of year and week of month for each day intervals start or end."""
    return _days_with(spark, root, ["week_of_year", "week_of_month"])


def date_period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last date of the year, quarter, month and week of each day."""
    return _days_with(spark, root, ["first_of_year", "last_of_year", "first_of_quarter", "last_of_quarter",
                                    "first_of_month", "last_of_month", "first_of_week", "last_of_week"])


def date_fiscal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal month, quarter and year (June start) of each day."""
    return _days_with(spark, root, ["fiscal_month", "fiscal_quarter", "fiscal_year"])


def date_relative_offsets(spark: SparkSession, root: str, as_of: dt.date = RELATIVE_AS_OF) -> DataFrame:
    """Signed period boundaries between ``as_of`` and each day."""
    return _days_with(spark, root, ["current_year", "current_quarter", "current_month", "current_week",
                                    "current_day"], as_of=as_of)


def date_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Holiday and special-day markers of each day."""
    return _days_with(spark, root, ["is_holiday", "holiday_name", "special_days"])


TIME_DIMENSION_COLUMNS = ["time_key", "time", "hour12", "hour24", "minute_of_hour", "second_of_minute",
                          "elapsed_minutes", "elapsed_seconds", "am_pm", "hhmmss"]


def time_attributes(seconds: DataFrame, legacy: bool = False) -> DataFrame:
    cols = cal.time_attributes(F.col("second_of_day"), legacy)
    return seconds.select(*[cols[c].alias(c) for c in TIME_DIMENSION_COLUMNS])


def add_unknown_time(dim: DataFrame, legacy: bool = False) -> DataFrame:
    unknown = dim.sparkSession.range(1).select(
        F.lit(cal.UNKNOWN_KEY).cast("int").alias("time_key"),
        (F.lit(None).cast("string") if legacy else F.lit("23:59:59")).alias("time"))
    return dim.unionByName(unknown, allowMissingColumns=True)


def time_dimension(spark: SparkSession, legacy: bool = False) -> DataFrame:
    """The complete time-of-day dimension: 86,400 seconds plus the unknown member."""
    return add_unknown_time(time_attributes(spark.range(86400).select(F.col("id").alias("second_of_day")),
                                            legacy), legacy)


def build_time_dimension(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Time-of-day rows for the seconds at which state rows start or end, plus the unknown member."""
    (history,) = tables(spark, root, "state_history")
    secs = history.select(F.explode(F.array(second_of_day(F.col("start_date")),
                                            second_of_day(F.col("end_date")))).alias("second_of_day"))
    secs = secs.where(F.col("second_of_day").isNotNull()).distinct()
    return add_unknown_time(time_attributes(secs, legacy), legacy)
