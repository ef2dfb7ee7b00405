"""Calendar and time-of-day attributes as Spark column expressions.

Weeks start on Sunday and the first day of a year or month is always in week
one; fiscal years start in June and are named for the year they end.  Every
function takes a date column and returns columns, so a whole dimension is one
projection that stays inside whole-stage code generation.

``legacy=True`` reproduces the original calendar's known faults (a four
character month-year, a day-of-month ``DOWInMonth``, lower-case quarter
names, quarter bounds from the as-of day, elapsed times one hour short and
12:00-12:59 shown as AM).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last regular day of the calendar; the day after the end is the
# date of the unknown member.
CALENDAR_START = dt.date(1970, 1, 1)
CALENDAR_END = dt.date(2050, 12, 30)
UNKNOWN_DATE = dt.date(2050, 12, 31)
UNKNOWN_KEY = -1

# Quarter names, first to fourth quarter.
QUARTER_NAMES = ("First", "Second", "Third", "Fourth")
LEGACY_QUARTER_NAMES = ("First", "second", "third", "fourth")

# Holiday rules: (month, day, name, is_holiday).  A rule that is not a holiday
# only sets the special-day name.
HOLIDAY_RULES = (
    (12, 25, "Christmas", True),
    (2, 14, "Valentines Day", False),
)


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_suffix(d: Column) -> Column:
    day = F.dayofmonth(d)
    return (F.when(day.isin(1, 21, 31), F.lit("st"))
            .when(day.isin(2, 22), F.lit("nd"))
            .when(day.isin(3, 23), F.lit("rd"))
            .otherwise(F.lit("th")))


def quarter_name(d: Column, legacy: bool = False) -> Column:
    names = LEGACY_QUARTER_NAMES if legacy else QUARTER_NAMES
    q = F.quarter(d)
    expr = F.when(q == 1, F.lit(names[0]))
    for i, name in enumerate(names[1:], start=2):
        expr = expr.when(q == i, F.lit(name))
    return expr


def calendar_attributes(d: Column, legacy: bool = False) -> dict[str, Column]:
    """Name and number columns of a day."""
    day = F.dayofmonth(d)
    weekday_name = F.date_format(d, "EEEE")
    month_name = F.date_format(d, "MMMM")
    month_short = F.upper(F.substring(month_name, 1, 3))
    month_year = F.concat(month_short, F.year(d).cast("string"))
    return {
        "date_key": date_key(d),
        "date": d,
        "day": day.cast("short"),
        "day_suffix": day_suffix(d),
        "weekday": F.dayofweek(d).cast("short"),
        "week_day_name": weekday_name,
        "week_day_name_short": F.upper(F.substring(weekday_name, 1, 3)),
        "week_day_first": F.substring(weekday_name, 1, 1),
        "dow_in_month": (day if legacy else F.floor((day - 1) / 7) + 1).cast("short"),
        "day_of_year": F.dayofyear(d).cast("short"),
        "month": F.month(d).cast("short"),
        "month_name": month_name,
        "month_name_short": month_short,
        "month_first": F.substring(month_name, 1, 1),
        "quarter": F.quarter(d).cast("short"),
        "quarter_name": quarter_name(d, legacy),
        "year": F.year(d).cast("int"),
        "mmyyyy": F.concat(F.lpad(F.month(d).cast("string"), 2, "0"), F.year(d).cast("string")),
        "month_year": F.substring(month_year, 1, 4) if legacy else month_year,
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


def week_numbers(d: Column) -> dict[str, Column]:
    """Sunday-based week of year and week of month; day one is in week one."""
    woy = F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1
    wom = F.floor((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2) / 7) + 1
    return {"week_of_year": woy.cast("short"), "week_of_month": wom.cast("short")}


def week_start(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def period_bounds(d: Column, as_of: Column | None = None, legacy: bool = False) -> dict[str, Column]:
    """First and last date of the year, quarter, month and week holding ``d``."""
    qd = as_of if (legacy and as_of is not None) else d
    first_q = F.trunc(qd, "quarter")
    first_w = week_start(d)
    return {
        "first_of_year": F.trunc(d, "year"),
        "last_of_year": F.make_date(F.year(d), F.lit(12), F.lit(31)),
        "first_of_quarter": first_q,
        "last_of_quarter": F.date_sub(F.add_months(first_q, 3), 1),
        "first_of_month": F.trunc(d, "month"),
        "last_of_month": F.last_day(d),
        "first_of_week": first_w,
        "last_of_week": F.date_add(first_w, 6),
    }


def fiscal_calendar(d: Column, start_month: int = 6) -> dict[str, Column]:
    """Fiscal month, quarter and year; the year is named for the year it ends."""
    fm = F.pmod(F.month(d) - start_month, F.lit(12)) + 1
    fy = F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0) if start_month > 1 else F.year(d)
    return {
        "fiscal_month": fm.cast("int"),
        "fiscal_quarter": (F.floor((fm - 1) / 3) + 1).cast("int"),
        "fiscal_year": fy.cast("int"),
    }


def relative_offsets(d: Column, as_of: Column) -> dict[str, Column]:
    """Signed count of period boundaries crossed from ``as_of`` to ``d``."""
    def yq(x: Column) -> Column:
        return F.year(x) * 4 + F.quarter(x)

    def ym(x: Column) -> Column:
        return F.year(x) * 12 + F.month(x)

    return {
        "current_year": (F.year(d) - F.year(as_of)).cast("int"),
        "current_quarter": (yq(d) - yq(as_of)).cast("int"),
        "current_month": (ym(d) - ym(as_of)).cast("int"),
        "current_week": (F.datediff(week_start(d), week_start(as_of)) / 7).cast("int"),
        "current_day": F.datediff(d, as_of).cast("int"),
    }


def holidays(d: Column, rules=HOLIDAY_RULES) -> dict[str, Column]:
    """Holiday flag and names from (month, day) rules."""
    is_holiday = F.lit(False)
    holiday_name = F.lit(None).cast("string")
    special = F.lit(None).cast("string")
    for month, day, name, holiday in rules:
        hit = (F.month(d) == month) & (F.dayofmonth(d) == day)
        if holiday:
            is_holiday = is_holiday | hit
            holiday_name = F.when(hit, F.lit(name)).otherwise(holiday_name)
        else:
            special = F.when(hit, F.lit(name)).otherwise(special)
    return {"is_holiday": is_holiday, "holiday_name": holiday_name, "special_days": special}


def in_calendar(d: Column) -> Column:
    return d.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def time_attributes(seconds_of_day: Column, legacy: bool = False) -> dict[str, Column]:
    """Time-of-day columns from the second of the day (0 to 86399)."""
    s = seconds_of_day
    h = F.floor(s / 3600)
    m = F.floor(s / 60) % 60
    sec = s % 60
    hhmmss = F.format_string("%02d:%02d:%02d", h.cast("int"), m.cast("int"), sec.cast("int"))
    elapsed_minutes = h * 60 + m - (60 if legacy else 0)
    elapsed_seconds = (h * 60 + m) * 60 + sec - (3600 if legacy else 0)
    pm = (h > 12) if legacy else (h >= 12)
    return {
        "time_key": (h * 10000 + m * 100 + sec).cast("int"),
        "time": hhmmss,
        "hour12": F.when(h.isin(0, 12), 12).when(h > 12, h - 12).otherwise(h).cast("short"),
        "hour24": h.cast("short"),
        "minute_of_hour": m.cast("short"),
        "second_of_minute": sec.cast("short"),
        "elapsed_minutes": elapsed_minutes.cast("short"),
        "elapsed_seconds": elapsed_seconds.cast("int"),
        "am_pm": F.when(pm, F.lit("PM")).otherwise(F.lit("AM")),
        "hhmmss": hhmmss,
    }
