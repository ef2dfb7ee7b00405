"""Date and time keys of timestamps.

A timestamp is rounded to the nearest second (half a second rounds up) before
it is split, so its date key and time key always describe the same second.
NULL timestamps and dates outside the calendar map to the unknown key -1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimloom.functions.calendar import UNKNOWN_KEY, date_key, in_calendar


def ts_lit(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def round_to_second(ts: Column) -> Column:
    """Add half a second; date and hour/minute/second fields of the result are
    those of the rounded timestamp (``second`` drops the fraction)."""
    return ts + F.expr("INTERVAL '0.5' SECOND")


def second_of_day(ts: Column) -> Column:
    r = round_to_second(ts)
    return F.hour(r) * 3600 + F.minute(r) * 60 + F.second(r)


def rounded_date(ts: Column) -> Column:
    return F.to_date(round_to_second(ts))


def date_time_keys(ts: Column, prefix: str, check_calendar: bool = True) -> dict[str, Column]:
    """``{prefix}_date_key`` and ``{prefix}_time_key`` of a timestamp."""
    r = round_to_second(ts)
    ok = ts.isNotNull()
    if check_calendar:
        ok = ok & in_calendar(F.to_date(r))
    dkey = F.when(ok, date_key(r)).otherwise(F.lit(UNKNOWN_KEY)).cast("int")
    tkey = F.when(ok, F.hour(r) * 10000 + F.minute(r) * 100 + F.second(r)).otherwise(F.lit(UNKNOWN_KEY)).cast("int")
    return {f"{prefix}_date_key": dkey, f"{prefix}_time_key": tkey}
