"""Row predicates used by staging and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FAR_FUTURE = "2050-12-31"


def row_changed(src: Sequence[Column], tgt: Sequence[Column]) -> Column:
    """True when any pair differs; NULL equals NULL and differs from a value."""
    return ~F.struct(*src).eqNullSafe(F.struct(*tgt))


def has_letter(c: Column) -> Column:
    """True when the string holds at least one letter of any script."""
    return F.coalesce(c.rlike(r"\p{L}"), F.lit(False))


def active_flag(end: Column, as_of: Column) -> Column:
    """Still active: no end date, or an end after ``as_of``."""
    return end.isNull() | (end.cast("timestamp_ntz") > as_of)


def legacy_active_flag(end: Column, as_of: Column) -> Column:
    """The original rule: the end, defaulting to a far-future day, is after ``as_of``."""
    return F.coalesce(end.cast("timestamp_ntz"), F.lit(FAR_FUTURE).cast("timestamp_ntz")) > as_of


def full_name(forename: Column, surname: Column) -> Column:
    """Trimmed forename and surname joined by one space; NULL parts are left out."""
    return F.concat_ws(" ", F.trim(forename), F.trim(surname))


def first_digit(c: Column) -> Column:
    """First decimal digit of an integer."""
    return F.substring(F.abs(c).cast("string"), 1, 1).cast("int")
