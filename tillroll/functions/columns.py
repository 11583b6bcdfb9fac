"""Column expressions for purchase age, price rounding, revenue share and sub-category.

All of them are native Catalyst expressions, so they stay inside whole-stage code generation
and never move a row into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}


def utc_wall_clock(ts: Column, session_time_zone: str) -> Column:
    """Shift an instant so that calendar functions of the session zone see its UTC wall clock.

    Month arithmetic is defined on UTC calendar dates; Spark evaluates it in the session zone.
    Under a UTC session this is the identity.
    """
    if session_time_zone in _UTC_NAMES:
        return ts
    return F.to_utc_timestamp(ts, session_time_zone)


def age_in_months(anchor: Column, purchased: Column) -> Column:
    """Months from ``purchased`` to ``anchor``, rounded half away from zero to a whole number.

    ``months_between`` is a whole number when both dates share the day of month or are both
    month ends; otherwise it counts 31-day months including the time of day, to 8 decimals.
    The result is a double, null when either side is null, and negative for later dates.
    """
    return F.round(F.months_between(anchor, purchased))


def whole_units(price: Column) -> Column:
    """Round a price to a whole unit, exact halves to the even neighbour (0.5 -> 0, 2.5 -> 2)."""
    return F.bround(price, 0)


def percent_of(part: Column, total: Column) -> Column:
    """``floor(part * 100 / total)`` in double arithmetic; null for a zero or null total.

    Multiplying first matters: 29 of 100 gives 29, where dividing first would give 28.
    """
    return F.floor(F.try_divide(part * F.lit(100), total))


def subcategory(category: Column) -> Column:
    """Second level of a pipe-separated category path, or the only level if there is one.

    Trailing pipes are dropped first, so ``'A|'`` gives ``'A'``, ``'|B'`` gives ``'B'``,
    ``'A||C'`` gives ``''`` and ``'|'`` gives ``''``. Blanks and case are kept.
    """
    path = F.rtrim(category, F.lit("|"))
    return F.substring_index(F.substring_index(path, "|", 2), "|", -1)
