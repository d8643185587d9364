"""Date and time expressions.

Day, hour and month boundaries are computed from epoch microseconds so they are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def strict_date(text: Column | str) -> Column:
    """Date named by text of exactly ``yyyy-MM-dd`` (ASCII digits, nothing else).

    Anything else (spaces, a time part, single-digit fields, impossible dates
    such as 2025-02-30 or 29 February of a common year) gives NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    shaped = (F.char_length(t) == 10) & t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(shaped, F.try_to_date(t, "yyyy-MM-dd"))


def completed_years(birth: Column, at: Column) -> Column:
    """Whole years completed from ``birth`` to ``at``.

    A birthday counts on its calendar day; a 29 February birth completes its
    year on 1 March in common years.  A birth after ``at`` gives the negated
    whole years from ``at`` to the birth.
    """
    return F.timestamp_diff("YEAR", birth, at).cast("int")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / _US_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC clock hour."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(t) / _US_PER_HOUR) * _US_PER_HOUR)


def utc_month_text(ts: Column | str) -> Column:
    """UTC month of a timestamp as 'yyyy-MM'."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds, rounded down."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / 1_000_000)


def month_start(d: Column | str) -> Column:
    """First day of a date's month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")
