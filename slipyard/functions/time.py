"""Calendar helpers that do not depend on the session time zone.

Stored instants are UTC; a day or month "of entry" is always the UTC one, so
these derive it from the epoch value instead of the session-local calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipyard.functions.text import col_of

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def month_of(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(d), "month")


def utc_midnight_micros(d: str | Column) -> Column:
    """Epoch microseconds of 00:00 UTC on a date."""
    return F.unix_date(col_of(d)).cast("bigint") * F.lit(_MICROS_PER_DAY)


def hours_since_utc_midnight(ts: str | Column, d: str | Column) -> Column:
    """Hours from 00:00 UTC of date ``d`` to instant ``ts``; negative when before."""
    return (F.unix_micros(col_of(ts)) - utc_midnight_micros(d)) / F.lit(3_600_000_000.0)
