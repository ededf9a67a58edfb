"""Calendar parts of a transaction time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_monday0(c) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(c))


def weekday_sunday0(c) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(_col(c)) - 1


def is_weekend(c) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(c)) >= 5


def month_start(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", F.to_date(_col(c)).cast("timestamp_ntz")).cast("date")


def epoch_micros(name: str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp column, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")


def whole_seconds_between(start: str, end: str) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamp columns, by name)."""
    return F.expr(f"timestampdiff(SECOND, `{start}`, `{end}`)")
