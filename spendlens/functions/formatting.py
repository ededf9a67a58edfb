"""Text formatting for exported summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_with_commas(c) -> Column:
    """``$`` then the value with thousands commas and two decimals, e.g. ``$1,234.50``."""
    value = F.col(c) if isinstance(c, str) else c
    return F.concat(F.when(value < 0, F.lit("-$")).otherwise(F.lit("$")),
                    F.format_number(F.abs(value), 2))


def money_plain(c) -> Column:
    """``$`` then the value rounded half-up to two decimals, without commas."""
    value = F.col(c) if isinstance(c, str) else c
    rounded = F.round(value.cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.when(rounded < 0, F.concat(F.lit("-$"), F.abs(rounded).cast("string"))) \
        .otherwise(F.concat(F.lit("$"), rounded.cast("string")))


def count_with_commas(c) -> Column:
    """Whole number with thousands commas."""
    value = F.col(c) if isinstance(c, str) else c
    return F.format_number(value, 0)
