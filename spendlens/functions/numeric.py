"""Numeric helpers that keep exact decimal arithmetic where the result allows it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(amount="amount") -> Column:
    """Mean as a double from the exact decimal sum; deterministic under any partitioning."""
    a = _col(amount)
    return F.sum(a).cast("double") / F.count(a)


def round_half_away(c, digits: int = 2) -> Column:
    """Round a double to ``digits`` places with halves away from zero, judged on its
    shortest decimal form (so 1.005 rounds to 1.01)."""
    return F.round(_col(c).cast("decimal(38,10)"), digits).cast("double")
