"""Grouping-key helpers: NULL-safe joins on group keys and default key lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT = ("account_id",)


def keys(by: Sequence[str] | None) -> list[str]:
    return list(ACCOUNT if by is None else by)


def join_on(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``on`` with NULL equal to NULL (a NULL account is one group), keeping one copy of the keys.

    With no keys the right side must be a single row (a grand total); it is
    broadcast and attached to every left row through a constant key.
    """
    on = list(on)
    if not on:
        one = "__one"
        return (left.withColumn(one, F.lit(1))
                .join(F.broadcast(right.withColumn(one, F.lit(1))), one, how).drop(one))
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in on],
                     *[F.col(c) for c in right.columns if c not in on])
    cond = None
    for k in on:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer"):
        for k in on:
            joined = joined.withColumn(k, F.col(f"__r_{k}"))
    elif how in ("full", "full_outer", "outer"):
        for k in on:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in on])
