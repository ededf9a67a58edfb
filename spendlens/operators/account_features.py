"""Spending features per account and day that use only what happened before that day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.keys import keys
from spendlens.operators.rollups import with_time_and_amount

SPENDING_DAYS = (7, 30, 90)
COUNTED_DAYS = MERCHANT_DAYS = 30
LARGEST_DAYS = 90


def _merchant_turns(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per day, how many merchants enter the 30-day window less how many leave it.

    A visit counts from the next day on, until 30 days have passed or the same
    merchant's next visit takes over, so a merchant never counts twice and the
    number of distinct merchants is a running sum.
    """
    visits = rows.where("merchant is not null").select(*by, "merchant", "date").distinct()
    expires = F.date_add("date", MERCHANT_DAYS)
    following = F.lead("date").over(Window.partitionBy(*by, "merchant").orderBy("date"))
    turns = F.array(F.struct(F.date_add("date", 1).alias("date"), F.lit(1).alias("turn")),
                    F.struct(F.date_add("last", 1).alias("date"), F.lit(-1).alias("turn")))
    return (visits.withColumn("last", F.least(expires, F.coalesce(following, expires))).select(*by, F.inline(turns))
            .groupBy(*by, "date").agg(F.sum("turn").alias("turn")))


def account_features(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """One row per key and calendar date, from the day after its first active date to the day after its last.

    An n-day window covers the n dates before the row's date. A day's spending
    enters all windows the next day and leaves each of them n days later, so
    windows are running sums over the dates on which something changes; the
    dates in between are filled in last and never shuffled. Rows come in ranges
    of ``by``, a key's rows in the order of their dates.
    """
    by = keys(by)
    rows = with_time_and_amount(df).withColumn("date", F.to_date("timestamp"))
    days = rows.groupBy(*by, "date").agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("n"), F.max("amount").alias("largest"))
    days = days.unionByName(_merchant_turns(rows, by), allowMissingColumns=True)
    if by:
        days = days.repartitionByRange(*by)

    # A merchant turn already stands at the date from which it counts.
    after = F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(F.array(*[F.lit(n + 1) for n in (0, *SPENDING_DAYS)]))
    entering = F.col("after") == 1
    changes = (days.select("*", F.explode(after).alias("after")).groupBy(*by, F.date_add("date", F.col("after")).alias("date")).agg(
        *[F.sum(F.when(entering, F.col("spend")).when(F.col("after") == n + 1, -F.col("spend"))).alias(f"spend_{n}d") for n in SPENDING_DAYS],
        F.sum(F.when(entering, F.col("n")).when(F.col("after") == COUNTED_DAYS + 1, -F.col("n"))).alias("n"),
        F.max(F.when(entering, F.col("largest"))).alias("largest"), F.max(F.when(entering, F.col("date"))).alias("active"),
        F.sum("turn").alias("turn")).withColumn("day", F.unix_date("date")))

    order = Window.partitionBy(*by).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    last = F.date_add(F.max("active").over(Window.partitionBy(*by)), 1)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0))

    return changes.select(
        *by, F.col("date").alias("since"), F.least(F.date_sub(F.lead("date").over(order), 1), last).alias("until"),
        *[total(f"spend_{n}d").cast("decimal(25,2)").alias(f"spend_{n}d") for n in SPENDING_DAYS],
        total("n").cast("bigint").alias("tx_count_30d"), total("turn").cast("bigint").alias("merchants_30d"),
        F.max("largest").over(order.rangeBetween(1 - LARGEST_DAYS, 0)).alias("max_amount_90d"), F.max("active").over(so_far).alias("active"),
    ).where("since <= until").withColumn("date", F.explode(F.sequence("since", "until"))).select(
        *by, "date", *[f"spend_{n}d" for n in SPENDING_DAYS], "tx_count_30d", "merchants_30d", "max_amount_90d",
        F.date_diff("date", "active").alias("days_since_last"))
