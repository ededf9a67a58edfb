"""How far the distribution of newly landed transactions lies from that of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.calendar import weekday_monday0
from spendlens.operators.keys import join_on
from spendlens.operators.running import running_totals


def _sides(baseline: DataFrame, new: DataFrame) -> DataFrame:
    columns = ["amount", "timestamp", "category"]
    return baseline.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).union(
        new.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))


def input_drift(baseline: DataFrame, new: DataFrame) -> DataFrame:
    """Per feature, the distance between the two sides (0: equal, 1: nothing in common) and their rows.

    Amounts are compared by the largest gap between the two cumulative shares;
    hour, weekday and category (NULL being a value) by half the sum of the
    differences between the shares of each value. NULL when a side is empty.
    """
    rows = _sides(baseline, new)
    totals = rows.agg(F.coalesce(F.sum("old"), F.lit(0)).alias("baseline_rows"), F.coalesce(F.sum("new"), F.lit(0)).alias("new_rows"))
    gap = F.abs(F.try_divide("old", "baseline_rows") - F.try_divide("new", "new_rows"))

    amounts = rows.groupBy("amount").agg(F.sum("old").alias("old_at"), F.sum("new").alias("new_at"))
    shares = running_totals(amounts, ["amount"], {"old": F.col("old_at"), "new": F.col("new_at")})
    largest = join_on(shares, totals, []).agg(F.max(gap).alias("drift")).select(F.lit("amount").alias("feature"), "drift")

    values = F.array(*[F.struct(F.lit(name).alias("feature"), value.cast("string").alias("value")) for name, value in (
        ("hour", F.hour("timestamp")), ("weekday", weekday_monday0(F.col("timestamp"))), ("category", F.col("category")))])
    counts = (rows.select("old", "new", F.explode(values).alias("v")).groupBy("v.feature", "v.value")
              .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    halved = join_on(counts, totals, []).groupBy("feature").agg((F.sum(gap) / 2).alias("drift"))
    # Features stay listed when there is nothing to compare.
    features = totals.select("*", F.explode(F.array(*map(F.lit, ("amount", "hour", "weekday", "category")))).alias("feature"))
    return features.join(largest.union(halved), "feature", "left").select("feature", "drift", "baseline_rows", "new_rows")
