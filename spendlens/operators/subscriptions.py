"""Subscriptions: repeated charges of the same merchant and amount, with their cadence and next date.

Built on the recurring-charge flag (same account, normalised merchant and
amount within 30 days). For each such series the gaps between consecutive
charges come from a lag over (series, month) buckets with the previous
charge carried in, so a very long series never sits in one task; the
typical gap is an exact median over distinct gap values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.features import recurring_charges
from spendlens.operators.keys import join_on, keys
from spendlens.operators.quantiles import exact_median
from spendlens.operators.windows import with_trailing_rows


def subscriptions(df: DataFrame, by: Sequence[str] | None = None, min_charges: int = 3) -> DataFrame:
    """Per key, normalised merchant and amount with at least ``min_charges`` recurring charges:
    count, first and last charge, median gap in days, cadence and the next expected date."""
    by = keys(by)
    df = df.where("merchant is not null and amount > 0")  # refunds and unnamed charges are no subscriptions
    flagged = recurring_charges(df, 30, by).where("is_recurring")
    times = df.select("tx_id", "timestamp")
    series_key = [*by, "normalized_merchant", "amount"]
    charges = flagged.join(times, "tx_id").select(*series_key, "tx_id", "timestamp")
    gaps = with_trailing_rows(charges, series_key, ["timestamp", "tx_id"], 1,
                              {"__prev": lambda w: F.lag("timestamp", 1).over(w)}, carried=["timestamp"],
                              bucket=F.trunc(F.to_date("timestamp"), "month"))
    gaps = gaps.withColumn("gap_days", F.datediff(F.to_date("timestamp"), F.to_date("__prev")))
    summary = charges.groupBy(*series_key).agg(F.count(F.lit(1)).alias("charges"),
                                               F.min("timestamp").alias("first_charge"),
                                               F.max("timestamp").alias("last_charge"))
    med = exact_median(gaps.where(F.col("gap_days").isNotNull()), series_key, "gap_days", "median_gap_days")
    out = join_on(summary.where(F.col("charges") >= min_charges), med, series_key, "left")
    cadence = (F.when(F.col("median_gap_days").between(6, 8), "weekly")
               .when(F.col("median_gap_days").between(25, 35), "monthly")
               .when(F.col("median_gap_days").between(85, 95), "quarterly")
               .otherwise("irregular"))
    return out.select(*series_key, "charges", "first_charge", "last_charge", "median_gap_days", cadence.alias("cadence"),
                      F.date_add(F.to_date("last_charge"), F.round("median_gap_days").cast("int"))
                      .alias("next_expected_date"))
