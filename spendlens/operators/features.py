"""Per-transaction features: calendar parts, lags, trailing statistics, z-scores, recurring flags.

Row-ordered features go through ``with_trailing_rows`` (per key and day, with
carried rows) and per-key statistics are aggregated and joined back, so no
window holds a whole account in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.calendar import weekday_monday0, weekday_sunday0
from spendlens.functions.parsing import normalize_merchant
from spendlens.functions.numeric import exact_mean
from spendlens.operators.keys import join_on, keys
from spendlens.operators.rollups import daily_totals, merchant_frequency, with_time_and_amount
from spendlens.operators.windows import count_within, with_trailing_rows

ORDER = ("timestamp", "tx_id")


def log_amount(amount="amount"):
    """ln(amount + 1), NULL when amount <= -1."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a > -1, F.log1p(a.cast("double")))


def ml_features_view(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Calendar parts, log amount, ratio and difference to the previous row, position within the day."""
    by = keys(by)
    rows = with_time_and_amount(df).select(*by, "tx_id", "timestamp", "amount")
    lagged = with_trailing_rows(
        rows, by, ORDER, 1,
        {"__prev": lambda w: F.lag("amount", 1).over(w)},
        carried=["amount"])
    day_rank = F.row_number().over(Window.partitionBy(*by, F.to_date("timestamp")).orderBy(*ORDER))
    ts = F.col("timestamp")
    return lagged.select(
        "tx_id", *by, "timestamp", "amount",
        F.hour(ts).alias("hour_of_day"), weekday_sunday0(ts).alias("day_of_week"),
        F.month(ts).alias("month"), F.dayofmonth(ts).alias("day_of_month"),
        log_amount().alias("log_amount"),
        F.try_divide(F.col("amount").cast("double"), F.col("__prev").cast("double")).alias("amount_ratio"),
        (F.col("amount") - F.col("__prev")).cast("decimal(16,2)").alias("amount_diff"),
        day_rank.alias("daily_transaction_rank"))


def _trailing_stats(rows: DataFrame, by: list[str], n: int = 6) -> DataFrame:
    a = F.col("amount")
    return with_trailing_rows(
        rows, by, ORDER, n,
        {"amount_7d_mean": lambda w: (F.sum(a).over(w.rowsBetween(-n, 0)).cast("double")
                                      / F.count(a).over(w.rowsBetween(-n, 0))),
         "amount_7d_std": lambda w: F.coalesce(F.stddev_samp(a.cast("double")).over(w.rowsBetween(-n, 0)),
                                               F.lit(0.0)),
         "amount_7d_max": lambda w: F.max(a).over(w.rowsBetween(-n, 0)),
         "amount_7d_min": lambda w: F.min(a).over(w.rowsBetween(-n, 0))},
        carried=["amount"])


def transaction_rolling_stats(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Mean, deviation (0 for one row), max and min over this and up to 6 earlier transactions of the key."""
    by = keys(by)
    rows = with_time_and_amount(df).select(*by, "tx_id", "timestamp", "amount")
    return _trailing_stats(rows, by).select("tx_id", *by, "amount_7d_mean", "amount_7d_std",
                                            "amount_7d_max", "amount_7d_min")


def category_vocabulary(df: DataFrame) -> list[str]:
    """Distinct non-null category texts sorted by code point (bounded by the category vocabulary)."""
    cats = df.where(F.col("category").isNotNull()).select("category").distinct()
    return sorted((r["category"] for r in cats.collect()), key=lambda s: s.encode("utf-8"))


ANOMALY_FEATURES = ["amount", "amount_abs", "is_expense", "hour", "day_of_week", "day_of_month", "month",
                    "is_weekend", "amount_7d_mean", "amount_7d_std", "amount_7d_max", "amount_7d_min",
                    "merchant_frequency"]


def anomaly_feature_matrix(df: DataFrame, vocabulary: Sequence[str] | None = None,
                           by: Sequence[str] | None = None) -> DataFrame:
    """Thirteen anomaly features per transaction plus a one-hot category vector.

    ``vocabulary`` freezes the category order (for scoring new rows with a
    fitted model); by default it is every category present, in code-point order.
    """
    by = keys(by)
    rows = with_time_and_amount(df)
    vocab = list(vocabulary) if vocabulary is not None else category_vocabulary(rows)
    freq = merchant_frequency(rows, by).select(*by, "tx_id", "timestamp", "amount", "category",
                                               "merchant_frequency")
    stats = _trailing_stats(freq, by)
    ts, a = F.col("timestamp"), F.col("amount")
    onehot = F.array(*[F.when(F.col("category") == F.lit(c), 1.0).otherwise(0.0) for c in vocab]) \
        if vocab else F.array().cast("array<double>")
    return stats.select(
        "tx_id", a.cast("double").alias("amount"), F.abs(a).cast("double").alias("amount_abs"),
        (a < 0).cast("int").alias("is_expense"), F.hour(ts).alias("hour"),
        weekday_monday0(ts).alias("day_of_week"), F.dayofmonth(ts).alias("day_of_month"),
        F.month(ts).alias("month"), (weekday_monday0(ts) >= 5).cast("int").alias("is_weekend"),
        "amount_7d_mean", "amount_7d_std", F.col("amount_7d_max").cast("double").alias("amount_7d_max"),
        F.col("amount_7d_min").cast("double").alias("amount_7d_min"), "merchant_frequency",
        onehot.alias("category_onehot"))


def zscore_anomalies(df: DataFrame, threshold: float = 2.5, by: Sequence[str] | None = None) -> DataFrame:
    """Rows whose amount is more than ``threshold`` sample deviations from the key's mean."""
    by = keys(by)
    rows = with_time_and_amount(df)
    stats = rows.groupBy(*by).agg(exact_mean("amount").alias("__mean"),
                                  F.stddev_samp(F.col("amount").cast("double")).alias("__sd"))
    j = join_on(rows.select("tx_id", *by, "timestamp", "amount"),
                stats.where(F.col("__sd").isNotNull() & (F.col("__sd") != 0)), by)
    z = (F.col("amount").cast("double") - F.col("__mean")) / F.col("__sd")
    return j.select("tx_id", *by, "timestamp", "amount", z.alias("z_score")).where(F.abs("z_score") > threshold)


def zscore_anomaly_days(df: DataFrame, threshold: float = 2.5, by: Sequence[str] | None = None) -> DataFrame:
    """Active dates whose daily total is more than ``threshold`` deviations from the key's mean daily total."""
    by = keys(by)
    days = daily_totals(df, by)
    stats = days.groupBy(*by).agg(exact_mean("daily_total").alias("__mean"),
                                  F.stddev_samp(F.col("daily_total").cast("double")).alias("__sd"))
    j = join_on(days, stats.where(F.col("__sd").isNotNull() & (F.col("__sd") != 0)), by)
    z = (F.col("daily_total").cast("double") - F.col("__mean")) / F.col("__sd")
    return j.select(*by, "date", "daily_total", z.alias("z_score")).where(F.abs("z_score") > threshold)


def recurring_charges(df: DataFrame, days: int = 30, by: Sequence[str] | None = None) -> DataFrame:
    """Flag rows repeating the same key, normalised merchant and amount within +/- ``days`` x 24 hours."""
    by = keys(by)
    rows = with_time_and_amount(df).select("tx_id", *by, "timestamp", "amount",
                                           normalize_merchant("merchant").alias("normalized_merchant"))
    counted = count_within(rows, [*by, "normalized_merchant", "amount"], "timestamp", days)
    return counted.select("tx_id", *by, "normalized_merchant", "amount", "transaction_count",
                          (F.col("transaction_count") >= 2).alias("is_recurring"))
