"""Per-key daily series: rolling means, splits, look-back windows and closed-form trend forecasts.

Everything here works on one row per key and date, so a key's partition is
bounded by its calendar span however many transactions it has. The linear
trend, drift and metric computations are closed-form aggregates
(``regr_slope`` / ``regr_intercept``), with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import exact_mean
from spendlens.operators.keys import join_on, keys
from spendlens.operators.rollups import daily_totals, gap_filled_daily_series
from spendlens.operators.windows import rolling_daily_means


def spending_trend_rolling(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """7- and 30-active-day moving averages of daily totals, NULL until the window is full."""
    by = keys(by)
    days = daily_totals(df, by).select(*by, "date", "daily_total")
    return rolling_daily_means(days, by, {"ma_7": 7, "ma_30": 30}, full_only=True)


def daily_rolling_means(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """3- and 7-active-day rolling means of daily totals, partial windows allowed."""
    by = keys(by)
    days = daily_totals(df, by).select(*by, "date", "daily_total")
    return rolling_daily_means(days, by, {"rolling_mean_3": 3, "rolling_mean_7": 7}, full_only=False)


def time_split(df: DataFrame, train_fraction: float = 0.8, by: Sequence[str] | None = None) -> DataFrame:
    """First floor(fraction x n) active dates train, the rest test, per key in time order."""
    by = keys(by)
    days = daily_totals(df, by).select(*by, "date", "daily_total")
    w = Window.partitionBy(*by).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    return (days.withColumn("__pos", F.row_number().over(w))
            .withColumn("split", F.when(F.col("__pos") <= F.floor(n * train_fraction), "train").otherwise("test"))
            .drop("__pos"))


def lookback_windows(df: DataFrame, lookback: int = 30, by: Sequence[str] | None = None) -> DataFrame:
    """Min-max scaled gap-filled daily totals, each date paired with the ``lookback`` dates before it."""
    by = keys(by)
    series = gap_filled_daily_series(df, by)
    scaled = scale_series(series, by)
    w = Window.partitionBy(*by).orderBy("date")
    return (scaled.withColumn("window", F.collect_list("scaled").over(w.rowsBetween(-lookback, -1)))
            .where(F.size("window") == lookback)
            .select(*by, "date", "window", F.col("scaled").alias("target")))


def scale_series(series: DataFrame, by: list[str]) -> DataFrame:
    """Add ``scaled`` = (amount - min) / (max - min) per key, 0 when max equals min; keep the bounds.

    The bounds are taken in the partitions that the series already has per key. A join with
    them could broadcast the series, whose size Spark knows only from before the empty days were added.
    """
    key = Window.partitionBy(*by)
    j = series.withColumns({"__min": F.min("amount").over(key), "__max": F.max("amount").over(key)})
    return j.withColumn("scaled", F.when(F.col("__max") == F.col("__min"), F.lit(0.0)).otherwise(
        (F.col("amount") - F.col("__min")).cast("double") / (F.col("__max") - F.col("__min")).cast("double")))


def _with_day_index(days: DataFrame, by: list[str]) -> DataFrame:
    first = days.groupBy(*by).agg(F.min("date").alias("__first"), F.max("date").alias("__last"),
                                  F.count(F.lit(1)).alias("__n"))
    return join_on(days, first, by).withColumn("x", F.datediff("date", "__first").cast("double"))


def linear_trend_fit(df: DataFrame, min_days: int = 7, by: Sequence[str] | None = None) -> DataFrame:
    """Least-squares line of daily total on days since the first active date, per key with enough dates."""
    by = keys(by)
    days = _with_day_index(daily_totals(df, by), by)
    y = F.col("daily_total").cast("double")
    return (days.groupBy(*by, "__first", "__last", "__n")
            .agg(F.regr_slope(y, "x").alias("slope"), F.regr_intercept(y, "x").alias("intercept"),
                 exact_mean("daily_total").alias("hist_daily_mean"))
            .where(F.col("__n") >= min_days))


def linear_trend_forecast(df: DataFrame, horizon: int = 30, min_days: int = 7,
                          by: Sequence[str] | None = None) -> DataFrame:
    """30 calendar dates after the last active date: max(0, intercept + slope x days since first date)."""
    by = keys(by)
    fit = linear_trend_fit(df, min_days, by)
    out = fit.select(*by, "__first", "slope", "intercept",
                     F.explode(F.sequence(F.date_add("__last", 1), F.date_add("__last", horizon))).alias("date"))
    x = F.datediff("date", "__first").cast("double")
    return out.select(*by, "date", F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x)
                      .alias("predicted_amount"))


def history_with_forecast(df: DataFrame, horizon: int = 30, by: Sequence[str] | None = None) -> DataFrame:
    """Daily history stacked with the linear trend forecast, tagged Historical or Predicted."""
    by = keys(by)
    hist = daily_totals(df, by).select(*by, "date", F.col("daily_total").cast("double").alias("amount"),
                                       F.lit("Historical").alias("type"))
    pred = linear_trend_forecast(df, horizon, 7, by).select(
        *by, "date", F.col("predicted_amount").alias("amount"), F.lit("Predicted").alias("type"))
    return hist.unionByName(pred)


def drift_forecast(df: DataFrame, horizon: int = 30, window: int = 30, by: Sequence[str] | None = None) -> DataFrame:
    """Slope of the last ``window`` daily totals on position, extended from the last value, with a 1.96-sd band."""
    by = keys(by)
    days = daily_totals(df, by)
    w = Window.partitionBy(*by).orderBy(F.col("date").desc())
    last = days.withColumn("__back", F.row_number().over(w)).where(F.col("__back") <= window)
    y = F.col("daily_total").cast("double")
    pos = (F.lit(window) - F.col("__back")).cast("double")
    fit = (last.groupBy(*by)
           .agg(F.count(F.lit(1)).alias("__n"), F.regr_slope(y, pos).alias("slope"),
                F.max_by(y, "date").alias("last_value"), F.max("date").alias("__last"),
                F.stddev_pop(y).alias("__sd"))
           .where(F.col("__n") >= window))
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    out = fit.select(*by, "slope", "last_value", "__last", "__sd", h)
    pred = F.col("last_value") + F.col("slope") * F.col("h")
    band = 1.96 * F.col("__sd")
    trend = F.when(F.col("slope") > 0, "increasing").when(F.col("slope") < 0, "decreasing").otherwise("stable")
    return out.select(*by, F.date_add("__last", F.col("h")).alias("date"), pred.alias("predicted_amount"),
                      (pred - band).alias("lower_bound"), (pred + band).alias("upper_bound"), trend.alias("trend"))


def forecast_error_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted",
                           by: Sequence[str] | None = None) -> DataFrame:
    """MAPE (skipping zero actuals, which are counted), MSE, RMSE, MAE and R^2 per key over non-NULL pairs.

    R^2 = 1 - MSE / population variance of the actuals, NULL when that variance is 0.
    """
    by = keys(by)
    y = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    err = y - p
    g = (pairs.where(y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p)).groupBy(*by)
         .agg(F.count(F.lit(1)).alias("n_pairs"), F.count(F.when(y == 0, 1)).alias("zero_actuals"),
              F.avg(F.when(y != 0, F.abs(err) / F.abs(y))).alias("__ape"),
              F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"), F.var_pop(y).alias("__var")))
    return g.select(*by, "n_pairs", "zero_actuals", (100.0 * F.col("__ape")).alias("mape"), "mse",
                    F.sqrt("mse").alias("rmse"), "mae",
                    F.when(F.col("__var") == 0, F.lit(None).cast("double"))
                    .otherwise(1.0 - F.col("mse") / F.col("__var")).alias("r2"))


def forecast_metrics(df: DataFrame, train_fraction: float = 0.8, min_train: int = 7,
                     by: Sequence[str] | None = None) -> DataFrame:
    """Linear trend fitted on the training dates, scored on the test dates: MAPE, MSE, RMSE, MAE, R^2."""
    by = keys(by)
    split = _with_day_index(time_split(df, train_fraction, by), by)
    y = F.col("daily_total").cast("double")
    train = (split.where(F.col("split") == "train").groupBy(*by)
             .agg(F.count(F.lit(1)).alias("__ntrain"), F.regr_slope(y, "x").alias("__slope"),
                  F.regr_intercept(y, "x").alias("__icpt"))
             .where(F.col("__ntrain") >= min_train))
    test = join_on(split.where(F.col("split") == "test"), train, by)
    pairs = test.select(*by, y.alias("actual"),
                        F.greatest(F.lit(0.0), F.col("__icpt") + F.col("__slope") * F.col("x")).alias("predicted"))
    return forecast_error_metrics(pairs, "actual", "predicted", by)


def forecast_summary(df: DataFrame, horizon: int = 30, by: Sequence[str] | None = None) -> DataFrame:
    """Total, mean, deviation, min and peak of the linear trend forecast, and change against history."""
    by = keys(by)
    fc = linear_trend_forecast(df, horizon, 7, by)
    p = F.col("predicted_amount")
    s = fc.groupBy(*by).agg(F.sum(p).alias("forecast_total"), F.avg(p).alias("forecast_mean"),
                            F.stddev_samp(p).alias("forecast_std"), F.min(p).alias("forecast_min"),
                            F.max(p).alias("forecast_peak"))
    hist = daily_totals(df, by).groupBy(*by).agg(exact_mean("daily_total").alias("hist_daily_mean"))
    j = join_on(s, hist, by)
    return j.select(*by, "forecast_total", "forecast_mean", "forecast_std", "forecast_min", "forecast_peak",
                    "hist_daily_mean",
                    F.when(F.col("hist_daily_mean") <= 0, F.lit(0.0))
                    .otherwise(100.0 * (F.col("forecast_mean") - F.col("hist_daily_mean")) / F.col("hist_daily_mean"))
                    .alias("pct_change"))
