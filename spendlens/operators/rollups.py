"""Grouped rollups of transactions: per period, per category, per merchant, per cell.

All of them are single ``groupBy`` aggregations (partial aggregation before
the shuffle, so a hot account only costs its share of map-side work) or
aggregations over per-day rows, which stay small per key. Grids that must
include empty cells (heatmaps, histograms, month x category) are expanded
per key from a bounded map of the non-empty cells instead of a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.calendar import month_start, week_start, weekday_monday0
from spendlens.functions.numeric import exact_mean
from spendlens.functions.rules import coarse_category
from spendlens.operators.keys import join_on, keys


def with_time_and_amount(df: DataFrame) -> DataFrame:
    """Rows usable for spending analysis: timestamp and amount both present."""
    return df.where(F.col("timestamp").isNotNull() & F.col("amount").isNotNull())


def _spread(prefix_total: str, prefix_count: str, avg: str, mx: str, mn: str, sd: str) -> list[Column]:
    a = F.col("amount")
    return [F.sum(a).alias(prefix_total), F.count(F.lit(1)).alias(prefix_count),
            exact_mean(a).alias(avg), F.max(a).alias(mx), F.min(a).alias(mn),
            F.stddev_samp(a.cast("double")).alias(sd)]


def daily_spending(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per key and active date: total, count, mean, max, min and sample deviation."""
    by = keys(by)
    return (with_time_and_amount(df)
            .groupBy(*by, F.to_date("timestamp").alias("transaction_date"))
            .agg(*_spread("daily_total", "transaction_count", "avg_transaction",
                          "max_transaction", "min_transaction", "std_transaction")))


def weekly_spending(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """The same measures per Monday-start week."""
    by = keys(by)
    out = (with_time_and_amount(df)
           .groupBy(*by, week_start("timestamp").alias("week_start"))
           .agg(*_spread("weekly_total", "weekly_transaction_count", "weekly_avg",
                         "weekly_max", "weekly_min", "weekly_std")))
    return out.select(*by, "week_start", "weekly_transaction_count", "weekly_total", "weekly_avg",
                      "weekly_max", "weekly_min", "weekly_std")


def monthly_spending(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """The same measures per calendar month."""
    by = keys(by)
    out = (with_time_and_amount(df)
           .groupBy(*by, month_start("timestamp").alias("month_start"))
           .agg(*_spread("monthly_total", "monthly_transaction_count", "monthly_avg",
                         "monthly_max", "monthly_min", "monthly_std")))
    return out.select(*by, "month_start", "monthly_transaction_count", "monthly_total", "monthly_avg",
                      "monthly_max", "monthly_min", "monthly_std")


def daily_totals(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per key and active date: ``daily_total`` (exact sum) and ``daily_count``."""
    by = keys(by)
    return (with_time_and_amount(df)
            .groupBy(*by, F.to_date("timestamp").alias("date"))
            .agg(F.sum("amount").alias("daily_total"), F.count(F.lit(1)).alias("daily_count")))


def category_totals(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Sum and count per key and stored category (case-sensitive, NULL a group)."""
    by = keys(by)
    return (with_time_and_amount(df).groupBy(*by, "category")
            .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")))


def category_stats(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Count, mean and deviation (both rounded to cents), min, max and sum per category."""
    by = keys(by)
    a = F.col("amount")
    return (with_time_and_amount(df).groupBy(*by, "category")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.round(F.sum(a) / F.count(a), 2).cast("double").alias("avg_amount"),
                 F.round(F.stddev_samp(a.cast("double")).cast("decimal(38,10)"), 2).cast("double").alias("std_amount"),
                 F.min(a).alias("min_amount"), F.max(a).alias("max_amount"),
                 F.sum(a).alias("total_amount")))


def category_month(df: DataFrame, since: str = "2024-01-01", by: Sequence[str] | None = None) -> DataFrame:
    """Sum, count and mean per key, stored category and month, from ``since`` (inclusive, midnight)."""
    by = keys(by)
    start = F.lit(since).cast("timestamp_ntz")
    return (df.where(F.col("amount").isNotNull() & (F.col("timestamp") >= start))
            .groupBy(*by, "category", month_start("timestamp").alias("month_start"))
            .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"),
                 exact_mean("amount").alias("avg_amount")))


def category_analytics(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Count, sum, mean, max and min per key and merchant-code category (grocery, transport, restaurant, other)."""
    by = keys(by)
    a = F.col("amount")
    return (with_time_and_amount(df).groupBy(*by, coarse_category("mcc").alias("category"))
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(a).alias("total_spent"),
                 exact_mean(a).alias("avg_amount"), F.max(a).alias("max_amount"), F.min(a).alias("min_amount")))


def daily_feature_frame(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per key and active date: sum, count, mean, deviation (0 for one row), distinct merchants, absolute sum."""
    by = keys(by)
    a = F.col("amount")
    return (with_time_and_amount(df).groupBy(*by, F.to_date("timestamp").alias("date"))
            .agg(F.sum(a).alias("daily_sum"), F.count(F.lit(1)).alias("daily_count"),
                 exact_mean(a).alias("daily_mean"),
                 F.coalesce(F.stddev_samp(a.cast("double")), F.lit(0.0)).alias("daily_std"),
                 F.count_distinct("merchant").alias("unique_merchants"),
                 F.sum(F.abs(a)).alias("daily_abs_sum")))


def monthly_trend(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Count and sum per key and ``yyyy-MM`` month."""
    by = keys(by)
    return (with_time_and_amount(df).groupBy(*by, F.date_format("timestamp", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount")))


def spending_patterns(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Long form: mean amount by weekday name and by hour, and total amount by month of year.

    One grouping-sets aggregate computes all three dimensions in a single scan.
    """
    by = keys(by)
    ts = F.col("timestamp")
    rows = with_time_and_amount(df).select(
        *by, F.date_format(ts, "EEEE").alias("__dow"), F.hour(ts).cast("string").alias("__hour"),
        F.month(ts).cast("string").alias("__month"), "amount")
    sets = [[*by, "__dow"], [*by, "__hour"], [*by, "__month"]]
    g = rows.groupingSets(sets, *by, "__dow", "__hour", "__month").agg(
        F.sum("amount").alias("__sum"), F.count(F.lit(1)).alias("__n"),
        F.grouping("__dow").alias("__g_dow"), F.grouping("__hour").alias("__g_hour"))
    dimension = (F.when(F.col("__g_dow") == 0, F.lit("day_of_week"))
                 .when(F.col("__g_hour") == 0, F.lit("hour")).otherwise(F.lit("month")))
    bucket = F.coalesce(F.col("__dow"), F.col("__hour"), F.col("__month"))
    value = F.when(dimension == "month", F.col("__sum").cast("double")).otherwise(
        F.col("__sum").cast("double") / F.col("__n"))
    return g.select(*by, dimension.alias("dimension"), bucket.alias("bucket"), value.alias("value"))


def _weekday_hour_grid(cells: DataFrame, by: list[str], value: str, zero: Column) -> DataFrame:
    """Expand per-key non-empty (cell -> value) into all 168 weekday x hour cells."""
    per_key = cells.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("cell", value))).alias("cells"))
    return (per_key.select(*by, "cells", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("cell"))
            .select(*by, (F.col("cell") / 24).cast("int").alias("weekday"),
                    (F.col("cell") % 24).cast("int").alias("hour"),
                    F.coalesce(F.element_at("cells", F.col("cell")), zero).alias(value)))


def spending_heatmap(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Sum per weekday (Monday 0) x hour cell, all 168 cells per key, empty cells 0."""
    by = keys(by)
    cells = (with_time_and_amount(df)
             .groupBy(*by, (weekday_monday0("timestamp") * 24 + F.hour("timestamp")).alias("cell"))
             .agg(F.sum("amount").alias("total_amount")))
    return _weekday_hour_grid(cells, by, "total_amount", F.lit(0).cast("decimal(25,2)"))


def amount_heatmap_mean(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Mean per weekday (Monday 0) x hour cell, all 168 cells per key, empty cells 0."""
    by = keys(by)
    cells = (with_time_and_amount(df)
             .groupBy(*by, (weekday_monday0("timestamp") * 24 + F.hour("timestamp")).alias("cell"))
             .agg(exact_mean("amount").alias("avg_amount")))
    return _weekday_hour_grid(cells, by, "avg_amount", F.lit(0.0))


def category_month_trends(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per key, every month with data x every category the key has, summed, 0 when empty."""
    by = keys(by)
    cells = (with_time_and_amount(df).where(F.col("category").isNotNull())
             .groupBy(*by, month_start("timestamp").alias("month_start"), "category")
             .agg(F.sum("amount").alias("total_amount")))
    per_key = cells.groupBy(*by).agg(
        F.array_distinct(F.collect_list("month_start")).alias("months"),
        F.array_distinct(F.collect_list("category")).alias("categories"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("month_start", "category"), "total_amount"))).alias("cells"))
    grid = (per_key.select(*by, "cells", "categories", F.explode("months").alias("month_start"))
            .select(*by, "cells", "month_start", F.explode("categories").alias("category")))
    return grid.select(*by, "month_start", "category",
                       F.coalesce(F.element_at("cells", F.struct("month_start", "category")),
                                  F.lit(0).cast("decimal(25,2)")).alias("total_amount"))


def spending_overview(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Signed-flow overview: each day's negated total and each category's absolute total (one scan)."""
    by = keys(by)
    rows = with_time_and_amount(df).select(
        *by, F.date_format(F.to_date("timestamp"), "yyyy-MM-dd").alias("__day"), "category", "amount")
    g = rows.groupingSets([[*by, "__day"], [*by, "category"]], *by, "__day", "category").agg(
        F.sum("amount").alias("__sum"), F.grouping("__day").alias("__g_day"))
    daily = F.col("__g_day") == 0
    out = g.where(daily | F.col("category").isNotNull())
    return out.select(*by, F.when(daily, F.lit("daily")).otherwise(F.lit("category")).alias("kind"),
                      F.when(daily, F.col("__day")).otherwise(F.col("category")).alias("label"),
                      F.when(daily, -F.col("__sum")).otherwise(F.abs(F.col("__sum"))).alias("value"))


def filter_domain(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Date range, amount range and sorted distinct categories per key."""
    by = keys(by)
    d = F.to_date("timestamp")
    return (with_time_and_amount(df).groupBy(*by)
            .agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
                 F.array_sort(F.collect_set("category")).alias("categories")))


def amount_histogram(df: DataFrame, bins: int = 50, by: Sequence[str] | None = None) -> DataFrame:
    """``bins`` equal-width bins of amount between each key's min and max, empty bins included.

    The bin index is computed in exact integer cents, so boundary amounts never
    slip into the neighbouring bin through rounding.
    """
    by = keys(by)
    rows = with_time_and_amount(df)
    bounds = rows.groupBy(*by).agg(F.min("amount").alias("__lo"), F.max("amount").alias("__hi"))
    joined = join_on(rows.select(*by, "amount"), bounds, by)
    span = _cents(F.col("__hi") - F.col("__lo"))
    raw_bin = (F.lit(bins) * _cents(F.col("amount") - F.col("__lo"))).cast("bigint")
    bin_idx = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.expr("__raw div __span").cast("int"), F.lit(bins - 1)))
    counts = (joined.withColumn("__raw", raw_bin).withColumn("__span", span)
              .groupBy(*by, "__lo", "__hi", bin_idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    per_key = counts.groupBy(*by, "__lo", "__hi").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("cells"))
    width = (F.col("__hi") - F.col("__lo"))
    return (per_key.select(*by, "__lo", "__hi", "cells", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .select(*by, F.col("bin").cast("int").alias("bin"),
                    (F.col("__lo") + F.col("bin") * width / bins).cast("double").alias("bin_start"),
                    (F.col("__lo") + (F.col("bin") + 1) * width / bins).cast("double").alias("bin_end"),
                    F.coalesce(F.element_at("cells", F.col("bin")), F.lit(0).cast("bigint")).alias("count")))


def _cents(money: Column) -> Column:
    return (money * 100).cast("bigint")


def gap_filled_daily_series(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Every calendar date from each key's first to last active date; missing days 0.

    Each active date also yields the empty dates up to the next one, so the
    work is linear in the dates of the result.
    """
    by = keys(by)
    following = F.lead("date").over(Window.partitionBy(*by).orderBy("date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("date"))
    return (daily_totals(df, by).withColumn("__last", last)
            .select(*by, F.col("date").alias("__active"), "daily_total", F.explode(F.sequence("date", "__last")).alias("date"))
            .select(*by, "date", F.when(F.col("date") == F.col("__active"), F.col("daily_total"))
                    .otherwise(F.lit(0).cast("decimal(25,2)")).alias("amount")))


def merchant_frequency(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Attach each row's count of same-key, same-merchant rows (0 for a NULL merchant).

    An aggregate joined back rather than a window, so adaptive execution can
    split a hot (account, merchant) partition across tasks.
    """
    by = keys(by)
    rows = with_time_and_amount(df)
    counts = (rows.where(F.col("merchant").isNotNull()).groupBy(*by, "merchant")
              .agg(F.count(F.lit(1)).alias("merchant_frequency")))
    return (join_on(rows, counts, [*by, "merchant"], "left")
            .withColumn("merchant_frequency",
                        F.when(F.col("merchant").isNull(), F.lit(0).cast("bigint"))
                        .otherwise(F.coalesce("merchant_frequency", F.lit(0).cast("bigint")))))


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width counts of a double column between each key's min and max, empty bins included.

    Used for score and residual distributions (for example per anomaly flag,
    with the flag in ``by``); the max lands in the last bin and a constant
    column puts every row in bin 0.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__v"))
    bounds = rows.groupBy(*by).agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    j = join_on(rows, bounds, by, "left")  # every row has bounds; a left join never broadcasts the rows
    span = F.col("__hi") - F.col("__lo")
    idx = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor(bins * (F.col("__v") - F.col("__lo")) / span).cast("int"), F.lit(bins - 1)))
    counts = j.groupBy(*by, "__lo", "__hi", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    per_key = counts.groupBy(*by, "__lo", "__hi").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("cells"))
    width = (F.col("__hi") - F.col("__lo")) / bins
    return (per_key.select(*by, "__lo", "cells", width.alias("__w"),
                           F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .select(*by, F.col("bin").cast("int").alias("bin"),
                    (F.col("__lo") + F.col("bin") * F.col("__w")).alias("bin_start"),
                    (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("bin_end"),
                    F.coalesce(F.element_at("cells", F.col("bin")), F.lit(0).cast("bigint")).alias("count")))
