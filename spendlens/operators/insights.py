"""Spending KPIs, concentration, weekend behaviour, health and risk scores, budgets and alerts.

Each function returns one row per key (or one row per raised alert). They are
built from a handful of grouped aggregates joined on the key; nothing is
computed per row beyond expressions, and no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.calendar import is_weekend, month_start, whole_seconds_between
from spendlens.functions.numeric import exact_mean, round_half_away
from spendlens.operators.keys import join_on, keys
from spendlens.operators.quantiles import exact_median
from spendlens.operators.rollups import daily_totals, with_time_and_amount


def _clamp(c: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    return F.when(c.isNull(), c).otherwise(F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def _kpis(rows: DataFrame, by: list[str]) -> DataFrame:
    a = F.col("amount")
    return rows.groupBy(*by).agg(
        F.sum(a).alias("total_amount"), F.count(F.lit(1)).alias("total_transactions"),
        exact_mean(a).alias("avg_transaction"), F.stddev_samp(a.cast("double")).alias("std_transaction"),
        F.count_distinct(F.to_date("timestamp")).alias("__active_days"))


def _volatility(std: Column, mean: Column, n: Column) -> Column:
    return F.when((mean <= 0) | (n <= 1) | std.isNull(), F.lit(0.0)).otherwise(std / mean)


def spending_insights(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Total, count, mean, exact median, deviation, per-active-day figures and volatility."""
    by = keys(by)
    rows = with_time_and_amount(df)
    k = join_on(_kpis(rows, by), exact_median(rows, by, "amount", "median_transaction"), by)
    return k.select(
        *by, "total_amount", "total_transactions", "avg_transaction", "median_transaction", "std_transaction",
        (F.col("total_amount").cast("double") / F.col("__active_days")).alias("avg_daily"),
        (F.col("total_transactions") / F.col("__active_days")).cast("double").alias("avg_daily_transactions"),
        _volatility(F.col("std_transaction"), F.col("avg_transaction"), F.col("total_transactions"))
        .alias("spending_volatility"))


def extreme_days(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Dates with the highest and lowest daily totals; the earliest date wins a tie."""
    by = keys(by)
    days = daily_totals(df, by)
    hi = F.min(F.struct((-F.col("daily_total")).alias("k"), F.col("date").alias("d")))
    lo = F.min(F.struct(F.col("daily_total").alias("k"), F.col("date").alias("d")))
    return days.groupBy(*by).agg(hi.alias("__hi"), lo.alias("__lo")).select(
        *by, F.col("__hi.d").alias("highest_day"), (-F.col("__hi.k")).cast("decimal(25,2)").alias("highest_amount"),
        F.col("__lo.d").alias("lowest_day"), F.col("__lo.k").alias("lowest_amount"))


def _category_sums(rows: DataFrame, by: list[str]) -> DataFrame:
    return (rows.where(F.col("category").isNotNull()).groupBy(*by, "category")
            .agg(F.sum("amount").alias("__cat_total")))


def category_concentration(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Top category (ties to the first name), its amount and percent share, and the Herfindahl index."""
    by = keys(by)
    cats = _category_sums(with_time_and_amount(df), by)
    grand = cats.groupBy(*by).agg(F.sum("__cat_total").alias("__grand"),
                                  F.min(F.struct((-F.col("__cat_total")).alias("k"),
                                                 F.col("category").alias("c"))).alias("__top"))
    hhi = (join_on(cats, grand, by).groupBy(*by)
           .agg(F.sum(F.pow(F.try_divide(F.col("__cat_total").cast("double"), F.col("__grand").cast("double")), 2))
                .alias("hhi")))
    g = join_on(grand, hhi, by)
    return g.select(*by, F.col("__top.c").alias("top_category"),
                    (-F.col("__top.k")).cast("decimal(25,2)").alias("top_category_amount"),
                    F.when(F.col("__grand") == 0, F.lit(None).cast("double"))
                    .otherwise(100.0 * (-F.col("__top.k")).cast("double") / F.col("__grand").cast("double"))
                    .alias("top_category_pct"),
                    F.when(F.col("__grand") == 0, F.lit(None).cast("double")).otherwise(F.col("hhi")).alias("hhi"))


def _weekend_sides(rows: DataFrame, by: list[str]) -> DataFrame:
    we = is_weekend("timestamp")
    a = F.col("amount")
    return rows.groupBy(*by).agg(
        F.sum(F.when(we, a)).alias("__we_sum"), F.count(F.when(we, a)).alias("__we_n"),
        F.sum(F.when(~we, a)).alias("__wd_sum"), F.count(F.when(~we, a)).alias("__wd_n"))


def weekend_premium(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Weekend and weekday mean amounts and the premium in percent; all 0 when a side is empty."""
    by = keys(by)
    s = _weekend_sides(with_time_and_amount(df), by)
    we_avg = F.col("__we_sum").cast("double") / F.col("__we_n")
    wd_avg = F.col("__wd_sum").cast("double") / F.col("__wd_n")
    empty = (F.col("__we_n") == 0) | (F.col("__wd_n") == 0)
    return s.select(*by,
                    F.when(empty, 0.0).otherwise(we_avg).alias("weekend_avg"),
                    F.when(empty, 0.0).otherwise(wd_avg).alias("weekday_avg"),
                    F.when(empty, 0.0).otherwise(F.try_divide(100.0 * (we_avg - wd_avg), wd_avg))
                    .alias("weekend_premium"))


def merchant_analysis(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per key and merchant: totals, rounded mean and deviation, visits, consistency, span and frequency."""
    by = keys(by)
    a = F.col("amount")
    rows = with_time_and_amount(df).where(F.col("merchant").isNotNull())
    g = rows.groupBy(*by, "merchant").agg(
        F.sum(a).alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"),
        F.round(F.sum(a) / F.count(a), 2).cast("double").alias("avg_amount"),
        round_half_away(F.stddev_samp(a.cast("double"))).alias("std_amount"),
        F.min("timestamp").alias("first_visit"), F.max("timestamp").alias("last_visit"))
    days = F.floor(whole_seconds_between("first_visit", "last_visit") / 86400).cast("bigint") + 1
    return g.select(
        *by, "merchant", "total_amount", "transaction_count", "avg_amount", "std_amount", "first_visit", "last_visit",
        F.when(F.col("std_amount").isNull() | (F.col("avg_amount") == 0), F.lit(None).cast("double"))
        .otherwise(1.0 / (1.0 + F.col("std_amount") / F.col("avg_amount"))).alias("consistency_score"),
        days.alias("days_active"),
        (F.col("transaction_count") / days).cast("double").alias("visit_frequency"))


def seasonality(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Mean amount per month of year; peak and low months (ties to the smaller month) and variation in percent."""
    by = keys(by)
    months = (with_time_and_amount(df).groupBy(*by, F.month("timestamp").alias("m"))
              .agg(exact_mean("amount").alias("mean")))
    g = months.groupBy(*by).agg(
        F.min(F.struct((-F.col("mean")).alias("k"), F.col("m").alias("m"))).alias("__peak"),
        F.min(F.struct(F.col("mean").alias("k"), F.col("m").alias("m"))).alias("__low"),
        F.avg("mean").alias("__mm"))
    return g.select(*by, F.col("__peak.m").alias("peak_month"), (-F.col("__peak.k")).alias("peak_avg"),
                    F.col("__low.m").alias("low_month"), F.col("__low.k").alias("low_avg"),
                    F.when(F.col("__mm") == 0, F.lit(None).cast("double"))
                    .otherwise(100.0 * (-F.col("__peak.k") - F.col("__low.k")) / F.col("__mm")).alias("variation_pct"))


def executive_summary(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Total, count, mean, top category and merchant (largest sums, ties to the first name), date range.

    Account totals, category sums and merchant sums come from one grouping-sets
    aggregate (a single scan); a second, per-account aggregate picks the tops.
    """
    by = keys(by)
    rows = with_time_and_amount(df).select(*by, "category", "merchant", "amount",
                                           F.to_date("timestamp").alias("__d"))
    g = rows.groupingSets([by, [*by, "category"], [*by, "merchant"]], *by, "category", "merchant").agg(
        F.sum("amount").alias("__s"), F.count(F.lit(1)).alias("__n"), F.min("__d").alias("__first"),
        F.max("__d").alias("__last"), F.grouping("category").alias("__gc"), F.grouping("merchant").alias("__gm"))
    whole = (F.col("__gc") == 1) & (F.col("__gm") == 1)
    by_cat = (F.col("__gc") == 0) & F.col("category").isNotNull()
    by_mer = (F.col("__gm") == 0) & F.col("merchant").isNotNull()
    out = g.groupBy(*by).agg(
        F.max(F.when(whole, F.col("__s"))).alias("total_amount"),
        F.max(F.when(whole, F.col("__n"))).alias("total_transactions"),
        F.max(F.when(whole, F.col("__first"))).alias("first_date"),
        F.max(F.when(whole, F.col("__last"))).alias("last_date"),
        F.min(F.when(by_cat, F.struct((-F.col("__s")).alias("k"), F.col("category").alias("v")))).alias("__tc"),
        F.min(F.when(by_mer, F.struct((-F.col("__s")).alias("k"), F.col("merchant").alias("v")))).alias("__tm"))
    return out.select(*by, "total_amount", "total_transactions",
                      (F.col("total_amount").cast("double") / F.col("total_transactions")).alias("avg_transaction"),
                      F.col("__tc.v").alias("top_category"), F.col("__tm.v").alias("top_merchant"),
                      "first_date", "last_date")


def _health_parts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Inputs of the health score: volatility, HHI (0.5 default), premium (0 default), mean and median."""
    k = join_on(_kpis(rows, by), exact_median(rows, by, "amount", "__median"), by)
    cats = _category_sums(rows, by)
    grand = cats.groupBy(*by).agg(F.sum("__cat_total").alias("__grand"))
    hhi = (join_on(cats, grand, by).groupBy(*by)
           .agg(F.sum(F.pow(F.try_divide(F.col("__cat_total").cast("double"), F.col("__grand").cast("double")), 2))
                .alias("__hhi_raw"), F.first("__grand").alias("__grand")))
    s = _weekend_sides(rows, by)
    we_avg = F.col("__we_sum").cast("double") / F.col("__we_n")
    wd_avg = F.col("__wd_sum").cast("double") / F.col("__wd_n")
    prem = F.when((F.col("__we_n") == 0) | (F.col("__wd_n") == 0) | (wd_avg == 0), F.lit(0.0)) \
        .otherwise(100.0 * (we_avg - wd_avg) / wd_avg)
    out = join_on(join_on(k, hhi, by, "left"), s.select(*by, prem.alias("__premium"), we_avg.alias("__we_avg"),
                                                          wd_avg.alias("__wd_avg"), "__we_n", "__wd_n"), by)
    return out.select(
        "*",
        _volatility(F.col("std_transaction"), F.col("avg_transaction"), F.col("total_transactions")).alias("__vol"),
        F.when(F.col("__grand").isNull() | (F.col("__grand") == 0), F.lit(0.5)).otherwise(F.col("__hhi_raw"))
        .alias("__hhi"))


def _health_columns() -> list[Column]:
    consistency = _clamp(100 - 50 * F.col("__vol"))
    diversification = _clamp(100 - 200 * F.col("__hhi"))
    weekend_control = _clamp(100 - F.abs(F.col("__premium")) / 2)
    balance = F.when(F.col("__median") > 0,
                     _clamp(100 - 50 * F.abs(F.col("avg_transaction") / F.col("__median") - 1.5))) \
        .otherwise(F.lit(50.0))
    return [consistency.alias("consistency"), diversification.alias("diversification"),
            weekend_control.alias("weekend_control"), balance.alias("transaction_balance")]


def financial_health_score(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Mean of four parts clamped to 0..100: consistency, diversification, weekend control, balance."""
    by = keys(by)
    parts = _health_parts(with_time_and_amount(df), by).select(*by, *_health_columns())
    return parts.withColumn("health_score", (F.col("consistency") + F.col("diversification")
                                             + F.col("weekend_control") + F.col("transaction_balance")) / 4)


def risk_score(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Mean of volatility, large-transaction, concentration and (when defined) weekend factors; not capped."""
    by = keys(by)
    rows = with_time_and_amount(df)
    days = daily_totals(rows, by).groupBy(*by).agg(
        exact_mean("daily_total").alias("__dmean"),
        F.stddev_samp(F.col("daily_total").cast("double")).alias("__dstd"))
    vol = F.when(F.col("__dmean") > 0,
                 F.when(F.col("__dstd").isNull(), F.lit(None).cast("double"))
                 .otherwise(F.least(F.lit(100.0), 100.0 * F.col("__dstd") / F.col("__dmean")))) \
        .otherwise(F.lit(0.0))
    mean = rows.groupBy(*by).agg(exact_mean("amount").alias("__mean"), F.sum("amount").alias("__sum"))
    large = (join_on(rows.select(*by, "amount"), mean, by).groupBy(*by)
             .agg((100.0 * F.count(F.when(F.col("amount") > 3 * F.col("__mean"), 1)) / F.count(F.lit(1)))
                  .alias("large_factor")))
    cats = _category_sums(rows, by)
    conc = (join_on(cats, mean, by).groupBy(*by)
            .agg((100.0 * F.sum(F.pow(F.try_divide(F.col("__cat_total").cast("double"),
                                                   F.col("__sum").cast("double")), 2))).alias("__conc")))
    s = _weekend_sides(rows, by)
    we_avg = F.col("__we_sum").cast("double") / F.col("__we_n")
    wd_avg = F.col("__wd_sum").cast("double") / F.col("__wd_n")
    weekend = F.when((F.col("__wd_n") > 0) & (wd_avg > 0),
                     F.when(F.col("__we_n") == 0, F.lit(0.0))
                     .otherwise(F.greatest(F.lit(0.0), 100.0 * (we_avg - wd_avg) / wd_avg)))
    out = join_on(join_on(join_on(days.select(*by, vol.alias("volatility_factor")), large, by),
                          conc, by, "left"), s.select(*by, weekend.alias("weekend_factor")), by)
    out = out.withColumn("concentration_factor", F.coalesce("__conc", F.lit(0.0)))
    present = F.when(F.col("weekend_factor").isNull(),
                     (F.col("volatility_factor") + F.col("large_factor") + F.col("concentration_factor")) / 3) \
        .otherwise((F.col("volatility_factor") + F.col("large_factor") + F.col("concentration_factor")
                    + F.col("weekend_factor")) / 4)
    return out.select(*by, "volatility_factor", "large_factor", "concentration_factor", "weekend_factor",
                      present.alias("risk_score"))


def budget_status(df: DataFrame, accounts: DataFrame, as_of: str = "2024-09-15",
                  default_budget: float = 2000.0) -> DataFrame:
    """Month-to-date spend per account against its budget, with month-end projection and remainder."""
    as_of_date = F.to_date(F.lit(as_of))
    start = F.trunc(as_of_date, "month").cast("timestamp_ntz")
    end = F.date_add(as_of_date, 1).cast("timestamp_ntz")
    spend = (df.where(F.col("amount").isNotNull() & F.col("account_id").isNotNull()
                      & (F.col("timestamp") >= start) & (F.col("timestamp") < end))
             .groupBy("account_id").agg(F.sum("amount").alias("__spend")))
    acc = accounts.select("account_id", F.coalesce(F.col("monthly_budget"),
                                                   F.lit(default_budget).cast("decimal(12,2)")).alias("budget"))
    j = acc.join(spend, "account_id", "left")
    month_spend = F.coalesce(F.col("__spend"), F.lit(0).cast("decimal(25,2)"))
    day = F.dayofmonth(as_of_date)
    days_in_month = F.dayofmonth(F.last_day(as_of_date))
    projected = month_spend.cast("double") / day * days_in_month
    b = F.col("budget").cast("double")
    return j.select("account_id", "budget", month_spend.alias("month_spend"), projected.alias("projected_spend"),
                    F.when(F.col("budget") <= 0, 0.0).otherwise(100.0 * month_spend.cast("double") / b).alias("pct_used"),
                    F.when(F.col("budget") <= 0, 0.0).otherwise(100.0 * projected / b).alias("pct_projected"),
                    (F.col("budget") - month_spend).alias("remaining"))


def _alerts(rows: list[tuple[Column, str, str]]) -> Column:
    """Array of raised (alert, severity) structs from (condition, alert, severity) rules, in rule order."""
    return F.filter(F.array(*[F.when(cond, F.struct(F.lit(a).alias("alert"), F.lit(s).alias("severity")))
                              for cond, a, s in rows]), lambda x: x.isNotNull())


def spending_alerts(df: DataFrame, accounts: DataFrame, as_of: str = "2024-09-15",
                    default_budget: float = 2000.0, used_threshold: float = 80.0,
                    premium_threshold: float = 50.0, volatility_threshold: float = 1.5) -> DataFrame:
    """One row per alert: budget danger, else projected overspend; weekend overspending; high volatility."""
    budget = budget_status(df, accounts, as_of, default_budget)
    rows = with_time_and_amount(df)
    by = ["account_id"]
    stats = join_on(_kpis(rows, by), _weekend_sides(rows, by), by)
    we_avg = F.col("__we_sum").cast("double") / F.col("__we_n")
    wd_avg = F.col("__wd_sum").cast("double") / F.col("__wd_n")
    premium = F.when((F.col("__we_n") > 0) & (F.col("__wd_n") > 0) & (wd_avg != 0),
                     100.0 * (we_avg - wd_avg) / wd_avg)
    vol = F.when((F.col("avg_transaction") > 0) & (F.col("total_transactions") >= 2),
                 F.col("std_transaction") / F.col("avg_transaction"))
    s = stats.select("account_id", premium.alias("__premium"), vol.alias("__vol"))
    j = join_on(budget, s, by, "left")
    alerts = _alerts([
        (F.col("pct_used") > used_threshold, "budget_used", "danger"),
        ((F.col("pct_used") <= used_threshold) & (F.col("pct_projected") > 100), "budget_projected", "warning"),
        (F.coalesce(F.col("__premium") > premium_threshold, F.lit(False)), "weekend_premium", "warning"),
        (F.coalesce(F.col("__vol") > volatility_threshold, F.lit(False)), "volatility", "warning"),
    ])
    return j.select("account_id", F.explode(alerts).alias("a")).select("account_id", "a.alert", "a.severity")


def spending_report(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """KPIs, health score and advice codes (weekend spending, concentration, volatility) per key."""
    by = keys(by)
    rows = with_time_and_amount(df)
    parts = _health_parts(rows, by)
    cats = _category_sums(rows, by)
    top = cats.groupBy(*by).agg(F.max("__cat_total").alias("__top"), F.sum("__cat_total").alias("__ctot"))
    j = join_on(parts, top, by, "left").select("*", *_health_columns())
    top_pct = F.when(F.col("__ctot").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(100.0 * F.try_divide(F.col("__top").cast("double"), F.col("__ctot").cast("double")), F.lit(0.0)))
    health = (F.col("consistency") + F.col("diversification") + F.col("weekend_control")
              + F.col("transaction_balance")) / 4
    out = j.select(*by, "total_amount", "total_transactions", "avg_transaction",
                   (F.col("total_amount").cast("double") / F.col("__active_days")).alias("avg_daily"),
                   F.col("__vol").alias("spending_volatility"), F.col("__premium").alias("weekend_premium"),
                   top_pct.alias("top_category_pct"), health.alias("health_score"))
    advice = F.filter(F.array(
        F.when(F.col("weekend_premium") > 50, F.lit("reduce_weekend_spending")),
        F.when(F.col("top_category_pct") > 40, F.lit("diversify_categories")),
        F.when(F.col("spending_volatility") > 1, F.lit("steady_spending"))), lambda x: x.isNotNull())
    return out.withColumn("advice", advice)


def render_report(report: DataFrame) -> DataFrame:
    """A readable text block per key from ``spending_report`` rows."""
    text = F.format_string(
        "Spending report for %s\nTotal spent: %s over %d transactions (mean %s, %s per active day)\n"
        "Volatility %.2f, weekend premium %.1f%%, top category share %.1f%%\nHealth score %.1f / 100\nAdvice: %s",
        F.coalesce(F.col("account_id").cast("string"), F.lit("(no account)")),
        F.format_number("total_amount", 2), F.col("total_transactions"), F.format_number("avg_transaction", 2),
        F.format_number("avg_daily", 2), F.col("spending_volatility"), F.col("weekend_premium"),
        F.col("top_category_pct"), F.col("health_score"),
        F.when(F.size("advice") == 0, F.lit("none")).otherwise(F.array_join("advice", ", ")))
    return report.select("account_id", text.alias("report"))


def category_comparison(df: DataFrame, as_of: str = "2024-09-15", by: Sequence[str] | None = None) -> DataFrame:
    """This month to date against last month per key and category: sums, counts, means, changes."""
    by = keys(by)
    as_of_date = F.to_date(F.lit(as_of))
    this_start = F.trunc(as_of_date, "month").cast("timestamp_ntz")
    this_end = F.date_add(as_of_date, 1).cast("timestamp_ntz")
    last_start = F.add_months(F.trunc(as_of_date, "month"), -1).cast("timestamp_ntz")
    ts, a = F.col("timestamp"), F.col("amount")
    in_this = (ts >= this_start) & (ts < this_end)
    in_last = (ts >= last_start) & (ts < this_start)
    rows = df.where(a.isNotNull() & F.col("category").isNotNull() & ((ts >= last_start) & (ts < this_end)))
    g = rows.groupBy(*by, "category").agg(
        F.coalesce(F.sum(F.when(in_this, a)), F.lit(0).cast("decimal(25,2)")).alias("this_total"),
        F.count(F.when(in_this, 1)).alias("this_count"),
        F.coalesce(F.sum(F.when(in_last, a)), F.lit(0).cast("decimal(25,2)")).alias("last_total"),
        F.count(F.when(in_last, 1)).alias("last_count"))

    def mean(total: str, count: str) -> Column:
        return F.when(F.col(count) == 0, F.lit(0.0)).otherwise(
            F.round(F.col(total) / F.col(count), 2).cast("double"))

    return g.select(*by, "category", "this_total", "this_count", mean("this_total", "this_count").alias("this_avg"),
                    "last_total", "last_count", mean("last_total", "last_count").alias("last_avg"),
                    F.when(F.col("last_count") == 0, F.lit(None).cast("double"))
                    .otherwise(F.try_divide(100.0 * (F.col("this_total") - F.col("last_total")).cast("double"),
                                            F.col("last_total").cast("double"))).alias("amount_change_pct"),
                    F.when(F.col("last_count") == 0, F.lit(None).cast("double"))
                    .otherwise(100.0 * (F.col("this_count") - F.col("last_count")) / F.col("last_count"))
                    .alias("count_change_pct"),
                    (F.col("last_count") == 0).alias("is_new"))


def category_growth(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Growth per category between each key's last two months with data; new categories flagged."""
    by = keys(by)
    rows = with_time_and_amount(df).where(F.col("category").isNotNull())
    cells = rows.groupBy(*by, month_start("timestamp").alias("m"), "category").agg(F.sum("amount").alias("t"))
    months = cells.groupBy(*by).agg(F.array_sort(F.collect_set("m")).alias("__ms"))
    last_two = months.where(F.size("__ms") >= 2).select(
        *by, F.element_at("__ms", -2).alias("prev_month"), F.element_at("__ms", -1).alias("last_month"))
    j = join_on(cells, last_two, by)
    zero = F.lit(0).cast("decimal(25,2)")
    g = j.groupBy(*by, "category", "prev_month", "last_month").agg(
        F.coalesce(F.sum(F.when(F.col("m") == F.col("prev_month"), F.col("t"))), zero).cast("decimal(25,2)")
        .alias("prev_total"),
        F.coalesce(F.sum(F.when(F.col("m") == F.col("last_month"), F.col("t"))), zero).cast("decimal(25,2)")
        .alias("last_total"))
    g = g.where(~((F.col("prev_total") == 0) & (F.col("last_total") == 0)))
    return g.select(*by, "category", "prev_month", "last_month", "prev_total", "last_total",
                    F.when(F.col("prev_total") == 0, F.lit(None).cast("double"))
                    .otherwise((F.col("last_total") - F.col("prev_total")).cast("double")
                               / F.col("prev_total").cast("double")).alias("growth"),
                    (F.col("prev_total") == 0).alias("is_new"))
