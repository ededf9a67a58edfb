"""Per-account analytic reports over the warehouse tables.

Each job takes the session and the folder holding the tables, reads what it
needs and returns a lazy DataFrame; nothing runs until the caller acts on it.
The keyed operators are called with ``by=["account_id"]``, so every report
answers for all accounts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import features, insights, rollups, series, topk
from spendlens.operators.categorize import categorize_mcc as _categorize_mcc
from spendlens.operators.categorize import categorize_merchant as _categorize_merchant
from spendlens.operators.quantiles import approx_quantiles
from spendlens.session import new_workspace
from spendlens.sources.storage import write_version
from spendlens.sources.tables import read_ledger, read_table

ACCOUNT = ["account_id"]


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, tables_dir)


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_totals(_ledger(spark, tables_dir), ACCOUNT)


def category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_stats(_ledger(spark, tables_dir), ACCOUNT)


def category_month(spark: SparkSession, tables_dir: str, since: str = "2024-01-01") -> DataFrame:
    return rollups.category_month(_ledger(spark, tables_dir), since, ACCOUNT)


def daily_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_feature_frame(_ledger(spark, tables_dir), ACCOUNT)


def daily_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_spending(_ledger(spark, tables_dir), ACCOUNT)


def weekly_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.weekly_spending(_ledger(spark, tables_dir), ACCOUNT)


def monthly_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.monthly_spending(_ledger(spark, tables_dir), ACCOUNT)


def category_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_analytics(_ledger(spark, tables_dir), ACCOUNT)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.monthly_trend(_ledger(spark, tables_dir), ACCOUNT)


def spending_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.spending_patterns(_ledger(spark, tables_dir), ACCOUNT)


def spending_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.spending_heatmap(_ledger(spark, tables_dir), ACCOUNT)


def amount_heatmap_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.amount_heatmap_mean(_ledger(spark, tables_dir), ACCOUNT)


def category_month_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_month_trends(_ledger(spark, tables_dir), ACCOUNT)


def spending_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.spending_overview(_ledger(spark, tables_dir), ACCOUNT)


def filter_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.filter_domain(_ledger(spark, tables_dir), ACCOUNT)


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.amount_histogram(_ledger(spark, tables_dir), 50, ACCOUNT)


def gap_filled_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.gap_filled_daily_series(_ledger(spark, tables_dir), ACCOUNT)


def merchant_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.merchant_frequency(_ledger(spark, tables_dir), ACCOUNT).select(
        "tx_id", "account_id", "merchant", "merchant_frequency")


def summary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from spendlens.functions.numeric import exact_mean
    from spendlens.operators.keys import join_on
    from spendlens.operators.quantiles import exact_median

    rows = rollups.with_time_and_amount(_ledger(spark, tables_dir))
    base = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_transactions"), F.sum("amount").alias("total_amount"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        exact_mean("amount").alias("avg_amount"), F.count_distinct("merchant").alias("unique_merchants"),
        F.count_distinct(F.to_date("timestamp")).alias("active_days"))
    j = join_on(base, exact_median(rows, ACCOUNT, "amount", "median_amount"), ACCOUNT)
    return j.select("account_id", "total_transactions", "total_amount", "first_timestamp", "last_timestamp",
                    "avg_amount", "median_amount", "unique_merchants", "active_days")


def spending_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.spending_insights(_ledger(spark, tables_dir), ACCOUNT)


def extreme_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.extreme_days(_ledger(spark, tables_dir), ACCOUNT)


def category_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.category_concentration(_ledger(spark, tables_dir), ACCOUNT)


def weekend_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.weekend_premium(_ledger(spark, tables_dir), ACCOUNT)


def merchant_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.merchant_analysis(_ledger(spark, tables_dir), ACCOUNT)


def seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.seasonality(_ledger(spark, tables_dir), ACCOUNT)


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.executive_summary(_ledger(spark, tables_dir), ACCOUNT)


def financial_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.financial_health_score(_ledger(spark, tables_dir), ACCOUNT)


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.risk_score(_ledger(spark, tables_dir), ACCOUNT)


def budget_status(spark: SparkSession, tables_dir: str, as_of: str = "2024-09-15") -> DataFrame:
    return insights.budget_status(_ledger(spark, tables_dir), read_table(spark, tables_dir, "accounts"), as_of)


def spending_alerts(spark: SparkSession, tables_dir: str, as_of: str = "2024-09-15") -> DataFrame:
    return insights.spending_alerts(_ledger(spark, tables_dir), read_table(spark, tables_dir, "accounts"), as_of)


def spending_report(spark: SparkSession, tables_dir: str, texts_root: str | None = None) -> DataFrame:
    """Report figures per account; also writes one readable text per account as a table at ``texts_root``."""
    report = insights.spending_report(_ledger(spark, tables_dir), ACCOUNT)
    write_version(insights.render_report(report), texts_root or new_workspace(spark, "report-texts"))
    return report


def category_comparison(spark: SparkSession, tables_dir: str, as_of: str = "2024-09-15") -> DataFrame:
    return insights.category_comparison(_ledger(spark, tables_dir), as_of, ACCOUNT)


def category_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.category_growth(_ledger(spark, tables_dir), ACCOUNT)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topk.top_categories(_ledger(spark, tables_dir), 5, ACCOUNT)


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topk.top_merchants(_ledger(spark, tables_dir), 10, ACCOUNT)


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topk.recent_transactions(_ledger(spark, tables_dir), 10, ACCOUNT)


def category_share_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topk.category_share_tiers(_ledger(spark, tables_dir), 5, by=ACCOUNT)


def spending_trend_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.spending_trend_rolling(_ledger(spark, tables_dir), ACCOUNT)


def daily_rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_rolling_means(_ledger(spark, tables_dir), ACCOUNT)


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.time_split(_ledger(spark, tables_dir), 0.8, ACCOUNT)


def lookback_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.lookback_windows(_ledger(spark, tables_dir), 30, ACCOUNT)


def linear_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.linear_trend_forecast(_ledger(spark, tables_dir), 30, 7, ACCOUNT)


def history_with_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.history_with_forecast(_ledger(spark, tables_dir), 30, ACCOUNT)


def drift_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.drift_forecast(_ledger(spark, tables_dir), 30, 30, ACCOUNT)


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.forecast_metrics(_ledger(spark, tables_dir), 0.8, 7, ACCOUNT)


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.forecast_summary(_ledger(spark, tables_dir), 30, ACCOUNT)


def ml_features_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.ml_features_view(_ledger(spark, tables_dir), ACCOUNT)


def transaction_rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.transaction_rolling_stats(_ledger(spark, tables_dir), ACCOUNT)


def anomaly_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.anomaly_feature_matrix(_ledger(spark, tables_dir), by=ACCOUNT)


def zscore_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 2.5) -> DataFrame:
    return features.zscore_anomalies(_ledger(spark, tables_dir), threshold, ACCOUNT)


def zscore_anomaly_days(spark: SparkSession, tables_dir: str, threshold: float = 2.5) -> DataFrame:
    return features.zscore_anomaly_days(_ledger(spark, tables_dir), threshold, ACCOUNT)


def recurring_charges_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.recurring_charges(_ledger(spark, tables_dir), 30, ACCOUNT)


def categorize_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _categorize_mcc(_ledger(spark, tables_dir))


def categorize_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _categorize_merchant(_ledger(spark, tables_dir), read_table(spark, tables_dir, "merchants"))


def filter_transactions(spark: SparkSession, tables_dir: str, start: str = "2024-03-01", end: str = "2024-05-31",
                        category: str = "grocery", min_amount: float = 10, max_amount: float = 500) -> DataFrame:
    from spendlens.operators.filters import filter_transactions as _filter

    return _filter(_ledger(spark, tables_dir), start, end, category, min_amount, max_amount)


def approx_account_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rollups.with_time_and_amount(_ledger(spark, tables_dir))
    return approx_quantiles(rows, ACCOUNT, "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy=10_000)


def approx_daily_distinct_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    rows = rollups.with_time_and_amount(_ledger(spark, tables_dir))
    return rows.groupBy("account_id", F.to_date("timestamp").alias("date")).agg(
        # A sketch of about 0.7 % error that starts as a short list: most days see few merchants.
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("merchant", 14)), F.lit(0)).alias("distinct_merchants"),
        F.count(F.lit(1)).alias("transaction_count"))


def recurring_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, repeated same-merchant same-amount charges: count, span, cadence and next expected date."""
    from spendlens.operators.subscriptions import subscriptions

    return subscriptions(_ledger(spark, tables_dir), ACCOUNT)
