"""Jobs that follow accounts over time: accuracy of served forecasts and spending segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.models import segments
from spendlens.operators.keys import join_on
from spendlens.plans.forecast import save_daily_forecasters, serve_forecasts
from spendlens.session import new_workspace
from spendlens.sources.storage import latest_version_path, read_latest, write_version
from spendlens.sources.tables import read_landing, read_ledger
from spendlens.streaming.jobs import first_arrivals


def forecast_accuracy(served: DataFrame, arrived: DataFrame) -> DataFrame:
    """Per account, its served forecast against the transactions that ``arrived``; a date without any counts as 0."""
    spent = arrived.groupBy("account_id", F.to_date("timestamp").alias("date")).agg(F.sum("amount").alias("spent"))
    days = join_on(served, spent, ["account_id", "date"], "left").withColumn("spent", F.coalesce("spent", F.lit(0)))
    actual = F.col("spent").cast("double")
    return days.groupBy("account_id").agg(
        F.min("date").alias("forecast_start"), F.sum("spent").cast("decimal(25,2)").alias("actual_total"),
        F.sum("predicted_amount").alias("predicted_total"), F.avg(F.abs(actual - F.col("predicted_amount"))).alias("mean_abs_error"),
        F.avg(actual.between(F.col("lower_bound"), F.col("upper_bound")).cast("int")).alias("inside_share"))


def forecast_monitoring(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Compare forecasts from saved models with spending that landed since, and append the result to ``root``/accuracy.

    Models at ``root``/models are used as they are; only where there are none
    yet are they fitted, on the ledger alone.
    """
    root = root or new_workspace(spark, "forecast-monitoring")
    ledger = read_ledger(spark, tables_dir)
    if latest_version_path(spark, f"{root}/models") is None:
        save_daily_forecasters(ledger, f"{root}/models")
    arrived = first_arrivals(read_landing(spark, tables_dir), ledger.select("tx_id"))
    accuracy = forecast_accuracy(serve_forecasts(spark, f"{root}/models"), arrived)
    written = write_version(accuracy.withColumn("run_date", F.current_date()), f"{root}/accuracy")
    return spark.read.parquet(written).drop("run_date")


def spending_segments(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every account with its habits and segment. Segments stored at ``root`` are kept; only the first run fits them."""
    root = root or new_workspace(spark, "segments")
    features = segments.habit_features(read_ledger(spark, tables_dir)).checkpoint()
    if latest_version_path(spark, root) is None:
        write_version(segments.fit_segments(features), root)
    return segments.place_accounts(features, read_latest(spark, root))
