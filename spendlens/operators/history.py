"""Versions of transactions over time, and totals that follow a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.clean import drop_incomplete, parse_landing
from spendlens.operators.keys import join_on

STATE = ["timestamp", "amount", "account_id"]


def transaction_versions(ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per version of each transaction with its period of validity; ``valid_to`` is NULL for the current one.

    States come from the ledger at ``created_at`` and from landing rows at
    ``landed_at``. Of several states at one instant a landing row comes before
    the ledger row, then the latest timestamp, smallest amount and smallest
    account_id, NULL last. A state equal to the one before it is no version.
    """
    states = drop_incomplete(parse_landing(landing)).select("tx_id", *STATE, F.col("landed_at").alias("valid_from"), F.lit(0).alias("source"))
    states = states.union(drop_incomplete(ledger).select("tx_id", *STATE, "created_at", F.lit(1)))
    # Copies of one tx_id are few, so all windows share one shuffle by tx_id.
    instant = Window.partitionBy("tx_id", "valid_from").orderBy(
        "source", F.col("timestamp").desc(), "amount", F.col("account_id").asc_nulls_last())
    time = Window.partitionBy("tx_id").orderBy("valid_from")
    state = F.struct(*STATE)
    return (states.repartition("tx_id").withColumn("pick", F.row_number().over(instant)).where("pick = 1")
            .withColumn("same", state.eqNullSafe(F.lag(state).over(time))).where("not same")
            .select("tx_id", F.row_number().over(time).alias("version"), *STATE, "valid_from",
                    F.lead("valid_from").over(time).alias("valid_to")))


def books_at(versions: DataFrame, instant: str) -> DataFrame:
    """The transactions as they stood at ``instant``."""
    at = F.lit(instant).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


TOTAL_KEYS = ["account_id", "month", "category"]


def _month() -> F.Column:
    return F.trunc("timestamp", "month").alias("month")


def monthly_category_totals(rows: DataFrame) -> DataFrame:
    """Total and count per account, calendar month and category of rows with time and amount."""
    return (rows.where("timestamp is not null and amount is not null").groupBy("account_id", _month(), "category")
            .agg(F.sum("amount").cast("decimal(25,2)").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")))


def touched_months(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Account months that hold a row which merging ``batch`` by tx_id inserts or replaces, before or after."""
    replaced = ledger.join(batch.select("tx_id"), "tx_id", "left_semi")
    return (replaced.select("account_id", _month()).union(batch.select("account_id", _month()))
            .where("month is not null").distinct())


def refreshed_totals(totals: DataFrame, merged: DataFrame, touched: DataFrame) -> DataFrame:
    """``totals`` with the touched account months computed anew from ``merged``, marked ``refreshed``.

    Only the touched span of time is read from the merged ledger.
    """
    first, last = touched.agg(F.min("month"), F.add_months(F.max("month"), 1)).first()
    time = F.col("timestamp")
    span = merged.where((time >= F.lit(first).cast("timestamp_ntz")) & (time < F.lit(last).cast("timestamp_ntz")))
    again = monthly_category_totals(join_on(span.withColumn("month", _month()), touched, ["account_id", "month"], "left_semi"))
    kept = join_on(totals, touched, ["account_id", "month"], "left_anti")
    return kept.withColumn("refreshed", F.lit(False)).unionByName(again.withColumn("refreshed", F.lit(True)))
