"""Top-k per key.

Rankings are taken over aggregated rows (categories, merchants) or, for the
most recent transactions, with ``row_number() <= k``, which Spark plans as a
partial per-key limit before the shuffle, so at most k rows per key and map
task travel even for a hot account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.keys import join_on, keys
from spendlens.operators.rollups import with_time_and_amount


def _rank(df: DataFrame, by: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_categories(df: DataFrame, k: int = 5, by: Sequence[str] | None = None) -> DataFrame:
    """The k categories (NULL included, ranked last on ties) with the largest totals, with counts."""
    by = keys(by)
    sums = (with_time_and_amount(df).groupBy(*by, "category")
            .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")))
    ranked = _rank(sums, by, [F.col("total_amount").desc(), F.col("category").asc_nulls_last()], k)
    return ranked.select(*by, "rank", "category", "total_amount", "transaction_count")


def top_merchants(df: DataFrame, k: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """The k merchants (exact text) with the largest totals; ties to the first name by code point."""
    by = keys(by)
    sums = (with_time_and_amount(df).where(F.col("merchant").isNotNull()).groupBy(*by, "merchant")
            .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")))
    ranked = _rank(sums, by, [F.col("total_amount").desc(), F.col("merchant").asc()], k)
    return ranked.select(*by, "rank", "merchant", "total_amount", "transaction_count")


def recent_transactions(df: DataFrame, k: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """The k most recent rows per key (timestamp descending, then tx_id)."""
    by = keys(by)
    rows = df.where(F.col("timestamp").isNotNull()).select(*by, "tx_id", "timestamp", "merchant", "amount", "category")
    ranked = _rank(rows, by, [F.col("timestamp").desc(), F.col("tx_id").asc()], k)
    return ranked.select(*by, "rank", "tx_id", "timestamp", "merchant", "amount", "category")


def category_share_tiers(df: DataFrame, k: int = 5, red: float = 30.0, yellow: float = 20.0,
                         by: Sequence[str] | None = None) -> DataFrame:
    """The k categories with the largest share of spending, tiered red, yellow or green.

    Shares are taken against all of a key's categories before the limit.
    """
    by = keys(by)
    sums = (with_time_and_amount(df).where(F.col("category").isNotNull()).groupBy(*by, "category")
            .agg(F.sum("amount").alias("total_amount")))
    grand = sums.groupBy(*by).agg(F.sum("total_amount").alias("__grand"))
    shares = join_on(sums, grand.where(F.col("__grand") != 0), by).withColumn(
        "share_pct", 100.0 * F.col("total_amount").cast("double") / F.col("__grand").cast("double"))
    ranked = _rank(shares, by, [F.col("share_pct").desc(), F.col("category").asc()], k)
    tier = F.when(F.col("share_pct") > red, "red").when(F.col("share_pct") > yellow, "yellow").otherwise("green")
    return ranked.select(*by, "rank", "category", "total_amount", "share_pct", tier.alias("tier"))


def preview(df: DataFrame, n: int = 10, order: str = "timestamp", ascending: bool = True) -> DataFrame:
    """The first ``n`` rows in time order (either direction), ties broken by tx_id when present.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its
    own first ``n`` rows, so no full sort is needed.
    """
    key = F.col(order).asc_nulls_last() if ascending else F.col(order).desc_nulls_last()
    ties = [F.col("tx_id").asc()] if "tx_id" in df.columns else []
    return df.orderBy(key, *ties).limit(n)
