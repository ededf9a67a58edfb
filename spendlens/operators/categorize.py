"""Category assignment: merchant-code rules, directory lookup and model back-fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rules import COARSE_DEFAULT, coarse_category


def categorize_mcc(df: DataFrame) -> DataFrame:
    """Coarse category (grocery, transport, restaurant, other) from the merchant category code."""
    return df.select("tx_id", "mcc", coarse_category("mcc").alias("mcc_category"))


def merchant_directory_lookup(merchants: DataFrame) -> DataFrame:
    """One entry per exact merchant name: the one with the smallest merchant_id decides."""
    w = Window.partitionBy("merchant_name").orderBy("merchant_id")
    return (merchants.select("merchant_name", "merchant_id", "category")
            .withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select(F.col("merchant_name").alias("__name"), F.col("category").alias("__dir_category")))


def categorize_merchant(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Directory category by exact, case-sensitive merchant name; ``other`` when absent or NULL.

    No join strategy is forced: the directory is broadcast only while its bytes
    stay under the session's threshold, and beyond it busy merchants are split.
    """
    lookup = merchant_directory_lookup(merchants)
    j = df.join(lookup, df["merchant"] == lookup["__name"], "left")
    return j.select("tx_id", "merchant", "category",
                    F.coalesce(F.col("__dir_category"), F.lit(COARSE_DEFAULT)).alias("merchant_category"))
