"""Quality of landing files per sender: unusable values, repeats, re-sends, late rows, merchant-name drift.

The sender is the first folder below ``incoming/`` in a landing file's path.
Everything is one or two grouped aggregates; the ledger ids for re-send
detection and the merchant directory are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import parse_amount, parse_event_time


def sender(landing_file: str = "landing_file") -> Column:
    """``bank_a`` from ``incoming/bank_a/20241004/000_00000.csv``."""
    return F.regexp_extract(F.col(landing_file), r"^incoming/([^/]+)/", 1)


def landing_quality(landing: DataFrame, ledger: DataFrame, late_days: int = 3) -> DataFrame:
    """Per sender and landing date: rows, unusable amounts and times, missing ids, exact repeats
    within a file, re-sends of ledger ids (and how many change the amount), late and future rows."""
    text_cols = [c for c in landing.columns]
    counted = landing.groupBy(*text_cols).agg(F.count(F.lit(1)).alias("__copies"))
    rows = counted.select("*", parse_amount("amount").alias("__amt"), parse_event_time("timestamp").alias("__ts"),
                          sender().alias("sender"), F.to_date("landed_at").alias("landing_date"))
    known = ledger.select(F.col("tx_id").alias("__lid"), F.col("amount").alias("__lamt"))
    j = rows.join(known, rows["tx_id"] == known["__lid"], "left")
    copies = F.col("__copies")
    late = F.col("__ts") < F.col("landed_at") - F.expr(f"INTERVAL {late_days} DAYS")
    return j.groupBy("sender", "landing_date").agg(
        F.sum(copies).alias("rows"),
        F.sum(F.when(F.col("__amt").isNull(), copies).otherwise(0)).alias("unusable_amount"),
        F.sum(F.when(F.col("__ts").isNull(), copies).otherwise(0)).alias("unusable_time"),
        F.sum(F.when(F.col("tx_id").isNull(), copies).otherwise(0)).alias("missing_tx_id"),
        F.sum(copies - 1).alias("repeated_in_file"),
        F.sum(F.when(F.col("__lid").isNotNull(), copies).otherwise(0)).alias("ledger_resends"),
        F.sum(F.when(F.col("__lid").isNotNull() & F.col("__amt").isNotNull() & (F.col("__amt") != F.col("__lamt")),
                     copies).otherwise(0)).alias("corrected_amounts"),
        F.sum(F.when(late, copies).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("__ts") > F.col("landed_at"), copies).otherwise(0)).alias("future_rows"))


def merchant_key(c) -> Column:
    """Merchant text trimmed, lower-cased and without a trailing store number (`` #1234``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"\s*#[0-9]+\s*$", "")))


def merchant_match_rate(landing: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per sender: rows with a merchant, the share matching a directory name exactly, and the share
    matching after trimming, lower-casing and dropping a store number."""
    names = merchants.select(F.col("merchant_name").alias("__exact")).distinct()
    keys_ = merchants.select(merchant_key("merchant_name").alias("__key")).distinct()
    rows = landing.where(F.col("merchant").isNotNull()).select(sender().alias("sender"), "merchant",
                                                               merchant_key("merchant").alias("__mkey"))
    j = (rows.join(names, rows["merchant"] == F.col("__exact"), "left")
         .join(keys_, F.col("__mkey") == F.col("__key"), "left"))
    n = F.count(F.lit(1))
    return j.groupBy("sender").agg(
        n.alias("rows_with_merchant"),
        (F.count("__exact") / n).alias("exact_match_rate"),
        (F.count("__key") / n).alias("normalized_match_rate"))
