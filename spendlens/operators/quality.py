"""Data-quality rules, table constraints and dataset profiles.

Every rule becomes a ``count_if`` inside one aggregate, so a whole suite is a
single pass over the table; results are reshaped to one row per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import parse_amount, parse_event_time


@dataclass(frozen=True)
class Rule:
    """One expectation: ``unexpected`` is true for an offending row."""
    name: str
    column: str
    unexpected: Column


def not_null(column: str) -> Rule:
    return Rule("not_null", column, F.col(column).isNull())


def between(column: str, lo: float, hi: float) -> Rule:
    c = F.col(column)
    return Rule("between", column, c.isNotNull() & ~c.between(lo, hi))


def in_set(column: str, values: Sequence[str]) -> Rule:
    c = F.col(column)
    return Rule("in_set", column, c.isNotNull() & ~c.isin(list(values)))


def matches(column: str, pattern: str) -> Rule:
    c = F.col(column)
    return Rule("matches", column, c.isNotNull() & ~c.rlike(pattern))


def transaction_rules() -> list[Rule]:
    """The transaction rule suite: required fields, amount range, currency set and code pattern."""
    return [
        not_null("tx_id"), not_null("timestamp"), not_null("amount"),
        between("amount", -1_000_000, 1_000_000),
        in_set("currency", ["USD", "EUR", "GBP"]),
        matches("mcc", r"\A[0-9]{4}\z"),
    ]


def validate(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per rule (rule, column_name, unexpected_count, success) plus a ``suite`` row."""
    rules = transaction_rules() if rules is None else list(rules)
    counts = df.agg(*[F.count_if(r.unexpected).alias(f"__r{i}") for i, r in enumerate(rules)])
    per_rule = counts.select(F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.column).alias("column_name"),
                 F.col(f"__r{i}").alias("unexpected_count")) for i, r in enumerate(rules)])).alias("r")
    ).select("r.*").withColumn("success", F.col("unexpected_count") == 0)
    suite = per_rule.agg(F.lit("suite").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                         F.count_if(~F.col("success")).alias("unexpected_count"),
                         F.bool_and("success").alias("success"))
    return per_rule.unionByName(suite)


def landing_reasons() -> Column:
    """Why a landing row, all text, breaks the transaction rules: names of the broken ones, in this order."""
    amount = parse_amount("amount")
    broken = {
        "missing_tx_id": F.col("tx_id").isNull(),
        "bad_timestamp": parse_event_time("timestamp").isNull(),
        "bad_amount": amount.isNull(),
        "amount_range": ~amount.between(-1_000_000, 1_000_000),
        "unknown_currency": ~F.col("currency").isin("USD", "EUR", "GBP"),
        "bad_mcc": ~F.col("mcc").rlike(r"\A[0-9]{4}\z"),
    }
    return F.array_compact(F.array(*[F.when(is_broken, F.lit(name)) for name, is_broken in broken.items()]))


# Warehouse column length limits, in characters.
LENGTH_LIMITS = {"tx_id": 50, "currency": 3, "merchant": 255, "mcc": 4, "account_id": 50, "city": 100,
                 "state": 2, "channel": 20, "category": 50, "subcategory": 50}


def table_constraints(df: DataFrame, key: str = "tx_id", limits: dict[str, int] | None = None) -> DataFrame:
    """Key uniqueness, key presence and length limits: one row per check with its violation count."""
    limits = LENGTH_LIMITS if limits is None else limits
    dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
           .agg(F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("bigint").alias("v"))
           .select(F.lit("unique").alias("constraint_type"), F.lit(key).alias("column_name"),
                   F.lit(None).cast("int").alias("max_length"), F.col("v").alias("violations")))
    checks = [F.struct(F.lit("not_null").alias("constraint_type"), F.lit(key).alias("column_name"),
                       F.lit(None).cast("int").alias("max_length"),
                       F.count_if(F.col(key).isNull()).alias("violations"))]
    for col, limit in limits.items():
        checks.append(F.struct(F.lit("max_length").alias("constraint_type"), F.lit(col).alias("column_name"),
                               F.lit(limit).cast("int").alias("max_length"),
                               F.count_if(F.char_length(col) > limit).alias("violations")))
    rest = df.agg(F.array(*checks).alias("c")).select(F.explode("c").alias("c")).select("c.*")
    return dup.unionByName(rest)


def dataset_profile(df: DataFrame, numeric: Sequence[str] = ("amount", "normalized_amount"),
                    time_col: str = "timestamp") -> DataFrame:
    """Rows, columns and time span, with null count, mean, deviation, min and max per numeric column."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min(time_col).alias("first_timestamp"),
            F.max(time_col).alias("last_timestamp")]
    for i, c in enumerate(numeric):
        v = F.col(c)
        aggs += [F.count_if(v.isNull()).alias(f"__null{i}"), (F.sum(v).cast("double") / F.count(v)).alias(f"__mean{i}"),
                 F.stddev_samp(v.cast("double")).alias(f"__std{i}"), F.min(v).cast("double").alias(f"__min{i}"),
                 F.max(v).cast("double").alias(f"__max{i}")]
    one = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__null{i}").alias("null_count"),
                                 F.col(f"__mean{i}").alias("mean"), F.col(f"__std{i}").alias("std"),
                                 F.col(f"__min{i}").alias("min_value"), F.col(f"__max{i}").alias("max_value"))
                        for i, c in enumerate(numeric)])
    return one.select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"), "first_timestamp",
                      "last_timestamp", F.explode(per_col).alias("p")).select(
        "p.column_name", "n_rows", "n_columns", "first_timestamp", "last_timestamp", "p.null_count", "p.mean",
        "p.std", "p.min_value", "p.max_value")
