"""Readers for the transaction tables stored as Parquet.

Every reader takes the folder that holds the tables as an argument; Catalyst
prunes columns and pushes filters into the Parquet scan, so callers select and
filter after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Warehouse transaction table: column names and types, in table order.
LEDGER_SCHEMA = T.StructType([
    T.StructField("tx_id", T.StringType(), False),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(15, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("mcc", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("is_recurring", T.BooleanType()),
    T.StructField("normalized_amount", T.DecimalType(15, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Landing rows: every value is text as delivered, plus the file it came in and its arrival time.
LANDING_TEXT_COLUMNS = ["tx_id", "timestamp", "amount", "currency", "merchant", "mcc", "account_id",
                        "city", "state", "channel", "category", "subcategory", "description",
                        "landing_file"]
LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LANDING_TEXT_COLUMNS]
    + [T.StructField("landed_at", T.TimestampNTZType())])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table by name from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger")


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows kept as a table: all text, plus landing_file and landed_at."""
    return read_table(spark, tables_dir, "raw_transactions")
