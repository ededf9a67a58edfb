"""Landing, curated and warehouse jobs.

Jobs that write take their output folders below a fresh workspace in the
session's shared checkpoint folder (``spendlens.session.new_workspace``);
each returns the rows it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.formatting import count_with_commas, money_plain, money_with_commas
from spendlens.functions.rules import curated_category
from spendlens.models.merchant_classifier import relabel_other
from spendlens.operators import quality
from spendlens.functions.parsing import parse_event_time
from spendlens.operators.clean import clean_batch, conform, with_normalized_merchant
from spendlens.operators.filters import filter_transactions
from spendlens.operators.windows import count_within
from spendlens.session import new_workspace
from spendlens.sources import warehouse
from spendlens.sources.storage import read_latest, write_version
from spendlens.sources.tables import LEDGER_COLUMNS, read_landing, read_ledger, read_table

RAW_ZONE_COLUMNS = ["tx_id", "timestamp", "amount", "currency", "merchant", "mcc", "account_id", "city", "state",
                    "channel", "category", "subcategory", "description", "landing_file", "landed_at",
                    "ingestion_timestamp", "year", "month", "day"]
CURATED_COLUMNS = ["tx_id", "timestamp", "amount", "currency", "merchant", "mcc", "account_id", "city", "state",
                   "channel", "subcategory", "description", "landing_file", "landed_at", "normalized_merchant",
                   "category", "transaction_count", "is_recurring", "year", "month"]


def run_time() -> F.Column:
    """The job's start time as a literal, so every row of one run carries the same stamp."""
    return F.lit(dt.datetime.now().replace(tzinfo=None)).cast("timestamp_ntz")


def to_raw_zone(landing: DataFrame, ingested_at: F.Column) -> DataFrame:
    """Parsed event time, ingestion stamp and year/month/day partition columns; nothing dropped."""
    typed = landing.withColumn("timestamp", parse_event_time("timestamp"))
    ts = F.col("timestamp")
    return typed.select(*RAW_ZONE_COLUMNS[:15], ingested_at.alias("ingestion_timestamp"),
                        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))


def ingest_landing(landing: DataFrame, raw_zone: str) -> DataFrame:
    """Append landing rows to the raw zone, partitioned by year, month and day; returns this run's rows."""
    rows = to_raw_zone(landing, run_time())
    # One task, or a few for a heavy day, writes each date folder.
    rows.hint("rebalance", *map(F.col, ("year", "month", "day"))).write.mode("append").partitionBy("year", "month", "day").parquet(raw_zone)
    return rows


def ingest_raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the landing rows in a fresh raw zone and return the raw zone's rows."""
    raw_zone = new_workspace(spark, "raw-zone")
    ingest_landing(read_landing(spark, tables_dir), raw_zone)
    return spark.read.parquet(raw_zone).select(*RAW_ZONE_COLUMNS)


def curate(landing: DataFrame, recurring_days: int = 30) -> DataFrame:
    """Clean, deduplicate, categorise (rules, then model relabel of Other) and flag recurring charges.

    The recurring count spans all accounts, so one popular subscription price
    is a very large key; its days are counted in separate tasks.
    """
    # Stored once: the classifier and the recurring count each read it several times.
    kept = with_normalized_merchant(clean_batch(landing)).drop("category").checkpoint()
    labelled = kept.withColumn("category", curated_category("mcc"))
    relabelled = relabel_other(labelled)
    counted = count_within(relabelled, ["normalized_merchant", "amount"], "timestamp", recurring_days)
    return counted.select(*CURATED_COLUMNS[:-4], "transaction_count",
                          (F.col("transaction_count") >= 2).alias("is_recurring"),
                          F.year("timestamp").alias("year"), F.month("timestamp").alias("month"))


def transform_curated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a curated zone (Parquet by year and month) from the landing rows and return it."""
    curated_zone = new_workspace(spark, "curated-zone")
    return write_curated(curate(read_landing(spark, tables_dir)), curated_zone)


def write_curated(curated: DataFrame, curated_zone: str) -> DataFrame:
    """Replace the curated zone's contents: a new version partitioned by year and month, read back.

    Readers of the zone take its newest complete version, so the previous
    contents are superseded at once without being deleted.
    """
    write_version(curated, curated_zone, partition_by=["year", "month"])
    return read_latest(curated.sparkSession, curated_zone).select(*CURATED_COLUMNS)


def upsert(ledger: DataFrame, batch: DataFrame, merged_at: F.Column) -> DataFrame:
    """Merge a cleaned batch into the ledger by tx_id in one full outer join.

    Batch rows replace or insert; other ledger rows pass unchanged; replaced
    rows keep the ledger's is_recurring and inserted rows get false. ``merged_at``
    is the created_at of batch rows; it may read columns of the batch.
    """
    b = batch.select(*[F.col(c).alias(f"__b_{c}") for c in
                       ["tx_id", "timestamp", "amount", "currency", "merchant", "mcc", "account_id", "city",
                        "state", "channel", "category", "subcategory"]], merged_at.alias("__b_created_at"))
    j = ledger.join(b, ledger["tx_id"] == b["__b_tx_id"], "full_outer")
    from_batch = F.col("__b_tx_id").isNotNull()
    cols = []
    for c in LEDGER_COLUMNS:
        if c == "is_recurring":
            inserted = from_batch & F.col("tx_id").isNull()
            cols.append(F.when(inserted, F.lit(False)).otherwise(F.col("is_recurring")).alias(c))
        elif c == "normalized_amount":
            cols.append(F.when(from_batch, F.col("__b_amount")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(from_batch, F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*cols)


def ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned landing batch into a new version of the warehouse table and return it."""
    root = new_workspace(spark, "warehouse")
    merged = upsert(read_ledger(spark, tables_dir), clean_batch(read_landing(spark, tables_dir)), run_time())
    write_version(merged, root)
    return read_latest(spark, root)


def _table_name(workspace: str) -> str:
    return "spendlens_transactions_" + workspace.rsplit("-", 1)[-1]


def warehouse_create_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the typed warehouse table if absent, load the ledger only when it is empty, return its rows."""
    location = new_workspace(spark, "warehouse-table")
    table = _table_name(location)
    warehouse.create_table_if_absent(spark, table, location)
    warehouse.load_if_empty(spark, table, read_ledger(spark, tables_dir))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def warehouse_replace_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace every row of a warehouse table with the ledger rows and recount it."""
    location = new_workspace(spark, "warehouse-table")
    return warehouse.replace_rows(spark, _table_name(location), location, read_ledger(spark, tables_dir))


def sync_analytic_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the ledger into a new analytic copy stored in timestamp order; return the copy."""
    return warehouse.sync_analytic_copy(read_ledger(spark, tables_dir), new_workspace(spark, "analytic-copy"))


def validate_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the analytic copy and compare its row count with the ledger's."""
    ledger = read_ledger(spark, tables_dir)
    copy = warehouse.sync_analytic_copy(ledger, new_workspace(spark, "analytic-copy"))
    return warehouse.validate_sync(ledger, copy)


def load_first_source(spark: SparkSession, tables_dir: str, analytic_copy: str | None = None) -> DataFrame:
    """Rows of the first usable source: analytic copy, warehouse ledger, then conformed landing rows."""
    copy_root = analytic_copy or new_workspace(spark, "analytic-copy")
    _, df = warehouse.load_first_source([
        ("analytic_copy", lambda: read_latest(spark, copy_root)),
        ("ledger", lambda: read_ledger(spark, tables_dir)),
        ("landing", lambda: conform(read_landing(spark, tables_dir)).withColumn(
            "created_at", F.lit(None).cast("timestamp_ntz"))),
    ])
    return df.select(*LEDGER_COLUMNS)


def export_filtered(df: DataFrame, folder: str) -> DataFrame:
    """Write the rows and a three-line summary as CSV with headers; return the summary."""
    df.write.option("header", True).mode("errorifexists").csv(f"{folder}/transactions")
    s = df.agg(F.sum("amount").alias("t"), F.count(F.lit(1)).alias("n"), F.avg("amount").alias("m"))
    summary = s.select(F.explode(F.array(
        F.struct(F.lit("Total Spending").alias("metric"),
                 money_with_commas(F.coalesce(F.col("t"), F.lit(0))).alias("value")),
        F.struct(F.lit("Total Transactions").alias("metric"), count_with_commas("n").alias("value")),
        F.struct(F.lit("Average Transaction").alias("metric"),
                 money_plain(F.coalesce(F.col("t") / F.col("n"), F.lit(0))).alias("value")))).alias("r")
    ).select("r.*")
    summary.coalesce(1).write.option("header", True).mode("errorifexists").csv(f"{folder}/summary")
    return summary


def export_filtered_csv(spark: SparkSession, tables_dir: str, start: str = "2024-01-01",
                        end: str = "2024-06-30", min_amount: float = 0, max_amount: float = 1000) -> DataFrame:
    """Export ledger rows from ``start`` to ``end`` with amounts in range (any category), plus the summary."""
    rows = filter_transactions(read_ledger(spark, tables_dir), start, end, "All", min_amount, max_amount)
    folder = new_workspace(spark, "export")
    export_filtered(rows, folder)
    return spark.read.option("header", True).schema("metric string, value string").csv(f"{folder}/summary")


def conform_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows in the warehouse shape, nothing dropped."""
    return conform(read_landing(spark, tables_dir))


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate(read_ledger(spark, tables_dir))


def table_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_constraints(read_landing(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dataset_profile(read_ledger(spark, tables_dir))


def data_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability, row count and event-time range of the ledger and the landing rows."""
    parts = []
    for name, time_expr in (("ledger", F.col("timestamp")), ("raw_transactions", parse_event_time("timestamp"))):
        try:
            df = read_table(spark, tables_dir, name)
            parts.append(df.agg(F.lit(name).alias("source"), F.lit(True).alias("available"),
                                F.count(F.lit(1)).alias("row_count"), F.min(time_expr).alias("first_timestamp"),
                                F.max(time_expr).alias("last_timestamp")))
        except Exception:  # an unreadable source is reported, not raised
            parts.append(spark.createDataFrame(
                [(name, False, 0, None, None)],
                "source string, available boolean, row_count bigint, first_timestamp timestamp_ntz, "
                "last_timestamp timestamp_ntz"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Refunds per channel: the statement that runs when the user gives none.
DEFAULT_ANALYTICS_SQL = """
SELECT coalesce(channel, 'unknown') AS channel,
       count_if(amount < 0) AS refunds,
       count_if(amount < 0) / count(amount) AS refund_rate,
       -coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS refunded
FROM transactions
GROUP BY ALL
"""


def register_views(spark: SparkSession, ledger: DataFrame) -> list[str]:
    """Register the transaction table and its analytic views as temporary views."""
    from spendlens.operators import rollups
    from spendlens.operators.features import ml_features_view

    views = {
        "transactions": ledger,
        "daily_spending": rollups.daily_spending(ledger, []),
        "weekly_spending": rollups.weekly_spending(ledger, []),
        "monthly_spending": rollups.monthly_spending(ledger, []),
        "category_analytics": rollups.category_analytics(ledger, []),
        "ml_features": ml_features_view(ledger, ["account_id"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_analytics_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_ANALYTICS_SQL) -> DataFrame:
    """Run a user's SQL statement against the transaction table and its views."""
    register_views(spark, read_ledger(spark, tables_dir))
    return spark.sql(sql)


def landing_quality_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and landing date: unusable values, repeats, re-sends, corrected amounts, late and future rows."""
    from spendlens.operators.landing_quality import landing_quality

    return landing_quality(read_landing(spark, tables_dir), read_ledger(spark, tables_dir))


def merchant_directory_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender, how often landing merchant text matches the directory exactly and after normalising."""
    from spendlens.operators.landing_quality import merchant_match_rate

    return merchant_match_rate(read_landing(spark, tables_dir), read_table(spark, tables_dir, "merchants"))
