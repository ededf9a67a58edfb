"""The scheduled daily run: every stage in a fixed order, with a status row per stage.

Order: ingest landing rows into the raw zone, build the curated zone from it,
load the warehouse table, register the analytic views, train the anomaly model
on that table (recorded in the runs table) and store the same model's
predictions. A failed stage is recorded and the stages that depend on it are skipped.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans import anomaly, etl
from spendlens.session import new_workspace
from spendlens.sources import warehouse
from spendlens.sources.tables import read_landing, read_ledger


def daily_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily pipeline over the given tables; one row per stage (stage, status, rows, seconds)."""
    ws = new_workspace(spark, "daily")
    landing = read_landing(spark, tables_dir)
    ledger = read_ledger(spark, tables_dir)
    table = "spendlens_daily_" + ws.rsplit("-", 1)[-1]

    def ingest():
        etl.ingest_landing(landing, f"{ws}/raw")
        return spark.read.parquet(f"{ws}/raw").count()

    def transform():
        # The raw zone holds parsed times; the rules for cleaning read them as text.
        raw = spark.read.parquet(f"{ws}/raw").withColumn("timestamp", F.col("timestamp").cast("string"))
        return etl.write_curated(etl.curate(raw.select(*landing.columns)), f"{ws}/curated").count()

    def load():
        warehouse.create_table_if_absent(spark, table, f"{ws}/warehouse")
        warehouse.load_if_empty(spark, table, ledger)
        spark.catalog.refreshTable(table)
        return spark.table(table).count()

    def views():
        return len(etl.register_views(spark, spark.table(table)))

    trained = []

    def train():
        trained.extend(anomaly.train_scheduled_model(spark.table(table)))
        return anomaly.record_training(*trained, f"{ws}/runs").first()["rows"]

    def predict():
        return anomaly.store_predictions(spark.table(table), trained[1], f"{ws}/predictions").count()

    stages = [("ingest", ingest, []), ("transform", transform, ["ingest"]), ("warehouse_load", load, []),
              ("analytic_views", views, ["warehouse_load"]), ("train_models", train, ["warehouse_load"]),
              ("store_predictions", predict, ["train_models"])]
    status: dict[str, str] = {}
    rows = []
    for name, run, needs in stages:
        if any(status.get(n) != "success" for n in needs):
            status[name] = "skipped"
            rows.append((name, "skipped", None, 0.0))
            continue
        start = time.time()
        try:
            count = run()
            status[name] = "success"
            rows.append((name, "success", int(count), time.time() - start))
        except Exception:  # a failed stage is reported; dependants are skipped
            logging.getLogger(__name__).exception("daily run: stage %s failed", name)
            status[name] = "failure"
            rows.append((name, "failure", None, time.time() - start))
    return spark.createDataFrame(rows, "stage string, status string, rows bigint, seconds double")
