"""Jobs that keep derived tables in storage: quarantine, features, history, totals, star schema and erasure.

Each job writes below ``root``, by default a fresh folder in the session's
shared checkpoint folder, and returns what its readers see. Given the same
``root`` again, the star schema keeps its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.parsing import normalize_merchant
from spendlens.operators import history
from spendlens.operators.account_features import account_features
from spendlens.operators.clean import drop_incomplete, keep_latest_per_id, parse_landing
from spendlens.operators.drift import input_drift
from spendlens.operators.quality import landing_reasons
from spendlens.plans.etl import run_time, upsert
from spendlens.session import new_workspace
from spendlens.sources.release import Release, read_release
from spendlens.sources.storage import read_latest, write_version
from spendlens.sources.tables import read_landing, read_ledger, read_table


def quarantine_rows(landing: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """(failing rows with their reasons, accepted rows), stored at ``root`` by one write that checks each row once."""
    checked = landing.withColumn("reasons", landing_reasons())
    checked = checked.withColumn("is_quarantined", F.size("reasons") > 0)
    write_version(checked, root, partition_by=["is_quarantined"])
    stored = read_latest(landing.sparkSession, root, checked.schema)
    return (stored.where("is_quarantined").drop("is_quarantined"),
            stored.where("not is_quarantined").drop("is_quarantined", "reasons"))


def quarantine_landing_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Set aside landing rows that break a transaction rule, each with all its reasons."""
    failing, _ = quarantine_rows(read_landing(spark, tables_dir), root or new_workspace(spark, "quarantine"))
    return failing.select("tx_id", "timestamp", "amount", "currency", "mcc", "account_id", "landing_file", "landed_at", "reasons")


def account_feature_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every account's features per day, sorted so that a lookup by account and date reads few row groups."""
    root = root or new_workspace(spark, "account-features")
    write_version(account_features(read_ledger(spark, tables_dir)), root)
    return read_latest(spark, root)


def transaction_version_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every version of each transaction with the period in which it was valid."""
    root = root or new_workspace(spark, "transaction-versions")
    write_version(history.transaction_versions(read_ledger(spark, tables_dir), read_landing(spark, tables_dir)), root)
    return read_latest(spark, root)


def monthly_totals_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store monthly totals of the ledger, merge the landing batch and bring the touched account months up to date."""
    root = root or new_workspace(spark, "monthly-totals")
    ledger = read_ledger(spark, tables_dir)
    write_version(history.monthly_category_totals(ledger), f"{root}/totals")
    batch = keep_latest_per_id(drop_incomplete(parse_landing(read_landing(spark, tables_dir))),
                               ties=["amount", "account_id", "category"]).checkpoint()
    write_version(upsert(ledger, batch, run_time()), f"{root}/ledger")
    touched = history.touched_months(ledger, batch).checkpoint()
    if not touched.isEmpty():
        write_version(history.refreshed_totals(read_latest(spark, f"{root}/totals"), read_latest(spark, f"{root}/ledger"), touched),
                      f"{root}/totals")
    totals = read_latest(spark, f"{root}/totals")
    refreshed = "refreshed" if "refreshed" in totals.columns else F.lit(False).alias("refreshed")
    return totals.select(*history.TOTAL_KEYS, "total_amount", "transaction_count", refreshed)


def input_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, how far new transactions have drifted from the ledger that the anomaly models learn from."""
    ledger = read_ledger(spark, tables_dir)
    new = keep_latest_per_id(drop_incomplete(parse_landing(read_landing(spark, tables_dir))), ties=["amount", "category"])
    return input_drift(ledger.where("timestamp is not null and amount is not null"), new.join(ledger.select("tx_id"), "tx_id", "left_anti"))


def keyed_members(known: DataFrame | None, members: DataFrame, member: str, key: str) -> DataFrame:
    """(key, member): every known member keeps its key and each new one gets a larger one; NULL has -1.

    Tasks hand out keys on their own, so keys are unique but not consecutive.
    """
    spark = members.sparkSession
    if known is None:
        known = spark.createDataFrame([(-1, None)], f"{key} long, {member} string")
    known = known.select(key, member)
    new = members.where(F.col(member).isNotNull()).select(member).distinct().join(known, member, "left_anti")
    last = F.lit(max(0, known.agg(F.max(key)).first()[0]))
    return known.union(new.select((last + 1 + F.monotonically_increasing_id()).alias(key), member))


def load_star_schema(spark: SparkSession, root: str, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Write the dimensions and the fact table as one release at ``root``; returns the facts."""
    before, release = read_release(spark, root), Release(spark, root)
    facts = ledger.withColumn("normalized_merchant", normalize_merchant("merchant"))
    day = F.to_date("timestamp")
    date_key = F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(-1))
    release.write("date", facts.select(date_key.alias("date_key"), day.alias("date")).distinct()
                  .unionByName(spark.createDataFrame([(-1, None)], "date_key int, date date")).distinct()
                  .select("*", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
                          (F.weekday("date") + 1).alias("weekday")))
    details = accounts.groupBy("account_id").agg(F.min(F.struct("persona", "base_currency", "status")).alias("d"))
    members = {"account_id": ("account", accounts.select("account_id").union(ledger.select("account_id"))),
               "normalized_merchant": ("merchant", facts), "category": ("category", facts)}
    for member, (name, rows) in members.items():
        key = f"{name}_key"
        dimension = keyed_members(before.get(name), rows, member, key)
        if name == "account":
            dimension = dimension.join(details, member, "left").select(key, member, "d.*")
        stored = release.write(name, dimension)
        facts = facts.join(stored.where(f"{key} > 0").select(member, key), member, "left").withColumn(key, F.coalesce(key, F.lit(-1)))
    stored = release.write("transactions", facts.select(
        "tx_id", date_key.cast("int").alias("date_key"), "account_key", "merchant_key", "category_key", "amount"))
    release.publish()
    return stored


def star_schema_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the star schema from the ledger and the accounts; a later load into the same ``root`` keeps all keys."""
    return load_star_schema(spark, root or new_workspace(spark, "star-schema"), read_ledger(spark, tables_dir),
                            read_table(spark, tables_dir, "accounts"))


def erase(tables: dict[str, DataFrame], listed: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the rows of the ``listed`` accounts (account_id).

    Of transactions without an account, those go whose tx_id occurs on a row of
    a listed account in any of the tables: they are copies of it.
    """
    listed = listed.where("account_id is not null").select("account_id").distinct()
    with_ids = [t.select("tx_id", "account_id").where("tx_id is not null") for t in tables.values() if "tx_id" in t.columns]
    ids = with_ids[0]
    for more in with_ids[1:]:
        ids = ids.union(more)
    # Rows without an account are few: only their ids are looked up.
    copies = (ids.where("account_id is null").select("tx_id").distinct()
              .join(ids.join(listed, "account_id", "left_semi").select("tx_id"), "tx_id", "left_semi")).checkpoint()
    left = {}
    for name, table in tables.items():
        left[name] = table.join(listed, "account_id", "left_anti").select(*table.columns)
        if "tx_id" in table.columns:
            unnamed = table.where("account_id is null").join(copies, "tx_id", "left_anti").select(*table.columns)
            left[name] = left[name].where("account_id is not null").union(unnamed)
    return left


ACCOUNT_TABLES = ("accounts", "ledger", "raw_transactions", "model_runs")


def erase_accounts(spark: SparkSession, tables_dir: str, listed: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Write all tables that hold account data anew without the ``listed`` accounts and publish them together.

    By default closed accounts are erased. Returns the rows per table before
    and after; raises, and publishes nothing, when a row of a listed account is left.
    """
    root = root or new_workspace(spark, "erased")
    tables = read_release(spark, root) or {name: read_table(spark, tables_dir, name) for name in ACCOUNT_TABLES}
    listed = (tables["accounts"].where("status = 'closed'") if listed is None else listed).select("account_id").distinct()
    # Read back from files, whose size tells Spark that a short list needs no shuffle of the tables.
    listed = spark.read.schema(listed.schema).parquet(write_version(listed, new_workspace(spark, "erasure-list")))
    release, report = Release(spark, root), []
    for name, rows in erase(tables, listed).items():
        stored = release.write(name, rows)
        if not stored.join(listed, "account_id", "left_semi").isEmpty():
            raise RuntimeError(f"rows of erased accounts are left in {name}")
        before, after = tables[name].count(), stored.count()
        report.append((name, before, before - after, after))
    release.publish()
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
