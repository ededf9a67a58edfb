"""Tables derived from the ledger and kept in storage: laws across runs, and planted answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators.account_features import account_features
from spendlens.operators.drift import input_drift
from spendlens.operators.history import books_at, transaction_versions
from spendlens.operators.running import running_totals
from spendlens.plans import stored
from spendlens.sources.release import Release, read_release
from spendlens.sources.tables import LANDING_SCHEMA, read_landing, read_ledger, read_table

ROW = "tx_id string, timestamp string, amount decimal(15,2), account_id string, merchant string, category string"


def rows(spark, *values):
    """Made-up transactions."""
    return spark.createDataFrame([tuple(v) + (None,) * (6 - len(v)) for v in values], ROW.replace("amount decimal(15,2)", "amount double")) \
        .withColumns({"timestamp": F.col("timestamp").cast("timestamp_ntz"), "amount": F.col("amount").cast("decimal(15,2)")})


@pytest.fixture(scope="module")
def series(spark):
    """Made-up daily series of four accounts: long with a weekly wave, short, a single date, and without a name."""
    lengths = {"a": 400, "b": 2, "c": 1, None: 60}
    days = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=i), 50 + 20 * float(np.sin(2 * np.pi * i / 7))) for k, n in lengths.items() for i in range(n)]
    return spark.createDataFrame(days, "account_id string, date date, y double")


def test_later_transactions_never_change_features(spark, sf0001):
    ledger, day = read_ledger(spark, sf0001), "2024-02-01"
    past = account_features(ledger.where(f"timestamp < '{day}'")).where(f"date < '{day}'")
    assert past.count() > 1000 and past.exceptAll(account_features(ledger)).isEmpty()


def test_merchants_count_once_while_their_visits_overlap(spark):
    visits = rows(spark, ("1", "2024-01-01", 1.0, "a", "x"), ("2", "2024-01-01", 1.0, "a", "x"), ("3", "2024-01-20", 1.0, "a", "x"),
                  ("4", "2024-01-25", 1.0, "a", "y"), ("5", "2024-03-10", 1.0, "a", None))
    got = {str(r.date)[5:]: r.merchants_30d for r in account_features(visits).collect()}
    assert [got[d] for d in ("01-02", "01-20", "01-26", "02-19", "02-20", "02-24", "02-25", "03-11")] == [1, 1, 2, 2, 1, 1, 0, 0]


def test_one_version_is_valid_at_any_instant(spark, sf0001):
    versions = transaction_versions(read_ledger(spark, sf0001), read_landing(spark, sf0001)).cache()
    assert versions.where("version > 1").count() > 0
    arrived = versions.groupBy("tx_id").agg(F.min("valid_from").alias("first"))
    for instant in ("2024-06-30 12:00:00", "2024-11-15 00:00:00", "2030-01-01 00:00:00"):
        books = books_at(versions, instant)
        assert books.count() == books.select("tx_id").distinct().count() == arrived.where(f"first <= '{instant}'").count()


def test_second_load_keeps_every_key(spark, sf0001, tmp_path):
    root, ledger, accounts = str(tmp_path), read_ledger(spark, sf0001), read_table(spark, sf0001, "accounts")
    some = ledger.where("pmod(xxhash64(merchant), 3) = 0 and account_id > 'acc_0000000005'")
    stored.load_star_schema(spark, root, some, accounts.limit(5))
    before = read_release(spark, root)
    facts = stored.load_star_schema(spark, root, ledger, accounts)
    after = read_release(spark, root)
    for name, member in (("account", "account_id"), ("merchant", "normalized_merchant"), ("category", "category")):
        key = f"{name}_key"
        kept = before[name].select(key, member)
        assert kept.count() > 1 and kept.exceptAll(after[name].select(key, member)).isEmpty()
        assert after[name].count() == after[name].select(key).distinct().count() == after[name].select(member).distinct().count()
        assert facts.join(after[name], key, "left_anti").isEmpty()
    assert facts.join(after["date"], "date_key", "left_anti").isEmpty() and facts.count() == ledger.count()
    named = facts.join(after["account"], "account_key").join(ledger.withColumnRenamed("account_id", "own"), "tx_id")
    assert named.count() == ledger.count() and named.where("not own <=> account_id").isEmpty()
    assert after["account"].where("persona is not null").count() == accounts.where("persona is not null").count()


def test_readers_see_whole_releases(spark, tmp_path):
    def release(n: int, publish: bool) -> None:
        new = Release(spark, str(tmp_path))
        for name in ("a", "b"):
            new.write(name, spark.range(n))
        if publish:
            new.publish()

    release(1, True)
    release(2, False)
    assert {k: v.count() for k, v in read_release(spark, str(tmp_path)).items()} == {"a": 1, "b": 1}
    release(3, True)
    assert {k: v.count() for k, v in read_release(spark, str(tmp_path)).items()} == {"a": 3, "b": 3}


def test_second_erasure_erases_nothing(spark, odd, tmp_path):
    listed = read_table(spark, odd, "accounts").where("account_id is not null").orderBy("account_id").limit(3).select("account_id")
    first = stored.erase_accounts(spark, odd, listed, str(tmp_path)).collect()
    again = stored.erase_accounts(spark, odd, listed, str(tmp_path)).collect()
    assert all(r.rows_erased > 0 for r in first if r.table_name != "model_runs")
    assert [(r.table_name, r.rows_after, 0) for r in first] == [(r.table_name, r.rows_before, r.rows_erased) for r in again]


def test_unnamed_copies_of_erased_transactions_go_too(spark):
    tables = {"x": rows(spark, ("1", None, 1.0, "a"), ("2", None, 1.0, "b"), (None, None, 1.0, None)),
              "y": rows(spark, ("1", None, 1.0, None), ("1", None, 1.0, None), ("1", None, 1.0, "b"), ("2", None, 1.0, None))}
    left = stored.erase(tables, spark.createDataFrame([("a",), (None,)], "account_id string"))
    assert {k: sorted((str(r.tx_id), str(r.account_id)) for r in t.collect()) for k, t in left.items()} == {
        "x": [("2", "b"), ("None", "None")], "y": [("1", "b"), ("2", "None")]}


def test_accepted_and_quarantined_rows_are_all_rows(spark, odd, tmp_path):
    landing = read_landing(spark, odd)
    failing, accepted = stored.quarantine_rows(landing, str(tmp_path))
    both = failing.select(landing.columns).union(accepted.select(landing.columns))
    assert both.exceptAll(landing).isEmpty() and landing.exceptAll(both).isEmpty()
    assert failing.count() > 0 and accepted.count() > 0
    none = spark.createDataFrame([], LANDING_SCHEMA)
    assert [t.count() for t in stored.quarantine_rows(none, str(tmp_path / "none"))] == [0, 0]


def test_drift_between_planted_distributions(spark):
    old = rows(spark, *[(str(i), "2024-01-01 10:00:00", float(i), "a", None, "food") for i in range(10)])
    new = rows(spark, *[(str(i), "2024-01-01 10:00:00", i + 5.0, "a", None, None if i < 2 else "food") for i in range(10)])
    got = {r.feature: r.drift for r in input_drift(old, new).collect()}
    assert {k: round(v, 9) for k, v in got.items()} == {"amount": 0.5, "hour": 0.0, "weekday": 0.0, "category": 0.2}
    empty = input_drift(old, new.limit(0)).collect()
    assert len(empty) == 4 and all(r.drift is None and r.new_rows == 0 and r.baseline_rows == 10 for r in empty)


def test_running_totals_over_many_ranges(spark):
    df = spark.range(1000).select(F.expr("id * 37 % 1000").alias("v")).repartition(5)
    assert running_totals(df, ["v"], {"total": F.col("v"), "rank": F.lit(1)}).where("total != v * (v + 1) / 2 or rank != v + 1").isEmpty()


def test_only_rows_without_account_are_matched_by_transaction(spark):
    rows = spark.createDataFrame([("1", "a"), ("1", None), ("2", None), (None, None), ("3", "b"), ("3", "b")], "tx_id string, account_id string")
    left = stored.erase({"ledger": rows}, spark.createDataFrame([("a",)], "account_id string"))["ledger"]
    assert sorted(map(str, left.collect())) == sorted(map(str, rows.where("tx_id is null or tx_id != '1'").collect()))
    joins = [line for line in left._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftAnti" in line]
    assert joins and not any("isnull(account_id" in line for line in joins)  # else all rows are shuffled by tx_id
