"""Bucketed windows and distributed rank selection equal their plain definitions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.operators.quantiles import exact_median, kth_smallest, percentile_linear
from spendlens.operators.windows import count_within, with_trailing_rows


def _rows(spark, n=600, seed=7):
    # Made-up transactions: one hot account, sparse accounts, ties in time and a NULL account.
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        acc = rng.choice(["hot"] * 6 + ["a", "b", None])
        ts = base + dt.timedelta(hours=rng.choice([0, 0, 5, 30, 200, 700, 1500]) + rng.randint(0, 3000))
        rows.append((f"t{i:05d}", acc, ts, float(rng.choice([9.99, 9.99, 15.0, 42.5, rng.random() * 100]))))
    return spark.createDataFrame(rows, "tx_id string, account_id string, timestamp timestamp_ntz, amount double")


def test_trailing_rows_match_plain_window(spark):
    df = _rows(spark)
    out = with_trailing_rows(df, ["account_id"], ["timestamp", "tx_id"], 6,
                             {"m": lambda w: F.avg("amount").over(w.rowsBetween(-6, 0)),
                              "p": lambda w: F.lag("amount", 1).over(w)}, carried=["amount"], target_rows=3)
    w = Window.partitionBy("account_id").orderBy("timestamp", "tx_id")
    plain = df.select("tx_id", F.avg("amount").over(w.rowsBetween(-6, 0)).alias("m"),
                      F.lag("amount", 1).over(w).alias("p"))
    got = {r["tx_id"]: (r["m"], r["p"]) for r in out.select("tx_id", "m", "p").collect()}
    want = {r["tx_id"]: (r["m"], r["p"]) for r in plain.collect()}
    assert got.keys() == want.keys()
    for k, (m, p) in want.items():
        assert np.isclose(got[k][0], m) and got[k][1] == p


def test_trailing_rows_with_day_buckets(spark):
    df = _rows(spark, 300, seed=11)
    out = with_trailing_rows(df, ["account_id"], ["timestamp", "tx_id"], 2,
                             {"s": lambda w: F.sum("amount").over(w.rowsBetween(-2, 0))}, carried=["amount"],
                             bucket=F.to_date("timestamp"))
    w = Window.partitionBy("account_id").orderBy("timestamp", "tx_id")
    want = {r["tx_id"]: r["s"] for r in df.select("tx_id", F.sum("amount").over(w.rowsBetween(-2, 0)).alias("s")).collect()}
    got = {r["tx_id"]: r["s"] for r in out.select("tx_id", "s").collect()}
    assert got.keys() == want.keys() and all(np.isclose(got[k], v) for k, v in want.items())


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_count_within_matches_brute_force(spark, reuse):
    # With a repeated row and keys spread over many days; results must not rest on reused exchanges.
    df = _rows(spark, 400)
    df = df.union(df.limit(1))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    got = {r["tx_id"]: r["c"] for r in
           count_within(df, ["account_id", "amount"], "timestamp", 30, "c").collect()}
    spark.conf.unset("spark.sql.exchange.reuse")
    rows = df.collect()
    span = dt.timedelta(days=30)
    for r in rows:
        want = sum(1 for o in rows if o["account_id"] == r["account_id"] and o["amount"] == r["amount"]
                   and abs(o["timestamp"] - r["timestamp"]) <= span)
        assert got[r["tx_id"]] == want


def test_exact_median_matches_numpy(spark):
    df = _rows(spark, 301)
    got = {r["account_id"]: r["median"] for r in exact_median(df, ["account_id"], "amount").collect()}
    for acc in got:
        vals = [r["amount"] for r in df.collect() if r["account_id"] == acc]
        assert np.isclose(got[acc], np.median(vals))


def test_kth_smallest_by_group_with_tiebreak(spark):
    df = _rows(spark, 500)
    ks = spark.createDataFrame([("hot", 17), ("a", 1), ("b", 3)], "account_id string, k long")
    got = {r["account_id"]: (r["kth_value"], r["kth_tx_id"])
           for r in kth_smallest(df, "amount", ks, by=["account_id"], tiebreak=["tx_id"], buckets=8,
                                 max_candidates=5).collect()}
    for acc, k in [("hot", 17), ("a", 1), ("b", 3)]:
        ordered = sorted((r["amount"], r["tx_id"]) for r in df.collect() if r["account_id"] == acc)
        assert got[acc] == ordered[k - 1]


def test_percentile_linear_matches_numpy(spark):
    df = _rows(spark, 257)
    vals = [r["amount"] for r in df.collect()]
    for q in (0.5, 0.9, 0.95):
        assert np.isclose(percentile_linear(df, "amount", q), np.percentile(vals, 100 * q))
