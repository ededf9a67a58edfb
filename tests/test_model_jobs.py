"""Invariants of the model and approximate jobs over the smallest tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendlens.operators.rollups import with_time_and_amount
from spendlens.plans import  ml, reports
from spendlens.sources.tables import read_ledger


def test_text_classifier_beats_majority(spark, sf0001):
    out = ml.text_category_model(spark, sf0001).where("split = 'test'")
    acc = out.agg(F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).first()[0]
    majority = out.groupBy("label").count().orderBy(F.desc("count")).first()["count"] / out.count()
    assert acc > majority + 0.02


def test_approx_quantiles_within_rank_error(spark, sf0001):
    rows = with_time_and_amount(read_ledger(spark, sf0001))
    out = {r["account_id"]: r for r in reports.approx_account_quantiles(spark, sf0001).collect()}
    by_acc = {}
    for r in rows.select("account_id", "amount").collect():
        by_acc.setdefault(r["account_id"], []).append(r["amount"])
    for acc, vals in by_acc.items():
        vals.sort()
        n = len(vals)
        assert out[acc]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            v = out[acc][col]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_approx_distinct_within_error(spark, sf0001):
    rows = with_time_and_amount(read_ledger(spark, sf0001))
    exact = {(r["account_id"], r["date"]): r["n"] for r in rows.groupBy("account_id", F.to_date("timestamp").alias("date"))
             .agg(F.count_distinct("merchant").alias("n")).collect()}
    for r in reports.approx_daily_distinct_merchants(spark, sf0001).collect():
        e = exact[(r["account_id"], r["date"])]
        assert abs(r["distinct_merchants"] - e) <= max(1, 0.05 * e)
        if e == 0:
            assert r["distinct_merchants"] == 0
