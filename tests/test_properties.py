"""Properties: a keyed result equals the unkeyed result on that key's rows; results ignore partitioning;
cleaning is idempotent; rollups add up to the total."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.functions.parsing import normalize_merchant
from spendlens.operators import features, insights, rollups, series, topk
from spendlens.sources.tables import read_ledger
from tests.compare import _close, _norm

KEYED = [
    (rollups.daily_spending, {}),
    (rollups.category_stats, {}),
    (insights.spending_insights, {}),
    (insights.financial_health_score, {}),
    (insights.risk_score, {}),
    (insights.merchant_analysis, {}),
    (topk.top_merchants, {"k": 10}),
    (series.spending_trend_rolling, {}),
    (features.transaction_rolling_stats, {}),
    (features.recurring_charges, {}),
]


def _rows(df, drop):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(cols).collect()), key=repr)


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


@pytest.mark.parametrize("op,kw", KEYED, ids=[op.__name__ for op, _ in KEYED])
def test_keyed_equals_unkeyed_on_one_account(spark, sf0001, op, kw):
    ledger = read_ledger(spark, sf0001)
    account = "acc_0000000000"
    keyed = op(ledger, by=["account_id"], **kw).where(F.col("account_id") == account)
    alone = op(ledger.where(F.col("account_id") == account), by=[], **kw)
    _same(_rows(keyed, {"account_id"}), _rows(alone, {"account_id"}))


@pytest.mark.parametrize("op,kw", KEYED[:6], ids=[op.__name__ for op, _ in KEYED[:6]])
def test_results_ignore_partitioning(spark, sf0001, op, kw):
    ledger = read_ledger(spark, sf0001)
    _same(_rows(op(ledger, **kw), set()), _rows(op(ledger.repartition(13, "tx_id"), **kw), set()))


def test_rollups_add_up(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    total = rollups.with_time_and_amount(ledger).agg(F.sum("amount")).first()[0]
    for df, col in ((rollups.daily_spending(ledger), "daily_total"), (rollups.monthly_spending(ledger), "monthly_total"),
                    (rollups.category_totals(ledger), "total_amount")):
        assert df.agg(F.sum(col)).first()[0] == total


def test_recurring_counts_equal_a_sliding_window(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    seconds = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', timestamp)")
    month = Window.partitionBy("account_id", "normalized_merchant", "amount").orderBy(seconds).rangeBetween(
        -30 * 86_400_000_000, 30 * 86_400_000_000)
    rows = rollups.with_time_and_amount(ledger).withColumn("normalized_merchant", normalize_merchant("merchant"))
    plain = rows.select("tx_id", F.count("*").over(month).alias("transaction_count"))
    found = features.recurring_charges(ledger).select("tx_id", "transaction_count")
    assert plain.exceptAll(found).isEmpty() and found.exceptAll(plain).isEmpty()
