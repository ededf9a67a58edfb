"""Hand-computed values on the six-row golden ledger."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spendlens.operators import features, insights, rollups
from tests.golden import golden_ledger


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_recurring_window_is_thirty_days_inclusive(spark):
    out = {r["tx_id"]: r["is_recurring"]
           for r in features.recurring_charges(golden_ledger(spark)).collect()}
    assert out["g1"] and out["g4"]
    assert not out["g6"]


def test_spending_insights(spark):
    r = one(insights.spending_insights(golden_ledger(spark)))
    assert r["total_amount"] == Decimal("310.00")
    assert r["avg_transaction"] == pytest.approx(51.6667, abs=1e-4)
    assert r["median_transaction"] == pytest.approx(25.0)
    assert r["std_transaction"] == pytest.approx(57.4166, abs=1e-4)
    assert r["avg_daily"] == pytest.approx(62.0)
    assert r["spending_volatility"] == pytest.approx(1.1113, abs=1e-4)


def test_extreme_days_earliest_wins_ties(spark):
    r = one(insights.extreme_days(golden_ledger(spark)))
    assert r["highest_day"] == dt.date(2024, 2, 4) and r["highest_amount"] == Decimal("150.00")
    assert r["lowest_day"] == dt.date(2024, 1, 31) and r["lowest_amount"] == Decimal("10.00")


def test_concentration(spark):
    r = one(insights.category_concentration(golden_ledger(spark)))
    assert r["top_category"] == "retail"
    assert r["hhi"] == pytest.approx(0.4194, abs=1e-4)


def test_weekend_premium(spark):
    r = one(insights.weekend_premium(golden_ledger(spark)))
    assert r["weekend_avg"] == pytest.approx(120.0)
    assert r["weekday_avg"] == pytest.approx(17.5)
    assert r["weekend_premium"] == pytest.approx(585.7143, abs=1e-4)


def test_merchant_analysis_counts_whole_days(spark):
    rows = {r["merchant"]: r for r in insights.merchant_analysis(golden_ledger(spark)).collect()}
    assert rows["Kroger"]["days_active"] == 5
    assert rows["Target"]["consistency_score"] is None


def test_gap_filled_series(spark):
    rows = rollups.gap_filled_daily_series(golden_ledger(spark)).collect()
    assert len(rows) == 61
    assert sum(1 for r in rows if r["amount"] == 0) == 56


def test_health_score_parts(spark):
    r = one(insights.financial_health_score(golden_ledger(spark)))
    assert r["consistency"] == pytest.approx(44.4355, abs=1e-3)
    assert r["diversification"] == pytest.approx(16.1290, abs=1e-3)
    assert r["weekend_control"] == pytest.approx(0.0)
    assert r["transaction_balance"] == pytest.approx(71.6667, abs=1e-3)
    assert r["health_score"] == pytest.approx(33.0578, abs=1e-3)


def test_risk_score_is_not_capped(spark):
    r = one(insights.risk_score(golden_ledger(spark)))
    assert r["risk_score"] == pytest.approx(180.8357, abs=1e-3)


def test_null_account_is_one_group(spark):
    r = one(insights.spending_insights(golden_ledger(spark, account=None)))
    assert r["account_id"] is None and r["total_transactions"] == 6
