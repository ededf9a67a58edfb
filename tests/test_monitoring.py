"""Forecast accuracy and spending segments with planted answers."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import numpy as np
import pytest

from spendlens.models import segments
from spendlens.plans.monitoring import forecast_accuracy, forecast_monitoring, spending_segments
from spendlens.sources.storage import complete_versions


def test_accuracy_counts_days_without_spending(spark):
    day = dt.date(2024, 10, 1)
    served = spark.createDataFrame([(a, day + dt.timedelta(days=i), 10.0, 5.0, 12.0) for a in (None, "a") for i in range(4)],
                                   "account_id string, date date, predicted_amount double, lower_bound double, upper_bound double")
    spent = [(None, 0, 12), (None, 1, 3), (None, 1, 2), ("a", 9, 50), ("b", 0, 1)]
    arrived = spark.createDataFrame([(a, dt.datetime(2024, 10, 1, 9) + dt.timedelta(days=d), Decimal(v)) for a, d, v in spent],
                                    "account_id string, timestamp timestamp_ntz, amount decimal(15,2)")
    got = {r.account_id: tuple(r)[1:] for r in forecast_accuracy(served, arrived).collect()}
    assert got == {None: (day, 17, 40.0, (2 + 5 + 10 + 10) / 4, 0.5), "a": (day, 0, 40.0, 10.0, 0.0)}


def test_monitoring_keeps_models_and_appends_results(spark, sf0001, tmp_path):
    runs = [forecast_monitoring(spark, sf0001, str(tmp_path)) for _ in range(2)]
    first, second = ({r.account_id: tuple(r) for r in run.collect()} for run in runs)
    assert first.keys() == second.keys() and len(first) > 5
    assert any(r[2] for r in first.values())
    assert all(abs(float(r[2]) - r[3]) <= 30 * r[4] + 1e-6 and 0 <= r[5] <= 1 for r in first.values())
    assert [len(complete_versions(spark, f"{tmp_path}/{t}")) for t in ("models", "accuracy")] == [1, 2]


def test_segments_are_near_the_best_split(spark):
    rng = np.random.default_rng(3)
    rows = [(f"a{i}", *map(float, rng.normal((i % 3, 0, 0.5), 0.6))) for i in range(11)]
    features = spark.createDataFrame(rows, "account_id string, daily_spend double, weekend_share double, essentials_share double")
    fitted = segments.fit_segments(features)
    placed = {r.account_id: r.segment for r in segments.place_accounts(features, fitted).collect()}
    x = np.array([r[1:] for r in rows])
    x = (x - x.mean(0)) / x.std(0)

    def cost(labels):
        labels = np.array(labels)
        return sum(((x[labels == k] - x[labels == k].mean(0)) ** 2).sum() for k in set(labels.tolist()))

    best = min(cost((0, *rest)) for rest in itertools.product(range(3), repeat=len(rows) - 1))
    got = [placed[r[0]] for r in rows]
    assert cost(got) <= 1.05 * best
    spend = [np.mean([r[1] for r, s in zip(rows, got, strict=True) if s == k]) for k in range(3)]
    assert spend == sorted(spend)


@pytest.mark.parametrize("rows", [[], [("a", 1.0, 0.5, 0.5)], [("a", 1.0, 0.5, 0.5), ("b", 2.0, 0.5, 0.5)]])
def test_few_accounts(spark, rows):
    features = spark.createDataFrame(rows, "account_id string, daily_spend double, weekend_share double, essentials_share double")
    placed = segments.place_accounts(features, segments.fit_segments(features)).collect()
    assert [r.segment for r in sorted(placed)] == list(range(len(rows)))


def test_later_accounts_are_placed_by_the_stored_centres(spark, sf0001, odd, tmp_path):
    assert {r.segment for r in spending_segments(spark, sf0001, str(tmp_path)).collect()} == {0, 1, 2}
    spending_segments(spark, odd, str(tmp_path)).collect()
    assert len(complete_versions(spark, str(tmp_path))) == 1
