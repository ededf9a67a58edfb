"""Scaling, generic histograms, previews and forecast error metrics on small built rows."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens.operators.rollups import histogram
from spendlens.operators.scaling import scale, scaling_stats, unscale
from spendlens.operators.series import forecast_error_metrics
from spendlens.operators.topk import preview
from tests.golden import golden_ledger


def test_standard_and_minmax_scaling(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("a", 3.0, 5.0), ("b", 10.0, 1.0), ("b", 20.0, None)],
                               "k string, x double, c double")
    std = {(r["k"], r["x"]) for r in scale(df, ["x"], "standard", ["k"]).collect()}
    assert std == {("a", -1.0), ("a", 1.0), ("b", -1.0), ("b", 1.0)}
    mm = scale(df, ["x", "c"], "minmax", ["k"]).collect()
    assert sorted(r["x"] for r in mm) == [0.0, 0.0, 1.0, 1.0]
    assert all(r["c"] in (0.0, None) for r in mm)
    stats = scaling_stats(df, ["x"], ["k"])
    back = unscale(scale(df, ["x"], "minmax", ["k"], stats), ["x"], stats, ["k"])
    assert sorted(r["x"] for r in back.collect()) == [1.0, 3.0, 10.0, 20.0]


def test_histogram_counts_every_row(spark):
    vals = np.random.default_rng(0).normal(size=500)
    df = spark.createDataFrame([(float(v), bool(v > 1)) for v in vals], "s double, flag boolean")
    out = histogram(df, "s", 30, ["flag"]).collect()
    assert len(out) == 60
    assert sum(r["count"] for r in out) == 500
    const = histogram(spark.createDataFrame([(2.0,), (2.0,)], "s double"), "s", 5).collect()
    assert [r["count"] for r in sorted(const, key=lambda r: r["bin"])] == [2, 0, 0, 0, 0]


def test_preview_orders_by_time(spark):
    first = [r["tx_id"] for r in preview(golden_ledger(spark), 2).collect()]
    last = [r["tx_id"] for r in preview(golden_ledger(spark), 2, ascending=False).collect()]
    assert first == ["g1", "g2"] and last == ["g6", "g5"]


def test_error_metrics_skip_zero_actuals_in_mape(spark):
    df = spark.createDataFrame([("a", 10.0, 8.0), ("a", 0.0, 1.0), ("a", 20.0, 22.0), ("a", None, 1.0)],
                               "account_id string, actual double, predicted double")
    r = forecast_error_metrics(df).first()
    assert r["n_pairs"] == 3 and r["zero_actuals"] == 1
    assert r["mape"] == pytest.approx(100 * (0.2 + 0.1) / 2)
    assert r["mse"] == pytest.approx((4 + 1 + 4) / 3)
