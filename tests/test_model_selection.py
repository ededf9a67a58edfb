"""Sweeps record every setting once, the best one is promoted, and score histograms cover all rows."""

from __future__ import annotations

import pytest
from spendlens.operators.quantiles import exact_median
from spendlens.operators.rollups import gap_filled_daily_series
from spendlens.plans import ml
from spendlens.sources.storage import read_latest
from spendlens.sources.tables import read_ledger


def test_one_failing_setting_leaves_the_others(spark, sf0001, tmp_path, monkeypatch):
    find = ml.percentile_linear

    def broken(df, value, q):
        if round(q, 2) == 0.85:
            raise ValueError("made to fail")
        return find(df, value, q)

    monkeypatch.setattr(ml, "percentile_linear", broken)
    rows = ml.anomaly_experiments(spark, sf0001, str(tmp_path), encoding_dims=()).collect()
    assert [(r.setting, r.status) for r in rows] == [(f"contamination={c}", "failed" if c == 0.15 else "finished") for c in (0.05, 0.1, 0.15, 0.2)]
    assert all(abs(r.anomaly_rate - float(r.setting[14:])) < 0.005 for r in rows if r.status == "finished")
    runs = read_latest(spark, str(tmp_path)).collect()
    assert sorted((r.grid_position, r.status) for r in runs) == [(0, "FINISHED"), (1, "FINISHED"), (2, "FAILED"), (3, "FINISHED")]


def test_selection_promotes_and_counts_versions_on(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(ml, "autoencoder_frame", lambda *_: (_ for _ in ()).throw(ValueError("made to fail")))
    first = ml.model_selection_run(spark, sf0001, str(tmp_path)).collect()
    again = ml.model_selection_run(spark, sf0001, str(tmp_path)).collect()
    assert {r.algorithm for r in first} == {"isolation_forest", "seasonal_trend"}
    assert [r.setting for r in first if r.algorithm == "isolation_forest"] == ["contamination=0.1"]
    assert {r.version for r in first} == {1} and {r.version for r in again} == {2} and len(first) == len(again)
    assert read_latest(spark, f"{tmp_path}/comparison").where("algorithm = 'arima'").count() > 0


def test_score_histograms_cover_every_row(spark, sf0001, monkeypatch):
    frame = ml.autoencoder_frame
    monkeypatch.setattr(ml, "autoencoder_frame", lambda df: frame(df, epochs=5))
    rows = ml.anomaly_score_histogram(spark, sf0001).collect()
    total = read_ledger(spark, sf0001).where("timestamp is not null and amount is not null").count()
    for detector in ("isolation_forest", "autoencoder"):
        sums = {p: [r["count"] for r in rows if (r.detector, r.population) == (detector, p)] for p in ("all", "normal", "anomaly")}
        assert [len(v) for v in sums.values()] == [50, 30, 30]
        assert sum(sums["all"]) == sum(sums["normal"]) + sum(sums["anomaly"]) == total


@pytest.mark.parametrize("values", [[-5.0, -4.99, 3.0], [0.0], [1e9, 1.0, 1.01, 1.02], [-1.0, 1.0], [7.0] * 5 + [8.0] * 5])
def test_median_of_a_few_values(spark, values):
    df = spark.createDataFrame([(k, v) for k in ("a", None) for v in values] + [("b", None)], "k string, v double")
    middle = sorted(values)[(len(values) - 1) // 2] + sorted(values)[len(values) // 2]
    assert {r.k: r.median for r in exact_median(df, ["k"], "v").collect()} == {"a": middle / 2, None: middle / 2}
