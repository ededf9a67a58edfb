"""Stored tables across runs, relabelling of unmatched rows and seasonal waves, with planted answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from spendlens.models.merchant_classifier import relabel_other
from spendlens.plans import etl, ml, reports
from spendlens.sources.storage import read_latest


def test_unreadable_registry_raises(spark, sf0001, tmp_path):
    (tmp_path / "part-0.parquet").write_text("not a Parquet file")  # deliberately corrupted for the test
    with pytest.raises(Exception, match="(?i)parquet"):
        ml.promote_best_models_job(spark, sf0001, str(tmp_path))


def test_every_other_row_is_relabelled(spark):
    kinds = {"Food": ["cafe", "pizza", "diner"], "Fuel": ["petrol", "gas", "diesel"]}
    rows = [(f"{k}{w}{i}", f"{w} number{i}", 10.0 + i, k) for k, ws in kinds.items() for w in ws for i in range(20)]
    held = [(f"x{k}{w}", f"{w} unseen", 12.0, "Other") for k, ws in kinds.items() for w in ws]
    columns = "tx_id string, normalized_merchant string, amount double, category string"
    got = {r.tx_id: r.category for r in relabel_other(spark.createDataFrame(rows + held, columns)).collect()}
    assert all(got[f"x{k}{w}"] == k for k, ws in kinds.items() for w in ws)
    assert {r.category for r in relabel_other(spark.createDataFrame(held, columns)).collect()} == {"Other"}


def test_curated_rows_keep_no_other(spark, sf0001):
    assert etl.transform_curated_transactions(spark, sf0001).where("category = 'Other'").count() == 0


def test_report_texts_cover_every_account(spark, sf0001, tmp_path):
    report = reports.spending_report(spark, sf0001, str(tmp_path / "texts"))
    texts = read_latest(spark, str(tmp_path / "texts"))
    assert texts.count() == report.count() and texts.where("report not like 'Spending report for %'").count() == 0
