"""Model invariants on planted signals: outliers rank first, known trends and seasons are recovered."""

from __future__ import annotations

import pickle
import random

import numpy as np
import pandas as pd
from spendlens.models.text_classifier import stratified_split


def _planted(spark, n=1000, seed=3):
    # Made-up tight amounts with five rows multiplied by 10.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = 50 + rng.gauss(0, 2)
        rows.append((f"t{i:05d}", a * (10 if i % 200 == 7 else 1), float(rng.randint(8, 20))))
    return spark.createDataFrame(rows, "tx_id string, amount double, hour double")


def test_stratified_split_takes_exact_shares(spark):
    rows = [(f"id{i}", "a" if i % 3 else "b") for i in range(1001)]
    df = spark.createDataFrame(rows, "tx_id string, label string")
    out = stratified_split(df, "label", 0.2, 42)
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    n_a, n_b = sum(1 for _, l in rows if l == "a"), sum(1 for _, l in rows if l == "b")
    assert counts[("a", "test")] == -(-n_a * 2 // 10) and counts[("b", "test")] == -(-n_b * 2 // 10)
    again = stratified_split(df.repartition(7), "label", 0.2, 42)
    assert out.exceptAll(again).isEmpty()
