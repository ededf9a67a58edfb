"""Work that must not grow faster than the ledger: what is shuffled, held by one task or learned from."""

from __future__ import annotations

import re

from spendlens.models.text_classifier import with_weights
from spendlens.operators.account_features import account_features
from spendlens.operators.published import spending_cube
from spendlens.sources.tables import read_ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calendar_dates_are_filled_in_after_the_last_shuffle(spark, sf0001):
    plan = _plan(account_features(read_ledger(spark, sf0001)))
    assert 0 < plan.index("explode(sequence(") < plan.index("Exchange")


def test_cube_tasks_hold_a_bounded_number_of_rows(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    tasks = re.search(r"hashpartitioning\(account_id#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(spending_cube(ledger, task_rows=10)))
    assert int(tasks[1]) == ledger.count() // 10 + 1


def test_equal_rows_are_learned_as_weights(spark):
    rows = spark.createDataFrame([("cafe", 1.0)] * 1000 + [("fuel", 0.0)] * 3, "text string, label double")
    got = {}
    for r in with_weights(rows, ["text", "label"]).collect():
        got.setdefault(r.text, []).append(r.weight)
    assert len(got["cafe"]) == 32 and abs(sum(got["cafe"]) - 1000) < 1e-6 and got["fuel"] == [1.0, 1.0, 1.0]
