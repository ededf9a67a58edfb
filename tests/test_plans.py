"""Physical plans: relational reports stay in the JVM, never funnel rows into one partition,
push filters into the Parquet scan and read only the columns they use."""

from __future__ import annotations

import inspect
import re

import pytest

from spendlens.operators.rollups import histogram
from spendlens.plans import reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
RELATIONAL = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
                    if f.__module__ == reports.__name__ and not n.startswith("_"))


def plan_of(df) -> str:
    session = df.sparkSession
    previous = session.conf.get("spark.sql.maxMetadataStringLength")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        session.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_reports_have_no_python_or_single_partition_stage(spark, sf0001, name):
    plan = plan_of(getattr(reports, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "SinglePartition" not in plan, name


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(reports.filter_transactions(spark, sf0001))
    pushed = plan[plan.index("PushedFilters"):].split("]", 1)[0]
    assert "GreaterThanOrEqual(timestamp" in pushed and "LessThan(timestamp" in pushed
    assert "EqualTo(category,grocery)" in pushed


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.category_totals(spark, sf0001))
    schema = plan[plan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split("\n", 1)[0]
    assert set(re.findall(r"([a-z_]+):", schema)) == {"timestamp", "amount", "account_id", "category"}


def test_per_account_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_of(reports.recent_transactions(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scaled_series_are_not_joined_with_their_bounds(spark, sf0001):
    """Spark would take the filled series for small and send all of it to every executor."""
    assert "Join" not in plan_of(reports.lookback_windows(spark, sf0001))


def test_histogram_never_broadcasts_the_rows(spark):
    """Only the bounds, the right side of the left join, may be sent to every executor."""
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 2.0)], "account_id string, residual double")
    out = histogram(rows, "residual", 2, ["account_id"])
    assert "LeftOuter" in plan_of(out)
    assert {(r["account_id"], r["bin"]): r["count"] for r in out.collect()} == {("a", 0): 1, ("a", 1): 1, (None, 0): 1, (None, 1): 0}
