"""Every report that has a DuckDB SQL statement beside it returns the same rows as that statement."""

from __future__ import annotations

from pathlib import Path

import pytest

from spendlens.plans import etl, ml, published, reports, stored
from tests.compare import assert_same_rows

SQL_DIR = Path(reports.__file__).parent / "sql"
MODULES = (reports, etl, ml, stored, published)
REPORTS = sorted(p.stem for p in SQL_DIR.glob("*.sql")
                 if any(hasattr(m, n) for n in (p.stem, f"{p.stem}_job") for m in MODULES))


def job(name):
    return next(getattr(m, n) for n in (f"{name}_job", name) for m in MODULES if hasattr(m, n))

# Key columns of each result (used to line rows up before comparing).
KEYS = {
    "recent_transactions": ["account_id", "rank"],
    "top_categories": ["account_id", "rank"],
    "top_merchants": ["account_id", "rank"],
    "category_share_tiers": ["account_id", "rank"],
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_its_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_same_rows(df, (SQL_DIR / f"{name}.sql").read_text(), sf001, KEYS.get(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_its_sql_on_odd_rows(spark, odd, name):
    df = job(name)(spark, odd)
    assert_same_rows(df, (SQL_DIR / f"{name}.sql").read_text(), odd, KEYS.get(name))
