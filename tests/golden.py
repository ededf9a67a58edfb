"""A six-row ledger with hand-computed expectations, built for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendlens.sources.tables import LEDGER_SCHEMA

ROWS = [
    ("g1", "2024-01-01 09:00:00", "10.00", "Netflix", "entertainment"),
    ("g2", "2024-01-01 18:00:00", "40.00", "Kroger", "grocery"),
    ("g3", "2024-01-06 12:00:00", "90.00", "Kroger", "grocery"),
    ("g4", "2024-01-31 09:00:00", "10.00", "Netflix", "entertainment"),
    ("g5", "2024-02-04 20:00:00", "150.00", "Target", "retail"),
    ("g6", "2024-03-01 09:00:01", "10.00", "Netflix", "entertainment"),
]


def golden_ledger(spark, account: str | None = "acc_1"):
    rows = []
    for tx, ts, amt, merchant, cat in ROWS:
        rows.append((tx, dt.datetime.fromisoformat(ts), Decimal(amt), "USD", merchant, "5411", account, None, None,
                     "online", cat, "general", False, Decimal(amt), dt.datetime(2024, 3, 2)))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)
