"""Statements, peer ranks, merchant matches, conversions and masked copies with planted answers."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from spendlens.operators import published
from spendlens.plans.published import masked_release, normalize_currencies
from spendlens.sources.release import read_release
from spendlens.sources.storage import read_latest
from spendlens.sources.tables import read_table

LEDGER = "tx_id string, account_id string, timestamp timestamp_ntz, amount decimal(15,2), category string, currency string, merchant string"


def _ledger(spark, rows):
    return spark.createDataFrame([tuple(r.get(c.split()[0]) for c in LEDGER.split(", ")) for r in rows], LEDGER) \
        .selectExpr("tx_id", "account_id", "timestamp", "amount", "category", "currency", "merchant")


@pytest.mark.parametrize("target", [1, 7, 1_000_000])
def test_running_totals_do_not_depend_on_slices(spark, target):
    from decimal import Decimal

    start = dt.datetime(2024, 1, 30)
    rows = [{"tx_id": f"t{i:03d}", "account_id": [None, "a", "b"][i % 3], "timestamp": start + dt.timedelta(hours=i // 2 * 5),
             "amount": Decimal(i % 7 - 2)} for i in range(120)]
    got = {r.tx_id: (r.line, r.running_total) for r in published.statement_lines(_ledger(spark, rows), target).collect()}
    totals, lines = {}, {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["tx_id"])):
        month = (r["account_id"], r["timestamp"].month)
        totals[month[0]] = totals.get(month[0], 0) + r["amount"]
        lines[month] = lines.get(month, 0) + 1
        assert got.pop(r["tx_id"]) == (lines[month], totals[month[0]])
    assert not got


def test_merchant_texts_find_the_longest_name(spark):
    names = spark.createDataFrame([(1, "Café  Uno"), (2, "café"), (3, " CAFÉ "), (4, "  "), (5, "Café Bar")], "merchant_id long, merchant_name string")
    expected = {"CAFÉ  UNO #12": 1, "  café": 2, "Café Barista": 2, "café bar x": 5, "Cafés": None, "": None, " ": None}
    rows = _ledger(spark, [{"tx_id": t, "merchant": t} for t in [*expected, "  café"]])
    got = {r.merchant: (r.merchant_id, r.row_count) for r in published.resolved_merchant_texts(rows, names).collect()}
    assert got == {t: (i, 1 + (t == "  café")) for t, i in expected.items()}


def test_amounts_take_the_latest_earlier_rate(spark, tmp_path):
    from decimal import Decimal

    day = dt.date(2024, 5, 1)
    rates = spark.createDataFrame([("eur ", day, 2.0), ("EUR", day + dt.timedelta(days=9), 4.0), ("USD", day, 1.0)],
                                  "currency string, date date, price double")
    accounts = spark.createDataFrame([("a", "usd"), ("e", "EUR")], "account_id string, base_currency string")
    when = {"before": -1, "first": 0, "gap": 8, "later": 400}
    rows = [{"tx_id": t, "account_id": "a", "currency": " eur", "amount": Decimal(3),
             "timestamp": dt.datetime(2024, 5, 1, 12) + dt.timedelta(days=d)} for t, d in when.items()]
    rows += [{**rows[1], "tx_id": "same", "account_id": "e"}, {**rows[1], "tx_id": "unknown", "currency": "JPY"},
             {**rows[1], "tx_id": "nobody", "account_id": None}, {**rows[1], "tx_id": "undated", "timestamp": None}]
    out = normalize_currencies(_ledger(spark, rows), accounts, rates, str(tmp_path))
    assert {r.tx_id: r.converted_amount for r in out.collect()} == {
        "before": None, "first": 6.0, "gap": 6.0, "later": 12.0, "same": 3.0, "unknown": None, "nobody": None, "undated": None}
    assert [tuple(r) for r in read_latest(spark, f"{tmp_path}/unpriced").collect()] == [("JPY", 1)]


def test_masked_copies_join_like_the_originals(spark, odd, tmp_path):
    root, secret = str(tmp_path / "release"), "made up for this test"
    ledger = masked_release(spark, odd, secret, root)
    tables = read_release(spark, root)
    for name, table in tables.items():
        assert table.count() == read_table(spark, odd, name).count()
        assert not {"account_id", "tx_id", "description", "city", "state", "home_city", "home_state"} & set(table.columns)
    ids = {r.account_id for r in read_table(spark, odd, "ledger").select("account_id").distinct().collect()}
    tokens = {i and hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ids}
    assert {r.account_token for r in ledger.select("account_token").distinct().collect()} == tokens
    joined = tables["raw_transactions"].join(tables["ledger"], "tx_token").count()
    assert joined == read_table(spark, odd, "raw_transactions").join(read_table(spark, odd, "ledger"), "tx_id").count()
