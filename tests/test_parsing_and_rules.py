"""Landing-text parsing, merchant normalisation, code rules and quality rules on odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from spendlens.functions.parsing import normalize_merchant, parse_amount, parse_event_time
from spendlens.functions.rules import coarse_category, curated_category
from spendlens.operators.quality import validate


def test_amount_parsing(spark):
    df = spark.createDataFrame([("$1,200.50",), ("-$5.00",), ("abc",), (" 42.1 ",), ("1.5e2",), ("",), (None,),
                                ("1.005",), ("N/A",)], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [Decimal("1200.50"), Decimal("-5.00"), None, Decimal("42.10"), Decimal("150.00"), None, None,
                   Decimal("1.01"), None]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([("2024-01-02",), ("2024-01-02 03:04:05.123456",), ("soon",), ("31/12/2024",),
                                (" 2024-01-02T03:04:05 ",), ("2024-02-30",), ("2024-01-02 3:04:05",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None, None,
                   dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None]


def test_merchant_normalisation(spark):
    df = spark.createDataFrame([("Trader Joe's",), ("Dave & Busters",), (None,), (" Björn ",)], "m string")
    got = [r[0] for r in df.select(normalize_merchant("m")).collect()]
    assert got == ["trader joes", "dave  busters", None, " bjrn "]


def test_code_rules(spark):
    df = spark.createDataFrame([("5912",), ("5422",), (None,), ("05411",), (" 4121",), ("abcd",), ("5812",)], "mcc string")
    got = df.select(curated_category("mcc").alias("c"), coarse_category("mcc").alias("k")).collect()
    assert [r["c"] for r in got] == ["Other", "Groceries", "Other", "Groceries", "Transportation", "Other", "Dining"]
    assert [r["k"] for r in got] == ["grocery", "other", "other", "grocery", "transport", "other", "restaurant"]


def test_quality_rules_ignore_nulls(spark):
    df = spark.createDataFrame([("t1", dt.datetime(2024, 1, 1), Decimal("1000000.01"), "JPY", "541"),
                                ("t2", None, None, None, None)],
                               "tx_id string, timestamp timestamp_ntz, amount decimal(15,2), currency string, mcc string")
    got = {(r["rule"], r["column_name"]): r["unexpected_count"] for r in validate(df).collect()}
    assert got[("between", "amount")] == 1 and got[("in_set", "currency")] == 1 and got[("matches", "mcc")] == 1
    assert got[("not_null", "timestamp")] == 1 and got[("suite", None)] == 5
