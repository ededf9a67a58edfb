"""Landing, curated and merge jobs against their definitions (run-time stamps aside)."""

from __future__ import annotations

from spendlens.functions.parsing import parse_event_time
from spendlens.plans import etl
from spendlens.sources.tables import read_landing


def test_ingest_keeps_every_row_and_parses_time(spark, sf0001):
    out = etl.ingest_raw_transactions(spark, sf0001)
    raw = read_landing(spark, sf0001)
    assert out.count() == raw.count()
    assert out.select("ingestion_timestamp").distinct().count() == 1
    expected = raw.withColumn("timestamp", parse_event_time("timestamp"))
    cols = [c for c in raw.columns]
    assert out.select(cols).exceptAll(expected.select(cols)).isEmpty()
    assert out.where("year IS NULL AND timestamp IS NOT NULL").isEmpty()
