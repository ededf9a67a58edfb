"""Write/read round trips: warehouse table, versioned copies, landing CSV files, first usable source."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendlens.sources import warehouse
from spendlens.sources.storage import read_latest, write_version
from spendlens.sources.tables import  read_ledger
from tests.golden import golden_ledger


def test_create_and_load_only_when_empty(spark):
    folder = tempfile.mkdtemp(prefix="wh-")
    table = "wh_" + os.path.basename(folder).replace("-", "_")
    warehouse.create_table_if_absent(spark, table, folder)
    assert warehouse.load_if_empty(spark, table, golden_ledger(spark))
    assert not warehouse.load_if_empty(spark, table, golden_ledger(spark))
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 6


def test_replace_rows_recounts(spark):
    folder = tempfile.mkdtemp(prefix="wh-")
    table = "wr_" + os.path.basename(folder).replace("-", "_")
    first = warehouse.replace_rows(spark, table, folder, golden_ledger(spark)).first()
    second = warehouse.replace_rows(spark, table, folder, golden_ledger(spark).limit(2)).first()
    assert (first["rows_before"], first["rows_after"]) == (0, 6)
    assert (second["rows_before"], second["rows_inserted"], second["rows_after"]) == (6, 2, 2)


def test_versions_replace_atomically(spark):
    root = tempfile.mkdtemp(prefix="ver-") + "/t"
    write_version(golden_ledger(spark), root)
    write_version(golden_ledger(spark).limit(1), root)
    assert read_latest(spark, root).count() == 1


def test_analytic_copy_is_sorted_by_time(spark, sf0001):
    root = tempfile.mkdtemp(prefix="copy-") + "/c"
    copy = warehouse.sync_analytic_copy(read_ledger(spark, sf0001), root, files=4)
    assert copy.exceptAll(read_ledger(spark, sf0001)).isEmpty()
    per_file = copy.groupBy(F.input_file_name().alias("f")).agg(F.min("timestamp").alias("lo"),
                                                                F.max("timestamp").alias("hi")).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert a["hi"] is None or b["lo"] is None or a["hi"] <= b["lo"]


def test_first_usable_source_skips_missing_and_empty(spark):
    empty = golden_ledger(spark).limit(0)

    def missing():
        raise FileNotFoundError("no copy")

    name, df = warehouse.load_first_source([("copy", missing), ("empty", lambda: empty),
                                            ("ledger", lambda: golden_ledger(spark))])
    assert name == "ledger" and df.count() == 6
    with pytest.raises(RuntimeError):
        warehouse.load_first_source([("copy", missing), ("empty", lambda: empty)])
