"""The warehouse transaction table and its analytic copy.

The warehouse table is a catalog table stored as Parquet at a caller-given
location; the analytic copy is a versioned Parquet folder sorted by time so
time-range reads skip row groups through Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.keys import join_on
from spendlens.operators.quality import table_constraints
from spendlens.sources.storage import read_latest, write_version
from spendlens.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA


def _ddl_columns() -> str:
    parts = []
    for f in LEDGER_SCHEMA.fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString()}" + ("" if f.nullable else " NOT NULL"))
    return ", ".join(parts)


def create_table_if_absent(spark: SparkSession, table: str, location: str) -> None:
    """Create the typed warehouse table (Parquet at ``location``) unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns()}) USING parquet LOCATION '{location}'")


def check_key(df: DataFrame, key: str = "tx_id") -> None:
    """Raise when ``key`` is NULL or repeated: the table's primary key would be violated."""
    checks = table_constraints(df.select(key), key, {}).collect()
    bad = {r["constraint_type"]: r["violations"] for r in checks if r["violations"]}
    if bad:
        raise ValueError(f"primary key {key} violated: {bad}")


def load_if_empty(spark: SparkSession, table: str, source: DataFrame) -> bool:
    """Append ``source`` only when ``table`` holds no rows; returns whether rows were appended.

    An existing empty table is loaded; an existing table with rows is left as it is.
    """
    if not spark.table(table).isEmpty():
        return False
    check_key(source)
    source.select(*LEDGER_COLUMNS).write.insertInto(table)
    return True


def replace_rows(spark: SparkSession, table: str, location: str, source: DataFrame) -> DataFrame:
    """Replace every row of ``table`` with ``source`` and recount; one row of before / inserted / after.

    The new rows are written to a fresh folder below ``location`` and the
    table is pointed at it in one catalog change, so readers see the old or
    the new rows, and the previous files are left untouched.
    """
    exists = spark.catalog.tableExists(table)
    before = spark.table(table).count() if exists else 0
    check_key(source)
    target = write_version(source.select(*LEDGER_COLUMNS), location)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    else:
        create_table_if_absent(spark, table, target)
    spark.catalog.refreshTable(table)
    inserted = spark.read.parquet(target).count()
    after = spark.table(table).count()
    return spark.createDataFrame([(before, inserted, after)], "rows_before bigint, rows_inserted bigint, rows_after bigint")


def sync_analytic_copy(ledger: DataFrame, root: str, files: int | None = None) -> DataFrame:
    """Write a full snapshot of ``ledger`` as a new version of the analytic copy, ordered by timestamp (NULLs last).

    Range partitioning on time gives each file a narrow time span and the sort
    within files keeps Parquet min/max statistics tight. Returns the new copy.
    """
    order = F.col("timestamp").asc_nulls_last()
    shaped = (ledger.repartitionByRange(files, order) if files else ledger.repartitionByRange(order))
    write_version(shaped.sortWithinPartitions(order, "tx_id"), root)
    return read_latest(ledger.sparkSession, root)


def validate_sync(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: source and copy row counts and whether they agree."""
    s = source.agg(F.count(F.lit(1)).alias("source_rows"))
    c = copy.agg(F.count(F.lit(1)).alias("copy_rows"))
    return join_on(s, c, []).withColumn("in_sync", F.col("source_rows") == F.col("copy_rows"))


def load_first_source(loaders: Sequence[tuple[str, Callable[[], DataFrame]]]) -> tuple[str, DataFrame]:
    """The first source that can be read and has a row; raises when none is usable."""
    errors = []
    for name, load in loaders:
        try:
            df = load()
            if not df.isEmpty():
                return name, df
            errors.append(f"{name}: empty")
        except Exception as exc:  # any read failure makes the source unusable
            errors.append(f"{name}: {type(exc).__name__}")
    raise RuntimeError("no usable transaction source (" + "; ".join(errors) + ")")
