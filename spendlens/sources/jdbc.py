"""Warehouse tables reached over JDBC.

Reads are split into parallel range queries on a numeric or time column, so a
large table is fetched by many tasks instead of one connection; writes batch
their inserts and replace rows by truncating rather than dropping the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_warehouse(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                   partition_column: str | None = None, lower_bound: str | int | None = None,
                   upper_bound: str | int | None = None, num_partitions: int = 64,
                   fetch_size: int = 10_000) -> DataFrame:
    """The whole warehouse table, read in ``num_partitions`` range slices of ``partition_column``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load()


def replace_warehouse_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                           batch_size: int = 10_000, num_connections: int = 16) -> None:
    """Delete every row of ``table`` and bulk-insert ``df``, keeping the table's definition and keys."""
    writer = (df.coalesce(num_connections).write.format("jdbc").option("url", url).option("dbtable", table)
              .option("truncate", "true").option("batchsize", str(batch_size)).mode("overwrite"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_warehouse_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                          batch_size: int = 10_000, num_connections: int = 16) -> None:
    """Append ``df`` to ``table`` with batched inserts over at most ``num_connections`` connections."""
    writer = (df.coalesce(num_connections).write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode("append"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
