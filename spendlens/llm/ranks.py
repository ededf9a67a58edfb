"""Consecutive numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import store


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, each row's place from 0 in ``order``.

    Rows are dealt into ranges and numbered inside their range; the rows of
    earlier ranges are added. Rows that tie in ``order`` are numbered in any
    order, so end it with a unique column.
    """
    ranges = store(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so a single ordered window is small.
    sizes = (ranges.groupBy("_range").agg(F.count("*").alias("_n"))
             .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranges.withColumn("_at", place).join(F.broadcast(sizes), "_range")
            .withColumn(name, (F.col("_before") + F.col("_at")).cast("long")).drop("_range", "_before", "_at"))
