"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """Add each column of ``sums`` as the total of its values up to and including the row, in ``order``.

    Rows are dealt into value ranges and summed within them; the totals of
    earlier ranges are added. Rows that tie in ``order`` count in any order.
    """
    ranges = (df.withColumns(dict(sums)).repartitionByRange(*order)
              .withColumn("__range", F.spark_partition_id()).checkpoint())
    # One row per range, so a single ordered window is small.
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("__range").agg(*[F.sum(c).alias(f"__{c}") for c in sums]).select(
        "__range", *[F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)).alias(f"__{c}") for c in sums])
    within = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumns({c: F.sum(c).over(within) for c in sums}).join(F.broadcast(before), "__range")
            .withColumns({c: F.col(c) + F.col(f"__{c}") for c in sums}).drop("__range", *[f"__{c}" for c in sums]))
