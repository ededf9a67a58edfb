"""Interactive filters written so that they push down into the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "All"


def filter_transactions(df: DataFrame, start: str, end: str, category: str = ALL,
                        min_amount: float | None = None, max_amount: float | None = None) -> DataFrame:
    """Rows with start <= date(timestamp) <= end, one category (or ``All``) and an inclusive amount range.

    The date range is written as ``timestamp >= start AND timestamp < end + 1 day``
    on the raw column, so Parquet statistics can skip row groups.
    """
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    cond = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi) & F.col("amount").isNotNull()
    if category != ALL:
        cond = cond & (F.col("category") == F.lit(category))
    if min_amount is not None:
        cond = cond & (F.col("amount") >= F.lit(min_amount).cast("decimal(15,2)"))
    if max_amount is not None:
        cond = cond & (F.col("amount") <= F.lit(max_amount).cast("decimal(15,2)"))
    return df.where(cond)
