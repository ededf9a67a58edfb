"""Column scaling with statistics joined back per key.

Standard scaling uses the population deviation and min-max scaling maps to
0..1; a constant column scales to 0 in both. Statistics come from one
grouped aggregate and are joined back on the key (broadcast when there is no
key), so scaling never gathers a column in one place. ``unscale`` inverts
min-max scaling for predictions made in scaled units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.keys import join_on


def scaling_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per key: mean, population deviation, min and max of each column (as ``__mean_c`` etc.)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"__mean_{c}"), F.stddev_pop(v).alias(f"__std_{c}"),
                 F.min(v).alias(f"__min_{c}"), F.max(v).alias(f"__max_{c}")]
    return df.groupBy(*by).agg(*aggs)


def scale(df: DataFrame, columns: Sequence[str], method: str = "standard", by: Sequence[str] = (),
          stats: DataFrame | None = None) -> DataFrame:
    """Replace ``columns`` with their scaled values; ``method`` is ``standard`` or ``minmax``."""
    by = list(by)
    stats = scaling_stats(df, columns, by) if stats is None else stats
    j = join_on(df, stats, by)
    for c in columns:
        v = F.col(c).cast("double")
        if method == "standard":
            s = F.col(f"__std_{c}")
            scaled = F.when(s > 0, (v - F.col(f"__mean_{c}")) / s).otherwise(F.lit(0.0))
        elif method == "minmax":
            lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
            scaled = F.when(hi > lo, (v - lo) / (hi - lo)).otherwise(F.lit(0.0))
        else:
            raise ValueError(f"unknown scaling method {method}")
        j = j.withColumn(c, scaled)
    return j.drop(*[x for x in stats.columns if x.startswith("__")])


def unscale(df: DataFrame, columns: Sequence[str], stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Invert min-max scaling of ``columns`` with the statistics they were scaled by."""
    by = list(by)
    j = join_on(df, stats, by)
    for c in columns:
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        j = j.withColumn(c, lo + F.col(c) * (hi - lo))
    return j.drop(*[x for x in stats.columns if x.startswith("__")])
