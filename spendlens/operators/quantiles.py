"""Exact and approximate order statistics that never gather a whole group in one task.

* ``exact_median`` counts rows per distinct value first (partial aggregation
  collapses repeats on the map side), then per value range, and ranks only
  the distinct values of the range that holds the median.
* ``kth_smallest`` finds the k-th smallest value per group by repeated
  histogram refinement: each pass is one small aggregate over the data and
  narrows a value interval until few candidates remain, which are then ranked
  exactly. It replaces a global ``percentile`` aggregate, whose final merge
  would hold every distinct value in one task.
* ``approx_quantiles`` uses Spark's mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.keys import join_on


RANGES_PER_DOUBLING = 64


def exact_median(df: DataFrame, by: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per key, the exact median of ``value`` (mean of the two middle values for an even count) as a double.

    Without keys the median is found by distributed rank selection, since a
    window over all distinct values would run in one task.
    """
    by = list(by)
    if not by:
        spark = df.sparkSession
        rows = df.where(F.col(value).isNotNull())
        n = rows.count()
        if n == 0:
            return spark.createDataFrame([(None,)], f"{out} double")
        lo = kth_smallest(rows, value, (n + 1) // 2).first()["kth_value"]
        hi = kth_smallest(rows, value, n // 2 + 1).first()["kth_value"]
        mid = (Decimal(repr(lo)) + Decimal(repr(hi))) / 2
        return spark.createDataFrame([(float(mid),)], f"{out} double")
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    # Ranges of values about one percent wide, in the order of the values: some thousands per key at most.
    magnitude = F.floor(F.log2(1 + F.abs(F.col(value).cast("double"))) * RANGES_PER_DOUBLING)
    counts = counts.withColumn("__range", F.when(F.col(value) < 0, -magnitude).otherwise(magnitude))
    order = Window.partitionBy(*by).orderBy("__range")
    ranges = (counts.groupBy(*by, "__range").agg(F.sum("__n").alias("__in"))
              .withColumn("__cum", F.sum("__in").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("__total", F.sum("__in").over(Window.partitionBy(*by))))
    lo_rank = F.floor((F.col("__total") + 1) / 2)
    hi_rank = F.floor(F.col("__total") / 2) + 1
    # Only the one or two ranges that hold the middle ranks are ranked value by value.
    middle = (ranges.where((F.col("__cum") >= lo_rank) & (F.col("__cum") - F.col("__in") < hi_rank))
              .select(*by, "__range", (F.col("__cum") - F.col("__in")).alias("__before"), "__total"))
    inside = Window.partitionBy(*by, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = join_on(counts, middle, [*by, "__range"]).withColumn("__at", F.col("__before") + F.sum("__n").over(inside))
    return (ranked.groupBy(*by)
            .agg(F.min(F.when(F.col("__at") >= lo_rank, F.col(value))).alias("__lo"),
                 F.min(F.when(F.col("__at") >= hi_rank, F.col(value))).alias("__hi"))
            .select(*by, ((F.col("__lo") + F.col("__hi")) / 2).cast("double").alias(out)))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per key, ``percentile_approx`` values; rank error at most n / ``accuracy``.

    Each result is a value present in the data; for a key with fewer rows than
    ``accuracy`` the answer is exact.
    """
    arr = F.percentile_approx(value, list(probabilities), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), arr.alias("__q"))
    return agg.select(*by, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def kth_smallest(df: DataFrame, value: str, k: DataFrame | int, by: Sequence[str] = (),
                 tiebreak: Sequence[str] = (), buckets: int = 4096, max_candidates: int = 50_000,
                 max_passes: int = 8) -> DataFrame:
    """Per group, the row at 1-based rank ``k`` when ordered by ``value`` then ``tiebreak``.

    ``k`` is an integer for all groups, or a DataFrame of ``by`` columns and a
    ``k`` column. Returns ``by`` plus ``kth_value`` and, when ``tiebreak`` is
    given, the tiebreak columns of that row (prefixed ``kth_``). Groups whose
    ``k`` is outside 1..n are absent.

    Each pass aggregates ``buckets`` equal-width counts inside the current
    interval per group (a few thousand rows per group reach the driver), keeps
    the bucket that holds rank k, and stops once every group's interval holds
    at most ``max_candidates`` rows; those are ranked exactly with a window.
    """
    by = list(by)
    tiebreak = list(tiebreak)
    data = df.select(*by, F.col(value).cast("double").alias("__v"), *tiebreak).where(F.col("__v").isNotNull())
    spark = df.sparkSession
    if isinstance(k, int):
        ks = data.groupBy(*by).agg(F.count(F.lit(1)).alias("__n")).withColumn("k", F.lit(k).cast("bigint"))
    else:
        sizes = data.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
        ks = join_on(sizes, k.select(*by, F.col("k").cast("bigint")), by)
    state = (join_on(ks.where((F.col("k") >= 1) & (F.col("k") <= F.col("__n"))),
                     data.groupBy(*by).agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi")), by)
             .select(*by, "k", F.lit(0).cast("bigint").alias("__below"), "__lo", "__hi",
                     F.col("__n").alias("__inside")))
    state = spark.createDataFrame(state.collect(), state.schema)
    for _ in range(max_passes):
        if state.where((F.col("__inside") > max_candidates) & (F.col("__hi") > F.col("__lo"))).isEmpty():
            break
        state = _refine(data, state, by, buckets)
    if not tiebreak:
        # A group whose interval has shrunk to one value has its answer already.
        settled = state.where(F.col("__hi") == F.col("__lo")).select(*by, F.col("__lo").alias("kth_value"))
        state = state.where(F.col("__hi") > F.col("__lo"))
    cand = join_on(data, F.broadcast(state), by).where(
        (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
    order = Window.partitionBy(*by).orderBy("__v", *tiebreak)
    ranked = cand.withColumn("__r", F.row_number().over(order) + F.col("__below"))
    picked = ranked.where(F.col("__r") == F.col("k")).select(
        *by, F.col("__v").alias("kth_value"), *[F.col(t).alias(f"kth_{t}") for t in tiebreak])
    return picked if tiebreak else picked.unionByName(settled)


def _refine(data: DataFrame, state: DataFrame, by: list[str], buckets: int) -> DataFrame:
    """One histogram pass: narrow each group's interval to the bucket holding its rank."""
    spark = data.sparkSession
    open_groups = state.where(F.col("__hi") > F.col("__lo"))
    width = (F.col("__hi") - F.col("__lo")) / buckets
    joined = join_on(data, F.broadcast(open_groups), by).where(
        (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
    bucket = F.least(F.floor((F.col("__v") - F.col("__lo")) / width).cast("bigint"), F.lit(buckets - 1))
    hist = (joined.groupBy(*by, bucket.alias("__b"))
            .agg(F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__bmin"), F.max("__v").alias("__bmax")))
    rows = {tuple(r[c] for c in by): r for r in state.collect()}
    per_group: dict[tuple, list] = {}
    for h in hist.collect():
        per_group.setdefault(tuple(h[c] for c in by), []).append(h)
    out = []
    for key, s in rows.items():
        if s["__hi"] <= s["__lo"] or key not in per_group:
            out.append(s)
            continue
        below = s["__below"]
        for h in sorted(per_group[key], key=lambda r: r["__b"]):
            if below + h["__c"] >= s["k"]:
                out.append((*key, s["k"], below, h["__bmin"], h["__bmax"], h["__c"]))
                break
            below += h["__c"]
    return spark.createDataFrame(out, state.schema)


def percentile_linear(df: DataFrame, value: str, q: float) -> float | None:
    """The q-th quantile of ``value`` over all rows with linear interpolation between
    neighbouring ranks (the usual sample-percentile definition), computed exactly."""
    n = df.where(F.col(value).isNotNull()).count()
    if n == 0:
        return None
    pos = (n - 1) * q
    lo = int(pos)
    frac = pos - lo
    first = kth_smallest(df, value, lo + 1).collect()[0]["kth_value"]
    if frac == 0 or lo + 1 >= n:
        return float(first)
    second = kth_smallest(df, value, lo + 2).collect()[0]["kth_value"]
    return float(first + frac * (second - first))
