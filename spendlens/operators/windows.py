"""Row-ordered and time-ranged windows that stay parallel when one key is huge.

A window partitioned only by account sends all of an account's rows to one
task, so a shared business card holding a third of the table would run alone.
Two bucketing schemes avoid that:

* ``with_trailing_rows``: windows over "this row and the n before it" run per
  (key, time bucket), where each key's time span is cut into slices sized to
  hold about a target number of rows (one slice for an ordinary account,
  many for a hot one). Each bucket is given copies of the n rows that
  precede it, found from the last n rows of every earlier bucket (at most n
  per bucket), so results equal an unbucketed window exactly.
* ``count_within``: counts of same-key rows within +/- a time span are
  differences of running counts, kept per (key, day).

Windows over per-day rows (rolling means, splits, look-back windows) are
bounded by the calendar span of a key and use plain key-partitioned windows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.functions.calendar import MICROS_PER_DAY, epoch_micros
from spendlens.operators.keys import join_on, keys

CARRY = "__carry"
BUCKET = "__bucket"


def with_density_buckets(df: DataFrame, by: Sequence[str], ts: str, target_rows: int) -> DataFrame:
    """Add ``__bucket``: each key's time span cut into equal-width slices holding about ``target_rows`` rows.

    An ordinary key gets a single bucket; a key with many rows gets
    proportionally many, so no bucket outgrows ``target_rows`` on average
    however skewed the keys are. The per-key statistics are one small
    aggregate joined back (adaptive execution splits a hot key's side of the join).
    """
    by = list(by)
    t = epoch_micros(ts)
    stats = (df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.min(t).alias("__t0"), F.max(t).alias("__t1"))
             .withColumn("__width", F.greatest(F.lit(1.0), (F.col("__t1") - F.col("__t0") + 1).cast("double")
                                               * F.lit(float(target_rows)) / F.col("__n"))))
    j = join_on(df, stats.select(*by, "__t0", "__width"), by)
    return (j.withColumn(BUCKET, F.floor((t - F.col("__t0")) / F.col("__width")).cast("bigint"))
            .drop("__t0", "__width"))


def with_trailing_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], n: int,
                       columns: Mapping[str, Callable[[WindowSpec], Column]],
                       carried: Sequence[str], bucket: Column | None = None,
                       target_rows: int = 1_000_000) -> DataFrame:
    """Add ``columns``, each computed over a window of this row and up to ``n`` earlier rows.

    ``order`` must be a total order within a key (e.g. timestamp, tx_id).
    ``carried`` lists the columns the window expressions read. Rows are cut
    into buckets along the first order column: by default about
    ``target_rows`` rows per bucket and key (``with_density_buckets``), or
    the given ``bucket`` expression, which must not decrease along ``order``.
    Each callable receives the window spec (partitioned by key and bucket,
    ordered by ``order``) and returns a column; use ``.rowsBetween(-n, 0)``
    or ``lag``.
    """
    by, order = list(by), list(order)
    if bucket is None:
        rows = with_density_buckets(df, by, order[0], target_rows)
    else:
        rows = df.withColumn(BUCKET, bucket)
    needed = list(dict.fromkeys([*by, *order, *carried]))
    # The last n rows of every (key, bucket): at most n per bucket.
    newest_first = Window.partitionBy(*by, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    tails = (rows.select(*needed, BUCKET).withColumn("__pos", F.row_number().over(newest_first))
             .where(F.col("__pos") <= n).drop("__pos"))
    # For each bucket, the n rows before its first row are the n tail rows before its first tail row.
    along = Window.partitionBy(*by).orderBy(*order)
    first_in_bucket = Window.partitionBy(*by, BUCKET).orderBy(*order)
    row_struct = F.struct(*[F.col(c) for c in needed if c not in by])
    carry = (tails.withColumn("__prev", F.collect_list(row_struct).over(along.rowsBetween(-n, -1)))
             .withColumn("__first", F.row_number().over(first_in_bucket) == 1)
             .where(F.col("__first") & (F.size("__prev") > 0))
             .select(*by, BUCKET, F.explode("__prev").alias("__r"))
             .select(*by, BUCKET, "__r.*")
             .withColumn(CARRY, F.lit(True)))
    both = rows.withColumn(CARRY, F.lit(False)).unionByName(carry, allowMissingColumns=True)
    spec = Window.partitionBy(*by, BUCKET).orderBy(*order)
    for name, fn in columns.items():
        both = both.withColumn(name, fn(spec))
    return both.where(~F.col(CARRY)).drop(CARRY, BUCKET)


def count_within(df: DataFrame, by: Sequence[str], ts: str, days: int, out: str = "transaction_count") -> DataFrame:
    """Add ``out``: rows with the same ``by`` values whose time is within +/- ``days`` x 24 hours
    (inclusive) of this row's, the row itself included.

    The count up to time + span less the count before time - span. Rows are
    first counted per key and time; each such point adds two queries at the
    ends of its range. Running counts within a key's one-day slice, plus the
    counts of its earlier slices, answer them in linear time.
    """
    by, span = list(by), days * MICROS_PER_DAY
    rows = df.withColumn("__t", epoch_micros(ts))
    points = rows.groupBy(*by, "__t").agg(F.count(F.lit(1)).alias("__n"))
    # At equal times: lower ends, then rows, then upper ends.
    event = F.explode(F.array(*[
        F.struct((F.col("__t") + F.lit(shift)).alias("__x"), F.lit(turn).alias("__turn"), rows_here.alias("__rows"))
        for turn, (shift, rows_here) in enumerate([(-span, F.lit(0).cast("bigint")), (0, F.col("__n")),
                                                   (span, F.lit(0).cast("bigint"))])])).alias("__e")
    events = (points.select(*by, "__t", event).select(*by, "__t", "__e.*")
              .withColumn(BUCKET, F.floor(F.col("__x") / F.lit(MICROS_PER_DAY))))
    within = Window.partitionBy(*by, BUCKET).orderBy("__x", "__turn").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (events.groupBy(*by, BUCKET).agg(F.sum("__rows").alias("__sum"))
               .select(*by, BUCKET, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__earlier")))
    ends = join_on(events.withColumn("__run", F.sum("__rows").over(within)).where("__turn != 1"), earlier, [*by, BUCKET])
    counts = ends.groupBy(*by, "__t").agg(
        F.sum((F.col("__turn") - 1) * (F.col("__earlier") + F.col("__run"))).cast("bigint").alias(out))
    return join_on(rows, counts, [*by, "__t"]).drop("__t")


def rolling_daily_means(days: DataFrame, by: Sequence[str] | None, spans: Mapping[str, int],
                        full_only: bool) -> DataFrame:
    """Means of ``daily_total`` over this and earlier active dates per key.

    ``spans`` maps output names to window lengths in active dates; with
    ``full_only`` a mean is NULL until the window holds that many dates.
    """
    by = keys(by)
    out = days
    for name, length in spans.items():
        w = Window.partitionBy(*by).orderBy("date").rowsBetween(-(length - 1), 0)
        mean = F.sum("daily_total").over(w).cast("double") / F.count("daily_total").over(w)
        out = out.withColumn(name, F.when(F.count("daily_total").over(w) == length, mean) if full_only else mean)
    return out
