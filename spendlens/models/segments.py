"""Accounts sorted into segments of similar spending habits by k-means over three features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("daily_spend", "weekend_share", "essentials_share")
ESSENTIALS = ("grocery", "utilities", "gas")


def habit_features(ledger: DataFrame) -> DataFrame:
    """Per account: log of its median daily total, and the shares of weekend and of essential transactions."""
    days = (ledger.where("account_id is not null and timestamp is not null and amount is not null")
            .groupBy("account_id", F.to_date("timestamp").alias("date"))
            .agg(F.sum("amount").alias("total"), F.count("*").alias("n"), F.count_if(F.lower("category").isin(*ESSENTIALS)).alias("essential")))
    # An account has one row a day here, so its exact median is cheap.
    return days.groupBy("account_id").agg(
        F.log1p(F.greatest(F.median("total"), F.lit(0.0))).alias("daily_spend"),
        (F.sum(F.when(F.weekday("date") >= 5, F.col("n")).otherwise(0)) / F.sum("n")).alias("weekend_share"),
        (F.sum("essential") / F.sum("n")).alias("essentials_share"))


def _scaled(means: list[float], deviations: list[float]) -> Column:
    return F.array(*[(F.col(c) - m) / d if d else F.lit(0.0) for c, m, d in zip(FEATURES, means, deviations, strict=True)])


def fit_segments(features: DataFrame, k: int = 3, starts: int = 20) -> DataFrame:
    """One row per segment: its centre, and the means and deviations that features are scaled by.

    The best of ``starts`` random starts counts, since a single one often ends
    in a split that is well above the best. Segments are numbered by rising
    ``daily_spend``. Without accounts there are no segments.
    """
    spark = features.sparkSession
    schema = "segment int, centre array<double>, means array<double>, deviations array<double>"
    stats = features.agg(*[f(c) for f in (F.avg, F.stddev_pop) for c in FEATURES]).first()
    if stats[0] is None:
        return spark.createDataFrame([], schema)
    means, deviations = list(stats[:len(FEATURES)]), list(stats[len(FEATURES):])
    # A constant feature may keep a deviation of rounding size.
    deviations = [d if d > 1e-12 * max(1.0, abs(m)) else 0.0 for m, d in zip(means, deviations, strict=True)]
    points = features.select(array_to_vector(_scaled(means, deviations)).alias("features")).checkpoint()
    centres = [p.features for p in points.distinct().limit(k + 1).collect()]
    if len(centres) > k:  # else each distinct point is a centre of its own
        models = [KMeans(k=k, seed=seed, initMode=("random", "k-means||")[seed % 2], maxIter=200, tol=1e-6).fit(points)
                  for seed in range(starts)]
        centres = min(models, key=lambda m: m.summary.trainingCost).clusterCenters()
    centres = sorted([float(x) for x in c] for c in centres)
    return spark.createDataFrame([(i, c, means, deviations) for i, c in enumerate(centres)], schema)


def place_accounts(features: DataFrame, segments: DataFrame) -> DataFrame:
    """``features`` with the segment whose centre is nearest; the few rows of ``segments`` become constants of the plan."""
    fitted = segments.orderBy("segment").collect()
    if not fitted:
        return features.withColumn("segment", F.lit(None).cast("int"))
    at = _scaled(fitted[0].means, fitted[0].deviations)
    distances = [F.struct(sum((at[i] - x) * (at[i] - x) for i, x in enumerate(s.centre)).alias("distance"),
                          F.lit(s.segment).alias("segment")) for s in fitted]
    return features.withColumn("segment", F.array_min(F.array(*distances))["segment"])
