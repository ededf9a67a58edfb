"""Model jobs: autoencoder scores, text classifier, splits, experiment sweeps, selection, promotion,
the full model run and the scheduled daily run."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.rules import coarse_category
from spendlens.models import autoencoder as ae
from spendlens.models import forecasters as fc
from spendlens.models.runs import (REGISTRY_SCHEMA, RUNS_SCHEMA, append_run_frame, append_runs, best_settings, compare_models,
                                   latest_versions, next_versions, promote_best_models, remove_old_runs, run_row)
from spendlens.models.text_classifier import fit_and_predict, stratified_split
from spendlens.operators.features import zscore_anomalies
from spendlens.operators.insights import category_growth, risk_score, seasonality
from spendlens.operators.keys import join_on
from spendlens.operators.quantiles import percentile_linear
from spendlens.operators.rollups import gap_filled_daily_series, histogram, with_time_and_amount
from spendlens.plans.anomaly import expanded_anomaly_features, forest_scores
from spendlens.plans.forecast import arima_frame, seasonal_trend_frame
from spendlens.session import new_workspace, ship_package, spread_for_python
from spendlens.sources.storage import path_exists, read_latest, write_version
from spendlens.sources.tables import read_ledger, read_table

ACCOUNT = ["account_id"]


# ---------------------------------------------------------------- autoencoder

def autoencoder_frame(df: DataFrame | tuple[DataFrame, list[str]], encoding_dim: int = 10, epochs: int = 100,
                      percentile: float = 0.95, features: tuple[DataFrame, list[str]] | None = None) -> tuple[DataFrame, float | None]:
    """Score every usable row of ``df``, which may also be what ``expanded_anomaly_features`` gave for the rows."""
    feats, cols = features or (df if isinstance(df, tuple) else expanded_anomaly_features(with_time_and_amount(df)))
    model = ae.fit(feats, cols, encoding_dim=encoding_dim, epochs=epochs)
    scored = ae.score(model, feats).checkpoint()
    threshold = percentile_linear(scored, "reconstruction_error", percentile)
    flag = F.lit(False) if threshold is None else F.col("reconstruction_error") > F.lit(threshold)
    return scored.withColumn("is_anomaly", flag), threshold


def autoencoder_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, _ = autoencoder_frame(read_ledger(spark, tables_dir))
    return scored.select("tx_id", "reconstruction_error", "is_anomaly")


def anomaly_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How both detectors' scores are distributed: over all rows, and apart for normal and flagged ones."""
    ledger = read_ledger(spark, tables_dir)
    features = expanded_anomaly_features(with_time_and_amount(ledger))
    parts = []
    for detector, score, (scored, _) in (("isolation_forest", "anomaly_score", forest_scores(ledger, features=features)),
                                         ("autoencoder", "reconstruction_error", autoencoder_frame(features))):
        kinds = scored.withColumn("population", F.when(F.col("is_anomaly"), "anomaly").otherwise("normal"))
        both = histogram(scored, score, 50).withColumn("population", F.lit("all")).unionByName(histogram(kinds, score, 30, ["population"]))
        parts.append(both.select(F.lit(detector).alias("detector"), "population", "bin", "bin_start", "bin_end", "count"))
    return parts[0].union(parts[1])


# ---------------------------------------------------------------- splits and text model

def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = with_time_and_amount(read_ledger(spark, tables_dir))
    return rows.select("tx_id", "merchant", coarse_category("mcc").alias("label"))


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping each code-derived label's share."""
    return stratified_split(_labelled(spark, tables_dir), "label", 0.2, 42).select("tx_id", "label", "split")


def text_category_model(spark: SparkSession, tables_dir: str, runs_root: str | None = None) -> DataFrame:
    """Merchant-text classifier of the code-derived category; held-out predictions and a recorded run."""
    rows = _labelled(spark, tables_dir).where(F.col("merchant").isNotNull())
    split = stratified_split(rows, "label", 0.2, 42).checkpoint()
    out, accuracy = fit_and_predict(split, "merchant", "label")
    majority = split.where(F.col("split") == "test").groupBy("label").count().orderBy(F.desc("count")).first()
    n_test = split.where(F.col("split") == "test").count()
    append_runs(spark, runs_root or new_workspace(spark, "runs"), [run_row(
        "categorization", "random_forest", {"vocab_size": 100, "num_trees": 100, "seed": 42, "text": "merchant"},
        {"accuracy": accuracy, "majority_baseline": (majority["count"] / n_test) if majority and n_test else None})])
    return out.select("tx_id", "split", "label", "predicted_label")


# ---------------------------------------------------------------- experiments

MEAN_METRIC = {"isolation_forest": "mean_anomaly_score", "autoencoder": "mean_reconstruction_error"}


def _run_setting(algorithm: str, params: dict, measure: Callable[[], tuple[int, int, float]], **place) -> tuple[tuple, tuple]:
    """(result, run record) of one setting, named by its first parameter; a failure is recorded, not raised.

    ``measure`` returns the anomalies found, all rows and the mean score.
    """
    name, value = next(iter(params.items()))
    try:
        found, rows, mean = measure()
        metrics = {"anomalies_detected": found, "anomaly_rate": found / rows, MEAN_METRIC[algorithm]: mean}
    except Exception:
        metrics = None
    status = "failed" if metrics is None else "finished"
    return ((algorithm, f"{name}={value}", status, *(metrics.values() if metrics else (None, None, None))),
            run_row("anomaly_detection", algorithm, params, metrics, status.upper(), **place))


def anomaly_experiments(spark: SparkSession, tables_dir: str, runs_root: str | None = None,
                        contaminations=(0.05, 0.1, 0.15, 0.2), encoding_dims=(8, 16, 32),
                        epochs: int = 50) -> DataFrame:
    """Forest at four contaminations (scored once) and the autoencoder at three encoding sizes."""
    ledger = read_ledger(spark, tables_dir)
    sweep = new_workspace(spark, "sweep").rsplit("-", 1)[-1]

    @cache
    def features() -> tuple[DataFrame, list[str]]:
        return expanded_anomaly_features(with_time_and_amount(ledger))

    @cache
    def forest() -> tuple[DataFrame, int, float]:
        scored = forest_scores(ledger, 0.1, features=features())[0].drop("is_anomaly").checkpoint()
        return scored, *scored.agg(F.count(F.lit(1)), F.avg("anomaly_score")).first()

    def forest_at(contamination: float) -> tuple[int, int, float]:
        scored, n, mean = forest()
        threshold = percentile_linear(scored, "anomaly_score", 1.0 - contamination)
        return scored.where(F.col("anomaly_score") >= threshold).count(), n, mean

    def autoencoder_at(dim: int) -> tuple[int, int, float]:
        scored, _ = autoencoder_frame(ledger, dim, epochs, features=features())
        return tuple(scored.agg(F.count_if("is_anomaly"), F.count(F.lit(1)), F.avg("reconstruction_error")).first())

    settings = [("isolation_forest", {"contamination": c, "n_estimators": 100}, partial(forest_at, c)) for c in contaminations]
    settings += [("autoencoder", {"encoding_dim": d, "epochs": epochs}, partial(autoencoder_at, d)) for d in encoding_dims]
    done = [_run_setting(*setting, sweep_id=sweep, grid_position=i) for i, setting in enumerate(settings)]
    append_runs(spark, runs_root or new_workspace(spark, "runs"), [run for _, run in done])
    return spark.createDataFrame([row for row, _ in done], "algorithm string, setting string, status string, "
                                 "anomalies_detected bigint, anomaly_rate double, mean_score double")


EXPERIMENT_SCHEMA = ("account_id string, algorithm string, forecast_periods int, setting string, status string, "
                     "forecast_mean double, forecast_std double")
HORIZONS = (7, 14, 30)
MODES = ("additive", "multiplicative")
ORDERS = ((1, 1, 1), (2, 1, 2), (1, 1, 2))
SWEEP_ORDER = [f"{name}|{h}|{setting}" for h in HORIZONS
               for name, settings in (("seasonal_trend", MODES), ("arima", ORDERS)) for setting in settings]


def _sweep_account(y: np.ndarray) -> list[tuple]:
    """All runs of one series. A model is fitted once: its forecast for fewer days is the start of the longest one."""
    longest = max(HORIZONS)
    settings = [("seasonal_trend", mode, lambda mode=mode: fc.seasonal_trend(y, longest, mode).predicted[-longest:]) for mode in MODES]
    settings += [("arima", f"({order[0]}, {order[1]}, {order[2]})", lambda order=order: fc.arima(y, order, longest).forecast) for order in ORDERS]
    out = []
    for name, setting, forecast in settings:
        try:
            pred = forecast()
            out += [(name, h, setting, "finished", float(np.mean(pred[:h])), float(np.std(pred[:h], ddof=1))) for h in HORIZONS]
        except Exception:  # one failed run does not stop the sweep
            out += [(name, h, setting, "failed", None, None) for h in HORIZONS]
    return out


def forecasting_experiments(spark: SparkSession, tables_dir: str, runs_root: str | None = None,
                            min_dates: int = 60) -> DataFrame:
    """Fifteen forecasting runs per account with enough history, recorded in the runs table."""
    series = gap_filled_daily_series(read_ledger(spark, tables_dir), ACCOUNT).select(
        *ACCOUNT, "date", F.col("amount").cast("double").alias("y"))

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        if len(pdf) < min_dates:
            return pd.DataFrame(columns=["account_id", "algorithm", "forecast_periods", "setting", "status",
                                         "forecast_mean", "forecast_std"])
        res = _sweep_account(pdf["y"].to_numpy(float))
        return pd.DataFrame([(pdf["account_id"].iloc[0], *r) for r in res],
                            columns=["account_id", "algorithm", "forecast_periods", "setting", "status",
                                     "forecast_mean", "forecast_std"])

    ship_package(spark)
    results = (spread_for_python(series, ACCOUNT).groupBy("account_id").applyInPandas(sweep, EXPERIMENT_SCHEMA)
               .withColumns({c: F.when(F.isnan(c), None).otherwise(F.col(c)) for c in ("forecast_mean", "forecast_std")})
               .checkpoint())
    now = F.lit(dt.datetime.now().replace(tzinfo=None)).cast("timestamp_ntz")
    runs = results.select(
        F.expr("uuid()").alias("run_id"), F.lit(new_workspace(spark, "sweep").rsplit("-", 1)[-1]).alias("sweep_id"),
        (F.array_position(F.lit(SWEEP_ORDER), F.concat_ws("|", "algorithm", "forecast_periods", "setting")) - 1)
        .cast("int").alias("grid_position"), F.lit("forecasting").alias("experiment"), "algorithm", "account_id",
        F.create_map(F.lit("forecast_periods"), F.col("forecast_periods").cast("string"),
                     F.lit("setting"), F.col("setting")).alias("params"),
        F.when(F.col("status") == "finished", F.create_map(F.lit("forecast_mean"), F.col("forecast_mean"),
                                                           F.lit("forecast_std"), F.col("forecast_std")))
        .alias("metrics"),
        F.upper("status").alias("status"), now.alias("started_at"), now.alias("ended_at"))
    append_run_frame(runs.select([F.col(f.name).cast(f.dataType) for f in RUNS_SCHEMA.fields]),
                     runs_root or new_workspace(spark, "runs"))
    return results


# ---------------------------------------------------------------- selection and registry

def model_selection_run(spark: SparkSession, tables_dir: str, root: str | None = None, epochs: int = 50) -> DataFrame:
    """Run both sweeps on the ledger, compare their records and promote the best setting of each model.

    Below ``root`` the runs table, the comparison report (``comparison``, ARIMA
    included) and the model registry grow with every call; versions count on.
    """
    root = root or new_workspace(spark, "selection")
    started = F.lit(dt.datetime.now().replace(tzinfo=None)).cast("timestamp_ntz")
    anomaly_experiments(spark, tables_dir, f"{root}/runs", epochs=epochs)
    forecasting_experiments(spark, tables_dir, f"{root}/runs")
    best = best_settings(read_latest(spark, f"{root}/runs").where(F.col("started_at") >= started)).checkpoint()
    write_version(best, f"{root}/comparison")
    registry = f"{root}/registry"
    known = spark.read.schema(REGISTRY_SCHEMA).parquet(registry) if path_exists(spark, registry) else spark.createDataFrame([], REGISTRY_SCHEMA)
    promoted = next_versions(best.where("algorithm != 'arima'").withColumnRenamed("algorithm", "model_name"), known).checkpoint()
    promoted.select(*REGISTRY_SCHEMA.fieldNames()).write.mode("append").parquet(registry)
    return promoted.select("account_id", F.col("model_name").alias("algorithm"), "setting", "forecast_periods", "criterion", "version", "stage")


def compare_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(read_table(spark, tables_dir, "model_runs"))


def promote_best_models_job(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Append the winners to a model registry (new versions, Production) and return the appended rows."""
    root = registry_root or new_workspace(spark, "registry")
    exists = path_exists(spark, root)
    registry = spark.read.schema(REGISTRY_SCHEMA).parquet(root) if exists else spark.createDataFrame([], REGISTRY_SCHEMA)
    new = promote_best_models(read_table(spark, tables_dir, "model_runs"), registry).checkpoint()
    new.write.mode("append").parquet(root)
    latest_versions(spark.read.parquet(root)).createOrReplaceTempView("latest_model_versions")
    return new


def cleanup_old_runs(spark: SparkSession, tables_dir: str, as_of: str = "2024-12-31",
                     runs_root: str | None = None) -> DataFrame:
    """Remove runs started more than seven days before ``as_of`` from the runs table and return what stays.

    Without ``runs_root`` the table is a copy of ``model_runs``.
    """
    root = runs_root or new_workspace(spark, "runs")
    if runs_root is None:
        write_version(read_table(spark, tables_dir, "model_runs"), root)
    return remove_old_runs(spark, root, as_of, 7)


# ---------------------------------------------------------------- recommendations

def ml_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules raised per account: high risk, unusual spending share, seasonal pattern, category growth."""
    ledger = read_ledger(spark, tables_dir)
    rows = with_time_and_amount(ledger)
    counts = rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("__n"))
    unusual = zscore_anomalies(ledger, 2.5, ACCOUNT).groupBy("account_id").agg(F.count(F.lit(1)).alias("__z"))
    growth = (category_growth(ledger, ACCOUNT).where((F.col("growth") > 0.2) | F.col("is_new"))
              .groupBy("account_id").agg(F.lit(True).alias("__grow")))
    j = join_on(counts, risk_score(ledger, ACCOUNT).select("account_id", "risk_score"), ACCOUNT, "left")
    j = join_on(j, unusual, ACCOUNT, "left")
    j = join_on(j, seasonality(ledger, ACCOUNT).select("account_id", "variation_pct"), ACCOUNT, "left")
    j = join_on(j, growth, ACCOUNT, "left")
    rules = F.filter(F.array(
        F.when(F.col("risk_score") > 70, F.struct(F.lit("high_risk").alias("rule"), F.lit("high").alias("priority"))),
        F.when(F.coalesce(F.col("__z"), F.lit(0)) > 0.05 * F.col("__n"),
               F.struct(F.lit("unusual_spending").alias("rule"), F.lit("medium").alias("priority"))),
        F.when(F.col("variation_pct") > 50,
               F.struct(F.lit("seasonal_pattern").alias("rule"), F.lit("low").alias("priority"))),
        F.when(F.coalesce(F.col("__grow"), F.lit(False)),
               F.struct(F.lit("category_growth").alias("rule"), F.lit("medium").alias("priority")))),
        lambda x: x.isNotNull())
    return j.select("account_id", F.explode(rules).alias("r")).select("account_id", "r.rule", "r.priority")


# ---------------------------------------------------------------- full run and daily run

def ml_full_run(spark: SparkSession, tables_dir: str, report_root: str | None = None) -> DataFrame:
    """Forest, seasonal-trend and ARIMA forecasters on the whole ledger; one status row per model and a report."""
    ledger = read_ledger(spark, tables_dir)
    results = []
    try:
        flagged, _ = forest_scores(ledger, 0.1)
        rate = flagged.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
        results.append(("isolation_forest", "success", rate, None, None))
    except Exception:  # one model's failure does not stop the others
        results.append(("isolation_forest", "failure", None, None, None))
    series = gap_filled_daily_series(ledger, []).select(
        F.lit(None).cast("string").alias("account_id"), "date", F.col("amount").cast("double").alias("y"))
    for name, frame in (("seasonal_trend", lambda: seasonal_trend_frame(series, 30)),
                        ("arima", lambda: arima_frame(series, (1, 1, 1), 30, skip_failed=False))):
        try:
            s = (frame().where("is_forecast")
                 .agg(F.avg("predicted_amount").alias("m"), F.stddev_samp("predicted_amount").alias("s")).first())
            results.append((name, "success", None, s["m"], s["s"]))
        except Exception:  # one model's failure does not stop the others
            results.append((name, "failure", None, None, None))
    out = spark.createDataFrame(
        [(m, s, r, fm, fs, "high_anomaly_rate" if r is not None and r > 0.2 else None) for m, s, r, fm, fs in results],
        "model string, status string, anomaly_rate double, forecast_mean double, forecast_std double, warning string")
    report = {"generated_at": dt.datetime.now().isoformat(), "results": [r.asDict() for r in out.collect()],
              "recommendations": [f"{r['model']}: review the anomaly rate" for r in out.collect() if r["warning"]]}
    root = report_root or new_workspace(spark, "reports")
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("errorifexists").text(
        f"{root}/model_comparison_{dt.datetime.now().strftime('%Y%m%d_%H%M%S')}")
    return out
