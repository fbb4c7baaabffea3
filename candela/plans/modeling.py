"""Model jobs: training sets, splits, fitting, tuning, evaluation and scoring.

The indexed training set is written once per job to the lake and read back,
so the many fits of a job share one short lineage that survives the loss of
an executor; fits of independent folds run concurrently.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.ml import gbt
from candela.operators import metrics, splits
from candela.operators.series import neighbor, with_row_index
from candela.operators import signals as sig
from candela.operators.indicators import MODEL_FEATURES, TARGET
from candela.plans.lake import feature_snapshot, feature_table
from candela.plans.workspace import DEFAULT_AS_OF, Lake, fresh_name, lake_for

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["scope", "fold", "asset", "rows", "mae", "rmse", "r2"]
#: Name under which training saves its models.
TRAINING = "train_price_model"
ROWS_PER_TASK = 50_000
FOLD_COLUMNS = ["fold", "train_rows", "test_rows", "mae", "rmse", "r2"]


def kept_condition(cols=MODEL_FEATURES + [TARGET]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def training_rows(features: DataFrame) -> DataFrame:
    """Feature rows with every model feature and the target present (NaN counts as missing)."""
    return features.where(kept_condition())


def summarize_training(features: DataFrame) -> DataFrame:
    """Rows kept and dropped and the target's range and mean over kept rows."""
    kept = kept_condition()
    t = F.when(kept, F.col(TARGET))
    return features.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.min(t).alias("target_min"),
        F.max(t).alias("target_max"),
        F.avg(t).alias("target_mean"),
    ).select(
        "total_rows",
        "kept_rows",
        (F.col("total_rows") - F.col("kept_rows")).alias("dropped_rows"),
        "target_min",
        "target_max",
        "target_mean",
    )


def materialize(spark: SparkSession, df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Write ``df`` under the lake and return it read back (and cached)."""
    path = lake.path("work", fresh_name(name))
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).cache()


def shift_target(features: DataFrame, horizon: int) -> DataFrame:
    """Replace the target by the same asset's target ``horizon`` rows later (NULL past the end)."""
    numbered = with_row_index(features, "asset", "timestamp")
    ahead = neighbor(numbered, "asset", "_rn", horizon, {TARGET: "_ahead"})
    return ahead.drop(TARGET, "_rn").withColumnRenamed("_ahead", TARGET)


def indexed_training_set(spark: SparkSession, features: DataFrame, lake: Lake, horizon: int = 0, allow_empty: bool = False):
    """Training rows with chronological index ``idx`` and, for ``horizon > 0``,
    the target moved ``horizon`` rows ahead within each asset; plus the row count.

    Fitting jobs fail on an empty set; reports pass ``allow_empty``."""
    rows = features
    if horizon > 0:
        rows = shift_target(rows, horizon)
    rows = training_rows(rows)
    indexed = materialize(spark, splits.chronological_index(rows), lake, "training")
    n = indexed.count()
    if n == 0 and not allow_empty:
        raise ValueError("no training rows: the feature table is empty or lacks the target")
    # Fits run a few short jobs per tree, so partitions should not be smaller than worth a task.
    parts = n // ROWS_PER_TASK + 1
    if indexed.rdd.getNumPartitions() > parts:
        small = indexed.coalesce(parts).cache()
        small.count()
        indexed.unpersist()
        indexed = small
    return indexed, n


def _log_summary(features: DataFrame) -> None:
    s = summarize_training(features).first()
    log.info(
        "training rows kept %s, dropped %s; target min %s max %s mean %s",
        s["kept_rows"], s["dropped_rows"], s["target_min"], s["target_max"], s["target_mean"],
    )


def _log_importances(spark: SparkSession, model) -> None:
    for r in gbt.importances(model, spark).collect():
        log.info("importance %d %s %.6f", r["rank"], r["feature"], r["importance"])


def _score_rows(model, rows: DataFrame) -> DataFrame:
    scored = gbt.predict(model, gbt.scoring_input(rows))
    return scored.withColumn("actual", F.col(TARGET))


def _fold_sets(indexed: DataFrame, n: int, gap: int = 0):
    for fold, lo, hi in splits.fold_ranges(n):
        train = indexed.where(F.col("idx") < lo - gap)
        test = indexed.where((F.col("idx") >= lo) & (F.col("idx") < hi))
        yield fold, lo, hi, train, test


def cross_validate(spark: SparkSession, indexed: DataFrame, n: int, p: gbt.BoostParams, gap: int = 0, with_final: bool = False):
    """Refit per expanding fold and score its test rows: one row per fold.

    With ``with_final`` the fit on all rows runs concurrently with the folds
    and is returned too, as ``(scores, final_model)``.
    """
    def task(fold, lo, hi, train, test):
        def run():
            model = gbt.fit(train, p)
            m = metrics.regression_metrics(_score_rows(model, test)).first()
            return (fold, max(0, lo - gap), hi - lo, m["mae"], m["rmse"], m["r2"])

        return run

    tasks = [task(*f) for f in _fold_sets(indexed, n, gap)]
    if with_final:
        tasks.append(lambda: gbt.fit(indexed, p))
    results = gbt.parallel(tasks)
    rows = results[: len(results) - 1] if with_final else results
    scores = spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double")
    return (scores, results[-1]) if with_final else scores


def _version(run_time: dt.datetime) -> str:
    return run_time.strftime("%Y%m%dT%H%M%S")


def train_model(
    spark: SparkSession, features: DataFrame, lake: Lake, p: gbt.BoostParams = gbt.TRAIN_PARAMS, run_time=DEFAULT_AS_OF
) -> DataFrame:
    """Cross-validate, fit the final model on all rows and save it as active and dated."""
    _log_summary(features)
    indexed, n = indexed_training_set(spark, features, lake)
    scores, final = cross_validate(spark, indexed, n, p, with_final=True)
    gbt.save(final, lake.models, _version(run_time), TRAINING)
    _log_importances(spark, final)
    out = lake.path("reports", "train_folds")
    scores.write.mode("overwrite").parquet(out)
    indexed.unpersist()
    return spark.read.parquet(out)


def train_price_model(spark: SparkSession, tables_dir: str, run_time=DEFAULT_AS_OF) -> DataFrame:
    """Five expanding time-ordered folds of the boosted-tree price model; saves the final fit."""
    lake = lake_for(spark, tables_dir)
    return train_model(spark, feature_snapshot(spark, tables_dir), lake, run_time=run_time)


def ensure_model(spark: SparkSession, tables_dir: str, job: str | None = None, features: DataFrame | None = None):
    """The active model of the input folder's lake (or the last one saved by ``job``) for reports.

    A lake without one gets a model by the training settings first, from
    ``features`` if the caller has written them already.
    """
    lake = lake_for(spark, tables_dir)
    model = gbt.load(spark, lake.models, job)
    if model is None:
        features = feature_snapshot(spark, tables_dir) if features is None else features
        indexed, _ = indexed_training_set(spark, features, lake)
        model = gbt.fit(indexed, gbt.TRAIN_PARAMS)
        gbt.save(model, lake.models, _version(DEFAULT_AS_OF), TRAINING)
        indexed.unpersist()
    return model


def tune_model(
    spark: SparkSession, features: DataFrame, lake: Lake, p: gbt.BoostParams = gbt.TUNE_PARAMS, run_time=DEFAULT_AS_OF
) -> DataFrame:
    """Early-stopped tree count per fold, then a refit on all rows with the mean best count."""
    _log_summary(features)
    indexed, n = indexed_training_set(spark, features, lake)

    def task(fold, lo, hi, train, test):
        def run():
            s = gbt.early_stopped(train, test, p)
            return (fold, lo, hi - lo, s.best_iteration, s.mae, s.rmse, s.r2)

        return run

    rows = gbt.parallel([task(*f) for f in _fold_sets(indexed, n)])
    trees = max(1, int(sum(r[3] for r in rows) / len(rows)))
    log.info("final tree count %d", trees)
    final = gbt.fit(indexed, replace(p, trees=trees))
    gbt.save(final, lake.models, _version(run_time))
    indexed.unpersist()
    scores = spark.createDataFrame(
        rows, "fold int, train_rows bigint, test_rows bigint, best_iteration int, mae double, rmse double, r2 double"
    )
    out = lake.path("reports", "tune_folds")
    scores.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tune_and_retrain(spark: SparkSession, tables_dir: str, run_time=DEFAULT_AS_OF) -> DataFrame:
    """Choose the tree count by early stopping per fold and retrain on all rows."""
    return tune_model(spark, feature_snapshot(spark, tables_dir), lake_for(spark, tables_dir), run_time=run_time)


def evaluate(spark: SparkSession, features: DataFrame, lake: Lake, model) -> DataFrame:
    """In-sample, holdout, per-fold, fold-mean and per-asset metrics; exports predictions."""
    from candela.sources.predictions import write_predictions

    p = gbt.params_of(model)
    indexed, n = indexed_training_set(spark, features, lake)
    in_sample = materialize(spark, _score_rows(model, indexed), lake, "in_sample")
    preds = in_sample.select(
        "asset", "timestamp", "actual", "predicted", F.abs(F.col("actual") - F.col("predicted")).alias("error")
    )
    write_predictions(preds, lake.path("reports", "predictions_csv"))
    _log_importances(spark, model)

    cut = splits.holdout_cut(n)

    def holdout():
        m = gbt.fit(indexed.where(F.col("idx") < cut), p)
        return metrics.regression_metrics(_score_rows(m, indexed.where(F.col("idx") >= cut))).first()

    def fold_task(fold, lo, hi, train, test):
        def run():
            m = gbt.fit(train, p)
            return (fold, metrics.regression_metrics(_score_rows(m, test)).first())

        return run

    results = gbt.parallel([holdout] + [fold_task(*f) for f in _fold_sets(indexed, n)])
    h, folds = results[0], results[1:]
    rows = [("holdout", 0, "", h["rows"], h["mae"], h["rmse"], h["r2"])]
    rows += [("fold", f, "", m["rows"], m["mae"], m["rmse"], m["r2"]) for f, m in folds]
    fixed = spark.createDataFrame(rows, "scope string, fold int, asset string, rows bigint, mae double, rmse double, r2 double")
    fold_rows = fixed.where(F.col("scope") == "fold")
    mean = metrics.fold_mean(fold_rows).select(F.lit("fold_mean").alias("scope"), F.lit(0).alias("fold"), F.lit("").alias("asset"), "rows", "mae", "rmse", "r2")
    whole = metrics.regression_metrics(in_sample).select(F.lit("in_sample").alias("scope"), F.lit(0).alias("fold"), F.lit("").alias("asset"), "rows", "mae", "rmse", "r2")
    per_asset = metrics.regression_metrics(in_sample, by="asset").select(F.lit("asset").alias("scope"), F.lit(0).alias("fold"), "asset", "rows", "mae", "rmse", "r2")
    report = whole.unionByName(fixed).unionByName(mean).unionByName(per_asset).select(*REPORT_COLUMNS)
    out = lake.path("reports", "evaluation")
    report.write.mode("overwrite").parquet(out)
    indexed.unpersist()
    in_sample.unpersist()
    return spark.read.parquet(out)


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the saved model and export its in-sample predictions as CSV."""
    lake = lake_for(spark, tables_dir)
    features = feature_snapshot(spark, tables_dir)
    return evaluate(spark, features, lake, ensure_model(spark, tables_dir, features=features))


def refresh_model(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, run_time=DEFAULT_AS_OF) -> DataFrame:
    """Weekly refresh: rebuild the lake; if valid, tune, retrain, save and evaluate.

    When the lake's validation fails nothing is retrained, the active model
    stays and no rows are returned.
    """
    from candela.plans.lake import build_lake

    features = build_lake(spark, tables_dir, as_of=as_of, run_time=run_time)
    if features.isEmpty():
        log.warning("lake validation failed; the active model is kept")
        return spark.createDataFrame([], "scope string, fold int, asset string, rows bigint, mae double, rmse double, r2 double")
    lake = lake_for(spark, tables_dir)
    tune_model(spark, features, lake, run_time=run_time)
    model = gbt.load(spark, lake.models)
    return evaluate(spark, features, lake, model)


def chronological_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row's chronological index, fold roles and holdout role."""
    lake = lake_for(spark, tables_dir)
    indexed, n = indexed_training_set(spark, feature_table(spark, tables_dir), lake, allow_empty=True)
    return splits.split_roles(indexed, n).select("asset", "timestamp", "idx", "test_fold", "first_train_fold", "holdout")


def previous_price_rows(features: DataFrame) -> DataFrame:
    """Rows with the previous-price stand-in forecast (NULL without a previous row)."""
    numbered = with_row_index(features, "asset", "timestamp")
    return neighbor(numbered, "asset", "_rn", -1, {TARGET: "predicted"}).drop("_rn")


def naive_report(spark: SparkSession, features: DataFrame, lake: Lake) -> DataFrame:
    """The metric report of the previous-price stand-in: folds, fold mean, holdout, in-sample, assets."""
    indexed, n = indexed_training_set(spark, previous_price_rows(features), lake, allow_empty=True)
    roles = splits.split_roles(indexed, n).withColumn("actual", F.col(TARGET)).where(F.col("predicted").isNotNull())
    folds_df = metrics.regression_metrics(roles.where(F.col("test_fold").isNotNull()), by="test_fold")
    all_folds = spark.createDataFrame([(i,) for i in range(1, splits.N_FOLDS + 1)], "test_fold int")
    folds_df = all_folds.join(folds_df, "test_fold", "left").select(
        F.lit("fold").alias("scope"), F.col("test_fold").alias("fold"), F.lit("").alias("asset"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "mae", "rmse", "r2",
    )
    mean = metrics.fold_mean(folds_df).select(F.lit("fold_mean").alias("scope"), F.lit(0).alias("fold"), F.lit("").alias("asset"), "rows", "mae", "rmse", "r2")
    hold = metrics.regression_metrics(roles.where(F.col("holdout") == "test")).select(F.lit("holdout").alias("scope"), F.lit(0).alias("fold"), F.lit("").alias("asset"), "rows", "mae", "rmse", "r2")
    whole = metrics.regression_metrics(roles).select(F.lit("in_sample").alias("scope"), F.lit(0).alias("fold"), F.lit("").alias("asset"), "rows", "mae", "rmse", "r2")
    per_asset = metrics.regression_metrics(roles, by="asset").select(F.lit("asset").alias("scope"), F.lit(0).alias("fold"), "asset", "rows", "mae", "rmse", "r2")
    return folds_df.unionByName(mean).unionByName(hold).unionByName(whole).unionByName(per_asset).select(*REPORT_COLUMNS)


def naive_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric report of the previous-price forecast over the project's splits."""
    return naive_report(spark, feature_table(spark, tables_dir), lake_for(spark, tables_dir))


def prediction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export stand-in predictions as CSV, read them back with a schema and summarise them."""
    from candela.sources.predictions import read_predictions, summarize_predictions, write_predictions

    lake = lake_for(spark, tables_dir)
    indexed, _ = indexed_training_set(
        spark, previous_price_rows(feature_table(spark, tables_dir)), lake, allow_empty=True
    )
    preds = indexed.where(F.col("predicted").isNotNull()).select(
        "asset", "timestamp", F.col(TARGET).alias("actual"), "predicted",
        F.abs(F.col(TARGET) - F.col("predicted")).alias("error"),
    )
    path = lake.path("reports", "naive_predictions_csv")
    write_predictions(preds, path)
    return summarize_predictions(read_predictions(spark, path))


def training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and dropped for missing features and the target's range and mean."""
    return summarize_training(feature_table(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named feature importances of the model that training saved last, descending."""
    return gbt.importances(ensure_model(spark, tables_dir, TRAINING), spark)


def score_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row scored by the active model, with the absolute error."""
    features = feature_snapshot(spark, tables_dir)
    scored = _score_rows(ensure_model(spark, tables_dir, features=features), features)
    return scored.select(
        "asset", "timestamp", "actual", "predicted", F.abs(F.col("actual") - F.col("predicted")).alias("error")
    )


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit with the saved model's settings on the first 80% in time order; score the rest."""
    lake = lake_for(spark, tables_dir)
    features = feature_snapshot(spark, tables_dir)
    p = gbt.params_of(ensure_model(spark, tables_dir, features=features))
    indexed, n = indexed_training_set(spark, features, lake)
    cut = splits.holdout_cut(n)
    model = gbt.fit(indexed.where(F.col("idx") < cut), p)
    m = metrics.regression_metrics(_score_rows(model, indexed.where(F.col("idx") >= cut)))
    return m.select(
        F.lit(cut).cast("long").alias("train_rows"), F.col("rows").alias("test_rows"), "mae", "rmse", "r2"
    )


def next_hour_price_model(spark: SparkSession, tables_dir: str, horizon: int = 1, run_time=DEFAULT_AS_OF) -> DataFrame:
    """Cross-validate on the price ``horizon`` rows ahead with an ``horizon``-row gap; save the final fit."""
    lake = lake_for(spark, tables_dir)
    indexed, n = indexed_training_set(spark, feature_snapshot(spark, tables_dir), lake, horizon=horizon)
    scores, final = cross_validate(spark, indexed, n, gbt.TRAIN_PARAMS, gap=horizon, with_final=True)
    models = lake.path("models_horizon", f"h={horizon}")
    gbt.save(final, models, _version(run_time))
    spark.createDataFrame([(horizon,)], "horizon int").write.mode("overwrite").json(f"{models}/horizon")
    out = lake.path("reports", f"horizon_{horizon}_folds")
    scores.write.mode("overwrite").parquet(out)
    indexed.unpersist()
    return spark.read.parquet(out)


def serve(spark: SparkSession, features: DataFrame, model) -> DataFrame:
    """The ten-field signal per asset; every asset falls back when there is no model."""
    latest = sig.latest_rows(features, ("price_usd", "crypto_encoded"))
    if model is None:
        scored = latest.withColumn("predicted_price", F.lit(None).cast("double"))
        return sig.signal_fields(scored, sig.trend(features), fallback_all=True)
    inputs = gbt.scoring_input(latest).select("asset", *MODEL_FEATURES)
    predicted = gbt.predict(model, inputs).select("asset", F.col("predicted").alias("predicted_price"))
    return sig.signal_fields(latest.join(predicted, "asset"), sig.trend(features))


def serve_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals from the active model for every asset, written as one signal table."""
    lake = lake_for(spark, tables_dir)
    features = feature_snapshot(spark, tables_dir)
    model = gbt.load(spark, lake.models)
    signals_df = serve(spark, features, model)
    out = lake.path("signals")
    signals_df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).drop("asset")


def request_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signal request answered with its asset's served signal or a complete fallback row."""
    from candela.plans.lake import feature_snapshot
    from candela.sources.tables import read_table

    features = feature_snapshot(spark, tables_dir)
    latest = sig.latest_rows(features, ("price_usd", "crypto_encoded"))
    resolved = sig.resolve_requests(read_table(spark, tables_dir, "user_requests"), latest)
    served = serve(spark, features, gbt.load(spark, lake_for(spark, tables_dir).models)).drop("coin")
    j = resolved.join(served, "asset", "left")
    ok = F.col("status") == "ok"
    cols = [F.col("coin")] + [
        F.when(ok, F.col(name)).otherwise(value).alias(name) for name, value in sig.fallback_values().items()
    ]
    return j.select("request_id", *cols)
