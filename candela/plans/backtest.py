"""How well price signals and model versions would have done."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.ml import gbt
from candela.operators import metrics, splits
from candela.operators.indicators import TARGET
from candela.operators.series import neighbor, with_row_index
from candela.plans.lake import feature_snapshot
from candela.plans.modeling import indexed_training_set
from candela.plans.workspace import Lake, fresh_name, lake_for

FORECASTS = "fold int, asset string, timestamp timestamp, price_usd double, target double, target_time timestamp, forecast double"
BACKTEST = (
    "scope string, asset string, signals long, up_share double, hold_return_pct double, up_signals long, hit_rate double, signal_return_pct double"
)
VERSION_SCORES = "trained_until timestamp, train_rows long, test_rows long, mae double, rmse double, r2 double"


def known_targets(features: DataFrame, horizon: int) -> DataFrame:
    """Features with the price ``horizon`` rows later as target, the time it becomes known, and the row's own price."""
    numbered = with_row_index(features, "asset", "timestamp")
    ahead = neighbor(numbered, "asset", "_rn", horizon, {TARGET: "_target", "timestamp": "target_time"})
    return ahead.drop("_rn").withColumnsRenamed({TARGET: "_price", "_target": TARGET})


def walk_forward(spark: SparkSession, features: DataFrame, lake: Lake, p: gbt.BoostParams, horizon: int = 1) -> DataFrame:
    """Forecasts of every fold's test rows by a model that only saw targets known by the fold's first test time.

    A row count can't tell that: rows of many assets share a time, and series
    have gaps. Folds without such training rows are left out.
    """
    indexed, n = indexed_training_set(spark, known_targets(features, horizon), lake, allow_empty=True)
    ranges = [r for r in splits.fold_ranges(n) if r[1] < r[2]]
    firsts = {r.idx: r.timestamp for r in indexed.where(F.col("idx").isin([lo for _, lo, _ in ranges])).select("idx", "timestamp").collect()}
    trains = {fold: indexed.where((F.col("idx") < lo) & (F.col("target_time") <= F.lit(firsts[lo]))) for fold, lo, _ in ranges}
    kept = [r for r in ranges if not trains[r[0]].isEmpty()]

    def forecast(fold: int, lo: int, hi: int) -> DataFrame:
        model = gbt.fit(trains[fold], p)
        test = indexed.where((F.col("idx") >= lo) & (F.col("idx") < hi))
        return gbt.predict(model, gbt.scoring_input(test)).select(
            F.lit(fold).alias("fold"), "asset", "timestamp", F.col("_price").alias("price_usd"), F.col(TARGET).alias("target"),
            "target_time", F.col(gbt.PREDICTION).alias("forecast"),
        )

    found = gbt.parallel([lambda r=r: forecast(*r) for r in kept])
    out = lake.path("reports", "backtest", fresh_name("forecasts"))
    reduce(DataFrame.unionByName, found, spark.createDataFrame([], FORECASTS)).write.parquet(out)
    indexed.unpersist()
    return spark.read.parquet(out)


def signal_scores(forecasts: DataFrame) -> DataFrame:
    """Per asset and over all: what prices did, and what following the signals would have returned.

    A signal is 'up' if the forecast exceeds the price, else 'down'. Following
    it means to hold the asset after 'up' only.
    """
    up = F.col("signal") == "up"
    rose = F.col("return_pct") > 0

    def share(c: Column) -> Column:
        return F.avg(c.cast("int"))

    scores = [
        F.count(F.lit(1)).alias("signals"), share(rose).alias("up_share"), F.avg("return_pct").alias("hold_return_pct"),
        F.count_if(up).alias("up_signals"), share(up == rose).alias("hit_rate"),
        F.avg(F.when(up, F.col("return_pct")).otherwise(0.0)).alias("signal_return_pct"),
    ]
    per_asset = forecasts.groupBy("asset").agg(F.lit("asset").alias("scope"), *scores)
    whole = forecasts.agg(F.lit("").alias("asset"), F.lit("all").alias("scope"), *scores).where("signals > 0")
    return per_asset.unionByName(whole).select(*[c.split()[0] for c in BACKTEST.split(", ")])


def with_signals(forecasts: DataFrame) -> DataFrame:
    """Forecasts of rows with a price, their signal and the return up to the target."""
    change = (F.col("target") - F.col("price_usd")) / F.col("price_usd") * 100
    signal = F.when(F.col("forecast") > F.col("price_usd"), "up").otherwise("down")
    return forecasts.where("price_usd != 0").withColumns({"signal": signal, "return_pct": change})


def signal_backtest(spark: SparkSession, tables_dir: str, horizon: int = 1, params: gbt.BoostParams = gbt.TRAIN_PARAMS) -> DataFrame:
    """Replay the price signals over history, each by a model of what was known then; no model is saved."""
    lake = lake_for(spark, tables_dir)
    signals = with_signals(walk_forward(spark, feature_snapshot(spark, tables_dir), lake, params, horizon))
    out = lake.path("reports", "backtest", fresh_name("signals"))
    signals.write.parquet(out)
    return signal_scores(spark.read.parquet(out))


def archive_weekly(spark: SparkSession, indexed: DataFrame, newest: dt.datetime, models: str, weeks: int, p: gbt.BoostParams) -> list[dt.datetime]:
    """Fit and archive the models that weekly training would have made in the last ``weeks`` weeks.

    Weeks without training rows have none. Gives the training times of the others.
    """
    ends = [newest - dt.timedelta(days=7 * k) for k in range(1, weeks + 1)]
    counts = indexed.agg(*[F.count_if(F.col("timestamp") <= F.lit(end)) for end in ends]).first()
    found = [(end, rows) for end, rows in zip(ends, counts) if rows]

    fitted = gbt.parallel([lambda end=end: gbt.fit(indexed.where(F.col("timestamp") <= F.lit(end)), p) for end, _ in found])
    for model, (end, rows) in zip(fitted, found):
        gbt.archive(model, models, end, rows)
    return [end for end, _ in found]


def score_archived(spark: SparkSession, models: str, ends: list[dt.datetime], test: DataFrame) -> DataFrame:
    """Archived versions, loaded again and scored on the same rows; rank 1 has the least RMSE, ties go to the later one."""
    versions = gbt.archived(spark, models).where(F.col("trained_until").isin(ends)).collect() if ends else []

    def score(version) -> tuple:
        scored = gbt.predict(gbt.open_archived(models, version.folder), gbt.scoring_input(test))
        m = metrics.regression_metrics(scored, TARGET, gbt.PREDICTION).first()
        return version.trained_until, version.train_rows, m.rows, m.mae, m.rmse, m.r2

    scores = spark.createDataFrame(gbt.parallel([lambda v=v: score(v) for v in versions]), VERSION_SCORES)
    best_first = Window.orderBy("rmse", F.desc("trained_until"))
    return scores.withColumn("rank", F.row_number().over(best_first).cast("int"))


def compare_model_versions(spark: SparkSession, tables_dir: str, versions: int = 4, params: gbt.BoostParams = gbt.TRAIN_PARAMS) -> DataFrame:
    """Weekly model versions scored on the newest week of training rows; the active model stays."""
    lake = lake_for(spark, tables_dir)
    indexed, _ = indexed_training_set(spark, feature_snapshot(spark, tables_dir), lake, allow_empty=True)
    newest = indexed.agg(F.max("timestamp")).first()[0]
    ends = [] if newest is None else archive_weekly(spark, indexed, newest, lake.models, versions, params)
    test = indexed.where(F.col("timestamp") > F.lit(newest).cast("timestamp") - F.expr("INTERVAL 7 DAYS"))
    out = lake.path("reports", fresh_name("model_versions"))
    score_archived(spark, lake.models, ends, test).write.parquet(out)
    indexed.unpersist()
    return spark.read.parquet(out)
