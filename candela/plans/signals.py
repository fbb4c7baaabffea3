"""Signal jobs: latest snapshots, trends, model inputs, requests and served signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions.rules import risk_level
from candela.operators import indicators
from candela.operators import signals as ops
from candela.plans.lake import feature_snapshot, feature_table, processed_candles
from candela.sources.tables import read_table


def recent_features(spark: SparkSession, tables_dir: str, rows: int = 1) -> DataFrame:
    """Features of each asset's newest candles; only the last ``rows`` of them have whole windows.

    An indicator reaches back a fixed number of rows, so the earlier history
    isn't computed. Spark applies the limit per asset before the shuffle.
    """
    newest = Window.partitionBy("asset").orderBy(F.desc("open_time"))
    candles = processed_candles(spark, tables_dir).withColumn("_k", F.row_number().over(newest))
    return indicators.build_features(candles.where(F.col("_k") <= indicators.LOOKBACK + rows), block_rows=None)


def latest_asset_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's latest price, 24-hour change, RSI, volatility and risk level."""
    latest = ops.latest_rows(recent_features(spark, tables_dir))
    return latest.select(
        "asset",
        "timestamp",
        "price_usd",
        "change_24h_pct",
        "rsi_14",
        "volatility_30d",
        risk_level("volatility_30d").alias("risk_level"),
    )


def trend_sparklines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-point normalised price trend per asset."""
    prices = processed_candles(spark, tables_dir)
    return ops.trend(prices.select("asset", F.col("open_time").alias("timestamp"), F.col("close_price").alias("price_usd")))


def model_input_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's latest feature row as a fixed-order, finite feature array."""
    return ops.model_inputs(recent_features(spark, tables_dir))


def asset_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed model code of each requested asset name, -1 when unknown."""
    codes = indicators.asset_codes(processed_candles(spark, tables_dir))
    return ops.code_lookup(read_table(spark, tables_dir, "user_requests"), codes)


def top_movers_24h(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top gainers and losers by 24-hour change at each asset's latest row."""
    return ops.top_movers(feature_table(spark, tables_dir), n)


def rsi_extremes(spark: SparkSession, tables_dir: str, high: float = 70.0, low: float = 30.0) -> DataFrame:
    """Overbought and oversold RSI stretches per asset."""
    return ops.rsi_stretches(feature_table(spark, tables_dir), high, low)


def resolve_signal_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal requests matched to known assets, with their status."""
    latest = ops.latest_rows(recent_features(spark, tables_dir), ("price_usd", "crypto_encoded"))
    return ops.resolve_requests(read_table(spark, tables_dir, "user_requests"), latest)


def previous_price_signals(features: DataFrame) -> DataFrame:
    """Signals whose forecast is the price of the row before each asset's latest row.

    The latest row and its predecessor come from two grouped aggregations, so
    no task sorts a whole series.
    """
    latest = ops.latest_rows(features, ("price_usd", "crypto_encoded"))
    cut = latest.select("asset", F.col("timestamp").alias("_latest"))
    before = features.join(cut, "asset").where(F.col("timestamp") < F.col("_latest"))
    prev = before.groupBy("asset").agg(F.max_by("price_usd", "timestamp").alias("_prev"))
    scored = latest.join(prev, "asset", "left").withColumn("predicted_price", F.coalesce("_prev", "price_usd"))
    return ops.signal_fields(scored, ops.trend(features))


def naive_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal rules applied to the previous-price stand-in forecast."""
    return previous_price_signals(feature_snapshot(spark, tables_dir)).drop("asset")


def asset_volatility_regimes(spark: SparkSession, tables_dir: str, quantile: float = 0.9) -> DataFrame:
    """Periods of unusually high 30-day volatility per asset."""
    return ops.volatility_regimes(feature_snapshot(spark, tables_dir), quantile)
