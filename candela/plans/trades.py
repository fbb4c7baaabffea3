"""Jobs over the venue trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.numeric import parse_decimal
from candela.operators import indicators
from candela.operators import trades as ops
from candela.plans.payloads import latest_copies
from candela.plans.workspace import fresh_name, lake_for
from candela.sources import pages as page_src
from candela.sources.tables import read_table


def hourly_bars_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV bars per traded pair from the raw feed."""
    return ops.hourly_bars(read_table(spark, tables_dir, "trades"))


def registry_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the registry's USD pairs, named by their registry asset."""
    reg = read_table(spark, tables_dir, "asset_registry").select("asset", "exchange_symbol")
    return hourly_bars_from_trades(spark, tables_dir).join(reg, "exchange_symbol")


def features_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table computed straight from trade bars (market cap NULL).

    The bars are written once: the features read them in several branches,
    each of which would rebuild them from the trades.
    """
    path = lake_for(spark, tables_dir).path("work", fresh_name("bars"))
    registry_bars(spark, tables_dir).select("asset", "open_time", "close_price", "volume").write.parquet(path)
    return indicators.build_features(spark.read.parquet(path))


def volume_leaders(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Top pairs per UTC day by quote turnover."""
    return ops.volume_leaders(read_table(spark, tables_dir, "trades"), n)


def trade_arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arrival counts and worst delay per pair and hour."""
    return ops.arrival_lateness(read_table(spark, tables_dir, "trades"))


def approx_trade_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price percentiles per pair and hour with a bounded rank error."""
    return ops.price_quantiles(read_table(spark, tables_dir, "trades"))


def approx_active_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct pairs and trade ids per hour."""
    return ops.active_pairs(read_table(spark, tables_dir, "trades"))


def bar_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange candle closes against closes rebuilt from trades, per USD pair and hour."""
    pages = read_table(spark, tables_dir, "candle_pages")
    candles = latest_copies(page_src.decode_candle_pages(pages), ["exchange_symbol", "open_time"]).select(
        "exchange_symbol", "open_time", parse_decimal("close_price").alias("candle_close")
    )
    reg = read_table(spark, tables_dir, "asset_registry").select("exchange_symbol")
    bars = hourly_bars_from_trades(spark, tables_dir).select(
        "exchange_symbol", "open_time", F.col("close_price").alias("bar_close")
    )
    j = candles.join(reg, "exchange_symbol", "left_semi").join(bars, ["exchange_symbol", "open_time"])
    diff = F.try_divide(F.col("bar_close") - F.col("candle_close"), F.col("candle_close")) * 100
    return j.select("exchange_symbol", "open_time", "candle_close", "bar_close", diff.alias("close_diff_pct"))


def hourly_trade_price_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free hourly closes per traded pair, from its first to its last traded hour.

    Hours without a trade carry the close of the latest earlier traded hour and
    are flagged ``filled``; volume and trade count are 0 there.
    """
    from candela.operators import align

    bars = hourly_bars_from_trades(spark, tables_dir)
    grid = align.fill_hourly(bars.select("exchange_symbol", "open_time", "close_price"), "exchange_symbol", "open_time", "close_price")
    counts = bars.select("exchange_symbol", "open_time", "volume", "trades")
    j = grid.join(counts, ["exchange_symbol", "open_time"], "left")
    return j.select(
        "exchange_symbol",
        "open_time",
        "close_price",
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        "filled",
    )


def cross_venue_price_spread(spark: SparkSession, tables_dir: str, currencies: tuple[str, ...] = ("EUR", "GBP", "CHF")) -> DataFrame:
    """Hourly price differences between an asset's USD pair and its pairs in other currencies."""
    registry, rates = read_table(spark, tables_dir, "asset_registry"), read_table(spark, tables_dir, "fx_rates")
    return ops.currency_spreads(hourly_bars_from_trades(spark, tables_dir), registry, rates, currencies)
