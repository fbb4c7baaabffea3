"""Jobs over landed payloads: candle pages, market-cap fetches and their alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import align
from candela.plans.workspace import lake_for
from candela.sources import caps as cap_src
from candela.sources import pages as page_src
from candela.sources.tables import read_table


def decode_candle_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed-text row per candle of every valid landed page."""
    return page_src.decode_candle_pages(read_table(spark, tables_dir, "candle_pages"))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that cannot be used, with the reason; written apart from accepted pages."""
    lake = lake_for(spark, tables_dir)
    pages = read_table(spark, tables_dir, "candle_pages")
    status = page_src.page_status(pages, read_table(spark, tables_dir, "asset_registry"))
    status = status.persist()
    bad = status.where(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(lake.path("pages", "quarantined"))
    pages.join(status.where(F.col("reason").isNull()).select("page_id"), "page_id", "left_semi").write.mode(
        "overwrite"
    ).parquet(lake.path("pages", "accepted"))
    status.unpersist()
    return spark.read.parquet(lake.path("pages", "quarantined"))


def decode_market_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per time point of each aggregator's current fetch."""
    return cap_src.decode_market_caps(read_table(spark, tables_dir, "cap_payloads"))


def cap_grid(payloads: DataFrame) -> DataFrame:
    """Hourly market-cap grid per aggregator id from the current fetches."""
    pairs = cap_src.decode_market_caps(payloads)
    return align.resample_ffill(pairs, "aggregator_id", "cap_time", "market_cap", order="position")


def hourly_cap_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aggregator's caps on an hourly grid, carrying the last known value."""
    return cap_grid(read_table(spark, tables_dir, "cap_payloads"))


def registry_candles(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Decoded candles named by the registry asset whose pair matches the page exactly.

    A stray element doesn't cost a page its other candles.
    """
    reg = registry.select("asset", "exchange_symbol", "aggregator_id")
    return page_src.decode_candle_pages(pages, mixed=True).join(reg, "exchange_symbol")


def latest_copies(candles: DataFrame, key: list[str]) -> DataFrame:
    """One candle per key: latest fetched_at, then higher page_id, then higher position."""
    order = F.struct("fetched_at", "page_id", "position")
    values = [c for c in candles.columns if c not in key]
    return candles.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_v")).select(*key, "_v.*")


def align_candles_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest copy of each page candle joined to its hourly cap grid within the common range."""
    pages = read_table(spark, tables_dir, "candle_pages")
    registry = read_table(spark, tables_dir, "asset_registry")
    candles = latest_copies(registry_candles(pages, registry), ["asset", "open_time"])
    grid = cap_grid(read_table(spark, tables_dir, "cap_payloads"))
    aligned = align.attach_grid(candles, grid, "aggregator_id", "aggregator_id")
    return aligned.select("asset", "open_time", "close_price", "market_cap")


def latest_known_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candle with the market cap last observed before its hour ended, and the observation's age in minutes.

    Unlike the hourly grid, this keeps the time of the observation, so stale
    caps can be told from fresh ones.
    """
    from candela.plans.lake import processed_candles

    names = read_table(spark, tables_dir, "asset_registry").select("asset", "aggregator_id")
    end = F.col("open_time") + F.expr("INTERVAL 1 HOUR")
    candles = processed_candles(spark, tables_dir).join(names, "asset").select("asset", "aggregator_id", "open_time", end.alias("cap_time"))
    caps = decode_market_caps(spark, tables_dir).where(F.col("market_cap").isNotNull())
    found = align.as_of(candles, caps, "aggregator_id", "cap_time", "market_cap", "position")
    age = (F.unix_micros("cap_time") - F.unix_micros("observed_at")) / 60_000_000
    return found.select("asset", "open_time", "market_cap", "observed_at", age.alias("age_minutes"))
