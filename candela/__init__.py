"""candela: a Spark-native engine for hourly market time series.

It lands exchange candle pages and market-cap feeds, cleans and validates
them, derives technical indicators, fits boosted-tree price models with
time-ordered validation and serves per-asset signals and market boards,
in batch or incrementally with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function that works for any
number of assets; jobs in :mod:`candela.plans` compose them over a folder of
Parquet tables.
"""

__version__ = "0.1.0"
