"""Completing a candle history from earlier copies and from trades.

Cleaning keeps the last copy of a candle and drops the key if that copy is
broken. Here the last good copy counts, and hours without one are filled from
the bars of the asset's own trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators.clean import KEY, PRICE_COLUMNS, arrival_order, coerce_candles

HOUR = "INTERVAL 1 HOUR"
VALUES = [*PRICE_COLUMNS, "close_time", "market_cap"]


def is_good(arrived: Column) -> Column:
    """Whether a parsed copy has all prices, keeps the price rules and arrived after its hour had ended."""
    present = F.greatest(*[F.col(c).isNull().cast("int") for c in PRICE_COLUMNS]) == 0
    rules = (F.col("open_price") > 0) & (F.col("volume") >= 0) & (F.col("high_price") >= F.col("low_price"))
    return F.coalesce(present & rules & (arrived >= F.col("open_time") + F.expr(HOUR)), F.lit(False))


def repaired_candles(copies: DataFrame, bars: DataFrame) -> DataFrame:
    """One candle per asset and hour from the best source that has it, with its origin.

    ``copies`` is the stacked raw layer, in which page rows carry their
    ``fetched_at``; ``bars`` are hourly bars named by asset. Origin is
    'latest' for a good last copy, 'earlier' for a good copy before broken or
    unfinished ones, and 'trades' for a bar in an hour without a good copy,
    from the asset's first to its last hour in ``copies``.
    """
    typed = coerce_candles(copies)
    order = arrival_order(typed)
    good = F.when(is_good(F.coalesce("fetched_at", "ingested_at")), order)
    keys = typed.groupBy(*KEY).agg(
        F.max_by(F.struct(*VALUES), good).alias("_best"), (F.max(good) == F.max(order)).alias("_last")
    )
    kept = keys.where(F.col("_best").isNotNull()).select(
        *KEY, "_best.*", F.when(F.col("_last"), "latest").otherwise("earlier").alias("origin")
    )
    spans = asset_spans(copies)
    filled = bars.join(spans, "asset").where(F.col("open_time").between(F.col("_first"), F.col("_end"))).join(kept, KEY, "left_anti")
    closed = F.col("open_time") + F.expr(HOUR) - F.expr("INTERVAL 1 MILLISECOND")
    return kept.unionByName(filled.select(
        *KEY, *PRICE_COLUMNS, closed.alias("close_time"), F.lit(None).cast("double").alias("market_cap"), F.lit("trades").alias("origin")
    ))


def asset_spans(copies: DataFrame) -> DataFrame:
    return copies.groupBy("asset").agg(F.min("open_time").alias("_first"), F.max("open_time").alias("_end"))


def missing_hours(copies: DataFrame, candles: DataFrame) -> DataFrame:
    """Hours between each asset's first and last in ``copies`` that ``candles`` lacks."""
    hours = asset_spans(copies).select("asset", F.explode(F.sequence("_first", "_end", F.expr(HOUR))).alias("open_time"))
    return hours.join(candles, KEY, "left_anti")
