"""Summaries of the candle layers: coverage, profiles, sentinels, staleness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text cells that stand for a missing value in landed candles.
SENTINELS = ["-", "null", "NULL", "None", "", " "]


def coverage_summary(df: DataFrame, key: str = "asset", time: str = "open_time") -> DataFrame:
    """Rows, first and last time per key, plus a grand-total row with a NULL key."""
    return df.rollup(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
    ).select(key, "rows", "first_time", "last_time")


def trailing_window(df: DataFrame, as_of: dt.datetime, days: int = 365, time: str = "open_time") -> DataFrame:
    """Rows with ``time`` in [as_of - days, as_of], both ends inclusive."""
    end = F.lit(as_of).cast("timestamp")
    return df.where(F.col(time).between(end - F.make_dt_interval(F.lit(days)), end))


def profile_columns(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per column, in table order: type, non-null and null counts, null % and whether it is text.

    With ``by``, each group of rows has a profile of its own, after the group's values.
    """
    fields = [f for f in df.schema.fields if f.name not in by]
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
                (F.col("_rows") - F.col(f"_c{i}")).alias("nulls"),
                F.lit(isinstance(f.dataType, T.StringType)).alias("still_text"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = counts.select(*by, "_rows", F.inline(entries))
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(
        F.bround(F.col("nulls") / F.col("_rows") * 100, 2)
    )
    return out.select(
        *by,
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        F.col("non_null").cast("long"),
        F.col("nulls").cast("long"),
        pct.alias("null_pct"),
        "still_text",
    )


def count_sentinels(df: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """Cells of every string column exactly equal to each sentinel; zero counts are absent.

    One global aggregation with a counter per sentinel (summed over the string
    columns) combines map-side, so the scan is never widened or shuffled.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counters = []
    for i, token in enumerate(sentinels):
        hits = [F.col(f"`{c}`") == F.lit(token) for c in text_cols]
        total = sum((F.count_if(h) for h in hits), F.lit(0))
        counters.append(total.alias(f"_s{i}"))
    counts = df.agg(*counters)
    entries = F.array(
        *[F.struct(F.lit(token).alias("sentinel"), F.col(f"_s{i}").cast("long").alias("cells")) for i, token in enumerate(sentinels)]
    )
    return counts.select(F.inline(entries)).where(F.col("cells") > 0)


def stale_assets(
    registry: DataFrame, processed: DataFrame, as_of: dt.datetime, days: int = 7
) -> DataFrame:
    """Registry assets whose newest row is at or before ``as_of - days``, or that have none."""
    last = processed.groupBy("asset").agg(F.max("open_time").alias("last_time"))
    end = F.lit(as_of).cast("timestamp")
    j = registry.select("asset").join(last, "asset", "left")
    hours = F.floor((F.unix_micros(end) - F.unix_micros("last_time")) / 3_600_000_000).cast("long")
    return j.where(
        F.col("last_time").isNull() | (F.col("last_time") <= end - F.make_dt_interval(F.lit(days)))
    ).select("asset", "last_time", hours.alias("hours_stale"))


def cap_coverage(processed: DataFrame) -> DataFrame:
    """Share of each asset's rows that carry a market cap (not NULL, not NaN)."""
    has = F.col("market_cap").isNotNull() & ~F.isnan("market_cap")
    return processed.groupBy("asset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has).alias("with_cap"),
        F.min(F.when(has, F.col("open_time"))).alias("first_cap_time"),
    ).select(
        "asset",
        "rows",
        "with_cap",
        (F.col("with_cap") / F.col("rows")).alias("cap_share"),
        "first_cap_time",
    )


def daily_candles(processed: DataFrame) -> DataFrame:
    """Daily OHLCV per asset and UTC day from hourly candles."""
    from candela.functions.timeparts import utc_date

    return processed.groupBy("asset", utc_date("open_time").alias("day")).agg(
        F.min_by("open_price", "open_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "open_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("hours"),
        F.max_by("market_cap", "open_time").alias("market_cap"),
    )


def return_correlations(candles: DataFrame) -> DataFrame:
    """Correlation of hourly returns over the common hours of every two assets.

    A return needs a candle exactly one hour earlier with a close other than
    0. The correlation is NULL with fewer than two common hours or when one
    side's returns there are all equal. The result has a row for every pair of
    names, so its size is the square of the number of assets, not of the rows.
    """
    close = candles.select("asset", "open_time", "close_price")
    earlier = close.select("asset", (F.col("open_time") + F.expr("interval 1 hour")).alias("open_time"), F.col("close_price").alias("_before"))
    returns = close.join(earlier.where("_before != 0"), ["asset", "open_time"])
    returns = returns.select("asset", "open_time", (F.col("close_price") / F.col("_before") - 1).alias("_return"))
    a, b = returns.toDF("asset_a", "open_time", "_a"), returns.toDF("asset_b", "open_time", "_b")
    varied = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    common = a.join(b, "open_time").where("asset_a < asset_b").groupBy("asset_a", "asset_b").agg(
        F.count(F.lit(1)).alias("_hours"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("_a", "_b")))).alias("correlation")
    )
    names = candles.select("asset").distinct()
    pairs = names.toDF("asset_a").join(names.toDF("asset_b"), F.col("asset_a") < F.col("asset_b"))
    return pairs.join(common, ["asset_a", "asset_b"], "left").select(
        "asset_a", "asset_b", F.coalesce("_hours", F.lit(0)).cast("long").alias("common_hours"), "correlation"
    )
