"""Technical indicators and the fourteen-column feature table.

Every frame counts rows, not hours: after a gap, "24h" spans more than 24
hours, and partial frames at the start of a series count.

* ``change_{1,24,168}h_pct``: ``(x - prev_k) / prev_k * 100``; NULL without a
  previous row or when it is 0.
* ``volatility_30d``: sample standard deviation of the price level over this
  and the previous 719 rows; NULL on the first row.
* ``rsi_14``: simple (not Wilder) means of gains and losses over 14 rows;
  100 when the mean loss is 0.
* ``volume_24h``: sum of volume over this and the previous 23 rows.
* ``crypto_encoded``: zero-based rank of the asset in binary name order.
* ``hour``, ``day_of_week`` (1 = Sunday), ``month``: UTC calendar parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.timeparts import utc_day_of_week, utc_hour, utc_month
from candela.operators.series import blocked, with_row_index

CHANGE_LAGS = (1, 24, 168)
VOLATILITY_ROWS = 720
RSI_ROWS = 14
VOLUME_ROWS = 24
# Rows a frame reaches back beyond the current one.
LOOKBACK = max(VOLATILITY_ROWS, max(CHANGE_LAGS) + 1, RSI_ROWS + 1, VOLUME_ROWS) - 1
# Default block length of the blocked layout: a year of hourly rows.
DEFAULT_BLOCK_ROWS = 8760

FEATURE_COLUMNS = [
    "asset",
    "timestamp",
    "price_usd",
    "market_cap",
    "change_1h_pct",
    "change_24h_pct",
    "change_7d_pct",
    "volatility_30d",
    "rsi_14",
    "volume_24h",
    "crypto_encoded",
    "hour",
    "day_of_week",
    "month",
]

# The eleven model features, in model order, and the target.
MODEL_FEATURES = [
    "market_cap",
    "change_1h_pct",
    "change_24h_pct",
    "change_7d_pct",
    "volatility_30d",
    "rsi_14",
    "volume_24h",
    "crypto_encoded",
    "hour",
    "day_of_week",
    "month",
]
TARGET = "price_usd"


def pct_change(x: Column, prev: Column) -> Column:
    return F.try_divide(x - prev, prev) * 100


def rsi(gain_mean: Column, loss_mean: Column) -> Column:
    return F.when(loss_mean == 0, F.lit(100.0)).otherwise(
        100 - 100 / (1 + gain_mean / loss_mean)
    )


def indicator_columns(w: Window, price: str = "close_price", volume: str = "volume") -> dict[str, Column]:
    """Indicator expressions over an ordered window ``w`` of one series (volatility aside)."""
    x = F.col(price)
    prev = F.lag(x, 1).over(w)
    d = F.coalesce(x - prev, F.lit(0.0))
    rsi_frame = w.rowsBetween(-(RSI_ROWS - 1), 0)
    gain = F.avg(F.greatest(d, F.lit(0.0))).over(rsi_frame)
    loss = F.avg(F.greatest(-d, F.lit(0.0))).over(rsi_frame)
    return {
        "change_1h_pct": pct_change(x, F.lag(x, CHANGE_LAGS[0]).over(w)),
        "change_24h_pct": pct_change(x, F.lag(x, CHANGE_LAGS[1]).over(w)),
        "change_7d_pct": pct_change(x, F.lag(x, CHANGE_LAGS[2]).over(w)),
        "_gain": gain,
        "_loss": loss,
        "volume_24h": F.sum(F.col(volume)).over(w.rowsBetween(-(VOLUME_ROWS - 1), 0)),
    }


def rolling_stddev(
    df: DataFrame, x: str, partition: list[str], rn: str, n: int = VOLATILITY_ROWS, out: str = "volatility_30d"
) -> DataFrame:
    """Sample standard deviation of ``x`` over this and the previous ``n - 1`` rows, in O(rows).

    A sliding frame makes Spark re-aggregate all ``n`` rows for every row.
    Instead the series is cut into sub-blocks of ``n`` rows (by the row
    position ``rn``); running count, mean and M2 are taken forwards and
    backwards inside each sub-block, and a row's frame is the merge of its
    own sub-block prefix with the suffix of the previous sub-block that starts
    ``n - 1`` rows back (pairwise update of Chan, Golub and LeVeque). Every
    statistic comes from Spark's stable running moments, and a frame whose
    minimum equals its maximum gives exactly 0. NULL values are skipped and fewer than two values give
    NULL, as with ``stddev_samp``.
    """
    sub = [*partition, "_sd_sub"]
    fwd = Window.partitionBy(*sub).orderBy(rn).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*sub).orderBy(F.desc(rn)).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(x)
    staged = df.withColumn("_sd_sub", F.floor(F.col(rn) / n)).withColumns(
        {
            "_pn": F.count(v).over(fwd),
            "_pm": F.avg(v).over(fwd),
            "_pq": F.var_pop(v).over(fwd) * F.count(v).over(fwd),
            "_plo": F.min(v).over(fwd),
            "_phi": F.max(v).over(fwd),
            "_sfx": F.struct(
                F.count(v).over(bwd).alias("n"),
                F.avg(v).over(bwd).alias("m"),
                (F.var_pop(v).over(bwd) * F.count(v).over(bwd)).alias("q"),
                F.min(v).over(bwd).alias("lo"),
                F.max(v).over(bwd).alias("hi"),
            ),
        }
    )
    series = Window.partitionBy(*partition).orderBy(rn)
    prev = F.lag("_sfx", n - 1).over(series)
    last_in_sub = F.col(rn) - F.col("_sd_sub") * n == n - 1
    use_prev = ~last_in_sub & prev.isNotNull() & (prev["n"] > 0)
    nb = F.when(use_prev, prev["n"]).otherwise(F.lit(0))
    mb = F.when(use_prev, prev["m"]).otherwise(F.lit(0.0))
    qb = F.when(use_prev, prev["q"]).otherwise(F.lit(0.0))
    na, ma, qa = F.col("_pn"), F.coalesce(F.col("_pm"), F.lit(0.0)), F.coalesce(F.col("_pq"), F.lit(0.0))
    total = na + nb
    delta = mb - ma
    m2 = qa + qb + F.when(total > 0, delta * delta * na * nb / total).otherwise(F.lit(0.0))
    lo = F.when(use_prev, F.least(F.col("_plo"), prev["lo"])).otherwise(F.col("_plo"))
    hi = F.when(use_prev, F.greatest(F.col("_phi"), prev["hi"])).otherwise(F.col("_phi"))
    sd = F.when(
        total >= 2,
        F.when(lo == hi, F.lit(0.0)).otherwise(F.sqrt(F.greatest(m2, F.lit(0.0)) / (total - 1))),
    )
    return staged.withColumn(out, sd).drop("_sd_sub", "_pn", "_pm", "_pq", "_plo", "_phi", "_sfx")


def asset_codes(candles: DataFrame, key: str = "asset") -> DataFrame:
    """Zero-based code of each distinct asset in case-sensitive binary order.

    The ranking runs over the distinct names only (one row per asset), never
    over the fact table.
    """
    names = candles.select(key).distinct()
    return names.select(
        key, (F.row_number().over(Window.orderBy(key)) - 1).cast("int").alias("crypto_encoded")
    )


def _finish(df: DataFrame, codes: DataFrame, key: str, time: str, price: str) -> DataFrame:
    out = df.withColumn("rsi_14", rsi(F.col("_gain"), F.col("_loss"))).join(codes, key)
    ts = F.col(time)
    return out.select(
        F.col(key).alias("asset"),
        ts.alias("timestamp"),
        F.col(price).alias("price_usd"),
        F.col("market_cap"),
        "change_1h_pct",
        "change_24h_pct",
        "change_7d_pct",
        "volatility_30d",
        "rsi_14",
        "volume_24h",
        "crypto_encoded",
        utc_hour(ts).alias("hour"),
        utc_day_of_week(ts).alias("day_of_week"),
        utc_month(ts).alias("month"),
    )


def build_features(
    candles: DataFrame,
    codes: DataFrame | None = None,
    key: str = "asset",
    time: str = "open_time",
    price: str = "close_price",
    volume: str = "volume",
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The feature table, one row per candle.

    ``candles`` needs ``key``, ``time`` (unique per key), ``price``, ``volume``
    and ``market_cap``. ``codes`` maps assets to fixed codes; by default they
    are ranked from the assets present.

    With ``block_rows`` set, each series is numbered and cut into blocks of
    that many rows with a 719-row look-back copy (see
    :mod:`candela.operators.series`), so no task ever holds a whole series.
    ``block_rows=None`` uses one window per series; both give the same rows.
    """
    if "market_cap" not in candles.columns:
        candles = candles.withColumn("market_cap", F.lit(None).cast("double"))
    base = candles.select(key, time, price, volume, "market_cap")
    codes = asset_codes(base, key) if codes is None else codes
    if block_rows is None:
        w = Window.partitionBy(key).orderBy(time)
        numbered = base.withColumn("_rn", F.row_number().over(w) - 1)
        with_sd = rolling_stddev(numbered, price, [key], "_rn")
        computed = with_sd.withColumns(indicator_columns(Window.partitionBy(key).orderBy("_rn"), price, volume))
        return _finish(computed, codes, key, time, price)
    numbered = with_row_index(base, key, time)
    # One hash partitioning on (key, block) serves every window below, the
    # finer (key, block, sub-block) ones included.
    laid = blocked(numbered, "_rn", block_rows, LOOKBACK).repartition(key, "_block")
    with_sd = rolling_stddev(laid, price, [key, "_block"], "_rn")
    w = Window.partitionBy(key, "_block").orderBy("_rn")
    computed = with_sd.withColumns(indicator_columns(w, price, volume)).where(F.col("_own"))
    return _finish(computed, codes, key, time, price)
