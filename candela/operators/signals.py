"""Per-asset signals: latest rows, trends, model inputs and the ten-field signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import rules
from candela.functions.numeric import finite_or_zero
from candela.operators.indicators import MODEL_FEATURES
from candela.operators.series import with_row_index

TREND_POINTS = 7
FALLBACK_TREND = 50.0


def latest_rows(features: DataFrame, required=("price_usd",), key: str = "asset", time: str = "timestamp") -> DataFrame:
    """Each asset's newest row among rows where every ``required`` column is set.

    A grouped ``max_by`` keeps the choice map-side combinable.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    cols = [c for c in features.columns if c != key]
    return (
        features.where(cond)
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(time)).alias("_r"))
        .select(key, "_r.*")
    )


def trend(features: DataFrame, points: int = TREND_POINTS, key: str = "asset", time: str = "timestamp", price: str = "price_usd") -> DataFrame:
    """Last ``points`` forward-filled prices per asset, min-max scaled to 0-100.

    Leading NULLs are dropped; a short series is left-padded with its first
    value; a flat one gives zeros. Values are rounded half-even to 2 places.

    Only two per-asset top-k sets are needed: the last ``points`` rows and the
    last ``points`` non-NULL prices (the fill of each recent row is the latest
    of those at or before it). Spark applies such limits before the shuffle,
    so even a very long series contributes only a few rows per task.
    """
    recent = Window.partitionBy(key).orderBy(F.desc(time))
    pair = F.struct(F.col(time).alias("t"), F.col(price).alias("p"))
    last_rows = (
        features.select(key, time, price, F.row_number().over(recent).alias("_k"))
        .where(F.col("_k") <= points)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.col(time))).alias("_times"))
    )
    last_prices = (
        features.where(F.col(price).isNotNull())
        .select(key, time, price, F.row_number().over(recent).alias("_k"))
        .where(F.col("_k") <= points)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(pair)).alias("_known"))
    )
    j = last_rows.join(last_prices, key)
    filled = F.transform(
        "_times", lambda t: F.try_element_at(F.filter("_known", lambda x: x["t"] <= t), F.lit(-1))["p"]
    )
    kept = F.filter(filled, lambda p: p.isNotNull())
    got = j.select(key, kept.alias("_a")).where(F.size("_a") > 0)
    pad = F.array_repeat(F.element_at("_a", 1), F.lit(points) - F.size("_a"))
    full = F.concat(pad, F.col("_a"))
    return got.select(key, full.alias("_v")).select(
        key,
        F.transform(
            "_v",
            lambda p: F.bround(
                F.when(F.array_max("_v") == F.array_min("_v"), F.lit(0.0)).otherwise(
                    (p - F.array_min("_v")) / (F.array_max("_v") - F.array_min("_v")) * 100
                ),
                2,
            ),
        ).alias("trend"),
    )


def feature_vector(df: DataFrame, features=MODEL_FEATURES) -> Column:
    """The model features in order as an array of doubles; non-finite and absent values are 0."""
    return F.array(*[finite_or_zero(c) if c in df.columns else F.lit(0.0) for c in features])


def model_inputs(features: DataFrame) -> DataFrame:
    """Scoring input per asset: its latest row's features in fixed order."""
    latest = latest_rows(features, ("price_usd", "crypto_encoded"))
    return latest.select("asset", "timestamp", feature_vector(latest).alias("features"))


def fallback_trend() -> Column:
    return F.array_repeat(F.lit(FALLBACK_TREND), TREND_POINTS)


def signal_fields(scored: DataFrame, trends: DataFrame, fallback_all: bool = False) -> DataFrame:
    """The ten-field signal from latest rows carrying ``predicted_price``.

    A current price of 0 (or none) gives the complete fallback row, as does
    ``fallback_all`` (no model to serve).
    """
    j = scored.join(trends, "asset", "left")
    cur = F.col("price_usd")
    v = rules.variation_pct(F.col("predicted_price"), cur)
    ok = cur.isNotNull() & (cur != 0) & F.lit(not fallback_all)

    def pick(good: Column, fallback: Column) -> Column:
        return F.when(ok, good).otherwise(fallback)

    conf = rules.confidence(v)
    return j.select(
        F.upper("asset").alias("coin"),
        pick(rules.direction(v), F.lit("no_data")).alias("prediction"),
        pick(conf, F.lit(0.0)).alias("probability"),
        pick(cur, F.lit(0.0)).alias("current_price"),
        pick(F.col("predicted_price"), F.lit(0.0)).alias("predicted_price"),
        pick(F.bround(v, 4), F.lit(0.0)).alias("variation_pct"),
        pick(F.col("market_cap"), F.lit(0.0)).alias("market_cap"),
        pick(F.coalesce(F.col("trend"), fallback_trend()), fallback_trend()).alias("trend_data"),
        pick(rules.risk_level(F.col("volatility_30d")), F.lit("unknown")).alias("risk_level"),
        pick(conf, F.lit(0.0)).alias("confidence"),
        "asset",
    )


def fallback_values() -> dict[str, Column]:
    """Values of the complete no-data row, by signal field (``coin`` excluded)."""
    return {
        "prediction": F.lit("no_data"),
        "probability": F.lit(0.0),
        "current_price": F.lit(0.0),
        "predicted_price": F.lit(0.0),
        "variation_pct": F.lit(0.0),
        "market_cap": F.lit(0.0),
        "trend_data": fallback_trend(),
        "risk_level": F.lit("unknown"),
        "confidence": F.lit(0.0),
    }


def resolve_requests(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Match 'predict' requests to known assets by lower-cased name (no trimming).

    status: 'rejected' for a NULL, empty or unknown query; 'no_data' when the
    asset's latest price is 0; else 'ok'.
    """
    known = latest.select(F.col("asset").alias("_asset"), F.lower("asset").alias("_k"), F.col("price_usd").alias("_p"))
    asks = requests.where(F.col("kind") == "predict").select("request_id", "query", F.lower("query").alias("_k"))
    j = asks.join(known, "_k", "left")
    matched = F.col("_asset").isNotNull() & F.col("query").isNotNull() & (F.col("query") != "")
    status = F.when(~matched, F.lit("rejected")).when(F.col("_p") == 0, F.lit("no_data")).otherwise(F.lit("ok"))
    return j.select(
        "request_id",
        F.upper("query").alias("coin"),
        F.when(matched, F.col("_asset")).alias("asset"),
        status.alias("status"),
    )


def select_assets(df: DataFrame, symbols: DataFrame, key: str = "asset", symbol: str = "symbol") -> tuple[DataFrame, DataFrame]:
    """Rows of the requested assets, matched case-insensitively, and the requested
    symbols outside the known assets (the rejected ones)."""
    known = df.select(F.lower(key).alias("_k")).distinct()
    asked = symbols.select(F.col(symbol), F.lower(symbol).alias("_k"))
    kept = df.join(asked.select("_k").distinct(), F.lower(df[key]) == F.col("_k"), "left_semi")
    rejected = asked.join(known, "_k", "left_anti").select(symbol)
    return kept, rejected


def code_lookup(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Fixed asset code for each 'predict' request; -1 when the trimmed name is unknown."""
    c = codes.select(F.lower("asset").alias("_k"), "crypto_encoded")
    asks = requests.where(F.col("kind") == "predict").select(
        "request_id", "query", F.lower(F.trim("query")).alias("_k")
    )
    j = asks.join(c, "_k", "left")
    return j.select("request_id", "query", F.coalesce("crypto_encoded", F.lit(-1)).cast("int").alias("code"))


def rsi_stretches(features: DataFrame, high: float = 70.0, low: float = 30.0) -> DataFrame:
    """Maximal runs of consecutive rows with RSI above ``high`` or below ``low``.

    A run is the set of rows whose position in the series minus their
    position among the rows of the same state is constant; both positions
    come from per-day counts, so no task sorts a whole series.
    """
    state = F.when(F.col("rsi_14") > high, F.lit("overbought")).when(F.col("rsi_14") < low, F.lit("oversold"))
    base = features.select("asset", "timestamp", "rsi_14", state.alias("state"))
    numbered = with_row_index(base, "asset", "timestamp", rn="_i")
    tagged = numbered.where(F.col("state").isNotNull())
    runs = with_row_index(tagged, ["asset", "state"], "timestamp", rn="_j").withColumn("_g", F.col("_i") - F.col("_j"))
    return runs.groupBy("asset", "state", "_g").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("rows"),
        F.max("rsi_14").alias("_hi"),
        F.min("rsi_14").alias("_lo"),
    ).select(
        "asset",
        "state",
        "start_time",
        "end_time",
        "rows",
        F.when(F.col("state") == "overbought", F.col("_hi")).otherwise(F.col("_lo")).alias("peak"),
    )


def top_movers(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest and lowest 24-hour changes at each asset's latest row that has one."""
    from candela.operators.board import rank_top

    latest = latest_rows(features, ("change_24h_pct",)).select("asset", "timestamp", "change_24h_pct")
    up = rank_top(latest, n, [F.desc("change_24h_pct"), F.asc("asset")]).withColumn("direction", F.lit("gainers"))
    down = rank_top(latest, n, [F.asc("change_24h_pct"), F.asc("asset")]).withColumn("direction", F.lit("losers"))
    return up.unionByName(down).select("direction", "rank", "asset", "timestamp", "change_24h_pct")


def volatility_regimes(features: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Stretches of rows whose 30-day volatility is above the asset's own quantile.

    The quantile is exact, over the asset's whole history. Missing hours don't
    end a stretch, rows without a volatility do. ``ongoing`` marks a stretch
    that holds the asset's newest row.
    """
    limits = features.groupBy("asset").agg(
        F.percentile("volatility_30d", F.lit(quantile)).alias("threshold"), F.max("timestamp").alias("_newest")
    )
    numbered = with_row_index(features.select("asset", "timestamp", "volatility_30d"), "asset", "timestamp", "_row")
    high = numbered.join(limits, "asset").where(F.col("volatility_30d") > F.col("threshold") * (1 + 1e-9))
    # Positions among all rows and among high rows differ by a constant within a stretch.
    runs = with_row_index(high, "asset", "timestamp", "_high").withColumn("_run", F.col("_row") - F.col("_high"))
    return runs.groupBy("asset", "_run", "threshold", "_newest").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("rows"), F.max("volatility_30d").alias("peak_volatility"),
    ).select("asset", "start_time", "end_time", "rows", "threshold", "peak_volatility", (F.col("end_time") == F.col("_newest")).alias("ongoing"))
