"""Time alignment: hourly grids with forward fill, overlap clipping and as-of joins.

Grids are built per observation gap: every observation covers the grid hours
from itself up to (not including) the next observation, so the expansion is
proportional to the output and no series is ever materialised as one
``sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.timeparts import utc_hour_floor
from candela.operators.series import neighbor, with_row_index


def _hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def _ceil_hour(ts: Column) -> Column:
    return utc_hour_floor(ts + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"))


def resample_ffill(
    obs: DataFrame,
    key: str,
    time: str,
    value: str,
    order: str | None = None,
    out_time: str = "hour_start",
) -> DataFrame:
    """Regular hourly grid from floor(first) to floor(last) observation per key.

    Each grid hour carries the value of the last observation at or before it;
    observations at equal times count in ``order`` (the later wins). The first
    hour is NULL when the first observation is off the hour, a final off-grid
    observation is unused, and a NULL value carries as NULL.
    """
    # One cap series holds one row per observation (about hourly), so its
    # length is bounded by the history span; a keyed window is cheap here.
    tie = [F.col(order)] if order else []
    w = Window.partitionBy(key).orderBy(F.col(time), *tie)
    seq = obs.select(
        key,
        F.col(time).alias("_t"),
        F.col(value).alias("_v"),
        F.lead(F.col(time)).over(w).alias("_next"),
        F.min(F.col(time)).over(Window.partitionBy(key)).alias("_first"),
    )
    start = _ceil_hour(F.col("_t"))
    # Hours strictly before the next observation; the last one covers only itself if on the hour.
    end = F.when(
        F.col("_next").isNotNull(), _ceil_hour(F.col("_next")) - _hour()
    ).otherwise(utc_hour_floor(F.col("_t")))
    covered = seq.where(start <= end).select(
        key,
        F.explode(F.sequence(start, end, _hour())).alias(out_time),
        F.col("_v").alias(value),
    )
    # The floored first hour precedes an off-grid first observation.
    lead_in = (
        seq.where(F.col("_t") == F.col("_first"))
        .where(utc_hour_floor(F.col("_t")) != F.col("_t"))
        .select(key, utc_hour_floor(F.col("_t")).alias(out_time), F.lit(None).cast("double").alias(value))
        .distinct()
    )
    return covered.unionByName(lead_in)


def grid_bounds(grid: DataFrame, key: str, time: str = "hour_start") -> DataFrame:
    return grid.groupBy(key).agg(F.min(time).alias("_gfirst"), F.max(time).alias("_glast"))


def attach_grid(
    candles: DataFrame,
    grid: DataFrame,
    candle_key: str,
    grid_key: str,
    time: str = "open_time",
    value: str = "market_cap",
) -> DataFrame:
    """Clip candles to the common range of their series and its grid, and join the grid value.

    A candle always lies within its own series' first and last time, so the
    common range [max(first candle, first grid), min(last candle, last grid)]
    keeps exactly the candles inside the grid's range. Candles whose series
    has no grid keep every row with a NULL value.
    """
    bounds = grid_bounds(grid, grid_key).withColumnRenamed(grid_key, "_gk")
    values = grid.select(F.col(grid_key).alias("_gk2"), F.col("hour_start").alias("_gh"), F.col(value).alias("_gv"))
    c = candles.drop(value) if value in candles.columns else candles
    j = c.join(bounds, c[candle_key] == bounds["_gk"], "left")
    kept = j.where(F.col("_gfirst").isNull() | F.col(time).between(F.col("_gfirst"), F.col("_glast")))
    out = kept.join(
        values,
        (kept[candle_key] == values["_gk2"]) & (kept[time] == values["_gh"]),
        "left",
    )
    return out.withColumn(value, F.col("_gv")).drop("_gk", "_gfirst", "_glast", "_gk2", "_gh", "_gv")


def fill_hourly(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Gap-free hourly series from each key's first to last time.

    Present hours keep their value; a missing hour takes the value of the
    latest earlier present hour and is flagged ``filled``.
    """
    numbered = with_row_index(df.select(key, time, value), key, time)
    nxt = neighbor(numbered, key, "_rn", 1, {time: "_next"})
    end = F.coalesce(F.col("_next") - _hour(), F.col(time))
    return nxt.select(
        key,
        F.explode(F.sequence(F.col(time), end, _hour())).alias("_h"),
        F.col(time).alias("_src"),
        value,
    ).select(
        key,
        F.col("_h").alias(time),
        value,
        (F.col("_h") != F.col("_src")).alias("filled"),
    )


def gaps(df: DataFrame, key: str, time: str) -> DataFrame:
    """One row per run of missing hours between consecutive times of a key."""
    numbered = with_row_index(df.select(key, time), key, time)
    pairs = neighbor(numbered, key, "_rn", 1, {time: "_n"}).withColumnRenamed(time, "_t")
    hours = F.floor((F.unix_micros("_n") - F.unix_micros("_t")) / 3_600_000_000)
    return pairs.where(F.col("_n") > F.col("_t") + _hour()).select(
        key,
        (F.col("_t") + _hour()).alias("gap_start"),
        (F.col("_n") - _hour()).alias("gap_end"),
        (hours - 1).cast("long").alias("missing_hours"),
    )


AS_OF_BLOCK = 86_400


def as_of(rows: DataFrame, observations: DataFrame, key: str, time: str, value: str, tie: str, block_seconds: int = AS_OF_BLOCK) -> DataFrame:
    """Add to each row the last observation of its key at or before its time, and when that was.

    Both tables have the columns ``key`` and ``time``; ``observations`` also
    ``value`` and ``tie``, which decides between equal times (the larger wins).
    Adds ``value`` and ``observed_at``, NULL where nothing was observed before.
    A NULL value is an observation too.

    Rows and observations are merged in time order in blocks of
    ``block_seconds``. The last observation of each block is carried to the
    later ones over a table of one row per key and block, so no task sorts a
    whole series and no grid of times is needed.
    """
    block = F.floor(F.unix_micros(time) / (block_seconds * 1_000_000)).alias("_block")
    seen = F.struct(F.col(time).alias("observed_at"), F.col(value).alias(value))
    known = observations.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, time, block, F.lit(0).alias("_side"), F.col(tie).alias("_tie"), seen.alias("_seen")
    )
    asked = rows.select(key, time, block, F.lit(1).alias("_side"), F.struct(*rows.columns).alias("_row"))
    merged = known.unionByName(asked, allowMissingColumns=True)
    ends = merged.groupBy(key, "_block").agg(F.max_by("_seen", F.when(F.col("_seen").isNotNull(), F.struct(time, "_tie"))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    # At equal times, observations come before the rows that ask for them.
    so_far = Window.partitionBy(key, "_block").orderBy(time, "_side", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("_seen", F.last("_seen", ignorenulls=True).over(so_far)).where("_side = 1")
    last = F.coalesce("_seen", "_carried")
    return found.join(carried, [key, "_block"], "left").select("_row.*", last[value].alias(value), last["observed_at"].alias("observed_at"))
