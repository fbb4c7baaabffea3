"""Data checks on the processed candle layer.

``validate`` gives one ``(check, passed)`` row per check and one for the
verdict, their conjunction. All counts come from one plan of three nested
aggregations (per key, per asset, whole table), each much smaller than the
last, so the checks cost one scan and one shuffle of the fact table.

A check that reads a missing column fails instead of aborting the report.
A NULL or NaN operand fails a rule (Spark's ``NaN > 0`` is true and
``bool_and`` skips NULLs, so both are guarded).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = [
    "asset",
    "open_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "close_time",
    "market_cap",
]
NOT_NULL_COLUMNS = ["open_price", "close_price", "volume"]
FRESH_DAYS = 7
EXPECTED_ASSETS = 5
MAX_STD = 100.0

CHECK_ORDER = (
    ["not_empty", "unique_key"]
    + [f"has_{c}" for c in REQUIRED_COLUMNS]
    + [f"not_null_{c}" for c in NOT_NULL_COLUMNS]
    + ["open_positive", "volume_non_negative", "high_ge_low", "fresh", "asset_count", "balance"]
)


def _ok(x: Column) -> Column:
    """Numeric operand present and not NaN."""
    return x.isNotNull() & ~F.isnan(x)


#: Rules that a row can fail, by the check that counts its failures.
ROW_CHECKS = {f"not_null_{c}": f"nn_{c}" for c in NOT_NULL_COLUMNS} | {c: c for c in ("open_positive", "volume_non_negative", "high_ge_low")}
FAILURES = list(ROW_CHECKS.values())


def failures(processed: DataFrame) -> dict[str, Column]:
    """For each rule, whether a row fails it; a missing column fails every row."""

    def col(c: str) -> Column:
        return F.col(c) if c in processed.columns else F.lit(None).cast("double")

    return {
        **{f"nn_{c}": ~_ok(col(c)) for c in NOT_NULL_COLUMNS},
        "open_positive": ~(_ok(col("open_price")) & (col("open_price") > 0)),
        "volume_non_negative": ~(_ok(col("volume")) & (col("volume") >= 0)),
        "high_ge_low": ~(
            _ok(col("high_price")) & _ok(col("low_price")) & (col("high_price") >= col("low_price"))
        ),
    }


def validate(
    processed: DataFrame,
    as_of: dt.datetime,
    expected_assets: int = EXPECTED_ASSETS,
    max_std: float = MAX_STD,
    fresh_days: int = FRESH_DAYS,
) -> DataFrame:
    """The twenty checks as ``(check, passed)`` rows, then the row ``verdict``: whether all of them passed."""
    asset = F.col("asset") if "asset" in processed.columns else F.lit(None).cast("string")
    time = F.col("open_time") if "open_time" in processed.columns else F.lit(None).cast("timestamp")
    base = processed.select(
        asset.alias("asset"), time.alias("last"), *[v.cast("int").alias(k) for k, v in failures(processed).items()]
    )
    per_key = base.groupBy("asset", "last").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(k).alias(k) for k in FAILURES])
    parts = per_key.withColumn("dups", (F.col("rows") > 1).cast("int"))
    return results(parts, as_of, expected_assets, max_std, fresh_days, set(processed.columns))


def results(
    parts: DataFrame,
    as_of: dt.datetime,
    expected_assets: int = EXPECTED_ASSETS,
    max_std: float = MAX_STD,
    fresh_days: int = FRESH_DAYS,
    columns: set[str] = frozenset(REQUIRED_COLUMNS),
    failing_rows: bool = False,
) -> DataFrame:
    """The checks from counts of disjoint parts of the candles.

    Parts have their asset, number of rows, repeated keys (dups), latest hour
    (last) and failures of each rule; no key is in two parts. With
    ``failing_rows`` the result has the number of rows that fail, for checks
    of single rows.
    """
    has = {c: c in columns for c in REQUIRED_COLUMNS}
    per_asset = parts.groupBy("asset").agg(
        F.sum("rows").alias("rows"), F.sum("dups").alias("dups"), F.max("last").alias("last"), *[F.sum(k).alias(k) for k in FAILURES]
    )
    total = per_asset.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum("dups"), F.lit(0)).alias("dups"),
        F.max("last").alias("last"),
        F.count("asset").alias("assets"),
        F.stddev_samp("rows").alias("std"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in FAILURES],
    )
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(fresh_days))
    results: dict[str, Column] = {
        "not_empty": F.col("total_rows") > 0,
        "unique_key": (F.col("dups") == 0) & F.lit(has["asset"] and has["open_time"]),
        **{f"has_{c}": F.lit(has[c]) for c in REQUIRED_COLUMNS},
        **{f"not_null_{c}": (F.col(f"nn_{c}") == 0) & F.lit(has[c]) for c in NOT_NULL_COLUMNS},
        "open_positive": (F.col("open_positive") == 0) & F.lit(has["open_price"]),
        "volume_non_negative": (F.col("volume_non_negative") == 0) & F.lit(has["volume"]),
        "high_ge_low": (F.col("high_ge_low") == 0) & F.lit(has["high_price"] and has["low_price"]),
        "fresh": F.coalesce(F.col("last") > cutoff, F.lit(False)),
        "asset_count": (F.col("assets") == expected_assets) & F.lit(has["asset"]),
        "balance": F.coalesce(F.col("std") < max_std, F.lit(False)) & F.lit(has["asset"]),
    }
    results = {name: F.coalesce(results[name], F.lit(False)) for name in CHECK_ORDER}
    results["verdict"] = reduce(and_, results.values())

    def row(name: str, passed: Column) -> Column:
        counted = [F.col(ROW_CHECKS[name]) if name in ROW_CHECKS else F.lit(None).cast("long")] if failing_rows else []
        return F.struct(F.lit(name).alias("check"), passed.alias("passed"), *[c.alias("failing_rows") for c in counted])

    return total.select(F.inline(F.array(*[row(name, passed) for name, passed in results.items()])))


def verdict(report: DataFrame) -> bool:
    """The verdict of a validation report; an empty report has none and fails."""
    row = report.where(F.col("check") == "verdict").first()
    return row is not None and row["passed"]
