"""The O(rows) rolling deviation and blocked layout against Spark's sliding frame."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.operators import indicators


def long_series(spark):
    rnd = random.Random(3)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for asset in ("a", "b"):
        price = 50_000.0 if asset == "a" else 0.2
        for i in range(2600):
            if 900 <= i < 1700:
                pass  # a flat stretch longer than the frame
            else:
                price = max(0.0, price * (1 + rnd.gauss(0, 0.01)))
            rows.append((asset, start + dt.timedelta(hours=i), price, rnd.uniform(0, 5), None))
    return spark.createDataFrame(rows, "asset string, open_time timestamp, close_price double, volume double, market_cap double")


def test_rolling_stddev_equals_sliding_frame(spark):
    df = long_series(spark)
    w = Window.partitionBy("asset").orderBy("open_time")
    brute = df.select("asset", "open_time", F.stddev_samp("close_price").over(w.rowsBetween(-719, 0)).alias("sd"))
    numbered = df.withColumn("_rn", F.row_number().over(w) - 1)
    fast = indicators.rolling_stddev(numbered, "close_price", ["asset"], "_rn", out="fast")
    j = fast.join(brute, ["asset", "open_time"])
    bad = j.where(
        ~(
            (F.col("sd").isNull() & F.col("fast").isNull())
            | (F.abs(F.col("sd") - F.col("fast")) <= 1e-9 * F.greatest(F.abs("sd"), F.lit(1.0)))
        )
    )
    assert j.count() == 5200 and bad.count() == 0
    flat = j.where(F.col("open_time") >= dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=1619))
    flat = flat.where(F.col("open_time") < dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=1700))
    assert flat.where(F.col("fast") != 0).count() == 0


def test_small_blocks_equal_one_window(spark):
    df = long_series(spark)
    a = indicators.build_features(df, block_rows=None)
    b = indicators.build_features(df, block_rows=1000)
    cols = indicators.FEATURE_COLUMNS
    diff = a.alias("a").join(b.alias("b"), ["asset", "timestamp"], "full_outer")
    assert diff.count() == 5200
    for c in cols[2:]:
        mismatch = diff.where(
            ~(
                (F.col(f"a.{c}").isNull() & F.col(f"b.{c}").isNull())
                | (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= 1e-9 * F.greatest(F.abs(F.col(f"a.{c}")), F.lit(1.0)))
            )
        )
        assert mismatch.count() == 0, c
