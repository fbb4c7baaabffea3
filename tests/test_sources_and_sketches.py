"""Sources, set helpers and the approximate trade sketches against exact answers."""

from __future__ import annotations

import json
import math
import os
import tempfile

from pyspark.sql import Window
from candela.operators import signals
from candela.sources import layers


def test_union_series_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    rows = sorted(layers.union_series(a, b, a).collect(), key=lambda r: (r["k"], r["v"] or ""))
    assert [(r["k"], r["v"]) for r in rows] == [(1, "x"), (1, "x"), (2, None)]


def test_raw_folder_stacks_runs_with_different_columns(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("A", "1")], "asset string, close_price string").write.parquet(os.path.join(work, "run_0.parquet"))
    spark.createDataFrame([("B", "2", 3.0)], "asset string, close_price string, market_cap double").write.parquet(
        os.path.join(work, "run_1.parquet")
    )
    df = layers.read_raw_folder(spark, work + "/*.parquet")
    assert sorted(df.columns) == ["asset", "close_price", "market_cap"] and df.count() == 2


def test_snapshot_json_reader(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up board entries for the test.
    entries = [
        {"id": "x", "name": "Ex", "symbol": "ex", "market_cap": 10.0, "current_price": 1.5,
         "sparkline_in_7d": {"price": [1.0, 2.0]}},
        {"id": "y", "name": "Why", "symbol": "why", "market_cap": None, "current_price": 0.1, "sparkline_in_7d": None},
    ]
    with open(os.path.join(work, "poll.json"), "w") as fh:
        json.dump(entries, fh)
    df = layers.read_snapshot_json(spark, work)
    rows = {r["id"]: r for r in df.collect()}
    assert rows["x"]["sparkline_in_7d"]["price"] == [1.0, 2.0] and rows["y"]["market_cap"] is None


def test_select_assets_is_case_insensitive(spark):
    df = spark.createDataFrame([("Alpha", 1), ("Beta", 2)], "asset string, v int")
    asked = spark.createDataFrame([("ALPHA",), ("gamma",)], "symbol string")
    kept, rejected = signals.select_assets(df, asked)
    assert [r["asset"] for r in kept.collect()] == ["Alpha"]
    assert [r["symbol"] for r in rejected.collect()] == ["gamma"]


def test_profile_by_group(spark):
    from candela.operators.reports import profile_columns

    rows = spark.createDataFrame([("a", "x", None), ("a", None, 1), ("b", None, None)], "g string, t string, n int")
    got = {(r.g, r.column_name): (r.position, r.non_null, r.nulls, r.null_pct) for r in profile_columns(rows, ("g",)).collect()}
    assert got == {("a", "t"): (1, 1, 1, 50.0), ("a", "n"): (2, 1, 1, 50.0), ("b", "t"): (1, 0, 1, 100.0), ("b", "n"): (2, 0, 1, 100.0)}
