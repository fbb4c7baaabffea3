"""Folders written by pandas: nanosecond times, missing columns, arrival by file name and position."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candela.plans import imports
from candela.plans.workspace import Lake

HOUR = 3_600_000_000_000
START = 1_704_067_200_000_000_000  # 2024-01-01 00:00 UTC


def write(path, hours, closes, unit="ns", drop=(), volume="1"):
    times = np.array([START + h * HOUR for h in hours], "datetime64[ns]")
    columns = {
        "crypto": ["A"] * len(hours), "open_time": pa.array(times.astype(f"datetime64[{unit}]")),
        **{c: closes for c in ("open_price", "high_price", "low_price", "close_price")}, "volume": [volume] * len(hours),
        "close_time": [(START + h * HOUR) // 10**6 + 3_599_999 for h in hours], "market_cap": [1.5] * len(hours), "index": [0] * len(hours),
    }
    pq.write_table(pa.table({k: v for k, v in columns.items() if k not in drop}), path)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_rows_arrive_by_file_name_and_position(spark, tmp_path, zone):
    folder, lake = tmp_path / "raw", Lake(str(tmp_path / "lake"))
    folder.mkdir()
    write(folder / "raw_2.parquet", [1, 2], ["20", "21"], unit="us", drop=["market_cap"])
    write(folder / "raw_1.parquet", [0, 1, 1, 2], ["10", "11", "12", "13"])
    write(folder / "raw_3.parquet", [2], ["-"])
    write(folder / "raw_4.parquet", [3, 3], ["30", "31"], unit="ms")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = {r.open_time.astimezone(dt.timezone.utc).hour: r for r in imports.import_raw_folder(spark, str(folder), lake).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The broken last copy removes hour 2; the later file and the later row win.
    assert {h: (r.close_price, r.market_cap) for h, r in rows.items()} == {0: (10.0, 1.5), 1: (20.0, None), 3: (31.0, 1.5)}
    report = spark.read.parquet(lake.path("reports", "import")).collect()
    assert sorted((r.file_name, r.rows) for r in report) == [("raw_1.parquet", 4), ("raw_2.parquet", 2), ("raw_3.parquet", 1), ("raw_4.parquet", 2)]


def test_an_empty_folder_leaves_the_layer(spark, tmp_path, caplog):
    folder, lake = tmp_path / "raw", Lake(str(tmp_path / "lake"))
    folder.mkdir()
    write(folder / "raw_1.parquet", [0], ["10"])
    imports.import_raw_folder(spark, str(folder), lake)
    (tmp_path / "none").mkdir()
    for empty in ("none", "absent"):
        caplog.clear()
        assert imports.import_raw_folder(spark, str(tmp_path / empty), lake).count() == 0
        assert "no Parquet files" in caplog.text
        assert spark.read.parquet(lake.processed).count() == 1


def test_existing_layers_with_nanosecond_times(spark, tmp_path):
    time = pa.array(np.array([START, START + 123], "datetime64[ns]"))
    numbers = {c: [1.0, 2.0] for c in ("open_price", "high_price", "low_price", "close_price", "volume", "market_cap")}
    pq.write_table(pa.table({"crypto": ["A", "B"], "open_time": time, **numbers, "close_time": time, "processed_at": ["x", "y"]}), tmp_path / "processed.parquet")
    pq.write_table(pa.table({"crypto": ["A", "B"], "timestamp": time, "price_usd": [1.0, 2.0], "hour": pa.array([0, 0], pa.int32())}), tmp_path / "features.parquet")
    start = dt.datetime(2024, 1, 1)
    candles = imports.existing_processed(spark, str(tmp_path / "processed.parquet")).collect()
    assert [(r.asset, r.open_time, r.close_time, r.volume) for r in candles] == [("A", start, start, 1.0), ("B", start, start, 2.0)]
    features = imports.existing_features(spark, str(tmp_path / "features.parquet")).collect()
    assert [(r.asset, r.timestamp, r.price_usd, r.hour, r.rsi_14) for r in features] == [("A", start, 1.0, 0, None), ("B", start, 2.0, 0, None)]
    assert imports.existing_features(spark, str(tmp_path / "absent")) is None
