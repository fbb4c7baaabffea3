"""Repair of broken candles and numbered versions of the candle layer, on hand-made hours."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.operators.repair import missing_hours, repaired_candles
from candela.sources.versions import CandleVersions

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 1, tzinfo=UTC)
RAW = (
    "asset string, open_time timestamp, open_price string, high_price string, low_price string, close_price string, volume string, "
    "close_time long, market_cap double, source_file string, ingested_at timestamp, row_index long, fetched_at timestamp"
)
BARS = "asset string, open_time timestamp, open_price double, high_price double, low_price double, close_price double, volume double, trades long"


def hour(h):
    return DAY + dt.timedelta(hours=h)


def copy(h, arrived, close="2", asset="A", high="3", volume="1", fetched=None, file="f", row=0):
    return (asset, hour(h), "2", high, "1", close, volume, 0, 9.0, file, hour(arrived), row, None if fetched is None else hour(fetched))


def bar(h, asset="A"):
    return (asset, hour(h), 5.0, 6.0, 4.0, 5.5, 7.0, 3)


def test_each_hour_takes_its_best_source(spark):
    copies = spark.createDataFrame([
        copy(0, 50, "2"), copy(0, 60, "2.5"),              # both good: the latest
        copy(1, 50, "2"), copy(1, 60, "-"),                # broken last copy: the earlier one
        copy(2, 50, "n/a"), copy(2, 60, "2", high="0.5"),  # none good: the trades
        copy(3, 50, "x"),                                  # none good and no trades: missing
        copy(5, 5, "9"), copy(5, 99, "8", fetched=5),      # fetched before the hour had ended: the trades
        copy(6, 7, "4"),                                   # arrived just as the hour ended
        copy(9, 60, "2", volume="-1"),                     # a broken last hour still ends the series
    ], RAW)
    bars = spark.createDataFrame([bar(h) for h in (-1, 0, 1, 2, 4, 5, 9, 10)] + [bar(1, "B")], BARS)
    rows = {int((r.open_time.replace(tzinfo=UTC) - DAY).total_seconds() // 3600): r for r in repaired_candles(copies, bars).collect()}
    found = {h: (r.origin, r.close_price) for h, r in rows.items()}
    assert found == {
        0: ("latest", 2.5), 1: ("earlier", 2.0), 2: ("trades", 5.5), 4: ("trades", 5.5), 5: ("trades", 5.5), 6: ("latest", 4.0), 9: ("trades", 5.5),
    }
    assert rows[2].market_cap is None and rows[1].market_cap == 9.0
    without = {r.open_time: r.asDict() for r in repaired_candles(copies, bars.limit(0)).collect()}
    assert without == {r.open_time: r.asDict() for r in rows.values() if r.origin != "trades"}
    gaps = missing_hours(copies, repaired_candles(copies, bars)).orderBy("open_time").collect()
    assert [r.open_time.hour for r in gaps] == [3, 7, 8]


@pytest.fixture
def versions(spark, tmp_path):
    out = CandleVersions(spark, str(tmp_path / "versions"))
    candles = [(a, hour(h), 2.0, 3.0, 1.0, c, 1.0, hour(h), None) for a, h, c in (("A", 0, 1.0), ("A", 1, 1.0), ("A", 30, 1.0), ("B", 0, 1.0))]
    out.publish_first(spark.createDataFrame(candles, BARS.replace("trades long", "close_time timestamp, market_cap double")))
    return out


def closes(versions, version):
    return {(r.asset, int((r.open_time.replace(tzinfo=UTC) - DAY).total_seconds() // 3600)): r.close_price for r in versions.read(version).collect()}


def load(spark, *rows):
    return spark.createDataFrame([(a, hour(h), "2", "3", "1", c, "1", int(hour(h).timestamp() * 1000), None, "f", hour(99), i, None) for i, (a, h, c) in enumerate(rows)], RAW).drop("fetched_at")


def test_versions_share_parts_and_stay_as_they_were(spark, versions, tmp_path):
    first = {("A", 0): 1.0, ("A", 1): 1.0, ("A", 30): 1.0, ("B", 0): 1.0}
    versions.publish(1, DAY.date(), load(spark, ("A", 0, "5"), ("A", 1, "9"), ("A", 1, "-"), ("C", 2, "7"), ("B", 0, "1"), ("A", 40, "?")))
    versions.publish(2, DAY.date(), load(spark, ("A", 0, "-"), ("A", 1, "4")))
    versions.publish(3, DAY.date(), load(spark, ("A", 1, "-")))
    second = {("A", 0): 5.0, ("A", 30): 1.0, ("B", 0): 1.0, ("C", 2): 7.0}
    third = {("A", 1): 4.0, ("A", 30): 1.0, ("B", 0): 1.0, ("C", 2): 7.0}
    fourth = {k: v for k, v in third.items() if k != ("A", 1)}
    assert [closes(versions, v) for v in range(4)] == [first, second, third, fourth]
    changes = {(r.version, r.asset, r.day.day): (r.rows, r.added, r.changed, r.removed) for r in versions.changes().where("version > 0").collect()}
    # Equal candles change nothing, and what a load didn't touch isn't stored again.
    assert changes == {(1, "A", 1): (1, 0, 1, 1), (1, "C", 1): (1, 1, 0, 0), (2, "A", 1): (1, 1, 0, 1), (3, "A", 1): (0, 0, 0, 1)}
    stored = spark.read.parquet(str(tmp_path / "versions" / "parts")).where("version = 1")
    assert {r.asset for r in stored.collect()} == {"A", "C"}
    versions.publish(2, DAY.date(), load(spark, ("B", 0, "8")))
    assert closes(versions, 2) == third


def test_unfinished_versions_are_not_seen(spark, versions, tmp_path):
    # A load that was lost before its commit left parts and a manifest behind.
    part = spark.createDataFrame([("A", DAY.date(), hour(0), 99.0, None)], "asset string, day date, open_time timestamp, close_price double, change string")
    part.write.parquet(str(tmp_path / "versions" / "parts" / "version=1"))
    part.select("asset", "day", F.lit(1).cast("long").alias("rows")).write.parquet(str(tmp_path / "versions" / "manifest" / "version=1"))
    assert versions.latest() == 0 and len(closes(versions, 0)) == 4 and versions.changes().where("version = 1").count() == 0
    with pytest.raises(ValueError):
        versions.read(1)
    versions.publish(1, DAY.date(), load(spark, ("B", 0, "8")))
    assert closes(versions, 1)["B", 0] == 8.0 and closes(versions, 1)["A", 0] == 1.0


def test_last_version_equals_the_built_lake(spark, sf001):
    from candela.plans import history, lake
    from candela.plans.workspace import lake_for

    versions = history.published_versions(spark, sf001)
    lake.build_lake(spark, sf001)
    built = spark.read.parquet(lake_for(spark, sf001).processed).drop("processed_at")
    last = versions.read(versions.latest())
    assert last.count() == built.count() and last.exceptAll(built).count() == 0
