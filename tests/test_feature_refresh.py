"""Incremental feature refresh equals a batch rebuild over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from candela.operators import clean, indicators
from candela.plans.lake import RAW_COLUMNS, as_raw_rows, ingest_rows
from candela.sources.tables import read_table
from candela.streaming import features as fs
from compare import assert_same_rows, spark_rows

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_refresh_matches_batch_after_restart(spark, sf01):
    raw = read_table(spark, sf01, "raw_candles").select(*RAW_COLUMNS)
    pages = read_table(spark, sf01, "candle_pages")
    caps = read_table(spark, sf01, "cap_payloads")
    registry = read_table(spark, sf01, "asset_registry")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    times = [r["fetched_at"] for r in pages.select("fetched_at").orderBy("fetched_at").collect()]
    mid = times[len(times) // 2]
    # Later pages land first, then the earlier ones, then a replay of the later ones.
    pages.where(F.col("fetched_at") > mid).coalesce(1).write.parquet(os.path.join(landing, "p1"))
    lake = fs.FeatureLake(spark, os.path.join(work, "lake"))
    ck = os.path.join(work, "ck")

    def run():
        stream = spark.readStream.schema(fs.PAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
        fs.run_refresh(stream, lake, raw, caps, registry, ck, AS_OF, AS_OF)

    run()
    pages.where(F.col("fetched_at") <= mid).coalesce(1).write.parquet(os.path.join(landing, "p2"))
    pages.where(F.col("fetched_at") > mid).coalesce(1).write.parquet(os.path.join(landing, "p3"))
    run()

    last = lake.versions().agg(F.max("version")).first()[0]
    got = lake.read("features", last)
    new_rows = as_raw_rows(ingest_rows(pages, caps, registry, AS_OF, 365), "raw/pages.parquet", AS_OF + dt.timedelta(days=1))
    batch = indicators.build_features(clean.clean_candles(raw.unionByName(new_rows), AS_OF))
    cols = indicators.FEATURE_COLUMNS
    assert_same_rows(spark_rows(got, cols), spark_rows(batch, cols), 2)
    processed = lake.read("processed", last).drop("processed_at")
    want_p = clean.clean_candles(raw.unionByName(new_rows), AS_OF).drop("processed_at")
    assert processed.exceptAll(want_p).count() == 0 and want_p.exceptAll(processed).count() == 0


def test_codes_stay_fixed_when_assets_arrive(spark):
    codes = spark.createDataFrame([("m", 0), ("z", 1)], "asset string, crypto_encoded int")
    processed = spark.createDataFrame([("m",), ("z",), ("b",), ("y",)], "asset string")
    got = {r["asset"]: r["crypto_encoded"] for r in fs.extend_codes(codes, processed).collect()}
    assert got == {"m": 0, "z": 1, "b": 2, "y": 3}
