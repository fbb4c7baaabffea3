"""Incremental feature refresh as candle pages land.

The lake starts from the stacked raw layer. Each micro-batch of pages is
ingested like a batch ingest and merged:

1. Its candle rows are appended to the page-row log under the batch id.
2. Only the (asset, open_time) keys it touches are re-cleaned, from every
   copy of those keys (raw rows first, then page rows by fetched_at,
   page_id, position), and replace those keys in the processed layer; a
   broken last copy removes its key.
3. Per touched asset, features are recomputed from the earliest touched
   hour onward, with the 719 rows before it as frame look-back; rows
   further back cannot change.
4. The merged processed table is validated; a feature version is published
   only when every check passes, otherwise the last valid one stays.

Asset codes are fixed at the first build; assets that appear later take the
next codes in binary name order. Every batch reads the state committed
before it and writes version ``batch`` of each layer, recording the version
last, so a replayed batch recomputes the same version and page order across
batches does not matter.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import align, clean, indicators, quality
from candela.operators.reports import trailing_window

log = logging.getLogger(__name__)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("exchange_symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
INITIAL = -1
KEY = ["asset", "open_time"]


class FeatureLake:
    """Versioned layers of an incrementally refreshed lake under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, version: int | None = None) -> str:
        base = f"{self.root}/{layer}"
        return base if version is None else f"{base}/v={version}"

    def versions(self) -> DataFrame:
        schema = "version long, valid boolean"
        try:
            return self.spark.read.schema(schema).parquet(self.path("_versions"))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def committed_before(self, batch: int) -> tuple[int | None, int | None]:
        """(latest version, latest valid version) committed before ``batch``."""
        r = self.versions().where(F.col("version") < batch).agg(
            F.max("version").alias("v"), F.max(F.when(F.col("valid"), F.col("version"))).alias("ok")
        ).first()
        return r["v"], r["ok"]

    def read(self, layer: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, version))

    def write(self, df: DataFrame, layer: str, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(layer, version))

    def commit(self, version: int, valid: bool) -> None:
        self.spark.createDataFrame([(version, valid)], "version long, valid boolean").write.mode(
            "overwrite"
        ).parquet(f"{self.path('_versions')}/at={version}")

    def published_features(self) -> DataFrame | None:
        _, ok = self.committed_before(1 << 62)
        return None if ok is None else self.read("features", ok)


def _arrival_struct(kind: int, df: DataFrame) -> F.Column:
    """Arrival order across layers: every raw row precedes every page row."""
    if kind == 0:
        return F.struct(
            F.lit(0).alias("k"), F.col("ingested_at").alias("t"), F.col("source_file").alias("f"),
            F.col("row_index").alias("i"), F.lit(None).cast("long").alias("p"),
        )
    return F.struct(
        F.lit(1).alias("k"), F.col("fetched_at").alias("t"), F.lit(None).cast("string").alias("f"),
        F.col("position").cast("long").alias("i"), F.col("page_id").alias("p"),
    )


RAW_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume", "close_time", "market_cap"]


def _clean_keys(copies: DataFrame, processed_at) -> DataFrame:
    """Clean every copy of some keys: last arrival, then the incomplete-row drop."""
    typed = clean.coerce_candles(copies)
    last = typed.groupBy(*KEY).agg(F.max_by(F.struct(*RAW_VALUES), "_arr").alias("_l")).select(*KEY, "_l.*")
    return clean.conform(clean.drop_incomplete(last), processed_at)


def extend_codes(codes: DataFrame, processed: DataFrame) -> DataFrame:
    """Keep existing codes; new assets take the next codes in binary name order."""
    new = processed.select("asset").distinct().join(codes, "asset", "left_anti")
    top = codes.agg(F.max("crypto_encoded").alias("m")).first()["m"]
    base = -1 if top is None else int(top)
    ranked = new.select(
        "asset", (F.lit(base) + F.row_number().over(Window.orderBy("asset"))).cast("int").alias("crypto_encoded")
    )
    return codes.unionByName(ranked)


def initial_build(lake: FeatureLake, raw: DataFrame, as_of: dt.datetime, run_time, expected_assets: int, max_std: float) -> None:
    """Version -1: the lake built from the raw layer alone."""
    spark = lake.spark
    lake.write(raw.select(*clean.KEY, *RAW_VALUES, "ingested_at", "source_file", "row_index"), "raw", INITIAL)
    lake.write(clean.clean_candles(lake.read("raw", INITIAL), run_time), "processed", INITIAL)
    processed = lake.read("processed", INITIAL)
    lake.write(indicators.asset_codes(processed), "codes", INITIAL)
    lake.write(indicators.build_features(processed, codes=lake.read("codes", INITIAL)), "features", INITIAL)
    ok = quality.verdict(quality.validate(processed, as_of, expected_assets, max_std))
    lake.commit(INITIAL, ok)
    log.info("initial feature build, verdict %s", ok)


def merge_pages(
    lake: FeatureLake,
    pages: DataFrame,
    batch: int,
    payloads: DataFrame,
    registry: DataFrame,
    as_of: dt.datetime,
    days: int,
    run_time,
    expected_assets: int,
    max_std: float,
) -> None:
    """Merge one batch of landed pages into the lake as version ``batch``."""
    from candela.plans.payloads import cap_grid, registry_candles

    prev, _ = lake.committed_before(batch)
    rows = trailing_window(registry_candles(pages, registry), as_of, days)
    rows = align.attach_grid(rows, cap_grid(payloads), "aggregator_id", "aggregator_id")
    lake.write(rows.select(*clean.KEY, *RAW_VALUES, "fetched_at", "page_id", "position"), "pages", batch)
    new_rows = lake.read("pages", batch)
    touched = new_rows.select(*KEY).distinct()

    raw = lake.read("raw", INITIAL)
    page_log = lake.spark.read.parquet(lake.path("pages")).where(F.col("v") <= batch).drop("v")
    copies = (
        raw.join(touched, KEY, "left_semi").select(*KEY, *RAW_VALUES, _arrival_struct(0, raw).alias("_arr"))
        .unionByName(page_log.join(touched, KEY, "left_semi").select(*KEY, *RAW_VALUES, _arrival_struct(1, page_log).alias("_arr")))
    )
    old = lake.read("processed", prev)
    merged = old.join(touched, KEY, "left_anti").unionByName(_clean_keys(copies, run_time))
    clean.write_processed(merged, lake.path("processed", batch))
    processed = lake.read("processed", batch)

    lake.write(extend_codes(lake.read("codes", prev), processed), "codes", batch)
    codes = lake.read("codes", batch)

    starts = touched.groupBy("asset").agg(F.min("open_time").alias("_t0"))
    tail = processed.join(starts, "asset").where(F.col("open_time") >= F.col("_t0")).drop("_t0")
    before = processed.join(starts, "asset").where(F.col("open_time") < F.col("_t0")).drop("_t0")
    recent = Window.partitionBy("asset").orderBy(F.desc("open_time"))
    lookback = before.withColumn("_k", F.row_number().over(recent)).where(F.col("_k") <= indicators.LOOKBACK).drop("_k")
    fresh = indicators.build_features(tail.unionByName(lookback), codes=codes).join(
        starts, "asset"
    ).where(F.col("timestamp") >= F.col("_t0")).drop("_t0")
    old_features = lake.read("features", prev).join(starts, "asset", "left").where(
        F.col("_t0").isNull() | (F.col("timestamp") < F.col("_t0"))
    ).drop("_t0")
    lake.write(old_features.unionByName(fresh).select(*indicators.FEATURE_COLUMNS), "features", batch)

    ok = quality.verdict(quality.validate(processed, as_of, expected_assets, max_std))
    lake.commit(batch, ok)
    log.info("feature refresh batch %d, verdict %s", batch, ok)


def run_refresh(
    stream: DataFrame,
    lake: FeatureLake,
    raw: DataFrame,
    payloads: DataFrame,
    registry: DataFrame,
    checkpoint: str,
    as_of: dt.datetime,
    run_time,
    days: int = 365,
    expected_assets: int = quality.EXPECTED_ASSETS,
    max_std: float = quality.MAX_STD,
    trigger: dict | None = None,
):
    """Run the refresh stream; builds version -1 from ``raw`` on the first run."""
    from candela.streaming.trades import run_query

    if lake.committed_before(INITIAL + 1)[0] is None:
        initial_build(lake, raw, as_of, run_time, expected_assets, max_std)

    def step(df: DataFrame, bid: int) -> None:
        merge_pages(lake, df, bid, payloads, registry, as_of, days, run_time, expected_assets, max_std)

    return run_query(stream.writeStream.foreachBatch(step), checkpoint, trigger)
