"""Jobs on the history of the lake: repair, numbered versions and the record of their checks."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.timeparts import utc_date
from candela.operators import clean, quality, repair
from candela.plans.lake import INGEST_DAYS, processed_candles, publish_if_valid, stacked_raw
from candela.plans.trades import registry_bars
from candela.plans.workspace import DEFAULT_AS_OF, lake_for
from candela.sources.tables import read_table
from candela.sources.versions import CandleVersions

log = logging.getLogger(__name__)


def repair_candle_history(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    run_time: dt.datetime = DEFAULT_AS_OF,
    expected_assets: int = quality.EXPECTED_ASSETS,
    max_std: float = quality.MAX_STD,
    days: int = INGEST_DAYS,
) -> DataFrame:
    """Replace broken and missing candles by earlier copies or trade bars, and rebuild the lake from the result.

    Writes the repaired candles as the processed layer, the hours that stay
    missing as a report, the results of the data checks and, only if all of
    them pass, the feature layer.
    """
    lake = lake_for(spark, tables_dir)
    name, copies = stacked_raw(spark, tables_dir, as_of, run_time, days)
    candles = repair.repaired_candles(copies, registry_bars(spark, tables_dir))
    clean.write_processed(candles.withColumn("processed_at", F.lit(run_time).cast("timestamp")), lake.processed)
    processed = spark.read.parquet(lake.processed)
    missing = lake.path("reports", name, "missing_hours")
    repair.missing_hours(copies, processed).write.mode("overwrite").parquet(missing)
    log.info("hours that stay missing: %d", spark.read.parquet(missing).count())
    publish_if_valid(processed, lake, name, as_of, expected_assets, max_std)
    return processed.select(*clean.KEY, *clean.PRICE_COLUMNS, "market_cap", "origin")


def published_versions(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, run_time: dt.datetime = DEFAULT_AS_OF, days: int = INGEST_DAYS
) -> CandleVersions:
    """Publish every daily load that isn't yet a version of the processed candles.

    Version 0 is the cleaned raw layer. Each UTC day on which pages were
    fetched is a load and makes the next version.
    """
    versions = CandleVersions(spark, lake_for(spark, tables_dir).path("versions"))
    dates = read_table(spark, tables_dir, "candle_pages").select(utc_date("fetched_at").alias("day")).distinct()
    loads = [r.day for r in dates.orderBy("day").collect()]
    done = versions.latest()
    if done is None:
        versions.publish_first(processed_candles(spark, tables_dir, run_time))
        done = 0
    if done < len(loads):
        _, rows = stacked_raw(spark, tables_dir, as_of, run_time, days)
        for version in range(done + 1, len(loads) + 1):
            day = loads[version - 1]
            versions.publish(version, day, rows.where(utc_date("fetched_at") == F.lit(day)).drop("fetched_at"))
    return versions


def publish_lake_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each daily load changed in the processed candles, per asset and day."""
    return published_versions(spark, tables_dir).changes()


def data_check_history(
    spark: SparkSession, tables_dir: str, expected_assets: int = quality.EXPECTED_ASSETS, max_std: float = quality.MAX_STD
) -> DataFrame:
    """The data checks after every daily load, and which of them turned."""
    versions = published_versions(spark, tables_dir)
    return versions.check_history(expected_assets, max_std)
