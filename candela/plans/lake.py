"""Lake jobs: clean, validate, build features, ingest pages and the full build."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import clean as clean_ops
from candela.operators import indicators, quality
from candela.plans.workspace import DEFAULT_AS_OF, Lake, lake_for
from candela.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_COLUMNS = [
    "asset",
    "open_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "close_time",
    "market_cap",
    "source_file",
    "ingested_at",
    "row_index",
]


def processed_candles(spark: SparkSession, tables_dir: str, run_time=DEFAULT_AS_OF) -> DataFrame:
    """The processed layer as a lazy plan over the stacked raw layer."""
    return clean_ops.clean_candles(read_table(spark, tables_dir, "raw_candles"), run_time)


def feature_table(spark: SparkSession, tables_dir: str, run_time=DEFAULT_AS_OF) -> DataFrame:
    """The feature table as a lazy plan over the processed candles."""
    return indicators.build_features(processed_candles(spark, tables_dir, run_time))


def feature_snapshot(spark: SparkSession, tables_dir: str, run_time=DEFAULT_AS_OF) -> DataFrame:
    """The feature table written once to the lake's work area and read back.

    Jobs that use the table in several branches read it instead of
    recomputing the whole plan per branch.
    """
    from candela.plans.workspace import fresh_name

    path = lake_for(spark, tables_dir).path("work", fresh_name("features"))
    feature_table(spark, tables_dir, run_time).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_candles(spark: SparkSession, tables_dir: str, run_time=DEFAULT_AS_OF) -> DataFrame:
    """Clean the raw layer and overwrite the processed layer, ordered by asset and time."""
    lake = lake_for(spark, tables_dir)
    clean_ops.write_processed(processed_candles(spark, tables_dir, run_time), lake.processed)
    return spark.read.parquet(lake.processed)


def validate_processed(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    expected_assets: int = quality.EXPECTED_ASSETS,
    max_std: float = quality.MAX_STD,
) -> DataFrame:
    """The twenty checks on the processed candles; writes and logs each result.

    The verdict (every check passed) is what gates the feature build in
    :func:`build_lake`.
    """
    lake = lake_for(spark, tables_dir)
    path = lake.path("reports", "validation")
    quality.validate(processed_candles(spark, tables_dir), as_of, expected_assets, max_std).write.mode(
        "overwrite"
    ).parquet(path)
    report = spark.read.parquet(path)
    for r in report.collect():
        log.info("check %s: %s", r["check"], "pass" if r["passed"] else "FAIL")
    log.info("verdict: %s", quality.verdict(report))
    return report


def build_features(spark: SparkSession, tables_dir: str, run_time=DEFAULT_AS_OF) -> DataFrame:
    """Build the feature table from the processed candles and overwrite the feature layer."""
    lake = lake_for(spark, tables_dir)
    write_features(feature_table(spark, tables_dir, run_time), lake)
    return spark.read.parquet(lake.features)


def write_features(features: DataFrame, lake: Lake) -> None:
    features.write.mode("overwrite").parquet(lake.features)


# --- ingest --------------------------------------------------------------------------

INGEST_DAYS = 365


def ingest_rows(
    pages: DataFrame,
    payloads: DataFrame,
    registry: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = INGEST_DAYS,
) -> DataFrame:
    """Page candles named by registry asset, within the trailing window, aligned to caps.

    Every copy of a candle is kept. ``_arrival`` numbers the rows in landing
    order (fetched_at, page_id, position) from per-page offsets, so no global
    sort of the candles is needed.
    """
    from candela.operators import align
    from candela.operators.reports import trailing_window
    from candela.plans.payloads import cap_grid, registry_candles

    candles = registry_candles(pages, registry)
    sizes = candles.groupBy("page_id", "fetched_at").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_hour", F.date_trunc("hour", "fetched_at"))

    def before(window) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # Only the sums per hour are put in one global order.
    hours = sizes.groupBy("_hour").agg(F.sum("_n").alias("_n")).select("_hour", before(Window.orderBy("_hour")).alias("_base"))
    within = sizes.select("page_id", "_hour", before(Window.partitionBy("_hour").orderBy("fetched_at", "page_id")).alias("_off"))
    offsets = within.join(hours, "_hour").select("page_id", (F.col("_base") + F.col("_off")).alias("_off"))
    candles = candles.join(offsets, "page_id").withColumn("_arrival", F.col("_off") + F.col("position")).drop("_off")
    candles = trailing_window(candles, as_of, days)
    aligned = align.attach_grid(candles, cap_grid(payloads), "aggregator_id", "aggregator_id")
    return aligned.select(
        "page_id",
        "position",
        "asset",
        "open_time",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "close_time",
        "market_cap",
        "fetched_at",
        "_arrival",
    )


def as_raw_rows(ingested: DataFrame, source_file: str, ingested_at: dt.datetime, *more: str) -> DataFrame:
    """Ingested page rows in the raw layer's schema, arriving at ``ingested_at``; with further columns, if named."""
    return ingested.select(
        "asset",
        "open_time",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "close_time",
        "market_cap",
        F.lit(source_file).alias("source_file"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        F.col("_arrival").cast("long").alias("row_index"),
        *more,
    )


def ingest_raw_layer(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = INGEST_DAYS,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Decode pages and caps, align them and write a new raw-layer file; report coverage."""
    from candela.operators.reports import coverage_summary
    from candela.plans.workspace import fresh_name

    lake = lake_for(spark, tables_dir)
    rows = ingest_rows(
        read_table(spark, tables_dir, "candle_pages"),
        read_table(spark, tables_dir, "cap_payloads"),
        read_table(spark, tables_dir, "asset_registry"),
        as_of,
        days,
    )
    name = fresh_name("ingest")
    staged = lake.path("staging", name)
    rows.write.mode("overwrite").parquet(staged)
    ingested = spark.read.parquet(staged)
    when = _arrival_after(read_table(spark, tables_dir, "raw_candles"), run_time or as_of)
    source = f"raw/{name}.parquet"
    as_raw_rows(ingested, source, when).write.mode("overwrite").parquet(lake.path("raw", f"{name}.parquet"))
    coverage_summary(ingested).write.mode("overwrite").parquet(lake.path("reports", name, "coverage"))
    return ingested.drop("fetched_at", "_arrival")


# --- full build ----------------------------------------------------------------------


def _arrival_after(raw: DataFrame, run_time: dt.datetime) -> dt.datetime:
    """An ingest stamp later than every raw row, so new rows arrive last."""
    latest = raw.agg(F.max("ingested_at").alias("m")).first()["m"]
    if latest is None:
        return run_time
    if latest.tzinfo is None:
        latest = latest.replace(tzinfo=dt.timezone.utc)
    stamp = run_time if run_time.tzinfo else run_time.replace(tzinfo=dt.timezone.utc)
    return max(stamp, latest + dt.timedelta(seconds=1))


def stacked_raw(spark: SparkSession, tables_dir: str, as_of: dt.datetime, run_time: dt.datetime, days: int) -> tuple[str, DataFrame]:
    """Ingest the landed pages into a new raw-layer file; its name and all raw rows stacked.

    Page rows arrive after every earlier row and carry their page's
    ``fetched_at``, which is NULL for the others.
    """
    from candela.plans.workspace import fresh_name

    raw = read_table(spark, tables_dir, "raw_candles").select(*RAW_COLUMNS)
    rows = ingest_rows(
        read_table(spark, tables_dir, "candle_pages"),
        read_table(spark, tables_dir, "cap_payloads"),
        read_table(spark, tables_dir, "asset_registry"),
        as_of,
        days,
    )
    name = fresh_name("ingest")
    new_file = lake_for(spark, tables_dir).path("raw", f"{name}.parquet")
    as_raw_rows(rows, f"raw/{name}.parquet", _arrival_after(raw, run_time), "fetched_at").write.mode("overwrite").parquet(new_file)
    return name, raw.unionByName(spark.read.parquet(new_file), allowMissingColumns=True)


def publish_if_valid(
    processed: DataFrame, lake: Lake, name: str, as_of: dt.datetime, expected_assets: int, max_std: float
) -> bool:
    """Check the processed candles, write the report and, only if all checks pass, the feature layer."""
    spark = processed.sparkSession
    report_path = lake.path("reports", name, "validation")
    quality.validate(processed, as_of, expected_assets, max_std).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    for r in report.collect():
        log.info("check %s: %s", r["check"], "pass" if r["passed"] else "FAIL")
    if not quality.verdict(report):
        log.warning("validation failed; the feature layer is left as it was")
        return False
    write_features(indicators.build_features(processed), lake)
    return True


def empty_features(spark: SparkSession) -> DataFrame:
    from candela.schemas import FEATURES

    return spark.createDataFrame([], FEATURES)


def build_lake(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    run_time: dt.datetime = DEFAULT_AS_OF,
    expected_assets: int = quality.EXPECTED_ASSETS,
    max_std: float = quality.MAX_STD,
    days: int = INGEST_DAYS,
) -> DataFrame:
    """Ingest new pages, clean, validate and, only if valid, rebuild the feature table.

    Writes the new raw-layer file, overwrites the processed layer, writes the
    validation report, and writes the feature layer only when every check
    passes. When a check fails no rows are returned and the previous feature
    table stays in place.
    """
    lake = lake_for(spark, tables_dir)
    name, stacked = stacked_raw(spark, tables_dir, as_of, run_time, days)
    clean_ops.write_processed(clean_ops.clean_candles(stacked.drop("fetched_at"), run_time), lake.processed)
    processed = spark.read.parquet(lake.processed)
    valid = publish_if_valid(processed, lake, name, as_of, expected_assets, max_std)
    return spark.read.parquet(lake.features) if valid else empty_features(spark)


def partition_lake_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the processed candles as one folder per lower-cased asset and read them back.

    The root folder reads as the consolidated table; filtering on
    ``asset_key`` prunes to one folder.
    """
    lake = lake_for(spark, tables_dir)
    path = lake.path("processed_by_asset")
    processed = processed_candles(spark, tables_dir).withColumn("asset_key", F.lower("asset"))
    (
        processed.repartitionByRange("asset_key", "open_time")
        .sortWithinPartitions("asset_key", "open_time")
        .write.mode("overwrite")
        .partitionBy("asset_key")
        .parquet(path)
    )
    back = spark.read.parquet(path)
    return back.select("asset_key", "asset", "open_time", "close_price", "volume")


def trailing_history_window(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """Processed candles within [as_of - days, as_of]."""
    from candela.operators.reports import trailing_window

    kept = trailing_window(processed_candles(spark, tables_dir), as_of, days)
    return kept.select("asset", "open_time", "close_price", "volume", "market_cap")


def quarantine_bad_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows rejected by cleaning or breaking price rules; written next to the processed layer."""
    lake = lake_for(spark, tables_dir)
    q = clean_ops.quarantine_candles(read_table(spark, tables_dir, "raw_candles"))
    q.write.mode("overwrite").parquet(lake.quarantine)
    return spark.read.parquet(lake.quarantine)


def dedupe_last_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw (asset, open_time): copies, distinct closes and the kept last arrival."""
    return clean_ops.dedupe_report(read_table(spark, tables_dir, "raw_candles"))
