"""Taking over the folders of a single-machine tool that kept its lake with pandas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import clean
from candela.plans.workspace import DEFAULT_AS_OF, Lake
from candela.sources.layers import RAW_FILE, read_pandas_files

log = logging.getLogger(__name__)

IMPORTED = [c for c in clean.PROCESSED_COLUMNS if c != "processed_at"]
#: Types of the imported candles, and of the tool's own processed and feature files.
CANDLES = (
    "asset string, open_time timestamp, open_price double, high_price double, low_price double, close_price double, "
    "volume double, close_time timestamp, market_cap double"
)
PROCESSED_FILE = CANDLES.replace("asset", "crypto")
FEATURE_FILE = (
    "crypto string, timestamp timestamp, price_usd double, market_cap double, change_1h_pct double, change_24h_pct double, "
    "change_7d_pct double, volatility_30d double, rsi_14 double, volume_24h double, crypto_encoded int, hour int, day_of_week int, month int"
)


def import_raw_folder(spark: SparkSession, folder: str, lake: Lake, run_time=DEFAULT_AS_OF) -> DataFrame:
    """Clean all raw files of a folder into the lake's processed layer.

    The files have no arrival columns: a row arrives by file name, then by its
    position in the file. Writes a report of rows per file. A folder without
    files is reported and leaves the processed layer as it is.
    """
    raw = read_pandas_files(spark, folder, RAW_FILE)
    report = lake.path("reports", "import")
    if raw is None:
        log.warning("no Parquet files in %s; nothing is imported", folder)
        spark.createDataFrame([], "file_name string, rows long").write.mode("overwrite").parquet(report)
        return spark.createDataFrame([], CANDLES)
    raw = raw.withColumnsRenamed({"crypto": "asset", "file_name": "source_file"})
    clean.write_processed(clean.clean_candles(raw, run_time), lake.processed)
    raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(report)
    return spark.read.parquet(lake.processed).select(*IMPORTED)


def existing_processed(spark: SparkSession, path: str) -> DataFrame | None:
    """The tool's processed file or folder, with this library's column names; None if there is none."""
    found = read_pandas_files(spark, path, PROCESSED_FILE)
    return None if found is None else found.withColumnRenamed("crypto", "asset").select(*IMPORTED)


def existing_features(spark: SparkSession, path: str) -> DataFrame | None:
    """The tool's feature file or folder, with this library's column names; None if there is none."""
    found = read_pandas_files(spark, path, FEATURE_FILE)
    return None if found is None else found.withColumnRenamed("crypto", "asset").drop("file_name", "row_index")
