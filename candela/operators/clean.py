"""Cleaning the stacked raw candle layer into the typed processed layer.

Order matters: parse text, keep the last
arrival per (asset, open_time), and only then drop rows missing open, close
or volume. A broken late copy therefore removes its key instead of letting an
older good copy through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.numeric import coerce_time, parse_decimal

KEY = ["asset", "open_time"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]
TIME_COLUMNS = ["open_time", "close_time"]
ARRIVAL = ["ingested_at", "source_file", "row_index"]
REQUIRED = ["open_price", "close_price", "volume"]
PROCESSED_COLUMNS = [
    "asset",
    "open_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "close_time",
    "market_cap",
    "processed_at",
]


def arrival_order(df: DataFrame, arrival=ARRIVAL) -> Column:
    """A sortable struct of the arrival columns present (later = greater)."""
    present = [c for c in arrival if c in df.columns]
    if not present:
        return F.struct(F.lit(0).alias("_none"))
    return F.struct(*[F.col(c) for c in present])


def coerce_candles(raw: DataFrame) -> DataFrame:
    """Parse price and volume text to doubles, and times to timestamps.

    Columns absent from the input are skipped; numeric columns pass through
    the same decimal check, so the step is idempotent.
    """
    out = raw
    for c in PRICE_COLUMNS:
        if c in out.columns:
            out = out.withColumn(c, parse_decimal(c))
    for c, dtype in out.dtypes:
        if c in TIME_COLUMNS and dtype != "timestamp":
            out = out.withColumn(c, coerce_time(c, dtype))
    return out


def dedupe_last(df: DataFrame, keys=KEY, arrival=ARRIVAL) -> DataFrame:
    """Keep the last arrival per key.

    Done as a grouped ``max_by`` rather than a window so that partial
    aggregation collapses repeated copies before the shuffle and a hot key
    never sorts in a single task.
    """
    order = arrival_order(df, arrival)
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), order).alias("_last")
    )
    return picked.select(*keys, "_last.*")


def drop_incomplete(df: DataFrame, cols=REQUIRED) -> DataFrame:
    return df.na.drop(subset=[c for c in cols if c in df.columns])


def conform(df: DataFrame, processed_at) -> DataFrame:
    """Stamp the run time and fix the processed layer's column order."""
    ts = processed_at if isinstance(processed_at, Column) else F.lit(processed_at).cast("timestamp")
    out = df.withColumn("processed_at", ts)
    for c in PROCESSED_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(*PROCESSED_COLUMNS)


def clean_candles(raw: DataFrame, processed_at) -> DataFrame:
    """Raw layer to processed layer: coerce, dedupe on last arrival, drop incomplete."""
    typed = coerce_candles(raw)
    last = dedupe_last(typed)
    return conform(drop_incomplete(last), processed_at)


def write_processed(processed: DataFrame, path: str) -> None:
    """Overwrite the processed layer, stored ordered by asset then open_time."""
    (
        processed.repartitionByRange("asset", "open_time")
        .sortWithinPartitions("asset", "open_time")
        .write.mode("overwrite")
        .parquet(path)
    )


def dedupe_report(raw: DataFrame) -> DataFrame:
    """Per (asset, open_time): copies, distinct close texts and the kept arrival."""
    order = arrival_order(raw)
    return raw.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("close_price").alias("distinct_closes"),
        F.max_by(F.struct("source_file", "row_index", "close_price"), order).alias("_k"),
    ).select(
        *KEY,
        "copies",
        "distinct_closes",
        F.col("_k.source_file").alias("kept_source_file"),
        F.col("_k.row_index").alias("kept_row_index"),
        F.col("_k.close_price").alias("kept_close_price"),
    )


def quarantine_candles(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning rejects or that break price rules, with the first reason.

    Reasons in order: unparsed_open, unparsed_close, unparsed_volume (text
    present but not a number), superseded_by_broken (a valid row whose key's
    last arrival lacks open, close or volume), non_positive_open,
    negative_volume, high_below_low, unparsed_high_low.
    """
    parsed = raw.select(
        "*",
        *[parse_decimal(c).alias(f"_{c}") for c in PRICE_COLUMNS],
    )
    order = arrival_order(raw)
    broken_last = (
        parsed.groupBy(*KEY)
        .agg(F.max_by(F.struct(*[F.col(f"_{c}") for c in REQUIRED]), order).alias("_l"))
        .where(F.col("_l._open_price").isNull() | F.col("_l._close_price").isNull() | F.col("_l._volume").isNull())
        .select(*KEY, F.lit(True).alias("_superseded"))
    )
    j = parsed.join(broken_last, KEY, "left")

    def unparsed(c):
        return F.col(c).isNotNull() & F.col(f"_{c}").isNull()

    valid = F.col("_open_price").isNotNull() & F.col("_close_price").isNotNull() & F.col("_volume").isNotNull()
    high_text_bad = unparsed("high_price") | unparsed("low_price")
    reason = (
        F.when(unparsed("open_price"), F.lit("unparsed_open"))
        .when(unparsed("close_price"), F.lit("unparsed_close"))
        .when(unparsed("volume"), F.lit("unparsed_volume"))
        .when(valid & F.coalesce(F.col("_superseded"), F.lit(False)), F.lit("superseded_by_broken"))
        .when(F.col("_open_price") <= 0, F.lit("non_positive_open"))
        .when(F.col("_volume") < 0, F.lit("negative_volume"))
        .when(F.col("_high_price") < F.col("_low_price"), F.lit("high_below_low"))
        .when(high_text_bad, F.lit("unparsed_high_low"))
    )
    bad_value = (
        F.when(reason == "unparsed_open", F.col("open_price"))
        .when(reason == "unparsed_close", F.col("close_price"))
        .when(reason == "unparsed_volume", F.col("volume"))
        .when(
            reason == "unparsed_high_low",
            F.when(unparsed("high_price"), F.col("high_price")).otherwise(F.col("low_price")),
        )
    )
    return j.select(
        "source_file",
        "row_index",
        "asset",
        "open_time",
        reason.alias("reason"),
        bad_value.alias("bad_value"),
    ).where(F.col("reason").isNotNull())
