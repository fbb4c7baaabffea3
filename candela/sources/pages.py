"""Exchange candle pages landed as JSON text.

A page payload is a JSON array of up to 1,000 positional candles of twelve
fields: open time (ms), open, high, low, close, volume (text), close time
(ms), quote volume, trade count, taker base, taker quote, unused. Only the
first seven fields and the trade count are used. The page does not name its
pair; the pair comes from the page row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.numeric import epoch_ms_to_timestamp

_INTEGER = r"^-?[0-9]+\z"


def _field(arr, i: int):
    return F.try_element_at(arr, F.lit(i))


def _int_field(arr, i: int):
    text = F.trim(_field(arr, i))
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def _elements(payload):
    """The payload's top-level elements as raw JSON text; NULL if not a JSON array.

    The parser ignores what follows a complete value. The payload has to be
    valid to its end both as a field with another field behind it and as an
    item with another item behind it; only a single value is.
    """
    field = F.from_json(F.concat(F.lit('{"page":'), payload, F.lit(',"end":1}')), "page array<string>, end int")
    item = F.from_json(F.concat(F.lit("["), payload, F.lit(",1]")), "array<string>")
    return F.when((field["end"] == 1) & (F.size(item) == 2), field["page"])


def decode_candle_pages(pages: DataFrame, mixed: bool = False) -> DataFrame:
    """One typed-text row per candle element of every valid page.

    Empty or invalid payloads give no rows and never fail the job. A short
    element or a non-integer time gives NULL in the affected columns. A page
    that also holds other things than arrays gives no rows or, with ``mixed``,
    a row for every element, in which those others are all NULL. No
    deduplication happens here.
    """
    arrays = pages.withColumn("_elements", _elements(F.col("payload")))
    if not mixed:
        arrays = arrays.where(F.forall("_elements", lambda e: e.startswith("[")))
    elems = arrays.select("page_id", "exchange_symbol", "fetched_at", F.posexplode("_elements").alias("position", "element"))
    fields = F.from_json(F.col("element"), "array<string>", {"mode": "PERMISSIVE"})
    return elems.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "exchange_symbol",
        "fetched_at",
        fields.alias("_f"),
    ).select(
        "page_id",
        "position",
        "exchange_symbol",
        "fetched_at",
        epoch_ms_to_timestamp(_int_field(F.col("_f"), 1)).alias("open_time"),
        _field(F.col("_f"), 2).alias("open_price"),
        _field(F.col("_f"), 3).alias("high_price"),
        _field(F.col("_f"), 4).alias("low_price"),
        _field(F.col("_f"), 5).alias("close_price"),
        _field(F.col("_f"), 6).alias("volume"),
        _int_field(F.col("_f"), 7).alias("close_time"),
        _int_field(F.col("_f"), 9).alias("trade_count"),
    )


def page_status(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Each page with its element count and the first reason it cannot be used.

    Reasons, in order: 'invalid_json' (not a JSON array), 'empty' (a valid
    empty array), 'unknown_symbol' (no registry pair has exactly this symbol).
    ``reason`` is NULL for a usable page.
    """
    symbols = registry.select(F.col("exchange_symbol").alias("_sym")).distinct()
    elems = _elements(F.col("payload"))
    tagged = pages.select(
        "page_id",
        "exchange_symbol",
        "fetched_at",
        F.size(elems).alias("_n"),
        elems.isNull().alias("_invalid"),
    )
    joined = tagged.join(symbols, tagged["exchange_symbol"] == symbols["_sym"], "left")
    reason = (
        F.when(F.col("_invalid"), F.lit("invalid_json"))
        .when(F.col("_n") == 0, F.lit("empty"))
        .when(F.col("_sym").isNull(), F.lit("unknown_symbol"))
    )
    return joined.select(
        "page_id",
        "exchange_symbol",
        "fetched_at",
        reason.alias("reason"),
        F.when(~F.col("_invalid"), F.col("_n")).cast("int").alias("candles"),
    )
