"""Market-cap series fetched from the aggregator.

Each fetch carries ``market_caps``: a list of ``[epoch ms, cap]`` pairs,
roughly hourly at off-grid minutes. When an aggregator id was fetched more
than once, the latest fetch is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.numeric import epoch_ms_to_timestamp


def latest_fetch(payloads: DataFrame, key: str = "aggregator_id") -> DataFrame:
    """Keep each key's fetch with the latest ``fetched_at`` (tie: higher ``fetch_id``).

    The winner is chosen on the small ``(key, fetched_at, fetch_id)`` projection
    and the payload rows are then semi-joined, so the arrays never shuffle for
    the choice.
    """
    winners = payloads.groupBy(key).agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )
    return payloads.join(winners, [key, "fetch_id"], "left_semi")


def decode_market_caps(payloads: DataFrame) -> DataFrame:
    """One row per pair of each aggregator's current fetch.

    Repeated and out-of-order pairs are kept; ``position`` is the zero-based
    pair index. A pair whose time is NULL is dropped; a NULL cap stays NULL.
    """
    current = latest_fetch(payloads)
    pairs = current.select(
        "aggregator_id",
        "fetch_id",
        F.posexplode("market_caps").alias("position", "pair"),
    )
    return pairs.select(
        "aggregator_id",
        "fetch_id",
        F.col("position").cast("int").alias("position"),
        epoch_ms_to_timestamp(F.try_element_at("pair", F.lit(1))).alias("cap_time"),
        F.try_element_at("pair", F.lit(2)).cast("double").alias("market_cap"),
    ).where(F.col("cap_time").isNotNull())
