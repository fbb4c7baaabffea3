"""Numeric parsing and missing-value handling.

Raw candle fields arrive as text. A value counts as a number only if, after
trimming spaces, it is a plain decimal with optional sign, fraction and
exponent. Spark's own cast is more lenient (it accepts ``1d``, ``1f``,
``NaN`` and ``Infinity``), so the text is checked against a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The zone at the end of a date and time.
ZONE_PATTERN = r"(Z|UTC|[+-][0-9]{2}:?[0-9]{2})\z"

# Epoch milliseconds that fit a Spark timestamp (years 0001-9999).
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Text to double; anything that is not a plain decimal, or too large for a double, becomes NULL."""
    text = F.trim(_col(c).cast("string"))
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp; out-of-range values and text that is no integer become NULL."""
    ms = _col(c).try_cast("long")
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def zoneless_to_timestamp(c) -> Column:
    """A timestamp without a zone as the UTC instant it names, whatever the session's zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), _col(c)))


def coerce_time(c, dtype: str) -> Column:
    """A time column of type ``dtype`` as a timestamp; what is no time becomes NULL.

    Numbers, and text that is an integer, are epoch milliseconds. Other text is
    read as a date and time, in UTC unless it ends with a zone.
    """
    if dtype == "timestamp":
        return _col(c)
    if dtype == "timestamp_ntz":
        return zoneless_to_timestamp(c)
    if dtype != "string":
        return epoch_ms_to_timestamp(c)
    text = F.trim(_col(c))
    zoned = text.rlike(ZONE_PATTERN)
    return (
        F.when(text.rlike("^-?[0-9]{5,}\\z"), epoch_ms_to_timestamp(text))
        .when(zoned, text.try_cast("timestamp"))
        .otherwise(zoneless_to_timestamp(text.try_cast("timestamp_ntz")))
    )


def epoch_to_timestamp(c) -> Column:
    """A stored time in milli-, micro- or nanoseconds since 1970 as a timestamp.

    The size of the number tells the unit, for times from 1973-03 to 5138.
    Nanoseconds are cut to microseconds.
    """
    n = _col(c)
    size = F.abs(n)
    micros = F.when(size >= 10**17, F.call_function("div", n, F.lit(1000))).when(size >= 10**14, n).otherwise(n * 1000)
    return F.timestamp_micros(micros)


def finite_or_zero(c) -> Column:
    """NULL, NaN and infinities become 0.0; other values pass as doubles."""
    x = _col(c).cast("double")
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(x)
