"""UTC calendar parts that do not depend on the session time zone.

Spark's ``hour``/``month``/``date_trunc`` follow ``spark.sql.session.timeZone``.
Market time is UTC, so these work on epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _secs(ts) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def utc_hour_floor(ts, hours: int = 1) -> Column:
    """The timestamp floored to a multiple of ``hours`` hours (UTC)."""
    step = 3_600_000_000 * hours
    return F.timestamp_micros(F.floor(_secs(ts) / step).cast("long") * step)


def utc_date(ts) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(_secs(ts) / 86_400_000_000).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(_secs(ts) / 3_600_000_000), F.lit(24)).cast("int")


def utc_day_of_week(ts) -> Column:
    """UTC weekday, 1 = Sunday ... 7 = Saturday (1970-01-01 was a Thursday)."""
    days = F.floor(_secs(ts) / 86_400_000_000)
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def utc_month(ts) -> Column:
    """UTC month, 1-12."""
    return F.month(utc_date(ts)).cast("int")
