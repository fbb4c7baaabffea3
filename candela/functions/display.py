"""Display text for the market board."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def change_label(pct) -> Column:
    """'▲ 1.23%' for a change of zero or more, '▼ 1.23%' below zero, '-' if not finite."""
    x = _col(pct).cast("double")
    arrow = F.when(x >= 0, F.lit("▲ ")).otherwise(F.lit("▼ "))
    text = F.concat(arrow, F.format_string("%.2f", F.abs(x)), F.lit("%"))
    return F.when(_finite(x), text).otherwise(F.lit("-"))


def format_usd(price) -> Column:
    """US-dollar text in the en-US style.

    From 1 upward: thousands separators and exactly 2 decimals. Below 1: up to
    8 decimals, trailing zeros trimmed but never below 2 decimals. NULL or a
    non-finite price gives '-'.
    """
    x = _col(price).cast("double")
    large = F.format_number(x, 2)
    small_raw = F.format_string("%.8f", x)
    small = F.regexp_replace(small_raw, r"(\.[0-9]{2}[0-9]*?)0+$", "$1")
    body = F.when(x >= 1, large).otherwise(small)
    return F.when(_finite(x), F.concat(F.lit("$"), body)).otherwise(F.lit("-"))
