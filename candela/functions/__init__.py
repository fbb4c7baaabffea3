"""Column expressions: parsing, UTC calendar parts, signal rules and display text."""

from candela.functions.numeric import coerce_time, epoch_ms_to_timestamp, epoch_to_timestamp, finite_or_zero, parse_decimal
from candela.functions.timeparts import (
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_hour_floor,
    utc_month,
)
from candela.functions.rules import confidence, direction, risk_level, variation_pct
from candela.functions.display import change_label, format_usd

__all__ = [
    "coerce_time",
    "epoch_ms_to_timestamp",
    "epoch_to_timestamp",
    "finite_or_zero",
    "parse_decimal",
    "utc_date",
    "utc_day_of_week",
    "utc_hour",
    "utc_hour_floor",
    "utc_month",
    "confidence",
    "direction",
    "risk_level",
    "variation_pct",
    "change_label",
    "format_usd",
]
