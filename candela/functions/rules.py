"""Signal rules: forecast variation, direction, confidence and risk level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands on 30-day volatility: above MEDIUM is 'medium', above HIGH 'high'.
RISK_MEDIUM = 2.0
RISK_HIGH = 5.0
# A variation of this many percent gives full confidence.
CONFIDENCE_SCALE = 10.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variation_pct(predicted, current) -> Column:
    """``(predicted - current) / current * 100``, NULL when current is 0 or NULL."""
    p, c = _col(predicted), _col(current)
    return F.try_divide(p - c, c) * 100


def direction(variation) -> Column:
    """'up' for a strictly positive variation, otherwise 'down'."""
    return F.when(_col(variation) > 0, F.lit("up")).otherwise(F.lit("down"))


def confidence(variation, scale: float = CONFIDENCE_SCALE) -> Column:
    """``min(|v| / scale, 1)`` rounded half-even to 4 places; 0 when v is NULL."""
    v = F.abs(_col(variation)) / F.lit(scale)
    return F.bround(F.when(v.isNull(), F.lit(0.0)).otherwise(F.least(v, F.lit(1.0))), 4)


def risk_level(volatility, medium: float = RISK_MEDIUM, high: float = RISK_HIGH) -> Column:
    """'high' above ``high``, 'medium' above ``medium``, else 'low' (NULL is 'low')."""
    v = _col(volatility)
    return (
        F.when(v > high, F.lit("high"))
        .when(v > medium, F.lit("medium"))
        .otherwise(F.lit("low"))
    )
