"""Regression metrics in one aggregation pass.

With ``e = actual - predicted``: ``mae = mean |e|``, ``rmse = sqrt(mean e^2)``
and ``r2 = 1 - SSE / SST``. A constant actual gives r2 = 1 when every error
is 0, else 0; under two rows r2 is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_columns(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    e = F.col(actual) - F.col(predicted)
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(F.col(actual)) * n
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )
    return [
        n.cast("long").alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        r2.alias("r2"),
    ]


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted", by=None) -> DataFrame:
    cols = metric_columns(actual, predicted)
    if by:
        return df.groupBy(*([by] if isinstance(by, str) else by)).agg(*cols)
    return df.agg(*cols)


def fold_mean(scores: DataFrame) -> DataFrame:
    """Unweighted mean of per-fold metrics; rows is their total."""
    return scores.agg(
        F.sum("rows").cast("long").alias("rows"),
        F.avg("mae").alias("mae"),
        F.avg("rmse").alias("rmse"),
        F.avg("r2").alias("r2"),
    )
