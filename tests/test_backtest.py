"""Walk-forward backtest and model versions, with few trees on made-up series."""

import datetime as dt
import math

import pytest
from candela.operators.indicators import MODEL_FEATURES
from candela.plans import backtest
START = dt.datetime(2024, 1, 1)


def feature_rows(spark, hours, assets=("A", "B"), step=1):
    rows = []
    for n, asset in enumerate(assets):
        for i in range(hours):
            price = 0.0 if (asset, i) == ("A", hours - 3) else 100 + 10 * math.sin(i / 5 + n)
            rows.append((asset, START + dt.timedelta(hours=i * step), price, *[float(i % 7)] * len(MODEL_FEATURES)))
    return spark.createDataFrame(rows, "asset string, timestamp timestamp, price_usd double, " + ", ".join(f"{c} double" for c in MODEL_FEATURES))


def test_scores_of_hand_made_signals(spark):
    rows = [("A", 100.0, 110.0, 105.0), ("A", 100.0, 90.0, 101.0), ("A", 100.0, 90.0, 99.0), ("B", 100.0, 100.0, 100.0), ("B", 0.0, 5.0, 9.0)]
    forecasts = spark.createDataFrame(rows, "asset string, price_usd double, target double, forecast double")
    got = {r.asset: r[2:] for r in backtest.signal_scores(backtest.with_signals(forecasts)).collect()}
    assert got["A"] == pytest.approx((3, 1 / 3, -10 / 3, 2, 2 / 3, 0.0))
    assert got["B"] == (1, 0.0, 0.0, 0, 1.0, 0.0)
    assert got[""] == pytest.approx((4, 0.25, -2.5, 2, 0.75, 0.0))
    assert backtest.signal_scores(backtest.with_signals(forecasts.limit(0))).count() == 0


def test_tables_without_training_rows_give_no_rows(spark, sf001):
    # Every series there is shorter than the longest look-back.
    assert backtest.compare_model_versions(spark, sf001).count() == 0
    assert backtest.signal_backtest(spark, sf001).count() == 0
