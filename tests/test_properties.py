"""Properties of the indicator table and its plan."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candela.operators import indicators

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def frame(spark, series):
    rows = [
        (asset, START + dt.timedelta(hours=i), float(p), float(v), None)
        for asset, points in series.items()
        for i, (p, v) in enumerate(points)
    ]
    return spark.createDataFrame(rows, "asset string, open_time timestamp, close_price double, volume double, market_cap double")


points = st.lists(st.tuples(st.integers(0, 50).map(float), st.integers(0, 9).map(float)), min_size=1, max_size=40)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=points, b=points, cut=st.integers(1, 40))
def test_rsi_bounds_and_prefix_stability(spark, a, b, cut):
    full = frame(spark, {"a": a, "b": b})
    feats = indicators.build_features(full)
    assert feats.where((F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)).count() == 0
    prefix = frame(spark, {"a": a[:cut], "b": b[:cut]})
    early = indicators.build_features(prefix)
    limit = START + dt.timedelta(hours=cut)
    same = feats.where(F.col("timestamp") < limit)
    assert same.exceptAll(early).count() == 0 and early.exceptAll(same).count() == 0


def test_results_ignore_partitioning(spark, sf01):
    from candela.plans.lake import processed_candles

    p = processed_candles(spark, sf01)
    a = indicators.build_features(p.repartition(1))
    b = indicators.build_features(p.repartition(13, "close_price"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feature_plan_has_no_python_and_one_small_single_partition_step(spark, sf01):
    from candela.plans.lake import processed_candles

    plan = indicators.build_features(processed_candles(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The only global ordering ranks the distinct asset names for their codes.
    assert plan.count("SinglePartition") == 1
