"""Hand-made cases for the operators' edge rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candela.functions import change_label, confidence, direction, format_usd, parse_decimal, risk_level, variation_pct
from candela.operators import align, clean, indicators, metrics, quality, signals

UTC = dt.timezone.utc


def t(h: int, m: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, h, m, tzinfo=UTC)


def candles(spark, closes, asset="A", volumes=None):
    volumes = volumes or [float(i + 1) for i in range(len(closes))]
    rows = [(asset, t(0) + dt.timedelta(hours=i), float(c), float(v), None) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "asset string, open_time timestamp, close_price double, volume double, market_cap double")


def test_indicators_on_five_rows(spark):
    f = indicators.build_features(candles(spark, [100, 110, 99, 99, 108.9])).orderBy("timestamp").collect()
    change = [r["change_1h_pct"] for r in f]
    assert change[0] is None and change[1:] == pytest.approx([10, -10, 0, 10])
    std = [r["volatility_30d"] for r in f]
    assert std[0] is None and std[1:] == pytest.approx([7.071068, 6.082763, 5.354126, 5.569740], abs=1e-6)
    assert [r["rsi_14"] for r in f] == pytest.approx([100, 100, 47.619048, 47.619048, 64.401294], abs=1e-6)
    assert [r["volume_24h"] for r in f] == pytest.approx([1, 3, 6, 10, 15])


def test_flat_series_rsi_is_100_and_zero_price_gives_null_change(spark):
    f = indicators.build_features(candles(spark, [0, 5, 5, 5])).orderBy("timestamp").collect()
    assert f[1]["change_1h_pct"] is None  # previous price 0
    assert [r["rsi_14"] for r in f] == [100.0] * 4  # no losses at all
    flat = indicators.build_features(candles(spark, [7, 7, 7])).collect()
    assert all(r["rsi_14"] == 100.0 for r in flat)


def test_blocked_layout_equals_single_window(spark, sf01):
    from candela.plans.lake import processed_candles

    p = processed_candles(spark, sf01)
    a = indicators.build_features(p, block_rows=None)
    b = indicators.build_features(p, block_rows=730)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_calendar_parts_are_utc(spark):
    f = indicators.build_features(candles(spark, [1, 2])).orderBy("timestamp").collect()
    # 2024-01-01 was a Monday: weekday 2 with Sunday = 1.
    assert (f[0]["hour"], f[0]["day_of_week"], f[0]["month"]) == (0, 2, 1)
    assert f[1]["hour"] == 1


def test_asset_codes_are_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), ("a",)], "asset string")
    codes = {r["asset"]: r["crypto_encoded"] for r in indicators.asset_codes(df).collect()}
    assert codes == {"B": 0, "a": 1, "b": 2}


def grid_rows(spark, obs):
    df = spark.createDataFrame(
        [("k", ts, v, i) for i, (ts, v) in enumerate(obs)], "k string, ts timestamp, v double, pos int"
    )
    out = align.resample_ffill(df, "k", "ts", "v", order="pos").orderBy("hour_start").collect()
    return [(r["hour_start"].replace(tzinfo=UTC) if r["hour_start"].tzinfo is None else r["hour_start"], r["v"]) for r in out]


def test_resample_first_off_grid_is_null_and_last_off_grid_unused(spark):
    rows = grid_rows(spark, [(t(0, 20), 1.0), (t(2), 2.0), (t(3, 40), 3.0)])
    assert [v for _, v in rows] == [None, 1.0, 2.0, 2.0]
    assert len(rows) == 4


def test_resample_carries_null_and_equal_times_take_later(spark):
    rows = grid_rows(spark, [(t(0), 1.0), (t(1), None), (t(3), 3.0)])
    assert [v for _, v in rows] == [1.0, None, None, 3.0]
    rows = grid_rows(spark, [(t(0), 1.0), (t(1), 5.0), (t(1), 6.0)])
    assert [v for _, v in rows] == [1.0, 6.0]


def test_attach_grid_without_overlap_gives_no_rows(spark):
    c = spark.createDataFrame([("A", "a", t(10))], "asset string, aggregator_id string, open_time timestamp")
    g = spark.createDataFrame([("a", t(1), 5.0), ("a", t(2), 6.0)], "aggregator_id string, hour_start timestamp, market_cap double")
    assert align.attach_grid(c, g, "aggregator_id", "aggregator_id").count() == 0
    no_grid = spark.createDataFrame([("B", "b", t(10))], "asset string, aggregator_id string, open_time timestamp")
    rows = align.attach_grid(no_grid, g, "aggregator_id", "aggregator_id").collect()
    assert len(rows) == 1 and rows[0]["market_cap"] is None


RAW = (
    "asset string, open_time timestamp, open_price string, high_price string, low_price string, "
    "close_price string, volume string, close_time bigint, market_cap double, source_file string, "
    "ingested_at timestamp, row_index bigint"
)


def test_broken_late_copy_removes_the_key(spark):
    # Made-up raw rows: a good copy, then a later copy whose close is a sentinel.
    raw = spark.createDataFrame(
        [
            ("A", t(0), "1", "2", "0.5", "1.5", "10", 1704070799999, None, "f1", t(5), 0),
            ("A", t(0), "1", "2", "0.5", "-", "10", 1704070799999, None, "f2", t(6), 0),
            ("A", t(1), " 2.5 ", "3", "2", "1e1", "0", 1704074399999, 1.0, "f1", t(5), 1),
        ],
        RAW,
    )
    out = clean.clean_candles(raw, t(9)).collect()
    assert len(out) == 1 and out[0]["close_price"] == 10.0 and out[0]["open_price"] == 2.5
    again = clean.clean_candles(clean.clean_candles(raw, t(9)), t(10)).drop("processed_at")
    assert again.exceptAll(clean.clean_candles(raw, t(9)).drop("processed_at")).count() == 0


def test_decimal_parsing_rejects_junk(spark):
    texts = ["1", " -2.5 ", "1e3", ".5", "1.", "1d", "1f", "NaN", "Infinity", "12,5", "#", "", " ", "n/a", None, "null"]
    df = spark.createDataFrame([(x,) for x in texts], "x string")
    got = [r["v"] for r in df.select(parse_decimal("x").alias("v")).collect()]
    assert got[:5] == [1.0, -2.5, 1000.0, 0.5, 1.0]
    assert all(v is None for v in got[5:])


def checks(spark, rows, **kw):
    df = spark.createDataFrame(rows, "asset string, open_time timestamp, open_price double, high_price double, "
                               "low_price double, close_price double, volume double, close_time timestamp, market_cap double")
    return {r["check"]: r["passed"] for r in quality.validate(df, **kw).collect()}


def test_null_high_fails_high_low_and_one_asset_fails_balance(spark):
    now = dt.datetime(2024, 1, 2, tzinfo=UTC)
    res = checks(spark, [("A", t(0), 1.0, None, 1.0, 1.0, 1.0, t(1), None), ("A", t(1), 1.0, 2.0, 1.0, 1.0, 1.0, t(2), None)],
                 as_of=now, expected_assets=1)
    assert res["high_ge_low"] is False
    assert res["balance"] is False and res["asset_count"] is True and res["unique_key"] is True
    assert len(res) == 21 and res["verdict"] is False


def test_freshness_boundary(spark):
    newest = t(0)
    exactly_seven = checks(spark, [("A", newest, 1.0, 2.0, 1.0, 1.0, 1.0, t(1), None)], as_of=newest + dt.timedelta(days=7))
    assert exactly_seven["fresh"] is False
    future = checks(spark, [("A", newest, 1.0, 2.0, 1.0, 1.0, 1.0, t(1), None)], as_of=newest - dt.timedelta(days=1))
    assert future["fresh"] is True


def test_nan_fails_rules_and_missing_column_fails_its_checks(spark):
    now = dt.datetime(2024, 1, 2, tzinfo=UTC)
    res = checks(spark, [("A", t(0), float("nan"), 2.0, 1.0, 1.0, 1.0, t(1), None)], as_of=now, expected_assets=1)
    assert res["open_positive"] is False and res["not_null_open_price"] is False
    df = spark.createDataFrame([("A", t(0), 1.0)], "asset string, open_time timestamp, close_price double")
    res = {r["check"]: r["passed"] for r in quality.validate(df, as_of=now, expected_assets=1).collect()}
    assert res["has_volume"] is False and res["not_null_volume"] is False and res["volume_non_negative"] is False
    assert res["has_close_price"] is True and len(res) == 21


def test_regression_metrics_rules(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "actual double, predicted double")
    m = metrics.regression_metrics(df).first()
    assert m["mae"] == pytest.approx(0.666667, abs=1e-6) and m["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert m["r2"] == pytest.approx(-1.0)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual double, predicted double")
    assert metrics.regression_metrics(const).first()["r2"] == 1.0
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "actual double, predicted double")
    assert metrics.regression_metrics(off).first()["r2"] == 0.0
    one = spark.createDataFrame([(2.0, 3.0)], "actual double, predicted double")
    assert metrics.regression_metrics(one).first()["r2"] is None


def trend_of(spark, prices):
    rows = [("A", t(0) + dt.timedelta(hours=i), p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "asset string, timestamp timestamp, price_usd double")
    got = signals.trend(df).collect()
    return got[0]["trend"] if got else None


def test_trend_pads_scales_and_fills(spark):
    assert trend_of(spark, [10.0, 20.0, 15.0]) == [0.0, 0.0, 0.0, 0.0, 0.0, 100.0, 50.0]
    assert trend_of(spark, [3.0] * 9) == [0.0] * 7
    assert trend_of(spark, [None, 4.0, None, 8.0]) == [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 100.0]
    assert trend_of(spark, [None, None]) is None


def test_signal_rules(spark):
    df = spark.createDataFrame(
        [(100.0, 103.0, 2.0), (100.0, 100.0, 5.0), (100.0, 300.0, 5.01), (100.0, 90.0, None)],
        "cur double, pred double, vol double",
    )
    v = variation_pct("pred", "cur")
    rows = df.select(
        F.bround(v, 4).alias("v"), direction(v).alias("d"), confidence(v).alias("c"), risk_level("vol").alias("r")
    ).collect()
    assert [r["v"] for r in rows] == [3.0, 0.0, 200.0, -10.0]
    assert [r["d"] for r in rows] == ["up", "down", "up", "down"]
    assert [r["c"] for r in rows] == [0.3, 0.0, 1.0, 1.0]
    assert [r["r"] for r in rows] == ["low", "medium", "high", "low"]


def test_display_text(spark):
    df = spark.createDataFrame(
        [(0.0, 1234.5), (-1.234, 0.5), (None, 0.00012345), (float("nan"), None), (float("inf"), 1.0)],
        "pct double, price double",
    )
    rows = df.select(change_label("pct").alias("c"), format_usd("price").alias("p")).collect()
    assert [r["c"] for r in rows] == ["▲ 0.00%", "▼ 1.23%", "-", "-", "-"]
    assert [r["p"] for r in rows] == ["$1,234.50", "$0.50", "$0.00012345", "-", "$1.00"]


def test_model_input_zero_fills_non_finite_and_absent(spark):
    df = spark.createDataFrame(
        [("A", t(0), 1.0, float("inf"), float("nan"), 0)], "asset string, timestamp timestamp, price_usd double, "
        "market_cap double, change_1h_pct double, crypto_encoded int"
    )
    row = signals.model_inputs(df).first()
    assert row["features"] == [0.0] * 7 + [0.0, 0.0, 0.0, 0.0]
    assert len(row["features"]) == 11


def test_forecast_target_shift_and_previous_price(spark):
    from candela.plans.modeling import previous_price_rows, shift_target

    rows = [(a, t(i), float(10 * i + (a == "b"))) for a in ("a", "b") for i in range(5)]
    df = spark.createDataFrame(rows, "asset string, timestamp timestamp, price_usd double")
    ahead = {(r["asset"], r["timestamp"].hour): r["price_usd"] for r in shift_target(df, 2).collect()}
    assert ahead[("a", 0)] == 20.0 and ahead[("b", 2)] == 41.0 and ahead[("a", 3)] is None
    prev = {(r["asset"], r["timestamp"].hour): r["predicted"] for r in previous_price_rows(df).collect()}
    assert prev[("a", 0)] is None and prev[("b", 4)] == 31.0


def test_serving_without_a_model_falls_back_for_every_asset(spark):
    from candela.plans.modeling import serve

    rows = [(a, t(i), float(10 + i), 1.0, 0, 3.0) for a in ("x", "y") for i in range(3)]
    df = spark.createDataFrame(
        rows, "asset string, timestamp timestamp, price_usd double, market_cap double, crypto_encoded int, volatility_30d double"
    )
    got = serve(spark, df, None).collect()
    assert sorted(r["coin"] for r in got) == ["X", "Y"]
    for r in got:
        assert r["prediction"] == "no_data" and r["risk_level"] == "unknown"
        assert r["trend_data"] == [50.0] * 7
        assert (r["probability"], r["current_price"], r["predicted_price"], r["variation_pct"], r["market_cap"], r["confidence"]) == (0.0,) * 6


def test_zero_price_gives_the_fallback_row(spark):
    scored = spark.createDataFrame(
        [("z", t(0), 0.0, 5.0, 1.0, 9.0)],
        "asset string, timestamp timestamp, price_usd double, predicted_price double, market_cap double, volatility_30d double",
    )
    trends = spark.createDataFrame([("z", [0.0] * 7)], "asset string, trend array<double>")
    r = signals.signal_fields(scored, trends).first()
    assert r["prediction"] == "no_data" and r["trend_data"] == [50.0] * 7 and r["market_cap"] == 0.0


def test_numbers_need_the_whole_text_and_a_finite_value(spark):
    from candela.functions.numeric import parse_decimal

    df = spark.createDataFrame([(x,) for x in ["1.5", " 2 ", "1e999", "-1e999", "1\n", "1d"]], "x string")
    assert [r[0] for r in df.select(parse_decimal("x")).collect()] == [1.5, 2.0, None, None, None, None]


def test_page_payloads_must_be_valid_to_the_end(spark):
    from candela.sources.pages import decode_candle_pages, page_status

    payloads = ["[1,2]", '[[1,"2"]] junk', '[[1,"2"]]', "[]", "[[1,", '[[1,"2"]],"x":[2]', '[[1,"2"]],1],[[2]', '[[1,"2"]],[2]']
    pages = spark.createDataFrame([(i, "AUSD", t(0), p) for i, p in enumerate(payloads)], "page_id long, exchange_symbol string, fetched_at timestamp, payload string")
    assert [(r["page_id"], r["open_price"]) for r in decode_candle_pages(pages).collect()] == [(2, "2")]
    registry = spark.createDataFrame([("AUSD",)], "exchange_symbol string")
    reasons = {r["page_id"]: r["reason"] for r in page_status(pages, registry).collect()}
    assert reasons == {0: None, 1: "invalid_json", 2: None, 3: "empty", 4: "invalid_json", 5: "invalid_json", 6: "invalid_json", 7: "invalid_json"}


def test_stray_elements_cost_a_page_nothing_else(spark):
    from candela.plans.payloads import registry_candles

    payload = '[null, [1704067200000,"1","2","1","2","5",1704070799999,"0",3], 7, {"a": 1}, "x"]'
    pages = spark.createDataFrame([(1, "AUSD", t(0), payload)], "page_id long, exchange_symbol string, fetched_at timestamp, payload string")
    registry = spark.createDataFrame([("A", "AUSD", None)], "asset string, exchange_symbol string, aggregator_id string")
    rows = {r["position"]: r["open_price"] for r in registry_candles(pages, registry).collect()}
    assert rows == {0: None, 1: "1", 2: None, 3: None, 4: None}


def test_times_in_text_never_fail(spark):
    from candela.functions import coerce_time

    texts = ["1704067200000", "2024-01-01", "2024-01-01 01:00:00", "2024-01-01T02:00:00+02:00", " 2024-01-01T00:00:00Z ", "n/a", "", None, "99999999999999999999", "2024-13-01"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in rows.select(F.unix_millis(coerce_time("x", "string")), "i").orderBy("i").collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        start = 1704067200000
        assert got == [start, start, start + 3600000, start, start, None, None, None, None, None]


def test_the_verdict_needs_every_check(spark):
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    good = [(a, t(i), 1.0, 2.0, 1.0, 1.0, 1.0, t(1), None) for a in "ab" for i in range(2)]
    assert checks(spark, good, as_of=now, expected_assets=2)["verdict"] is True
    assert checks(spark, good, as_of=now, expected_assets=3)["verdict"] is False
