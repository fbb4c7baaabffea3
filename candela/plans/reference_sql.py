"""DuckDB reference SQL for the jobs, over the landed tables registered as views.

Each constant states, in plain SQL, what one job returns; tests run it in
DuckDB and compare its rows with the Spark job's. Shared common table
expressions spell out the processed candles and the feature table once.
DuckDB's session time zone must be UTC.
"""

# Text that counts as a number after trimming spaces.
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_RE}') THEN CAST(trim({c}) AS DOUBLE) END"


PROCESSED_CTE = f"""
processed AS (
  SELECT asset, open_time, open_price, high_price, low_price, close_price, volume, close_time, market_cap,
         TIMESTAMPTZ '2026-01-01 00:00:00+00' AS processed_at
  FROM (
    SELECT asset, open_time,
           {_num('open_price')} AS open_price, {_num('high_price')} AS high_price,
           {_num('low_price')} AS low_price, {_num('close_price')} AS close_price,
           {_num('volume')} AS volume, make_timestamp(close_time * 1000) AS close_time, market_cap,
           row_number() OVER (PARTITION BY asset, open_time
                              ORDER BY ingested_at DESC, source_file DESC, row_index DESC) AS rn
    FROM raw_candles)
  WHERE rn = 1 AND open_price IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL
)"""

FEATURES_CTE = """
feat_d AS (
  SELECT *, coalesce(close_price - lag(close_price) OVER (PARTITION BY asset ORDER BY open_time), 0) AS d
  FROM processed
),
features AS (
  SELECT asset, open_time AS timestamp, close_price AS price_usd, market_cap,
    (close_price - lag(close_price, 1) OVER w) / nullif(lag(close_price, 1) OVER w, 0) * 100 AS change_1h_pct,
    (close_price - lag(close_price, 24) OVER w) / nullif(lag(close_price, 24) OVER w, 0) * 100 AS change_24h_pct,
    (close_price - lag(close_price, 168) OVER w) / nullif(lag(close_price, 168) OVER w, 0) * 100 AS change_7d_pct,
    stddev_samp(close_price) OVER (w ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) AS volatility_30d,
    CASE WHEN avg(greatest(-d, 0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 0 THEN 100.0
         ELSE 100 - 100 / (1 + avg(greatest(d, 0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                              / avg(greatest(-d, 0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) END AS rsi_14,
    sum(volume) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS volume_24h,
    CAST(dense_rank() OVER (ORDER BY asset) - 1 AS INTEGER) AS crypto_encoded,
    CAST(hour(open_time) AS INTEGER) AS hour,
    CAST(dayofweek(open_time) + 1 AS INTEGER) AS day_of_week,
    CAST(month(open_time) AS INTEGER) AS month
  FROM feat_d
  WINDOW w AS (PARTITION BY asset ORDER BY open_time)
)"""

CLEAN_CANDLES_SQL = f"WITH {PROCESSED_CTE} SELECT * FROM processed"

BUILD_FEATURES_SQL = f"WITH {PROCESSED_CTE}, {FEATURES_CTE} SELECT * FROM features"

LATEST_ASSET_SNAPSHOT_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE}
SELECT asset, timestamp, price_usd, change_24h_pct, rsi_14, volatility_30d,
       CASE WHEN volatility_30d > 5 THEN 'high' WHEN volatility_30d > 2 THEN 'medium' ELSE 'low' END AS risk_level
FROM features WHERE price_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY timestamp DESC) = 1
"""

COVERAGE_SUMMARY_SQL = f"""
WITH {PROCESSED_CTE}
SELECT asset, count(*) AS rows, min(open_time) AS first_time, max(open_time) AS last_time
FROM processed GROUP BY ROLLUP (asset)
"""

TRAILING_HISTORY_WINDOW_SQL = f"""
WITH {PROCESSED_CTE}
SELECT asset, open_time, close_price, volume, market_cap FROM processed
WHERE open_time BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

PARTITION_LAKE_BY_ASSET_SQL = f"""
WITH {PROCESSED_CTE}
SELECT lower(asset) AS asset_key, asset, open_time, close_price, volume FROM processed
"""

DEDUPE_LAST_ARRIVAL_SQL = """
SELECT asset, open_time, count(*) AS copies, count(DISTINCT close_price) AS distinct_closes,
       arg_max_null(source_file, (ingested_at, source_file, row_index)) AS kept_source_file,
       arg_max_null(row_index, (ingested_at, source_file, row_index)) AS kept_row_index,
       arg_max_null(close_price, (ingested_at, source_file, row_index)) AS kept_close_price
FROM raw_candles GROUP BY asset, open_time
"""

COUNT_SENTINELS_SQL = """
WITH cells AS (
  SELECT unnest([asset, open_price, high_price, low_price, close_price, volume, source_file]) AS cell FROM raw_candles
)
SELECT cell AS sentinel, count(*) AS cells FROM cells
WHERE cell IN ('-', 'null', 'NULL', 'None', '', ' ') GROUP BY cell
"""

CANDLE_GAP_REPORT_SQL = f"""
WITH {PROCESSED_CTE},
pairs AS (SELECT asset, open_time AS t, lead(open_time) OVER (PARTITION BY asset ORDER BY open_time) AS n FROM processed)
SELECT asset, t + INTERVAL 1 HOUR AS gap_start, n - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', t, n) - 1 AS BIGINT) AS missing_hours
FROM pairs WHERE n > t + INTERVAL 1 HOUR
"""

STALE_ASSETS_SQL = f"""
WITH {PROCESSED_CTE},
last AS (SELECT asset, max(open_time) AS last_time FROM processed GROUP BY asset)
SELECT r.asset, l.last_time,
       CAST(floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - l.last_time) / 3600) AS BIGINT) AS hours_stale
FROM asset_registry r LEFT JOIN last l USING (asset)
WHERE l.last_time IS NULL OR l.last_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
"""

CAP_COVERAGE_REPORT_SQL = f"""
WITH {PROCESSED_CTE}
SELECT asset, count(*) AS rows, count(*) FILTER (WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)) AS with_cap,
       (count(*) FILTER (WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)))::DOUBLE / count(*) AS cap_share,
       min(open_time) FILTER (WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)) AS first_cap_time
FROM processed GROUP BY asset
"""

DAILY_CANDLES_SQL = f"""
WITH {PROCESSED_CTE}
SELECT asset, CAST(open_time AS DATE) AS day, arg_min_null(open_price, open_time) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, arg_max_null(close_price, open_time) AS close_price,
       sum(volume) AS volume, count(*) AS hours, arg_max_null(market_cap, open_time) AS market_cap
FROM processed GROUP BY asset, CAST(open_time AS DATE)
"""

HOURLY_PRICE_GRID_SQL = f"""
WITH {PROCESSED_CTE},
nx AS (SELECT asset, open_time, close_price,
              coalesce(lead(open_time) OVER (PARTITION BY asset ORDER BY open_time) - INTERVAL 1 HOUR, open_time) AS last_h
       FROM processed)
SELECT asset, h AS open_time, close_price, h <> open_time AS filled
FROM nx, LATERAL (SELECT unnest(generate_series(open_time, last_h, INTERVAL 1 HOUR)) AS h)
"""

ASSET_CATALOG_SQL = f"""
WITH {PROCESSED_CTE}
SELECT list_sort(list(DISTINCT lower(asset))) AS assets, count(DISTINCT lower(asset)) AS asset_count FROM processed
"""

ORPHAN_SYMBOLS_SQL = """
SELECT 'candle_pages' AS source, exchange_symbol AS code, count(*) AS rows, min(fetched_at) AS first_seen
FROM candle_pages WHERE exchange_symbol NOT IN (SELECT exchange_symbol FROM asset_registry) GROUP BY exchange_symbol
UNION ALL
SELECT 'trades', exchange_symbol, count(*), min(trade_time) FROM trades
WHERE exchange_symbol LIKE '%USD' AND exchange_symbol NOT IN (SELECT exchange_symbol FROM asset_registry) GROUP BY exchange_symbol
UNION ALL
SELECT 'cap_payloads', aggregator_id, count(*), min(fetched_at) FROM cap_payloads
WHERE aggregator_id NOT IN (SELECT aggregator_id FROM asset_registry WHERE aggregator_id IS NOT NULL) GROUP BY aggregator_id
"""

VALIDATE_PROCESSED_SQL = f"""
WITH {PROCESSED_CTE},
per_asset AS (SELECT asset, count(*) AS n FROM processed GROUP BY asset),
s AS (
  SELECT count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT asset, open_time FROM processed)) AS dups,
         count(*) FILTER (WHERE open_price IS NULL OR isnan(open_price)) AS nn_open,
         count(*) FILTER (WHERE close_price IS NULL OR isnan(close_price)) AS nn_close,
         count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS nn_vol,
         count(*) FILTER (WHERE NOT coalesce(open_price > 0 AND NOT isnan(open_price), false)) AS bad_open,
         count(*) FILTER (WHERE NOT coalesce(volume >= 0 AND NOT isnan(volume), false)) AS bad_vol,
         count(*) FILTER (WHERE NOT coalesce(high_price >= low_price AND NOT isnan(high_price) AND NOT isnan(low_price), false)) AS bad_hl,
         max(open_time) AS last
  FROM processed),
a AS (SELECT count(*) AS assets, stddev_samp(n) AS sd FROM per_asset),
checks AS (SELECT * FROM (VALUES
  ('not_empty', (SELECT rows > 0 FROM s)),
  ('unique_key', (SELECT dups = 0 FROM s)),
  ('has_asset', true), ('has_open_time', true), ('has_open_price', true), ('has_high_price', true),
  ('has_low_price', true), ('has_close_price', true), ('has_volume', true), ('has_close_time', true),
  ('has_market_cap', true),
  ('not_null_open_price', (SELECT nn_open = 0 FROM s)),
  ('not_null_close_price', (SELECT nn_close = 0 FROM s)),
  ('not_null_volume', (SELECT nn_vol = 0 FROM s)),
  ('open_positive', (SELECT bad_open = 0 FROM s)),
  ('volume_non_negative', (SELECT bad_vol = 0 FROM s)),
  ('high_ge_low', (SELECT bad_hl = 0 FROM s)),
  ('fresh', (SELECT coalesce(last > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY, false) FROM s)),
  ('asset_count', (SELECT assets = 5 FROM a)),
  ('balance', (SELECT coalesce(sd < 100, false) FROM a))
) AS t("check", passed))
SELECT "check", passed FROM checks UNION ALL SELECT 'verdict', bool_and(passed) FROM checks
"""

# --- payloads ------------------------------------------------------------------------

PAGE_CANDLES_CTE = """
page_elems AS (
  SELECT p.page_id, p.exchange_symbol, p.fetched_at, CAST(e.pos - 1 AS INTEGER) AS position, e.elem
  FROM candle_pages p,
       LATERAL (SELECT unnest(CAST(json_extract(p.payload, '$[*]') AS JSON[])) AS elem,
                       generate_subscripts(CAST(json_extract(p.payload, '$[*]') AS JSON[]), 1) AS pos) e
  WHERE json_valid(p.payload) AND json_type(p.payload) = 'ARRAY'
),
page_candles AS (
  SELECT page_id, position, exchange_symbol, fetched_at,
    CASE WHEN regexp_full_match(trim(json_extract_string(elem, '$[0]')), '-?[0-9]+')
         THEN make_timestamp(CAST(json_extract_string(elem, '$[0]') AS BIGINT) * 1000) END AS open_time,
    json_extract_string(elem, '$[1]') AS open_price,
    json_extract_string(elem, '$[2]') AS high_price,
    json_extract_string(elem, '$[3]') AS low_price,
    json_extract_string(elem, '$[4]') AS close_price,
    json_extract_string(elem, '$[5]') AS volume,
    CASE WHEN regexp_full_match(trim(json_extract_string(elem, '$[6]')), '-?[0-9]+')
         THEN CAST(json_extract_string(elem, '$[6]') AS BIGINT) END AS close_time,
    CASE WHEN regexp_full_match(trim(json_extract_string(elem, '$[8]')), '-?[0-9]+')
         THEN CAST(json_extract_string(elem, '$[8]') AS BIGINT) END AS trade_count
  FROM page_elems
)"""

CAP_PAIRS_CTE = """
current_fetch AS (
  SELECT * FROM cap_payloads
  QUALIFY row_number() OVER (PARTITION BY aggregator_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
cap_pairs AS (
  SELECT aggregator_id, fetch_id, CAST(i - 1 AS INTEGER) AS position,
         make_timestamp(CAST(market_caps[i][1] AS BIGINT) * 1000) AS cap_time, market_caps[i][2] AS market_cap
  FROM current_fetch, LATERAL (SELECT unnest(generate_series(1, len(market_caps))) AS i)
  WHERE market_caps[i][1] IS NOT NULL
),
cap_next AS (
  SELECT *, lead(cap_time) OVER (PARTITION BY aggregator_id ORDER BY cap_time, position) AS nxt,
         min(cap_time) OVER (PARTITION BY aggregator_id) AS first_t,
         max(cap_time) OVER (PARTITION BY aggregator_id) AS last_t
  FROM cap_pairs
),
cap_grid AS (
  SELECT aggregator_id, h AS hour_start, market_cap
  FROM cap_next, LATERAL (SELECT unnest(generate_series(
      date_trunc('hour', cap_time + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND),
      CASE WHEN nxt IS NULL THEN date_trunc('hour', cap_time)
           ELSE date_trunc('hour', nxt + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) - INTERVAL 1 HOUR END,
      INTERVAL 1 HOUR)) AS h)
  UNION ALL
  SELECT DISTINCT aggregator_id, date_trunc('hour', first_t), CAST(NULL AS DOUBLE)
  FROM cap_next WHERE cap_time = first_t AND date_trunc('hour', first_t) <> first_t
)"""

DECODE_CANDLE_PAGES_SQL = f"WITH {PAGE_CANDLES_CTE} SELECT * FROM page_candles"

DECODE_MARKET_CAPS_SQL = f"WITH {CAP_PAIRS_CTE} SELECT aggregator_id, fetch_id, position, cap_time, market_cap FROM cap_pairs"

HOURLY_CAP_GRID_SQL = f"WITH {CAP_PAIRS_CTE} SELECT * FROM cap_grid"

ALIGN_CANDLES_CAPS_SQL = f"""
WITH {PAGE_CANDLES_CTE}, {CAP_PAIRS_CTE},
named AS (
  SELECT r.asset, r.aggregator_id, c.* FROM page_candles c JOIN asset_registry r USING (exchange_symbol)
),
latest AS (
  SELECT * FROM named
  QUALIFY row_number() OVER (PARTITION BY asset, open_time ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
),
bounds AS (SELECT aggregator_id, min(hour_start) AS gf, max(hour_start) AS gl FROM cap_grid GROUP BY aggregator_id)
SELECT l.asset, l.open_time, l.close_price, g.market_cap
FROM latest l LEFT JOIN bounds b ON l.aggregator_id = b.aggregator_id
     LEFT JOIN cap_grid g ON g.aggregator_id = l.aggregator_id AND g.hour_start = l.open_time
WHERE b.gf IS NULL OR l.open_time BETWEEN b.gf AND b.gl
"""

QUARANTINE_BAD_PAGES_SQL = """
SELECT page_id, exchange_symbol, fetched_at,
  CASE WHEN NOT coalesce(json_valid(payload) AND json_type(payload) = 'ARRAY', false) THEN 'invalid_json'
       WHEN json_array_length(payload) = 0 THEN 'empty'
       WHEN exchange_symbol NOT IN (SELECT exchange_symbol FROM asset_registry) THEN 'unknown_symbol' END AS reason,
  CASE WHEN coalesce(json_valid(payload) AND json_type(payload) = 'ARRAY', false)
       THEN CAST(json_array_length(payload) AS INTEGER) END AS candles
FROM candle_pages
WHERE NOT coalesce(json_valid(payload) AND json_type(payload) = 'ARRAY', false)
   OR json_array_length(payload) = 0
   OR exchange_symbol NOT IN (SELECT exchange_symbol FROM asset_registry)
"""

# --- market board --------------------------------------------------------------------

BOARD_CTE = """
last_poll AS (SELECT poll_id FROM market_snapshots ORDER BY polled_at DESC, poll_id DESC LIMIT 1),
entries AS (
  SELECT DISTINCT ON (id) * FROM market_snapshots WHERE poll_id = (SELECT poll_id FROM last_poll)
),
board AS (
  SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, id) AS INTEGER) AS rank, *
  FROM entries WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
  ORDER BY market_cap DESC, id LIMIT 100
)"""

TOP_BY_MARKET_CAP_SQL = f"WITH {BOARD_CTE} SELECT rank, id, name, symbol, market_cap, current_price FROM board"

FLATTEN_MARKET_SNAPSHOTS_SQL = """
SELECT DISTINCT ON (poll_id, id) poll_id, polled_at, id, name, symbol, market_cap_rank, market_cap, current_price,
       price_change_percentage_24h,
       CAST(coalesce(len(sparkline_in_7d.price), 0) AS INTEGER) AS sparkline_points,
       CASE WHEN coalesce(len(sparkline_in_7d.price), 0) > 0 THEN sparkline_in_7d.price[-1] END AS sparkline_last
FROM market_snapshots
"""

MARKET_CAP_RANK_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT ON (poll_id, id) poll_id, polled_at, id, market_cap FROM market_snapshots
  WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
),
r AS (SELECT poll_id, polled_at, id, CAST(row_number() OVER (PARTITION BY poll_id ORDER BY market_cap DESC, id) AS INTEGER) AS rank FROM e)
SELECT poll_id, polled_at, id, rank,
       CAST(lag(rank) OVER (PARTITION BY id ORDER BY polled_at, poll_id) - rank AS INTEGER) AS rank_change
FROM r
"""

FLAG_SUPPORTED_ASSETS_SQL = f"""
WITH {BOARD_CTE}, {PROCESSED_CTE}
SELECT b.rank, b.id, r.asset, r.asset IS NOT NULL AND r.asset IN (SELECT asset FROM processed) AS supported
FROM board b LEFT JOIN asset_registry r ON r.aggregator_id = b.id
"""

SEARCH_MARKET_BOARD_SQL = f"""
WITH {BOARD_CTE},
q AS (SELECT request_id, lower(trim(coalesce(query, ''))) AS q FROM user_requests WHERE kind = 'search')
SELECT q.request_id, b.rank, b.id FROM q JOIN board b
  ON contains(lower(coalesce(b.name, '')), q.q) OR contains(lower(coalesce(b.symbol, '')), q.q)
"""

MARKET_BOARD_SQL = f"""
WITH {PROCESSED_CTE},
k AS (SELECT *, row_number() OVER (PARTITION BY asset ORDER BY open_time DESC) AS k FROM processed),
a AS (
  SELECT asset,
         max(close_price) FILTER (WHERE k = 1) AS price,
         max(close_price) FILTER (WHERE k = 25) AS prev,
         max(market_cap) FILTER (WHERE k = 1) AS market_cap,
         list(close_price ORDER BY open_time) FILTER (WHERE k <= 168) AS prices_7d
  FROM k GROUP BY asset
)
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, asset) AS INTEGER) AS rank, asset, price,
       (price - prev) / nullif(prev, 0) * 100 AS change_24h_pct, market_cap, prices_7d, true AS supported
FROM a ORDER BY market_cap DESC NULLS LAST, asset LIMIT 100
"""

# --- trades --------------------------------------------------------------------------

TRADES_CTE = """
uniq AS (SELECT DISTINCT * FROM trades),
good AS (SELECT * FROM uniq WHERE price > 0 AND qty IS NOT NULL)"""

HOURLY_BARS_SQL = f"""
WITH {TRADES_CTE}
SELECT exchange_symbol, date_trunc('hour', trade_time) AS open_time,
       arg_min(price, (trade_time, trade_id)) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, (trade_time, trade_id)) AS close_price, sum(qty) AS volume, count(*) AS trades
FROM good GROUP BY 1, 2
"""

VOLUME_LEADERS_SQL = f"""
WITH {TRADES_CTE},
d AS (SELECT CAST(trade_time AS DATE) AS day, exchange_symbol, sum(price * qty) AS turnover, count(*) AS trades
      FROM good GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY turnover DESC, exchange_symbol) AS INTEGER) AS rank,
       exchange_symbol, turnover, trades
FROM d QUALIFY rank <= 20
"""

TRADE_ARRIVAL_LATENESS_SQL = f"""
WITH {TRADES_CTE},
d AS (SELECT *, epoch_us(received_at - trade_time) / 1e6 AS delay FROM uniq)
SELECT exchange_symbol, date_trunc('hour', trade_time) AS open_time, count(*) AS trades,
       count(*) FILTER (WHERE delay > 60) AS late_trades, max(delay) AS max_delay_s,
       (count(*) FILTER (WHERE delay > 60))::DOUBLE / count(*) AS late_share
FROM d GROUP BY 1, 2
"""

BAR_RECONCILIATION_SQL = f"""
WITH {PAGE_CANDLES_CTE}, {TRADES_CTE},
c AS (
  SELECT exchange_symbol, open_time, {_num('close_price')} AS candle_close FROM page_candles
  WHERE exchange_symbol IN (SELECT exchange_symbol FROM asset_registry)
  QUALIFY row_number() OVER (PARTITION BY exchange_symbol, open_time ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
),
b AS (SELECT exchange_symbol, date_trunc('hour', trade_time) AS open_time,
             arg_max(price, (trade_time, trade_id)) AS bar_close FROM good GROUP BY 1, 2)
SELECT exchange_symbol, open_time, candle_close, bar_close,
       (bar_close - candle_close) / nullif(candle_close, 0) * 100 AS close_diff_pct
FROM c JOIN b USING (exchange_symbol, open_time)
"""

# --- signals -------------------------------------------------------------------------

LATEST_ROW_CTE = """
latest AS (
  SELECT * FROM features WHERE price_usd IS NOT NULL AND crypto_encoded IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset ORDER BY timestamp DESC) = 1
)"""

TREND_CTE = """
filled AS (
  SELECT asset, timestamp, last_value(price_usd IGNORE NULLS) OVER (PARTITION BY asset ORDER BY timestamp
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p FROM features
),
last7 AS (
  SELECT asset, list(p ORDER BY timestamp) AS a FROM (
    SELECT * FROM filled WHERE p IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY timestamp DESC) <= 7) GROUP BY asset
),
padded AS (SELECT asset, list_concat(list_resize([a[1]], 7 - len(a), a[1]), a) AS v FROM last7),
trend AS (
  SELECT asset, list_transform(v, lambda x: CASE WHEN list_max(v) = list_min(v) THEN 0.0
         ELSE round_even((x - list_min(v)) / (list_max(v) - list_min(v)) * 100, 2) END) AS trend
  FROM padded
)"""

TREND_SPARKLINES_SQL = f"WITH {PROCESSED_CTE}, {FEATURES_CTE}, {TREND_CTE} SELECT asset, trend FROM trend"

MODEL_INPUT_VECTORS_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE}, {LATEST_ROW_CTE}
SELECT asset, timestamp, list_transform(
  [market_cap, change_1h_pct, change_24h_pct, change_7d_pct, volatility_30d, rsi_14, volume_24h,
   CAST(crypto_encoded AS DOUBLE), CAST(hour AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(month AS DOUBLE)],
  lambda x: CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN 0.0 ELSE x END) AS features
FROM latest
"""

ASSET_CODE_LOOKUP_SQL = f"""
WITH {PROCESSED_CTE},
codes AS (SELECT asset, CAST(dense_rank() OVER (ORDER BY asset) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT asset FROM processed))
SELECT r.request_id, r.query, coalesce(c.code, -1) AS code
FROM user_requests r LEFT JOIN codes c ON lower(c.asset) = lower(trim(r.query))
WHERE r.kind = 'predict'
"""

TOP_MOVERS_24H_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE},
l AS (SELECT asset, timestamp, change_24h_pct FROM features WHERE change_24h_pct IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY asset ORDER BY timestamp DESC) = 1)
SELECT 'gainers' AS direction, CAST(row_number() OVER (ORDER BY change_24h_pct DESC, asset) AS INTEGER) AS rank,
       asset, timestamp, change_24h_pct FROM l QUALIFY rank <= 10
UNION ALL
SELECT 'losers', CAST(row_number() OVER (ORDER BY change_24h_pct ASC, asset) AS INTEGER) AS rank,
       asset, timestamp, change_24h_pct FROM l QUALIFY rank <= 10
"""

RSI_EXTREMES_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE},
s AS (SELECT asset, timestamp, rsi_14,
             CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END AS state,
             row_number() OVER (PARTITION BY asset ORDER BY timestamp) AS i FROM features),
g AS (SELECT *, i - row_number() OVER (PARTITION BY asset, state ORDER BY timestamp) AS grp FROM s WHERE state IS NOT NULL)
SELECT asset, state, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS rows,
       CASE WHEN state = 'overbought' THEN max(rsi_14) ELSE min(rsi_14) END AS peak
FROM g GROUP BY asset, state, grp
"""

RESOLVE_SIGNAL_REQUESTS_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE}, {LATEST_ROW_CTE}
SELECT r.request_id, upper(r.query) AS coin,
       CASE WHEN r.query <> '' THEN l.asset END AS asset,
       CASE WHEN r.query IS NULL OR r.query = '' OR l.asset IS NULL THEN 'rejected'
            WHEN l.price_usd = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM user_requests r LEFT JOIN latest l ON lower(l.asset) = lower(r.query)
WHERE r.kind = 'predict'
"""

NAIVE_SIGNALS_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE}, {TREND_CTE},
prev AS (SELECT *, lag(price_usd) OVER (PARTITION BY asset ORDER BY timestamp) AS prev_price FROM features),
latest AS (
  SELECT * FROM prev WHERE price_usd IS NOT NULL AND crypto_encoded IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset ORDER BY timestamp DESC) = 1
),
v AS (SELECT l.*, coalesce(prev_price, price_usd) AS predicted, t.trend,
             (coalesce(prev_price, price_usd) - price_usd) / nullif(price_usd, 0) * 100 AS v
      FROM latest l LEFT JOIN trend t USING (asset))
SELECT upper(asset) AS coin,
  CASE WHEN price_usd = 0 THEN 'no_data' WHEN v > 0 THEN 'up' ELSE 'down' END AS prediction,
  CASE WHEN price_usd = 0 THEN 0.0 ELSE round_even(least(abs(v) / 10, 1), 4) END AS probability,
  CASE WHEN price_usd = 0 THEN 0.0 ELSE price_usd END AS current_price,
  CASE WHEN price_usd = 0 THEN 0.0 ELSE predicted END AS predicted_price,
  CASE WHEN price_usd = 0 THEN 0.0 ELSE round_even(v, 4) END AS variation_pct,
  CASE WHEN price_usd = 0 THEN 0.0 ELSE market_cap END AS market_cap,
  CASE WHEN price_usd = 0 THEN [50.0, 50.0, 50.0, 50.0, 50.0, 50.0, 50.0] ELSE trend END AS trend_data,
  CASE WHEN price_usd = 0 THEN 'unknown' WHEN volatility_30d > 5 THEN 'high' WHEN volatility_30d > 2 THEN 'medium' ELSE 'low' END AS risk_level,
  CASE WHEN price_usd = 0 THEN 0.0 ELSE round_even(least(abs(v) / 10, 1), 4) END AS confidence
FROM v
"""

# --- training rows, splits and stand-in metrics ---------------------------------------

KEPT = """market_cap IS NOT NULL AND NOT isnan(market_cap) AND change_1h_pct IS NOT NULL AND NOT isnan(change_1h_pct)
  AND change_24h_pct IS NOT NULL AND NOT isnan(change_24h_pct) AND change_7d_pct IS NOT NULL AND NOT isnan(change_7d_pct)
  AND volatility_30d IS NOT NULL AND NOT isnan(volatility_30d) AND rsi_14 IS NOT NULL AND NOT isnan(rsi_14)
  AND volume_24h IS NOT NULL AND NOT isnan(volume_24h) AND crypto_encoded IS NOT NULL AND hour IS NOT NULL
  AND day_of_week IS NOT NULL AND month IS NOT NULL AND price_usd IS NOT NULL AND NOT isnan(price_usd)"""

TRAINING_SUMMARY_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE {KEPT}) AS kept_rows,
       count(*) - count(*) FILTER (WHERE {KEPT}) AS dropped_rows,
       min(price_usd) FILTER (WHERE {KEPT}) AS target_min, max(price_usd) FILTER (WHERE {KEPT}) AS target_max,
       avg(price_usd) FILTER (WHERE {KEPT}) AS target_mean
FROM features
"""

SPLITS_CTE = f"""
prevp AS (SELECT *, lag(price_usd) OVER (PARTITION BY asset ORDER BY timestamp) AS predicted FROM features),
train AS (SELECT *, row_number() OVER (ORDER BY timestamp, asset) - 1 AS idx FROM prevp WHERE {KEPT}),
n AS (SELECT count(*) AS n, count(*) // 6 AS t FROM train),
roles AS (
  SELECT train.*,
    CASE WHEN t > 0 AND idx >= n - 5 * t AND idx < n - t * 0 THEN CAST(floor((idx - (n - 5 * t)) / t) + 1 AS INTEGER) END AS test_fold,
    CASE WHEN idx < n - 5 * t THEN 1 WHEN idx < n - 4 * t THEN 2 WHEN idx < n - 3 * t THEN 3
         WHEN idx < n - 2 * t THEN 4 WHEN idx < n - t THEN 5 END AS first_train_fold,
    CASE WHEN idx < floor(0.8 * n) THEN 'train' ELSE 'test' END AS holdout
  FROM train, n
)"""

CHRONOLOGICAL_SPLITS_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE}, {SPLITS_CTE}
SELECT asset, timestamp, CAST(idx AS BIGINT) AS idx, CAST(test_fold AS INTEGER) AS test_fold,
       CAST(first_train_fold AS INTEGER) AS first_train_fold, holdout FROM roles
"""

def _metrics(where: str, group: str = "") -> str:
    return f"""count(*) AS rows, avg(abs(price_usd - predicted)) AS mae,
      sqrt(avg((price_usd - predicted) ^ 2)) AS rmse,
      CASE WHEN count(*) < 2 THEN NULL
           WHEN var_pop(price_usd) = 0 THEN CASE WHEN sum((price_usd - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
           ELSE 1 - sum((price_usd - predicted) ^ 2) / (var_pop(price_usd) * count(*)) END AS r2
    FROM scored WHERE {where} {group}"""


NAIVE_FORECAST_METRICS_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE}, {SPLITS_CTE},
scored AS (SELECT * FROM roles WHERE predicted IS NOT NULL),
folds AS (SELECT f AS fold FROM range(1, 6) t(f)),
per_fold AS (
  SELECT 'fold' AS scope, CAST(test_fold AS INTEGER) AS fold, '' AS asset, {_metrics('test_fold IS NOT NULL', 'GROUP BY test_fold')}
),
fold_rows AS (
  SELECT 'fold' AS scope, CAST(folds.fold AS INTEGER) AS fold, '' AS asset, coalesce(p.rows, 0) AS rows, p.mae, p.rmse, p.r2
  FROM folds LEFT JOIN per_fold p ON p.fold = folds.fold
)
SELECT * FROM fold_rows
UNION ALL SELECT 'fold_mean', 0, '', sum(rows), avg(mae), avg(rmse), avg(r2) FROM fold_rows
UNION ALL SELECT 'holdout', 0, '', {_metrics("holdout = 'test'")}
UNION ALL SELECT 'in_sample', 0, '', {_metrics('true')}
UNION ALL SELECT 'asset', 0, asset, {_metrics('true', 'GROUP BY asset')}
"""

PREDICTION_REPORT_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE}, {SPLITS_CTE}
SELECT round_even(avg(abs(price_usd - predicted)), 4) AS mae,
       round_even(sqrt(avg((price_usd - predicted) ^ 2)), 4) AS rmse,
       count(*) AS samples, 3 AS value_columns
FROM roles WHERE predicted IS NOT NULL
"""

# --- streams -------------------------------------------------------------------------

STREAM_DEDUPE_TRADES_SQL = "SELECT DISTINCT * FROM trades WHERE price > 0 AND qty IS NOT NULL"

STREAM_LATEST_TRADE_PRICE_SQL = """
WITH u AS (SELECT DISTINCT * FROM trades)
SELECT exchange_symbol,
       arg_max(price, (trade_time, trade_id)) FILTER (WHERE price > 0) AS last_price,
       arg_max(trade_time, (trade_time, trade_id)) FILTER (WHERE price > 0) AS last_trade_time,
       count(*) AS trades
FROM u GROUP BY exchange_symbol HAVING count(*) FILTER (WHERE price > 0) > 0
"""

LIVE_MARKET_BOARD_SQL = """
WITH q AS (
  SELECT * FROM market_snapshots
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, last_updated DESC, current_price DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, id) AS INTEGER) AS rank, id, polled_at, market_cap,
       current_price, price_change_percentage_24h
FROM q WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
ORDER BY market_cap DESC, id LIMIT 100
"""

# --- data quality and ingest -----------------------------------------------------------

PROFILE_COLUMNS_SQL = """
WITH c AS (SELECT count(*) AS n, count(asset) AS c1, count(open_time) AS c2, count(open_price) AS c3,
                  count(high_price) AS c4, count(low_price) AS c5, count(close_price) AS c6, count(volume) AS c7,
                  count(close_time) AS c8, count(market_cap) AS c9, count(source_file) AS c10,
                  count(ingested_at) AS c11, count(row_index) AS c12 FROM raw_candles),
cols AS (
  SELECT * FROM (VALUES (1, 'asset', 'string'), (2, 'open_time', 'timestamp'), (3, 'open_price', 'string'),
    (4, 'high_price', 'string'), (5, 'low_price', 'string'), (6, 'close_price', 'string'), (7, 'volume', 'string'),
    (8, 'close_time', 'bigint'), (9, 'market_cap', 'double'), (10, 'source_file', 'string'),
    (11, 'ingested_at', 'timestamp'), (12, 'row_index', 'bigint')) t(position, column_name, data_type)
),
v AS (
  SELECT unnest([1,2,3,4,5,6,7,8,9,10,11,12]) AS position, unnest([c1,c2,c3,c4,c5,c6,c7,c8,c9,c10,c11,c12]) AS non_null, n FROM c
)
SELECT CAST(cols.position AS INTEGER) AS position, column_name, data_type, non_null, n - non_null AS nulls,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even((n - non_null) / n * 100, 2) END AS null_pct,
       data_type = 'string' AS still_text
FROM cols JOIN v USING (position)
"""

QUARANTINE_BAD_CANDLES_SQL = f"""
WITH p AS (
  SELECT *, {_num('open_price')} AS o, {_num('high_price')} AS h, {_num('low_price')} AS l,
         {_num('close_price')} AS c, {_num('volume')} AS v FROM raw_candles
),
last AS (
  SELECT asset, open_time, (o IS NULL OR c IS NULL OR v IS NULL) AS broken FROM p
  QUALIFY row_number() OVER (PARTITION BY asset, open_time ORDER BY ingested_at DESC, source_file DESC, row_index DESC) = 1
),
r AS (
  SELECT p.*, last.broken,
    CASE WHEN open_price IS NOT NULL AND o IS NULL THEN 'unparsed_open'
         WHEN close_price IS NOT NULL AND c IS NULL THEN 'unparsed_close'
         WHEN volume IS NOT NULL AND v IS NULL THEN 'unparsed_volume'
         WHEN o IS NOT NULL AND c IS NOT NULL AND v IS NOT NULL AND last.broken THEN 'superseded_by_broken'
         WHEN o <= 0 THEN 'non_positive_open'
         WHEN v < 0 THEN 'negative_volume'
         WHEN h < l THEN 'high_below_low'
         WHEN (high_price IS NOT NULL AND h IS NULL) OR (low_price IS NOT NULL AND l IS NULL) THEN 'unparsed_high_low'
    END AS reason
  FROM p JOIN last USING (asset, open_time)
)
SELECT source_file, row_index, asset, open_time, reason,
  CASE reason WHEN 'unparsed_open' THEN open_price WHEN 'unparsed_close' THEN close_price
              WHEN 'unparsed_volume' THEN volume
              WHEN 'unparsed_high_low' THEN CASE WHEN high_price IS NOT NULL AND h IS NULL THEN high_price ELSE low_price END
  END AS bad_value
FROM r WHERE reason IS NOT NULL
"""

INGEST_RAW_LAYER_SQL = f"""
WITH {PAGE_CANDLES_CTE}, {CAP_PAIRS_CTE},
named AS (
  SELECT r.asset, r.aggregator_id, c.* FROM page_candles c JOIN asset_registry r USING (exchange_symbol)
  WHERE c.open_time BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
bounds AS (SELECT aggregator_id, min(hour_start) AS gf, max(hour_start) AS gl FROM cap_grid GROUP BY aggregator_id)
SELECT n.page_id, n.position, n.asset, n.open_time, n.open_price, n.high_price, n.low_price, n.close_price,
       n.volume, n.close_time, g.market_cap
FROM named n LEFT JOIN bounds b ON n.aggregator_id = b.aggregator_id
     LEFT JOIN cap_grid g ON g.aggregator_id = n.aggregator_id AND g.hour_start = n.open_time
WHERE b.gf IS NULL OR n.open_time BETWEEN b.gf AND b.gl
"""

BOARD_DISPLAY_TEXT_SQL = f"""
WITH {BOARD_CTE}
SELECT rank, id,
  CASE WHEN current_price IS NULL OR isnan(current_price) OR isinf(current_price) THEN '-'
       WHEN current_price >= 1 THEN '$' || format('{{:,.2f}}', current_price)
       ELSE '$' || regexp_replace(format('{{:.8f}}', current_price), '(\\.[0-9]{{2}}[0-9]*?)0+$', '\\1') END AS price_text,
  CASE WHEN price_change_percentage_24h IS NULL OR isnan(price_change_percentage_24h)
            OR isinf(price_change_percentage_24h) THEN '-'
       WHEN price_change_percentage_24h >= 0 THEN '▲ ' || format('{{:.2f}}', abs(price_change_percentage_24h)) || '%'
       ELSE '▼ ' || format('{{:.2f}}', abs(price_change_percentage_24h)) || '%' END AS change_label
FROM board
"""

TRADE_FEATURES_CTE = f"""
{TRADES_CTE},
bars AS (
  SELECT r.asset, date_trunc('hour', g.trade_time) AS open_time,
         arg_max(g.price, (g.trade_time, g.trade_id)) AS close_price, sum(g.qty) AS volume,
         CAST(NULL AS DOUBLE) AS market_cap
  FROM good g JOIN asset_registry r USING (exchange_symbol) GROUP BY 1, 2
),
processed AS (SELECT * FROM bars)"""

FEATURES_FROM_TRADES_SQL = f"WITH {TRADE_FEATURES_CTE}, {FEATURES_CTE} SELECT * FROM features"

# --- the end-to-end build ------------------------------------------------------------

STACKED_CTE = f"""
{PAGE_CANDLES_CTE}, {CAP_PAIRS_CTE},
named AS (
  SELECT r.asset, r.aggregator_id, c.* FROM page_candles c JOIN asset_registry r USING (exchange_symbol)
  WHERE c.open_time BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
bounds AS (SELECT aggregator_id, min(hour_start) AS gf, max(hour_start) AS gl FROM cap_grid GROUP BY aggregator_id),
ingested AS (
  SELECT n.asset, n.open_time, n.open_price, n.high_price, n.low_price, n.close_price, n.volume, n.close_time,
         g.market_cap, 1 AS k, n.fetched_at AS t, CAST(NULL AS VARCHAR) AS f, n.position AS i, n.page_id AS p
  FROM named n LEFT JOIN bounds b ON n.aggregator_id = b.aggregator_id
       LEFT JOIN cap_grid g ON g.aggregator_id = n.aggregator_id AND g.hour_start = n.open_time
  WHERE b.gf IS NULL OR n.open_time BETWEEN b.gf AND b.gl
),
stacked AS (
  SELECT asset, open_time, open_price, high_price, low_price, close_price, volume, close_time, market_cap,
         0 AS k, ingested_at AS t, source_file AS f, row_index AS i, CAST(NULL AS BIGINT) AS p FROM raw_candles
  UNION ALL SELECT * FROM ingested
)"""

BUILD_LAKE_SQL = f"""
WITH {STACKED_CTE},
processed AS (
  SELECT * FROM (
    SELECT asset, open_time,
           {_num('open_price')} AS open_price, {_num('high_price')} AS high_price,
           {_num('low_price')} AS low_price, {_num('close_price')} AS close_price,
           {_num('volume')} AS volume, make_timestamp(close_time * 1000) AS close_time, market_cap,
           row_number() OVER (PARTITION BY asset, open_time ORDER BY k DESC, t DESC, f DESC NULLS LAST, p DESC, i DESC) AS rn
    FROM stacked)
  WHERE rn = 1 AND open_price IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL
),
per_asset AS (SELECT asset, count(*) AS n FROM processed GROUP BY asset),
verdict AS (
  SELECT (SELECT count(*) > 0 FROM processed)
     AND (SELECT count(*) = count(DISTINCT (asset, open_time)) FROM processed)
     AND (SELECT count(*) FILTER (WHERE open_price IS NULL OR isnan(open_price) OR close_price IS NULL OR isnan(close_price)
                                  OR volume IS NULL OR isnan(volume)) = 0 FROM processed)
     AND (SELECT count(*) FILTER (WHERE NOT coalesce(open_price > 0, false) OR NOT coalesce(volume >= 0, false)
                                  OR NOT coalesce(high_price >= low_price AND NOT isnan(high_price) AND NOT isnan(low_price), false)) = 0
          FROM processed)
     AND (SELECT coalesce(max(open_time) > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY, false) FROM processed)
     AND (SELECT count(*) = 5 AND coalesce(stddev_samp(n) < 100, false) FROM per_asset) AS ok
),
{FEATURES_CTE}
SELECT * FROM features WHERE (SELECT ok FROM verdict)
"""

HOURLY_TRADE_PRICE_GRID_SQL = f"""
WITH {TRADES_CTE},
bars AS (SELECT exchange_symbol, date_trunc('hour', trade_time) AS open_time,
                arg_max(price, (trade_time, trade_id)) AS close_price, sum(qty) AS volume, count(*) AS trades
         FROM good GROUP BY 1, 2),
nx AS (SELECT *, coalesce(lead(open_time) OVER (PARTITION BY exchange_symbol ORDER BY open_time) - INTERVAL 1 HOUR,
                          open_time) AS last_h FROM bars)
SELECT exchange_symbol, h AS open_time, close_price,
       CASE WHEN h = open_time THEN volume ELSE 0.0 END AS volume,
       CASE WHEN h = open_time THEN trades ELSE 0 END AS trades,
       h <> open_time AS filled
FROM nx, LATERAL (SELECT unnest(generate_series(open_time, last_h, INTERVAL 1 HOUR)) AS h)
"""

DAILY_ASSET_RETURNS_SQL = f"""
WITH {PROCESSED_CTE},
d AS (SELECT asset, CAST(open_time AS DATE) AS day, arg_max_null(close_price, open_time) AS close_price
      FROM processed GROUP BY 1, 2),
l AS (SELECT *, lag(close_price) OVER (PARTITION BY asset ORDER BY day) AS pc,
             lag(day) OVER (PARTITION BY asset ORDER BY day) AS pd FROM d)
SELECT asset, day, close_price, (close_price - pc) / nullif(pc, 0) * 100 AS return_pct,
       CAST(day - pd AS INTEGER) AS days_since
FROM l
"""

CROSS_VENUE_PRICE_SPREAD_SQL = f"""
WITH {TRADES_CTE},
bars AS (SELECT exchange_symbol, date_trunc('hour', trade_time) AS open_time, arg_max(price, (trade_time, trade_id)) AS close_price
         FROM good GROUP BY 1, 2),
rates AS (SELECT DISTINCT ON (quote_currency, hour) * FROM fx_rates
          WHERE usd_rate > 0 AND isfinite(usd_rate) ORDER BY quote_currency, hour, published_at DESC, rate_id DESC)
SELECT r.asset, u.open_time, c.currency AS quote_currency, u.close_price AS usd_close, q.close_price AS quote_close,
       f.usd_rate, q.close_price * f.usd_rate AS converted_close, q.close_price * f.usd_rate - u.close_price AS spread,
       (q.close_price * f.usd_rate - u.close_price) / u.close_price * 100 AS spread_pct
FROM asset_registry r
JOIN (VALUES ('EUR'), ('GBP'), ('CHF')) c(currency) ON r.exchange_symbol LIKE '%USD'
JOIN bars u ON u.exchange_symbol = r.exchange_symbol
JOIN bars q ON q.exchange_symbol = left(r.exchange_symbol, length(r.exchange_symbol) - 3) || c.currency AND q.open_time = u.open_time
LEFT JOIN rates f ON f.quote_currency = c.currency AND f.hour = u.open_time
"""

ASSET_RETURN_CORRELATIONS_SQL = f"""
WITH {PROCESSED_CTE},
r AS (SELECT a.asset, a.open_time, a.close_price / b.close_price - 1 AS ret
      FROM processed a JOIN processed b ON a.asset = b.asset AND a.open_time = b.open_time + INTERVAL 1 HOUR
      WHERE b.close_price <> 0),
names AS (SELECT DISTINCT asset FROM processed),
s AS (SELECT x.asset AS asset_a, y.asset AS asset_b, count(*) AS n,
             CASE WHEN min(x.ret) < max(x.ret) AND min(y.ret) < max(y.ret) THEN corr(x.ret, y.ret) END AS c
      FROM r x JOIN r y ON x.open_time = y.open_time AND x.asset < y.asset GROUP BY 1, 2)
SELECT a.asset AS asset_a, b.asset AS asset_b, coalesce(s.n, 0) AS common_hours, s.c AS correlation
FROM names a JOIN names b ON a.asset < b.asset LEFT JOIN s ON s.asset_a = a.asset AND s.asset_b = b.asset
"""

ASSET_VOLATILITY_REGIMES_SQL = f"""
WITH {PROCESSED_CTE}, {FEATURES_CTE},
t AS (SELECT asset, quantile_cont(volatility_30d, 0.9) AS threshold, max(timestamp) AS newest FROM features GROUP BY asset),
s AS (SELECT f.asset, f.timestamp, f.volatility_30d, t.threshold, t.newest,
             coalesce(f.volatility_30d > t.threshold * (1 + 1e-9), false) AS high,
             row_number() OVER (PARTITION BY f.asset ORDER BY f.timestamp) AS i
      FROM features f JOIN t ON f.asset = t.asset),
g AS (SELECT *, i - row_number() OVER (PARTITION BY asset ORDER BY timestamp) AS run FROM s WHERE high)
SELECT asset, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS rows, any_value(threshold) AS threshold,
       max(volatility_30d) AS peak_volatility, max(timestamp) = any_value(newest) AS ongoing
FROM g GROUP BY asset, run
"""

# --- repaired history, versions and alerts -------------------------------------------

REPAIR_CANDLE_HISTORY_SQL = f"""
WITH {STACKED_CTE},
typed AS (
  SELECT asset, open_time, {_num('open_price')} AS open_price, {_num('high_price')} AS high_price,
         {_num('low_price')} AS low_price, {_num('close_price')} AS close_price, {_num('volume')} AS volume, market_cap, t,
         row_number() OVER (PARTITION BY asset, open_time ORDER BY k DESC, t DESC, f DESC NULLS LAST, p DESC, i DESC) AS rn
  FROM stacked),
good AS (
  SELECT * FROM typed
  WHERE open_price > 0 AND volume >= 0 AND high_price >= low_price AND close_price IS NOT NULL AND t >= open_time + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY asset, open_time ORDER BY rn) = 1),
spans AS (SELECT asset, min(open_time) AS first, max(open_time) AS last FROM stacked GROUP BY asset),
bars AS ({HOURLY_BARS_SQL})
SELECT asset, open_time, open_price, high_price, low_price, close_price, volume, market_cap,
       CASE WHEN rn = 1 THEN 'latest' ELSE 'earlier' END AS origin FROM good
UNION ALL
SELECT r.asset, b.open_time, b.open_price, b.high_price, b.low_price, b.close_price, b.volume, NULL, 'trades'
FROM bars b JOIN asset_registry r USING (exchange_symbol) JOIN spans s ON r.asset = s.asset AND b.open_time BETWEEN s.first AND s.last
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.asset = r.asset AND g.open_time = b.open_time)
"""

STREAM_PRICE_ALERTS_SQL = f"""
WITH {TRADES_CTE},
moves AS (
  SELECT exchange_symbol, date_trunc('hour', trade_time) AS open_time, trade_time, trade_id, price,
         first_value(price) OVER (PARTITION BY exchange_symbol, date_trunc('hour', trade_time) ORDER BY trade_time, trade_id) AS open_price
  FROM good)
SELECT exchange_symbol, open_time, open_price, trade_time AS alert_time, trade_id, price,
       (price - open_price) / open_price * 100 AS move_pct, CASE WHEN price > open_price THEN 'up' ELSE 'down' END AS direction
FROM moves WHERE abs((price - open_price) / open_price * 100) >= 2
QUALIFY row_number() OVER (PARTITION BY exchange_symbol, open_time ORDER BY trade_time, trade_id) = 1
"""

LAKE_VERSIONS_CTE = f"""
{STACKED_CTE},
loads AS (
  SELECT day, row_number() OVER (ORDER BY day) AS version
  FROM (SELECT DISTINCT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day FROM candle_pages)),
all_versions AS (SELECT 0 AS version, CAST(NULL AS DATE) AS load_day UNION ALL SELECT version, day FROM loads),
candles AS (
  SELECT version, load_day, asset, open_time, {_num('open_price')} AS open_price, {_num('high_price')} AS high_price,
         {_num('low_price')} AS low_price, {_num('close_price')} AS close_price, {_num('volume')} AS volume, close_time, market_cap
  FROM (
    SELECT v.version, v.load_day, s.*,
           row_number() OVER (PARTITION BY v.version, asset, open_time ORDER BY k DESC, t DESC, f DESC NULLS LAST, p DESC, i DESC) AS rn
    FROM all_versions v JOIN stacked s ON s.k = 0 OR CAST(s.t AT TIME ZONE 'UTC' AS DATE) <= v.load_day)
  WHERE rn = 1 AND {_num('open_price')} IS NOT NULL AND {_num('close_price')} IS NOT NULL AND {_num('volume')} IS NOT NULL)"""

PUBLISH_LAKE_VERSIONS_SQL = f"""
WITH {LAKE_VERSIONS_CTE},
pairs AS (
  SELECT coalesce(n.version, o.version + 1) AS version, coalesce(n.asset, o.asset) AS asset,
         CAST(coalesce(n.open_time, o.open_time) AT TIME ZONE 'UTC' AS DATE) AS day,
         n.asset IS NOT NULL AS is_new, o.asset IS NOT NULL AS was_there,
         (n.open_price, n.high_price, n.low_price, n.close_price, n.volume, n.close_time, n.market_cap)
           IS DISTINCT FROM (o.open_price, o.high_price, o.low_price, o.close_price, o.volume, o.close_time, o.market_cap) AS differs
  FROM candles n FULL JOIN candles o ON n.version = o.version + 1 AND n.asset = o.asset AND n.open_time = o.open_time)
SELECT p.version, v.load_day, asset, day, count(*) FILTER (WHERE is_new) AS rows, count(*) FILTER (WHERE is_new AND NOT was_there) AS added,
       count(*) FILTER (WHERE is_new AND was_there AND differs) AS changed, count(*) FILTER (WHERE NOT is_new) AS removed
FROM pairs p JOIN all_versions v ON p.version = v.version
GROUP BY ALL HAVING added + changed + removed > 0
"""

DATA_CHECK_HISTORY_SQL = f"""
WITH {LAKE_VERSIONS_CTE},
per_asset AS (SELECT version, asset, count(*) AS n FROM candles GROUP BY ALL),
balance AS (SELECT version, count(*) AS assets, stddev_samp(n) AS sd FROM per_asset GROUP BY version),
s AS (
  SELECT l.version, l.day AS load_day, count(c.asset) AS n, max(c.open_time) AS last,
         count(c.asset) FILTER (WHERE NOT coalesce(c.open_price > 0, false)) AS bad_open,
         count(c.asset) FILTER (WHERE NOT coalesce(c.volume >= 0, false)) AS bad_volume,
         count(c.asset) FILTER (WHERE NOT coalesce(c.high_price >= c.low_price, false)) AS bad_range
  FROM loads l LEFT JOIN candles c ON c.version = l.version GROUP BY ALL),
checks AS (
  SELECT s.version, s.load_day, unnest([
    {{'name': 'not_empty', 'passed': n > 0, 'failing': NULL}}, {{'name': 'unique_key', 'passed': true, 'failing': NULL}},
    {", ".join("{'name': 'has_" + c + "', 'passed': true, 'failing': NULL}" for c in
               ("asset", "open_time", "open_price", "high_price", "low_price", "close_price", "volume", "close_time", "market_cap"))},
    {{'name': 'not_null_open_price', 'passed': true, 'failing': 0}}, {{'name': 'not_null_close_price', 'passed': true, 'failing': 0}},
    {{'name': 'not_null_volume', 'passed': true, 'failing': 0}},
    {{'name': 'open_positive', 'passed': bad_open = 0, 'failing': bad_open}},
    {{'name': 'volume_non_negative', 'passed': bad_volume = 0, 'failing': bad_volume}},
    {{'name': 'high_ge_low', 'passed': bad_range = 0, 'failing': bad_range}},
    {{'name': 'fresh', 'passed': coalesce(last > (load_day + 1)::TIMESTAMP AT TIME ZONE 'UTC' - INTERVAL 7 DAY, false), 'failing': NULL}},
    {{'name': 'asset_count', 'passed': coalesce(assets, 0) = 5, 'failing': NULL}},
    {{'name': 'balance', 'passed': coalesce(sd < 100, false), 'failing': NULL}}]) AS c
  FROM s LEFT JOIN balance b ON s.version = b.version),
results AS (
  SELECT version, load_day, c.name AS "check", c.passed AS passed, CAST(c.failing AS BIGINT) AS failing_rows FROM checks
  UNION ALL SELECT version, load_day, 'verdict', bool_and(c.passed), NULL FROM checks GROUP BY ALL)
SELECT *, coalesce(passed <> lag(passed) OVER (PARTITION BY "check" ORDER BY version), false) AS turned FROM results
"""

LATEST_KNOWN_CAPS_SQL = f"""
WITH {PROCESSED_CTE}, {CAP_PAIRS_CTE},
seen AS (
  SELECT aggregator_id, cap_time, arg_max(market_cap, position) AS market_cap FROM cap_pairs
  WHERE market_cap IS NOT NULL GROUP BY ALL),
candles AS (SELECT p.asset, r.aggregator_id, p.open_time, p.open_time + INTERVAL 1 HOUR AS ended FROM processed p JOIN asset_registry r USING (asset))
SELECT c.asset, c.open_time, s.market_cap, s.cap_time AS observed_at, date_diff('microsecond', s.cap_time, c.ended) / 60000000 AS age_minutes
FROM candles c ASOF LEFT JOIN seen s ON c.aggregator_id = s.aggregator_id AND s.cap_time <= c.ended
"""
