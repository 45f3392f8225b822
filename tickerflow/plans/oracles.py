"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant computes one query's result over the tables registered as
views under their own names.  The statements are written from the queries'
definitions, independently of the Spark plans, and the test suite compares
the two.  Queries that decode message payloads, run recursive indicators or
return approximations have no statement here; their tests use brute-force
Python or error bounds instead.
"""

from __future__ import annotations

# Daily bar series: per (symbol, date) the archived copy from the latest run
# date, ties to the greatest file name, then the greatest values.
DAILY_BARS = """
WITH snaps AS (
  SELECT file_name,
         try_cast(split_part(file_name, '/', 3) AS DATE) AS run_date,
         metadata.symbol AS symbol,
         try_cast(substr("timestamp", 1, 10) AS DATE) AS bar_date,
         open, high, low, close, volume
  FROM archive_records WHERE file_name LIKE '%.avro'
),
bars AS (
  SELECT symbol, bar_date, run_date, file_name, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, bar_date
      ORDER BY run_date DESC NULLS LAST, file_name DESC, open DESC, high DESC, low DESC, close DESC,
               volume DESC) AS rn
    FROM snaps WHERE bar_date IS NOT NULL) WHERE rn = 1
),
rets AS (
  SELECT symbol, bar_date, close, volume,
         lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS k
  FROM bars
),
returns AS (
  SELECT symbol, bar_date, close, prev_close,
         CASE WHEN prev_close > 0 AND close > 0 THEN close / prev_close - 1 END AS ret,
         CASE WHEN prev_close > 0 AND close > 0 THEN ln(close / prev_close) END AS log_ret
  FROM rets WHERE k > 1
)
"""

DAILY_RETURNS_SQL = DAILY_BARS + "SELECT symbol, bar_date, close, prev_close, ret, log_ret FROM returns"

MOVING_AVERAGES_SQL = DAILY_BARS + """
SELECT symbol, bar_date, close,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM bars
WINDOW w20 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

BOLLINGER_BANDS_SQL = DAILY_BARS + """
, banded AS (
  SELECT symbol, bar_date, close, count(close) OVER w AS n, avg(close) OVER w AS mid,
         stddev_pop(close) OVER w AS sd
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date, close, mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower,
       CASE WHEN mid + 2 * sd <> mid - 2 * sd THEN (close - (mid - 2 * sd)) / ((mid + 2 * sd) - (mid - 2 * sd)) END
         AS pct_b
FROM banded WHERE n = 20
"""

VOLUME_SPIKES_SQL = DAILY_BARS + """
, stats AS (
  SELECT symbol, bar_date, volume, count(volume) OVER w AS n, avg(volume::DOUBLE) OVER w AS mean_20,
         stddev_samp(volume::DOUBLE) OVER w AS sd_20
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, bar_date, volume, mean_20, sd_20, (volume - mean_20) / sd_20 AS z
FROM stats WHERE n = 20 AND sd_20 > 0 AND (volume - mean_20) / sd_20 >= 3
"""

ROLLING_VOLATILITY_SQL = DAILY_BARS + """
, vol AS (
  SELECT symbol, bar_date, count(ret) OVER w AS n, stddev_samp(ret) OVER w AS vol_20
  FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date, vol_20, vol_20 * sqrt(252) AS vol_annual FROM vol WHERE n = 20
"""

TOP_MOVERS_SQL = DAILY_BARS + """
SELECT bar_date, CAST(rnk AS INTEGER) AS rank, symbol, ret FROM (
  SELECT bar_date, symbol, ret, row_number() OVER (PARTITION BY bar_date ORDER BY ret DESC, symbol) AS rnk
  FROM returns WHERE ret IS NOT NULL) WHERE rnk <= 10
"""

MAX_DRAWDOWN_SQL = DAILY_BARS + """
, running AS (
  SELECT symbol, bar_date, close,
         max(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS UNBOUNDED PRECEDING) AS peak
  FROM bars
),
dd AS (SELECT *, close / peak - 1 AS drawdown FROM running WHERE peak > 0),
trough AS (
  SELECT symbol, drawdown AS max_drawdown, bar_date AS trough_date, peak FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY drawdown, bar_date) AS rn FROM dd) WHERE rn = 1
)
SELECT t.symbol, t.max_drawdown + 0.0 AS max_drawdown,
       (SELECT min(b.bar_date) FROM bars b
         WHERE b.symbol = t.symbol AND b.bar_date <= t.trough_date AND b.close = t.peak) AS peak_date,
       t.trough_date
FROM trough t
"""

BETA_TO_MARKET_SQL = DAILY_BARS + """
, valid AS (SELECT symbol, bar_date, ret FROM returns WHERE ret IS NOT NULL),
market AS (SELECT bar_date, avg(ret) AS mkt FROM valid GROUP BY bar_date),
stats AS (
  SELECT symbol, count(*) AS n_days, covar_pop(ret, mkt) AS cov, var_pop(mkt) AS vm, var_pop(ret) AS vr,
         corr(ret, mkt) AS c
  FROM valid JOIN market USING (bar_date) GROUP BY symbol
)
SELECT symbol, n_days, CASE WHEN vm > 0 THEN cov / vm END AS beta,
       CASE WHEN vm > 0 AND vr > 0 THEN c END AS corr
FROM stats WHERE n_days >= 20
"""

SECTOR_RETURN_CORRELATION_SQL = DAILY_BARS + """
, sector_ret AS (
  SELECT t.sector, r.bar_date, avg(r.ret) AS ret
  FROM returns r JOIN tickers t ON t.symbol = r.symbol
  WHERE r.ret IS NOT NULL AND t.sector IS NOT NULL GROUP BY t.sector, r.bar_date
),
pairs AS (
  SELECT a.sector AS sector_a, b.sector AS sector_b, a.ret AS ra, b.ret AS rb
  FROM sector_ret a JOIN sector_ret b ON a.bar_date = b.bar_date AND a.sector < b.sector
)
SELECT sector_a, sector_b, count(*) AS n_days,
       CASE WHEN var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS corr
FROM pairs GROUP BY sector_a, sector_b HAVING count(*) >= 3
"""

SECTOR_VOLUME_SHARE_SQL = DAILY_BARS + """
, grouped AS (
  SELECT b.bar_date, t.sector, sum(b.volume) AS volume
  FROM bars b LEFT JOIN tickers t ON t.symbol = b.symbol GROUP BY b.bar_date, t.sector
)
SELECT bar_date, sector, CAST(volume AS BIGINT) AS volume,
       CASE WHEN sum(volume) OVER (PARTITION BY bar_date) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY bar_date) END AS share
FROM grouped
"""

SECTOR_PERFORMANCE_SQL = DAILY_BARS + """
, ranked AS (
  SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS rn FROM bars
),
horizons AS (SELECT * FROM (VALUES ('1d', 1, 0), ('5d', 5, 1), ('1m', 21, 2), ('3m', 63, 3)) h(horizon, h, o)),
horizon_returns AS (
  SELECT h.horizon, h.o, l.symbol,
         CASE WHEN b.close <> 0 THEN l.close / b.close - 1 END AS ret
  FROM horizons h JOIN ranked l ON l.rn = 1 JOIN ranked b ON b.symbol = l.symbol AND b.rn = h.h + 1
),
sectored AS (
  SELECT r.horizon, t.sector, r.ret FROM horizon_returns r JOIN tickers t ON t.symbol = r.symbol
  WHERE t.sector IS NOT NULL
)
SELECT h.horizon,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Consumer Discretionary')
    AS consumer_discretionary,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Consumer Staples')
    AS consumer_staples,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Energy') AS energy,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Financials') AS financials,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Health Care') AS health_care,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Industrials') AS industrials,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Information Technology')
    AS information_technology,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Materials') AS materials,
  (SELECT avg(ret) FROM sectored s WHERE s.horizon = h.horizon AND s.sector = 'Real Estate') AS real_estate
FROM horizons h
"""

LATEST_ARCHIVE_SNAPSHOT_SQL = DAILY_BARS + """
, chosen AS (
  SELECT symbol, file_name FROM (
    SELECT symbol, file_name,
           row_number() OVER (PARTITION BY symbol ORDER BY run_date DESC NULLS LAST, file_name DESC) AS rn
    FROM (SELECT DISTINCT symbol, file_name, run_date FROM snaps)) WHERE rn = 1
)
SELECT s.symbol, s.run_date, s.file_name, s.bar_date, s.open, s.high, s.low, s.close, s.volume
FROM snaps s JOIN chosen c ON c.symbol = s.symbol AND c.file_name = s.file_name
"""

ARCHIVE_REVISIONS_SQL = DAILY_BARS + """
, grouped AS (
  SELECT symbol, bar_date, count(DISTINCT (open, high, low, close, volume)) AS n_versions,
         min(run_date) AS first_run_date, max(run_date) AS last_run_date
  FROM snaps WHERE bar_date IS NOT NULL GROUP BY symbol, bar_date
),
firsts AS (
  SELECT symbol, bar_date, close AS first_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                 ORDER BY run_date ASC NULLS LAST, file_name DESC, close DESC) AS rn
    FROM snaps WHERE bar_date IS NOT NULL) WHERE rn = 1
),
lasts AS (
  SELECT symbol, bar_date, close AS last_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                 ORDER BY run_date DESC NULLS LAST, file_name DESC, close DESC) AS rn
    FROM snaps WHERE bar_date IS NOT NULL) WHERE rn = 1
)
SELECT g.symbol, g.bar_date, g.n_versions, g.first_run_date, g.last_run_date, f.first_close, l.last_close
FROM grouped g JOIN firsts f USING (symbol, bar_date) JOIN lasts l USING (symbol, bar_date)
WHERE g.n_versions > 1
"""

BAR_HISTORY_MERGE_SQL = DAILY_BARS + """
SELECT symbol, bar_date, run_date, open, high, low, close, volume FROM bars
"""

BAR_VERSION_HISTORY_SQL = """
WITH states AS (
  SELECT metadata.symbol AS symbol, try_cast(substr("timestamp", 1, 10) AS DATE) AS bar_date,
         try_cast(split_part(file_name, '/', 3) AS DATE) AS run_date, open, high, low, close, volume
  FROM archive_records WHERE file_name LIKE '%.avro' AND bar_date IS NOT NULL AND run_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_date, run_date
    ORDER BY file_name DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) = 1),
changes AS (
  SELECT *, lag((open, high, low, close, volume)) OVER (PARTITION BY symbol, bar_date ORDER BY run_date) AS before
  FROM states QUALIFY before IS NULL OR before IS DISTINCT FROM (open, high, low, close, volume))
SELECT symbol, bar_date, CAST(row_number() OVER w AS INT) AS version, run_date AS valid_from,
       lead(run_date) OVER w AS valid_to, open, high, low, close, volume
FROM changes WINDOW w AS (PARTITION BY symbol, bar_date ORDER BY run_date)
"""

WEEKLY_BARS_SQL = DAILY_BARS + """
, weekly AS (SELECT *, date_trunc('week', bar_date)::DATE AS week_start FROM bars)
SELECT symbol, week_start, arg_min(open, bar_date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_days
FROM weekly GROUP BY symbol, week_start
"""

# Daily currency records: per (pair, date) the copy greatest by
# (lastRefreshed, close), then (open, high, low).
FX_DAILY = """
WITH fx AS (
  SELECT metadata.fromSymbol AS from_code, metadata.toSymbol AS to_code,
         try_cast(substr("timestamp", 1, 10) AS DATE) AS day, metadata.lastRefreshed AS lr,
         open, high, low, close
  FROM fx_quotes
),
rates AS (
  SELECT from_code, to_code, day, open, high, low, close FROM (
    SELECT *, row_number() OVER (PARTITION BY from_code, to_code, day
                                 ORDER BY lr DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC) AS rn
    FROM fx WHERE day IS NOT NULL AND from_code IS NOT NULL AND to_code IS NOT NULL) WHERE rn = 1
),
usd AS (SELECT from_code AS code, day, close AS usd FROM rates WHERE to_code = 'USD' AND from_code <> 'USD')
"""

FX_CROSS_RATES_SQL = FX_DAILY + """
SELECT b.day, b.code AS base, q.code AS quote, b.usd / q.usd AS "cross"
FROM usd b JOIN usd q ON b.day = q.day AND b.code <> q.code WHERE q.usd <> 0
"""

FX_TRIANGULATION_CHECK_SQL = FX_DAILY + """
SELECT r.day, r.from_code, r.to_code, r.close AS quoted,
       CASE WHEN t.usd <> 0 THEN f.usd / t.usd END AS implied,
       CASE WHEN t.usd <> 0 AND f.usd / t.usd <> 0 THEN r.close / (f.usd / t.usd) - 1 END AS rel_diff
FROM rates r JOIN usd f ON f.code = r.from_code AND f.day = r.day
             JOIN usd t ON t.code = r.to_code AND t.day = r.day
WHERE r.from_code <> 'USD' AND r.to_code <> 'USD'
"""

LATEST_FX_RATE_SQL = """
WITH ranked AS (
  SELECT metadata.fromSymbol AS from_code, metadata.toSymbol AS to_code, close, "timestamp",
         row_number() OVER (PARTITION BY metadata.fromSymbol, metadata.toSymbol
                            ORDER BY "timestamp" DESC, metadata.lastRefreshed DESC NULLS LAST, close DESC) AS rn
  FROM fx_quotes
)
SELECT r.from_code, f.name AS from_name, r.to_code, t.name AS to_name, r.close AS rate,
       try_cast(substr(r."timestamp", 1, 10) AS DATE) AS rate_date
FROM ranked r LEFT JOIN currencies f ON f.code = r.from_code LEFT JOIN currencies t ON t.code = r.to_code
WHERE r.rn = 1
"""

CRYPTO_DAILY_SQL = FX_DAILY + """
, joined AS (
  SELECT r.from_code AS code, r.to_code AS market, r.day, r.high, r.close,
         CASE WHEN r.to_code = 'USD' THEN 1.0 ELSE u.usd END AS usd_rate, c.supply
  FROM rates r JOIN currencies c ON c.code = r.from_code AND c.kind = 'digital'
  LEFT JOIN usd u ON u.code = r.to_code AND u.day = r.day
)
SELECT code, market, day, high, close, usd_rate, high * usd_rate AS high_usd, close * usd_rate AS close_usd,
       close * usd_rate * supply AS market_cap_usd
FROM joined
"""

WEEKLY_FX_BARS_SQL = FX_DAILY + """
, weekly AS (SELECT *, date_trunc('week', day)::DATE AS week_start FROM rates)
SELECT from_code, to_code, week_start, arg_min(open, day) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, day) AS close, count(*) AS n_days
FROM weekly GROUP BY from_code, to_code, week_start
"""

PRICES_IN_CURRENCY_SQL = DAILY_BARS + """
, dollar_days AS (
  SELECT metadata.fromSymbol AS code, count(DISTINCT try_cast(substr("timestamp", 1, 10) AS DATE)) AS n
  FROM fx_quotes JOIN currencies c ON c.code = metadata.fromSymbol AND c.kind = 'physical'
  WHERE metadata.toSymbol = 'USD' AND metadata.fromSymbol <> 'USD'
    AND try_cast(substr("timestamp", 1, 10) AS DATE) IS NOT NULL
  GROUP BY 1
),
target AS (SELECT code FROM dollar_days ORDER BY n DESC, code LIMIT 1),
fx AS (
  SELECT try_cast(substr("timestamp", 1, 10) AS DATE) AS day, close,
         row_number() OVER (PARTITION BY try_cast(substr("timestamp", 1, 10) AS DATE)
                            ORDER BY metadata.lastRefreshed DESC NULLS LAST, close DESC, open DESC, high DESC,
                                     low DESC) AS rn
  FROM fx_quotes WHERE metadata.fromSymbol = (SELECT code FROM target) AND metadata.toSymbol = 'USD'
),
rates AS (SELECT day AS rate_date, close AS rate FROM fx WHERE rn = 1 AND day IS NOT NULL)
SELECT b.symbol, b.bar_date, b.close, r.rate_date, r.rate,
       CASE WHEN r.rate <> 0 THEN b.close / r.rate END AS close_target
FROM bars b LEFT JOIN rates r
  ON r.rate_date = (SELECT max(rate_date) FROM rates x WHERE x.rate_date <= b.bar_date)
"""

FX_ARCHIVE_JOB_SQL = """
WITH valid AS (
  SELECT * FROM fx_quotes
  WHERE metadata.information IS NOT NULL AND metadata.fromSymbol IS NOT NULL AND metadata.toSymbol IS NOT NULL
    AND metadata.lastRefreshed IS NOT NULL AND metadata.outputSize IS NOT NULL
    AND metadata.timeZone IS NOT NULL AND "timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL
),
ranked AS (
  SELECT try_cast(substr(metadata.lastRefreshed, 1, 10) AS DATE) AS run_date, *,
         row_number() OVER (
           PARTITION BY try_cast(substr(metadata.lastRefreshed, 1, 10) AS DATE), metadata.fromSymbol,
                        metadata.toSymbol, "timestamp"
           ORDER BY metadata.lastRefreshed DESC, metadata.outputSize DESC, metadata.information DESC,
                    metadata.timeZone DESC, open DESC, high DESC, low DESC, close DESC,
                    metadata."interval" DESC NULLS LAST) AS rn
  FROM valid
)
SELECT run_date, metadata.fromSymbol || '/' || metadata.toSymbol AS pair, metadata.fromSymbol AS fromSymbol,
       metadata.toSymbol AS toSymbol, metadata.information AS information,
       metadata.lastRefreshed AS lastRefreshed, metadata."interval" AS "interval",
       metadata.outputSize AS outputSize, metadata.timeZone AS timeZone, "timestamp", open, high, low, close
FROM ranked WHERE rn = 1
"""

# Bars of successful responses, with their position in the response.
RESPONSE_BARS = """
WITH ok AS (SELECT * FROM quote_responses WHERE http_status = 200),
bars AS (
  SELECT response_id, request_id, received_at, metadata, unnest(bars) AS b, generate_subscripts(bars, 1) AS pos
  FROM ok
),
flat AS (
  SELECT response_id, request_id, received_at, metadata, pos, b.dateTime AS dateTime, b.open AS open,
         b.high AS high, b.low AS low, b.close AS close, b.volume AS volume
  FROM bars WHERE b IS NOT NULL
)
"""

OHLC_ANOMALIES_SQL = RESPONSE_BARS + """
, flagged AS (
  SELECT response_id, metadata['2. Symbol'] AS symbol, dateTime,
    list_filter([
      CASE WHEN dateTime IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                OR volume IS NULL THEN 'null_field' END,
      CASE WHEN high < low THEN 'high_below_low' END,
      CASE WHEN open < low OR open > high THEN 'open_outside_range' END,
      CASE WHEN close < low OR close > high THEN 'close_outside_range' END,
      CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
      CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS reasons
  FROM flat
)
SELECT * FROM flagged WHERE len(reasons) > 0
"""

FILTER_ON_DATE_SQL = RESPONSE_BARS + """
, target AS (SELECT max(CAST(dateTime AS DATE)) AS day FROM flat)
SELECT response_id, metadata['2. Symbol'] AS symbol, dateTime, open, high, low, close, volume
FROM flat, target
WHERE dateTime >= CAST(target.day AS TIMESTAMP) AND dateTime < CAST(target.day + 1 AS TIMESTAMP)
"""

COUNT_BARS_SQL = RESPONSE_BARS + """
, target AS (SELECT max(CAST(dateTime AS DATE)) AS day FROM flat),
typed AS (
  SELECT f.metadata['2. Symbol'] AS symbol,
         CASE WHEN q.function = 'TIME_SERIES_DAILY' THEN 'daily'
              WHEN q.function = 'TIME_SERIES_INTRADAY' THEN coalesce(f.metadata['4. Interval'], 'unknown')
         END AS bar_interval,
         f.dateTime
  FROM flat f LEFT JOIN fetch_requests q ON q.request_id = f.request_id
)
SELECT symbol, bar_interval, count(DISTINCT dateTime) AS n_bars,
       count(DISTINCT CASE WHEN CAST(dateTime AS DATE) = target.day THEN dateTime END) AS n_on_day
FROM typed, target GROUP BY symbol, bar_interval
"""

FETCH_OUTCOMES_SQL = """
WITH per AS (
  SELECT request_id, count(*) AS n_responses, count(*) FILTER (WHERE http_status <> 200) AS n_errors,
         arg_max(http_status, (received_at, response_id)) AS final_status,
         min(received_at) FILTER (WHERE http_status = 200) AS first_ok
  FROM quote_responses GROUP BY request_id
)
SELECT q.request_id, q.function, coalesce(p.n_responses, 0) AS n_responses,
       coalesce(p.n_errors, 0) AS n_errors, p.final_status, p.first_ok IS NOT NULL AS succeeded,
       (epoch_us(p.first_ok) - epoch_us(q.requested_at)) / 1e6 AS latency_seconds
FROM fetch_requests q LEFT JOIN per p USING (request_id)
"""

RESPONSE_FRESHNESS_SQL = """
SELECT response_id, metadata['2. Symbol'] AS symbol,
       timezone('America/New_York', received_at) AS received_local,
       CASE WHEN regexp_full_match(metadata['3. Last Refreshed'], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              OR regexp_full_match(metadata['3. Last Refreshed'], '\\d{4}-\\d{2}-\\d{2}')
            THEN try_cast(metadata['3. Last Refreshed'] AS TIMESTAMP) END AS last_refreshed,
       list_max(list_transform(bars, lambda b: b.dateTime)) AS newest_bar,
       CAST(coalesce(len(bars), 0) AS BIGINT) AS n_bars,
       (epoch_us(timezone('America/New_York', received_at))
        - epoch_us(CASE WHEN regexp_full_match(metadata['3. Last Refreshed'],
                                               '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                          OR regexp_full_match(metadata['3. Last Refreshed'], '\\d{4}-\\d{2}-\\d{2}')
                        THEN try_cast(metadata['3. Last Refreshed'] AS TIMESTAMP) END)) / 6e7
         AS refresh_lag_minutes
FROM quote_responses WHERE http_status = 200
"""

QUOTE_FETCH_JOB_SQL = """
WITH chosen AS (
  SELECT request_id, arg_max(response_id, (received_at, response_id)) AS response_id
  FROM quote_responses WHERE http_status = 200 GROUP BY request_id
),
last_any AS (
  SELECT request_id, arg_max(error, (received_at, response_id)) AS last_error
  FROM quote_responses GROUP BY request_id
),
base AS (
  SELECT q.request_id, upper(trim(q.symbol)) AS request_symbol, q.function,
         CASE WHEN q.function = 'TIME_SERIES_INTRADAY' THEN
           CASE WHEN q.bar_interval IN ('1min', '5min', '15min', '30min', '60min') THEN q.bar_interval
                ELSE '1min' END END AS interval_used,
         coalesce(q.function = 'TIME_SERIES_INTRADAY'
                  AND NOT coalesce(q.bar_interval IN ('1min', '5min', '15min', '30min', '60min'), false),
                  false) AS warned,
         c.response_id,
         CASE WHEN c.response_id IS NULL THEN
           CASE WHEN a.request_id IS NOT NULL THEN a.last_error ELSE 'no response' END END AS error
  FROM fetch_requests q LEFT JOIN chosen c USING (request_id) LEFT JOIN last_any a USING (request_id)
),
bodies AS (
  SELECT b.*, r.metadata['2. Symbol'] AS symbol, r.bars FROM base b
  LEFT JOIN quote_responses r ON r.response_id = b.response_id
),
exploded AS (
  SELECT request_id, request_symbol, function, interval_used, warned, response_id, symbol, error,
         unnest(CASE WHEN bars IS NULL OR len(bars) = 0 THEN [NULL] ELSE bars END) AS bar
  FROM bodies
)
SELECT request_id, request_symbol, function, interval_used, warned, response_id, symbol,
       bar.dateTime AS dateTime, bar.open AS open, bar.high AS high, bar.low AS low, bar.close AS close,
       bar.volume AS volume, error
FROM exploded
"""

DAILY_ARCHIVE_JOB_SQL = RESPONSE_BARS + """
, daily AS (
  SELECT f.*, CAST(timezone('America/New_York', f.received_at) AS DATE) AS run_date,
         f.metadata['2. Symbol'] AS sym
  FROM flat f JOIN fetch_requests q ON q.request_id = f.request_id
  WHERE q.function = 'TIME_SERIES_DAILY'
),
latest AS (
  SELECT run_date, sym, arg_max(response_id, (received_at, response_id)) AS response_id
  FROM daily GROUP BY run_date, sym
),
chosen AS (SELECT d.* FROM daily d JOIN latest l USING (response_id)),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id, dateTime ORDER BY pos) AS rn FROM chosen
    WHERE dateTime IS NOT NULL) WHERE rn = 1
)
SELECT run_date, metadata['2. Symbol'] AS symbol, metadata['1. Information'] AS information,
       metadata['3. Last Refreshed'] AS lastRefreshed, CAST(NULL AS VARCHAR) AS "interval",
       metadata['4. Output Size'] AS outputSize, metadata['5. Time Zone'] AS timeZone,
       CASE WHEN second(dateTime) = 0 AND microsecond(dateTime) = 0
            THEN strftime(dateTime, '%Y-%m-%dT%H:%M') ELSE strftime(dateTime, '%Y-%m-%dT%H:%M:%S') END
         AS "timestamp",
       open, high, low, close, volume
FROM firsts
WHERE metadata['1. Information'] IS NOT NULL AND metadata['2. Symbol'] IS NOT NULL
  AND metadata['3. Last Refreshed'] IS NOT NULL AND metadata['4. Output Size'] IS NOT NULL
  AND metadata['5. Time Zone'] IS NOT NULL
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""

# Finished archive objects and their staged records.
LANDED = """
WITH objects AS (
  SELECT bucket, name, min(event_time) AS first_seen FROM landed_files
  WHERE event_type = 'OBJECT_FINALIZE' AND suffix(name, '.avro') GROUP BY bucket, name
),
named AS (
  SELECT *, bucket || '/' || name AS input_uri,
         CASE WHEN regexp_matches(split_part(name, '/', -1), '--\\d{5}-of-\\d{5}\\.avro$')
              THEN regexp_replace(split_part(name, '/', -1), '--\\d{5}-of-\\d{5}\\.avro$', '')
              ELSE regexp_replace(split_part(name, '/', -1), '\\.avro$', '') END AS symbol,
         try_cast(split_part(name, '/', 2) AS DATE) AS run_date,
         CASE WHEN contains(name, '/') THEN regexp_replace(name, '/[^/]*$', '') ELSE '' END AS folder
  FROM objects
)
"""

LANDED_FILE_MANIFEST_SQL = LANDED + """
SELECT input_uri, symbol, run_date, 'staging/' || folder || '/' || symbol AS output_location, first_seen
FROM named
"""

LANDED_FILE_LOAD_JOB_SQL = LANDED + """
SELECT n.run_date, n.symbol, a.file_name, a.metadata.information AS information,
       a.metadata.symbol AS record_symbol, a.metadata.lastRefreshed AS lastRefreshed,
       a.metadata."interval" AS "interval", a.metadata.outputSize AS outputSize,
       a.metadata.timeZone AS timeZone, a."timestamp", a.open, a.high, a.low, a.close, a.volume
FROM archive_records a JOIN named n ON a.file_name = n.input_uri
"""

STAGING_COMPLETENESS_CHECK_SQL = LANDED + """
, staged AS (
  SELECT DISTINCT n.run_date, n.symbol FROM archive_records a JOIN named n ON a.file_name = n.input_uri
),
target AS (SELECT max(run_date) AS run_date FROM staged)
SELECT target.run_date, e.symbol
FROM (SELECT DISTINCT symbol FROM staged) e, target
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.run_date = target.run_date AND s.symbol = e.symbol)
"""

# Per-message queries that need no payload decoding.
LATE_MESSAGES_SQL = """
WITH m AS (
  SELECT key, publish_time,
         CASE WHEN contains(key, '@') AND regexp_full_match(split_part(key, '@', -1),
                                                             '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2})?')
              THEN try_cast(replace(split_part(key, '@', -1), 'T', ' ') AS TIMESTAMP) END AS bar_time
  FROM topic_messages
)
SELECT key, publish_time, bar_time,
       (epoch_us(timezone('America/New_York', publish_time)) - epoch_us(bar_time)) / 6e7 AS lag_minutes
FROM m
WHERE bar_time IS NOT NULL
  AND (epoch_us(timezone('America/New_York', publish_time)) - epoch_us(bar_time)) / 6e7 > 60
"""

PUBLISHER_ACTIVITY_SQL = """
SELECT attributes['publisher'] AS publisher,
       CAST(timezone('America/New_York', publish_time) AS DATE) AS day,
       count(*) AS n_messages, count(DISTINCT key) AS n_keys,
       CAST(count(*) FILTER (WHERE NOT map_contains(attributes, 'uniqueId')) AS BIGINT) AS n_missing_id,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM topic_messages GROUP BY ALL
"""

# Minutes of each poll's window that a later poll of the symbol was served and this one did not publish.
PUBLISH_GAP_ALERTS_SQL = """
WITH polls AS (SELECT *, timezone('America/New_York', polled_at) AS as_of FROM publish_polls),
served AS (SELECT symbol, polled_at, unnest(served) AS t FROM polls),
missed AS (
  SELECT DISTINCT p.poll_id, p.symbol, p.polled_at, s.t
  FROM polls p JOIN served s ON s.symbol = p.symbol AND s.polled_at > p.polled_at
   AND s.t > p.as_of - INTERVAL 40 MINUTES AND s.t <= p.as_of
  WHERE NOT coalesce(list_contains(p.published, s.t), false)
)
SELECT poll_id, symbol, polled_at, CAST(count(*) AS INTEGER) AS n_missed, list(t ORDER BY t) AS missed
FROM missed GROUP BY ALL
"""

CROSSOVER_BACKTEST_SQL = DAILY_BARS + """
, averaged AS (
  SELECT symbol, bar_date, close, row_number() OVER s AS k, lead(close) OVER s AS next_close,
         avg(close) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS fast,
         avg(close) OVER (s ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS slow
  FROM bars WINDOW s AS (PARTITION BY symbol ORDER BY bar_date)
),
steps AS (
  SELECT *, next_close IS NOT NULL AND fast > slow * (1 + 1e-9) AS held FROM averaged WHERE k >= 50
),
marked AS (
  SELECT *, held AND NOT lag(held, 1, false) OVER (PARTITION BY symbol ORDER BY bar_date) AS entry FROM steps
)
SELECT symbol, min(bar_date) AS start_date, max(bar_date) AS end_date, count(*) FILTER (held)::INT AS n_held,
       count(*) FILTER (entry)::INT AS n_entries, coalesce(product(next_close / close) FILTER (held), 1) AS strategy_value,
       arg_max(close, bar_date) / arg_min(close, bar_date) AS hold_value
FROM marked
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol IS NOT DISTINCT FROM marked.symbol AND (b.close IS NULL OR b.close <= 0))
GROUP BY symbol HAVING count(*) > 1
"""

DELETABLE_ARCHIVE_FILES_SQL = """
WITH told AS (
  SELECT bucket || '/' || name AS file_name, event_type, size FROM landed_files
  QUALIFY row_number() OVER (PARTITION BY bucket, name ORDER BY event_time DESC, event_id DESC) = 1
),
held AS (
  SELECT DISTINCT file_name, try_cast(split_part(file_name, '/', 3) AS DATE) AS run_date,
         {'s': metadata.symbol, 't': "timestamp", 'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}::VARCHAR AS bar
  FROM archive_records
  WHERE file_name LIKE '%.avro' AND try_cast(split_part(file_name, '/', 3) AS DATE) IS NOT NULL
    AND file_name NOT IN (SELECT file_name FROM told WHERE event_type = 'OBJECT_DELETE')
),
needed AS (
  SELECT a.file_name FROM held a WHERE NOT EXISTS (
    SELECT 1 FROM held b WHERE b.bar = a.bar
      AND (b.run_date > a.run_date OR (b.run_date = a.run_date AND b.file_name > a.file_name)))
)
SELECT h.file_name, h.run_date, count(*) AS n_bars, any_value(told.size) AS size
FROM held h LEFT JOIN told USING (file_name)
WHERE h.file_name NOT IN (SELECT file_name FROM needed) GROUP BY h.file_name, h.run_date
"""

ORACLE_SQL: dict[str, str] = {
    "publish_gap_alerts": PUBLISH_GAP_ALERTS_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "bollinger_bands": BOLLINGER_BANDS_SQL,
    "volume_spikes": VOLUME_SPIKES_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "beta_to_market": BETA_TO_MARKET_SQL,
    "sector_return_correlation": SECTOR_RETURN_CORRELATION_SQL,
    "sector_volume_share": SECTOR_VOLUME_SHARE_SQL,
    "sector_performance": SECTOR_PERFORMANCE_SQL,
    "latest_archive_snapshot": LATEST_ARCHIVE_SNAPSHOT_SQL,
    "archive_revisions": ARCHIVE_REVISIONS_SQL,
    "bar_history_merge": BAR_HISTORY_MERGE_SQL,
    "bar_version_history_job": BAR_VERSION_HISTORY_SQL,
    "weekly_bars": WEEKLY_BARS_SQL,
    "crossover_backtest": CROSSOVER_BACKTEST_SQL,
    "deletable_archive_files": DELETABLE_ARCHIVE_FILES_SQL,
    "fx_cross_rates": FX_CROSS_RATES_SQL,
    "fx_triangulation_check": FX_TRIANGULATION_CHECK_SQL,
    "latest_fx_rate": LATEST_FX_RATE_SQL,
    "crypto_daily": CRYPTO_DAILY_SQL,
    "weekly_fx_bars": WEEKLY_FX_BARS_SQL,
    "prices_in_currency": PRICES_IN_CURRENCY_SQL,
    "fx_archive_job": FX_ARCHIVE_JOB_SQL,
    "daily_archive_job": DAILY_ARCHIVE_JOB_SQL,
    "landed_file_manifest": LANDED_FILE_MANIFEST_SQL,
    "landed_file_load_job": LANDED_FILE_LOAD_JOB_SQL,
    "staging_completeness_check": STAGING_COMPLETENESS_CHECK_SQL,
    "late_messages": LATE_MESSAGES_SQL,
    "publisher_activity": PUBLISHER_ACTIVITY_SQL,
}
