"""SQL statements of what the price queries return (DuckDB dialect, landed tables as views).

They are written from the query definitions, independently of the DataFrame code, and the
tests compare both results row by row.
"""

# Every bar of every snapshot, typed: dates from the first ten characters, NaN as NULL.
SNAPSHOT_BARS_CTE = """
bars AS (
  SELECT snapshot_id, symbol, TRY_CAST(ingest_date AS DATE) AS ingest_date, landed_at,
         meta.source AS source, CAST(pos - 1 AS INTEGER) AS bar_pos,
         CASE WHEN regexp_full_match(substr(r.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(r.date, 1, 10) AS DATE) END AS trade_date,
         CASE WHEN isnan(r.open) THEN NULL ELSE r.open END AS open,
         CASE WHEN isnan(r.high) THEN NULL ELSE r.high END AS high,
         CASE WHEN isnan(r.low) THEN NULL ELSE r.low END AS low,
         CASE WHEN isnan(r.close) THEN NULL ELSE r.close END AS close,
         CASE WHEN isnan(r.adj_close) THEN NULL ELSE r.adj_close END AS adj_close,
         CASE WHEN isnan(r.volume) THEN NULL ELSE r.volume END AS volume,
         CASE WHEN isnan(r.dividends) THEN NULL ELSE r.dividends END AS dividends,
         CASE WHEN isnan(r.stock_splits) THEN NULL ELSE r.stock_splits END AS stock_splits
  FROM (SELECT *, unnest(rows) AS r, generate_subscripts(rows, 1) AS pos FROM price_snapshots)
)"""

PRICE_SNAPSHOT_BARS_SQL = f"WITH {SNAPSHOT_BARS_CTE} SELECT * FROM bars"

# Returns inside each snapshot, with a flag for its first dated bar.
BAR_RETURNS_CTE = SNAPSHOT_BARS_CTE + """,
bar_returns AS (
  SELECT *,
         CASE WHEN prev_adj > 0 AND adj_close > 0
              THEN CAST(round_even(ln(adj_close / prev_adj), 8) AS DECIMAL(18,8)) END AS log_return
  FROM (SELECT *, lag(adj_close) OVER w AS prev_adj, row_number() OVER w = 1 AS is_first
        FROM bars WHERE trade_date IS NOT NULL
        WINDOW w AS (PARTITION BY snapshot_id ORDER BY trade_date))
)"""

PRICE_LOG_RETURNS_SQL = f"""WITH {BAR_RETURNS_CTE}
SELECT snapshot_id, symbol, trade_date, adj_close, log_return FROM bar_returns"""

# Silver: values of the last landed bar per symbol and date; return of the last non-first bar.
SILVER_CTE = BAR_RETURNS_CTE + """,
last_bar AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY ingest_date DESC, landed_at DESC, snapshot_id DESC) AS rn
    FROM bar_returns) WHERE rn = 1
),
last_return AS (
  SELECT symbol, trade_date, log_return FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY ingest_date DESC, landed_at DESC, snapshot_id DESC) AS rn
    FROM bar_returns WHERE NOT is_first) WHERE rn = 1
),
silver AS (
  SELECT b.symbol, b.trade_date,
         CAST(round_even(b.open, 6) AS DECIMAL(18,6)) AS open,
         CAST(round_even(b.high, 6) AS DECIMAL(18,6)) AS high,
         CAST(round_even(b.low, 6) AS DECIMAL(18,6)) AS low,
         CAST(round_even(b.close, 6) AS DECIMAL(18,6)) AS close,
         CAST(round_even(b.adj_close, 6) AS DECIMAL(18,6)) AS adj_close,
         CAST(trunc(b.volume) AS BIGINT) AS volume,
         CAST(round_even(b.dividends, 6) AS DECIMAL(18,6)) AS dividend_amount,
         CAST(round_even(b.stock_splits, 6) AS DECIMAL(18,6)) AS split_coefficient,
         r.log_return, b.source,
         CAST(year(b.trade_date) AS INTEGER) AS year, CAST(month(b.trade_date) AS INTEGER) AS month
  FROM last_bar b LEFT JOIN last_return r ON r.symbol = b.symbol AND r.trade_date = b.trade_date
)"""

PRICE_SILVER_BUILD_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

CURRENT_TICKER_CTE = """
current_ticker AS (
  SELECT ticker, ticker_sk FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY valid_from DESC NULLS LAST, ticker_sk DESC) AS rn
    FROM instruments WHERE valid_to IS NULL AND ticker IS NOT NULL) WHERE rn = 1
)"""

GOLD_CTE = SILVER_CTE + "," + CURRENT_TICKER_CTE + """,
gold AS (
  SELECT t.ticker_sk * 1000000000 + CAST(strftime(s.trade_date, '%Y%m%d') AS INTEGER) AS price_sk,
         t.ticker_sk, CAST(strftime(s.trade_date, '%Y%m%d') AS INTEGER) AS date_sk, s.trade_date,
         s.open, s.high, s.low, s.close, s.adj_close, s.volume, s.log_return, s.source
  FROM silver s JOIN current_ticker t ON t.ticker = s.symbol
)"""

PRICE_GOLD_BUILD_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"

PRICE_LATEST_SNAPSHOT_SQL = f"""WITH {SNAPSHOT_BARS_CTE},
chosen AS (
  SELECT snapshot_id FROM (
    SELECT snapshot_id, row_number() OVER (PARTITION BY symbol
           ORDER BY TRY_CAST(ingest_date AS DATE) DESC, landed_at DESC, snapshot_id DESC) AS rn
    FROM price_snapshots) WHERE rn = 1
)
SELECT symbol, snapshot_id, ingest_date, bar_pos, trade_date, open, high, low, close, adj_close, volume
FROM bars WHERE snapshot_id IN (SELECT snapshot_id FROM chosen)"""

UNKNOWN_TICKER_REJECTS_SQL = f"""WITH {SILVER_CTE}, {CURRENT_TICKER_CTE}
SELECT symbol, count(*) AS rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM silver WHERE symbol NOT IN (SELECT ticker FROM current_ticker)
GROUP BY symbol"""

SNAPSHOT_REPLACEMENTS_SQL = """
WITH s AS (
  SELECT symbol, TRY_CAST(ingest_date AS DATE) AS ingest_date, snapshot_id, landed_at, rows,
         row_number() OVER (PARTITION BY symbol, ingest_date ORDER BY landed_at DESC, snapshot_id DESC) AS rn
  FROM price_snapshots
), kept AS (SELECT * FROM s WHERE rn = 1)
SELECT k.symbol, k.ingest_date, count(*) AS landings, k.snapshot_id AS kept_snapshot_id,
       CAST(len(k.rows) AS BIGINT) AS kept_rows, count(*) - 1 AS replaced,
       count(*) FILTER (WHERE s.rn > 1 AND s.rows IS DISTINCT FROM k.rows) AS differing
FROM kept k JOIN s ON s.symbol = k.symbol AND s.ingest_date = k.ingest_date
GROUP BY k.symbol, k.ingest_date, k.snapshot_id, k.rows"""

PRICE_REVISION_AUDIT_SQL = f"""WITH {SNAPSHOT_BARS_CTE},
seq AS (
  SELECT symbol, trade_date, close, adj_close,
         lag(close) OVER w AS p_close, lag(adj_close) OVER w AS p_adj, row_number() OVER w AS n
  FROM bars WHERE trade_date IS NOT NULL
  WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY ingest_date, landed_at, snapshot_id)
), flagged AS (
  SELECT *,
    CASE WHEN n > 1 AND close IS DISTINCT FROM p_close THEN 1 ELSE 0 END AS cc,
    CASE WHEN n > 1 AND ((adj_close IS NULL) <> (p_adj IS NULL)
                         OR coalesce(abs(adj_close - p_adj) > 1e-9 * abs(p_adj), false)) THEN 1 ELSE 0 END AS ac
  FROM seq
)
SELECT symbol, trade_date, count(*) AS deliveries, sum(cc) AS close_changes, sum(ac) AS adj_changes,
       arg_min_null(close, n) AS first_close, arg_max_null(close, n) AS last_close
FROM flagged GROUP BY symbol, trade_date
HAVING count(*) >= 2 AND (sum(cc) > 0 OR sum(ac) > 0)"""

RESOLVE_DATE_KEYS_SQL = f"""WITH {SNAPSHOT_BARS_CTE}
SELECT DISTINCT trade_date,
       CASE WHEN trade_date BETWEEN DATE '2025-01-01' AND DATE '2030-12-31'
            THEN CAST(strftime(trade_date, '%Y%m%d') AS INTEGER) END AS date_sk,
       trade_date BETWEEN DATE '2025-01-01' AND DATE '2030-12-31' AS matched
FROM bars WHERE trade_date IS NOT NULL"""

PRICE_SNAPSHOT_REPORT_SQL = f"""WITH {GOLD_CTE},
snaps AS (
  SELECT symbol, count(*) AS snapshots, sum(len(rows)) AS bars,
         arg_max(TRY_CAST(ingest_date AS DATE), (TRY_CAST(ingest_date AS DATE), landed_at, snapshot_id)) AS chosen_ingest_date,
         arg_max(len(rows), (TRY_CAST(ingest_date AS DATE), landed_at, snapshot_id)) AS chosen_rows
  FROM price_snapshots GROUP BY symbol
),
sil AS (SELECT symbol, count(*) AS silver_rows, count(DISTINCT (year, month)) AS partitions FROM silver GROUP BY symbol),
gld AS (SELECT t.ticker AS symbol, count(*) AS gold_rows FROM gold g JOIN current_ticker t ON t.ticker_sk = g.ticker_sk
        GROUP BY t.ticker)
SELECT s.symbol, s.snapshots, CAST(s.bars AS BIGINT) AS bars, s.chosen_ingest_date, CAST(s.chosen_rows AS BIGINT) AS chosen_rows,
       coalesce(sil.silver_rows, 0) AS silver_rows, coalesce(sil.partitions, 0) AS partitions,
       coalesce(gld.gold_rows, 0) AS gold_rows,
       CASE WHEN s.chosen_rows = 0 THEN 'no_rows'
            WHEN s.symbol NOT IN (SELECT ticker FROM current_ticker) THEN 'unknown_ticker' ELSE 'ok' END AS status
FROM snaps s LEFT JOIN sil ON sil.symbol = s.symbol LEFT JOIN gld ON gld.symbol = s.symbol"""

READ_GOLD_DAYS_SQL = f"""WITH {GOLD_CTE}
SELECT price_sk, ticker_sk, trade_date, close, adj_close, log_return FROM gold
WHERE trade_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"""


def price_calendar_gaps_sql() -> str:
    from tidemark.plans.calendar_sql import calendar_cte
    return f"""WITH {calendar_cte('2024-12-01', '2026-12-31')}, {SILVER_CTE},
span AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n FROM silver GROUP BY symbol)
SELECT s.symbol, s.first_date, s.last_date,
       (SELECT count(*) FROM trading_calendar c WHERE c.is_us_trading_day AND c.full_date BETWEEN s.first_date AND s.last_date)
       - (SELECT count(*) FROM silver x JOIN trading_calendar c ON c.full_date = x.trade_date
          WHERE x.symbol = s.symbol AND c.is_us_trading_day) AS missing_days,
       (SELECT count(*) FROM silver x LEFT JOIN trading_calendar c ON c.full_date = x.trade_date
          WHERE x.symbol = s.symbol AND NOT coalesce(c.is_us_trading_day, false)) AS closed_day_rows
FROM span s"""


PRICE_CALENDAR_GAPS_SQL = price_calendar_gaps_sql()

# History of the ticker dimension: changes that repeat the version before are dropped, one after another.
TICKER_VERSIONS_CTE = """
live AS (SELECT DISTINCT ticker FROM instruments WHERE valid_to IS NULL),
feed AS (SELECT DISTINCT change_id, ticker, changed_at, company_name, sector, subsector, country, exchange
         FROM instrument_changes WHERE ticker IN (SELECT ticker FROM live)),
points AS (
  SELECT ticker, valid_from, NULL AS change_id, ticker_sk, company_name, subsector, (company_name, sector, subsector, country, exchange) AS attributes
  FROM instruments WHERE ticker IN (SELECT ticker FROM live)
  UNION ALL SELECT ticker, changed_at, change_id, NULL, company_name, subsector, (company_name, sector, subsector, country, exchange) FROM feed
),
marked AS (
  SELECT *, lag(attributes) OVER w AS previous, lag(ticker) OVER w IS NOT NULL AS follows FROM points
  WINDOW w AS (PARTITION BY ticker ORDER BY valid_from NULLS FIRST, change_id NULLS FIRST)
),
versions AS (
  SELECT ticker, valid_from, lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST, change_id NULLS FIRST) AS valid_to,
         coalesce(ticker_sk, (SELECT max(ticker_sk) FROM instruments) + change_id) AS ticker_sk, company_name, subsector
  FROM marked WHERE NOT (ticker_sk IS NULL AND follows AND attributes IS NOT DISTINCT FROM previous)
  UNION ALL SELECT ticker, valid_from, valid_to, ticker_sk, company_name, subsector FROM instruments WHERE ticker NOT IN (SELECT ticker FROM live)
)"""

SUBSECTOR_DAILY_RETURNS_SQL = f"""WITH {SILVER_CTE}, {TICKER_VERSIONS_CTE},
matched AS (
  SELECT s.trade_date, s.log_return, v.subsector,
         row_number() OVER (PARTITION BY s.symbol, s.trade_date ORDER BY v.valid_from DESC NULLS LAST, v.ticker_sk DESC) AS rn
  FROM silver s JOIN versions v ON v.ticker = s.symbol
   AND (v.valid_from IS NULL OR v.valid_from <= CAST(s.trade_date AS TIMESTAMP)::TIMESTAMPTZ)
   AND (v.valid_to IS NULL OR v.valid_to > CAST(s.trade_date AS TIMESTAMP)::TIMESTAMPTZ)
),
sums AS (
  SELECT trade_date, subsector, count(*) AS members, count(log_return) AS returns, CAST(sum(log_return) * 100000000 AS HUGEINT) AS units
  FROM matched WHERE rn = 1 GROUP BY trade_date, subsector
)
SELECT trade_date, subsector, members, returns,
       CASE WHEN returns > 0 THEN CAST(sign(units) * ((2 * abs(units) + returns) // (2 * returns)) AS DECIMAL(28, 0)) / 100000000 END::DECIMAL(18, 8) AS mean_return
FROM sums"""

PRICE_RETURN_INDEX_SQL = f"""WITH {SILVER_CTE},
levels AS (
  SELECT symbol, trade_date, sum(coalesce(log_return, 0)) OVER (PARTITION BY symbol ORDER BY trade_date) AS level FROM silver
),
peaks AS (SELECT *, max(level) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM levels)
SELECT symbol, trade_date, 100 * exp(CAST(level AS DOUBLE)) AS return_index, 100 * exp(CAST(peak AS DOUBLE)) AS peak_index,
       min(trade_date) OVER (PARTITION BY symbol, peak ORDER BY trade_date) AS peak_date
FROM peaks"""

_PRICE_COLUMNS = ["adj_close", "close", "dividends", "high", "low", "open", "stock_splits"]

PRICE_OVERFLOW_REPORT_SQL = f"""WITH landed AS (
  SELECT symbol, unnest(rows) AS r FROM price_snapshots UNION ALL SELECT symbol, unnest(rows) FROM price_backfills
),
numbers AS (
  {" UNION ALL ".join(f"SELECT symbol, r, '{c}' AS name, NOT isnan(r.{c}) AND abs(r.{c}) >= 1e12 AS large FROM landed" for c in _PRICE_COLUMNS)}
  UNION ALL SELECT symbol, r, 'volume', NOT isnan(r.volume) AND (r.volume >= 9223372036854775808.0 OR r.volume < -9223372036854775808.0) FROM landed
),
bad AS (SELECT symbol, list_sort(list(DISTINCT name)) AS column_names FROM numbers WHERE large GROUP BY symbol),
bars AS (
  SELECT symbol, count(*) AS bars, min(day) AS first_date, max(day) AS last_date FROM (
    SELECT symbol, CASE WHEN regexp_full_match(substr(r.date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(substr(r.date, 1, 10) AS DATE) END AS day
    FROM landed WHERE {" OR ".join(f"(NOT isnan(r.{c}) AND abs(r.{c}) >= 1e12)" for c in _PRICE_COLUMNS)}
       OR (NOT isnan(r.volume) AND (r.volume >= 9223372036854775808.0 OR r.volume < -9223372036854775808.0)))
  GROUP BY symbol
)
SELECT symbol, bars, column_names, first_date, last_date FROM bars JOIN bad USING (symbol)"""
