"""SQL statements of the star joins, marts and quality checks (DuckDB dialect)."""

from tidemark.plans.calendar_sql import TICKER_DIM_CTE
from tidemark.plans.events_sql import EVENTS_CTE, conflict_daily_cte
from tidemark.plans.oil_sql import OIL_FACT_CTE, oil_change_cte, pct
from tidemark.plans.prices_sql import GOLD_CTE


def _base(conflict_start: str = "2025-01-01", conflict_end: str = "2026-12-31") -> str:
    """CTEs for the price fact (``gold``), dimensions, ``star``, ``conflict``, ``oil_fact`` and ``oil_wide``."""
    return f"""{oil_change_cte()}, {GOLD_CTE}, {TICKER_DIM_CTE}, {conflict_daily_cte(conflict_start, conflict_end)},
star AS (
  SELECT g.*, d.full_date, d.year, d.month, d.day_name, d.is_weekend, d.is_us_trading_day,
         t.ticker, t.company_name, t.sector
  FROM gold g JOIN date_dim d ON d.date_sk = g.date_sk JOIN ticker_dim t ON t.ticker_sk = g.ticker_sk
),
oil_wide AS (
  SELECT date_sk, max(price) FILTER (WHERE oil_type = 'Brent') AS brent_price,
         max(price) FILTER (WHERE oil_type = 'WTI') AS wti_price
  FROM oil_fact GROUP BY date_sk
)"""


PRICE_STAR_SQL = f"""WITH {_base()}
SELECT price_sk, full_date, day_name, ticker, company_name, close, log_return FROM star"""

STOCK_RETURN_WINDOW_SQL = f"""WITH {_base()}
SELECT ticker, full_date, lag(log_return, 2) OVER w AS return_minus2d, lag(log_return, 1) OVER w AS return_minus1d,
       log_return AS return_0d, lead(log_return, 1) OVER w AS return_1d, lead(log_return, 2) OVER w AS return_2d
FROM star WINDOW w AS (PARTITION BY ticker ORDER BY full_date)"""

RETURN_STATS_SQL = f"""WITH {_base()}
SELECT ticker, count(*) AS n, CAST(round(avg(log_return * 100), 4) AS DECIMAL(18,4)) AS mean_pct,
       CAST(round(min(log_return * 100), 4) AS DECIMAL(18,4)) AS min_pct,
       CAST(round(max(log_return * 100), 4) AS DECIMAL(18,4)) AS max_pct,
       round(stddev_samp(CAST(log_return * 100 AS DOUBLE)), 4) AS stddev_pct
FROM star GROUP BY ticker"""

ATTACH_OIL_SQL = f"""WITH {_base()}
SELECT s.price_sk, s.full_date, o.brent_price, o.wti_price FROM star s LEFT JOIN oil_wide o ON o.date_sk = s.date_sk"""

ATTACH_EVENT_SIGNALS_SQL = f"""WITH {_base('2025-01-01', '2025-12-31')}
SELECT s.price_sk, s.full_date, coalesce(c.event_count, 0) AS event_count,
       coalesce(c.max_severity, CAST(0 AS TINYINT)) AS max_severity, coalesce(c.avg_severity, 0.0) AS avg_severity,
       coalesce(c.has_conflict, false) AS has_conflict, c.top_event_summary, c.top_event_category,
       coalesce(c.military_count, 0) AS military_count, coalesce(c.hormuz_flag, false) AS hormuz_flag
FROM star s LEFT JOIN conflict c ON c.event_date = s.full_date"""

EVENT_DAY_PRICES_SQL = f"""WITH {_base()}
SELECT c.event_date, s.ticker, c.max_severity, c.top_event_category, s.close, s.log_return
FROM conflict c JOIN star s ON s.full_date = c.event_date WHERE c.has_conflict"""

MART_DAILY_SIGNALS_SQL = f"""WITH {_base()}
SELECT s.full_date AS trade_date, s.year, s.month, s.day_name, s.is_weekend, s.is_us_trading_day, s.ticker,
       s.company_name, s.open AS stock_open, s.close AS stock_close, s.adj_close AS stock_adj_close,
       s.volume AS stock_volume, s.log_return AS stock_log_return,
       coalesce(c.event_count, 0) AS event_count, coalesce(c.max_severity, CAST(0 AS TINYINT)) AS max_severity,
       coalesce(c.avg_severity, 0.0) AS avg_severity, coalesce(c.has_conflict, false) AS has_conflict,
       c.top_event_summary, c.top_event_category,
       coalesce(c.sanctions_count, 0) AS sanctions_count, coalesce(c.military_count, 0) AS military_count,
       coalesce(c.security_count, 0) AS security_count, coalesce(c.nuclear_count, 0) AS nuclear_count,
       coalesce(c.diplomatic_count, 0) AS diplomatic_count,
       coalesce(c.sanctions_max_sev, CAST(0 AS TINYINT)) AS sanctions_max_sev,
       coalesce(c.military_max_sev, CAST(0 AS TINYINT)) AS military_max_sev,
       coalesce(c.security_max_sev, CAST(0 AS TINYINT)) AS security_max_sev,
       coalesce(c.nuclear_max_sev, CAST(0 AS TINYINT)) AS nuclear_max_sev,
       coalesce(c.diplomatic_max_sev, CAST(0 AS TINYINT)) AS diplomatic_max_sev,
       coalesce(c.hormuz_flag, false) AS hormuz_flag, o.brent_price, o.wti_price
FROM star s LEFT JOIN conflict c ON c.event_date = s.full_date LEFT JOIN oil_wide o ON o.date_sk = s.date_sk
WHERE s.full_date BETWEEN DATE '2025-01-01' AND DATE '2027-01-01'"""

MART_EVENT_STUDY_SQL = f"""WITH {_base()},
stock AS (
  SELECT *, lag(log_return, 2) OVER w AS r_m2, lag(log_return, 1) OVER w AS r_m1,
         lead(log_return, 1) OVER w AS r_p1, lead(log_return, 2) OVER w AS r_p2
  FROM star WINDOW w AS (PARTITION BY ticker ORDER BY full_date)
)
SELECT c.event_date, c.max_severity, c.top_event_summary, c.top_event_category, c.event_count, c.hormuz_flag,
       c.sanctions_count, c.military_count, c.security_count, c.nuclear_count, c.diplomatic_count,
       s.ticker, s.company_name, s.close AS stock_close,
       s.r_m2 AS stock_return_minus2d, s.r_m1 AS stock_return_minus1d, s.log_return AS stock_return_0d,
       s.r_p1 AS stock_return_1d, s.r_p2 AS stock_return_2d,
       b.price AS brent_price, b.pct_change_minus2d AS brent_pct_change_minus2d,
       b.pct_change_minus1d AS brent_pct_change_minus1d, b.pct_change_1d AS brent_pct_change_1d,
       b.pct_change_2d AS brent_pct_change_2d,
       w.price AS wti_price, w.pct_change_minus2d AS wti_pct_change_minus2d,
       w.pct_change_minus1d AS wti_pct_change_minus1d, w.pct_change_1d AS wti_pct_change_1d,
       w.pct_change_2d AS wti_pct_change_2d
FROM conflict c JOIN stock s ON s.full_date = c.event_date
LEFT JOIN oil_changes b ON b.oil_type = 'Brent' AND b.trade_date = c.event_date
LEFT JOIN oil_changes w ON w.oil_type = 'WTI' AND w.trade_date = c.event_date
WHERE c.max_severity >= 3
ORDER BY c.event_date, s.ticker"""

_IMPACT_BASE = """,
impact AS (
  SELECT c.top_event_category, c.max_severity, c.hormuz_flag, t.ticker, t.company_name, t.sector,
         g.log_return * 100 AS ret, o.brent_price, o.wti_price
  FROM conflict c
  JOIN gold g ON g.date_sk = CAST(strftime(c.event_date, '%Y%m%d') AS INTEGER)
  JOIN ticker_dim t ON t.ticker_sk = g.ticker_sk
  LEFT JOIN oil_wide o ON o.date_sk = g.date_sk
  WHERE c.has_conflict AND c.top_event_category IS NOT NULL AND c.top_event_category <> ''
)"""

MART_CATEGORY_IMPACT_SQL = f"""WITH {_base()} {_IMPACT_BASE}
SELECT top_event_category, ticker, company_name, count(*) AS event_days,
       CAST(round(avg(max_severity), 2) AS DECIMAL(10,2)) AS avg_severity,
       CAST(round(avg(ret), 4) AS DECIMAL(18,4)) AS avg_stock_return_pct,
       CAST(round(min(ret), 4) AS DECIMAL(18,4)) AS min_stock_return_pct,
       CAST(round(max(ret), 4) AS DECIMAL(18,4)) AS max_stock_return_pct,
       round(stddev_samp(CAST(ret AS DOUBLE)), 4) AS stddev_stock_return_pct,
       CAST(round(avg(brent_price), 2) AS DECIMAL(18,2)) AS avg_brent_price,
       CAST(round(avg(wti_price), 2) AS DECIMAL(18,2)) AS avg_wti_price,
       count(*) FILTER (WHERE hormuz_flag) AS hormuz_event_days
FROM impact GROUP BY top_event_category, ticker, company_name ORDER BY top_event_category, ticker"""

SECTOR_CATEGORY_IMPACT_SQL = f"""WITH {_base()} {_IMPACT_BASE}
SELECT top_event_category, sector, count(*) AS event_days, count(DISTINCT ticker) AS tickers,
       CAST(round(avg(ret), 4) AS DECIMAL(18,4)) AS avg_stock_return_pct,
       CAST(round(min(ret), 4) AS DECIMAL(18,4)) AS min_stock_return_pct,
       CAST(round(max(ret), 4) AS DECIMAL(18,4)) AS max_stock_return_pct,
       CAST(round(avg(brent_price), 2) AS DECIMAL(18,2)) AS avg_brent_price,
       count(*) FILTER (WHERE hormuz_flag) AS hormuz_event_days
FROM impact GROUP BY top_event_category, sector"""

CHECK_REFERENCES_SQL = f"""WITH {_base()}
SELECT price_sk, 'ticker' AS missing, ticker_sk, date_sk FROM gold WHERE ticker_sk NOT IN (SELECT ticker_sk FROM ticker_dim)
UNION ALL
SELECT price_sk, 'date', ticker_sk, date_sk FROM gold WHERE date_sk NOT IN (SELECT date_sk FROM date_dim)"""

MISSING_PARTITIONS_SQL = f"""WITH {_base()},
m AS (SELECT full_date AS trade_date FROM date_dim
      WHERE is_us_trading_day AND full_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
        AND full_date NOT IN (SELECT trade_date FROM gold))
SELECT trade_date, row_number() OVER (ORDER BY trade_date) <= 10 AS example FROM m"""

CHECK_CONSTRAINTS_SQL = f"""WITH {_base()}
SELECT 'instruments' AS table_name, 'ticker_not_null' AS rule, count(*) FILTER (WHERE ticker IS NULL) AS violations FROM instruments
UNION ALL SELECT 'instruments', 'is_benchmark_not_null', count(*) FILTER (WHERE is_benchmark IS NULL) FROM instruments
UNION ALL SELECT 'instruments', 'valid_from_not_null', count(*) FILTER (WHERE valid_from IS NULL) FROM instruments
UNION ALL SELECT 'date_dimension', c || '_not_null', 0 FROM (SELECT unnest(['date_sk', 'full_date', 'year', 'quarter',
  'month', 'month_name', 'day', 'day_of_week', 'day_name', 'week_of_year', 'is_weekend', 'is_us_holiday',
  'is_us_trading_day', 'fiscal_year']) AS c)
UNION ALL SELECT 'date_dimension', 'quarter_range', count(*) FILTER (WHERE quarter NOT BETWEEN 1 AND 4) FROM date_dim
UNION ALL SELECT 'date_dimension', 'month_range', count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) FROM date_dim
UNION ALL SELECT 'date_dimension', 'day_range', count(*) FILTER (WHERE day NOT BETWEEN 1 AND 31) FROM date_dim
UNION ALL SELECT 'date_dimension', 'day_of_week_range', count(*) FILTER (WHERE day_of_week NOT BETWEEN 0 AND 6) FROM date_dim
UNION ALL SELECT 'date_dimension', 'week_of_year_range', count(*) FILTER (WHERE week_of_year NOT BETWEEN 1 AND 53) FROM date_dim
UNION ALL SELECT 'price_fact', 'ticker_sk_not_null', count(*) FILTER (WHERE ticker_sk IS NULL) FROM gold
UNION ALL SELECT 'price_fact', 'date_sk_not_null', count(*) FILTER (WHERE date_sk IS NULL) FROM gold
UNION ALL SELECT 'price_fact', 'trade_date_not_null', count(*) FILTER (WHERE trade_date IS NULL) FROM gold
UNION ALL SELECT 'price_fact', 'source_not_null', count(*) FILTER (WHERE source IS NULL) FROM gold"""

CHECK_UNIQUE_SQL = f"""WITH {_base()}
SELECT 'instruments' AS table_name, 'ticker_sk' AS key_name, CAST(ticker_sk AS VARCHAR) AS key_value, count(*) AS rows
FROM instruments WHERE ticker_sk IS NOT NULL GROUP BY ticker_sk HAVING count(*) > 1
UNION ALL
SELECT 'instruments', 'ticker,valid_from', ticker || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S'), count(*)
FROM instruments WHERE ticker IS NOT NULL AND valid_from IS NOT NULL GROUP BY ticker, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'date_dimension', 'date_sk', CAST(date_sk AS VARCHAR), count(*) FROM date_dim GROUP BY date_sk HAVING count(*) > 1
UNION ALL
SELECT 'date_dimension', 'full_date', CAST(full_date AS VARCHAR), count(*) FROM date_dim GROUP BY full_date HAVING count(*) > 1
UNION ALL
SELECT 'price_fact', 'price_sk', CAST(price_sk AS VARCHAR), count(*) FROM gold GROUP BY price_sk HAVING count(*) > 1
UNION ALL
SELECT 'price_fact', 'ticker_sk,trade_date', CAST(ticker_sk AS VARCHAR) || '|' || CAST(trade_date AS VARCHAR), count(*)
FROM gold GROUP BY ticker_sk, trade_date HAVING count(*) > 1"""


EVENT_ABNORMAL_RETURNS_SQL = f"""WITH {_base()},
ab AS (
  SELECT s.ticker, s.full_date, t.is_benchmark,
         CAST(s.log_return - b.log_return AS DECIMAL(18,8)) AS abnormal
  FROM star s JOIN ticker_dim t ON t.ticker_sk = s.ticker_sk
  LEFT JOIN (SELECT full_date, log_return FROM star WHERE ticker = 'BRDX') b ON b.full_date = s.full_date
),
w AS (
  SELECT *, lag(abnormal, 2) OVER x AS m2, lag(abnormal, 1) OVER x AS m1,
         lead(abnormal, 1) OVER x AS p1, lead(abnormal, 2) OVER x AS p2
  FROM ab WINDOW x AS (PARTITION BY ticker ORDER BY full_date)
)
SELECT c.event_date, w.ticker, c.max_severity, w.m2 AS abnormal_minus2d, w.m1 AS abnormal_minus1d,
       w.abnormal AS abnormal_0d, w.p1 AS abnormal_1d, w.p2 AS abnormal_2d,
       CAST(w.m2 + w.m1 + w.abnormal + w.p1 + w.p2 AS DECIMAL(18,8)) AS car_5d
FROM conflict c JOIN w ON w.full_date = c.event_date
WHERE c.max_severity >= 3 AND NOT coalesce(w.is_benchmark, false)
ORDER BY c.event_date, w.ticker"""

# Per trade date, topic and folder day: the landing that counts, among those landed before the date or among all.
_COUNTED = """SELECT t.trade_date, count(e.severity) AS events, max(e.severity) AS severity
  FROM (SELECT d.trade_date, x.events, row_number() OVER (PARTITION BY d.trade_date, x.topic, x.event_date ORDER BY x.landed_at DESC, x.doc_id DESC) AS rn
        FROM dates d JOIN event_days x ON TRY_CAST(x.event_date AS DATE) BETWEEN d.trade_date - 14 AND d.trade_date - 1 {known}) t,
       unnest(t.events) AS u(e)
  WHERE t.rn = 1 AND e.severity > 1 AND e.date_confidence IS DISTINCT FROM 'approximate' GROUP BY t.trade_date"""

BACKTEST_SIGNALS_SQL = f"""WITH {_base()},
rows AS (SELECT ticker, full_date AS trade_date, log_return AS stock_log_return FROM star WHERE full_date BETWEEN DATE '2025-01-01' AND DATE '2027-01-01'),
dates AS (SELECT DISTINCT trade_date FROM rows),
known AS ({_COUNTED.format(known="AND x.landed_at < CAST(d.trade_date AS TIMESTAMP)::TIMESTAMPTZ")}),
final AS ({_COUNTED.format(known="")}),
brent AS (
  SELECT d.trade_date, t.price, row_number() OVER (PARTITION BY d.trade_date ORDER BY t.period DESC, t.ingest_date DESC, t.price) AS rn
  FROM dates d JOIN typed t ON t.ingest_date < d.trade_date AND t.period < d.trade_date
  WHERE t.oil_type = 'Brent' AND t.price IS NOT NULL AND t.period >= DATE '2025-01-01'
)
SELECT r.ticker, r.trade_date, r.stock_log_return, coalesce(k.events, 0) AS known_events, coalesce(k.severity, 0) AS known_max_severity,
       coalesce(f.events, 0) AS final_events, b.price AS known_brent
FROM rows r LEFT JOIN known k ON k.trade_date = r.trade_date LEFT JOIN final f ON f.trade_date = r.trade_date
LEFT JOIN brent b ON b.trade_date = r.trade_date AND b.rn = 1"""

CONFLICT_EPISODES_SQL = f"""WITH {EVENTS_CTE}, {OIL_FACT_CTE},
days AS (SELECT topic, day, count(*) AS events, max(severity) AS severity FROM sig WHERE day IS NOT NULL GROUP BY topic, day),
firsts AS (SELECT topic, day FROM days d WHERE NOT EXISTS (SELECT 1 FROM days p WHERE p.topic = d.topic AND p.day BETWEEN d.day - 7 AND d.day - 1)),
placed AS (SELECT *, (SELECT max(f.day) FROM firsts f WHERE f.topic = days.topic AND f.day <= days.day) AS first_day FROM days),
episodes AS (
  SELECT topic, first_day, max(day) AS last_day, count(*) AS conflict_days, CAST(sum(events) AS BIGINT) AS events, max(severity) AS max_severity
  FROM placed GROUP BY topic, first_day
),
priced AS (
  SELECT *, (SELECT arg_max(price, trade_date) FROM oil_fact o WHERE oil_type = 'Brent' AND trade_date < first_day) AS brent_before,
         (SELECT arg_min(price, trade_date) FROM oil_fact o WHERE oil_type = 'Brent' AND trade_date > last_day) AS brent_after
  FROM episodes
)
SELECT *, CAST({pct('brent_after', 'brent_before')} AS DECIMAL(18,4)) AS brent_change_pct FROM priced"""

STOCK_OIL_SENSITIVITY_SQL = f"""WITH {_base()},
pairs AS (
  SELECT s.ticker, coalesce(c.max_severity, CAST(0 AS TINYINT)) AS max_severity, CAST(o.pct_change_minus1d AS DOUBLE) AS x, CAST(s.log_return * 100 AS DOUBLE) AS y
  FROM star s JOIN oil_changes o ON o.oil_type = 'Brent' AND o.trade_date = s.full_date LEFT JOIN conflict c ON c.event_date = s.full_date
  WHERE s.full_date BETWEEN DATE '2025-01-01' AND DATE '2027-01-01' AND x IS NOT NULL AND y IS NOT NULL
)
SELECT ticker, max_severity, count(*) AS days, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM pairs GROUP BY ticker, max_severity"""
