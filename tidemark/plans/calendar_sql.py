"""SQL statements of the calendar, date dimension and ticker dimension (DuckDB dialect)."""


def calendar_cte(start: str = "2025-01-01", end: str = "2030-12-31") -> str:
    """CTEs ending in ``date_dim`` (the 14-column date dimension of ``[start, end]``)."""
    y0, y1 = int(start[:4]) - 1, int(end[:4]) + 1
    return f"""
years AS (SELECT CAST(y AS INTEGER) AS y FROM range({y0}, {y1 + 1}) t(y)),
easter AS (
  SELECT y, make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INTEGER),
                         CAST((h + l - 7 * m + 114) % 31 + 1 AS INTEGER)) AS easter_day
  FROM (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM (
        SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM (
        SELECT *, (19 * a + b - d - g + 15) % 30 AS h FROM (
        SELECT y, y % 19 AS a, y // 100 AS b, (y // 100) // 4 AS d, (y // 100) % 4 AS e,
               ((y // 100) - ((y // 100) + 8) // 25 + 1) // 3 AS g, (y % 100) // 4 AS i, (y % 100) % 4 AS k
        FROM years))))
),
rule_years AS (
  SELECT r.*, years.y, easter.easter_day,
         TRY_CAST(printf('%04d-%02d-%02d', years.y, r.month, r.day_of_month) AS DATE) AS fixed_day,
         TRY_CAST(printf('%04d-%02d-01', years.y, r.month) AS DATE) AS month_first
  FROM holiday_rules r JOIN years ON years.y BETWEEN r.first_year AND coalesce(r.last_year, 9999)
  JOIN easter ON easter.y = years.y
  WHERE r.rule_kind <> 'one_off'
),
holidays AS (
  SELECT calendar,
         CASE WHEN observance = 'nearest_weekday' AND dayofweek(fixed_day) = 6 THEN fixed_day - 1
              WHEN observance = 'nearest_weekday' AND dayofweek(fixed_day) = 0 THEN fixed_day + 1
              ELSE fixed_day END AS d
  FROM rule_years WHERE rule_kind = 'fixed_date'
  UNION ALL
  SELECT calendar, d FROM (
    SELECT calendar, month, month_first + CAST((weekday - dayofweek(month_first) + 7) % 7 + 7 * (nth - 1) AS INTEGER) AS d
    FROM rule_years WHERE rule_kind = 'nth_weekday') WHERE month(d) = month
  UNION ALL
  SELECT calendar, CAST(last_day(month_first) - CAST((dayofweek(last_day(month_first)) - weekday + 7) % 7 AS INTEGER) AS DATE)
  FROM rule_years WHERE rule_kind = 'last_weekday'
  UNION ALL
  SELECT calendar, CAST(easter_day + offset_days AS DATE) FROM rule_years WHERE rule_kind = 'easter_offset'
  UNION ALL
  SELECT calendar, on_date FROM holiday_rules
  WHERE rule_kind = 'one_off' AND year(on_date) BETWEEN first_year AND coalesce(last_year, 9999)
),
flags AS (SELECT d, bool_or(calendar = 'exchange') AS exchange_closed, bool_or(calendar = 'federal') AS federal
          FROM holidays GROUP BY d),
trading_calendar AS (
  SELECT CAST(g.d AS DATE) AS full_date, dayofweek(g.d) IN (0, 6) AS is_weekend,
         coalesce(f.exchange_closed, false) AS exchange_closed,
         coalesce(f.federal, false) OR (dayofweek(g.d) NOT IN (0, 6) AND coalesce(f.exchange_closed, false)) AS is_us_holiday,
         dayofweek(g.d) NOT IN (0, 6) AND NOT coalesce(f.exchange_closed, false) AS is_us_trading_day
  FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) g(d) LEFT JOIN flags f ON f.d = CAST(g.d AS DATE)
),
date_dim AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_sk, full_date,
         CAST(year(full_date) AS SMALLINT) AS year, CAST(quarter(full_date) AS SMALLINT) AS quarter,
         CAST(month(full_date) AS SMALLINT) AS month, monthname(full_date) AS month_name,
         CAST(day(full_date) AS SMALLINT) AS day, CAST(dayofweek(full_date) AS SMALLINT) AS day_of_week,
         dayname(full_date) AS day_name, CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
         is_weekend, is_us_holiday, is_us_trading_day, CAST(year(full_date) AS SMALLINT) AS fiscal_year
  FROM trading_calendar
)"""


TRADING_CALENDAR_SQL = f"WITH {calendar_cte()} SELECT * FROM trading_calendar"
DATE_DIMENSION_SQL = f"WITH {calendar_cte()} SELECT * FROM date_dim"

TICKER_DIM_CTE = """
ticker_dim AS (
  SELECT ticker_sk, ticker, company_name, sector, subsector, country, exchange,
         coalesce(is_benchmark, false) AS is_benchmark, valid_from, valid_to
  FROM instruments
)"""

TICKER_DIMENSION_SQL = f"WITH {TICKER_DIM_CTE} SELECT * FROM ticker_dim"
CONFORM_SCHEMA_SQL = TICKER_DIMENSION_SQL

CHECK_COUNTS_SQL = f"""WITH {calendar_cte()}
SELECT 'trading_days' AS check_name, CAST(count(*) FILTER (WHERE is_us_trading_day) AS BIGINT) AS observed,
       CAST(1500 AS BIGINT) AS lower, CAST(1525 AS BIGINT) AS upper,
       count(*) FILTER (WHERE is_us_trading_day) BETWEEN 1500 AND 1525 AS passed FROM date_dim
UNION ALL
SELECT 'calendar_days', CAST(count(*) AS BIGINT), 2191, 2191, count(*) = 2191 FROM date_dim
UNION ALL
SELECT 'current_benchmarks', count(*) FILTER (WHERE is_benchmark AND valid_to IS NULL), 3, 3,
       count(*) FILTER (WHERE is_benchmark AND valid_to IS NULL) = 3 FROM instruments"""
