"""SQL statements of what the oil queries return (DuckDB dialect, landed tables as views)."""


# What oil_records_typed returns, stated in SQL over the landed ``oil_records`` table.
OIL_RECORDS_TYPED_SQL = """
SELECT
  CASE WHEN regexp_full_match(ingest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ingest_date AS DATE) END AS ingest_date,
  CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(period AS DATE) END AS period,
  product,
  CASE product WHEN 'EPCBRENT' THEN 'Brent' WHEN 'EPCWTI' THEN 'WTI' END AS oil_type,
  CAST(round_even(TRY_CAST(trim(value) AS DECIMAL(38,12)), 6) AS DECIMAL(18,6)) AS price
FROM oil_records
"""

# What oil_fact returns: newest landing per (period, oil type), smallest price on a tie.
OIL_FACT_SQL = """
WITH typed AS (
  SELECT TRY_CAST(ingest_date AS DATE) AS ingest_date, TRY_CAST(period AS DATE) AS period,
         CASE product WHEN 'EPCBRENT' THEN 'Brent' WHEN 'EPCWTI' THEN 'WTI' END AS oil_type,
         CAST(round_even(TRY_CAST(trim(value) AS DECIMAL(38,12)), 6) AS DECIMAL(18,6)) AS price
  FROM oil_records
  WHERE regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, oil_type ORDER BY ingest_date DESC, price ASC) AS rn
  FROM typed
  WHERE oil_type IS NOT NULL AND price IS NOT NULL AND period >= DATE '2025-01-01'
)
SELECT CAST(strftime(period, '%Y%m%d') AS INTEGER) AS date_sk, oil_type, period AS trade_date, price
FROM ranked WHERE rn = 1
"""

TYPED_CTE = """
typed AS (
  SELECT CASE WHEN regexp_full_match(ingest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ingest_date AS DATE) END AS ingest_date,
         CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(period AS DATE) END AS period,
         product,
         CASE product WHEN 'EPCBRENT' THEN 'Brent' WHEN 'EPCWTI' THEN 'WTI' END AS oil_type,
         CAST(round_even(TRY_CAST(trim(value) AS DECIMAL(38,12)), 6) AS DECIMAL(18,6)) AS price
  FROM oil_records
)"""

OIL_FACT_CTE = TYPED_CTE + """,
oil_fact AS (
  SELECT CAST(strftime(period, '%Y%m%d') AS INTEGER) AS date_sk, oil_type, period AS trade_date, price FROM (
    SELECT *, row_number() OVER (PARTITION BY period, oil_type ORDER BY ingest_date DESC, price ASC) AS rn
    FROM typed WHERE oil_type IS NOT NULL AND price IS NOT NULL AND period >= DATE '2025-01-01') WHERE rn = 1
)"""

OIL_LATEST_BRENT_SQL = f"""WITH {TYPED_CTE},
per AS (
  SELECT period, (SELECT t2.price FROM typed t2 WHERE t2.product = 'EPCBRENT' AND t2.period = t.period
                  AND t2.price IS NOT NULL ORDER BY t2.ingest_date, t2.price LIMIT 1) AS price
  FROM (SELECT DISTINCT period FROM typed WHERE product = 'EPCBRENT' AND period IS NOT NULL) t
)
SELECT period, price FROM per ORDER BY period DESC LIMIT 100"""

OIL_DIRECT_LOAD_SQL = f"""WITH {TYPED_CTE},
offered AS (
  SELECT * FROM (
    SELECT *, dense_rank() OVER (PARTITION BY ingest_date ORDER BY period DESC) AS rk
    FROM typed WHERE product = 'EPCBRENT' AND period IS NOT NULL AND price IS NOT NULL) WHERE rk <= 100
)
SELECT period AS date, price, ingest_date AS inserted_by FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY ingest_date, price) AS rn FROM offered) WHERE rn = 1"""

OIL_LANDING_REVISIONS_SQL = f"""WITH {TYPED_CTE},
t AS (SELECT DISTINCT product, period, ingest_date, price FROM typed WHERE period IS NOT NULL AND price IS NOT NULL)
SELECT product, period, count(DISTINCT ingest_date) AS landings, count(DISTINCT price) AS "values",
       arg_min(price, (ingest_date, price)) AS first_price,
       (SELECT min(t2.price) FROM t t2 WHERE t2.product = t.product AND t2.period = t.period
          AND t2.ingest_date = max(t.ingest_date)) AS last_price
FROM t GROUP BY product, period HAVING count(DISTINCT price) >= 2"""


def pct(new: str, base: str) -> str:
    """Percent change rounded half away from zero to 4 places, in exact integer arithmetic."""
    n = f"(CAST(({new} - {base}) * 1000000 AS HUGEINT) * 100)"
    d = f"CAST({base} * 1000000 AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 OR {new} IS NULL OR {base} IS NULL THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * 10000 + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) "
            f"/ 10000 END")


def oil_change_cte() -> str:
    from tidemark.plans.calendar_sql import calendar_cte
    return f"""{calendar_cte()}, {OIL_FACT_CTE},
oil_lags AS (
  SELECT o.*, lag(price, 2) OVER w AS p_m2, lag(price, 1) OVER w AS p_m1,
         lead(price, 1) OVER w AS p_p1, lead(price, 2) OVER w AS p_p2
  FROM oil_fact o JOIN date_dim d ON d.date_sk = o.date_sk
  WINDOW w AS (PARTITION BY oil_type ORDER BY trade_date)
),
oil_changes AS (
  SELECT oil_type, trade_date, date_sk, price,
         CAST({pct('price', 'p_m2')} AS DECIMAL(18,4)) AS pct_change_minus2d,
         CAST({pct('price', 'p_m1')} AS DECIMAL(18,4)) AS pct_change_minus1d,
         CAST({pct('p_p1', 'price')} AS DECIMAL(18,4)) AS pct_change_1d,
         CAST({pct('p_p2', 'price')} AS DECIMAL(18,4)) AS pct_change_2d
  FROM oil_lags
)"""


OIL_PCT_CHANGE_WINDOW_SQL = f"""WITH {oil_change_cte()}
SELECT oil_type, trade_date, price, pct_change_minus2d, pct_change_minus1d, pct_change_1d, pct_change_2d
FROM oil_changes"""
