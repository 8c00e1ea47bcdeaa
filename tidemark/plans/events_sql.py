"""SQL statements of what the event queries return (DuckDB dialect, landed tables as views)."""

ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

# Newest landing per topic and folder day, exploded to one row per event.
EVENTS_CTE = f"""
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, event_date ORDER BY landed_at DESC, doc_id DESC) AS rn
    FROM event_days) WHERE rn = 1
),
ev AS (
  SELECT doc_id, topic,
         CASE WHEN regexp_full_match(event_date, {ISO}) THEN TRY_CAST(event_date AS DATE) END AS day,
         event_count, CAST(pos - 1 AS INTEGER) AS event_pos,
         e.event_date AS own_date, e.event_category, e.event_summary, e.severity, e.date_confidence,
         e.actors, e.location, e.description, e.source_hint, e.url_hash, e.ingest_period,
         (contains(lower(coalesce(e.location, '')), 'hormuz') OR contains(lower(coalesce(e.location, '')), 'strait')
          OR contains(lower(coalesce(e.location, '')), 'persian gulf') OR contains(lower(coalesce(e.location, '')), 'red sea')
          OR contains(lower(coalesce(e.event_summary, '')), 'hormuz') OR contains(lower(coalesce(e.event_summary, '')), 'strait')
          OR contains(lower(coalesce(e.event_summary, '')), 'persian gulf')
          OR contains(lower(coalesce(e.event_summary, '')), 'red sea')) AS flag
  FROM (SELECT *, unnest(events) AS e, generate_subscripts(events, 1) AS pos FROM docs)
),
sig AS (
  SELECT * FROM ev WHERE date_confidence IS DISTINCT FROM 'approximate' AND severity > 1
)"""

EVENT_DAYS_READ_SQL = f"""WITH {EVENTS_CTE}
SELECT topic, day, doc_id, event_pos, event_count, own_date AS event_date, event_category, event_summary,
       severity, date_confidence, actors, location FROM ev"""

EVENT_SIGNIFICANT_SQL = f"""WITH {EVENTS_CTE}
SELECT doc_id, event_pos, day, event_category, severity, date_confidence FROM sig"""

EVENT_KEYWORD_FLAGS_SQL = f"WITH {EVENTS_CTE} SELECT doc_id, event_pos, day, flag FROM ev"

EVENT_DAILY_STATS_SQL = f"""WITH {EVENTS_CTE}
SELECT day, count(*) AS event_count, max(severity) AS max_severity, round_even(avg(severity), 2) AS avg_severity,
       count(*) > 0 AS has_conflict, bool_or(flag) AS hormuz_flag,
       count(*) FILTER (WHERE date_confidence = 'approximate') AS approximate_count
FROM ev WHERE day IS NOT NULL GROUP BY day"""

PIVOT_COLUMNS = """
       count(*) FILTER (WHERE event_category = 'military_conflict') AS military_count,
       count(*) FILTER (WHERE event_category = 'sanctions') AS sanctions_count,
       count(*) FILTER (WHERE event_category = 'security_incidents') AS security_count,
       count(*) FILTER (WHERE event_category = 'nuclear_diplomacy') AS nuclear_count,
       count(*) FILTER (WHERE event_category = 'diplomatic_shifts') AS diplomatic_count,
       coalesce(max(severity) FILTER (WHERE event_category = 'military_conflict'), 0) AS military_max_sev,
       coalesce(max(severity) FILTER (WHERE event_category = 'sanctions'), 0) AS sanctions_max_sev,
       coalesce(max(severity) FILTER (WHERE event_category = 'security_incidents'), 0) AS security_max_sev,
       coalesce(max(severity) FILTER (WHERE event_category = 'nuclear_diplomacy'), 0) AS nuclear_max_sev,
       coalesce(max(severity) FILTER (WHERE event_category = 'diplomatic_shifts'), 0) AS diplomatic_max_sev"""

EVENT_CATEGORY_PIVOT_SQL = f"""WITH {EVENTS_CTE}
SELECT day, {PIVOT_COLUMNS} FROM sig WHERE day IS NOT NULL GROUP BY day"""

CATEGORY_SK = """CASE {c} WHEN 'military_conflict' THEN 1 WHEN 'sanctions' THEN 2 WHEN 'security_incidents' THEN 3
                 WHEN 'nuclear_diplomacy' THEN 4 WHEN 'diplomatic_shifts' THEN 5 END"""

TOP_CTE = f""",
top AS (
  SELECT day, event_summary, event_category, max_sev FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY severity DESC, topic ASC, event_pos ASC) AS rn,
           max(severity) OVER (PARTITION BY day) AS max_sev
    FROM sig WHERE day IS NOT NULL) WHERE rn = 1
)"""

EVENT_TOP_EVENT_SQL = f"""WITH {EVENTS_CTE} {TOP_CTE}
SELECT day, coalesce(event_summary, '') AS top_event_summary, coalesce(event_category, '') AS top_event_category,
       CAST({CATEGORY_SK.format(c='event_category')} AS TINYINT) AS category_sk, CAST(max_sev AS TINYINT) AS severity_sk
FROM top"""


def conflict_daily_cte(start: str = "2025-01-01", end: str = "2026-12-31", events_cte: str = EVENTS_CTE) -> str:
    """CTEs ending in ``conflict`` (the daily conflict fact over ``[start, end]``)."""
    return f"""{events_cte} {TOP_CTE},
day_agg AS (
  SELECT day, count(*) AS event_count, max(severity) AS max_severity, round_even(avg(severity), 2) AS avg_severity,
         bool_or(flag) AS hormuz_flag, {PIVOT_COLUMNS}
  FROM sig WHERE day BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY day
),
spine AS (SELECT CAST(d AS DATE) AS event_date FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) g(d)),
conflict AS (
  SELECT s.event_date, coalesce(a.event_count, 0) AS event_count,
         CAST(coalesce(a.max_severity, 0) AS TINYINT) AS max_severity,
         CAST(coalesce(a.avg_severity, 0.0) AS DOUBLE) AS avg_severity, a.day IS NOT NULL AS has_conflict,
         CASE WHEN a.day IS NULL THEN '' ELSE coalesce(t.event_summary, '') END AS top_event_summary,
         CASE WHEN a.day IS NULL THEN '' ELSE coalesce(t.event_category, '') END AS top_event_category,
         CAST({CATEGORY_SK.format(c='t.event_category')} AS TINYINT) AS category_sk,
         CAST(a.max_severity AS TINYINT) AS severity_sk,
         coalesce(a.sanctions_count, 0) AS sanctions_count, coalesce(a.military_count, 0) AS military_count,
         coalesce(a.security_count, 0) AS security_count, coalesce(a.nuclear_count, 0) AS nuclear_count,
         coalesce(a.diplomatic_count, 0) AS diplomatic_count,
         CAST(coalesce(a.sanctions_max_sev, 0) AS TINYINT) AS sanctions_max_sev,
         CAST(coalesce(a.military_max_sev, 0) AS TINYINT) AS military_max_sev,
         CAST(coalesce(a.security_max_sev, 0) AS TINYINT) AS security_max_sev,
         CAST(coalesce(a.nuclear_max_sev, 0) AS TINYINT) AS nuclear_max_sev,
         CAST(coalesce(a.diplomatic_max_sev, 0) AS TINYINT) AS diplomatic_max_sev,
         coalesce(a.hormuz_flag, false) AS hormuz_flag, CAST(0 AS BIGINT) AS approximate_count
  FROM spine s LEFT JOIN day_agg a ON a.day = s.event_date LEFT JOIN top t ON t.day = s.event_date
)"""


CONFLICT_DAILY_SQL = f"WITH {conflict_daily_cte()} SELECT * FROM conflict"

FILL_QUIET_DAYS_SQL = f"""WITH {conflict_daily_cte()}
SELECT event_date, NOT has_conflict AS quiet, event_count, top_event_summary, category_sk FROM conflict"""

EVENT_SILVER_SQL = f"""WITH {EVENTS_CTE}
SELECT doc_id, event_pos, CAST(own_date AS DATE) AS event_date, coalesce(event_category, '') AS event_category,
       coalesce(event_summary, '') AS event_summary, coalesce(date_confidence, '') AS date_confidence,
       CAST(coalesce(severity, 0) AS TINYINT) AS severity,
       coalesce(CASE WHEN starts_with(ltrim(actors), '[') AND json_valid(actors) AND json_type(actors) = 'ARRAY'
                     THEN array_to_string(from_json(actors, '["VARCHAR"]'), ', ') END, actors, '') AS actors,
       coalesce(location, '') AS location, coalesce(description, '') AS description,
       coalesce(source_hint, '') AS source_hint, coalesce(url_hash, '') AS url_hash,
       coalesce(ingest_period, '') AS ingest_period,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month
FROM ev WHERE regexp_full_match(own_date, {ISO}) AND TRY_CAST(own_date AS DATE) IS NOT NULL"""

EVENT_DATE_DRIFT_SQL = f"""WITH {EVENTS_CTE},
own AS (SELECT *, CASE WHEN regexp_full_match(own_date, {ISO}) THEN TRY_CAST(own_date AS DATE) END AS od FROM ev)
SELECT topic, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS events,
       count(*) FILTER (WHERE od IS NOT NULL AND od <> day) AS other_day, count(*) FILTER (WHERE od IS NULL) AS unreadable
FROM own WHERE day IS NOT NULL GROUP BY ALL"""

LAYER_REPORT_SQL = f"""WITH {EVENTS_CTE},
months AS (SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) g(m)),
d AS (SELECT date_trunc('month', TRY_CAST(event_date AS DATE)) AS m, count(*) AS documents,
             sum(len(events)) AS events_in FROM docs GROUP BY 1),
s AS (SELECT date_trunc('month', day) AS m,
             count(*) FILTER (WHERE regexp_full_match(own_date, {ISO}) AND TRY_CAST(own_date AS DATE) IS NOT NULL) AS silver_rows
      FROM ev GROUP BY 1),
g AS (SELECT date_trunc('month', day) AS m, count(DISTINCT day) AS event_days FROM sig GROUP BY 1)
SELECT CAST(year(months.m) AS INTEGER) AS year, CAST(month(months.m) AS INTEGER) AS month,
       coalesce(d.documents, 0) AS documents, CAST(coalesce(d.events_in, 0) AS BIGINT) AS events_in,
       coalesce(s.silver_rows, 0) AS silver_rows,
       CAST(coalesce(d.events_in, 0) - coalesce(s.silver_rows, 0) AS BIGINT) AS dropped,
       CAST(day(last_day(months.m)) AS BIGINT) AS gold_days, coalesce(g.event_days, 0) AS event_days
FROM months LEFT JOIN d ON d.m = months.m LEFT JOIN s ON s.m = months.m LEFT JOIN g ON g.m = months.m"""

RUN_WINDOW_SQL = f"""
SELECT doc_id, topic, TRY_CAST(event_date AS DATE) AS event_date FROM event_days
WHERE regexp_full_match(event_date, {ISO})
  AND TRY_CAST(event_date AS DATE) BETWEEN DATE '2026-07-01' - INTERVAL 14 DAY AND DATE '2026-07-01' - INTERVAL 1 DAY"""

PERIOD_SPINE_SQL = f"""
WITH r AS (SELECT topic, min(TRY_CAST(event_date AS DATE)) AS lo, max(TRY_CAST(event_date AS DATE)) AS hi
           FROM event_days WHERE regexp_full_match(event_date, {ISO}) GROUP BY topic)
SELECT topic, CAST(d AS DATE) AS period_start FROM r, generate_series(r.lo, r.hi, INTERVAL 1 DAY) g(d)"""

WEEK_WINDOWS_SQL = """
WITH r AS (SELECT topic, min(window_start) AS lo, max(window_end) AS hi FROM model_replies GROUP BY topic)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY d) - 1 AS INTEGER) AS chunk_no,
       CAST(d AS DATE) AS chunk_start, least(CAST(d AS DATE) + 6, hi) AS chunk_end
FROM r, generate_series(r.lo, r.hi, INTERVAL 7 DAY) g(d)"""

EVENT_TRANSFORM_SQL = f"""WITH {conflict_daily_cte()}
SELECT event_date, event_count, max_severity, avg_severity, has_conflict, top_event_category, hormuz_flag
FROM conflict"""
