"""SQL statements of what the queries return, over the landed tables registered as views.

They are written in DuckDB's SQL dialect from the query definitions, independently of the
DataFrame code; the tests compare both results row by row.
"""

from tidemark.plans import calendar_sql, events_sql, marts_sql, oil_sql, prices_sql

ORACLE_SQL = {
    "price_snapshot_bars": prices_sql.PRICE_SNAPSHOT_BARS_SQL,
    "price_log_returns": prices_sql.PRICE_LOG_RETURNS_SQL,
    "price_latest_snapshot": prices_sql.PRICE_LATEST_SNAPSHOT_SQL,
    "price_silver_build": prices_sql.PRICE_SILVER_BUILD_SQL,
    "price_gold_build": prices_sql.PRICE_GOLD_BUILD_SQL,
    "price_refresh": prices_sql.PRICE_GOLD_BUILD_SQL,
    "unknown_ticker_rejects": prices_sql.UNKNOWN_TICKER_REJECTS_SQL,
    "snapshot_replacements": prices_sql.SNAPSHOT_REPLACEMENTS_SQL,
    "price_revision_audit": prices_sql.PRICE_REVISION_AUDIT_SQL,
    "subsector_daily_returns": prices_sql.SUBSECTOR_DAILY_RETURNS_SQL,
    "price_return_index": prices_sql.PRICE_RETURN_INDEX_SQL,
    "price_overflow_report": prices_sql.PRICE_OVERFLOW_REPORT_SQL,
    "resolve_date_keys": prices_sql.RESOLVE_DATE_KEYS_SQL,
    "oil_records_typed": oil_sql.OIL_RECORDS_TYPED_SQL,
    "oil_fact": oil_sql.OIL_FACT_SQL,
    "oil_latest_brent": oil_sql.OIL_LATEST_BRENT_SQL,
    "oil_direct_load": oil_sql.OIL_DIRECT_LOAD_SQL,
    "oil_landing_revisions": oil_sql.OIL_LANDING_REVISIONS_SQL,
    "oil_pct_change_window": oil_sql.OIL_PCT_CHANGE_WINDOW_SQL,
    "oil_refresh": oil_sql.OIL_FACT_SQL,
    "trading_calendar": calendar_sql.TRADING_CALENDAR_SQL,
    "date_dimension": calendar_sql.DATE_DIMENSION_SQL,
    "date_dimension_seed": calendar_sql.DATE_DIMENSION_SQL,
    "ticker_dimension": calendar_sql.TICKER_DIMENSION_SQL,
    "conform_schema": calendar_sql.CONFORM_SCHEMA_SQL,
    "ticker_dimension_export": calendar_sql.TICKER_DIMENSION_SQL,
    "check_counts": calendar_sql.CHECK_COUNTS_SQL,
    "price_star": marts_sql.PRICE_STAR_SQL,
    "stock_return_window": marts_sql.STOCK_RETURN_WINDOW_SQL,
    "return_stats": marts_sql.RETURN_STATS_SQL,
    "attach_oil": marts_sql.ATTACH_OIL_SQL,
    "attach_event_signals": marts_sql.ATTACH_EVENT_SIGNALS_SQL,
    "event_day_prices": marts_sql.EVENT_DAY_PRICES_SQL,
    "mart_daily_signals": marts_sql.MART_DAILY_SIGNALS_SQL,
    "mart_event_study": marts_sql.MART_EVENT_STUDY_SQL,
    "mart_category_impact": marts_sql.MART_CATEGORY_IMPACT_SQL,
    "sector_category_impact": marts_sql.SECTOR_CATEGORY_IMPACT_SQL,
    "check_references": marts_sql.CHECK_REFERENCES_SQL,
    "missing_partitions": marts_sql.MISSING_PARTITIONS_SQL,
    "event_abnormal_returns": marts_sql.EVENT_ABNORMAL_RETURNS_SQL,
    "backtest_signals": marts_sql.BACKTEST_SIGNALS_SQL,
    "conflict_episodes": marts_sql.CONFLICT_EPISODES_SQL,
    "stock_oil_sensitivity": marts_sql.STOCK_OIL_SENSITIVITY_SQL,
    "check_constraints": marts_sql.CHECK_CONSTRAINTS_SQL,
    "check_unique": marts_sql.CHECK_UNIQUE_SQL,
    "price_snapshot_report": prices_sql.PRICE_SNAPSHOT_REPORT_SQL,
    "read_gold_days": prices_sql.READ_GOLD_DAYS_SQL,
    "price_calendar_gaps": prices_sql.PRICE_CALENDAR_GAPS_SQL,
    "event_transform": events_sql.EVENT_TRANSFORM_SQL,
    "event_days_read": events_sql.EVENT_DAYS_READ_SQL,
    "event_significant": events_sql.EVENT_SIGNIFICANT_SQL,
    "event_keyword_flags": events_sql.EVENT_KEYWORD_FLAGS_SQL,
    "event_daily_stats": events_sql.EVENT_DAILY_STATS_SQL,
    "event_category_pivot": events_sql.EVENT_CATEGORY_PIVOT_SQL,
    "event_top_event": events_sql.EVENT_TOP_EVENT_SQL,
    "conflict_daily": events_sql.CONFLICT_DAILY_SQL,
    "fill_quiet_days": events_sql.FILL_QUIET_DAYS_SQL,
    "event_silver": events_sql.EVENT_SILVER_SQL,
    "event_date_drift": events_sql.EVENT_DATE_DRIFT_SQL,
    "layer_report": events_sql.LAYER_REPORT_SQL,
    "run_window": events_sql.RUN_WINDOW_SQL,
    "period_spine": events_sql.PERIOD_SPINE_SQL,
    "week_windows": events_sql.WEEK_WINDOWS_SQL,
}
