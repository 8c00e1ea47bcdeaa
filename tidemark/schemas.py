"""Declared schemas of every landed, refined and warehouse table (never inferred)."""

from pyspark.sql.types import (ArrayType, BooleanType, ByteType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, ShortType, StringType, StructField, StructType,
                               TimestampType)

PRICE = DecimalType(18, 6)
RETURN = DecimalType(18, 8)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


BAR = _s(("date", StringType()), ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
         ("close", DoubleType()), ("adj_close", DoubleType()), ("volume", DoubleType()),
         ("dividends", DoubleType()), ("stock_splits", DoubleType()))

SNAPSHOT_META = _s(("symbol", StringType()), ("ingest_date", StringType()), ("start_date", StringType()),
                   ("source", StringType()), ("row_count", IntegerType()))

PRICE_SNAPSHOTS = _s(("snapshot_id", LongType()), ("symbol", StringType()), ("ingest_date", StringType()),
                     ("landed_at", TimestampType()), ("meta", SNAPSHOT_META), ("rows", ArrayType(BAR)))

PRICE_BACKFILLS = _s(("backfill_id", LongType()), ("symbol", StringType()), ("landed_at", TimestampType()),
                     ("rows", PRICE_SNAPSHOTS["rows"].dataType))

INSTRUMENTS = _s(("ticker_sk", LongType()), ("ticker", StringType()), ("company_name", StringType()),
                 ("sector", StringType()), ("subsector", StringType()), ("country", StringType()),
                 ("exchange", StringType()), ("is_benchmark", BooleanType()),
                 ("valid_from", TimestampType()), ("valid_to", TimestampType()))

INSTRUMENT_CHANGES = _s(("change_id", LongType()), ("ticker", StringType()), ("changed_at", TimestampType()),
                        ("received_at", TimestampType()), ("company_name", StringType()),
                        ("sector", StringType()), ("subsector", StringType()), ("country", StringType()),
                        ("exchange", StringType()))

OIL_RECORDS = _s(("ingest_date", StringType()), ("period", StringType()), ("product", StringType()),
                 ("product_name", StringType()), ("area", StringType()), ("value", StringType()),
                 ("units", StringType()))

REPLY_PART = _s(("text", StringType()))
REPLY_CANDIDATE = _s(("content", _s(("role", StringType()), ("parts", ArrayType(REPLY_PART)))),
                     ("finish_reason", StringType()))
MODEL_REPLIES = _s(("reply_id", LongType()), ("topic", StringType()), ("window_start", DateType()),
                   ("window_end", DateType()), ("requested_at", TimestampType()),
                   ("http_status", IntegerType()), ("candidates", ArrayType(REPLY_CANDIDATE)))

LANDED_EVENT = _s(("event_date", StringType()), ("event_category", StringType()),
                  ("event_summary", StringType()), ("severity", IntegerType()),
                  ("date_confidence", StringType()), ("actors", StringType()), ("location", StringType()),
                  ("description", StringType()), ("source_hint", StringType()), ("url_hash", StringType()),
                  ("ingest_period", StringType()))
EVENT_DAYS = _s(("doc_id", LongType()), ("topic", StringType()), ("event_date", StringType()),
                ("landed_at", TimestampType()), ("event_count", IntegerType()),
                ("events", ArrayType(LANDED_EVENT)))

HOLIDAY_RULES = _s(("rule_id", LongType()), ("calendar", StringType()), ("holiday_name", StringType()),
                   ("rule_kind", StringType()), ("month", IntegerType()), ("day_of_month", IntegerType()),
                   ("weekday", IntegerType()), ("nth", IntegerType()), ("offset_days", IntegerType()),
                   ("observance", StringType()), ("first_year", IntegerType()), ("last_year", IntegerType()),
                   ("on_date", DateType()))

LANDED = {
    "price_snapshots": PRICE_SNAPSHOTS,
    "price_backfills": PRICE_BACKFILLS,
    "instruments": INSTRUMENTS,
    "instrument_changes": INSTRUMENT_CHANGES,
    "oil_records": OIL_RECORDS,
    "model_replies": MODEL_REPLIES,
    "event_days": EVENT_DAYS,
    "holiday_rules": HOLIDAY_RULES,
}

DATE_DIMENSION = _s(("date_sk", IntegerType()), ("full_date", DateType()), ("year", ShortType()),
                    ("quarter", ShortType()), ("month", ShortType()), ("month_name", StringType()),
                    ("day", ShortType()), ("day_of_week", ShortType()), ("day_name", StringType()),
                    ("week_of_year", ShortType()), ("is_weekend", BooleanType()),
                    ("is_us_holiday", BooleanType()), ("is_us_trading_day", BooleanType()),
                    ("fiscal_year", ShortType()))

TICKER_DIMENSION = INSTRUMENTS

PRICE_FACT = _s(("price_sk", LongType()), ("ticker_sk", LongType()), ("date_sk", IntegerType()),
                ("trade_date", DateType()), ("open", PRICE), ("high", PRICE), ("low", PRICE),
                ("close", PRICE), ("adj_close", PRICE), ("volume", LongType()), ("log_return", RETURN),
                ("source", StringType()))

OIL_FACT = _s(("date_sk", IntegerType()), ("oil_type", StringType()), ("trade_date", DateType()),
              ("price", PRICE))

CONFLICT_DAILY = _s(("event_date", DateType()), ("event_count", LongType()), ("max_severity", ByteType()),
                    ("avg_severity", DoubleType()), ("has_conflict", BooleanType()),
                    ("top_event_summary", StringType()), ("top_event_category", StringType()),
                    ("category_sk", ByteType()), ("severity_sk", ByteType()),
                    ("sanctions_count", LongType()), ("military_count", LongType()),
                    ("security_count", LongType()), ("nuclear_count", LongType()),
                    ("diplomatic_count", LongType()), ("sanctions_max_sev", ByteType()),
                    ("military_max_sev", ByteType()), ("security_max_sev", ByteType()),
                    ("nuclear_max_sev", ByteType()), ("diplomatic_max_sev", ByteType()),
                    ("hormuz_flag", BooleanType()), ("approximate_count", LongType()))
