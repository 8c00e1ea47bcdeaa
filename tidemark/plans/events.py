"""Named event queries: landed event days, model replies and the daily conflict fact."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.columns import iso_date
from tidemark.operators import calendar, events, replies
from tidemark.plans import event_jobs, inputs
from tidemark.session import workspace
from tidemark.sources.tables import read_table


def _events(spark, root, start=None, end=None) -> DataFrame:
    return events.landed_events(inputs.lake(spark, root).event_days, start, end)


def event_days_read(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Events of the newest landing of each topic and day, in list order."""
    return _events(spark, root, start, end).select(
        "topic", "day", "doc_id", "event_pos", "event_count", "event_date", "event_category", "event_summary",
        "severity", "date_confidence", "actors", "location")


def unreadable_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that cannot be read as a day of events (reported, never taken as quiet)."""
    ed = inputs.lake(spark, root).event_days
    return ed.where(iso_date("event_date").isNull() | F.col("events").isNull()).select(
        "doc_id", "topic", "event_date", "landed_at")


def event_significant(spark: SparkSession, root: str) -> DataFrame:
    """Events that are not of approximate date and have severity above 1."""
    return events.significant_events(_events(spark, root)).select(
        "doc_id", "event_pos", "day", "event_category", "severity", "date_confidence")


def event_keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every landed event with its watched-waterway flag."""
    return _events(spark, root).select("doc_id", "event_pos", "day", events.keyword_flag().alias("flag"))


def event_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per folder day, statistics of all landed events."""
    return events.daily_stats(_events(spark, root)).select(
        "day", "event_count", "max_severity", "avg_severity", "has_conflict", "hormuz_flag", "approximate_count")


def event_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per folder day, significant-event counts and maximum severity per category."""
    return events.category_pivot(_events(spark, root)).select(
        "day", "military_count", "sanctions_count", "security_count", "nuclear_count", "diplomatic_count",
        "military_max_sev", "sanctions_max_sev", "security_max_sev", "nuclear_max_sev", "diplomatic_max_sev")


def event_top_event(spark: SparkSession, root: str) -> DataFrame:
    """Per folder day, the most severe significant event."""
    return events.top_event(_events(spark, root))


def conflict_daily(spark: SparkSession, root: str, start=events.DEFAULT_START, end=events.DEFAULT_END) -> DataFrame:
    """The daily conflict fact over a range of days."""
    return inputs.conflict(spark, root, start, end)


def fill_quiet_days(spark: SparkSession, root: str, start=events.DEFAULT_START, end=events.DEFAULT_END) -> DataFrame:
    """Every day of the range, quiet days filled with defaults."""
    return events.fill_quiet_days(spark, _events(spark, root, start, end), start, end)


def event_silver(spark: SparkSession, root: str, lake_root: str | None = None, report: list | None = None
                 ) -> DataFrame:
    """Silver events of every landed month, written by month; returns the rows written.

    When ``report`` is a list, the per-month rows in, out and dropped are appended to it.
    """
    lk = inputs.lake(spark, root)
    path = f"{lake_root or workspace(spark, 'event-lake')}/silver"
    landed = lk.event_days.select(iso_date("event_date").alias("day")).where(F.col("day").isNotNull())
    months = [tuple(r) for r in landed.select(F.year("day"), F.month("day")).distinct().collect()]
    ev = events.landed_events(lk.event_days).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver = events.silver_events(ev)
        if report is not None:
            report.extend(r.asDict() for r in event_jobs.silver_month_report(ev).orderBy("year", "month").collect())
        event_jobs.write_silver_months(silver, path, months)
    finally:
        ev.unpersist()
    return read_table(spark, path, silver.schema).select(*silver.columns)


def event_transform(spark: SparkSession, root: str, start=None, end=None, as_of=None,
                    lake_root: str | None = None) -> DataFrame:
    """Landed event days to silver and gold; returns the gold days of the run."""
    lk = inputs.lake(spark, root)
    gold, _, _ = event_jobs.transform_job(spark, lk.event_days, lake_root or workspace(spark, "event-lake"),
                                          start, end, as_of)
    return gold.select("event_date", "event_count", "max_severity", "avg_severity", "has_conflict",
                       "top_event_category", "hormuz_flag")


def layer_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month: documents, events in and out of silver, gold days and days with events."""
    return events.layer_report(spark, inputs.lake(spark, root).event_days)


def event_date_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and month: events whose own date differs from the folder day, or is unreadable."""
    return events.date_drift(_events(spark, root))


def _topic_ranges(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.groupBy("topic").agg(F.min(start).alias("range_start"), F.max(end).alias("range_end"))


def period_spine(spark: SparkSession, root: str, unit: str = "day") -> DataFrame:
    """Every day (or month) of each topic's landed range of folder days."""
    ed = inputs.lake(spark, root).event_days.select("topic", iso_date("event_date").alias("d"))
    ranges = _topic_ranges(ed.where(F.col("d").isNotNull()), "d", "d")
    return calendar.period_spine(ranges, unit=unit)


def week_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's requested range cut into 7-day chunks anchored at its start."""
    mr = inputs.lake(spark, root).model_replies
    return calendar.week_windows(_topic_ranges(mr, "window_start", "window_end"))


def run_window(spark: SparkSession, root: str, as_of="2026-07-01", lookback: int = 14, start=None,
               end=None) -> DataFrame:
    """Event documents a routine run (or a backfill) would process."""
    return event_jobs.run_window(inputs.lake(spark, root).event_days, as_of, lookback, start, end)


def event_reply_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed members of every model reply with HTTP status 200."""
    return replies.parse_replies(inputs.lake(spark, root).model_replies)


def event_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validation label of every parsed event."""
    v = replies.validate_events(replies.parse_replies(inputs.lake(spark, root).model_replies))
    return v.select("reply_id", "event_pos", "valid", "reason", "severity_value")


def event_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Hash and ingest period of every valid event."""
    v = replies.validate_events(replies.parse_replies(inputs.lake(spark, root).model_replies))
    return replies.fingerprint_events(v).select("reply_id", "event_pos", "url_hash", "ingest_period")


def event_ingest(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land one bronze document per topic and day of every usable window; returns the documents."""
    lk = inputs.lake(spark, root)
    docs, _ = event_jobs.ingest_job(spark, lk.model_replies, lake_root or workspace(spark, "event-lake"))
    return docs.select("topic", F.col("event_date").cast("date").alias("event_date"), "event_count",
                       F.transform("events", lambda e: e["event_summary"]).alias("summaries"))


def event_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and window: status, valid events, days written and attempts."""
    return replies.ingest_report(inputs.lake(spark, root).model_replies)


def event_refresh(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Replies all the way to the warehouse conflict fact."""
    lk = inputs.lake(spark, root)
    dim = inputs.date_dim(spark, root)
    fact, _ = event_jobs.refresh_job(spark, lk.model_replies, dim, lake_root or workspace(spark, "event-lake"))
    return fact.select(*event_jobs.LOADED_COLUMNS)
