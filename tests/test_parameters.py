"""Non-default parameters: routine runs, backfill bounds, sub-ranges and top-k sizes."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidemark.plans import events, oil, prices


def test_routine_transform_covers_the_fourteen_days_before_as_of(spark, sf001, tmp_path):
    got = events.event_transform(spark, sf001, as_of="2026-07-01", lake_root=str(tmp_path / "lake"))
    days = sorted(r.event_date for r in got.select("event_date").collect())
    assert days[0] == dt.date(2026, 6, 17) and days[-1] == dt.date(2026, 6, 30) and len(days) == 14
    full = events.conflict_daily(spark, sf001).where(F.col("event_date").between("2026-06-17", "2026-06-30"))
    assert sorted(spark_rows(got)) == sorted(spark_rows(full.select(*got.columns)))


def test_run_window_routine_and_backfill(spark, sf001):
    routine = events.run_window(spark, sf001, as_of="2025-03-15", lookback=14)
    assert routine.where(~F.col("event_date").between("2025-03-01", "2025-03-14")).count() == 0
    backfill = events.run_window(spark, sf001, start="2025-03-01", end="2025-03-14")
    assert sorted(spark_rows(routine)) == sorted(spark_rows(backfill))


def test_conflict_sub_range_equals_default_rows(spark, sf001):
    part = events.conflict_daily(spark, sf001, "2025-05-01", "2025-05-31")
    full = events.conflict_daily(spark, sf001).where(F.col("event_date").between("2025-05-01", "2025-05-31"))
    assert part.count() == 31
    assert sorted(spark_rows(part)) == sorted(spark_rows(full))


def test_latest_brent_size_and_pinned_snapshot(spark, sf001):
    five = oil.oil_latest_brent(spark, sf001, n=5).collect()
    hundred = oil.oil_latest_brent(spark, sf001).collect()
    assert five == hundred[:5]
    pinned = prices.price_latest_snapshot(spark, sf001, pinned="2025-06-02")
    assert pinned.where(F.col("ingest_date") != F.lit("2025-06-02").cast("date")).count() == 0


def test_missing_partitions_respects_its_range(spark, sf001):
    got = prices.missing_partitions(spark, sf001, start="2025-03-01", end="2025-03-31")
    assert got.where(~F.col("trade_date").between("2025-03-01", "2025-03-31")).count() == 0
