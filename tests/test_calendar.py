"""Calendar rules, the date dimension and the week and period spines."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators import calendar
from tidemark.sources.lake import read_landed


def rules(spark, data_dir):
    return read_landed(spark, os.path.join(data_dir, "sf0.001"), "holiday_rules")


def easter(y):
    a, b, c = y % 19, y // 100, y % 100
    d, e = b // 4, b % 4
    g = (8 * b + 13) // 25
    h = (19 * a + b - d - g + 15) % 30
    j, k = c // 4, c % 4
    m = (a + 11 * h) // 319
    r = (2 * e + 2 * j - k - h + m + 32) % 7
    n = (h - m + r + 90) // 25
    p = (h - m + r + n + 19) % 32
    return dt.date(y, n, p)


def test_easter_matches_an_independent_formula(spark):
    years = list(range(1990, 2041))
    df = spark.createDataFrame([(y,) for y in years], "y int").select("y", calendar.easter_sunday(F.col("y")).alias("e"))
    assert {r.y: r.e for r in df.collect()} == {y: easter(y) for y in years}


def test_date_dimension_columns_and_iso_week(spark, data_dir):
    dim = calendar.date_dimension(spark, rules(spark, data_dir))
    assert dim.count() == 2191 and len(dim.columns) == 14
    r = dim.where(F.col("full_date") == "2025-12-29").first()
    assert (r.date_sk, r.week_of_year, r.year, r.day_of_week, r.day_name, r.month_name) == \
        (20251229, 1, 2025, 1, "Monday", "December")
    trading = dim.where("is_us_trading_day").count()
    assert 1500 <= trading <= 1525


def test_holiday_flags_follow_rules(spark, data_dir):
    cal = {r.full_date.isoformat(): r for r in calendar.trading_calendar(spark, rules(spark, data_dir)).collect()}
    # Federal-only Monday: a holiday on which the exchange trades.
    assert cal["2025-10-13"].is_us_holiday and cal["2025-10-13"].is_us_trading_day
    # Two days before Easter Sunday 2025-04-20: exchange closed.
    assert cal["2025-04-18"].exchange_closed and not cal["2025-04-18"].is_us_trading_day
    # A Saturday New Year's Day (2028) is observed on the Friday before, in the previous year.
    assert cal["2027-12-31"].exchange_closed
    assert not cal["2025-01-04"].is_us_trading_day and cal["2025-01-04"].is_weekend


def test_week_windows_clip_the_last_chunk(spark):
    r = spark.createDataFrame([("t", dt.date(2025, 1, 1), dt.date(2025, 1, 16))],
                              "topic string, range_start date, range_end date")
    got = [(c.chunk_no, c.chunk_start.isoformat(), c.chunk_end.isoformat())
           for c in calendar.week_windows(r).orderBy("chunk_no").collect()]
    assert got == [(0, "2025-01-01", "2025-01-07"), (1, "2025-01-08", "2025-01-14"), (2, "2025-01-15", "2025-01-16")]


def test_period_spine_months_and_reversed_range(spark):
    r = spark.createDataFrame([("t", dt.date(2025, 1, 30), dt.date(2025, 3, 2)),
                               ("u", dt.date(2025, 3, 2), dt.date(2025, 1, 30))],
                              "topic string, range_start date, range_end date")
    got = [(x.topic, x.period_start.isoformat()) for x in calendar.period_spine(r, unit="month").collect()]
    assert sorted(got) == [("t", "2025-01-01"), ("t", "2025-02-01"), ("t", "2025-03-01")]
    assert calendar.period_spine(r).where("topic = 'u'").count() == 0

