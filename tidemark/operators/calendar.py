"""Calendar operators: holiday rules to trading days, the date dimension, day and week spines.

Holiday rules are data (one row per rule), expanded to one row per rule and year and
resolved to dates with date functions; no calendar library is involved.  The rule table
has a fixed size and the year span comes from the requested range, so the resolved
holiday list is small and is broadcast to the day spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.functions.columns import date_key, weekday_sunday0

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2030-12-31"


def _date(v) -> Column:
    return v if isinstance(v, Column) else F.lit(str(v)).cast("date")


def day_spine(spark: SparkSession, start, end, name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; a reversed range gives no rows."""
    s, e = _date(start), _date(end)
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array())
    return spark.range(1).select(F.explode(days).alias(name))


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of a year (anonymous Gregorian computus), as a DATE."""
    y = year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    n = h + l_ - 7 * m + 114
    month = F.floor(n / 31)
    day = n % 31 + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    # try_to_date keeps an impossible rule date (e.g. 30 February) NULL instead of failing.
    return F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd")


def holiday_dates(rules: DataFrame, start, end) -> DataFrame:
    """Resolve every rule to its dates inside ``[start, end]``: ``(calendar, holiday_name, holiday_date)``.

    Years one beyond each end are expanded too, because a fixed date moved to the nearest
    weekday can cross into the adjacent year.
    """
    s, e = _date(start), _date(end)
    y0 = F.greatest(F.col("first_year"), F.year(s) - 1)
    y1 = F.least(F.coalesce(F.col("last_year"), F.year(e) + 1), F.year(e) + 1)
    yearly = (rules.where(F.col("rule_kind") != "one_off")
              .where(y0 <= y1)
              .select("*", F.explode(F.sequence(y0, y1)).alias("y")))

    first = _ymd(F.col("y"), F.col("month"), F.lit(1))
    fixed = _ymd(F.col("y"), F.col("month"), F.col("day_of_month"))
    dow_fixed = weekday_sunday0(fixed)
    observed = (F.when(F.col("observance") == "nearest_weekday",
                       F.when(dow_fixed == 6, F.date_sub(fixed, 1))
                        .when(dow_fixed == 0, F.date_add(fixed, 1)).otherwise(fixed))
                .otherwise(fixed))
    nth = F.date_add(first, ((F.col("weekday") - weekday_sunday0(first) + 7) % 7 + 7 * (F.col("nth") - 1)).cast("int"))
    last = F.last_day(first)
    last_wd = F.date_sub(last, ((weekday_sunday0(last) - F.col("weekday") + 7) % 7).cast("int"))
    easter = F.date_add(easter_sunday(F.col("y")), F.col("offset_days"))
    # One small projection per rule kind keeps each generated method compact.
    kinds = [
        ("fixed_date", observed.alias("holiday_date")),
        ("nth_weekday", nth.alias("holiday_date")),
        ("last_weekday", last_wd.alias("holiday_date")),
        ("easter_offset", easter.alias("holiday_date")),
    ]
    periodic = None
    for kind, expr in kinds:
        part = yearly.where(F.col("rule_kind") == kind).select("calendar", "holiday_name", "month", expr)
        if kind == "nth_weekday":
            part = part.where(F.month("holiday_date") == F.col("month"))
        part = part.drop("month")
        periodic = part if periodic is None else periodic.unionByName(part)
    one_off = (rules.where(F.col("rule_kind") == "one_off")
               .where(F.year("on_date").between(F.col("first_year"), F.coalesce(F.col("last_year"), F.lit(9999))))
               .select("calendar", "holiday_name", F.col("on_date").alias("holiday_date")))
    out = periodic.unionByName(one_off)
    return out.where(F.col("holiday_date").between(s, e))


def trading_calendar(spark: SparkSession, rules: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day: weekend, exchange closure, holiday and trading-day flags.

    A trading day is a weekday on which the exchange is open.  A holiday is a federal
    holiday, or a weekday on which the exchange is closed; both flags can be true.
    """
    flags = (holiday_dates(rules, start, end)
             .groupBy(F.col("holiday_date").alias("full_date"))
             .agg(F.bool_or(F.col("calendar") == "exchange").alias("exchange_closed"),
                  F.bool_or(F.col("calendar") == "federal").alias("federal")))
    days = day_spine(spark, start, end)
    # The resolved holidays are bounded by (rules x years in range): safe to broadcast.
    j = days.join(F.broadcast(flags), "full_date", "left")
    weekend = weekday_sunday0("full_date").isin(0, 6)
    closed = F.coalesce(F.col("exchange_closed"), F.lit(False))
    federal = F.coalesce(F.col("federal"), F.lit(False))
    return j.select(
        "full_date", weekend.alias("is_weekend"), closed.alias("exchange_closed"),
        (federal | (~weekend & closed)).alias("is_us_holiday"),
        (~weekend & ~closed).alias("is_us_trading_day"))


def date_dimension(spark: SparkSession, rules: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The 14-column conformed date dimension, one row per day of the range."""
    cal = trading_calendar(spark, rules, start, end)
    d = F.col("full_date")
    small = "smallint"
    return cal.select(
        date_key(d).alias("date_sk"), d,
        F.year(d).cast(small).alias("year"), F.quarter(d).cast(small).alias("quarter"),
        F.month(d).cast(small).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast(small).alias("day"), weekday_sunday0(d).cast(small).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.weekofyear(d).cast(small).alias("week_of_year"),
        "is_weekend", "is_us_holiday", "is_us_trading_day", F.year(d).cast(small).alias("fiscal_year"))


def week_windows(ranges: DataFrame, key: str = "topic", start: str = "range_start", end: str = "range_end",
                 days: int = 7) -> DataFrame:
    """Cut each inclusive range into ``days``-long chunks anchored at its start, clipping the last."""
    s, e = F.col(start), F.col(end)
    starts = F.when(s <= e, F.sequence(s, e, F.expr(f"INTERVAL {int(days)} DAYS"))).otherwise(F.array())
    out = ranges.select(key, e.alias("_end"), F.posexplode(starts).alias("chunk_no", "chunk_start"))
    return out.select(key, F.col("chunk_no").cast("int").alias("chunk_no"), "chunk_start",
                      F.least(F.date_add("chunk_start", days - 1), F.col("_end")).alias("chunk_end"))


def period_spine(ranges: DataFrame, key: str = "topic", start: str = "range_start", end: str = "range_end",
                 unit: str = "day") -> DataFrame:
    """Every day (``unit='day'``) or every month touched (``unit='month'``) of each inclusive range."""
    s, e = F.col(start), F.col(end)
    if unit == "day":
        seq = F.sequence(s, e, F.expr("INTERVAL 1 DAY"))
    elif unit == "month":
        seq = F.sequence(F.trunc(s, "month"), F.trunc(e, "month"), F.expr("INTERVAL 1 MONTH"))
    else:
        raise ValueError(f"unit must be 'day' or 'month', not {unit!r}")
    guarded = F.when(s <= e, seq).otherwise(F.array())
    return ranges.select(key, F.explode(guarded).alias("period_start"))
