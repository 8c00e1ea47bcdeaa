"""Offset window operators over per-key daily series (offsets count rows, not days)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.columns import price_units, rounded_ratio


def _name(k: int) -> str:
    return f"minus{-k}d" if k < 0 else f"{k}d"


def return_window(df: DataFrame, key: str, order: str, value: str, offsets=(-2, -1, 0, 1, 2),
                  prefix: str = "return_") -> DataFrame:
    """Single-row values ``k`` rows before (negative) or after (positive) each row of its key."""
    w = Window.partitionBy(key).orderBy(order)
    cols = []
    for k in offsets:
        if k < 0:
            c = F.lag(value, -k).over(w)
        elif k > 0:
            c = F.lead(value, k).over(w)
        else:
            c = F.col(value)
        cols.append(c.alias(prefix + _name(k)))
    return df.select("*", *cols)


def pct_change_window(df: DataFrame, key: str, order: str, price: str, horizons=(1, 2),
                      prefix: str = "pct_change_") -> DataFrame:
    """Cumulative percent changes ``h`` rows back and ahead, exact, rounded half-up to 4 places.

    Back: ``(p - p[-h]) / p[-h] * 100``.  Ahead: ``(p[+h] - p) / p * 100``.  NULL when a row is
    missing or the base is zero.
    """
    w = Window.partitionBy(key).orderBy(order)
    p = F.col(price)
    cols = []
    for h in sorted(horizons, reverse=True):
        cols.append(percent_change(p, F.lag(price, h).over(w)).alias(f"{prefix}minus{h}d"))
    for h in sorted(horizons):
        cols.append(percent_change(F.lead(price, h).over(w), p).alias(f"{prefix}{h}d"))
    return df.select("*", *cols)


def percent_change(new, base):
    """Change from one price to another in percent, exact, rounded half away from zero to 4 places."""
    return rounded_ratio(price_units(new) - price_units(base), price_units(base), 4, 100).try_cast("decimal(18,4)")


def around_days(days: DataFrame, series: DataFrame, day: str, value: str) -> DataFrame:
    """For each of the ``days``, the greatest ``value`` of earlier days and the smallest of later ones.

    With values that start with their own day these are the last before and the first after it.  Both
    inputs are taken to hold no more rows than a calendar has days, so that one ordered window is small.
    """
    both = days.select(day).distinct().join(series.select(day, value), day, "full")
    earlier = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.col(day).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return both.select(day, F.max(value).over(earlier).alias("before"), F.min(value).over(later).alias("after"))


def return_index(silver: DataFrame) -> DataFrame:
    """Per symbol, an index that starts at 100 and follows the log returns, with its running peak.

    A series is cut by year.  Each piece is summed and searched for its peak on its own, what came
    before a piece follows from one row for each earlier one, and both are put together.  So a
    long series is worked on by many tasks.  Sums are exact decimals.  A missing return leaves the
    index level, and of equal peaks the earliest date counts.
    """
    change = F.coalesce("log_return", F.lit(0)).cast("decimal(18,8)")
    rows = silver.select("symbol", "trade_date", F.year("trade_date").alias("_piece"), change.alias("_change"))
    within = Window.partitionBy("symbol", "_piece").orderBy("trade_date")
    level_type = "decimal(28,8)"  # leaves room for a digit more in a sum of two

    def peak(level):
        return F.struct(level.cast(level_type).alias("level"), (-F.unix_date("trade_date")).alias("day"))

    def shifted(best, by):
        return F.struct((best.level + by).cast(level_type).alias("level"), best.day.alias("day"))

    rows = rows.withColumn("_sum", F.sum("_change").over(within).cast(level_type))
    rows = rows.withColumn("_best", F.max(peak(F.col("_sum"))).over(within))
    pieces = rows.groupBy("symbol", "_piece").agg(F.sum("_change").alias("_total"), F.max("_best").alias("_piece_best"))
    before = Window.partitionBy("symbol").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_start", F.coalesce(F.sum("_total").over(before).cast(level_type), F.lit(0).cast(level_type)))
    pieces = pieces.withColumn("_earlier", F.max(shifted(F.col("_piece_best"), F.col("_start"))).over(before))
    whole = rows.join(pieces.select("symbol", "_piece", "_start", "_earlier"), ["symbol", "_piece"])
    top = F.greatest(shifted(F.col("_best"), F.col("_start")), F.col("_earlier"))  # skips NULL in a first piece
    whole = whole.withColumn("_top", top)
    return whole.select(
        "symbol", "trade_date", (100 * F.exp((F.col("_start") + F.col("_sum")).cast("double"))).alias("return_index"),
        (100 * F.exp(F.col("_top.level").cast("double"))).alias("peak_index"), F.date_from_unix_date(-F.col("_top.day")).alias("peak_date"))
