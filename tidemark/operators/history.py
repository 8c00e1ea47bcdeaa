"""Rows joined to the version of a dimension that was in force on their day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.columns import rounded_ratio


def in_force_by_day(versions: DataFrame, days: DataFrame, key: str, order: list[str], day: str = "trade_date") -> DataFrame:
    """For each ``key`` and each of the ``days``, the version in force at the start of the day (UTC).

    A version is in force from ``valid_from`` (NULL: always) until before ``valid_to`` (NULL: for
    ever).  Where several are, the greatest by the columns of ``order`` counts, NULL being the
    smallest.  Rows can then be joined by ``key`` and ``day`` like by any key: that spreads a key
    with many rows or versions, and compares no version with a day on which it is not in force.
    The result has a row for each day of a version, far more than Spark expects of the small dimension,
    so join it with the hint ``merge``: it must not be broadcast through the driver.

    ``days`` has one column of dates; they are read to the driver, being no more than a calendar has.
    """
    numbers = sorted(r[0] for r in days.select(F.unix_date(days.columns[0])).distinct().collect() if r[0] is not None)
    if not numbers:
        return versions.limit(0).withColumn(day, F.lit(None).cast("date"))

    def in_force(number):
        at = F.date_from_unix_date(number).cast("timestamp")
        return (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))

    # Versions are few and small before each gets its days.  The number of tasks is given, as Spark would
    # otherwise join them by that small size, and one task would hold millions of days.
    tasks = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = versions.repartition(tasks, key, *order).withColumn(day, F.explode(F.filter(F.lit(numbers), in_force))).withColumn(day, F.date_from_unix_date(day))
    rest = [c for c in versions.columns if c not in (key, *order)]
    best = spread.groupBy(key, day).agg(F.max(F.struct(*order, *rest)).alias("_version"))
    return best.select(key, day, "_version.*").select(*versions.columns, day)


def keys_in_force(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to rows of ``ticker_sk`` and ``trade_date`` their ``ticker`` and the key ``in_force`` on that day.

    The ticker is that of the version which a row's key names.  ``in_force`` is NULL where no version is.
    """
    tickers = versions.select("ticker_sk", "ticker")
    valid = in_force_by_day(versions.select("ticker", "valid_from", "valid_to", "ticker_sk"), rows.select("trade_date"),
                            "ticker", ["valid_from", "ticker_sk"])
    valid = valid.select("ticker", "trade_date", F.col("ticker_sk").alias("in_force")).hint("merge")
    return rows.join(tickers, "ticker_sk", "left").join(valid, ["ticker", "trade_date"], "left")


def group_returns(silver: DataFrame, versions: DataFrame, by: str = "subsector") -> DataFrame:
    """Per trade date, the members and the mean log return of each value of a version's attribute.

    Every price row counts for the version of its symbol in force on its day, so a later change of
    attributes leaves earlier days as they were.  Rows without a version in force are left out.
    The mean is over rows with a return, exact and rounded once, half away from zero.
    """
    valid = in_force_by_day(versions.select("ticker", "valid_from", "valid_to", "ticker_sk", by), silver.select("trade_date"),
                            "ticker", ["valid_from", "ticker_sk"])
    rows = silver.select(F.col("symbol").alias("ticker"), "trade_date", "log_return").join(valid.select("ticker", "trade_date", by).hint("merge"), ["ticker", "trade_date"])
    units = rounded_ratio(F.sum(F.col("log_return") * 100_000_000), F.count("log_return"), 0).cast("decimal(18,0)")
    return rows.groupBy("trade_date", by).agg(
        F.count("*").alias("members"), F.count("log_return").alias("returns"),
        (units * F.lit(Decimal("0.00000001"))).cast("decimal(18,8)").alias("mean_return"))
