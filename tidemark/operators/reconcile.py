"""Comparison of two tables that should hold the same rows, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def day_digests(rows: DataFrame, key: str, day: str) -> DataFrame:
    """Per day the number of rows and two digests of their keys, which do not depend on the order."""
    value = F.xxhash64(key)
    return rows.groupBy(day).agg(F.count("*").alias("rows"), F.sum(value.cast("decimal(20,0)")).alias("sum"), F.bit_xor(value).alias("xor"))


def compare_by_day(left: DataFrame, right: DataFrame, key: str, day: str, names: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    """Keys that only one of two tables holds, and the row counts of every day.

    Only days whose digests differ are joined: equal days cost one aggregation of one column.  The
    first result has ``key``, ``day``, ``present_in`` (one of ``names``) and both tables' row counts of the day;
    the second has ``day`` and the counts, 0 included.
    """
    counts = [f"{name}_rows" for name in names]
    digests = [day_digests(side, key, day).select(day, F.struct("rows", "sum", "xor").alias(name)) for side, name in zip((left, right), names)]
    days = digests[0].join(digests[1], day, "full")
    numbers = [F.coalesce(F.col(name)["rows"], F.lit(0)).alias(count) for name, count in zip(names, counts)]
    differing = F.broadcast(days.filter(~F.col(names[0]).eqNullSafe(F.col(names[1]))).select(day, *numbers))  # a row for each day

    def alone(side: DataFrame, other: DataFrame, name: str) -> DataFrame:
        rows, others = (x.select(key, day).join(differing, day) for x in (side, other))
        return rows.join(others.select(key), key, "left_anti").select(key, day, F.lit(name).alias("present_in"), *counts)

    return alone(left, right, names[0]).unionByName(alone(right, left, names[1])), days.select(day, *numbers)
