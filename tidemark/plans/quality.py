"""Named data-quality queries over the dimensions and the price fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import quality
from tidemark.plans import inputs


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of landed instruments, the date dimension and the price fact."""
    return quality.check_constraints(inputs.lake(spark, root).instruments, inputs.date_dim(spark, root),
                                     inputs.price_fact(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated primary and natural keys."""
    return quality.check_unique([
        ("instruments", inputs.lake(spark, root).instruments, ["ticker_sk"]),
        ("instruments", inputs.lake(spark, root).instruments, ["ticker", "valid_from"]),
        ("date_dimension", inputs.date_dim(spark, root), ["date_sk"]),
        ("date_dimension", inputs.date_dim(spark, root), ["full_date"]),
        ("price_fact", inputs.price_fact(spark, root), ["price_sk"]),
        ("price_fact", inputs.price_fact(spark, root), ["ticker_sk", "trade_date"]),
    ])


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Price facts whose ticker or date key has no dimension row."""
    return quality.check_references(inputs.price_fact(spark, root), inputs.ticker_dim(spark, root),
                                    inputs.date_dim(spark, root))


def check_counts(spark: SparkSession, root: str, trading=(1500, 1525), calendar_days=(2191, 2191),
                 benchmarks=(3, 3)) -> DataFrame:
    """Count gates: trading days, calendar days and current benchmark instruments."""
    dd = inputs.date_dim(spark, root)
    inst = inputs.lake(spark, root).instruments
    current_bench = F.coalesce(F.col("is_benchmark"), F.lit(False)) & F.col("valid_to").isNull()
    return quality.count_checks(
        [quality.observed(dd, "trading_days", F.count_if("is_us_trading_day")),
         quality.observed(dd, "calendar_days", F.count("*")),
         quality.observed(inst, "current_benchmarks", F.count_if(current_bench))],
        {"trading_days": trading, "calendar_days": calendar_days, "current_benchmarks": benchmarks})
