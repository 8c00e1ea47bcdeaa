"""Shared inputs of the named queries, derived lazily from the landed tables of one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import calendar, dimensions, events, oil, prices
from tidemark.session import prepare
from tidemark.sources.lake import Lake


def lake(spark: SparkSession, root: str) -> Lake:
    prepare(spark)
    return Lake(spark, root)


def silver(spark: SparkSession, root: str) -> DataFrame:
    return prices.silver_prices(lake(spark, root).price_snapshots)


def price_fact(spark: SparkSession, root: str) -> DataFrame:
    """The price fact as the price job leaves it: gold over the whole landed input."""
    lk = lake(spark, root)
    gold, _ = prices.gold_prices(prices.silver_prices(lk.price_snapshots), lk.instruments)
    return gold


def date_dim(spark: SparkSession, root: str, start=calendar.DEFAULT_START, end=calendar.DEFAULT_END) -> DataFrame:
    return calendar.date_dimension(spark, lake(spark, root).holiday_rules, start, end)


def ticker_dim(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.ticker_dimension(lake(spark, root).instruments)


def conflict(spark: SparkSession, root: str, start=events.DEFAULT_START, end=events.DEFAULT_END) -> DataFrame:
    # Only documents filed on days of the range can contribute: filter before choosing landings.
    ev = events.landed_events(lake(spark, root).event_days, start, end)
    return events.conflict_daily(spark, ev, start, end)


def oil_prices(spark: SparkSession, root: str) -> DataFrame:
    return oil.oil_fact(oil.typed_records(lake(spark, root).oil_records))


def star(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import marts
    return marts.price_star(price_fact(spark, root), date_dim(spark, root), ticker_dim(spark, root))
