"""Named star-join and mart queries over the price fact, dimensions, conflict fact and oil fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import events, marts, oil, signals
from tidemark.plans import inputs


def _parts(spark, root, stored=None):
    """Mart inputs derived from the landed tables under ``root``.

    ``stored`` may hold already materialised tables by name (``fact``, ``dim_date``,
    ``dim_ticker``, ``daily``, ``oil``), for example the price fact a price refresh wrote;
    those are used as given instead of being derived again.
    """
    stored = stored or {}
    derive = {"fact": inputs.price_fact, "dim_date": inputs.date_dim, "dim_ticker": inputs.ticker_dim,
              "daily": inputs.conflict, "oil": inputs.oil_prices}
    return tuple(stored[k] if stored.get(k) is not None else fn(spark, root) for k, fn in derive.items())


def price_star(spark: SparkSession, root: str) -> DataFrame:
    """Price fact joined to the date and ticker dimensions."""
    return inputs.star(spark, root).select("price_sk", "full_date", "day_name", "ticker", "company_name", "close",
                                           "log_return")


def attach_event_signals(spark: SparkSession, root: str, start="2025-01-01", end="2025-12-31") -> DataFrame:
    """Price rows with the conflict values of their date (conflict rows of one year only)."""
    daily = inputs.conflict(spark, root, start, end)
    out = marts.attach_event_signals(inputs.star(spark, root), daily)
    return out.select("price_sk", "full_date", "event_count", "max_severity", "avg_severity", "has_conflict",
                      "top_event_summary", "top_event_category", "military_count", "hormuz_flag")


def attach_oil(spark: SparkSession, root: str) -> DataFrame:
    """Price rows with same-day Brent and WTI prices."""
    out = marts.attach_oil(inputs.star(spark, root), inputs.oil_prices(spark, root),
                           dim_date=inputs.date_dim(spark, root))
    return out.select("price_sk", "full_date", "brent_price", "wti_price")


def event_day_prices(spark: SparkSession, root: str) -> DataFrame:
    """Conflict days paired with same-day prices."""
    return marts.event_day_prices(inputs.conflict(spark, root), inputs.star(spark, root))


def stock_return_window(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and row, log returns two rows before to two rows after."""
    return marts.stock_return_window(inputs.star(spark, root))


def return_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker return statistics in percent."""
    return marts.return_stats(inputs.star(spark, root))


def mart_daily_signals(spark: SparkSession, root: str, as_of="2027-01-01", stored: dict | None = None) -> DataFrame:
    """The daily signals mart."""
    fact, dd, td, daily, oil = _parts(spark, root, stored)
    return marts.mart_daily_signals(fact, dd, td, daily, oil, as_of=as_of)


def mart_event_study(spark: SparkSession, root: str, min_severity: int = 3, stored: dict | None = None) -> DataFrame:
    """The event study mart, ordered by event date and ticker."""
    fact, dd, td, daily, oil = _parts(spark, root, stored)
    return marts.mart_event_study(fact, dd, td, daily, oil, min_severity)


def mart_category_impact(spark: SparkSession, root: str, stored: dict | None = None) -> DataFrame:
    """The category impact mart, ordered by category and ticker."""
    fact, _, td, daily, oil = _parts(spark, root, stored)
    return marts.mart_category_impact(fact, td, daily, oil)


def sector_category_impact(spark: SparkSession, root: str, stored: dict | None = None) -> DataFrame:
    """Category impact rolled up by instrument sector."""
    fact, _, td, daily, oil = _parts(spark, root, stored)
    return marts.sector_category_impact(fact, td, daily, oil)


def signal_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and conflict signal, a least-squares fit of daily returns on the signal."""
    return marts.signal_regression(mart_daily_signals(spark, root))


def event_abnormal_returns(spark: SparkSession, root: str, benchmark: str = "BRDX", min_severity: int = 3,
                           stored: dict | None = None) -> DataFrame:
    """Abnormal returns versus the broad benchmark fund around severe conflict days."""
    fact, dd, td, daily, _ = _parts(spark, root, stored)
    return marts.event_abnormal_returns(fact, dd, td, daily, benchmark, min_severity)


def backtest_signals(spark: SparkSession, root: str, lookback: int = 14) -> DataFrame:
    """Stock returns beside the conflict and oil signals known when each day began, for honest backtests."""
    lk = inputs.lake(spark, root)
    star = marts.price_star_between(inputs.price_fact(spark, root), inputs.date_dim(spark, root), inputs.ticker_dim(spark, root))
    returns = star.select("ticker", F.col("full_date").alias("trade_date"), F.col("log_return").alias("stock_log_return"))
    return signals.backtest_signals(returns, lk.event_days, oil.typed_records(lk.oil_records), lookback)


def conflict_episodes(spark: SparkSession, root: str, max_gap: int = 7) -> DataFrame:
    """Episodes of conflict days per topic, with the Brent price before and after each."""
    return signals.conflict_episodes(events.landed_events(inputs.lake(spark, root).event_days), inputs.oil_prices(spark, root), max_gap)


def stock_oil_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each stock moves with Brent on quiet days and on conflict days of each severity."""
    changes = marts.oil_change_window(inputs.oil_prices(spark, root), inputs.date_dim(spark, root))
    return signals.oil_sensitivity(mart_daily_signals(spark, root), changes)
