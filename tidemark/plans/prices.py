"""Named price queries over the landed tables of a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import calendar, dimensions, history, prices, windows
from tidemark.plans import inputs
from tidemark.plans.price_jobs import (BY_SYMBOL, GOLD_TABLE, SILVER_TABLE, LakePaths, apply_to_gold, apply_to_silver,
                                       price_refresh_job, release, silver_view, symbol_report)
from tidemark.session import workspace
from tidemark.sources.tables import read_table, select_partitions, skipped_days


def price_snapshot_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every bar of every landed snapshot, typed, with its position in the snapshot."""
    return prices.snapshot_bars(inputs.lake(spark, root).price_snapshots)


def price_latest_snapshot(spark: SparkSession, root: str, pinned=None) -> DataFrame:
    """Bars of each symbol's newest snapshot (or the one landed on ``pinned``)."""
    return prices.latest_snapshot(inputs.lake(spark, root).price_snapshots, pinned)


def price_log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log return of the adjusted close inside each landed snapshot."""
    return prices.log_returns(inputs.lake(spark, root).price_snapshots)


def price_silver_build(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Apply every landed snapshot to the silver table and return the silver rows written."""
    lk = inputs.lake(spark, root)
    paths = LakePaths(lake_root or workspace(spark, "price-lake"))
    held: list = []
    try:
        apply_to_silver(spark, lk.price_snapshots, paths, held=held, layout=BY_SYMBOL)
    finally:
        release(held)
    return silver_view(read_table(spark, paths.silver, SILVER_TABLE))


def price_gold_build(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Build silver, then key it and merge it into the gold table; returns gold."""
    lk = inputs.lake(spark, root)
    paths = LakePaths(lake_root or workspace(spark, "price-lake"))
    held: list = []
    try:
        silver_rows = apply_to_silver(spark, lk.price_snapshots, paths, held=held)
        apply_to_gold(spark, silver_rows, lk.instruments, paths, held=held)
    finally:
        release(held)
    return read_table(spark, paths.gold, GOLD_TABLE).select(*prices.GOLD_COLUMNS)


def price_refresh(spark: SparkSession, root: str, lake_root: str | None = None, as_of=None) -> DataFrame:
    """The whole price job; returns the price fact (failed symbols are reported, not raised).

    With ``as_of`` it is a routine run over the snapshots landed in the week up to that day.
    """
    lk = inputs.lake(spark, root)
    snapshots = lk.price_snapshots if as_of is None else prices.routine_snapshots(lk.price_snapshots, as_of)
    fact, _ = price_refresh_job(spark, snapshots, lk.instruments,
                                lake_root or workspace(spark, "price-lake"), raise_on_failure=False)
    return fact.select(*prices.GOLD_COLUMNS)


def price_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol report of a full price run."""
    lk = inputs.lake(spark, root)
    silver = prices.silver_prices(lk.price_snapshots)
    gold, _ = prices.gold_prices(silver, lk.instruments)
    return symbol_report(lk.price_snapshots, silver, gold, lk.instruments)


def price_revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bars revised or rebased between deliveries of the same symbol and date."""
    return prices.revision_audit(inputs.lake(spark, root).price_snapshots)


def snapshot_replacements(spark: SparkSession, root: str) -> DataFrame:
    """Repeated landings per symbol and ingest date: kept snapshot and replaced counts."""
    return prices.snapshot_replacements(inputs.lake(spark, root).price_snapshots)


def unknown_ticker_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Silver symbols without a current instrument row."""
    lk = inputs.lake(spark, root)
    return prices.unknown_ticker_rejects(prices.silver_prices(lk.price_snapshots), lk.instruments)


def price_calendar_gaps(spark: SparkSession, root: str, start="2024-12-01", end="2026-12-31") -> DataFrame:
    """Per symbol: trading days missing between its first and last bar, and bars on closed days.

    Trading days are numbered cumulatively on the calendar, so the days between two dates
    are a difference of two numbers; no range join is needed.
    """
    lk = inputs.lake(spark, root)
    silver = prices.silver_prices(lk.price_snapshots)
    cal = calendar.trading_calendar(spark, lk.holiday_rules, start, end)
    from pyspark.sql import Window
    # The calendar has one row per day of a bounded range: a single ordered window is small.
    numbered = cal.select("full_date", "is_us_trading_day", F.sum(F.col("is_us_trading_day").cast("int")).over(
        Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n_upto"))
    marked = silver.select("symbol", "trade_date").join(
        F.broadcast(numbered.select(F.col("full_date").alias("trade_date"), "is_us_trading_day")),
        "trade_date", "left")
    per = marked.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count_if(F.col("is_us_trading_day")).alias("on_trading"),
        F.count_if(~F.coalesce(F.col("is_us_trading_day"), F.lit(False))).alias("closed_day_rows"))
    # Only the part of a symbol's range that lies in the calendar can have missing trading days.
    first_day, last_day = (F.lit(str(d)).cast("date") for d in (start, end))
    per = per.withColumn("_from", F.greatest("first_date", first_day)).withColumn("_to", F.least("last_date", last_day))
    lo = numbered.select(F.col("full_date").alias("_from"), F.col("n_upto").alias("n_first"),
                         F.col("is_us_trading_day").alias("t_first"))
    hi = numbered.select(F.col("full_date").alias("_to"), F.col("n_upto").alias("n_last"))
    j = per.join(F.broadcast(lo), "_from", "left").join(F.broadcast(hi), "_to", "left")
    span = F.when(F.col("_from") <= F.col("_to"), F.col("n_last") - F.col("n_first") + F.col("t_first").cast("int")).otherwise(0)
    return j.select("symbol", "first_date", "last_date",
                    (span - F.col("on_trading")).cast("bigint").alias("missing_days"),
                    F.col("closed_day_rows").cast("bigint"))


def resolve_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Date key of every distinct bar date; dates outside the date dimension are unmatched."""
    lk = inputs.lake(spark, root)
    dates = prices.snapshot_bars(lk.price_snapshots).where(F.col("trade_date").isNotNull()) \
        .select("trade_date").distinct()
    dim = inputs.date_dim(spark, root).select(F.col("full_date").alias("trade_date"), "date_sk")
    j = dates.join(F.broadcast(dim), "trade_date", "left")
    return j.select("trade_date", "date_sk", F.col("date_sk").isNotNull().alias("matched"))


def missing_partitions(spark: SparkSession, root: str, start="2025-01-01", end="2026-12-31") -> DataFrame:
    """Requested trading days with no gold price rows; the ten earliest are flagged as examples."""
    from pyspark.sql import Window
    dim = inputs.date_dim(spark, root)
    requested = dim.where(F.col("is_us_trading_day") & F.col("full_date").between(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).select(F.col("full_date").alias("trade_date"))
    present = inputs.price_fact(spark, root).select("trade_date").distinct()
    missing = requested.join(present, "trade_date", "left_anti")
    # At most one row per day of the requested range: the ordered window stays small.
    rank = F.row_number().over(Window.orderBy("trade_date"))
    return missing.select("trade_date", (rank <= 10).alias("example"))


def read_gold_days(spark: SparkSession, root: str, dates=None, date=None, start="2026-03-01", end="2026-03-31",
                   lake_root: str | None = None, skipped: list | None = None) -> DataFrame:
    """Scan selected trade-date partitions of the gold table; days without data are skipped.

    When ``skipped`` is a list, the requested days without rows are appended to it.
    """
    lk = inputs.lake(spark, root)
    paths = LakePaths(lake_root or workspace(spark, "price-lake"))
    if read_table(spark, paths.gold) is None:
        held: list = []
        try:
            silver_rows = apply_to_silver(spark, lk.price_snapshots, paths, held=held)
            apply_to_gold(spark, silver_rows, lk.instruments, paths, held=held)
        finally:
            release(held)
    gold = read_table(spark, paths.gold, GOLD_TABLE)
    picked = select_partitions(gold, "trade_date", dates=dates, date=date, start=start, end=end)
    if skipped is not None:
        if dates is not None or date is not None:
            gone = skipped_days(spark, picked, "trade_date", dates=dates, date=date)
        else:
            gone = skipped_days(spark, picked, "trade_date", start=start, end=end)
        skipped.extend(str(r[0]) for r in gone.orderBy("trade_date").collect())
    return picked.select("price_sk", "ticker_sk", "trade_date", "close", "adj_close", "log_return")


def subsector_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean log return of each subsector and day, every instrument in the subsector it belonged to that day."""
    lk = inputs.lake(spark, root)
    versions = dimensions.scd2_apply(inputs.ticker_dim(spark, root), lk.instrument_changes)
    return history.group_returns(inputs.silver(spark, root), versions)


def price_return_index(spark: SparkSession, root: str) -> DataFrame:
    """A return index per symbol with its running peak, for charts over splits and rebased prices."""
    return windows.return_index(inputs.silver(spark, root))


def price_overflow_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars of both vendors with a number too large for silver, by symbol."""
    lk = inputs.lake(spark, root)
    return prices.overflow_report(lk.price_snapshots.select("symbol", "rows").unionByName(lk.price_backfills.select("symbol", "rows")))
