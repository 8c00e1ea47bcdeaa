"""Conflict signals beside prices: what was known on a day, episodes of conflict, and how stocks follow oil."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.columns import iso_date
from tidemark.operators.events import is_significant, significant_events
from tidemark.operators.windows import around_days, percent_change


def event_signals_as_known(event_days: DataFrame, lookback: int = 14) -> DataFrame:
    """Per ``trade_date``, the significant events on the ``lookback`` folder days before it.

    ``known_events`` and ``known_max_severity`` count what had landed before the day began (UTC), each
    topic and folder day taken from its latest landing by then; ``final_events`` counts the latest
    landing of all.  Days without any document of those folder days have no row.

    A document is reduced to two numbers, and these go to the days on which it can count, so a landing
    is compared with no other days.
    """
    found = F.filter("events", is_significant)
    landings = event_days.select(
        "topic", iso_date("event_date").alias("folder_day"), "landed_at", F.struct("landed_at", "doc_id").alias("turn"),
        F.struct(F.coalesce(F.size(found), F.lit(0)).alias("events"),
                 F.array_max(F.transform(found, lambda e: e["severity"])).alias("severity")).alias("signal"))
    days = F.sequence(F.date_add("folder_day", 1), F.date_add("folder_day", lookback))
    spread = landings.where(F.col("folder_day").isNotNull()).withColumn("trade_date", F.explode(days))
    known = F.when(F.col("landed_at") < F.col("trade_date").cast("timestamp"), F.col("turn"))
    chosen = spread.groupBy("topic", "folder_day", "trade_date").agg(
        F.max_by("signal", known).alias("known"), F.max_by("signal", "turn").alias("final"))
    return chosen.groupBy("trade_date").agg(
        F.coalesce(F.sum("known.events"), F.lit(0)).alias("known_events"),
        F.coalesce(F.max("known.severity"), F.lit(0)).alias("known_max_severity"),
        F.sum("final.events").alias("final_events"))


def brent_as_known(typed: DataFrame, days: DataFrame, start="2025-01-01") -> DataFrame:
    """Per ``trade_date`` of ``days``, the newest earlier Brent price among the records landed before that day.

    A record counts from the day after both its landing and its period.  The choice between records
    is that of the oil fact: newest period, newest landing, smallest price.
    """
    brent = typed.where((F.col("oil_type") == "Brent") & F.col("price").isNotNull() & F.col("ingest_date").isNotNull() &
                        (F.col("period") >= F.lit(str(start)).cast("date")))
    newest = F.max(F.struct("period", "ingest_date", (-F.col("price")).alias("negated")))
    series = brent.groupBy(F.greatest("period", "ingest_date").alias("trade_date")).agg(newest.alias("record"))
    known = around_days(days, series, "trade_date", "record")
    return known.select("trade_date", (-F.col("before.negated")).cast("decimal(18,6)").alias("known_brent"))


def backtest_signals(returns: DataFrame, event_days: DataFrame, typed_oil: DataFrame, lookback: int = 14) -> DataFrame:
    """Each stock return beside the signals that were known when its day began.

    ``returns`` has ``ticker``, ``trade_date`` and ``stock_log_return``.  Whatever lands on or after a
    trade date leaves that date's known columns as they were.
    """
    # One row per calendar day: small enough to broadcast.
    known = event_signals_as_known(event_days, lookback)
    brent = brent_as_known(typed_oil, returns.select("trade_date"))
    rows = returns.join(F.broadcast(known), "trade_date", "left").join(F.broadcast(brent), "trade_date", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("known_events", "known_max_severity", "final_events")]
    return rows.select("ticker", "trade_date", "stock_log_return", *counts, "known_brent")


def conflict_episodes(events: DataFrame, oil: DataFrame, max_gap: int = 7) -> DataFrame:
    """Conflict days of each topic in episodes, with the Brent price before and after each.

    Conflict days have a significant event.  Successive ones at most ``max_gap`` days apart belong
    together.  The prices are the last one dated before the first day and the first one after the last.
    """
    # After this aggregation a topic has at most one row per calendar day.
    days = significant_events(events).where(F.col("day").isNotNull()).groupBy("topic", "day").agg(
        F.count("*").alias("events"), F.max("severity").alias("max_severity"))
    in_order = Window.partitionBy("topic").orderBy("day")
    days = days.withColumn("opens", F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > max_gap, F.lit(True)))
    days = days.withColumn("episode", F.sum(F.col("opens").cast("int")).over(in_order))
    episodes = days.groupBy("topic", "episode").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("conflict_days"),
        F.sum("events").alias("events"), F.max("max_severity").alias("max_severity"))

    brent = oil.where(F.col("oil_type") == "Brent").select(F.col("trade_date").alias("at"), F.struct("trade_date", "price").alias("quote"))
    ends = episodes.select(F.explode(F.array("first_day", "last_day")).alias("at"))
    quotes = around_days(ends, brent, "at", "quote")
    before = quotes.select(F.col("at").alias("first_day"), F.col("before.price").alias("brent_before"))
    after = quotes.select(F.col("at").alias("last_day"), F.col("after.price").alias("brent_after"))
    rows = episodes.join(F.broadcast(before), "first_day").join(F.broadcast(after), "last_day")
    return rows.select("topic", "first_day", "last_day", "conflict_days", "events", "max_severity", "brent_before", "brent_after",
                       percent_change(F.col("brent_after"), F.col("brent_before")).alias("brent_change_pct"))


def oil_sensitivity(signals: DataFrame, oil_changes: DataFrame) -> DataFrame:
    """Per ticker and severity of the day, how a stock's return moves with Brent's change on that day.

    ``slope`` is that of the least-squares line of the return in percent over Brent's percent change,
    NULL if Brent's change is always the same; ``correlation`` is NULL if either is.  Both come from moments that
    Spark adds up across tasks.  Rows without a return or a change are left out.
    """
    brent = oil_changes.where(F.col("oil_type") == "Brent").select("trade_date", F.col("pct_change_minus1d").cast("double").alias("x"))
    y = (F.col("stock_log_return") * 100).cast("double")
    rows = signals.select("ticker", "trade_date", "max_severity", y.alias("y")).join(F.broadcast(brent), "trade_date")
    sums = rows.where(F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy("ticker", "max_severity").agg(
        F.count("*").alias("days"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy"),
        (F.min("x") < F.max("x")).alias("x_varies"), (F.min("y") < F.max("y")).alias("y_varies"))
    # Merged moments of equal values can differ from zero by a rounding error, so the extremes decide.
    slope = F.when(F.col("x_varies"), F.when(F.col("y_varies"), F.try_divide("xy", "xx")).otherwise(0.0))
    ratio = F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy"))
    correlation = F.when(F.col("x_varies") & F.col("y_varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return sums.select("ticker", "max_severity", "days", slope.alias("slope"), correlation.alias("correlation"))
