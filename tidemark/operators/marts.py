"""Star joins and the three analytical marts (daily signals, event study, category impact).

Join sides: the date dimension and the per-day tables (conflict fact, pivoted oil) hold at
most one row per calendar day of their range, a bound known from parameters, so they are
broadcast.  The ticker dimension grows with the number of instruments, so its strategy is
left to the optimizer (AQE turns it into a broadcast when its measured size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.columns import price_units, rounded_ratio
from tidemark.operators.windows import pct_change_window, return_window

EVENT_SIGNAL_COLUMNS = ["event_count", "max_severity", "avg_severity", "has_conflict", "top_event_summary",
                        "top_event_category", "sanctions_count", "military_count", "security_count",
                        "nuclear_count", "diplomatic_count", "sanctions_max_sev", "military_max_sev",
                        "security_max_sev", "nuclear_max_sev", "diplomatic_max_sev", "hormuz_flag"]


def price_star(fact: DataFrame, dim_date: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Fact rows inner-joined to the date and ticker dimensions (no validity filter)."""
    d = dim_date.select("date_sk", "full_date", "year", "month", "day_name", "is_weekend", "is_us_trading_day")
    t = dim_ticker.select("ticker_sk", "ticker", "company_name", "sector", "is_benchmark")
    return fact.join(F.broadcast(d), "date_sk", "inner").join(t, "ticker_sk", "inner")


def oil_by_date(oil: DataFrame) -> DataFrame:
    """Brent and WTI side by side, one row per ``date_sk`` (no forward fill)."""
    return oil.groupBy("date_sk").agg(
        F.max(F.when(F.col("oil_type") == "Brent", F.col("price"))).alias("brent_price"),
        F.max(F.when(F.col("oil_type") == "WTI", F.col("price"))).alias("wti_price"))


def attach_oil(rows: DataFrame, oil: DataFrame, date_sk: str = "date_sk", dim_date: DataFrame | None = None
               ) -> DataFrame:
    """Same-day Brent and WTI prices; gaps stay NULL.

    With ``dim_date`` the oil side is first limited to the dimension's days, which bounds
    it by the dimension's range and lets it be broadcast; without it, the join strategy is
    left to the optimizer.
    """
    o = oil_by_date(oil)
    if dim_date is not None:
        o = F.broadcast(o.join(F.broadcast(dim_date.select("date_sk")), "date_sk", "left_semi"))
    o = o.withColumnRenamed("date_sk", "_oil_sk")
    return rows.join(o, F.col(date_sk) == F.col("_oil_sk"), "left").drop("_oil_sk")


def attach_event_signals(rows: DataFrame, daily: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Left join of the daily conflict fact by date; absent days get zeros, false and NULL texts."""
    d = daily.select(F.col("event_date").alias("_event_date"), *EVENT_SIGNAL_COLUMNS)
    j = rows.join(F.broadcast(d), F.col(date_col) == F.col("_event_date"), "left")
    out = []
    for c in EVENT_SIGNAL_COLUMNS:
        if c in ("top_event_summary", "top_event_category"):
            out.append(F.col(c))
        elif c == "avg_severity":
            out.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        elif c in ("has_conflict", "hormuz_flag"):
            out.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
        else:
            dtype = dict(daily.dtypes)[c]
            out.append(F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c))
    keep = [c for c in rows.columns]
    return j.select(*keep, *out)


def event_day_prices(daily: DataFrame, star: DataFrame) -> DataFrame:
    """Conflict days paired with same-day price rows; days without prices drop out."""
    days = daily.where("has_conflict").select(F.col("event_date"), "max_severity", "top_event_category")
    return star.join(F.broadcast(days), star.full_date == days.event_date, "inner").select(
        "event_date", "ticker", "max_severity", "top_event_category", "close", "log_return")


def stock_return_window(star: DataFrame) -> DataFrame:
    """Per ticker (across its versions) and row: log returns two rows before to two after."""
    return return_window(star, "ticker", "full_date", "log_return").select(
        "ticker", "full_date", "return_minus2d", "return_minus1d", "return_0d", "return_1d", "return_2d")


def oil_change_window(oil: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per oil type and dated row: percent changes two and one rows back and ahead."""
    rows = oil.join(F.broadcast(dim_date.select("date_sk")), "date_sk", "inner")
    return pct_change_window(rows, "oil_type", "trade_date", "price")


def price_star_between(fact, dim_date, dim_ticker, start="2025-01-01", as_of="2027-01-01") -> DataFrame:
    """The price star of the rows dated from ``start`` to ``as_of``.

    The date range is applied to the fact's own trade date, so it reaches below the joins
    (and below the aggregation that builds the fact, whose grouping key it is).
    """
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(as_of)).cast("date")
    return price_star(fact.where(F.col("trade_date").between(lo, hi)), dim_date, dim_ticker)


def mart_daily_signals(fact, dim_date, dim_ticker, daily, oil, start="2025-01-01", as_of="2027-01-01") -> DataFrame:
    """One row per price row dated from ``start`` to ``as_of`` with calendar, stock, event and oil values."""
    star = price_star_between(fact, dim_date, dim_ticker, start, as_of)
    with_events = attach_event_signals(star, daily)
    with_oil = attach_oil(with_events, oil, dim_date=dim_date)
    return with_oil.select(
        F.col("full_date").alias("trade_date"), "year", "month", "day_name", "is_weekend", "is_us_trading_day",
        "ticker", "company_name", F.col("open").alias("stock_open"), F.col("close").alias("stock_close"),
        F.col("adj_close").alias("stock_adj_close"), F.col("volume").alias("stock_volume"),
        F.col("log_return").alias("stock_log_return"), *EVENT_SIGNAL_COLUMNS, "brent_price", "wti_price")


def mart_event_study(fact, dim_date, dim_ticker, daily, oil, min_severity: int = 3) -> DataFrame:
    """Per ticker and severe conflict day: stock returns around the day and oil changes.

    Offsets are taken over each full series before the event filter, so the severity test
    is applied after the windows (Catalyst does not push it below them).
    """
    star = price_star(fact, dim_date, dim_ticker)
    stock = return_window(star, "ticker", "full_date", "log_return", prefix="stock_return_")
    oil_w = oil_change_window(oil, dim_date)
    o_cols = ["price", "pct_change_minus2d", "pct_change_minus1d", "pct_change_1d", "pct_change_2d"]
    brent = oil_w.where(F.col("oil_type") == "Brent").select(
        F.col("trade_date").alias("_b_date"), *[F.col(c).alias(f"brent_{c}") for c in o_cols])
    wti = oil_w.where(F.col("oil_type") == "WTI").select(
        F.col("trade_date").alias("_w_date"), *[F.col(c).alias(f"wti_{c}") for c in o_cols])
    days = daily.where(F.col("max_severity") >= min_severity).select(
        "event_date", "max_severity", "top_event_summary", "top_event_category", "event_count", "hormuz_flag",
        "sanctions_count", "military_count", "security_count", "nuclear_count", "diplomatic_count")
    j = (stock.join(F.broadcast(days), stock.full_date == days.event_date, "inner")
         .join(F.broadcast(brent), F.col("event_date") == F.col("_b_date"), "left")
         .join(F.broadcast(wti), F.col("event_date") == F.col("_w_date"), "left"))
    return j.select(
        "event_date", "max_severity", "top_event_summary", "top_event_category", "event_count", "hormuz_flag",
        "sanctions_count", "military_count", "security_count", "nuclear_count", "diplomatic_count",
        "ticker", "company_name", F.col("close").alias("stock_close"),
        *[F.col(f"stock_return_{s}").alias(f"stock_return_{s}") for s in ["minus2d", "minus1d", "0d", "1d", "2d"]],
        "brent_price", "brent_pct_change_minus2d", "brent_pct_change_minus1d", "brent_pct_change_1d",
        "brent_pct_change_2d", "wti_price", "wti_pct_change_minus2d", "wti_pct_change_minus1d",
        "wti_pct_change_1d", "wti_pct_change_2d").orderBy("event_date", "ticker")


def _impact_base(fact, dim_ticker, daily, oil) -> DataFrame:
    days = daily.where(F.col("has_conflict") & F.col("top_event_category").isNotNull() &
                       (F.col("top_event_category") != "")).select(
        (F.year("event_date") * 10000 + F.month("event_date") * 100 + F.dayofmonth("event_date"))
        .cast("int").alias("date_sk"), "max_severity", "top_event_category", "hormuz_flag")
    t = dim_ticker.select("ticker_sk", "ticker", "company_name", "sector")
    base = fact.select("date_sk", "ticker_sk", "log_return").join(F.broadcast(days), "date_sk", "inner") \
        .join(t, "ticker_sk", "inner")
    return attach_oil(base, oil).withColumn("_ret", F.col("log_return") * 100)


def _mean_price(name: str):
    """Mean of a ``decimal(18,6)`` price to 2 places, rounded once."""
    return rounded_ratio(price_units(F.sum(name)), F.count(name) * 1_000_000, 2).cast("decimal(18,2)")


def _mean_return_pct():
    """Mean of the ``decimal(18,8)`` log return in percent to 4 places, rounded once."""
    units = F.sum(F.col("log_return") * 100_000_000)
    return rounded_ratio(units, F.count("log_return") * 100_000_000, 4, 100).cast("decimal(18,4)")


def mart_category_impact(fact, dim_ticker, daily, oil) -> DataFrame:
    """Per top category, ticker and company: conflict-day return statistics and mean oil prices."""
    base = _impact_base(fact, dim_ticker, daily, oil)
    agg = base.groupBy("top_event_category", "ticker", "company_name").agg(
        F.count("*").alias("event_days"),
        rounded_ratio(F.sum("max_severity"), F.count("max_severity"), 2).cast("decimal(10,2)").alias("avg_severity"),
        _mean_return_pct().alias("avg_stock_return_pct"),
        F.round(F.min("_ret"), 4).cast("decimal(18,4)").alias("min_stock_return_pct"),
        F.round(F.max("_ret"), 4).cast("decimal(18,4)").alias("max_stock_return_pct"),
        F.round(F.stddev_samp(F.col("_ret").cast("double")), 4).alias("stddev_stock_return_pct"),
        _mean_price("brent_price").alias("avg_brent_price"),
        _mean_price("wti_price").alias("avg_wti_price"),
        F.count_if("hormuz_flag").alias("hormuz_event_days"))
    return agg.orderBy("top_event_category", "ticker")


def sector_category_impact(fact, dim_ticker, daily, oil) -> DataFrame:
    """Category impact rolled up by instrument sector (NULL sector is its own group)."""
    base = _impact_base(fact, dim_ticker, daily, oil)
    return base.groupBy("top_event_category", "sector").agg(
        F.count("*").alias("event_days"),
        F.countDistinct("ticker").alias("tickers"),
        _mean_return_pct().alias("avg_stock_return_pct"),
        F.round(F.min("_ret"), 4).cast("decimal(18,4)").alias("min_stock_return_pct"),
        F.round(F.max("_ret"), 4).cast("decimal(18,4)").alias("max_stock_return_pct"),
        _mean_price("brent_price").alias("avg_brent_price"),
        F.count_if("hormuz_flag").alias("hormuz_event_days"))


def return_stats(star: DataFrame, by: str = "ticker") -> DataFrame:
    """Per key: rows, and mean, min, max and sample deviation of log returns in percent."""
    r = F.col("log_return") * 100
    return star.groupBy(by).agg(
        F.count("*").alias("n"),
        _mean_return_pct().alias("mean_pct"),
        F.round(F.min(r), 4).cast("decimal(18,4)").alias("min_pct"),
        F.round(F.max(r), 4).cast("decimal(18,4)").alias("max_pct"),
        F.round(F.stddev_samp(r.cast("double")), 4).alias("stddev_pct"))


SIGNALS = ["max_severity", "event_count", "avg_severity", "has_conflict", "hormuz_flag", "military_count",
           "sanctions_count"]


def signal_regression(signals: DataFrame, signal_columns=tuple(SIGNALS)) -> DataFrame:
    """Per ticker and signal: least-squares fit of the daily log return on that signal.

    Computed from distributed moments (``covar_samp``, ``var_samp``, ``corr``), so every
    ticker's fit is one partial-and-final aggregation with no data brought to the driver.
    Rows with a NULL return are left out of the fit.
    """
    y = F.col("stock_log_return").cast("double")
    rows = signals.where(F.col("stock_log_return").isNotNull())
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in signal_columns)
    long = rows.select("ticker", y.alias("y"),
                       F.expr(f"stack({len(signal_columns)}, {stack}) as (signal, x)"))
    agg = long.groupBy("ticker", "signal").agg(
        F.count("*").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_samp("x", "y").alias("cxy"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    # A constant signal or return has no fit: try_divide gives NULL instead of failing.
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    r_squared = F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))
    return agg.select("ticker", "signal", "n", slope.alias("slope"),
                      (F.col("my") - slope * F.col("mx")).alias("intercept"), r_squared.alias("r_squared"))


def event_abnormal_returns(fact, dim_date, dim_ticker, daily, benchmark: str = "BRDX", min_severity: int = 3
                           ) -> DataFrame:
    """Abnormal returns around severe conflict days: each stock's log return minus the
    benchmark fund's on the same date, two rows before to two rows after, and their sum.

    The benchmark series has at most one row per day of the date dimension's range, so it is
    broadcast.  Windows run per ticker over its full series before the event filter; the sum
    is NULL unless all five abnormal returns exist.  Benchmark funds get no rows.
    """
    star = price_star(fact, dim_date, dim_ticker)
    bench = F.broadcast(star.where(F.col("ticker") == benchmark)
                        .select(F.col("full_date").alias("_b_date"), F.col("log_return").alias("_b_ret")))
    rows = star.join(bench, star.full_date == bench._b_date, "left") \
        .withColumn("abnormal", (F.col("log_return") - F.col("_b_ret")).cast("decimal(18,8)"))
    win = return_window(rows, "ticker", "full_date", "abnormal", prefix="abnormal_")
    names = ["abnormal_minus2d", "abnormal_minus1d", "abnormal_0d", "abnormal_1d", "abnormal_2d"]
    total = None
    for n in names:
        total = F.col(n) if total is None else total + F.col(n)
    days = daily.where(F.col("max_severity") >= min_severity).select("event_date", "max_severity")
    out = win.where(~F.coalesce(F.col("is_benchmark"), F.lit(False))) \
        .join(F.broadcast(days), win.full_date == days.event_date, "inner")
    return out.select("event_date", "ticker", "max_severity", *names,
                      total.cast("decimal(18,8)").alias("car_5d")).orderBy("event_date", "ticker")
