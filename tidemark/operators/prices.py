"""Price snapshot operators: flatten landed snapshots, compute returns, build silver and gold.

Design notes
------------
* A landed snapshot keeps all its bars in one ``rows`` array, so per-snapshot work (sorting
  bars by date, the previous bar, the first-bar flag) is done with higher-order array
  functions inside the row.  No shuffle is needed for returns.
* Silver is kept as a *state* per ``(symbol, trade_date)``: the typed values of the last
  landed bar (by ``(ingest_date, landed_at, snapshot_id)``) plus the return of the last
  bar that was not first in its snapshot.  Two states merge with ``max_by`` on those
  landing orders, which is associative and commutative, so a batch build, a rerun, a
  replay after a stop and a stream in any batch sizes all reach the same table.
  The reduction is an aggregation with map-side partial merging, which absorbs symbols
  that are re-landed many times; Spark runs it sort-based (the state is a struct), so
  large groups spill to disk instead of exhausting memory.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.columns import ISO_DATE, date_key, log_ratio, nan_to_null, to_price, to_return

BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume", "dividends", "stock_splits"]
SILVER_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume",
                  "dividend_amount", "split_coefficient", "log_return", "source", "year", "month"]
GOLD_COLUMNS = ["price_sk", "ticker_sk", "date_sk", "trade_date", "open", "high", "low", "close",
                "adj_close", "volume", "log_return", "source"]


def landing_order(ingest_date="ingest_date", landed_at="landed_at", snapshot_id="snapshot_id") -> Column:
    """The order in which snapshots are applied: ingest date, then landing time, then id."""
    return F.struct(F.col(ingest_date).alias("ingest_date"), F.col(landed_at).alias("landed_at"),
                    F.col(snapshot_id).alias("snapshot_id"))


def _bar_date(c: Column) -> Column:
    # First ten characters as yyyy-MM-dd, so a "T00:00:00" suffix is ignored.  A cast is much faster than
    # a date pattern, but it takes other forms too.
    day = F.substring(c, 1, 10)
    return F.when(day.rlike(ISO_DATE), day.try_cast("date"))


def snapshot_bars(snapshots: DataFrame) -> DataFrame:
    """One typed row per element of ``rows`` in every landed snapshot (repeats kept)."""
    s = snapshots.select(
        "snapshot_id", "symbol", F.try_to_date("ingest_date", "yyyy-MM-dd").alias("ingest_date"),
        "landed_at", F.col("meta.source").alias("source"),
        F.posexplode("rows").alias("bar_pos", "bar"))
    return s.select(
        "snapshot_id", "symbol", "ingest_date", "landed_at", "source",
        F.col("bar_pos").cast("int").alias("bar_pos"), _bar_date(F.col("bar.date")).alias("trade_date"),
        *[nan_to_null(F.col(f"bar.{c}")).alias(c) for c in BAR_VALUES])


def ordered_bars(snapshots: DataFrame) -> DataFrame:
    """Bars with a readable date, each with its ``place`` by date in its snapshot and the adjusted close ``before`` it.

    The bar before is the one with the next lower trade date of the same snapshot; the first has place 0 and none.
    """
    dated = F.filter(
        F.transform("rows", lambda r: F.struct(
            _bar_date(r["date"]).alias("trade_date"),
            *[nan_to_null(r[c]).alias(c) for c in BAR_VALUES])),
        lambda b: b["trade_date"].isNotNull())
    keys = ["snapshot_id", "symbol", "ingest_date", "landed_at", "source"]
    s = snapshots.select(
        "snapshot_id", "symbol", F.try_to_date("ingest_date", "yyyy-MM-dd").alias("ingest_date"),
        "landed_at", F.col("meta.source").alias("source"), F.array_sort(dated).alias("bars"))
    before = F.concat(F.array(F.lit(None).cast("double")), F.col("bars.adj_close"))
    pairs = F.arrays_zip(F.col("bars").alias("bar"), before.alias("before"))
    # The last close comes before no bar.
    s = s.select(*keys, F.posexplode(pairs).alias("place", "pair")).where(F.col("pair.bar").isNotNull())
    return s.select(*keys, "place", "pair.bar.*", "pair.before")


def snapshot_returns(snapshots: DataFrame) -> DataFrame:
    """Bars with a readable date, each with its log return inside its own snapshot.

    The first bar of a snapshot has no return (``is_first``).  Computed on the landed doubles
    and rounded half-even to 8 places; NULL for missing, NaN, zero or negative prices.
    """
    return ordered_bars(snapshots).select(
        "snapshot_id", "symbol", "ingest_date", "landed_at", "source", "trade_date", *BAR_VALUES,
        (F.col("place") == 0).alias("is_first"), to_return(log_ratio("adj_close", "before")).alias("log_return"))


def log_returns(snapshots: DataFrame) -> DataFrame:
    """``(snapshot_id, symbol, trade_date, adj_close, log_return)`` per dated bar."""
    return snapshot_returns(snapshots).select("snapshot_id", "symbol", "trade_date", "adj_close", "log_return")


def latest_snapshot_ids(snapshots: DataFrame, pinned=None) -> DataFrame:
    """Each symbol's chosen snapshot: the newest by landing order, or the newest landed on ``pinned``.

    Only the small key columns are read, so the choice costs a scan of ids, not of bars.
    """
    cand = snapshots.select("symbol", "snapshot_id", "landed_at",
                            F.try_to_date("ingest_date", "yyyy-MM-dd").alias("ingest_date"))
    if pinned is not None:
        cand = cand.where(F.col("ingest_date") == F.lit(pinned).cast("date"))
    return cand.groupBy("symbol").agg(
        F.max_by("snapshot_id", landing_order()).alias("snapshot_id"),
        F.max(landing_order()).alias("chosen"))


def latest_snapshot(snapshots: DataFrame, pinned=None) -> DataFrame:
    """Bars of each symbol's chosen snapshot only; bars of older snapshots never appear."""
    chosen = latest_snapshot_ids(snapshots, pinned).select("snapshot_id")
    picked = snapshots.join(chosen, "snapshot_id", "left_semi")
    return snapshot_bars(picked).select(
        "symbol", "snapshot_id", "ingest_date", "bar_pos", "trade_date",
        "open", "high", "low", "close", "adj_close", "volume")


# --------------------------------------------------------------------------- silver

def _silver_values() -> Column:
    """The typed silver values of a landed bar."""
    return F.struct(*[to_price(c).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
                    nan_to_null("volume").try_cast("bigint").alias("volume"),
                    to_price("dividends").alias("dividend_amount"),
                    to_price("stock_splits").alias("split_coefficient"),
                    F.col("source"))


def bar_states(bars: DataFrame) -> DataFrame:
    """Turn dated bars with returns into silver states, one per bar (before reduction)."""
    order = landing_order()
    return bars.select(
        "symbol", "trade_date", _silver_values().alias("v"), order.alias("w_order"), F.col("log_return"),
        F.when(~F.col("is_first"), order).alias("lr_order"))


def landed_states(snapshots: DataFrame) -> DataFrame:
    """What each landed bar offers to silver, as it was landed: ``value``, and ``change`` if it is not first.

    Both begin with the landing order, so that the greatest ones count.  Snapshots are packed so tightly in their
    files that the bars of one file split can fill a task's memory when they are sorted to be reduced.  They are
    dealt out first.
    """
    order = ["ingest_date", "landed_at", "snapshot_id", "place"]
    return ordered_bars(deal_snapshots(snapshots)).select(
        "symbol", "trade_date", F.struct(*order, *BAR_VALUES, "source").alias("value"),
        F.when(F.col("place") > 0, F.struct(*order, "adj_close", "before")).alias("change"))


def latest_states(snapshots: DataFrame) -> DataFrame:
    """The silver states of landed snapshots, one per symbol and trade date.

    A bar is landed again with each snapshot of the days after it, so only those that count are rounded and typed.
    """
    last = landed_states(snapshots).groupBy("symbol", "trade_date").agg(F.max("value").alias("value"), F.max("change").alias("change"))
    changed = landing_order("change.ingest_date", "change.landed_at", "change.snapshot_id")
    return last.select("symbol", "trade_date", "value.*", "change").select(
        "symbol", "trade_date", _silver_values().alias("v"), landing_order().alias("w_order"),
        to_return(log_ratio("change.adj_close", "change.before")).alias("log_return"),
        F.when(F.col("change").isNotNull(), changed).alias("lr_order"))


def deal_snapshots(snapshots: DataFrame) -> DataFrame:
    """Spread snapshots over all shuffle partitions.

    The number is given, as Spark would otherwise join partitions again by their packed size, a small part
    of what their bars take.
    """
    return snapshots.repartition(int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), "snapshot_id")


def reduce_states(states: DataFrame) -> DataFrame:
    """Merge silver states per ``(symbol, trade_date)``: last landed values, last non-first return."""
    agg = states.groupBy("symbol", "trade_date").agg(
        F.max_by("v", "w_order").alias("v"),
        F.max("w_order").alias("w_order"),
        F.max_by("log_return", "lr_order").alias("log_return"),
        F.max("lr_order").alias("lr_order"))
    return agg


def states_to_silver(states: DataFrame) -> DataFrame:
    """Project reduced states to the silver columns."""
    return states.select(
        "symbol", "trade_date", "v.open", "v.high", "v.low", "v.close", "v.adj_close", "v.volume",
        "v.dividend_amount", "v.split_coefficient", "log_return", "v.source",
        F.year("trade_date").alias("year"), F.month("trade_date").alias("month"))


def silver_states(snapshots: DataFrame, stored_states: DataFrame | None = None) -> DataFrame:
    """Apply landed snapshots (in landing order) on top of stored silver states."""
    states = latest_states(snapshots)
    if stored_states is None:
        return states
    return reduce_states(states.unionByName(stored_states.select(*states.columns)))


def silver_prices(snapshots: DataFrame) -> DataFrame:
    """The silver price table: one typed row per symbol and trade date."""
    return states_to_silver(silver_states(snapshots))


# --------------------------------------------------------------------------- gold

def current_tickers(instruments: DataFrame) -> DataFrame:
    """``ticker -> ticker_sk`` of current rows (NULL ``valid_to``); latest ``valid_from``, then key."""
    return (instruments.where(F.col("valid_to").isNull() & F.col("ticker").isNotNull())
            .groupBy("ticker")
            .agg(F.max_by("ticker_sk", F.struct("valid_from", "ticker_sk")).alias("ticker_sk")))


def price_key(ticker_sk: str, date_sk: str) -> Column:
    """The key of a price fact row, made of the keys of its ticker version and its date."""
    return F.col(ticker_sk) * F.lit(1_000_000_000) + F.col(date_sk)


def gold_prices(silver: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Key silver rows to the ticker dimension; returns ``(gold, rejects)``.

    Rejects are the silver rows whose symbol has no current instrument row.
    """
    keys = current_tickers(instruments).withColumnRenamed("ticker", "symbol")
    gold = (silver.join(keys, "symbol", "inner")
            .withColumn("date_sk", date_key("trade_date"))
            .withColumn("price_sk", price_key("ticker_sk", "date_sk"))
            .select(*GOLD_COLUMNS))
    rejects = silver.join(keys, "symbol", "left_anti")
    return gold, rejects


def unknown_ticker_rejects(silver: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per symbol that cannot be keyed: silver rows and their date span."""
    _, rejects = gold_prices(silver, instruments)
    return rejects.groupBy("symbol").agg(
        F.count("*").alias("rows"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"))


# --------------------------------------------------------------------------- audits

def _changed(cur_close, prev_close, cur_adj, prev_adj):
    """Flags (close changed, adjusted close changed) between two consecutive deliveries."""
    close = ~cur_close.eqNullSafe(prev_close)
    moved = F.coalesce(F.abs(cur_adj - prev_adj) > F.lit(1e-9) * F.abs(prev_adj), F.lit(False))
    adj = (cur_adj.isNull() != prev_adj.isNull()) | moved
    return close, adj


def revision_audit(snapshots: DataFrame, pieces: int | None = None) -> DataFrame:
    """Bars whose values changed between deliveries of the same symbol and trade date.

    Deliveries are counted in landing order.  A symbol re-landed many times a day can give
    one ``(symbol, trade_date)`` a very long delivery sequence, so the sequence is not put
    in one window: deliveries are range-partitioned on the full landing order (which cuts
    even one long sequence into several contiguous pieces), changes are counted inside each
    piece, and the piece boundaries are compared with a window over one row per piece.
    """
    from pyspark.sql.window import Window

    spark = snapshots.sparkSession
    n = pieces or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = ["symbol", "trade_date", "ingest_date", "landed_at", "snapshot_id"]
    bars = (snapshot_bars(snapshots).where(F.col("trade_date").isNotNull())
            .select(*order, "close", "adj_close")
            .repartitionByRange(n, *order)
            .withColumn("piece", F.spark_partition_id()))
    o = F.struct("ingest_date", "landed_at", "snapshot_id")
    w = Window.partitionBy("symbol", "trade_date", "piece").orderBy("ingest_date", "landed_at", "snapshot_id")
    cc, ac = _changed(F.col("close"), F.lag("close").over(w), F.col("adj_close"), F.lag("adj_close").over(w))
    first = F.row_number().over(w) == 1
    inner = bars.select("symbol", "trade_date", "piece", "close", "adj_close", o.alias("o"),
                        F.when(~first & cc, 1).otherwise(0).alias("cc"),
                        F.when(~first & ac, 1).otherwise(0).alias("ac"))
    per_piece = inner.groupBy("symbol", "trade_date", "piece").agg(
        F.count("*").alias("n"), F.sum("cc").alias("cc"), F.sum("ac").alias("ac"), F.min("o").alias("o"),
        F.min_by(F.struct("close", "adj_close"), "o").alias("head"),
        F.max_by(F.struct("close", "adj_close"), "o").alias("tail"))
    # At most one row per piece of a sequence: this window stays small for any key.
    w2 = Window.partitionBy("symbol", "trade_date").orderBy("o")
    prev_tail = F.lag("tail").over(w2)
    bc, ba = _changed(F.col("head.close"), prev_tail["close"], F.col("head.adj_close"), prev_tail["adj_close"])
    has_prev = F.row_number().over(w2) > 1
    stitched = per_piece.select(
        "symbol", "trade_date", "n", "o", "head", "tail",
        (F.col("cc") + F.when(has_prev & bc, 1).otherwise(0)).alias("cc"),
        (F.col("ac") + F.when(has_prev & ba, 1).otherwise(0)).alias("ac"))
    out = stitched.groupBy("symbol", "trade_date").agg(
        F.sum("n").alias("deliveries"), F.sum("cc").cast("bigint").alias("close_changes"),
        F.sum("ac").cast("bigint").alias("adj_changes"),
        F.min_by("head.close", "o").alias("first_close"), F.max_by("tail.close", "o").alias("last_close"))
    out = out.withColumn("deliveries", F.col("deliveries").cast("bigint"))
    return out.where((F.col("deliveries") >= 2) & ((F.col("close_changes") > 0) | (F.col("adj_changes") > 0)))


def snapshot_replacements(snapshots: DataFrame) -> DataFrame:
    """Repeated landings of one ``(symbol, ingest_date)``: which one is kept, how many differ.

    Landings are first grouped by their whole ``rows`` value (NaN equals NaN in grouping
    keys), so identical re-landings collapse map-side before any shuffle of one hot key.
    """
    s = snapshots.select("symbol", F.try_to_date("ingest_date", "yyyy-MM-dd").alias("ingest_date"),
                         "rows", F.struct("landed_at", "snapshot_id").alias("o"))
    by_value = s.groupBy("symbol", "ingest_date", "rows").agg(
        F.count("*").alias("n"), F.max("o").alias("latest"))
    by_value = by_value.select("symbol", "ingest_date", "n", "latest",
                               F.coalesce(F.size("rows"), F.lit(0)).alias("size"))
    out = by_value.groupBy("symbol", "ingest_date").agg(
        F.sum("n").alias("landings"), F.max("latest").alias("kept"),
        F.max_by(F.struct("n", "size"), "latest").alias("kept_group"))
    return out.select(
        "symbol", "ingest_date", F.col("landings").cast("bigint").alias("landings"),
        F.col("kept.snapshot_id").alias("kept_snapshot_id"),
        F.col("kept_group.size").cast("bigint").alias("kept_rows"),
        (F.col("landings") - 1).cast("bigint").alias("replaced"),
        (F.col("landings") - F.col("kept_group.n")).cast("bigint").alias("differing"))


def _outside(bar: Column, c: str) -> Column:
    """Whether a landed bar's number is one that its silver column cannot hold, infinities included."""
    value = bar[c]
    outside = (value >= 2.0 ** 63) | (value < -2.0 ** 63) if c == "volume" else F.abs(value) >= 1e12
    return ~F.isnan(value) & outside


def _too_large(bar: Column) -> Column:
    """The names of a landed bar's numbers that their silver columns cannot hold."""
    return F.array_compact(F.array(*[F.when(_outside(bar, c), F.lit(c)) for c in sorted(BAR_VALUES)]))


def overflowing_bars(snapshots: DataFrame) -> DataFrame:
    """Per symbol, landed bars with a number too large for its column, which silver stores as NULL."""
    # Bars are counted without naming the columns, as nearly all of them fit.
    rows = F.coalesce("rows", F.array().cast(snapshots.schema["rows"].dataType))
    found = F.size(F.filter(rows, lambda bar: reduce(or_, [_outside(bar, c) for c in BAR_VALUES])))
    return snapshots.groupBy("symbol").agg(F.sum(found).alias("overflowing_bars"))


def overflow_report(deliveries: DataFrame) -> DataFrame:
    """Per symbol with such bars: how many there are, the columns concerned, and the first and last date.

    ``deliveries`` has ``symbol`` and ``rows``; repeated deliveries count each time.
    """
    bars = deliveries.select("symbol", F.explode("rows").alias("bar"))
    bars = bars.select("symbol", _bar_date(F.col("bar.date")).alias("day"), _too_large(F.col("bar")).alias("names")).filter(F.size("names") > 0)
    return bars.groupBy("symbol").agg(
        F.count("*").alias("bars"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("column_names"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"))


def routine_snapshots(snapshots: DataFrame, as_of, lookback_days: int = 7) -> DataFrame:
    """Snapshots a routine daily run processes: landed from ``as_of - lookback_days`` to ``as_of``."""
    d = F.try_to_date("ingest_date", "yyyy-MM-dd")
    a = F.lit(str(as_of)).cast("date")
    return snapshots.where(d.between(F.date_sub(a, lookback_days), a))
