"""Price operators on small made-up snapshots: rounding, returns, snapshot order, merges."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import prices
from tidemark.sources.tables import read_table

NAN = float("nan")


def bar(date, adj, close=None, volume=1000.0):
    close = adj if close is None else close
    return {"date": date, "open": close, "high": close, "low": close, "close": close, "adj_close": adj,
            "volume": volume, "dividends": 0.0, "stock_splits": 0.0}


def snap(sid, symbol, ingest, rows, landed=None, source="quotes_api"):
    landed = landed or dt.datetime.fromisoformat(ingest + "T07:00:00+00:00")
    return {"snapshot_id": sid, "symbol": symbol, "ingest_date": ingest, "landed_at": landed,
            "meta": {"symbol": symbol, "ingest_date": ingest, "start_date": None, "source": source,
                     "row_count": len(rows)}, "rows": rows}


def snapshots(spark, items):
    return spark.createDataFrame(items, schemas.PRICE_SNAPSHOTS)


def instruments(spark, rows):
    base = {"company_name": "X", "sector": None, "subsector": None, "country": None, "exchange": "NEX",
            "is_benchmark": None, "valid_from": dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "valid_to": None}
    return spark.createDataFrame([{**base, **r} for r in rows], schemas.INSTRUMENTS)


# The worked example: one ticker in June 2025 with invented prices.
WORKED = [bar("2025-06-11", 100.0), bar("2025-06-12", 102.0), bar("2025-06-13", 101.0), bar("2025-06-16", 105.0),
          bar("2025-06-17", 104.0), bar("2025-06-18", 106.0)]


def test_worked_example_returns(spark):
    df = snapshots(spark, [snap(1, "XOM", "2025-06-19", WORKED)])
    got = {r.trade_date.isoformat(): r.log_return for r in prices.log_returns(df).collect()}
    assert got == {"2025-06-11": None, "2025-06-12": Decimal("0.01980263"), "2025-06-13": Decimal("-0.00985230"),
                   "2025-06-16": Decimal("0.03883983"), "2025-06-17": Decimal("-0.00956945"),
                   "2025-06-18": Decimal("0.01904819")}


def test_bars_of_one_file_are_shared_by_tasks(spark):
    df = snapshots(spark, [snap(i, "XOM", "2025-06-19", WORKED) for i in range(40)]).coalesce(1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join tasks as small as these
    try:
        sizes = prices.landed_states(df).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 240 and max(sizes) < 160


def test_unsorted_rows_and_date_suffix(spark):
    rows = [bar("2025-06-13T00:00:00", 101.0), bar("2025-06-12", 102.0), bar("not a date", 5.0)]
    df = snapshots(spark, [snap(1, "XOM", "2025-06-19", rows)])
    got = sorted((r.trade_date, r.log_return) for r in prices.log_returns(df).collect())
    assert got == [(dt.date(2025, 6, 12), None), (dt.date(2025, 6, 13), Decimal("-0.00985230"))]
    assert prices.snapshot_bars(df).where(F.col("trade_date").isNull()).count() == 1


def test_rounding_nan_and_zero_price(spark):
    rows = [bar("2025-06-12", 1.0000005), bar("2025-06-13", 1.0000015), bar("2025-06-16", NAN, volume=NAN),
            bar("2025-06-17", 0.0), bar("2025-06-18", 2.0)]
    df = snapshots(spark, [snap(1, "XOM", "2025-06-19", rows)])
    silver = {r.trade_date.isoformat(): r for r in prices.silver_prices(df).collect()}
    assert silver["2025-06-12"].adj_close == Decimal("1.000000")
    assert silver["2025-06-13"].adj_close == Decimal("1.000002")
    assert silver["2025-06-16"].adj_close is None and silver["2025-06-16"].volume is None
    # A zero price gives no return on either side, and never an error.
    assert silver["2025-06-17"].log_return is None and silver["2025-06-18"].log_return is None


def test_later_snapshot_wins_and_first_bar_keeps_stored_return(spark):
    first = snap(1, "XOM", "2025-06-19", WORKED)
    # A second snapshot starting 06-13 revises 06-16; its first bar has no return of its own.
    second = snap(2, "XOM", "2025-06-20", [bar("2025-06-13", 101.0), bar("2025-06-16", 106.0)])
    s = {r.trade_date.isoformat(): r for r in prices.silver_prices(snapshots(spark, [second, first])).collect()}
    assert s["2025-06-13"].log_return == Decimal("-0.00985230")
    assert s["2025-06-16"].adj_close == Decimal("106.000000")
    assert s["2025-06-16"].log_return == Decimal("0.04831858")  # ln(106 / 101)
    assert s["2025-06-17"].adj_close == Decimal("104.000000")


def test_latest_snapshot_is_per_symbol_not_per_date(spark):
    a = snap(1, "XOM", "2025-06-19", WORKED)
    b = snap(2, "XOM", "2025-06-20", [bar("2025-06-18", 106.0), bar("2025-06-19", 107.0)])
    c = snap(3, "XOM", "2025-06-20", [bar("2025-06-19", 108.0)],
             landed=dt.datetime(2025, 6, 20, 9, tzinfo=dt.timezone.utc))
    got = prices.latest_snapshot(snapshots(spark, [a, b, c])).collect()
    assert [(r.snapshot_id, r.trade_date.isoformat()) for r in got] == [(3, "2025-06-19")]
    pinned = prices.latest_snapshot(snapshots(spark, [a, b, c]), pinned="2025-06-19").collect()
    assert {r.snapshot_id for r in pinned} == {1}


def test_gold_keys_and_rejects(spark):
    df = snapshots(spark, [snap(1, "XOM", "2025-06-19", WORKED), snap(2, "ZZZ", "2025-06-19", WORKED)])
    inst = instruments(spark, [{"ticker_sk": 1, "ticker": "XOM"},
                               {"ticker_sk": 9, "ticker": "XOM", "valid_to": dt.datetime(2025, 3, 1)}])
    gold, rejects = prices.gold_prices(prices.silver_prices(df), inst)
    keys = {r.price_sk for r in gold.collect()}
    assert 1020250613 in keys and len(keys) == 6
    assert {r.symbol for r in rejects.collect()} == {"ZZZ"}


def test_snapshot_replacements_counts_differing_landings(spark):
    t = dt.datetime(2025, 6, 19, 7, tzinfo=dt.timezone.utc)
    items = [snap(1, "XOM", "2025-06-19", [bar("2025-06-18", NAN)], landed=t),
             snap(2, "XOM", "2025-06-19", [bar("2025-06-18", NAN)], landed=t + dt.timedelta(hours=1)),
             snap(3, "XOM", "2025-06-19", [bar("2025-06-18", 5.0)], landed=t + dt.timedelta(hours=2)),
             snap(4, "XOM", "2025-06-19", [bar("2025-06-18", 5.0)], landed=t + dt.timedelta(hours=3))]
    r = prices.snapshot_replacements(snapshots(spark, items)).collect()[0]
    assert (r.landings, r.kept_snapshot_id, r.kept_rows, r.replaced, r.differing) == (4, 4, 1, 3, 2)


def test_gold_day_reader_lists_skipped_days(spark, sf0001, tmp_path):
    from tidemark.plans import prices as plans
    skipped = []
    rows = plans.read_gold_days(spark, sf0001, dates=["2025-03-03", "2025-03-08", "2025-03-03"],
                                lake_root=str(tmp_path / "lake"), skipped=skipped)
    assert {r.trade_date.isoformat() for r in rows.collect()} == {"2025-03-03"}
    assert skipped == ["2025-03-08"]  # a Saturday: no prices


def test_revision_audit_is_the_same_however_sequences_are_cut(spark, sf001):
    from tests.compare import spark_rows
    from tidemark.sources.lake import read_landed
    snaps = read_landed(spark, sf001, "price_snapshots")
    one = sorted(spark_rows(prices.revision_audit(snaps, pieces=1)))
    many = sorted(spark_rows(prices.revision_audit(snaps, pieces=97)))
    assert one == many and len(one) > 0


def test_revision_audit_on_one_long_sequence(spark):
    # One symbol and date delivered 60 times (made-up re-landings): close flips every 10 deliveries.
    t = dt.datetime(2025, 6, 19, 7, tzinfo=dt.timezone.utc)
    items = [snap(i, "XOM", "2025-06-19", [bar("2025-06-18", 100.0 + (i // 10) % 2)],
                  landed=t + dt.timedelta(minutes=i)) for i in range(60)]
    for pieces in (1, 7, 40):
        r = prices.revision_audit(snapshots(spark, items), pieces=pieces).collect()
        assert [(x.deliveries, x.close_changes, x.adj_changes, x.first_close, x.last_close) for x in r] == \
            [(60, 5, 5, 100.0, 101.0)], pieces


def test_bars_are_unpacked_by_many_tasks(spark):
    df = snapshots(spark, [snap(i, "XOM", "2025-06-19", WORKED) for i in range(40)])
    tasks = prices.landed_states(df).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sum(r["count"] for r in tasks) == 240


def test_states_reduced_as_landed_equal_typed_bars_reduced(spark):
    twice = [bar("2025-06-17", 104.0), bar("2025-06-18", NAN), bar("2025-06-18", 107.1234565), bar("2025-06-19", -1.0), bar("2025-06-20", 9.0, volume=NAN)]
    df = snapshots(spark, [snap(1, "XOM", "2025-06-19", WORKED), snap(2, "XOM", "2025-06-20", twice), snap(3, "XOM", "2025-06-20", [bar("2025-06-17", 1.5)]),
                           snap(4, "CVX", "2025-06-20", [])])
    # One bar of a date for each snapshot, the greatest, as the merge of typed bars leaves a tie open.
    typed = prices.reduce_states(prices.bar_states(prices.snapshot_returns(df).where("not isnull(adj_close) or trade_date <> '2025-06-18'")))
    assert sorted(map(str, prices.latest_states(df).collect())) == sorted(map(str, typed.collect()))
