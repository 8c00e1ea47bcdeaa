"""The worked example (one ticker, June 2025, invented values) through the event-study and impact marts."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from tests.test_events import WORKED as EVENT_DAYS
from tests.test_prices import WORKED as BARS, bar, instruments, snap, snapshots
from tidemark import schemas
from tidemark.operators import calendar, events, marts, prices
from tidemark.sources.lake import read_landed

BRENT = {"2025-06-11": "70.00", "2025-06-12": "69.00", "2025-06-13": "75.90", "2025-06-16": "73.00",
         "2025-06-17": "76.00", "2025-06-18": "77.00"}
WTI = {"2025-06-12": "68.00", "2025-06-13": "73.00", "2025-06-17": "74.00"}


@pytest.fixture(scope="module")
def parts(spark, data_dir):
    inst = instruments(spark, [{"ticker_sk": 1, "ticker": "XOM", "company_name": "Exxon"}])
    silver = prices.silver_prices(snapshots(spark, [snap(1, "XOM", "2025-06-19", BARS)]))
    fact, _ = prices.gold_prices(silver, inst)
    dim_date = calendar.date_dimension(spark, read_landed(spark, os.path.join(data_dir, "sf0.001"), "holiday_rules"))
    dim_ticker = inst
    daily = events.conflict_daily(spark, events.landed_events(spark.createDataFrame(EVENT_DAYS, schemas.EVENT_DAYS)))
    oil_rows = [(int(d.replace("-", "")), t, dt.date.fromisoformat(d), D(p))
                for t, series in (("Brent", BRENT), ("WTI", WTI)) for d, p in series.items()]
    oil = spark.createDataFrame(oil_rows, schemas.OIL_FACT)
    return fact, dim_date, dim_ticker, daily, oil


def test_event_study(parts):
    rows = marts.mart_event_study(*parts).collect()
    assert [r.event_date.isoformat() for r in rows] == ["2025-06-13", "2025-06-16"]
    a, b = rows
    assert [a.stock_return_minus2d, a.stock_return_minus1d, a.stock_return_0d, a.stock_return_1d, a.stock_return_2d] == \
        [None, D("0.01980263"), D("-0.00985230"), D("0.03883983"), D("-0.00956945")]
    assert [a.brent_pct_change_minus2d, a.brent_pct_change_minus1d, a.brent_pct_change_1d, a.brent_pct_change_2d] == \
        [D("8.4286"), D("10.0000"), D("-3.8208"), D("0.1318")]
    assert [a.wti_pct_change_minus2d, a.wti_pct_change_minus1d, a.wti_pct_change_1d, a.wti_pct_change_2d] == \
        [None, D("7.3529"), D("1.3699"), None]
    assert [b.brent_pct_change_minus2d, b.brent_pct_change_minus1d, b.brent_pct_change_1d, b.brent_pct_change_2d] == \
        [D("5.7971"), D("-3.8208"), D("4.1096"), D("5.4795")]
    assert b.wti_price is None and b.wti_pct_change_1d is None
    assert b.stock_return_2d == D("0.01904819")
    assert a.stock_close == D("101.000000") and a.max_severity == 5


def test_category_impact(parts):
    fact, _, dim_ticker, daily, oil = parts
    rows = {r.top_event_category: r for r in marts.mart_category_impact(fact, dim_ticker, daily, oil).collect()}
    m = rows["military_conflict"]
    assert (m.event_days, m.avg_severity, m.avg_stock_return_pct, m.min_stock_return_pct, m.max_stock_return_pct) == \
        (2, D("4.00"), D("1.4494"), D("-0.9852"), D("3.8840"))
    assert m.stddev_stock_return_pct == pytest.approx(3.4431, abs=1e-4)
    assert (m.avg_brent_price, m.avg_wti_price, m.hormuz_event_days) == (D("74.45"), D("73.00"), 1)
    s = rows["sanctions"]
    assert (s.event_days, s.avg_severity, s.avg_stock_return_pct, s.stddev_stock_return_pct) == \
        (1, D("2.00"), D("-0.9569"), None)
    assert (s.avg_brent_price, s.avg_wti_price, s.hormuz_event_days) == (D("76.00"), D("74.00"), 0)


def test_daily_signals_has_one_row_per_price_row(parts):
    fact, dim_date, dim_ticker, daily, oil = parts
    mart = marts.mart_daily_signals(fact, dim_date, dim_ticker, daily, oil)
    rows = {r.trade_date.isoformat(): r for r in mart.collect()}
    assert len(rows) == 6 and len(mart.columns) == 32
    assert rows["2025-06-12"].wti_price == D("68.000000") and rows["2025-06-11"].wti_price is None
    assert rows["2025-06-12"].top_event_summary == "" and rows["2025-06-12"].event_count == 0


def test_price_sk_of_the_example(parts):
    fact = parts[0]
    assert fact.where("trade_date = '2025-06-13'").first().price_sk == 1020250613


def test_marts_use_a_stored_fact(spark, sf0001, tmp_path):
    from tests.compare import spark_rows
    from tidemark.plans import marts as plans, prices as price_plans
    fact = price_plans.price_refresh(spark, sf0001, lake_root=str(tmp_path / "lake"))
    derived = plans.mart_event_study(spark, sf0001)
    from_stored = plans.mart_event_study(spark, sf0001, stored={"fact": fact})
    assert spark_rows(derived) == spark_rows(from_stored)


def test_abnormal_returns_against_the_benchmark(spark, data_dir):
    # Invented prices: XOM as in the worked example, and a benchmark fund rising 1 each day.
    from tidemark import schemas
    from tidemark.operators import calendar, events, prices
    from tidemark.sources.lake import read_landed
    bench_bars = [bar(d, 50.0 + i) for i, d in enumerate(["2025-06-11", "2025-06-12", "2025-06-13", "2025-06-16",
                                                           "2025-06-17", "2025-06-18"])]
    snaps = snapshots(spark, [snap(1, "XOM", "2025-06-19", BARS), snap(2, "BRDX", "2025-06-19", bench_bars)])
    inst = instruments(spark, [{"ticker_sk": 1, "ticker": "XOM"},
                               {"ticker_sk": 2, "ticker": "BRDX", "is_benchmark": True}])
    fact, _ = prices.gold_prices(prices.silver_prices(snaps), inst)
    dim_date = calendar.date_dimension(spark, read_landed(spark, os.path.join(data_dir, "sf0.001"), "holiday_rules"))
    daily = events.conflict_daily(spark, events.landed_events(spark.createDataFrame(EVENT_DAYS, schemas.EVENT_DAYS)))
    rows = marts.event_abnormal_returns(fact, dim_date, inst, daily).collect()
    assert [(r.event_date.isoformat(), r.ticker) for r in rows] == [("2025-06-13", "XOM"), ("2025-06-16", "XOM")]
    a = rows[1]
    # 06-16: XOM ln(105/101) minus BRDX ln(53/52).
    assert a.abnormal_0d == D("0.03883983") - D("0.01904819")
    assert a.car_5d == sum([a.abnormal_minus2d, a.abnormal_minus1d, a.abnormal_0d, a.abnormal_1d, a.abnormal_2d])
    assert rows[0].abnormal_minus2d is None and rows[0].car_5d is None
