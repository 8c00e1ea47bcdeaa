"""Versions in force by day and running indexes, against plain loops."""

import datetime as dt
import math
import random
from decimal import Decimal

from tidemark.operators import history, windows

VERSION = "ticker string, valid_from timestamp, valid_to timestamp, ticker_sk long, subsector string"


def test_versions_in_force_equal_a_loop(spark):
    chance = random.Random(3)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def moment():
        return None if chance.random() < 0.15 else start + dt.timedelta(hours=12 * chance.randrange(80))

    # Versions overlap, nest, are empty or end before they start.
    versions = [(chance.choice("ABC"), moment(), moment(), i // 2, f"s{i}") for i in range(120)]
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(0, 42, 2)] + [dt.date(1, 1, 1), dt.date(9999, 12, 31)]
    frame = history.in_force_by_day(spark.createDataFrame(versions, VERSION), spark.createDataFrame([(d,) for d in days], "trade_date date"),
                                    "ticker", ["valid_from", "ticker_sk"])
    found = {(r.ticker, r.trade_date): (r.valid_from, r.ticker_sk) for r in frame.collect()}
    expected = {}
    for d in days:
        at = dt.datetime(d.year, d.month, d.day)
        for ticker, a, b, sk, _ in versions:
            a, b = (x and x.replace(tzinfo=None) for x in (a, b))
            if (a is None or a <= at) and (b is None or b > at):
                expected[ticker, d] = max(expected.get((ticker, d), (dt.datetime.min, -1)), (a or dt.datetime.min, sk))
    assert {k: (v[0] and v[0].replace(tzinfo=None), v[1]) for k, v in found.items()} == {
        k: (None if v[0] == dt.datetime.min else v[0], v[1]) for k, v in expected.items()}
    plan = frame._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_no_days(spark):
    frame = history.in_force_by_day(spark.createDataFrame([("A", None, None, 1, "s")], VERSION), spark.createDataFrame([], "trade_date date"), "ticker", ["ticker_sk"])
    assert frame.count() == 0 and frame.columns[-1] == "trade_date"


def test_days_of_versions_are_not_broadcast(spark):
    versions = spark.range(2).selectExpr("id ticker_sk", "concat('T', id) ticker", "timestamp'2025-01-01' valid_from", "cast(null as timestamp) valid_to",
                                         "'s' subsector")
    day = dt.date(2025, 1, 2)
    rows = spark.createDataFrame([(1, day, "T1", Decimal("0.5"))], "ticker_sk long, trade_date date, symbol string, log_return decimal(18,8)")
    keyed, grouped = history.keys_in_force(rows.select("ticker_sk", "trade_date"), versions), history.group_returns(rows, versions)
    assert keyed.first().in_force == 1 and grouped.first().members == 1
    for frame in (keyed, grouped):
        assert "BroadcastHashJoin [ticker#" not in frame._jdf.queryExecution().toString()


def test_versions_are_dealt_out_before_they_get_their_days(spark):
    versions = spark.createDataFrame([(f"T{i}", None, None, i, "s") for i in range(40)], VERSION).coalesce(1)
    days = spark.createDataFrame([(dt.date(2025, 1, 1) + dt.timedelta(days=i),) for i in range(3)], "trade_date date")
    frame = history.in_force_by_day(versions, days, "ticker", ["valid_from", "ticker_sk"])
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert frame.count() == 120 and "REPARTITION_BY_NUM" in plan.split("Generate explode", 1)[1]


def test_long_series_equals_a_loop(spark):
    chance = random.Random(8)
    rows = [(s, dt.date(1990, 1, 1) + dt.timedelta(days=i), None if chance.random() < 0.1 else Decimal(chance.randrange(-5, 6)).scaleb(-2))
            for s in "ab" for i in range(0, 12000, 3)]
    found = {(r.symbol, r.trade_date): r for r in windows.return_index(
        spark.createDataFrame(rows, "symbol string, trade_date date, log_return decimal(18,8)")).collect()}
    assert len(found) == len(rows)
    level = peak = day = symbol = None
    for s, d, change in rows:
        if s != symbol:
            symbol, level, peak = s, Decimal(0), None
        level += change or 0
        if peak is None or level > peak:
            peak, day = level, d
        r = found[s, d]
        assert math.isclose(r.return_index, 100 * math.exp(level)) and math.isclose(r.peak_index, 100 * math.exp(peak))
        assert r.peak_date == day
