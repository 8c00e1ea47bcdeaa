"""Quality checks on small rows with known faults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import quality

DAY = dt.date(2025, 3, 3)


def facts(spark, *keys):
    rows = [{"price_sk": p, "ticker_sk": t, "date_sk": d, "trade_date": DAY, "source": None if p == 3 else "vendor"} for p, t, d in keys]
    return spark.createDataFrame(rows, schemas.PRICE_FACT)


def test_constraints_are_counted(spark):
    since = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    instruments = spark.createDataFrame([{"ticker": "A", "is_benchmark": None}, {"ticker": None, "valid_from": since, "is_benchmark": True},
                                         {"ticker": "C", "is_benchmark": False}], schemas.INSTRUMENTS)
    dates = spark.createDataFrame([{"date_sk": 1, "quarter": 5, "month": 0, "day": 31}, {"date_sk": None, "quarter": 4, "month": None, "day": 32}],
                                  schemas.DATE_DIMENSION)
    found = quality.check_constraints(instruments, dates, facts(spark, (1, 1, 1), (2, None, 1), (3, 1, None)))
    got = {(r.table_name, r.rule): r.violations for r in found.collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "instruments"} == {
        "ticker_not_null": 1, "is_benchmark_not_null": 1, "valid_from_not_null": 2}
    assert [got["date_dimension", f"{c}_range"] for c in ("quarter", "month", "day", "week_of_year")] == [1, 1, 1, 0]
    assert [got["date_dimension", f"{c}_not_null"] for c in ("date_sk", "month", "day")] == [1, 1, 0]
    assert {k[1]: v for k, v in got.items() if k[0] == "price_fact"} == {
        "ticker_sk_not_null": 1, "date_sk_not_null": 1, "trade_date_not_null": 0, "source_not_null": 1}


def test_repeated_keys_are_listed_and_nulls_ignored(spark):
    rows = facts(spark, (1, 1, 1), (1, 2, 1), (1, 2, 1), (None, None, 1), (None, None, 1))
    found = quality.check_unique([("fact", rows, ["price_sk"]), ("fact", rows, ["ticker_sk", "trade_date"])])
    assert sorted(map(tuple, found.collect())) == [("fact", "price_sk", "1", 3), ("fact", "ticker_sk,trade_date", "2|2025-03-03", 2)]


def test_dangling_references_are_listed(spark):
    tickers, dates = spark.createDataFrame([(1,)], "ticker_sk long"), spark.createDataFrame([(7,)], "date_sk int")
    found = quality.check_references(facts(spark, (1, 1, 7), (2, 5, 7), (4, 1, 8), (5, None, None)), tickers, dates)
    assert {(r.price_sk, r.missing) for r in found.collect()} == {(2, "ticker"), (4, "date"), (5, "ticker"), (5, "date")}


def test_a_count_out_of_bounds_stops_the_write(spark):
    rows = [quality.observed(spark.range(5), name, F.count("*")) for name in ("low", "high", "exact")]
    good = quality.count_checks(rows, {"low": (0, 5), "high": (5, 9), "exact": (5, 5)})
    assert len(quality.gate(good)) == 3
    with pytest.raises(quality.CountGateError, match="high"):
        quality.gate(quality.count_checks(rows, {"low": (0, 5), "high": (6, 9), "exact": (5, 5)}))
