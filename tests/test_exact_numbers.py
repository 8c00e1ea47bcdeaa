"""Rounding happens once, from exact values, however large they are."""

import random
from decimal import ROUND_HALF_UP, Decimal as D, getcontext

from pyspark.sql import functions as F

from tidemark.functions.columns import is_json_array, rounded_ratio
from tidemark.operators import marts, oil, prices, windows


def test_ratios_equal_exact_arithmetic(spark):
    draw = random.Random(1)
    pairs = [tuple(draw.choice([1, -1]) * draw.randrange(10 ** draw.randrange(1, 19)) for _ in "ab") for _ in range(500)]
    pairs += [(5, 1_000_000), (-5, 1_000_000), (5, -1_000_000), (1, 0), (0, 3)]
    getcontext().prec = 80
    rows = spark.createDataFrame([(D(a), D(b)) for a, b in pairs], "a decimal(18,0), b decimal(18,0)")
    for r in rows.select("a", "b", rounded_ratio("a", "b", 4, 100).alias("q")).collect():
        assert r.q == (None if r.b == 0 else (r.a * 100 / r.b).quantize(D("0.0001"), ROUND_HALF_UP))


def test_changes_of_large_prices(spark):
    rows = spark.createDataFrame([("x", i, D(p)) for i, p in enumerate(["1000000", "999999999999.999999", "-37.63", "0", "2"])],
                                 "k string, at int, price decimal(18,6)")
    got = windows.pct_change_window(rows, "k", "at", "price", horizons=(1,)).orderBy("at").collect()
    assert [r.pct_change_1d for r in got] == [D("99999900.0000"), D("-100.0000"), D("-100.0000"), None, None]


def test_oil_price_is_rounded_once(spark):
    texts = {"70.1234565000000001": "70.123457", "70.1234565": "70.123456", "70.12345649999999999": "70.123456", " 70 ": "70"}
    rows = spark.createDataFrame([("2025-06-01", "2025-05-30", "EPCBRENT", t) for t in texts],
                                 "ingest_date string, period string, product string, value string")
    got = oil.typed_records(rows).withColumn("text", F.monotonically_increasing_id()).orderBy("text").collect()
    assert [r.price for r in got] == [D(p) for p in texts.values()]


def test_mean_severity_of_a_large_group(spark):
    days = spark.createDataFrame([(i, 4 if i == 200 else 3) for i in range(201)], "n int, severity tinyint").select(
        F.date_add(F.lit("2025-01-01").cast("date"), "n").alias("event_date"), F.col("severity").alias("max_severity"),
        F.lit(True).alias("has_conflict"), F.lit("sanctions").alias("top_event_category"), F.lit(False).alias("hormuz_flag"))
    fact = days.select(F.date_format("event_date", "yyyyMMdd").cast("int").alias("date_sk"), F.lit(1).cast("long").alias("ticker_sk"),
                       F.lit(D("0.01")).cast("decimal(18,8)").alias("log_return"))
    ticker = spark.createDataFrame([(1, "A", "Alpha", "Energy")], "ticker_sk long, ticker string, company_name string, sector string")
    none = spark.createDataFrame([], "date_sk int, oil_type string, trade_date date, price decimal(18,6)")
    row = marts.mart_category_impact(fact, ticker, days, none).first()
    assert (row.event_days, row.avg_severity, row.avg_stock_return_pct) == (201, D("3.00"), D("1.0000"))


def test_only_whole_arrays_parse(spark):
    texts = {'[{"a": 1}]': True, "[]": True, ' ["a"]': True, '[{"a":1}] Hope this helps': False, "[1] [2]": False, "[1],[2]": False,
             '[1],"x":2': False, "[1]} x": False, "[1]] x": False, "[1": False, '{"a":1}': False, "text": False,
             '[{"a":1,"a":2}]': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_array("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_overflowing_bars_are_counted(spark):
    nan = float("nan")
    bar = "struct<date:string,open:double,high:double,low:double,close:double,adj_close:double,volume:double,dividends:double,stock_splits:double>"
    values = [("d", 1.0, 1.0, 1.0, 1e12, 1.0, 5.0, 0.0, 0.0), ("d", nan, 1.0, 1.0, 1.0, 1.0, 1e19, 0.0, 0.0), ("d", nan, None, 1.0, 1.0, 1.0, nan, 0.0, 0.0)]
    rows = spark.createDataFrame([("A", values), ("B", None)], f"symbol string, rows array<{bar}>")
    assert {r.symbol: r.overflowing_bars for r in prices.overflowing_bars(rows).collect()} == {"A": 2, "B": 0}
