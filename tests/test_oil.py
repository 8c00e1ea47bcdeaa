"""Oil records: typing, newest landing wins, first write wins for the direct load."""

from decimal import Decimal as D

from tidemark import schemas
from tidemark.operators import oil


def rec(ingest, period, value, product="EPCBRENT"):
    return (ingest, period, product, "n", "a", value, "$/BBL")


def typed(spark, rows):
    return oil.typed_records(spark.createDataFrame(rows, schemas.OIL_RECORDS))


def test_price_text_is_parsed_exactly(spark):
    rows = [rec("2025-06-10", "2025-06-09", v) for v in [" 70.5", "NA", ".", "", None, "70.1234565", "x1"]]
    assert [r.price for r in typed(spark, rows).collect()] == [D("70.500000"), None, None, None, None,
                                                               D("70.123456"), None]


def test_newest_landing_wins_and_unknown_products_drop(spark):
    rows = [rec("2025-06-10", "2025-06-09", "70"), rec("2025-06-11", "2025-06-09", "71"),
            rec("2025-06-12", "2025-06-09", "NA"), rec("2025-06-11", "2025-06-09", "69", "EPCWTI"),
            rec("2025-06-11", "2025-06-09", "50", "EPCOTHER"), rec("2025-06-11", "2024-12-31", "60")]
    fact = {(r.oil_type, r.date_sk): r.price for r in oil.oil_fact(typed(spark, rows)).collect()}
    assert fact == {("Brent", 20250609): D("71.000000"), ("WTI", 20250609): D("69.000000")}


def test_direct_load_keeps_first_write(spark):
    rows = [rec("2025-06-10", "2025-06-09", "70"), rec("2025-06-11", "2025-06-09", "71"),
            rec("2025-06-11", "2025-06-10", "72")]
    table, report = oil.direct_brent_load(typed(spark, rows))
    got = {r.date.isoformat(): (r.price, r.inserted_by.isoformat()) for r in table.collect()}
    assert got == {"2025-06-09": (D("70.000000"), "2025-06-10"), "2025-06-10": (D("72.000000"), "2025-06-11")}
    assert {r.ingest_date.isoformat(): r.inserted for r in report.collect()} == {"2025-06-10": 1, "2025-06-11": 1}


def test_latest_brent_is_top_k_by_period(spark):
    rows = [rec("2025-06-20", f"2025-06-{d:02d}", str(60 + d)) for d in range(1, 16)]
    got = [r.period.day for r in oil.latest_brent(typed(spark, rows), n=3).collect()]
    assert got == [15, 14, 13]


def test_provider_responses_unwrap_to_records(spark):
    # Made-up provider responses for the test: quoted and bare numbers, an empty data list.
    raw = spark.createDataFrame([
        ("2025-06-10", '{"response": {"data": [{"period": "2025-06-09", "value": 70.5},'
                       ' {"period": "2025-06-06", "product": "EPCWTI", "value": "66.1"}]}}'),
        ("2025-06-11", '{"response": {"data": []}}')], "ingest_date string, response string")
    got = sorted(tuple(r) for r in oil.parse_oil_responses(raw, product="EPCBRENT").collect())
    assert got == [("2025-06-10", "2025-06-06", "EPCWTI", "66.1"), ("2025-06-10", "2025-06-09", "EPCBRENT", "70.5")]
