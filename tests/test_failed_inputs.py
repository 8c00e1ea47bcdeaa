"""Unreadable files and responses are reported, and what was stored for their days stays."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import json_has_list
from tidemark.plans import oil

RANGE = ("2025-01-01", "2025-01-04")


@pytest.mark.parametrize("text, valid", [
    ('{"events": []}', True), (' {"a": 1, "events": [{"x": [1]}]} ', True), ('{"events": {}}', False), ('{"events": "[1]"}', False),
    ('{"events": null}', False), ('{"events": []', False), ('{"events": []} tail', False), ('{"events": []}, {"events": []}', False),
    ("[]", False), ("", False), (None, False), ("null", False)])
def test_whole_text_must_be_valid(spark, text, valid):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(json_has_list("t", "$.events")).first()[0] is valid


def event_file(topic, day, *severities, end=None):
    events = [{"event_date": day, "event_category": "sanctions", "event_summary": f"{topic} {s}", "severity": s} for s in severities]
    return topic, day, json.dumps({"event_date": day, "event_count": len(events), "events": events})[:end]


def test_each_response_has_its_outcome(spark, tmp_path):
    def refresh(*responses):
        rows = [(dt.datetime(2025, 6, day, hour, tzinfo=dt.timezone.utc), text) for day, hour, text in responses]
        fact, report = oil.oil_response_job(spark, spark.createDataFrame(rows, "received_at timestamp, response string"), str(tmp_path), product="EPCBRENT")
        outcomes = report["responses"].orderBy("received_at").select(F.dayofmonth("received_at"), "status", "records").collect()
        landed = oil.read_table(spark, f"{tmp_path}/bronze").groupBy("ingest_date").count().orderBy("ingest_date")
        return {r.date_sk: float(r.price) for r in fact.collect()}, [tuple(r) for r in outcomes], [tuple(r) for r in landed.collect()]

    def body(**prices):
        return json.dumps({"response": {"data": [{"period": f"2025-06-{k[1:]}", "value": v} for k, v in prices.items()]}})

    first = refresh((10, 1, body(d06=60)), (10, 9, body(d06=61, d09="62.5")), (11, 2, body(d10=63)[:-3]), (12, 2, body(d11=64)))
    assert first == ({20250606: 61, 20250609: 62.5, 20250611: 64}, [(10, "replaced", 0), (10, "landed", 2), (11, "failed", 0), (12, "landed", 1)],
                     [("2025-06-10", 2), ("2025-06-12", 1)])
    again = refresh((10, 10, body()), (12, 3, "no service"), (13, 1, None))
    assert again[1:] == ([(10, "empty", 0), (12, "failed", 0), (13, "failed", 0)], [("2025-06-12", 1)])
