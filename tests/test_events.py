"""Event operators on small made-up event days: choice of landing, significance, tie-breaks, quiet days."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import events


def ev(date, cat, sev, conf="exact", location=None, summary="s", actors=None):
    return {"event_date": date, "event_category": cat, "event_summary": summary, "severity": sev,
            "date_confidence": conf, "actors": actors, "location": location, "description": None,
            "source_hint": None, "url_hash": None, "ingest_period": None}


def doc(doc_id, day, items, topic="t1", landed="2025-06-20T06:00:00+00:00"):
    return {"doc_id": doc_id, "topic": topic, "event_date": day, "landed_at": dt.datetime.fromisoformat(landed),
            "event_count": len(items), "events": items}


# The worked example's events (invented): 06-13 has five, 06-14 is a Saturday, 06-16 and 06-17 one each.
WORKED = [
    doc(1, "2025-06-13", [ev("2025-06-13", "sanctions", 2), ev("2025-06-13", "military_conflict", 5, summary="top"),
                          ev("2025-06-13", "security_incidents", 5, location="Strait of Hormuz"),
                          ev("2025-06-13", "diplomatic_shifts", 1), ev("2025-06-13", "nuclear_diplomacy", 4, "approximate")]),
    doc(2, "2025-06-14", [ev("2025-06-14", "military_conflict", 4)]),
    doc(3, "2025-06-16", [ev("2025-06-16", "military_conflict", 3, conf=None)]),
    doc(4, "2025-06-17", [ev("2025-06-17", "sanctions", 2)]),
]


def landed(spark, docs):
    return events.landed_events(spark.createDataFrame(docs, schemas.EVENT_DAYS))


def test_worked_example_daily_fact(spark):
    fact = events.conflict_daily(spark, landed(spark, WORKED), "2025-06-12", "2025-06-18")
    rows = {r.event_date.isoformat(): r for r in fact.collect()}
    assert len(rows) == 7
    d = rows["2025-06-13"]
    assert (d.event_count, d.max_severity, d.avg_severity, d.top_event_category, d.top_event_summary) == \
        (3, 5, 4.0, "military_conflict", "top")
    assert d.hormuz_flag and d.category_sk == 1 and d.severity_sk == 5 and d.approximate_count == 0
    assert (d.sanctions_count, d.military_count, d.security_count, d.nuclear_count) == (1, 1, 1, 0)
    assert rows["2025-06-14"].event_count == 1
    assert rows["2025-06-16"].max_severity == 3
    q = rows["2025-06-12"]
    assert (q.event_count, q.avg_severity, q.has_conflict, q.top_event_summary, q.category_sk) == (0, 0.0, False, "", None)


def test_later_landing_replaces_earlier(spark):
    docs = WORKED + [doc(9, "2025-06-13", [ev("2025-06-13", "sanctions", 2)], landed="2025-06-21T06:00:00+00:00")]
    stats = events.daily_stats(landed(spark, docs)).where(F.col("day") == "2025-06-13").first()
    assert stats.event_count == 1


def test_tie_goes_to_smallest_topic_then_position(spark):
    docs = [doc(1, "2025-06-13", [ev("2025-06-13", "sanctions", 4, summary="b0"),
                                  ev("2025-06-13", "military_conflict", 4, summary="b1")], topic="b"),
            doc(2, "2025-06-13", [ev("2025-06-13", "nuclear_diplomacy", 2, summary="a0"),
                                  ev("2025-06-13", "diplomatic_shifts", 4, summary="a1")], topic="a")]
    top = events.top_event(landed(spark, docs)).first()
    assert (top.top_event_summary, top.category_sk, top.severity_sk) == ("a1", 5, 4)


def test_mean_severity_rounds_half_even(spark):
    sev = [3, 2, 2, 2, 2, 2, 2, 2]  # sum 17 over 8 events: 2.125 -> 2.12
    docs = [doc(1, "2025-06-13", [ev("2025-06-13", "sanctions", s) for s in sev])]
    assert events.daily_stats(landed(spark, docs)).first().avg_severity == 2.12


def test_silver_defaults_dates_and_actors(spark):
    docs = [doc(1, "2025-06-13", [ev("2025-02-30", "x", 2), ev("2025-1-5", "x", 2), ev("", "x", 2),
                                  ev("2025-06-13", None, None, actors='["a","b"]'),
                                  ev("2025-06-12", "x", 3, actors="a"), ev("2025-06-13", "x", 3)])]
    rows = sorted(events.silver_events(landed(spark, docs)).collect(), key=lambda r: r.event_pos)
    assert [r.event_pos for r in rows] == [3, 4, 5]
    assert [r.actors for r in rows] == ["a, b", "a", ""]
    assert rows[0].severity == 0 and rows[0].event_category == ""
    assert rows[1].event_date == dt.date(2025, 6, 12) and (rows[1].year, rows[1].month) == (2025, 6)


def test_keyword_flag_is_case_insensitive_and_any_strait(spark):
    docs = [doc(1, "2025-06-13", [ev("2025-06-13", "x", 2, location="STRAIT of Malacca"),
                                  ev("2025-06-13", "x", 2, summary="Red Sea convoy"), ev("2025-06-13", "x", 2)])]
    flags = [r.flag for r in sorted(landed(spark, docs).select("event_pos", events.keyword_flag().alias("flag"))
                                    .collect())]
    assert flags == [True, True, False]


def test_reversed_range_gives_no_days(spark):
    assert events.conflict_daily(spark, landed(spark, WORKED), "2025-06-18", "2025-06-12").count() == 0


def test_silver_reports_rows_in_out_and_dropped(spark, sf0001, tmp_path):
    from tidemark.plans import events as plans
    report = []
    rows = plans.event_silver(spark, sf0001, lake_root=str(tmp_path / "lake"), report=report)
    assert sum(r["rows_out"] for r in report) == rows.count()
    assert all(r["rows_in"] - r["rows_out"] == r["dropped"] >= 0 for r in report)


def test_severity_that_does_not_fit_is_null_and_never_another_number(spark):
    days = spark.createDataFrame([doc(1, "2025-06-13", [ev("2025-06-13", "sanctions", 200), ev("2025-06-13", "sanctions", None)])], schemas.EVENT_DAYS)
    found = events.landed_events(days)
    assert [r.severity for r in events.silver_events(found).orderBy("event_pos").collect()] == [None, 0]
    row = events.conflict_daily(spark, found, "2025-06-13", "2025-06-14").orderBy("event_date").collect()
    assert (row[0].max_severity, row[0].avg_severity, row[1].max_severity) == (None, 200.0, 0)
