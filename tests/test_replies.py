"""Model replies: the Spark operators agree with a plain-Python reading of the same rules."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from tests import reply_model as M
from tidemark.plans import events as plans


def _replies(root):
    rows = pq.read_table(os.path.join(root, "model_replies.parquet")).to_pylist()
    for r in rows:
        r["window_start"] = r["window_start"] if isinstance(r["window_start"], dt.date) else r["window_start"].date()
        r["window_end"] = r["window_end"] if isinstance(r["window_end"], dt.date) else r["window_end"].date()
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(data_dir), request.param)
    return path


def test_parse_matches_python(spark, root):
    expected = sorted((m["reply_id"], m["event_pos"], m["event_date"], m["event_category"], m["event_summary"],
                       m["severity"], m["actors"], m["location"]) for r in _replies(root) for m in M.members(r))
    got = sorted(tuple(x) for x in plans.event_reply_parse(spark, root).select(
        "reply_id", "event_pos", "event_date", "event_category", "event_summary", "severity", "actors",
        "location").collect())
    assert got == expected


def test_validate_and_fingerprint_match_python(spark, root):
    exp_valid, exp_hash = [], []
    for r in _replies(root):
        for m in M.members(r):
            reason, sev = M.validate(m)
            exp_valid.append((m["reply_id"], m["event_pos"], reason is None, reason, sev))
            if reason is None:
                period = f"{m['window_start'].isoformat()}/{m['window_end'].isoformat()}"
                exp_hash.append((m["reply_id"], m["event_pos"], M.url_hash(m), period))
    got = [tuple(x) for x in plans.event_validate(spark, root).collect()]
    assert sorted(got) == sorted(exp_valid)
    got_h = [tuple(x) for x in plans.event_fingerprint(spark, root).collect()]
    assert sorted(got_h) == sorted(exp_hash)


def test_ingest_report_matches_python(spark, root):
    expected = []
    for (topic, ws, we), (used, latest, attempts) in M.chosen(_replies(root)).items():
        if used is not None:
            valid = sum(1 for m in M.members(used) if M.validate(m)[0] is None)
            expected.append((topic, ws, we, "ok", valid, (we - ws).days + 1, attempts))
        else:
            st = latest["http_status"]
            status = "empty_response" if st == 200 else ("http_error" if st is not None else "error")
            expected.append((topic, ws, we, status, 0, 0, attempts))
    got = [tuple(x) for x in plans.event_ingest_report(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def test_ingest_documents_match_python(spark, root):
    expected = []
    for (topic, ws, we), (used, _, _) in M.chosen(_replies(root)).items():
        if used is None:
            continue
        valid = [m for m in M.members(used) if M.validate(m)[0] is None]
        day = ws
        while day <= we:
            summaries = [m["event_summary"] for m in sorted(valid, key=lambda m: m["event_pos"])
                         if M.own_date(m["event_date"]) == day]
            expected.append((topic, day, len(summaries), summaries))
            day += dt.timedelta(days=1)
    got = [(r[0], r[1], r[2], list(r[3])) for r in plans.event_ingest(spark, root).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_clean_rules_on_made_up_text():
    # Made-up reply texts for the test: a fenced array, padding, curly quotes, prose.
    assert M.parse(M.clean('```json\n[{"a": 1}]\n```')) == [{"a": 1}]
    assert M.parse(M.clean("  \n [] \n")) == []
    assert M.parse(M.clean("No events found.")) is None
    assert M.parse(M.clean('[{"s": "it\u2019s \u201cx\u201d"}]')) == [{"s": 'it\'s "x"'}]


def _documents(replies):
    """Event-day documents the ingest should land, per the Python reading of the rules."""
    docs = []
    for (topic, ws, we), (used, _, _) in M.chosen(replies).items():
        if used is None:
            continue
        valid = sorted((m for m in M.members(used) if M.validate(m)[0] is None), key=lambda m: m["event_pos"])
        day = ws
        while day <= we:
            items = []
            for m in valid:
                if M.own_date(m["event_date"]) != day:
                    continue
                items.append({"event_date": m["event_date"], "event_category": m["event_category"],
                              "event_summary": m["event_summary"], "severity": M.validate(m)[1],
                              "date_confidence": m["date_confidence"], "actors": m["actors"],
                              "location": m["location"], "description": m["description"],
                              "source_hint": m["source_hint"], "url_hash": M.url_hash(m),
                              "ingest_period": f"{ws.isoformat()}/{we.isoformat()}"})
            docs.append({"doc_id": used["reply_id"], "topic": topic, "event_date": day.isoformat(),
                         "landed_at": dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc),
                         "event_count": len(items), "events": items})
            day += dt.timedelta(days=1)
    return docs


def test_event_refresh_matches_python_documents_and_sql(spark, root, tmp_path):
    import duckdb

    from tests.compare import diff
    from tidemark.plans import calendar_sql, events_sql
    from tidemark.schemas import EVENT_DAYS

    docs = _documents(_replies(root))
    path = str(tmp_path / "event_days.parquet")
    spark.createDataFrame(docs, EVENT_DAYS).coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW event_days AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW holiday_rules AS SELECT * FROM read_parquet('{os.path.join(root, 'holiday_rules.parquet')}')")
    sql = f"""WITH {calendar_sql.calendar_cte()}, {events_sql.conflict_daily_cte()}
    SELECT c.event_date, d.date_sk, c.event_count, c.max_severity, c.avg_severity, c.has_conflict,
           c.top_event_summary, c.top_event_category, c.category_sk, c.severity_sk, c.hormuz_flag
    FROM conflict c JOIN date_dim d ON d.full_date = c.event_date"""
    d = diff(plans.event_refresh(spark, root, lake_root=str(tmp_path / "lake")), con, sql)
    assert d == "", d
