"""Signals as known on a day, episodes and oil sensitivity, against plain loops over small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tidemark import schemas
from tidemark.operators import events, signals

D0 = dt.date(2025, 3, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def at(n, hour=0):
    return dt.datetime.combine(day(n), dt.time(hour), dt.timezone.utc)


def event(severity, confidence="exact"):
    return {"event_date": str(D0), "event_category": "sanctions", "event_summary": "s", "severity": severity, "date_confidence": confidence}


def document(doc_id, topic, folder_day, landed, *found):
    return {"doc_id": doc_id, "topic": topic, "event_date": str(folder_day), "landed_at": landed, "event_count": len(found), "events": list(found)}


@pytest.fixture(scope="module")
def documents():
    chance = random.Random(5)
    return [document(i, chance.choice("AB"), day(chance.randrange(25)), at(chance.randrange(30), chance.choice([0, 13])),
                     *(event(chance.choice([None, 1, 2, 5]), chance.choice(["exact", None, "approximate"])) for _ in range(chance.randrange(4))))
            for i in range(90)]


def significant(doc):
    return [e["severity"] for e in doc["events"] if (e["severity"] or 0) > 1 and e["date_confidence"] != "approximate"]


def test_events_as_known_equal_a_loop(spark, documents):
    got = {r.trade_date: tuple(r)[1:] for r in
           signals.event_signals_as_known(spark.createDataFrame(documents, schemas.EVENT_DAYS), lookback=6).collect()}
    for n in range(1, 31):
        def counted(known):
            chosen = {}
            for doc in sorted(documents, key=lambda d: (d["landed_at"], d["doc_id"])):
                if str(day(n - 6)) <= doc["event_date"] <= str(day(n - 1)) and (not known or doc["landed_at"] < at(n)):
                    chosen[doc["topic"], doc["event_date"]] = significant(doc)
            return [s for found in chosen.values() for s in found]
        known = counted(True)
        assert got.get(day(n), (0, 0, 0)) == (len(known), max(known, default=0), len(counted(False))), n


def test_later_landings_leave_a_day_as_it_was(spark, documents):
    cut = 12
    late = [d for d in documents if d["landed_at"] >= at(cut)]
    assert late
    frames = [spark.createDataFrame(rows, schemas.EVENT_DAYS) for rows in (documents, [d for d in documents if d not in late])]
    known = [{r.trade_date: (r.known_events, r.known_max_severity) for r in signals.event_signals_as_known(f).collect()} for f in frames]
    for n in range(cut + 1):
        assert known[0].get(day(n), (0, 0)) == known[1].get(day(n), (0, 0))


def test_brent_as_known_equals_a_loop(spark):
    chance = random.Random(8)
    records = [(day(chance.randrange(30)), day(chance.randrange(20)), "x", chance.choice(["Brent", "Brent", "WTI"]),
                chance.choice([None, Decimal(chance.randrange(60, 90))])) for _ in range(120)] + [(None, day(0), "x", "Brent", Decimal(1))]
    typed = spark.createDataFrame(records, "ingest_date date, period date, product string, oil_type string, price decimal(18,6)")
    days = spark.createDataFrame([(day(n),) for n in range(0, 35, 2)] * 2, "trade_date date")
    got = {r.trade_date: r.known_brent for r in signals.brent_as_known(typed, days).collect()}
    for n in range(0, 35, 2):
        known = [(p, i, -v) for i, p, _, kind, v in records if kind == "Brent" and v is not None and i and i < day(n) and p < day(n)]
        assert got[day(n)] == (-max(known)[2] if known else None), n


def test_episodes_join_days_up_to_the_gap(spark):
    docs = [document(i, topic, day(n), at(40), event(severity)) for i, (topic, n, severity) in enumerate(
        [("A", 0, 2), ("A", 7, 4), ("A", 15, 3), ("A", 16, 1), ("B", 8, 5), ("a", 7, 2)])]
    oil = spark.createDataFrame([(0, "Brent", day(-3), Decimal(80)), (0, "Brent", day(9), Decimal(70)), (0, "WTI", day(1), Decimal(5)),
                                 (0, "Brent", day(15), Decimal(60))], schemas.OIL_FACT)
    found = events.landed_events(spark.createDataFrame(docs, schemas.EVENT_DAYS))
    got = {(r.topic, r.first_day): tuple(r)[2:] for r in signals.conflict_episodes(found, oil).collect()}
    assert got == {
        ("A", day(0)): (day(7), 2, 2, 4, Decimal(80), Decimal(70), Decimal("-12.5")),
        ("A", day(15)): (day(15), 1, 1, 3, Decimal(70), None, None),
        ("B", day(8)): (day(8), 1, 1, 5, Decimal(80), Decimal(70), Decimal("-12.5")),
        ("a", day(7)): (day(7), 1, 1, 2, Decimal(80), Decimal(70), Decimal("-12.5"))}


def test_sensitivity_of_a_line_and_of_constant_values(spark):
    oil = spark.createDataFrame([("Brent", day(n), Decimal(n % 5)) for n in range(40)] + [("WTI", day(0), Decimal(9))],
                                "oil_type string, trade_date date, pct_change_minus1d decimal(18,4)")
    rows = [("LINE", day(n), 0, Decimal(3 - 2 * (n % 5)) / 100) for n in range(40)]          # y = 3 - 2 x
    rows += [("FLAT", day(n), 1, Decimal("0.1")) for n in range(40)]                        # y never moves
    rows += [("SAME", day(5 * n), 2, Decimal(n) / 100) for n in range(8)]                   # x never moves
    rows += [("ONE", day(3), 3, Decimal("0.2")), ("ONE", day(4), 3, None), ("ONE", day(99), 3, Decimal("0.2"))]
    frame = spark.createDataFrame(rows, "ticker string, trade_date date, max_severity int, stock_log_return decimal(18,8)").repartition(7)
    got = {r.ticker: tuple(r)[2:] for r in signals.oil_sensitivity(frame, oil).collect()}
    assert got["LINE"] == (40, pytest.approx(-2), pytest.approx(-1)) and got["LINE"][2] >= -1
    assert got["FLAT"] == (40, 0.0, None)
    assert got["SAME"] == (8, None, None) and got["ONE"] == (1, None, None)
