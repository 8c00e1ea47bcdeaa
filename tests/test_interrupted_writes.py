"""A run that stops while it replaces partitions loses nothing, and failures reach the caller."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_events import doc, ev
from tests.test_prices import  instruments
from tidemark import schemas
from tidemark.operators import quality
from tidemark.plans import dimensions, oil
from tidemark.sources import landing, tables
from tidemark.streaming import events as event_stream


class Stopped(RuntimeError):
    pass


@pytest.fixture
def stop_in(monkeypatch):
    """Make the next write below a folder stop when its files are written but not yet the table's."""
    def arm(folder):
        publish = tables.publish

        def stopping(spark, path, version):
            if not path.endswith(folder):
                return publish(spark, path, version)
            monkeypatch.setattr(tables, "publish", publish)
            raise Stopped

        monkeypatch.setattr(tables, "publish", stopping)
    return arm


def test_events_survive_a_stop(spark, tmp_path, stop_in):
    def batch(*docs):
        return spark.createDataFrame(docs, schemas.EVENT_DAYS)

    first = batch(doc(1, "2025-06-13", [ev("2025-06-13", "sanctions", 4)], topic="a"))
    second = batch(doc(2, "2025-06-13", [ev("2025-06-13", "sanctions", 5)], topic="b"))
    root, days = str(tmp_path / "lake"), ("2025-06-13", "2025-06-14")
    event_stream.apply_event_batch(spark, first, root, *days)
    stop_in("event_docs")
    with pytest.raises(Stopped):
        event_stream.apply_event_batch(spark, second, root, *days)
    event_stream.apply_event_batch(spark, second, root, *days)  # only the second batch is replayed
    assert [r.event_count for r in event_stream.read_fact(spark, root, *days).orderBy("event_date").collect()] == [2, 0]


def stored(spark, path):
    return sorted(map(str, tables.read_table(spark, path).drop("ingest_timestamp").collect()))


@pytest.mark.parametrize("place", ["t", "data/t 1"])
def test_partitions_are_replaced_emptied_or_kept(spark, tmp_path, place):
    path = (tmp_path / place).as_uri().replace("%20", " ")

    def rows(*values):
        return spark.createDataFrame(values, "k string, day date, v int")

    def now():
        return sorted((r.k, r.day.day, r.v) for r in tables.read_table(spark, path).collect())

    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    assert tables.read_table(spark, path) is None
    tables.write_partitions(rows(("a b/c%", d1, 1), ("a b/c%", d2, 2), ("x", d1, 3)), path, ["k", "day"])
    held = tables.read_table(spark, path)
    tables.write_partitions(rows(("a b/c%", d1, 4), ("a b/c%", d1, 5)), path, ["k", "day"])
    assert now() == [("a b/c%", 1, 4), ("a b/c%", 1, 5), ("a b/c%", 2, 2), ("x", 1, 3)]
    assert held.count() == 3 and {r.v for r in held.collect()} == {1, 2, 3}  # a reader keeps what it started with
    tables.write_partitions(rows(("y", d2, 6)), path, ["k", "day"], emptied=[("x", d1), ("gone", d1)])
    assert now() == [("a b/c%", 1, 4), ("a b/c%", 1, 5), ("a b/c%", 2, 2), ("y", 2, 6)]
    tables.write_partitions(rows(), path, ["k", "day"], emptied=[("a b/c%", d1), ("a b/c%", d2), ("y", d2)])
    empty = tables.read_table(spark, path)
    assert empty.collect() == [] and empty.columns == ["k", "day", "v"]


def test_few_tasks_share_an_upper_folder(spark, tmp_path):
    rows = spark.range(20 * 24).selectExpr("concat('s', id % 20) s", "cast(id / 20 as int) m", "id v")
    tables.write_partitions(rows, str(tmp_path), ["s", "m"])
    files = list(tmp_path.glob("data/*/s=*/m=*/part-*.parquet"))
    made = {(file.parts[-3], file.name.split("-")[1]) for file in files}
    assert len(files) == 480 and len(made) < 20 + tables.write_tasks(spark)
    assert tables.read_table(spark, str(tmp_path)).count() == 480


def test_second_writer_of_a_version_fails(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_partitions(spark.createDataFrame([(1, 1)], "k int, v int"), path, ["k"])
    version = tables.current_version(spark, path)
    with pytest.raises(tables.ConcurrentWriteError):
        tables.publish(spark, path, version)
    assert tables.read_table(spark, path).count() == 1


def reply(i, text, week="2025-01-01"):
    start = dt.date.fromisoformat(week)
    return {"reply_id": i, "topic": "t", "window_start": start, "window_end": start + dt.timedelta(days=1),
            "requested_at": dt.datetime(2025, 2, i, tzinfo=dt.timezone.utc), "http_status": 200,
            "candidates": [{"content": {"role": "model", "parts": [{"text": text}]}, "finish_reason": "STOP"}]}


# Made-up replies of a language model.
EVENT = ('{"event_date": "2025-01-01", "event_category": "sanctions", "event_summary": "s", "severity": 4, '
         '"date_confidence": "exact"}')


@pytest.fixture
def rules(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/holiday_rules.parquet")


def test_missing_column_fails_in_the_file(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/instruments.parquet").drop("exchange").write.parquet(str(tmp_path / "instruments.parquet"))
    with pytest.raises(quality.SchemaMismatchError):
        dimensions.conform_schema(spark, str(tmp_path))


def test_landing_reports_symbols_without_bars(spark, tmp_path):
    at = F.lit("2025-01-02").cast("timestamp")
    vendor = spark.createDataFrame([("A", "2025-01-03", 0.5), ("B", "2025-01-03", 0.0)], "symbol string, ingest_date string, Dividends double")
    vendor = vendor.withColumn("Date", F.when(F.col("symbol") == "A", at)).withColumn("Datetime", F.when(F.col("symbol") == "B", at))
    asked = spark.createDataFrame([("A", "2025-01-03"), ("B", "2025-01-03"), ("C", "2025-01-03")], "symbol string, ingest_date string")
    path = str(tmp_path / "prices")
    with pytest.raises(landing.EmptyLandingError, match="C"):
        landing.land_price_snapshots(landing.normalize_bars(vendor), path, requested=asked)
    docs = {r.symbol: r["rows"] for r in landing.read_price_documents(spark, path).collect()}
    assert set(docs) == {"A", "B"} and docs["A"][0].dividends == 0.5 and docs["B"][0].date == "2025-01-02"


def test_provider_responses_reach_the_oil_fact(spark, tmp_path):
    text = '{"response": {"data": [{"period": "2025-06-12", "value": 69.5}, {"period": "2025-06-13", "value": "75.9"}]}}'
    at = dt.datetime(2025, 6, 16, 8, tzinfo=dt.timezone.utc)
    responses = spark.createDataFrame([(at, text)], "received_at timestamp, response string")
    fact, report = oil.oil_response_job(spark, responses, str(tmp_path / "oil"), product="EPCBRENT")
    assert [(r.date_sk, float(r.price)) for r in fact.orderBy("date_sk").collect()] == [(20250612, 69.5), (20250613, 75.9)]
    assert report["inserted"] == 2


def test_documents_just_grouped_by_their_key_are_written_by_many_tasks(spark, tmp_path):
    path = str(tmp_path / "docs")
    docs = spark.range(80).selectExpr("concat('s', id % 40) s", "id v").groupBy("s").agg(F.sum("v").alias("v"))
    tables.write_documents(docs, path, ["s"])
    assert len({x.name.split("-")[1] for x in (tmp_path / "docs").glob("s=*/part-*.json")}) > 1
    tables.write_documents(docs.where("s = 's1'").withColumn("v", F.lit(-1)), path, ["s"])
    assert sorted(r.v for r in spark.read.json(path).collect()) == sorted([-1] + [2 * k + 40 for k in range(40) if k != 1])
