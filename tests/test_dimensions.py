"""Ticker dimension: attribute refresh that keeps validity, type-2 history, conform, exports."""

import datetime as dt
import random

import pytest

from tidemark import schemas
from tidemark.operators import dimensions, quality

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None)


def dim_row(sk, ticker, name, valid_from=T0, valid_to=None, bench=False, sector="Energy"):
    return {"ticker_sk": sk, "ticker": ticker, "company_name": name, "sector": sector, "subsector": "x",
            "country": "US", "exchange": "NEX", "is_benchmark": bench, "valid_from": valid_from, "valid_to": valid_to}


def change(cid, ticker, at, name, sector="Energy"):
    return {"change_id": cid, "ticker": ticker, "changed_at": at, "received_at": at + dt.timedelta(days=30),
            "company_name": name, "sector": sector, "subsector": "x", "country": "US", "exchange": "NEX"}


def test_scd2_closes_and_opens_versions(spark):
    dim = spark.createDataFrame([dim_row(1, "A", "Alpha"), dim_row(2, "B", "Beta")], schemas.TICKER_DIMENSION)
    t1, t2, t3 = (dt.datetime(2025, m, 1, tzinfo=UTC) for m in (3, 5, 7))
    feed = spark.createDataFrame([change(10, "A", t2, "Alpha Two"), change(10, "A", t2, "Alpha Two"),
                                  change(11, "A", t1, "Alpha"),        # repeats the version before it
                                  change(12, "A", t3, "Alpha Three"), change(13, "Z", t1, "Nobody")],
                                 schemas.INSTRUMENT_CHANGES)
    out = sorted(dimensions.scd2_apply(dim, feed).where("ticker = 'A'").collect(), key=lambda r: r.valid_from)
    assert [r.company_name for r in out] == ["Alpha", "Alpha Two", "Alpha Three"]
    assert [r.valid_to for r in out] == [naive(t2), naive(t3), None]
    assert out[0].ticker_sk == 1 and len({r.ticker_sk for r in out}) == 3
    assert all(r.ticker_sk > 2 for r in out[1:])


def test_conform_fails_on_missing_column(spark):
    df = spark.createDataFrame([(1, "A")], "ticker_sk long, ticker string")
    with pytest.raises(quality.SchemaMismatchError):
        quality.conform(df, schemas.TICKER_DIMENSION)


def test_ticker_dimension_fills_benchmark_default(spark):
    row = dim_row(1, "A ", "Ånge  ", bench=None, sector=None)
    out = dimensions.ticker_dimension(spark.createDataFrame([row], schemas.INSTRUMENTS)).first()
    assert out.is_benchmark is False and out.ticker == "A " and out.company_name == "Ånge  " and out.sector is None


def _scd2_python(dim_rows, change_rows):
    """Type-2 history by the rules, written as a plain loop over each ticker's versions."""
    attrs = ["company_name", "sector", "subsector", "country", "exchange"]
    current = {r["ticker"] for r in dim_rows if r["valid_to"] is None}
    seen, changes = set(), []
    for c in change_rows:
        if c["change_id"] not in seen and c["ticker"] in current:
            seen.add(c["change_id"])
            changes.append(c)
    top = max(r["ticker_sk"] for r in dim_rows)
    out = [dict(r) for r in dim_rows if r["ticker"] not in current]
    for t in current:
        versions = [dict(r, _cid=None, _dim=True) for r in dim_rows if r["ticker"] == t]
        versions += [dict({a: c[a] for a in attrs}, ticker=t, valid_from=c["changed_at"], _cid=c["change_id"],
                          _dim=False) for c in changes if c["ticker"] == t]
        versions.sort(key=lambda v: (v["valid_from"] is not None, v["valid_from"] or dt.datetime.min,
                                     v["_cid"] is not None, v["_cid"] or 0))
        kept = []
        for v in versions:
            if not v["_dim"] and kept and all(v[a] == kept[-1][a] for a in attrs):
                continue
            if not v["_dim"]:
                v["ticker_sk"] = top + v["_cid"]
                v["is_benchmark"] = kept[-1]["is_benchmark"] if kept else next(
                    (x["is_benchmark"] for x in versions if x["_dim"]), False)
            kept.append(v)
        for i, v in enumerate(kept):
            v["valid_to"] = kept[i + 1]["valid_from"] if i + 1 < len(kept) else None
            out.append({k: v[k] for k in schemas.TICKER_DIMENSION.fieldNames()})
    return out


def test_long_history_is_shared_by_days(spark):
    chance = random.Random(2)
    dim = [dim_row(1, "A", "n0", valid_from=None, valid_to=T0), dim_row(2, "A", "n1", bench=True), dim_row(3, "B", "b")]
    feed = [change(i, chance.choice("AAAB"), T0 + dt.timedelta(hours=chance.randrange(-60, 900)), f"n{chance.randrange(3)}") for i in range(600)]
    frames = spark.createDataFrame(dim, schemas.TICKER_DIMENSION), spark.createDataFrame(feed, schemas.INSTRUMENT_CHANGES)
    out = dimensions.scd2_apply(*frames)
    expected = _scd2_python([r.asDict() for r in frames[0].collect()], [r.asDict() for r in frames[1].collect()])
    got = [r.asDict() for r in out.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected)) and len(got) > 300


def test_scd2_matches_python_on_landed_tables(spark, data_dir):
    import os

    from tidemark.plans import inputs
    from tidemark.sources.lake import read_landed
    for name in ["sf0.01", "sf0.1"]:
        root = os.path.join(data_dir, name)
        dim = inputs.ticker_dim(spark, root)
        feed = read_landed(spark, root, "instrument_changes")
        expected = _scd2_python([r.asDict() for r in dim.collect()], [r.asDict() for r in feed.collect()])
        got = [r.asDict() for r in dimensions.scd2_apply(dim, feed).collect()]
        def key(r):
            return (r["ticker"], str(r["valid_from"]), r["ticker_sk"])
        assert sorted(got, key=key) == sorted(expected, key=key), name
