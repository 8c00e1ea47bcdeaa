"""The per-ticker signal regression agrees with numpy least squares on the same mart rows."""

import numpy as np
import pytest

from tidemark.operators.marts import SIGNALS
from tidemark.plans import marts


def test_signal_regression_matches_numpy(spark, sf001):
    mart = marts.mart_daily_signals(spark, sf001).where("stock_log_return IS NOT NULL")
    rows = mart.select("ticker", "stock_log_return", *SIGNALS).toPandas()
    got = {(r.ticker, r.signal): r for r in marts.signal_regression(spark, sf001).collect()}
    checked = 0
    for (ticker, signal), r in got.items():
        sub = rows[rows.ticker == ticker]
        x = sub[signal].astype(float).to_numpy()
        y = sub["stock_log_return"].astype(float).to_numpy()
        assert r.n == len(x)
        if len(x) < 2 or np.var(x) == 0:
            assert r.slope is None or np.isnan(r.slope)
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-12)
        assert r.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-12)
        assert r.r_squared == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-6, abs=1e-12)
        checked += 1
    assert checked > 0 and {t for t, _ in got} == set(rows.ticker)


def test_constant_signal_gives_no_fit_instead_of_failing(spark):
    from decimal import Decimal

    from tidemark.operators.marts import signal_regression
    rows = [("A", Decimal("0.01000000"), 3, 1, 2.0, True, True, 1, 0),
            ("A", Decimal("0.02000000"), 3, 1, 2.0, True, True, 1, 0),
            ("A", Decimal("-0.01000000"), 3, 1, 2.0, True, True, 1, 0)]
    df = spark.createDataFrame(rows, "ticker string, stock_log_return decimal(18,8), max_severity int, "
                               "event_count bigint, avg_severity double, has_conflict boolean, hormuz_flag boolean, "
                               "military_count bigint, sanctions_count bigint")
    out = signal_regression(df).collect()
    assert len(out) == len(SIGNALS) and all(r.slope is None and r.r_squared is None for r in out)
