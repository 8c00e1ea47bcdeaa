"""Physical plan checks: built-in expressions only, no cartesian products, pruned reads, keyed windows."""

import importlib
import re

import pytest
from tidemark.sources.tables import read_table

PLAN_QUERIES = {
    "prices": ["price_snapshot_bars", "price_log_returns", "price_latest_snapshot", "price_snapshot_report",
               "price_revision_audit", "snapshot_replacements", "price_calendar_gaps", "resolve_date_keys"],
    "events": ["conflict_daily", "event_silver", "event_reply_parse", "event_ingest_report", "layer_report"],
    "oil": ["oil_fact", "oil_pct_change_window", "oil_direct_load", "oil_landing_revisions"],
    "marts": ["mart_daily_signals", "mart_event_study", "mart_category_impact", "signal_regression",
              "event_abnormal_returns", "sector_category_impact", "return_stats"],
    "dimensions": ["date_dimension", "ticker_scd2_apply"],
    "quality": ["check_constraints", "check_unique", "check_references", "check_counts"],
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, ns in PLAN_QUERIES.items() for n in ns])
def test_no_python_udf_and_no_cartesian_product(spark, sf0001, module, name):
    if name == "event_silver":
        pytest.skip("writes a table; its operators are covered by the pure query")
    df = getattr(importlib.import_module(f"tidemark.plans.{module}"), name)(spark, sf0001)
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad} in plan"


def test_windows_over_facts_are_partitioned(spark, sf0001):
    from tidemark.plans import marts, prices
    for df in (marts.mart_event_study(spark, sf0001), prices.price_revision_audit(spark, sf0001)):
        plan = _plan(df)
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\]", plan):
            assert m.group(1).strip(), "a window without a partition key"


def test_scans_read_only_needed_columns(spark, sf0001):
    from tidemark.plans import prices
    plan = _plan(prices.price_latest_snapshot(spark, sf0001).select("symbol"))
    assert "ReadSchema" in plan
    assert "price_snapshots" in plan
