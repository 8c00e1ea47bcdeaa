"""Register the marts and the star schema as temporary views, for querying by name in SQL.

The views are lazy: each ``spark.sql`` over them plans the whole query again, so filters
written in SQL reach the same scans and aggregations as the DataFrame calls.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.plans import inputs, marts

VIEWS = ["mart_daily_signals", "mart_event_study", "mart_category_impact", "price_fact", "dim_date", "dim_ticker",
         "conflict_daily", "oil_fact"]


def register_views(spark: SparkSession, root: str, stored: dict | None = None) -> list[str]:
    """Create or replace the temporary views over the tables under ``root``; returns their names."""
    stored = stored or {}
    parts = {
        "price_fact": stored.get("fact"), "dim_date": stored.get("dim_date"),
        "dim_ticker": stored.get("dim_ticker"), "conflict_daily": stored.get("daily"), "oil_fact": stored.get("oil"),
    }
    derive = {"price_fact": inputs.price_fact, "dim_date": inputs.date_dim, "dim_ticker": inputs.ticker_dim,
              "conflict_daily": inputs.conflict, "oil_fact": inputs.oil_prices}
    frames = {k: (v if v is not None else derive[k](spark, root)) for k, v in parts.items()}
    given = {"fact": frames["price_fact"], "dim_date": frames["dim_date"], "dim_ticker": frames["dim_ticker"],
             "daily": frames["conflict_daily"], "oil": frames["oil_fact"]}
    frames["mart_daily_signals"] = marts.mart_daily_signals(spark, root, stored=given)
    frames["mart_event_study"] = marts.mart_event_study(spark, root, stored=given)
    frames["mart_category_impact"] = marts.mart_category_impact(spark, root, stored=given)
    for name in VIEWS:
        frames[name].createOrReplaceTempView(name)
    return list(VIEWS)
