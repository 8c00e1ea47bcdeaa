"""Named oil queries and the oil job (landed records to the warehouse oil fact)."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import schemas
from tidemark.operators import marts, merge, oil
from tidemark.plans import inputs
from tidemark.session import workspace
from tidemark.sources.tables import read_table, write_partitions


def _typed(spark, root) -> DataFrame:
    return oil.typed_records(inputs.lake(spark, root).oil_records)


def oil_records_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed oil record with dates, decimal price and oil type."""
    return _typed(spark, root)


def oil_fact(spark: SparkSession, root: str, start="2025-01-01") -> DataFrame:
    """One Brent or WTI price per date, the newest landing winning."""
    return oil.oil_fact(_typed(spark, root), start)


def oil_latest_brent(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest ``n`` Brent observations across all landings."""
    return oil.latest_brent(_typed(spark, root), n)


def oil_direct_load(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the direct Brent load: first write wins; returns the final table."""
    table, _ = oil.direct_brent_load(_typed(spark, root))
    return table


def oil_landing_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Oil prices that changed between landings of the same period and product."""
    return oil.landing_revisions(_typed(spark, root))


def oil_pct_change_window(spark: SparkSession, root: str) -> DataFrame:
    """Percent changes of each oil series around every dated row."""
    w = marts.oil_change_window(oil.oil_fact(_typed(spark, root)), inputs.date_dim(spark, root))
    return w.select("oil_type", "trade_date", "price", "pct_change_minus2d", "pct_change_minus1d",
                    "pct_change_1d", "pct_change_2d")


def oil_refresh_job(spark: SparkSession, records: DataFrame, lake_root: str, start="2025-01-01",
                    now=None, landed_dates=()) -> tuple[DataFrame, dict]:
    """Land records under their ingest date, then upsert the oil fact by ``(date_sk, oil_type)``.

    Records replace all that was landed for their date.  ``landed_dates`` names dates that are replaced
    even if no record came for them.
    Returns ``(fact, report)`` with true counts of records read and kept, distinct keys,
    keys inserted and keys updated.
    """
    bronze_path = f"{lake_root}/bronze"
    write_partitions(records, bronze_path, ["ingest_date"], emptied=[(d,) for d in landed_dates], form="json")
    landed = read_table(spark, bronze_path, schemas.OIL_RECORDS)
    typed = oil.typed_records(landed)
    fresh = oil.oil_fact(typed, start)
    kept = typed.where(F.col("oil_type").isNotNull() & F.col("price").isNotNull() &
                       (F.col("period") >= F.lit(str(start)).cast("date")))
    fact_path = f"{lake_root}/fact"
    table_schema = schemas.StructType(schemas.OIL_FACT.fields + [
        schemas.StructField("loaded_at", schemas.TimestampType()), schemas.StructField("year", schemas.IntegerType())])
    stored = read_table(spark, fact_path, table_schema)
    keys = ["date_sk", "oil_type"]
    stamp = F.lit(now or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    fresh_rows = fresh.withColumn("loaded_at", stamp).withColumn("year", F.year("trade_date"))
    n_keys = fresh.count()
    if stored is None:
        inserted, updated = n_keys, 0
        state = fresh_rows
    else:
        updated = fresh.join(stored.select(*keys), keys, "left_semi").count()
        inserted = n_keys - updated
        years = fresh_rows.select("year").distinct()
        old = stored.join(years, "year", "left_semi")
        state = merge.upsert(old.select(*fresh_rows.columns), fresh_rows, keys)
    # Only the years holding incoming keys are rewritten.
    write_partitions(state, fact_path, ["year"], ["trade_date", "oil_type"])
    report = {"records_read": landed.count(), "records_kept": kept.count(), "keys": n_keys,
              "inserted": inserted, "updated": updated}
    return read_table(spark, fact_path, table_schema).select(*schemas.OIL_FACT.fieldNames()), report


def oil_response_job(spark: SparkSession, responses: DataFrame, lake_root: str, product=None, start="2025-01-01",
                     now=None) -> tuple[DataFrame, dict]:
    """The oil job from raw provider responses: rows ``received_at`` and ``response`` (JSON text).

    A response is valid if it is JSON with a list at ``response.data``.  It lands its records under the UTC
    date on which it was received, in place of what was landed for that date before; an empty
    list leaves the date empty.  Of several valid responses of one date the last counts.  Any
    other response lands nothing and stops nothing.  The report's ``responses`` tells for each one its
    ``status`` (``landed``, ``empty``, ``replaced`` by a later one, or ``failed``) and the ``records`` it landed.

    ``product`` names the series of responses whose records don't name their own.
    """
    outcomes = oil.response_outcomes(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report_path = f"{workspace(spark, 'oil-responses')}/outcomes"
        outcomes.drop("response").write.parquet(report_path)
        landing = outcomes.where(F.col("status").isin("landed", "empty"))
        records = oil.parse_oil_responses(landing.select("ingest_date", "response"), product=product)
        columns = [F.col(f.name) if f.name in records.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in schemas.OIL_RECORDS.fields]
        dates = [r[0] for r in landing.select("ingest_date").distinct().collect()]  # no more than there are days
        fact, report = oil_refresh_job(spark, records.select(*columns), lake_root, start, now, dates)
    finally:
        outcomes.unpersist()
    return fact, report | {"responses": spark.read.parquet(report_path)}


def oil_refresh(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The whole oil job; returns the oil fact after the run."""
    fact, _ = oil_refresh_job(spark, inputs.lake(spark, root).oil_records, lake_root or workspace(spark, "oil-lake"))
    return fact
