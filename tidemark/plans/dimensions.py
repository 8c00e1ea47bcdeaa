"""Named calendar and ticker-dimension queries and their seed and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import schemas
from tidemark.operators import calendar, dimensions, quality
from tidemark.plans import inputs
from tidemark.session import workspace
from tidemark.sources.lake import table_path
from tidemark.sources.tables import write_single_file


def trading_calendar(spark: SparkSession, root: str, start=calendar.DEFAULT_START,
                     end=calendar.DEFAULT_END) -> DataFrame:
    """Trading days and holidays derived from the holiday rules."""
    return calendar.trading_calendar(spark, inputs.lake(spark, root).holiday_rules, start, end)


def date_dimension(spark: SparkSession, root: str, start=calendar.DEFAULT_START,
                   end=calendar.DEFAULT_END) -> DataFrame:
    """The 14-column conformed date dimension."""
    return inputs.date_dim(spark, root, start, end)


def date_dimension_seed_job(spark: SparkSession, rules: DataFrame, path: str, start=calendar.DEFAULT_START,
                            end=calendar.DEFAULT_END, min_trading: int = 1500, max_trading: int = 1525) -> DataFrame:
    """Generate the date dimension, gate it on the trading-day count, export one Parquet file.

    Nothing is written when the gate fails.  The dimension is small (one row per day of the
    range), so it is materialised once for the gate and the write.
    """
    dim = calendar.date_dimension(spark, rules, start, end).cache()
    try:
        checks = quality.count_checks(
            [quality.observed(dim, "trading_days", F.count_if("is_us_trading_day")),
             quality.observed(dim, "null_keys", F.count_if(F.col("date_sk").isNull() | F.col("full_date").isNull()))],
            {"trading_days": (min_trading, max_trading), "null_keys": (0, 0)})
        quality.gate(checks)
        if len(dim.columns) != 14:
            raise quality.SchemaMismatchError(f"date dimension has {len(dim.columns)} columns, expected 14")
        write_single_file(quality.conform(dim, schemas.DATE_DIMENSION), path, ["date_sk"])
    finally:
        dim.unpersist()
    return spark.read.parquet(path)


def date_dimension_seed(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Seed job for the date dimension; returns the exported rows."""
    path = f"{lake_root or workspace(spark, 'dimensions')}/dim_date"
    return date_dimension_seed_job(spark, inputs.lake(spark, root).holiday_rules, path)


def ticker_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticker dimension from the instrument seed."""
    return inputs.ticker_dim(spark, root)


def ticker_dimension_export_job(spark: SparkSession, dim: DataFrame, path: str,
                                expected_current: int | None = None) -> DataFrame:
    """Export the ticker dimension as one Parquet file ordered by key, gated on current rows."""
    if expected_current is not None:
        current = quality.observed(dim, "current_rows", F.count_if(F.col("valid_to").isNull()))
        quality.gate(quality.count_checks([current], {"current_rows": (expected_current, expected_current)}))
    write_single_file(quality.conform(dim, schemas.TICKER_DIMENSION), path, ["ticker_sk"])
    return spark.read.schema(schemas.TICKER_DIMENSION).parquet(path)


def ticker_dimension_export(spark: SparkSession, root: str, expected_current: int | None = None,
                            lake_root: str | None = None) -> DataFrame:
    """Export job for the ticker dimension; returns the rows read back, ordered by key."""
    path = f"{lake_root or workspace(spark, 'dimensions')}/dim_ticker"
    out = ticker_dimension_export_job(spark, inputs.ticker_dim(spark, root), path, expected_current)
    return out.orderBy("ticker_sk")


def ticker_scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """The ticker dimension with the change feed applied as type-2 history."""
    lk = inputs.lake(spark, root)
    return dimensions.scd2_apply(inputs.ticker_dim(spark, root), lk.instrument_changes)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Instrument rows conformed to the dimension schema.

    Reads the file with its own columns: a declared schema would turn a missing column into NULLs,
    which must fail instead.
    """
    return quality.conform(spark.read.parquet(table_path(root, "instruments")), schemas.TICKER_DIMENSION,
                           {"is_benchmark": False})


def load_date_dimension(target: DataFrame | None, source: DataFrame) -> tuple[DataFrame, dict]:
    """Upsert date-dimension rows by ``date_sk`` after conforming them to the table schema.

    Missing columns fail the load.  Returns ``(table after the load, report)``; a loaded
    count that differs from the source count is reported as a warning, not an error.
    """
    from tidemark.operators import merge
    src = quality.conform(source, schemas.DATE_DIMENSION)
    merge.require_unique(src, ["date_sk"], "date dimension rows")
    table = src if target is None else merge.upsert(quality.conform(target, schemas.DATE_DIMENSION), src, ["date_sk"])
    return table, {"source_rows": None}


def date_dimension_load_job(spark: SparkSession, target: DataFrame | None, source: DataFrame, path: str) -> DataFrame:
    """Load the date dimension file into the stored table (one file, rewritten)."""
    import warnings
    table, _ = load_date_dimension(target, source)
    table = table.cache()
    try:
        loaded = table.join(source.select("date_sk"), "date_sk", "left_semi").count()
        expected = source.count()
        if loaded != expected:
            warnings.warn(f"date dimension load: {loaded} rows loaded, {expected} in the source", stacklevel=2)
        write_single_file(table, path, ["date_sk"])
    finally:
        table.unpersist()
    return spark.read.schema(schemas.DATE_DIMENSION).parquet(path)


def ticker_dimension_seed_job(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert instrument attributes into the dimension, keeping stored validity periods."""
    from tidemark.operators import merge
    return merge.upsert_attributes(quality.conform(target, schemas.TICKER_DIMENSION),
                                   quality.conform(source, schemas.TICKER_DIMENSION),
                                   ["ticker_sk"], ["valid_from", "valid_to"])
