"""Landing of vendor price bars as bronze snapshot documents, and reading them back.

One JSON document per ``(symbol, ingest_date)``: ``meta`` (symbol, ingest date, start date,
source, row count) and the date-sorted ``rows``.  Landing the same key again replaces the
document (dynamic partition overwrite of ``symbol=S/ingest_date=D``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import schemas
from tidemark.sources.tables import write_documents

# Vendor column names and the bronze names they are landed under.
VENDOR_COLUMNS = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}

DOCUMENT = StructType([StructField("symbol", StringType()), StructField("ingest_date", StringType()),
                       StructField("meta", schemas.SNAPSHOT_META),
                       StructField("rows", schemas.PRICE_SNAPSHOTS["rows"].dataType)])


class EmptyLandingError(RuntimeError):
    """Some requested symbols came without bars; the others were landed."""


def normalize_bars(raw: DataFrame, carry=("symbol", "ingest_date")) -> DataFrame:
    """Rename vendor columns to bronze names; each row's date is in ``Date`` or ``Datetime``.

    The date is formatted ``yyyy-MM-dd``; vendor columns that are absent are left out.
    """
    dates = [F.col(c) for c in ("Date", "Datetime") if c in raw.columns]
    df = raw.withColumn("Date", F.coalesce(*dates)) if dates else raw
    cols = [F.col(c) for c in carry if c in df.columns]
    for vendor, name in VENDOR_COLUMNS.items():
        if vendor not in df.columns:
            continue
        c = F.col(f"`{vendor}`")
        if name == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("double")
        cols.append(c.alias(name))
    return df.select(*cols)


def snapshot_documents(bars: DataFrame, source: str = "quotes_api", lookback_days: int = 7,
                       start_date=None) -> DataFrame:
    """Group normalized bars into one document per ``(symbol, ingest_date)`` with date-sorted rows."""
    bar_type = schemas.PRICE_SNAPSHOTS["rows"].dataType.elementType
    fields = []
    for f in bar_type.fields:
        fields.append((F.col(f.name) if f.name in bars.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    b = bars.select("symbol", "ingest_date", F.struct(*fields).alias("bar"))
    # One document is one symbol's bars for one landing: bounded by the vendor's lookback window.
    docs = b.groupBy("symbol", "ingest_date").agg(F.array_sort(F.collect_list("bar")).alias("rows"))
    start = (F.lit(str(start_date)) if start_date is not None else
             F.date_format(F.date_sub(F.to_date("ingest_date"), lookback_days), "yyyy-MM-dd"))
    meta = F.struct(F.col("symbol"), F.col("ingest_date"), start.alias("start_date"), F.lit(source).alias("source"),
                    F.size("rows").cast("int").alias("row_count"))
    return docs.select("symbol", "ingest_date", meta.alias("meta"), "rows")


def land_price_snapshots(bars: DataFrame, path: str, source: str = "quotes_api", lookback_days: int = 7,
                         start_date=None, requested: DataFrame | None = None,
                         raise_on_failure: bool = True) -> DataFrame | None:
    """Write one JSON document per ``(symbol, ingest_date)``, replacing an earlier landing of that key.

    With ``requested`` (``symbol, ingest_date`` keys), keys without any bar fail: nothing is written
    for them, and once all others are landed the run raises :class:`EmptyLandingError`, or returns the
    failed keys if ``raise_on_failure`` is false.
    """
    write_documents(snapshot_documents(bars, source, lookback_days, start_date), path, ["symbol", "ingest_date"])
    if requested is None:
        return None
    failed = symbols_without_bars(requested, bars)
    if raise_on_failure and (examples := failed.orderBy("symbol", "ingest_date").limit(10).collect()):
        raise EmptyLandingError(f"no bars for {[tuple(r) for r in examples]}")
    return failed


def read_price_documents(spark: SparkSession, path: str, symbols=None) -> DataFrame:
    """Read landed snapshot documents; a symbol filter prunes partitions."""
    df = spark.read.schema(DOCUMENT).json(path)
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    return df


def symbols_without_bars(requested: DataFrame, bars: DataFrame) -> DataFrame:
    """Requested ``(symbol, ingest_date)`` keys with no bars: those landings fail."""
    return requested.join(bars.select("symbol", "ingest_date").distinct(), ["symbol", "ingest_date"], "left_anti")
