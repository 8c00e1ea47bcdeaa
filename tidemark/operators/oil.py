"""Oil spot operators: typed landed records, the Brent/WTI fact, revisions and the direct Brent load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.columns import date_key, iso_date, json_has_list, map_lookup
from tidemark.schemas import PRICE

# Provider product codes of the two series the marts use, and their oil types.
OIL_TYPES = {"EPCBRENT": "Brent", "EPCWTI": "WTI"}
BRENT = "EPCBRENT"


def typed_records(records: DataFrame) -> DataFrame:
    """Landed records with dates, a half-even ``decimal(18,6)`` price and the mapped oil type.

    The price text is trimmed and read as an exact decimal; ``NA``, ``.``, empty or any other
    unreadable text gives NULL.  Digits beyond the tenth decimal only matter in that they can
    break a tie, so a single digit stands for them and the price is rounded once.
    """
    value = F.regexp_replace(F.trim(F.col("value")), r"(?<kept>\.\d{10})\d*[1-9]\d*$", "${kept}1")
    price = F.bround(value.try_cast("decimal(38,12)"), 6).try_cast(PRICE)
    return records.select(
        iso_date("ingest_date").alias("ingest_date"), iso_date("period").alias("period"), "product",
        map_lookup(OIL_TYPES, F.col("product")).alias("oil_type"), price.alias("price"))


def oil_fact(typed: DataFrame, start="2025-01-01") -> DataFrame:
    """One price per ``(period, oil_type)`` from ``start``: the newest landing wins.

    Within one landing, repeated records with different prices resolve to the smallest.
    """
    kept = typed.where(F.col("oil_type").isNotNull() & F.col("price").isNotNull() &
                       (F.col("period") >= F.lit(str(start)).cast("date")))
    agg = kept.groupBy("period", "oil_type").agg(
        F.max_by("price", F.struct(F.col("ingest_date"), -F.col("price"))).alias("price"))
    return agg.select(date_key("period").alias("date_sk"), "oil_type", F.col("period").alias("trade_date"),
                      "price")


def latest_brent(typed: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recent Brent periods, priced from the earliest landing that had a price."""
    b = typed.where((F.col("product") == BRENT) & F.col("period").isNotNull())
    per = b.groupBy("period").agg(
        F.min_by("price", F.when(F.col("price").isNotNull(), F.struct("ingest_date", "price"))).alias("price"))
    # Top-k: Spark keeps n rows per partition and merges them (TakeOrderedAndProject).
    return per.orderBy(F.col("period").desc()).limit(int(n))


def direct_brent_load(typed: DataFrame, per_landing: int = 100) -> tuple[DataFrame, DataFrame]:
    """Replay the direct Brent loader: each landing offers its newest periods; the first write wins.

    Returns ``(table, report)`` where the report counts rows actually inserted per landing.
    """
    # Repeated records of a landing are copies: collapse them (map-side) before ranking.
    b = (typed.where((F.col("product") == BRENT) & F.col("period").isNotNull() & F.col("price").isNotNull())
         .select("ingest_date", "period", "price").distinct())
    per_landing_rank = F.dense_rank().over(Window.partitionBy("ingest_date").orderBy(F.col("period").desc()))
    offered = b.withColumn("_rank", per_landing_rank).where(F.col("_rank") <= per_landing)
    table = offered.groupBy(F.col("period").alias("date")).agg(
        F.min_by(F.struct("price", "ingest_date"), F.struct("ingest_date", "price")).alias("w"))
    table = table.select("date", F.col("w.price").alias("price"), F.col("w.ingest_date").alias("inserted_by"))
    offered_counts = offered.groupBy("ingest_date").agg(F.countDistinct("period").alias("offered"))
    inserted = table.groupBy(F.col("inserted_by").alias("ingest_date")).agg(F.count("*").alias("inserted"))
    report = offered_counts.join(inserted, "ingest_date", "left").select(
        "ingest_date", "offered", F.coalesce("inserted", F.lit(0)).alias("inserted"))
    return table, report


def landing_revisions(typed: DataFrame) -> DataFrame:
    """Periods whose price changed between landings of the same product."""
    t = typed.where(F.col("period").isNotNull() & F.col("price").isNotNull()) \
        .select("product", "period", "ingest_date", "price").distinct()
    agg = t.groupBy("product", "period").agg(
        F.countDistinct("ingest_date").alias("landings"), F.countDistinct("price").alias("values"),
        F.min_by("price", F.struct("ingest_date", "price")).alias("first_price"),
        F.max_by("price", F.struct(F.col("ingest_date"), -F.col("price"))).alias("last_price"))
    return agg.where(F.col("values") >= 2)


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Add to each response its ``ingest_date`` (the UTC date of ``received_at``), ``status`` and ``records``.

    Equal times are told apart by the text, so that one response of a date counts.
    """
    data = F.from_json("response", "struct<response:struct<data:array<string>>>")["response"]["data"]
    valid = json_has_list("response", "$.response.data")
    size = F.when(valid, F.size(data)).otherwise(0).cast("bigint")
    newest = Window.partitionBy("ingest_date", "_valid").orderBy(F.desc("received_at"), F.desc("response"))
    rows = responses.select("received_at", "response", F.date_format("received_at", "yyyy-MM-dd").alias("ingest_date"),
                            valid.alias("_valid"), size.alias("_size")).withColumn("_turn", F.row_number().over(newest))
    status = (F.when(~F.col("_valid"), "failed").when(F.col("_turn") > 1, "replaced").when(F.col("_size") == 0, "empty").otherwise("landed"))
    return rows.select("received_at", "ingest_date", "response", status.alias("status"),
                       F.when(status == "landed", F.col("_size")).otherwise(0).alias("records"))


def parse_oil_responses(responses: DataFrame, response_col: str = "response", product=None) -> DataFrame:
    """Unwrap raw provider responses (JSON text with ``response.data``) into one row per record.

    ``value`` is kept as text, whether the provider quoted the number or not; ``product``
    fills records that do not carry their own product code.
    """
    schema = "struct<response:struct<data:array<struct<period:string,product:string,value:string>>>>"
    parsed = responses.select("*", F.from_json(F.col(response_col), schema).alias("_r"))
    rec = parsed.select(*[c for c in responses.columns if c != response_col],
                        F.inline_outer("_r.response.data"))
    if product is not None:
        rec = rec.withColumn("product", F.coalesce(F.col("product"), F.lit(product)))
    return rec.where(F.col("period").isNotNull())
