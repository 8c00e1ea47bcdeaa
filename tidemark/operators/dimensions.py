"""Ticker dimension operators: typed seed, attribute refresh and type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.schemas import TICKER_DIMENSION

DESCRIPTIVE = ["company_name", "sector", "subsector", "country", "exchange"]
COLUMNS = [f.name for f in TICKER_DIMENSION.fields]


def ticker_dimension(instruments: DataFrame) -> DataFrame:
    """Typed dimension rows; keys come from the seed; ``is_benchmark`` NULL becomes false."""
    return instruments.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) if f.name != "is_benchmark"
          else F.coalesce(F.col("is_benchmark"), F.lit(False)).alias("is_benchmark")
          for f in TICKER_DIMENSION.fields])


def scd2_apply(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply an attribute change feed as type-2 history.

    Per ticker with a current row, versions are its dimension rows plus its changes,
    ordered by effective time (NULL first), ties by change id.  A change that repeats the
    preceding version's attributes is dropped; every other change opens a version with
    the ticker and benchmark flag of the version before it.  ``valid_to`` of each version
    is the next version's ``valid_from``.  New versions get keys above every existing key.

    A history is worked on by days, so many tasks share a ticker with very many changes.
    """
    current = dim.where(F.col("valid_to").isNull()).select("ticker").distinct()
    feed = (changes.dropDuplicates(["change_id"]).join(current, "ticker", "left_semi")
            .select("ticker", F.col("changed_at").alias("valid_from"), "change_id", *DESCRIPTIVE))
    affected = dim.join(current, "ticker", "left_semi")
    untouched = dim.join(current, "ticker", "left_anti")
    versions = (affected.select("ticker", "valid_from", F.lit(None).cast("bigint").alias("change_id"),
                                *DESCRIPTIVE, "ticker_sk", "is_benchmark", F.lit(True).alias("_dim"))
                .unionByName(feed.select("ticker", "valid_from", "change_id", *DESCRIPTIVE,
                                         F.lit(None).cast("bigint").alias("ticker_sk"),
                                         F.lit(None).cast("boolean").alias("is_benchmark"),
                                         F.lit(False).alias("_dim"))))
    # Rows look at their neighbours within a day, and at one row for each other day of their ticker.
    versions = versions.withColumn("_day", F.coalesce(F.unix_date(F.to_date("valid_from")), F.lit(-2**31)))
    place, attributes = F.struct("valid_from", "change_id"), F.struct(*DESCRIPTIVE)  # NULL is least
    within = Window.partitionBy("ticker", "_day").orderBy("valid_from", "change_id")
    across = Window.partitionBy("ticker").orderBy("_day")

    days = versions.groupBy("ticker", "_day").agg(F.max_by(attributes, place).alias("_last"))
    days = days.select("ticker", "_day", F.lag("_last").over(across).alias("_before"))
    previous = F.coalesce(F.lag(attributes).over(within), F.col("_before"))
    marked = versions.join(days, ["ticker", "_day"]).withColumn("_repeats", attributes.eqNullSafe(previous))
    kept = marked.where(F.col("_dim") | ~F.col("_repeats"))

    flagged = F.when(F.col("is_benchmark").isNotNull(), place)
    days = kept.groupBy("ticker", "_day").agg(
        F.min(F.struct("valid_from")).alias("_start"), F.max_by("is_benchmark", flagged).alias("_last_flag"),
        F.min_by("is_benchmark", flagged).alias("_first_flag"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.select("ticker", "_day", F.lead("_start").over(across).alias("_next"),
                       F.last("_last_flag", ignorenulls=True).over(earlier).alias("_flag_before"),
                       F.first("_first_flag", ignorenulls=True).over(whole).alias("_first_flag"))
    up_to_here = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bench = F.coalesce(F.last("is_benchmark", ignorenulls=True).over(up_to_here), "_flag_before", "_first_flag", F.lit(False))
    following = F.coalesce(F.lead(F.struct("valid_from")).over(within), F.col("_next"))
    kept = kept.join(days, ["ticker", "_day"]).withColumns({"is_benchmark": bench, "valid_to": following["valid_from"]})
    # New keys: above the greatest existing key, offset by the (unique) change id.  The
    # greatest key is one scalar, read with a single aggregation.
    top = dim.agg(F.max("ticker_sk")).first()[0] or 0
    kept = kept.withColumn("ticker_sk", F.coalesce(F.col("ticker_sk"), F.lit(int(top)) + F.col("change_id")))
    return kept.select(*COLUMNS).unionByName(untouched.select(*COLUMNS))
