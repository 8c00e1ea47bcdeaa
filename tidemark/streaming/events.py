"""Incremental daily conflict fact from event documents read as a stream.

Each micro-batch (``foreachBatch``) does two idempotent rewrites:

1. the chosen-document table: batch documents and the stored ones of the same folder
   days are reduced to the newest landing per ``(topic, day)``, and those day partitions
   are rewritten;
2. the daily fact: the touched days are recomputed from the chosen documents of those
   days (all topics), and those day partitions are rewritten.

Replaying a batch after a stop (even between the writes and the commit) rewrites the
same partitions with the same content, so no document is lost or counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import schemas
from tidemark.functions.columns import iso_date
from tidemark.operators import events
from tidemark.sources.tables import read_table, write_partitions


def _paths(lake_root: str) -> tuple[str, str]:
    return f"{lake_root}/event_docs", f"{lake_root}/conflict_daily"


def apply_event_batch(spark: SparkSession, batch: DataFrame, lake_root: str, start=events.DEFAULT_START,
                      end=events.DEFAULT_END, between_writes=None) -> None:
    """Merge one batch of landed documents into the chosen-document table and the daily fact."""
    docs_path, fact_path = _paths(lake_root)
    stored = read_table(spark, docs_path, schemas.EVENT_DAYS)
    days = batch.select("event_date").distinct()
    candidates = batch.select(*schemas.EVENT_DAYS.fieldNames())
    if stored is not None:
        candidates = candidates.unionByName(stored.join(days, "event_date", "left_semi"))
    chosen = events.choose_documents(candidates).select(*schemas.EVENT_DAYS.fieldNames())
    write_partitions(chosen, docs_path, ["event_date"], ["topic"])
    if between_writes is not None:
        between_writes()
    touched = read_table(spark, docs_path, schemas.EVENT_DAYS).join(days, "event_date", "left_semi")
    fact = events.conflict_daily(spark, events.explode_events(touched), start, end)
    touched_days = days.select(iso_date("event_date").alias("event_date")).where(F.col("event_date").isNotNull())
    fact = fact.join(F.broadcast(touched_days), "event_date", "left_semi")
    write_partitions(fact, fact_path, ["event_date"])


def read_fact(spark: SparkSession, lake_root: str, start=events.DEFAULT_START, end=events.DEFAULT_END) -> DataFrame:
    """The maintained fact over the whole range; days never landed are quiet days."""
    _, fact_path = _paths(lake_root)
    stored = read_table(spark, fact_path, schemas.CONFLICT_DAILY)
    no_events = events.explode_events(spark.createDataFrame([], schemas.EVENT_DAYS))
    spine = events.conflict_daily(spark, no_events, start, end)
    if stored is None:
        return spine
    quiet = spine.join(stored.select("event_date"), "event_date", "left_anti")
    return stored.select(*events.FACT_COLUMNS).unionByName(quiet.select(*events.FACT_COLUMNS))


def event_stream_refresh(spark: SparkSession, source_dir: str, lake_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, start=events.DEFAULT_START,
                         end=events.DEFAULT_END, between_writes=None) -> DataFrame:
    """Consume every landed document file under ``source_dir`` and return the maintained fact.

    Progress lives in ``checkpoint``; a restart continues from it.  ``between_writes`` is
    called inside each batch after the document table is written and before the fact is.
    """
    reader = spark.readStream.schema(schemas.EVENT_DAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)

    def batch_fn(batch_df, batch_id):
        batch_df = batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply_event_batch(spark, batch_df, lake_root, start, end, between_writes)
        finally:
            batch_df.unpersist()

    query = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_fact(spark, lake_root, start, end)
