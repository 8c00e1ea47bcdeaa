"""Relational warehouse tables over JDBC.

Spark has no JDBC upsert: merge first with :mod:`tidemark.operators.merge` (the result is
the new table state, or the rows to replace), then write.  Writes go in batches
(``batchsize``), 500 rows by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_warehouse(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                   partition_column: str | None = None, lower=None, upper=None, num_partitions: int | None = None
                   ) -> DataFrame:
    """Read a warehouse table; with a numeric ``partition_column`` the read is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions or 8))
    return reader.load()


def write_warehouse(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 500,
                    mode: str = "append") -> None:
    """Write rows to a warehouse table in batches of ``batchsize``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
