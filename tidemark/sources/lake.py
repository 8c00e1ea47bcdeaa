"""Access to the landed tables of a lake root: one Parquet table per name, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (columns absent from the schema are not read)."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Lake:
    """The landed tables under one root folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDED:
            return read_landed(self.spark, self.root, name)
        raise AttributeError(name)
