"""Table I/O: versioned tables that change partition by partition, landed JSON documents, exports."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


#: Where a table keeps its versions and the files that they name.
VERSIONS, DATA, RUN = "_versions", "data", "_run"


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version of the table first; nothing of this write can be seen."""


@dataclass(frozen=True)
class Version:
    """One state of a table: the folders below ``data`` that belong to it, and how to read them.

    A folder is all that one run wrote, or a single partition of it.  ``columns`` are the partition columns;
    versions of older tables may not name them.
    """

    number: int
    schema: str
    form: str
    folders: tuple[str, ...]
    columns: list[str] | None = None


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version, or ``None`` where nothing has been written yet."""
    fs, folder = _hadoop_path(spark, f"{path}/{VERSIONS}")
    names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(x) for x in names if x.isdigit()), default=None)
    if number is None:
        return None
    stream = fs.open(_hadoop_path(spark, f"{path}/{VERSIONS}/{number:012d}")[1])
    try:
        head, *folders = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()
    return Version(number, folders=tuple(folders), **json.loads(head))


def publish(spark: SparkSession, path: str, version: Version) -> None:
    """Make a version the current one.  Readers see it as soon as its one small file has its name."""
    head = json.dumps({"schema": version.schema, "form": version.form, "columns": version.columns})
    fs, draft = _hadoop_path(spark, f"{path}/{VERSIONS}/.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray("\n".join([head, *version.folders]).encode()))
    stream.close()
    target = _hadoop_path(spark, f"{path}/{VERSIONS}/{version.number:012d}")[1]
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise ConcurrentWriteError(f"version {version.number} of {path} exists already")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a table as its newest version has it, or ``None`` when nothing has been written there yet.

    A version's files are never changed or removed, so a reader keeps the state that it started with.
    """
    version = current_version(spark, path)
    if version is None:
        return None
    schema = schema or StructType.fromJson(json.loads(version.schema))
    if not version.folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{path}/{DATA}").format(version.form)
    return reader.load([f"{path}/{DATA}/{x}" for x in version.folders]).select(*schema.fieldNames())


def write_tasks(spark: SparkSession) -> int:
    """Tasks for a partitioned write: the cluster's parallelism.

    Partitioned layouts (a file per day or per symbol-month) are bound by per-file cost,
    not bytes, so the pre-write shuffle keeps an explicit task count instead of letting
    adaptive execution coalesce it into a few tasks that would write every file serially.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def write_partitions(df: DataFrame, path: str, partition_cols, sort_cols=(), split_by: str | None = None, splits: int = 1,
                     emptied: Iterable[tuple] = (), form: str = "parquet") -> None:
    """Replace exactly the partitions that ``df`` has rows for, and those named in ``emptied``.

    ``emptied`` lists partitions by their values; one without rows in ``df`` ends empty.  All others stay
    as they are.  A partition is written by one task as one sorted file, or by ``splits`` tasks,
    which share its rows by a hash of ``split_by``.  With several partition columns each task takes a
    range of partitions, so that it alone makes nearly all folders above them, and a commit moves these whole.

    The new files go to a folder of their own.  Then one small file names the folders that make up
    the new version (see :func:`publish`).  A run that stops before that has changed nothing, and a
    reader sees all of a write or none of it.  Files of older versions stay on disk.
    """
    spark, columns = df.sparkSession, list(partition_cols)
    before = current_version(spark, path)
    if before and before.columns not in (None, columns):
        raise ValueError(f"{path} is partitioned by {before.columns}, not by {columns}")
    run = f"{RUN}=r{uuid.uuid4().hex}"
    share = [F.pmod(F.xxhash64(split_by), F.lit(splits))] if split_by and splits > 1 else []
    deal = df.repartitionByRange if len(columns) > 1 else df.repartition
    (deal(write_tasks(spark), *columns, *share).sortWithinPartitions(*columns, *sort_cols)
       .write.partitionBy(*columns).format(form).save(f"{path}/{DATA}/{run}"))

    if before is None:  # there is nothing to replace, so its partitions need not be listed
        fs, folder = _hadoop_path(spark, f"{path}/{DATA}/{run}")
        written = any(not x.getPath().getName().startswith(("_", ".")) for x in fs.listStatus(folder))
        return publish(spark, path, Version(1, df.schema.json(), form, (run,) if written else (), columns))

    def partitions(folder: str) -> dict[tuple[str, ...], str]:
        """The values of the partitions in a folder, and where each is."""
        found = {folder}
        if "/" not in folder:  # all of a run
            files = spark.read.schema(df.schema).format(form).load(f"{path}/{DATA}/{folder}").inputFiles()
            found = {RUN + "=" + posixpath.dirname(unquote(x)).rsplit(f"/{DATA}/{RUN}=", 1)[1] for x in files}
        return {tuple(unquote(level.split("=", 1)[1]) for level in x.split("/")[1:]): x for x in found}

    new = partitions(run)
    gone = new.keys() | {tuple(map(str, values)) for values in emptied}
    kept = []
    for folder in before.folders:
        own = partitions(folder)
        left = [x for values, x in own.items() if values not in gone]
        kept += [folder] if len(left) == len(own) else sorted(left)
    publish(spark, path, Version(before.number + 1, df.schema.json(), form, (*kept, *([run] if new else [])), columns))


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whatever store it is in."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def write_single_file(df: DataFrame, path: str, order_cols=()) -> None:
    """Overwrite a small table as one typed Parquet file, in the given order."""
    out = df.orderBy(*order_cols) if order_cols else df
    out.coalesce(1).write.mode("overwrite").parquet(path)


def write_documents(df: DataFrame, path: str, partition_cols) -> None:
    """Land JSON documents, one file per partition key; landing a key again replaces its file.

    Keys are dealt by ranges.  Spark leaves out a hash shuffle by keys that the documents were just grouped
    by, and then its few tasks, sized by bytes, write all files one after the other.  A range also lets a
    task make whole folders.  The first landing has nothing to replace, so its folders are moved as they are.
    """
    partition_cols = list(partition_cols)
    fs, folder = _hadoop_path(df.sparkSession, path)
    (df.repartitionByRange(write_tasks(df.sparkSession), *partition_cols).write
       .mode("overwrite" if fs.exists(folder) else "append")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).json(path))


CORRUPT = "_corrupt_record"


def read_documents(spark: SparkSession, path: str, schema: StructType, keep_corrupt: bool = False) -> DataFrame:
    """Read landed JSON documents with a declared schema; partition columns come from the path.

    With ``keep_corrupt`` an unreadable document is kept as a row whose ``_corrupt_record``
    holds its text (see :func:`corrupt_documents`) instead of being read as empty values.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if keep_corrupt:
        from pyspark.sql.types import StringType, StructField
        schema = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
        return reader.schema(schema).json(path).withColumn("_source_file", F.col("_metadata.file_path"))
    return reader.schema(schema).json(path)


def corrupt_documents(docs: DataFrame, *keys: str) -> DataFrame:
    """Documents that could not be parsed, with the file they came from and its ``keys``, to be reported."""
    return docs.where(F.col(CORRUPT).isNotNull()).select(*keys, F.col("_source_file").alias("file"), CORRUPT)


def select_partitions(df: DataFrame, column: str, dates=None, date=None, start=None, end=None) -> DataFrame:
    """Filter on a partition column: a list, one value, or an inclusive range (first match wins)."""
    c = F.col(column)
    if dates is not None:
        return df.where(c.isin(*[F.lit(d).cast("date") for d in sorted({str(d) for d in dates})]))
    if date is not None:
        return df.where(c == F.lit(str(date)).cast("date"))
    if start is not None or end is not None:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (c >= F.lit(str(start)).cast("date"))
        if end is not None:
            cond = cond & (c <= F.lit(str(end)).cast("date"))
        return df.where(cond)
    return df


def skipped_days(spark: SparkSession, present: DataFrame, column: str, dates=None, date=None, start=None,
                 end=None) -> DataFrame:
    """Requested days (a list, one day, or every day of a range) that have no rows in ``present``."""
    if dates is not None:
        req = spark.createDataFrame([(d,) for d in sorted({str(d) for d in dates})], f"{column} string")
        req = req.select(F.col(column).cast("date").alias(column))
    elif date is not None:
        req = spark.range(1).select(F.lit(str(date)).cast("date").alias(column))
    else:
        s, e = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
        req = spark.range(1).select(F.explode(F.when(s <= e, F.sequence(s, e)).otherwise(F.array())).alias(column))
    return req.join(present.select(column).distinct(), column, "left_anti")
