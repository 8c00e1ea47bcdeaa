"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings the library is designed for.  Partition counts are left to AQE so the
#: same code sizes itself from a laptop to a large cluster.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
    # A table of many partitions is listed by so many tasks, not by one for each partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def sizing_conf(input_bytes: int, target_partition_bytes: int = 256 << 20, min_partitions: int = 200,
                max_partitions: int = 200_000) -> dict:
    """Partition settings for a given input size, so shuffle partitions fit executor memory.

    Shuffles start at about one partition per ``target_partition_bytes`` of input (AQE then
    coalesces small ones and splits skewed ones); file splits use the same target.
    """
    n = max(min_partitions, min(max_partitions, -(-int(input_bytes) // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }


def build_session(master: str = "local[*]", app: str = "tidemark", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators rely on: UTC timestamps, dynamic overwrite and listing by few tasks."""
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(listing, RECOMMENDED_CONF[listing])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


@contextmanager
def adaptive(session: SparkSession) -> Iterator[None]:
    """Adaptive execution for the jobs of one micro-batch, also for what they persist.

    Spark turns it off in a stream's session because of stateful operators, and then each small shuffle
    of a batch runs as many tasks as the largest would need.
    """
    settings = ["spark.sql.adaptive.enabled", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"]
    before = {key: session.conf.get(key) for key in settings}
    try:
        for key in settings:
            session.conf.set(key, "true")
        yield
    finally:
        for key, value in before.items():
            session.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local session with no
    setting gets a fresh folder of its own, which is then registered in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the checkpoint root for one job run.

    Spark creates it with the first write, in whatever store it is.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
