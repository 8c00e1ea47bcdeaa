"""Helpers for work on groups of rows whose size has no bound."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def pair_blocks(rows: DataFrame, key: str, member: str, weight: Column, limit: int) -> DataFrame:
    """Deal the rows of each group to tasks of bounded size, so that every two rows meet in one task.

    A group of ``key`` is cut into blocks of about ``limit`` in weight (by a hash of
    ``member``), and each pair of blocks ``(low, high)`` forms a task; ``block`` tells which of
    the two a row is in.  Groups of one row have no pairs and go.  A group of one block, the
    common case, is one task.  The result is sorted by task within its partitions.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows"), F.ceil(F.sum(weight) / limit).cast("int").alias("_blocks"))
    dealt = rows.join(sizes.filter("_rows > 1"), key)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
    task = [key, "low", "high"]
    return dealt.drop("_rows", "_blocks", "_other").repartition(*task).sortWithinPartitions(*task, member)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """From batches sorted by ``keys``, tables that hold whole groups, with where each group starts
    (and the number of rows as a last entry)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held).combine_chunks()
        starts = _starts(table, keys)
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts
        held = table.slice(starts[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, [0, table.num_rows]


def _starts(table: pa.Table, keys: list[str]) -> list[int]:
    n, change = table.num_rows, None
    for key in keys if n > 1 else ():
        column = table[key]
        differs = pc.not_equal(column.slice(1), column.slice(0, n - 1))
        change = differs if change is None else pc.or_(change, differs)
    return [0, *(i + 1 for i in pc.indices_nonzero(change).to_pylist())] if n > 1 else [0]


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """From batches sorted by ``keys``, pieces with one key each; a key may come in several pieces."""
    for batch in batches:
        if batch.num_rows:
            starts = _starts(pa.Table.from_batches([batch.select(keys)]), keys)
            for a, b in pairwise([*starts, batch.num_rows]):
                yield tuple(batch[k][a].as_py() for k in keys), batch.slice(a, b - a)


def in_parts(docs: DataFrame, part_bytes: int) -> DataFrame:
    """Deal documents to parts of about ``part_bytes`` of text: adds the column ``part``.

    The part follows from ``doc_id`` and ``text`` alone, so a document is in the same part whenever
    the rows are read.  Copies of a text under different ids are spread.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // part_bytes + 1)).cast("int"))


def corpus_totals(uses: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``total``, the sum of ``n`` over all parts with the same ``keys``.

    ``uses`` has a row for each part and key in it.  However common a key is, it so has no more
    than one row a part, which is a small share of all rows, and needs no splitting.
    """
    return uses.withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and read them again, which survives lost executors."""
    path = f"{checkpoint_root(rows.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components: per linked ``node`` the smallest node of its component as ``root``.

    ``links`` has string columns ``a`` and ``b``.  In each round every node's larger neighbours
    are hung on its smallest one, and then its smaller ones, which makes any component a star
    within a logarithmic number of rounds.  Rounds are joins and aggregations on single nodes;
    each is checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)

    def on_smallest(edges: DataFrame) -> DataFrame:
        """For edges (node, other): each node's others with the smallest of all, itself included."""
        least = edges.groupBy("node").agg(F.min("other").alias("least"))
        return edges.join(least, "node").withColumn("least", F.least("node", "least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % 1_000_003)).first())

    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = edges.filter("node <> other").distinct().checkpoint()
    before, now = None, state(edges)
    while before != now:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = on_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        stars = on_smallest(hung.filter("node <> other").distinct())
        edges = stars.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        edges = edges.filter("node <> other").distinct().checkpoint()
        before, now = now, state(edges)
    roots = edges.select(F.col("other").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.withColumnRenamed("other", "root").unionByName(roots)
