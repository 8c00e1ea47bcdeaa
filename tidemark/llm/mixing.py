"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words, so each of its documents is due a fractional
number of copies.  The whole part is taken; the fractions are rounded in pairs: words move from
one document to the other, in a direction drawn at random, until one of the two is due no
copy or a full one.  The words due in total never change and each document keeps its expected
number of copies, so a source ends within one document of its target.

Pairing runs inside blocks of bounded size.  Each block leaves at most one document undecided,
and these go through a tree of further rounds until a single one is left in each source.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)


def word_count(text: str | Column = "text") -> Column:
    """Number of words, runs of characters other than blanks and 0x09 to 0x0D; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per ``source`` its ``source_size`` in words and its ``target``.

    The mix has ``share`` times all words, dealt to the sources by weight.  No source takes over
    ``most`` times its size; what it can't take goes to the others by weight.  So every
    target is the smaller of that limit and a common level times the weight.  Sources fill up in
    the order of limit to weight; the level is the highest at which a source stays below its limit.  The window
    spans one row for each source, not the documents.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limits = named.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def settle(first: tuple[int, float], second: tuple[int, float], draw: float) -> tuple[float, float]:
    """Move words between two documents, given as size and due fraction, until one fraction is 0 or 1.

    The chances of the two directions are such that neither document gains or loses on average.
    """
    (size_a, a), (size_b, b) = first, second
    up, down = min((1 - a) * size_a, b * size_b), min(a * size_a, (1 - b) * size_b)  # words to the first, to the second
    moved = up if draw * (up + down) < down else -down
    a, b = a + moved / size_a, b - moved / size_b
    return tuple(0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x for x in (a, b))


def settle_block(rows: pa.Table) -> pa.Table:
    """Pair up the rows of a block; ``due`` becomes 0 or 1 for all but one of them at most."""
    rows = rows.sort_by([("draw", "ascending"), ("unit", "ascending")])
    sizes, due, draws = (rows[c].to_pylist() for c in ("words", "due", "draw"))
    held = None
    for i, size in enumerate(sizes):
        if 0 < due[i] < 1:
            if held is None:
                held = i
                continue
            # The order came from the draws, so use their later digits here.
            due[held], due[i] = settle((sizes[held], due[held]), (size, due[i]), draws[i] * 4096 % 1)
            held = i if 0 < due[i] < 1 else held if 0 < due[held] < 1 else None
    return rows.set_column(rows.schema.get_field_index("due"), "due", pa.array(due, pa.float64()))


def round_copies(units: DataFrame, block: int = 1000) -> DataFrame:
    """Decide the fraction ``due`` of each row of ``units`` (``unit``, ``source``, ``words``, ``due``).

    Returns ``unit`` and ``extra``, 0 or 1.  The words due in each source are kept up to one row.
    All draws are hashes of the unit, so reruns agree.
    """
    schema = "unit string, source string, words long, due double, draw double"

    def draw(level: int) -> Column:
        return F.pmod(F.xxhash64("unit", F.lit(level)), F.lit(1 << 48)) / (1 << 48)

    rows = units.select("unit", "source", "words", "due")
    counted = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    level, decided = 0, None
    while True:
        blocks = max(1, -(-counted // block))
        own_block = F.pmod(F.xxhash64("unit", F.lit(-1 - level)), F.lit(blocks))
        dealt = rows.withColumn("draw", draw(level)).withColumn("block", own_block)
        done = dealt.groupBy("source", "block").applyInArrow(lambda t: settle_block(t.drop_columns("block")), schema).checkpoint()
        if blocks == 1:
            # The one left in each source takes its copy with the chance it is due.
            done = done.withColumn("due", F.when(draw(level + 1) < F.col("due"), 1.0).otherwise(0.0))
        sure = done.filter("due = 0 OR due = 1")
        decided = sure if decided is None else decided.unionByName(sure)
        if blocks == 1:
            return decided.select("unit", F.col("due").cast("int").alias("extra"))
        rows, counted, level = done.filter("due > 0 AND due < 1").drop("draw"), blocks, level + 1


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns one row for each distinct document with
    ``doc_id``, ``source``, ``size`` in words, ``rows`` (how many rows repeat it), ``source_size``,
    ``target`` and ``copies``, which hold for each of these rows.  Documents without words are
    taken zero times.  Nulls in ``source`` form a source of their own.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    sizes = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    targets = source_targets(sizes.select("source", (F.col("size") * F.col("rows")).alias("size")), share, most)
    named = targets.withColumnRenamed("source", "_source")
    planned = sizes.join(named, sizes["source"].eqNullSafe(named["_source"]), "left").drop("_source")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    unit = F.to_json(F.struct("doc_id", "source", "size"))
    planned = planned.withColumns({"unit": unit, "whole": F.floor(copies), "due": copies - F.floor(copies)}).checkpoint()
    open_units = planned.filter("due > 0").select("unit", "source", (F.col("size") * F.col("rows")).alias("words"), "due")
    return planned.join(round_copies(open_units), "unit", "left").select(
        "doc_id", "source", "size", "rows", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def words_taken(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its size, its source's size and target, and the words the mix takes of it."""
    plan = mix_sources(docs).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    plan = mix_sources(docs).filter("copies > 0").select(F.struct("doc_id", "source", "size").alias("_key"), "copies")
    keyed = docs.select(F.struct("*").alias("_doc"), F.struct("doc_id", "source", word_count().alias("size")).alias("_key"))
    taken = keyed.join(plan, keyed["_key"].eqNullSafe(plan["_key"])).select("_doc", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("_doc.*")
