"""Phrase mining: runs of two to five words that occur together far more often than by chance.

This is set-oriented mining (SETM) on sorted relations.  A relation holds the places where frequent
phrases occur, in order: pieces of text that are read from front to back.  Each step

1. joins every place with the next one of its piece, which makes phrases one word longer,
2. counts the phrases over the whole corpus, and
3. keeps only the places of frequent phrases for the step after, as a longer phrase cannot be
   more frequent than those inside it.

The corpus is dealt to parts, and a part sends a phrase with its number once.  The phrases that
prove frequent return to the parts that have them, where they meet the texts.

Texts end in pieces at ``. , ; : ! ?`` and line breaks; blanks and tabs part words; A to Z count as
small letters.  A null text is empty, and a null language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import corpus_totals, in_parts, key_runs, stored
from tidemark.llm.text import TextBlock, small_batches, text_blocks

#: Text bytes of a part.
PART_BYTES = 12 << 20

#: Groups in which phrases are ranked before the best of each are ranked together.
RANKED_APART = 256

_END, _BLANK = 10, 32
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(b".,;:!?\n\x0b\x0c\r")] = _END
_FOLD[9] = _BLANK


class Places:
    """The words of a block of texts, with the piece that each stands in."""

    def __init__(self, block: TextBlock):
        block.data = _FOLD[block.data]
        self.block = block
        self.starts, self.ends, first = block.segments((block.data != _END) & (block.data != _BLANK))
        text = np.repeat(np.arange(len(block)), np.diff(first))
        self.piece = np.cumsum(block.data == _END)[self.starts] + text

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, start and end of all phrases of ``length`` words."""
        n = max(len(self.starts) - length + 1, 0)
        at = np.flatnonzero(self.piece[:n] == self.piece[length - 1:][:n])
        return at, self.starts[at], self.ends[at + length - 1]


def count_phrases(relation: DataFrame, length: int) -> DataFrame:
    """For each ``lang`` and ``part`` its phrases of ``length`` words and how often they occur, as ``n``.

    Words must be parted by one blank if ``length`` is over 1.  The empty phrase occurs at each word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def summed() -> pa.RecordBatch:
            hashes, numbers, texts = ([*column] for column in zip(*held))
            _, at, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            n = np.bincount(which, np.concatenate(numbers), len(at)).astype(np.int64)
            texts = pa.chunked_array(texts).take(pa.array(at)).combine_chunks().cast(pa.string())
            lang, part = (pa.repeat(pa.scalar(x, t), len(at)) for x, t in zip(current, (pa.string(), pa.int32())))
            return pa.RecordBatch.from_arrays([lang, part, texts, pa.array(n)], ["lang", "part", "phrase", "n"])

        for key, piece in key_runs(batches, ["lang", "part"]):
            if key != current and held:
                yield summed()
                held = []
            current = key
            for _, block in text_blocks([piece]):
                places = Places(block)
                _, starts, ends = places.phrases(length)
                hashes, at, n = np.unique(block.hash(starts, ends), return_index=True, return_counts=True)
                held.append((hashes, n, block.cut(starts[at], ends[at])))
                if length == 1 and len(starts):
                    held.append((np.zeros(1, np.uint64), np.array([len(starts)]), pa.array([""], pa.large_string())))
        if held:
            yield summed()

    return small_batches(relation.select("lang", "part", "text")).mapInArrow(count, "lang string, part int, phrase string, n long")


def narrowed(relation: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """Keep the places from which a phrase of ``length`` words may be frequent.

    These are the places where, as at the next place of the piece, a phrase in ``frequent`` starts that
    is one word shorter.  What is kept of a part comes as texts with one piece a line.
    """
    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, known = None, [], None
        for key, piece in key_runs(batches, ["lang", "part"]):
            if key != current:
                current, held, known = key, [np.zeros(0, np.uint64)], None
            phrases = piece.filter(piece["phrase"].is_valid())
            if phrases.num_rows:  # a part's frequent phrases come before its texts
                block = TextBlock(phrases["phrase"])
                held.append(block.hash(block.bounds[:-1], block.bounds[1:]))
            texts = piece.filter(piece["phrase"].is_null())
            if texts.num_rows and known is None:
                known = np.append(np.sort(np.concatenate(held)), np.uint64(0))
            for _, block in text_blocks([texts]):
                places = Places(block)
                at, starts, ends = places.phrases(length - 1)
                hashes = block.hash(starts, ends)
                at = at[known[np.searchsorted(known[:-1], hashes)] == hashes]
                at = at[:-1][(np.diff(at) == 1) & (places.piece[at[:-1]] == places.piece[at[1:] + length - 2])]
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]], pa.int32()), joined(places, at, length)],
                                                     ["lang", "part", "text"])

    def joined(places: Places, at: np.ndarray, length: int) -> pa.Array:
        """The words under the phrases that start at ``at``: neighbouring places share a line."""
        steps = np.zeros(len(places.starts) + 1, np.int64)
        steps[at] += 1
        steps[at + length] -= 1
        words = np.flatnonzero(np.cumsum(steps[:-1]))
        begins = np.flatnonzero(np.append(True, (np.diff(words) > 1) | (np.diff(places.piece[words]) > 0)))
        sizes = places.ends[words] - places.starts[words] + 1  # each word with the blank or line end before it
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = places.block.data[np.arange(bounds[-1]) + np.repeat(places.starts[words] - 1 - bounds[:-1], sizes)]
        data[bounds[:-1]] = _BLANK
        data[bounds[begins]] = _END
        return pa.array([data.tobytes().decode()], pa.string())

    rows = relation.select("lang", "part", "text").unionByName(frequent.select("lang", "part", "phrase"), allowMissingColumns=True)
    rows = rows.repartition("lang", "part").sortWithinPartitions("lang", "part", F.col("phrase").isNull())
    return small_batches(rows).mapInArrow(narrow, "lang string, part int, text string")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Columns ``lang``, ``phrase`` (words joined by a blank), ``words`` and ``total``.  The empty phrase has 0
    words, and its total is the number of all words of the language.
    """
    relation = in_parts(docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang")), PART_BYTES)
    found = None
    for length in range(1, longest + 1):
        if length == 1:
            counted = count_phrases(relation.repartition("lang", "part").sortWithinPartitions("lang", "part"), 1)
        else:
            relation = stored(narrowed(relation, frequent.filter("phrase <> ''"), length), "places")
            counted = count_phrases(relation, length)
        frequent = stored(corpus_totals(counted, ["lang", "phrase"]).filter(F.col("total") >= least), "frequent")
        single = frequent.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(length).alias("words"), "total").distinct()
        found = single if found is None else found.unionByName(single)
    return stored(found, "phrases")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` collocations of each language.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times.  Of ``n`` words,
    chance would make ``l * r / n`` such phrases; ``score`` is a thousand times the real number over that,
    rounded down, at the cut where it is lowest (ties: the first cut).  A phrase goes if a longer one
    around it has ``covered`` percent of its occurrences or more.  Ties in score go to the more
    frequent phrase, then to the first in byte order.  Numbers are exact, whatever their size.
    """
    found = frequent_phrases(docs, least, longest)
    phrases = found.filter("words >= 2")
    words = F.split("phrase", " ")
    size = stored(found.filter("words = 0").select("lang", F.col("total").alias("n")), "sizes")  # a row for each language

    # A phrase two words longer is no more frequent than the one between, so one word more tells all.
    inner = phrases.filter("words > 2").select(
        "lang", F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.col("words") - 1), " "),
                                  F.array_join(F.slice(words, F.lit(2), F.col("words") - 1), " "))).alias("phrase"), F.col("total").alias("around"))
    around = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    phrases = phrases.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < covered * F.col("total"))).drop("around")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice(words, F.col("cut") + 1, F.col("words") - F.col("cut")), " "))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("total").alias(count)), ["lang", side])
    exact = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"{exact('1000 * total')} * {exact('n')} DIV ({exact('l')} * {exact('r')})").cast("long")
    lowest = cuts.join(size, "lang").withColumn("score", score).groupBy("lang", "phrase", "total", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    scored = lowest.select("lang", "phrase", F.col("total").alias("a"), "lowest.l", "lowest.r", "n", "lowest.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(apart)).filter(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
