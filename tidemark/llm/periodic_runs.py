"""Periodic runs: stretches of a text in which the same words come round again and again.

A run has a smallest period ``q``: words ``q`` apart are the same, the words next to the run
break that, and the run has at least two periods.  Menus, counters and broken generators leave such
stretches; one period of each says all that it says.

Runs come from *maximal pairs*: two places ``i < j`` of a text from which the next ``l`` words
are equal while the words before and after differ.  If ``j - i <= l`` the two copies touch, and
the words from ``i`` to ``j + l`` are a run with period ``j - i`` as they stand: nothing has to be
extended.  The pairs are found on the LCP-interval tree, from its leaves up.  Each node has a
common prefix of ``l`` words and the places where it occurs, classed by the word to their left.
When the places of two children meet at their parent, neighbours in different classes are
maximal pairs.  Only neighbours count: a place between ``i`` and ``j`` would give the run a smaller
period.

Suffixes are sorted for all texts of a block at once, as a word of one text never equals a word of
another.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import IS_SPACE, TextBlock, mix, shingle_hashes, small_batches, text_blocks

#: Least number of words in a run.
LEAST_WORDS = 12


def suffix_order(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many letters each shares with the next.

    Ranks of one letter give those of two, four and so on.  Two suffixes share a prefix of a
    certain length if their ranks of that width are equal, so the lengths follow from the same ranks.
    """
    n = len(letters)
    ranks = [np.unique(letters, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() + 1 < n:
        width = 1 << (len(ranks) - 1)
        pairs = ranks[-1] * np.int64(n + 1)
        pairs[:n - width] += ranks[-1][width:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    order = np.empty(n, np.int64)
    order[ranks.pop()] = np.arange(n)
    shared = np.zeros(n - 1, np.int64)
    while ranks:
        width = 1 << (len(ranks) - 1)
        rank = np.append(ranks.pop(), -1)
        shared += width * (rank[order[:-1] + shared] == rank[order[1:] + shared])
    return order, shared


def touching_pairs(letters: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs ``(i, j, l)`` of neighbours with ``j - i <= l`` that cover ``least`` letters or more."""
    order, shared = suffix_order(letters)
    left = [None, *letters[:-1].tolist()]

    def joined(length: int, places: list[int], others: list[int]) -> list[int]:
        """Put two children's places together; their neighbours of different classes are pairs."""
        if len(places) < len(others):
            places, others = others, places
        for place in others:
            at = bisect_left(places, place)
            for other in places[max(at - 1, 0):at + 1]:
                i, j = min(place, other), max(place, other)
                if j - i <= length and left[i] != left[j] and j - i + length >= least:
                    pairs.append((i, j, length))
        for place in others:
            insort(places, place)
        return places

    # Two copies that touch and cover enough share half of that; shallower nodes are never visited.
    deep = np.concatenate([[False], shared >= -(-least // 2), [False]])
    edges = np.flatnonzero(deep[1:] != deep[:-1])
    for a, b in zip(edges[::2], edges[1::2]):
        pairs: list[tuple[int, int, int]] = []
        nodes: list[tuple[int, list[int]]] = []  # the path from the root to the last leaf
        for leaf, length in zip(order[a:b + 1].tolist(), [*shared[a:b].tolist(), 0]):
            places = [leaf]
            while nodes and nodes[-1][0] > length:
                places = joined(*nodes.pop(), places)
            if nodes and nodes[-1][0] == length:
                places = joined(*nodes.pop(), places)
            nodes.append((length, places))
        yield from pairs


def runs_of(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and period of every run, by start and then period.

    ``words`` are the word hashes of several texts, and ``first`` the index of each one's first word.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = mix(words + mix(text.astype(np.uint64) + np.uint64(1)))  # equal only within a text
    shingles, at = shingle_hashes(own, first, -(-least // 2))
    order = np.argsort(shingles)
    again = at[order[1:]][shingles[order[1:]] == shingles[order[:-1]]]
    picked = np.flatnonzero(np.isin(text, text[again]))  # other texts repeat too little to have runs
    periods: dict[tuple[int, int], int] = {}
    if len(picked):
        for i, j, length in touching_pairs(own[picked], least):
            run = int(picked[i]), j + length - i
            periods[run] = min(j - i, periods.get(run, j - i))
    found = sorted((start, period, length) for (start, length), period in periods.items())
    return np.array(found, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def collapsed(block: TextBlock, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one blank, without what a run repeats after its first period."""
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    text = np.searchsorted(first, kept, "right")
    more = np.append(text[1:] == text[:-1], False)[:len(kept)]  # another word of the text follows
    marks = np.zeros(len(block.data) + 2, np.int8)
    marks[starts[kept]] += 1
    marks[ends[kept] + more] -= 1
    inside = np.cumsum(marks[:-2], dtype=np.int8).astype(bool)
    data = np.where(IS_SPACE[block.data], np.uint8(32), block.data)[inside]
    bounds = np.concatenate([[0], np.cumsum(block.count(inside))])
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``runs`` by start and period, and the ``collapsed`` text.

    Words are parted by ASCII blanks and numbered from 0.  A run has ``least`` words and two periods
    or more.  A null text has no words; repeated rows stay repeated.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            starts, ends, first = block.words()
            runs = runs_of(block.hash(starts, ends), first, least)
            of_text = np.searchsorted(runs[:, 0], first)
            begin = first[np.searchsorted(first, runs[:, 0], "right") - 1]
            values = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begin), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(kind.value_type))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), values, kind),
                 collapsed(block, starts, ends, first, runs)], ["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = "n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return small_batches(docs.select("doc_id", "text")).mapInArrow(search, f"doc_id {id_type}, {found}")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs with equal length the first counts, and then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n"))), "")
    found = find_runs(docs).withColumn("_longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"), F.col("_longest.length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
