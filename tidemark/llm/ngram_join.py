"""Similarity join on word shingles with the chosen-path method.

Two texts are linked if the Jaccard similarity of their sets of five-word shingles is at least
0.8.  Sets are never compared all with all:

1. Texts with the same set are folded into one, with a count of copies.
2. Sets are split recursively.  In each of several trees the sets are parted by the value of
   one sampled token (a min-hash of the set), and each part again by tokens sampled for that
   part, so that similar sets tend to stay together and others soon part.  More trees make
   it less likely that a pair parts in all of them.
3. Within the small parts all sketches are compared, which leaves groups of candidates.
4. Within these groups all sets are compared exactly.

Parts and groups that are large nevertheless are compared in pairs of blocks, so no task
holds more than two blocks and no link is lost to a cap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.groups import components, pair_blocks, whole_groups
from tidemark.llm.text import TextBlock, mix, shingle_hashes, small_batches, text_blocks
from tidemark.session import checkpoint_root


@dataclass(frozen=True)
class JoinSettings:
    """``trees`` and ``depth`` set the recall.

    A pair of similarity s stays together in a tree with a chance of s times, for each further
    level, about 1 - exp(-branches * s); ten trees of two levels find 99.9% of pairs at 0.8 and
    more of closer ones.
    """

    similarity: float = 0.8
    width: int = 5
    trees: int = 10
    depth: int = 2
    branches: float = 1.25
    hashes: int = 128
    slack: float = 0.14  # over three standard errors of the sketches' estimate
    block_rows: int = 1024
    block_shingles: int = 1_000_000
    seed: int = 11


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and where each text's begin; a shorter text is one shingle."""
    starts, ends, first = block.words()
    hashes, at = shingle_hashes(block.hash(starts, ends), first, width)
    n_words = np.diff(first)
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if len(short):
        words = block.hash(starts, ends)
        whole = np.array([words[first[i]:first[i + 1]] @ np.arange(1, n_words[i] + 1, dtype=np.uint64) for i in short], np.uint64)
        hashes, at = np.concatenate([hashes, mix(whole)]), np.concatenate([at, first[short]])
        order = np.argsort(at, kind="stable")
        hashes, at = hashes[order], at[order]
    return hashes, np.searchsorted(at, first)


def set_digest(members: np.ndarray) -> str:
    """Identifies a set of shingles given in ascending order."""
    return hashlib.blake2b(members.tobytes(), digest_size=16).hexdigest()


def min_hashes(hashes: np.ndarray, first: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each text (of at least one shingle) the least hash of its set under each factor."""
    return np.stack([np.minimum.reduceat((hashes * f) >> np.uint64(32), first) for f in factors], 1)


def chosen_paths(signatures: np.ndarray, s: JoinSettings) -> tuple[np.ndarray, np.ndarray]:
    """The parts that each set falls into: rows and path numbers.

    Which tokens a part is split by depends on its path alone, so all its members agree
    without knowing of each other.
    """
    tokens = np.arange(s.hashes, dtype=np.uint64)
    roots = np.random.default_rng(s.seed).permutation(s.hashes)[:s.trees]
    rows = np.tile(np.arange(len(signatures)), s.trees)
    paths = mix((signatures[:, roots].T + (roots.astype(np.uint64) << np.uint64(40))[:, None]).ravel())
    chance = np.uint64(int(s.branches / s.hashes * 2.0 ** 64))
    for _ in range(1, s.depth):
        at, token = np.nonzero(mix(paths[:, None] ^ mix(tokens + np.uint64(1))) < chance)
        rows, paths = rows[at], mix(paths[at] + mix(signatures[rows[at], token] + (tokens[token] << np.uint64(40))))
    return rows, paths


def describe_sets(docs: DataFrame, s: JoinSettings) -> DataFrame:
    """Per row: ``doc_id``, ``fold`` (digest of the set, null without words), its ``size``, ``sketch``
    (four bits of each min-hash) and ``paths``."""
    factors = np.random.default_rng(s.seed).integers(1, 1 << 62, s.hashes).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            hashes, first = shingle_sets(block, s.width)
            full = np.flatnonzero(np.diff(first))
            folds, sizes, sketches, paths = ([None] * len(block) for _ in range(4))
            if len(full):
                signatures = min_hashes(hashes, first[full], factors)
                low = (mix(signatures) & np.uint64(15)).astype(np.uint8)
                packed = low[:, ::2] | low[:, 1::2] << 4
                owner, found = chosen_paths(signatures, s)
                order = np.argsort(owner, kind="stable")
                parts = np.split(found[order].astype(np.int64), np.searchsorted(owner[order], np.arange(1, len(full))))
                for i, row in enumerate(full):
                    members = np.unique(hashes[first[row]:first[row + 1]])
                    folds[row], sizes[row] = set_digest(members), len(members)
                    sketches[row], paths[row] = packed[i].tobytes(), parts[i]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(folds, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                ["doc_id", "fold", "size", "sketch", "paths"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(
        describe, f"doc_id {kind}, fold string, size long, sketch binary, paths array<long>")


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row of its component."""
    linked = linked | np.eye(len(linked), dtype=bool)
    roots, before = np.arange(len(linked)), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.where(linked, roots, len(linked)).min(1)
    return roots


def across(blocks: np.ndarray, task: tuple[int, int]) -> np.ndarray | bool:
    """Which pairs a task must compare: all within one block, else only those between its two."""
    return True if task[0] == task[1] else blocks[:, None] != blocks


def candidate_links(parts: DataFrame, s: JoinSettings) -> DataFrame:
    """Links ``a``, ``b`` between sets of one part whose sketches look similar enough.

    Each set is linked to the first set of its component within the part, not to all of it.
    Two unequal min-hashes agree in four bits with a chance of 1/16.
    """
    least = s.similarity - s.slack
    agree = s.hashes * (least + (1 - least) / 16)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["path", "low", "high"]):
            folds = table["fold"].to_numpy()
            packed = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(folds), -1)
            sketches = np.concatenate([packed & 15, packed >> 4], 1)
            low, high, blocks = (table[c].to_numpy() for c in ("low", "high", "block"))
            left, right = [], []
            for a, b in pairwise(starts):
                own = sketches[a:b]
                if b - a == 2 and low[a] == high[a]:
                    if (own[0] == own[1]).sum() >= agree:
                        left.append(a)
                        right.append(a + 1)
                elif b - a > 1:
                    same = np.concatenate([(own[i:i + 32, None] == own).sum(2, dtype=np.int16) for i in range(0, b - a, 32)])
                    roots = local_roots((same >= agree) & across(blocks[a:b], (low[a], high[a])))
                    hung = np.flatnonzero(roots != np.arange(b - a))
                    left += (a + roots[hung]).tolist()
                    right += (a + hung).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(folds[left], pa.string()), pa.array(folds[right], pa.string())], ["a", "b"])

    dealt = pair_blocks(parts, "path", "fold", F.lit(1), s.block_rows)
    return dealt.mapInArrow(compare, "a string, b string").distinct()


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, as sums of products of presence matrices."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, token, times = np.unique(values, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1  # tokens of one set alone can't be shared
    owner, token = owner[times[token] > 1], number[token[times[token] > 1]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    step = 2048
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, step):
        a, b = np.searchsorted(token, [start, start + step])
        present = np.zeros((len(sets), step), np.float32)
        present[owner[a:b], token[a:b] - start] = 1
        shared += present @ present.T
    return shared


def exact_links(groups: DataFrame, s: JoinSettings) -> DataFrame:
    """Compare all sets within each group; per set and task its number of links and the first set linked.

    ``groups`` has ``root``, ``fold``, ``copies``, ``size`` and ``members`` (the set's hashes in bytes).
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["root", "low", "high"]):
            folds, copies = table["fold"].to_numpy(), table["copies"].to_numpy()
            low, high, blocks = (table[c].to_numpy() for c in ("low", "high", "block"))
            kept, links, first = [], [], []
            for a, b in pairwise(starts):
                # Repeated rows of a document bring a set twice; they stand side by side.
                rows = a + np.flatnonzero(np.concatenate([[True], folds[a + 1:b] != folds[a:b - 1]]))
                sets = [np.frombuffer(table["members"][int(i)].as_py(), np.uint64) for i in rows]
                sizes = np.array([len(x) for x in sets])
                shared = shared_counts(sets)
                linked = shared >= s.similarity * (sizes[:, None] + sizes - shared) - 1e-6
                linked &= ~np.eye(len(rows), dtype=bool) & across(blocks[rows], (low[a], high[a]))
                kept += rows.tolist()
                links += (linked @ copies[rows]).tolist()
                first += rows[local_roots(linked)].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(folds[kept], pa.string()), pa.array(links, pa.int64()), pa.array(folds[first], pa.string())],
                ["fold", "links", "first"])

    dealt = pair_blocks(groups, "root", "fold", F.col("size") + s.block_shingles // s.block_rows, s.block_shingles)
    return small_batches(dealt).mapInArrow(compare, "fold string, links long, first string")


def shingles_of(docs: DataFrame, s: JoinSettings) -> DataFrame:
    """The whole sets of the given rows: ``docs`` with ``members`` and ``found`` (its digest) for ``text``."""
    keep = [c for c in docs.columns if c != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            hashes, first = shingle_sets(block, s.width)
            sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array([x.tobytes() for x in sets], pa.binary()),
                 pa.array(map(set_digest, sets), pa.string())],
                [*keep, "members", "found"])

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return small_batches(docs).mapInArrow(read, f"{schema}, members binary, found string")


def similarity_classes(docs: DataFrame, settings: JoinSettings | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Texts belong to one class if a chain of links joins them; ``class_id`` is the smallest
    ``doc_id`` in it.  ``n_links`` counts the other rows whose similarity with this one is at
    least the threshold, copies included.  A text without words (null or blank) has no links and
    is a class of its own.  Texts of fewer than five words are alike only if all words are.
    """
    s = settings or JoinSettings()
    checkpoint_root(docs.sparkSession)
    described = describe_sets(docs, s).checkpoint()
    folded = described.filter("fold IS NOT NULL").groupBy("fold").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch"), F.first("paths").alias("paths")).checkpoint()

    parts = folded.select("fold", "sketch", F.explode("paths").alias("path"))
    groups = components(candidate_links(parts, s)).withColumnRenamed("node", "fold")
    candidates = groups.join(folded.select("fold", "doc", "copies", "size"), "fold")
    texts = docs.select("doc_id", "text").join(candidates, F.col("doc_id").eqNullSafe(F.col("doc"))).drop("doc_id", "doc")
    found = exact_links(shingles_of(texts, s).filter("fold = found").drop("found"), s).checkpoint()

    linked = components(found.select(F.col("fold").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "fold")
    number = found.groupBy("fold").agg(F.sum("links").alias("links"))
    named = (folded.select("fold", "doc", "copies").join(linked, "fold", "left").join(number, "fold", "left")
             .withColumn("root", F.coalesce("root", "fold")))
    names = named.groupBy("root").agg(F.min("doc").alias("class_id"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    classes = named.join(names, "root").select("fold", "class_id", n_links.alias("n_links"))
    return described.select("doc_id", "fold").join(classes, "fold", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_near_copies(docs: DataFrame, settings: JoinSettings | None = None) -> DataFrame:
    """The rows of ``docs`` less all but one document of each class: that with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` count as one document, and rows without one always stay.
    """
    copies = similarity_classes(docs, settings).filter("doc_id <> class_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")
