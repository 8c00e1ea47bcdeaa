"""Nearest neighbours by inner product over balanced posting lists.

Centroids are fitted on a bounded sample, with a penalty on crowded ones so that their lists
stay even.  Every vector is put on the list of its nearest centroid; one that lies at a border is
put on each list that is nearly as near.  Centroids are found by walking a graph that links
each to its neighbours.  A query reads the lists whose centroids are not much further away than
the nearest, and compares itself exactly with all vectors on them.  How much further depends on the
data and grows with them, so it is measured: some queries are compared with all vectors first.

Inner products are turned into distances by one more component, which gives all vectors the
same length; for vectors of length one, as embeddings usually are, it is zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import whole_groups
from tidemark.session import checkpoint_root


@dataclass(frozen=True)
class SearchSettings:
    """A list gets about ``list_size`` vectors, until there are ``max_lists`` of them.

    ``border`` is a ratio of squared distances to that of the nearest centroid: up to it, a vector
    is put on further lists.  The ratio up to which a query reads further lists is chosen so that
    ``trials`` queries find the share ``recall`` of their true neighbours.  Vectors without any
    structure are the hardest case: there a query has to read half of the lists or more.
    """

    list_size: int = 500
    max_lists: int = 4096
    sample: int = 20_000
    links: int = 16
    beam: int = 128
    border: float = 1.03
    recall: float = 0.95
    trials: int = 256
    block: int = 4096
    seed: int = 3


@dataclass
class Centroids:
    """Centroids, the graph over them, and the common length of all vectors."""

    points: np.ndarray
    graph: np.ndarray
    length: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that brings them to the common length."""
        missing = np.maximum(self.length ** 2 - (vectors ** 2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(missing)]).astype(np.float32)

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries, brought to the common length by scaling, which leaves their order of vectors as it is."""
        scale = self.length / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
        return np.column_stack([vectors * scale, np.zeros(len(vectors))]).astype(np.float32)

    def floor(self, nearest: np.ndarray) -> np.ndarray:
        """Distances to the nearest centroid that ratios refer to; smaller ones are rounding errors."""
        return np.maximum(nearest, 1e-6 * self.length ** 2)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to all centroids."""
        return np.maximum((self.points ** 2).sum(1) - 2 * vectors @ self.points.T + (vectors ** 2).sum(1)[:, None], 0)

    def nearest(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Walk the graph from spread entry points; the ``beam`` nearest found, nearest first.

        All vectors walk at once.  A walk ends when its beam gains nothing.
        """
        n = len(self.points)
        beam = min(beam, n)
        norms = (self.points ** 2).sum(1)
        best = np.tile(np.linspace(0, n - 1, beam).astype(int), (len(vectors), 1))
        distances = norms[best] - 2 * np.einsum("vd,vbd->vb", vectors, self.points[best])
        active = np.arange(len(vectors))
        while len(active):
            # The nearest quarter of the beam shows its neighbours.
            seen = np.concatenate([best[active], self.graph[best[active, :max(1, beam // 4)]].reshape(len(active), -1)], 1)
            seen.sort(1)
            again = np.zeros(seen.shape, bool)
            again[:, 1:] = seen[:, 1:] == seen[:, :-1]
            found = norms[seen] - 2 * np.einsum("vd,vbd->vb", vectors[active], self.points[seen])
            found[again] = np.inf
            order = np.argsort(found, 1, kind="stable")[:, :beam]
            new = np.take_along_axis(seen, order, 1)
            moved = (np.sort(new, 1) != np.sort(best[active], 1)).any(1)
            best[active], distances[active] = new, np.take_along_axis(found, order, 1)
            active = active[moved]
        return best, np.maximum(distances + (vectors ** 2).sum(1)[:, None], 0)


def fit_centroids(sample: np.ndarray, length: float, lists: int, s: SearchSettings, rounds: int = 12) -> Centroids:
    """Balanced k-means on the sphere of the common length.

    A centroid that drew more than its share in the last rounds looks further away.
    """
    random = np.random.default_rng(s.seed)
    points = Centroids(np.zeros((1, 1)), np.zeros((1, 1), int), length).lift(sample)
    k = min(lists, len(points))
    centres = points[random.choice(len(points), k, replace=False)].copy()
    penalty = np.zeros(k, np.float32)
    for _ in range(rounds):
        distances = (centres ** 2).sum(1) - 2 * points @ centres.T
        owner = (distances + penalty).argmin(1)
        load = np.bincount(owner, minlength=k)
        spread = float(np.mean(distances[np.arange(len(points)), owner] + (points ** 2).sum(1)))
        penalty += 0.1 * spread * np.clip(load * k / len(points) - 1, -1, 1).astype(np.float32)
        total = np.zeros_like(centres)
        np.add.at(total, owner, points)
        norms = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(norms > 0, total * length / np.maximum(norms, 1e-30), centres).astype(np.float32)
    apart = (centres ** 2).sum(1) - 2 * centres @ centres.T
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(apart, 1)[:, :min(s.links, max(k - 1, 1))]
    far = random.integers(0, k, (k, 4))  # a few long links keep the graph in one piece
    return Centroids(centres, np.concatenate([near, far], 1), length)


def chosen_lists(centroids: Centroids, vectors: np.ndarray, ratio: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and lists, for all lists whose centroid is within ``ratio`` of the nearest one's squared distance.

    The ratio alone decides how many these are.  Where it reaches beyond the beam of a walk, the
    vector is compared with every centroid.
    """
    lists, distances = centroids.nearest(vectors, beam)
    near = distances <= ratio * centroids.floor(distances[:, :1])
    wide = near[:, -1] & (lists.shape[1] < len(centroids.points))
    rows, at = np.nonzero(near & ~wide[:, None])
    further = np.flatnonzero(wide)
    every = centroids.distances(vectors[further])
    more, found = np.nonzero(every <= ratio * centroids.floor(every.min(1, keepdims=True)))
    return np.concatenate([rows, further[more]]), np.concatenate([lists[rows, at], found])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can take part.

    Left out are vectors that are null, all zero, hold a null or a number that isn't finite, or
    differ in length from the commonest length.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).filter(
        F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.filter(F.size("embedding") == (common["n"] if common else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, products: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """The query's ``k`` nearest in a block, ties to the smaller id.

    Products come from a matrix product, whose last digit can depend on a row's place; the
    candidates up to there are summed again in one order, so equal vectors score equally.
    """
    products = np.where(ids == query_id, -np.inf, products)
    if len(ids) > k:
        limit = np.partition(products, len(ids) - k)[len(ids) - k]
        near = np.flatnonzero(products >= limit - 1e-9 * max(1.0, abs(limit)))
    else:
        near = np.arange(len(ids))
    near = near[ids[near] != query_id]
    scores = (vectors[near] * query).sum(1)
    order = np.lexsort((ids[near], -scores))[:k]
    return ids[near][order], scores[order]


def best_of_all(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of each query among findings from several lists; a vector counts once."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    new = np.ones(len(order), bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
    query, ids, scores = query[new], ids[new], scores[new]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], scores[kept]


def measure_reach(vectors: DataFrame, queries: pa.Table, centroids: Centroids, k: int, s: SearchSettings) -> float:
    """The ratio of distances up to which ``queries`` have to read lists to find ``s.recall`` of their ``k`` nearest.

    Each task compares its vectors with all of these queries and sends the nearest, with the ratio at
    which the query reads the first list that holds them.
    """
    asked, own = _matrix(queries["embedding"]), queries["vec_id"].to_numpy()
    apart = centroids.distances(centroids.lift_queries(asked))
    ratios = (apart / centroids.floor(apart.min(1, keepdims=True))).T

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, needed = np.full((len(own), k), -np.inf, np.float32), np.ones((len(own), k), np.float32)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                points = _matrix(batch["embedding"])
                scores = asked @ points.T
                scores[own[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                better = np.flatnonzero((scores > best.min(1, keepdims=True)).any(0))
                if not len(better):
                    continue
                rows, lists = chosen_lists(centroids, centroids.lift(points[better]), s.border, s.beam // 8)
                first = np.full((len(better), len(own)), np.inf, np.float32)
                np.minimum.at(first, rows, ratios[lists])
                scores, first = np.concatenate([best, scores[:, better]], 1), np.concatenate([needed, first.T], 1)
                order = np.argsort(-scores, 1)[:, :k]
                best, needed = np.take_along_axis(scores, order, 1), np.take_along_axis(first, order, 1)
        query, at = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, best[query, at], needed[query, at])], ["query", "score", "ratio"])

    found = vectors.mapInArrow(compare, "query long, score float, ratio float")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "ratio"))
    nearest = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (nearest.agg(F.percentile("ratio", F.lit(s.recall))).first()[0] or 1.0) * (1 + 1e-5)


#: Findings that a task gathers before it reduces them to the nearest ones.
GATHERED = 1_000_000


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, settings: SearchSettings | None = None) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``every`` its ``k`` nearest other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision.  Rows that repeat a ``vec_id`` count once.  Vectors of no use (see ``usable``)
    are neither queries nor found.
    """
    s = settings or SearchSettings()
    checkpoint_root(vectors.sparkSession)
    sound = usable(vectors).filter("vec_id IS NOT NULL").dropDuplicates(["vec_id"]).checkpoint()
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    number, length = sound.agg(F.count("*"), F.max(norm)).first()
    sample = sound.orderBy(F.xxhash64("vec_id")).limit(s.sample).select("embedding").toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = fit_centroids(_matrix(sample["embedding"]), length, min(-(-number // s.list_size), s.max_lists), s)
    queries = sound.filter(F.col("vec_id") % every == 0)
    trials = queries.orderBy(F.xxhash64("vec_id")).limit(s.trials).toArrow()
    reach = measure_reach(sound, trials, centroids, k, s) if trials.num_rows else 1.0

    def deal(queries: bool):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 512):
                    batch = whole.slice(at, 512)
                    points = _matrix(batch["embedding"])
                    if queries:
                        rows, lists = chosen_lists(centroids, centroids.lift_queries(points), reach, s.beam)
                    else:
                        rows, lists = chosen_lists(centroids, centroids.lift(points), s.border, s.beam // 8)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lists.astype(np.int32)), batch["vec_id"].take(pa.array(rows)), batch["embedding"].take(pa.array(rows))],
                        ["list", "vec_id", "embedding"])
        return assign

    schema = "list int, vec_id long, embedding array<float>"
    postings = sound.mapInArrow(deal(False), schema)
    probes = queries.mapInArrow(deal(True), schema)
    # Lists and their queries are cut into blocks, and each pair of blocks is one task's work.
    both = postings.withColumn("query", F.lit(False)).unionByName(probes.withColumn("query", F.lit(True))).checkpoint()
    sizes = both.groupBy("list").agg(*(F.ceil(F.greatest(F.count_if(c), F.lit(1)) / s.block).cast("int").alias(n)
                                       for c, n in ((~F.col("query"), "stored"), (F.col("query"), "asked"))))
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("query"), F.col("asked")).otherwise(F.col("stored"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("query"), F.col("stored")).otherwise(F.col("asked")) - 1))
    dealt = both.join(F.broadcast(sizes), "list").withColumn("own", own).withColumn("other", other)  # a row for each list
    dealt = dealt.select("list", F.when(F.col("query"), F.col("other")).otherwise(F.col("own")).alias("left"),
                         F.when(F.col("query"), F.col("own")).otherwise(F.col("other")).alias("right"), "query", "vec_id", "embedding")
    keys = ["list", "left", "right"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare queries and vectors of each list; a task sends the nearest over all its lists."""
        gathered, held = [], 0

        def reduced() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return best_of_all(*(np.concatenate(c) for c in zip(*gathered)), k)

        for table, starts in whole_groups(batches, keys):
            ids, points = table["vec_id"].to_numpy(), _matrix(table["embedding"]).astype(float)
            asks = table["query"].to_numpy()
            for a, b in pairwise(starts):
                split = a + int((~asks[a:b]).sum())  # vectors stand before queries
                if a == split or split == b:
                    continue
                for at in range(split, b, 256):
                    asked = points[at:min(at + 256, b)]
                    products = asked @ points[a:split].T
                    found = [best_of_block(ids[a:split], points[a:split], ids[at + i], q, products[i], k) for i, q in enumerate(asked)]
                    query = np.repeat(ids[at:at + len(asked)], [len(x) for x, _ in found])
                    gathered.append((query, np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])))
                    held += len(query)
                if held > GATHERED:
                    gathered = [reduced()]
                    held = len(gathered[0][0])
                    if held > GATHERED // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in gathered[0]], ["query_id", "vec_id", "score"])
                        gathered, held = [], 0
        if gathered:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in reduced()], ["query_id", "vec_id", "score"])

    tasks = dealt.repartition(*keys).sortWithinPartitions(*keys, "query")
    found = tasks.mapInArrow(compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
