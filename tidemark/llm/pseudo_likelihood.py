"""Masked pseudo-likelihood: how well each word of a text is predicted from both sides.

The commonest words are classes of their own; all others share a class with the words that end
alike.  A small network reads the classes of the two words before and the two after a masked word
and predicts its class.  Counts of whole words over the corpus give the word's share of its
class.  The logarithms of both probabilities, summed over all words of a document, are its score.

All of the corpus takes part.  Word counts grow with it, so they stay a distributed table: documents
are dealt to parts of bounded size, and each part gets the counts of the words that occur in
it.  Every word is masked once for training: each task trains a copy of the network on its documents, and
the copies are averaged in Spark, which a further round starts from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import corpus_totals, in_parts, key_runs, stored
from tidemark.llm.text import TextBlock, mix, small_batches, text_blocks

#: Classes for common words, and classes of words that end alike.
COMMON, ENDINGS = 64, 64
CLASSES = COMMON + ENDINGS

#: Where a masked word's context stands, and the class that stands for the edge of a text.
OFFSETS = (-2, -1, 1, 2)
EDGE = CLASSES

#: Words scored at once, so that the answers for all classes fit a core's cache.
STEP = 512

#: Least odds, for words that the network holds for impossible.
LEAST = np.float32(1e-30)

#: Text bytes of a part.
PART_BYTES = 24 << 20

# The class of each pair of last bytes.
_ENDING = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(ENDINGS)).astype(np.uint8)


def read_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, the class of its ending, and for each text the index of its first word."""
    starts, ends, first = block.words()
    before = np.where(ends - starts > 1, block.data[ends - 2], np.uint8(0)) if len(ends) else np.zeros(0, np.uint8)
    return block.hash(starts, ends), _ENDING[before.astype(np.int64) * 256 + block.data[ends - 1]], first


def count_words(docs: DataFrame) -> DataFrame:
    """For each ``part`` the ``word`` hashes in it, each with its ``ending`` and its ``total`` in the corpus.

    ``once`` marks one row of each word.  ``docs`` has the column ``part``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def summed() -> pa.RecordBatch:
            words, endings = (np.concatenate(c) for c in zip(*held))
            words, at, n = np.unique(words, return_index=True, return_counts=True)
            columns = np.full(len(words), current, np.int32), words.view(np.int64), endings[at].astype(np.int16), n
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "word", "ending", "n"])

        for (part,), piece in key_runs(batches, ["part"]):
            if part != current and held:
                yield summed()
                held = []
            current = part
            held += [read_words(block)[:2] for _, block in text_blocks([piece])]
        if held:
            yield summed()

    texts = docs.select("part", "text").repartition("part").sortWithinPartitions("part")
    uses = small_batches(texts).mapInArrow(count, "part int, word long, ending short, n long")
    once = F.col("part") == F.min("part").over(Window.partitionBy("word"))
    return corpus_totals(uses, ["word"]).select("part", "word", "ending", "total", once.alias("once"))


@dataclass
class WindowModel:
    """``common`` are the hashes of common words in order, ``sizes`` how many words each class has; then weights."""

    common: np.ndarray
    sizes: np.ndarray
    context: np.ndarray  # place in the window x class x hidden unit
    inner: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, counts: DataFrame, hidden: int = 16, seed: int = 5) -> WindowModel:
        """An untrained model, which predicts each class by its share of all words."""
        words = counts.filter("once")
        top = words.orderBy(F.desc("total"), "word").limit(COMMON).collect()
        sizes = np.zeros(CLASSES, np.int64)
        for row in words.groupBy("ending").agg(F.sum("total").alias("n")).collect():
            sizes[COMMON + row["ending"]] = row["n"]
        common = np.array([r["word"] for r in top], np.int64).view(np.uint64)
        order = np.argsort(common)
        for place, i in enumerate(order):
            sizes[place] = top[i]["total"]
            sizes[COMMON + top[i]["ending"]] -= top[i]["total"]
        random = np.random.default_rng(seed)
        return cls(common[order], sizes, random.normal(0, 0.1, (len(OFFSETS), CLASSES + 1, hidden)).astype(np.float32),
                   np.zeros(hidden, np.float32), random.normal(0, 0.1, (hidden, CLASSES)).astype(np.float32),
                   np.log((sizes + 1) / (sizes.sum() + CLASSES)).astype(np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.context, self.inner, self.out, self.bias]

    def packed(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def unpack(self, values: np.ndarray) -> None:
        for w in self.weights():
            w[...] = values[:w.size].reshape(w.shape)
            values = values[w.size:]

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The class of each word."""
        if not len(self.common):
            return COMMON + endings.astype(np.int64)
        at = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
        return np.where(self.common[at] == words, at, COMMON + endings.astype(np.int64))

    @staticmethod
    def windows(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each place in the window the class that stands there, for every word."""
        begin, end = (np.repeat(x, np.diff(first)) for x in (first[:-1], first[1:]))
        at = np.arange(len(classes))
        around = [at + o for o in OFFSETS]
        return np.stack([np.where((i >= begin) & (i < end), classes[np.clip(i, 0, len(at) - 1)], EDGE) for i in around])

    def predict(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hidden units, and for the masked word the odds of every class with their sum."""
        hidden = self.context[0][windows[0]]
        for k in range(1, len(OFFSETS)):
            hidden += self.context[k][windows[k]]
        hidden += self.inner
        np.tanh(hidden, out=hidden)
        odds = hidden @ self.out
        odds += self.bias
        odds -= odds.max()  # hidden units are bounded, so words differ little in their greatest value
        np.exp(odds, out=odds)
        return hidden, odds, np.maximum(odds @ np.ones(CLASSES, np.float32), LEAST)

    def train_step(self, windows: np.ndarray, truth: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the cross-entropy of masked words."""
        n = len(truth)
        hidden, error, total = self.predict(windows)
        error /= total[:, None]
        error[np.arange(n), truth] -= 1
        back = (error @ self.out.T) * (1 - hidden ** 2)
        rate /= n
        self.out -= rate * (hidden.T @ error)
        self.bias -= rate * error.sum(0)
        self.inner -= rate * back.sum(0)
        hidden_units = np.arange(len(self.inner))
        for k, weights in enumerate(self.context):
            places = windows[k][:, None] * len(self.inner) + hidden_units
            weights -= rate * np.bincount(places.ravel(), back.ravel(), weights.size).reshape(weights.shape)

    def score(self, classes: np.ndarray, first: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Per text the sum of its words' log-probabilities, from their classes and corpus totals."""
        logs = np.log(totals / self.sizes[classes])
        windows = self.windows(classes, first)
        for a in range(0, len(classes), STEP):
            _, odds, total = self.predict(windows[:, a:a + STEP])
            logs[a:a + STEP] += np.log(np.maximum(odds[np.arange(len(odds)), classes[a:a + STEP]], LEAST) / total)
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        return sums[first[1:]] - sums[first[:-1]]


def train(docs: DataFrame, model: WindowModel, rounds: int = 2, every: int = 2, batch: int = 512, rate: float = 0.7) -> WindowModel:
    """Train on every ``every``-th word of each document, another set of words in each round.

    After ``every`` rounds each word of the corpus has been masked once.
    """
    for turn in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            own = WindowModel(model.common, model.sizes, *(w.copy() for w in model.weights()))
            learned = 0
            for _, block in text_blocks(batches):
                words, endings, first = read_words(block)
                if not len(words):
                    continue
                classes = own.classes(words, endings)
                masked = np.flatnonzero(mix(np.arange(len(words), dtype=np.uint64)) % np.uint64(every) == turn % every)
                windows = own.windows(classes, first)[:, masked]
                for a in range(0, len(masked), batch):
                    own.train_step(windows[:, a:a + batch], classes[masked[a:a + batch]], rate / (1 + turn))
                learned += len(masked)
            if learned:
                weights = pa.array([own.packed()], pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array([learned]), weights], ["words", "weights"])

        trained = small_batches(docs.select("text")).mapInArrow(learn, "words long, weights array<float>")
        copies = trained.select("words", F.posexplode("weights"))
        mean = copies.groupBy("pos").agg((F.sum(F.col("col") * F.col("words")) / F.sum("words")).alias("weight")).collect()
        if mean:
            model.unpack(np.array([r["weight"] for r in sorted(mean, key=lambda r: r["pos"])], np.float32))
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``log_likelihood`` (a sum over all words) and ``mean_log_likelihood``.

    A text without words, null ones included, has a sum of 0 and no mean.
    """
    dealt = in_parts(docs.select("doc_id", "text"), PART_BYTES)
    counts = stored(count_words(dealt), "word-counts")
    return score_words(dealt, counts, train(docs, WindowModel.start(counts)))


def score_words(dealt: DataFrame, counts: DataFrame, model: WindowModel) -> DataFrame:
    """Score documents that are dealt to parts, with the counts of each part's words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, known = None, [], None
        for (part,), piece in key_runs(batches, ["part"]):
            if part != current:
                current, held, known = part, [np.zeros((2, 0), np.int64)], None
            counted = piece.filter(piece["word"].is_valid())
            if counted.num_rows:  # a part's counts stand before its texts
                held.append(np.stack([counted[c].to_numpy() for c in ("word", "total")]))
            texts = piece.filter(piece["word"].is_null())
            if texts.num_rows and known is None:
                known = np.concatenate(held, 1)
                known, held = known[:, np.argsort(known[0])], []
            for batch, block in text_blocks([texts]):
                words, endings, first = read_words(block)
                totals = known[1][np.searchsorted(known[0], words.view(np.int64))]
                total = model.score(model.classes(words, endings), first, totals)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first)), pa.array(total)], ["doc_id", "n_words", "log_likelihood"])

    both = dealt.unionByName(counts.select("part", "word", "total"), allowMissingColumns=True)
    tasks = both.repartition("part").sortWithinPartitions("part", F.col("word").isNull())
    kind = dealt.schema["doc_id"].dataType.simpleString()
    scored = small_batches(tasks).mapInArrow(score, f"doc_id {kind}, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
