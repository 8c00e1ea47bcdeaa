"""Quality classifier: a convolutional network over the bytes of a text, written in numpy.

Filters of a few bytes are learned and slid over the whole text.  Texts are cut into chunks
that overlap by half, each filter keeps its strongest answer in a chunk, and the mean over all
chunks goes through a logistic unit, which gives one probability for the document.

A filter's answer is a sum of one learned weight for each byte it covers, so a convolution is
a few table look-ups and additions over the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import collect_texts, draw_per_label, fitted_text, id_remainder
from tidemark.llm.text import TextBlock, small_batches, text_blocks

#: Text bytes scored at once, so that the answers of all filters fit a core's cache.
SCORED_BYTES = 64 << 10

#: Positions in half a chunk; neighbouring halves make a chunk.
HALF = 128

#: Half chunks that are scored at once.
RUN = 1024

#: Size of the feature for an empty part of a chunk; short texts are few, so it must learn fast.
EMPTY_SCALE = 5


@dataclass
class ByteNetwork:
    """``taps[j, b]`` are the filters' weights for byte ``b`` at offset ``j``; then a logistic unit."""

    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: np.ndarray

    def strongest(self, block: TextBlock, where: bool = False, run: slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each half chunk, or in a ``run`` of them.

        Returns the text of each half, the answers, and with ``where`` the bytes under the
        filter at its strongest position.  Past a text's end filters see zero bytes.
        """
        width = len(self.taps)
        sizes = np.diff(block.bounds)
        halves = -(-sizes // HALF)
        rows = np.repeat(np.arange(len(block)), halves)
        order = np.arange(len(rows)) - np.repeat(np.cumsum(halves) - halves, halves)
        rows, order = rows[run], order[run]
        starts, ends = block.bounds[:-1][rows] + order * HALF, block.bounds[1:][rows]
        if not len(rows):
            return rows, np.zeros((0, len(self.bias)), np.float32), rows
        padded = np.concatenate([block.data[starts[0]:starts[-1] + HALF + width], np.zeros(HALF + width, np.uint8)])
        seen = np.lib.stride_tricks.sliding_window_view(padded, HALF + width - 1)[starts - starts[0]].astype(np.intp)
        seen[np.arange(HALF + width - 1) >= (ends - starts)[:, None]] = 0
        answers = np.take(self.taps[0], seen[:, :HALF], axis=0)
        for j in range(1, width):
            answers += np.take(self.taps[j], seen[:, j:j + HALF], axis=0)
        if not where:
            return rows, answers.max(1), seen
        best = answers.argmax(1)
        under = seen[np.arange(len(seen))[:, None, None], best[:, :, None] + np.arange(width)]
        return rows, np.take_along_axis(answers, best[:, None], 1)[:, 0], under

    @staticmethod
    def chunks(rows: np.ndarray, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join each half with the next of its text; also returns which half had the maximum."""
        nxt = np.arange(1, len(rows) + 1)
        nxt[(nxt == len(rows)) | (rows[np.minimum(nxt, len(rows) - 1)] != rows)] -= 1
        second = answers[nxt] > answers
        return np.where(second, answers[nxt], answers), np.where(second, nxt[:, None], np.arange(len(rows))[:, None])

    def features(self, block: TextBlock, rows: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """Per text, the mean over its chunks of the answers above the filters' bias.

        The last feature is how much of a chunk a shorter text leaves empty, as few filters
        can answer there.
        """
        return self.means(block, self.sums(block, rows, chunks))

    def sums(self, block: TextBlock, rows: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """Per text, the sum over some of its chunks of the answers above the filters' bias."""
        active = np.maximum(chunks + self.bias, 0)
        total = np.concatenate([np.zeros((1, active.shape[1])), np.cumsum(active, 0, dtype=float)])
        first = np.searchsorted(rows, np.arange(len(block) + 1))
        return total[first[1:]] - total[first[:-1]]

    @staticmethod
    def means(block: TextBlock, sums: np.ndarray) -> np.ndarray:
        sizes = np.diff(block.bounds)
        return np.column_stack([sums / np.maximum(-(-sizes // HALF), 1)[:, None], EMPTY_SCALE * np.maximum(1 - sizes / (2 * HALF), 0)])

    def score(self, block: TextBlock) -> np.ndarray:
        """Probability that each text is of good quality; an empty text has no answers at all.

        A long text is read in runs of half chunks, of which only sums are kept.
        """
        sums = np.zeros((len(block), len(self.bias)))
        for at in range(0, int((-(-np.diff(block.bounds) // HALF)).sum()), RUN):
            rows, answers, _ = self.strongest(block, run=slice(at, at + RUN + 1))
            sums += self.sums(block, rows[:RUN], self.chunks(rows, answers)[0][:RUN])  # one more half completes the last chunk
        return 1 / (1 + np.exp(-np.clip(self.means(block, sums) @ self.out + self.offset[0], -30, 30)))


def fit_network(texts: Sequence[str], labels: Sequence[int], filters: int = 16, width: int = 4,
                epochs: int = 12, batch: int = 32, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Train by stochastic gradient descent (Adam) on the cross-entropy of whole documents."""
    random = np.random.default_rng(seed)
    net = ByteNetwork(random.normal(0, 0.3, (width, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                      random.normal(0, 0.3, filters + 1).astype(np.float32), np.zeros(1, np.float32))
    weights = [net.taps, net.bias, net.out, net.offset]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    truth, steps = np.asarray(labels, float), 0
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            picked = order[at:at + batch]
            block = TextBlock(pa.array([texts[i] for i in picked], pa.large_string()))
            rows, answers, under = net.strongest(block, where=True)
            chunks, source = net.chunks(rows, answers)
            mean = net.features(block, rows, chunks)
            error = 1 / (1 + np.exp(-np.clip(mean @ net.out + net.offset[0], -30, 30))) - truth[picked]
            number = np.maximum(np.bincount(rows, minlength=len(block)), 1)
            back = (error / number)[rows][:, None] * net.out[:-1] * (chunks + net.bias > 0) / len(picked)
            taps = np.zeros_like(net.taps)
            column = np.arange(filters)
            for j in range(width):
                np.add.at(taps[j], (under[source, column, j], np.broadcast_to(column, source.shape)), back)
            steps += 1
            slope = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
            for w, m, v, g in zip(weights, first, second, (taps, back.sum(0), error @ mean / len(picked) + 1e-4 * net.out,
                                                           np.array([error.mean()]))):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (slope * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-7)).astype(np.float32)
    return net


def score_quality(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Per row ``doc_id`` and ``score``, the probability of good quality of the whole text (null: empty)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches, block_bytes=SCORED_BYTES):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(net.score(block), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(score, f"doc_id {kind}, score double")


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 600) -> ByteNetwork:
    """Train on about ``per_label`` documents of each label among the labelled rows that ``learn`` allows.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Without any labelled text the
    network stays at its start and scores say nothing.
    """
    drawn = draw_per_label(labels.filter(learn).select("doc_id", F.col("quality").alias("label")), per_label)
    # At most twice per_label small rows: the documents stay where they are.
    texts = docs.filter(F.octet_length("text") > 0).select("doc_id", fitted_text().alias("text")).join(F.broadcast(drawn), "doc_id")
    sample = collect_texts(texts)
    return fit_network([t for _, t in sample], [x for x, _ in sample])


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, least: float = 0.3) -> DataFrame:
    """Score every document with a network that never saw the labels of the held-out fold.

    ``predicted`` is 1 where the score reaches ``least``.
    """
    held_out = F.coalesce(id_remainder(folds) == 0, F.lit(False))
    scored = score_quality(docs, learn_quality(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
