import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tests.llm.rows import ODD_TEXTS, documents, odd_documents

from tidemark.llm import quality_classifier
from tidemark.llm.quality_classifier import EMPTY_SCALE, HALF, fit_network, quality_scores
from tidemark.llm.quality_rules import estimate_accuracies, quality_verdicts, text_counts
from tidemark.llm.text import TextBlock

WORD = "[^\x20\x09-\x0d]+"


def counts_by_hand(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_counts_equal_a_plain_reading(spark):
    drawn = []

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.text(alphabet="ab \n\té#|", max_size=60))
    def draw(text):
        drawn.append(text)

    draw()
    texts = drawn + ODD_TEXTS
    rows = {r.doc_id: tuple(r[1:6]) for r in text_counts(documents(spark, texts)).collect()}
    assert rows == {i: counts_by_hand(t) for i, t in enumerate(texts)}


def test_each_kind_of_objection_is_learned():
    # Three rules; the first two object to a tenth of the texts each, the third now and then to good ones.
    patterns = np.array([[1, 1, 1], [-1, 1, 1], [1, -1, 1], [1, 1, -1], [0, 0, 0]])
    good = estimate_accuracies(patterns, np.array([800, 100, 100, 2, 10]))
    assert good[0] > 0.5 and good[1] < 0.1 and good[2] < 0.1 and good[4] > 0.5


def labelled(spark, data_dir, rows):
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    return rows.join(labels, "doc_id").toPandas()


def test_verdicts_follow_the_labels(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    rows = labelled(spark, data_dir, quality_verdicts(docs))
    rows = rows[~rows.base_failed]
    assert rows[rows.quality == 1].kept.mean() > 0.98 and rows[rows.quality == 0].kept.mean() < 0.1


def test_a_very_long_clean_text_is_kept(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).select("doc_id", "text")
    random = np.random.default_rng(6)  # a made-up text of 300,000 words from a vocabulary of 30,000
    words = np.array(["".join(w) for w in random.choice(list("abcdefghijklmnoprstuvw"), (30_000, 6))])
    text = " ".join([*words[:9], *random.choice(words, 300_000), *words[:9]])  # any book says something twice
    book = spark.createDataFrame([(-1, text)], "doc_id long, text string")
    assert quality_verdicts(docs.unionByName(book)).filter("doc_id = -1").first().kept


def test_scores_follow_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = labelled(spark, data_dir, quality_scores(docs, labels))
    rows = rows[rows.held_out]
    good, bad = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    assert (good[:, None] > bad).mean() > 0.98 and (rows.predicted == rows.quality).mean() > 0.95


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = quality_scores(docs, labels).collect()
    assert len(scores) == 14 and all(0 <= r.score <= 1 for r in scores)
    verdicts = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(verdicts) == 13 and verdicts[0].base_failed and not verdicts[0].kept and verdicts[11].base_failed
    nothing = documents(spark, [])
    assert quality_verdicts(nothing).collect() == [] and quality_scores(nothing, labels).collect() == []
    assert quality_scores(docs, labels.limit(0)).count() == 14


def test_scores_equal_a_direct_convolution(monkeypatch):
    texts = ["", "a", "short text", "x" * 127, "y" * 128, "some longer text, " * 40, "ab" * 700]
    net = fit_network(texts, [0, 1, 0, 1, 0, 1, 1], epochs=3)
    width, filters = len(net.taps), len(net.bias)

    def direct(text):
        data = text.encode() + bytes(HALF + width)
        answers = np.array([sum(net.taps[j, data[i + j]] for j in range(width)) for i in range(-(-len(text) // HALF) * HALF)])
        halves = [answers[i:i + HALF].max(0) for i in range(0, len(text), HALF)]
        chunks = [np.maximum(a, b) for a, b in zip(halves, halves[1:] + halves[-1:])]
        mean = np.mean([np.maximum(c + net.bias, 0) for c in chunks], 0) if chunks else np.zeros(filters)
        value = np.append(mean, EMPTY_SCALE * max(1 - len(text) / (2 * HALF), 0)) @ net.out + net.offset[0]
        return 1 / (1 + np.exp(-value))

    for run in (1, 3, 1024):
        monkeypatch.setattr(quality_classifier, "RUN", run)
        assert np.allclose(net.score(TextBlock(pa.array(texts))), [direct(t) for t in texts], atol=1e-5)


def test_learns_quality_from_long_texts(spark):
    good, bad = "the boat came home before the storm did. ", "$$ ### buy %% now ||| "
    texts = [(good if i % 2 else bad) * (1200 + i) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    assert all(r.predicted == r.doc_id % 2 for r in quality_scores(documents(spark, texts), labels).collect())
