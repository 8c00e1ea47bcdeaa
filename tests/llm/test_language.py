import os
import random

import numpy as np
import pyarrow as pa
from tests.llm.rows import documents, odd_documents

from tidemark.llm.language import fit_languages, identified, identify_languages, learn_languages, predict_languages
from tidemark.llm.sampling import id_remainder
from tidemark.llm.text import TextBlock


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and len(held_out) > 150
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = {r.doc_id: r for r in identify_languages(odd_documents(spark)).collect()}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 4, 6}
    assert all(rows[i].score == 0 for i in (0, 1, 2, 4, 6))
    assert identify_languages(documents(spark, [])).collect() == []


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text"], langs=[None])
    model = learn_languages(docs, id_remainder(4) >= 0)
    assert model is None and predict_languages(docs, model).first().lang_pred == "und"


def test_filter_keeps_whole_rows(spark):
    docs = odd_documents(spark)
    kept = identified(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} >= {7, 8, 11, 99} and kept.filter("doc_id in (0, 1, 2, 4, 6)").count() == 0


def made_up_languages(number: int, per_language: int, words: int) -> tuple[list[str], list[str]]:
    """Texts of languages that are made up: each has syllables of its own."""
    chance, texts, langs = random.Random(number), [], []
    for i in range(number):
        syllables = ["".join(chance.choice("bcdfghjklmnprstvwz") + chance.choice("aeiouy") for _ in range(2)) for _ in range(12)]
        for _ in range(per_language):
            texts.append(" ".join(chance.choice(syllables) + chance.choice(syllables) for _ in range(words)))
            langs.append(f"l{i:02}")
    return texts, langs


def test_learns_from_long_texts(spark):
    texts, langs = made_up_languages(2, 12, 5000)
    assert min(map(len, texts)) > 40_000
    docs = documents(spark, texts, langs)
    assert all(r.lang_pred == langs[r.doc_id] for r in identify_languages(docs).collect())
    assert identified(docs).count() == len(texts)


def test_learns_every_language(spark):
    texts, langs = made_up_languages(70, 8, 60)
    rows = identify_languages(documents(spark, texts, langs)).filter("held_out").collect()
    assert len({r.lang_pred for r in identify_languages(documents(spark, texts, langs)).collect()}) == 70
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) > 0.9 * len(rows)


def test_scores_equal_kernel_ridge_regression():
    """The folded matrix gives what the kernel between texts and landmarks gives, step by step."""
    texts, langs = made_up_languages(3, 10, 30)
    model = fit_languages(texts, langs, landmarks=10, max_runs=10**6)

    def runs(text):
        data = text.encode()
        return {data[i:i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}

    def kernel(a, b):
        return np.array([[len(x & y) / np.sqrt(len(x) * len(y)) for y in b] for x in a])

    sets = [runs(t) for t in texts]  # all texts are landmarks here
    values, vectors = np.linalg.eigh(kernel(sets, sets))
    features = kernel(sets, sets) @ vectors[:, values > 1e-8] / np.sqrt(values[values > 1e-8])
    truth = np.where(np.array(langs)[:, None] == np.array(model.languages), 1.0, -1.0)
    weights = np.linalg.solve(features.T @ features / 10 + 1e-2 * 3 / 30 * np.eye(features.shape[1]), features.T @ truth / 10)
    found = model.presence(TextBlock(pa.array(texts)), model.places()) @ model.weights
    assert np.allclose(found, features @ weights, atol=2e-3)
