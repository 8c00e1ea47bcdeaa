import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.rows import PROSE, documents, odd_documents

from tidemark.llm import pseudo_likelihood
from tidemark.llm.groups import in_parts
from tidemark.llm.pseudo_likelihood import COMMON, EDGE, OFFSETS, WindowModel, count_words, read_words, score_documents, score_words, train
from tidemark.llm.text import TextBlock


def prepared(docs, part_bytes=1 << 20):
    dealt = in_parts(docs.select("doc_id", "text"), part_bytes)
    counts = count_words(dealt)
    return dealt, counts, WindowModel.start(counts)


def hashed(words):
    """Hash and ending of each word."""
    found, endings, _ = read_words(TextBlock(pa.array(words)))
    return dict(zip(words, zip(found.tolist(), endings.tolist())))


@pytest.mark.parametrize("part_bytes", [200, 1 << 20])
def test_scores_equal_a_plain_computation(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(pseudo_likelihood, "PART_BYTES", part_bytes)
    chance = random.Random(part_bytes)
    vocabulary = [f"{a}{b}" for a in "abcdefghijk" for b in ("ing", "é", "", "ed7")] + PROSE.split()
    texts = [" ".join(chance.choice(vocabulary[:1 + int(50 * chance.random() ** 3)]) for _ in range(chance.randrange(60))) for _ in range(150)]
    docs = documents(spark, texts)
    dealt, counts, model = prepared(docs, part_bytes)
    train(docs, model)
    found = {r.doc_id: (r.n_words, r.log_likelihood) for r in score_words(dealt, counts, model).collect()}

    number = Counter(w for t in texts for w in t.split())
    known = hashed(list(number))
    common = sorted(sorted(number, key=lambda w: (-number[w], np.uint64(known[w][0]).view(np.int64)))[:COMMON], key=lambda w: known[w][0])
    classes = {w: common.index(w) if w in common else COMMON + known[w][1] for w in number}
    size = Counter()
    for w, n in number.items():
        size[classes[w]] += n
    for i, text in enumerate(texts):
        words, expected = text.split(), 0.0
        for at, word in enumerate(words):
            around = [classes[words[at + o]] if 0 <= at + o < len(words) else EDGE for o in OFFSETS]
            hidden = np.tanh(sum(model.context[k][c] for k, c in enumerate(around)) + model.inner)
            odds = np.exp(hidden @ model.out + model.bias)
            expected += np.log(odds[classes[word]] / odds.sum()) + np.log(number[word] / size[classes[word]])
        assert found[i][0] == len(words) and abs(found[i][1] - expected) < 1e-3 * (1 + len(words))
    again = {r.doc_id: r.log_likelihood for r in score_documents(docs).collect()}
    assert all(abs(again[i] - found[i][1]) < 0.05 * (1 + abs(found[i][1])) for i in found)


def test_training_learns_order(spark):
    chance = random.Random(2)
    sentence = "the red fox saw a dog near our old house".split()
    texts = [" ".join(sentence * chance.randrange(20, 60)) for _ in range(60)]
    shuffled = sentence * 20
    chance.shuffle(shuffled)
    docs = documents(spark, [*texts, " ".join(sentence * 20), " ".join(shuffled)])
    dealt, counts, model = prepared(docs)
    train(docs.limit(60), model, every=2, rounds=3)
    found = {r.doc_id: r.log_likelihood for r in score_words(dealt, counts, model).collect()}
    assert found[60] > found[61] + 100


def test_every_word_is_learned_from(spark):
    docs = documents(spark, [" ".join(f"{a}{b}" for a in "abcdef" for b in "vwxyz")])
    _, _, model = prepared(docs)
    before = model.context.copy()
    changed = (train(docs, model).context != before).any(2)
    words, endings, _ = read_words(TextBlock(pa.array([docs.first().text])))
    classes = model.classes(words, endings)
    for k, offset in enumerate(OFFSETS):  # a masked word changes the weights of all words around it
        assert changed[k][classes[max(offset, 0):len(classes) + min(offset, 0)]].all()


def test_rare_words_do_not_score_like_others_of_their_class(spark):
    words = [f"w{i}ing" for i in range(300)]
    texts = [f"they saw {w} here" for w in words for _ in range(3)] + ["they saw wing here", *["they saw wxing here"] * 40]
    found = {r.doc_id: r.log_likelihood for r in score_documents(documents(spark, texts)).collect()}
    assert len(found) == 941 and found[940] > found[900] + 3


def test_a_part_sends_each_word_once(spark):
    docs = documents(spark, [PROSE] * 300)
    dealt, counts, _ = prepared(docs, 2000)
    rows = counts.collect()
    assert len(rows) == len({(r.part, r.word) for r in rows}) and len({r.part for r in rows}) > 5
    assert sum(r.total for r in rows if r.once) == 300 * len(PROSE.split())


def test_odd_rows(spark):
    rows = {r.doc_id: r for r in score_documents(odd_documents(spark)).collect()}
    assert all(rows[i].log_likelihood == 0 and rows[i].mean_log_likelihood is None for i in (0, 1, 2))
    assert rows[7].log_likelihood < 0 and np.isfinite(rows[11].log_likelihood)
    assert score_documents(documents(spark, [])).collect() == []
