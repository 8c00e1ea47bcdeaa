import numpy as np
import pytest
from tests.llm.rows import documents, odd_documents

from tidemark.llm.mixing import WEIGHTS, mixed, round_copies, settle, source_targets, words_taken


def targets_by_hand(sizes, share=1.5, most=2.0):
    """Deal by weight, cut at the limit, and deal the excess again until no target is above."""
    weights = np.array([WEIGHTS[i % 3] for i in range(len(sizes))], float)
    sizes = np.array(sizes, float)
    target, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while True:
        left = share * sizes.sum() - target[full].sum()
        target[~full] = left * weights[~full] / weights[~full].sum()
        above = ~full & (target > most * sizes)
        if not above.any():
            return target
        target[above], full = most * sizes[above], full | above


@pytest.mark.parametrize("sizes", [[10], [100, 100, 100], [5, 1000, 7, 300, 0, 20], [1, 1, 1, 1, 1, 9999]])
def test_targets(spark, sizes):
    names = [*"ABCDEFGH"[:len(sizes) - 1], None]
    frame = spark.createDataFrame(list(zip(names, sizes)), "source string, size long")
    found = {r.source: r.target for r in source_targets(frame).collect()}
    assert [found[n] for n in names] == pytest.approx(targets_by_hand(sizes).tolist())


def test_settling_keeps_words_and_expectations():
    draws = np.linspace(0, 1, 20_001)[:-1]
    results = np.array([settle((30, 0.4), (50, 0.7), d) for d in draws])
    assert np.allclose(results @ [30, 50], 0.4 * 30 + 0.7 * 50)
    assert np.allclose(results.mean(0), [0.4, 0.7], atol=1e-3)
    assert (np.isin(results, (0, 1)).any(1)).all()


def test_tree_keeps_the_words_due(spark):
    rows = [(str(i), "big" if i % 10 else None, 1 + i % 40, 0.3) for i in range(2000)]
    units = spark.createDataFrame(rows, "unit string, source string, words long, due double")
    words = {r[0]: r for r in rows}
    extra = round_copies(units, block=50).collect()
    assert len(extra) == 2000
    for source in ("big", None):
        taken = sum(words[r.unit][2] * r.extra for r in extra if words[r.unit][1] == source)
        assert abs(taken - 0.3 * sum(r[2] for r in rows if r[1] == source)) <= 40


def test_mix_of_documents(spark):
    docs = documents(spark, ["a b c"] * 40 + ["x"] * 20, sources=["one"] * 40 + ["two"] * 20)
    rows = words_taken(docs).collect()
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * 140, abs=6) and all(r.taken <= 2 * r.size for r in rows)
    assert sorted(words_taken(docs).collect()) == sorted(rows)
    chosen = mixed(docs)
    assert chosen.schema == docs.schema and sum(len(r.text.split()) for r in chosen.collect()) == sum(r.taken for r in rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = words_taken(docs).collect()
    assert len(rows) == 14 and all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    assert {r.doc_id for r in rows if r.size == 0} == {0, 1, 2}
    assert mixed(docs).count() == sum(r.taken // r.size for r in rows if r.size)
    assert words_taken(documents(spark, [])).collect() == [] and mixed(documents(spark, [None])).collect() == []
