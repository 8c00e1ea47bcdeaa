import hashlib
import random
import re

import numpy as np
import pytest
from tests.llm.rows import documents, odd_documents

from tidemark.llm.periodic_runs import find_runs, run_digests, suffix_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period and keeping the smallest of a stretch."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def odd_texts(seed: int, count: int) -> list[str]:
    """Made-up word strings: random, periodic, nearly periodic, and periods within periods."""
    chance, texts = random.Random(seed), []
    for _ in range(count):
        alphabet = [chr(97 + i) * chance.randrange(1, 4) for i in range(chance.choice([1, 2, 3, 9]))]
        words: list[str] = []
        for _ in range(chance.randrange(1, 5)):
            unit = [chance.choice(alphabet) for _ in range(chance.randrange(1, 9))]
            if chance.random() < 0.3:
                unit = unit * 3 + ["x"]
            words += (unit * 40)[:chance.randrange(1, 40)]
            if chance.random() < 0.3:
                words[chance.randrange(len(words))] = "é"
        texts.append(" ".join(w + chance.choice(["", " ", "\n"]) for w in words))
    return texts


def test_suffixes_in_order():
    letters = np.array([ord(c) for c in "mississippi"], np.uint64)
    order, shared = suffix_order(letters)
    assert order.tolist() == [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]
    assert shared.tolist() == [1, 1, 4, 0, 0, 1, 0, 2, 1, 3]


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_those_found_by_trying_all_periods(spark, seed):
    texts = odd_texts(seed, 250)
    texts.append(" ".join(["tick tock"] * 3000))
    texts.append("  one\ttwo " + " ".join(f"w{i % 700}" for i in range(2000)) + "\n")
    rows = {r.doc_id: r for r in find_runs(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        expected = plain_runs(words) if i != 250 else [(0, 6000, 2)]
        assert rows[i].n_words == len(words)
        assert sorted((r.start, r.length, r.period) for r in rows[i].runs) == expected, text
        gone = {w for s, n, q in expected for w in range(s + q, s + n)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_digests(spark):
    text = "so " + "a b c " * 6 + "then " + "z " * 18 + "end"
    row = run_digests(documents(spark, [text])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 18, 3, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"1,18,3\n20,18,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"so a b c then z end").hexdigest()


def test_odd_rows(spark):
    nothing = hashlib.sha256(b"").hexdigest()
    frame = odd_documents(spark).selectExpr("*", "text AS collapsed", "doc_id AS period")
    rows = run_digests(frame).collect()
    assert len(rows) == frame.count()
    for r in rows:
        if r.doc_id in (0, 1, 2):
            assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (0, None, None, None, None)
            assert r.runs_sha256 == r.collapsed_sha256 == nothing
        if r.doc_id == 11:
            assert (r.n_runs, r.start, r.exponent_milli) == (1, 0, 400_000)
    assert run_digests(documents(spark, [])).collect() == []
