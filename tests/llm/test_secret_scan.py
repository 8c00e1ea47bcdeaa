"""Every credential here is made up for the tests."""

import math
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from tests.llm.rows import documents, odd_documents

from tidemark.llm.secret_scan import SecretScanner, hot_windows, redact_secrets, secret_digests

RANDOM_KEY = "q8Zr2LmX0vT5bN7cYw3JdK9s"


def kinds(text):
    return [(x["kind"], text[x["start"]:x["end"]]) for x in SecretScanner().scan(text)]


@given(st.text(alphabet="abcd01", max_size=40), st.integers(2, 8), st.floats(0.5, 2.5))
def test_windows_equal_direct_entropy(text, width, bits):
    hot = set()
    for i in range(len(text) - width + 1):
        counts = Counter(text[i:i + width]).values()
        if -sum(c / width * math.log2(c / width) for c in counts) >= bits - 1e-9:
            hot |= set(range(i, i + width))
    assert {i for a, b in hot_windows(text, width, bits) for i in range(a, b)} == hot


def test_patterns_and_entropy():
    assert kinds('x PassWord = "abcdefghijkl" y') == [("assign", 'PassWord = "abcdefghijkl')]
    assert kinds("password: short") == []
    assert kinds("token: password: abcdefghijklmn") == []  # the first match takes "password"
    assert kinds("AKIA" + "Z" * 14) == [("access", "AKIA" + "Z" * 14)]
    assert kinds("café \U0001f600 0123456789abcdef") == [("hex", "0123456789abcdef")]
    assert kinds(f"key {RANDOM_KEY} end") == [("entropy", RANDOM_KEY)]
    assert kinds(f"key example{RANDOM_KEY} end") == []
    assert kinds("Donaudampfschifffahrtsgesellschaft") == []


def test_digests_of_odd_rows(spark):
    rows = secret_digests(odd_documents(spark)).collect()
    assert len(rows) == 14 and {r.doc_id for r in rows if r.spans} == {10}  # only a run of "a" reads as hex
    assert secret_digests(documents(spark, [])).collect() == []


def test_redaction_keeps_all_else(spark):
    docs = documents(spark, [f"a {RANDOM_KEY} b token=abcdefabcdefabcdef c", None, "plain"])
    rows = redact_secrets(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["a [secret] b [secret] c", None, "plain"]
    assert [r.n_chars for r in rows] == [23, None, 5] and rows[0].asDict().keys() == set(docs.columns)


def test_entropy_spans_inside_others_add_nothing():
    chance = random.Random(6)
    scanner = SecretScanner()
    for _ in range(60):
        # Made-up strings that look like keys.
        text = " ".join(chance.choice(["token=", "AKIA", "", "x "]) + "".join(chance.choice("abcdefXYZ0123456789+/") for _ in range(chance.randrange(50)))
                        for _ in range(30))
        kept = scanner.patterns(text)
        for a, b in scanner.entropy(text):
            if not any(s <= a and b <= e for s, e, _ in kept):
                kept.append((a, b, "entropy"))
        assert sorted(kept) == sorted((x["start"], x["end"], x["kind"]) for x in scanner.scan(text))
