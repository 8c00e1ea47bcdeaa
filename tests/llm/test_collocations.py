import random
import re
from collections import Counter

import pytest
from tests.llm.rows import documents, odd_documents

from tidemark.llm import collocations as module
from tidemark.llm.collocations import collocations, frequent_phrases


def plain_collocations(rows: list[tuple], least: int, best: int) -> list[tuple]:
    """The same by counting every phrase of up to five words."""
    total, counts = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    kept = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in kept.items():
        if any(other == lang and len(longer) > len(words) and b >= a
               and any(longer[i:i + len(words)] == words for i in range(len(longer))) for (other, longer), b in kept.items()):
            continue
        score, _, left, right = min(
            (1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words)))
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, found = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= best:
            found.append((lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return found


def made_up_rows(seed: int, count: int) -> list[tuple]:
    chance = random.Random(seed)
    vocabulary = ["the", "THE", "of", "sea", "új", "a", "b", "Old", "mill"]
    fixed = ["New York city hall", "as well as", "a a a", "sea of\tgrass"]
    return [("".join((chance.choice(fixed) if chance.random() < 0.4 else chance.choice(vocabulary)) + chance.choice([" ", " ", "  ", "\t", ", ", ".\n"])
                     for _ in range(chance.randrange(40))), chance.choice(["en", "en", "fr", None])) for _ in range(count)]


@pytest.mark.parametrize("part_bytes", [500, 1 << 20])
def test_equals_counting_every_phrase(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(module, "PART_BYTES", part_bytes)
    rows = made_up_rows(part_bytes, 300)
    docs = documents(spark, [t for t, _ in rows], [x for _, x in rows])
    found = [tuple(r) for r in collocations(docs, least=12, best=30).orderBy("lang", "rank").collect()]
    assert found == plain_collocations(rows, 12, 30) and len(found) > 40


def test_large_numbers_stay_exact(spark, monkeypatch):
    rows = [("en", "", 0, 9 * 10**14), ("en", "x y", 2, 7 * 10**11 + 1), ("en", "x", 1, 8 * 10**11 + 3), ("en", "y", 1, 9 * 10**12 + 7)]
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, words int, total long"))
    row = collocations(None).first()
    assert row.score == 1000 * (7 * 10**11 + 1) * 9 * 10**14 // ((8 * 10**11 + 3) * (9 * 10**12 + 7))


def test_odd_rows(spark):
    frame = odd_documents(spark).selectExpr("*", "text AS phrase", "doc_id AS part", "doc_id AS n")
    found = collocations(frame, least=400).collect()
    assert [r.rank for r in found] == list(range(1, len(found) + 1)) and {r.lang for r in found} == {"en"}
    assert frequent_phrases(documents(spark, [])).collect() == []
    assert collocations(documents(spark, [None, ""])).collect() == []
