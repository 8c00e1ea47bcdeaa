import random
import re

import numpy as np
import pytest
from tests.llm.rows import PROSE, documents, odd_documents

from tidemark.llm import license_scan
from tidemark.llm.license_scan import NOTICES, LicenseScanner, find_licenses, license_labels, read_expression

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text: str) -> tuple[int, list[tuple[int, str]]]:
    """Number of words, and the start of every notice, by comparing words at every place."""
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
    found = [(i, label) for phrase, label in NOTICES.items() for parts in [phrase.split()]
             for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return len(words), sorted(found)


def test_places_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "PIECE", 7)  # phrases then cross many pieces
    chance = random.Random(4)
    parts = ["MIT", "license", "cc", "BY", "apache", "GNU General", "public", " ", ", ", "-", "\n\n", "é", "mit license", "xcc by", "CC-BY", "7"]
    texts = ["".join(chance.choice(parts) + chance.choice(["", " ", "--"]) for _ in range(chance.randrange(60))) for _ in range(300)]
    scanner = LicenseScanner(NOTICES)
    for text in texts:
        n, notices, _ = scanner.scan(np.frombuffer(text.encode(), np.uint8))
        assert (n, sorted((x["word"], x["label"]) for x in notices)) == plain_places(text), text
    rows = {r.doc_id: r for r in license_labels(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        n, found = plain_places(text)
        at = [i for i, _ in found]
        assert (rows[i].n_words, rows[i].n_base) == (n, len(found))
        assert (rows[i].first_word, rows[i].last_word) == ((at[0], at[-1]) if at else (None, None))
        assert rows[i].base_labels == ",".join(sorted({x for _, x in found}))


@pytest.mark.parametrize("text, read, labels, freedom", [
    ("MIT", "MIT", "mit", 1.0),
    ("GPL-2.0-only OR MIT", "GPL-2.0-only OR MIT", "gpl,mit", 1.0),
    ("GPL-2.0-only AND MIT */", "GPL-2.0-only AND MIT", "gpl,mit", 0.5),
    ("MIT OR Apache-2.0 AND GPL-3.0-or-later", "MIT OR Apache-2.0 AND GPL-3.0-or-later", "apache,gpl,mit", 1.0),
    ("(MIT OR Apache-2.0) AND GPL-3.0+", "(MIT OR Apache-2.0) AND GPL-3.0+", "apache,gpl,mit", 0.5),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause", "GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause", "bsd,gpl", 0.7),
    ("((MIT OR GPL-2.0 and more", "((MIT OR GPL-2.0", "gpl,mit", 1.0),
    ("MIT OR", "MIT", "mit", 1.0),
    ("MIT) OR GPL-2.0", "MIT", "mit", 1.0),
    ("MIT AND (", "MIT", "mit", 1.0),
    ("LicenseRef-own", "LicenseRef-own", "licenseref-own", 0.3),
])
def test_expressions(text, read, labels, freedom):
    terms, found = read_expression(text.encode())
    assert (found, ",".join(sorted(terms.labels)), terms.freedom) == (read, labels, freedom)


@pytest.mark.parametrize("text", ["", "OR MIT", ")", "((", "* MIT"])
def test_no_expression(text):
    assert read_expression(text.encode()) is None


def test_tags_add_labels_and_notices_stay(spark):
    texts = ["// SPDX-License-Identifier: Apache-2.0 OR (MIT AND ISC)\ncode", "spdx license identifier without a colon",
             "Released under the MIT License. SPDX-License-Identifier: GPL-3.0-only", PROSE]
    rows = {r.doc_id: r for r in license_labels(documents(spark, texts)).collect()}
    assert [rows[i].labels for i in range(4)] == ["apache,isc,mit", "", "gpl,mit", ""]
    assert [rows[i].base_labels for i in range(4)] == ["", "", "mit", ""]
    assert [rows[i].score for i in range(4)] == [1, 0, 1, 0] and rows[2].freedom == 0.5
    found = {r.doc_id: r for r in find_licenses(documents(spark, texts)).collect()}
    assert found[0].expressions[0].text == "Apache-2.0 OR (MIT AND ISC)"


def test_odd_rows(spark):
    frame = odd_documents(spark).selectExpr("*", "doc_id AS n_words", "text AS labels")
    rows = license_labels(frame).collect()
    assert len(rows) == frame.count()
    assert all(r.n_words == 0 and r.first_word is None and r.labels == "" for r in rows if r.doc_id in (0, 1, 2))
    assert license_labels(documents(spark, [])).collect() == []
