"""License scan: notices such as "MIT License" and machine-readable licence tags.

An Aho-Corasick automaton reads the words of a text once and finds all notice phrases and
tags together, whatever stands between the words.  What follows a tag
(``SPDX-License-Identifier: MIT OR GPL-2.0 WITH Classpath-exception-2.0``) is a small language of
its own: a shunting-yard parser reads it and works out which licences it names and how
freely the text may be reused.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z count as
small letters.  A null or empty text has no words and no licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import small_batches, text_blocks

#: Phrases that by themselves tell the licence, with its label.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further phrases that licences are known by.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "released into the public domain": "public-domain",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "reserved",
}

#: The words of a tag; a colon and an expression follow.
TAG = "spdx license identifier"

#: How freely a text may be reused, from 0 (not at all) to 1 (credit at most), by licence label.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "bsl": 1.0, "cc0": 1.0, "unlicense": 1.0, "public-domain": 1.0, "cc-by": 1.0,
    "mpl": 0.7, "lgpl": 0.7, "epl": 0.7, "cc-by-sa": 0.5, "gpl": 0.5, "agpl": 0.4, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.3
#: An exception to a copyleft licence lets other work link to it, as the milder licences do.
WITH_EXCEPTION = 0.7

#: Bytes read at once; the automaton carries its state over to the next piece.
PIECE = 1 << 20

# Capitals become small letters, and whatever is not part of a word a blank.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)

_BINDS = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(rb"[\x20\t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_COLON = re.compile(rb"[\x20\t]*:")
_VERSION = re.compile(r"-v?\d.*$|-only$|-or-later$|\+$")


@dataclass(frozen=True)
class Terms:
    """What an expression grants: the labels it names and how freely the text may be reused."""

    labels: frozenset[str]
    freedom: float

    @classmethod
    def of(cls, identifier: str) -> Terms:
        label = _VERSION.sub("", identifier.lower())
        return cls(frozenset([label]), FREEDOM.get(label, UNKNOWN_FREEDOM))

    def joined(self, operator: str, other: Terms) -> Terms:
        """With AND both sides bind, with OR the reader chooses, and WITH names an exception."""
        if operator == "WITH":
            return Terms(self.labels, max(self.freedom, WITH_EXCEPTION))
        choose = max if operator == "OR" else min
        return Terms(self.labels | other.labels, choose(self.freedom, other.freedom))


def read_expression(data: bytes, at: int = 0) -> tuple[Terms, str] | None:
    """Read a licence expression that starts at ``at``: what it grants, and its text.

    The expression ends before the first token that does not fit, so words after it do no
    harm.  An operator without a right side is left out and an open parenthesis is closed.
    Returns None if not even one licence stands there.
    """
    tokens, ends, depth, operand_next, whole = [], [], 0, True, 0
    while found := _TOKEN.match(data, ends[-1] if ends else at):
        token = found[1].decode()
        operator = token in _BINDS
        if not (operator or token == ")" and depth if not operand_next else token != ")" and not operator):
            break
        depth += (token == "(") - (token == ")")
        tokens.append(token)
        ends.append(found.end())
        operand_next = operator or token == "("
        whole = whole if operand_next else len(tokens)
    if not whole:
        return None
    return evaluate(tokens[:whole]), bytes(data[at:ends[whole - 1]]).decode().strip()


def evaluate(tokens: list[str]) -> Terms:
    """The value of an expression, by Dijkstra's shunting-yard: operators wait until a weaker one comes."""
    values: list[Terms] = []
    waiting: list[str] = []

    def settle(least: int) -> None:
        while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= least:
            right = values.pop()
            values.append(values.pop().joined(waiting.pop(), right))

    for token in tokens + [")"] * tokens.count("("):
        if token == ")":
            settle(0)
            if waiting:
                waiting.pop()
        elif token in _BINDS:
            settle(_BINDS[token])
            waiting.append(token)
        elif token == "(":
            waiting.append(token)
        else:
            values.append(Terms.of(token))
    settle(0)
    return values[0]


class LicenseScanner:
    """Finds notices and licence expressions; ``notices`` maps phrases of words to labels."""

    def __init__(self, notices: Mapping[str, str] | None = None, tag: str = TAG):
        self.notices = dict({**NOTICES, **MORE_NOTICES} if notices is None else notices)
        self.automaton = ahocorasick.Automaton()
        for phrase in [*self.notices, tag]:
            # Blanks around a phrase keep it from matching inside longer words.
            self.automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
        self.automaton.make_automaton()

    def scan(self, data: np.ndarray) -> tuple[int, list[dict], list[dict]]:
        """Number of words, notices and expressions of one text, given as UTF-8 bytes."""
        notices, expressions = [], []
        search = self.automaton.iter(" ")
        list(search)
        blank, words, read = True, 0, 1  # what has been read ends with a blank
        for at in range(0, len(data) + 1, PIECE):
            folded = _FOLD[data[at:at + PIECE]]
            if at + PIECE > len(data):
                folded = np.append(folded, np.uint8(32))
            kept = folded != 32
            gap = ~kept
            kept[1:] |= kept[:-1].copy()
            kept[0] |= not blank
            blank = bool(gap[-1])
            piece = folded[kept].tobytes().decode("latin-1")
            search.set(piece)
            counted = 0
            for last, (phrase, length) in search:
                last -= read
                words += piece.count(" ", counted, last + 1)
                counted = last + 1
                if phrase in self.notices:
                    notices.append({"phrase": phrase, "label": self.notices[phrase], "word": words - length})
                elif colon := _COLON.match(data, at + int(np.flatnonzero(kept)[last])):
                    if granted := read_expression(data, colon.end()):
                        terms, text = granted
                        expressions.append({"text": text, "labels": sorted(terms.labels), "freedom": terms.freedom})
            words += piece.count(" ", counted)
            read += len(piece)
        return words, notices, expressions


LICENSES = ("n_words long, notices array<struct<phrase:string,label:string,word:bigint>>, "
            "expressions array<struct<text:string,labels:array<string>,freedom:double>>")


def find_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``notices`` in order of their first ``word``'s number, and the
    ``expressions`` of licence tags.  Repeated rows stay repeated; other columns play no part."""
    notices = scanner.notices if scanner else None
    label, text = pa.field("label", pa.string()), pa.field("text", pa.string())
    kinds = (pa.list_(pa.struct([("phrase", pa.string()), label, ("word", pa.int64())])),
             pa.list_(pa.struct([text, ("labels", pa.list_(pa.string())), ("freedom", pa.float64())])))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LicenseScanner(notices)
        for batch, block in text_blocks(batches):
            found = [own.scan(block.data[a:b]) for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            words, said, tagged = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words, pa.int64()), pa.array(said, kinds[0]), pa.array(tagged, kinds[1])],
                ["doc_id", "n_words", "notices", "expressions"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(scan, f"doc_id {kind}, {LICENSES}")


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document where the four plain notices stand, and all licences that it names.

    ``score`` tells how sure a licence is: 1 if a tag names it, and else more with each notice, from
    0 for none.  ``freedom`` is the least freedom that any tag or notice leaves (null without one).
    """
    def joined(labels) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    plain = F.filter("notices", lambda x: x.phrase.isin(*NOTICES))
    words = F.transform(plain, lambda x: x.word)
    said, tagged = F.transform("notices", lambda x: x.label), F.flatten(F.transform("expressions", lambda x: x.labels))
    granted = F.create_map(*(F.lit(x) for pair in FREEDOM.items() for x in pair))
    freedom = F.concat(F.transform("notices", lambda x: granted[x.label]), F.transform("expressions", lambda x: x.freedom))
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size(plain).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(F.transform(plain, lambda x: x.label)).alias("base_labels"), joined(F.concat(said, tagged)).alias("labels"),
        F.when(F.size("expressions") > 0, 1.0).otherwise(1 - F.pow(F.lit(0.5), F.size("notices"))).alias("score"),
        F.array_min(freedom).alias("freedom"))
