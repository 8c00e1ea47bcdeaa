"""Secret scan: credential patterns, plus windows of unusually high entropy.

Three patterns find credentials that can be told by their form: an assignment to a name such
as ``password`` (``assign``), a cloud access key (``access``) and a long run of hexadecimal
digits (``hex``).  Everything else that looks like a token is searched by entropy: a window
slides over each candidate string, once for each character class, keeping counts of its
characters up to date as one enters and one leaves.  Windows at or above the class's
threshold are joined to spans of kind ``entropy``, unless the allow-list knows the candidate.

Offsets count code points; ends are exclusive.  A null or empty text has no spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import small_batches

#: Kinds of span, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

# The keyword's letters are spelled in both cases, which lets the matcher skip by first letter.
_KEYWORDS = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)
                     for word in ("password", "passwd", "secret", "token", "api_key", "apikey"))
_ASSIGN = re.compile(rf"""(?:{_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


@dataclass(frozen=True)
class CharClass:
    """A set of characters and the entropy, in bits a character, from which a window counts."""

    run: str
    bits: float
    needs: str = r"[0-9]"


#: Hexadecimal runs of either case, and base64-like runs that mix letters and digits.
CLASSES = (CharClass(r"[0-9A-Fa-f]+", 2.9, r"[0-9]"), CharClass(r"[A-Za-z0-9+/_=-]+", 3.9, r"[0-9]"))

#: Candidates that are not secrets though they look random.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs name things
    r"^[0-9_=+/-]+$",  # numbers, dates and rulers
    r"(?i)0123456789|abcdefghij",
    r"(?i)^sha(1|256|384|512)[-_=]",  # checksums of public files
)


def hot_windows(text: str, width: int, bits: float) -> list[tuple[int, int]]:
    """Joined spans of the windows whose Shannon entropy is at least ``bits``.

    With counts c of the characters in a window of w, the entropy is log2 w - sum(c log2 c) / w,
    so moving on by one character changes two terms of the sum.
    """
    if len(text) < width:
        return []
    terms = [0.0] + [c * math.log2(c) for c in range(1, width + 1)]
    counts = Counter(text[:width])
    total = sum(terms[c] for c in counts.values())
    most = width * (math.log2(width) - bits) + 1e-9
    spans: list[tuple[int, int]] = []
    for start in range(len(text) - width + 1):
        if start:
            gone, new = text[start - 1], text[start + width - 1]
            total += terms[counts[gone] - 1] - terms[counts[gone]]
            counts[gone] -= 1
            total += terms[counts[new] + 1] - terms[counts[new]]
            counts[new] += 1
        if total <= most:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + width)
            else:
                spans.append((start, start + width))
    return spans


class SecretScanner:
    """Finds the spans of one text; holds the compiled patterns."""

    def __init__(self, width: int = 20, classes: Sequence[CharClass] = CLASSES, allowed: Iterable[str] = ALLOWED):
        self.width = width
        self.classes = [(re.compile(c.run), c.bits, re.compile(c.needs)) for c in classes]
        self.allowed = [re.compile(p) for p in allowed]

    def patterns(self, text: str) -> list[tuple[int, int, str]]:
        found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
        return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]

    def entropy(self, text: str) -> list[tuple[int, int]]:
        found: set[tuple[int, int]] = set()
        for candidate in _CANDIDATE.finditer(text):
            if any(p.search(candidate[0]) for p in self.allowed):
                continue
            for run, bits, needs in self.classes:
                for part in run.finditer(candidate[0]):
                    at = candidate.start() + part.start()
                    found |= {(at + a, at + b) for a, b in hot_windows(part[0], self.width, bits)
                              if needs.search(part[0], a, b)}
        return sorted(found)

    def scan(self, text: str) -> list[dict]:
        """All spans by start, then kind; entropy spans inside a pattern's span add nothing and go."""
        found = self.patterns(text)
        known, at, reach = sorted(found), 0, 0  # reach: how far spans go that start no later than the one at hand
        for a, b in self.entropy(text):
            while at < len(known) and known[at][0] <= a:
                reach, at = max(reach, known[at][1]), at + 1
            if b > reach:
                found.append((a, b, "entropy"))
                reach = b
        found.sort(key=lambda x: (x[0], KINDS.index(x[2]), x[1]))
        return [{"kind": k, "start": s, "end": e} for s, e, k in found]


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and ``spans`` (see ``SPAN_TYPE``).  Repeated rows stay repeated."""
    scanner = scanner or SecretScanner()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [scanner.scan(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(scan, f"doc_id {id_type}, spans {SPAN_TYPE}")


def redact_secrets(docs: DataFrame, mask: str = "[secret]", scanner: SecretScanner | None = None) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mask``.

    Overlapping spans are replaced together.  A column ``n_chars`` follows the new length.
    """
    scanner = scanner or SecretScanner()

    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for span in scanner.scan(text) if text else ():
            if span["start"] >= done:
                parts += [text[done:span["start"]], mask]
            done = max(done, span["end"])
        return "".join(parts) + text[done:] if parts else text

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(t.as_py()) for t in batch["text"]], batch["text"].type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    out = small_batches(docs).mapInArrow(rewrite, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return out


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern, a digest of them, and all spans as text."""
    def joined(spans) -> F.Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "entropy")
    return find_secrets(docs).select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), number("entropy"))
