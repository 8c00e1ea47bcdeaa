"""Byte-level BPE as a finite-state transducer, and streaming decoding.

Encoding.  A text is split by a pattern, and the merges turn each piece into tokens.  Which
token ends at a position of a piece depends only on what came before: it is the one token
that ends there, starts where the encoding of some earlier prefix ends, and would not merge
with that prefix's last token.  So a piece can be read left to right, byte by byte.  A state
holds the starts that a token may still come from, each with the tokens pending there;
tokens on which all starts agree are emitted.  As no start lies further back than the longest
token, lookahead and states are bounded.  States and transitions are built when a text first
needs them (lazy determinisation) and kept for later texts.

Decoding.  Token bytes go through an incremental UTF-8 decoder, which keeps the bytes of an
unfinished character until the rest arrives, so ids can be decoded as they come.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.text import small_batches

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that the tables of a task may hold: of states and their like, and of whole pieces.
#: What comes first is mostly what recurs most; once a table is full, the rest is worked out
#: anew each time, with the same result.
KEPT = 120_000
KEPT_PIECES = 400_000

#: A state: the token emitted last, and for each position where a later token may start the
#: bytes read since and the tokens pending up to it.  The present position comes last.
State = tuple[int | None, tuple[tuple[bytes, tuple[int, ...]], ...]]

START: State = (None, ((b"", ()),))


class Pieces(dict):
    """Tokens by piece; a piece that is missing goes through the transducer."""

    def __init__(self, encode: Callable[[bytes], tuple[int, ...]], kept: int):
        super().__init__()
        self.encode, self.kept = encode, kept

    def __missing__(self, piece: str) -> tuple[int, ...]:
        tokens = self.encode(piece.encode())
        if len(self) < self.kept and len(piece) <= 64:
            self[piece] = tokens
        return tokens


class Transducer:
    """The merges of a vocabulary, compiled as far as the texts so far needed it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, kept: int = KEPT, kept_pieces: int = KEPT_PIECES):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.prefixes = {b[:n] for b in ranks for n in range(1, len(b))}
        self.split = regex.compile(pattern).findall
        self.kept = kept
        self.pieces = Pieces(self.encode_piece, kept_pieces)
        self.numbers: dict[State, int] = {START: 0}
        self.states: list[State] = [START]
        self.steps: dict[int, int] = {}  # the next state, doubled, plus 1 if tokens are emitted
        self.emits: dict[int, tuple[int, ...]] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._apart: dict[tuple[int, int], bool] = {}

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one (of at least two bytes)."""
        if token not in self._halves:
            piece = self.tokens[token]
            parts = [piece[i:i + 1] for i in range(len(piece))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = self.ranks[parts[0]], self.ranks[parts[1]]
        return self._halves[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave the border between two neighbouring tokens alone.

        Goes back in time, undoing the latest merge on either side.  Had the two parts that
        then met at the border merged before the next merge took one of them, or in the same
        rank further left, the tokens would not exist side by side.
        """
        known = self._apart.get((left, right))
        if known is not None:
            return known
        a, b, next_a, next_b, apart = left, right, len(self.ranks), len(self.ranks), True
        while apart:
            bytes_a, bytes_b = self.tokens[a], self.tokens[b]
            joint = self.ranks.get(bytes_a + bytes_b)
            if joint is not None and joint < next_a and joint <= next_b:
                apart = False
            elif len(bytes_b) > 1 and (b >= a or len(bytes_a) == 1):
                next_b, b = b, self.halves(b)[0]
            elif len(bytes_a) > 1:
                next_a, a = a, self.halves(a)[1]
            else:
                break
        if len(self._apart) < self.kept:
            self._apart[left, right] = apart
        return apart

    def advance(self, state: State, byte: int) -> tuple[tuple[int, ...], State]:
        """Read one byte: the tokens that are now certain, and the next state."""
        last, starts = state
        new, here, later = bytes((byte,)), None, []
        for since, pending in starts:
            since += new
            if here is None and (token := self.ranks.get(since)) is not None:
                before = pending[-1] if pending else last
                if before is None or self.stay_apart(before, token):
                    here = (*pending, token)
            if since in self.prefixes:
                later.append((since, pending))
        if not later:
            return here, (here[-1], START[1])
        later.append((b"", here))
        n = 0
        while all(len(pending) > n and pending[n] == here[n] for _, pending in later):
            n += 1
        if n:
            last, later = here[n - 1], [(since, pending[n:]) for since, pending in later]
        return here[:n], (last, tuple(later))

    def _compile(self, state: State, number: int, byte: int) -> tuple[tuple[int, ...], State, int]:
        """Take a step that the table lacks, and enter it unless the table is full."""
        emitted, following = self.advance(state, byte)
        to = self.numbers.get(following, -1)
        if to < 0 and len(self.states) < self.kept:
            to = self.numbers[following] = len(self.states)
            self.states.append(following)
        if to >= 0 and number >= 0 and len(self.steps) < 2 * self.kept:
            self.steps[number << 8 | byte] = to << 1 | bool(emitted)
            if emitted:
                self.emits[number << 8 | byte] = emitted
        return emitted, following, to

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Run the transducer over one piece; its end releases what is pending."""
        number, state, ids = 0, START, []
        steps, emits = self.steps, self.emits
        for byte in piece:
            key = number << 8 | byte
            step = steps.get(key) if number >= 0 else None
            if step is None:
                emitted, state, number = self._compile(self.states[number] if number >= 0 else state, number, byte)
                ids += emitted
            else:
                number = step >> 1
                if step & 1:
                    ids += emits[key]
        return (*ids, *(self.states[number] if number >= 0 else state)[1][-1][1])

    def encode(self, text: str) -> array:
        """Token ids of a whole text, as unsigned 32-bit integers."""
        return array("I", list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text)))))

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text for each chunk of ids; a character split between chunks appears with its last byte."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield decoder.decode(self.decode_bytes(ids))
        yield decoder.decode(b"", final=True)


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line for each token, with its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def transducer(rank_file: bytes) -> Transducer:
    """The transducer of a rank file, one for each worker process, so that later tasks find it warm."""
    return Transducer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per row its ``doc_id`` and the token ``ids`` of its whole text (none for a null text)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [coder.encode(t.as_py() or "") for t in part["text"]]
                starts = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                joined = np.frombuffer(b"".join(ids), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(starts), pa.array(joined))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def token_digests(docs: DataFrame, rank_file: bytes, chunk: int = 4096) -> DataFrame:
    """Encode every text, decode the ids as a stream, and return counts and digests of both.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers, ``decoded_sha256``
    the decoded text's UTF-8 bytes.  A null text counts as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(rank_file)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch["text"]:
                ids = coder.encode(text.as_py() or "")
                back = hashlib.sha256()
                for part in coder.decode_stream(ids[i:i + chunk] for i in range(0, len(ids), chunk)):
                    back.update(part.encode())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(back.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
