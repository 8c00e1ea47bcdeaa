"""Vectorised reading of text columns inside Arrow tasks.

A task gets its rows as Arrow batches.  ``text_blocks`` cuts them into blocks of some hundred
kilobytes of text, and a ``TextBlock`` finds the words, lines and word shingles of all its rows
at once with numpy, so no step loops over characters or words in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes handled at once (the arrays then fit a core's cache); a longer text is a block of its own.
BLOCK_BYTES = 256 << 10
BLOCK_ROWS = 1024

#: The characters that separate words: blank and the controls 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes that start a character in UTF-8 (all but continuation bytes).
STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def small_batches(rows: DataFrame) -> DataFrame:
    """Have Spark hand rows to Python tasks a thousand at a time, as whole texts can be long.

    Both sides of a task hold a few batches at once.  The setting belongs to the session.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return rows


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, "TextBlock"]]:
    """Cut batches into runs of at most ``BLOCK_ROWS`` rows and ``block_bytes`` of text, one row at least."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, min(at + BLOCK_ROWS, int(np.searchsorted(ends, done + block_bytes, "right"))))
            yield batch.slice(at, to - at), TextBlock(texts.slice(at, to - at))
            at = to


class TextBlock:
    """Some texts as one run of UTF-8 bytes; ``bounds`` holds where each text starts and ends."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        self.texts = texts
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = held[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes the mask marks."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def segments(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest runs of marked bytes that stay within one text.

        Returns their starts, their ends, and for each text the index of its first run
        (with the number of runs as a last entry).
        """
        n = len(self.data)
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < n)]
        before[inner], after[inner - 1] = False, False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and first index per text of all words."""
        return self.segments(~IS_SPACE[self.data])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal ranges have equal hashes wherever they stand.

        ``starts`` must ascend.  Ranges are taken in runs of some hundred kilobytes, so a long
        text needs little more memory than its bytes.
        """
        out, at = np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            low = starts[at]
            to = max(at + 1, int(np.searchsorted(starts, low + BLOCK_BYTES)))
            data = self.data[low:ends[at:to].max()]
            up, down = _power_table(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data + np.uint64(1)) * up[:-1], out=sums[1:])
            a, b = starts[at:to] - low, ends[at:to] - low
            out[at:to] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
            at = to
        return out

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The byte ranges as strings."""
        sizes = ends - starts
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(data))


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the index of each one's first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = words[:n].copy()
    for k in range(1, width):
        value = value * _BASE + words[k:n + k]
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mix(value[at]), at
