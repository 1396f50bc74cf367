"""Hashing the tokens of many texts at once with numpy.

Used inside tasks: a batch of texts is joined into one byte array, cut into tokens
by byte class, and every token gets a 64-bit hash from two running sums, without a
Python object per token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
CHUNK = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")

# Byte classes: 0 white space, 1 letters and all bytes beyond ASCII, 2 digits, 3 other signs.
CLASSES = np.full(256, 3, np.uint8)
CLASSES[[32, 9, 10, 11, 12, 13]] = 0
CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
CLASSES[48:58] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = powers(BASE, CHUNK + 1), powers(INVERSE, CHUNK + 1)


class Tokens:
    """Tokens of one chunk: owning text, first byte, end, and the chunk's hash sums."""

    def __init__(self, data: np.ndarray, owner: np.ndarray, start: np.ndarray, end: np.ndarray):
        n = len(data)
        self.up, self.down = (_UP, _DOWN) if n <= CHUNK else (powers(BASE, n + 1), powers(INVERSE, n + 1))
        self.data, self.owner, self.start, self.end = data, owner, start, end
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:n], out=self.sums[1:])

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each token's bytes, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        return mix((self.sums[end] - self.sums[self.start]) * self.down[self.start])


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
    """Texts as bytes, long ones cut at white space into parts of about CHUNK bytes.

    A word longer than that stays whole in a part of its own size.
    """
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        at = 0
        while len(raw) - at > CHUNK:
            last = max(raw.rfind(s, at + 1, at + CHUNK) for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
            if last <= at:
                gap = SPACE.search(raw, at + CHUNK)
                last = gap.start() if gap else len(raw)
            yield i, raw[at:last]
            at = last
        yield i, raw[at:] if at else raw


def tokenize(texts: list[str | None], lower: bool = True, words: bool = False) -> Iterator[Tokens]:
    """The tokens of the texts, in chunks of about CHUNK bytes.

    Tokens are words (runs of anything but white space) or, by default, pieces of
    words: runs of letters, of digits or of one kind of other signs.
    """
    owners: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, raw in _pieces(texts):
        if size and size + len(raw) > CHUNK:
            yield _cut(owners, parts, lower, words)
            owners, parts, size = [], [], 0
        owners.append(i)
        parts.append(raw)
        size += len(raw) + 1
    if parts:
        yield _cut(owners, parts, lower, words)


def _cut(owners: list[int], parts: list[bytes], lower: bool, words: bool) -> Tokens:
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    kind = CLASSES[data]
    if words:
        kind = np.minimum(kind, 1)
    edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    edge = np.concatenate(([0], edge, [len(data)]))
    real = kind[edge[:-1]] > 0
    start, end = edge[:-1][real], edge[1:][real]
    ends = np.cumsum([len(p) + 1 for p in parts])
    owner = np.asarray(owners)[np.searchsorted(ends, start, side="right")]
    return Tokens(LOWER[data] if lower else data, owner, start, end)


def portions(batches: Iterator[pa.RecordBatch], size: int = 4 * CHUNK) -> Iterator[pa.RecordBatch]:
    """Cuts batches with a column ``text`` into runs of rows that hold about ``size`` characters."""
    for batch in batches:
        ends = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()]) // size
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
