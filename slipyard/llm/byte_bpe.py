"""Byte-level BPE encoding and decoding.

A text is split into pre-tokens by a pattern.  Most are in the vocabulary as they
stand: a minimal perfect hash finds their id with one probe.  The others are merged
from single bytes: neighbouring parts form a linked list, a heap yields the pair with
the lowest rank, and merged parts push the pairs they form with their neighbours.

Null texts count as empty and have no ids.  Decoding gives back the bytes of the text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

# The split pattern that belongs to the rank files of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line), in the order of their ids."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash from tokens to ids: as many slots as tokens.

    A first hash puts tokens into groups; every group stores the step that sends its
    tokens to free slots.  Groups are placed from the largest to the smallest, and a
    group of one simply stores its slot.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens, n = tokens, len(tokens)
        self.groups = n // 3 + 1
        self.steps = [0] * self.groups
        self.ids = [0] * n
        members: dict[int, list[tuple[int, int]]] = {}
        for i, token in enumerate(tokens):
            h = xxhash.xxh3_64_intdigest(token)
            members.setdefault(h % self.groups, []).append((h, i))
        free = [True] * n
        spare = iter(range(n))
        for group, keys in sorted(members.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(keys) == 1:
                slots = [next(s for s in spare if free[s])]
                self.steps[group] = -1 - slots[0]
            else:
                step = 0
                while True:
                    slots = [self._slot(h, step) for h, _ in keys]
                    if len(set(slots)) == len(slots) and all(free[s] for s in slots):
                        break
                    step += 1
                self.steps[group] = step
            for slot, (_, i) in zip(slots, keys):
                free[slot] = False
                self.ids[slot] = i

    def _slot(self, h: int, step: int) -> int:
        return ((h >> 32) + step * (h >> 48 | 1)) % len(self.ids)

    def get(self, token: bytes) -> int | None:
        """The id of a token, or None if it isn't in the vocabulary."""
        h = xxhash.xxh3_64_intdigest(token)
        step = self.steps[h % self.groups]
        i = self.ids[-1 - step if step < 0 else self._slot(h, step)]
        return i if self.tokens[i] == token else None


def merge_bytes(token: bytes, rank: Callable[[bytes], int | None]) -> list[int]:
    """Ids of a pre-token that is not in the vocabulary, lowest rank merged first."""
    n = len(token)
    end = list(range(1, n + 1))  # end of the part that begins here; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(token[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := rank(token[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (left := before[i]) >= 0 and (r := rank(token[left:stop])) is not None:
            heapq.heappush(heap, (r, left, stop))
    ids, i = [], 0
    while i < n:
        ids.append(rank(token[i:end[i]]))
        i = end[i]
    return ids


class _Remembered(dict):
    """Packed ids of recent pre-tokens, as many as two generations of REMEMBERED."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, token: str) -> bytes:
        ids = self.older.get(token)
        if ids is None:
            ids = self.encode(token)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[token] = ids
        return ids


class Tokenizer:
    """Encodes and decodes texts; ids are packed as little-endian unsigned 32-bit integers.

    Recent pre-tokens and ranks of recent parts are remembered, within fixed bounds.
    """

    def __init__(self, tokens: list[bytes]):
        self.table = PerfectHash(tokens)
        self.recent = None

    def __getstate__(self) -> dict:
        return {"table": self.table, "recent": None}

    def _encode_one(self, token: str) -> bytes:
        raw = token.encode("utf-8")
        whole = self.table.get(raw)
        ids = [whole] if whole is not None else merge_bytes(raw, self.rank)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if self.recent is None:
            self.recent, self.split = _Remembered(self._encode_one), regex.compile(PATTERN).findall
            self.rank = lru_cache(REMEMBERED)(self.table.get)
        return b"".join(map(self.recent.__getitem__, self.split(text or "")))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.table.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, ids): the packed ids of every whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [tokenizer.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Adds ``decoded``, the bytes that the packed ``ids`` stand for, to (doc_id, ids)."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [tokenizer.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(raw, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")

