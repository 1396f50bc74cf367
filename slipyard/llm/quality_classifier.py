"""Quality classifier: pooled random-indexing word vectors and a small network.

Random indexing gives every token a fixed random vector and describes a token by the
sum of its neighbours' random vectors over the training texts.  Tokens are runs of
letters, digits or other signs, hashed into a fixed number of buckets, so the table
of vectors has a fixed size.  A document is the mean of its tokens' vectors and of
their squares, how alike neighbouring tokens are, and its length.  A network with one hidden layer
turns that into a logit, and a temperature fitted on rows the network did not learn
from makes the probabilities match observed rates.

Null and empty texts pool to zeros and are scored like any other text.  Without
labelled rows of both kinds every text scores the share of good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slipyard.llm.columns import written
from slipyard.llm.tokens import tokenize

BUCKETS = 1 << 14
SIZE = 32
REACH = 2
PARTS = 8


class Network(NamedTuple):
    """Weights of both layers, scale of the inputs, and the temperature."""
    centre: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logit(x) / self.temperature)

    def logit(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.centre) / self.spread @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def index_vectors() -> np.ndarray:
    """A fixed sparse random vector per bucket: a few entries of plus or minus one."""
    r = np.random.default_rng(11).random((BUCKETS, SIZE))
    return (r < 0.1).astype(np.float32) - (r > 0.9).astype(np.float32)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit context vectors of all buckets, learned from the column ``text``.

    Each of a fixed number of tasks returns one table of sums.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((BUCKETS, SIZE), np.float32)
        for batch in batches:
            for t in tokenize(batch.column("text").to_pylist(), lower=False):
                b = _buckets(t.hashes())
                for k in range(1, REACH + 1):
                    near = t.owner[k:] == t.owner[:-k]
                    left, right = b[:-k][near], b[k:][near]
                    # Equal pairs are counted first, then added once each.
                    pair, n = np.unique(left * BUCKETS + right, return_counts=True)
                    left, right, n = pair // BUCKETS, pair % BUCKETS, n[:, None].astype(np.float32)
                    np.add.at(total, left, index[right] * n)
                    np.add.at(total, right, index[left] * n)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    total = index_vectors()  # a token that was never seen is described by its own vector
    for row in texts.select("text").repartition(PARTS).mapInArrow(run, "sums binary").toLocalIterator():
        total += np.frombuffer(row[0], np.float32).reshape(total.shape)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def pool(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """One row per text: means of its tokens' vectors and squares, likeness of neighbours, length."""
    out = np.zeros((len(texts), 2 * SIZE + 2))
    count = np.zeros(len(texts))
    for t in tokenize(texts, lower=False):
        if not len(t.start):
            continue
        v = vectors[_buckets(t.hashes())]
        first = np.flatnonzero(np.diff(t.owner, prepend=-1))
        who = t.owner[first]
        out[who, :SIZE] += np.add.reduceat(v, first)
        out[who, SIZE:2 * SIZE] += np.add.reduceat(v * v, first)
        alike = np.einsum("ij,ij->i", v[1:], v[:-1]) * (t.owner[1:] == t.owner[:-1])
        out[who, -2] += np.add.reduceat(np.append(alike, 0), first)
        count[who] += np.diff(first, append=len(v))
    out /= np.maximum(count, 1)[:, None]
    out[:, -1] = np.log1p(count)
    return out


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, seed: int = 3) -> Network:
    """Trains on four fifths of the rows with Adam and fits the temperature on the rest."""
    rng = np.random.default_rng(seed)
    share = (y.sum() + 0.5) / (len(y) + 1)
    centre = x.mean(0) if len(x) else np.zeros(x.shape[1])
    spread = x.std(0) + 1e-3 if len(x) else np.ones(x.shape[1])
    p = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
         rng.normal(0, hidden ** -0.5, hidden), np.array(np.log(share / (1 - share)))]
    if not 0 < y.sum() < len(y):
        return Network(centre, spread, p[0] * 0, p[1], p[2], float(p[3]), 1.0)
    held = rng.permutation(len(y)) % 5 == 0
    x1, y1 = ((x - centre) / spread)[~held], y[~held]
    m, v = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, steps + 1):
        i = rng.integers(0, len(y1), 256)
        h = np.maximum(x1[i] @ p[0] + p[1], 0)
        slope = (sigmoid(h @ p[2] + p[3]) - y1[i]) / len(i)
        back = np.outer(slope, p[2]) * (h > 0)
        grads = [x1[i].T @ back + 1e-4 * p[0], back.sum(0), h.T @ slope + 1e-4 * p[2], slope.sum()]
        for k, g in enumerate(grads):
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.999 * v[k] + 0.001 * g * g
            p[k] = p[k] - 0.01 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    net = Network(centre, spread, p[0], p[1], p[2], float(p[3]), 1.0)
    if not held.any():
        return net
    z = net.logit(x[held])

    def loss(t: float) -> float:
        q = np.clip(sigmoid(z / t), 1e-9, 1 - 1e-9)
        return -(y[held] * np.log(q) + (1 - y[held]) * np.log(1 - q)).mean()

    return net._replace(temperature=min(np.geomspace(0.25, 8, 61), key=loss))


def train(labelled: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors and network from a bounded table with ``text`` and ``label``."""
    rows = written(labelled.select("text", "label"))
    vectors = word_vectors(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool(batch.column("text").to_pylist(), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.int32()), pa.array([r.tobytes() for r in pooled], pa.binary())],
                ["label", "pooled"])

    pooled = rows.mapInArrow(run, "label int, pooled binary").collect()
    x = np.array([np.frombuffer(r[1]) for r in pooled]).reshape(len(pooled), 2 * SIZE + 2)
    return vectors, fit(x, np.array([r[0] for r in pooled], float))


def score(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """(doc_id, score): the probability that each whole text is good."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = network.probability(pool(batch.column("text").to_pylist(), vectors))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
