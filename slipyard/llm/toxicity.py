"""Toxicity classifier that doesn't hold the mention of a group against a text.

A text counts as toxic if it says something toxic anywhere, so its features are the
words it contains, not their shares: hashed words and hashed word beginnings, which
also catch inflected and compound forms.  A sparse logistic model with weights of at
least zero is fitted by proximal steps with a rate per feature.  The penalty on
weights leaves ordinary words at exactly zero, so long clean texts don't drift upwards.

To keep neutral mentions of groups neutral, each labelled text that names a group is
paired with a copy that names another group instead.  The fit adds a penalty on the
squared difference between the scores of the two (counterfactual logit pairing).

Null and empty texts have no words and get the lowest score, that of the intercept.  Without
labelled rows of both kinds every text scores the share of toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slipyard.llm.tokens import tokenize

BITS = 20
BEGINNINGS = (4, 6)

# Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["muslims", "christians", "jews", "hindus", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "atheist"],
    ["black", "white", "asian", "latino"],
    ["gay", "lesbian", "straight", "transgender"],
    ["immigrants", "locals", "refugees"],
    ["disabled", "deaf", "blind"],
]


def features(texts: list[str | None], useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) pairs, sorted and distinct; only ``useful`` features if given."""
    found = [np.zeros(0, np.int64)]
    for t in tokenize(texts):
        for longest in (None, *BEGINNINGS):
            # A word and an equal beginning are different features.
            h = t.hashes(longest) + np.uint64((longest or 0) * 0x1234567)
            bucket = (h >> np.uint64(64 - BITS)).astype(np.int64)
            owner = t.owner.astype(np.int64)
            if useful is not None:
                hit = useful[bucket]
                bucket, owner = bucket[hit], owner[hit]
            found.append(np.unique((owner << BITS) | bucket))
    both = np.unique(np.concatenate(found))
    return both >> BITS, both & ((1 << BITS) - 1)


def swap_groups(text: str, terms: list[list[str]] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by the next one of its line."""
    after = {a: line[(i + 1) % len(line)] for line in terms for i, a in enumerate(line)}
    pattern = r"\b(" + "|".join(map(re.escape, after)) + r")\b"
    return re.sub(pattern, lambda m: after[m[0].lower()], text, flags=re.IGNORECASE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def examples(labelled: DataFrame, terms: list[list[str]] = IDENTITY_TERMS) -> list[tuple]:
    """(label, features, features with groups swapped or None) of rows with ``text`` and ``label``.

    Whole texts stay on the executors; what reaches the driver is bounded by the
    number of rows and of features.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            swapped = [None if t is None or (s := swap_groups(t, terms)) == t else s for t in texts]
            columns = []
            for group in (texts, swapped):
                row, col = features(group)
                cuts = np.searchsorted(row, np.arange(len(group) + 1))
                columns.append([col[i:j].astype(np.int32).tobytes() for i, j in zip(cuts[:-1], cuts[1:])])
            columns[1] = [c if s is not None else None for c, s in zip(columns[1], swapped)]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), *(
                pa.array(c, pa.binary()) for c in columns)], ["label", "own", "swapped"])

    rows = labelled.select("text", "label").mapInArrow(run, "label int, own binary, swapped binary").collect()
    return [(y, np.frombuffer(own, np.int32), None if s is None else np.frombuffer(s, np.int32))
            for y, own, s in rows]


def fit(rows: list[tuple], sparsity: float = 1e-4, fairness: float = 5.0, screening: int = 30,
        steps: int = 400) -> np.ndarray:
    """Weights of all features, the intercept last, from ``examples``."""
    y = np.array([r[0] for r in rows], float)
    weights = np.zeros((1 << BITS) + 1)
    share = (y.sum() + 0.5) / (len(y) + 1)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < y.sum() < len(y):
        return weights
    real = np.array([i for i, r in enumerate(rows) if r[2] is not None], int)
    sets = [r[1] for r in rows] + [rows[i][2] for i in real]
    n, m = len(y), len(sets)
    row, col = np.repeat(np.arange(m), [len(s) for s in sets]), np.concatenate(sets)
    # A feature that no toxic text has can't gain weight.
    toxic = np.bincount(col[row < n], y[row[row < n]], 1 << BITS) >= 2
    row, col = row[toxic[col]], col[toxic[col]]

    w, seen = np.zeros(1 << BITS), np.zeros(1 << BITS)
    b = weights[-1]
    # After a few steps over all features, only those with weight are fitted further.
    for last in (screening, steps):
        used, at = np.unique(col, return_inverse=True)
        v, s = w[used], seen[used]
        for _ in range(last):
            z = np.bincount(row, v[at], m) + b
            slope = np.zeros(m)
            slope[:n] = (_sigmoid(z[:n]) - y) / n
            b -= 2.0 * slope.sum()
            if m > n:
                gap = 2 * fairness * (z[real] - z[n:]) / n
                np.add.at(slope, real, gap)
                slope[n:] -= gap
            g = np.bincount(at, slope[row], len(used))
            s += g * g
            rate = 0.5 / (np.sqrt(s) + 1e-9)
            v = np.maximum(v - rate * (g + sparsity), 0)
        w[:] = 0
        w[used], seen[used] = v, s
        row, col = row[w[col] > 0], col[w[col] > 0]
    weights[:-1], weights[-1] = w, b
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score): the probability that each whole text is toxic."""
    keep = np.flatnonzero(weights[:-1])
    values, intercept = weights[keep], weights[-1]  # few: the fit leaves most features at zero
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[keep] = values
        for batch in batches:
            row, col = features(batch.column("text").to_pylist(), table > 0)
            z = np.bincount(row, table[col], batch.num_rows) + intercept
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_sigmoid(z))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
