"""Periodic runs against a check of every period at every place."""

import numpy as np
import pytest

from slipyard.llm import periodic_runs as pr


def plain(words):
    """All runs, by walking along the text once for every period."""
    found = {}
    n = len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(12, 2 * p):
                found.setdefault((start, i + p - start), p)
            i += 1
    return sorted((s, k, p) for (s, k), p in found.items())


def repetitive(seed):
    rng = np.random.default_rng(seed)
    words = []
    while len(words) < rng.integers(1, 400):
        piece = list(rng.choice(list("abcde")[:int(rng.integers(1, 6))], int(rng.integers(1, 60))))
        words += piece * int(rng.integers(1, 5)) + piece[:int(rng.integers(0, len(piece)))]
    return words


def test_cover_reaches_every_difference():
    assert {(a - b) % pr.CYCLE for a in pr.COVER for b in pr.COVER} == set(range(pr.CYCLE))


@pytest.mark.parametrize("seed", range(40))
def test_extensions_match_a_direct_comparison(seed):
    words = repetitive(seed)
    numbers = np.array([*map(ord, words), -1])
    rng = np.random.default_rng(seed)
    i, j = rng.integers(0, len(words), (2, 300))
    i, j = i[i != j], j[i != j]
    want = [next(t for t in range(len(words) + 1) if numbers[a + t] != numbers[b + t]) for a, b in zip(i, j)]
    assert list(pr.Extensions(numbers)(i, j)) == want


def test_runs_match_plain_search_and_rest_lacks_the_repeats(spark):
    texts = [None, "", " \n\t\r", "a", "a " * 11, "a\x0b" * 12, "é\x1fb é\x1fb " * 6, ("x" * 4000 + " y z ") * 5]
    texts += [" ".join(repetitive(s)) for s in range(100, 220)]
    texts += [" ".join(map(str, range(3000))), " ".join(map(str, [*range(2500)] * 3)), texts[9], "ab " * 70_000]
    docs = spark.createDataFrame([(None if i % 5 else 7, i, t, "z") for i, t in enumerate(texts)],
                                 "doc_id long, at int, text string, runs string").repartition(3)
    rows = pr.periodic_runs(docs).collect()
    assert sorted(r["at"] for r in rows) == list(range(len(texts)))
    for row in rows:
        words = [w.decode() for w in (texts[row["at"]] or "").encode().split()]
        runs = [(0, len(words), 1)] if len(words) == 70_000 else plain(words)
        assert [tuple(r) for r in row["runs"]] == runs, row["at"]
        gone = {i for s, k, p in runs for i in range(s + p, s + k)}
        assert row["rest"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_nothing(spark):
    assert pr.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
