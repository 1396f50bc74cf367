"""Spelling variants against a comparison of all pairs of words."""

import collections
import re

import numpy as np
import pytest

from slipyard.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def plain(count):
    out = {}
    for w, n in count.items():
        near = sorted((-count[o], o) for o in count if one_edit(w, o))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[w] = [form, w, n, len(near), count[form] if form else None]
    for w, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(r) for w, r in out.items()}


def made_up_texts():
    rng = np.random.default_rng(3)
    letters = list("aabÉéÿ")
    words = ["".join(rng.choice(letters, int(rng.integers(4, 8)))) for _ in range(500)] + ["q" * 9000, "q" * 8999]
    share = 1 / np.arange(1, len(words) + 1)
    return [" ".join(rng.choice(words, 200, p=share / share.sum())) + " Aabba,AABBA1aabbb\n" + words[-1] + "." + words[-2]
            for _ in range(40)] + [None, "", "--", "aaaaa"]


def test_count_and_variants_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(None if i % 5 else 1, t, "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, word string")
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    count = collections.Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    got = {r["word"]: tuple(r)[1:] for r in spelling.variants(spelling.count_words(docs)).collect()}
    assert got == plain(count)
    assert max(r[3] for r in got.values()) > 3 and any(r[1] != (r[0] or w) for w, r in got.items())


@pytest.mark.parametrize("block", [3, 40])
def test_split_groups_find_the_same(spark, block):
    rng = np.random.default_rng(4)
    count = {"".join(rng.choice(list("ab"), int(rng.integers(5, 9)))): int(rng.integers(1, 50)) for _ in range(400)}
    words = spark.createDataFrame(list(count.items()), "word string, n long")
    got = {r["word"]: (r["near"], r["form"], r["form_n"]) for r in spelling.near_words(words, block).collect()}
    for w in count:
        near = sorted((-count[o], o) for o in count if one_edit(w, o))
        assert got.get(w) == ((len(near), near[0][1], -near[0][0]) if near else None)


def test_variants_of_nothing(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
