"""Hashing tokens: long words and texts are never cut inside a word."""

import numpy as np
import pytest

from slipyard.llm import tokens


@pytest.mark.parametrize("gap", [" ", "\t", "\n", "\r", "\x0b", "\x0c"])
def test_words_of_any_length_are_one_token(gap):
    long = "x" * (3 << 20)
    texts = ["a b", long, f"{long}{gap}b{gap}{long}", gap.join(["ab", "cde"] * 400_000), None]
    count, hashes = np.zeros(len(texts), int), {}
    for chunk in tokens.tokenize(texts, words=True):
        np.add.at(count, chunk.owner, 1)
        for owner, value in zip(chunk.owner, chunk.hashes()):
            hashes.setdefault(int(owner), set()).add(int(value))
    assert count.tolist() == [2, 1, 3, 800_000, 0]
    assert hashes[1] < hashes[2] and len(hashes[2]) == len(hashes[3]) == 2
