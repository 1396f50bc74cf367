"""Licence notices and phrases against a plain search of every block."""

import math
import re

import numpy as np
import pytest

from slipyard.llm import license_scan
from slipyard.llm.license_scan import NOTICES, Passage

PHRASES = [Passage("MIT License", "mit"), Passage("GNU General Public License", "gpl"), Passage("cc by", "cc-by")]


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, share):
    """All places and blocks, each phrase and notice compared with every stretch of words."""
    own = words(text)
    places = sorted((i, p.label) for p in PHRASES for i in range(len(own)) if own[i:i + len(p.words())] == p.words())
    found = set()
    for n in NOTICES:
        m, different = len(n.words()), set(n.words())
        for start in range(0, len(own), m):
            both = len(different & set(own[start:start + 2 * m]))
            if both >= math.ceil(share * len(different) - 1e-9):
                found.add((n.label, start, round(both / len(different), 9)))
    return len(own), places, found


def texts():
    rng = np.random.default_rng(5)
    filler = "the work of a license is free mit and public to any use in K İ söft cc by general gnu".split()
    made = [None, "", " \n\t ", "MIT License", "mit-license mit LICENSE mit license", "x" * 3000, "MİT License", "worK"]
    for i in range(60):
        notice = NOTICES[i % len(NOTICES)].text.upper().split() if i % 2 else NOTICES[i % len(NOTICES)].text.split()
        if i % 3 == 0:  # made-up damage: one word of the notice is another one
            notice[int(rng.integers(len(notice)))] = "söft"
        before, after = rng.choice(filler, int(rng.integers(0, 70))), rng.choice(filler, int(rng.integers(0, 30)))
        made.append("\n".join([*before, " ".join(notice), *after]))
    made.append(" ".join(rng.choice(filler, 40_000)))
    return [*made, made[10]]


@pytest.mark.parametrize("share", [0.9, 0.6])
def test_scan_finds_what_a_plain_search_finds(spark, share):
    made = texts()
    docs = spark.createDataFrame([(i if i % 9 else None, i, t, "z") for i, t in enumerate(made)],
                                 "doc_id long, at int, text string, notices string")
    rows = license_scan.scan(docs, PHRASES, share=share).collect()
    assert len(rows) == len(made)
    for row in rows:
        n, places, found = plain(made[row["at"]], share)
        assert row["n_words"] == n
        assert sorted((p["start"], p["label"]) for p in row["places"]) == places
        assert [p["start"] for p in row["places"]] == [p[0] for p in places]
        assert {(m["label"], m["start"], round(m["share"], 9)) for m in row["notices"]} == found


def test_scan_of_nothing(spark):
    assert license_scan.scan(spark.createDataFrame([], "doc_id long, text string"), PHRASES).count() == 0
