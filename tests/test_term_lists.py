"""Search lists and name suggestions against comparisons of everything with everything."""

import datetime as dt
import unicodedata

import numpy as np
import pytest

from conftest import data_dir
from oracle import assert_same
from slipyard import schemas
from slipyard.operators import term_lists
from slipyard.plans import result_sql, search


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_search_list_matches_sql(spark, where):
    d = data_dir(where)
    assert assert_same(search.search_note_list(spark, d), d, result_sql("search_note_list"))


def test_wildcards_escapes_and_short_terms(spark):
    values = ["a%b", "a_b", "axxb", "ab", "a\\b", "B", "", "éa%b", "x" * 40, None]
    notes = spark.createDataFrame([(f"n{i}", v, "s", None, dt.datetime(2024, 1, 1 + i % 3)) for i, v in enumerate(values)],
                                  schemas.NOTES)
    want = {"a%b": ["a%b", "a_b", "axxb", "ab", "a\\b", "éa%b"], r"a\%b": ["a%b", "éa%b"], "a_b": ["a%b", "a_b", "a\\b", "éa%b"],
            r"a\_b": ["a_b"], r"a\\b": ["a\\b"], r"a\b": [], "b": [v for v in values if v and "b" in v.lower()], "%": values[:9],
            "_": [v for v in values if v], "b\\": [], "xxx%xx": ["x" * 40], "qqq": []}
    terms = spark.createDataFrame([("number", t) for t in want], "field string, term string")
    got = {}
    for r in term_lists.search_list(terms, notes).collect():
        got.setdefault(r["term"], []).append((r["rank"], r["note_id"], r["matches"]))
    for term, found in want.items():
        ids = sorted((f"n{i}" for i, v in enumerate(values) if v in found and v is not None), key=lambda n: (-(int(n[1:]) % 3), n))
        assert sorted(got[term]) == ([(i, n, len(ids)) for i, n in enumerate(ids, 1)] or [(0, None, 0)]), term


def form(name):
    letters = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return " ".join(letters.lower().split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_suggestions(typed, stored):
    count = {s: stored.count(s) for s in stored if s is not None}
    out = {}
    for t in {(t or "").strip() for t in typed} - {""}:
        best = min(((edits(form(t), form(s)), -n, s) for s, n in count.items()), default=(9,))
        out[t] = (best[2], best[0]) if best[0] <= 2 else (None, None)
    return out


def test_suggestions_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abÉe "), int(rng.integers(1, 9))))
    stored = [word() for _ in range(150)] + ["", " ", "a", None, "Société  Générale", "SOCIETE GENERALE", "SOCIETE GENERALE"]
    typed = [word() for _ in range(150)] + [" ", None, "q", "qq", "qqq", "societe generalle", "SociétéGénérale", "Sociéte Generale 12"]
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "supplier_name string")
    got = {r["supplier_name"]: (r["suggestion"], r["distance"]) for r in term_lists.suggest_names(frame(typed), frame(stored)).collect()}
    assert got == plain_suggestions(typed, stored)


def test_suggestions_on_stored_tables(spark):
    d = data_dir("sf0.001")
    names = lambda table: [r[0] for r in spark.read.parquet(f"{d}/{table}.parquet").select("supplier_name").collect()]
    got = {r["supplier_name"]: (r["suggestion"], r["distance"]) for r in search.suggest_known_suppliers(spark, d).collect()}
    assert got == plain_suggestions(names("bl_submissions"), names("bl_notes"))
