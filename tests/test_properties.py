import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slipyard import schemas
from slipyard.functions.text import WHITESPACE, strip_ws
from slipyard.operators import renames as rename_ops
from slipyard.operators.graph import connected_components
from slipyard.operators.ordered import ordered_scan, range_blocks

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture,
                                       HealthCheck.too_slow])

text = st.text(alphabet=st.sampled_from(list(WHITESPACE) + ["a", "\u00c9", "\u200b", "-"]),
               max_size=8)


@SLOW
@given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=30))
def test_strip_equals_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.s for r in df.select(strip_ws("v").alias("s")).collect()]
    assert got == [None if v is None else v.strip() for v in values]


events = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.booleans(),
                            st.one_of(st.none(), st.integers(0, 9))),
                  min_size=1, max_size=60, unique_by=lambda e: (e[0], e[1]))


@SLOW
@given(events, st.integers(1, 12))
def test_ordered_scan_equals_python_scan(spark, rows, blocks):
    df = spark.createDataFrame(rows, "k int, o int, flag boolean, v int")
    blocked = range_blocks(df, ["k"], ["o"], blocks)
    got = ordered_scan(blocked, ["k"], ["o"], counts={"c": F.col("flag")},
                       lasts={"l": F.col("v")}, firsts={"f": F.col("v")})
    got = sorted((r.k, r.o, r.c, r.l, r.f) for r in got.collect())
    exp = []
    for k in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for i, (_, o, _, _) in enumerate(grp):
            before, after = grp[:i], grp[i + 1:]
            c = sum(1 for r in before if r[2])
            last = next((r[3] for r in reversed(before) if r[3] is not None), None)
            first = next((r[3] for r in after if r[3] is not None), None)
            exp.append((k, o, c, last, first))
    assert got == sorted(exp)


names = st.sampled_from(["Acme", "ACME", "Acmé", " Acme ", "Beta", "   ", None])


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["n1", "n2", "n3", "ghost"]), names,
                          st.integers(0, 3)), max_size=25))
def test_batch_renames_equal_applying_requests_in_order(spark, reqs):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    d = dt.date(2024, 1, 1)
    stored = {"n1": "Acme", "n2": "Beta", "n3": "Gamma"}
    notes = spark.createDataFrame([(k, "BL", v, d, t0) for k, v in stored.items()],
                                  schemas.NOTES)
    rows = [(i, n, name, t0 + dt.timedelta(minutes=m)) for i, (n, name, m) in enumerate(reqs)]
    requests = spark.createDataFrame(rows, schemas.RENAME_REQUESTS)
    current = dict(stored)
    for _, n, name, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        new = (name or "").strip()
        if n in current and new and new != current[n]:
            current[n] = new
    got = {r.note_id: r.supplier_name
           for r in rename_ops.apply_supplier_renames(notes, requests).collect()}
    assert got == current


actions = st.lists(st.sampled_from(["add", "add", "add", "clear", "save", "save_blank",
                                    "add_empty"]), min_size=1, max_size=25)


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges if None not in e for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: min(group) for group in members.values() for n in group}


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("abcdefghij")),
                          st.sampled_from("abcdefghij")), min_size=1, max_size=25))
def test_components_equal_union_find(spark, edges):
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find_components(edges)
