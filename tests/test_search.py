import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from slipyard.operators import search as ops
from slipyard.plans import result_sql
from slipyard.plans import search
from slipyard import schemas

JOBS = {
    "scan_notes": search.scan_notes,
    "scan_attachments": search.scan_attachments,
    "search_notes": search.search_notes,
    "count_search_matches": search.count_search_matches,
    "filter_notes_export": search.filter_notes_export,
    "collect_page_paths": search.collect_page_paths,
    "notes_without_pages": search.notes_without_pages,
    "note_page_summary": search.note_page_summary,
    "number_stored_pages": search.number_stored_pages,
    "latest_notes_per_supplier": search.latest_notes_per_supplier,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, name, sf):
    from conftest import data_dir
    d = data_dir(sf)
    assert_same(JOBS[name](spark, d), d, result_sql(name))


def data_dir_of(sf):
    from conftest import data_dir
    return data_dir(sf)


def _notes(spark, rows):
    return spark.createDataFrame(rows, schemas.NOTES)


def _ts(h):
    return dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)


def test_filter_case_accents_and_wildcards(spark):
    d = dt.date(2024, 1, 1)
    notes = _notes(spark, [
        ("a", "BL-1", "Société", d, _ts(1)),
        ("b", "BL-2", "abc", d, _ts(2)),
        ("c", "BL-3", None, d, _ts(3)),
        ("d", "BL-4", "Société", d, _ts(4)),  # decomposed accents
    ])
    ids = lambda df: sorted(r.note_id for r in df.collect())
    assert ids(ops.filter_notes(notes, "SOCIÉTÉ")) == ["a"]
    assert ids(ops.filter_notes(notes, "societe")) == []
    assert ids(ops.filter_notes(notes, "a_c")) == ["b"]
    assert ids(ops.filter_notes(notes, "a%c")) == ["b"]
    assert ids(ops.filter_notes(notes, "a_c", literal=True)) == []
    assert ids(ops.filter_notes(notes, "  ")) == ["a", "b", "c", "d"]
    assert ids(ops.filter_notes(notes, None, "\tbl-3 ")) == ["c"]


def test_limit_and_tie_break(spark):
    d = dt.date(2024, 1, 1)
    rows = [(f"n{i:03d}", f"BL-{i}", "Acme", d, _ts(1)) for i in range(51)]
    notes = _notes(spark, rows)
    att = spark.createDataFrame([], schemas.ATTACHMENTS)
    out = ops.search_notes(notes, att, "acme", None, limit=50).orderBy("rank").collect()
    assert len(out) == 50
    assert [r.note_id for r in out[:2]] == ["n000", "n001"]
    assert out[0].page_paths == [] and out[0].page_count == 0
    cnt = ops.count_search_matches(notes, "acme", None, 50).collect()[0]
    assert (cnt.matched, cnt.returned) == (51, 50)


def test_page_order_numbers_not_text(spark):
    rows = [(f"p{i}", "n1", None if i % 2 else i, f"/r/n1_{i}_p{i}.jpg") for i in range(12)]
    rows.append(("x", "ghost", 0, "/r/ghost_0_x.jpg"))
    att = spark.createDataFrame(rows, schemas.ATTACHMENTS)
    d = dt.date(2024, 1, 1)
    notes = _notes(spark, [("n1", "BL-1", "Acme", d, _ts(1))])
    out = ops.search_notes(notes, att, None, None, limit=50).collect()
    assert len(out) == 1
    assert out[0].page_paths == [f"/r/n1_{i}_p{i}.jpg" for i in range(12)]
    numbered = ops.number_pages(att).where(F.col("note_id") == "n1").orderBy("page_number")
    assert [r.attachment_id for r in numbered.collect()] == [f"p{i}" for i in range(12)]


def test_lazy_search_plan_is_a_top_k_without_python(spark, sf001):
    from slipyard.sources import tables
    df = ops.search_notes(tables.scan_notes(spark, sf001), tables.scan_attachments(spark, sf001),
                          "primeurs", "bl-2024", 50)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan
    assert "Python" not in plan


def test_search_job_pushes_note_ids_into_the_attachment_scan(spark, sf001):
    df = search.search_notes(spark, sf001, supplier=None, number=None)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(note_id" in plan
    assert "CartesianProduct" not in plan and "Python" not in plan


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lazy_and_collected_searches_agree(spark, sf):
    from slipyard.sources import tables
    d = data_dir_of(sf)
    for terms in (("primeurs", "bl-2024"), ("a", None), (None, None)):
        args = (tables.scan_notes(spark, d), tables.scan_attachments(spark, d), *terms, 50)
        lazy = sorted(map(tuple, ops.search_notes(*args).collect()))
        top = sorted(map(tuple, ops.search_notes(*args, collect_top=True).collect()))
        assert lazy == top


def test_backslash_term_is_rejected_as_a_pattern_and_matched_literally(spark):
    d = dt.date(2024, 1, 1)
    notes = _notes(spark, [("a", "BL-1", "a\\b", d, _ts(1)), ("b", "BL-2", "ab", d, _ts(2))])
    with pytest.raises(Exception):
        ops.filter_notes(notes, "a\\b").collect()
    assert [r.note_id for r in ops.filter_notes(notes, "a\\b", literal=True).collect()] == ["a"]
