"""Plan shapes that matter at scale: what is read, where limits and filters apply."""

import re

import pytest

from conftest import data_dir
from slipyard.plans import capture, integrity, pages, reports, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", df._jdf.queryExecution().simpleString())


@pytest.mark.parametrize("job", [integrity.missing_page_files, integrity.orphan_page_files,
                                 reports.page_storage_by_supplier])
def test_path_checks_never_read_page_bytes(spark, job):
    schemas = _read_schemas(job(spark, data_dir("sf0.001")))
    assert schemas and not any("content" in s for s in schemas)


def test_top_k_per_supplier_is_limited_before_the_shuffle(spark):
    plan = _plan(search.latest_notes_per_supplier(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_search_reads_only_the_columns_it_needs(spark):
    df = search.search_notes(spark, data_dir("sf0.001"), supplier="a", number=None)
    for s in _read_schemas(df):
        assert "content" not in s
    assert "In(note_id" in _plan(df)


def test_reports_use_partial_aggregation_without_python(spark):
    for job in (reports.supplier_activity_monthly, reports.approx_pages_per_note_quantiles,
                reports.approx_distinct_suppliers_monthly):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "Python" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [capture.dedupe_captures, capture.assemble_capture_sessions, pages.read_page_blobs])
def test_page_bytes_are_not_sorted(spark, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan
    with_bytes = [line for line in plan.splitlines()
                  if re.search(r"(Sort|SortAggregate|Window) ?[\[(]", line) and re.search(r"\bcontent#", line)]
    assert not with_bytes


@pytest.mark.parametrize("job", [capture.abandoned_captures, capture.assemble_capture_sessions, capture.capture_session_stats,
                                 ])
def test_replay_never_reads_the_rest_of_a_session_again_for_every_event(spark, job):
    for blocks in (1, 4):
        plan = _plan(job(spark, data_dir("sf0.001"), blocks))
        assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
