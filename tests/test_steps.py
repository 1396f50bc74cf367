import pytest

from conftest import data_dir
from oracle import assert_same
from slipyard.plans import result_sql, steps

NAMES = ["trim_fields", "require_fields", "require_pages", "default_received_on", "assign_ids",
         "storage_path", "filter_supplier", "filter_note_number", "filter_notes", "latest_notes",
         "project_notes", "attachments_for_notes", "result_count", "page_count", "note_label",
         "page_state"]


def test_notes_with_pages_is_the_search(spark):
    d = data_dir("sf0.01")
    assert_same(steps.notes_with_pages(spark, d), d, result_sql("search_notes"))


def test_appends_skip_rows_already_stored(spark, tmp_path):
    d = data_dir("sf0.001")
    notes = str(tmp_path / "notes")
    first = steps.append_notes(spark, d, notes).count()
    assert steps.append_notes(spark, d, notes).count() == first > 0
    rows = str(tmp_path / "attachments")
    first = steps.append_attachments(spark, d, rows).count()
    assert steps.append_attachments(spark, d, rows).count() == first > 0
