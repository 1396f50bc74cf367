"""Saves whose page files fail, their retry, the view of saved pages, and merging repeated saves."""

import datetime as dt
import os

import pytest

from conftest import data_dir
from oracle import assert_same
from slipyard import schemas
from slipyard.plans import integrity, result_sql, saves
from slipyard.sources import tables


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_saved_pages_match_sql(spark, where):
    d = data_dir(where)
    assert assert_same(saves.save_search_view(spark, d), d, result_sql("save_search_view"))


def made_up_submissions(spark):
    when = dt.datetime(2024, 1, 1)
    subs = spark.createDataFrame([(k, f" {k} ", "Primeurs", None, when) for k in ("k1", "k2", "k3")]
                                 + [("k4", "4", " ", None, when), ("k5", "5", "Acme", None, when)], schemas.SUBMISSIONS)
    photos = [("k1", 1, b"a"), ("k1", 2, b"b"), ("k1", 2, b"b"), ("k2", 7, b""), ("k3", 2, b"c"), ("k3", 9, b"d"), ("k4", 1, b"e")]
    return subs, spark.createDataFrame(photos, schemas.SUBMISSION_PHOTOS)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_merged_notes_match_sql_and_merge_only_once(spark, where, tmp_path):
    d, once, twice = data_dir(where), str(tmp_path / "once"), str(tmp_path / "twice")
    assert assert_same(integrity.merge_retried_saves(spark, d, once), d, result_sql("merge_retried_saves"))
    notes = tables.scan_notes(spark, once)
    assert notes.count() < tables.scan_notes(spark, d).count()
    os.symlink(tables.table_path(d, "bl_page_files"), tables.table_path(once, "bl_page_files"))
    again = integrity.merge_retried_saves(spark, once, twice)
    assert sorted(again.collect()) == sorted(tables.scan_attachments(spark, once).select(again.columns).collect())
    assert sorted(tables.scan_notes(spark, twice).collect()) == sorted(notes.collect())
