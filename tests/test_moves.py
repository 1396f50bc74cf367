"""Moving the page store into one folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same
from slipyard import schemas
from slipyard.functions.paths import file_name
from slipyard.plans import moves
from slipyard.sources import tables


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_moved_pages_match_sql(spark, where, tmp_path):
    d, target = data_dir(where), str(tmp_path / "t")
    out = moves.move_page_store(spark, d, target)
    full = out.where("status = 'moved'").select("storage_path").collect()
    assert full and all(r[0].startswith(f"{target}/pages/") for r in full)
    new = F.when(F.col("status") == "moved", file_name("storage_path")).otherwise(F.col("storage_path"))
    assert assert_same(out.withColumn("storage_path", new), d, moves.MOVED_PAGES_SQL)


def made_up_store(spark):
    when = dt.datetime(2024, 1, 1)
    files = [("/a/1.jpg", b"one"), ("/b/1.jpg", b"one"), ("/a/2.jpg", b"two"), ("/b/2.jpg", b"other"),
             ("/a/3.jpg", b""), ("/b/unnamed.jpg", b"x"), ("/b/", b"y")]
    rows = [("p1", "n", 0, "/b/1.jpg"), ("p1", "n", 0, "/b/1.jpg"), ("p2", "n", 1, "/a/2.jpg"), ("p3", "m", None, "/a/3.jpg"),
            ("p4", "m", 1, "/a/4.jpg"), ("p5", "m", 2, "/b/")]
    return (spark.createDataFrame(rows, schemas.ATTACHMENTS),
            spark.createDataFrame([(p, when, len(c), c) for p, c in files], schemas.PAGE_FILES))


def contents(folder):
    out = {}
    for name in os.listdir(folder):
        if name.endswith(".jpg"):
            with open(os.path.join(folder, name), "rb") as f:
                out[name] = f.read()
    return out


def test_every_file_is_copied_once_and_a_second_run_mends_only_what_differs(spark, tmp_path):
    rows, files = made_up_store(spark)
    target = str(tmp_path / "t")
    first = sorted(moves.move(spark, rows, files, target).collect())
    assert [(r["attachment_id"], r["status"]) for r in first] == [
        ("p1", "moved"), ("p2", "conflict"), ("p3", "moved"), ("p4", "missing"), ("p5", "conflict")]
    expected = {"1.jpg": b"one", "3.jpg": b"", "unnamed.jpg": b"x"}
    assert contents(f"{target}/pages") == expected
    refused = spark.read.parquet(f"{target}/not_copied").collect()
    assert {r["storage_path"] for r in refused} == {"/a/2.jpg", "/b/2.jpg", "/b/"}
    corrected = {r["attachment_id"]: tuple(r) for r in tables.scan_attachments(spark, target).collect()}
    assert corrected["p1"] == ("p1", "n", 0, f"{target}/pages/1.jpg")
    assert corrected["p2"] == ("p2", "n", 1, "/a/2.jpg")

    # As if the first run had stopped while it wrote one file, before it wrote another.
    with open(f"{target}/pages/1.jpg", "wb") as f:
        f.write(b"on")
    os.remove(f"{target}/pages/3.jpg")
    kept = os.stat(f"{target}/pages/unnamed.jpg").st_mtime_ns
    assert sorted(moves.move(spark, rows, files, target).collect()) == first
    assert contents(f"{target}/pages") == expected
    assert os.stat(f"{target}/pages/unnamed.jpg").st_mtime_ns == kept
    assert tables.scan_attachments(spark, target).count() == 5


def test_no_row_is_corrected_while_a_copy_fails(spark, tmp_path):
    rows, files = made_up_store(spark)
    target = str(tmp_path / "t")
    os.makedirs(f"{target}/pages/1.jpg")
    with pytest.raises(OSError, match="1.jpg"):
        moves.move(spark, rows, files, target)
    assert sorted(os.listdir(target)) == ["pages"] and "3.jpg" in os.listdir(f"{target}/pages")
