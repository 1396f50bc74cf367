import json
import os

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from oracle import assert_same
from slipyard.operators import pages as page_ops
from slipyard.plans import pages, result_sql

JOBS = {
    "read_page_blobs": pages.read_page_blobs,
    "check_page_images": pages.check_page_images,
    "view_search_pages": pages.view_search_pages,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, sf):
    d = data_dir(sf)
    assert_same(JOBS[name](spark, d), d, result_sql(name))


def test_view_search_pages_has_rows_with_a_broad_search(spark):
    d = data_dir("sf0.01")
    df = pages.view_search_pages(spark, d, supplier="a", number=None, limit=50)
    got = df.collect()
    assert len(got) > 50
    assert {r.page_state for r in got} <= {"single", "multiple"}


def test_write_then_read_round_trip(spark, tmp_path):
    d = data_dir("sf0.001")
    root = str(tmp_path / "store")
    manifest = pages.write_page_blobs(spark, d, root).collect()
    src = pq.read_table(f"{d}/bl_page_files.parquet").to_pylist()
    assert len(manifest) == len(src)
    assert all(m.error is None for m in manifest)
    by_name = {r["storage_path"].rsplit("/", 1)[1]: r for r in src}
    for m in manifest:
        name = m.storage_path.rsplit("/", 1)[1]
        with open(m.storage_path, "rb") as f:
            assert f.read() == by_name[name]["content"]
        assert m.size == by_name[name]["length"]
    again = pages.write_page_blobs(spark, d, root).collect()
    assert sorted(again) == sorted(manifest)
    assert len(os.listdir(root)) == len(src)


def test_load_page_images_keeps_empty_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "p1.jpg").write_bytes(b"\xff\xd8\xff\x00\xff\xd9")
    (folder / "p2.jpg").write_bytes(b"")
    got = {r.file_name: r for r in pages.load_page_images(spark, str(folder)).collect()}
    assert set(got) == {"p1.jpg", "p2.jpg"}
    assert got["p2.jpg"].length == 0 and got["p2.jpg"].content == b""
    assert got["p1.jpg"].content == b"\xff\xd8\xff\x00\xff\xd9"


def test_analyzer_failure_keeps_the_page(spark):
    # Page bytes made up for the test: one tiny JPEG header, one corrupt page.
    df = spark.createDataFrame([("a", b"\xff\xd8\xff\xc0\x00\x11\x08\x00\x10\x00\x20\x03\xff\xd9"),
                                ("b", b"boom")], "storage_path string, content binary")

    def flaky():
        def analyze(data):
            if data == b"boom":
                raise RuntimeError("service unavailable")
            return page_ops.jpeg_structure(data)
        return analyze

    got = {r.storage_path: r for r in page_ops.analyze_pages(df, flaky).collect()}
    assert got["a"].analysis_ok and json.loads(got["a"].findings)["width"] == 32
    assert not got["b"].analysis_ok and "service unavailable" in got["b"].error


def test_analyze_page_layout_covers_every_file(spark):
    d = data_dir("sf0.001")
    out = pages.analyze_page_layout(spark, d)
    n = pq.read_metadata(f"{d}/bl_page_files.parquet").num_rows
    rows = out.collect()
    assert len(rows) == n and all(r.findings for r in rows)
