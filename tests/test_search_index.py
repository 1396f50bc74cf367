"""Searching by index against searching all notes."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same
from slipyard.operators import search as ops
from slipyard.plans import result_sql, search_index
from slipyard.sources import tables

TERMS = [("primeurs", "bl-2024"), ("Société", None), (None, "0001"), (None, "n°"), ("a", "7"), ("s_c%t", " "), ("%", None), (None, None),
         ("é", "%1%2"), (None, r"\_"), ("no such name", None), (None, "2024/"), ("les primeurs de la", None)]


@pytest.fixture(scope="module")
def index(spark, sf01, tmp_path_factory):
    """Built from two batches, the first of which is sent twice."""
    path = str(tmp_path_factory.mktemp("index"))
    notes, rows = tables.scan_notes(spark, sf01), tables.scan_attachments(spark, sf01)
    first = F.crc32("note_id") % 3 == 0
    for batch, part in (("1", first), ("1", first), ("2", ~first)):
        search_index.extend(notes.where(part), rows.where(part), path, batch)
    return path


@pytest.mark.parametrize("supplier, number", TERMS)
def test_index_finds_what_a_scan_finds(spark, sf01, index, supplier, number):
    plain = ops.search_notes(tables.scan_notes(spark, sf01), tables.scan_attachments(spark, sf01), supplier, number)
    assert sorted(search_index.search(spark, index, supplier, number).collect()) == sorted(plain.collect())


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_indexed_search_matches_sql(spark, where):
    d = data_dir(where)
    assert_same(search_index.search_notes_indexed(spark, d), d, result_sql("search_notes"))


def rows_scanned(df):
    """Rows that the scans of a finished query gave out, after skipping row groups."""
    df.collect()
    found, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif name == "FileSourceScanExec":
            found += plan.metrics().apply("numOutputRows").value()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return found


def test_a_search_reads_few_rows(spark, sf01, tmp_path):
    notes, rows = tables.scan_notes(spark, sf01), tables.scan_attachments(spark, sf01)
    block = "parquet.block.size"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(block, "4096")
    conf.set("parquet.page.size.row.check.min", "10")
    try:
        search_index.extend(notes, rows, str(tmp_path), "1")
    finally:
        conf.unset(block)
        conf.unset("parquet.page.size.row.check.min")
    number = notes.orderBy("note_id").first()["note_number"]
    found = search_index.find_notes(spark, str(tmp_path), None, number)
    assert 0 < rows_scanned(found) < notes.count() / 3
    # Ids from all over the table, more than Spark would turn into single comparisons by itself.
    ids = [r["note_id"] for r in rows.select("note_id").distinct().orderBy(F.crc32("note_id")).limit(12).collect()]
    pages = spark.read.parquet(f"{tmp_path}/attachments").where(F.col("note_id").isin(ids))
    assert 0 < rows_scanned(pages) < rows.count() / 3
