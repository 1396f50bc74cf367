import datetime as dt

import pytest
from pyspark.sql import functions as F

from slipyard.operators.ordered import range_blocks
from slipyard.sources import tables


def test_a_column_of_another_type_fails_the_read(spark, tmp_path):
    # A notes table made up for the test, with note_id stored as an integer.
    folder = tmp_path / "bad"
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(1, "BL-1", "Acme", dt.date(2024, 1, 1), t)],
                          "note_id int, note_number string, supplier_name string, "
                          "received_on date, entered_at timestamp") \
        .write.parquet(str(folder / "bl_notes.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="note_id"):
        tables.scan_notes(spark, str(folder))


def test_a_missing_column_fails_the_read(spark, tmp_path):
    # An attachment table made up for the test, without its page_index column.
    folder = tmp_path / "bad"
    spark.createDataFrame([("a", "n", "/p/n_0_a.jpg")],
                          "attachment_id string, note_id string, storage_path string") \
        .write.parquet(str(folder / "bl_attachments.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="page_index"):
        tables.scan_attachments(spark, str(folder))


def test_blocks_spread_a_dominant_key(spark):
    # One key holds 90% of the rows; the blocks must split it evenly.
    rows = [(0, i) for i in range(9000)] + [(k, i) for k in range(1, 101) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, o int")
    blocked = range_blocks(df, ["k"], ["o"], 16)
    sizes = [r.n for r in blocked.where(F.col("k") == 0).groupBy("_block")
             .agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) >= 12
    assert max(sizes) <= 2 * len(rows) / 16
