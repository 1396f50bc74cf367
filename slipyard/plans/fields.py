"""Checking typed note fields against what the scanned pages say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipyard.operators import fields as ops
from slipyard.plans.pages import arrow_batch_rows
from slipyard.session import work_dir
from slipyard.sources import tables


def extract_note_fields(spark: SparkSession, tables_dir: str,
                        reader: ops.TextReaderFactory | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Per stored note: number and date read from its pages, and whether they match.

    Page text is read once per stored file and kept in a table, so an
    expensive reader (OCR) never runs twice for the same page.
    """
    files = tables.scan_page_files(spark, tables_dir)
    path = out_path or work_dir(spark, "page-text")
    with arrow_batch_rows(spark):
        ops.read_page_text(files, reader).write.mode("overwrite").parquet(path)
    texts = spark.read.schema(ops.PAGE_TEXT).parquet(path)
    return ops.note_fields(tables.scan_notes(spark, tables_dir),
                           tables.scan_attachments(spark, tables_dir), texts)
