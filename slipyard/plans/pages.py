"""Page-image jobs: fetch, write, take in, check, analyse and display pages."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipyard.functions.paths import file_name
from slipyard.operators import pages as page_ops
from slipyard.operators import search as search_ops
from slipyard.plans.search import LIMIT, NUMBER_TERM, SUPPLIER_TERM
from slipyard.session import work_dir
from slipyard.sources import blobs, landing, tables

# Rows per Arrow batch when page bytes cross to Python: page images are large,
# so batches are kept far below Spark's default of 10,000 rows.
PAGE_BATCH_ROWS = 256


@contextlib.contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int = PAGE_BATCH_ROWS):
    """Run the enclosed actions with at most ``rows`` rows per Arrow batch."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def read_page_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every attachment's file from the page store, with a per-file error."""
    return blobs.read_page_blobs(tables.scan_attachments(spark, tables_dir),
                                 tables.scan_page_files(spark, tables_dir))


def write_page_blobs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every stored page to ``<root>/<file name>``, overwriting; return the manifest.

    The manifest is written once to a table and read back, so evaluating the
    result again does not write the files again.
    """
    root = (root or work_dir(spark, "page-store")).rstrip("/")
    files = tables.scan_page_files(spark, tables_dir)
    pages = files.select(F.concat(F.lit(root + "/"), file_name("storage_path")).alias("target"),
                         "content")
    manifest_path = work_dir(spark, "page-store-manifest")
    with arrow_batch_rows(spark):
        blobs.write_page_blobs(pages).write.mode("overwrite").parquet(manifest_path)
    return spark.read.schema(blobs.MANIFEST).parquet(manifest_path)


def load_page_images(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file landed in ``folder``, empty files included: name, size, bytes."""
    landing.register(spark)
    df = spark.read.format(landing.FORMAT).load(folder)
    return df.select("file_name", "length", "content")


def view_search_pages(spark: SparkSession, tables_dir: str,
                      supplier: str | None = SUPPLIER_TERM,
                      number: str | None = NUMBER_TERM, limit: int = LIMIT) -> DataFrame:
    """Every page of the notes a search returns, numbered and labelled, with its bytes.

    The search keeps at most ``limit`` notes, so their ids and then their page
    paths are passed to the scans as literal lists; only those pages are
    looked up in the page store.  A missing file gives NULL content and an
    error on its own row.
    """
    notes = tables.scan_notes(spark, tables_dir)
    attachments = tables.scan_attachments(spark, tables_dir)
    ranked = search_ops.top_notes(notes, supplier, number, limit)
    ids = [r.note_id for r in ranked.select("note_id").collect()]
    pages = attachments.where(F.col("note_id").isin(ids))
    numbered = search_ops.number_pages(pages, blocks=1)
    counts = pages.groupBy("note_id").agg(F.count(F.lit(1)).alias("_n"))
    files = blobs.lookup_files(tables.scan_page_files(spark, tables_dir), pages)
    files = files.select("storage_path", "content", F.lit(True).alias("_found"))
    out = (numbered.join(F.broadcast(counts), "note_id", "inner")
           .join(files, "storage_path", "left"))
    return out.select(
        "note_id", "page_number", "page_label", "storage_path", "content",
        F.when(F.col("_found").isNull(), F.lit(blobs.FILE_MISSING)).alias("error"),
        F.when(F.col("_n") == 1, F.lit("single")).otherwise(F.lit("multiple")).alias("page_state"),
    )


def check_page_images(spark: SparkSession, tables_dir: str,
                      analyzer: page_ops.AnalyzerFactory | None = None) -> DataFrame:
    """The page check on every stored file; no page is dropped or altered.

    Without an analyzer the stand-in rule runs as native column expressions.
    With one, each page goes through it and a failure becomes a warning.
    """
    files = tables.scan_page_files(spark, tables_dir)
    if analyzer is None:
        checked = page_ops.check_pages(files.select("storage_path", "content"))
        return checked.select("storage_path", F.col("length_checked").alias("length"),
                              "analysis_ok", "warning", "content_unchanged")
    analysed = page_ops.analyze_pages(files, analyzer)
    return analysed.select("storage_path", "length", "analysis_ok",
                           F.col("error").alias("warning"),
                           F.lit(True).alias("content_unchanged"))


def analyze_page_layout(spark: SparkSession, tables_dir: str,
                        analyzer: page_ops.AnalyzerFactory | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Send every stored page to the analyzer and keep its findings per page.

    The findings are written to a table and read back, so that the analyzer
    runs once per page however often the result is used.
    """
    files = tables.scan_page_files(spark, tables_dir)
    path = out_path or work_dir(spark, "page-analysis")
    with arrow_batch_rows(spark):
        page_ops.analyze_pages(files, analyzer).write.mode("overwrite").parquet(path)
    return spark.read.schema(page_ops.ANALYSIS).parquet(path)
