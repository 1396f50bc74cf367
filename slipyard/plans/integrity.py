"""Integrity and data-quality jobs over notes, attachment rows and the page store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipyard import schemas
from slipyard.functions.text import canonical_name
from slipyard.operators import integrity as ops
from slipyard.session import stored, work_dir
from slipyard.sources import sinks, tables


def recover_page_index(spark: SparkSession, tables_dir: str,
                       out_path: str | None = None) -> DataFrame:
    """Fill missing page indexes from file names, write the repaired table, return it."""
    repaired = ops.recover_page_index(tables.scan_attachments(spark, tables_dir))
    path = out_path or work_dir(spark, "repaired-attachments")
    repaired.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("attachment_id", "note_id", "storage_path",
                                           "page_index", "recovered")


def missing_page_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachment rows whose page file is absent from the store."""
    return ops.missing_page_files(tables.scan_attachments(spark, tables_dir),
                                  tables.scan_page_files(spark, tables_dir))


def orphan_page_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files that no attachment row references."""
    return ops.orphan_page_files(tables.scan_page_files(spark, tables_dir),
                                 tables.scan_attachments(spark, tables_dir),
                                 tables.scan_notes(spark, tables_dir))


def orphan_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachment rows whose note does not exist."""
    return ops.orphan_attachments(tables.scan_attachments(spark, tables_dir),
                                  tables.scan_notes(spark, tables_dir))


def damaged_page_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files that cannot be a complete JPEG."""
    return ops.damaged_page_files(tables.scan_page_files(spark, tables_dir))


def duplicate_page_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding the same bytes as another file."""
    return ops.duplicate_page_images(tables.scan_page_files(spark, tables_dir))


def page_index_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes whose page indexes are not exactly 0 to n-1."""
    return ops.page_index_gaps(tables.scan_attachments(spark, tables_dir))


def note_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status per stored note."""
    return ops.note_integrity(tables.scan_notes(spark, tables_dir),
                              tables.scan_attachments(spark, tables_dir),
                              tables.scan_page_files(spark, tables_dir))


def repair_missing_attachments(spark: SparkSession, tables_dir: str,
                               attachments_path: str | None = None) -> DataFrame:
    """Add rows for stored files of known notes that have none; returns the rows added.

    They go into the attachment table at ``attachments_path``, which starts as a copy of the
    stored one if it doesn't exist.  Running it again on that table adds and returns nothing.
    """
    path = attachments_path or work_dir(spark, "repaired-attachment-rows")
    if not sinks.table_exists(spark, path):
        tables.scan_attachments(spark, tables_dir).write.parquet(path)
    return _append_missing(spark, path, tables_dir)


def _append_missing(spark: SparkSession, attachments_path: str, tables_dir: str) -> DataFrame:
    current = tables.read_table(spark, attachments_path, schemas.ATTACHMENTS)
    rows = stored(ops.rebuild_missing_attachments(tables.scan_page_files(spark, tables_dir), current,
                                                  tables.scan_notes(spark, tables_dir)), "rebuilt-attachments")
    if not rows.isEmpty():
        sinks.append(rows, attachments_path)
    return rows


def append_missing_attachments(spark: SparkSession, attachments_path: str,
                               tables_dir: str) -> int:
    """Append the rebuilt rows to the attachment table at ``attachments_path``.

    The rows are computed against that same table, so running it again adds
    nothing.  Returns the number of rows appended.
    """
    return _append_missing(spark, attachments_path, tables_dir).count()


def unsaved_submission_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos whose submission never arrived."""
    return ops.unsaved_photos(tables.scan_submission_photos(spark, tables_dir),
                              tables.scan_submissions(spark, tables_dir))


def number_captured_pages(spark: SparkSession, tables_dir: str,
                          blocks: int | None = None) -> DataFrame:
    """Photos numbered from 0 per submission in capture order."""
    return ops.number_captured_pages(tables.scan_submission_photos(spark, tables_dir), blocks)


def duplicate_note_saves(spark: SparkSession, tables_dir: str,
                         blocks: int | None = None) -> DataFrame:
    """Notes stored more than once by retried saves."""
    return ops.duplicate_note_saves(tables.scan_notes(spark, tables_dir), blocks=blocks)


def merge_retried_saves(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge notes that retried saves stored more than once; return the merged attachment rows.

    Writes ``<target>/bl_notes.parquet`` without the merged copies and
    ``<target>/bl_attachments.parquet`` with every page once, new tables beside the old ones.
    """
    target = target or work_dir(spark, "merged-notes")
    notes, kept_copies = tables.scan_notes(spark, tables_dir), f"{target}/copies"
    ops.duplicate_note_saves(notes).write.parquet(kept_copies)
    copies = spark.read.parquet(kept_copies)
    notes.join(copies.where("not keep"), "note_id", "left_anti").write.parquet(tables.table_path(target, "bl_notes"))
    rows = ops.merge_note_copies(notes, tables.scan_attachments(spark, tables_dir),
                                 tables.scan_page_files(spark, tables_dir), copies)
    rows.write.parquet(tables.table_path(target, "bl_attachments"))
    return tables.scan_attachments(spark, target).select("attachment_id", "note_id", "page_index", "storage_path")


def note_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note numbers held by several notes, compared lower-cased."""
    return ops.note_number_collisions(tables.scan_notes(spark, tables_dir))


def supplier_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored supplier names that differ only in case, accents, Unicode form or spacing.

    Notes are first counted per exact name (partial aggregation), so the
    canonicalisation runs once per distinct name, not once per note.  The
    variants of a form are then counted by a window over those distinct names,
    which scans the notes and runs the canonicalisation once, with one shuffle.
    """
    counts = (tables.scan_notes(spark, tables_dir).groupBy("supplier_name")
              .agg(F.count(F.lit(1)).alias("notes")))
    canon = counts.withColumn("canonical", canonical_name("supplier_name"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (canon.where(F.col("canonical").isNotNull()).withColumn("variants", variants)
            .where(F.col("variants") >= 2)
            .select("supplier_name", "canonical", "variants", "notes"))
