"""Saving submissions so that a failure touches only its own save, and finding them again.

Beside the tables of :mod:`slipyard.plans.ingest`, a target folder then holds:

* ``<target>/checks``: the page check of every photo, made before its file is written;
* ``<target>/unsaved``: the photos that the page store refused, bytes included, so that a
  retry needs nothing from the device that took them;
* ``<target>/saves``: what the first attempt of every save came to.

A failed save keeps its note and the pages that were written.  A retry writes the rest under
the same note, since ids derive from the submission.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipyard import schemas
from slipyard.functions.ids import attachment_id_for
from slipyard.functions.images import is_complete_jpeg
from slipyard.operators import search as search_ops
from slipyard.operators import submissions as subs_ops
from slipyard.plans import ingest
from slipyard.plans.pages import arrow_batch_rows
from slipyard.session import work_dir
from slipyard.sources import blobs, sinks, tables

CHECKS = "attachment_id string, analysis_ok boolean"
UNSAVED = ("submission_key string, capture_seq long, note_id string, page_index int, "
           "attachment_id string, storage_path string, content binary")
SAVES = "submission_key string, note_id string, pages long, refused long, first_status string, error string"
SUPPLIER = "primeurs"


def save(spark: SparkSession, submissions: DataFrame, photos: DataFrame, target: str,
         write: ingest.PageWriter | None = None) -> DataFrame:
    """Store every valid submission as a note entered when it was submitted, with checked pages.

    Returns one row per valid submission: submission_key, note_id, pages, refused (pages
    whose file could not be written), first_status ('saved' or 'failed') and error.  A save
    that ran before keeps its first outcome.
    """
    path = work_dir(spark, "outcomes")
    subs_ops.validate(submissions, photos, ingest.BATCH_DATE).where("status = 'accepted'").write.parquet(path)
    valid = spark.read.schema(ingest.OUTCOMES).parquet(path)
    entered = submissions.dropDuplicates(["submission_key"]).select(
        "submission_key", F.col("submitted_at").alias("entered_at"))
    ingest.store_notes(spark, valid.join(entered, "submission_key"), target)

    pages, content = ingest.pages_to_write(valid, photos, target)
    checks = photos.select(attachment_id_for("submission_key", "capture_seq").alias("attachment_id"),
                           is_complete_jpeg("content").alias("analysis_ok")).dropDuplicates(["attachment_id"])
    sinks.append_missing(spark, checks.join(pages.select("attachment_id"), "attachment_id", "left_semi"),
                 f"{target}/checks", CHECKS, "attachment_id")

    written, _ = ingest.store_pages(spark, pages, target, content, ingest.PHOTO_KEY, write)
    errors = written.where("error is not null").select("storage_path", "error")
    refused = pages.join(errors, "storage_path")
    with arrow_batch_rows(spark):
        sinks.append_missing(spark, refused.join(content, list(ingest.PHOTO_KEY)), f"{target}/unsaved", UNSAVED, "attachment_id")
    failed = refused.groupBy("submission_key").agg(F.count("*").alias("refused"), F.min("error").alias("reason"))
    lost = F.coalesce("refused", F.lit(0)).cast("long")
    report = valid.join(failed, "submission_key", "left").select(
        "submission_key", "note_id", F.col("page_count").cast("long").alias("pages"), lost.alias("refused"),
        F.when(lost > 0, "failed").otherwise("saved").alias("first_status"),
        F.when(lost > 0, F.format_string("%d of %d pages were not stored: %s", lost, "page_count", "reason")).alias("error"))
    sinks.append_missing(spark, report, f"{target}/saves", SAVES, "submission_key")
    return sinks.read_or_empty(spark, f"{target}/saves", SAVES).join(valid.select("submission_key"), "submission_key", "left_semi")


def waiting_photos(spark: SparkSession, target: str) -> DataFrame:
    """The refused photos that no retry has stored yet."""
    stored = sinks.read_or_empty(spark, ingest.target_paths(target)["attachments"], schemas.ATTACHMENTS)
    return sinks.read_or_empty(spark, f"{target}/unsaved", UNSAVED).join(
        stored.select("attachment_id"), "attachment_id", "left_anti")


def retry(spark: SparkSession, target: str, write: ingest.PageWriter | None = None) -> int:
    """Store the waiting photos under their first notes; returns how many are still refused."""
    kept = sinks.read_or_empty(spark, f"{target}/unsaved", UNSAVED)
    written, _ = ingest.store_pages(spark, kept.drop("content").distinct(), target,
                                    kept.select("attachment_id", "content"), ("attachment_id",), write)
    return written.where("error is not null").count()


def stored_counts(spark: SparkSession, saves: DataFrame, photos: DataFrame, target: str) -> DataFrame:
    """The saves with ``notes`` and ``stored_pages``, counted from what the target holds.

    A page counts if its file has exactly one attachment row and holds its photo's bytes.
    """
    held = ingest.target_paths(target)
    notes = (sinks.read_or_empty(spark, held["notes"], schemas.NOTES)
             .groupBy("note_id").agg(F.count("*").alias("notes")))
    rows = sinks.read_or_empty(spark, held["attachments"], schemas.ATTACHMENTS)
    single = (rows.groupBy("storage_path").agg(F.count("*").alias("n"), F.min("attachment_id").alias("attachment_id"),
                                               F.min("note_id").alias("note_id")).where("n = 1").drop("n"))
    files = work_dir(spark, "stored-digests")
    with arrow_batch_rows(spark):
        blobs.fetch_files(single).select("storage_path", F.sha2("content", 256).alias("digest")).write.parquet(files)
    taken = photos.select(attachment_id_for("submission_key", "capture_seq").alias("attachment_id"),
                          F.sha2("content", 256).alias("digest")).distinct()
    pages = (single.join(spark.read.parquet(files), "storage_path").join(taken, ["attachment_id", "digest"], "left_semi")
             .groupBy("note_id").agg(F.count("*").alias("stored_pages")))
    return (saves.join(notes, "note_id", "left").join(pages, "note_id", "left")
            .fillna(0, ["notes", "stored_pages"]))


def view_saved_pages(spark: SparkSession, target: str, supplier: str | None, limit: int = 50) -> DataFrame:
    """The pages, read from their files, of the notes last entered for suppliers containing a term."""
    held = ingest.target_paths(target)
    keys = sinks.read_or_empty(spark, f"{target}/saves", SAVES).select("note_id", "submission_key")
    notes = search_ops.filter_notes(sinks.read_or_empty(spark, held["notes"], schemas.NOTES), supplier)
    top = notes.join(keys, "note_id").orderBy(F.desc("entered_at"), "submission_key").limit(limit).collect()
    found = spark.createDataFrame(
        [(i, r["submission_key"], r["note_number"], r["supplier_name"], r["note_id"]) for i, r in enumerate(top, 1)],
        "rank int, submission_key string, note_number string, supplier_name string, note_id string")
    rows = sinks.read_or_empty(spark, held["attachments"], schemas.ATTACHMENTS)
    pages = rows.where(F.col("note_id").isin([r["note_id"] for r in top])).join(F.broadcast(found), "note_id")
    checks = sinks.read_or_empty(spark, f"{target}/checks", CHECKS)
    # Only now are files opened, by the paths of these few notes.
    path = work_dir(spark, "viewed-pages")
    with arrow_batch_rows(spark):
        blobs.fetch_files(pages).write.parquet(path)
    files = spark.read.schema(blobs.FETCHED).parquet(path)
    return pages.join(checks, "attachment_id", "left").join(files, "storage_path").select(
        "rank", "submission_key", "note_number", "supplier_name", (F.col("page_index") + 1).alias("page_number"),
        "content", "analysis_ok")


def save_search_view(spark: SparkSession, tables_dir: str, target: str | None = None,
                     supplier: str | None = SUPPLIER) -> DataFrame:
    """Save the batch of form posts, then search the notes just saved and view their pages."""
    target = target or work_dir(spark, "save-search-view")
    save(spark, tables.scan_submissions(spark, tables_dir), tables.scan_submission_photos(spark, tables_dir), target)
    return view_saved_pages(spark, target, supplier)
