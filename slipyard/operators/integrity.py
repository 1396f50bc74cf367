"""Consistency checks between notes, attachment rows and the page store.

The three writes of a save (note, page file, attachment row) are not atomic,
so the tables drift apart: notes without pages, attachment rows whose file is
missing, files that no row references, damaged files, repeated saves.  These
operators find and repair such drift.  Checks that only compare paths read the
path column of the page store, never the bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipyard.functions.images import jpeg_problem
from slipyard.functions.paths import (
    attachment_id_from_path,
    fits_file_name,
    index_from_path,
    note_id_from_path,
    page_order,
)
from slipyard.operators.ordered import default_blocks, ordered_scan, range_blocks, row_numbers
from slipyard.session import work_dir


def distinct_attachments(attachments: DataFrame) -> DataFrame:
    """One row per attachment id (rows equal in attachment_id are copies).

    ``dropDuplicates`` is an aggregation with a map-side partial step, so many
    copies of one row are combined before the shuffle.
    """
    return attachments.dropDuplicates(["attachment_id"])


def recover_page_index(attachments: DataFrame) -> DataFrame:
    """Distinct attachment rows with the missing page index filled from the file name."""
    a = distinct_attachments(attachments)
    parsed = index_from_path("storage_path")
    return a.select(
        "attachment_id", "note_id", "storage_path",
        F.coalesce("page_index", parsed).alias("page_index"),
        (F.col("page_index").isNull() & parsed.isNotNull()).alias("recovered"),
    )


def missing_page_files(attachments: DataFrame, page_files: DataFrame) -> DataFrame:
    """Distinct attachment rows whose path has no file in the page store."""
    return (distinct_attachments(attachments)
            .join(page_files.select("storage_path"), "storage_path", "left_anti")
            .select("attachment_id", "note_id", "storage_path"))


def orphan_page_files(page_files: DataFrame, attachments: DataFrame,
                      notes: DataFrame) -> DataFrame:
    """Files that no attachment row references, with the note their name points at."""
    files = page_files.select("storage_path", "length", "modified_at")
    orphans = files.join(attachments.select("storage_path"), "storage_path", "left_anti")
    orphans = orphans.withColumn("note_id", note_id_from_path("storage_path"))
    known = notes.select("note_id", F.lit(True).alias("_known"))
    out = orphans.join(known, "note_id", "left")
    return out.select("storage_path", "note_id",
                      F.coalesce("_known", F.lit(False)).alias("note_known"),
                      "length", "modified_at")


def orphan_attachments(attachments: DataFrame, notes: DataFrame) -> DataFrame:
    """Distinct attachment rows whose note does not exist."""
    return (distinct_attachments(attachments)
            .join(notes.select("note_id"), "note_id", "left_anti")
            .select("attachment_id", "note_id", "page_index", "storage_path"))


def damaged_page_files(page_files: DataFrame) -> DataFrame:
    """Files that cannot be a complete JPEG: 'empty', 'not_jpeg' or 'truncated'."""
    return (page_files.select("storage_path", "length", jpeg_problem("content").alias("problem"))
            .where(F.col("problem").isNotNull()))


def duplicate_page_images(page_files: DataFrame) -> DataFrame:
    """Files whose bytes equal those of at least one other file (empty files left out).

    Shuffling every file's bytes to compare them would move the whole page
    store, so the work is done in three passes:

    1. one scan of the store computes each file's MD5 and length; only these
       narrow rows are grouped, and groups of two or more make the candidates;
    2. the bytes of the candidates alone are fetched once and written to the
       shared work folder;
    3. each candidate is compared byte for byte with its group's first file.
       Files that differ from it despite an equal digest (in practice none) are
       grouped by their full bytes.
    """
    files = (page_files.where(F.octet_length("content") > 0)
             .select("storage_path", F.md5("content").alias("content_md5"),
                     F.octet_length("content").alias("n")))
    groups = (files.groupBy("content_md5", "n")
              .agg(F.min("storage_path").alias("rep"), F.count(F.lit(1)).alias("k"))
              .where(F.col("k") >= 2))
    cands = files.join(groups, ["content_md5", "n"], "inner").select(
        "storage_path", "content_md5", "rep")
    fetched = _materialise(
        page_files.select("storage_path", "content").join(cands, "storage_path", "inner"),
        "duplicate-candidates")
    rep_content = fetched.where(F.col("storage_path") == F.col("rep")).select(
        "rep", F.col("content").alias("rep_content"))
    same = F.col("content") == F.col("rep_content")
    checked = _materialise(
        fetched.join(rep_content, "rep", "inner").select(
            "storage_path", "content_md5", "rep", same.alias("same"),
            F.when(~same, F.col("content")).alias("content")),
        "duplicate-checked")
    equal = checked.where("same").select("storage_path", "content_md5",
                                         F.col("rep").alias("group_key"))
    other = checked.where(~F.col("same")).select("storage_path", "content_md5", "content")
    other_groups = other.groupBy("content").agg(F.min("storage_path").alias("group_key"))
    other = other.join(other_groups, "content", "inner").select(
        "storage_path", "content_md5", F.concat(F.lit("\u0000"), "group_key").alias("group_key"))
    both = equal.unionByName(other)
    sizes = both.groupBy("group_key").agg(F.min("storage_path").alias("group_path"),
                                          F.count(F.lit(1)).alias("copies"))
    return (both.join(sizes, "group_key", "inner").where(F.col("copies") >= 2)
            .select("storage_path", "group_path", "copies", "content_md5"))


def _materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def page_index_gaps(attachments: DataFrame) -> DataFrame:
    """Notes whose page indexes are not exactly 0 to n-1.

    Two grouped aggregations (per note and index, then per note), both with
    map-side partial steps.
    """
    a = distinct_attachments(attachments).withColumn("idx", page_order("page_index",
                                                                       "storage_path"))
    per_idx = a.groupBy("note_id", "idx").agg(F.count(F.lit(1)).alias("c"))
    per_note = per_idx.groupBy("note_id").agg(
        F.sum("c").cast("bigint").alias("pages"),
        F.max("idx").alias("max_index"),
        F.count(F.when(F.col("idx").isNotNull() & (F.col("c") >= 2), 1)).alias("repeated"),
        F.count(F.when(F.col("idx").isNotNull(), 1)).alias("distinct_idx"),
        F.count(F.when(F.col("idx").isNull(), 1)).alias("no_idx"),
    )
    exact = ((F.col("no_idx") == 0) & (F.col("distinct_idx") == F.col("pages"))
             & (F.col("max_index") == F.col("pages") - 1))
    return per_note.where(~exact).select(
        "note_id", "pages", F.col("max_index").cast("int").alias("max_index"),
        "repeated", (F.col("max_index") + 1 - F.col("distinct_idx")).cast("bigint").alias("missing"))


def note_integrity(notes: DataFrame, attachments: DataFrame, page_files: DataFrame) -> DataFrame:
    """One status per note: 'no_pages', 'missing_files', 'damaged_files' or 'complete'.

    The page store contributes one narrow row per file (path and a damaged
    flag), computed where the bytes are read.
    """
    files = page_files.select("storage_path", jpeg_problem("content").isNotNull().alias("bad"))
    a = distinct_attachments(attachments).select("attachment_id", "note_id", "storage_path")
    checked = a.join(files, "storage_path", "left")
    per_note = checked.groupBy("note_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("bad").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("bad"), 1)).alias("damaged"),
    )
    out = notes.select("note_id").join(per_note, "note_id", "left")
    pages = F.coalesce("pages", F.lit(0)).cast("bigint")
    missing = F.coalesce("missing", F.lit(0)).cast("bigint")
    damaged = F.coalesce("damaged", F.lit(0)).cast("bigint")
    status = (F.when(pages == 0, F.lit("no_pages")).when(missing > 0, F.lit("missing_files"))
              .when(damaged > 0, F.lit("damaged_files")).otherwise(F.lit("complete")))
    return out.select("note_id", pages.alias("pages"), missing.alias("missing"),
                      damaged.alias("damaged"), status.alias("status"))


def rebuild_missing_attachments(page_files: DataFrame, attachments: DataFrame,
                                notes: DataFrame) -> DataFrame:
    """Attachment rows to add for stored files of known notes that have no row.

    Running it again after the rows are appended gives no row, because the
    appended paths are then present in the attachment table.
    """
    files = page_files.select("storage_path").where(fits_file_name("storage_path"))
    files = files.join(attachments.select("storage_path"), "storage_path", "left_anti")
    rebuilt = files.select(
        attachment_id_from_path("storage_path").alias("attachment_id"),
        note_id_from_path("storage_path").alias("note_id"),
        index_from_path("storage_path").alias("page_index"),
        "storage_path",
    )
    return rebuilt.join(notes.select("note_id"), "note_id", "left_semi").select(
        "attachment_id", "note_id", "page_index", "storage_path")


def unsaved_photos(photos: DataFrame, submissions: DataFrame) -> DataFrame:
    """Distinct photos whose submission never arrived, with their byte length."""
    p = photos.dropDuplicates(["submission_key", "capture_seq"])
    return (p.join(submissions.select("submission_key"), "submission_key", "left_anti")
            .select("submission_key", "capture_seq",
                    F.octet_length("content").cast("bigint").alias("length")))


def number_captured_pages(photos: DataFrame, blocks: int | None = None) -> DataFrame:
    """Distinct photos numbered from 0 per submission in capture order, gaps ignored."""
    p = photos.select("submission_key", "capture_seq").dropDuplicates()
    return row_numbers(p, ["submission_key"], ["capture_seq"], "page_index", blocks, start=0)


def _within(a: Column, b: Column, seconds: int) -> Column:
    return (F.unix_micros(a) - F.unix_micros(b)) <= F.lit(seconds * 1_000_000)


def duplicate_note_saves(notes: DataFrame, window_seconds: int = 3600,
                         blocks: int | None = None) -> DataFrame:
    """Notes stored more than once by retried saves.

    Same number, supplier and reception date, chained by entry times at most
    ``window_seconds`` apart.  Each group is kept whole: group_id is its earliest
    note, keep marks that note, copies is the group size.  The chaining is a
    balanced ordered scan, so a very large group of copies is not one task.
    """
    keys = ["note_number", "supplier_name", "received_on"]
    order = ["entered_at", "note_id"]
    base = notes.select(*keys, *order)
    n = default_blocks(base) if blocks is None else blocks
    blocked = range_blocks(base, keys, order, n)
    prev = ordered_scan(blocked, keys, order, lasts={"prev": F.col("entered_at")},
                        single=n <= 1)
    starts = prev.withColumn(
        "is_start", F.col("prev").isNull() | ~_within(F.col("entered_at"), F.col("prev"),
                                                      window_seconds))
    grouped = ordered_scan(starts, keys, order,
                           lasts={"prev_start": F.when(F.col("is_start"), F.col("note_id"))},
                           single=n <= 1)
    grouped = grouped.withColumn(
        "group_id", F.when(F.col("is_start"), F.col("note_id")).otherwise(F.col("prev_start")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("copies"))
    return (grouped.join(sizes, "group_id", "inner").where(F.col("copies") >= 2)
            .select("note_id", "group_id", (F.col("note_id") == F.col("group_id")).alias("keep"),
                    "copies"))


def merge_note_copies(notes: DataFrame, attachments: DataFrame, page_files: DataFrame,
                      copies: DataFrame, blocks: int | None = None) -> DataFrame:
    """Attachment rows of every note once the copies of a note are merged into the first.

    ``copies`` has the note_id and group_id of :func:`duplicate_note_saves`.  A page goes if
    an earlier copy has a page with the same file bytes; pages without a file, or with an
    empty one, and equal pages of one copy stay.  Pages are numbered from 0: copies by entry,
    then by their old index, those without one last.
    """
    place = F.struct("entered_at", F.col("note_id").alias("copy")).alias("place")
    merged = (notes.select("note_id", place).join(copies.select("note_id", "group_id"), "note_id", "left"))
    pages = distinct_attachments(attachments).join(merged, "note_id")
    # Bytes are digested where they are read; only pages of merged notes are compared.
    digests = (page_files.where(F.octet_length("content") > 0)
               .select("storage_path", F.sha2("content", 256).alias("digest")))
    seen = pages.where("group_id is not null").join(digests, "storage_path").select("group_id", "digest", "attachment_id", "place")
    first = seen.groupBy("group_id", "digest").agg(F.min("place").alias("first"))
    repeats = seen.join(first, ["group_id", "digest"]).where("first < place").select("attachment_id")
    last = F.lit(1 << 40)
    kept = pages.join(repeats, "attachment_id", "left_anti").select(
        "attachment_id", F.coalesce("group_id", "note_id").alias("note_id"), "storage_path",
        F.col("place.entered_at").alias("entered_at"), F.col("place.copy").alias("copy"),
        F.coalesce(page_order("page_index", "storage_path").cast("long"), last).alias("old_index"))
    return row_numbers(kept, ["note_id"], ["entered_at", "copy", "old_index", "attachment_id"], "page_index",
                       blocks, start=0).select("attachment_id", "note_id", "page_index", "storage_path")


def note_number_collisions(notes: DataFrame) -> DataFrame:
    """Lower-cased note numbers held by two notes or more."""
    return (notes.groupBy(F.lower("note_number").alias("note_number"))
            .agg(F.count(F.lit(1)).alias("notes"),
                 F.countDistinct("supplier_name").alias("suppliers"),
                 F.min("entered_at").alias("first_entered"),
                 F.max("entered_at").alias("last_entered"))
            .where(F.col("notes") >= 2))
