"""Moving the page store into one folder.

The files are copied, never moved: the old store stays as it is.  A target folder then holds:

* ``<target>/pages``: every file under its own name;
* ``<target>/bl_attachments.parquet``: the attachment table with the new paths;
* ``<target>/not_copied``: files whose name stands for different contents, which keep their old path;
* ``<target>/moves``: what became of each attachment row.

Every copy is read back and compared before any attachment row is corrected.  Running the move
again copies only files that are absent or differ, so it can go on after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipyard.functions.paths import file_name
from slipyard.plans.pages import arrow_batch_rows
from slipyard.session import stored, work_dir
from slipyard.sources import blobs, sinks, tables

MOVES = "attachment_id string, old_path string, status string, storage_path string, content_md5 string"
NOT_COPIED = "storage_path string, length long, digest string"

# What becomes of every attachment row, with the new file's name in place of its full path.
MOVED_PAGES_SQL = """
WITH files AS (
    SELECT storage_path, regexp_extract(storage_path, '[^/]*$') AS name, md5(content) AS digest FROM bl_page_files
), names AS (
    SELECT name, min(digest) AS digest FROM files GROUP BY name HAVING count(DISTINCT digest) = 1 AND name <> ''
), rows AS (
    SELECT attachment_id, min(storage_path) AS old_path FROM bl_attachments GROUP BY attachment_id
)
SELECT attachment_id, old_path,
       CASE WHEN f.storage_path IS NULL THEN 'missing' WHEN n.name IS NULL THEN 'conflict' ELSE 'moved' END AS status,
       coalesce(n.name, old_path) AS storage_path, n.digest AS content_md5
FROM rows LEFT JOIN (SELECT DISTINCT storage_path, name FROM files) f ON f.storage_path = old_path
LEFT JOIN names n ON n.name = f.name
"""


def _read_back(spark: SparkSession, copies: DataFrame) -> DataFrame:
    """(storage_path, digest, content_md5) of those copies that hold what they should."""
    with arrow_batch_rows(spark):
        found = stored(blobs.fetch_files(copies).select(
            "storage_path", F.sha2("content", 256).alias("digest"), F.md5("content").alias("content_md5")), "read-back")
    return found.join(copies.select("storage_path", "digest"), ["storage_path", "digest"], "left_semi")


def copy_files(spark: SparkSession, files: DataFrame, copies: DataFrame, folder: str) -> DataFrame:
    """Copy each file at ``source`` to its ``storage_path`` in the folder, unless it is there already.

    Returns (storage_path, digest, content_md5) as read back.  If a copy doesn't hold its
    file's bytes, an ``OSError`` names some of them once all others are copied.
    """
    held = _read_back(spark, copies) if sinks.table_exists(spark, folder) else None
    todo = copies if held is None else copies.join(held, "storage_path", "left_anti")
    # Only the narrow side is hashed; the bytes are dealt to the tasks but not sorted.
    chosen = todo.select("source", F.col("storage_path").alias("target")).hint("shuffle_hash")
    content = files.select(F.col("storage_path").alias("source"), "content")
    with arrow_batch_rows(spark):
        manifest = stored(blobs.write_page_blobs(content.join(chosen, "source")), "copied-pages")
    copied = _read_back(spark, todo)
    lost = todo.join(copied, "storage_path", "left_anti").join(
        manifest.where("error is not null").groupBy("storage_path").agg(F.min("error").alias("error")), "storage_path", "left")
    some = lost.limit(5).collect()
    if some:
        raise OSError("page files were not copied, among them " + "; ".join(
            f"{r['storage_path']}: {r['error'] or 'other bytes were read back'}" for r in some))
    return copied if held is None else held.unionByName(copied)


def move(spark: SparkSession, attachments: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Copy all page files into ``<target>/pages`` and write the corrected attachment table.

    Files of the same name become one if their bytes are equal; otherwise none of them is
    copied.  Returns one row per attachment: attachment_id, old_path, status ('moved',
    'missing' or 'conflict'), storage_path and content_md5 of the new file.
    """
    folder = f"{target.rstrip('/')}/pages"
    listing = stored(files.select("storage_path", file_name("storage_path").alias("name"), "length",
                                  F.sha2("content", 256).alias("digest")), "page-listing")
    names = stored(listing.groupBy("name").agg(
        F.min("storage_path").alias("source"), F.min("digest").alias("digest"),
        ((F.min("digest") == F.max("digest")) & (F.col("name") != "")).alias("fits")), "page-names")
    copies = names.where("fits").select("source", "digest", F.concat(F.lit(f"{folder}/"), "name").alias("storage_path"))
    copied = copy_files(spark, files, copies, folder)

    clashing = listing.join(names.where("not fits"), "name", "left_semi").select("storage_path", "length", "digest")
    sinks.append_missing(spark, clashing, f"{target}/not_copied", NOT_COPIED, "storage_path")

    places = listing.select(F.col("storage_path").alias("old_path"), "name").distinct().join(
        copied.select(file_name("storage_path").alias("name"), F.col("storage_path").alias("new_path"), "content_md5"),
        "name", "left")
    rest = [c for c in attachments.columns if c not in ("attachment_id", "storage_path")]
    rows = attachments.groupBy("attachment_id").agg(F.min(F.struct("storage_path", *rest)).alias("a")).select(
        "attachment_id", F.col("a.storage_path").alias("old_path"), *[f"a.{c}" for c in rest])
    status = (F.when(F.col("name").isNull(), "missing").when(F.col("new_path").isNull(), "conflict").otherwise("moved"))
    moved = stored(rows.join(places, "old_path", "left").withColumn("status", status)
                   .withColumn("storage_path", F.coalesce("new_path", "old_path")), "moved-attachments")
    sinks.append_missing(spark, moved.select(*attachments.columns), tables.table_path(target, "bl_attachments"),
                         attachments.schema, "attachment_id")
    report = [c.split()[0] for c in MOVES.split(", ")]
    sinks.append_missing(spark, moved.select(*report), f"{target}/moves", MOVES, "attachment_id")
    return sinks.read_or_empty(spark, f"{target}/moves", MOVES)


def move_page_store(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bring all page files into one folder and correct the attachment paths."""
    return move(spark, tables.scan_attachments(spark, tables_dir), tables.scan_page_files(spark, tables_dir),
                target or work_dir(spark, "page-store"))
