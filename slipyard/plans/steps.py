"""One job per building block of the search, ingestion and correction flows.

The composite jobs (search, ingestion, corrections) chain these steps; each is
also runnable on its own over the stored tables, to inspect or reuse one step.
Search steps use the standard terms of :mod:`slipyard.plans.search`;
ingestion steps use the batch of form posts and its business date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipyard import schemas
from slipyard.functions.ids import attachment_id_for, note_id_for
from slipyard.functions.paths import storage_path as storage_path_of
from slipyard.functions.text import contains_pattern, is_blank, search_term, strip_ws
from slipyard.operators import search as search_ops
from slipyard.operators import submissions as subs_ops
from slipyard.plans.ingest import BATCH_DATE
from slipyard.plans.search import LIMIT, NUMBER_TERM, SUPPLIER_TERM
from slipyard.session import work_dir
from slipyard.sources import sinks, tables

PAGE_ROOT = "/pages"


def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_submissions(spark, tables_dir).dropDuplicates(["submission_key"])


def _photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_submission_photos(spark, tables_dir)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subs_ops.validate(_subs(spark, tables_dir), _photos(spark, tables_dir), BATCH_DATE)


# --- Submissions ---------------------------------------------------------------------

def trim_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions with number and supplier stripped of outer white space."""
    return _subs(spark, tables_dir).select(
        "submission_key", strip_ws("note_number").alias("note_number"),
        strip_ws("supplier_name").alias("supplier_name"))


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions with ``reject_reason`` 'missing_field' when number or supplier is blank."""
    s = trim_fields(spark, tables_dir)
    return s.withColumn("reject_reason", F.when(is_blank("note_number") | is_blank("supplier_name"),
                                                F.lit("missing_field")))


def require_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions with their reason: 'missing_field' first, else 'no_pages' without a photo."""
    o = _outcomes(spark, tables_dir)
    return o.select("submission_key", "note_number", "supplier_name", "page_count",
                    F.when(F.col("status") != "accepted", F.col("status")).alias("reject_reason"))


def default_received_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions with a missing reception date set to the batch's business date."""
    return _subs(spark, tables_dir).select(
        "submission_key", F.coalesce("received_on", F.lit(BATCH_DATE)).alias("received_on"))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted submissions' photos with their note id and attachment id."""
    o = _outcomes(spark, tables_dir).where(F.col("status") == "accepted")
    p = subs_ops.distinct_photos(_photos(spark, tables_dir)).select("submission_key",
                                                                    "capture_seq")
    return p.join(o.select("submission_key"), "submission_key", "left_semi").select(
        "submission_key", "capture_seq",
        note_id_for("submission_key").alias("note_id"),
        attachment_id_for("submission_key", "capture_seq").alias("attachment_id"))


def stamp_entry_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted notes stamped with the entry time of this run."""
    return subs_ops.accepted_notes(_outcomes(spark, tables_dir))


def storage_path(spark: SparkSession, tables_dir: str, root: str = PAGE_ROOT) -> DataFrame:
    """Accepted pages with their file path ``<root>/<note_id>_<page_index>_<attachment_id>.jpg``."""
    o = _outcomes(spark, tables_dir).where(F.col("status") == "accepted")
    numbered = subs_ops.number_submission_pages(
        _photos(spark, tables_dir).select("submission_key", "capture_seq")
        .join(o.select("submission_key"), "submission_key", "left_semi"))
    pages = numbered.join(o.select("submission_key", "note_id"), "submission_key")
    pages = pages.withColumn("attachment_id", attachment_id_for("submission_key", "capture_seq"))
    return pages.select("submission_key", "capture_seq", "note_id", "page_index",
                        "attachment_id",
                        storage_path_of(root, "note_id", "page_index", "attachment_id")
                        .alias("storage_path"))


def append_notes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the accepted notes to a notes table, skipping notes already there; return it."""
    path = target or work_dir(spark, "notes")
    notes = stamp_entry_time(spark, tables_dir)
    current = sinks.read_or_empty(spark, path, schemas.NOTES).select("note_id")
    notes.join(current, "note_id", "left_anti").write.mode("append").parquet(path)
    return tables.read_table(spark, path, schemas.NOTES)


def append_attachments(spark: SparkSession, tables_dir: str,
                       target: str | None = None) -> DataFrame:
    """Append the accepted pages' attachment rows to a table, skipping rows already there."""
    path = target or work_dir(spark, "attachments")
    rows = storage_path(spark, tables_dir).select(*schemas.ATTACHMENTS.fieldNames())
    current = sinks.read_or_empty(spark, path, schemas.ATTACHMENTS).select("attachment_id")
    rows.join(current, "attachment_id", "left_anti").write.mode("append").parquet(path)
    return tables.read_table(spark, path, schemas.ATTACHMENTS)


# --- Search --------------------------------------------------------------------------

def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_notes(spark, tables_dir)


def filter_supplier(spark: SparkSession, tables_dir: str,
                    term: str = SUPPLIER_TERM) -> DataFrame:
    """Notes whose supplier contains the term, ignoring case (LIKE wildcards allowed)."""
    t = search_term(term)
    n = _notes(spark, tables_dir)
    return n if t is None else n.where(contains_pattern("supplier_name", t))


def filter_note_number(spark: SparkSession, tables_dir: str,
                       term: str = NUMBER_TERM) -> DataFrame:
    """Notes whose number contains the term, ignoring case (LIKE wildcards allowed)."""
    t = search_term(term)
    n = _notes(spark, tables_dir)
    return n if t is None else n.where(contains_pattern("note_number", t))


def filter_notes(spark: SparkSession, tables_dir: str, supplier: str | None = SUPPLIER_TERM,
                 number: str | None = NUMBER_TERM) -> DataFrame:
    """Notes matching both non-blank terms."""
    return search_ops.filter_notes(_notes(spark, tables_dir), supplier, number)


def latest_notes(spark: SparkSession, tables_dir: str, limit: int = LIMIT) -> DataFrame:
    """The latest matching notes with their rank (entry time descending, then note id)."""
    return search_ops.latest_notes(filter_notes(spark, tables_dir), limit)


def project_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search result's displayed columns: id, number, supplier and reception date."""
    return latest_notes(spark, tables_dir).select("rank", "note_id", "note_number",
                                                  "supplier_name", "received_on")


def attachments_for_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachment rows of the notes the search returns, fetched by a literal id list."""
    top = search_ops.top_notes(_notes(spark, tables_dir), SUPPLIER_TERM, NUMBER_TERM, LIMIT)
    ids = [r.note_id for r in top.select("note_id").collect()]
    return tables.scan_attachments(spark, tables_dir).where(F.col("note_id").isin(ids))


def notes_with_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notes the search returns with their page paths, an empty list when none."""
    return search_ops.search_notes(_notes(spark, tables_dir),
                                   tables.scan_attachments(spark, tables_dir),
                                   SUPPLIER_TERM, NUMBER_TERM, LIMIT)


def result_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows the search returns (at most the limit)."""
    return latest_notes(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note with its number of attachment rows, 0 when none."""
    return search_ops.with_page_counts(_notes(spark, tables_dir).select("note_id"),
                                       tables.scan_attachments(spark, tables_dir))


def note_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note with its display label ``<number> - <supplier> (<n> page(s))``."""
    return search_ops.note_page_summary(_notes(spark, tables_dir),
                                        tables.scan_attachments(spark, tables_dir)).select(
        "note_id", "label")


def page_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note with its page state: 'none', 'single' or 'multiple'."""
    return search_ops.note_page_summary(_notes(spark, tables_dir),
                                        tables.scan_attachments(spark, tables_dir)).select(
        "note_id", "page_count", "page_state")
