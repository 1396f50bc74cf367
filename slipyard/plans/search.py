"""Search jobs: find notes by supplier or number and present their pages.

Each job takes a SparkSession and the folder holding the stored tables and
returns a lazy DataFrame.  The default terms are those of the standard
follow-up search ('primeurs' suppliers, 2024 note numbers, 50 notes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipyard.operators import search as ops
from slipyard.operators import term_lists
from slipyard.sources import tables

SUPPLIER_TERM = "primeurs"
NUMBER_TERM = "bl-2024"
LIMIT = 50


def scan_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored notes table, read with its declared schema."""
    return tables.scan_notes(spark, tables_dir)


def scan_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored attachment rows, read with their declared schema."""
    return tables.scan_attachments(spark, tables_dir)


def search_notes(spark: SparkSession, tables_dir: str, supplier: str | None = SUPPLIER_TERM,
                 number: str | None = NUMBER_TERM, limit: int = LIMIT) -> DataFrame:
    """Latest matching notes with their page paths in page order and page count."""
    return ops.search_notes(tables.scan_notes(spark, tables_dir),
                            tables.scan_attachments(spark, tables_dir),
                            supplier=supplier, number=number, limit=limit, collect_top=True)


def count_search_matches(spark: SparkSession, tables_dir: str,
                         supplier: str | None = SUPPLIER_TERM,
                         number: str | None = NUMBER_TERM, limit: int = LIMIT) -> DataFrame:
    """How many notes a search matches, and how many it returns under the limit."""
    return ops.count_search_matches(tables.scan_notes(spark, tables_dir), supplier, number, limit)


def filter_notes_export(spark: SparkSession, tables_dir: str, supplier: str | None = "Société",
                        number: str | None = "") -> DataFrame:
    """Every note matching the terms, with no row limit."""
    return ops.filter_notes(tables.scan_notes(spark, tables_dir), supplier, number)


def collect_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered list of page paths per note id, over the whole attachment table."""
    return ops.collect_page_paths(tables.scan_attachments(spark, tables_dir))


def notes_without_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored notes that have no attachment row."""
    return ops.notes_without_pages(tables.scan_notes(spark, tables_dir),
                                   tables.scan_attachments(spark, tables_dir))


def note_page_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note's page count, page state and display label."""
    return ops.note_page_summary(tables.scan_notes(spark, tables_dir),
                                 tables.scan_attachments(spark, tables_dir))


def number_stored_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display number and label of every stored page within its note."""
    numbered = ops.number_pages(tables.scan_attachments(spark, tables_dir))
    return numbered.select("attachment_id", "note_id", "storage_path", "page_number",
                           "page_label")


def latest_notes_per_supplier(spark: SparkSession, tables_dir: str,
                              limit: int = LIMIT) -> DataFrame:
    """The latest notes of every supplier."""
    return ops.latest_notes_per_supplier(tables.scan_notes(spark, tables_dir), limit)


def search_note_list(spark: SparkSession, tables_dir: str, limit: int = LIMIT) -> DataFrame:
    """Which stored notes match the suppliers and numbers on incoming forms, all searched at once."""
    terms = term_lists.searches(tables.scan_submissions(spark, tables_dir))
    return term_lists.search_list(terms, tables.scan_notes(spark, tables_dir), limit)


def suggest_known_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored supplier that each name typed on a form most likely means."""
    return term_lists.suggest_names(tables.scan_submissions(spark, tables_dir), tables.scan_notes(spark, tables_dir))
