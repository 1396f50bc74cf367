"""Searching notes and assembling their pages.

A search keeps the notes whose supplier and number contain the given terms,
ranks them by entry time (latest first, ties by note id so that every run and
every branch of a plan keeps the same notes) and returns the first ``limit``
with their page paths in page order.

Scale notes:

* The filter is a ``Contains``/``Like`` over ``lower(column)``; Parquet can
  only skip nulls for it, so the scan reads the two filtered columns of every
  note, and nothing else until the top-k has been chosen.
* The top-k is a ``TakeOrderedAndProject``: each task keeps its own best
  ``limit`` rows and one task merges them, so no full sort or shuffle of the
  matches happens.
* Only the ids of the returned notes (at most ``limit``) are broadcast to fetch
  their pages, so the broadcast is bounded by the limit, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slipyard.functions.paths import page_order
from slipyard.operators.ordered import row_numbers
from slipyard.functions.text import contains_literal, contains_pattern, search_term

NOTE_COLUMNS = ["note_id", "note_number", "supplier_name", "received_on", "entered_at"]

# Largest number of returned notes for which the note ids are broadcast.
BROADCAST_LIMIT = 10_000


def _match(column: str, term: str, literal: bool) -> Column:
    return contains_literal(column, term) if literal else contains_pattern(column, term)


def filter_notes(notes: DataFrame, supplier: str | None = None, number: str | None = None,
                 literal: bool = False) -> DataFrame:
    """Notes whose supplier and number contain the terms, ignoring case.

    Terms are stripped; a blank or missing term sets no filter.  By default a
    term is a LIKE pattern (``%`` and ``_`` are wildcards, backslash escapes);
    ``literal=True`` matches it as plain text.  Accents and Unicode forms are
    compared as stored.  A NULL column never matches a filter on it.
    """
    out = notes
    s = search_term(supplier)
    n = search_term(number)
    if s is not None:
        out = out.where(_match("supplier_name", s, literal))
    if n is not None:
        out = out.where(_match("note_number", n, literal))
    return out


def latest_order() -> list[Column]:
    """Latest entry first, then note id: a total order over notes."""
    return [F.col("entered_at").desc(), F.col("note_id").asc()]


def latest_notes(notes: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` most recently entered notes with their ``rank`` from 1.

    The ordered limit runs as a distributed top-k; the rank is then numbered over
    at most ``limit`` rows.
    """
    if limit is None or limit <= 0:
        raise ValueError("limit must be a positive number of notes")
    top = notes.orderBy(*latest_order()).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*latest_order())))


def with_page_order(attachments: DataFrame) -> DataFrame:
    """Adds ``page_order``: the stored index, or the index in the file name when NULL."""
    return attachments.withColumn("page_order", page_order("page_index", "storage_path"))


def collect_page_paths(attachments: DataFrame) -> DataFrame:
    """One row per note id with its page paths in page order and their count.

    Duplicates are kept.  Pages are ordered by ``page_order`` compared as
    numbers (2 before 10), ties by path.  The list is built by a hash
    aggregation with a map-side partial step, then sorted per note.
    """
    pages = with_page_order(attachments)
    grouped = pages.groupBy("note_id").agg(
        F.array_sort(F.collect_list(F.struct("page_order", "storage_path"))).alias("_pages")
    )
    return grouped.select(
        "note_id",
        F.transform("_pages", lambda p: p["storage_path"]).alias("page_paths"),
        F.size("_pages").cast("int").alias("page_count"),
    )


def pages_of(attachments: DataFrame, notes: DataFrame, bounded: int | None = None) -> DataFrame:
    """Attachment rows of the given notes (semi join on note id).

    ``bounded`` is a proven upper bound on the number of notes; when it is small
    enough the note ids are broadcast, otherwise the join is left to the
    planner and adaptive execution.
    """
    ids = notes.select("note_id")
    if bounded is not None and bounded <= BROADCAST_LIMIT:
        ids = F.broadcast(ids)
    return attachments.join(ids, "note_id", "left_semi").select(*attachments.columns)


def top_notes(notes: DataFrame, supplier: str | None, number: str | None, limit: int,
              literal: bool = False) -> DataFrame:
    """The ranked latest matching notes, computed once and held as a small local frame.

    At most ``limit`` rows reach the driver: the top-k is a distributed
    ``TakeOrderedAndProject`` and only its result is collected.  Holding it
    locally lets the page lookup use a literal ``IN`` list, which Parquet can
    use to skip row groups of the attachment table, and avoids evaluating the
    top-k a second time for the join.
    """
    if limit is None or limit <= 0 or limit > BROADCAST_LIMIT:
        raise ValueError(f"limit must be between 1 and {BROADCAST_LIMIT}")
    matches = filter_notes(notes.select(*NOTE_COLUMNS), supplier, number, literal)
    rows = matches.orderBy(*latest_order()).limit(limit).collect()
    spark = notes.sparkSession
    ranked = [(i + 1, *r) for i, r in enumerate(rows)]
    schema = T.StructType([T.StructField("rank", T.IntegerType()), *matches.schema.fields])
    return spark.createDataFrame(ranked, schema)


def search_notes(notes: DataFrame, attachments: DataFrame, supplier: str | None = None,
                 number: str | None = None, limit: int = 50, literal: bool = False,
                 collect_top: bool = False) -> DataFrame:
    """The latest ``limit`` matching notes, each with its page paths and count.

    Columns: rank, note_id, note_number, supplier_name, received_on,
    page_paths, page_count.  A note without pages has an empty list and 0.
    Attachments whose note is unknown never appear.

    With ``collect_top`` the top-k is computed first and its note ids are
    pushed into the attachment scan (see :func:`top_notes`); otherwise the whole
    search stays one lazy plan, with the ids broadcast to a semi join.
    """
    if collect_top:
        ranked = top_notes(notes, supplier, number, limit, literal)
        ids = [r.note_id for r in ranked.select("note_id").collect()]
        pages = attachments.where(F.col("note_id").isin(ids))
    else:
        ranked = latest_notes(
            filter_notes(notes.select(*NOTE_COLUMNS), supplier, number, literal), limit
        )
        pages = pages_of(attachments, ranked, bounded=limit)
    # The number of lists is bounded by the limit but one list can be as long
    # as a note's page count, so no broadcast is forced: adaptive execution
    # broadcasts them only when their measured size allows it.
    paths = collect_page_paths(pages)
    joined = ranked.join(paths, "note_id", "left")
    return joined.select(
        F.col("rank").cast("int").alias("rank"),
        "note_id",
        "note_number",
        "supplier_name",
        "received_on",
        F.coalesce("page_paths", F.array().cast("array<string>")).alias("page_paths"),
        F.coalesce("page_count", F.lit(0)).cast("int").alias("page_count"),
    )


def count_search_matches(notes: DataFrame, supplier: str | None = None,
                         number: str | None = None, limit: int = 50,
                         literal: bool = False) -> DataFrame:
    """One row: how many notes match in total, and how many the limit returns."""
    matched = filter_notes(notes.select("note_number", "supplier_name"), supplier, number,
                           literal).agg(F.count(F.lit(1)).alias("matched"))
    return matched.select(
        "matched", F.least(F.col("matched"), F.lit(limit).cast("bigint")).alias("returned")
    )


def page_counts(attachments: DataFrame) -> DataFrame:
    """Attachment rows per note id, repeated rows included (map-side partial count)."""
    return attachments.groupBy("note_id").agg(F.count(F.lit(1)).alias("page_count"))


def page_state(count: Column) -> Column:
    """'none', 'single' or 'multiple' pages."""
    return (F.when(count == 0, F.lit("none")).when(count == 1, F.lit("single"))
            .otherwise(F.lit("multiple")))


def note_label(number: Column, supplier: Column, count: Column) -> Column:
    """Display label: ``<number> - <supplier> (<n> page(s))``."""
    return F.format_string("%s - %s (%d page(s))", number, supplier, count)


def with_page_counts(notes: DataFrame, attachments: DataFrame) -> DataFrame:
    """Notes with their page count, 0 when they have no attachment row."""
    counts = page_counts(attachments.select("note_id"))
    return (notes.join(counts, "note_id", "left")
            .withColumn("page_count", F.coalesce("page_count", F.lit(0)).cast("int")))


def note_page_summary(notes: DataFrame, attachments: DataFrame) -> DataFrame:
    """Every note with its page count, page state and display label."""
    n = with_page_counts(notes.select("note_id", "note_number", "supplier_name"), attachments)
    return n.select(
        "note_id",
        "page_count",
        page_state(F.col("page_count")).alias("page_state"),
        note_label(F.col("note_number"), F.col("supplier_name"), F.col("page_count")).alias("label"),
    )


def notes_without_pages(notes: DataFrame, attachments: DataFrame) -> DataFrame:
    """Notes that no attachment row points at."""
    return notes.join(attachments.select("note_id"), "note_id", "left_anti")


def number_pages(attachments: DataFrame, blocks: int | None = None) -> DataFrame:
    """Adds ``page_number`` (from 1) and ``page_label`` within each note.

    Pages are ordered by page order, then path, then attachment id; identical
    repeated rows get consecutive numbers.  The numbering is a balanced ordered
    scan, so a note id holding a very large number of rows is not one task.
    """
    ordered = with_page_order(attachments)
    numbered = row_numbers(ordered, ["note_id"], ["page_order", "storage_path", "attachment_id"],
                           "page_number", blocks)
    return (numbered.drop("page_order")
            .withColumn("page_label", F.concat(F.lit("Page "), F.col("page_number").cast("string"))))


def latest_notes_per_supplier(notes: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` latest notes of every supplier (exact stored name), ranked from 1.

    ``row_number() <= limit`` lets Spark insert a partial per-task group limit
    before the shuffle, so even a supplier holding a large share of all notes
    sends at most ``limit`` rows per task to the final ranking.
    """
    w = Window.partitionBy("supplier_name").orderBy(*latest_order())
    ranked = notes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("supplier_name", F.col("rank").cast("int").alias("rank"), "note_id",
                         "note_number", "received_on", "entered_at")
