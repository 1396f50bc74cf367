"""A search index, so that a search doesn't scan every note and attachment row.

A LIKE over all notes reads them all.  The index holds the same rows in an order that lets
Parquet skip what a search doesn't need:

* ``<index>/pieces``: every piece of three characters of the supplier names and note numbers,
  with a hash of the value it is from.  At a value's end the pieces are shorter, so any run of
  up to three characters is the beginning of a piece;
* ``<index>/notes``: the notes, once in the order of each of the two hashes;
* ``<index>/attachments``: the attachment rows in the order of their notes.

A search looks up values that hold all pieces of its term, reads their notes and lets LIKE
decide.  A term that most notes match still reads most notes.  The index grows by batches and
keeps notes as they were added: after supplier names were corrected, build a new one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipyard import schemas
from slipyard.functions.text import search_term
from slipyard.operators import search as ops
from slipyard.operators.term_lists import PIECE, with_pieces
from slipyard.plans.search import LIMIT, NUMBER_TERM, SUPPLIER_TERM
from slipyard.session import stored, work_dir
from slipyard.sources import sinks, tables

PIECES = "field string, piece string, value_id long"
NOTES = "field string, value_id long, note_id string, note_number string, supplier_name string, received_on date, entered_at timestamp"
# More pieces of a long term would narrow the search no further.
MOST_PIECES = 16


def _write(rows: DataFrame, order: list[str], look_up: str, path: str) -> None:
    """Write rows in an order over all files, unless an earlier run finished this folder."""
    if not sinks.table_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        (rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append")
         .option(f"parquet.bloom.filter.enabled#{look_up}", "true").parquet(path))


def extend(notes: DataFrame, attachments: DataFrame, index: str, batch: str) -> None:
    """Add a batch of new notes and attachment rows.

    Each batch has its own name; one that was added before is left as it is, and one that
    stopped midway is completed.
    """
    value = lambda field, column: F.struct(F.lit(field).alias("field"), F.lower(column).alias("value"))
    rows = notes.select("*", F.inline(F.array(value("supplier", "supplier_name"), value("number", "note_number"))))
    keyed = rows.withColumn("value_id", F.xxhash64("value"))
    pieces = F.when(F.length("value") > 0, F.transform(
        F.sequence(F.lit(1), F.length("value")), lambda i: F.substring("value", i, PIECE)))
    values = keyed.select("field", "value_id", "value").distinct()
    _write(values.select("field", F.explode(F.array_distinct(pieces)).alias("piece"), "value_id"),
           ["field", "piece", "value_id"], "piece", f"{index}/pieces/batch={batch}")
    _write(keyed.select("field", "value_id", *schemas.NOTES.fieldNames()),
           ["field", "value_id", "note_id"], "value_id", f"{index}/notes/batch={batch}")
    _write(attachments, ["note_id", "attachment_id"], "note_id", f"{index}/attachments/batch={batch}")


def _candidates(spark: SparkSession, index: str, field: str, term: str) -> DataFrame | None:
    """The hashes of values that hold the pieces of a term; None if it has none to look for."""
    asked = with_pieces(spark.range(1).select(F.lit(field).alias("field"), F.lower(F.lit(term)).alias("term"))).first()
    if asked is None or not asked["size"]:
        return None
    wanted = asked["pieces"][:MOST_PIECES]
    begins = reduce(lambda a, b: a | b, [F.startswith("piece", F.lit(p)) for p in wanted])
    found = sinks.read_or_empty(spark, f"{index}/pieces", PIECES).where((F.col("field") == field) & begins)
    return (found.groupBy("value_id").agg(F.count_distinct(F.substring("piece", 1, asked["size"])).alias("n"))
            .where(F.col("n") == len(wanted)).select("value_id"))


def find_notes(spark: SparkSession, index: str, supplier: str | None, number: str | None) -> DataFrame:
    """The notes that a search can match, and some more; read by number where one is given."""
    notes = sinks.read_or_empty(spark, f"{index}/notes", NOTES)
    for field, term in (("number", search_term(number)), ("supplier", search_term(supplier))):
        values = _candidates(spark, index, field, term) if term else None
        if values is not None:
            values = stored(values, "candidate-values")
            # At most 256 ranges, each as narrow as its values, tell Parquet what to skip.
            ranges = values.groupBy(F.shiftright("value_id", 56)).agg(F.min("value_id"), F.max("value_id")).collect()
            within = reduce(lambda a, b: a | b, [F.col("value_id").between(lo, hi) for _, lo, hi in ranges], F.lit(False))
            return notes.where((F.col("field") == field) & within).join(values, "value_id", "left_semi").select(ops.NOTE_COLUMNS)
    return notes.where("field = 'number'").select(ops.NOTE_COLUMNS)


def search(spark: SparkSession, index: str, supplier: str | None = None, number: str | None = None,
           limit: int = LIMIT) -> DataFrame:
    """What :func:`slipyard.operators.search.search_notes` returns, answered from the index."""
    attachments = sinks.read_or_empty(spark, f"{index}/attachments", schemas.ATTACHMENTS)
    return ops.search_notes(find_notes(spark, index, supplier, number), attachments, supplier, number, limit, collect_top=True)


def search_notes_indexed(spark: SparkSession, tables_dir: str, index: str | None = None,
                         supplier: str | None = SUPPLIER_TERM, number: str | None = NUMBER_TERM) -> DataFrame:
    """Index the stored notes and their pages, unless that was done, and search them."""
    index = index or work_dir(spark, "search-index")
    extend(tables.scan_notes(spark, tables_dir), tables.scan_attachments(spark, tables_dir), index, "stored")
    return search(spark, index, supplier, number)
