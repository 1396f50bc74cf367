"""Supplier-name corrections.

A correction request names a note and a new supplier name.  Names are stripped
of outer white space; a blank name is ignored.  Per note, the usable request
with the latest ``requested_at`` (ties: larger ``request_id``) decides the name,
and the name changes only when it differs from the stored one by any code point.
This equals applying the requests one by one in time order, the last writer
winning, including a rename that is later reverted.

Picking the winner is a grouped ``max`` over a struct, not a window: it has a
map-side partial step, so a note with a very large number of requests is
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipyard.functions.text import canonical_name, is_blank, strip_ws


def usable_requests(requests: DataFrame) -> DataFrame:
    """Requests with a non-blank name, the name stripped."""
    return (requests.where(~is_blank("new_name"))
            .withColumn("new_name", strip_ws("new_name")))


def latest_rename(requests: DataFrame) -> DataFrame:
    """Per note id, the usable request that decides its name (known or unknown note)."""
    win = usable_requests(requests).groupBy("note_id").agg(
        F.max(F.struct("requested_at", "request_id", "new_name")).alias("w"))
    return win.select("note_id", F.col("w.request_id").alias("request_id"),
                      F.col("w.new_name").alias("new_name"),
                      F.col("w.requested_at").alias("requested_at"))


def effective_renames(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """The changes a batch of requests makes: note_id, request_id, old_name, new_name.

    Unknown notes and names equal to the stored one give no row.
    """
    win = latest_rename(requests)
    joined = win.join(notes.select("note_id", F.col("supplier_name").alias("old_name")),
                      "note_id", "inner")
    return (joined.where(~F.col("new_name").eqNullSafe(F.col("old_name")))
            .select("note_id", "request_id", "old_name", "new_name"))


def apply_renames(notes: DataFrame, changes: DataFrame) -> DataFrame:
    """Notes with the supplier replaced where a change names them; other columns untouched."""
    c = changes.select("note_id", F.col("new_name").alias("_new_name"))
    out = notes.join(c, "note_id", "left")
    return out.select(
        "note_id", "note_number",
        F.coalesce("_new_name", "supplier_name").alias("supplier_name"),
        "received_on", "entered_at")


def apply_supplier_renames(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Every note, corrected by a batch of requests."""
    return apply_renames(notes, effective_renames(notes, requests))


def rename_audit(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per note id of the requests: how many there were, how many blank, and the final name."""
    blank = is_blank("new_name")
    per_note = requests.groupBy("note_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(blank, F.lit(1))).alias("blank"),
        F.max(F.when(~blank, F.struct("requested_at", "request_id",
                                      strip_ws("new_name").alias("new_name")))).alias("w"),
    )
    stored = notes.select("note_id", "supplier_name", F.lit(True).alias("_known"))
    out = per_note.join(stored, "note_id", "left")
    known = F.coalesce("_known", F.lit(False))
    final = F.when(known, F.coalesce(F.col("w.new_name"), F.col("supplier_name")))
    return out.select(
        "note_id", "requests", "blank", known.alias("known"), final.alias("final_name"),
        F.coalesce(known & ~final.eqNullSafe(F.col("supplier_name")), F.lit(False)).alias("changed"),
    )


def rename_links(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Edges (a, b): a known note's stored name linked to a usable request's new name."""
    r = usable_requests(requests).select("note_id", "new_name")
    joined = r.join(notes.select("note_id", "supplier_name"), "note_id", "inner")
    return joined.select(F.col("supplier_name").alias("a"), F.col("new_name").alias("b")).distinct()


def supplier_history(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Every name each note carried in turn, with the request that set it and when.

    Version 1 is the stored name.  Stored names and requests are sorted together within
    their note, so one shuffle serves the search for changes and the numbering.
    """
    stored = notes.select("note_id", F.lit(0).alias("later"), "supplier_name",
                          F.lit(None).cast("bigint").alias("request_id"),
                          F.lit(None).cast("timestamp").alias("changed_at"))
    asked = usable_requests(requests).select("note_id", F.lit(1), "new_name", "request_id", "requested_at")
    in_turn = Window.partitionBy("note_id").orderBy("later", "changed_at", "request_id", "supplier_name")
    known = F.first("later").over(in_turn) == 0
    new = (F.col("later") == 0) | ~F.col("supplier_name").eqNullSafe(F.lag("supplier_name").over(in_turn))
    return (stored.union(asked).withColumn("kept", known & new).where("kept")
            .select("note_id", F.row_number().over(in_turn).alias("version"), "supplier_name", "request_id",
                    "changed_at", F.lead("changed_at").over(in_turn).alias("replaced_at")))


def standard_spellings(notes: DataFrame) -> DataFrame:
    """(old_name, standard): for each stored supplier name, the spelling most notes of its supplier carry.

    Names of one supplier differ only in case, accents, Unicode form or spacing.  Ties go
    to the smallest name in code-point order.
    """
    names = (notes.where("supplier_name is not null").groupBy("supplier_name").agg(F.count("*").alias("n"))
             .withColumn("supplier", canonical_name("supplier_name")))
    best = names.groupBy("supplier").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "supplier_name")).alias("best"))
    return names.join(best, "supplier").select(
        F.col("supplier_name").alias("old_name"), F.col("best.supplier_name").alias("standard"))
