"""Supplier-name correction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipyard import schemas
from slipyard.operators import renames as ops
from slipyard.operators.graph import connected_components
from slipyard.session import work_dir
from slipyard.sources import sinks, tables


def latest_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per note id, the usable request that decides its supplier name."""
    return ops.latest_rename(tables.scan_rename_requests(spark, tables_dir))


def rename_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier-name changes a batch of requests actually makes."""
    return ops.effective_renames(tables.scan_notes(spark, tables_dir),
                                 tables.scan_rename_requests(spark, tables_dir))


def rename_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per note with requests: usable and blank counts, final name, whether it changed."""
    return ops.rename_audit(tables.scan_notes(spark, tables_dir),
                            tables.scan_rename_requests(spark, tables_dir))


def apply_supplier_renames(spark: SparkSession, tables_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Apply all requests in one batch, write the corrected notes table, return it.

    Parquet tables cannot be updated in place, so the corrected table is
    written as a new table: notes whose supplier does not change are copied
    unchanged, and only the changed notes take their new name.
    """
    notes = tables.scan_notes(spark, tables_dir)
    changes = ops.effective_renames(notes, tables.scan_rename_requests(spark, tables_dir))
    path = out_path or work_dir(spark, "corrected-notes")
    sinks.write_corrected_notes(notes, changes, path)
    return tables.read_table(spark, path, schemas.NOTES)


def note_supplier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplier name a note carried and when it changed, which renaming in place loses."""
    return ops.supplier_history(tables.scan_notes(spark, tables_dir),
                                tables.scan_rename_requests(spark, tables_dir))


def standardise_supplier_names(spark: SparkSession, tables_dir: str,
                               out_path: str | None = None) -> DataFrame:
    """Give every supplier one spelling: write the corrected notes table, return old and new names.

    The table of spellings is stored first, so that both results use one count of the names.
    """
    notes = tables.scan_notes(spark, tables_dir)
    folder = work_dir(spark, "standard-names")
    ops.standard_spellings(notes).write.parquet(f"{folder}/spellings")
    spellings = spark.read.parquet(f"{folder}/spellings")
    fixed = (notes.join(spellings, notes["supplier_name"] == spellings["old_name"], "left")
             .withColumn("old_name", F.col("supplier_name")).withColumn("supplier_name", F.col("standard")))
    fixed.select(notes.columns).write.parquet(out_path or f"{folder}/notes")
    return fixed.select("note_id", "supplier_name", "old_name",
                        (~F.col("supplier_name").eqNullSafe(F.col("old_name"))).alias("changed"))


def supplier_rename_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier names linked through correction requests, grouped into clusters."""
    notes = tables.scan_notes(spark, tables_dir)
    links = ops.rename_links(notes, tables.scan_rename_requests(spark, tables_dir))
    comp = connected_components(links, "a", "b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("names"))
    counts = notes.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("notes"))
    out = (comp.join(sizes, "component", "inner").where(F.col("names") >= 2)
           .join(counts, comp["node"] == counts["supplier_name"], "left"))
    return out.select(F.col("node").alias("supplier_name"), F.col("component").alias("cluster"),
                      "names", F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"))
