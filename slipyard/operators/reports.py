"""Follow-up reports over notes and pages: volumes, delays, storage, page states.

Every report is a grouped aggregation.  Exact counts, sums and extremes are
combined map-side before the shuffle, and the approximate ones use mergeable
sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), so a supplier holding a large share of all notes costs one small
partial state per task, never a task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipyard.functions.time import hours_since_utc_midnight, month_of, utc_date, utc_month
from slipyard.operators.integrity import distinct_attachments
from slipyard.operators.search import page_counts, page_state

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate within 5% of the exact count with a wide margin.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def notes_with_pages(notes: DataFrame, attachments: DataFrame, *, distinct: bool) -> DataFrame:
    """Notes with ``pages``: their attachment rows (``distinct`` on attachment id), 0 when none."""
    a = distinct_attachments(attachments) if distinct else attachments
    counts = page_counts(a.select("note_id"))
    return (notes.join(counts, "note_id", "left")
            .withColumn("pages", F.coalesce("page_count", F.lit(0)).cast("bigint"))
            .drop("page_count"))


def supplier_activity_monthly(notes: DataFrame, attachments: DataFrame) -> DataFrame:
    """Notes, pages and notes without pages per supplier and month of reception."""
    n = notes_with_pages(notes.select("note_id", "supplier_name", "received_on"), attachments,
                         distinct=True)
    return (n.groupBy("supplier_name", month_of("received_on").alias("month"))
            .agg(F.count(F.lit(1)).alias("notes"),
                 F.sum("pages").cast("bigint").alias("pages"),
                 F.count(F.when(F.col("pages") == 0, 1)).alias("notes_without_pages")))


def intake_daily_volume(notes: DataFrame, attachments: DataFrame) -> DataFrame:
    """Notes, pages and distinct suppliers per UTC day of entry."""
    n = notes_with_pages(notes.select("note_id", "supplier_name", "entered_at"), attachments,
                         distinct=True)
    return (n.groupBy(utc_date("entered_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("notes"),
                 F.sum("pages").cast("bigint").alias("pages"),
                 F.countDistinct("supplier_name").alias("suppliers")))


def entry_lag_by_supplier(notes: DataFrame, late_days: int = 7) -> DataFrame:
    """Days from reception to the UTC date of entry, per supplier."""
    lag = F.datediff(utc_date("entered_at"), F.col("received_on"))
    n = notes.select("supplier_name", lag.alias("lag"))
    return n.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("notes"),
        F.avg("lag").cast("double").alias("avg_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.count(F.when(F.col("lag") > late_days, 1)).alias("late_notes"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("future_dated"),
    )


def page_storage_by_supplier(notes: DataFrame, attachments: DataFrame,
                             page_files: DataFrame) -> DataFrame:
    """Files, bytes and largest file per supplier; only sizes are read from the store."""
    a = distinct_attachments(attachments).select("note_id", "storage_path")
    files = page_files.select("storage_path", "length")
    joined = (a.join(notes.select("note_id", "supplier_name"), "note_id", "inner")
              .join(files, "storage_path", "inner"))
    return joined.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.max("length").cast("bigint").alias("largest"),
    )


def page_state_distribution(notes: DataFrame, attachments: DataFrame) -> DataFrame:
    """Notes with no page, one page or several, per UTC month of entry."""
    n = notes_with_pages(notes.select("note_id", "entered_at"), attachments, distinct=False)
    return (n.groupBy(utc_month("entered_at").alias("month"),
                      page_state(F.col("pages")).alias("page_state"))
            .agg(F.count(F.lit(1)).alias("notes")))


def approx_distinct_suppliers_monthly(notes: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct suppliers and exact notes per month of reception."""
    return (notes.groupBy(month_of("received_on").alias("month"))
            .agg(F.approx_count_distinct("supplier_name", rsd).cast("double").alias("suppliers"),
                 F.count(F.lit(1)).alias("notes")))


def approx_pages_per_note_quantiles(notes: DataFrame, attachments: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pages per note, per UTC month."""
    n = notes_with_pages(notes.select("note_id", "entered_at"), attachments, distinct=False)
    q = F.percentile_approx("pages", [0.5, 0.9, 0.99], accuracy)
    agg = (n.groupBy(utc_month("entered_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("notes"), q.alias("q")))
    return agg.select("month", "notes", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def approx_entry_lag_quantiles(notes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of reception-to-entry hours, per supplier."""
    lag = hours_since_utc_midnight("entered_at", "received_on")
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    agg = notes.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("notes"), q.alias("q"))
    return agg.select("supplier_name", "notes", F.col("q")[0].cast("double").alias("p50"),
                      F.col("q")[1].cast("double").alias("p90"))
