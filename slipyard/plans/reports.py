"""Follow-up report jobs over the stored notes and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipyard.operators import reports as ops
from slipyard.sources import tables


def supplier_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes and pages received per supplier and month."""
    return ops.supplier_activity_monthly(tables.scan_notes(spark, tables_dir),
                                         tables.scan_attachments(spark, tables_dir))


def intake_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes and pages entered per day, with distinct suppliers."""
    return ops.intake_daily_volume(tables.scan_notes(spark, tables_dir),
                                   tables.scan_attachments(spark, tables_dir))


def entry_lag_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from reception to entry, per supplier."""
    return ops.entry_lag_by_supplier(tables.scan_notes(spark, tables_dir))


def page_storage_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of page files held per supplier."""
    return ops.page_storage_by_supplier(tables.scan_notes(spark, tables_dir),
                                        tables.scan_attachments(spark, tables_dir),
                                        tables.scan_page_files(spark, tables_dir))


def page_state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes with no page, one page or several, per month of entry."""
    return ops.page_state_distribution(tables.scan_notes(spark, tables_dir),
                                       tables.scan_attachments(spark, tables_dir))


def approx_distinct_suppliers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct suppliers per month, with exact note counts."""
    return ops.approx_distinct_suppliers_monthly(tables.scan_notes(spark, tables_dir))


def approx_pages_per_note_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate pages-per-note percentiles per month of entry."""
    return ops.approx_pages_per_note_quantiles(tables.scan_notes(spark, tables_dir),
                                               tables.scan_attachments(spark, tables_dir))


def approx_entry_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate reception-to-entry delay percentiles per supplier."""
    return ops.approx_entry_lag_quantiles(tables.scan_notes(spark, tables_dir))
