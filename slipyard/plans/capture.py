"""Capture-log jobs: deduplicate device events and replay sessions into submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipyard.operators import capture as ops
from slipyard.sources import tables


def dedupe_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture log with repeated deliveries removed (first arrival kept)."""
    log = tables.scan_capture_log(spark, tables_dir)
    return ops.dedupe_captures(log).select(
        "session_id", "event_seq", "event_time", "uploaded_at", "action", "content",
        "note_number", "supplier_name", "received_on")


def assemble_capture_sessions(spark: SparkSession, tables_dir: str,
                              blocks: int | None = None) -> DataFrame:
    """Submitted pages, one row per page, ready for ingestion."""
    return ops.assemble_submissions(tables.scan_capture_log(spark, tables_dir), blocks)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedupe_captures(ops.narrow_log(tables.scan_capture_log(spark, tables_dir)))


def rejected_saves_report(spark: SparkSession, tables_dir: str,
                          blocks: int | None = None) -> DataFrame:
    """Refused saves with their reason and the pages staged at the time."""
    return ops.rejected_saves(_events(spark, tables_dir), blocks)


def abandoned_captures(spark: SparkSession, tables_dir: str,
                       blocks: int | None = None) -> DataFrame:
    """Captured pages that no accepted save submitted."""
    return ops.abandoned_captures(_events(spark, tables_dir), blocks)


def capture_session_stats(spark: SparkSession, tables_dir: str,
                          blocks: int | None = None) -> DataFrame:
    """Per capture session: actions, save outcomes, pages saved, span and redeliveries."""
    return ops.session_stats(tables.scan_capture_log(spark, tables_dir), blocks).select(
        "session_id", "adds", "clears", "saves", "accepted", "rejected", "pages_saved",
        "first_event", "last_event", "redelivered")


def accepted_capture_saves(spark: SparkSession, tables_dir: str,
                           blocks: int | None = None) -> DataFrame:
    """Accepted saves of the log with their stripped fields and page count."""
    events = ops.dedupe_captures(ops.narrow_log(tables.scan_capture_log(spark, tables_dir)))
    return ops.accepted_submissions(events, blocks)

