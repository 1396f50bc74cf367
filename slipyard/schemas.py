"""Declared schemas of the stored tables and of the frames that flow between jobs."""

from __future__ import annotations

from pyspark.sql import types as T

NOTES = T.StructType(
    [
        T.StructField("note_id", T.StringType()),
        T.StructField("note_number", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("received_on", T.DateType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

ATTACHMENTS = T.StructType(
    [
        T.StructField("attachment_id", T.StringType()),
        T.StructField("note_id", T.StringType()),
        T.StructField("page_index", T.IntegerType()),
        T.StructField("storage_path", T.StringType()),
    ]
)

PAGE_FILES = T.StructType(
    [
        T.StructField("storage_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_key", T.StringType()),
        T.StructField("note_number", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("received_on", T.DateType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

SUBMISSION_PHOTOS = T.StructType(
    [
        T.StructField("submission_key", T.StringType()),
        T.StructField("capture_seq", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CAPTURE_LOG = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("note_number", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("received_on", T.DateType()),
    ]
)

RENAME_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("note_id", T.StringType()),
        T.StructField("new_name", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCANS = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PRINT_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("character", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Stored table name -> declared schema.
TABLES: dict[str, T.StructType] = {
    "bl_notes": NOTES,
    "bl_attachments": ATTACHMENTS,
    "bl_page_files": PAGE_FILES,
    "bl_submissions": SUBMISSIONS,
    "bl_submission_photos": SUBMISSION_PHOTOS,
    "bl_capture_log": CAPTURE_LOG,
    "bl_rename_requests": RENAME_REQUESTS,
    "bl_scans": SCANS,
    "bl_print_samples": PRINT_SAMPLES,
}
