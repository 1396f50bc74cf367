"""Column functions: all return ``pyspark.sql.Column`` expressions."""
from slipyard.functions.images import (
    byte_length,
    is_complete_jpeg,
    jpeg_problem,
)
from slipyard.functions.paths import (
    attachment_id_from_path,
    file_name,
    index_from_path,
    note_id_from_path,
    page_order,
    storage_path,
)
from slipyard.functions.text import (
    WHITESPACE,
    canonical_name,
    contains_literal,
    contains_pattern,
    is_blank,
    search_term,
    strip_ws,
    stripped_or_null,
)
from slipyard.functions.time import utc_date, utc_month

__all__ = [
    "WHITESPACE",
    "attachment_id_from_path",
    "byte_length",
    "canonical_name",
    "contains_literal",
    "contains_pattern",
    "file_name",
    "index_from_path",
    "is_blank",
    "is_complete_jpeg",
    "jpeg_problem",
    "note_id_from_path",
    "page_order",
    "search_term",
    "storage_path",
    "strip_ws",
    "stripped_or_null",
    "utc_date",
    "utc_month",
]
