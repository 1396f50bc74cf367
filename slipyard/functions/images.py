"""Byte-level checks on page images, as native column expressions.

The stand-in page check looks only at the JPEG start-of-image marker
``FF D8 FF`` and end-of-image marker ``FF D9``.  It is not layout analysis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipyard.functions.text import col_of

JPEG_START = bytes.fromhex("FFD8FF")
JPEG_END = bytes.fromhex("FFD9")


def byte_length(content: str | Column) -> Column:
    return F.octet_length(col_of(content)).cast("bigint")


def starts_like_jpeg(content: str | Column) -> Column:
    c = col_of(content)
    return F.substring(c, 1, 3) == F.lit(JPEG_START)


def ends_like_jpeg(content: str | Column) -> Column:
    c = col_of(content)
    return (F.octet_length(c) >= 2) & (F.substring(c, -2, 2) == F.lit(JPEG_END))


def jpeg_problem(content: str | Column) -> Column:
    """'empty', 'not_jpeg', 'truncated', or NULL for a complete JPEG; NULL content is 'empty'."""
    c = col_of(content)
    return (
        F.when(F.coalesce(F.octet_length(c), F.lit(0)) == 0, F.lit("empty"))
        .when(~starts_like_jpeg(c), F.lit("not_jpeg"))
        .when(~ends_like_jpeg(c), F.lit("truncated"))
    )


def is_complete_jpeg(content: str | Column) -> Column:
    """At least 4 bytes, starting with FF D8 FF and ending with FF D9."""
    c = col_of(content)
    return F.coalesce(
        (F.octet_length(c) >= 4) & starts_like_jpeg(c) & ends_like_jpeg(c), F.lit(False)
    )
