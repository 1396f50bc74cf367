"""Reading note fields from scanned pages, to pre-fill or check the typed ones.

Text comes from a *page-text reader*: a function from page bytes to text, run
on the executors per Arrow batch (an OCR client, for instance).  Without one,
the reader takes the text a capture device or scanner stored inside the image
file: JPEG comment (COM) segments.  Fields are then extracted from the text
with native regular expressions and compared with the typed values per note.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slipyard.functions.paths import page_order
from slipyard.session import ship_by_value

ship_by_value(__name__)

TextReaderFactory = Callable[[], Callable[[bytes], str]]

# Note numbers as they are printed: 'BL-2024-000123', 'BL0045789', 'bl 2024/77',
# 'N° 12345', or a bare run of at least six digits.
NUMBER_PATTERN = (r"(?i)(BL[- ]?\d{4}[-/ ]\d+|BL\d{4,}|N°\s*[A-Z0-9][A-Z0-9/-]*|\b\d{6,}\b)")
# Dates as dd/mm/yyyy or dd-mm-yyyy (French usage) or ISO yyyy-mm-dd.
DMY_PATTERN = r"\b(\d{2})[/.-](\d{2})[/.-](\d{4})\b"
ISO_PATTERN = r"\b(\d{4})-(\d{2})-(\d{2})\b"

# The supplier on a line of its own, as printed notes have it: 'Fournisseur : Primeurs Dupont'.
SUPPLIER_PATTERN = r"(?im)^\s*Fournisseur\s*:[ \t]*(\S[^\r\n]*?)\s*$"

PAGE_TEXT = T.StructType([
    T.StructField("storage_path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def jpeg_comments(data: bytes) -> str:
    """Text of the COM segments of a JPEG file, joined by newlines; '' when none."""
    if not data.startswith(b"\xff\xd8"):
        return ""
    out, i = [], 2
    while i + 3 < len(data) and data[i] == 0xFF:
        code = data[i + 1]
        if code in (0xD9, 0xDA):
            break
        length = int.from_bytes(data[i + 2:i + 4], "big")
        if length < 2:
            break
        if code == 0xFE:
            out.append(data[i + 4:i + 2 + length].decode("utf-8", errors="replace"))
        i += 2 + length
    return "\n".join(out)


def default_reader() -> Callable[[bytes], str]:
    return jpeg_comments


def read_page_text(pages: DataFrame, reader: TextReaderFactory | None = None) -> DataFrame:
    """(storage_path, text, error) per page; a failing page gets an error, not a failed job."""
    factory = reader or default_reader

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = factory()
        for batch in batches:
            paths = batch.column("storage_path").to_pylist()
            texts, errors = [], []
            for content in batch.column("content").to_pylist():
                try:
                    texts.append(read(content or b""))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(texts, pa.string()),
                 pa.array(errors, pa.string())], names=["storage_path", "text", "error"])

    return pages.select("storage_path", "content").mapInArrow(run, PAGE_TEXT)


def _found(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def extract_fields(text: Column) -> list[Column]:
    """Candidate note number, reception date and supplier found in a page's text."""
    number = _found(F.regexp_extract(text, NUMBER_PATTERN, 1))
    def date(pattern: str, *groups: int) -> Column:
        # An impossible date, such as 99/99/2024, is none.
        return F.concat_ws("-", *[F.regexp_extract(text, pattern, g) for g in groups]).try_cast("date")

    dmy, iso = date(DMY_PATTERN, 3, 2, 1), date(ISO_PATTERN, 1, 2, 3)
    return [number.alias("found_number"), F.coalesce(dmy, iso).alias("found_date"),
            _found(F.regexp_extract(text, SUPPLIER_PATTERN, 1)).alias("found_supplier")]


def _norm(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"[\s/-]", ""))


def note_fields(notes: DataFrame, attachments: DataFrame, texts: DataFrame) -> DataFrame:
    """Per note: what its pages' text says against what was typed.

    The first page (in page order) carrying a number, a date or a supplier supplies it.
    ``status`` is 'no_pages', 'no_text', 'not_found', 'matches' or 'differs'.
    """
    a = attachments.dropDuplicates(["attachment_id"]).select(
        "note_id", "storage_path", page_order("page_index", "storage_path").alias("o"))
    t = texts.select("storage_path", "text", *extract_fields(F.col("text")))
    pages = a.join(t, "storage_path", "left").join(
        notes.select("note_id", "supplier_name").dropDuplicates(["note_id"]), "note_id")
    has_text = F.coalesce(F.length("text") > 0, F.lit(False))
    per_note = pages.groupBy("note_id").agg(
        F.count(F.lit(1)).alias("pages_read"),
        F.count(F.when(has_text, 1)).alias("text_pages"),
        F.min(F.when(F.col("found_number").isNotNull(),
                     F.struct("o", "storage_path", "found_number"))).alias("n"),
        F.min(F.when(F.col("found_date").isNotNull(),
                     F.struct("o", "storage_path", "found_date"))).alias("d"),
        F.min(F.when(F.col("found_supplier").isNotNull(),
                     F.struct("o", "storage_path", "found_supplier"))).alias("s"),
        F.max(F.contains(F.lower("text"), F.lower("supplier_name"))).alias("supplier_seen"),
    )
    n = notes.select("note_id", "note_number", "supplier_name", "received_on").join(
        per_note, "note_id", "left")
    number = F.col("n.found_number")
    found_date = F.col("d.found_date")
    supplier = F.col("s.found_supplier")
    number_ok = _norm(number) == _norm(F.col("note_number"))
    date_ok = found_date == F.col("received_on")
    supplier_seen = F.coalesce("supplier_seen", F.lit(False))
    status = (F.when(F.coalesce("pages_read", F.lit(0)) == 0, F.lit("no_pages"))
              .when(F.col("text_pages") == 0, F.lit("no_text"))
              .when(number.isNull() & found_date.isNull() & supplier.isNull() & ~supplier_seen, F.lit("not_found"))
              .when(F.coalesce(number_ok, F.lit(True)) & F.coalesce(date_ok, F.lit(True))
                    & (supplier.isNull() | supplier_seen),
                    F.lit("matches"))
              .otherwise(F.lit("differs")))
    return n.select(
        "note_id", F.coalesce("pages_read", F.lit(0)).alias("pages_read"),
        F.coalesce("text_pages", F.lit(0)).alias("text_pages"),
        number.alias("found_number"), found_date.alias("found_date"),
        supplier.alias("found_supplier"), number_ok.alias("number_matches"), date_ok.alias("date_matches"),
        supplier_seen.alias("supplier_seen"), status.alias("status"))
