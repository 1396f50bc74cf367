"""Checking and analysing page images.

A page check never drops or alters a page: it adds its outcome next to the
bytes.  With no analyzer configured the check is the native stand-in rule
(complete JPEG markers), evaluated as column expressions.  A caller-supplied
analyzer (for instance a client of a document-analysis service) runs on the
executors over Arrow batches, one call per page, with its errors caught per
page; create any client once per task inside the analyzer factory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slipyard.functions.images import is_complete_jpeg, jpeg_problem
from slipyard.session import ship_by_value

ship_by_value(__name__)

# An analyzer factory returns a function from page bytes to a JSON-serialisable
# dict of findings; it is called once per task so that clients are reused.
AnalyzerFactory = Callable[[], Callable[[bytes], dict]]

INCOMPLETE = "page is not a complete JPEG image"


def check_pages(pages: DataFrame) -> DataFrame:
    """Adds ``analysis_ok``, ``warning``, ``length`` and ``content_unchanged``.

    The stand-in rule: at least 4 bytes, starting with FF D8 FF and ending
    with FF D9.  The bytes are passed through untouched.
    """
    ok = is_complete_jpeg("content")
    return pages.select(
        "*",
        F.octet_length("content").cast("bigint").alias("length_checked"),
        ok.alias("analysis_ok"),
        F.when(~ok, F.concat(F.lit(INCOMPLETE + ": "),
                             F.coalesce(jpeg_problem("content"), F.lit("too short"))))
        .alias("warning"),
        F.lit(True).alias("content_unchanged"),
    )


# JPEG marker codes (second byte after FF) and their segment names, from the
# JPEG standard (ITU-T T.81): start/end of image, frame headers, tables, scan.
MARKERS = {
    0xD8: "SOI", 0xD9: "EOI", 0xDA: "SOS", 0xDB: "DQT", 0xC4: "DHT", 0xDD: "DRI",
    0xC0: "SOF0", 0xC1: "SOF1", 0xC2: "SOF2", 0xC3: "SOF3", 0xFE: "COM",
}
PNG_SIGNATURE = bytes.fromhex("89504E470D0A1A0A")


def jpeg_structure(data: bytes) -> dict:
    """Segment layout of an image file: format, segments, frame size if present."""
    if not data:
        return {"format": "empty", "segments": [], "complete": False}
    if data.startswith(PNG_SIGNATURE):
        return {"format": "png", "segments": [], "complete": False}
    if not data.startswith(b"\xff\xd8\xff"):
        return {"format": "unknown", "segments": [], "complete": False}
    segments, width, height, components = ["SOI"], None, None, None
    i = 2
    while i + 3 < len(data) and data[i] == 0xFF:
        code = data[i + 1]
        if code == 0xD9:
            break
        name = MARKERS.get(code, f"APP{code - 0xE0}" if 0xE0 <= code <= 0xEF else f"FF{code:02X}")
        seg_len = int.from_bytes(data[i + 2:i + 4], "big")
        segments.append(name)
        if name.startswith("SOF") and i + 9 < len(data):
            height = int.from_bytes(data[i + 5:i + 7], "big")
            width = int.from_bytes(data[i + 7:i + 9], "big")
            components = data[i + 9]
        if name == "SOS" or seg_len < 2:
            break
        i += 2 + seg_len
    complete = data.endswith(b"\xff\xd9") and len(data) >= 4
    if complete:
        segments.append("EOI")
    return {"format": "jpeg", "segments": segments, "width": width, "height": height,
            "components": components, "complete": complete}


def default_analyzer() -> Callable[[bytes], dict]:
    """The analyzer used when no service is configured: the file's segment layout."""
    return jpeg_structure


ANALYSIS = T.StructType([
    T.StructField("storage_path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("analysis_ok", T.BooleanType()),
    T.StructField("findings", T.StringType()),
    T.StructField("error", T.StringType()),
])


def analyze_pages(pages: DataFrame, analyzer: AnalyzerFactory | None = None) -> DataFrame:
    """Run an analyzer on every page and keep its findings as JSON, one row per page.

    ``analysis_ok`` is false and ``error`` set when the analyzer raises; the
    page itself is never dropped.  Runs with ``mapInArrow`` so that pages cross
    to Python in Arrow batches.
    """
    factory = analyzer or default_analyzer

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        analyze = factory()
        for batch in batches:
            paths = batch.column("storage_path").to_pylist()
            contents = batch.column("content").to_pylist()
            lengths, oks, findings, errors = [], [], [], []
            for content in contents:
                lengths.append(None if content is None else len(content))
                try:
                    found = analyze(content or b"")
                    oks.append(True)
                    findings.append(json.dumps(found, sort_keys=True))
                    errors.append(None)
                except Exception as exc:
                    oks.append(False)
                    findings.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(lengths, pa.int64()),
                 pa.array(oks, pa.bool_()), pa.array(findings, pa.string()),
                 pa.array(errors, pa.string())],
                names=["storage_path", "length", "analysis_ok", "findings", "error"])

    return pages.select("storage_path", "content").mapInArrow(run, ANALYSIS)
