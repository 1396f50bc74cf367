"""Page-file names: ``<root>/<note_id>_<page_index>_<attachment_id>.jpg``.

Older attachment rows have no ``page_index``; the index is then read back from
the file name.  Sorting on the path itself would put page 10 before page 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipyard.functions.text import col_of

# Last path segment <note_id>_<index>_<attachment_id>.jpg: exactly two
# underscores, a decimal index in the middle.
FILE_NAME_PATTERN = r"(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$"


def file_name(path: str | Column) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def fits_file_name(path: str | Column) -> Column:
    return F.regexp_like(col_of(path), F.lit(FILE_NAME_PATTERN))


def _part(path: str | Column, group: int) -> Column:
    p = col_of(path)
    return F.when(fits_file_name(p), F.regexp_extract(p, FILE_NAME_PATTERN, group))


def note_id_from_path(path: str | Column) -> Column:
    """The note id in the file name, or NULL when the name does not fit."""
    return _part(path, 1)


def index_from_path(path: str | Column) -> Column:
    """The page index in the file name as an int, or NULL when absent or too large."""
    return _part(path, 2).try_cast("int")


def attachment_id_from_path(path: str | Column) -> Column:
    return _part(path, 3)


def page_order(page_index: str | Column = "page_index", path: str | Column = "storage_path") -> Column:
    """Page position: the stored index, or the one in the file name when NULL."""
    return F.coalesce(col_of(page_index), index_from_path(path))


def storage_path(root: str, note_id: str | Column, page_index: str | Column,
                 attachment_id: str | Column) -> Column:
    """``<root>/<note_id>_<page_index>_<attachment_id>.jpg``; the suffix is fixed."""
    return F.format_string(
        "%s/%s_%d_%s.jpg", F.lit(root.rstrip("/")), col_of(note_id),
        col_of(page_index), col_of(attachment_id),
    )
