"""Choosing rows with large values by where they are stored.

Sorting or grouping rows that carry photos moves the photos through every sort.  Instead,
rows are chosen on their narrow columns together with their place, the file and the row in
it, and one hash join fetches the chosen rows.  The places are hashed, the photos only pass by.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ("_file", "_row")


def with_place(rows: DataFrame) -> DataFrame | None:
    """The rows with their file and row number, or None if they aren't read from Parquet files."""
    try:
        return rows.select("*", F.col("_metadata.file_path").alias(PLACE[0]), F.col("_metadata.row_index").alias(PLACE[1]))
    except AnalysisException:
        return None


def rows_at(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Those of the rows that stand at the given places."""
    return rows.join(places.hint("shuffle_hash"), list(PLACE), "left_semi")
