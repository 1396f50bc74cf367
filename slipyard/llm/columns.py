"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipyard.session import checkpoint_root

# White space is the space and the control characters tab to carriage return;
# a word is a run of anything else.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def fold_remainder(doc_id: Column, folds: int = 5) -> Column:
    """Which of ``folds`` parts a document belongs to: crc32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """At most about ``bound`` rows, chosen by a hash of their key; all if there are fewer.

    The choice depends on the rows alone, so reruns agree.  The share kept is set a
    little under ``bound / count``, and the limit makes the bound certain.
    """
    n = rows.count()
    if n <= bound:
        return rows
    steps = 1 << 30
    share = int(0.97 * bound / n * steps)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(steps)) < share).limit(bound)


def written(rows: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder and read back.

    What was shuffled to make them is removed from disk at once, as nothing reads it again.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    old = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        # A plan of its own: the caller's may have been run before, or may be run again.
        return rows.select("*").checkpoint()
    finally:
        spark.conf.set(CLEANUP, old) if old else spark.conf.unset(CLEANUP)
